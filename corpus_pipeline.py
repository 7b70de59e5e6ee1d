"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, folder) whose result is written
and read again as the next stage's documents:

1. ``quality_rules`` drops junk and doubtful documents of bad hosts;
2. ``near_duplicates`` keeps one document of each group of near copies;
3. ``benchmark_leaks`` drops documents that hold benchmark items;
4. ``secrets`` masks passwords, keys and tokens inside texts;
5. ``sequences`` tokenizes what is left and packs the token ids into sequences.

The first four return the columns they got.  The folder holds the tables
``documents`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.llm.decontamination import find_test_items
from consentry.llm.packing import VOCABULARY, pack_documents
from consentry.llm.quality_rules import apply_quality_rules
from consentry.llm.secrets import mask_secrets
from consentry.llm.simhash import keep_one_of_each_group
from consentry.llm.storage import stored, table


def quality_rules(spark, docs: DataFrame, folder: str) -> DataFrame:
    return apply_quality_rules(docs).where("kept").select(docs.columns)


def near_duplicates(spark, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def benchmark_leaks(spark, docs: DataFrame, folder: str) -> DataFrame:
    found = find_test_items(docs, table(spark, folder, "benchmark"), out="_leaks")
    return found.where(F.size("_leaks") == 0).drop("_leaks")


def secrets(spark, docs: DataFrame, folder: str) -> DataFrame:
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets),
    ("sequences", sequences),
]


def run(spark, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
