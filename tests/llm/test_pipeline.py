"""The corpus pipeline end to end on made-up documents and on odd rows."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from consentry.llm.packing import SEPARATOR, VOCABULARY
from consentry.llm.storage import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    clean = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(20)]
    item = " ".join(rng.choice(words) for _ in range(40))
    texts = [*clean, clean[0], clean[1].upper(), clean[2] + " " + item,
             " ".join(rng.choice(words) for _ in range(150)) + " password: made-up-value", "junk " * 80, None, ""]
    spark.createDataFrame([(i, t, "en", "h", 1) for i, t in enumerate(texts)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == before, name
        left.append({r["doc_id"] for r in docs.collect()})
    assert left == [set(range(24)), set(range(20)) | {22, 23}, set(range(20)) | {23}, set(range(20)) | {23}]
    assert docs.where("doc_id = 23").first()["text"].endswith(" [secret]")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == left[-1]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    masked = docs.where("doc_id = 23").first()["text"]
    assert [r["ids"] for r in packed if r["doc_id"] == 23] == [tokenizer.encode(masked, add_special_tokens=False).ids + [SEPARATOR]]


def test_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
