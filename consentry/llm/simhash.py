"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits; similar texts differ in few of them.  To find
all fingerprints at most ``distance`` bits apart, each is cut into
``distance // 2 + 1`` segments: two close fingerprints then have a segment that
differs in at most one bit.  So each segment is indexed once per bit with that
bit left out, close fingerprints meet under an equal key, and the number of
differing bits is verified.  This takes far fewer keys than leaving out every
choice of ``distance`` bits, and longer keys than cutting so finely that a
segment stays equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.components import connected_components
from consentry.llm.storage import in_small_batches, join_side, stored, table

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42
AT_ONCE = 1 << 16
CROWDED = 256


def text_fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; one without words, or NULL, has
    fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    each = min(words_each, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(each))))
    total = len(words) - each + 1
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    ones = np.zeros(64, np.int64)
    for done in range(0, total, AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(AT_ONCE, total - done))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 words_each: int = SHINGLE_WORDS) -> DataFrame:
    """The key and fingerprint (signed 64-bit) of each row."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words_each) for t in texts], dtype="int64")

    return docs.select(F.col(key).alias("doc_id"), of(F.col(text)).alias("fingerprint"))


def _cut(bits: int, parts: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``parts`` even cuts of ``bits`` bits."""
    ends = [bits * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _bits(value: Column, first: int, width: int) -> Column:
    """Bits ``first`` to ``first + width`` of a number, round past the 64th."""
    turned = F.shiftrightunsigned(value, first).bitwiseOR(F.shiftleft(value, (64 - first) % 64))
    return turned.bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1).cast("long"))


def _variants(prints: DataFrame, distance: int) -> DataFrame:
    """Per fingerprint, segment and left-out bit: that bit's number and the
    segment without it."""
    masks = np.array([((1 << width) - 1 << first) & ~(1 << first + i)
                      for first, width in _cut(64, distance // 2 + 1) for i in range(width)], np.uint64)
    keys = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(mask).cast("long").alias("mask"))
                     for bit, mask in enumerate(masks.view(np.int64).tolist())))
    return (prints.select("fingerprint", F.inline(keys))
            .select("fingerprint", "bit", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest")))


def _with_equal_pieces(variants: DataFrame, distance: int) -> DataFrame:
    """The same rows once per piece of the bits outside their segment, which is
    cut so finely that close fingerprints have an equal piece."""
    pieces = None
    for first, width in _cut(64, distance // 2 + 1):
        outside = F.array(*(F.struct(F.lit(i).alias("piece"),
                                     _bits(F.col("fingerprint"), (first + width + at) % 64, size).alias("value"))
                            for i, (at, size) in enumerate(_cut(64 - width, distance + 1))))
        pieces = outside if pieces is None else F.when(F.col("bit") >= first, outside).otherwise(pieces)
    return variants.select("fingerprint", "bit", "rest", F.inline(pieces))


def _verified(keyed: DataFrame, keys: list[str], distance: int) -> DataFrame:
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    on = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (apart <= distance)
    for key in keys:
        on = on & (F.col(f"a.{key}") == F.col(f"b.{key}"))
    # Spark does not see that each fingerprint has become many rows, and would broadcast them.
    return a.join(b.hint("merge"), on).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def close_fingerprints(prints: DataFrame, distance: int = DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """All pairs a < b of the given distinct fingerprints that differ in at
    most ``distance`` bits (0 to 31).

    Where more than ``crowded`` fingerprints share a key, comparing all of them
    would grow with the square of their number.  There they must also agree on
    a piece of the remaining bits, which close fingerprints always do for one.
    """
    # A row becomes 64, so few small files of fingerprints must not mean few tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _variants(prints.repartition(tasks, "fingerprint"), distance)
    busy = stored(variants.groupBy("bit", "rest").count().where(F.col("count") > crowded)
                  .select("bit", "rest"), "crowded-keys")
    crowds = busy.count()
    if not crowds:
        return _verified(variants, ["bit", "rest"], distance).distinct()
    busy = join_side(busy, crowds)
    calm = variants.join(busy, ["bit", "rest"], "left_anti")
    full = _with_equal_pieces(variants.join(busy, ["bit", "rest"]), distance)
    return (_verified(calm, ["bit", "rest"], distance)
            .unionAll(_verified(full, ["bit", "rest", "piece", "value"], distance)).distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words_each: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed 64-bit) and
    component_id, the smallest doc_id reachable over fingerprints at most
    ``distance`` bits apart.

    Equal texts share a fingerprint and are one node of the search, however
    many they are.  Texts without words, NULL ones included, have fingerprint 0
    and are linked like any other.  Rows without a key take part; their
    component is NULL only if no linked row has a key.
    """
    prints = stored(fingerprints(in_small_batches(docs), key, text, words_each), "fingerprints")
    smallest = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    rows = smallest.count()
    parts = connected_components(close_fingerprints(smallest.select("fingerprint"), distance))
    reached = (join_side(smallest, rows).join(parts, F.col("fingerprint") == F.col("node"), "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    lowest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(join_side(reached, rows).join(lowest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(join_side(groups, rows), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           words_each: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with
    the smallest key stays, and one row of those that repeat its key.  Rows
    without a key can't stand for a group and all stay."""
    groups = near_duplicate_groups(docs, key, text, words_each, distance)
    stay = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_stay"))
    # Kept ids grow with the corpus, so they are never broadcast.
    kept = docs.join(stored(stay, "kept-ids").hint("merge"), F.col(key) == F.col("_stay"), "left_semi")
    return kept.dropDuplicates([key]).unionAll(docs.where(F.col(key).isNull()))


def simhash_groups(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
