"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from consentry.llm.simhash import close_fingerprints, keep_one_of_each_group, near_duplicate_groups


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in low).split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {f: f for f in prints.values()}

    def top(f):
        while group[f] != f:
            f = group[f]
        return f

    for a in set(prints.values()):
        for b in set(prints.values()):
            if bin(a ^ b).count("1") <= 2:
                group[top(a)] = top(b)
    return {i: min(j for j, g in prints.items() if top(g) == top(f)) for i, f in prints.items()}


def test_groups_match_a_comparison_of_all_pairs(documents):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(300)) for _ in range(8)]
    texts = [None, "", " \n", "one", "One", "one two", "é ü x", "one two three four"]
    for text in base:
        for _ in range(6):
            words = text.split()
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    texts += base + base[:2]
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"])
           for r in near_duplicate_groups(documents(texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    kept = keep_one_of_each_group(documents(texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(groups.values()))


@pytest.mark.parametrize("distance, crowded", [(0, 1000), (1, 0), (2, 1000), (2, 3), (5, 0)])
def test_all_close_pairs_are_found_in_crowded_keys_too(spark, distance, crowded):
    rng = random.Random(distance)
    prints = {0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(20))}
    for f in list(prints):
        prints |= {f ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(5)}
    signed = [f - (1 << 64) if f >> 63 else f for f in prints]
    df = spark.createDataFrame([(f,) for f in signed], "fingerprint long")
    got = {(r["a"], r["b"]) for r in close_fingerprints(df, distance, crowded).collect()}
    assert got == {(a, b) for a in signed for b in signed
                   if a < b and bin((a ^ b) % (1 << 64)).count("1") <= distance}


def test_rows_without_keys_repeated_rows_and_empty_tables(spark, documents):
    rows = [(None, "a b c", 1), (None, "x y z", 2), (7, "a b c", 3), (7, "a b c", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in near_duplicate_groups(df).collect())
    assert got == [(-1, -1), (-1, 7), (7, 7), (7, 7)]
    kept = keep_one_of_each_group(df)
    assert kept.columns == df.columns and kept.where(F.col("doc_id") == 7).count() == 1
    assert near_duplicate_groups(documents([]).limit(0)).count() == 0


def test_many_fingerprints_are_not_broadcast(spark):
    # 5,000 fingerprints are small files, but 320,000 rows once each stands under 64 keys.
    df = spark.range(5000).select(F.expr("xxhash64(id div 2) ^ (id % 2)").alias("fingerprint"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1m")
    try:
        assert close_fingerprints(df).count() == 2500
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
