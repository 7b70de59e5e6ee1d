"""Ranked search, held against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from consentry.llm import lexical_search
from consentry.llm.lexical_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(docs, queries, k):
    held = {d: words(t) for d, t in docs if words(t)}
    n, total = len(held), sum(map(len, held.values()))
    out = []
    for item, text in queries:
        scores = []
        for d, ws in held.items():
            m = 100 - 50 + 50 * len(ws) * n // total
            score = 0
            for term in set(words(text)):
                df = sum(term in w for w in held.values())
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                tf = ws.count(term)
                score += weight * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("segment, at_once", [(4096, 5000), (7, 4)])
def test_results_equal_scoring_all(spark, documents, monkeypatch, segment, at_once):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)] + ["É1", "the"]
    common = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.08)), 61)] for _ in range(n))
    texts = [common(rng.randint(0, 60)) for _ in range(150)]
    texts += [None, "", " .,!", "W1-w2_W3", texts[3], texts[3], common(20000)]
    docs = list(enumerate(texts))
    queries = [(i, common(rng.randint(1, 15))) for i in range(12)] + [(50, None), (51, "unknown"), (52, texts[3])]
    frame = spark.createDataFrame(queries, "item_id long, text string")
    batches = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batches)
    spark.conf.set(batches, "5")
    # A column of the documents may bear the name of a result.
    tables = documents(texts).withColumn("score", F.lit("own")).repartition(3), frame.unionAll(frame.limit(2))
    got = search(*tables, k=10).collect()
    spark.conf.set(batches, usual)
    assert sorted(map(tuple, got)) == brute(docs, queries, 10)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert search(documents(["a b"]), none).count() == 0
    assert search(documents([]), spark.createDataFrame([(1, "a")], none.schema)).count() == 0
