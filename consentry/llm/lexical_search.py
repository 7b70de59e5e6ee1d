"""The best documents for each query text by an integer BM25-like score.

The corpus is indexed for the terms of the queries: postings of each document,
and for each term and for pairs of terms a list of the highest impacts, the
joint ones of the documents that hold both.  Its first entry bounds what any
document can gain from the pair, often less than both terms' own maxima
together; its k-th entry is a score that k documents are known to reach.  A
search adds up the bounds, weakest terms first.  Documents that hold only terms
whose bound stays under the score to beat are never looked at, and others are
dropped once their score so far and the bound of the terms left cannot reach it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentry.llm.storage import in_small_batches, stored, table

QUERIES_AT_ONCE = 5000
SEGMENT_DOCS = 4096
SEGMENT_POSTINGS = 2_000_000

# Bytes that part words, and A-Z as a-z: digits, letters and non-ASCII bytes stay.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))

POSTINGS = "doc_id long, length long, terms array<int>, counts array<int>"
IMPACTS = "list int, impact long"
FOUND = "query int, doc_id long, score long"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document its number of words, and which words of the vocabulary it
    holds how often.  Documents without a word are left out."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, body in zip(batch["key"], batch["text"]):
                words = words_of(body)
                if words:
                    held = Counter(map(vocabulary.get, words))
                    held.pop(None, None)
                    rows.append((doc, len(words), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"])

    texts = in_small_batches(docs).where(F.col(key).isNotNull())
    return texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInPandas(counted, POSTINGS)


@dataclass(frozen=True)
class Scoring:
    """What a score depends on besides the document: the weight of each term,
    the number of documents with a word and the number of their words."""
    weights: np.ndarray
    docs: int
    words: int

    @classmethod
    def of(cls, index: DataFrame, terms: int) -> Scoring:
        docs, words = index.agg(F.count("*"), F.sum("length")).first()
        held = np.zeros(terms, np.int64)
        for term, count in index.select(F.explode("terms")).groupBy("col").count().collect():  # the queries' terms
            held[term] = count
        weights = [floor(1000 * log((2 * docs + 2) / (2 * int(df) + 1))) for df in held]
        return cls(np.array(weights, np.int64), docs, words or 1)


class Segment:
    """Postings of some documents by term, with their impacts."""

    def __init__(self, rows: pd.DataFrame, scoring: Scoring):
        self.docs = rows["doc_id"].to_numpy(np.int64)
        term = np.concatenate([*rows["terms"], np.zeros(0, np.int32)]).astype(np.int64)
        count = np.concatenate([*rows["counts"], np.zeros(0, np.int32)]).astype(np.int64)
        doc = np.repeat(np.arange(len(rows)), rows["terms"].str.len().to_numpy(np.int64))
        damping = 50 + 50 * rows["length"].to_numpy(np.int64) * scoring.docs // scoring.words
        impact = scoring.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * damping[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.impact = doc[order], impact[order]
        self.cuts = np.searchsorted(term[order], np.arange(len(scoring.weights) + 1))

    def gains(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents with a term, and what each gains from it."""
        part = slice(self.cuts[term], self.cuts[term + 1])
        return self.doc[part], self.impact[part]

    def joint(self, terms: tuple[int, ...]) -> np.ndarray:
        """What the documents that hold one term, or both of a pair, gain."""
        doc, gain = self.gains(terms[0])
        if len(terms) == 1:
            return gain
        other, more = self.gains(terms[1])
        _, i, j = np.intersect1d(doc, other, assume_unique=True, return_indices=True)
        return gain[i] + more[j]

    def search(self, terms: list[int], bounds: np.ndarray, beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``beat`` or more.  ``bounds[i]`` is the most that
        any document gains from the first i terms."""
        needless = int(np.searchsorted(bounds, beat, side="left")) - 1  # these terms alone cannot reach it
        score = np.zeros(len(self.docs), np.int64)
        for term in terms[needless:]:
            doc, gain = self.gains(term)
            score[doc] += gain
        left = np.flatnonzero(score)
        for i in range(needless - 1, -1, -1):
            left = left[score[left] + bounds[i + 1] >= beat]
            doc, gain = self.gains(terms[i])
            if len(doc):
                at = np.minimum(np.searchsorted(doc, left), len(doc) - 1)
                score[left] += np.where(doc[at] == left, gain[at], 0)
        left = left[score[left] >= beat]
        return self.docs[left], score[left]


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows together until they make a segment."""
    held, docs, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        docs, size = docs + len(batch), size + int(batch["terms"].str.len().sum())
        if docs >= SEGMENT_DOCS or size >= SEGMENT_POSTINGS:
            yield pd.concat(held, ignore_index=True)
            held, docs, size = [], 0, 0
    if docs:
        yield pd.concat(held, ignore_index=True)


def _first_k(rows: DataFrame, k: int, by: str, *order: Column | str) -> DataFrame:
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def impact_lists(index: DataFrame, lists: list[tuple[int, ...]], scoring: Scoring, k: int) -> DataFrame:
    """The k highest impacts (list, impact, rank) of each term or pair of terms."""
    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.zeros(0, np.int64)] * len(lists)
        for rows in _segments(batches):
            segment = Segment(rows, scoring)
            for i, terms in enumerate(lists):
                best[i] = np.sort(np.concatenate([best[i], segment.joint(terms)]))[-k:]
        yield pd.DataFrame({"list": np.repeat(np.arange(len(lists)), [len(b) for b in best]),
                            "impact": np.concatenate([*best, np.zeros(0, np.int64)])})

    return _first_k(index.mapInPandas(highest, IMPACTS), k, "list", F.desc("impact"))


def joint_bounds(terms: list[int], most: dict[tuple[int, ...], int]) -> np.ndarray:
    """The most that a document can gain from the first i terms, for each i.  A
    document holds both terms of a pair, or one of them."""
    bounds = [0]
    for i, term in enumerate(terms):
        alone = most.get((term,), 0)
        if i % 2 == 0:
            bounds.append(bounds[i] + alone)
        else:
            pair = (terms[i - 1], term)
            bounds.append(bounds[i - 1] + max(alone, most.get(pair[:1], 0), most.get(pair, 0)))
    return np.array(bounds, np.int64)


def _search_block(docs: DataFrame, texts: list[str | None], k: int, key: str, text: str) -> DataFrame:
    """The k best documents (query number, doc_id, score, rank) of some query texts."""
    queries = [set(words_of(t)) for t in texts]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*queries)))}
    index = stored(postings(docs, vocabulary, key, text), "postings")
    scoring = Scoring.of(index, len(vocabulary))
    # Weak terms first, so that pairs join terms of like weight.
    terms = [sorted((vocabulary[w] for w in q), key=lambda t: (scoring.weights[t], t)) for q in queries]
    pairs = {(q[i], q[i + 1]) for q in terms for i in range(0, len(q) - 1, 2)}
    lists = [*((t,) for t in range(len(vocabulary))), *sorted(pairs)]
    edges = impact_lists(index, lists, scoring, k).where(F.col("rank").isin(1, k)).collect()  # two numbers a list
    most = {lists[r["list"]]: r["impact"] for r in edges if r["rank"] == 1}
    reached = {lists[r["list"]]: r["impact"] for r in edges if r["rank"] == k}
    bounds = [joint_bounds(q, most) for q in terms]
    known = [max([1, *(reached.get(tuple(x), 0) for i in range(len(q)) for x in (q[i:i + 1], q[i:i + 2]))])
             for q in terms]

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        beat, best = list(known), [(none, none)] * len(terms)
        for rows in _segments(batches):
            segment = Segment(rows, scoring)
            for q, of in enumerate(terms):
                if bounds[q][-1] < beat[q]:
                    continue
                doc, score = (np.concatenate(x) for x in zip(best[q], segment.search(of, bounds[q], beat[q])))
                order = np.lexsort((doc, -score))[:k]
                best[q] = doc[order], score[order]
                if len(order) == k:
                    beat[q] = max(beat[q], int(score[order[-1]]))
        doc, score = (np.concatenate([*x, none]) for x in zip(*best))
        yield pd.DataFrame({"query": np.repeat(np.arange(len(best)), [len(b[0]) for b in best]),
                            "doc_id": doc, "score": score})

    return _first_k(index.mapInPandas(found, FOUND), k, "query", F.desc("score"), "doc_id")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query:
    ``query_key``, rank from 1, doc_id and score; equal scores by ascending id.

    The queries are the small side.  They are taken ``QUERIES_AT_ONCE`` at a
    time, each block against all documents where they lie.  NULL and wordless
    texts match nothing, documents without a key are left out, and equal rows of
    queries count once.
    """
    spark = docs.sparkSession
    asked = stored(queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text")).distinct()
                   .withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(
                       max(1, -(-queries.count() // QUERIES_AT_ONCE))))), "queries")
    results = None
    for (block,) in asked.select("block").distinct().collect():
        rows = asked.where(F.col("block") == block).select("item", "text").collect()
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)],
                                      f"query int, `{query_key}` {asked.schema['item'].dataType.simpleString()}")
        found = stored(_search_block(docs, [r["text"] for r in rows], k, key, text), "found")
        part = found.join(F.broadcast(names), "query").select(query_key, "rank", "doc_id", "score")
        results = part if results is None else results.unionAll(part)
    if results is None:
        return spark.createDataFrame([], f"`{query_key}` {asked.schema['item'].dataType.simpleString()}, "
                                         "rank int, doc_id long, score long")
    return results


def ranked_documents(spark, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
