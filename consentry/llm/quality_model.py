"""A classifier of text quality, from word vectors to calibrated probabilities.

Word vectors come from random indexing: every word has a sparse random index
vector, and a word's meaning is the sum of the index vectors of the words around
it over the whole corpus.  A text is the mean of its words' vectors.  A small
two-layer network learns quality from labelled texts, and a temperature fitted
on labelled texts it has not learned from makes its outputs probabilities.

Words are runs of one kind of character (lower case, upper case, digits, signs),
so layout and shouting count as words too.  They share ``SLOTS`` vectors by
hash, which bounds the model however many words a corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import stored, table
from consentry.llm.words import SAME, hashed_words, in_blocks, mixed

SLOTS = 1 << 14
WIDTH = 32
AROUND = 2
MARKS = 2
HIDDEN = 24
TRAINING_TEXTS = 20_000
SEED = 11

# White space parts words; lower case and non-ASCII, upper case, digits and
# signs are four kinds.
KINDS = np.array([0 if c <= 32 else 2 if 65 <= c <= 90 else 3 if 48 <= c <= 57
                  else 1 if 97 <= c <= 122 or c > 127 else 4 for c in range(256)], np.uint8)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the ``MARKS`` non-zero numbers of each slot's vector."""
    bits = mixed(np.arange(1, SLOTS * MARKS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(SLOTS, MARKS)
    return (bits % np.uint64(WIDTH)).astype(np.int64), np.where(bits >> np.uint64(40) & np.uint64(1), 1.0, -1.0)


def _slots(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, text = hashed_words(block, KINDS, SAME)
    return (words % np.uint64(SLOTS)).astype(np.int64), text


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all slots, learned from every text (``SLOTS`` x ``WIDTH``).

    Each task adds up its own texts, Spark adds up the tasks' sums per slot."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, sign = _index_vectors()
        sums = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for _, block in in_blocks(batch["text"].tolist()):
                slot, of = _slots(block)
                for apart in range(1, AROUND + 1):
                    left, right = slot[:-apart], slot[apart:]
                    same = of[:-apart] == of[apart:]
                    for a, b in ((left[same], right[same]), (right[same], left[same])):
                        for m in range(MARKS):
                            sums += np.bincount(a * WIDTH + place[b, m], sign[b, m], SLOTS * WIDTH)
        rows = sums.reshape(SLOTS, WIDTH)
        used = np.flatnonzero(np.abs(rows).sum(1))
        yield pd.DataFrame(rows[used], columns=[f"v{i}" for i in range(WIDTH)]).assign(slot=used)

    columns = [f"v{i}" for i in range(WIDTH)]
    sums = (docs.select(F.col(text).alias("text"))
            .mapInPandas(add_up, ", ".join(f"{c} double" for c in columns) + ", slot long")
            .groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())  # SLOTS rows at most
    vectors = np.zeros((SLOTS, WIDTH))
    vectors[sums["slot"].to_numpy(np.int64)] = sums[columns].to_numpy(float)
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(size, size, 1)).astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray, text: str = "text", out: str = "features") -> DataFrame:
    """Add each text's mean word vector as an array; zeros for a text without
    words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<float>")
    def pool(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = np.zeros((len(texts), WIDTH), np.float32)
            for first, block in in_blocks(texts.tolist()):
                slot, of = _slots(block)
                if len(slot):
                    some, starts, counts = np.unique(of, return_index=True, return_counts=True)
                    sums[first + some] = np.add.reduceat(shared.value[slot], starts) / counts[:, None]
            yield pd.Series(list(sums))

    return docs.withColumn(out, pool(F.col(text)))


class Network:
    """Two layers; ``chances`` gives the calibrated chance of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.spread = np.zeros(WIDTH), np.ones(WIDTH)
        self.weights = [rng.normal(0, 0.3, (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        if len(labels):
            self.mean, self.spread = features.mean(0), features.std(0) + 1e-6
        apart = rng.random(len(labels)) < 0.2
        if len(labels) - apart.sum() > 1:
            self._learn(features[~apart], labels[~apart], rng)
        if apart.sum() > 1:
            self._calibrate(features[apart], labels[apart])

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        scaled = (features - self.mean) / self.spread
        hidden = np.tanh(scaled @ a + b)
        return scaled, hidden, hidden @ c + d

    def _learn(self, features: np.ndarray, labels: np.ndarray, rng, rounds: int = 60, size: int = 64) -> None:
        momentum, squares, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(rounds):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), size):
                some = order[i:i + size]
                scaled, hidden, logit = self._layers(features[some])
                error = (_sigmoid(logit) - labels[some]) / len(some)
                back = np.outer(error, self.weights[2]) * (1 - hidden ** 2)
                slopes = [scaled.T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
                step += 1
                for k, slope in enumerate(slopes):
                    momentum[k] = 0.9 * momentum[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                    self.weights[k] = self.weights[k] - 0.005 * (momentum[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        logit = self._layers(features)[2]

        def loss(t):
            chance = np.clip(_sigmoid(logit / t), 1e-9, 1 - 1e-9)
            return -np.mean(np.where(labels == 1, np.log(chance), np.log(1 - chance)))

        self.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))

    def chances(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._layers(features)[2] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out, score (the
    chance that the quality label is 1) and predicted (1 from a score of 0.5).

    A third of all ids, chosen by CRC-32, is held out: their labels are never
    learned.  At most ``most`` labelled texts train the network, chosen by a
    hash of their id; word vectors are learned from all texts.  NULL and empty
    texts are scored like any other.  Rows without an id are scored and not
    learned from; without any label, scores say nothing.
    """
    vectors = word_vectors(docs)
    seen = stored(pooled(docs.select("doc_id", "text"), vectors).select(
        "doc_id", "features", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
        .alias("held_out")), "text-features")
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    learnable = seen.where(~F.col("held_out")).join(known, "doc_id")
    # The lowest hashes win.  Leaving out those too high to win (a bound ten standard
    # deviations above the expected one) keeps each task from offering ``most`` rows.
    share = (most + 10 * most ** 0.5) / max(learnable.count(), 1)
    if share < 1:
        learnable = learnable.where(F.xxhash64("doc_id") < int(share * 2 ** 64) - 2 ** 63)
    rows = learnable.orderBy(F.xxhash64("doc_id"), "quality").limit(most).toPandas()
    features = np.stack(rows["features"]).astype(float) if len(rows) else np.zeros((0, WIDTH))
    network = Network(features, rows["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(network.chances(np.stack(batch).astype(float)) if len(batch) else [], dtype=float)

    return seen.select("doc_id", "held_out", chance("features").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
