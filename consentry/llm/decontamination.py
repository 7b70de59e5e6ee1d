"""Find test items of a benchmark in training texts, edited copies included.

Short runs of words that would hardly meet by chance (rare by the corpus's own
word counts) seed the search: where a text holds such a run of a test item, the
item is aligned to the words around it by Smith-Waterman, which allows for
replaced, added and missing words.  The benchmark is the smaller side; it is
taken in blocks of bounded size, each matched against all texts where they lie,
so texts are never shuffled and a passage that many texts share costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import table
from consentry.llm.words import LOWER, hashed_words, in_blocks

SEED_WORDS = 3
LEAST_SCORE = 0.5
MISMATCH, GAP = 0.5, 0.5
LEAST_SEEDS = 8
# Runs whose words, drawn by their shares of the corpus, would meet less often than this are seeds.
RARE = 2.5e-7
ITEMS_AT_ONCE = 20_000

# Letters, digits and non-ASCII bytes make words; all else parts them.
WORD_BYTES = np.array([48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c > 127 for c in range(256)], np.uint8)
FOUND = "array<struct<item_id:long,score:double,first_word:int,last_word:int>>"


def _runs(words: np.ndarray) -> np.ndarray:
    """A number for each run of ``SEED_WORDS`` words."""
    count = max(0, len(words) - SEED_WORDS + 1)
    out = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return out


class Members:
    """Whether, and where, numbers occur in a sorted list: a bitmap answers for
    nearly all that don't."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.shift = np.uint64(64 - max(12, int(len(self.values)).bit_length() + 5))
        self.map = np.zeros(1 << (64 - int(self.shift)), bool)
        self.map[self.values >> self.shift] = True

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``asked`` of the members, and their places in the list."""
        maybe = np.flatnonzero(self.map[asked >> self.shift])
        place = np.searchsorted(self.values, asked[maybe])
        place[place == len(self.values)] = 0
        true = self.values[place] == asked[maybe] if len(self.values) else np.zeros(0, bool)
        return maybe[true], place[true]


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of an item to a stretch of words: its score as a
    share of a full match, and its first and last word in the stretch."""
    steps = GAP * np.arange(len(words) + 1)
    above = np.zeros(len(words) + 1)
    best, end = 0.0, 0
    rows = []
    for word in item:
        here = np.zeros(len(words) + 1)
        np.maximum(above[:-1] + np.where(words == word, 1.0, -MISMATCH), above[1:] - GAP, out=here[1:])
        np.maximum(here, 0, out=here)
        above = np.maximum.accumulate(here + steps) - steps
        rows.append(above)
        top = int(above.argmax())
        if above[top] > best:
            best, end, last = float(above[top]), top, len(rows) - 1
    if not best:
        return 0.0, 0, 0
    i, j = last, end
    while i >= 0 and j > 0 and rows[i][j] > 0:  # back along the best alignment
        before = rows[i - 1] if i else np.zeros(len(words) + 1)
        start = j - 1
        if np.isclose(rows[i][j], before[j - 1] + (1.0 if words[j - 1] == item[i] else -MISMATCH)):
            i, j = i - 1, j - 1
        elif np.isclose(rows[i][j], before[j] - GAP):
            i -= 1
        else:
            j -= 1
    return best / len(item), start, end - 1


class Seeds:
    """Test items with the rare runs of words that lead to them."""

    def __init__(self, ids: list[int], items: list[np.ndarray], counts: dict[int, int], total: int):
        self.ids, self.items = ids, items
        runs, owner, at = [], [], []
        for i, words in enumerate(items):
            share = np.array([counts.get(int(w), 0) + 1.0 for w in words]) / (total + 1.0)
            count = max(0, len(words) - SEED_WORDS + 1)
            chance = np.ones(count)
            for k in range(SEED_WORDS):
                chance *= share[k:k + count]
            # Word shares alone decide, so a corpus of any size gives an item the same seeds.
            rare = np.union1d(np.flatnonzero(chance < RARE), np.argsort(chance, kind="stable")[:LEAST_SEEDS])
            runs.append(_runs(words)[rare])
            owner.append(np.full(len(rare), i))
            at.append(rare)
        runs, owner, at = (np.concatenate([*x, np.zeros(0, t)]).astype(t)
                           for x, t in ((runs, np.uint64), (owner, np.int64), (at, np.int64)))
        order = np.argsort(runs, kind="stable")
        self.runs, self.owner, self.at = runs[order], owner[order], at[order]
        self.members = Members(self.runs)
        self.first = np.searchsorted(self.runs, self.members.values)
        self.last = np.searchsorted(self.runs, self.members.values, side="right")

    def search(self, words: np.ndarray, text: np.ndarray) -> dict[int, list[tuple]]:
        """Items found in a block of texts, by number of the text."""
        places, which = self.members.find(_runs(words))
        inside = text[places] == text[places + SEED_WORDS - 1]
        stretches = set()
        for place, seed in zip(places[inside].tolist(), which[inside].tolist()):
            for k in range(self.first[seed], self.last[seed]):
                size = len(self.items[self.owner[k]])
                # Seeds of one copy lie on nearly one diagonal; one stretch serves them.
                stretches.add((int(text[place]), int(self.owner[k]), (place - int(self.at[k])) // max(size // 2, 4)))
        found: dict[tuple[int, int], tuple] = {}
        borders = {}
        for number, item, diagonal in stretches:
            if number not in borders:
                borders[number] = np.searchsorted(text, [number, number + 1])
            low, high = borders[number]
            size, width = len(self.items[item]), max(len(self.items[item]) // 2, 4)
            start = max(low, diagonal * width - width // 2)
            score, first, last = align(self.items[item], words[start:min(high, (diagonal + 1) * width + size + width // 2)])
            if score >= LEAST_SCORE and score > found.get((number, item), (0,))[0]:
                found[number, item] = (score, int(start - low + first), int(start - low + last))
        out: dict[int, list[tuple]] = {}
        for (number, item), (score, first, last) in sorted(found.items()):
            out.setdefault(number, []).append((self.ids[item], score, first, last))
        return out


def _word_counts(docs: DataFrame, text: str, wanted: np.ndarray) -> tuple[dict[int, int], int]:
    """How often each of the wanted words occurs in all texts, and the number of
    all words (as the count of word 0)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members = Members(wanted)
        total, seen = 0, np.zeros(len(members.values), np.int64)
        for batch in batches:
            for _, block in in_blocks(batch["text"].tolist()):
                words, _ = hashed_words(block, WORD_BYTES, LOWER)
                total += len(words)
                seen += np.bincount(members.find(words)[1], minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pd.DataFrame({"word": np.append(members.values[some].view(np.int64), 0),
                            "n": np.append(seen[some], total)})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # the benchmark block's words at most
    counts = {r["word"] % (1 << 64): r["n"] for r in rows}
    return counts, counts.pop(0, 0)


def find_test_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "leaks") -> DataFrame:
    """Add to each row the array ``out`` of test items in its text: item_id,
    score (share of a full match, at least 0.5) and first and last word.

    ``benchmark`` has item_id and text.  Items of fewer than three words and
    those without an id match nothing; NULL texts hold nothing.  Rows and other
    columns are kept as they are.
    """
    blocks = -(-benchmark.count() // ITEMS_AT_ONCE)
    parts = []
    for b in range(blocks):
        rows = (benchmark.where("item_id IS NOT NULL")
                .where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).select("item_id", "text").distinct().collect())
        items = [hashed_words([(r["text"] or "").encode()], WORD_BYTES, LOWER)[0] for r in rows]
        counts, total = _word_counts(docs, text, np.concatenate([*items, np.zeros(0, np.uint64)]))
        seeds = docs.sparkSession.sparkContext.broadcast(Seeds([r["item_id"] for r in rows], items, counts, total))
        parts.append(_search(seeds)(F.col(text)))
    return docs.withColumn(out, F.concat(F.array().cast(FOUND), *parts))


def _search(seeds):
    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, block in in_blocks(texts.tolist()):
                for number, items in seeds.value.search(*hashed_words(block, WORD_BYTES, LOWER)).items():
                    rows[first + number] = [dict(zip(("item_id", "score", "first_word", "last_word"), i))
                                            for i in items]
            yield pd.Series(rows)

    return found


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, one row per such pair, with
    the alignment's score and place."""
    docs = find_test_items(table(spark, folder, "documents").select("doc_id", "text"),
                           table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.inline("leaks"))
