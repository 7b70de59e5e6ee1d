"""Rules that tell prose from junk, with a second look at documents of bad hosts.

Each text is measured once.  A text fails the firm rules when it is too short or
mostly repeats itself.  Beyond them, a text's own marks and its host decide
together.  A text full of signs such as # and | is junk wherever it stands.
Weaker marks (a good many signs, repeated lines, words of unlikely length) are
common in good texts too, so they count only where the host fails the rules
clearly more often than hosts usually do, or mostly.  Hosts with few documents
say little about themselves, so their failure rate is drawn towards that of all
hosts by a beta prior fitted to the hosts' own rates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import in_small_batches, stored, table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
BAD_HOST_RATE = 0.5
BAD_HOST_ODDS = 2
BAD_HOST_DEVIATIONS = 2

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SIGNS = b"#*$%&|<>"


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, signs, repeated lines, and words inside
    three-word windows that occur more than once.  Words are split at ASCII
    white space; a NULL text has none."""
    raw = (text or "").encode()
    words = raw.split()
    letters = b"".join(words)
    chars = len(letters) if letters.isascii() else len(letters.decode())
    signs = len(raw) - len(raw.translate(None, SIGNS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(words), chars, signs, len(lines) - len(set(lines)), _repeated(words)


def _repeated(words: list[bytes]) -> int:
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    numbers: dict[tuple, int] = {}
    which = np.fromiter((numbers.setdefault(w, len(numbers)) for w in windows), np.int64, len(windows))
    twice = np.bincount(which)[which] > 1
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW_WORDS):
        covered[i:i + len(windows)] |= twice
    return int(covered.sum())


def measured(text: Column) -> Column:
    """The measures of a text column as a struct."""
    @F.pandas_udf(MEASURES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], dtype="int64",
                               columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    # Spark then measures each text once, not again for every condition on the measures.
    return of.asNondeterministic()(text)


def _firm(m: str) -> Column:
    return ((F.col(f"{m}.n_words") < LEAST_WORDS)
            | (100 * F.col(f"{m}.n_repeat_words") > MOST_REPEATED_PERCENT * F.col(f"{m}.n_words")))


def _strong(m: str) -> Column:
    """More than one sign per ten letters, about one in every second word."""
    return 10 * F.col(f"{m}.n_symbols") > F.col(f"{m}.word_chars")


def _weak(m: str) -> Column:
    """More than one sign per twenty letters, words of unlikely length, or many repeated lines."""
    letters, words = F.col(f"{m}.word_chars"), F.col(f"{m}.n_words")
    return ((20 * F.col(f"{m}.n_symbols") > letters) | (letters < 3 * words) | (letters > 12 * words)
            | (5 * F.col(f"{m}.n_dup_lines") > words))


def bad_hosts(judged: DataFrame, most: float = BAD_HOST_RATE) -> DataFrame:
    """Hosts (column host) that fail clearly more often than all hosts together,
    or whose shrunk rate of failed documents exceeds ``most``.

    Clearly means that the odds of failing are over ``BAD_HOST_ODDS`` times those
    of all documents even at ``BAD_HOST_DEVIATIONS`` standard deviations below
    the shrunk rate, so neither chance nor a slight difference makes a bad host.
    ``judged`` has a host and a boolean ``failed`` per document.  The prior is
    fitted by moments: hosts that differ little give a strong prior, hosts that
    differ much a weak one of at least one document.
    """
    hosts = stored(judged.groupBy("host").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                              F.count_if("failed").cast("double").alias("bad")), "hosts")
    rate = F.col("bad") / F.col("n")
    mean, spread, noise = hosts.agg(F.sum("bad") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if mean is None:
        return hosts.select("host")
    even = mean * (1 - mean)
    between = max(spread - even * noise, 1e-6)
    strength = max(even / between - 1, 1.0)
    shrunk = (F.col("bad") + strength * mean) / (F.col("n") + strength)
    low = shrunk - BAD_HOST_DEVIATIONS * F.sqrt(shrunk * (1 - shrunk) / (F.col("n") + strength + 1))
    clearly = low * (1 - mean) > BAD_HOST_ODDS * mean * (1 - low)
    return hosts.where(clearly | (shrunk > most)).select("host")


def judge(seen: DataFrame, host: str = "source") -> DataFrame:
    """Add the booleans ``base_failed`` and ``kept`` to rows that carry their
    measures in the struct ``quality`` (see ``apply_quality_rules``).  The rows
    are read twice: first for the hosts, then for the verdicts."""
    judged = seen.select(F.col(host).alias("host"), (_firm("quality") | _weak("quality")).alias("failed"))
    bad = stored(bad_hosts(judged), "bad-hosts").select(F.col("host").alias("_bad_host"), F.lit(True).alias("_bad"))
    return (seen.join(bad, F.col(host).eqNullSafe(F.col("_bad_host")), "left")
            .withColumn("base_failed", _firm("quality"))
            .withColumn("kept", ~(F.col("base_failed") | _strong("quality")
                                  | (F.coalesce("_bad", F.lit(False)) & _weak("quality"))))
            .drop("_bad_host", "_bad"))


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Add to each row the struct ``quality`` (the measures) and the booleans
    ``base_failed`` and ``kept``.

    A row that passes the firm rules is still not kept if its text is full of
    signs, or if it shows a weaker mark and its host is bad.  Rows without a host form one host of their
    own.  Repeated rows are judged alike; an empty table stays empty.
    """
    return judge(in_small_batches(docs).withColumn("quality", measured(F.col(text))), host)


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = in_small_batches(table(spark, folder, "documents")).select(
        "doc_id", "source", measured(F.col("text")).alias("quality"))
    return judge(stored(docs, "measures")).select("doc_id", "quality.*", "base_failed", "kept")
