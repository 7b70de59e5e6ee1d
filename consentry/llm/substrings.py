"""Remove long strings that occur more than once anywhere in a corpus.

Every string of ``size`` bytes that also starts elsewhere is removed, exactly as
a suffix array of the whole corpus would show it, without sorting all suffixes
at once or holding the corpus in one place:

1. A difference cover picks 12 of every 133 positions of each text so that any
   two equal strings of ``size`` bytes hold a pair of picked positions at equal
   distance from their starts.  The short strings at picked positions are ranked
   first, bucket by bucket.  Where none of them occurs twice, no long string can.
2. Only suffixes near a repeated sample can tie over ``size`` bytes.  They are
   dealt into buckets, and each bucket is sorted on its own.  The least run of
   ``ANCHOR`` bytes in a string names its bucket: equal strings meet, and
   neighbours in a text mostly stay together.

Strings are compared by 64-bit hashes; samples, which only say where to look,
make do with four bytes.  A task holds one bucket, whose number grows with the
corpus.  Copies that lie together are settled there and sent on
once, so a passage that a third of all texts share does not fill a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import in_small_batches, stored, table
from consentry.llm.words import mixed

SIZE = 200
# Every number from 0 to 132 is a difference of two of these, modulo 133.
COVER, PERIOD = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109]), 133
SAMPLED_BYTES_PER_BUCKET, BYTES_PER_BUCKET = 24 << 20, 6 << 20
BYTES_AT_ONCE, BYTES_SENT = 16 << 20, 4 << 20
PIECE = 1 << 18
ANCHOR = 16

DEALT = "bucket int, texts binary, counts binary, starts binary, hashes binary"
REPEATED = "text_key long, starts binary"
RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"

_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)]), dtype=np.uint64)


class Hasher:
    """Hashes of strings of one length that start at given places of a text."""

    def __init__(self, length: int):
        self.length = length
        self.up = _powers(_BASE, PIECE + length)
        self.down = _powers(pow(_BASE, -1, 1 << 64), PIECE)

    def __call__(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = []
        for first in range(0, len(raw), PIECE):
            low, high = np.searchsorted(starts, [first, first + PIECE])
            if low < high:
                part = _LETTERS[raw[first:first + PIECE + self.length]]
                sums = np.concatenate([[np.uint64(0)], np.cumsum(part * self.up[:len(part)], dtype=np.uint64)])
                at = starts[low:high] - first
                out.append(mixed((sums[at + self.length] - sums[at]) * self.down[at]))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:count], up[width - 1:width - 1 + count])


def _sampled(size: int, count: int) -> np.ndarray:
    """The cover's positions among the first ``count``."""
    periods = np.arange(-(-count // PERIOD)) * PERIOD
    places = (periods[:, None] + COVER).ravel()
    return places[:np.searchsorted(places, count)]


def _sample_places(numbers: np.ndarray) -> np.ndarray:
    """Places of the cover's positions with these numbers."""
    return numbers // len(COVER) * PERIOD + COVER[numbers % len(COVER)]


def _planes(values: np.ndarray, first: int = 0, last: int = 8) -> bytes:
    """Bytes ``first`` to ``last`` of 64-bit numbers, all of one weight together,
    which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, first:last].T).tobytes()


def _from_planes(data: bytes | pa.Buffer, count: int, kind: type) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    out[:, :len(data) // max(count, 1)] = np.frombuffer(data, np.uint8).reshape(-1, count).T
    return out.view(kind).ravel()


def _pack(starts: np.ndarray) -> bytes:
    steps = np.diff(starts, prepend=0)
    width = np.min_scalar_type(int(steps.max())).itemsize
    return bytes([width]) + steps.astype(f"<u{width}").tobytes()


def _unpack(packed) -> np.ndarray:
    """The distinct starts of several packed lists, in order."""
    lists = [np.cumsum(np.frombuffer(p, f"<u{p[0]}", offset=1), dtype=np.int64) for p in packed]
    return np.unique(np.concatenate(lists))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """The parts in one array; the list is emptied, so that nothing is held twice."""
    whole = np.concatenate(parts)
    parts.clear()
    return whole


def _deal(keys: list[int], starts: list[np.ndarray], hashes: list[np.ndarray], homes: list[np.ndarray],
          lowest: int) -> Iterator[tuple]:
    """Rows of ``DEALT`` for some texts: each distinct string once for its bucket,
    with its hash from byte ``lowest`` on, and strings that already repeat among
    the texts, marked by missing hashes.

    Equal strings have one bucket, so each bucket is settled by itself.  No row
    holds more than ``PIECE`` strings, since rows are copied whole several times."""
    names = np.array(keys, np.int64)
    text = np.repeat(np.arange(len(keys), dtype=np.int32), [len(s) for s in starts])
    start, value, bucket = _joined(starts), _joined(hashes), _joined(homes)
    order = np.argsort(bucket, kind="stable").astype(np.int32)
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    repeated = np.zeros(len(value), bool)

    def rows(strings: np.ndarray, home: int | None = None) -> Iterator[tuple]:
        for low in range(0, len(strings), PIECE):
            some = strings[low:low + PIECE]
            texts, counts = np.unique(text[some], return_counts=True)
            steps = np.diff(start[some], prepend=0).astype(np.int64)
            firsts = np.cumsum(counts) - counts
            steps[firsts] = start[some[firsts]]  # each text counts from its own beginning
            packed = names[texts].tobytes(), counts.astype(np.int64).tobytes(), _planes(steps)
            if home is None:  # settled, so any bucket will do
                yield int(bucket[value[some[0]] % np.uint64(len(bucket))]), *packed, None
            else:
                yield home, *packed, _planes(value[some], lowest, lowest + 4 if lowest else 8)

    for low, high in zip(cuts[:-1], cuts[1:]):
        some = order[low:high]
        ranks = np.argsort(value[some], kind="stable")
        ranked = value[some[ranks]]
        equal = ranked[1:] == ranked[:-1]
        first = np.ones(len(some), bool)
        first[ranks[1:][equal]] = False
        repeated[some[ranks[1:][equal]]] = repeated[some[ranks[:-1][equal]]] = True
        yield from rows(some[first], int(bucket[low]))
    yield from rows(np.flatnonzero(repeated))


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """Rows of ``DEALT`` in tables of a few MB."""
    names = [c.split()[0] for c in DEALT.split(", ")]
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += sum(len(c) for c in row[1:] if c is not None)
        if held > BYTES_SENT:
            yield pd.DataFrame(some, columns=names)
            some, held = [], 0
    if some:
        yield pd.DataFrame(some, columns=names)


def _repeats(bucket: pa.Table) -> pa.Table:
    """Sort one bucket; the starts, text by text, of strings that occur twice.

    Only the sorted hashes are held beside the bucket, which is read in place."""
    columns = [[v.as_buffer() for v in bucket[c]] for c in ("texts", "counts", "starts", "hashes")]
    sizes = [int(np.frombuffer(c, np.int64).sum()) for c in columns[1]]
    ranked = np.empty(sum(n for n, h in zip(sizes, columns[3]) if h is not None), np.uint64)
    done = 0
    for size, hashes in zip(sizes, columns[3]):
        if hashes is not None:
            ranked[done:done + size] = _from_planes(hashes, size, np.uint64)
            done += size
    ranked.sort()
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    del ranked
    keys, found = [], []
    for texts, counts, starts, hashes, size in zip(*columns, sizes):
        names, counts = np.frombuffer(texts, np.int64), np.frombuffer(counts, np.int64)
        steps = _from_planes(starts, size, np.int64)
        start, firsts = np.cumsum(steps), np.cumsum(counts) - counts
        start -= np.repeat(start[firsts] - steps[firsts], counts)
        if hashes is None:
            some = np.ones(len(start), bool)
        elif len(twice):
            value = _from_planes(hashes, size, np.uint64)
            place = np.searchsorted(twice, value)
            some = twice[np.minimum(place, len(twice) - 1)] == value
        else:
            continue
        text = np.repeat(np.arange(len(names)), counts)[some]
        start = start[some]
        cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1)) if len(text) else []
        for low, high in zip(cuts[:-1], cuts[1:]):
            keys.append(names[text[low]])
            found.append(_pack(start[low:high]))
    return pa.table({"text_key": pa.array(keys, pa.int64()), "starts": pa.array(found, pa.binary())})


def _packed_text(text: Column) -> Column:
    """Texts as compressed UTF-8, for the one time they move."""
    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packer = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            yield pd.Series([packer.compress((t or "").encode()) for t in texts], dtype=object)

    return pack(text)


def _bytes(text: str | bytes | None) -> bytes:
    return zstandard.decompress(text) if isinstance(text, bytes) else (text or "").encode()


def _dealing(length: int, size: int, buckets: int):
    """Deals the strings of ``length`` bytes at picked starts: the cover's, or
    those near the repeated samples that a column ``near`` numbers."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = Hasher(length)
        runs = Hasher(ANCHOR)
        keys, starts, hashes, homes, held, lowest = [], [], [], [], 0, 3
        for batch in batches:
            near = [None] * len(batch)
            if "near" in batch:
                near, lowest = batch["near"], 0
            for key, text, around in zip(batch["text_key"], batch["text"], near):
                raw = np.frombuffer(_bytes(text), np.uint8)
                count = len(raw) - size + 1
                if count < 1:
                    continue
                if around is None:
                    some = _sampled(size, len(raw) - length + 1)
                else:
                    change = np.zeros(len(raw) + 1, np.int32)
                    places = _sample_places(_unpack(around))
                    np.add.at(change, np.maximum(places - PERIOD + 1, 0), 1)
                    np.add.at(change, places + 1, -1)
                    some = np.flatnonzero(np.cumsum(change[:count]))
                if not len(some):
                    continue
                keys.append(key)
                starts.append((np.arange(len(some)) if around is None else some).astype(np.int32))
                hashes.append(hashed(raw, some))
                every = runs(raw, np.arange(len(raw) - ANCHOR + 1))
                anchors = mixed(_least_within(every, length - ANCHOR + 1)[some])
                homes.append((((anchors >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32))
                held += 8 * len(some)
                if held > BYTES_AT_ONCE:
                    yield from _frames(_deal(keys, starts, hashes, homes, lowest))
                    keys, held = [], 0
        if keys:
            yield from _frames(_deal(keys, starts, hashes, homes, lowest))

    return deal


def _without(size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"], batch["text"], batch["repeats"]):
                raw = _bytes(text)
                if found is None:
                    rows.append((doc, len(raw), [], raw))
                    continue
                starts = _unpack(found)
                apart = np.flatnonzero(np.diff(starts) > size)
                low, high = starts[np.append(0, apart + 1)], starts[np.append(apart, len(starts) - 1)] + size
                kept = b"".join(raw[a:b] for a, b in zip([0, *high], [*low, len(raw)]))
                rows.append((doc, len(raw), [{"start": int(a), "end": int(b)} for a, b in zip(low, high)], kept))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])
            yield out.assign(doc_id=pd.array([None if d is None else int(d) for d in out["doc_id"]], "Int64"))

    return cut


def remove_repeats(docs: DataFrame, size: int = SIZE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, the text's length in UTF-8 bytes, the
    spans removed and the bytes kept.

    A byte goes if a string of ``size`` bytes (141 or more) covers it that also
    starts anywhere else, in the same text included.  Strings do not cross texts.
    NULL and shorter texts lose nothing; of repeated rows, all copies go.
    """
    if size < PERIOD + 8:
        raise ValueError(f"strings must have at least {PERIOD + 8} bytes")
    total = in_small_batches(docs).agg(F.sum(F.octet_length(text))).first()[0] or 0
    text_key = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key")
    # Both joins below read one shuffle of these rows.
    keyed = docs.select(text_key, F.col(key).cast("string").alias("doc_id"), _packed_text(F.col(text)).alias("text"))

    def repeats(rows: DataFrame, length: int, buckets: int) -> DataFrame:
        return (rows.mapInPandas(_dealing(length, size, buckets), DEALT)
                .groupBy("bucket").applyInArrow(_repeats, REPEATED)
                .groupBy("text_key").agg(F.collect_set("starts").alias("found")))

    samples = repeats(docs.select(text_key, F.col(text).alias("text")), size - PERIOD + 1, 1 + total // SAMPLED_BYTES_PER_BUCKET)
    near = keyed.join(stored(samples.withColumnRenamed("found", "near"), "near"), "text_key")
    found = repeats(near, size, 1 + total // BYTES_PER_BUCKET)
    return keyed.join(found.withColumnRenamed("found", "repeats"), "text_key", "left").mapInPandas(_without(size), RESULT)


def repeated_text(spark, folder: str) -> DataFrame:
    """How much of every document repeats other text, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
