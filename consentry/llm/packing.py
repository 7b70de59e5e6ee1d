"""Pack tokenized documents into training sequences of a fixed length.

Every document is tokenized whole and ended by a separator.  Only documents
longer than a sequence are cut.  The pieces are then packed so that few tokens
of room are lost: bins are filled greedily with the largest piece that fits,
then the smallest piece of a bin gives way to two waiting pieces where those
fill its place and the gap more tightly.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from consentry.llm.storage import in_small_batches, stored, table

SEQUENCE_TOKENS = 4096
SEPARATOR = 1
VOCABULARY = "word_bpe_49k.json"
SEQUENCES_TOGETHER = 4096
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 1000
LAST_SIGNS = r"(\pL)([!-/:-@\[-`{-~]+)(\s|$)"

PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


class WordTokenizer:
    """Token ids of whole texts for tokenizers that never join characters over
    white space nor letters with signs, and read A-Z like a-z; so the ids of a
    text are those of its words in a row.

    Distinct words are tokenized once and remembered.  When ``REMEMBERED_WORDS``
    are held, they become the older half of the memory, from which words that
    still occur are taken over; the others are forgotten with the next half.
    With ``plain`` the names of special tokens inside texts count as text.
    """

    def __init__(self, path: str, plain: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each distinct word as little-endian unsigned 32-bit numbers."""
        if len(self.ids) + len(words) > REMEMBERED_WORDS:
            self.older, self.ids = self.ids, {}
        found = list(map(self.ids.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        missing = []
        for i in new:
            found[i] = self.older.get(words[i])
            if found[i] is None:
                missing.append(i)
        for at in range(0, len(missing), WORDS_AT_ONCE):
            some = missing[at:at + WORDS_AT_ONCE]
            made = self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)
            for i, e in zip(some, made):
                found[i] = array("I", e.ids).tobytes()
        self.ids.update((words[i], found[i]) for i in new)
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text ended by a separator, and how
        many each text has."""
        texts = texts.fill_null("")
        # Fewer distinct words: signs apart from letters, A-Z lowered.  Texts that may
        # name special tokens stay as they are.
        parted = pc.ascii_lower(pc.replace_substring_regex(texts, LAST_SIGNS, r"\1 \2\3"))
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, parted))
        coded = words.flatten().dictionary_encode()
        ids = [*self.ids_of_words(coded.dictionary.to_pylist()), array("I", [SEPARATOR]).tobytes()]
        ends = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
        codes = np.insert(coded.indices.to_numpy(zero_copy_only=False), ends, len(ids) - 1)
        after = np.fromiter(map(len, ids), np.int64, len(ids))[codes].cumsum() // 4
        out = np.frombuffer(b"".join(np.array(ids, object)[codes].tolist()), np.int32)
        return out, np.diff(after[ends + np.arange(len(ends))], prepend=0)


_open: dict[tuple[str, bool], WordTokenizer] = {}


def _tokenizer(path: str, plain: bool) -> WordTokenizer:
    """One tokenizer per worker process, whose memory outlives a task."""
    if (path, plain) not in _open:
        _open[path, plain] = WordTokenizer(path, plain)
    return _open[path, plain]


def tokenized_pieces(docs: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS,
                     key: str = "doc_id", text: str = "text", plain: bool = True) -> DataFrame:
    """One row per piece: its document, number, first token, length and token
    ids.  A NULL or empty text is one piece, the separator.  With ``plain`` a
    text cannot bring about special tokens by naming them."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _tokenizer(vocabulary, plain)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = tokenize(batch.column("text"))
            many = -(-sizes // room)
            doc = np.repeat(np.arange(len(sizes)), many)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
            length = np.minimum(sizes[doc] - piece * room, room)
            cuts = np.append(0, np.cumsum(length)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * room),
                 pa.array(length), pa.ListArray.from_arrays(cuts, pa.array(ids))],
                names=["doc_id", "piece", "start", "length", "ids"])

    texts = in_small_batches(docs).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return texts.mapInArrow(pieces, PIECES)


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece (lengths 1 to ``room``)."""
    order = np.argsort(lengths, kind="stable")
    waiting: dict[int, list[int]] = {}
    for i in order[::-1].tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    sizes = sorted(waiting)  # lengths that still have a piece

    def take(size: int) -> int:
        piece = waiting[size].pop()
        if not waiting[size]:
            del waiting[size]
            del sizes[bisect_right(sizes, size) - 1]
        return piece

    def give_back(piece: int) -> None:
        size = int(lengths[piece])
        if size not in waiting:
            waiting[size] = []
            sizes.insert(bisect_right(sizes, size), size)
        waiting[size].append(piece)

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while sizes:
        held, gap = [], room
        while sizes and sizes[0] <= gap:
            size = sizes[bisect_right(sizes, gap) - 1]
            held.append(take(size))
            gap -= size
        if gap and sizes or gap and len(held) > 1:
            least = int(lengths[held[-1]])
            pair = _closest_pair(sizes, waiting, least + gap)
            if pair and sum(pair) > least:
                give_back(held.pop())
                held += [take(pair[0]), take(pair[1])]
        at = 0
        for piece in held:
            bins[piece], offsets[piece] = number, at
            at += int(lengths[piece])
        number += 1
    return bins, offsets


def _closest_pair(sizes: list[int], waiting: dict[int, list[int]], room: int) -> tuple[int, int] | None:
    """Two waiting lengths with the largest sum of at most ``room``."""
    best, pair = 0, None
    low, high = 0, bisect_right(sizes, room) - 1
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > room or low == high and len(waiting[sizes[low]]) < 2:
            high -= 1
            continue
        if total > best:
            best, pair = total, (sizes[low], sizes[high])
            if total == room:
                break
        low += 1
    return pair


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS, together: int = SEQUENCES_TOGETHER) -> DataFrame:
    """Add sequence_id and offset to pieces (``PIECES`` columns).

    Pieces are dealt at random into groups that fill about ``together``
    sequences each and are packed one group per task, so a task's memory is
    bounded however large the corpus; each group loses at most about one
    sequence against packing all at once.  Only lengths go into the groups; the
    places found are joined back to the pieces.
    """
    pieces = stored(pieces.withColumns({"_row": F.monotonically_increasing_id(), "_deal": F.rand(7)}), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (room * together)))

    def packed(batch: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(batch["length"].to_numpy(), room)
        sequences = bins + batch["group"].to_numpy().astype(np.int64) * 2 ** 32
        return pd.DataFrame({"_row": batch["_row"], "offset": offsets, "sequence_id": sequences})

    dealt = pieces.select("_row", "length", F.floor(F.col("_deal") * groups).cast("int").alias("group"))
    places = dealt.groupBy("group").applyInPandas(packed, "_row long, offset long, sequence_id long")
    return pieces.drop("_deal").join(places, "_row").drop("_row")


def pack_documents(docs: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS, key: str = "doc_id",
                   text: str = "text", plain: bool = True) -> DataFrame:
    """Tokenize and pack ``docs``; one row per piece with its token ids and its
    place.  The ids of a sequence's pieces by offset are the sequence.  Repeated rows are packed
    as often as they occur, rows without a key too; no rows give no sequences.
    Names of special tokens inside texts stay text unless ``plain`` is false."""
    return pack(tokenized_pieces(docs, vocabulary, room, key, text, plain), room)


def _crc32(ids: Column) -> Column:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    @F.pandas_udf("long")
    def of(pieces: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(p.astype("<i4").tobytes()) for p in pieces], dtype="int64")

    return of(ids)


def pack_corpus(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens, with a
    checksum of its ids, as the tokenizer gives them, in their stead.  The vocabulary file defaults to the one
    in the folder TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_documents(table(spark, folder, "documents"), path, plain=False)
    return packed.select("doc_id", "piece", "start", "length", _crc32(F.col("ids")).alias("ids_crc32"),
                         "offset", "sequence_id")
