"""Packing: no overlaps or gaps, ids as the tokenizer gives them, tight bins."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from consentry.llm.packing import VOCABULARY, best_two_fit, pack_corpus, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)


@pytest.mark.parametrize("seed", range(4))
def test_bins_are_gapless_and_nearly_full(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 3000).astype(np.int64) + 1, 4096)
    bins, offsets = best_two_fit(lengths, 4096)
    for b in np.unique(bins):
        order = np.argsort(offsets[bins == b])
        size = lengths[bins == b][order]
        assert (offsets[bins == b][order] == np.cumsum(size) - size).all() and size.sum() <= 4096
    assert len(np.unique(bins)) <= -(-lengths.sum() // 4096) + 2


def test_best_two_fit_swaps_the_smallest_piece():
    # Greedy fills 6 + 3; then 2 + 2 take the place of 3 and leave no gap.
    bins, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 0]


def test_pieces_carry_the_tokenizers_ids(documents):
    rng = random.Random(1)
    texts = [None, "", "It's A test,it's... don't! é É ½ ②  x y <|endoftext|>", "Σας ΣΑΣ İx",
             " ".join(rng.choice(["alpha", "beta,", "Gamma.", "x1y", "été", "\n", "'re", "5%"])
                      for _ in range(9000)), "same", "same"]
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    got = pack_documents(documents(texts), PATH).collect()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["piece"])
        parts = [ids[a:a + 4096] for a in range(0, len(ids), 4096)]
        assert [(r["piece"], r["start"], r["length"], r["ids"]) for r in mine] == \
            [(n, 4096 * n, len(p), p.tolist()) for n, p in enumerate(parts)]
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


def test_rows_without_keys_and_empty_tables(documents):
    assert pack_documents(documents([(None, "a"), (3, "a"), (3, "a")]), PATH).count() == 3
    assert pack_documents(documents([]).limit(0), PATH).count() == 0


def test_checksums_of_a_stored_corpus_are_those_of_the_ids(spark, small):
    got = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in pack_corpus(spark, small, PATH).collect()}
    ids = pack_documents(spark.read.parquet(f"{small}/documents.parquet"), PATH).collect()
    assert got == {(r["doc_id"], r["piece"]): zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in ids}


def test_special_tokens_in_texts_count_as_the_caller_says(documents):
    texts = ["a <|endoftext|> b", "END<|endoftext|>. <|ENDOFTEXT|>!", "it's <| a |> test..."]
    plain = Tokenizer.from_file(PATH)
    for escaped in (False, True):
        plain.encode_special_tokens = escaped
        rows = pack_documents(documents(texts), PATH, plain=escaped).collect()
        want = {i: [*plain.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
        assert {r["doc_id"]: r["ids"] for r in rows} == want
        assert (49407 in want[0]) != escaped
