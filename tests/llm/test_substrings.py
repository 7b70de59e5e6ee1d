"""Repeated strings against a count of every string of 200 bytes."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd

from consentry.llm import substrings
from consentry.llm.substrings import remove_repeats


def expected(texts, size=200):
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i:i + size] for r in raw for i in range(len(r) - size + 1))
    out = {}
    for n, r in enumerate(raw):
        gone = set()
        for i in range(len(r) - size + 1):
            if count[r[i:i + size]] > 1:
                gone.update(range(i, i + size))
        spans = [i for i in sorted(gone) if i - 1 not in gone]
        out[n] = (len(r), len(spans), bytes(r[i] for i in range(len(r)) if i not in gone))
    return out


def made_up_texts():
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choice("abcdefghij é") for _ in range(n))

    shared = [prose(n) for n in (150, 198, 200, 201, 260, 331, 400, 900)]
    texts = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "ab" * 300, prose(3000)]
    for s in shared:
        texts += [prose(rng.randint(0, 400)) + s + prose(rng.randint(0, 400)) for _ in range(rng.randint(2, 4))]
    return texts + [shared[7] + shared[6] + shared[7], texts[7], texts[7][:1500] + "X" + texts[7][1500:]]


def test_removed_bytes_match_a_count_of_all_strings(documents, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(substrings, "SAMPLED_BYTES_PER_BUCKET", 5000)
    monkeypatch.setattr(substrings, "BYTES_PER_BUCKET", 3000)
    got = remove_repeats(documents(texts).repartition(4)).collect()
    assert {r["doc_id"]: (r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in got} == expected(texts)


def test_long_texts_rows_without_keys_and_empty_tables(documents):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh ") for _ in range(600_000))
    got = remove_repeats(documents([(None, text), (2 ** 60 + 1, text[299_000:300_000]), (3, "x")])).collect()
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in got}
    assert spans == {None: [(299_000, 300_000)], 2 ** 60 + 1: [(0, 1000)], 3: []}
    assert remove_repeats(documents([]).limit(0)).count() == 0


def test_dealing_sends_small_tables_and_holds_little_memory():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 123, 2000, np.uint8).tobytes().decode() for _ in range(8000)]
    docs = pd.DataFrame({"text_key": range(8000), "text": texts})
    batches = (docs[low:low + 1000] for low in range(0, 8000, 1000))
    tracemalloc.start()
    sent = strings = 0
    for table in substrings._dealing(68, 200, 20)(batches):
        sent = max(sent, sum(table[c].map(len).sum() for c in ("texts", "counts", "starts", "hashes")))
        strings += table["hashes"].map(len).sum() // 4
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert strings == 8000 * len(substrings._sampled(200, 2000 - 68 + 1))
    assert sent < 10 << 20
    assert peak < 70 << 20
