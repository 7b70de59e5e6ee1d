"""Test items planted into made-up texts, whole and edited."""

from __future__ import annotations

import random

import numpy as np

from consentry.llm.decontamination import Seeds, find_test_items


def test_copies_are_found_and_clean_texts_are_not(spark, documents):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8))) for _ in range(2000)]

    def prose(n):
        return [rng.choice(vocabulary[:20]) if rng.random() < 0.4 else rng.choice(vocabulary) for _ in range(n)]

    def edited(words):
        out = []
        for w in words:
            r = rng.random()
            out += [] if r < 0.05 else [w, rng.choice(vocabulary)] if r < 0.1 else \
                [rng.choice(vocabulary)] if r < 0.2 else [w]
        return out

    items = [prose(rng.randint(16, 60)) for _ in range(30)]
    texts, want = [None, "", "one two"], {}
    for i, item in enumerate(items):
        for copy in (item, edited(item), [w.replace("a", "A") for w in item]):
            before = rng.randint(0, 300)
            want[len(texts)] = (i, before)
            texts.append(" ".join(prose(before) + copy + prose(rng.randint(0, 300))))
    clean = range(len(texts), len(texts) + 60)
    texts += [" ".join(prose(400)) for _ in clean]
    texts.append(" ".join(prose(20000) + items[3] + prose(9000) + items[5]))
    benchmark = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "a b"), (None, "x y z")],
                                      "item_id long, text string")
    got = {r["doc_id"]: r["leaks"] for r in find_test_items(documents(texts), benchmark).collect()}
    assert not any(got[i] for i in [0, 1, 2, *clean])
    found = {i: [leak["item_id"] for leak in got[i]] == [item] for i, (item, _) in want.items()}
    assert sum(found.values()) >= len(want) - 2
    exact = [i for i in want if (i - 3) % 3 != 1]
    assert all(found[i] and abs(got[i][0]["first_word"] - want[i][1]) <= 2 and got[i][0]["score"] == 1 for i in exact)
    assert [(x["item_id"], x["first_word"]) for x in got[len(texts) - 1]] == [(3, 20000), (5, 29000 + len(items[3]))]
    assert find_test_items(documents([]).limit(0), benchmark).count() == 0
    assert find_test_items(documents(["x"]), benchmark.limit(0)).first()["leaks"] == []


def test_seeds_do_not_depend_on_the_size_of_the_corpus():
    rng = np.random.default_rng(4)
    items = [rng.integers(1, 400, 40).astype(np.uint64) for _ in range(5)]
    counts = {w: int(rng.integers(1, 9000)) for w in range(1, 400)}
    total = sum(counts.values())
    small, large = (Seeds([*range(5)], items, {w: n * k for w, n in counts.items()}, total * k) for k in (1000, 10**9))
    assert small.runs.tolist() == large.runs.tolist() and len(small.runs) > 40
