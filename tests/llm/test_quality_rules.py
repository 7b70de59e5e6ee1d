"""Quality measures against plain counting; hosts by example."""

from __future__ import annotations

import random
import re
from collections import Counter

from consentry.llm.quality_rules import apply_quality_rules

RNG = random.Random(2)
PROSE = [" ".join("".join(RNG.choices("abcdefghij", k=RNG.randint(2, 9))) for _ in range(90)) for _ in range(40)]
TEXTS = [None, "", " \n\t", "a b c a b c a", "é😀 x y # <b> |", "one\n two\none\n\n one\n", "to be " * 60,
         PROSE[0] + " " + PROSE[0], "word " * 30000, *PROSE[:3]]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def rows(spark, texts, host="h"):
    return spark.createDataFrame([(i, t, host) for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_measures_match_plain_counting(spark):
    for r in apply_quality_rules(rows(spark, TEXTS)).collect():
        want = expected(TEXTS[r["doc_id"]])
        assert tuple(r["quality"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r["kept"] == (not r["base_failed"])


def dropped(docs):
    return {(r["source"], r["doc_id"]) for r in apply_quality_rules(docs).collect() if not r["kept"]}


def with_signs(text, every):
    """The text with a made-up run of signs after every so many words."""
    return " ".join(w + "###" * (i % every == 0) for i, w in enumerate(text.split()))


def test_texts_full_of_signs_go_at_any_host_and_good_texts_stay(spark):
    signs = [with_signs(t, 1) for t in PROSE]
    bad = rows(spark, signs + PROSE[:5], "bad")
    good = rows(spark, PROSE + signs[:1], None)
    assert dropped(bad.unionAll(good)) == {("bad", i) for i in range(len(signs))} | {(None, len(PROSE))}
    assert apply_quality_rules(rows(spark, ["x"]).limit(0)).count() == 0


def test_weaker_marks_count_only_at_hosts_clearly_worse_than_others(spark):
    doubtful = [with_signs(t, 7) for t in PROSE]
    docs = rows(spark, doubtful[:16] + PROSE[16:], "worse")  # fails at 40%
    for host in "abcdefgh":
        docs = docs.unionAll(rows(spark, doubtful[:1] + PROSE[1:], host))
    assert dropped(docs) == {("worse", i) for i in range(16)}


def test_weaker_marks_count_at_hosts_that_mostly_fail(spark):
    doubtful = [with_signs(t, 7) for t in PROSE]
    docs = rows(spark, doubtful[:36] + PROSE[36:], "a").unionAll(rows(spark, doubtful[:36] + PROSE[36:], "b"))
    assert dropped(docs) == {(host, i) for host in "ab" for i in range(36)}
