"""Globs on addresses, held against regular expressions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from consentry.llm.url_filters import JUNK, SITES, GlobAutomaton, judged, site_rule


def as_regex(glob: str) -> re.Pattern:
    out, at = "", 0
    while at < len(glob):
        if glob.startswith("**", at):
            out, at = out + ".*", at + 2
        elif glob[at] == "\\" and at + 1 < len(glob):
            out, at = out + re.escape(glob[at + 1]), at + 2
        else:
            out, at = out + {"*": "[^/]*", "?": "[^/]"}.get(glob[at], re.escape(glob[at])), at + 1
    return re.compile(out, re.DOTALL)


def test_first_match_equals_regular_expressions():
    rng = random.Random(3)
    for _ in range(60):
        globs = ["".join(rng.choices("ab/é*?", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 40))]
        texts = ["".join(rng.choices("ab/é\n", k=rng.randint(0, 12))) for _ in range(80)]
        patterns = [as_regex(g) for g in globs]
        want = [next((i for i, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts]
        assert GlobAutomaton(globs).first_match([t.encode() for t in texts]).tolist() == want


def test_globs_longer_than_a_machine_word_carry_over():
    long = "x" * 200
    automaton = GlobAutomaton([long + "y", long, "*" + long[:70] + "z"])
    texts = [long, long + "y", "q" + long[:70] + "z", "x", ""]
    assert automaton.first_match([t.encode() for t in texts]).tolist() == [1, 0, 2, -1, -1]
    assert automaton.first_match([]).tolist() == []


def brute(url):
    """Host, path, rule and verdict of an address by plain string work."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in SITES if ("." + host).endswith("." + r.name.split("/")[0])
            and path.startswith(r.name[r.name.index("/"):])]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    junk = any(as_regex(r.host).fullmatch("." + host) and as_regex(r.path).fullmatch(path) for r in JUNK)
    return host, path, None, "block" if junk else "allow"


def test_addresses_equal_plain_string_work(spark):
    # Made-up addresses.
    urls = ["http://a.example.org/es/1", "http://example.org/en/12?x=://y/", "https://Example.ORG/en/2#top",
            "http://badexample.org/es/1", "http://x.com/fr/a", "http://x.com/de/a", "http://x.com/it/org/",
            "http://org/", "http://org", "http://a.org?q=/es/", "ftp://h.net/a.zip", "http://best-casino.net",
            "http://x.net/casino", "no address", "", None, "://", "a://b://c/d", "http://x.net/\nes/",
            "http://ÉX.org/é", "http://x.net/" + "a/" * 20000 + "b.png", "http://x.com/fr/a"]
    rows = spark.createDataFrame([(u, i, "own") for i, u in enumerate(urls)], "url string, n int, verdict string")
    got = rows.select("n", "verdict", judged(F.col("url"), SITES + JUNK).alias("j")).orderBy("n").collect()
    assert [tuple(r["j"]) for r in got] == [brute(u) for u in urls]
    assert {r["verdict"] for r in got} == {"own"}
    assert rows.limit(0).select(judged(F.col("url"), SITES)).count() == 0


def test_signs_in_site_names_are_plain(spark):
    rows = spark.createDataFrame([("http://a.org/x*y",), ("http://a.org/xzy",)], "url string")
    got = rows.select(judged(F.col("url"), [site_rule("a.org/x*y", "block")])["verdict"].alias("v")).collect()
    assert [r["v"] for r in got] == ["block", "allow"]
