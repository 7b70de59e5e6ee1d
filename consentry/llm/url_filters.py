"""Judge web addresses by glob rules, all rules at once.

Every rule is a glob on the host and one on the path.  The rules are packed
into the bits of a few machine words, one bit for each place in each rule; one
shift and two masks per character of an address then advance all rules
together (Shift-And), for all addresses of a batch at a time.  The first rule
of the list that fits the whole address decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import table

CONTINUATION = range(0x80, 0xC0)  # bytes inside one character


@dataclass(frozen=True)
class UrlRule:
    """A verdict for addresses whose host and path fit two globs.

    ``*`` stands for any characters but ``/``, ``**`` for any at all, ``?`` for
    one character but ``/``; a backslash takes the next character as it is.
    The host comes with a dot before it, so ``*.example.org`` fits example.org
    and all its subdomains.
    """
    host: str
    path: str
    verdict: str
    name: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """The rule for a host with its subdomains and all paths with a common
    start, written as host and path together: ``example.org/es/``."""
    host, slash, path = site.partition("/")
    plain = str.maketrans({c: "\\" + c for c in "*?\\"})
    return UrlRule("*." + host.translate(plain), (slash + path).translate(plain) + "**", verdict, site)


def longest_first(rules: list[UrlRule]) -> list[UrlRule]:
    return sorted(rules, key=lambda r: (-len(r.name or ""), r.name or ""))


class GlobAutomaton:
    """All globs of a list as one automaton whose state is a row of bits."""

    def __init__(self, globs: list[str]):
        takes, stays, begins, self.ends = [], [], [], []
        for glob in globs:
            begins.append(len(takes))
            takes.append(set())
            stays.append(set())
            at = 0
            while at < len(glob):
                if glob.startswith("**", at):
                    stays[-1] |= set(range(256))
                    at += 2
                    continue
                if glob[at] == "*":
                    stays[-1] |= set(range(256)) - {ord("/")}
                elif glob[at] == "?":
                    takes.append(set(range(256)) - {ord("/")} - set(CONTINUATION))
                    stays.append(set(CONTINUATION))
                else:
                    at += glob[at] == "\\" and at + 1 < len(glob)
                    for byte in glob[at].encode():
                        takes.append({byte})
                        stays.append(set())
                at += 1
            self.ends.append(len(takes) - 1)
        self.words = len(takes) // 64 + 1
        self.takes = self._masks(takes)
        self.stays = self._masks(stays)
        self.begin, self.end = self._bits(begins), self._bits(self.ends)

    def _bits(self, places: list[int]) -> np.ndarray:
        bits = np.zeros(self.words * 64, np.uint8)
        bits[places] = 1
        return np.packbits(bits, bitorder="little").view("<u8")

    def _masks(self, sets: list[set[int]]) -> np.ndarray:
        """For each byte, the places whose set holds it."""
        return np.stack([self._bits([i for i, s in enumerate(sets) if byte in s]) for byte in range(256)])

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """For each text the number of the first glob that fits it whole, or -1."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        state = np.tile(self.begin, (len(texts), 1))
        for at in range(int(sizes[0]) if len(sizes) else 0):
            going = np.searchsorted(-sizes, -at, side="left")  # texts longer than this
            now, byte = state[:going], data[starts[:going] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:going] = moved & self.takes[byte] | now & self.stays[byte]
        hits = state & self.end
        word = (hits != 0).argmax(axis=1)
        lowest = hits[np.arange(len(texts)), word]
        lowest &= ~lowest + np.uint64(1)
        place = word * 64 + np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64)
        found = np.full(len(texts), -1)
        found[order] = np.where(lowest > 0, np.searchsorted(self.ends, place), -1)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case, with any port) and the path of an address;
    both are empty for NULL and for text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substring(url, F.length(rest) + 4, F.length(url)), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), letters, letters.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judged(url: Column, rules: list[UrlRule], otherwise: str = "allow") -> Column:
    """A struct of host, path, name of the rule that decides, and verdict.

    Rules count in the order of the list.  Where none fits, the rule is NULL and
    the verdict ``otherwise``; so it is for NULL and for text that is no address.
    """
    automaton = GlobAutomaton([f"{r.host}/{r.path}" for r in rules])
    names = np.array([*(r.name for r in rules), None], object)
    verdicts = np.array([*(r.verdict for r in rules), otherwise], object)

    @F.pandas_udf("rule string, verdict string")
    def decided(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = automaton.first_match([f".{h}/{p}".encode() for h, p in zip(hosts, paths)])
            yield pd.DataFrame({"rule": names[found], "verdict": verdicts[found]})

    host, path = host_and_path(url)
    decision = decided(host, path)
    return F.struct(host.alias("host"), path.alias("path"), decision["rule"].alias("rule"),
                    decision["verdict"].alias("verdict"))


SITES = longest_first([
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
])

# Hosts that sell or farm links by their own names, and files that hold no text.
JUNK = [
    *(UrlRule(f"*{word}*", "**", "block") for word in ("spam", "pills", "casino", "jackpot", "-bets", "cheap-")),
    *(UrlRule("*", f"**.{kind}", "block") for kind in ("jpg", "png", "gif", "mp4", "zip", "exe", "css", "js")),
]


def url_verdicts(spark, folder: str) -> DataFrame:
    """Host, path and verdict of every page's address: site rules first, the
    longest that fits, then the globs for junk."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", judged(F.col("url"), SITES + JUNK).alias("_")).select("page_id", "_.*")
