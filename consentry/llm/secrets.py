"""Find secrets in texts with Spark expressions only.

Three fixed patterns find assigned passwords and tokens, cloud access keys and
long hex strings.  Beyond them, a battery of randomness tests finds generated
keys that no pattern names: a chi-squared test of how evenly the alphabet is
used, a runs test of how often the kind of character changes, and the serial
correlation of neighbouring characters, each measured against how written
words and identifiers of the same encoding behave.  Long strings give the tests
more power than short ones, and there are far more short ones, so false
discoveries are controlled separately within each band of lengths
(Benjamini-Hochberg on a fixed-size histogram of p-values over the corpus).
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import table

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"

KINDS = ["assign", "access", "hex", "random"]
SPANS = "array<struct<start:int,end:int,rank:int>>"

# Per encoding: alphabet size, then how written identifiers in it behave: the
# chance that two characters are equal, the chance that the kind of character
# (lower, upper, digit, sign) changes from one to the next, and the correlation
# of neighbouring character codes.
ENCODINGS = {
    "hex": (16, 0.20, 0.15, 0.50),
    "base32": (32, 0.08, 0.10, 0.50),
    "lower36": (36, 0.07, 0.12, 0.35),
    "upper36": (36, 0.07, 0.12, 0.25),
    "base64": (64, 0.05, 0.40, 0.25),
}

FALSE_DISCOVERY_RATE = 0.001
BINS_PER_DECADE = 4
LAST_BIN = 80


def _starts(text: Column, pattern: str, found: Column, sizes: Column, least: int,
            rank: int) -> Column:
    """Spans of the matches whose size counts at least ``least``: the pieces
    between matches and the matches themselves add up to the positions."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.zip_with(found, sizes, lambda m, s: F.struct(
            F.length(m).alias("n"), F.length(s).alias("s"))),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), m["n"].alias("n"), m["s"].alias("s")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def step(acc, x):
        begin = acc["at"] + x["gap"]
        end = begin + F.coalesce(x["n"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rank).alias("rank"))
        return F.struct(end.alias("at"), F.when(x["s"] >= least, F.array_append(acc["out"], span))
                        .otherwise(acc["out"]).alias("out"))

    return (F.when(F.size(found) > 0, F.aggregate(pieces, start, step, lambda acc: acc["out"]))
            .otherwise(F.array().cast(SPANS)))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal exceeds ``z`` (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(z * (1.5976 + 0.07056 * z * z)))


def _encoding(token: Column) -> Column:
    """The densest encoding whose alphabet holds the token; NULL for plain
    words and numbers, which use one kind of character, and for names in one
    letter case that are joined by signs."""
    return (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$") & token.rlike("[0-9]")
                   & token.rlike("[A-Fa-f]"), F.lit("hex"))
            .when(token.rlike("^[A-Z2-7]+=*$") & token.rlike("[2-7]") & token.rlike("[A-Z]"),
                  F.lit("base32"))
            .when(token.rlike("^[a-z0-9]+=*$") & token.rlike("[0-9]") & token.rlike("[a-z]"),
                  F.lit("lower36"))
            .when(token.rlike("^[A-Z0-9]+=*$") & token.rlike("[0-9]") & token.rlike("[A-Z]"),
                  F.lit("upper36"))
            .when(token.rlike("[a-z]") & token.rlike("[A-Z]") & token.rlike("[0-9]"),
                  F.lit("base64")))


def _surprise(token: Column, encoding: Column) -> Column:
    """Combined z-score of the three tests against written identifiers."""
    def of(i):
        value = F.lit(None).cast("double")
        for name, numbers in ENCODINGS.items():
            value = F.when(encoding == name, F.lit(float(numbers[i]))).otherwise(value)
        return value

    size, equal, change, serial = (of(i) for i in range(4))
    n = F.length(token).cast("double")
    counts = F.transform(F.array_distinct(F.split(token, "")),
                         lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    chi2 = size * squares / n - n
    written = (size - 1) + (n - 1) * (size * equal - 1)
    spread = size * F.sqrt(2 * equal * (n - 1) / n)
    uniform = (written - chi2) / spread

    kinds = F.translate(token, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-=",
                        "a" * 26 + "A" * 26 + "0" * 10 + "+" * 5)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    changes = (runs - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))

    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
    moments = F.aggregate(codes, F.struct(F.lit(None).cast("double").alias("last"),
                                          F.lit(0.0).alias("along"), F.lit(0.0).alias("all")),
                          lambda a, c: F.struct(
                              (c - mean).alias("last"),
                              (a["along"] + F.coalesce(a["last"] * (c - mean), F.lit(0.0))).alias("along"),
                              (a["all"] + (c - mean) * (c - mean)).alias("all")))
    correlation = F.coalesce(F.try_divide(moments["along"], moments["all"]), F.lit(1.0))
    independent = (serial - correlation) * F.sqrt(n)
    return (uniform + changes + independent) / math.sqrt(3)


def _candidates(text: Column) -> Column:
    """Band of length and p-value bin of each candidate, NULL bin for words."""
    return F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), _tested)


def _tested(token: Column) -> Column:
    encoding = _encoding(token)
    p = _upper_tail(_surprise(token, encoding))
    step = F.least(F.floor(-F.log10(p) * BINS_PER_DECADE), F.lit(LAST_BIN)).cast("int")
    return F.struct(F.floor(F.log2(F.length(token))).cast("int").alias("band"),
                    F.when(encoding.isNotNull(), step).alias("bin"))


def randomness_cutoffs(docs: DataFrame, text: str = "text",
                       rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Per band of lengths, the p-value bin from which strings count as random.

    All candidates of the corpus are counted per band and bin; the result has
    one number for each power of two that a length reaches.  In a bin, the
    largest p-value stands for all, so the control errs on the careful side.
    """
    tested = docs.select(F.explode(_candidates(F.col(text))).alias("c")).where("c.bin IS NOT NULL")
    histogram = defaultdict(dict)
    for row in tested.groupBy("c.band", "c.bin").count().collect():  # bands x bins at most
        histogram[row["band"]][row["bin"]] = row["count"]
    cutoffs = {}
    for band, bins in histogram.items():
        total, at_least = sum(bins.values()), 0
        for b in sorted(bins, reverse=True):
            at_least += bins[b]
            if 10 ** (-b / BINS_PER_DECADE) <= rate * at_least / total:
                cutoffs[band] = b
    return cutoffs


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets",
                 rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add to each row the array ``out`` of secrets in its text: start, end
    (code points, end exclusive) and kind, by start and then kind.

    Kinds: ``assign``, ``access`` and ``hex`` are the leftmost matches of their
    patterns, each on its own; ``random`` are further strings that pass the
    randomness tests and touch no other span.  A NULL or empty text has none.
    Repeated rows are kept, other columns pass through untouched (``out`` and
    names that start with ``_sec_`` are taken).
    """
    cutoffs = randomness_cutoffs(docs, text, rate)
    found = (docs
             .withColumn("_sec_text", F.coalesce(F.col(text), F.lit("")))
             .withColumn("_sec_assign", F.regexp_extract_all("_sec_text", F.lit(ASSIGNED), F.lit(0)))
             .withColumn("_sec_access", F.regexp_extract_all("_sec_text", F.lit(ACCESS_KEY), F.lit(0)))
             .withColumn("_sec_hex", F.regexp_extract_all("_sec_text", F.lit(LONG_HEX), F.lit(0)))
             .withColumn("_sec_any", F.regexp_extract_all("_sec_text", F.lit(CANDIDATE), F.lit(0))
                         if cutoffs else F.array().cast("array<string>")))
    whole = F.col("_sec_text")
    values = F.when(F.size("_sec_assign") > 0,
                    F.regexp_extract_all("_sec_text", F.lit(ASSIGNED), F.lit(2)))
    found = found.withColumn("_sec_base", F.concat(
        _starts(whole, ASSIGNED, F.col("_sec_assign"), values, 6, 0),
        _starts(whole, ACCESS_KEY, F.col("_sec_access"), F.col("_sec_access"), 1, 1),
        _starts(whole, LONG_HEX, F.col("_sec_hex"), F.col("_sec_hex"), 1, 2)))

    def random(token):
        tested, bar = _tested(token), F.lit(None).cast("int")
        for band, b in cutoffs.items():
            bar = F.when(tested["band"] == band, F.lit(b)).otherwise(bar)
        return F.when(tested["bin"] >= bar, token)  # NULL has no size and drops out

    more = F.filter(
        _starts(whole, CANDIDATE, F.col("_sec_any"), F.transform("_sec_any", random), 1, 3),
        lambda r: ~F.exists("_sec_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    spans = F.array_sort(F.concat("_sec_base", more),
                         lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                         .otherwise(a["rank"] - b["rank"]))
    named = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind")))
    return found.withColumn(out, named).drop(
        "_sec_text", "_sec_assign", "_sec_access", "_sec_hex", "_sec_any", "_sec_base")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mask``; overlapping secrets
    become one mask.  NULL texts stay NULL, texts without secrets are unchanged."""
    found = find_secrets(docs, text, "_secrets")
    whole = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc, s):
        new = F.concat(acc["out"], F.substring(whole, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], new).otherwise(acc["out"]).alias("out"))

    masked = F.aggregate("_secrets", start, step, lambda acc: F.concat(
        acc["out"], F.substring(whole, acc["at"] + 1, F.length(whole))))
    return found.withColumn(text, F.when(F.size("_secrets") > 0, masked).otherwise(whole)).drop("_secrets")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark, folder: str) -> DataFrame:
    """Secrets of every document: how many of each fixed kind, a digest of
    their places, and the places of all, those found by randomness included."""
    docs = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id",
        *map(number, KINDS[:3]),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))
