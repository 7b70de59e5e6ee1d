"""Licences that texts name, in notices or in machine-readable identifier tags.

One Aho-Corasick automaton finds notice phrases and identifier tags together, in
one pass over a text's words.  The expression after a tag is evaluated by a
shunting-yard parser that knows ``and``, ``or``, ``with`` and brackets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import table

# Phrases that every scan counts, then further phrases: words and label.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
FURTHER = {
    "apache license version 2 0": "apache-2.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "isc license": "isc",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by", "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# Licences that ask for little more than to be named.
PERMISSIVE = frozenset(["0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsl-1.0", "cc0-1.0", "isc", "mit",
                        "unlicense", "zlib"])

# Anything but a-z, digits and non-ASCII characters parts words.
TO_WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32
                 for c in range(256))
EXPRESSION = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t]*([^\r\n]*)", re.I | re.A)
TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+-]+")
BINDS = {"or": 1, "and": 2, "with": 3}

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, expressions array<string>, usable boolean, score double")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**FURTHER, **BASE, TAG: None}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def evaluate(text: str, accepted: frozenset[str] = PERMISSIVE) -> tuple[tuple[str, ...], bool] | None:
    """Evaluate the expression at the start of ``text``: the licences it names,
    sorted, and whether the ``accepted`` ones are enough to use the work.  Either
    side of ``or`` will do; ``and`` needs both.  An exception stays with its licence
    (``gpl-2.0 with classpath``), which must be accepted itself.  None if no
    complete expression stands there."""
    values: list[tuple[frozenset[str], bool]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, (right, right_fits), (left, left_fits) = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            exception = " or ".join(sorted(right))
            values.append((frozenset(f"{licence} with {exception}" for licence in left), left_fits))
        else:
            fits = left_fits and right_fits if operator == "and" else left_fits or right_fits
            values.append((left | right, fits))

    operand_next = True
    for token in TOKEN.findall(text):
        word = token.lower()
        if operand_next:
            if word == "(":
                operators.append(word)
            elif word in BINDS or word == ")":
                return None
            else:
                values.append((frozenset([word]), word in accepted))
                operand_next = False
        elif word in BINDS:
            while operators and BINDS.get(operators[-1], 0) >= BINDS[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break  # the expression ended; a comment mark or other text follows
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    names, fits = values[0]
    return tuple(sorted(names)), fits


def scan(text: str | None, automaton: ahocorasick.Automaton, accepted: frozenset[str] = PERMISSIVE) -> tuple:
    """One row of ``RESULT`` for a text.

    The score is 1 when an identifier tag holds a valid expression; else each
    place where a phrase stands halves the doubt that is left.
    """
    words = (text or "").encode().translate(TO_WORDS).split()
    line = " " + b" ".join(words).decode() + " "
    places, labels, tagged, seen = [], set(), False, 0
    word, counted = 0, 0  # blanks before ``counted``; base phrases come in order
    for end, (phrase, label) in automaton.iter(line):
        if label is None:
            tagged = True
            continue
        seen += 1
        if phrase in BASE:
            start = end - len(phrase) - 1
            word, counted = word + line.count(" ", counted, start), start
            places.append((word, label))
        else:
            labels.add(label)
    base = {label for _, label in places}
    expressions, usable = [], None
    if tagged:
        for match in EXPRESSION.finditer(text):
            result = evaluate(match[1], accepted)
            if result:
                expressions.append(" ".join(match[1].split()))
                labels.update(result[0])
                usable = result[1] and usable is not False
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), expressions, usable,
            1.0 if expressions else 1 - 0.5 ** seen)


def scan_licenses(docs: DataFrame, text: str = "text", out: str = "license",
                  accepted: frozenset[str] = PERMISSIVE) -> DataFrame:
    """Add the struct ``out`` to each row: number of words, places of the base
    phrases and the first and last of them (words from 0, NULL without any),
    labels of the base phrases and of all finds, valid identifier expressions,
    whether the ``accepted`` licences (in lower case) satisfy all of these (NULL
    without any), and a score.  A NULL text has no words; rows and other columns are kept."""
    @F.pandas_udf(RESULT)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        names = [c.split()[0] for c in RESULT.split(", ")]
        for texts in batches:
            rows = pd.DataFrame([scan(t, automaton, accepted) for t in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(out, found(F.col(text)))


def license_labels(spark, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "license.*").drop("expressions")
