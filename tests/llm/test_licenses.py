"""Licence phrases against a plain search; identifier expressions by example."""

from __future__ import annotations

import random
import re

import pytest

from consentry.llm.licenses import evaluate, scan_licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TEXTS = [
    None, "", "no licence at all", "Released under the MIT License.", "MIT license mit-license MIT\nLicense",
    "the éMIT license is not one", "GNU General Public License, Apache License, Version 2.0. mit license " * 3,
    "general public mit license public license", "x " * 5000 + "Apache LICENSE",
]


def expected(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None,
            ",".join(sorted({label for _, label in at})))


def test_base_phrases_match_a_plain_search(documents):
    got = {r["doc_id"]: r["license"] for r in scan_licenses(documents(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(got[i])[:5] == expected(text), text
        assert set(got[i]["base_labels"].split(",")) <= set(got[i]["labels"].split(","))
        assert 0 <= got[i]["score"] <= 1 and (got[i]["score"] > 0) == bool(got[i]["labels"])


@pytest.mark.parametrize("text, result", [
    ("MIT", (("mit",), True)),
    ("MIT OR GPL-2.0 */", (("gpl-2.0", "mit"), True)),
    ("MIT AND GPL-2.0", (("gpl-2.0", "mit"), False)),
    ("GPL-2.0 AND ISC OR MIT", (("gpl-2.0", "isc", "mit"), True)),
    ("GPL-2.0 AND (ISC OR MIT)", (("gpl-2.0", "isc", "mit"), False)),
    ("(GPL-2.0-only WITH Classpath-exception-2.0) AND (MIT OR ISC)",
     (("gpl-2.0-only with classpath-exception-2.0", "isc", "mit"), False)),
    ("Apache-2.0 WITH LLVM-exception", (("apache-2.0 with llvm-exception",), True)),
    ("MIT OR", None), ("(MIT", None), ("", None), (") MIT", None),
])
def test_expressions(text, result):
    assert evaluate(text) == result


def test_expressions_mean_what_python_makes_of_them():
    rng = random.Random(5)

    def expression(depth):
        if not depth or rng.random() < 0.2:
            return rng.choice(["MIT", "ISC", "GPL-2.0", "MPL-2.0"])
        inner = f"{expression(depth - 1)} {rng.choice(['AND', 'OR'])} {expression(depth - 1)}"
        return f"({inner})" if rng.random() < 0.5 else inner

    for _ in range(500):
        text = expression(4)
        plain = re.sub(r"[A-Z]+-2\.0", "False", re.sub("MIT|ISC", "True", text))
        assert evaluate(text)[1] == eval(plain.replace("AND", "and").replace("OR", "or")), text


def test_tags_are_read(documents):
    row = scan_licenses(documents(["// SPDX-License-Identifier: MIT OR ISC\nint x;"])).first()["license"]
    assert row["labels"] == "isc,mit" and row["score"] == 1 and row["expressions"] == ["MIT OR ISC"]
    assert row["usable"] is True
    two = "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-2.0\nSPDX-License-Identifier: ISC"
    rows = scan_licenses(documents([two, "MIT license"])).orderBy("doc_id").collect()
    assert [r["license"]["usable"] for r in rows] == [False, None]
    assert scan_licenses(documents([]).limit(0)).count() == 0
