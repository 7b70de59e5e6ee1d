"""Secrets: fixed patterns against Python's re, randomness on made-up keys."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string

import pytest

from consentry.llm.secrets import find_secrets, mask_secrets, secret_spans

ASSIGNED = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.I | re.A)


def expected(text):
    text = text or ""
    out = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(s, e, k) for s, _, e, k in sorted(out)]


# All credentials below are made up for the test.
HEX = hashlib.sha1(b"made up").hexdigest()
TEXTS = [
    None, "", "no secrets here, only words", f'token = "{HEX}" and more', f"é😀 {HEX}{HEX} 😀 secret:abcdef",
    "password = token: abcdefgh", "PassWord='x' api_key==abcdefg", "AKIA" + "A1B2" * 4, "xAKIAAKIA" + "Q" * 15,
    "AKIA123 AKIA" + "Z9" * 9 + "password:AKIA" + "Z9" * 9, "token=short secret=longer-one", "a" * 30,
    "word " * 3000 + f"apikey: {HEX}",
]


def spans(df, out="secrets"):
    return {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r[out]] for r in df.collect()}


def test_fixed_patterns_match_a_plain_scan(documents):
    got = spans(find_secrets(documents(TEXTS)))
    assert {k: [s for s in v if s[2] != "random"] for k, v in got.items()} == dict(enumerate(map(expected, TEXTS)))


def test_generated_keys_are_found_and_identifiers_are_not(documents):
    rng = random.Random(5)
    keys = [base64.b64encode(rng.randbytes(33)).decode() for _ in range(40)]
    names = ["getCustomerAddressById2", "MyVeryLongClassNameFactory2Impl", "path/To/SomeFile/InFolder10/Name",
             "donaudampfschifffahrtsgesellschaft", "01234567890123456789012345", "AAAAAAAAAAAAAAAAAAAA7AAAAAAAAA"]
    got = spans(find_secrets(documents([f"key {k} end" for k in keys] + names)))
    hit = [i for i, v in got.items() if any(s[2] == "random" for s in v)]
    assert set(hit) <= set(range(len(keys))) and len(hit) >= 36
    assert all(got[i] in ([], [(4, 48, "random")]) for i in range(len(keys)))


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
                                      string.ascii_lowercase + "234567"])
def test_generated_keys_of_one_letter_case_are_found(documents, alphabet):
    rng = random.Random(6)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(40)]  # made up for the test
    names = ["somelongmodulename2withparts", "INSTALLVENDORMAN1DIRECTORY", "widestringtoucs4stringconverter",
             "customeraddresshistory2024"]
    got = spans(find_secrets(documents([f"key {k} end" for k in keys] + names)))
    hit = [i for i, v in got.items() if v == [(4, 44, "random")]]
    assert set(hit) <= set(range(len(keys))) and len(hit) >= 36
    assert all(got[i] == [] for i in range(len(keys), len(got)))


def test_masking_and_empty_tables(documents, spark):
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(documents(TEXTS)).collect()}
    assert masked[0] is None and masked[1] == "" and masked[2] == TEXTS[2]
    assert masked[3] == '[secret]" and more'
    assert masked[4] == "é😀 [secret] 😀 [secret]"
    assert find_secrets(documents([]).limit(0)).count() == 0


def test_other_columns_and_repeated_rows_pass_through(spark):
    rows = [(1, f"token={HEX}", "a"), (1, f"token={HEX}", "a"), (None, None, None)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    assert got.columns == ["doc_id", "text", "spans", "secrets"] and got.count() == 3


def test_counts_and_digest_of_stored_documents(spark, small):
    got = secret_spans(spark, small)
    assert got.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in got.collect():
        want = expected(texts[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[2] == k for s in want) for k in ("assign", "access", "hex")]
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, e, k in want).encode()).hexdigest()
