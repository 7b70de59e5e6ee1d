"""Archives: what is written is read back, and other tools can read the frames."""

from __future__ import annotations

import hashlib
import struct

import zstandard

from consentry.llm.storage import fresh_folder
from consentry.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, first int"


def test_round_trip(spark):
    same = "<p>é equal payload</p>\r\n\r\n" * 20
    pages = [(5, "http://x/ä b?q=1\r\nX: y", same, 1), (3, "http://x", same, 1), (9, None, same, 1), (1, "u", "short", 1),
             (2, "u", "short", 1), (4, "u", None, 1), (6, "u", "", 1), (7, "u", "long " * 300000, 1),
             (2 ** 60 + 1, "u", "WARC/1.1\r\n" * 30, 1), *((i, f"http://x/{i}", f"<html>{i}</html>" * 30, 1) for i in range(10, 400))]
    df = spark.createDataFrame(pages, SCHEMA).repartition(3)
    archives = write_archives(df, fresh_folder(spark, "warc"))
    got = {int(r["page_id"]): r for r in read_archives(archives).collect()}
    assert len(got) == len(pages) == archives.groupBy().sum("records").first()[0]
    for page, _, html, _ in pages:
        raw, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        revisit = page in (5, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", "3") if revisit else ("response", None))
        assert r["payload"] is None if revisit else bytes(r["payload"]) == raw
    # Any reader that knows the dictionary can take one record alone.
    data = open(archives.first()["path"].removeprefix("file://"), "rb").read()
    mark, size = struct.unpack("<II", data[:8])
    words = zstandard.ZstdCompressionDict(data[8:8 + size])
    assert mark == 0x184D2A5D
    assert zstandard.ZstdDecompressor(dict_data=words).decompressobj().decompress(data[8 + size:]).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark):
    archives = write_archives(spark.createDataFrame([], SCHEMA), fresh_folder(spark, "warc"))
    assert archives.count() == 0 and read_archives(archives).count() == 0
