"""Write web pages to dictionary-compressed WARC archives and read them back.

Each archive starts with a skippable Zstandard frame that holds a dictionary
trained on its own first records; every record is a frame of its own, so one can
be read without the others.  Small records compress far better with the
dictionary than alone.  Pages with equal payloads are stored once: the others
are ``revisit`` records that refer to the stored one.

Each task writes whole archives of its own under a fresh name and reports them;
the table of reports, not the folder, says which archives count, so a task that
is run again leaves at most an unlisted file.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.llm.storage import fresh_folder, stored, table

LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS, SAMPLE_BYTES = 1000, 4 << 20
DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add payload_digest, payload_bytes and refers_to: among equal payloads of at
    least ``LEAST_REVISIT_BYTES``, the page with the smallest id is stored and
    the others refer to it.  A NULL html is an empty payload."""
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.sha2(body, 256).alias("payload_digest"),
                         F.octet_length(body).cast("long").alias("payload_bytes"))
    firsts = (pages.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (pages.join(firsts, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first"))


def _record(page, url, html, digest, size, refers_to, date) -> bytes:
    revisit = refers_to is not None
    body = b"" if revisit else html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"), ("WARC-Date", date),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(http) + len(body))]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        head += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + body + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few records to train on: they are the dictionary
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder`` and return
    the table of archives: path and number of records.  No pages, no archives."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, where = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(where, recursive=True)
        records = (_record(*row, date) for batch in batches
                   for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False))
        ahead = next(records, None)
        while ahead is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            samples, size = [ahead], len(ahead)
            ahead = None
            for record in records:
                if len(samples) == SAMPLE_RECORDS or size > SAMPLE_BYTES:
                    ahead = record
                    break
                samples.append(record)
                size += len(record)
            words = _dictionary(samples)
            packer = zstandard.ZstdCompressor(level=6, dict_data=words)
            count = len(samples)
            with files.open_output_stream(f"{where}/{name}", compression=None) as out:
                content = words.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                for record in samples:
                    out.write(packer.compress(record))
                while ahead is not None and size < ARCHIVE_BYTES:
                    out.write(packer.compress(ahead))
                    size, count = size + len(ahead), count + 1
                    ahead = next(records, None)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    rows = with_revisits(pages).select(F.col("page_id").cast("string"), "url", "html", "payload_digest",
                                       "payload_bytes", F.col("refers_to").cast("string"))
    return stored(rows.mapInPandas(write, "path string, records long"), "archives")


def _records(stream) -> Iterator[tuple]:
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        page, other = (head[n][len("<urn:page:"):-1] or None if n in head else None
                       for n in ("WARC-Record-ID", "WARC-Refers-To"))
        if other is None:
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
            if f"sha256:{digest}" != head["WARC-Payload-Digest"]:
                raise ValueError(f"damaged payload of page {page}")
        else:
            digest, payload = head["WARC-Payload-Digest"].partition(":")[2], None
        yield page, head.get("WARC-Target-URI"), head["WARC-Type"], other, digest, size, payload


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that a table of paths lists (``RECORDS``), as
    stored: digests and sizes of stored payloads are taken from the payload
    itself.  Without ``payloads`` that column is NULL."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                files, where = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_stream(where, compression=None) as raw:
                    _, size = struct.unpack("<II", raw.read(8))
                    words = zstandard.ZstdCompressionDict(raw.read(size))
                    unpacked = zstandard.ZstdDecompressor(dict_data=words).stream_reader(raw, read_across_frames=True)
                    rows, held = [], 0
                    for record in _records(io.BufferedReader(unpacked, 1 << 20)):
                        rows.append(record if payloads else (*record[:-1], None))
                        held += record[5] if payloads else 100
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInPandas(read, RECORDS)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive every page, then report each record as read back from the files."""
    archives = write_archives(table(spark, folder, "pages"), fresh_folder(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"))
