"""WARC archives of web pages, compressed with Zstandard: writing, and reading with full validation.

An archive begins with a skippable frame that holds a compression dictionary; each record follows as a frame of
its own, so any record can be decoded alone. Of pages with equal payloads of 1000 bytes or more, the one with the
largest id is stored as a response, and the others as revisits of it, without the payload.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import pages, stored
from reelrank.session import fresh_dir

#: Payloads below this size are always stored.
REVISIT_BYTES = 1000
#: An archive is closed once its records come to this size before compression.
ARCHIVE_BYTES = 1 << 30
#: The dictionary is trained on the first records of an archive, up to this many and this size.
SAMPLES, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 4 << 20, 32 << 10
DICTIONARY_FRAME = 0x184D2A5D
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BadRecord(ValueError):
    """An archive that is cut off, or a record whose headers, lengths or digest don't agree."""


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record of the page `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        # Characters that would end a header or break it are escaped as in any URI.
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url or "about:blank"),
        f"WARC-Payload-Digest: sha1:{sha1(payload).hexdigest()}",
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archive(file: BinaryIO, records: Iterator[bytes], most_bytes: int = ARCHIVE_BYTES) -> int:
    """Write records until they come to `most_bytes` or end; returns how many."""
    samples, size = [], 0
    for one in records:
        samples.append(one)
        size += len(one)
        if len(samples) >= SAMPLES or size >= min(SAMPLE_BYTES, most_bytes):
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        dictionary = None  # too few or too small samples: the frame stays empty
    raw = dictionary.as_bytes() if dictionary else b""
    file.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    count = 0
    for one in samples:
        file.write(compressor.compress(one))
        count += 1
    if size < most_bytes:
        for one in records:
            file.write(compressor.compress(one))
            count, size = count + 1, size + len(one)
            if size >= most_bytes:
                break
    return count


def frames(file: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one decoded frame after the other."""
    head = file.read(8)
    if len(head) < 8 or int.from_bytes(head[:4], "little") != DICTIONARY_FRAME:
        raise BadRecord("the archive does not begin with a dictionary frame")
    raw = file.read(size := int.from_bytes(head[4:], "little"))
    if len(raw) < size:
        raise BadRecord("the dictionary is cut off")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
    data = file.read(1 << 18)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise BadRecord("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(1 << 18)
        data = data or file.read(1 << 18)
        yield b"".join(parts)


def _headers(text: bytes, first: bytes) -> dict[str, str]:
    lines = text.split(b"\r\n")
    if not lines[0].startswith(first):
        raise BadRecord(f"a header begins with {lines[0][:40]!r}")
    pairs = [line.decode().partition(":") for line in lines[1:]]
    if not all(colon for _, colon, _ in pairs):
        raise BadRecord("a header line has no colon")
    return {name.lower(): value.strip() for name, _, value in pairs}


def parsed(data: bytes) -> dict:
    """The fields of a record, once its headers, lengths and digest are found to agree."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head, b"WARC/1.")
    try:
        kind, digest, size = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:"), int(headers["content-length"])
        page_id = int(headers["warc-record-id"].removeprefix("<urn:page:").removesuffix(">"))
        refers_to = int(headers["warc-refers-to"].removeprefix("<urn:page:").removesuffix(">")) if kind == "revisit" else None
        if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
            raise BadRecord(f"the record of page {page_id} has {len(rest) - 4} bytes instead of {size}")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        length = int(_headers(http, b"HTTP/1.")["content-length"])
    except (KeyError, ValueError) as error:
        raise error if isinstance(error, BadRecord) else BadRecord(f"a header is missing or wrong: {error}") from error
    if kind == "response" and (len(payload) != length or sha1(payload).hexdigest() != digest):
        raise BadRecord(f"the payload of page {page_id} is not the one that its headers describe")
    return {"page_id": page_id, "url": headers["warc-target-uri"], "payload_bytes": length, "payload_digest": digest, "record_type": kind, "refers_to": refers_to, "payload": payload if kind == "response" else None}


def write_archives(web: DataFrame, folder: str, most_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive `page_id`, `url` and `html` of every page below `folder`; returns `path` and `records` of each archive.

    A task begins another archive once the records of one come to `most_bytes`. A null `html` is an empty payload,
    and a page without an id is left out. Tasks that run twice write two
    archives, of which the result names one.
    """
    web = web.where("page_id is not null").select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = web.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.unhex(F.sha1("html")).alias("digest"))
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("refers_to > least").drop("least")
    # Written first, so that Spark knows how few rows they are when it plans the join with the pages.
    revisits = stored(digests.join(last, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct(), "revisits")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            record(*row[:2], row[2].encode(), row[3], date)
            for batch in batches
            for row in zip(*(batch.column(name).to_pylist() for name in ("page_id", "url", "html", "refers_to")), strict=True)
        )
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        for first in rows:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{base}/{name}") as file:
                # Unlike a generator, a chain that is dropped leaves `rows` open for the next archive.
                count = write_archive(file, chain([first], rows), most_bytes)
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": count}])

    return stored(web.join(revisits, "page_id", "left").mapInArrow(write, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named by `path`: `page_id`, `url`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and, if wanted, `payload`.

    Size and digest are those of the full payload for revisits too, whose `payload` is null. An archive with fewer or
    more records than `records` tells, or with a record that is not valid, fails the job.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema(fields + [("payload", pa.binary())] * payloads)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["path"])
                rows, count, size = [], 0, 0
                with system.open_input_stream(path) as file:
                    for data in frames(file):
                        rows.append(parsed(data))
                        count, size = count + 1, size + len(data)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if count != row["records"]:
                    raise BadRecord(f"{row['path']} has {count} records instead of {row['records']}")
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint" + ", payload binary" * payloads
    return archives.repartition(max(1, archives.count())).mapInArrow(read, types)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages of a data folder, archived and read back."""
    archives = write_archives(pages(spark, data_dir), fresh_dir(spark, "warc"))
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
