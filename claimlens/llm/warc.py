"""Web archives (WARC) with dictionary-compressed records.

An archive is a ``.warc.zst`` file.  It opens with a skippable Zstandard frame that
holds a dictionary built from the archive's own first records; every record
follows as a frame of its own, compressed with that dictionary.  Small pages
compress as if they shared one stream, and still each record can be read alone.

Pages with equal payloads are stored once: one page is the ``response``, the others
are ``revisit`` records that name it and carry its digest and length.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored
from claimlens.session import new_work_dir

SKIPPABLE_FRAME = 0x184D2A5D  # magic number of the frame that holds the dictionary
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 32 * 1024
SAMPLE_BYTES = 2 * 1024 * 1024  # records buffered at the start of an archive to build its dictionary
ARCHIVE_BYTES = 256 * 1024 * 1024  # record bytes after which a task begins its next archive


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit when ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response"]
    if url:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    body = http + (payload if refers_to is None else b"")
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def build_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary of at most ``size`` bytes, or b'' when the samples are
    too few or too small to build one."""
    if len(samples) < 8 or sum(map(len, samples)) < 8 * size:
        size = sum(map(len, samples)) // 8
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if size >= 256 else b""
    except zstandard.ZstdError:
        return b""


def write_archive(records: Iterator[bytes], out) -> int:
    """Write ``records`` to the binary stream ``out``; returns how many."""
    first, size, n = [], 0, 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(first)
    out.write(struct.pack("<II", SKIPPABLE_FRAME, len(dictionary)) + dictionary)
    trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    for part in (first, records):
        for r in part:
            out.write(packer.compress(r))
            n += 1
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record in the binary stream ``source``."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != SKIPPABLE_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = source.read(size)
    trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(
        source, read_across_frames=True), 1 << 16)
    while line := text.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError("a record does not begin with its version line")
        headers = {}
        while (line := text.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = text.read(int(headers["content-length"]))
        text.read(4)
        yield headers, block


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to) per distinct page and payload.  Of equal payloads of
    ``min_bytes`` or more, the page with the largest id is referred to by the others."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = stored(pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")),
                  "payload-digests")
    largest = stored(keys.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1"), "payload-keepers")
    out = keys.join(largest, "digest", "left")
    return out.select("page_id", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
                      .alias("refers_to")).distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) into archives under
    ``folder``, a path that every executor reaches.  Returns (archive, records).

    A null html is an empty payload, repeated rows are stored as often as they occur,
    and a null page_id is stored as an empty record name.  Only archives listed in the
    result count: a task that is run again writes new files.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marks = mark_revisits(pages, min_bytes).withColumnRenamed("page_id", "_page")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("_digest"))
    rows = rows.join(marks, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("_digest") == F.col("digest")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root)
        waiting = (record(*(v.as_py() for v in row)) for b in batches for row in zip(*b.columns, strict=True))

        def portion(first: bytes) -> Iterator[bytes]:
            size = len(first)
            yield first
            while size < ARCHIVE_BYTES and (r := next(waiting, None)) is not None:
                size += len(r)
                yield r

        while (first := next(waiting, None)) is not None:
            name = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(name, compression=None) as out:
                n = write_archive(portion(first), out)
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [n]})

    return rows.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "archive string, records bigint")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes (of the full payload, for revisits too) and payload
    (null for revisits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        page = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(),
                                           pa.binary()], strict=True)))
        for b in batches:
            for name in b.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for h, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        kind = h["warc-type"]
                        rows.append((page(h["warc-record-id"]), h.get("warc-target-uri"), kind, page(h.get("warc-refers-to")),
                                     h["warc-payload-digest"].removeprefix("sha1:"), length,
                                     payload if kind == "response" else None))
                        size += len(block)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], types)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], types)

    return archives.select("archive").mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
              "payload_bytes bigint, payload binary")


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in a new shared folder and read the records back."""
    folder = new_work_dir(pages.sparkSession, "archives")
    archives = stored(write_archives(pages, folder, min_bytes), "archive-list")
    n = max(1, archives.count())
    return read_archives(archives.repartition(n), folder)
