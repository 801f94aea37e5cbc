"""WARC archives in seekable Zstandard: independent frames, a seek table and a record index.

Each page becomes a WARC record. Among pages with equal payloads, the one with the largest
``page_id`` is stored as a ``response``; the others are ``revisit`` records that refer to it
and carry HTTP headers only. Every task writes one archive:

* records are grouped into Zstandard frames that can be decompressed alone;
* a last, skippable frame holds the seek table (compressed and uncompressed size of every
  frame), as the seekable Zstandard format lays it out;
* ``<archive>.index`` maps each record to its frame and its offset within that frame.

A repeated task writes a new archive under a new name, and only archives of attempts that
succeeded are listed, so a lost executor leaves at most files that nothing reads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .files import file_system, new_folder

FRAME_BYTES = 1 << 18  # a frame is closed once it holds this much
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
INDEX_SCHEMA = pa.schema([("record_id", pa.string()), ("frame", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit, whose block ends after the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers[2:2] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a record that fills ``data``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no WARC record: {lines[0][:40]!r}")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = int(headers["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    return headers, rest[:size]


class SeekableWriter:
    """Writes records to a stream as Zstandard frames, then the seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.held = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in the uncompressed frame."""
        if self.held and len(self.held) + len(record) > self.frame_bytes:
            self._close_frame()
        at = len(self.frames), len(self.held)
        self.held += record
        return at

    def _close_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.held))
        self.stream.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.held = bytearray()

    def finish(self) -> None:
        if self.held:
            self._close_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)


class SeekableReader:
    """Reads single frames of a seekable Zstandard file by means of its footer."""

    def __init__(self, file):
        self.file, size = file, file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("file has no seek table")
        entries = file.read_at(8 * count, size - 9 - 8 * count)
        self.starts, at = [], 0
        for packed, _ in struct.iter_unpack("<II", entries):
            self.starts.append((at, packed))
            at += packed
        self.last: tuple[int, bytes] = (-1, b"")

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if self.last[0] != frame:
            start, packed = self.starts[frame]
            self.last = frame, zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start))
        return self.last[1][offset : offset + length]


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with the same payload, null on that page itself.

    Payloads under ``least_bytes`` bytes never refer to another page.
    """
    keyed = pages.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    last = keyed.groupBy("digest").agg(F.max("page_id").alias("last"))
    other = (F.col("page_id") < F.col("last")) & (F.octet_length("html") >= least_bytes)
    return keyed.join(last, "digest").withColumn("refers_to", F.when(other, F.col("last"))).drop("digest", "last")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> list[str]:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder`` and return their names.

    A null ``html`` is an empty payload. A page without an id is always a response. Rows that
    share the largest id of a payload are all responses. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, rows = f"{uuid.uuid4().hex}.warc.zst", []
        with system.open_output_stream(f"{path}/{name}", compression=None) as stream:
            writer = SeekableWriter(stream)
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    record = warc_record(page_id, url, html.encode(), refers_to, date)
                    frame, offset = writer.add(record)
                    rows.append((record_id(page_id), frame, offset, len(record)))
            writer.finish()
        if not rows:
            return
        with system.open_output_stream(f"{path}/{name}.index") as stream, pa.ipc.new_file(stream, INDEX_SCHEMA) as out:
            out.write_table(pa.table(dict(zip(INDEX_SCHEMA.names, zip(*rows, strict=True), strict=True)), INDEX_SCHEMA))
        yield pa.RecordBatch.from_pydict({"archive": [name]})

    whole = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    columns = with_revisits(whole, least_bytes).select("page_id", "url", "html", "refers_to")
    return sorted(r["archive"] for r in columns.mapInArrow(write, "archive string").collect())  # one row for each task


def record_id(page_id: int | None) -> str:
    return f"<{PAGE_URN}{'' if page_id is None else page_id}>"


def page_of(header: str | None) -> int | None:
    number = (header or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str, archives: list[str]) -> DataFrame:
    """Each record found through the archives' indexes: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.

    A response's size and digest are taken from its payload, and a payload that differs from
    the recorded digest is an error; a revisit's are those in its headers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                system, path = file_system(f"{folder}/{name}")
                with system.open_input_file(f"{path}.index") as stream:
                    index = pa.ipc.open_file(stream).read_all().to_pylist()
                rows = []
                with system.open_input_file(path) as file:
                    reader = SeekableReader(file)
                    for entry in index:
                        headers, block = parse_record(reader.read(entry["frame"], entry["offset"], entry["length"]))
                        if headers["warc-record-id"] != entry["record_id"]:
                            raise ValueError(f"index of {name} leads {entry['record_id']} to {headers['warc-record-id']}")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        if headers["warc-type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                            raise ValueError(f"payload of {entry['record_id']} is damaged")
                        rows.append((page_of(entry["record_id"]), size, digest, headers["warc-type"], page_of(headers.get("warc-refers-to"))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = spark.createDataFrame([(x,) for x in archives], "archive string").repartition(max(1, len(archives)))
    return names.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the whole ``pages`` table and return every record as read back."""
    folder = new_folder(spark, "warc")
    return read_archives(spark, folder, write_archives(read_table(spark, base, "pages"), folder))
