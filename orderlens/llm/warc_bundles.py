"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames of about ``FRAME`` bytes.  Each frame is compressed on its own,
and a footer lists the sizes of all frames (the seekable format: a skippable frame that plain
Zstandard readers pass over).  An index maps each record to its bundle, frame and offset within
the frame, so that one record costs one frame to read.

Pages with equal payloads are stored once: the page with the smallest id becomes a response,
the others revisit records that refer to it.

A task writes bundles under names of its own, and only the index, committed by Spark, says
which bundles count.  A task that is lost and run again leaves at most an unused file.

Defined results: a null payload is an empty one; payloads under ``min_revisit_bytes`` are
always responses; rows that repeat an id write a record each; an empty table gives an empty
index; only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

FRAME = 1 << 20
BUNDLE = 1 << 30
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def record_bytes(record: str, url: str | None, date: str, digest: str, size: int, payload: bytes, first: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``first`` without it."""
    head = HTTP_HEAD.format(size).encode()
    fields = [("WARC-Type", "revisit" if first else "response"), ("WARC-Record-ID", f"<urn:record:{record}>"), ("WARC-Date", date),
              ("WARC-Target-URI", "".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if first:
        fields += [("WARC-Refers-To", f"<urn:record:{first}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = head if first else head + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: memoryview) -> tuple[dict[str, str], int, bytes]:
    """Header fields, payload size as the server declared it, and the payload of a record."""
    head, _, rest = bytes(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b" ")[2]), payload


class BundleWriter:
    """One bundle file: frames, then the seek table."""

    def __init__(self, folder: str) -> None:
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset there."""
        if self.open and len(self.open) + len(record) > FRAME:
            self.end_frame()
        at = len(self.frames), len(self.open)
        self.open += record
        return at

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3, write_content_size=True).compress(bytes(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.open)))
        self.size += len(packed)
        self.open.clear()

    def close(self) -> None:
        if self.open:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


class BundleReader:
    """Random access to the frames of one bundle."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.frames.append((at, packed))
            at += packed
        self.frame = lru_cache(maxsize=1)(self._frame)

    def _frame(self, n: int) -> memoryview:
        at, size = self.frames[n]
        return memoryview(zstandard.ZstdDecompressor().decompress(self.file.read_at(size, at)))


def write_bundles(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Archive every row under ``folder``, a URI that all executors reach.

    Returns the index: ``record`` (the key as text), ``bundle``, ``frame``, ``offset``, ``length``.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("body"), F.sha1(body.cast("binary")).alias("digest"))
    repeated = (rows.where(F.octet_length("body") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Payloads cross the shuffle compressed.
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([packer.compress(x.as_py().encode()) for x in batch.column(2)], pa.binary()), batch.column(3)],
                names=["id", "url", "packed", "digest"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, bundle = zstandard.ZstdDecompressor(), None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if bundle is None or bundle.size > BUNDLE:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(folder)
                data = unpacker.decompress(row["packed"])
                first = None if row["first"] in (None, row["id"]) else str(row["first"])
                record = record_bytes(str(row["id"]), row["url"], date, base64.b32encode(bytes.fromhex(row["digest"])).decode(),
                                      len(data), data, first)
                found.append((str(row["id"]), bundle.name, *bundle.add(record), len(record)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    names=["record", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    kind = pages.schema[key].dataType.simpleString()
    packed = rows.mapInArrow(compress, f"id {kind}, url string, packed binary, digest string")
    return materialize(packed.join(repeated, "digest", "left")
                       .mapInArrow(write, "record string, bundle string, frame int, offset long, length long"), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names: ``record``, ``record_type``, ``refers_to``, ``url``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits).

    Rows of a frame are read together, so each frame is decompressed once.  A payload that
    does not have its recorded digest raises an error.
    """
    names = ["record", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]
    kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, name = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = []
                for row in batch.slice(start, 256).to_pylist():
                    if name != row["bundle"]:
                        name, reader = row["bundle"], BundleReader(folder, row["bundle"])
                    fields, size, payload = parse_record(reader.frame(row["frame"])[row["offset"]:row["offset"] + row["length"]])
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"record {row['record']} in {name} is damaged")
                    ids = [fields[k][len("<urn:record:"):-1] if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    found.append((ids[0], kind, ids[1], fields["WARC-Target-URI"], digest, size, payload if kind == "response" else None))
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], names=names)

    return (index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read, "record string, record_type string, refers_to string, url string, payload_digest string, "
                              "payload_bytes long, payload binary"))
