"""Web pages as WARC archives with random access, and their records read back.

An archive is a bundle of Zstandard frames.  Each frame holds whole records and can
be read without the others, a table at the end of the file says where every
frame lies, and an index table maps page ids to a frame and a place within it.
Tools that know nothing of this read the file as one compressed stream.

Pages with equal payloads are stored once: one page's record is the response, the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import file_system, read_table
from tillpoint.session import run_dir

FRAME_BYTES = 1_000_000
"""Bytes of records after which a frame is closed; only a longer record makes a larger one."""

BUNDLE_BYTES = 256_000_000
"""Compressed bytes after which a file is closed."""

INDEX = "page_id long, path string, frame long, offset long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)

# Numbers that the seekable Zstandard format puts before and after its table of frames.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit record, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page_id)), ("WARC-Date", captured_at),
        ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Length", len(block)),
    ]
    if url is not None:
        # White space and control characters would end or split the line.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda bad: f"%{ord(bad[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _name(refers_to))]
    return f"WARC/1.1\r\n{''.join(f'{name}: {value}\r\n' for name, value in fields)}\r\n".encode() + block + b"\r\n\r\n"


def _fields(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where the block after them starts."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, end + 4


def parse_record(data: bytes, start: int) -> tuple:
    """The record at ``start`` as a row of ``RECORDS``; a payload that doesn't match its digest is an error."""
    warc, block = _fields(data, start)
    http, body = _fields(data, block)
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    payload = None
    if warc["warc-type"] == "response":
        payload = data[body : block + int(warc["content-length"])]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {warc['warc-record-id']} is damaged")
    return (
        _page_id(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], _page_id(warc.get("warc-refers-to")),
        int(http["content-length"]), digest, payload,
    )


class BundleWriter:
    """Writes independent frames to a new file, and the table of frames behind them."""

    def __init__(self, path: str) -> None:
        store, name = file_system(path)
        self.path, self.file, self.sizes, self.written = path, store.open_output_stream(name, compression=None), [], 0

    def add(self, data: bytes) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(data)
        self.file.write(frame)
        self.sizes.append((len(frame), len(data)))
        self.written += len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a file through the table at its end."""

    def __init__(self, path: str) -> None:
        store, name = file_system(path)
        self.path, self.file = path, store.open_input_file(name)
        size = self.file.size()
        self.file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no table of frames")
        self.file.seek(size - 9 - 8 * count)
        self.sizes = np.frombuffer(self.file.read(8 * count), dtype="<u4").reshape(count, 2).astype(np.int64)
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]

    def frame(self, number: int) -> bytes:
        self.file.seek(int(self.starts[number]))
        return zstandard.ZstdDecompressor().decompress(self.file.read(int(self.sizes[number, 0])), int(self.sizes[number, 1]))


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Adds ``refers_to``: the page that keeps the payload of pages whose own record leaves it out."""
    hashed = pages.withColumn("__code", F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload")))
    # One line per repeated payload: counted in every task first, so a page that is everywhere stays cheap.
    keepers = hashed.where("__code IS NOT NULL").groupBy("__code").agg(F.max("page_id").alias("__keeper"), F.count("*").alias("__n")).where("__n > 1")
    joined = hashed.join(keepers, "__code", "left")
    other = ~F.col("page_id").eqNullSafe(F.col("__keeper"))
    return joined.select("page_id", "url", "payload", F.when(other, F.col("__keeper")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, captured_at: datetime | None = None) -> DataFrame:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` under ``path``; returns the index, kept beside the files.

    The payload is the html in UTF-8.  Of pages with equal payloads of at least ``min_bytes``
    bytes the one with the largest id is stored whole and the others refer to it.  A NULL html is an
    empty payload.  Rows that repeat the stored page's id are stored whole as well; a NULL id
    gives a record without an id, to which none refers.  A NULL url is left out.  Other columns
    are ignored, and an empty table writes no file.  Only files of tasks that counted are listed.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = _with_originals(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")), min_bytes)
    kinds = pa.schema([("page_id", pa.int64()), ("path", pa.string()), ("frame", pa.int64()), ("offset", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, ids, offsets, records, size = None, [], [], [], 0

        def close_frame() -> pa.RecordBatch:
            number = len(bundle.sizes)
            bundle.add(b"".join(records))
            columns = [ids, [bundle.path] * len(ids), [number] * len(ids), offsets]
            return pa.RecordBatch.from_arrays([pa.array(c, kind.type) for c, kind in zip(columns, kinds)], schema=kinds)

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, text, refers_to = (column[row].as_py() for column in batch.columns)
                if bundle is None:
                    store, folder = file_system(path)
                    store.create_dir(folder)
                    bundle = BundleWriter(f"{path}/{uuid.uuid4().hex}.warc.zst")
                ids.append(page_id)
                offsets.append(size)
                records.append(build_record(page_id, url, text, refers_to, date))
                size += len(records[-1])
                if size >= FRAME_BYTES:
                    yield close_frame()
                    ids, offsets, records, size = [], [], [], 0
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if ids:
            yield close_frame()
        if bundle is not None:
            bundle.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{path}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that these rows of an index name, as ``RECORDS``; only their frames are read.

    ``payload`` is NULL for revisit records, and for all without ``payloads``.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Records of a frame stay together, so that it is read once; a file's frames spread over tasks.
    placed = index.select("path", "frame", "offset").repartition(tasks, "path", F.expr("frame div 16")).sortWithinPartitions("path", "frame", "offset")
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, at, data, found, size = None, None, b"", [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names)
        for batch in batches:
            for path, number, offset in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle is None or bundle.path != path:
                    bundle, at = BundleReader(path), None
                if at != number:
                    at, data = number, bundle.frame(number)
                record = parse_record(data, offset)
                found.append(record if payloads else (*record[:-1], None))
                size += len(found[-1][-1] or b"")
                if len(found) >= 10_000 or size >= 16 * FRAME_BYTES:
                    yield pack()
                    found, size = [], 0
        if found:
            yield pack()

    return placed.mapInArrow(read, RECORDS)


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's pages and list what the archives hold."""
    index = write_archives(read_table(spark, folder, "pages"), run_dir(spark, "web-archives"))
    return read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
