"""Web archives: exact round trips, and files that plain Zstandard tools can read."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from tillpoint.llm import web_archives
from tillpoint.llm.web_archives import BundleReader, read_records, write_archives

PAGES = "page_id long, url string, html string, payload string, refers_to long"

# Made-up pages: copies, a NULL and an empty page, header-like text, a repeated row and one without an id.
ROWS = [
    (1, "http://a.example/x y\r\nZ: 1", "<p>one</p>"), (2, "http://a.example/2", "<p>one</p>"), (3, None, None), (4, "http://b.example", ""),
    (5, "http://b.example/ü", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n漢字"), (6, "u", "x" * 300_000), (7, "u", "<p>one</p>"), (7, "u", "<p>one</p>"),
    (None, "u", "<p>one</p>"), (None, "u", "only here"),
]


def pages(spark, rows=ROWS):
    return spark.createDataFrame([(*row, "own column", 1) for row in rows], PAGES)


def test_records_come_back_as_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "FRAME_BYTES", 2000)
    index = write_archives(pages(spark), f"file:{scratch}/archives")
    got = sorted(map(tuple, read_records(index).select("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload").collect()), key=str)
    keepers = {"<p>one</p>": 7, "": 4}
    want = []
    for page_id, _, html in ROWS:
        data, keeper = (html or "").encode(), keepers.get(html or "")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = keeper is not None and keeper != page_id
        want.append((page_id, "revisit" if revisit else "response", keeper if revisit else None, len(data), digest, None if revisit else data))
    assert got == sorted(want, key=str)
    urls = {row.page_id: row.url for row in read_records(index, payloads=False).collect()}
    assert urls[1] == "http://a.example/x%20y%0D%0AZ:%201" and urls[3] is None and urls[5] == "http://b.example/ü"


def test_single_records_are_read_from_their_frames(spark, scratch):
    index = write_archives(pages(spark), f"file:{scratch}/archives")
    row, = read_records(index.where("page_id = 5")).collect()
    assert row.payload.decode() == ROWS[4][2]


def test_small_payloads_can_be_left_alone(spark, scratch):
    index = write_archives(pages(spark), f"file:{scratch}/archives", min_bytes=1)
    kinds = {row.page_id: row.record_type for row in read_records(index).collect()}
    assert kinds[3] == kinds[4] == "response" and kinds[1] == kinds[2] == "revisit"


def test_files_are_ordinary_zstandard_streams(spark, scratch):
    index = write_archives(pages(spark).coalesce(1), f"file:{scratch}/archives")
    path = index.first().path
    with open(path.removeprefix("file:"), "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    reader = BundleReader(path)
    assert whole == b"".join(reader.frame(n) for n in range(len(reader.sizes)))
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_no_pages_no_files(spark, scratch):
    assert read_records(write_archives(pages(spark, []), f"file:{scratch}/archives")).count() == 0
