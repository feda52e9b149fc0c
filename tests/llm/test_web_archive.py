"""Archives are read back whole, by the seek table, and record by record."""

from __future__ import annotations

import base64
import glob
import hashlib
import tempfile

import pytest
import zstandard

from ledgerloom.llm import web_archive as archive

LARGE = 2**62 + 1
#: Made-up pages: equal and empty payloads, a null, a large key, odd characters and a page over the frame size.
PAGES = [(1, "http://a.example/x y", "<p>one</p>", "extra"), (2, "http://a.example/2", "<p>two</p>", None),
         (3, None, "<p>one</p>", None), (LARGE, "http://a.example/\r\nWARC-Type: x", "<p>one</p>", None),
         (5, "http://a.example/5", None, None), (6, "http://a.example/6", "", None),
         (7, "http://ü.example", "\r\n\r\nWARC/1.1\r\n\r\nü€😀", None), (8, "http://a.example/8", "long " * 20_000, None)]


@pytest.fixture(scope="module")
def written(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, content string").repartition(2)
    archive.write_archives(pages, path, frame_bytes=1_000, file_bytes=3_000)
    return path


def test_records_come_back_whole(spark, written):
    found = {r["page_id"]: r for r in archive.read_archives(spark, written).collect()}
    assert set(found) == {p[0] for p in PAGES}
    smallest = {}
    for page, _, html, _ in sorted(PAGES, key=lambda p: p[0]):
        payload = (html or "").encode()
        first = smallest.setdefault(payload, page)
        row = found[page]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["record_type"] == ("response" if first == page else "revisit")
        assert row["refers_to"] == (None if first == page else first)
        assert row["payload"] == (payload if first == page else None)
    assert found[3]["url"] is None and found[1]["url"] == "http://a.example/x%20y"


def test_plain_tools_unpack_the_files(written):
    files = glob.glob(written + "/part-*")
    assert len(files) > 1
    records = 0
    for name in files:
        with open(name, "rb") as file:
            text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        records += len(list(archive.parse_records(text)))
    assert records == len(PAGES)


def test_single_records_are_fetched_by_place(spark, written):
    places = archive.locate_records(spark, written)
    wanted = {archive.record_id(7), archive.record_id(LARGE)}
    found = {r["record_id"]: r["record"] for r in
             archive.fetch_records(spark, places.where(places.record_id.isin(*wanted))).collect()}
    assert set(found) == wanted
    assert found[archive.record_id(7)].endswith("\r\n\r\nWARC/1.1\r\n\r\nü€😀\r\n\r\n".encode())
    assert archive.fetch_records(spark, places.where("page_id = -1")).count() == 0


def test_empty_table_repeated_rows_and_least_size(spark):
    schema = "page_id long, url string, html string"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archive.write_archives(spark.createDataFrame([], schema), folder + "/none")
    assert archive.read_archives(spark, folder + "/none").count() == 0
    rows = [(1, "u", "same"), (1, "u", "same"), (2, "u", "same"), (3, "u", "same and long"), (4, "u", "same and long")]
    archive.write_archives(spark.createDataFrame(rows, schema), folder + "/some", least_bytes=5)
    found = archive.read_archives(spark, folder + "/some").collect()
    assert sorted((r["page_id"], r["refers_to"] or 0) for r in found) == [(1, 0), (1, 0), (2, 0), (3, 0), (4, 3)]
