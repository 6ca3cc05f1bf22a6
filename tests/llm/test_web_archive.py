"""Archives come back whole, also when payloads hold record marks, over any byte ranges."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest

from drawstats.llm.web_archive import (GAP, HTTP_HEAD, MARK, archive_pages, archived_pages, read_archive,
                                       write_archive)
from drawstats.session import run_folder

SCHEMA = "page_id long, url string, html string, header string"
# Made-up record that only pretends to be one: it stands inside a payload.
FAKE = f"{MARK}WARC-Type: response\r\nContent-Length: 3{GAP}abc{GAP}"
PAGES = [(1, "http://a.example/", "<p>one</p>", "x"), (2, None, None, None), (3, "http://b.example/\r\nX: y", "", "x"),
         (4, "http://c.example/", f"before {FAKE}{FAKE} after", "x"), (5, "http://d.example/", "<p>one</p>", "x"),
         (6, "http://e.example/", MARK, None), (7, "http://f.example/", "é" * 5000 + MARK + "ü", "x"),
         (8, "http://f.example/", f"{MARK}Content-Length: 99999999{GAP}", "x"), (9, "u", "end", "x")]


def expected(pages):
    first = {}
    for page_id, _, html, *_ in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    rows = []
    for page_id, _, html, *_ in pages:
        data, owner = (html or "").encode(), first[html or ""]
        rows.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if owner == page_id else "revisit", None if owner == page_id else owner))
    return sorted(rows)


@pytest.mark.parametrize("range_bytes", ["64m", "3000", "150"])
def test_round_trip_with_marks_inside_payloads(spark, table, range_bytes):
    folder = run_folder(spark, "test_archive")
    write_archive(table(PAGES, SCHEMA, 2), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    try:
        rows = archived_pages(read_archive(spark, folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, rows)) == expected(PAGES)


def test_payload_bytes_are_unchanged(spark, table):
    folder = run_folder(spark, "test_archive")
    write_archive(table(PAGES[3:4], SCHEMA, 1), folder)
    (record,) = read_archive(spark, folder).collect()
    assert record["start"] == 0
    assert bytes(record["block"]).decode() == HTTP_HEAD + PAGES[3][2]


def test_nothing_is_read_behind_a_damaged_record(spark, table):
    folder = run_folder(spark, "test_archive")
    good = f"WARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 2{GAP}ok{GAP}"
    bad = good.replace("Length: 2", "Length: 7")
    text = "".join(MARK + r for r in (good, good, bad, good)).removesuffix(GAP)
    table([(text,)], "value string", 1).coalesce(1).write.option("lineSep", GAP).text(folder)
    assert sorted(r["start"] for r in read_archive(spark, folder).collect()) == [0, len(MARK + good)]


def test_empty_table(spark, table):
    folder = run_folder(spark, "test_archive")
    write_archive(table([], SCHEMA, 1), folder)
    assert archived_pages(read_archive(spark, folder)).collect() == []


def test_stored_pages(spark, sf_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, archive_pages(spark, sf_dir).collect())) == expected(pages)
