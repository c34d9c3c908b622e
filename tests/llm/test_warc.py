"""Archives read back, against payloads grouped in plain Python."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import prose
from tubelens.llm.warc import (
    archived_pages, chunked, decode_payloads, dechunked, join_segments, read_archives, read_records, write_archives,
)

SCHEMA = "page_id long, url string, html string"


def odd_pages(spark):
    """Made up: version lines and separators inside pages, line ends in urls, copies, null and very long pages."""
    long_page = prose(1, 40_000) + "é" * 50_000
    rows = [(5, "http://a/1", "same"), (3, "http://a/2", "same"), (9, None, "same"), (None, "http://a/3", "same"),
            (10, "http://a b\r\nWARC-Type: revisit", None), (11, "http://é/4", ""), (12, "x", long_page), (12, "x", long_page),
            (13, "y", long_page), (14, "z", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n\r\n\r\n"),
            (15, "z", "\r\n\r\nWARC/1.1\r\n" * 3000), (16, "z", "\r\n"), (17, "z", "0\r\n\r\n"), (None, None, None),
            (5, "http://a/1", "same")]
    return spark.createDataFrame(rows + [(100 + i, f"u{i}", prose(i, i)) for i in range(40)], SCHEMA)


def expected_rows(rows):
    first = {}
    for page_id, _, html in rows:
        key = html or ""
        first[key] = min(first.get(key, (True, 0)), (page_id is None, page_id or 0))
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        none, least = first[html or ""]
        if (page_id is None, page_id or 0) == (none, least):
            yield page_id, len(payload), digest, "response", None
        else:
            yield page_id, len(payload), digest, "revisit", least


def test_pages_are_described_as_archived(spark, scratch):
    odd_pages(spark).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    found = sorted(map(tuple, archived_pages(spark, scratch).collect()), key=repr)
    assert found == sorted(expected_rows(odd_pages(spark).collect()), key=repr)


def test_payloads_come_back_whole_from_segments(spark, scratch):
    pages = odd_pages(spark).withColumn("record_id", F.lit(1))
    write_archives(pages, f"{scratch}/archives")
    records = read_records(spark, f"{scratch}/archives")
    assert records.where("type = 'continuation'").count() > 10
    found = [(r["page_id"], bytes(r["payload"]).decode()) for r in read_archives(spark, f"{scratch}/archives").collect()
             if r["type"] == "response"]
    whole = {(None if i is None else str(i), h or "") for i, _, h in odd_pages(spark).collect()}
    assert set(found) <= whole and len(found) == 1 + len({h for _, h in whole})  # one response is a repeated row


def test_a_missing_segment_is_an_error(spark, scratch):
    write_archives(odd_pages(spark), f"{scratch}/archives")
    records = read_records(spark, f"{scratch}/archives").where("segment IS NULL OR segment != 2")
    with pytest.raises(Exception, match="segments missing"):
        decode_payloads(join_segments(records)).collect()


def test_no_pages(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).count() == 0


@pytest.mark.parametrize("size", [0, 1, 8191, 8192, 8193, 50_000])
def test_chunks_lead_back(size):
    payload = bytes(i % 251 for i in range(size))
    assert dechunked(chunked(payload)) == payload
    assert dechunked(b"3;note=1\r\nabc\r\n0\r\n\r\n") == b"abc"
