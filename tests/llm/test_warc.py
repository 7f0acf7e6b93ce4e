"""Tests for WARC round trips and for reading each record exactly once, regardless of split boundaries."""

import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest

from castgauge.llm.queries import warc_digests
from castgauge.llm.warc import read_warc, write_warc
from castgauge.llm.warc_records import GZIP_MAGIC, WarcReader, serialize_record
from tests.llm.corpus import STATEMENTS, generate_text, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    rows_of,
    run_statement,
    session_settings,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block, level=6):
    return serialize_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content, split_bytes):
    reader = WarcReader(pa.BufferReader(content))
    starts = range(0, len(content), split_bytes)
    return [
        record
        for start in starts
        for record in reader.records(start, min(start + split_bytes, len(content)))
    ]


@pytest.mark.parametrize("size", [1, 7, 300, 10**6])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(size):
    gzip_like_payloads = [
        GZIP_MAGIC * 9,
        gzip.compress(b"WARC/1.1 but no record"),
        make_gzip_member(b"inner") * 3,
    ]
    blocks = [b"first", *gzip_like_payloads, b"", b"last", gzip_like_payloads[-1]]
    content = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert [record.block for record in read_in_ranges(content, size)] == blocks


@pytest.mark.parametrize("size", [9_000, 70_001])
def test_reads_records_and_nested_archives_spanning_multiple_splits(size):
    random_bytes = random.Random(1).randbytes
    blocks = [
        random_bytes(150_000),
        b"".join(make_gzip_member(random_bytes(900)) for _ in range(200)),
        *(random_bytes(3000) for _ in range(60)),
    ]
    assert [
        record.block
        for record in read_in_ranges(
            b"".join(make_gzip_member(b, 0) for b in blocks), size
        )
    ] == blocks


@pytest.mark.parametrize("size", [1, 50, 10**6])
def test_corruption_is_reported_once_without_losing_valid_records(size):
    # Deliberately corrupted input: leading junk, a gzip member with a bad checksum, and a truncated member.
    parts = [
        b"junk",
        make_gzip_member(b"a"),
        make_gzip_member(b"broken")[:-6] + b"oops!!",
        make_gzip_member(b"b"),
        make_gzip_member(b"c"),
        make_gzip_member(b"cut")[:30],
    ]
    records = read_in_ranges(b"".join(parts), size)
    assert [record.block if record.fields else None for record in records] == [
        None,
        b"a",
        None,
        b"b",
        b"c",
        None,
    ]
    assert [record.end - record.offset for record in records] == list(map(len, parts))


@pytest.mark.parametrize(
    "length", ["", "-1", "2", "9" * 5000], ids=["empty", "negative", "wrong", "endless"]
)
def test_invalid_content_length_is_reported_as_corrupt(length):
    # Build a synthetic record with an invalid Content-Length header.
    corrupt_record = gzip.compress(
        f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {length}\r\n\r\nx\r\n\r\n".encode()
    )
    valid_record = serialize_record({"WARC-Type": "response"}, b"abc")
    data = valid_record + corrupt_record + valid_record
    records = WarcReader(pa.BufferReader(data)).records(0, len(data))
    assert [(bool(record.fields), record.block) for record in records] == [
        (True, b"abc"),
        (False, b""),
        (True, b"abc"),
    ]


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        large_html,
        small_html,
        large_html,
        None,
        small_html,
        "",
        large_html,
        generate_text(1, 200_000),
        *(generate_text(n // 2, 400) for n in range(12)),
    ]
    rows = [
        (page_id, f"http://a.example/{page_id} é\r\nX: y", html)
        for page_id, html in enumerate(htmls)
    ]
    output_dir = str(tmp_path / "with space%20")
    with session_settings(spark, LARGE_DATA_CONF):
        write_warc(
            with_conflicting_columns(
                create_df(
                    spark, PAGES_SCHEMA, [*rows, rows[0], (None, None, large_html)]
                )
            ),
            output_dir,
        )
    records = rows_of(read_warc(spark, output_dir, split_bytes=20_000))
    records_by_id = {record["record_id"]: record for record in records}
    assert len(records) == len(rows) + 2
    for record in records:
        payload = (
            large_html if record["page_id"] is None else htmls[record["page_id"]] or ""
        ).encode()
        assert (
            records_by_id[record["refers_to_record"] or record["record_id"]]["payload"]
            == payload
        )
        assert (record["payload_bytes"], record["stated_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
    revisits = sorted(
        (row["page_id"], row["refers_to"])
        for row in records
        if row["record_type"] == "revisit"
    )
    assert revisits == [
        (0, 6),
        (0, 6),
        (2, 6),
        *((page_id, page_id + 1) for page_id in range(8, 20, 2)),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir).glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(records)
        and b"/1%20%C3%A9%0D%0AX:%20y\r\n" in decompressed
    )


def test_empty_input_returns_no_records(spark, out):
    assert write_warc(create_df(spark, PAGES_SCHEMA, []), out).isEmpty()
    assert read_warc(spark, out).isEmpty()


def test_warc_digests_match_reference_sql(spark, tiny_dir, tmp_path):
    pages_df = spark.read.parquet(f"{tiny_dir}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "-1 - page_id", "url", "if(page_id % 3 = 0, NULL, html)"
    )
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    digests_df = warc_digests(spark, str(tmp_path))
    assert collect_sorted_tuples(digests_df.select("record_type").distinct()) == [
        ("response",),
        ("revisit",),
    ]
    assert_same_rows(
        rows_of(digests_df), run_statement(STATEMENTS["warc_digests"], str(tmp_path))
    )
