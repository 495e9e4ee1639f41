"""WARC round-trip tests, including synthetic pages whose content looks like WARC records."""

import gzip
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import reports
from tallyhouse.llm.warc_reader import CorruptArchiveError, read_records
from tallyhouse.llm.web_archives import read_captures, resolve_revisits, write_pages
from tests.llm.corpora import random_text, run_reference_sql
from tests.support import assert_same_rows, table


def record(block, version="1.1"):
    headers = (
        f"WARC-Type: resource\r\nNote: two\r\n  lines\r\ncontent-length: {len(block)}"
    )
    return f"WARC/{version}\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def pages(spark, rows):
    extra_columns = {name: F.lit(1) for name in ("digest", "original", "payload")}
    return table(
        spark, rows, page_id="bigint", url="string", html="string"
    ).withColumns(extra_columns)


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_nested_records_are_treated_as_payload(spark, tmp_path, range_bytes):
    # The third block contains a nested record that shares its terminator with the outer record.
    blocks = [b"", record(b"inner") * 9, record(b"joins")[:-4]]
    blocks += [bytes(range(256)) * 3, b"WARC/1.1\r\n"]
    records = [record(block, version) for version in ("1.0", "1.1") for block in blocks]
    (tmp_path / "a b%20.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    actual = sorted(
        read_records(spark, str(tmp_path), range_bytes=range_bytes).collect()
    )
    assert [row.payload for row in actual] == blocks * 2
    assert [row.offset for row in actual] == [0, *accumulate(map(len, records[:-1]))]
    assert {row.headers["note"] for row in actual} == {"two lines"}


def test_corrupt_file_raises_unless_salvage_is_enabled(spark, tmp_path):
    # Both files are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") * 2)[:-9]
    )
    (tmp_path / "noise.warc").write_bytes(b"noise" + record(b"unreachable"))
    with pytest.raises(CorruptArchiveError, match="cut.warc") as exc_info:
        read_records(spark, str(tmp_path))
    assert exc_info.value.offset == len(record(b"whole"))
    salvaged_df = read_records(spark, str(tmp_path), salvage=True, range_bytes=50)
    assert [row.payload for row in salvaged_df.collect()] == [b"whole"]


@pytest.mark.parametrize("range_bytes", [997, 1 << 20])
def test_nested_gzip_members_are_treated_as_payload(spark, tmp_path, range_bytes):
    # Compression level 0 stores the first block, itself a gzipped archive, byte for byte.
    blocks = [
        gzip.compress(record(b"inner")) * 30,
        b"",
        random_text(1, 9000).encode(),
        b"\x1f\x8b\x08",
    ]
    members = [
        gzip.compress(record(block), level) for level in (0, 9) for block in blocks
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(map(record, blocks))))
    (tmp_path / "c.warc").write_bytes(b"".join(map(record, blocks)))
    actual = sorted(
        read_records(spark, str(tmp_path), range_bytes=range_bytes).collect(),
        key=lambda row: (row.path, row.offset),
    )
    assert [row.payload for row in actual] == blocks * 4
    assert [row.offset for row in actual[:12]] == [
        0,
        *accumulate(map(len, members[:-1])),
        *[0] * 4,
    ]


def test_corrupt_gzip_member_raises_unless_salvage_is_enabled(spark, tmp_path):
    valid_member = gzip.compress(record(b"whole"))
    second_member = gzip.compress(record(b"second"), 0)
    # The second gzip member of each file is intentionally corrupt.
    corrupt_tails = {
        "checksum": second_member.replace(b"second", b"Second") + valid_member,
        "cut": second_member[:-3],
        "half_record": gzip.compress(record(b"second")[:-9]) + valid_member,
        "no_record": gzip.compress(bytes(3 << 20)) + valid_member,
    }
    for name, tail in corrupt_tails.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(valid_member + tail)
    with pytest.raises(CorruptArchiveError, match="checksum") as exc_info:
        read_records(spark, str(tmp_path))
    assert exc_info.value.offset == len(valid_member)
    salvaged_df = read_records(spark, str(tmp_path), salvage=True)
    assert [row.payload for row in salvaged_df.collect()] == [b"whole"] * len(
        corrupt_tails
    )


def test_gzipped_page_over_16_mb_round_trips(spark, tmp_path):
    html_expr = "repeat(string(id), IF(id = 1, 17000000, 5)) AS html"
    pages_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS page_id", "'' AS url", html_expr
    )
    write_pages(pages_df, str(tmp_path / "archives"), compress=True)
    actual_df = read_captures(spark, str(tmp_path / "archives")).selectExpr(
        "page_id", "sha1(payload)"
    )
    assert (
        sorted(actual_df.collect())
        == pages_df.selectExpr("page_id", "sha1(html)").collect()
    )


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    large = "é" * 500
    small = "x" * 999
    nested = record(b"inner").decode() * 20
    rows = [
        (1, "http://a.example/1", large),
        (3, "http://a.example/3", large),
        (3, "http://a.example/3", large),
        (2, None, large),
        (2, None, large),
        (None, "http://a.example/", large),
        (4, "http://a.example/a b\r\n\r\nWARC/1.1", small),
        (5, "", small),
        (6, "http://a.example/6", None),
        (7, "http://a.example/7", "\r\n\r\n"),
        (8, "http://a.example/8", nested),
        (9, "http://a.example/9", random_text(1, 300_000)),
    ]
    archive_dir = str(tmp_path / "archives")
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    write_pages(
        pages(spark, rows), archive_dir, captured_at=captured_at, compress=compress
    )
    actual = resolve_revisits(read_captures(spark, archive_dir), "payload").collect()
    assert_same_rows(
        [(row.page_id, row.payload, row.refers_to) for row in actual],
        [
            (page_id, (html or "").encode(), 3 if page_id in (1, 2) else None)
            for page_id, _, html in rows
        ],
    )
    assert all(
        row.record_type == ("revisit" if row.refers_to else "response")
        for row in actual
    )
    urls = {row.page_id: row.url for row in actual}
    assert (urls[2], urls[4]) == (
        "about:blank",
        "http://a.example/a%20b%0D%0A%0D%0AWARC/1.1",
    )
    archive_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "archives").glob("part-*")
    )
    archive_bytes = gzip.decompress(archive_bytes) if compress else archive_bytes
    assert archive_bytes.count(large.encode()) == 3
    assert archive_bytes.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == len(rows)


def test_archived_pages_on_sample_corpus(spark, small_feeds):
    expected = run_reference_sql("archived_pages", small_feeds, "pages")
    assert_same_rows(reports.archived_pages(spark, small_feeds), expected)


def test_empty_input_round_trips(spark, tmp_path):
    write_pages(pages(spark, []), str(tmp_path / "archives"))
    assert read_captures(spark, str(tmp_path / "archives")).collect() == []
