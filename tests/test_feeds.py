"""Tests for reading source feed files. All test data, valid or malformed, is synthetic."""

from itertools import product
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import MissingColumnError, MissingFeedError
from tallyhouse.schemas import ERP_FEEDS, LOCATIONS, SALES
from tallyhouse.session import settings
from tallyhouse.sources import csv_files
from tallyhouse.sources.feeds import locate_feeds
from tallyhouse.sources.lines import read_lines
from tallyhouse.warehouse.delivery import FeedBatch
from tests.support import assert_same_rows

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_delivery(spark, folder, feed, content):
    (folder / feed.file_name).write_bytes(content.encode())
    return FeedBatch(spark, str(folder))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_resolves_columns_by_name_and_preserves_values(spark, tmp_path, ending):
    records = [
        "\N{BYTE ORDER MARK}CNTRY,CID",
        " A ,K-1",
        '"B, ""C""\nD\\",K-2',
        "NA,",
        "#E",
        "",
    ]
    staged_df = create_delivery(
        spark, tmp_path, LOCATIONS, ending.join(records)
    ).staged(LOCATIONS)
    assert_same_rows(
        staged_df, [("K1", " A "), ("K2", 'B, "C"\nD\\'), (None, None), (None, "#E")]
    )


def test_preserves_all_special_character_combinations(spark, tmp_path):
    values = ["".join(characters) for characters in product('\r\n",\\ #\0', repeat=3)]
    records = "".join('K,"' + value.replace('"', '""') + '"\n' for value in values)
    df = create_delivery(spark, tmp_path, LOCATIONS, f"cid,cntry\n{records}").raw(
        LOCATIONS
    )
    assert_same_rows(df, [("K", value) for value in values])


@pytest.mark.parametrize("records", [1, 1000])
def test_each_part_file_uses_its_own_header(spark, tmp_path, records):
    folder = tmp_path / LOCATIONS.file_name
    folder.mkdir()
    (folder / "one.csv").write_text("cid,cntry\n" + 'K1,"A\nB"\n' * records)
    (folder / "two.csv").write_text("CNTRY,note,cid\nB,,K2\n")
    with settings(spark, SMALL_PARTITIONS_CONF):
        df = FeedBatch(spark, str(tmp_path)).raw(LOCATIONS)
        assert_same_rows(df, [("K1", "A\nB")] * records + [("K2", "B")])
    (folder / "three.csv").write_text("cid\nK3\n")
    with pytest.raises(MissingColumnError, match="three.csv"):
        FeedBatch(spark, str(tmp_path)).raw(LOCATIONS)


def read_in_one_task(spark, folder):
    return FeedBatch(spark, folder).raw(LOCATIONS).collect()


def read_in_many_tasks(spark, folder):
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}),
        patch.object(csv_files, "LINES_PER_STRETCH", 2),
    ):
        return read_in_one_task(spark, folder)


READERS = [read_in_one_task, read_in_many_tasks]


@pytest.mark.parametrize("read", READERS)
@pytest.mark.parametrize(
    ("content", "countries"),
    [
        ('cid,cntry\r\nK,"a\r\nb"\r\nK,c\r\n', ["a\r\nb", "c"]),
        ("cid,cntry\nK,A\r\n   \nK,B\n", ["A", "B"]),
        ('cntry,cid\r\n5" pan,K\n"",K\r\n', ['5" pan', None]),
        (
            '\ncid,cntry\nK,"\n""\n\n,\nx\nK,"\nK,1"\nK,",""\n"\nK,"b"',
            ['\n"\n\n,\nx\nK,', '1"', ',"\n', "b"],
        ),
    ],
)
def test_parsed_records_are_independent_of_file_splits(
    spark, tmp_path, read, content, countries
):
    folder = create_delivery(spark, tmp_path, LOCATIONS, content).folder
    assert_same_rows(read(spark, folder), [("K", country) for country in countries])


@pytest.mark.parametrize("read", READERS)
@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        ('K1,"open\n' + "K2,B\n" * 10, "a quote is not closed"),
        ('K1,"open\nK2,B\nK3,"C"\n', "a quote is not closed"),
        ('K1,5" pan,extra\n', "more fields"),
    ],
)
def test_malformed_csv_raises_instead_of_dropping_data(
    spark, tmp_path, read, records, complaint
):
    folder = create_delivery(spark, tmp_path, LOCATIONS, f"cid,cntry\n{records}").folder
    with pytest.raises(PySparkException, match=f"LOC_A101.csv: {complaint}"):
        read(spark, folder)


@pytest.mark.parametrize("task_bytes", ["300", "128m"])
def test_random_csv_files_round_trip(spark, tmp_path, monkeypatch, task_bytes):
    rng = Random(0)
    folder = tmp_path / LOCATIONS.file_name
    expected = []
    folder.mkdir()

    def encode_field(value):
        is_plain = not value.startswith('"') and not set(value) & set(",\r\n")
        return (
            value
            if is_plain and rng.random() < 0.8
            else '"' + value.replace('"', '""') + '"'
        )

    for file_index in range(10):
        values = (
            "".join(rng.choices('"""",\n\n\r é', k=rng.randrange(5)))
            for _ in range(160)
        )
        rows = list(zip(values, values))
        records = [
            ",".join(map(encode_field, row)) + rng.choice(["\n", "\r\n"])
            for row in rows
        ]
        (folder / f"{file_index}.csv").write_bytes(
            "".join(["cid,cntry\n", *records]).encode()
        )
        expected += [(key or None, country or None) for key, country in rows]
    monkeypatch.setattr(csv_files, "LINES_PER_STRETCH", 5)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        assert_same_rows(FeedBatch(spark, str(tmp_path)).raw(LOCATIONS), expected)


def test_repeated_header_is_read_as_data(spark, tmp_path):
    df = create_delivery(spark, tmp_path, LOCATIONS, "cid,cntry\nK,A\ncid,cntry\n").raw(
        LOCATIONS
    )
    assert_same_rows(df, [("K", "A"), ("cid", "cntry")])


def test_infers_extra_column_types_from_all_values(spark, tmp_path):
    content = "cid,cntry,whole,gap,point,mixed\nK,A,-1,1,1,1\nK,A,2,N/A,2.0,2x\n"
    df = create_delivery(spark, tmp_path, LOCATIONS, content).raw(
        LOCATIONS, extra_columns=True
    )
    assert_same_rows(
        df.drop("cid", "cntry"), [(-1, 1.0, 1.0, "1"), (2, None, 2.0, "2x")]
    )


def test_missing_parquet_column_raises(spark, tmp_path):
    spark.sql("SELECT 'K' AS cid").write.parquet(str(tmp_path / "loc_a101.parquet"))
    with pytest.raises(MissingColumnError, match="cntry"):
        FeedBatch(spark, str(tmp_path)).raw(LOCATIONS)


def test_casts_numeric_fields_and_preserves_extra_columns(spark, tmp_path):
    content = (
        f"shop.no,{','.join(SALES.columns)}\nN/A,O1,P,12.0,20240229.0,soon,,1.5,NaN,3\n"
    )
    row = (
        create_delivery(spark, tmp_path, SALES, content)
        .fact_sales(extra_columns=True)
        .first()
    )
    assert (row.customer_id, str(row.order_date), row.ship_date) == (
        12,
        "2024-02-29",
        None,
    )
    assert (row.sales_amount, row.quantity, row.unit_price, row["shop.no"]) == (
        1.5,
        None,
        3,
        None,
    )


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("O1,P,twelve,,,,,,", "unreadable value in sls_cust_id"),
        ("O1,P,1,,,,,,,x", "more fields"),
    ],
)
def test_malformed_record_fails_job(spark, tmp_path, record, complaint):
    batch = create_delivery(
        spark, tmp_path, SALES, f"{','.join(SALES.columns)}\n{record}\n"
    )
    with pytest.raises(PySparkException, match=complaint):
        batch.fact_sales().collect()


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    batch = create_delivery(spark, tmp_path, LOCATIONS, "CID,LAND\nK,A\n")
    with pytest.raises(MissingColumnError, match="cntry"):
        batch.raw(LOCATIONS)
    with pytest.raises(MissingFeedError, match="CUST_AZ12.csv, .*PX_CAT_G1V2.csv"):
        locate_feeds(spark, dict.fromkeys(ERP_FEEDS, batch.folder))


@pytest.mark.parametrize(
    ("field", "country", "ending"),
    [
        ('"A, B"', "A, B", "\n"),
        ('"A\n\n""B"",\r\nC"', 'A\n\n"B",\r\nC', "\n"),
        ('"A\nB"', "A\nB", "\r\n"),
        ('12" wide', '12" wide', "\n"),
    ],
)
def test_reads_large_file_in_parallel(spark, tmp_path, field, country, ending):
    header = '\N{BYTE ORDER MARK}"CID",cntry'
    records = [f"K{i},{field if i % 3 else 'plain'}" for i in range(1000)]
    expected = [(f"K{i}", country if i % 3 else "plain") for i in range(1000)]
    batch = create_delivery(
        spark, tmp_path, LOCATIONS, ending.join([header, *records, "", "short", ""])
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        df = batch.raw(LOCATIONS)
        assert_same_rows(df, [*expected, ("short", None)])
        assert df.rdd.getNumPartitions() > 2


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {"large": [f"line {i}" for i in range(2000)], "gaps": ["a", "", "b"]}
    (tmp_path / "sales_csv").mkdir()
    for name, lines in contents.items():
        (tmp_path / "sales_csv" / name).write_text("\n".join(lines))
    expected = [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, 1)
    ]
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_same_rows(read_lines(spark, str(tmp_path), "sales_csv"), expected)
