"""Tests for table stores, the catalog, scratch storage and the JDBC database."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import MissingTableError, WarehouseError
from tallyhouse.session import settings
from tallyhouse.sources import files, placement, scratch
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.database import SETTINGS_PREFIX, Database
from tallyhouse.sources.files import Journal
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    create_fact_df,
    get_last_physical_plan,
    table,
)


def test_table_can_be_overwritten_with_df_derived_from_itself(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert (
        store.replace({"numbers": spark.range(3), "other": spark.range(1)})["numbers"]
        == 3
    )
    for _ in range(3):
        store.replace({"numbers": store.read("numbers").selectExpr("id + 1 AS id")})
    reopened_store = TableStore(spark, str(tmp_path))
    assert_same_rows(reopened_store.read("numbers"), [(3,), (4,), (5,)])
    assert_same_rows(reopened_store.read("other"), [(0,)])
    assert {slot_dir.name for slot_dir in (tmp_path / "numbers").iterdir()} == {
        "blue",
        "green",
    }


def test_failed_write_leaves_all_tables_unchanged(spark):
    store = CatalogStore(spark)
    store.replace({"first": spark.range(1), "second": spark.range(1)})
    failing_df = spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
    with pytest.raises(PySparkException):
        store.replace({"first": spark.range(5), "second": failing_df})
    for name in ("first", "second"):
        assert store.read(name).count() == spark.table(store.name_of(name)).count() == 1


def test_append_interrupted_during_file_move_is_applied_exactly_once(
    spark, monkeypatch
):
    store = TableStore(spark)
    original_move_parts = files.move_parts
    sales_df = create_fact_df(
        spark, [{"order_date": date(2024, month, 1)} for month in (1, 2)]
    )
    store.replace({"fact_sales": sales_df})

    def fail_after_first_partition(*args):
        original_move_parts(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_parts", fail_after_first_partition)
        store.append("fact_sales", sales_df)
    assert_same_rows(store.read("fact_sales"), sales_df.collect() * 2)
    store.append("fact_sales", sales_df)
    assert_same_rows(store.read("fact_sales", [202402]), sales_df.collect()[1:] * 3)


def test_temporary_checkpoints_are_deleted_on_context_exit(spark):
    with scratch.passing_results(spark):
        temp_file, *_ = scratch.checkpoint(spark.range(3)).inputFiles()
        assert files.exists(spark, temp_file)
    retained_file, *_ = scratch.scratch_table(spark.range(3)).inputFiles()
    assert files.exists(spark, retained_file) and not files.exists(spark, temp_file)


def test_read_all_error_lists_missing_tables(spark):
    with pytest.raises(MissingTableError, match="one, two"):
        TableStore(spark).read_all(["one", "two"])


def test_journal_rejects_conflicting_write_to_same_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for entry_number in range(1, 12):
        journal.add(entry_number, {"writer": entry_number})
    with pytest.raises(WarehouseError, match="another job"):
        journal.add(11, {"writer": "late"})
    assert journal.last() == (11, {"writer": 11})


def test_catalog_tables_are_created_with_schema_and_track_latest_release(
    spark, tmp_path
):
    store = CatalogStore(spark, str(tmp_path / "with space"))
    store.create_tables({"numbers": {"id": "bigint"}})
    empty_df = spark.table(store.name_of("numbers"))
    assert (empty_df.dtypes, empty_df.count()) == ([("id", "bigint")], 0)
    store.replace({"numbers": spark.range(1).selectExpr("id", "'new' AS note")})
    assert_same_rows(spark.table(store.name_of("numbers")), [(0, "new")])


def test_rejects_write_to_namespace_owned_by_another_store(spark):
    owner_store = CatalogStore(spark)
    owner_store.replace({"numbers": spark.range(2)})
    conflicting_store = CatalogStore(spark, namespace=owner_store.namespace)
    with pytest.raises(WarehouseError, match="belongs to"):
        conflicting_store.replace({"numbers": spark.range(5)})
    assert spark.table(owner_store.name_of("numbers")).count() == 2
    assert not conflicting_store.release().tables


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_file, *_ = scratch.scratch_table(spark.range(3)).inputFiles()
    assert Path(scratch.get_checkpoint_folder(spark)).name in Path(scratch_file).parts


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_jdbc_round_trip_preserves_rows_and_overwrite_is_idempotent(spark):
    texts = [None, "", " padded ", "Ünï😀", "long " * 20_000]
    days = [
        None,
        date(1677, 9, 22),
        *(date(2024, 1, 1) + timedelta(offset) for offset in range(6)),
    ]
    rows = [(text, day) for text in texts for day in days]
    database = Database(Database.embedded(spark).url, connections=4)
    for _ in range(2):
        database.replace_table(
            "notes", table(spark, rows, text="string", day="date"), len(rows)
        )
    stored_df = database.read_table(spark, "notes", "day")
    assert_same_rows(stored_df, rows)
    assert stored_df.rdd.getNumPartitions() == 5
    with pytest.raises(WarehouseError, match="holds 2 rows"):
        database.replace_table("numbers", spark.range(2), row_count=3)


def test_connection_settings_load_from_session_and_repr_hides_secrets(spark):
    # The URL and password are dummy values.
    options = {"url": "jdbc:none://hidden", "password": "hidden", "connections": "3"}
    with settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        database = Database.from_settings(spark)
    assert database == Database(options["url"], {"password": "hidden"}, 3)
    assert "hidden" not in repr(database)


def test_large_load_writes_large_partitions_directly_and_compacts_small_ones(
    spark, tmp_path
):
    date_expr = "CASE id % 1000 WHEN 0 THEN NULL WHEN 1 THEN DATE'2023-05-01' ELSE DATE'2024-01-01' END"
    sales_df = spark.range(200_000, numPartitions=2).selectExpr(
        "id % 7 AS id", f"{date_expr} order_date"
    )
    store = TableStore(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4kb"}):
        assert (
            store.replace({"fact_sales": scratch.scratch_table(sales_df)})["fact_sales"]
            == 200_000
        )
    months = [path.parent.name.split("=")[1] for path in tmp_path.rglob("*.parquet")]
    assert sorted(months) == ["0", "202305", "202401", "202401"]
    stored_df = store.read("fact_sales")
    assert_same_rows(
        *(df.groupBy(sales_df.columns).count() for df in (stored_df, sales_df))
    )


def test_large_load_supports_union_of_sources(spark):
    sales_df = scratch.scratch_table(
        create_fact_df(spark, [{"order_date": date(2024, 1, 1)}, {}])
    )
    store = TableStore(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1kb"}):
        store.replace({"fact_sales": sales_df.union(sales_df)})
    assert_same_rows(store.read("fact_sales"), sales_df.union(sales_df))


def test_blue_and_green_copies_use_zstd_compression(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    sales_df = create_fact_df(spark, [{"quantity": 1}]).coalesce(1)
    for _ in range(2):
        store.replace({"staged": sales_df, "fact_sales": sales_df})
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 4


def test_large_parquet_file_has_task_sized_row_groups(spark, tmp_path):
    incompressible_df = spark.range(
        placement.TASK_BYTES // 4, numPartitions=1
    ).selectExpr("xxhash64(id) AS id")
    TableStore(spark, str(tmp_path)).replace({"staged": incompressible_df})
    (footer,) = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    assert (
        max(row_group.total_byte_size for row_group in row_groups)
        < 1.1 * placement.TASK_BYTES
    )


def test_large_load_does_not_sort_rows(spark):
    date_expr = "date_add(DATE'2024-01-01', int(id % 90)) AS order_date"
    sales_df = scratch.scratch_table(spark.range(5_000).selectExpr(date_expr))
    store = TableStore(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500b"}):
        store.replace({"fact_sales": sales_df})
    plan = get_last_physical_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_same_rows(store.read("fact_sales"), sales_df)


def test_large_load_supports_more_partitions_than_open_file_limit(spark, monkeypatch):
    monkeypatch.setattr(placement, "OPEN_FILES", 2)
    date_expr = "add_months(DATE'2024-01-01', int(id % 7)) AS order_date"
    sales_df = scratch.scratch_table(spark.range(500).selectExpr("id", date_expr))
    store = TableStore(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1kb"}):
        store.replace({"fact_sales": sales_df})
    assert_same_rows(store.read("fact_sales"), sales_df)
