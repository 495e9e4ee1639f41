"""Tests that streaming jobs match batch results after a restart replays the last micro-batch."""

from pathlib import Path

import pytest

from tallyhouse.crosscheck import load_sql
from tallyhouse.schemas import CUSTOMERS, SALES
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import customers, new_customers, sales
from tallyhouse.streaming.runner import FileStreamSource
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.records import CustomerTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_feed_rows,
    write_feed,
)


@pytest.fixture
def replay(spark, odd_feeds, tmp_path):
    """Return a runner that streams each feed as three files, restarting the job after two.

    The last checkpoint commit is deleted before the restart to force a micro-batch replay.
    """

    def run_with_restart(start_query, *feeds):
        store = TableStore(spark, str(tmp_path / "store"))
        sources = [
            FileStreamSource(str(tmp_path / feed), files_per_batch=1) for feed in feeds
        ]
        for file_indices in ([0, 1], [2]):
            for commit_file in tmp_path.glob("store/_progress/*/commits/*1*"):
                commit_file.unlink()
            for feed, source in zip(feeds, sources):
                for file_index in file_indices:
                    rows = read_feed_rows(odd_feeds, feed)[file_index::3]
                    write_feed(Path(source.folder, f"{file_index}.parquet"), feed, rows)
            query = start_query(*sources, store)
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return store

    return run_with_restart


def test_facts_are_appended_exactly_once(replay, odd_feeds):
    stored_df = replay(sales.load_facts, "sales_details").read("fact_sales")
    assert_matches_sql(stored_df, odd_feeds, load_sql("fact_sales"))


def test_csv_stream_maps_columns_by_each_file_header(spark, tmp_path):
    store = TableStore(spark)
    source = FileStreamSource(str(tmp_path), "csv")
    header = ",".join(SALES.columns)
    reversed_header = ",".join(reversed(SALES.columns)).upper()
    (tmp_path / "usual.csv").write_text(f"{header}\nO1,P,1\n")
    (tmp_path / "odd [1].csv").write_text(
        f'shop,{reversed_header}\nx,,,,,,,2,P,"O\n2"\n'
    )
    sales.load_facts(source, store).awaitTermination()
    (tmp_path / "later.csv").write_text(f"{header}\nO3,P,3\n")
    sales.load_facts(source, store).awaitTermination()
    stored_df = store.read("fact_sales").select("order_number", "customer_id")
    assert_same_rows(stored_df, [("O1", 1), ("O\n2", 2), ("O3", 3)])


def test_monthly_sales_are_published_after_each_batch(replay, odd_feeds):
    store = replay(sales.track_monthly_sales, "sales_details")
    expected_sql = "SELECT * EXCLUDE (month_start) FROM ${sales_by_month}"
    assert_matches_sql(store.read("sales_by_month"), odd_feeds, expected_sql)
    assert store.release().number == 4


def test_top_customers(spark, replay, odd_feeds):
    warehouse = TableStore(spark)
    warehouse.replace({"dim_customers": FeedBatch(spark, odd_feeds).dim_customers()})

    def start_query(source, store):
        return sales.track_top_customers(source, warehouse, store)

    store = replay(start_query, "sales_details")
    assert_matches_sql(
        store.read("top_customers"), odd_feeds, load_sql("top_customers")
    )


def test_deduplicates_sales_updates_and_preserves_session_config(
    spark, replay, odd_feeds
):
    conf_before = spark.conf.getAll
    store = replay(sales.store_first_deliveries, "sales_updates")
    stored_df = spark.read.parquet(store.path("sales_deliveries"))
    assert_matches_sql(stored_df, odd_feeds, load_sql("distinct_sales_updates"))
    assert spark.conf.getAll == conf_before


def test_feed_lateness(replay, odd_feeds):
    store = replay(sales.track_feed_lateness, "sales_updates")
    assert_matches_sql(
        store.read("feed_lateness"), odd_feeds, load_sql("feed_lateness")
    )


def test_customer_updates_are_upserted_or_quarantined(replay, odd_feeds):
    customer_table = CustomerTable(
        replay(customers.upsert_customers, "cust_info_updates")
    )
    assert_matches_sql(
        customer_table.read(), odd_feeds, load_sql("latest_customer_updates")
    )
    rejected_sql = """
        SELECT update_id FROM cust_info_updates
        EXCEPT SELECT update_id FROM ${accepted_customer_updates}
    """
    assert_matches_sql(
        customer_table.rejects().select("update_id"), odd_feeds, rejected_sql
    )


@pytest.mark.usefixtures("tiled")
def test_sales_are_joined_to_new_customer_records(spark, replay, odd_feeds):
    known_ids_df = FeedBatch(spark, odd_feeds).raw(CUSTOMERS).select("cst_id")

    def start_query(sales_source, customer_source, store):
        return new_customers.match_new_customers(
            sales_source, customer_source, known_ids_df, store
        )

    joined_df = new_customers.new_customer_sales(
        replay(start_query, "sales_updates", "cust_info_updates")
    )
    assert_matches_sql(joined_df, odd_feeds, load_sql("new_customer_sales"))
    assert 0 < joined_df.dropna().count() < joined_df.count()
