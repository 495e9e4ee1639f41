"""Tests for merges: partition rewrites, atomicity, idempotency and out-of-order updates."""

from datetime import date, datetime

import pytest

from tallyhouse.crosscheck import load_sql
from tallyhouse.operators import joins, upsert
from tallyhouse.schemas import CUSTOMER_UPDATES, CUSTOMERS, SALES_UPDATES
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.records import CustomerTable, MergeCounts, SalesFactTable
from tests.support import assert_matches_sql, assert_same_rows, create_fact_df, table

UPDATES = [
    (1, datetime(2025, 1, 2), "moved", "P", 1, 20240305, None, None, 7.0),
    (2, datetime(2025, 1, 1), "moved", "P", 1, 20240405, None, None, 8.0),
    (3, datetime(2025, 1, 1), "new", "P", 1, 0, None, None, 3.0),
    (4, datetime(2025, 1, 1), "N/A", "P", 1, 20240205, None, None, 9.0),
]
EXPECTED_LINES = [
    ("moved", date(2024, 3, 5), 1),
    ("kept", date(2024, 2, 1), None),
    ("new", None, 3),
]
EXPECTED_TOTALS = [(202402, 1, 1.0), (202403, 1, 7.0), (0, 1, 3.0)]


@pytest.fixture
def ledger(spark, tmp_path):
    orders = [
        ("moved", date(2024, 1, 1)),
        ("moved", date(2024, 1, 9)),
        ("kept", date(2024, 2, 1)),
    ]
    order_lines = [
        {
            "order_number": order_number,
            "product_key": "P",
            "order_date": order_date,
            "sales_amount": 1.0,
        }
        for order_number, order_date in orders
    ]
    fact_table = SalesFactTable(TableStore(spark, str(tmp_path)))
    fact_table.load(create_fact_df(spark, order_lines))
    fact_table.monthly_totals()
    return fact_table


@pytest.fixture
def updates(spark):
    return table(spark, UPDATES * 2, **SALES_UPDATES.delivered_types)


def assert_merged(fact_table):
    assert_same_rows(
        fact_table.read().select("order_number", "order_date", "update_id"),
        EXPECTED_LINES,
    )
    totals_df = fact_table.monthly_totals().selectExpr(
        "order_month", "order_count", "double(sales)"
    )
    assert_same_rows(totals_df, EXPECTED_TOTALS)


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    ledger, updates, tmp_path
):
    def list_data_files(month="*"):
        return set(tmp_path.glob(f"fact_sales/*/_order_month={month}/*.parquet"))

    unchanged_files = list_data_files(202402)
    assert ledger.merge(updates) == MergeCounts(inserted=1, replaced=1, rejected=1)
    assert unchanged_files and list_data_files(202402) == unchanged_files
    assert_merged(ledger)

    files_after_merge = list_data_files()
    assert ledger.merge(updates) == MergeCounts(inserted=0, replaced=0, rejected=1)
    assert list_data_files() == files_after_merge
    assert_merged(ledger)
    assert_same_rows(
        ledger.rejects().select("update_id", "reasons"), [(4, "missing_key")]
    )


def test_merge_interrupted_before_publish_loses_no_data(ledger, updates, monkeypatch):
    def interrupt_publish(*args):
        raise InterruptedError

    rows_before = ledger.read().collect()
    totals_before = ledger.monthly_totals().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ledger.store, "publish", interrupt_publish)
        ledger.merge(updates)
    assert_same_rows(ledger.read(), rows_before)
    assert_same_rows(ledger.monthly_totals(), totals_before)

    ledger.merge(updates)
    assert_merged(ledger)


def test_late_arriving_updates_do_not_overwrite_newer_records(spark, odd_feeds):
    batch = FeedBatch(spark, odd_feeds)
    customer_table = CustomerTable(TableStore(spark))
    customer_table.load(batch.staged(CUSTOMERS))
    for date_filter in ("day(extracted_at) > 10", "day(extracted_at) <= 12"):
        customer_table.merge(batch.raw(CUSTOMER_UPDATES).filter(date_filter))
    assert_matches_sql(
        customer_table.read().drop("extracted_at"),
        odd_feeds,
        load_sql("customer_upsert"),
    )


@pytest.fixture
def joined_orders(monkeypatch, tiled):
    """Capture the target order numbers passed to each join type in a non-broadcast merge."""
    orders_by_join_type = {}

    def lookup_spy(df, lookup_df, keys, how, **kwargs):
        orders_by_join_type[how] = {row.order_number for row in df.collect()}
        return joins.lookup(df, lookup_df, keys, how, **kwargs)

    monkeypatch.setattr(upsert, "lookup", lookup_spy)
    return orders_by_join_type


def test_rows_without_updates_skip_semi_join_shuffle(ledger, updates, joined_orders):
    assert ledger.merge(updates) == MergeCounts(inserted=1, replaced=1, rejected=1)
    assert joined_orders["semi"] == {"moved"}
    assert_merged(ledger)


def test_unchanged_rows_in_rewritten_partition_skip_anti_join(
    spark, ledger, joined_orders
):
    inserts = [(5, datetime(2025, 1, 3), "late", "P", 1, 20240209, None, None, 2.0)]
    ledger.merge(table(spark, UPDATES + inserts, **SALES_UPDATES.delivered_types))
    assert joined_orders["anti"] == {"moved"}
    result_df = ledger.read().select("order_number", "order_date", "update_id")
    assert_same_rows(result_df, [*EXPECTED_LINES, ("late", date(2024, 2, 9), 5)])
