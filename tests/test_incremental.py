"""Tests that merges and streams update the published warehouse with little I/O for small batches.

All customer and product data in these tests is synthetic.
"""

from datetime import date, datetime

import pyarrow.parquet as pq

from tallyhouse.plans import merges
from tallyhouse.plans.dashboard import Dashboard
from tallyhouse.plans.integration import load_warehouse
from tallyhouse.plans.refresh import Layout, refresh
from tallyhouse.plans.surrogate_keys import load_surrogate_keys
from tallyhouse.schemas import CUSTOMER_UPDATES, CUSTOMERS, PRODUCTS
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import customers, leaderboard, new_customers, sales
from tallyhouse.streaming.runner import FileStreamSource
from tallyhouse.warehouse.records import CustomerTable
from tests.support import assert_same_rows, table, write_feed, write_feeds

NOON = datetime(2025, 1, 1, 12)


def sale(order_number, customer_id, order_date, amount):
    return order_number, "AA-BB-1", customer_id, order_date, None, None, amount


def get_row_counts_by_file(folder):
    return {path: pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")}


def test_merged_and_streamed_records_appear_in_views_and_dashboard(spark, tmp_path):
    source = write_feeds(
        tmp_path / "feeds",
        cust_info=[(1, "K1", "Ada", "King")],
        sales_details=[sale("moved", 1, 20240105, 1.0), sale("kept", 1, 20240205, 2.0)],
        cust_info_updates=[(1, NOON, 1, "K1", "Ada", "Byron")],
        sales_updates=[(1, NOON, *sale("moved", 2, 20240305, 4.0))],
    )
    target = str(tmp_path / "installation")
    layout = Layout.under(spark, target, "kept_current")
    refresh(source, source, layout)

    def read_view(name):
        return spark.table(f"kept_current.vw_sales_by_{name}")

    assert_same_rows(read_view("date"), [(2024, 1, 1, 1.0), (2024, 2, 1, 2.0)])
    merges.sales_merge(spark, source, layout.warehouse.folder)
    merges.customer_upsert(spark, source, target)
    assert_same_rows(read_view("date"), [(2024, 2, 1, 2.0), (2024, 3, 1, 4.0)])

    new_sales = [sale("late", 1, 20240131, 8.0), sale("more", 1, 20240206, 16.0)]
    write_feed(tmp_path / "sales" / "1.parquet", "sales_details", new_sales)
    sales.load_facts(
        FileStreamSource(str(tmp_path / "sales")), layout.warehouse
    ).awaitTermination()
    assert_same_rows(
        read_view("date"), [(2024, 1, 1, 8.0), (2024, 2, 2, 18.0), (2024, 3, 1, 4.0)]
    )

    new_customer = (2, NOON, 2, "K2", "Bo", "Fox")
    write_feed(tmp_path / "records" / "1.parquet", "cust_info_updates", [new_customer])
    customers.upsert_customers(
        FileStreamSource(str(tmp_path / "records")), layout.crm
    ).awaitTermination()
    load_warehouse(layout.crm, layout.erp, layout.warehouse)
    totals_df = read_view("customer").select("customer_name", "total_sales")
    assert_same_rows(totals_df, [("Ada Byron", 26.0), ("Bo Fox", 4.0)])
    assert (
        Dashboard(layout.warehouse)
        .extract()
        .filter("label = 'total_sales'")
        .first()
        .figure
        == 30
    )
    assert layout.warehouse.release().tables["fact_sales"].row_count == 4


def test_customer_updates_write_only_deltas_and_full_load_resets_them(spark, tmp_path):
    customer_table = CustomerTable(TableStore(spark, str(tmp_path)))
    snapshot_df = table(spark, zip(range(5000)), **CUSTOMERS.staged_types)
    customer_table.load(snapshot_df)
    for hour, customer_key in ((13, "newer"), (12, "older")):
        counts_before = get_row_counts_by_file(tmp_path)
        updates = [
            (hour * 100 + n, NOON.replace(hour=hour), n, customer_key)
            for n in range(4995, 5005)
        ]
        customer_table.add(table(spark, updates, **CUSTOMER_UPDATES.delivered_types))
        assert (
            sum(
                count
                for _, count in get_row_counts_by_file(tmp_path).items()
                - counts_before.items()
            )
            == 10
        )
    assert_same_rows(
        customer_table.read().groupBy("cst_key").count(), [(None, 4995), ("newer", 10)]
    )
    customer_table.load(snapshot_df)
    assert_same_rows(customer_table.read().groupBy("cst_key").count(), [(None, 5000)])


def test_leaderboard_rescans_only_when_refunds_exhaust_candidates(spark, monkeypatch):
    monkeypatch.setattr(leaderboard, "SHORTLIST_ROWS", 15)
    attribute_exprs = (
        f"'x' AS {name}" for name in ("first_name", "last_name", "country")
    )
    store = TableStore(spark)
    board = leaderboard.Leaderboard(
        store, spark.range(500).selectExpr("id AS customer_id", *attribute_exprs)
    )
    full_scan_batches = []
    original_read = leaderboard.MergeOnReadTable.read
    monkeypatch.setattr(
        leaderboard.MergeOnReadTable,
        "read",
        lambda self: full_scan_batches.append(batch_id) or original_read(self),
    )

    refunded_totals = dict.fromkeys(range(488, 499), 1)
    totals = {}
    batches = [{n: n for n in range(500)}, {3: 900, 499: 0, 484: 484}, refunded_totals]
    for batch_id, updated_totals in enumerate(batches):
        totals |= updated_totals
        batch_df = table(
            spark, updated_totals.items(), customer_id="bigint", total_sales="bigint"
        )
        board.update(batch_df.selectExpr("*", "1L AS order_count"), batch_id)
        top_customer_ids = [
            row.customer_id for row in sorted(store.read("top_customers").collect())
        ]
        assert top_customer_ids == sorted(totals, key=totals.get, reverse=True)[:10]
    assert full_scan_batches == [0, 2]


def test_new_customer_matching_prunes_date_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    sources = [FileStreamSource(str(tmp_path / name)) for name in ("sales", "records")]
    for month in (1, 3):
        # Corrupt the earlier event files so that the job fails if it reads them.
        for path in tmp_path.glob("store/new_customer_events/*/*/*.parquet"):
            path.write_bytes(b"damaged")
        event_time = NOON.replace(month=month)
        file_name = f"{month}.parquet"
        write_feed(
            tmp_path / "sales" / file_name,
            "sales_updates",
            [(month, event_time, "O", "P", 7)],
        )
        write_feed(
            tmp_path / "records" / file_name,
            "cust_info_updates",
            [(month, event_time, 7)],
        )
        new_customers.match_new_customers(
            *sources, spark.range(1), store
        ).awaitTermination()
    result_df = new_customers.new_customer_sales(store, [event_time.date()])
    assert_same_rows(result_df, [(3, 7, event_time, 3, event_time)])


def test_surrogate_keys_are_stable_across_source_deletes_and_reloads(spark):
    store = TableStore(spark)
    product_version = {"prd_key": "P", "prd_start_dt": date(2024, 1, 1)}
    products_df = table(spark, [product_version], **PRODUCTS.staged_types)
    for customer_ids in ([9, 5, 5, None], [9, 7, 1], [9, 7, 1]):
        load_surrogate_keys(
            store, table(spark, zip(customer_ids), cst_id="bigint"), products_df
        )
    assert_same_rows(
        store.read("customer_keys"), [(0, None), (1, 5), (2, 9), (3, 1), (4, 7)]
    )
    assert_same_rows(
        store.read("product_keys"), [(0, None, None), (1, *product_version.values())]
    )
