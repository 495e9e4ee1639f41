"""Tests for the tables that jobs persist and the counts they report."""

from collections import Counter

from tallyhouse.plans.branch_files import load_branch_files
from tallyhouse.quality.quarantine import split_sales
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.delivery import FeedBatch
from tests.support import assert_same_rows


def test_accepted_and_quarantined_rows_reconcile_with_input_sales(spark, odd_feeds):
    sales_df = FeedBatch(spark, odd_feeds).fact_sales()
    store = TableStore(spark)
    reported_counts = split_sales(sales_df, store)
    quarantined_df = store.read("sales_quarantined")
    assert_same_rows(
        store.read("sales_accepted").union(quarantined_df.drop("reasons")), sales_df
    )
    reason_counts = Counter(
        rule for row in quarantined_df.collect() for rule in row.reasons.split(",")
    )
    assert reported_counts == reason_counts


def test_each_branch_file_line_is_loaded_or_rejected(spark, tmp_path):
    # The customer records are synthetic, and some are deliberately malformed.
    lines = [",".join(CUSTOMERS.columns), '12.0,K1," Ada, ""A"" "', "", "x,K2", '3,K"3']
    (tmp_path / "cust_csv").mkdir()
    (tmp_path / "cust_csv" / "north.csv").write_text("\r\n".join(lines), newline="")
    store = TableStore(spark)
    counts = load_branch_files(str(tmp_path), "cust_csv", store)
    assert counts == {"cust_csv_rows": 1, "cust_csv_rejects": 2}
    loaded_df = store.read("cust_csv_rows").select(
        "file_name", "line_no", "cst_id", "cst_firstname"
    )
    assert_same_rows(loaded_df, [("north.csv", 2, 12, 'Ada, "A"')])
    rejected_df = store.read("cust_csv_rejects").drop("file_name")
    assert_same_rows(rejected_df, [(4, "number", "x,K2"), (5, "quoting", '3,K"3')])
