"""Tests for the star schema and its reports, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.rules import Rules
from tallyhouse.warehouse import figures, reports
from tallyhouse.warehouse.delivery import FeedBatch
from tests.support import to_tuples, write_feeds


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    # All customer and product data is synthetic.
    return write_feeds(
        tmp_path_factory.mktemp("by_hand"),
        cust_info=[
            (1, "K1", " Ada ", "King", "M", "F"),
            (2, "K2", "Bo", None, "S", "F"),
            (3, "K3", "Cy", "Fox", None, "M"),
            (4, None, "Di", "Ray", "S", "F"),
        ],
        cust_az12=[
            ("NASAK1", "1980-01-01"),
            (None, "1990-01-01"),
            ("N/A", "1991-01-01"),
        ],
        loc_a101=[("K-1", "Zed"), ("K-2", "Zed"), ("K-3", "Ay")],
        prd_info=[
            (11, "AA-BB-1", "Pan"),
            (10, "AA-BB-1", "Pan"),
            (12, "CC-DD-1", "Rake"),
        ],
        px_cat_g1v2=[("AA_BB", "Kitchen", "Pans"), ("CC_DD", "Garden", "Rakes")],
        sales_details=[
            ("O1", "AA-BB-1", 1, 20240201, None, None, 5.0, 1),
            (None, "AA-BB-1", 2, 20231201, None, None, 9.0, 2),
            ("O2", "CC-DD-1", 3, 0, None, None, None, None),
            ("O3", "unknown", 99, 20240215, None, None, 1000.5, 1),
        ],
    )


def test_null_sales_sort_first_in_view_and_last_in_top_customers(spark, source):
    sorted_rows = [(2, None, "Zed", 0, 9.0), (1, "Ada King", "Zed", 1, 5.0)]
    null_sales_row = (3, "Cy Fox", "Ay", 1, None)
    assert to_tuples(reports.sales_by_customer(spark, source)) == [
        null_sales_row,
        *sorted_rows,
    ]
    assert to_tuples(spark.table("vw_sales_by_customer")) == [
        null_sales_row,
        *sorted_rows,
    ]
    ranked_rows = [
        (rank, *row) for rank, row in enumerate([*sorted_rows, null_sales_row], start=1)
    ]
    assert to_tuples(reports.top_customers(spark, source)) == ranked_rows


def test_sales_fan_out_to_every_version_of_product_key(spark, source):
    by_product_df = reports.sales_by_product(spark, source).select(
        "product_id", "total_sales"
    )
    assert to_tuples(by_product_df) == [(12, None), (10, 14.0), (11, 14.0)]
    by_category_df = reports.sales_by_category(spark, source)
    assert to_tuples(by_category_df) == [("Garden", 0.0, 0.0), ("Kitchen", 28.0, 1.0)]


def test_top_products_breaks_ties_by_lowest_id(spark, source):
    batch = FeedBatch(spark, source)
    top_products_df = figures.get_top_products(
        batch.fact_sales(), batch.dim_products(), count=1
    )
    assert [row.product_id for row in top_products_df.collect()] == [10]


def test_monthly_sales_sorts_null_dates_last(spark, source):
    assert to_tuples(reports.sales_by_month(spark, source)) == [
        (2023, 12, date(2023, 12, 1), 0, 9.0),
        (2024, 2, date(2024, 2, 1), 2, 1005.5),
        (None, None, None, 1, None),
    ]
    assert "month_start" not in spark.table("vw_sales_by_date").columns


def test_kpi_summary_counts_all_rows(spark, source):
    assert to_tuples(reports.kpi_summary(spark, source)) == [
        (1014.5, 4, 5, 3, 253.625, "$1,014.50", "4", "5", "3", "$253.62")
    ]


def test_distributions_sort_by_count_descending_and_breakdowns_by_name(spark, source):
    assert to_tuples(reports.country_distribution(spark, source)) == [
        ("Zed", 2),
        ("Ay", 1),
    ]
    assert to_tuples(reports.customer_demographics(spark, source)) == [
        ("gender", "F", 4, 0.8),
        ("gender", "M", 1, 0.2),
        ("marital_status", "S", 3, 0.75),
        ("marital_status", "M", 1, 0.25),
    ]
    breakdown_df = reports.category_breakdown(spark, source)
    assert to_tuples(breakdown_df) == [("Garden", "Rakes", 1), ("Kitchen", "Pans", 2)]


def test_null_safe_join_can_be_disabled(spark, source):
    customers_df = FeedBatch(
        spark, source, Rules(match_null_keys=False)
    ).dim_customers()
    assert to_tuples(customers_df.filter("customer_id = 4").select("birth_date")) == [
        (None,)
    ]


def test_single_segment_join_key_matches_no_category(spark, source):
    products_df = FeedBatch(spark, source, Rules(category_segments=1)).dim_products()
    assert to_tuples(products_df.select("category")) == [(None,)] * 3


def test_reports_aggregate_without_materializing_join_fan_out(spark, tmp_path):
    null_key_source = write_feeds(
        tmp_path / "folder with spaces",
        cust_info=[(1, None, "Ada", "King")] * 10_000,
        cust_az12=[(None, "1980-01-01")] * 10_000,
        loc_a101=[(None, "Zed")] * 10_000,
        sales_details=[("O1", "P", 1, None, None, None, 2.0)],
    )
    assert reports.kpi_summary(spark, null_key_source).first().total_customers == 10**12
    assert reports.top_customers(spark, null_key_source).first() == (
        1,
        1,
        "Ada King",
        "Zed",
        10**12,
        2e12,
    )
