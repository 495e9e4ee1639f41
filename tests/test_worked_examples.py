"""Tests for analytics and data quality audits against hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyhouse.analytics import backlog, bridge, cube, customers, orders, products
from tallyhouse.masterdata import history
from tallyhouse.plans import integration
from tallyhouse.quality import coverage, profiles, traces
from tallyhouse.rules import Rules
from tallyhouse.session import settings
from tallyhouse.warehouse import reports
from tests.support import assert_same_rows, write_feeds

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FIRST, SECOND, THIRD = (datetime(2025, 1, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    # All customer and product data is synthetic.
    return write_feeds(
        tmp_path_factory.mktemp("worked"),
        cust_info=[(1, "K1", "Ada", "King", "S"), (2, "K2", "Bo", "Fox", "M")],
        cust_info_updates=[
            (1, FIRST, 1, "K1", " Ada", "King", "S"),
            (2, SECOND, 1, "K1", "Ada", "Lost", "M"),
            (3, SECOND, 1, "K1", "Ada", "Byron", "M"),
            (4, THIRD, 1, "K1", "Ada", "King", "S"),
            (5, THIRD, 2, "K2", "Bo", "Wolf", "M", None, "soon"),
        ],
        loc_a101=[("K-1", "Zed"), ("K1", "Ay"), ("K-2", "Ay"), ("N/A", "Ay")],
        prd_info=[
            (1, "AA-BB-1", "Pan", 2.0, None, "2023-01-01"),
            (2, "AA-BB-1", "Pan", 3.0, None, "2024-01-01"),
            (3, "AA-BB-2", "Pot", None, None, "2024-01-02"),
            (4, "ZZ-ZZ-1", "Lost", 1.0),
        ],
        px_cat_g1v2=[
            ("AA_BB", "Kitchen", "Pans", "N/A"),
            ("CC_DD", "Garden", "Rakes", "Yes"),
        ],
        sales_details=[
            ("O1", "AA-BB-1", 1, 20231230, 20240102, 20231231, 20.0, 4),
            ("O2", "AA-BB-1", 1, 20240101, 20240101, 20240105, 60.0, 10),
            ("O2", "AA-BB-2", 1, 20240101, 20240105, 20240105, 15.0, 1),
            ("O3", "unknown", 2, 20240102, None, 20231201, 5.0, 1),
        ],
    )


def test_sales_cube_subtotals_and_grand_total(spark, source):
    cube_df = cube.sales_cube(spark, source)
    assert_same_rows(
        cube_df.filter("rolled_up IN (3, 6, 7)"),
        [
            (3, 2023, None, None, 1, 1, 20.0),
            (3, 2024, None, None, 3, 2, 80.0),
            (6, None, None, "Kitchen", 3, 1, 95.0),
            (6, None, None, None, 1, 1, 5.0),
            (7, None, None, None, 4, 2, 100.0),
        ],
    )


def test_gross_margin_uses_product_cost_as_of_order_date(spark, source):
    assert_same_rows(
        products.gross_margin(spark, source),
        [
            ("Kitchen", DECEMBER, 1, 1, 20.0, 8.0, 12.0),
            ("Kitchen", JANUARY, 2, 1, 60.0, 30.0, 30.0),
            (None, JANUARY, 1, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(spark, source):
    assert_same_rows(
        products.product_abc(spark, source),
        [("AA-BB-1", 80.0, 1, 0.8, "A"), ("AA-BB-2", 15.0, 2, 0.95, "B")]
        + [("unknown", 5.0, 3, 1.0, "C")],
    )


def test_rfm_scores_reflect_number_of_lower_ranked_customers(spark, source):
    expected = [(1, 366, 2, 95.0, 1, 3, 3), (2, 365, 1, 5.0, 3, 1, 1)]
    assert_same_rows(customers.customer_rfm(spark, source), expected)


def test_customer_history_skips_noop_superseded_and_invalid_updates(spark, source):
    assert_same_rows(
        history.customer_history(spark, source),
        [
            (1, 1, "Ada", "King", "S", None, SECOND),
            (1, 2, "Ada", "Byron", "M", SECOND, THIRD),
            (1, 3, "Ada", "King", "S", THIRD, None),
            (2, 1, "Bo", "Fox", "M", None, None),
        ],
    )


def test_shipping_lead_times_and_late_shipments(spark, source):
    assert_same_rows(
        orders.shipping_performance(spark, source),
        [
            ("Zed", DECEMBER, 1, 1, 1, 3.0, 3),
            ("Zed", JANUARY, 2, 2, 0, 2.0, 4),
            ("Ay", JANUARY, 1, 0, 0, None, None),
        ],
    )


def test_order_backlog_has_no_date_gaps(spark, source):
    days = [date(2023, 12, 30), date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2)]
    assert_same_rows(
        backlog.order_backlog(spark, source),
        [
            ("Kitchen", days[0], 1, 0, 1, 0, 20.0, 0.0),
            ("Kitchen", days[1], 0, 0, 1, 0, 20.0, 0.0),
            ("Kitchen", days[2], 2, 1, 2, 1, 35.0, 20.0),
            ("Kitchen", days[3], 0, 1, 1, 0, 15.0, 0.0),
            *((None, day, 0, 0, 0, 0, 0.0, 0.0) for day in days[:3]),
            (None, days[3], 1, 0, 1, 1, 5.0, 5.0),
        ],
    )


def test_price_volume_bridge_reconciles_year_over_year_sales(spark, source):
    assert_same_rows(
        bridge.price_volume_bridge(spark, source),
        [
            ("Kitchen", 2024, 20.0, 10.0, 30.0, 15.0, 0.0, 75.0),
            (None, 2024, 0.0, 0.0, 0.0, 5.0, 0.0, 5.0),
        ],
    )


def test_key_audits(spark, source):
    audit_df = profiles.declared_key_audit(spark, source)
    assert_same_rows(
        audit_df.filter("table_name IN ('loc_a101', 'prd_info')"),
        [("loc_a101", 4, 1, 2, 1, 1, 2, False), ("prd_info", 4, 0, 4, 0, 0, 1, True)],
    )
    orphan_row = ("product", "unknown", 1, 5.0, date(2024, 1, 2), date(2024, 1, 2))
    assert_same_rows(coverage.orphan_sales(spark, source), [orphan_row])


def test_traces_every_raw_maintenance_flag(spark, source):
    expected = [
        ("maintenance", "N/A", None, 1, 3),
        ("maintenance", "Yes", "true", 1, 0),
    ]
    assert_same_rows(traces.trace_maintenance_flags(spark, source), expected)


@pytest.mark.parametrize(
    ("rules", "invalid"), [(Rules(), 1), (Rules(null_tokens=("soon",)), 0)]
)
def test_date_audit_uses_rules_from_session_config(spark, source, rules, invalid):
    with settings(spark, rules.as_settings()):
        audit_df = profiles.date_audit(spark, source)
    assert sum(row.invalid_count for row in audit_df.collect()) == invalid


def test_single_segment_join_key_matches_no_category(spark, source):
    assert (
        integration.dim_products(spark, source, segments=1)
        .dropna(subset="category")
        .isEmpty()
    )


def test_large_amounts_sum_without_overflow(spark, tmp_path):
    source = write_feeds(
        tmp_path, sales_details=[{"sls_sales": 1e17}] * 20 + [{"sls_sales": 0.01}]
    )
    assert reports.sales_by_month(spark, source).first().total_sales == 2e18
    assert (
        reports.kpi_summary(spark, source).first().sales_label
        == "$2,000,000,000,000,000,000.01"
    )
