"""Tests that approximate aggregates and samples stay within their documented error bounds."""

from collections import Counter

import pytest

from tallyhouse.analytics import estimates
from tallyhouse.warehouse.delivery import FeedBatch
from tests.support import assert_same_rows, create_fact_df, run_sql, to_tuples


@pytest.fixture(params=["sample_feeds", "odd_feeds", "empty_feeds"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, keys):
    estimated, exact = (
        {row[:keys]: row[keys:] for row in to_tuples(t)} for t in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_monthly_reach(spark, source):
    exact_sql = """
        SELECT month_start, count(*), count(DISTINCT customer_id), count(DISTINCT order_number),
               count(DISTINCT product_key)
        FROM ${decimal_sales} GROUP BY month_start
    """
    assert_close_counts(
        estimates.approx_monthly_reach(spark, source), run_sql(source, exact_sql), 2
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS customer_id",
        "string(id) AS order_number",
        "'P' AS product_key",
        "date(NULL) AS order_date",
    )
    baseline_df, doubled_df = map(
        estimates.monthly_reach, (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert_same_rows(
        doubled_df, baseline_df.withColumn("line_count", baseline_df.line_count * 2)
    )


def test_order_value_quantiles(spark, source):
    orders_sql = """
        SELECT year, list(value) FROM (
            SELECT year(min(order_date)) AS year, round(sum(amount), 2)::DOUBLE AS value
            FROM ${decimal_sales} WHERE order_number IS NOT NULL GROUP BY order_number
        ) WHERE value IS NOT NULL GROUP BY year
    """
    values_by_year = dict(to_tuples(run_sql(source, orders_sql)))
    for year, count, *actual in to_tuples(
        estimates.approx_order_value_quantiles(spark, source)
    ):
        values = values_by_year.pop(year)
        assert count == len(values) and set(actual) <= set(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.002) * count - 1
            )
    assert not values_by_year


def test_heavy_keys(spark, source):
    sales = to_tuples(
        run_sql(source, "SELECT customer_id::VARCHAR, product_key FROM ${fact_sales}")
    )
    exact = Counter(
        key for sale in sales for key in zip(("customer", "product"), sale) if key[1]
    )
    actual = {
        row[:2]: row[2:]
        for row in to_tuples(estimates.approx_heavy_keys(spark, source))
    }
    assert {
        key for key, line_count in exact.items() if line_count >= 0.01 * len(sales)
    } <= actual.keys()
    for key, (line_count, total) in actual.items():
        assert total == len(sales) and exact[key] >= 0.005 * total
        assert line_count == pytest.approx(exact[key], abs=0.005 * total)


def test_preview_sample(spark, source):
    sample = to_tuples(estimates.sales_preview_sample(spark, source))
    sales = Counter(to_tuples(FeedBatch(spark, source).fact_sales()))
    monthly_counts = Counter(
        sale[3] and sale[3].replace(day=1) for sale in sales.elements()
    )
    assert Counter(row[:2] for row in sample) == {
        key: min(key[1], 20) for key in monthly_counts.items()
    }
    assert Counter(row[3:] for row in sample) <= sales
    assert sum(row[2] for row in sample) == pytest.approx(sales.total())
    assert_same_rows(estimates.sales_preview_sample(spark, source), sample)


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [
        {"order_number": f"O{number}" if number % 2 else "copy"}
        for number in range(4000)
    ]
    sample_df = estimates.sample_by_month(create_fact_df(spark, rows), size=400)
    assert 160 < sample_df.filter("order_number = 'copy'").count() < 240
