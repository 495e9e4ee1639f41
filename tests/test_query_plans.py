"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from random import Random

import pytest

from tallyhouse.analytics import estimates, products, trends
from tallyhouse.masterdata import identity
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans import dashboard
from tallyhouse.session import settings, get_shuffle_partitions
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.warehouse import reports, views
from tallyhouse.warehouse.delivery import FeedBatch
from tests.support import write_csv_feeds, write_feeds

# The JVM interprets methods larger than this instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_top_customers_prunes_columns_and_avoids_global_sort(
    spark, small_feeds, explain
):
    plan = explain(reports.top_customers(spark, small_feeds))
    assert (
        "ReadSchema: struct<sls_ord_num:string,sls_cust_id:bigint,sls_sales:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(sls_cust_id)]" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_fact_sales_requires_no_shuffle(spark, small_feeds, explain):
    assert "Exchange" not in explain(FeedBatch(spark, small_feeds).fact_sales())


@pytest.mark.parametrize(
    "job", [products.top_products_per_country, estimates.sales_preview_sample]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_feeds, explain, job):
    assert re.search(r"row_number\(\), \d+, Partial", explain(job(spark, small_feeds)))


@pytest.mark.parametrize(
    "job",
    [reports.kpi_summary, products.product_abc, identity.likely_duplicate_customers],
)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, small_feeds, explain, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", explain(job(spark, small_feeds))
    )


def test_skewed_customer_key_is_salted_above_broadcast_threshold(
    spark, sample_feeds, explain
):
    assert "_tile" not in explain(trends.country_moving_sales(spark, sample_feeds))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert "_tile" in explain(trends.country_moving_sales(spark, sample_feeds))


def test_duplicate_key_join_output_is_balanced_across_partitions(spark, tmp_path):
    null_key_feeds = dict.fromkeys(["cust_info", "cust_az12", "loc_a101"], [()] * 300)
    customers_df = FeedBatch(
        spark, write_feeds(tmp_path, **null_key_feeds)
    ).dim_customers()
    partition_counts_df = (
        customers_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 300**3 and max(
        counts
    ) < 1.1 * 300**3 / get_shuffle_partitions(spark)


def test_small_file_with_high_row_count_is_not_broadcast(spark, explain):
    duplicates_df = scratch_table(spark.range(3_000_000).selectExpr("id % 2 AS key"))
    keys_df = spark.range(50_000_000).toDF("key")
    empty_key_counts_df = keys_df.limit(0).selectExpr("*", "1 AS row_count")
    assert "SortMergeJoin" in explain(
        skew_join(keys_df, duplicates_df, ["key"], sizes=lambda: empty_key_counts_df)
    )


def test_small_erp_files_with_high_row_counts_are_not_broadcast(
    spark, tmp_path, explain
):
    erp_feeds = dict.fromkeys(
        ["cust_az12", "loc_a101"], [(f"K{i}",) for i in range(120_000)]
    )
    source = write_feeds(
        tmp_path, cust_info=[(1, "K1")], sales_details=[("O", "P", 1)], **erp_feeds
    )
    report_df = reports.top_customers(spark, source)
    assert not re.search(r"BroadcastHashJoin.*cst_key", explain(report_df, "simple"))
    assert [(row.customer_id, row.order_count) for row in report_df.collect()] == [
        (1, 1)
    ]


def test_dashboard_scans_fact_table_three_times(
    spark, small_feeds, explain, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        dashboard,
        "scratch_table",
        lambda df: materialized_dfs.append(df) or scratch_table(df),
    )
    extract_df = dashboard.dashboard_extract(spark, small_feeds)
    plans = "".join(map(explain, [extract_df, *materialized_dfs]))
    assert len(re.findall(r"ReadSchema: .*sales_amount", plans)) == 3


def test_view_uses_aqe_skew_join_for_skewed_dimension_key(spark, explain):
    ids_df = spark.range(30_000, numPartitions=8)
    sales_df = ids_df.selectExpr(
        "id AS customer_id", "'O' AS order_number", "1D AS sales_amount"
    )
    attribute_exprs = (
        f"string(id) AS {name}" for name in ("first_name", "last_name", "country")
    )
    customers_df = ids_df.selectExpr(
        "IF(id < 25000, 0, id) AS customer_id", *attribute_exprs
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_join_conf):
        report_df = views.evaluate(
            views.SALES_BY_CUSTOMER, fact_sales=sales_df, dim_customers=customers_df
        )
        assert len(report_df.collect()) == 30_000
        assert "skew=true" in explain(report_df)


def test_csv_sales_codegen_stays_below_jit_method_limit(spark, tmp_path, explain):
    sales_df = FeedBatch(
        spark, write_csv_feeds(tmp_path, sales_details=[])
    ).fact_sales()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(sales_df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES
