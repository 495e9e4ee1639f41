"""Approximate analytics that use sketches and sampling to avoid shuffling the whole fact table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_category
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import money_sum, round_to_cents
from tallyhouse.operators.groups import top_per_group
from tallyhouse.schemas import FACT_COLUMNS, SALES
from tallyhouse.sources.feeds import is_csv
from tallyhouse.sources.store import store_table
from tallyhouse.warehouse.delivery import FeedBatch

# 2^14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard errors.
HLL_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.1% of all lines.
MAX_TRACKED_KEYS = 4_096
SKETCH_MERGE_GROUPS = 256
# Halfway between the share that must be reported and the share that must not.
HEAVY_HITTER_THRESHOLD = 0.0075
SAMPLE_PER_MONTH = 20
# Before sorting, each month is pre-filtered to about twice the sample size plus this many rows.
# The probability that too few remain is below 1e-300 for any sample size.
OVERSAMPLE_ROWS = 2_000
# Row identifiers that distinguish duplicate lines. The second is independent of cluster settings.
TASK_ROW_POSITION = "monotonically_increasing_id()"
PARQUET_ROW_POSITION = "_metadata.file_name, _metadata.row_index"

_MONTH = f"{month_start('order_date')} AS month_start"


def _build_hll_sketch(column: str) -> str:
    return f"hll_sketch_agg({column}, {HLL_PRECISION})"


def _estimate_cardinality(sketch: str) -> str:
    """Return SQL for the HLL estimate. The self-union makes it independent of insertion order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def monthly_reach(sales: DataFrame) -> DataFrame:
    """Count lines exactly and estimate distinct customers, orders and products per order month."""
    return sales.groupBy(F.expr(_MONTH)).agg(
        F.expr("count(*) AS line_count"),
        F.expr(
            f"{_estimate_cardinality(_build_hll_sketch('customer_id'))} AS approx_customers"
        ),
        F.expr(
            f"{_estimate_cardinality(_build_hll_sketch('order_number'))} AS approx_orders"
        ),
        F.expr(
            f"{_estimate_cardinality(_build_hll_sketch('product_key'))} AS approx_products"
        ),
    )


def approx_monthly_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the batch's distinct customers, orders and products per month, within 5%."""
    return monthly_reach(FeedBatch(spark, source).fact_sales())


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build an HLL sketch of ``buyers`` (at most 16 kB) per ``category`` and month."""
    return (
        sales.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("category", F.expr(_MONTH))
        .agg(F.expr(f"{_build_hll_sketch('customer_id')} AS buyers"))
    )


def estimate_rolling_buyers(sketches: DataFrame, months: int) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing `months` from `buyer_sketches`."""
    return (
        sketches.selectExpr(
            "*", f"{_estimate_cardinality('buyers')} AS month_customers"
        )
        .selectExpr("*", f"explode(sequence(0, {months - 1:d})) AS age")
        .groupBy("category", F.expr("add_months(month_start, age) AS month_start"))
        .agg(
            F.expr("max(IF(age = 0, month_customers, NULL)) AS month_customers"),
            F.expr(
                f"{_estimate_cardinality('hll_union_agg(buyers)')} AS period_customers"
            ),
        )
        .filter("month_customers IS NOT NULL")
    )


def approx_rolling_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct buyers per category, within 5%.

    Both estimates use the monthly sketches, which are stored as ``buyer_sketches`` in `target`.
    """
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales().select("product_key", "customer_id", "order_date")
    sketches = buyer_sketches(with_category(sales, batch, "inner"))
    buyers = estimate_rolling_buyers(
        store_table(sketches, "buyer_sketches", target), months=12
    )
    return buyers.withColumnRenamed("period_customers", "year_customers")


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values by the year of each order's earliest order date."""
    quantiles = f"percentile_approx(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        sales.filter("order_number IS NOT NULL")
        .groupBy("order_number")
        .agg(
            F.expr("year(min(order_date)) AS year"),
            F.expr(
                f"CAST({round_to_cents(money_sum('sales_amount'))} AS DOUBLE) AS value"
            ),
        )
        .filter("value IS NOT NULL")
        .groupBy("year")
        .agg(F.expr("count(*) AS order_count"), F.expr(f"{quantiles} AS found"))
        .selectExpr(
            "year",
            "order_count",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the batch's order value quantiles per year."""
    return estimate_order_value_quantiles(FeedBatch(spark, source).fact_sales())


def find_heavy_hitters(sales: DataFrame) -> DataFrame:
    """Find every customer and product with at least 1% of lines, and none with less than 0.5%.

    Both columns are sketched in a single pass. Per-task sketches are merged in two stages so that
    no single task receives all of them.
    """
    key_cols = {"customer": "customer_id", "product": "product_key"}
    sketches = sales.groupBy(
        F.expr(f"pmod(spark_partition_id(), {SKETCH_MERGE_GROUPS})")
    ).agg(
        F.expr("count(*) AS lines"),
        *(
            F.expr(f"approx_top_k_accumulate({key}, {MAX_TRACKED_KEYS}) AS {dimension}")
            for dimension, key in key_cols.items()
        ),
    )

    def top_k_expr(dimension: str) -> str:
        sketch = f"approx_top_k_combine({dimension}, {MAX_TRACKED_KEYS})"
        top_k = f"approx_top_k_estimate({sketch}, {ceil(1 / HEAVY_HITTER_THRESHOLD)})"
        return f"transform({top_k}, key -> struct('{dimension}', string(key.item), key.count))"

    candidates = F.expr(f"concat({', '.join(map(top_k_expr, key_cols))}) AS leaders")
    return (
        sketches.groupBy(F.lit("all"))
        .agg(candidates, F.expr("sum(lines) AS total_lines"))
        .selectExpr(
            "inline(leaders) AS (dimension, key_value, approx_lines)", "total_lines"
        )
        .filter(
            f"key_value IS NOT NULL AND approx_lines >= {HEAVY_HITTER_THRESHOLD} * total_lines"
        )
    )


def approx_heavy_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the heavy-hitter customers and products in the batch's order lines."""
    return find_heavy_hitters(FeedBatch(spark, source).fact_sales())


def sample_by_month(
    sales: DataFrame,
    size: int = SAMPLE_PER_MONTH,
    seed: int = 0,
    position: str = TASK_ROW_POSITION,
) -> DataFrame:
    """Sample `size` lines uniformly per month, weighted by inverse inclusion probability.

    Selects the lines with the lowest hash of their keys and `position`, so duplicate lines are
    sampled independently and the result is deterministic for the same input. Monthly line counts
    are small enough to broadcast: the supported date range spans about 7,000 months.
    """
    hash_expr = f"xxhash64({seed:d}, {position}, order_number, product_key)"
    monthly_counts = sales.groupBy(F.expr(_MONTH)).count().toDF("month", "month_lines")
    candidates = (
        sales.selectExpr(
            _MONTH, *FACT_COLUMNS, f"{hash_expr} / pow(2, 64) + 0.5D AS lot"
        )
        .join(F.broadcast(monthly_counts), F.expr("month_start <=> month"))
        .filter(f"lot * month_lines <= {2 * size + OVERSAMPLE_ROWS}")
    )
    weight = f"month_lines / least(month_lines, {size:d}) AS weight"
    sampled = top_per_group(candidates, ["month_start"], size, [F.asc("lot")], "draw")
    return sampled.selectExpr("month_start", "month_lines", weight, *FACT_COLUMNS)


def sales_preview_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample twenty random order lines per month to preview a fact table too large to display."""
    batch = FeedBatch(spark, source)
    position = TASK_ROW_POSITION if is_csv(batch.path(SALES)) else PARQUET_ROW_POSITION
    return sample_by_month(batch.fact_sales(), position=position)
