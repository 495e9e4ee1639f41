"""Price-volume bridge for year-over-year changes in sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_category
from tallyhouse.functions.money import money_sum, to_double_or_zero, safe_divide
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.warehouse.delivery import FeedBatch


def aggregate_yearly_product_sales(sales: DataFrame) -> DataFrame:
    """Sum ``amount`` and ``units`` per product and year over lines where both are positive."""
    return (
        sales.filter("quantity > 0 AND sales_amount > 0")
        .dropna(subset=["product_key", "order_date"])
        .groupBy("product_key", F.year("order_date").alias("year"))
        .agg(
            F.expr(f"{money_sum('sales_amount')} AS amount"),
            F.expr("sum(quantity) AS units"),
        )
    )


def decompose_yearly_sales_change(yearly_sales: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year sales change into four effects.

    Expects the output of `aggregate_yearly_product_sales` with a ``category`` column. Products sold
    in both years contribute a price effect at current-year units and a volume effect at prior-year
    prices. All other products count as new or lost sales.
    """
    yearly_sales = scratch_table(yearly_sales)
    min_year, max_year = map(
        F.lit, yearly_sales.selectExpr("min(year)", "max(year)").first()
    )
    measures = f"struct(amount, units, {safe_divide('amount', 'units')} AS price)"
    stack_expr = f"stack(2, year, {measures}, NULL, year + 1, NULL, {measures})"
    effects = {
        "previous_sales": "before.amount",
        "price_effect": "(now.price - before.price) * now.units",
        "volume_effect": "(now.units - before.units) * before.price",
        "new_sales": "IF(before IS NULL, now.amount, NULL)",
        "lost_sales": "IF(now IS NULL, before.amount, NULL)",
        "current_sales": "now.amount",
    }
    return (
        yearly_sales.selectExpr(
            "category", "product_key", f"{stack_expr} AS (year, now, before)"
        )
        .filter((F.col("year") > min_year) & (F.col("year") <= max_year))
        .groupBy("category", "year", "product_key")
        .agg(F.expr("max(now) AS now"), F.expr("max(before) AS before"))
        .groupBy("category", "year")
        .agg(
            *(
                F.expr(f"{to_double_or_zero(f'sum({expr})')} AS {name}")
                for name, expr in effects.items()
            )
        )
    )


def price_volume_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each category's yearly sales change to price, volume, and new and lost products."""
    batch = FeedBatch(spark, source)
    return decompose_yearly_sales_change(
        with_category(aggregate_yearly_product_sales(batch.fact_sales()), batch)
    )
