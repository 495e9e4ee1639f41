"""Estimate the own-price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.masterdata.products import get_product_categories
from tallyhouse.warehouse.delivery import FeedBatch


def elasticity_by_category(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate each category's within-product slope of log quantity on log price.

    The slope is null if no price ever changed. Product fixed effects prevent cheap, high-volume
    products from being mistaken for a price effect. Each product's variance and covariance come
    from a single aggregation, which avoids joining means back to sales.
    """
    product_stats = (
        sales.filter("quantity > 0 AND unit_price > 0")
        .selectExpr(
            "product_key", "unit_price", "ln(unit_price) AS x", "ln(quantity) AS y"
        )
        .groupBy("product_key")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(unit_price) < max(unit_price) AS repriced"),
            F.expr("regr_sxy(y, x) AS sxy"),
            F.expr("regr_sxx(y, x) AS sxx"),
        )
    )
    slope = (
        "try_divide(sum(sxy) FILTER (WHERE repriced), sum(sxx) FILTER (WHERE repriced))"
    )
    return (
        product_stats.join(categories, "product_key")
        .groupBy("category")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count(*) AS product_count"),
            F.expr(f"{slope} AS elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the price elasticity of each category from the sales feed."""
    batch = FeedBatch(spark, source)
    categories = get_product_categories(batch.dim_products())
    return elasticity_by_category(batch.fact_sales(), categories)
