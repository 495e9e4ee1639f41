"""Standard reports, each computed directly from the feeds in the `source` folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.warehouse import figures, views
from tallyhouse.warehouse.delivery import FeedBatch


def sales_by_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return order line counts and sales per customer, highest sales first.

    Sales without a matching customer are excluded. Also registers the result as the temporary
    view ``vw_sales_by_customer``.
    """
    batch = FeedBatch(spark, source)
    return _build_view_report(
        "vw_sales_by_customer",
        fact_sales=batch.fact_sales(),
        dim_customers=batch.counted_customers(),
    )


def sales_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Return order line counts, quantity and sales per product version, highest sales first.

    Each version receives all sales of its product key, so the totals can exceed those of the fact
    table. Also registers the result as the temporary view ``vw_sales_by_product``.
    """
    batch = FeedBatch(spark, source)
    return _build_view_report(
        "vw_sales_by_product",
        fact_sales=batch.fact_sales(),
        dim_products=batch.dim_products(),
    )


def _build_view_report(view_name: str, **tables: DataFrame) -> DataFrame:
    report = views.evaluate(views.VIEWS[view_name], **tables)
    report.createOrReplaceTempView(view_name)
    return report


def sales_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return order line counts and sales per calendar month, plus one row for undated sales.

    Also registers the result, without ``month_start``, as the temporary view ``vw_sales_by_date``.
    """
    trend = figures.monthly_trend(FeedBatch(spark, source).fact_sales())
    trend.drop("month_start").createOrReplaceTempView("vw_sales_by_date")
    return trend


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return total sales, order lines, customers, products and sales per line, with labels."""
    return figures.compute_kpis(FeedBatch(spark, source).star_schema(counted=True))


def sales_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return sales per product category, with each category's share."""
    batch = FeedBatch(spark, source)
    product_totals = figures.aggregate_sales_by_product(batch.fact_sales())
    return figures.category_sales(product_totals, batch.dim_products())


def customer_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Return customer counts and shares by gender and by marital status."""
    return figures.demographic_counts(FeedBatch(spark, source).counted_customers())


def country_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return customer counts by country."""
    return figures.country_counts(FeedBatch(spark, source).counted_customers())


def category_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return product counts by category and subcategory."""
    return figures.subcategory_counts(FeedBatch(spark, source).dim_products())


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten customers with the highest sales."""
    batch = FeedBatch(spark, source)
    return figures.get_top_customers(batch.fact_sales(), batch.counted_customers())


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten product versions with the highest sales."""
    batch = FeedBatch(spark, source)
    return figures.get_top_products(batch.fact_sales(), batch.dim_products())
