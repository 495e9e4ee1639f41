"""Row-level results of the warehouse joins, for tracing a metric back to its source records."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import skew_join
from tallyhouse.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.warehouse import star
from tallyhouse.warehouse.delivery import FeedBatch


def customer_birth_matches(spark: SparkSession, source: str) -> DataFrame:
    """Join each staged customer row to the birth date of every ERP row with a matching key."""
    batch = FeedBatch(spark, source)
    staged_feeds = map(batch.staged, (CUSTOMERS, DEMOGRAPHICS))
    matches = star.with_birth_dates(*staged_feeds, batch.rules)
    return matches.select(*CUSTOMERS.columns, "bdate")


def customer_country_matches(spark: SparkSession, source: str) -> DataFrame:
    """Join each staged customer row to the country of every ERP row with a matching key."""
    batch = FeedBatch(spark, source)
    matches = star.with_countries(
        *map(batch.staged, (CUSTOMERS, LOCATIONS)), batch.rules
    )
    return matches.select(*CUSTOMERS.columns, "cntry")


def product_category_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return each staged product row with its category id and every matching ERP category row."""
    batch = FeedBatch(spark, source)
    matches = star.with_categories(
        *map(batch.staged, (PRODUCTS, CATEGORIES)), batch.rules
    )
    return matches.select(*PRODUCTS.columns, *CATEGORIES.columns)


def customer_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Join order lines to customers, returning the rows that the customer report aggregates."""
    batch = FeedBatch(spark, source)
    customers = batch.dim_customers().select(
        "customer_id", "first_name", "last_name", "country"
    )
    return skew_join(batch.fact_sales(), scratch_table(customers), ["customer_id"])


def product_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Join order lines to product versions, returning the rows the product report aggregates."""
    batch = FeedBatch(spark, source)
    products = batch.dim_products().select(
        "product_key", "product_id", "product_name", "category", "subcategory"
    )
    return skew_join(batch.fact_sales(), scratch_table(products), ["product_key"])
