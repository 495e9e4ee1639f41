"""Query a folder of feeds directly, without loading a warehouse first."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.rules import Rules
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tallyhouse.sources.feeds import locate_feeds, read_feed
from tallyhouse.warehouse import star
from tallyhouse.warehouse.cleaning import clean


class FeedBatch:
    """Exposes the feeds in one folder as raw, staged and star schema DataFrames.

    Cleaning is part of the scan, so a report reads only the feeds and columns that it uses.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules | None = None):
        self.spark = spark
        self.folder = folder
        self.rules = rules or Rules.of(spark)

    def path(self, feed: Feed) -> str:
        """Return the path of a feed. Raises `MissingFeedError` if it is not found."""
        return locate_feeds(self.spark, {feed: self.folder})[feed]

    def raw(self, feed: Feed, *, extra_columns: bool = False) -> DataFrame:
        """Read a feed without cleaning it."""
        return read_feed(
            self.spark, self.path(feed), feed, self.rules, extra_columns=extra_columns
        )

    def staged(self, feed: Feed, *, extra_columns: bool = False) -> DataFrame:
        """Read and clean a feed, returning the rows its staging table would contain."""
        return clean(self.raw(feed, extra_columns=extra_columns), feed, self.rules)

    def dim_customers(self) -> DataFrame:
        """Build the customer dimension."""
        staged_feeds = map(self.staged, (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
        return star.build_customer_dimension(*staged_feeds, self.rules)

    def counted_customers(self) -> DataFrame:
        """Build a compact, pre-aggregated customer dimension that is sufficient for reports."""
        staged_feeds = map(self.staged, (CUSTOMERS, DEMOGRAPHICS, LOCATIONS))
        return star.counted_customers(*staged_feeds, self.rules)

    def dim_products(self) -> DataFrame:
        """Build the product dimension."""
        return star.build_product_dimension(
            self.staged(PRODUCTS), self.staged(CATEGORIES), self.rules
        )

    def fact_sales(self, *, extra_columns: bool = False) -> DataFrame:
        """Build the sales fact table."""
        return star.build_sales_fact(self.staged(SALES, extra_columns=extra_columns))

    def star_schema(self, *, counted: bool = False) -> star.StarSchema:
        """Build all three warehouse tables, using `counted_customers` if `counted` is true."""
        customers = self.counted_customers() if counted else self.dim_customers()
        return star.StarSchema(customers, self.dim_products(), self.fact_sales())
