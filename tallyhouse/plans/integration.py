"""Build the stored star schema and publish its views."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.quoting import identifier
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import (
    CATEGORIES,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    STAR_TABLES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.store import TableStore, store_table
from tallyhouse.warehouse import star, views
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.records import CustomerTable


def load_warehouse(
    crm: TableStore,
    erp: TableStore,
    warehouse: CatalogStore,
    rules: Rules = DEFAULT_RULES,
    tables: Sequence[str] = tuple(STAR_TABLES),
) -> dict[str, int]:
    """Atomically replace warehouse tables from the two staging areas, then publish the views.

    The fact table is replaced only if the sales have been restaged since it was built, so rows
    that were merged or streamed into it are preserved until the next full extract. Returns the
    number of rows loaded per table.
    """
    builders = {
        "dim_customers": lambda: star.build_customer_dimension(
            CustomerTable(crm).read(),
            erp.read(DEMOGRAPHICS.table),
            erp.read(LOCATIONS.table),
            rules,
        ),
        "dim_products": lambda: star.build_product_dimension(
            crm.read(PRODUCTS.table), erp.read(CATEGORIES.table), rules
        ),
        "fact_sales": lambda: star.build_sales_fact(crm.read(SALES.table)),
    }
    notes = {}
    if "fact_sales" in tables and (
        staged_sales := crm.release().tables.get(SALES.table)
    ):
        notes["staged_sales"] = staged_sales.load
        if warehouse.release().notes.get("staged_sales") == staged_sales.load:
            tables = [name for name in tables if name != "fact_sales"]
    table_dfs = dict(
        zip(tables, run_concurrently(warehouse.spark, *map(builders.get, tables)))
    )
    warehouse.create_tables(STAR_TABLES)
    row_counts = warehouse.publish(warehouse.write(table_dfs), notes)
    publish_views(warehouse)
    return row_counts


def publish_views(warehouse: CatalogStore) -> None:
    """Create or replace the three sales views over the warehouse's catalog tables."""
    qualified_names = {table: warehouse.name_of(table) for table in STAR_TABLES}
    warehouse.create_views(views.get_view_definitions(**qualified_names))


def query_warehouse(warehouse: CatalogStore, statement: str) -> DataFrame:
    """Run a SQL statement that refers to warehouse tables and views by unqualified name."""
    warehouse.create_tables(STAR_TABLES)
    publish_views(warehouse)
    catalog = warehouse.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(identifier(warehouse.namespace))
    try:
        return warehouse.spark.sql(statement)
    finally:
        catalog.setCurrentDatabase(previous_database)


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace only the customer dimension in `target`, directly from the feeds, and return it."""
    return store_table(
        FeedBatch(spark, source).dim_customers(), "dim_customers", target
    )


def dim_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Replace only the product dimension in `target`, directly from the feeds, and return it.

    `segments` overrides how many leading segments of a product key identify its category.
    """
    rules = Rules.of(spark)
    if segments is not None:
        rules = replace(rules, category_segments=segments)
    return store_table(
        FeedBatch(spark, source, rules).dim_products(), "dim_products", target
    )


def fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace only the fact table in `target`, directly from the feed, and return it.

    No rows are filtered or corrected, and extra columns in the feed pass through.
    """
    sales = FeedBatch(spark, source).fact_sales(extra_columns=True)
    return store_table(sales, "fact_sales", target)
