"""Surrogate keys for customers and product versions that remain stable across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.masterdata.products import deduplicate_product_versions
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import RunningAggregate, accumulate
from tallyhouse.plans import merges
from tallyhouse.plans.refresh import Layout
from tallyhouse.schemas import CUSTOMERS, FACT_COLUMNS, NEXT_PRODUCTS, PRODUCTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.delivery import FeedBatch

UNKNOWN_KEY = 0


def load_surrogate_keys(
    store: TableStore, customers: DataFrame, products: DataFrame
) -> dict[str, int]:
    """Assign sequential surrogate keys to new customers and product versions, in natural key order.

    Existing keys are never updated or deleted, so the load is idempotent. Returns the row counts
    of ``customer_keys`` and ``product_keys``, each including one row for the unknown member.
    """
    customer_ids = customers.selectExpr("cst_id AS customer_id").dropna().distinct()
    versions = deduplicate_product_versions(products).select(
        "product_key", "valid_from"
    )
    specs = {
        "customer_keys": (customer_ids, "customer_sk"),
        "product_keys": (versions, "product_sk"),
    }
    tasks = (
        partial(_extend_key_map, store, name, *spec) for name, spec in specs.items()
    )
    return store.replace(dict(zip(specs, run_concurrently(store.spark, *tasks))))


def _extend_key_map(
    store: TableStore, name: str, members: DataFrame, key: str
) -> DataFrame:
    stored_table = store.release().tables.get(name)
    unknown_member = store.spark.sql(f"SELECT {UNKNOWN_KEY}L AS {key}")
    existing = (
        store.read(name)
        if stored_table
        else union_by_name([unknown_member, members.limit(0)])
    )
    new_members = members.join(existing, members.columns, "anti")
    numbered = accumulate(
        new_members, [], members.columns, place=RunningAggregate("sum", "1")
    )
    max_key = stored_table.row_count - 1 if stored_table else UNKNOWN_KEY
    return union_by_name(
        [existing, numbered.withColumn(key, F.col("place") + max_key).drop("place")]
    )


def with_surrogate_keys(sales: DataFrame, store: TableStore) -> DataFrame:
    """Add surrogate keys for each sale's customer and product version as of the order date."""
    customers, versions = (
        store.read(name).dropna() for name in ("customer_keys", "product_keys")
    )
    # A product has at most one version per day, which bounds the size of the collected array.
    versions_agg = F.expr("collect_list(struct(valid_from, product_sk)) AS versions")
    products = versions.groupBy("product_key").agg(versions_agg)
    effective_version = (
        "array_max(filter(versions, version -> version.valid_from <= order_date))"
    )
    return lookup(
        lookup(sales, customers, ["customer_id"]), products, ["product_key"]
    ).selectExpr(
        *FACT_COLUMNS,
        f"coalesce(customer_sk, {UNKNOWN_KEY}) AS customer_sk",
        f"coalesce({effective_version}.product_sk, {UNKNOWN_KEY}) AS product_sk",
    )


def surrogate_key_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign keys for the full extracts, then their updates; write merged sales to ``keyed_sales``."""
    batch, target = FeedBatch(spark, source), target or create_scratch_folder(spark)
    warehouse = Layout.under(spark, target).warehouse
    load_surrogate_keys(warehouse, batch.staged(CUSTOMERS), batch.staged(PRODUCTS))
    jobs = (merges.customer_upsert, merges.sales_merge)
    customers, sales = run_concurrently(
        spark, *(partial(job, spark, source, target) for job in jobs)
    )
    load_surrogate_keys(warehouse, customers, batch.staged(NEXT_PRODUCTS))
    warehouse.replace({"keyed_sales": with_surrogate_keys(sales, warehouse)})
    return warehouse.read("keyed_sales")
