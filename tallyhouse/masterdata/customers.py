"""Customer master with exactly one row per customer id, so that joins to sales never fan out."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.groups import max_row_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.skew import key_sizes
from tallyhouse.schemas import CUSTOMER_LINEAGE, CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tallyhouse.sources.store import store_table
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.star import keyed_demographics, keyed_locations

# Deduplication keeps the CRM record that sorts highest by these columns. Nulls sort lowest.
RECORD_PRECEDENCE = (
    "cst_create_date",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_gndr",
    "cst_marital_status",
)

_SOURCE_COLUMNS = {name: source for source, name in CUSTOMER_LINEAGE.items()}


def get_latest_records(customers: DataFrame, *required_columns: str) -> DataFrame:
    """Return the latest staged record for each non-null id, with at least `required_columns`.

    Columns with lower precedence than all required columns cannot affect them and are not read.
    """
    order_columns = RECORD_PRECEDENCE[
        : max(map(RECORD_PRECEDENCE.index, required_columns)) + 1
    ]
    records = customers.filter("cst_id IS NOT NULL").selectExpr(
        "cst_id", *order_columns
    )
    return max_row_per_key(records, ["cst_id"], order_columns)


def get_master_attributes(
    batch: FeedBatch, *attributes: str, locations: DataFrame | None = None
) -> DataFrame:
    """Return ``customer_id`` and the given master attributes, reading only the required feeds.

    Each customer gets the latest valid birth date and the maximum country value in the ERP, joined
    on the customer key of their latest record. Null keys never match. If given, `locations`
    replaces the staged location feed.
    """
    source_columns = [_SOURCE_COLUMNS[name] for name in attributes]
    customers = batch.staged(CUSTOMERS)
    master = get_latest_records(
        customers, "cst_key", *(set(source_columns) & set(RECORD_PRECEDENCE))
    )

    erp_dfs = {}
    if "bdate" in source_columns:
        erp_dfs["bdate"] = keyed_demographics(batch.staged(DEMOGRAPHICS), batch.rules)
    if "cntry" in source_columns:
        erp_dfs["cntry"] = keyed_locations(locations or batch.staged(LOCATIONS))
    get_key_sizes = partial(key_sizes, customers, ["cst_key"])
    for column, erp_df in erp_dfs.items():
        lookup_df = erp_df.groupBy("cst_key").agg(F.max(column).alias(column))
        master = lookup(
            master, lookup_df, ["cst_key"], sizes=get_key_sizes, is_peer=True
        )

    return master.selectExpr(
        *(f"{_SOURCE_COLUMNS[name]} AS {name}" for name in ("customer_id", *attributes))
    )


def customer_master(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per customer id from its latest CRM record, so joins to sales never fan out.

    Overwrites ``customer_master`` in `target` and returns its rows.
    """
    attributes = [name for name in _SOURCE_COLUMNS if name != "customer_id"]
    master = get_master_attributes(FeedBatch(spark, source), *attributes)
    return store_table(master, "customer_master", target)
