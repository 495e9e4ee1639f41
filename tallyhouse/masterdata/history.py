"""SCD Type 2 history of each customer's name and marital status."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.masterdata.customers import get_latest_records
from tallyhouse.operators.groups import max_row_per_key, union_by_name
from tallyhouse.operators.running import RunningAggregate, accumulate, as_of_join
from tallyhouse.operators.skew import SkewSplit, key_sizes, split_by_skew
from tallyhouse.schemas import (
    CUSTOMER_LINEAGE,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    SALES_UPDATES,
)
from tallyhouse.sources.store import store_table
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.star import build_sales_fact
from tallyhouse.warehouse.updates import validate_updates

TRACKED_COLUMNS = ("cst_firstname", "cst_lastname", "cst_marital_status")

_STATE = f"struct({', '.join(f'{name} AS {CUSTOMER_LINEAGE[name]}' for name in TRACKED_COLUMNS)}) AS state"


def build_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build numbered customer versions with validity periods from staged rows and their updates.

    The latest staged record is the initial version and has no start date. An update creates a
    version only if it changes a tracked column. Among a customer's updates with the same timestamp,
    only the one with the highest ``update_id`` is kept.
    """
    initial_states = get_latest_records(customers, *TRACKED_COLUMNS).selectExpr(
        "cst_id", _STATE
    )
    deduplicated_updates = max_row_per_key(
        updates.selectExpr("cst_id", _STATE, "extracted_at AS valid_from", "update_id"),
        keys=["cst_id", "valid_from"],
        precedence=["update_id"],
    )
    records = union_by_name([initial_states, deduplicated_updates.drop("update_id")])
    splits = split_by_skew(records, ["cst_id"], key_sizes(updates, ["cst_id"]))
    return union_by_name(map(_build_version_history, splits))


def _build_version_history(records: SkewSplit) -> DataFrame:
    def with_running_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return accumulate(
            df, ["cst_id"], ["valid_from"], sliced=records.is_heavy, **aggregates
        )

    with_previous = with_running_aggregates(
        records.rows,
        previous=RunningAggregate("max", "struct(valid_from, state)", "before"),
    )
    changes = with_previous.filter("previous.state IS DISTINCT FROM state").drop(
        "previous"
    )
    return with_running_aggregates(
        changes,
        version=RunningAggregate("sum", "1"),
        valid_to=RunningAggregate("min", "valid_from", "after"),
    ).selectExpr(
        "cst_id AS customer_id",
        "int(version) AS version",
        "state.*",
        "valid_from",
        "valid_to",
    )


def _load_customer_versions(batch: FeedBatch) -> DataFrame:
    updates = validate_updates(
        batch.raw(CUSTOMER_UPDATES), CUSTOMER_UPDATES, batch.rules
    )
    return build_customer_versions(batch.staged(CUSTOMERS), updates.accepted)


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name and marital status.

    Overwrites ``customer_history`` in `target` and returns its rows.
    """
    return store_table(
        _load_customer_versions(FeedBatch(spark, source)), "customer_history", target
    )


def sales_customer_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate new order lines and join each to the customer version valid at extraction time."""
    batch = FeedBatch(spark, source)
    sales = build_sales_fact(batch.staged(SALES_UPDATES))
    return as_of_join(
        sales.select(
            "update_id", "extracted_at", "customer_id", "sales_amount"
        ).distinct(),
        _load_customer_versions(batch).drop("first_name", "valid_to"),
        "customer_id",
        at="extracted_at",
        since="valid_from",
        event_id="update_id",
    )
