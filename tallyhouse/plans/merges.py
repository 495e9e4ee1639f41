"""Merge late-arriving and corrected records into the stored tables between full refreshes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import to_double_or_zero
from tallyhouse.functions.quoting import literal
from tallyhouse.operators.groups import union_by_name
from tallyhouse.plans.integration import load_warehouse
from tallyhouse.plans.refresh import Layout, refresh
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import CUSTOMER_UPDATES, CUSTOMERS, SALES_UPDATES, UNDATED_MONTH
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.records import CustomerTable, MergeCounts, SalesFactTable
from tallyhouse.warehouse.views import VIEWS


def apply_updates(
    layout: Layout, customers: DataFrame, sales: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, MergeCounts]:
    """Apply both update feeds to a loaded warehouse, and return the merge counts per feed.

    No full feed is read again, and an interrupted run is safe to retry.
    """
    counts = run_concurrently(
        layout.warehouse.spark,
        partial(CustomerTable(layout.crm).merge, customers, rules),
        partial(SalesFactTable(layout.warehouse).merge, sales, rules),
    )
    load_warehouse(layout.crm, layout.erp, layout.warehouse, rules, ["dim_customers"])
    return dict(zip((CUSTOMER_UPDATES.name, SALES_UPDATES.name), counts))


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two snapshots of the monthly totals, with 0 where a month had no order lines."""
    month_expr = f"nullif(order_month, {UNDATED_MONTH})"
    return (
        before.alias("earlier")
        .join(after.alias("later"), "order_month", "full")
        .selectExpr(
            f"CAST({month_expr} div 100 AS INT) AS year",
            f"{month_expr} % 100 AS month",
            "coalesce(earlier.order_count, 0) AS order_count_before",
            "coalesce(later.order_count, 0) AS order_count_after",
            f"{to_double_or_zero('earlier.sales')} AS sales_before",
            f"{to_double_or_zero('later.sales')} AS sales_after",
        )
    )


def _resolve_area(spark: SparkSession, target: str | None, name: str) -> CatalogStore:
    """Return the store at `target` if it has tables, otherwise the named area of its layout."""
    if target and (area := CatalogStore(spark, target)).release().tables:
        return area
    return getattr(Layout.under(spark, target), name)


def _open_customer_table(batch: FeedBatch, target: str | None) -> CustomerTable:
    customer_table = CustomerTable(_resolve_area(batch.spark, target, "crm"))
    if not customer_table.exists():
        customer_table.load(batch.staged(CUSTOMERS))
    return customer_table


def _open_sales_table(batch: FeedBatch, target: str | None) -> SalesFactTable:
    sales_table = SalesFactTable(_resolve_area(batch.spark, target, "warehouse"))
    if not sales_table.exists():
        sales_table.load(batch.fact_sales())
    return sales_table


def customer_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer updates into the staged customer table, and return it.

    If the table does not exist in `target`, it is first loaded from the full extract.
    """
    batch = FeedBatch(spark, source)
    customer_table = _open_customer_table(batch, target)
    customer_table.merge(batch.raw(CUSTOMER_UPDATES), batch.rules)
    return customer_table.read().drop("extracted_at")


def sales_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the sales updates into the warehouse's fact table, and return it.

    If the table does not exist in `target`, it is first loaded from the full extract.
    """
    batch = FeedBatch(spark, source)
    sales_table = _open_sales_table(batch, target)
    sales_table.merge(batch.raw(SALES_UPDATES), batch.rules)
    return sales_table.read().drop("extracted_at")


def monthly_sales_restatement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge as `sales_merge` does, and return each month's totals before and after."""
    batch = FeedBatch(spark, source)
    sales_table = _open_sales_table(batch, target)
    before = sales_table.monthly_totals()
    sales_table.merge(batch.raw(SALES_UPDATES), batch.rules)
    return compare_totals(before, sales_table.monthly_totals())


def incremental_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply both update feeds to the warehouse in `target`, and return the rows of its views.

    If `target` has no warehouse, a full refresh runs first.
    """
    batch = FeedBatch(spark, source)
    layout = Layout.under(spark, target)
    if "dim_customers" not in layout.warehouse.release().tables:
        refresh(source, source, layout, batch.rules)
    updates = map(batch.raw, (CUSTOMER_UPDATES, SALES_UPDATES))
    apply_updates(layout, *updates, batch.rules)
    view_rows = union_by_name(
        spark.table(layout.warehouse.name_of(view)).selectExpr(
            f"{literal(view)} AS view_name", "*"
        )
        for view in VIEWS
    )
    measures = ("order_count", "total_quantity", "total_sales")
    return view_rows.select(
        *(name for name in view_rows.columns if name not in measures), *measures
    )
