"""Validate order lines against business rules and quarantine those that fail."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import join_matching_labels
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.delivery import FeedBatch

log = logging.getLogger(__name__)

# Violation predicate for each rule. A comparison with null is not a violation. The amount has a
# half-cent tolerance, compared in units of 1e-8 so floating-point error does not flip boundary cases.
SALES_RULES = {
    "missing_key": "order_number IS NULL OR product_key IS NULL OR customer_id IS NULL",
    "no_order_date": "order_date IS NULL",
    "date_order": "ship_date < order_date OR due_date < order_date",
    "missing_measure": "sales_amount IS NULL OR quantity IS NULL OR unit_price IS NULL",
    "amount_mismatch": "rint(abs(sales_amount - quantity * unit_price) * 1E8) > 0.005E8",
}


def split_sales(sales: DataFrame, store: TableStore) -> dict[str, int]:
    """Overwrite ``sales_accepted`` and ``sales_quarantined`` and return violation counts per rule.

    Each input row goes to exactly one table. Quarantined rows list all violations in ``reasons``.
    """
    validated = sales.selectExpr("*", f"{join_matching_labels(SALES_RULES)} AS reasons")
    # Observing before the filters also stops Spark from re-parsing the dates for each rule.
    totals, violations = Observation(), Observation()
    counts = (
        F.expr(f"count_if({predicate}) AS {rule}")
        for rule, predicate in SALES_RULES.items()
    )
    accepted = validated.observe(totals, F.expr("count(*) AS lines")).filter(
        "reasons = ''"
    )
    quarantined = validated.observe(violations, *counts).filter("reasons != ''")
    store.replace(
        {"sales_accepted": accepted.drop("reasons"), "sales_quarantined": quarantined}
    )
    log.info("rules broken by %d order lines: %s", totals.get["lines"], violations.get)
    return violations.get


def sales_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the order lines that fail validation, each with all the rules it violates.

    Writes the quarantined and accepted lines to separate tables in `target`.
    """
    store = TableStore(spark, target)
    split_sales(FeedBatch(spark, source).fact_sales(), store)
    return store.read("sales_quarantined")
