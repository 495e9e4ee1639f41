"""Validate the incremental updates that arrive between full extracts.

An invalid date fails an entire full extract. Updates arrive continuously, so here only the invalid
record is rejected.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.text import join_matching_labels
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import CUSTOMER_UPDATES, SALES_UPDATES, Feed
from tallyhouse.warehouse.cleaning import (
    clean,
    clean_column_expr,
    invalid_date_conditions,
)

# Key columns that identify the record an update applies to.
RECORD_KEYS = {
    CUSTOMER_UPDATES: ("cst_id",),
    SALES_UPDATES: ("sls_ord_num", "sls_prd_key"),
}


class ValidatedUpdates(NamedTuple):
    """Cleaned updates ready to apply, and raw rejected updates with a ``reasons`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_updates(
    updates: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> ValidatedUpdates:
    """Clean raw updates, rejecting those with a missing key or an invalid create date."""
    null_key_conditions = [
        f"{clean_column_expr(feed, key, rules)} IS NULL" for key in RECORD_KEYS[feed]
    ]
    reject_conditions = {
        "missing_key": " OR ".join(null_key_conditions),
        "invalid_date": " OR ".join(invalid_date_conditions(feed, rules).values())
        or "false",
    }
    is_invalid = " OR ".join(reject_conditions.values())
    return ValidatedUpdates(
        accepted=clean(
            updates.filter(f"NOT ({is_invalid})"), feed, rules, strict=False
        ),
        rejected=updates.filter(is_invalid).selectExpr(
            "*", f"{join_matching_labels(reject_conditions)} AS reasons"
        ),
    )
