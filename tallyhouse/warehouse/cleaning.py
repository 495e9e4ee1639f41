"""Clean raw rows for staging. No rows are dropped, and no step requires a shuffle."""

from pyspark.sql import DataFrame

from tallyhouse.functions import dates
from tallyhouse.functions.missing import has_value, null_if_missing, require_parsed
from tallyhouse.functions.quoting import identifier
from tallyhouse.functions.text import recode, strip_token
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import LOCATIONS, Feed, ColumnKind

# Per-column mappings from ERP values to warehouse codes.
CODE_MAPPINGS = {
    "gen": {"Male": "M", "Female": "F"},
    "maintenance": {"Yes": "true", "No": "false"},
}


def clean(
    df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES, *, strict: bool = True
) -> DataFrame:
    """Convert missing values to null, parse dates and standardise codes in raw rows.

    If `strict` is true, an invalid create, start or end date fails any job that reads that column.
    Otherwise the date becomes null, for callers that do their own validation.
    """
    select_exprs = []
    for name, sql_type in df.dtypes:
        if name in feed.columns:
            expr = clean_column_expr(feed, name, rules, strict=strict)
        else:
            expr = null_if_missing(identifier(name), sql_type, rules.null_tokens)
        select_exprs.append(f"{expr} AS {identifier(name)}")
    return df.selectExpr(*select_exprs)


def clean_column_expr(
    feed: Feed, name: str, rules: Rules = DEFAULT_RULES, *, strict: bool = False
) -> str:
    """Return the SQL expression that cleans one raw column for staging."""
    kind = feed.columns[name]
    if kind is ColumnKind.COMPACT_DATE:
        return dates.parse_compact_date(name)
    if kind is ColumnKind.LENIENT_DATE:
        return dates.parse_bounded_date(name, rules.date_layout)
    if kind is ColumnKind.STRICT_DATE:
        date_expr = dates.parse_date(name, rules.date_layout)
        return (
            require_parsed(
                date_expr, name, f"invalid date in {name}", rules.null_tokens
            )
            if strict
            else date_expr
        )
    return _standardise_value(
        feed, name, null_if_missing(name, kind.delivered_type, rules.null_tokens)
    )


def _standardise_value(feed: Feed, name: str, expr: str) -> str:
    if name in ("cst_firstname", "cst_lastname"):
        return f"trim({expr})"
    if name == "prd_cost":
        return f"coalesce({expr}, 0D)"
    if name in CODE_MAPPINGS:
        return recode(expr, CODE_MAPPINGS[name])
    if name == "cid" and feed is LOCATIONS:
        return strip_token(expr, "-")
    return expr


def normalise_nulls(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace null tokens and NaN in raw rows with null, leaving all other values unchanged."""
    return df.selectExpr(
        *(
            f"{null_if_missing(identifier(name), sql_type, rules.null_tokens)} AS {identifier(name)}"
            for name, sql_type in df.dtypes
        )
    )


def invalid_date_conditions(feed: Feed, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Map each strict date column to a SQL predicate that is true for invalid raw values."""
    date_exprs = {
        name: clean_column_expr(feed, name, rules)
        for name in feed.columns_of(ColumnKind.STRICT_DATE)
    }
    null_tokens = rules.null_tokens
    return {
        name: f"({has_value(name, null_tokens)} AND {expr} IS NULL)"
        for name, expr in date_exprs.items()
    }
