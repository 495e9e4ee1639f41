"""Build two dimensions and a fact table from staged CRM and ERP data.

The sources do not enforce unique keys and the star schema does not deduplicate: every CRM row is
kept, once per matching ERP row. See `tallyhouse.masterdata` for tables with unique keys.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import category_key, strip_token
from tallyhouse.operators.joins import skew_join, lookup
from tallyhouse.operators.skew import key_sizes, estimate_join_sizes
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import CUSTOMER_LINEAGE, PRODUCT_LINEAGE, SALES_LINEAGE


class StarSchema(NamedTuple):
    """The three warehouse tables. Field names match the table names."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def keyed_demographics(
    demographics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return staged ERP demographics keyed by the CRM customer key, ``cst_key``."""
    key_expr = strip_token("cid", rules.key_token)
    return demographics.selectExpr(f"{key_expr} AS cst_key", "bdate", "gen")


def keyed_locations(locations: DataFrame) -> DataFrame:
    """Return staged ERP locations keyed by the CRM customer key. Staging already strips hyphens."""
    return locations.selectExpr("cid AS cst_key", "cntry")


def with_birth_dates(
    customers: DataFrame, demographics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join staged customers to ERP demographics to add ``bdate``, one row per match."""
    birth_dates = keyed_demographics(demographics, rules).drop("gen")
    return skew_join(
        customers, birth_dates, ["cst_key"], "left", match_nulls=rules.match_null_keys
    )


def with_countries(
    customers: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sizes: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Left join staged customers to ERP locations to add ``cntry``, one row per match."""
    countries = keyed_locations(locations)
    match_nulls = rules.match_null_keys
    return skew_join(
        customers, countries, ["cst_key"], "left", match_nulls=match_nulls, sizes=sizes
    )


def with_categories(
    products: DataFrame, categories: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive each staged product's category ``id`` and left join all matching ERP categories."""
    keyed_df = products.selectExpr(
        "*", f"{category_key('prd_key', rules.category_segments)} AS id"
    )
    category_df = categories.selectExpr("id", "cat", "subcat", "maintenance")
    return skew_join(
        keyed_df, category_df, ["id"], "left", match_nulls=rules.match_null_keys
    )


def build_customer_dimension(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join CRM customers to ERP birth dates and countries, one row per combination of matches."""

    def estimate_joined_key_sizes() -> DataFrame:
        inputs = (customers, keyed_demographics(demographics, rules))
        return estimate_join_sizes(
            *(key_sizes(df, ["cst_key"]) for df in inputs), ["cst_key"]
        )

    joined_df = with_birth_dates(
        _select_source_columns(customers, CUSTOMER_LINEAGE), demographics, rules
    )
    return _rename_columns(
        with_countries(joined_df, locations, rules, estimate_joined_key_sizes),
        CUSTOMER_LINEAGE,
    )


def counted_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the reporting customer dimension, with no birth date and a ``copies`` row count.

    A key duplicated in all three feeds, such as the missing key, fans out to the product of its row
    counts in the full dimension. Pre-aggregating the ERP rows avoids materializing those rows.
    """
    result_df = _select_source_columns(customers, CUSTOMER_LINEAGE)
    join_options = {
        "match_nulls": rules.match_null_keys,
        "sizes": partial(key_sizes, customers, ["cst_key"]),
    }
    erp_groups = {
        "births": keyed_demographics(demographics, rules).groupBy("cst_key"),
        "places": keyed_locations(locations).groupBy("cst_key", "cntry"),
    }
    for count_column, grouped in erp_groups.items():
        erp_counts = grouped.agg(F.expr(f"count(*) AS {count_column}"))
        result_df = lookup(
            result_df, erp_counts, ["cst_key"], is_peer=True, **join_options
        )
    copies_expr = "coalesce(births, 1) * coalesce(places, 1) AS copies"
    result_df = result_df.selectExpr("* EXCEPT (births, places)", copies_expr)
    return result_df.withColumnsRenamed(CUSTOMER_LINEAGE)


def with_copies(customers: DataFrame) -> DataFrame:
    """Ensure either form of the customer dimension has a ``copies`` row count, defaulting to 1."""
    return (
        customers
        if "copies" in customers.columns
        else customers.selectExpr("*", "1 AS copies")
    )


def build_product_dimension(
    products: DataFrame, categories: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join CRM product versions to ERP categories, one row per version and matching category."""
    joined_df = with_categories(
        _select_source_columns(products, PRODUCT_LINEAGE), categories, rules
    )
    return _rename_columns(joined_df, PRODUCT_LINEAGE)


def build_sales_fact(sales: DataFrame) -> DataFrame:
    """Rename staged order line columns to their warehouse names. Extra columns pass through."""
    return sales.withColumnsRenamed(SALES_LINEAGE)


def _select_source_columns(df: DataFrame, lineage: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(*(name for name in df.columns if name in lineage))


def _rename_columns(df: DataFrame, lineage: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{source} AS {target}" for source, target in lineage.items())
    )
