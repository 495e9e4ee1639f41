"""Sales dashboard metrics, computed from the star schema tables.

Throughout, "orders" means order lines, and customers and products mean dimension rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.text import full_name
from tallyhouse.operators.groups import (
    count_by_non_null_keys,
    union_by_name,
    top_rows,
    with_share,
)
from tallyhouse.warehouse import views
from tallyhouse.warehouse.star import StarSchema, with_copies

TOP_COUNT = 10
CUSTOMER_TIE_BREAKERS = ("customer_id", "first_name", "last_name", "country")
KPI_COLUMNS = (
    "total_sales",
    "total_orders",
    "total_customers",
    "total_products",
    "avg_order_value",
)


def aggregate_sales(sales: DataFrame, *keys: Column) -> DataFrame:
    """Compute the ``lines`` count and decimal ``total_sales``, overall or grouped by `keys`."""
    total = F.expr(f"{money.money_sum('sales_amount')} AS total_sales")
    return sales.groupBy(*keys).agg(F.expr("count(*) AS lines"), total)


def aggregate_sales_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate sales by product key, as the basis for all product and category metrics."""
    return views.evaluate(views.PRODUCT_SALES_AGG, fact_sales=sales)


def compute_kpis(star: StarSchema, subtotals: DataFrame | None = None) -> DataFrame:
    """Return a single row with the five KPIs and their display labels.

    Pass any existing `aggregate_sales` result as `subtotals` to avoid a scan of the fact table.
    """
    sum_exprs = (
        "coalesce(sum(total_sales), 0) AS sales",
        "coalesce(sum(lines), 0) AS total_orders",
    )
    customers = with_copies(star.dim_customers)
    totals = union_by_name(
        [
            (subtotals or aggregate_sales(star.fact_sales)).selectExpr(*sum_exprs),
            customers.selectExpr("coalesce(sum(copies), 0) AS total_customers"),
            star.dim_products.selectExpr("count(*) AS total_products"),
        ]
    )
    avg_expr = money.average_amount("sales", "total_orders")
    return totals.selectExpr(
        *(f"max({name}) AS {name}" for name in totals.columns)
    ).selectExpr(
        "CAST(sales AS DOUBLE) AS total_sales",
        "total_orders",
        "total_customers",
        "total_products",
        f"CAST({avg_expr} AS DOUBLE) AS avg_order_value",
        f"{money.format_money('sales')} AS sales_label",
        f"{money.format_count('total_orders')} AS orders_label",
        f"{money.format_count('total_customers')} AS customers_label",
        f"{money.format_count('total_products')} AS products_label",
        f"{money.format_money(avg_expr)} AS average_label",
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return order counts and sales for each month with sales, in date order, null dates last."""
    return views.evaluate(views.SALES_BY_DATE, fact_sales=sales).selectExpr(
        "year",
        "month",
        "make_date(year, month, 1) AS month_start",
        "order_count",
        "total_sales",
    )


def category_sales(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Return the total sales and share of each non-null category.

    `product_totals` comes from `aggregate_sales_by_product` and counts once per product version.
    """
    totals = (
        count_by_non_null_keys(products, ["product_key", "category"])
        .join(product_totals, "product_key")
        .groupBy("category")
        .agg(F.expr("coalesce(sum(total_sales * count), 0) AS total"))
    )
    return (
        with_share(totals, "total")
        .selectExpr("category", "CAST(total AS DOUBLE) AS total_sales", "share")
        .orderBy("category")
    )


def demographic_counts(
    customers: DataFrame, attributes: Sequence[str] = ("gender", "marital_status")
) -> DataFrame:
    """Compute the count and share of each non-null value of `attributes` in a single pass."""
    unpivoted = with_copies(customers).unpivot(
        "copies", list(attributes), "attribute", "value"
    )
    counts = count_by_non_null_keys(unpivoted, ["attribute", "value"], weight="copies")
    return with_share(counts, "count", ["attribute"]).orderBy(
        "attribute", F.desc("count"), "value"
    )


def country_counts(customers: DataFrame) -> DataFrame:
    """Count customer rows per non-null country, largest first. Spellings are not normalised."""
    counts = count_by_non_null_keys(
        with_copies(customers), ["country"], weight="copies"
    )
    return counts.orderBy(F.desc("count"), "country")


def subcategory_counts(products: DataFrame) -> DataFrame:
    """Count product rows per non-null category and subcategory."""
    return count_by_non_null_keys(products, ["category", "subcategory"]).orderBy(
        "category", "subcategory"
    )


def get_top_customers(
    sales: DataFrame, customers: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the customers with the highest sales."""
    totals = views.evaluate(
        views.CUSTOMER_TOTALS, fact_sales=sales, dim_customers=customers
    )
    return rank_customers(totals, count)


def rank_customers(totals: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Like `get_top_customers`, but for sales already aggregated by id, name and country."""
    return _top_by_sales(totals, count, CUSTOMER_TIE_BREAKERS).selectExpr(
        "sales_rank",
        "customer_id",
        f"{full_name('first_name', 'last_name')} AS customer_name",
        "country",
        "order_count",
        "total_sales",
    )


def get_top_products(
    sales: DataFrame, products: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the product versions with the highest sales. Versions of one product tie on sales."""
    return rank_products(aggregate_sales_by_product(sales), products, count)


def rank_products(
    product_totals: DataFrame, products: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Like `get_top_products`, but for the output of `aggregate_sales_by_product`."""
    totals = views.evaluate(
        views.NAMED_PRODUCT_TOTALS, sold=product_totals, dim_products=products
    )
    return _top_by_sales(
        totals, count, ["product_id", "product_name", "category", "subcategory"]
    )


def ranking_order(tie_breakers: Sequence[str]) -> list[str]:
    """Return sort expressions that rank by sales rounded to cents, descending with nulls last."""
    return [f"-{money.round_to_cents('total_sales')}", *tie_breakers]


def _top_by_sales(
    totals: DataFrame, count: int, tie_breakers: Sequence[str]
) -> DataFrame:
    ranked = top_rows(totals, count, ranking_order(tie_breakers), "sales_rank")
    return ranked.withColumn("total_sales", F.expr("CAST(total_sales AS DOUBLE)"))
