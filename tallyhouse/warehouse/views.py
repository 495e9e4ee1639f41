"""SQL definitions of the three sales views.

The views are written in SQL because the catalog stores them as text; the reports run the same SQL
on DataFrames. The fact table is aggregated by key before it is joined to a dimension, so even the
walk-in account contributes a single row. A sale counts once per matching dimension row, so the
aggregates are multiplied by the number of matches.

A key can also be skewed in the dimension. Joining with ``<=>`` after filtering out null keys makes
both sides read directly from a shuffle, which adaptive query execution needs to split that key.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import full_name
from tallyhouse.warehouse.star import with_copies

CUSTOMER_SALES_AGG = f"""
    SELECT customer_id,
           count(order_number) AS order_count,
           {money_sum("sales_amount")} AS total_sales
    FROM {{fact_sales}}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
"""

CUSTOMER_NAMES = """
    SELECT customer_id, first_name, last_name, country, sum(copies) AS copies
    FROM {dim_customers}
    GROUP BY ALL
"""

NAMED_CUSTOMER_TOTALS = """
    SELECT named.customer_id, first_name, last_name, country,
           order_count * copies AS order_count,
           total_sales * copies AS total_sales
    FROM {names} named
    JOIN {sold} sold ON named.customer_id <=> sold.customer_id
"""

CUSTOMER_TOTALS = NAMED_CUSTOMER_TOTALS.format(
    names=f"({CUSTOMER_NAMES})", sold=f"({CUSTOMER_SALES_AGG})"
)

PRODUCT_SALES_AGG = f"""
    SELECT product_key,
           count(order_number) AS order_count,
           sum(quantity) AS total_quantity,
           {money_sum("sales_amount")} AS total_sales
    FROM {{fact_sales}}
    WHERE product_key IS NOT NULL
    GROUP BY product_key
"""

NAMED_PRODUCT_TOTALS = """
    SELECT product_id, product_name, category, subcategory,
           sum(order_count * copies) AS order_count,
           sum(total_quantity * copies) AS total_quantity,
           sum(total_sales * copies) AS total_sales
    FROM (
        SELECT product_key, product_id, product_name, category, subcategory, count(*) AS copies
        FROM {dim_products}
        GROUP BY ALL
    ) named
    JOIN {sold} sold ON named.product_key <=> sold.product_key
    GROUP BY ALL
"""

PRODUCT_TOTALS = NAMED_PRODUCT_TOTALS.replace("{sold}", f"({PRODUCT_SALES_AGG})")

SALES_BY_CUSTOMER = f"""
    SELECT customer_id, {full_name("first_name", "last_name")} AS customer_name, country,
           order_count, CAST(total_sales AS DOUBLE) AS total_sales
    FROM ({CUSTOMER_TOTALS})
    ORDER BY total_sales DESC NULLS FIRST, customer_id, customer_name, country
"""

SALES_BY_PRODUCT = f"""
    SELECT product_id, product_name, category, subcategory,
           order_count, total_quantity, CAST(total_sales AS DOUBLE) AS total_sales
    FROM ({PRODUCT_TOTALS})
    ORDER BY total_sales DESC NULLS FIRST, product_id NULLS LAST, product_name
"""

MONTHLY_SALES_AGG = f"""
    SELECT year(order_date) AS year, month(order_date) AS month,
           count(order_number) AS order_count,
           CAST({money_sum("sales_amount")} AS DOUBLE) AS total_sales
    FROM {{fact_sales}}
    GROUP BY ALL
"""

SALES_BY_DATE = f"{MONTHLY_SALES_AGG} ORDER BY year NULLS LAST, month"

VIEWS = {
    "vw_sales_by_customer": SALES_BY_CUSTOMER,
    "vw_sales_by_product": SALES_BY_PRODUCT,
    "vw_sales_by_date": SALES_BY_DATE,
}


def get_view_definitions(
    dim_customers: str, dim_products: str, fact_sales: str
) -> dict[str, str]:
    """Return the SQL for each view, given the catalog names of the three tables."""
    customers_sql = f"(SELECT *, 1 AS copies FROM {dim_customers})"
    return {
        view: sql.format(
            dim_customers=customers_sql,
            dim_products=dim_products,
            fact_sales=fact_sales,
        )
        for view, sql in VIEWS.items()
    }


def evaluate(statement: str, **tables: DataFrame) -> DataFrame:
    """Run one of this module's SQL statements on DataFrames instead of catalog tables."""
    if "dim_customers" in tables:
        tables["dim_customers"] = with_copies(tables["dim_customers"])
    return next(iter(tables.values())).sparkSession.sql(statement, **tables)
