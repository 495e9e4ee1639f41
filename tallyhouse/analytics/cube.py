"""Sales and distinct buyers by year, country and category, with every subtotal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_category
from tallyhouse.functions.money import money_sum, to_double_or_zero
from tallyhouse.masterdata.customers import get_master_attributes
from tallyhouse.warehouse.delivery import FeedBatch

DIMENSIONS = ("year", "country", "category")


def build_sales_cube(sales: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the cube from sales with a ``category``, given one ``country`` per ``customer_id``.

    ``rolled_up`` is a bitmask of rolled-up dimensions: 4 for year, 2 for country, 1 for category.

    A plain cube with a distinct count would shuffle every sale eight times. Instead, for each
    grouping set, a customer is counted in just one of their cells per group. This makes buyer
    counts additive, so the cube runs on pre-aggregated cells at the finest grain. A customer has
    one country, so only subtotals over year and category need this deduplication.
    """

    def first_occurrence_expr(*group_cols: str) -> str:
        partition_by = ", ".join(["customer_id", *group_cols])
        is_first = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY year, category) = 1"
        return f"IF({is_first}, customer_id, NULL)"

    base_cells = (
        sales.groupBy("customer_id", F.expr("year(order_date) AS year"), "category")
        .agg(
            F.expr("count(*) AS lines"), F.expr(f"{money_sum('sales_amount')} AS total")
        )
        .join(countries, "customer_id", "left")
        .selectExpr(
            "*",
            f"{first_occurrence_expr()} AS overall",
            f"{first_occurrence_expr('year')} AS in_year",
            f"{first_occurrence_expr('category')} AS in_category",
        )
        .groupBy(*DIMENSIONS)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("total").alias("total"),
            F.count("customer_id").alias("in_cell"),
            *(
                F.count(name).alias(name)
                for name in ("overall", "in_year", "in_category")
            ),
        )
    )
    buyer_count_expr = """
        CASE WHEN grouping(year) = 1 AND grouping(category) = 1 THEN sum(overall)
             WHEN grouping(year) = 1 THEN sum(in_category)
             WHEN grouping(category) = 1 THEN sum(in_year)
             ELSE sum(in_cell) END"""
    subtotals = base_cells.cube(*DIMENSIONS).agg(
        F.expr("int(grouping_id()) AS rolled_up"),
        F.expr("sum(lines) AS line_count"),
        F.expr(f"{buyer_count_expr} AS customer_count"),
        F.expr(f"{to_double_or_zero('sum(total)')} AS total_sales"),
    )
    return subtotals.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return sales and buyers by year, country and category, with all subtotals for drill-down."""
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales().select(
        "product_key", "customer_id", "order_date", "sales_amount"
    )
    return build_sales_cube(
        with_category(sales, batch), get_master_attributes(batch, "country")
    )
