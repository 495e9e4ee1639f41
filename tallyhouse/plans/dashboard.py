"""Dashboard reports and metrics, read from the stored warehouse."""

import logging
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import WarehouseError
from tallyhouse.functions.quoting import literal
from tallyhouse.operators.groups import union_by_name
from tallyhouse.plans.integration import publish_views
from tallyhouse.schemas import STAR_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.warehouse import figures, views
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.star import StarSchema

log = logging.getLogger(__name__)


class Dashboard:
    """Reports and metrics for a loaded warehouse.

    Raises:
        MissingTableError: If any warehouse table has not been loaded. Lists all missing tables.
    """

    TABLE_NAMES = (
        *(view.removeprefix("vw_") for view in views.VIEWS),
        "customers",
        "products",
        "sales",
    )

    def __init__(self, warehouse: CatalogStore):
        self._warehouse = warehouse
        self.star = StarSchema(**warehouse.read_all(STAR_TABLES))
        try:
            warehouse.create_tables(STAR_TABLES)
            publish_views(warehouse)
            self.has_views = True
        except (PySparkException, WarehouseError) as error:
            log.warning(
                "cannot create the views, so reports come from the tables: %s", error
            )
            self.has_views = False

    def tables(self) -> dict[str, DataFrame]:
        """Return the three sales reports and the three detail tables, keyed by name."""
        return dict(
            zip(self.TABLE_NAMES, [*map(self._report, views.VIEWS), *self.star])
        )

    def _report(self, view: str) -> DataFrame:
        if self.has_views:
            return self._warehouse.spark.table(self._warehouse.name_of(view))
        return views.evaluate(views.VIEWS[view], **self.star._asdict())

    def extract(self) -> DataFrame:
        """Return one row of ``panel``, ``label``, ``detail`` and ``figure`` per dashboard value.

        All panels read the release that was current when the dashboard was opened. The fact table
        is scanned three times, to aggregate by month, by product and by customer.
        """
        customers, products, sales = self.star
        kpi_entries = ", ".join(
            f"'{name}', CAST({name} AS DOUBLE)" for name in figures.KPI_COLUMNS
        )
        month = F.expr("trunc(order_date, 'month') AS month_start")
        subtotals = (
            figures.aggregate_sales(sales, month),
            figures.aggregate_sales_by_product(sales),
        )
        writers = (partial(scratch_table, df) for df in subtotals)
        monthly_sales, product_sales = run_concurrently(sales.sparkSession, *writers)
        kpis = figures.compute_kpis(self.star, monthly_sales)
        kpis = kpis.selectExpr(f"explode(map({kpi_entries}))")
        top_customers = figures.get_top_customers(sales, customers)
        top_products = figures.rank_products(product_sales, products)
        demographics = figures.demographic_counts(customers)
        subcategories = figures.subcategory_counts(products)
        panels = [
            _panel("kpi", kpis, "key", figure="value"),
            _panel("trend", monthly_sales, "left(string(month_start), 7)"),
            _panel(
                "category_sales",
                figures.category_sales(product_sales, products),
                "category",
            ),
            _panel("top_customers", top_customers, "customer_name", "country"),
            _panel("top_products", top_products, "product_name", "category"),
            _panel("demographics", demographics, "attribute", "value", figure="count"),
            _panel(
                "countries",
                figures.country_counts(customers),
                "country",
                figure="count",
            ),
            _panel(
                "categories", subcategories, "category", "subcategory", figure="count"
            ),
        ]
        return union_by_name(panels)


def _panel(
    name: str,
    df: DataFrame,
    label: str,
    detail: str = "NULL",
    figure: str = "total_sales",
) -> DataFrame:
    return df.selectExpr(
        f"{literal(name)} AS panel",
        f"{label} AS label",
        f"CAST({detail} AS STRING) AS detail",
        f"CAST({figure} AS DOUBLE) AS figure",
    )


def dashboard_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the star schema in `target` from a folder of feeds and return all dashboard metrics."""
    warehouse = CatalogStore(spark, target)
    warehouse.replace(FeedBatch(spark, source).star_schema()._asdict())
    return Dashboard(warehouse).extract()
