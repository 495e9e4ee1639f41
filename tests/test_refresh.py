"""Tests for the CSV refresh: reruns, resuming interrupted runs, and failure handling."""

import pytest

from tallyhouse.errors import InvalidDateError, MissingFeedError, MissingTableError
from tallyhouse.plans.dashboard import Dashboard
from tallyhouse.plans.refresh import Layout, refresh, refresh_steps
from tallyhouse.rules import Rules
from tallyhouse.schemas import SALES
from tallyhouse.sources.catalog import CatalogStore
from tests.support import assert_same_rows, create_fact_df, to_tuples, write_csv_feeds

# All customer and product data is synthetic.
TABLES = {
    "cust_info": [(1, "K1", "Ada", "King", "M", "F", "2020-01-01")],
    "prd_info": [(7, "AA-BB-1", 'Pan 12",\nred', None, "R ", "2020-01-01", None)],
    "sales_details": [("O1", "AA-BB-1", 1, 20240101, 0, 20240109, 5.0, 1, 5.0)] * 2,
    "cust_az12": [("NASAK1", "1980-01-01", "Female")],
    "loc_a101": [("K-1", "Zed")],
    "px_cat_g1v2": [("AA_BB", "Kitchen", "Pans", "Yes")],
}
EXPECTED_CUSTOMER_VIEW = [(1, "Ada King", "Zed", 2, 10.0)]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_csv_feeds(tmp_path_factory.mktemp("csv"), **TABLES)


@pytest.fixture(scope="module")
def layout(spark, source):
    loaded_layout = Layout.under(spark)
    refresh(source, source, loaded_layout)
    return loaded_layout


def read_customer_view(layout):
    return to_tuples(
        layout.warehouse.spark.table(layout.warehouse.name_of("vw_sales_by_customer"))
    )


def get_releases(layout):
    return [store.release() for store in (layout.crm, layout.erp, layout.warehouse)]


def test_missing_erp_file_also_blocks_crm_load(source, layout, tmp_path):
    releases_before = get_releases(layout)
    incomplete_source = write_csv_feeds(tmp_path, cust_az12=[], px_cat_g1v2=[])
    with pytest.raises(MissingFeedError, match="LOC_A101.csv"):
        refresh(source, incomplete_source, layout)
    assert get_releases(layout) == releases_before


def test_rejected_batch_does_not_write_order_lines(spark, source, tmp_path):
    invalid_tables = TABLES | {
        "cust_info": [(2, "K2", "Bo", "Fox", "S", "M", "2025-02-30")]
    }
    target = tmp_path / "rejecting"
    with pytest.raises(InvalidDateError):
        refresh(
            write_csv_feeds(tmp_path, **invalid_tables),
            source,
            Layout.under(spark, str(target)),
        )
    written_tables = {path.parent.parent.name for path in target.rglob("*.parquet")}
    assert written_tables == {"crm_customer_info", "crm_product_info"}


def test_invalid_dates_are_reported_and_leave_tables_unchanged(
    source, layout, tmp_path
):
    releases_before = get_releases(layout)
    invalid_tables = TABLES | {
        "cust_info": [(2, "K2", "Bo", "Fox", "S", "M", "2025-02-30")] * 3,
        "prd_info": [(8, "AA-BB-2", "Pot", 1.0, "R", "N/A", "soon")],
    }
    with pytest.raises(InvalidDateError) as exc_info:
        refresh(write_csv_feeds(tmp_path, **invalid_tables), source, layout)
    assert exc_info.value.counts == {"cst_create_date": 3, "prd_end_dt": 1}
    assert layout.runs.last()[1]["outcome"] == "failed with InvalidDateError"
    assert get_releases(layout) == releases_before
    assert read_customer_view(layout) == EXPECTED_CUSTOMER_VIEW


def test_resume_reruns_only_incomplete_or_changed_steps(spark, tmp_path):
    source = write_csv_feeds(tmp_path / "feeds", **TABLES)
    target = str(tmp_path / "resumed")
    next(refresh_steps(source, source, Layout.under(spark, target)))

    layout = Layout.under(spark, target)
    assert [job.run for job in refresh(source, source, layout, resume=True)] == [
        1,
        2,
        2,
    ]
    assert read_customer_view(layout) == EXPECTED_CUSTOMER_VIEW

    write_csv_feeds(tmp_path / "feeds", loc_a101=[("K-1", "Elsewhere")])
    assert [job.run for job in refresh(source, source, layout, resume=True)] == [
        1,
        3,
        3,
    ]
    assert read_customer_view(layout) == [(1, "Ada King", "Elsewhere", 2, 10.0)]


def test_schema_evolution_adds_retypes_and_drops_extra_columns(spark, tmp_path):
    source = write_csv_feeds(tmp_path, **TABLES)
    layout = Layout.under(spark)
    line = ",".join(map(str, TABLES["sales_details"][0]))
    batches = [
        (",shop,zip,rate", ",7,01234,2.5", {"shop": 7, "zip": "01234", "rate": 2.5}),
        (",shop", ",north", {"shop": "north"}),
        ("", "", {}),
    ]
    for extra_columns, extra_values, expected in batches:
        header = ",".join(SALES.columns) + extra_columns
        (tmp_path / SALES.file_name).write_text(
            "\n".join([header, *[line + extra_values] * 2])
        )
        refresh(source, source, layout, Rules(column_types={"ZIP": "string"}))
        get_table_name = layout.warehouse.name_of
        stored_df = spark.table(get_table_name("fact_sales")).drop("_order_month")
        assert stored_df.columns[9:] == list(expected)
        assert_same_rows(
            [row[9:] for row in stored_df.collect()], [expected.values()] * 2
        )
        assert read_customer_view(layout) == EXPECTED_CUSTOMER_VIEW
        for view in ("vw_sales_by_product", "vw_sales_by_date"):
            assert spark.table(get_table_name(view)).first().total_sales == 10


def test_dashboard_error_lists_missing_tables(spark):
    warehouse = CatalogStore(spark)
    warehouse.replace({"fact_sales": create_fact_df(spark, [{}])})
    with pytest.raises(MissingTableError, match="dim_customers, dim_products"):
        Dashboard(warehouse)


def test_dashboard_returns_same_reports_without_views(spark, layout):
    with_views = Dashboard(layout.warehouse)
    without_views = Dashboard(
        CatalogStore(spark, layout.warehouse.folder, namespace="default")
    )
    assert with_views.has_views and not without_views.has_views
    for name, report in with_views.tables().items():
        assert_same_rows(without_views.tables()[name], report)
    assert (
        to_tuples(without_views.tables()["sales_by_customer"]) == EXPECTED_CUSTOMER_VIEW
    )
