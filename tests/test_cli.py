"""End-to-end CLI tests, from staging to reports."""

import pytest

from tallyhouse.cli import main
from tallyhouse.crosscheck import load_sql
from tallyhouse.plans.refresh import Layout
from tallyhouse.session import settings
from tallyhouse.sources.database import SETTINGS_PREFIX, Database
from tests.support import assert_matches_sql, read_feed_rows, write_csv_feeds


@pytest.fixture(scope="module")
def target(spark, small_feeds, tmp_path_factory):
    target_args = ["--target", str(tmp_path_factory.mktemp("by_command"))]
    assert main(["load-warehouse", *target_args]) == 1
    assert main(["stage-crm", "--source", small_feeds, *target_args]) == 0
    assert main(["stage-erp", "--source", small_feeds, *target_args]) == 0
    assert main(["load-warehouse", *target_args]) == 0
    return target_args


def test_sql_command_queries_warehouse_tables(spark, small_feeds, target, capsys):
    assert main(["sql", *target, "SELECT count(*) FROM fact_sales"]) == 0
    assert (
        str(len(read_feed_rows(small_feeds, "sales_details")))
        in capsys.readouterr().out
    )
    assert spark.catalog.currentDatabase() == "default"


def test_inventory_lists_all_nine_tables(spark, target, tmp_path):
    assert main(["inventory", "--target", str(tmp_path)]) == 1
    assert main(["inventory", *target, "--output", str(tmp_path / "tables")]) == 0
    assert spark.read.parquet(str(tmp_path / "tables")).count() == 9


def test_publish_requires_database_url(spark, small_feeds, target):
    assert main(["publish", *target]) == 1
    database = Database.embedded(spark)
    with settings(spark, {f"{SETTINGS_PREFIX}url": database.url}):
        assert main(["publish", *target]) == 0
    assert database.count_rows(spark, "fact_sales") == len(
        read_feed_rows(small_feeds, "sales_details")
    )


def test_stream_ingests_csv_files(spark, odd_feeds, tmp_path):
    rows = [tuple(row.values()) for row in read_feed_rows(odd_feeds, "sales_details")]
    inbox = write_csv_feeds(tmp_path / "inbox", sales_details=rows)
    options = ["--inbox", inbox, "--format", "csv", "--target", str(tmp_path)]
    assert main(["stream", "facts", *options]) == 0
    fact_df = Layout.under(spark, str(tmp_path)).warehouse.read("fact_sales")
    assert_matches_sql(fact_df, odd_feeds, load_sql("fact_sales"))


@pytest.mark.usefixtures("spark")
def test_jobs_are_listed_and_run_by_name(small_feeds, capsys):
    assert main(["jobs"]) == 0
    assert "dormant_products" in capsys.readouterr().out
    options = ["--source", small_feeds, "--cutoff", "2030-01-01"]
    assert main(["run", "dormant_products", *options]) == 0
    assert "last_order_date" in capsys.readouterr().out
    assert main(["run", "top_customers", *options]) == 1
    assert main(["run", "no_such_job", *options]) == 1


def test_run_accepts_refresh_rule_options(spark, small_feeds, tmp_path):
    options = ["--source", small_feeds, "--output", str(tmp_path / "counts")]
    rule_options = ["--category-segments", "1", "--keep-null-keys-apart"]
    assert main(["run", "category_breakdown", *options, *rule_options]) == 0
    assert spark.read.parquet(str(tmp_path / "counts")).isEmpty()


@pytest.mark.usefixtures("spark")
def test_rejected_batch_exits_nonzero_and_logs_missing_file(
    small_feeds, tmp_path, caplog
):
    folder = str(tmp_path)
    assert (
        main(["refresh", "--crm", small_feeds, "--erp", folder, "--target", folder])
        == 1
    )
    assert "CUST_AZ12.csv" in caplog.text
