"""Load, refresh and query a sales warehouse."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.jobs import discover_batch_jobs, get_doc_summary
from tallyhouse.plans.dashboard import Dashboard
from tallyhouse.plans.exports import publish_to_database
from tallyhouse.plans.integration import load_warehouse, query_warehouse
from tallyhouse.plans.inventory import stored_tables
from tallyhouse.plans.refresh import Layout, refresh, replace_products, replace_sales
from tallyhouse.plans.staging import stage_folder
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import CRM_FEEDS, CUSTOMERS, ERP_FEEDS
from tallyhouse.session import build_session, settings
from tallyhouse.sources import files
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import customers, new_customers, sales
from tallyhouse.streaming.runner import FileStreamSource

log = logging.getLogger(__name__)

_SIMPLE_STREAMS = {
    "facts": sales.load_facts,
    "monthly-sales": sales.track_monthly_sales,
    "first-deliveries": sales.store_first_deliveries,
    "feed-lateness": sales.track_feed_lateness,
    "customers": customers.upsert_customers,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARG_OPTIONS = {"type": _parse_key_value, "action": "append", "default": []}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success or 1 if the job rejects its input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in discover_batch_jobs().items():
            print(f"{name:30} {get_doc_summary(job)}")
        return 0
    try:
        result_df = options.action(
            build_session(f"tallyhouse {options.command}"), options
        )
    except (WarehouseError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=40)
    return 0


def _build_layout(spark: SparkSession, options: Namespace) -> Layout:
    return Layout.under(spark, options.target, options.namespace)


def _build_rules(options: Namespace) -> Rules:
    return Rules(
        null_tokens=tuple(options.null_tokens),
        date_layout=options.date_layout,
        key_token=options.key_token,
        category_segments=options.category_segments,
        match_null_keys=not options.keep_null_keys_apart,
        column_types=dict(options.column_type),
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Run a full refresh of both staging areas and the warehouse from the six feeds."""
    layout = _build_layout(spark, options)
    refresh(
        options.crm, options.erp, layout, _build_rules(options), resume=options.resume
    )


def _stage_crm(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the CRM staging tables."""
    stage_folder(
        options.source,
        CRM_FEEDS,
        _build_layout(spark, options).crm,
        _build_rules(options),
    )


def _stage_erp(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the ERP staging tables."""
    stage_folder(
        options.source,
        ERP_FEEDS,
        _build_layout(spark, options).erp,
        _build_rules(options),
    )


def _load_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the star schema from the staging areas and publish its views."""
    layout = _build_layout(spark, options)
    load_warehouse(layout.crm, layout.erp, layout.warehouse, _build_rules(options))


def _replace_products(spark: SparkSession, options: Namespace) -> None:
    """Replace the product data with a new full extract."""
    replace_products(options.file, _build_layout(spark, options), _build_rules(options))


def _replace_sales(spark: SparkSession, options: Namespace) -> None:
    """Replace the sales data with a new full extract."""
    replace_sales(options.file, _build_layout(spark, options), _build_rules(options))


def _query_dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Return all dashboard metrics, or a single report or detail table."""
    dashboard = Dashboard(_build_layout(spark, options).warehouse)
    return dashboard.tables()[options.table] if options.table else dashboard.extract()


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse tables and views."""
    return query_warehouse(_build_layout(spark, options).warehouse, options.statement)


def _count_table_rows(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count total rows and rows without nulls for each stored table."""
    layout = _build_layout(spark, options)
    return stored_tables(crm=layout.crm, erp=layout.erp, warehouse=layout.warehouse)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Export the star schema to the database configured by spark.tallyhouse.jdbc.*."""
    publish_to_database(
        _build_layout(spark, options).warehouse, Database.from_settings(spark)
    )


def _run_batch_job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, audit, merge or model job directly on a feed directory."""
    job = discover_batch_jobs().get(options.job)
    if job is None:
        raise WarehouseError(
            f"there is no job {options.job}; the command 'jobs' lists them"
        )
    kwargs = {
        name: value
        for name in ("target", "cutoff")
        if (value := getattr(options, name))
    }
    if options.alias:
        kwargs["aliases"] = dict(options.alias)
    for name in kwargs.keys() - inspect.signature(job).parameters.keys():
        raise WarehouseError(f"the job {options.job} takes no {name}")
    with settings(spark, _build_rules(options).as_settings()):
        return job(spark, options.source, **kwargs)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream updates into the fact table, staged customers or a table under TARGET/streams."""
    layout = _build_layout(spark, options)
    job_store = TableStore(
        spark, files.join_path(options.target, "streams", options.job)
    )
    store = {"facts": layout.warehouse, "customers": layout.crm}.get(
        options.job, job_store
    )
    source = FileStreamSource(
        options.inbox,
        file_format=options.format,
        files_per_batch=options.files_per_batch,
        poll_interval=options.every,
        state_partitions=options.state_partitions,
        rules=_build_rules(options),
    )
    if options.job in _SIMPLE_STREAMS:
        query = _SIMPLE_STREAMS[options.job](source, store)
    elif options.job == "top-customers":
        query = sales.track_top_customers(source, layout.warehouse, store)
    elif options.customer_inbox:
        existing_keys_df = layout.crm.read(CUSTOMERS.table).select(CUSTOMERS.key)
        customer_source = replace(source, folder=options.customer_inbox)
        query = new_customers.match_new_customers(
            source, customer_source, existing_keys_df, store
        )
    else:
        raise WarehouseError("the stream new-customers needs --customer-inbox")
    if options.every:
        spark.streams.awaitAnyTermination()
    query.awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    location = _build_location_options()
    rules = _build_rule_options()
    output = _build_output_options()

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=get_doc_summary(action), parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    refresh_parser = add_command("refresh", _refresh, location, rules)
    refresh_parser.add_argument(
        "--crm", required=True, help="folder with the three CRM feeds"
    )
    refresh_parser.add_argument(
        "--erp", required=True, help="folder with the three ERP feeds"
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="skip jobs that already finished"
    )

    for name, action in (("stage-crm", _stage_crm), ("stage-erp", _stage_erp)):
        stage_parser = add_command(name, action, location, rules)
        stage_parser.add_argument(
            "--source", required=True, help="folder with the three feeds"
        )
    add_command("load-warehouse", _load_warehouse, location, rules)
    add_command("replace-products", _replace_products, location, rules).add_argument(
        "file"
    )
    add_command("replace-sales", _replace_sales, location, rules).add_argument("file")
    add_command("inventory", _count_table_rows, location, output)
    add_command("publish", _publish, location)
    add_command("sql", _run_sql, location, output).add_argument("statement")
    dashboard_parser = add_command("dashboard", _query_dashboard, location, output)
    dashboard_parser.add_argument("--table", choices=Dashboard.TABLE_NAMES)

    subparsers.add_parser("jobs", help="List the jobs that 'run' accepts.")
    run_parser = add_command("run", _run_batch_job, rules, output)
    run_parser.add_argument("job")
    run_parser.add_argument("--source", required=True, help="folder with the feeds")
    run_parser.add_argument(
        "--target", help="folder that keeps the job's tables or model"
    )
    run_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="the job's reporting day"
    )
    run_parser.add_argument(
        "--alias", metavar="SPELLING=COUNTRY", **_KEY_VALUE_ARG_OPTIONS
    )

    stream_parser = add_command("stream", _run_stream, location, rules)
    stream_parser.add_argument(
        "job", choices=[*_SIMPLE_STREAMS, "top-customers", "new-customers"]
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--customer-inbox", help="for new-customers: arriving customer updates"
    )
    stream_parser.add_argument(
        "--format", choices=["parquet", "csv"], default=FileStreamSource.file_format
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed at the job's first start"
    )
    stream_parser.add_argument(
        "--every", help="keep running and poll this often, such as '1 minute'"
    )
    return parser


def _build_location_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--target", required=True, help="folder that holds the warehouse"
    )
    parser.add_argument(
        "--namespace", help="catalog namespace; by default the folder's name"
    )
    return parser


def _build_rule_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    group = parser.add_argument_group("conventions of the source systems")
    group.add_argument("--null-tokens", nargs="+", default=DEFAULT_RULES.null_tokens)
    group.add_argument(
        "--date-layout", help="Spark pattern of dates that are not yyyy-MM-dd"
    )
    group.add_argument("--key-token", default=DEFAULT_RULES.key_token)
    group.add_argument(
        "--category-segments", type=int, default=DEFAULT_RULES.category_segments
    )
    group.add_argument("--keep-null-keys-apart", action="store_true")
    group.add_argument("--column-type", metavar="COLUMN=TYPE", **_KEY_VALUE_ARG_OPTIONS)
    return parser


def _build_output_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    return parser
