"""The full refresh: CRM staging, ERP staging, then the star schema and its views."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.integration import load_warehouse
from tallyhouse.plans.inventory import published_objects
from tallyhouse.plans.staging import stage_files, stage_folder
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import (
    CATEGORIES,
    CRM_FEEDS,
    ERP_FEEDS,
    NEXT_PRODUCTS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources import files
from tallyhouse.sources.catalog import (
    CatalogStore,
    namespace_for,
    get_published_namespace,
)
from tallyhouse.sources.feeds import locate_feeds
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """The three storage areas of a deployment and the journal of its refresh runs."""

    crm: CatalogStore
    erp: CatalogStore
    warehouse: CatalogStore
    runs: files.Journal

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        target: str | None = None,
        namespace: str | None = None,
    ) -> "Layout":
        """Return the default layout under `target`. The staging namespaces end in _crm and _erp."""
        target = files.qualify_path(spark, target or create_scratch_folder(spark))
        published = get_published_namespace(
            TableStore(spark, files.join_path(target, "warehouse"))
        )
        namespace = namespace or published or namespace_for(target)
        return cls(
            crm=CatalogStore(spark, files.join_path(target, "crm"), f"{namespace}_crm"),
            erp=CatalogStore(spark, files.join_path(target, "erp"), f"{namespace}_erp"),
            warehouse=CatalogStore(
                spark, files.join_path(target, "warehouse"), namespace
            ),
            runs=files.Journal(spark, files.join_path(target, "_runs")),
        )


@dataclass(frozen=True)
class FinishedJob:
    """The journal record of a job that finished successfully.

    Attributes:
        run: The number of the refresh run that executed the job.
        inputs: Fingerprints of the job's inputs.
        release: The release number that the job published in its storage area.
    """

    name: str
    run: int
    inputs: list[str]
    release: int
    row_counts: dict[str, int]


def get_finished_jobs(layout: Layout) -> dict[str, FinishedJob]:
    """Return the latest record of each job that has ever finished in this layout."""
    _, entry = layout.runs.last()
    return {job["name"]: FinishedJob(**job) for job in entry.get("finished", [])}


class _RefreshRunner:
    """Runs the jobs of one refresh and writes each outcome to the journal."""

    def __init__(self, layout: Layout, resume: bool):
        self._journal = layout.runs
        self._resume = resume
        self._finished = get_finished_jobs(layout)
        self._entries, last_entry = layout.runs.last()
        self._number = last_entry.get("run", 0) + 1

    def job(
        self,
        name: str,
        area: CatalogStore,
        inputs: list[str],
        load: Callable[[], dict[str, int]],
    ) -> FinishedJob:
        previous = self._finished.get(name) if self._resume else None
        if previous and (previous.inputs, previous.release) == (
            inputs,
            area.release().number,
        ):
            self._record(name, f"skipped, finished in run {previous.run}")
            return previous
        try:
            row_counts = load()
        except Exception as error:
            self._record(name, f"failed with {type(error).__name__}", logging.ERROR)
            raise
        job = FinishedJob(name, self._number, inputs, area.release().number, row_counts)
        self._finished[name] = job
        self._record(name, "finished")
        return job

    def _record(self, job_name: str, outcome: str, level: int = logging.INFO) -> None:
        log.log(level, "run %d: %s %s", self._number, job_name, outcome)
        finished = [asdict(record) for record in self._finished.values()]
        entry = {
            "run": self._number,
            "job": job_name,
            "outcome": outcome,
            "finished": finished,
        }
        self._entries += 1
        self._journal.add(self._entries, entry)


def refresh_steps(
    crm_source: str,
    erp_source: str,
    layout: Layout,
    rules: Rules = DEFAULT_RULES,
    *,
    resume: bool = False,
) -> Iterator[FinishedJob]:
    """Run the jobs of `refresh` lazily, yielding the result of each."""
    spark = layout.warehouse.spark
    folders = dict.fromkeys(CRM_FEEDS, crm_source) | dict.fromkeys(
        ERP_FEEDS, erp_source
    )
    paths = locate_feeds(spark, folders)
    runner = _RefreshRunner(layout, resume)

    staging_jobs = {
        "stage_crm": (layout.crm, CRM_FEEDS),
        "stage_erp": (layout.erp, ERP_FEEDS),
    }
    for name, (area, feeds) in staging_jobs.items():
        inputs = [
            repr(rules),
            *(files.fingerprint(spark, paths[feed]) for feed in feeds),
        ]
        load = partial(stage_files, {feed: paths[feed] for feed in feeds}, area, rules)
        yield runner.job(name, area, inputs, load)

    inputs = [
        f"{area.folder} release {area.release().number}"
        for area in (layout.crm, layout.erp)
    ]
    load = partial(load_warehouse, layout.crm, layout.erp, layout.warehouse, rules)
    yield runner.job("refresh_warehouse", layout.warehouse, inputs, load)


def refresh(
    crm_source: str,
    erp_source: str,
    layout: Layout,
    rules: Rules = DEFAULT_RULES,
    *,
    resume: bool = False,
) -> list[FinishedJob]:
    """Replace all nine tables from the six feeds and publish the views.

    The run stops at the first job that fails, leaving the warehouse unchanged. With `resume`, a
    job is skipped if it has already finished on the same input and its release is still current.

    Raises:
        MissingFeedError: If any of the six files is missing. Raised before anything is loaded.
        InvalidDateError: If a create, start or end date is not a valid calendar date.
    """
    return list(refresh_steps(crm_source, erp_source, layout, rules, resume=resume))


def replace_products(
    path: str, layout: Layout, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Reload products from a new full extract, leaving customers and sales unchanged."""
    staged = stage_files({PRODUCTS: path}, layout.crm, rules)
    loaded = load_warehouse(
        layout.crm, layout.erp, layout.warehouse, rules, ["dim_products"]
    )
    return staged | loaded


def replace_sales(
    path: str, layout: Layout, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Reload sales from a new full extract, including any extra columns it has."""
    staged = stage_files({SALES: path}, layout.crm, rules)
    return staged | load_warehouse(
        layout.crm, layout.erp, layout.warehouse, rules, ["fact_sales"]
    )


def refresh_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh `target` from one folder of feeds; return row counts and sales per table and view."""
    layout = Layout.under(spark, target)
    refresh(source, source, layout, Rules.of(spark))
    return published_objects(layout.warehouse)


def refresh_next_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load products and sales, then load the next product extract and return the product view."""
    layout = Layout.under(spark, target)
    rules = Rules.of(spark)
    stage_folder(source, [PRODUCTS, SALES], layout.crm, rules)
    stage_folder(source, [CATEGORIES], layout.erp, rules)
    load_warehouse(
        layout.crm, layout.erp, layout.warehouse, rules, ["dim_products", "fact_sales"]
    )
    view = layout.warehouse.name_of("vw_sales_by_product")
    log.info(
        "%d products have sales before the next extract", spark.table(view).count()
    )

    replace_products(
        locate_feeds(spark, {NEXT_PRODUCTS: source})[NEXT_PRODUCTS], layout, rules
    )
    return spark.table(view)
