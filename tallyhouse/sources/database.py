"""Read and write relational database tables over JDBC."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.sources import files
from tallyhouse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tallyhouse.jdbc."
ROWS_PER_INSERT = 10_000
WRITE_ATTEMPTS = 2


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The repr omits the URL and properties, which may hold secrets.

    Attributes:
        url: The JDBC URL.
        properties: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Load ``url``, ``connections`` and any JDBC options from the session config."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise WarehouseError(
                f"name the database in the setting {SETTINGS_PREFIX}url"
            )
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the driver JVM, for testing in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise WarehouseError(
                f"a cluster needs a database in the setting {SETTINGS_PREFIX}url"
            )
        folder = files.qualify_path(spark, create_scratch_folder(spark)).removeprefix(
            "file:"
        )
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(f"jdbc:derby:{folder}/database;create=true", connections=2)

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return spark.read.jdbc(
            self.url, f"({statement}) answer", properties=dict(self.properties)
        )

    def count_rows(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self.query(spark, f"SELECT COUNT(*) AS row_count FROM {table}").first()[
            0
        ]

    def replace_table(self, table: str, df: DataFrame, row_count: int) -> None:
        """Overwrite a table and verify that it contains `row_count` rows.

        Each task commits independently. If an executor is lost just after a commit, the retried
        task inserts duplicate rows; the count check detects this and the table is rewritten.
        """
        properties = {"batchsize": str(ROWS_PER_INSERT), **self.properties}
        for _ in range(WRITE_ATTEMPTS):
            df.repartition(self.connections).write.jdbc(
                self.url, table, "overwrite", properties
            )
            actual_count = self.count_rows(df.sparkSession, table)
            if actual_count == row_count:
                log.info("the database confirms %d rows in %s", actual_count, table)
                return
        raise WarehouseError(
            f"the database holds {actual_count} rows in {table}, not {row_count}"
        )

    def read_table(
        self, spark: SparkSession, table: str, date_column: str
    ) -> DataFrame:
        """Read a full table in parallel, partitioned into date ranges with similar row counts."""
        predicates = self._date_ranges(spark, table, f'"{date_column}"')
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def _date_ranges(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Build partition predicates that cover each row exactly once.

        Boundaries are quantiles because an outlier would skew equal-width ranges.
        """
        daily_counts_sql = (
            f"SELECT {column}, COUNT(*) AS row_count FROM {table} GROUP BY {column}"
        )
        fractions = ", ".join(
            f"{i / self.connections}D" for i in range(self.connections)
        )
        quantiles = (
            f"percentile(unix_date(day), array({fractions}), CAST(row_count AS BIGINT))"
        )
        (start_dates,) = (
            self.query(spark, daily_counts_sql)
            .toDF("day", "row_count")
            .selectExpr(
                f"transform({quantiles}, day -> date_from_unix_date(CAST(day AS INT)))"
            )
            .first()
        )
        bounds = [f"{{d '{day}'}}" for day in sorted(set(start_dates or []))[1:]]
        if not bounds:
            return [f"{column} IS NULL", f"{column} IS NOT NULL"]
        inner_ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} IS NULL",
            f"{column} < {bounds[0]}",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]
