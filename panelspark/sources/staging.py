"""Staged tables: ingest results stored as Parquet, with a log of completed builds.

Layout under a staging folder::

    <table>/<run>/  Parquet, one folder for each build
    commit_log/     append-only Parquet: one 'started' row per build, then one
                    'committed' row per table once all of them are written

The staged set counts as present only when the latest log entries are the commit of all
its tables and every table folder carries Spark's ``_SUCCESS`` marker, which the file
committer writes last. A build that stops or fails part-way therefore leaves every table
absent, and the next run rebuilds all of them, so a half-written table is never read.

A job looks the committed build up once and reads all tables from that build, so they
belong together even if another build is committed meanwhile.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from panelspark.sources.concurrent import counted_write, run_together

STAGED_TABLES = ("gmo_adoption", "pesticides_le", "acreage_yield", "erosion")
# The two sides of acreage_yield, kept for jobs that need no pairs of their rows.
SURVEY_SIDES = ("survey_area", "survey_yield")

_LOG_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("run_id", StringType(), False),
    StructField("state", StringType(), False),
    StructField("table_name", StringType(), True),
    StructField("row_count", LongType(), True),
])

_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rebuilt", BooleanType(), False),
    StructField("row_count", LongType(), False),
])


def path_exists(spark: SparkSession, *paths: str) -> bool:
    """Whether all files or folders exist, through Spark's own file-system layer."""
    try:
        spark.read.format("text").load(list(paths))
        return True
    except AnalysisException:
        return False


class Build(NamedTuple):
    """One committed build: the folder and the row count of each of its tables."""

    paths: dict[str, str]
    counts: dict[str, int]

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: spark.read.parquet(path) for name, path in self.paths.items()}


class StagedTables:
    """The staged tables of one staging folder."""

    def __init__(self, spark: SparkSession, root: str, tables=STAGED_TABLES + SURVEY_SIDES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tuple(tables)

    def path(self, name: str, run_id: str) -> str:
        """Folder of one table of one build; a later build leaves it in place for its readers."""
        return f"{self.root}/{name}/{run_id}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/commit_log"

    def _append_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_path
        )

    def committed_counts(self) -> dict[str, int] | None:
        """Row counts of the ingested tables of the latest build, if it committed and all its tables are complete."""
        build = self.committed()
        return build and {t: n for t, n in build.counts.items() if t not in SURVEY_SIDES}

    def committed(self) -> Build | None:
        """The latest build if it committed and all its tables are complete."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None
        last = log.orderBy(F.desc("seq")).limit(len(self.tables)).collect()
        if {(r["run_id"], r["state"]) for r in last} != {(last[0]["run_id"], "committed")}:
            return None
        build = self._build(last[0]["run_id"], {r["table_name"]: r["row_count"] for r in last})
        complete = set(build.counts) == set(self.tables) and path_exists(self.spark, *(f"{p}/_SUCCESS" for p in build.paths.values()))
        return build if complete else None

    def _build(self, run_id: str, counts: dict[str, int]) -> Build:
        return Build({t: self.path(t, run_id) for t in self.tables}, counts)

    def write_all(self, frames: Mapping[str, DataFrame]) -> Build:
        """Write every staged table anew, then mark the build committed.

        The tables are independent, so their jobs are submitted together and Spark
        runs them side by side; the commit is written only after all of them finish.
        """
        run_id = uuid.uuid4().hex
        self._append_log([(time.time_ns(), run_id, "started", None, None)])
        jobs = {name: frames[name] for name in self.tables}
        counts = run_together({
            name: (lambda path=self.path(name, run_id), df=df: counted_write(df, lambda rows: rows.write.parquet(path)))
            for name, df in jobs.items()
        })
        now = time.time_ns()
        self._append_log([(now, run_id, "committed", name, counts[name]) for name in self.tables])
        return self._build(run_id, counts)


def staged_build(
    staged: StagedTables, build: Callable[[], Mapping[str, DataFrame]], refresh: bool = False
) -> tuple[Build, bool]:
    """The committed build, or a new one when any table is absent; and whether it is new."""
    found = None if refresh else staged.committed()
    return (found, False) if found else (staged.write_all(build()), True)


def ensure_staged(
    staged: StagedTables,
    build: Callable[[], Mapping[str, DataFrame]],
    refresh: bool = False,
) -> DataFrame:
    """Reuse the staged tables when all are present, else rebuild all of them.

    Returns one row for each of the four ingests: (table_name, rebuilt, row_count), the row
    count being that of the table as now stored.
    """
    found, rebuilt = staged_build(staged, build, refresh)
    rows = [(t, rebuilt, int(found.counts[t])) for t in staged.tables if t not in SURVEY_SIDES]
    return staged.spark.createDataFrame(rows, _REPORT_SCHEMA)
