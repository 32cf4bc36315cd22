"""Raw input tables and their schema checks.

The raw exports are stored as Parquet tables of text cells in one folder:
``pesticide_rows``, ``adoption_rows``, ``survey_rows`` and ``export_files`` (the
landing folder, one row per file with its bytes). Reading is lazy; column checks use
only the schema, so they fail before any Spark job runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

PESTICIDE_TABLE = "pesticide_rows"
ADOPTION_TABLE = "adoption_rows"
SURVEY_TABLE = "survey_rows"
LANDING_TABLE = "export_files"
RAW_TABLES = (ADOPTION_TABLE, SURVEY_TABLE, PESTICIDE_TABLE, LANDING_TABLE)


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires; the message names them."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def arrival_glob(source_dir: str, name: str) -> str:
    """Files of a table that arrive over time: ``<name>*.parquet`` in the source folder.

    A stream reads every matching file once, so newly landed files named with the
    table's prefix become new micro-batches.
    """
    return f"{source_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table of the source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def missing_files(df: DataFrame, column: str, names: Sequence[str]) -> list[str]:
    """The files that ``column`` doesn't mention; reads that column alone."""
    present = {r[0] for r in df.where(df[column].isin(list(names))).select(column).distinct().collect()}
    return [n for n in names if n not in present]


def require_files(df: DataFrame, column: str, names: Sequence[str]) -> None:
    """Raise naming the files that ``column`` doesn't mention."""
    if missing := missing_files(df, column, names):
        raise FileNotFoundError(f"input files missing: {missing}")


def require_columns(
    df: DataFrame, required: Iterable[str], what: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Raise naming every required column the frame lacks; otherwise return it unchanged.

    ``labels`` gives the names to report (for instance the source file's headers) in
    the same order as ``required``.
    """
    req = list(required)
    shown = list(labels) if labels is not None else req
    missing = [shown[i] for i, c in enumerate(req) if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} missing columns: {missing}")
    return df


class RawTables:
    """The raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def pesticides(self) -> DataFrame:
        return self.read(PESTICIDE_TABLE)

    def adoption(self) -> DataFrame:
        return self.read(ADOPTION_TABLE)

    def survey(self) -> DataFrame:
        return self.read(SURVEY_TABLE)

    def landing(self) -> DataFrame:
        return self.read(LANDING_TABLE)
