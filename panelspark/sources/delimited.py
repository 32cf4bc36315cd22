"""Delimited text exports and reads: headered CSV folders and tab-separated text.

Writes go through Spark's CSV writer, one folder per table, every part file with its
own header line. Reads use declared schemas, never inference. The tab-separated
reader takes each line as it is (no quoting, no trimming) and checks that every
line is valid UTF-8, failing the job otherwise: Spark's text source hands lines
over as raw bytes, so the check runs in the same pass as the split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelspark import rules
from panelspark.sources.concurrent import counted_write, run_together
from panelspark.functions.text import na_to_null

_CSV_WRITE = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EXPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), False),
])


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the frame as headered CSV; NULL is an empty field."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV with declared column types; header names must match the schema.

    Quoted fields may hold line breaks, so each file is read whole; a folder written
    by Spark has one file per task, which keeps the read parallel.
    """
    return (
        spark.read.schema(schema)
        .options(header="true", sep=",", quote='"', escape='"', nullValue="",
                 enforceSchema="false", mode="FAILFAST", multiLine="true",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write every table as a CSV folder under ``folder``; one (table_name, row_count) each.

    The rows are counted while they are written, so no export is read again. The tables are
    written side by side.
    """
    def export(name: str, df: DataFrame) -> int:
        return counted_write(df, lambda rows: write_csv(rows, f"{folder.rstrip('/')}/{name}"))

    counts = run_together({name: (lambda n=name, d=df: export(n, d)) for name, df in tables.items()})
    return spark.createDataFrame(list(counts.items()), _EXPORT_SCHEMA)


def write_tsv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with tab-separated lines after a header line; NULL is empty.

    Cells must hold no tab or line break; they are written unquoted and unchanged.
    The header line is the first part file, and the data keeps its partitioning.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in df.columns])
    header = df.sparkSession.createDataFrame([("\t".join(df.columns),)], "value string")
    header.unionByName(df.select(line.alias("value"))).write.mode("overwrite").text(path)


def read_tsv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    na_tokens: Sequence[str] = rules.NA_TOKENS,
) -> DataFrame:
    """Read tab-separated lines into string columns, skipping each file's header line.

    Cells are kept untrimmed and unquoted; an empty cell or an NA token is NULL. Any
    line that is not valid UTF-8 fails the job. A line equal to the header is
    taken as a header, which a data line of text cells never is.
    """
    header = "\t".join(columns)
    lines = spark.read.text(path)
    checked = F.when(
        F.is_valid_utf8("value"), F.col("value")
    ).otherwise(F.raise_error(F.concat(F.lit("line is not valid UTF-8 in "), F.input_file_name())))
    cells = lines.select(checked.alias("line")).where(F.col("line") != header).select(
        F.split("line", "\t", -1).alias("cells")
    )
    return cells.select(*[
        na_to_null(F.get(F.col("cells"), i), na_tokens).alias(c) for i, c in enumerate(columns)
    ])
