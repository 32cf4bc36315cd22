"""Data-quality checks: shape, missing keys and duplicate keys, as small check tables.

Each check is one aggregation over the table; a NULL-safe distinct count uses a
struct of the key columns, since a struct with NULL fields is itself not NULL and
so NULL key parts compare equal, as a duplicate test needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many whole rows fit easily into one task's memory.
ROWS_PER_TASK = 250_000


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: (table_name, rows, columns)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def shapes(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [shape(df, name) for name, df in tables])


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: (column_name, null_count), from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def distinct_rows(columns: Sequence[str]):
    """NULL-safe count of distinct value combinations of the columns."""
    return F.count_distinct(F.struct(*[F.col(c) for c in columns]))


def dealt(df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """The rows, equal values of ``columns`` together, in tasks of about ``ROWS_PER_TASK`` of all ``rows``.

    Where most values are different, a task that groups them holds nearly all it reads. So
    the number of tasks grows with the table, and what each one holds does not.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *columns)


def row_copies(df: DataFrame, copies_column: str, rows: int | None = None) -> DataFrame:
    """Each different row once, with the number of its copies; NULLs compare equal.

    ``rows`` is the number of all rows, counted here if not given.
    """
    rows = df.count() if rows is None else rows
    return dealt(df, df.columns, rows).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_column))


def duplicate_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows beyond the first per key, and per whole row; NULLs compare equal.

    Whole rows are grouped first, and what is left of them by key, so each row is
    shuffled once, and after that only the keys and counts of different rows.
    """
    rows = df.count()
    per_row = row_copies(df, "__rows", rows).select(*key, "__rows")
    per_key = dealt(per_row, key, rows).groupBy(*key).agg(F.sum("__rows").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    total = F.coalesce(F.sum("__rows"), F.lit(0))
    return per_key.agg(
        (total - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        (total - F.coalesce(F.sum("__distinct"), F.lit(0))).cast("bigint").alias("exact_duplicates"),
    )


def _check_rows(df: DataFrame, key: Sequence[str], suffix: str, null_checks: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias(f"rows_{suffix}"),
        F.lit(len(df.columns)).cast("bigint").alias(f"columns_{suffix}"),
        (F.count(F.lit(1)) - distinct_rows(key)).alias(f"duplicates_{suffix}"),
    ]
    if null_checks:
        aggs += [F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in key]
    one = df.agg(*aggs)
    names = one.columns
    return one.unpivot([], names, "check", "value").select(
        "check", F.col("value").cast("bigint").alias("value")
    )


def sanity_checks(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Shape, missing keys and duplicate keys before and after a collapse, as (check, value)."""
    return _check_rows(before, key, "before", True).unionByName(
        _check_rows(after, key, "after", False)
    )
