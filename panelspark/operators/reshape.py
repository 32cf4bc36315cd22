"""Reshaping: wide crop columns to long rows, trait rows to columns, series to long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import rules


class NoCropColumnsError(ValueError):
    """A wide table has no column left to treat as a crop."""


def crop_columns(df: DataFrame, id_columns: Sequence[str] = rules.PESTICIDE_ID_COLUMNS) -> list[str]:
    """Every column except the identifier columns, in table order; error if none."""
    crops = [c for c in df.columns if c not in set(id_columns)]
    if not crops:
        raise NoCropColumnsError("no crop columns detected in the wide pesticide table")
    return crops


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_column: str = "crop_raw",
    value_column: str = "value_raw",
) -> DataFrame:
    """One row per input row and value column; NULL cells are kept (like ``melt``)."""
    return df.unpivot(list(ids), list(values), name_column, value_column)


def mean_by_bucket(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    value: str,
    buckets: Sequence[tuple[str, str]],
) -> DataFrame:
    """Pivot ``value`` into one mean column per bucket, with a fixed list of buckets.

    Conditional averages take one shuffle, where ``pivot`` takes two, and every
    bucket column exists even when the bucket has no rows (it is then NULL).
    """
    aggs: list[Column] = [
        F.avg(F.when(F.col(bucket) == b, F.col(value))).alias(out) for b, out in buckets
    ]
    return df.groupBy(*group).agg(*aggs)
