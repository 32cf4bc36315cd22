"""Choosing one adoption release among several release files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import rules


class NoReleaseError(RuntimeError):
    """No release file matches the release pattern."""


def release_files(adoption: DataFrame, pattern: str = rules.RELEASE_PATTERN) -> DataFrame:
    """Distinct release file names matching the pattern (case-sensitive)."""
    return adoption.select("file_name").where(F.col("file_name").rlike(pattern)).distinct()


def chosen_release(
    adoption: DataFrame,
    preferred: str | None = rules.PREFERRED_RELEASE,
    pattern: str = rules.RELEASE_PATTERN,
) -> DataFrame:
    """One row, ``chosen``: the preferred release, if any is named and present, else the greatest name.

    The job fails when it runs if no file matches. A global aggregate always yields
    exactly one row, so this side is safe to broadcast.
    """
    name = F.col("file_name")
    picked = adoption.where(name.rlike(pattern)).agg(
        F.coalesce(F.max(F.when(name == preferred, name)), F.max(name)).alias("chosen")
    )
    return picked.select(
        F.coalesce(
            F.col("chosen"),
            F.raise_error(F.lit(f"no adoption release file matches {pattern}")).cast("string"),
        ).alias("chosen")
    )


def preferred_release_rows(
    adoption: DataFrame,
    preferred: str | None = rules.PREFERRED_RELEASE,
    pattern: str = rules.RELEASE_PATTERN,
) -> DataFrame:
    """Every row of the chosen release file, all columns unchanged, repeats kept."""
    chosen = F.broadcast(chosen_release(adoption, preferred, pattern))
    return adoption.join(chosen, adoption["file_name"] == chosen["chosen"], "left_semi")
