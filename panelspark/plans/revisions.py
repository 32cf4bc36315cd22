"""How sources revise each other: adoption releases over time, erosion files side by side.

Both reports group by small keys (a year and crop across a handful of releases, or
a year and state across a handful of files), so every window or group holds at most
as many rows as there are releases or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.plans.ingest import clean_erosion, ingest_adoption
from panelspark.sources import landing


def release_shares(adoption: DataFrame, pattern: str = rules.RELEASE_PATTERN) -> DataFrame:
    """Every release's national shares per (year, crop), with the release's name."""
    shares = ingest_adoption(adoption.where(F.col("file_name").rlike(pattern)), per=["file_name"])
    return shares.select("year", "crop", "ht_pct", "ir_pct", F.col("file_name").alias("release"))


def latest_releases(adoption: DataFrame) -> DataFrame:
    """Per (year, crop), the shares of the last release in name order that has the key, and its name.

    This is what merging one release after another leaves. A release that comes late or is
    corrected under its old name takes its place in that order.
    """
    row = F.struct("ht_pct", "ir_pct", "release")
    latest = release_shares(adoption).groupBy("year", "crop").agg(F.max_by(row, "release").alias("last"))
    return latest.select("year", "crop", "last.*")


def adoption_release_revisions(adoption: DataFrame) -> DataFrame:
    """Per (year, crop, release): the release's shares and the change from the previous
    release (in file-name order) that had the key; NULL changes for the first release.
    """
    shares = release_shares(adoption)
    order = Window.partitionBy("year", "crop").orderBy("release")
    return shares.select(
        "year", "crop", "release", "ht_pct", "ir_pct",
        F.lag("release").over(order).alias("previous_release"),
        (F.col("ht_pct") - F.lag("ht_pct").over(order)).alias("ht_change"),
        (F.col("ir_pct") - F.lag("ir_pct").over(order)).alias("ir_change"),
    )


def erosion_release_spread(files: DataFrame) -> DataFrame:
    """Per (year, state): how many valid erosion files report it, and their rates' range.

    Every erosion file that has the required columns is read by the erosion rules on
    its own (files lacking a column are left out, as the landing stream quarantines
    them). ``files`` counts distinct files; ``rows`` counts their rows.
    """
    erosion_files = landing.under(files, rules.EROSION_PREFIX)
    records = landing.file_records(
        erosion_files, required=rules.EROSION_REQUIRED, skip_incomplete=True
    )
    cells = landing.wide_cells(records, rules.EROSION_REQUIRED)
    rows = clean_erosion(cells, keep=["path"])
    measure = F.col("erosion_sheet_rill_ton_acre_yr")
    return rows.groupBy("year", "state").agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min(measure).alias("min_rate"),
        F.max(measure).alias("max_rate"),
        (F.max(measure) - F.min(measure)).alias("spread"),
    )
