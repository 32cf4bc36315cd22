"""Analysis tables over the collapsed panel: trends, chart series and correlation tests.

Trend means weigh every state equally, whatever its acreage, and in the yearly
erosion mean a state growing both crops counts twice. The correlation tests use
state-level rows although adoption is national and repeats within a year, so the
rows are not independent and the p-values overstate the evidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions import in_period
from panelspark.operators.stats import correlation_tests
from panelspark.plans.effects import effects_of_state_shares, effects_within_states, with_state_shares

EROSION = "erosion_sheet_rill_ton_acre_yr"
SERIES_MEASURES = ("ht_pct", "pesticide_kg_per_ha", "yield_bu_per_acre")


def _period(df: DataFrame) -> DataFrame:
    return df.where(in_period(F.col("year"), rules.YEAR_MIN, rules.YEAR_MAX))


def trend_by_crop(collapsed: DataFrame) -> DataFrame:
    """Unweighted mean of each trend measure per (year, crop), ordered by crop then year."""
    return (
        _period(collapsed)
        .groupBy("year", "crop")
        .agg(*[F.avg(m).alias(m) for m in rules.TREND_MEASURES])
        .orderBy("crop", "year")
    )


def erosion_by_year(collapsed: DataFrame) -> DataFrame:
    """Mean erosion per survey year over the collapsed rows that have it, by year."""
    return (
        _period(collapsed)
        .where(F.col(EROSION).isNotNull())
        .groupBy("year")
        .agg(F.avg(EROSION).alias(EROSION))
        .orderBy("year")
    )


def corn_survey_trajectory(collapsed: DataFrame, crop: str = "corn") -> DataFrame:
    """Per erosion survey year: mean IR adoption and mean erosion of one crop's rows."""
    return (
        _period(collapsed)
        .where((F.col("crop") == crop) & F.col(EROSION).isNotNull())
        .groupBy("year")
        .agg(F.avg("ir_pct").alias("ir_pct"), F.avg(EROSION).alias("erosion"))
        .orderBy("year")
    )


def distinct_segments(collapsed: DataFrame, segment: str = "crop") -> DataFrame:
    """The distinct non-NULL segment values, sorted."""
    return (
        _period(collapsed).select(segment).where(F.col(segment).isNotNull())
        .distinct().orderBy(segment)
    )


def drop_empty_series(trend: DataFrame, measure: str = "ir_pct") -> DataFrame:
    """A measure's per-crop series without NULL points and without all-zero crops.

    The trend table has one row per (year, crop), so the per-crop sums are tiny and
    the semi join broadcasts them.
    """
    points = trend.where(F.col(measure).isNotNull()).select("crop", "year", measure)
    keep = points.groupBy("crop").agg(F.sum(measure).alias("total")).where(F.col("total") != 0)
    return points.join(F.broadcast(keep.select("crop")), "crop", "left_semi")


def trend_series(trend: DataFrame, measures=SERIES_MEASURES) -> DataFrame:
    """The trend measures in long form: (crop, year, measure, value), NULLs kept."""
    return trend.select("crop", "year", *measures).unpivot(
        ["crop", "year"], list(measures), "measure", "value"
    )


def adoption_intensity_pairs(trend: DataFrame) -> DataFrame:
    """One (ht_pct, pesticide_kg_per_ha) point per crop and year with both present."""
    return trend.where(
        F.col("ht_pct").isNotNull() & F.col("pesticide_kg_per_ha").isNotNull()
    ).select("crop", "year", "ht_pct", "pesticide_kg_per_ha")


def adoption_tests() -> list[tuple[str, str, str, str]]:
    """Name, crop, x and y of the nine adoption tests."""
    return [
        (f"{prefix} vs {yname}", crop, x, y)
        for prefix, crop, x in rules.CORRELATION_SERIES
        for yname, y in rules.CORRELATION_TARGETS
    ]


def correlation_report(collapsed: DataFrame) -> DataFrame:
    """The nine adoption tests against erosion, pesticide intensity and yield."""
    return correlation_tests(_period(collapsed), adoption_tests())


def adoption_effects_within_states(collapsed: DataFrame) -> DataFrame:
    """The effects behind the nine adoption tests, estimated within states."""
    return effects_within_states(_period(collapsed), adoption_tests())


def state_adoption_effects(collapsed: DataFrame, shares: DataFrame) -> DataFrame:
    """The effects behind the nine adoption tests, estimated from the states' own shares."""
    return effects_of_state_shares(_period(with_state_shares(collapsed, shares)), adoption_tests())


def intensity_trend(intensity_by_key: DataFrame) -> DataFrame:
    """Mean per (year, crop) of the per-key pesticide intensity."""
    return (
        _period(intensity_by_key)
        .groupBy("year", "crop")
        .agg(F.avg("pesticide_kg_per_ha").alias("pesticide_kg_per_ha"))
    )


def preview_rows(df: DataFrame, order: Sequence[str] = rules.KEY, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending ``order`` (NULLs last), for a quick look at a table.

    A sort followed by a limit plans as a top-k: each task keeps its own first ``n``
    rows and only those are merged, so the table is never fully sorted or gathered.
    """
    return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)
