"""The year-state-crop panel: joins of the staged tables and the collapse to one row per key.

``build_panel`` keeps the panel's defining rule exactly: a key with ``a`` area rows,
``y`` yield rows and ``e`` erosion rows has ``a*y*max(e, 1)`` rows. That product can
grow without bound, so ``collapsed_panel`` computes the collapse without it: each measure
depends on the rows of one source alone, and the joins repeat each of them the same number
of times, so every source is averaged by itself and only one row a key is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelspark import rules
from panelspark.functions import in_period

PANEL_COLUMNS = rules.KEY + rules.PANEL_MEASURES
EROSION_MEASURE = "erosion_sheet_rill_ton_acre_yr"


def _adoption_side(adoption: DataFrame) -> DataFrame:
    # At most one row per (year, crop) of the study period: a few dozen rows whatever
    # the data size, so broadcasting it never moves the large side.
    return F.broadcast(adoption.select("year", "crop", "ht_pct", "ir_pct"))


def _derived(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "pesticide_kg_per_ha": F.try_divide(F.col("pesticide_kg_total"), F.col("hectares")),
        "ht_hectares_est": F.col("hectares") * (F.col("ht_pct") / F.lit(100.0)),
        "ir_hectares_est": F.col("hectares") * (F.col("ir_pct") / F.lit(100.0)),
    })


def build_panel(
    acreage_yield: DataFrame,
    adoption: DataFrame,
    erosion: DataFrame,
    totals: DataFrame,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
) -> DataFrame:
    """The uncollapsed panel: acreage rows with adoption, erosion and pesticide totals."""
    ay = acreage_yield.where(in_period(F.col("year"), year_min, year_max))
    joined = (
        ay.join(_adoption_side(adoption), ["year", "crop"], "left")
        .join(erosion.select("year", "state", EROSION_MEASURE), ["year", "state"], "left")
        .join(totals.select(*rules.KEY, "pesticide_kg_total"), list(rules.KEY), "left")
    )
    return _derived(joined).select(*PANEL_COLUMNS)


def collapse_mean(df: DataFrame, key: Sequence[str] = rules.KEY) -> DataFrame:
    """Mean of every numeric non-key column per key, skipping NULLs; NULL keys dropped."""
    measures = [
        f.name for f in df.schema.fields
        if f.name not in key and isinstance(f.dataType, NumericType)
    ]
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present)
        .groupBy(*key)
        .agg(*[F.avg(m).alias(m) for m in measures])
        .select(*key, *measures)
    )


def collapsed_panel(
    area: DataFrame,
    yields: DataFrame,
    adoption: DataFrame,
    erosion: DataFrame,
    totals: DataFrame,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
) -> DataFrame:
    """One row per key, equal to ``collapse_mean(build_panel(...))`` without pairing any rows.

    ``area`` and ``yields`` are the two sides of the acreage table. The mean of the ratios
    ``total / hectares`` is ``total * mean(1 / hectares)``, with zero hectares skipped, since
    all rows of a key have the same total. Every average combines before its rows are moved, so
    a key that holds most rows costs no more than any other.
    """
    period = in_period(F.col("year"), year_min, year_max)
    inverse = F.try_divide(F.lit(1.0), F.col("hectares"))
    per_area = collapse_mean(area.where(period).withColumn("inverse_hectares", inverse))
    per_yield = collapse_mean(yields.where(period))
    rows = (
        per_area.join(per_yield, list(rules.KEY))
        .join(_adoption_side(adoption), ["year", "crop"], "left")
        .join(collapse_mean(erosion.select("year", "state", EROSION_MEASURE), ["year", "state"]), ["year", "state"], "left")
        .join(totals.select(*rules.KEY, "pesticide_kg_total"), list(rules.KEY), "left")
    )
    intensity = F.col("pesticide_kg_total") * F.col("inverse_hectares")
    return _derived(rows).withColumn("pesticide_kg_per_ha", intensity).select(*PANEL_COLUMNS)


def pesticide_intensity_by_key(
    acreage_yield: DataFrame,
    totals: DataFrame,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
) -> DataFrame:
    """Per key, the mean over acreage rows of pesticide total / hectares (zero area skipped)."""
    ay = acreage_yield.where(in_period(F.col("year"), year_min, year_max))
    rows = ay.select(*rules.KEY, "hectares").join(
        totals.select(*rules.KEY, "pesticide_kg_total"), list(rules.KEY), "left"
    )
    return rows.groupBy(*rules.KEY).agg(
        F.avg(F.try_divide(F.col("pesticide_kg_total"), F.col("hectares"))).alias("pesticide_kg_per_ha")
    )


def pesticide_intensity_from_surveys(
    area: DataFrame,
    yields: DataFrame,
    totals: DataFrame,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
) -> DataFrame:
    """Per key, the panel's mean pesticide intensity, without pairing area and yield rows.

    The acreage table pairs every area row of a key with every yield row, so each area
    row's ratio ``total / hectares`` appears once per yield row, and the mean over the
    pairs is the mean over the key's area rows whenever the key has a yield row. That
    mean is ``total * mean(1 / hectares)``: area rows shrink to one partial row per key
    and task before any shuffle (a key holding most rows costs no more than any other),
    and the quadratic set of pairs is never built. Zero hectares are skipped, as in the
    panel's NULL intensity.
    """
    period = in_period(F.col("year"), year_min, year_max)
    inverse = area.where(period).groupBy(*rules.KEY).agg(
        F.avg(F.try_divide(F.lit(1.0), F.col("hectares"))).alias("inverse_hectares")
    )
    with_yield = yields.where(period).select(*rules.KEY).distinct()
    keyed = inverse.join(with_yield, list(rules.KEY), "left_semi")
    rows = keyed.join(totals.select(*rules.KEY, "pesticide_kg_total"), list(rules.KEY), "left")
    return rows.select(
        *rules.KEY, (F.col("pesticide_kg_total") * F.col("inverse_hectares")).alias("pesticide_kg_per_ha")
    )
