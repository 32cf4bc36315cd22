"""What lies behind changes in pesticide use: misread figures, moved acreage, general trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.operators.reshape import crop_columns
from panelspark.plans.ingest import crop_column_map, ingest_pesticides, is_listed_state

SERIES = ("state", "compound", "crop")


def suspect_figures(pesticides_le: DataFrame, factor: float = 10.0) -> DataFrame:
    """Figures that look like slipped decimal points among those of the years around them.

    A figure is compared with all figures of the nearest earlier and the nearest later year of
    its state, compound and crop: it is at least ``factor`` times the greatest of them, or at most
    the ``factor``-th part of the least. The first and last year of a series are not judged.
    Repeated figures of a year count once.

    The neighbours are found from one row a series and year, so no window is longer than the
    study period, and only years whose extremes are suspect are joined with their figures.
    """
    figures = pesticides_le.where("pesticide_kg > 0 AND compound != ''").select("year", *SERIES, "pesticide_kg")
    years = figures.groupBy(*SERIES, "year").agg(F.min("pesticide_kg").alias("low"), F.max("pesticide_kg").alias("high"))
    order = Window.partitionBy(*SERIES).orderBy("year")
    before, after = (f(F.struct("low", "high")).over(order) for f in (F.lag, F.lead))
    around = years.select("*", before.alias("before"), after.alias("after")).where("before IS NOT NULL AND after IS NOT NULL")
    judged = around.select(
        *SERIES, "year", "low", "high",
        F.least("before.low", "after.low").alias("kg_low"), F.greatest("before.high", "after.high").alias("kg_high"),
    )
    above, below = F.col("kg_high") * factor, F.col("kg_low") / factor
    suspect = judged.where((F.col("high") >= above) | (F.col("low") <= below)).drop("low", "high")
    found = figures.join(suspect, [*SERIES, "year"]).where((F.col("pesticide_kg") >= above) | (F.col("pesticide_kg") <= below))
    return found.select("year", *SERIES, "pesticide_kg", "kg_low", "kg_high").distinct()


def intensity_changes(area: DataFrame, yields: DataFrame, totals: DataFrame, states: Sequence[str] = rules.US_STATES) -> DataFrame:
    """Each year's change in pesticide use per hectare, split into its two causes.

    ``use_effect`` is what the states' own intensities add, ``acreage_effect`` what acreage that
    moved between states adds; together they make the change. Only states count that have use
    and hectares both years. ``area`` and ``yields`` are the standardized survey rows of both
    metrics; as in the panel, an area counts only where its key has a yield.
    """
    key = list(rules.KEY)
    hectares = area.groupBy(*key).agg(F.avg("hectares").alias("ha")).join(yields.select(*key).distinct(), key, "left_semi")
    rows = hectares.where(is_listed_state(F.col("state"), states) & (F.col("ha") > 0)).join(totals, key)
    rows = rows.where("pesticide_kg_total IS NOT NULL").select(*key, "ha", F.col("pesticide_kg_total").alias("kg"))
    order = Window.partitionBy("state", "crop").orderBy("year")
    pairs = rows.select("*", F.lag(F.struct("year", "ha", "kg")).over(order).alias("old")).where("old.year = year - 1")
    now, then = F.col("kg") / F.col("ha"), F.col("old.kg") / F.col("old.ha")
    change, middle = now - then, (now + then) / 2
    sums = pairs.groupBy("year", "crop").agg(
        F.count("*").alias("states"),
        F.sum("ha").alias("ha"), F.sum("old.ha").alias("old_ha"), F.sum("kg").alias("kg"), F.sum("old.kg").alias("old_kg"),
        *[F.sum(value * F.col(weight)).alias(name) for name, value, weight in (
            ("change_now", change, "ha"), ("change_then", change, "old.ha"),
            ("middle_now", middle, "ha"), ("middle_then", middle, "old.ha"),
        )],
    )
    return sums.select(
        "year", "crop", "states",
        (F.col("old_kg") / F.col("old_ha")).alias("intensity_before"),
        (F.col("kg") / F.col("ha")).alias("intensity_after"),
        ((F.col("change_now") / F.col("ha") + F.col("change_then") / F.col("old_ha")) / 2).alias("use_effect"),
        (F.col("middle_now") / F.col("ha") - F.col("middle_then") / F.col("old_ha")).alias("acreage_effect"),
    )


def use_against_controls(
    pesticides: DataFrame, states: Sequence[str] = rules.US_STATES, base_year: int = rules.YEAR_MIN
) -> DataFrame:
    """Yearly pesticide use of the panel crops beside that of crops without trait adoption.

    ``relative_use`` is the growth of a crop's use since ``base_year`` over the growth of the
    control crops' use; NULL when one of the four amounts is absent or 0.
    """
    panel_crops = [(c, crop) for c, crop in crop_column_map(pesticides) if crop is not None]
    controls = [(c, "control") for c in crop_columns(pesticides) if c.strip().lower() not in rules.TRAIT_CROPS]
    figures = ingest_pesticides(pesticides, crops=panel_crops + controls).where(is_listed_state(F.col("state"), states))
    sums = figures.groupBy("year", "crop").agg(F.sum("pesticide_kg").alias("kg_total"))
    control = sums.where("crop = 'control'").select("year", F.col("kg_total").alias("control_kg_total"))
    rows = sums.where("crop != 'control'").join(control, "year", "left")
    # One row a year of the study period for each crop.
    ratio = F.try_divide("kg_total", "control_kg_total")
    base = F.max(F.when(F.col("year") == base_year, ratio)).over(Window.partitionBy("crop"))
    relative = F.try_divide(ratio, base)
    return rows.select("year", "crop", "kg_total", "control_kg_total", F.when(relative != 0, relative).alias("relative_use"))
