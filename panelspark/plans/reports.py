"""Reports over the staged tables and the collapsed panel.

Both group by small keys: the ranking's windows hold one row per state of a crop
year, and the units report combines its sums map-side per compound and unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions import clean_state, coerce_year, in_period, na_to_null, strip_ws


def state_intensity_ranking(collapsed: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` states by pesticide use per hectare for each crop and year.

    Each row carries the state's pesticide total and its share of the crop year's total
    over all states with a total. Ties in intensity are broken by state name.
    """
    rows = collapsed.where(
        in_period(F.col("year"), rules.YEAR_MIN, rules.YEAR_MAX)
        & F.col("pesticide_kg_per_ha").isNotNull()
    )
    group = Window.partitionBy("year", "crop")
    order = group.orderBy(F.col("pesticide_kg_per_ha").desc(), F.col("state"))
    ranked = rows.select(
        "year", "crop", "state", "pesticide_kg_per_ha", "pesticide_kg_total",
        F.row_number().over(order).alias("rank"),
        F.try_divide(F.col("pesticide_kg_total"), F.sum("pesticide_kg_total").over(group)).alias("share_of_total"),
    )
    return ranked.where(F.col("rank") <= top).select(
        "year", "crop", "rank", "state", "pesticide_kg_per_ha", "pesticide_kg_total", "share_of_total"
    )


def compound_units_report(pesticides_le: DataFrame) -> DataFrame:
    """Per compound and unit: rows, total amount as reported, and states and years covered."""
    return pesticides_le.groupBy("compound", "units").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("pesticide_kg").alias("amount"),
        F.count_distinct("state").alias("states"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def survey_repeat_report(survey: DataFrame, exports=rules.SURVEY_EXPORTS) -> DataFrame:
    """Per survey export and (year, state): rows, census rows, forecast rows and exact repeats.

    These are the rows the acreage join pairs with each other, so a key's counts in the
    area and yield exports explain how many acreage rows it gets. Keys are the cleaned
    year and state; rows whose year or state does not clean are left out.
    """
    files = [f for f, _, _ in exports]
    rows = survey.where(F.col("file_name").isin(files))
    keyed = rows.select(
        "file_name",
        coerce_year("year").alias("key_year"),
        clean_state(na_to_null("state")).alias("key_state"),
        F.upper(strip_ws("program")).alias("program_label"),
        F.upper(strip_ws("period")).alias("period_label"),
        F.struct(*[F.col(c) for c in survey.columns]).alias("raw_row"),
    ).where(F.col("key_year").isNotNull() & F.col("key_state").isNotNull() & (F.col("key_state") != ""))
    return keyed.groupBy("file_name", "key_year", "key_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("program_label") == "CENSUS").alias("census_rows"),
        F.count_if(F.col("period_label").contains("FORECAST")).alias("forecast_rows"),
        (F.count(F.lit(1)) - F.count_distinct("raw_row")).alias("repeated_rows"),
    ).select(
        "file_name", F.col("key_year").alias("year"), F.col("key_state").alias("state"),
        "rows", "census_rows", "forecast_rows", "repeated_rows",
    )
