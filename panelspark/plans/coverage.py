"""Where the sources of the panel overlap, and figures delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions import in_period

EROSION = "erosion_sheet_rill_ton_acre_yr"


def coverage(area: DataFrame, yields: DataFrame, totals: DataFrame, adoption: DataFrame, erosion: DataFrame) -> DataFrame:
    """Per (year, state, crop) of area, yield or pesticide rows: which sources have it.

    The three sources are stacked and grouped once, so repeated rows shrink before the
    shuffle. ``pesticide_kg_total`` is NULL where no use was reported.
    """
    none = F.lit(None).cast("double")

    def keys(df: DataFrame, source: str, kg=none) -> DataFrame:
        return df.select(*rules.KEY, F.lit(source).alias("source"), kg.alias("kg"))

    stacked = keys(area, "area").union(keys(yields, "yield")).union(keys(totals, "use", F.col("pesticide_kg_total")))
    found = stacked.where(in_period(F.col("year"), rules.YEAR_MIN, rules.YEAR_MAX)).groupBy(*rules.KEY).agg(
        *[F.bool_or(F.col("source") == s).alias(f"has_{name}") for s, name in (("area", "area"), ("yield", "yield"), ("use", "pesticides"))],
        F.max("kg").alias("pesticide_kg_total"),
    )
    adopted = adoption.select("year", "crop").distinct().withColumn("has_adoption", F.lit(True))
    eroded = erosion.select("year", "state").distinct().withColumn("has_erosion", F.lit(True))
    joined = found.join(adopted, ["year", "crop"], "left").join(eroded, ["year", "state"], "left")
    return joined.select(
        *rules.KEY, "has_area", "has_yield", "has_pesticides",
        F.coalesce("has_adoption", F.lit(False)).alias("has_adoption"),
        F.coalesce("has_erosion", F.lit(False)).alias("has_erosion"),
        (F.col("has_area") & F.col("has_yield")).alias("in_panel"),
        "pesticide_kg_total",
    )


def latest_erosion(collapsed: DataFrame, erosion: DataFrame) -> DataFrame:
    """Every key of the collapsed panel with the latest erosion survey of its state up to its year.

    Both sides hold at most one row per state, year and crop, so a state's window stays small.
    """
    surveys = erosion.groupBy("year", "state").agg(F.avg(EROSION).alias("rate"))
    survey = F.struct(F.col("year").alias("year"), F.col("rate").alias("rate"))
    stacked = collapsed.select(*rules.KEY, F.lit(None).cast("struct<year:int,rate:double>").alias("survey")).union(
        surveys.select("year", "state", F.lit(None).cast("string").alias("crop"), survey.alias("survey"))
    )
    so_far = Window.partitionBy("state").orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return stacked.withColumn("latest", F.max("survey").over(so_far)).where("survey IS NULL").select(
        *rules.KEY, F.col("latest.year").alias("erosion_survey_year"), F.col("latest.rate").alias(EROSION)
    )


def restatements(pesticides_le: DataFrame) -> DataFrame:
    """Figures (year, state, compound, crop) delivered more than once, and how far they disagree.

    Rows are first grouped by their value too, so that distinct values need no second copy
    of the rows. ``kg_counted`` is what the pesticide totals include for the figure.
    """
    figure = ["year", "state", "compound", "crop"]
    values = pesticides_le.where("compound != ''").groupBy(*figure, "pesticide_kg").agg(
        F.count("*").alias("n"), F.sum("pesticide_kg").alias("kg")
    )
    return values.groupBy(*figure).agg(
        F.sum("n").alias("deliveries"),
        F.count("*").alias("distinct_values"),
        F.min("pesticide_kg").alias("kg_min"),
        F.max("pesticide_kg").alias("kg_max"),
        F.sum("kg").alias("kg_counted"),
    ).where("deliveries > 1")
