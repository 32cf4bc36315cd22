"""Whether the adoption tests survive known faults of their inputs.

Each variant mends one fault, and the last one all of them. The pesticide table, the only one
that grows, is grouped once for all variants: equal rows become one row with their number,
and each key gets one sum a variant.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions import strip_ws
from panelspark.operators import quality
from panelspark.plans import analysis, ingest, panel
from panelspark.sources.release import preferred_release_rows


class Mended(NamedTuple):
    """The faults that a variant mends."""

    repeats: bool = False
    units: bool = False
    surveys: bool = False
    release: bool = False


VARIANTS: Mapping[str, Mended] = {
    "as_is": Mended(),
    "no_repeats": Mended(repeats=True),
    "kilograms": Mended(units=True),
    "final_survey": Mended(surveys=True),
    "latest_release": Mended(release=True),
    "all": Mended(True, True, True, True),
}


def pesticide_totals(pesticides: DataFrame, variants: Mapping[str, Mended] = VARIANTS) -> DataFrame:
    """Pesticide use per panel key, one column a variant; NULL where a variant leaves no figure."""
    counted = quality.row_copies(pesticides, "__copies")
    figures = ingest.ingest_pesticides(counted, keep=["__copies"])
    sums = []
    for name, mended in variants.items():
        kg = F.col("pesticide_kg") if mended.repeats else F.col("pesticide_kg") * F.col("__copies")
        sums.append(F.sum(F.when(F.lower("units") == "kg", kg) if mended.units else kg).alias(name))
    return figures.groupBy(*rules.KEY).agg(*sums)


def final_surveys(survey: DataFrame) -> DataFrame:
    """The survey rows that are neither census counts nor forecasts."""
    return survey.where((F.upper(strip_ws("program")) == "SURVEY") & (F.upper(strip_ws("period")) == "YEAR"))


def variant_reports(
    adoption: DataFrame, survey: DataFrame, erosion: DataFrame, totals: DataFrame, variants: Mapping[str, Mended] = VARIANTS
) -> dict[str, DataFrame]:
    """The adoption tests on each variant's panel: (variant, name, r, p, n).

    ``adoption`` and ``survey`` are raw rows, ``erosion`` the ingested rates and ``totals`` the
    result of ``pesticide_totals``, best stored, as every variant reads it.
    """
    reports = {}
    for name, mended in variants.items():
        releases, surveys = (t.distinct() if mended.repeats else t for t in (adoption, survey))
        surveys = final_surveys(surveys) if mended.surveys else surveys
        release = preferred_release_rows(releases, preferred=None if mended.release else rules.PREFERRED_RELEASE)
        collapsed = panel.collapsed_panel(
            ingest.survey_metric_rows(surveys, "area"), ingest.survey_metric_rows(surveys, "yield"),
            ingest.ingest_adoption(release), erosion, totals.select(*rules.KEY, F.col(name).alias("pesticide_kg_total")),
        )
        tests = analysis.correlation_report(collapsed)
        reports[name] = tests.select(F.lit(name).alias("variant"), "name", "r", "p", "n")
    return reports
