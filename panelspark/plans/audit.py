"""What becomes of every raw record: kept by its ingest, or rejected and why.

A record's outcome is the first of these that holds: ``year`` (none parsed),
``year_range``, ``state`` (missing or not one the ingest keeps), ``label`` (crop, trait
or erosion keywords unmet), ``empty``, ``suppressed``, ``unparsed`` (text that gives no
number), else ``kept``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions import (
    collapse_ws,
    crop_from_keywords,
    in_period,
    is_national,
    na_to_null,
    parse_grammar,
    reported_digits,
    strip_ws,
    title_case,
    trait_bucket,
    whole_int,
)
from panelspark.functions.numbers import without_point_zero
from panelspark.plans import ingest
from panelspark.sources import landing

SUPPRESSED = tuple(code for code in rules.SUPPRESSION_CODES if code)


def _judged(
    rows: DataFrame, table: str, source: Column, cells: tuple[str, str, str],
    state_kept: Column, label_kept: Column, erosion: bool = False,
) -> DataFrame:
    """The outcome of each record, beside its year, state and value ``cells``.

    Texts are trimmed, then parsed, then judged, each in a projection of its own, so no text
    is parsed twice. A NULL condition counts as not met. ``erosion`` takes the year rule and
    the strict numbers of erosion files.
    """
    year, state, value = cells
    trimmed = strip_ws(na_to_null(value))
    texts = rows.select(
        source.alias("source"), F.col(year).alias("year"), F.col(state).alias("state"), F.col(value).alias("value"),
        (without_point_zero(strip_ws(year)) if erosion else strip_ws(year)).alias("year_text"),
        F.coalesce(state_kept, F.lit(False)).alias("state_kept"),
        F.coalesce(label_kept, F.lit(False)).alias("label_kept"),
        trimmed.alias("text"),
        (trimmed if erosion else reported_digits(na_to_null(value))).alias("digits"),
    )
    parsed = texts.select(
        "*", parse_grammar(F.col("year_text")).alias("year_number"), parse_grammar(F.col("digits")).alias("number")
    )
    typed = parsed.withColumn("parsed_year", F.col("year_number") if erosion else whole_int("year_number"))
    outcome = (
        F.when(F.col("parsed_year").isNull(), "year")
        .when(~in_period(F.col("parsed_year"), rules.YEAR_MIN, rules.YEAR_MAX), "year_range")
        .when(~F.col("state_kept"), "state")
        .when(~F.col("label_kept"), "label")
        .when(F.col("text").isNull() | (F.col("text") == ""), "empty")
        .when(F.col("text").isin(list(SUPPRESSED)), "suppressed")
        .when(F.col("number").isNull(), "unparsed")
        .otherwise("kept")
    )
    # A one-element generator keeps filters on the outcome from repeating the parsing.
    found = F.inline(F.array(F.struct(outcome.alias("outcome"))))
    return typed.select(F.lit(table).alias("table_name"), "source", "year", "state", "value", found)


def judged_records(release: DataFrame, pesticides: DataFrame, survey: DataFrame, files: DataFrame) -> DataFrame:
    """Every raw record of the four ingests: its table, source, year, state and value texts, and outcome."""
    cells, always = ("year", "state", "value"), F.lit(True)
    named = collapse_ws(na_to_null("state")) != ""

    attribute, title = strip_ws(na_to_null("attribute")), strip_ws(na_to_null("table_name"))
    labelled = crop_from_keywords(title, attribute).isNotNull() & trait_bucket(attribute).isNotNull()
    national = is_national(strip_ws(na_to_null("state")))
    adoption = _judged(release, "gmo_adoption", F.col("file_name"), cells, national, labelled)

    crops = [F.col(c) for c, crop in ingest.crop_column_map(pesticides) if crop is not None]
    use = pesticides.select("year", "state", F.explode(F.array(*crops)).alias("value"))
    use = _judged(use, "pesticides_le", F.lit("pesticide_rows"), cells, named, always)

    exports = survey.where(F.col("file_name").isin([name for name, _, _ in rules.SURVEY_EXPORTS]))
    acreage = _judged(exports, "acreage_yield", F.col("file_name"), cells, named, always)

    records = ingest.erosion_cells(files.where(F.col("path") == rules.EROSION_FILE))
    listed = ingest.is_listed_state(strip_ws("Area"))
    erosion = _judged(
        records, "erosion", F.col("path"), ("Year", "Area", "Estimate"), listed, ingest.is_erosion_rate(), erosion=True
    )
    return adoption.unionByName(use).unionByName(acreage).unionByName(erosion)


def outcome_counts(records: DataFrame) -> DataFrame:
    """Records per table, source and outcome, repeats included."""
    return records.groupBy("table_name", "source", "outcome").agg(F.count("*").alias("records"))


def incomplete_survey_files(files: DataFrame) -> DataFrame:
    """``path`` and ``missing`` of the survey files without a year, state or value column."""
    described = landing.describe_files(files, ",", landing.survey_encoding)
    missing = landing.missing_alias_groups(F.col("columns"), landing.SURVEY_ALIAS_GROUPS)
    return described.select("path", missing.alias("missing")).where(F.size("missing") > 0)


def _aliased(aliases: Sequence[str]) -> Column:
    """The cell under the first alias that the record's file has as a column."""
    place = F.array_position("columns", landing.first_alias(F.col("columns"), aliases)).cast("int")
    return F.get("fields", place - 1)


def survey_file_rows(files: DataFrame) -> DataFrame:
    """Typed ``path``, ``year``, ``state`` and ``value`` of every usable record, in the file's own unit.

    Records without a year, a state or a number are left out; repeated records stay.
    """
    records = landing.file_records(files, delimiter=",", encoding_of=landing.survey_encoding)
    cells = records.select(
        "path",
        _aliased(rules.YEAR_ALIASES).alias("year"),
        _aliased(rules.STATE_ALIASES).alias("state"),
        _aliased(rules.VALUE_ALIASES).alias("value"),
    )
    texts = cells.select(
        "path", strip_ws("year").alias("year"), collapse_ws("state").alias("state"), reported_digits("value").alias("value")
    )
    parsed = texts.select(
        "path", parse_grammar(F.col("year")).alias("year"), title_case("state").alias("state"),
        parse_grammar(F.col("value")).alias("value"),
    )
    # A one-element generator keeps the filter from repeating the parsing.
    typed = parsed.select("path", F.inline(F.array(F.struct(whole_int("year").alias("year"), "state", "value"))))
    return typed.where("year IS NOT NULL AND value IS NOT NULL AND state != ''")
