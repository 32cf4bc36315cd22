"""The source ingests: raw export rows to the four typed staged tables.

Each function takes and returns DataFrames and runs no Spark job; required columns
are checked on the schema, so a wrong export fails before any work is scheduled.
Row-level cleaning is made of native expressions and stays inside whole-stage
code generation; the only shuffles are the adoption average and the acreage join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions import (
    collapse_ws,
    crop_from_column_name,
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
from panelspark.functions.numbers import truncate_to_int, without_point_zero
from panelspark.operators.reshape import crop_columns, mean_by_bucket, unpivot_columns
from panelspark.sources import landing
from panelspark.sources.tables import MissingColumnsError, require_columns

ADOPTION_COLUMNS = ("year", "crop", "ht_pct", "ir_pct")
PESTICIDE_COLUMNS = ("year", "state", "compound", "units", "pesticide_kg", "crop")
ACREAGE_YIELD_COLUMNS = (
    "year", "state", "crop", "acres_harvested", "hectares", "yield_bu_per_acre", "yield_bu_per_ha",
)
EROSION_COLUMNS = ("year", "state", "erosion_sheet_rill_ton_acre_yr")


# --- pesticides -----------------------------------------------------------------------

def unpivot_crops(pesticides: DataFrame) -> DataFrame:
    """Melt every crop column into (crop_raw, value_raw), nothing parsed or dropped."""
    crops = crop_columns(pesticides)
    ids = [c for c in ("state", "compound", "year", "units") if c in pesticides.columns]
    return unpivot_columns(pesticides, ids, crops)


def crop_column_map(pesticides: DataFrame) -> list[tuple[str, str | None]]:
    """(column name, panel crop or None) for every crop column of the wide table."""
    return [(c, crop_from_column_name(c)) for c in crop_columns(pesticides)]


def ingest_pesticides(
    pesticides: DataFrame,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
    crops: Sequence[tuple[str, str]] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Wide pesticide table to one typed row per input row and panel-crop cell.

    Identifier cells are cleaned once per input row, before the unpivot, and only
    the crop columns that map to a panel crop are unpivoted, or those of ``crops``
    (column, crop name). Cleaning runs in stages (trim, then parse, then type), each a
    projection of its own, so every text is trimmed and parsed once however often later
    steps refer to it. ``keep`` adds columns kept from the input.
    """
    require_columns(
        pesticides, rules.PESTICIDE_REQUIRED, "pesticide table",
        labels=["State", "Compound", "Year", "Units"],
    )
    if crops is None:
        crops = [(c, crop) for c, crop in crop_column_map(pesticides) if crop is not None]
    cells = [c for c, _ in crops]
    texts = pesticides.select(
        *keep,
        strip_ws("year").alias("year_text"),
        collapse_ws(na_to_null("state")).alias("state_text"),
        strip_ws(na_to_null("compound")).alias("compound"),
        strip_ws(na_to_null("units")).alias("units"),
        *[reported_digits(c).alias(c) for c in cells],
    )
    parsed = texts.select(
        *keep,
        parse_grammar(F.col("year_text")).alias("year_number"),
        title_case(F.col("state_text")).alias("state"),
        "compound", "units",
        *[parse_grammar(F.col(c)).alias(c) for c in cells],
    )
    ids = parsed.select(
        *keep, whole_int("year_number").alias("year"), "state", "compound", "units", *cells,
    )
    # One struct per panel-crop cell, unpacked by a generator: the filter below then
    # tests generated columns and cannot be pushed down into the parsing steps again.
    # compound and units pass through as plain columns, so jobs that do not use them
    # (the totals) do not read them at all.
    cell_type = "array<struct<year:int,state:string,pesticide_kg:double,crop:string>>"
    cell_rows = F.array(*[
        F.struct(F.col("year"), F.col("state"), F.col(c).alias("pesticide_kg"), F.lit(name).alias("crop"))
        for c, name in crops
    ]) if crops else F.array().cast(cell_type)
    long = ids.select(*keep, "compound", "units", F.inline(cell_rows))
    return long.where(
        in_period(F.col("year"), year_min, year_max)
        & F.col("state").isNotNull() & (F.col("state") != "")
        & F.col("pesticide_kg").isNotNull()
    ).select(*PESTICIDE_COLUMNS, *keep)


def pesticide_totals(pesticides_le: DataFrame, key: Sequence[str] = rules.KEY) -> DataFrame:
    """Sum of pesticide_kg per key over every compound and unit; NULL-key rows dropped.

    A sum combines map-side, so a hot state only sends one partial row per task.
    """
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return (
        pesticides_le.where(present)
        .groupBy(*key)
        .agg(F.sum("pesticide_kg").alias("pesticide_kg_total"))
    )


# --- adoption -------------------------------------------------------------------------

def ingest_adoption(
    release_rows: DataFrame,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
    per: Sequence[str] = (),
    by_state: bool = False,
) -> DataFrame:
    """One release's rows to national HT and IR shares per (year, crop), 0-100 scale.

    ``per`` adds grouping columns kept from the input, for instance ``file_name`` to
    compute every release's shares in one aggregation. ``by_state`` gives the shares of each
    state, by its cleaned name, instead of the national ones.
    """
    require_columns(
        release_rows, [c for c, _ in rules.ADOPTION_REQUIRED], "adoption release",
        labels=[h for _, h in rules.ADOPTION_REQUIRED],
    )
    texts = release_rows.select(
        *per,
        strip_ws("year").alias("year_text"),
        reported_digits(na_to_null("value")).alias("pct_text"),
        strip_ws(na_to_null("attribute")).alias("attribute"),
        strip_ws(na_to_null("state")).alias("state"),
        strip_ws(na_to_null("table_name")).alias("table_name"),
    )
    parsed = texts.select(
        *per,
        parse_grammar(F.col("year_text")).alias("year_number"),
        parse_grammar(F.col("pct_text")).alias("pct"),
        "attribute", "state", "table_name",
    )
    typed = parsed.select(
        *per,
        whole_int("year_number").alias("year"),
        "pct",
        crop_from_keywords(F.col("table_name"), F.col("attribute")).alias("crop"),
        trait_bucket(F.col("attribute")).alias("bucket"),
        is_national(F.col("state")).alias("national"),
        *([title_case(collapse_ws("state")).alias("state")] if by_state else []),
    )
    tagged = typed.where(
        F.col("pct").isNotNull()
        & in_period(F.col("year"), year_min, year_max)
        & (~F.col("national") if by_state else F.col("national"))
        & F.col("crop").isNotNull() & F.col("bucket").isNotNull()
    )
    return mean_by_bucket(
        tagged, [*per, "year", *(["state"] if by_state else []), "crop"], "bucket", "pct", [("ht", "ht_pct"), ("ir", "ir_pct")]
    )


# --- acreage and yield ----------------------------------------------------------------

def resolve_alias(columns: Sequence[str], aliases: Sequence[str]) -> str | None:
    """First alias that is exactly a column name, or None."""
    present = set(columns)
    return next((a for a in aliases if a in present), None)


def survey_columns(columns: Sequence[str], what: str = "survey export") -> tuple[str, str, str]:
    """Year, state and value column names of an export; error naming any unresolved one."""
    found = [
        (resolve_alias(columns, aliases), aliases[0])
        for aliases in (rules.YEAR_ALIASES, rules.STATE_ALIASES, rules.VALUE_ALIASES)
    ]
    missing = [label for name, label in found if name is None]
    if missing:
        raise MissingColumnsError(f"{what} missing columns: {missing}")
    return found[0][0], found[1][0], found[2][0]


def standardize_survey(
    survey: DataFrame,
    crop: str | Column,
    metric: str,
    file_name: str | None = None,
    factor: float = rules.ACRES_TO_HECTARES,
) -> DataFrame:
    """One survey export to typed (year, state, crop, measure, converted measure) rows.

    ``metric`` 'area' gives acres_harvested and hectares; 'yield' gives
    yield_bu_per_acre and yield_bu_per_ha. ``crop`` is a name, or a column of the export that
    tells it. No year filter and no deduplication.
    """
    if metric not in ("area", "yield"):
        raise ValueError("metric must be 'area' or 'yield'")
    year_col, state_col, value_col = survey_columns(survey.columns)
    rows = survey if file_name is None else survey.where(F.col("file_name") == file_name)
    texts = rows.select(
        strip_ws(year_col).alias("year_text"),
        collapse_ws(na_to_null(state_col)).alias("state_text"),
        reported_digits(na_to_null(value_col)).alias("value_text"),
        F.lit(crop).alias("crop"),
    )
    parsed = texts.select(
        parse_grammar(F.col("year_text")).alias("year_number"),
        title_case(F.col("state_text")).alias("state"),
        parse_grammar(F.col("value_text")).alias("value"),
        "crop",
    )
    # A one-element generator keeps the filter on plain columns (see ingest_pesticides).
    typed = parsed.select(F.inline(F.array(F.struct(
        whole_int("year_number").alias("year"), F.col("state"), F.col("crop"), F.col("value"),
    )))).where(
        F.col("year").isNotNull() & F.col("value").isNotNull()
        & F.col("state").isNotNull() & (F.col("state") != "")
    )
    if metric == "area":
        return typed.select(
            "year", "state", "crop", F.col("value").alias("acres_harvested"),
            (F.col("value") * F.lit(factor)).alias("hectares"),
        )
    return typed.select(
        "year", "state", "crop", F.col("value").alias("yield_bu_per_acre"),
        (F.col("value") / F.lit(factor)).alias("yield_bu_per_ha"),
    )


def survey_metric_rows(
    survey: DataFrame,
    metric: str,
    exports: Sequence[tuple[str, str, str]] = rules.SURVEY_EXPORTS,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
) -> DataFrame:
    """The standardized rows of every export of one metric in the period, in one scan.

    The export that a row comes from tells its crop.
    """
    crops = {name: crop for name, crop, of in exports if of == metric}
    crop = F.lit(None).cast("string")
    for name, found in crops.items():
        crop = F.when(F.col("file_name") == name, F.lit(found)).otherwise(crop)
    rows = standardize_survey(survey.where(F.col("file_name").isin(list(crops))), crop, metric)
    return rows.where(in_period(F.col("year"), year_min, year_max))


def ingest_acreage_yield(
    survey: DataFrame,
    exports: Sequence[tuple[str, str, str]] = rules.SURVEY_EXPORTS,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
) -> DataFrame:
    """Area and yield exports joined on (year, state, crop): every pairing of a key's rows.

    Each side holds both crops and is read once, since crop is part of the key.
    The year filter is on the join key, so Catalyst applies it to both sides.
    """
    area = survey_metric_rows(survey, "area", exports, year_min, year_max)
    yields = survey_metric_rows(survey, "yield", exports, year_min, year_max)
    joined = area.join(yields, list(rules.KEY), "inner")
    return joined.select(*ACREAGE_YIELD_COLUMNS)


# --- erosion --------------------------------------------------------------------------

def erosion_cells(files: DataFrame, what: str = "erosion export", skip_incomplete: bool = False) -> DataFrame:
    """The erosion columns of every given landing file, matched by header name.

    Fails naming the missing columns when a file lacks one of them, or skips that file.
    """
    records = landing.file_records(
        files, required=rules.EROSION_REQUIRED, what=what, skip_incomplete=skip_incomplete
    )
    return landing.wide_cells(records, rules.EROSION_REQUIRED)


def _has_all(column: str, words: Sequence[str]) -> Column:
    text = F.lower(strip_ws(column))
    out = F.lit(True)
    for w in words:
        out = out & text.contains(w)
    return out


def is_erosion_rate() -> Column:
    """Whether an erosion row is a sheet-and-rill total erosion rate, by keywords.

    Each of the three label columns must hold all of its keywords, lower-cased; a
    NULL label fails the test.
    """
    return (
        _has_all("Erosion Type", rules.EROSION_TYPE_KEYWORDS)
        & _has_all("Estimate Type", rules.ESTIMATE_TYPE_KEYWORDS)
        & _has_all("Rate Category", rules.RATE_CATEGORY_KEYWORDS)
    )


def is_listed_state(state: Column, states=rules.US_STATES) -> Column:
    """Whether the (already stripped) area is one of the state names, case-sensitively."""
    return state.isin(list(states))


def clean_erosion(
    cells: DataFrame,
    states=rules.US_STATES,
    year_min: int = rules.YEAR_MIN,
    year_max: int = rules.YEAR_MAX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """State sheet-and-rill total erosion rates per year from erosion text cells.

    Areas are only stripped, so ``IOWA`` is not a state here. The year range test uses
    the untruncated number; the year is truncated afterwards. Estimates are parsed
    strictly, so ``1,234.5`` is missing. As in the pesticide ingest, texts are trimmed,
    then parsed, then unpacked by a one-element generator, so the filter tests plain
    columns and never repeats the parsing.
    """
    texts = cells.select(
        *keep,
        strip_ws("Area").alias("state"),
        without_point_zero(strip_ws("Year")).alias("year_text"),
        strip_ws("Estimate").alias("estimate_text"),
        is_erosion_rate().alias("is_rate"),
    )
    parsed = texts.select(*keep, F.inline(F.array(F.struct(
        F.col("state"),
        parse_grammar(F.col("year_text")).alias("year_number"),
        parse_grammar(F.col("estimate_text")).alias("erosion_sheet_rill_ton_acre_yr"),
        F.col("is_rate"),
    ))))
    kept = parsed.where(
        is_listed_state(F.col("state"), states)
        & F.col("year_number").between(year_min, year_max)
        & F.col("is_rate")
        & F.col("erosion_sheet_rill_ton_acre_yr").isNotNull()
    )
    return kept.select(
        *keep,
        truncate_to_int(F.col("year_number")).alias("year"),
        "state",
        "erosion_sheet_rill_ton_acre_yr",
    )


def ingest_erosion(files: DataFrame, path: str = rules.EROSION_FILE) -> DataFrame:
    """The erosion export's state sheet-and-rill rates, sorted by year then state."""
    export = files.where(F.col("path") == path)
    return clean_erosion(erosion_cells(export)).orderBy("year", "state")


def erosion_state_labels(cells: DataFrame, states=rules.US_STATES) -> DataFrame:
    """Each distinct raw erosion area with its stripped form and whether it is a state.

    Areas are only stripped, never re-cased, so ``IOWA`` and ``Puerto Rico`` are not kept.
    """
    areas = cells.select(F.col("Area").alias("area")).distinct()
    stripped = areas.select("area", strip_ws("area").alias("state"))
    return stripped.select(
        "area", "state", F.coalesce(is_listed_state(F.col("state"), states), F.lit(False)).alias("kept")
    )


def erosion_rate_labels(cells: DataFrame) -> DataFrame:
    """Each distinct (erosion type, estimate type, rate category) and whether it is a total rate."""
    labels = cells.select("Erosion Type", "Estimate Type", "Rate Category").distinct()
    return labels.select(
        F.col("Erosion Type").alias("erosion_type"),
        F.col("Estimate Type").alias("estimate_type"),
        F.col("Rate Category").alias("rate_category"),
        F.coalesce(is_erosion_rate(), F.lit(False)).alias("kept"),
    )
