"""Entry points: one function per job, each taking (spark, source_dir) and returning a DataFrame.

``source_dir`` is the folder of raw tables (see ``panelspark.sources.tables``). Jobs
that stage tables, write exports or keep stream state use a folder derived from the
session's shared checkpoint folder and the source folder, so runs over different
sources never share staged tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions import (
    clean_state,
    coerce_number,
    coerce_year as parse_year,
    crop_from_keywords,
    erosion_year,
    is_national,
    normalize_label,
    parse_reported_number,
    trait_bucket,
)
from panelspark.operators import quality
from panelspark.operators.reshape import crop_columns
from panelspark.plans import (
    analysis,
    audit,
    coverage,
    effects,
    ingest,
    panel,
    pesticide_changes,
    pipeline,
    reports,
    revisions,
    robustness,
)
from panelspark.sources import landing
from panelspark.sources.concurrent import run_together
from panelspark.sources.release import preferred_release_rows, release_files
from panelspark.sources.staging import StagedTables
from panelspark.sources.tables import LANDING_TABLE, PESTICIDE_TABLE, RawTables, arrival_glob, missing_files, require_files
from panelspark.sources.workspace import work_dir
from panelspark.streaming.landing_erosion import run_landing_erosion_stream
from panelspark.streaming.pesticide_totals import run_pesticide_totals_stream


# Files of a backlog that a stream takes at a time, so that a stopped run loses one batch at most.
FILES_PER_BATCH = 64


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def _distinct_crop_cells(pesticides: DataFrame) -> DataFrame:
    cells = pesticides.select(
        F.explode(F.array(*[F.col(c) for c in crop_columns(pesticides)])).alias("raw")
    )
    return cells.distinct()


# --- cleaning rules over the raw tables -------------------------------------------------

def unpivot_crops(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide pesticide table melted to (state, compound, year, units, crop_raw, value_raw)."""
    return ingest.unpivot_crops(_raw(spark, source_dir).pesticides())


def normalize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw compound label with its white-space-stripped form."""
    raw = _raw(spark, source_dir).pesticides().select(F.col("compound").alias("raw")).distinct()
    return raw.select("raw", normalize_label("raw").alias("compound"))


def clean_state_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw state spelling of the pesticide and survey tables, cleaned."""
    t = _raw(spark, source_dir)
    raw = (
        t.pesticides().select(F.col("state").alias("raw"))
        .unionByName(t.survey().select(F.col("state").alias("raw")))
        .distinct()
    )
    return raw.select("raw", clean_state("raw").alias("state"))


def parse_reported_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct crop cell text parsed as a reported number."""
    cells = _distinct_crop_cells(_raw(spark, source_dir).pesticides())
    return cells.select("raw", parse_reported_number("raw").alias("value"))


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct crop cell text parsed strictly (no comma removal, no codes)."""
    cells = _distinct_crop_cells(_raw(spark, source_dir).pesticides())
    return cells.select("raw", coerce_number("raw").alias("value"))


def coerce_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw year text with the strict and the erosion year rule."""
    t = _raw(spark, source_dir)
    raw = (
        t.pesticides().select(F.col("year").alias("raw"))
        .unionByName(t.survey().select(F.col("year").alias("raw")))
        .unionByName(t.adoption().select(F.col("year").alias("raw")))
        .distinct()
    )
    return raw.select(
        "raw", parse_year("raw").alias("year"), erosion_year("raw").alias("erosion_year")
    )


def classify_crop_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (table_name, attribute) pair with its keyword crop."""
    pairs = _raw(spark, source_dir).adoption().select("table_name", "attribute").distinct()
    return pairs.select(
        "table_name", "attribute", crop_from_keywords("table_name", "attribute").alias("crop")
    )


def classify_trait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct adoption attribute with its trait bucket."""
    attrs = _raw(spark, source_dir).adoption().select("attribute").distinct()
    return attrs.select("attribute", trait_bucket("attribute").alias("bucket"))


def map_crop_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each crop column of the pesticide table with the panel crop it maps to."""
    mapped = ingest.crop_column_map(_raw(spark, source_dir).pesticides())
    # The column list is schema metadata, so one generated row carries it.
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(crop).cast("string").alias("crop"))
        for c, crop in mapped
    ])
    return spark.range(1).select(F.inline(rows))


def filter_national_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct adoption state label and whether it denotes the national total."""
    states = _raw(spark, source_dir).adoption().select("state").distinct()
    return states.select("state", is_national("state").alias("national"))


def _ingested(spark: SparkSession, source_dir: str, name: str, job: str = "ingested") -> StagedTables:
    return StagedTables(spark, f"{work_dir(spark, job, source_dir)}/{name}", [name])


def _kept(spark: SparkSession, source_dir: str, name: str, table: DataFrame, job: str = "ingested") -> DataFrame:
    """Store a job's table under its name and return it as stored; earlier ones stay for their readers."""
    build = _ingested(spark, source_dir, name, job).write_all({name: table})
    return spark.read.schema(table.schema).parquet(build.paths[name])


def ingested_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` (``gmo_adoption``, ``pesticides_le``, ...) as its own ingest last stored it."""
    build = _ingested(spark, source_dir, name).committed()
    if build is None:
        raise FileNotFoundError(f"{name} has not been ingested from {source_dir}")
    return build.read(spark)[name]


# --- ingests ------------------------------------------------------------------------------

def scan_preferred_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the chosen adoption release file."""
    return preferred_release_rows(_raw(spark, source_dir).adoption())


def ingest_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """National HT and IR shares per (year, crop) from the chosen release."""
    rows = preferred_release_rows(_raw(spark, source_dir).adoption())
    return _kept(spark, source_dir, "gmo_adoption", ingest.ingest_adoption(rows))


def ingest_pesticides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed pesticide use per state, compound, year and panel crop."""
    rows = ingest.ingest_pesticides(_raw(spark, source_dir).pesticides())
    return _kept(spark, source_dir, "pesticides_le", rows)


def pesticide_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pesticide use summed over compounds per (year, state, crop)."""
    return ingest.pesticide_totals(ingest.ingest_pesticides(_raw(spark, source_dir).pesticides()))


def standardize_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corn yield export standardized to typed rows with yield per hectare."""
    return ingest.standardize_survey(
        _raw(spark, source_dir).survey(), "corn", "yield",
        file_name="corn_yield_state_2000_2019.csv",
    )


def ingest_acreage_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area and yield exports joined into one acreage and yield table."""
    survey = _raw(spark, source_dir).survey()
    require_files(survey, "file_name", [name for name, _, _ in rules.SURVEY_EXPORTS])
    return _kept(spark, source_dir, "acreage_yield", ingest.ingest_acreage_yield(survey))


def pesticide_intensity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean pesticide use per hectare by (year, crop), straight from the raw exports."""
    t = _raw(spark, source_dir)
    totals = ingest.pesticide_totals(ingest.ingest_pesticides(t.pesticides()))
    survey = t.survey()
    per_key = panel.pesticide_intensity_from_surveys(
        ingest.survey_metric_rows(survey, "area"), ingest.survey_metric_rows(survey, "yield"), totals
    )
    return analysis.intensity_trend(per_key)


# --- raw table checks -----------------------------------------------------------------

def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the four raw tables."""
    t = _raw(spark, source_dir)
    return quality.shapes([
        ("adoption_rows", t.adoption()), ("survey_rows", t.survey()),
        ("pesticide_rows", t.pesticides()), ("export_files", t.landing()),
    ])


def key_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the pesticide table's raw key columns."""
    return quality.null_counts(_raw(spark, source_dir).pesticides(), ["state", "compound", "year"])


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pesticide rows repeating a raw (state, compound, year) key, and whole-row repeats."""
    return quality.duplicate_counts(
        _raw(spark, source_dir).pesticides(), ["state", "compound", "year"]
    )


# --- landing folder -------------------------------------------------------------------

def _landing(spark: SparkSession, source_dir: str, prefix: str) -> DataFrame:
    return landing.under(_raw(spark, source_dir).landing(), prefix)


def scan_mixed_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: the encoding decided from its bytes and its decoded header line."""
    described = landing.describe_files(_landing(spark, source_dir, rules.LANDING_PREFIX))
    return described.select("path", "encoding", "header")


def scan_mixed_delimiter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: the field separator decided from its header and the column names."""
    described = landing.describe_files(_landing(spark, source_dir, rules.LANDING_PREFIX))
    return described.select("path", "delimiter", "columns")


def scan_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comma-separated survey files as (path, record, field, value) text cells."""
    files = _landing(spark, source_dir, rules.SURVEY_PREFIX)
    return landing.long_cells(landing.file_records(files, delimiter=",", encoding_of=landing.survey_encoding))


def scan_landing_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every erosion file, whatever its encoding or layout, as header-named text cells."""
    files = _landing(spark, source_dir, rules.EROSION_PREFIX)
    return landing.long_cells(landing.file_records(files))


def validate_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: whether its header has the required columns, and which are missing."""
    return landing.validate_files(_landing(spark, source_dir, rules.LANDING_PREFIX))


def resolve_column_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per survey file: the header names holding the year, the state and the value."""
    described = landing.describe_files(_landing(spark, source_dir, rules.SURVEY_PREFIX))
    cols = F.col("columns")
    return described.select(
        "path",
        landing.first_alias(cols, rules.YEAR_ALIASES).alias("year_column"),
        landing.first_alias(cols, rules.STATE_ALIASES).alias("state_column"),
        landing.first_alias(cols, rules.VALUE_ALIASES).alias("value_column"),
    )


def ingest_erosion(spark: SparkSession, source_dir: str) -> DataFrame:
    """State sheet-and-rill erosion rates per year from the erosion export."""
    files = _raw(spark, source_dir).landing()
    require_files(files, "path", [rules.EROSION_FILE])
    return _kept(spark, source_dir, "erosion", ingest.ingest_erosion(files))


def filter_state_allowlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct area label of the erosion files and whether the state allowlist keeps it."""
    files = _landing(spark, source_dir, rules.EROSION_PREFIX)
    return ingest.erosion_state_labels(ingest.erosion_cells(files, skip_incomplete=True))


def filter_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct label triple of the erosion files and whether the rate keywords keep it."""
    files = _landing(spark, source_dir, rules.EROSION_PREFIX)
    return ingest.erosion_rate_labels(ingest.erosion_cells(files, skip_incomplete=True))


# --- staged tables, panels and analyses -------------------------------------------------

def _staging_dir(spark: SparkSession, source_dir: str) -> str:
    return work_dir(spark, "staged", source_dir)


def _tables_dir(spark: SparkSession, source_dir: str) -> str:
    return work_dir(spark, "tables", source_dir)


def _inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return pipeline.staged_inputs(_raw(spark, source_dir), _staging_dir(spark, source_dir))


def _collapsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.collapsed_from_staged(_inputs(spark, source_dir))


def _trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.trend_by_crop(_collapsed(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows of the collapsed panel in (year, state, crop) order."""
    return analysis.preview_rows(_collapsed(spark, source_dir))


def ingest_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run and store the four ingests as staged tables: (table_name, row_count)."""
    return pipeline.ingest_all(_raw(spark, source_dir), _staging_dir(spark, source_dir))


def reuse_staged_tables(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """Reuse the staged tables when all four are complete, else, or to ``refresh``, rebuild all four."""
    return pipeline.reuse_staged_tables(_raw(spark, source_dir), _staging_dir(spark, source_dir), refresh)


def build_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The uncollapsed panel from the staged tables, stored as table ``panel``."""
    df = pipeline.panel_from_staged(_inputs(spark, source_dir))
    return pipeline.store(spark, df, f"{_tables_dir(spark, source_dir)}/panel")


def build_collapsed_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (year, state, crop), stored as table ``panel_collapsed``."""
    df = _collapsed(spark, source_dir)
    return pipeline.store(spark, df, f"{_tables_dir(spark, source_dir)}/panel_collapsed")


def sanity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, NULL keys and duplicate keys of the panel before and after the collapse."""
    inputs = _inputs(spark, source_dir)
    before = pipeline.panel_from_staged(inputs)
    after = pipeline.collapsed_from_staged(inputs)
    return quality.sanity_checks(before, after, rules.KEY)


def trend_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trend table, stored with the erosion tables and the correlation report.

    The collapsed panel is stored first, so the four analysis tables read it once
    each instead of recomputing it from the staged tables.
    """
    folder = work_dir(spark, "analysis", source_dir)
    collapsed = pipeline.store(
        spark, _collapsed(spark, source_dir), f"{_tables_dir(spark, source_dir)}/panel_collapsed"
    )
    return pipeline.store_analysis(spark, collapsed, folder)["trend"]


def erosion_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean erosion per survey year over the collapsed panel."""
    return analysis.erosion_by_year(_collapsed(spark, source_dir))


def corn_survey_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean corn IR adoption and mean erosion per erosion survey year."""
    return analysis.corn_survey_trajectory(_collapsed(spark, source_dir))


def distinct_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crops present in the collapsed panel, sorted."""
    return analysis.distinct_segments(_collapsed(spark, source_dir))


def drop_empty_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The IR adoption series per crop without empty or all-zero crops."""
    return analysis.drop_empty_series(_trend(spark, source_dir))


def correlation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine Pearson tests of adoption against erosion, intensity and yield."""
    return analysis.correlation_report(_collapsed(spark, source_dir))


def trend_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """HT adoption, pesticide intensity and yield per crop and year, in long form."""
    return analysis.trend_series(_trend(spark, source_dir))


def adoption_intensity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One (HT adoption, pesticide intensity) point per crop and year."""
    return analysis.adoption_intensity_pairs(_trend(spark, source_dir))


def sink_csv(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export the staged tables and both panels as CSV folders: (table_name, row_count).

    They go to ``folder``, by default one below the session's checkpoint folder.
    """
    inputs = _inputs(spark, source_dir)
    return pipeline.export_all(
        spark, inputs, pipeline.panel_from_staged(inputs), pipeline.collapsed_from_staged(inputs),
        folder or work_dir(spark, "exports", source_dir),
    )


# --- incremental jobs -----------------------------------------------------------------

def pesticide_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pesticide totals kept up to date as pesticide rows arrive; resumes after a restart."""
    folder = work_dir(spark, "pesticide_totals_stream", source_dir)
    return run_pesticide_totals_stream(
        spark, arrival_glob(source_dir, PESTICIDE_TABLE), f"{folder}/totals", f"{folder}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )


def landing_erosion_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erosion rows of landing files ingested as they arrive, failing files quarantined."""
    folder = work_dir(spark, "landing_erosion_stream", source_dir)
    return run_landing_erosion_stream(
        spark, arrival_glob(source_dir, LANDING_TABLE), f"{folder}/tables", f"{folder}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )


def adoption_release_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption shares of all releases merged in name order; each key keeps its latest release."""
    merged = revisions.latest_releases(_raw(spark, source_dir).adoption())
    return _kept(spark, source_dir, "gmo_adoption", merged, job="adoption_releases")


# --- revisions between sources ------------------------------------------------------------

def adoption_release_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (year, crop, release): shares and the change from the previous release."""
    return revisions.adoption_release_revisions(_raw(spark, source_dir).adoption())


def erosion_release_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (year, state): how far the landing erosion files disagree on the rate."""
    return revisions.erosion_release_spread(_raw(spark, source_dir).landing())


def state_intensity_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five states with the highest pesticide use per hectare for each crop and year."""
    return reports.state_intensity_ranking(_collapsed(spark, source_dir))


def compound_units_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per compound and unit: the rows and amounts the pesticide totals add up unconverted."""
    return reports.compound_units_report(_inputs(spark, source_dir)["pesticides_le"])


def survey_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per survey export and key: the census, forecast and repeated rows the acreage join pairs."""
    return reports.survey_repeat_report(_raw(spark, source_dir).survey())


# --- audits and effects -------------------------------------------------------------------

def source_record_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ingest, source and outcome: the raw records kept or rejected; rejected ones are stored.

    Fails naming every source file that is absent.
    """
    t = _raw(spark, source_dir)
    release = [] if release_files(t.adoption()).head(1) else [rules.PREFERRED_RELEASE]
    absent = release + missing_files(t.survey(), "file_name", [name for name, _, _ in rules.SURVEY_EXPORTS])
    absent += missing_files(t.landing(), "path", [rules.EROSION_FILE])
    if absent:
        raise FileNotFoundError(f"input files missing: {absent}")
    records = audit.judged_records(preferred_release_rows(t.adoption()), t.pesticides(), t.survey(), t.landing())
    _kept(spark, source_dir, "rejected_records", records.where("outcome != 'kept'"))
    return audit.outcome_counts(records)


def ingest_survey_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed year, state and value rows of every survey file; incomplete files are quarantined."""
    files = _landing(spark, source_dir, rules.SURVEY_PREFIX)
    quarantined = _kept(spark, source_dir, "survey_quarantine", audit.incomplete_survey_files(files))
    return audit.survey_file_rows(files.join(quarantined, "path", "left_anti"))


def panel_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, state and crop: the sources that cover it, and its pesticide use."""
    t = _raw(spark, source_dir)
    require_files(t.survey(), "file_name", [name for name, _, _ in rules.SURVEY_EXPORTS])
    require_files(t.landing(), "path", [rules.EROSION_FILE])
    return coverage.coverage(
        ingest.survey_metric_rows(t.survey(), "area"),
        ingest.survey_metric_rows(t.survey(), "yield"),
        ingest.pesticide_totals(ingest.ingest_pesticides(t.pesticides())),
        ingest.ingest_adoption(preferred_release_rows(t.adoption())),
        ingest.ingest_erosion(t.landing()),
    )


def panel_latest_erosion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key of the collapsed panel with the latest erosion survey known by its year."""
    inputs = _inputs(spark, source_dir)
    return coverage.latest_erosion(pipeline.collapsed_from_staged(inputs), inputs["erosion"])


def pesticide_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pesticide figures delivered more than once, and how far their values disagree."""
    return coverage.restatements(ingest.ingest_pesticides(_raw(spark, source_dir).pesticides()))


def adoption_effects_within_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effects of trait adoption on erosion, pesticide intensity and yield within states."""
    return analysis.adoption_effects_within_states(_collapsed(spark, source_dir))


def compound_adoption_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each compound's yearly use with the adoption of each trait of its crop."""
    t = _raw(spark, source_dir)
    return effects.compound_response(
        ingest.ingest_pesticides(t.pesticides()), ingest.ingest_adoption(preferred_release_rows(t.adoption()))
    )


def state_adoption_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effects of a state's own trait adoption, net of state differences and of common years."""
    release = preferred_release_rows(_raw(spark, source_dir).adoption())
    return analysis.state_adoption_effects(_collapsed(spark, source_dir), ingest.ingest_adoption(release, by_state=True))


def correlation_robustness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine adoption tests again, with known faults of the inputs mended.

    The variants are independent and small, so they run side by side.
    """
    t = _raw(spark, source_dir)
    totals = _kept(spark, source_dir, "totals_by_variant", robustness.pesticide_totals(t.pesticides()))
    erosion = _inputs(spark, source_dir)["erosion"]
    reports = robustness.variant_reports(t.adoption(), t.survey(), erosion, totals)
    folder = work_dir(spark, "robustness", source_dir)
    stored = run_together({
        name: (lambda n=name, df=df: pipeline.store(spark, df, f"{folder}/{n}")) for name, df in reports.items()
    })
    return reduce(DataFrame.union, stored.values())


# --- changes in pesticide use ---------------------------------------------------------------

def suspect_pesticide_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pesticide figures ten times above or below those of the years around them."""
    return pesticide_changes.suspect_figures(ingest.ingest_pesticides(_raw(spark, source_dir).pesticides()))


def intensity_change_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's change in pesticide use per hectare, by states' own use and by moved acreage."""
    t = _raw(spark, source_dir)
    return pesticide_changes.intensity_changes(
        ingest.survey_metric_rows(t.survey(), "area"), ingest.survey_metric_rows(t.survey(), "yield"),
        ingest.pesticide_totals(ingest.ingest_pesticides(t.pesticides())),
    )


def pesticide_use_against_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pesticide use on the panel crops against its trend on crops without trait adoption."""
    return pesticide_changes.use_against_controls(_raw(spark, source_dir).pesticides())
