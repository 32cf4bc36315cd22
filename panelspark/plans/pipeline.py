"""The stored end-to-end run: staged tables, both panels, the analysis tables and exports.

Every function takes the folders it writes as arguments. Writing a table and
reading it back cuts the lineage, so later jobs start from the stored Parquet and
a lost executor only recomputes from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans import analysis, ingest, panel
from panelspark.sources.concurrent import run_together
from panelspark.sources.delimited import export_tables
from panelspark.sources.release import preferred_release_rows
from panelspark.sources.staging import STAGED_TABLES, StagedTables, ensure_staged, staged_build
from panelspark.sources.tables import RawTables


def staged_frames(raw: RawTables) -> dict[str, DataFrame]:
    """The four ingests and the two sides of the acreage join, as lazy DataFrames by staged name."""
    survey = raw.survey()
    return {
        "gmo_adoption": ingest.ingest_adoption(preferred_release_rows(raw.adoption())),
        "pesticides_le": ingest.ingest_pesticides(raw.pesticides()),
        "acreage_yield": ingest.ingest_acreage_yield(survey),
        "erosion": ingest.ingest_erosion(raw.landing()),
        "survey_area": ingest.survey_metric_rows(survey, "area"),
        "survey_yield": ingest.survey_metric_rows(survey, "yield"),
    }


def ingest_all(raw: RawTables, staging_dir: str) -> DataFrame:
    """Run the four ingests and store them, replacing earlier ones: (table_name, row_count)."""
    staged = StagedTables(raw.spark, staging_dir)
    counts = staged.write_all(staged_frames(raw)).counts
    rows = [(t, int(counts[t])) for t in STAGED_TABLES]
    return raw.spark.createDataFrame(rows, "table_name string, row_count bigint")


def reuse_staged_tables(raw: RawTables, staging_dir: str, refresh: bool = False) -> DataFrame:
    """Reuse complete staged tables, or rebuild all four: (table_name, rebuilt, row_count)."""
    staged = StagedTables(raw.spark, staging_dir)
    return ensure_staged(staged, lambda: staged_frames(raw), refresh=refresh)


def staged_inputs(raw: RawTables, staging_dir: str) -> dict[str, DataFrame]:
    """The staged tables as stored, building them first when any is absent."""
    build, _ = staged_build(StagedTables(raw.spark, staging_dir), lambda: staged_frames(raw))
    return build.read(raw.spark)


def _joined_parts(inputs: Mapping[str, DataFrame]) -> tuple[DataFrame, ...]:
    return inputs["gmo_adoption"], inputs["erosion"], ingest.pesticide_totals(inputs["pesticides_le"])


def panel_from_staged(inputs: Mapping[str, DataFrame]) -> DataFrame:
    return panel.build_panel(inputs["acreage_yield"], *_joined_parts(inputs))


def collapsed_from_staged(inputs: Mapping[str, DataFrame]) -> DataFrame:
    return panel.collapsed_panel(inputs["survey_area"], inputs["survey_yield"], *_joined_parts(inputs))


def store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store the frame as Parquet in a new folder below ``path`` and return the stored table.

    Earlier runs' folders stay, so frames that read them keep working.
    """
    run = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(run)
    return spark.read.parquet(run)


def store_analysis(spark: SparkSession, collapsed: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the trend table, the two erosion tables and the correlation report, side by side."""
    tables = {
        "trend": analysis.trend_by_crop(collapsed),
        "erosion_by_year": analysis.erosion_by_year(collapsed),
        "corn_survey_trajectory": analysis.corn_survey_trajectory(collapsed),
        "correlation_report": analysis.correlation_report(collapsed),
    }
    out = run_together({
        name: (lambda n=name, df=df: store(spark, df, f"{folder}/{n}")) for name, df in tables.items()
    })
    out["trend"] = out["trend"].orderBy("crop", "year")
    return out


def export_all(
    spark: SparkSession, inputs: Mapping[str, DataFrame], panel_df: DataFrame,
    collapsed: DataFrame, folder: str,
) -> DataFrame:
    """Export the staged tables and both panels as CSV folders: (table_name, row_count)."""
    tables = {t: inputs[t] for t in STAGED_TABLES}
    tables["panel"] = panel_df
    tables["panel_collapsed"] = collapsed
    return export_tables(spark, tables, folder)
