"""Jobs fail early and name what is missing when an export lacks what they need."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from panelspark.operators.reshape import NoCropColumnsError
from panelspark.plans.ingest import ingest_acreage_yield, ingest_adoption, ingest_pesticides, standardize_survey
from panelspark.sources.release import preferred_release_rows
from panelspark.sources.tables import MissingColumnsError
from tests.fixtures import adoption_frame, pesticide_frame, survey_frame


def test_missing_pesticide_columns_are_named(spark):
    df = pesticide_frame(spark, [("IOWA", "A", "2002", "kg", "1", "2", "3")]).drop("units", "compound")
    with pytest.raises(MissingColumnsError, match=r"\['Compound', 'Units'\]"):
        ingest_pesticides(df)


def test_a_table_without_crop_columns_fails(spark):
    df = spark.createDataFrame([("19", "IOWA", "A", "2002", "kg")],
                               "state_fips_code string, state string, compound string, year string, units string")
    with pytest.raises(NoCropColumnsError):
        ingest_pesticides(df)


def test_missing_adoption_column_is_named(spark):
    df = adoption_frame(spark, [("Herbicide-tolerant only", "U.S.", "2002", "10", "Corn")]).drop("table_name")
    with pytest.raises(MissingColumnsError, match="Table"):
        ingest_adoption(df)


def test_no_release_file_fails_when_run(spark):
    df = adoption_frame(spark, [("Herbicide-tolerant only", "U.S.", "2002", "10", "Corn")],
                        release="other-file.csv")
    with pytest.raises((PySparkException, Py4JJavaError), match="no adoption release file"):
        preferred_release_rows(df).collect()


def test_release_choice(spark):
    def names(*years):
        frames = [adoption_frame(spark, [("x", "U.S.", "2002", "1", "Corn")],
                                 release=f"biotech-crops-all-tables-{y}.csv") for y in years]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return {r["file_name"] for r in preferred_release_rows(out).collect()}

    assert names(2023, 2024, 2025) == {"biotech-crops-all-tables-2024.csv"}
    assert names(2022, 2023) == {"biotech-crops-all-tables-2023.csv"}


def test_survey_aliases_and_metric(spark):
    df = survey_frame(spark, [("corn_area_state_2000_2019.csv", "2002", "IOWA", "1,000")])
    renamed = df.withColumnRenamed("year", "YEAR").withColumnRenamed("state", "State Name").withColumnRenamed("value", "VALUE")
    rows = standardize_survey(renamed, "corn", "area").collect()
    assert [(r["year"], r["state"], r["acres_harvested"]) for r in rows] == [(2002, "Iowa", 1000.0)]
    with pytest.raises(MissingColumnsError, match=r"\['State'\]"):
        ingest_acreage_yield(df.drop("state"))
    with pytest.raises(ValueError, match="metric"):
        standardize_survey(df, "corn", "production")
