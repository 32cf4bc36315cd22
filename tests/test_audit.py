"""Record outcomes, survey files, coverage, carried erosion, restated figures and adoption effects.

All rows are invented for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.plans import audit, coverage, jobs
from tests.fixtures import golden_tables, landing_frame, write_tables
from tests.helpers import assert_same_rows, spark_rows


def test_every_record_has_one_outcome(spark, scratch):
    root = golden_tables(spark, scratch)
    found = {(r.source, r.outcome): r.records for r in jobs.source_record_audit(spark, root).collect()}
    assert found[("corn_area_state_2000_2019.csv", "kept")] == 3
    assert found[("corn_area_state_2000_2019.csv", "suppressed")] == 1
    assert found[("corn_area_state_2000_2019.csv", "year_range")] == 1
    assert found[("pesticide_rows", "kept")] == 3
    assert found[("pesticide_rows", "suppressed")] == 1
    assert found[("landing/nri/soil_erosion.csv", "label")] == 1
    assert found[("landing/nri/soil_erosion.csv", "state")] == 1
    assert found[("biotech-crops-all-tables-2024.csv", "state")] == 1


def test_absent_sources_are_all_named(spark, scratch):
    root = golden_tables(spark, scratch)
    write_tables(root, export_files=landing_frame(spark, [("landing/nri/other.csv", b"a")]))
    write_tables(root, survey_rows=spark.createDataFrame([("corn_area_state_2000_2019.csv",)], "file_name string"))
    with pytest.raises(FileNotFoundError, match="corn_yield_state.*soy_area.*soil_erosion"):
        jobs.source_record_audit(spark, root)


def test_survey_files_by_header_alias(spark, scratch):
    files = [
        ("landing/nass/a.csv", b'YEAR,State Name,x,Value\n2001,IOWA,,"1,000"\n2001,IOWA,,"1,000"\n2001,,,5\nx,Ohio,,5\n2002,Ohio,,(D)\n'),
        ("landing/nass/b.csv", "value,state,year\n7,new  york,2003\n".encode("utf-16")),
        ("landing/nass/c.csv", b"Year,Place,Value\n2001,Iowa,3\n"),
    ]
    root = write_tables(scratch, export_files=landing_frame(spark, files))
    got = jobs.ingest_survey_files(spark, root).select("path", "year", "state", "value")
    a, b = files[0][0], files[1][0]
    assert_same_rows(spark_rows(got), [(a, 2001, "Iowa", 1000.0)] * 2 + [(b, 2003, "New York", 7.0)])
    quarantined = audit.incomplete_survey_files(landing_frame(spark, files))
    assert spark_rows(quarantined) == [("landing/nass/c.csv", ["State"])]


def test_coverage_flags(spark):
    key = "year int, state string, crop string"
    area = spark.createDataFrame([(2001, "Iowa", "corn")] * 2 + [(2002, "Iowa", "corn")], key)
    yields = spark.createDataFrame([(2001, "Iowa", "corn")], key)
    totals = spark.createDataFrame([(2001, "Ohio", "corn", 4.0)], key + ", pesticide_kg_total double")
    adoption = spark.createDataFrame([(2001, "corn")], "year int, crop string")
    erosion = spark.createDataFrame([(2002, "Iowa")] * 2, "year int, state string")
    assert_same_rows(spark_rows(coverage.coverage(area, yields, totals, adoption, erosion)), [
        (2001, "Iowa", "corn", True, True, False, True, False, True, None),
        (2002, "Iowa", "corn", True, False, False, False, True, False, None),
        (2001, "Ohio", "corn", False, False, True, True, False, False, 4.0),
    ])


def test_erosion_is_carried_forward_only(spark):
    panel = spark.createDataFrame(
        [(y, s, c) for y in (2001, 2002, 2005) for s in ("Iowa", "Ohio") for c in ("corn", "soybeans")],
        "year int, state string, crop string",
    )
    surveys = spark.createDataFrame(
        [(2002, "Iowa", 1.0), (2002, "Iowa", 3.0), (2004, "Iowa", 5.0), (2006, "Ohio", 9.0)],
        f"year int, state string, {coverage.EROSION} double",
    )
    known = {(2002, "Iowa"): (2002, 2.0), (2005, "Iowa"): (2004, 5.0)}
    expected = [(*r, *known.get((r[0], r[1]), (None, None))) for r in spark_rows(panel)]
    assert_same_rows(spark_rows(coverage.latest_erosion(panel, surveys)), expected)


USE = "year int, state string, compound string, units string, pesticide_kg double, crop string"


def test_restated_figures(spark):
    rows = [
        (2001, "Iowa", "A", "kg", 2.0, "corn"), (2001, "Iowa", "A", "lb", 2.0, "corn"), (2001, "Iowa", "A", "kg", 5.0, "corn"),
        (2001, "Iowa", "a", "kg", 2.0, "corn"), (2001, "Iowa", "", "kg", 2.0, "corn"), (2001, "Iowa", "", "kg", 2.0, "corn"),
        (2001, "Iowa", None, "kg", 2.0, "corn"), (2001, "Iowa", None, "kg", 2.0, "corn"),
    ]
    found = coverage.restatements(spark.createDataFrame(rows, USE))
    assert spark_rows(found) == [(2001, "Iowa", "A", "corn", 3, 2, 2.0, 5.0, 9.0)]
