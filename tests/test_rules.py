"""Edge cases of the panel rules on small rows built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelspark.plans.analysis import drop_empty_series
from panelspark.plans.ingest import ingest_adoption, ingest_pesticides, pesticide_totals
from panelspark.plans.panel import build_panel, collapsed_panel
from tests.fixtures import adoption_frame, pesticide_frame


def test_series_drop_crops_with_no_or_only_zero_values(spark):
    trend = spark.createDataFrame(
        [(2001, "corn", 0.0), (2002, "corn", 4.0), (2001, "soybeans", None), (2002, "soybeans", None),
         (2001, "wheat", 0.0), (2002, "wheat", 0.0)],
        "year int, crop string, ir_pct double",
    )
    got = sorted(tuple(r) for r in drop_empty_series(trend).collect())
    assert got == [("corn", 2001, 0.0), ("corn", 2002, 4.0)]


def test_trait_columns_exist_without_ir_rows(spark):
    rows = adoption_frame(spark, [("Herbicide-tolerant only", "U.S.", "2005", "40", "Corn")])
    out = ingest_adoption(rows)
    assert out.columns == ["year", "crop", "ht_pct", "ir_pct"]
    assert [tuple(r) for r in out.collect()] == [(2005, "corn", 40.0, None)]


def test_pesticide_rows_keep_null_compounds_and_drop_blank_states(spark):
    rows = [
        ("IOWA", None, "2002", "kg", "5", None, None),
        (None, "A", "2002", "kg", "6", None, None),
        ("   ", "A", "2002", "kg", "7", None, None),
        (" ", "A", "2002", "kg", "8", None, None),
        ("NA", "A", "2002", "kg", "9", None, None),
        ("Iowa", "NA", "2002", "n/a", "10", None, None),
    ]
    got = sorted((tuple(r) for r in ingest_pesticides(pesticide_frame(spark, rows)).collect()),
                 key=lambda r: r[4])
    assert got == [(2002, "Iowa", None, "kg", 5.0, "corn"), (2002, "Iowa", None, None, 10.0, "corn")]


def test_year_range_is_inclusive(spark):
    rows = [("IOWA", "A", y, "kg", "1", None, None) for y in ("1999", "2000", "2019", "2020")]
    got = sorted(r["year"] for r in ingest_pesticides(pesticide_frame(spark, rows)).collect())
    assert got == [2000, 2019]


def test_zero_hectares_give_null_intensity(spark):
    ay = spark.createDataFrame(
        [(2002, "Iowa", "corn", 0.0, 0.0, 150.0, 370.0), (2002, "Iowa", "corn", 100.0, 40.0, 150.0, 370.0)],
        "year int, state string, crop string, acres_harvested double, hectares double, "
        "yield_bu_per_acre double, yield_bu_per_ha double",
    )
    adoption = spark.createDataFrame([], "year int, crop string, ht_pct double, ir_pct double")
    erosion = spark.createDataFrame([], "year int, state string, erosion_sheet_rill_ton_acre_yr double")
    totals = pesticide_totals(spark.createDataFrame(
        [(2002, "Iowa", "corn", 80.0)], "year int, state string, crop string, pesticide_kg double"
    ))
    panel = build_panel(ay, adoption, erosion, totals)
    assert sorted((r["hectares"], r["pesticide_kg_per_ha"]) for r in panel.collect()) == [(0.0, None), (40.0, 2.0)]
    area = ay.drop("yield_bu_per_acre", "yield_bu_per_ha")
    row = collapsed_panel(area, ay.drop("acres_harvested", "hectares").limit(1), adoption, erosion, totals).first()
    assert row["pesticide_kg_per_ha"] == 2.0 and row["hectares"] == 20.0
    assert row["ht_pct"] is None and row["erosion_sheet_rill_ton_acre_yr"] is None
    assert panel.where(F.isnan("pesticide_kg_per_ha")).count() == 0
