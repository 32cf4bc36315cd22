"""The hand-worked example, from raw rows to the collapsed panel."""

from __future__ import annotations

import pytest

from panelspark import rules
from panelspark.plans import jobs
from panelspark.plans.panel import collapse_mean
from tests.fixtures import golden_tables

EXPECTED = {
    (2002, "Iowa", "corn"): dict(
        acres_harvested=2000, hectares=809.371284, yield_bu_per_acre=160, yield_bu_per_ha=395.368610,
        ht_pct=15, ir_pct=30, erosion_sheet_rill_ton_acre_yr=5, pesticide_kg_total=900,
        pesticide_kg_per_ha=1.482632, ht_hectares_est=121.405693, ir_hectares_est=242.811385,
    ),
    (2002, "Iowa", "soybeans"): dict(
        acres_harvested=2000, hectares=809.371284, yield_bu_per_acre=50, yield_bu_per_ha=123.552691,
        ht_pct=75, ir_pct=None, erosion_sheet_rill_ton_acre_yr=5, pesticide_kg_total=100,
        pesticide_kg_per_ha=0.123553, ht_hectares_est=607.028463, ir_hectares_est=None,
    ),
    (2003, "North Dakota", "corn"): dict(
        acres_harvested=500, hectares=202.342821, yield_bu_per_acre=100, yield_bu_per_ha=247.105381,
        ht_pct=None, ir_pct=None, erosion_sheet_rill_ton_acre_yr=None, pesticide_kg_total=None,
        pesticide_kg_per_ha=None, ht_hectares_est=None, ir_hectares_est=None,
    ),
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _check(rows):
    got = {(r["year"], r["state"], r["crop"]): r.asDict() for r in rows}
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        for col, value in want.items():
            actual = got[key][col]
            if value is None:
                assert actual is None, (key, col)
            else:
                assert actual == pytest.approx(value, abs=5e-7), (key, col)


def test_staged_row_counts(spark, golden):
    counts = {r["table_name"]: r["row_count"] for r in jobs.ingest_all(spark, golden).collect()}
    assert counts == {"gmo_adoption": 2, "pesticides_le": 3, "acreage_yield": 6, "erosion": 1}


def test_collapsed_panel_values(spark, golden):
    df = jobs.build_collapsed_panel(spark, golden)
    assert tuple(df.columns) == rules.KEY + rules.PANEL_MEASURES
    _check(df.collect())


def test_panel_keeps_duplicates_and_collapse_agrees(spark, golden):
    panel = jobs.build_panel(spark, golden)
    assert panel.count() == 6
    checks = {r["check"]: r["value"] for r in jobs.sanity_report(spark, golden).collect()}
    assert checks["rows_before"] == 6 and checks["duplicates_before"] == 3
    assert checks["rows_after"] == 3 and checks["duplicates_after"] == 0
    assert checks["null_year"] == checks["null_state"] == checks["null_crop"] == 0
    assert checks["columns_before"] == checks["columns_after"] == 14
    _check(collapse_mean(panel).collect())


def test_intensity_is_a_mean_of_ratios(spark, golden):
    rows = {(r["year"], r["crop"]): r["pesticide_kg_per_ha"]
            for r in jobs.pesticide_intensity_trend(spark, golden).collect()}
    # 1.111974 would be a ratio of means.
    assert rows[(2002, "corn")] == pytest.approx(1.482632, abs=5e-7)
    assert rows[(2003, "corn")] is None
