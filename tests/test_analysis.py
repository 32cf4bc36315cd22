"""Correlation tests, quality checks, panel properties and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.operators import quality
from panelspark.plans import analysis, jobs, panel, pipeline, robustness
from panelspark.plans.panel import collapse_mean
from panelspark.sources.tables import RawTables
from tests.fixtures import pesticide_frame
from tests.helpers import assert_same_rows


def test_erosion_tables_of_a_worked_example(spark):
    # Made-up panel rows: two states with erosion in 2002, one of them with both crops, and one row without.
    rows = [
        (2002, "Iowa", "corn", 30.0, 5.0), (2002, "Iowa", "soybeans", 9.0, 5.0), (2002, "Ohio", "corn", 30.0, 2.0),
        (2003, "Iowa", "corn", 40.0, None), (2007, "Ohio", "soybeans", 1.0, 3.0), (2007, "Ohio", "corn", None, 3.0), (1999, "Ohio", "corn", 7.0, 9.0),
    ]
    table = spark.createDataFrame(rows, f"year int, state string, crop string, ir_pct double, {analysis.EROSION} double")
    assert rows_of(analysis.erosion_by_year(table)) == [(2002, 4.0), (2007, 3.0)]
    assert rows_of(analysis.corn_survey_trajectory(table)) == [(2002, 30.0, 3.5), (2007, None, 3.0)]


def dealt_tasks(df):
    """The numbers of tasks that the plan deals rows out to."""
    return [int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())]


def test_tasks_that_group_whole_rows_grow_in_number_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    rows = [(i % 40, None if i % 2 else "a") for i in range(80)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "k int, v string")
    copies = quality.row_copies(df, "n")
    assert {tuple(r) for r in copies.collect()} == {(k, v, rows.count((k, v))) for k, v in rows}
    use = pesticide_frame(spark, [("IOWA", "A", "2002", "kg", str(i), None, None) for i in range(40)])
    totals = robustness.pesticide_totals(use)
    assert totals.first().as_is == sum(range(40))
    assert set(dealt_tasks(copies)) == {9}
    assert set(dealt_tasks(totals)) == {5}


def test_tasks_that_count_duplicates_grow_in_number_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    df = spark.createDataFrame([(i % 30, i % 60) for i in range(90)], "k int, v int")
    counts = quality.duplicate_counts(df, ["k"])
    assert tuple(counts.first()) == (60, 30)
    assert dealt_tasks(counts) == [10, 10]


def test_duplicate_counts_treat_null_keys_as_equal(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, 2, "b")], "k1 int, k2 int, v string")
    row = quality.duplicate_counts(df, ["k1", "k2"]).first()
    assert (row["duplicates"], row["exact_duplicates"]) == (1, 1)


def test_correlation_report_has_nine_named_tests(spark, data_dir):
    rows = jobs.correlation_report(spark, f"{data_dir}/sf0.01").collect()
    assert [r["name"] for r in rows] == [
        f"{a} vs {b}" for a in ("Corn IR", "Corn HT", "Soy HT") for b in ("erosion", "pesticide", "yield")
    ]
    for r in rows:
        assert r["label"].startswith(r["name"] + ": r=")
        if r["r"] is not None:
            assert -1.0 <= r["r"] <= 1.0 and 0.0 <= r["p"] <= 1.0


@pytest.fixture(scope="module")
def inputs(spark, data_dir, tmp_path_factory):
    raw = RawTables(spark, f"{data_dir}/sf0.01")
    return pipeline.staged_inputs(raw, str(tmp_path_factory.mktemp("stage")))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_eager_collapse_equals_collapse_of_the_panel(spark, inputs):
    eager = pipeline.collapsed_from_staged(inputs)
    direct = collapse_mean(pipeline.panel_from_staged(inputs))
    assert eager.columns == direct.columns
    assert_same_rows(rows_of(eager), rows_of(direct))


def test_the_collapsed_panel_never_reads_the_paired_table(spark, inputs):
    files = pipeline.collapsed_from_staged(inputs).inputFiles()
    assert files and not any("/acreage_yield/" in f for f in files)


def test_collapse_is_idempotent_and_keys_are_unique(spark, inputs):
    once = pipeline.collapsed_from_staged(inputs)
    assert once.count() == once.select(*rules.KEY).distinct().count()
    assert_same_rows(rows_of(collapse_mean(once)), rows_of(once))


def test_panel_size_follows_the_key_product(spark, inputs):
    ay = inputs["acreage_yield"]
    erosion = inputs["erosion"].groupBy("year", "state").agg(F.count(F.lit(1)).alias("e"))
    per_key = ay.groupBy(*rules.KEY).agg(F.count(F.lit(1)).alias("ay"))
    expected = per_key.join(erosion, ["year", "state"], "left").select(
        F.sum(F.col("ay") * F.greatest(F.coalesce("e", F.lit(0)), F.lit(1)))
    ).first()[0]
    assert pipeline.panel_from_staged(inputs).count() == expected


def test_results_do_not_depend_on_partitioning(spark, inputs):
    shuffled = {k: v.repartition(7) for k, v in inputs.items()}
    assert_same_rows(
        rows_of(pipeline.collapsed_from_staged(shuffled)),
        rows_of(pipeline.collapsed_from_staged(inputs)),
    )


def test_trend_tables_follow_their_rules(spark, inputs):
    collapsed = pipeline.collapsed_from_staged(inputs)
    trend = analysis.trend_by_crop(collapsed)
    keys = [(r["crop"], r["year"]) for r in trend.collect()]
    assert keys == sorted(keys)
    series = analysis.drop_empty_series(trend)
    for crop in {r["crop"] for r in series.collect()}:
        assert series.where(F.col("crop") == crop).agg(F.sum("ir_pct")).first()[0] != 0
    long = analysis.trend_series(trend)
    assert long.count() == 3 * trend.count()
    years = [r["year"] for r in analysis.erosion_by_year(collapsed).collect()]
    assert years == sorted(years)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_have_no_python_udf_or_cartesian_product(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    for name in ["ingest_pesticides", "pesticide_intensity_trend", "ingest_adoption", "ingest_erosion",
                 "scan_landing_records", "correlation_report", "build_collapsed_panel"]:
        text = plan_text(getattr(jobs, name)(spark, src))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_adoption_is_broadcast_and_scans_are_pruned(spark, inputs, data_dir):
    text = plan_text(pipeline.collapsed_from_staged(inputs))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    scan = plan_text(jobs.pesticide_totals(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<state:string,year:string,corn:string,soybeans:string>" in scan


def test_no_nan_reaches_the_measures(spark, inputs):
    collapsed = pipeline.collapsed_from_staged(inputs)
    for m in rules.PANEL_MEASURES:
        bad = collapsed.where(F.isnan(m) | (F.abs(F.col(m)) == float("inf"))).count()
        assert bad == 0, m
    assert not math.isnan(collapsed.agg(F.avg("pesticide_kg_per_ha")).first()[0])


def test_release_revisions_match_a_brute_force_walk(spark):
    from panelspark.plans.revisions import adoption_release_revisions
    from tests.fixtures import adoption_frame

    def rel(year, rows):
        return adoption_frame(spark, rows, release=f"biotech-crops-all-tables-{year}.csv")

    adoption = (
        rel(2019, [("Herbicide-tolerant only", "U.S.", "2002", "20", "Corn")])
        .unionByName(rel(2023, [("Herbicide-tolerant only", "US", "2002", "25", "Corn"),
                                ("Insect-resistant (Bt) only", "US", "2002", "5", "Corn")]))
        .unionByName(rel(2025, [("Herbicide-tolerant only", "U.S.", "2002", "24", "Corn"),
                                ("Herbicide-tolerant only", "U.S.", "2003", "30", "Soybeans")]))
        .unionByName(rel(2024, [("Stacked gene varieties", "U.S.", "2002", "1", "Corn")]))
    )
    got = {(r["year"], r["crop"], r["release"]): r for r in adoption_release_revisions(adoption).collect()}
    shares = {
        (2002, "corn"): [("2019", 20.0, None), ("2023", 25.0, 5.0), ("2025", 24.0, None)],
        (2003, "soybeans"): [("2025", 30.0, None)],
    }
    assert len(got) == sum(len(v) for v in shares.values())
    for (year, crop), seq in shares.items():
        prev = None
        for tag, ht, ir in seq:
            row = got[(year, crop, f"biotech-crops-all-tables-{tag}.csv")]
            assert (row["ht_pct"], row["ir_pct"]) == (ht, ir)
            if prev is None:
                assert row["previous_release"] is None and row["ht_change"] is None
            else:
                assert row["previous_release"] == f"biotech-crops-all-tables-{prev[0]}.csv"
                assert row["ht_change"] == pytest.approx(ht - prev[1])
                want_ir = None if ir is None or prev[2] is None else ir - prev[2]
                assert row["ir_change"] == want_ir
            prev = (tag, ht, ir)


def test_erosion_spread_matches_per_file_ingests(spark, data_dir):
    from collections import defaultdict

    from panelspark.plans.ingest import clean_erosion, erosion_cells

    src = f"{data_dir}/sf0.001"
    files = spark.read.parquet(f"{src}/export_files.parquet")
    spread = {(r["year"], r["state"]): r for r in jobs.erosion_release_spread(spark, src).collect()}
    brute = defaultdict(list)
    for row in files.where(F.col("path").startswith("landing/nri/")).select("path").collect():
        one = files.where(F.col("path") == row["path"])
        try:
            rows = clean_erosion(erosion_cells(one)).collect()
        except Exception:
            continue
        for r in rows:
            brute[(r["year"], r["state"])].append((row["path"], r["erosion_sheet_rill_ton_acre_yr"]))
    assert set(spread) == set(brute)
    for key, values in brute.items():
        rates = [v for _, v in values]
        row = spread[key]
        assert row["files"] == len({p for p, _ in values}) and row["rows"] == len(values)
        assert row["min_rate"] == min(rates) and row["max_rate"] == max(rates)


def test_intensity_ranking_matches_a_sort_per_group(spark, inputs):
    from collections import defaultdict

    from panelspark.plans.reports import state_intensity_ranking

    collapsed = pipeline.collapsed_from_staged(inputs)
    got = state_intensity_ranking(collapsed, top=3).collect()
    groups = defaultdict(list)
    for r in collapsed.collect():
        if 2000 <= r["year"] <= 2019 and r["pesticide_kg_per_ha"] is not None:
            groups[(r["year"], r["crop"])].append(r)
    expected = []
    for (year, crop), rows in groups.items():
        total = sum(r["pesticide_kg_total"] for r in rows if r["pesticide_kg_total"] is not None)
        ordered = sorted(rows, key=lambda r: (-r["pesticide_kg_per_ha"], r["state"]))
        for rank, r in enumerate(ordered[:3], start=1):
            expected.append((year, crop, rank, r["state"], r["pesticide_kg_per_ha"],
                             r["pesticide_kg_total"], r["pesticide_kg_total"] / total))
    assert_same_rows([tuple(r) for r in got], expected)


def test_units_report_adds_up_to_the_totals(spark, inputs):
    from panelspark.plans.reports import compound_units_report

    report = compound_units_report(inputs["pesticides_le"])
    rows = report.agg(F.sum("rows"), F.sum("amount")).first()
    staged = inputs["pesticides_le"].agg(F.count(F.lit(1)), F.sum("pesticide_kg")).first()
    assert rows[0] == staged[0]
    assert rows[1] == pytest.approx(staged[1], rel=1e-12)
    units = {r["units"] for r in report.collect()}
    assert "kg" in units and all(u is None or u == u.strip() for u in units)


def test_survey_repeat_report_matches_python_counts(spark, data_dir):
    from collections import Counter, defaultdict

    from panelspark.functions import clean_state, coerce_year, na_to_null
    from panelspark.plans.reports import survey_repeat_report

    survey = spark.read.parquet(f"{data_dir}/sf0.001/survey_rows.parquet")
    got = {(r["file_name"], r["year"], r["state"]): tuple(r)[3:] for r in survey_repeat_report(survey).collect()}
    keyed = survey.select(
        "*", coerce_year("year").alias("k_year"), clean_state(na_to_null("state")).alias("k_state")
    ).collect()
    groups = defaultdict(list)
    for r in keyed:
        if r["file_name"].endswith("_state_2000_2019.csv") and r["k_year"] is not None and r["k_state"]:
            groups[(r["file_name"], r["k_year"], r["k_state"])].append(r)
    want = {}
    for key, rows in groups.items():
        raw = Counter(tuple(r)[:len(survey.columns)] for r in rows)
        census = sum(1 for r in rows if (r["program"] or "").strip().upper() == "CENSUS")
        forecast = sum(1 for r in rows if "FORECAST" in (r["period"] or "").strip().upper())
        want[key] = (len(rows), census, forecast, len(rows) - len(raw))
    assert got == want


def test_pair_free_intensity_equals_the_mean_over_all_pairs(spark):
    # Made-up area, yield and totals rows: one hot key with many rows on both sides,
    # a zero area, a key without pesticide totals, a key without yield rows and a
    # key outside the study period.
    key = "year int, state string, crop string"
    area_rows = (
        [(2005, "Iowa", "corn", float(h)) for h in range(1, 41)]
        + [(2005, "Iowa", "soybeans", 0.0), (2005, "Iowa", "soybeans", 4.0)]
        + [(2006, "Ohio", "corn", 2.0), (2007, "Utah", "corn", 3.0), (1999, "Iowa", "corn", 5.0)]
        + [(2008, "Iowa", "corn", 0.0)]
    )
    yield_rows = (
        [(2005, "Iowa", "corn", float(y)) for y in range(25)]
        + [(2005, "Iowa", "soybeans", 1.0), (2006, "Ohio", "corn", 1.0), (1999, "Iowa", "corn", 1.0)]
        + [(2008, "Iowa", "corn", 1.0)]
    )
    totals_rows = [
        (2005, "Iowa", "corn", 120.0), (2005, "Iowa", "soybeans", 8.0), (2007, "Utah", "corn", 9.0),
        (1999, "Iowa", "corn", 1.0), (2008, "Iowa", "corn", 3.0),
    ]
    area = spark.createDataFrame(area_rows, f"{key}, hectares double")
    yields = spark.createDataFrame(yield_rows, f"{key}, yield_bu_per_ha double")
    totals = spark.createDataFrame(totals_rows, f"{key}, pesticide_kg_total double")
    pairs = area.join(yields, list(rules.KEY), "inner")
    brute = panel.pesticide_intensity_by_key(pairs, totals)
    fast = panel.pesticide_intensity_from_surveys(area, yields, totals)
    assert fast.columns == brute.columns
    assert_same_rows(rows_of(fast), rows_of(brute))
    got = {(r["year"], r["state"], r["crop"]): r["pesticide_kg_per_ha"] for r in fast.collect()}
    assert set(got) == {(2005, "Iowa", "corn"), (2005, "Iowa", "soybeans"), (2006, "Ohio", "corn"),
                        (2008, "Iowa", "corn")}
    assert math.isclose(got[(2005, "Iowa", "corn")], sum(120.0 / h for h in range(1, 41)) / 40)
    assert got[(2005, "Iowa", "soybeans")] == 2.0
    assert got[(2006, "Ohio", "corn")] is None
    assert got[(2008, "Iowa", "corn")] is None


def test_preview_rows_are_the_first_rows_of_a_full_sort(spark, inputs):
    collapsed = pipeline.collapsed_from_staged(inputs)
    head = analysis.preview_rows(collapsed)
    assert head.columns == collapsed.columns
    plan = head._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    full = sorted(rows_of(collapsed), key=lambda r: r[:3])[:5]
    assert rows_of(head) == full


def test_preview_rows_put_nulls_last_and_keep_short_tables(spark):
    # Made-up rows with a NULL key.
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, "c")], "year int, state string")
    assert rows_of(analysis.preview_rows(df, ["year"])) == [(1, "c"), (2, "b"), (None, "a")]
    assert rows_of(analysis.preview_rows(df, ["year"], n=1)) == [(1, "c")]
