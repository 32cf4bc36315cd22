"""Suspect figures, sources of intensity changes, control crops, state effects and robustness.

All rows are invented for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from panelspark.plans import jobs, pesticide_changes
from panelspark.plans.ingest import ingest_adoption
from panelspark.sources.tables import RawTables
from tests.fixtures import PESTICIDE_COLUMNS, adoption_frame, golden_tables, pesticide_frame, schema, survey_frame, write_tables
from tests.helpers import assert_same_rows, spark_rows

USE = "year int, state string, compound string, units string, pesticide_kg double, crop string"


def plain_suspects(rows):
    series = defaultdict(lambda: defaultdict(set))
    for year, state, compound, _, kg, crop in rows:
        if compound and kg > 0:
            series[state, compound, crop][year].add(kg)
    found = []
    for (state, compound, crop), years in series.items():
        order = sorted(years)
        for before, year, after in zip(order, order[1:], order[2:], strict=False):
            around = years[before] | years[after]
            for kg in years[year]:
                if kg >= 10 * max(around) or kg <= min(around) / 10:
                    found.append((year, state, compound, crop, kg, min(around), max(around)))
    return found


def test_suspect_figures_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = [
        (rng.randrange(2000, 2012), rng.choice(["Iowa", "Ohio"]), rng.choice(["A", "a", "", None]), rng.choice(["kg", None]),
         rng.choice([0.0, 0.3, 1.0, 3.0, 10.0, 30.0]), rng.choice(["corn", "soybeans"]))
        for _ in range(160)
    ]
    rows += rows[:20]
    expected = plain_suspects(rows)
    assert expected
    assert_same_rows(spark_rows(pesticide_changes.suspect_figures(spark.createDataFrame(rows, USE))), expected)
    assert spark_rows(pesticide_changes.suspect_figures(spark.createDataFrame([], USE))) == []


def test_intensity_changes_by_cause(spark):
    """Iowa uses more on the same land; Ohio only gains land; Utah lacks a year, and others are no state."""
    area = [
        (2001, "Iowa", 100.0), (2001, "Ohio", 150.0), (2001, "Ohio", 250.0), (2002, "Iowa", 100.0), (2002, "Ohio", 300.0),
        (2002, "Utah", 50.0), (2001, "Other States", 10.0), (2002, "Other States", 10.0), (2004, "Iowa", 100.0),
    ]
    kg = [
        (2001, "Iowa", 200.0), (2001, "Ohio", 100.0), (2002, "Iowa", 400.0), (2002, "Ohio", 300.0), (2002, "Utah", 9.0),
        (2001, "Other States", 5.0), (2002, "Other States", 500.0), (2004, "Iowa", 100.0),
    ]
    hectares = spark.createDataFrame([(*r[:2], "corn", r[2]) for r in area], "year int, state string, crop string, hectares double")
    totals = spark.createDataFrame([(*r[:2], "corn", r[2]) for r in kg], "year int, state string, crop string, pesticide_kg_total double")
    found = spark_rows(pesticide_changes.intensity_changes(hectares, hectares.union(hectares), totals))
    # Weights 1/3 and 2/3 become 1/4 and 3/4; intensities 2 and 0.5 become 4 and 1.
    use = 2.0 * (1 / 3 + 1 / 4) / 2 + 0.5 * (2 / 3 + 3 / 4) / 2
    moved = (1 / 4 - 1 / 3) * 3.0 + (3 / 4 - 2 / 3) * 0.75
    assert_same_rows(found, [(2002, "corn", 2, 1.0, 1.75, use, moved)])
    assert use + moved == pytest.approx(0.75)


def test_use_against_controls(spark):
    rows = [
        # state, year, corn, soybeans, wheat, cotton, rice
        ("IOWA", "2000", "10", None, "4", "1000", "6"), ("ohio", "2000", "10", None, None, None, None),
        ("Iowa", "2001", "60", "5", "20", "1000", "(D)"), ("U.S. Total", "2001", "900", "900", "900", "900", "900"),
        ("Iowa", "2002", "0", None, "20", None, None), ("Iowa", "2003", "30", None, None, "7", None), ("Iowa", "1999", "1", "1", "1", "1", "1"),
    ]
    full = [
        ("19", state, None, year, "kg", corn, soy, wheat, cotton, None, rice, None, None, None, None)
        for state, year, corn, soy, wheat, cotton, rice in rows
    ]
    found = pesticide_changes.use_against_controls(spark.createDataFrame(full, schema(PESTICIDE_COLUMNS)))
    assert_same_rows(spark_rows(found), [
        (2000, "corn", 20.0, 10.0, 1.0), (2001, "corn", 60.0, 20.0, 1.5), (2001, "soybeans", 5.0, 20.0, None),
        (2002, "corn", 0.0, 20.0, None), (2003, "corn", 30.0, None, None),
    ])


def test_states_keep_their_own_shares(spark, scratch):
    adoption = RawTables(spark, golden_tables(spark, scratch)).adoption()
    assert spark_rows(ingest_adoption(adoption, by_state=True)) == [(2002, "Iowa", "corn", 99.0, None)]


def test_robustness_mends_one_fault_a_variant(spark, scratch):
    """Two corn states a year apart; each fault moves the totals or areas of one of them."""
    root = golden_tables(spark, scratch)
    areas = [("corn_area_state_2000_2019.csv", y, "IOWA", "1,000") for y in ("2002", "2003", "2004")]
    yields = [("corn_yield_state_2000_2019.csv", y, "IOWA", v) for y, v in (("2002", "100"), ("2003", "130"), ("2004", "120"))]
    surveys = survey_frame(spark, areas + yields + yields[:1])
    census = survey_frame(spark, [("corn_yield_state_2000_2019.csv", "2004", "IOWA", "900")]).replace("SURVEY", "CENSUS", "program")
    release = [("Herbicide-tolerant only", "U.S.", y, v, "Corn") for y, v in (("2002", "10"), ("2003", "20"), ("2004", "40"))]
    later = [(a, s, y, str(100 - int(v)), t) for a, s, y, v, t in release]
    adoption = adoption_frame(spark, release).union(adoption_frame(spark, later, "biotech-crops-all-tables-2025.csv"))
    use = [("IOWA", "A", y, "kg", kg, None, None) for y, kg in (("2002", "10"), ("2003", "20"), ("2004", "15"))]
    use += [use[0], use[0], ("IOWA", "A", "2003", " LB", "500", None, None)]
    write_tables(root, survey_rows=surveys.union(census), adoption_rows=adoption, pesticide_rows=pesticide_frame(spark, use))

    found = {(r.variant, r.name): r for r in jobs.correlation_robustness(spark, root).collect()}
    assert len(found) == 54
    as_is = {r.name: r for r in jobs.correlation_report(spark, root).collect()}
    for name, row in as_is.items():
        assert found["as_is", name].n == row.n
        assert found["as_is", name].r == (None if row.r is None else pytest.approx(row.r))

    def r(x, y):
        return pytest.approx(float(np.corrcoef(x, y)[0, 1]))

    shares = [10, 20, 40]
    names = {n for _, n in found}
    intensity = next(n for n in names if n.startswith("Corn HT") and "esticide" in n)
    yields_of = next(n for n in names if n.startswith("Corn HT") and "ield" in n)
    assert found["as_is", intensity].r == r(shares, [30, 520, 15])
    assert found["no_repeats", intensity].r == r(shares, [10, 520, 15])
    assert found["kilograms", intensity].r == r(shares, [30, 20, 15])
    assert found["latest_release", intensity].r == r([90, 80, 60], [30, 520, 15])
    assert found["all", intensity].r == r([90, 80, 60], [10, 20, 15])
    assert found["as_is", yields_of].r == r(shares, [100, 130, 510])
    assert found["final_survey", yields_of].r == r(shares, [100, 130, 120])
