"""Incremental jobs: same result as the batch job, whatever the batches, across restarts."""

from __future__ import annotations

from panelspark.plans import jobs
from panelspark.plans.ingest import ingest_adoption, ingest_pesticides, pesticide_totals
from panelspark.sources.release import preferred_release_rows
from panelspark.streaming.landing_erosion import LandingErosionTables, run_landing_erosion_stream
from panelspark.streaming.pesticide_totals import run_pesticide_totals_stream
from tests.fixtures import adoption_frame, landing_frame, pesticide_frame
from tests.helpers import assert_same_rows

ROWS = [
    ("IOWA", "A", "2002", "kg", "600", "100", "7"),
    ("Iowa ", "B", "2002", "lb", "1,300", "(D)", None),
    ("OHIO", None, "2003", "kg", "5", "7", None),
    ("ohio", "A", "2003.0", " kg", "NA", "2.5", None),
    ("Texas", "C", "1999", "kg", "10", "10", None),
    ("IOWA", "A", "2002", "kg", "600", "100", "7"),
    ("  ", "A", "2004", "kg", "1", "1", None),
    ("Iowa", "A", "2019", "kg", "3E2", "inf", None),
]


def land(spark, folder, rows):
    """Add one new file of rows to the watched folder."""
    pesticide_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_totals_stream_equals_batch_across_restarts(spark, tmp_path):
    src, target, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    batch = pesticide_totals(ingest_pesticides(pesticide_frame(spark, ROWS)))
    land(spark, src, ROWS[:3])
    land(spark, src, ROWS[3:5])
    first = run_pesticide_totals_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    assert first.count() > 0
    # A restart with nothing new changes nothing; newly landed rows (a repeat and late
    # rows for old years) then update their keys.
    again = run_pesticide_totals_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    assert_same_rows(map(tuple, again.collect()), map(tuple, first.collect()))
    land(spark, src, ROWS[5:])
    final = run_pesticide_totals_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    assert_same_rows(map(tuple, final.collect()), map(tuple, batch.collect()))


def test_totals_stream_on_the_raw_table(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001/pesticide_rows*.parquet"
    streamed = run_pesticide_totals_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "c"))
    batch = pesticide_totals(ingest_pesticides(spark.read.parquet(f"{data_dir}/sf0.001/pesticide_rows.parquet")))
    assert_same_rows(map(tuple, streamed.collect()), map(tuple, batch.select(*streamed.columns).collect()))


HEADER = "Area,Erosion Type,Estimate Type,Rate Category,Year,Estimate\n"


def erosion_file(name, rows):
    return (f"landing/nri/{name}", (HEADER + "".join(rows)).encode())


def test_landing_stream_quarantines_and_resumes(spark, tmp_path):
    src, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    good = erosion_file("a.csv", ["Iowa,Sheet and Rill,Erosion Rate,Total,2002,5.0\n",
                                  "Iowa,Sheet and Rill,Erosion Rate,Total,2002,5.0\n"])
    bad = ("landing/nri/margins.csv", b"Area,Erosion Type,Estimate Type,Rate Category,Year,Margin\nIowa,x,y,z,2002,1\n")
    late = erosion_file("b.csv", ["Ohio,Sheet and Rill,Erosion Rate,Total,2007.0,2.5\n"])
    other = ("landing/nass/survey.csv", b"Year,State,Value\n2002,IOWA,1\n")
    landing_frame(spark, [good, bad]).coalesce(1).write.mode("append").parquet(src)
    landing_frame(spark, [other]).coalesce(1).write.mode("append").parquet(src)
    run_landing_erosion_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    # A re-delivered file must not be applied twice.
    landing_frame(spark, [late, good]).coalesce(1).write.mode("append").parquet(src)
    rows = run_landing_erosion_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("landing/nri/a.csv", 2002, "Iowa", 5.0),
        ("landing/nri/a.csv", 2002, "Iowa", 5.0),
        ("landing/nri/b.csv", 2007, "Ohio", 2.5),
    ]
    quarantine = LandingErosionTables(spark, target).quarantine().collect()
    assert [(r["path"], r["missing"]) for r in quarantine] == [("landing/nri/margins.csv", ["Estimate"])]


def release_rows(spark):
    def rel(year, rows):
        return adoption_frame(spark, rows, release=f"biotech-crops-all-tables-{year}.csv")
    a = rel(2019, [("Herbicide-tolerant only", "U.S.", "2001", "10", "Corn"),
                   ("Herbicide-tolerant only", "U.S.", "2002", "20", "Corn")])
    b = rel(2023, [("Herbicide-tolerant only", "US", "2002", "25", "Corn"),
                   ("Insect-resistant (Bt) only", "US", "2002", "5", "Corn")])
    c = rel(2025, [("Herbicide-tolerant only", "U.S.", "2003", "30", "Soybeans")])
    return a, b, c


def merged(spark, folder, adoption):
    """The releases merged by the job, from a folder with these raw rows."""
    adoption.write.mode("overwrite").parquet(f"{folder}/adoption_rows.parquet")
    return jobs.adoption_release_upsert(spark, str(folder))


def test_release_upsert_keeps_latest_release_per_key(spark, tmp_path):
    a, b, c = release_rows(spark)
    merged(spark, tmp_path, a.unionByName(c))
    # A release that sorts between applied ones takes its place in name order.
    final = merged(spark, tmp_path, a.unionByName(b).unionByName(c))
    got = sorted(tuple(r) for r in final.collect())
    assert got == [
        (2001, "corn", 10.0, None, "biotech-crops-all-tables-2019.csv"),
        (2002, "corn", 25.0, 5.0, "biotech-crops-all-tables-2023.csv"),
        (2003, "soybeans", 30.0, None, "biotech-crops-all-tables-2025.csv"),
    ]
    one = ingest_adoption(preferred_release_rows(a.unionByName(b)))
    assert sorted(tuple(r) for r in one.collect()) == [(2002, "corn", 25.0, 5.0)]


def test_release_upsert_merges_a_corrected_release(spark, tmp_path):
    a, b, _ = release_rows(spark)
    merged(spark, tmp_path, a.unionByName(b))
    corrected = adoption_frame(
        spark, [("Herbicide-tolerant only", "U.S.", "2001", "11", "Corn")], release="biotech-crops-all-tables-2019.csv"
    )
    for _ in range(2):
        final = merged(spark, tmp_path, corrected.unionByName(b))
        assert sorted((r["year"], r["ht_pct"], r["ir_pct"]) for r in final.collect()) == [(2001, 11.0, None), (2002, 25.0, 5.0)]


def test_release_upsert_without_usable_rows_is_empty(spark, tmp_path):
    blank = adoption_frame(
        spark, [("Herbicide-tolerant only", "Iowa", "2001", "", "Corn")], release="biotech-crops-all-tables-2019.csv"
    )
    final = merged(spark, tmp_path, blank)
    assert final.columns == ["year", "crop", "ht_pct", "ir_pct", "release"]
    assert final.collect() == []
