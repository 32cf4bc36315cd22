"""Staged tables: reuse when complete, rebuild all when any is absent or half-written."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelspark.plans import jobs, pipeline
from panelspark.sources.delimited import export_tables, read_csv, read_tsv, write_csv, write_tsv
from panelspark.sources.staging import StagedTables, ensure_staged
from panelspark.sources.tables import RawTables
from tests.fixtures import golden_tables


@pytest.fixture()
def golden_raw(spark, tmp_path):
    return RawTables(spark, golden_tables(spark, str(tmp_path / "raw")))


def report(df):
    return {r["table_name"]: (r["rebuilt"], r["row_count"]) for r in df.collect()}


def test_empty_folder_rebuilds_then_reuses(spark, golden_raw, tmp_path):
    stage = str(tmp_path / "stage")
    first = report(pipeline.reuse_staged_tables(golden_raw, stage))
    assert first == {"gmo_adoption": (True, 2), "pesticides_le": (True, 3),
                     "acreage_yield": (True, 6), "erosion": (True, 1)}
    second = report(pipeline.reuse_staged_tables(golden_raw, stage))
    assert all(not rebuilt for rebuilt, _ in second.values())
    assert {k: n for k, (_, n) in second.items()} == {k: n for k, (_, n) in first.items()}
    forced = report(pipeline.reuse_staged_tables(golden_raw, stage, refresh=True))
    assert all(rebuilt for rebuilt, _ in forced.values())


def test_a_stopped_build_counts_as_absent(spark, golden_raw, tmp_path):
    stage = str(tmp_path / "stage")
    staged = StagedTables(spark, stage)
    frames = pipeline.staged_frames(golden_raw)
    staged.write_all(frames)
    assert staged.committed_counts() is not None

    class Stop(Exception):
        pass

    class StopsAfterTwo(dict):
        calls = 0

        def __getitem__(self, key):
            StopsAfterTwo.calls += 1
            if StopsAfterTwo.calls > 2:
                raise Stop()
            return super().__getitem__(key)

    with pytest.raises(Stop):
        staged.write_all(StopsAfterTwo(frames))
    assert staged.committed_counts() is None
    rebuilt = report(ensure_staged(staged, lambda: pipeline.staged_frames(golden_raw)))
    assert all(flag for flag, _ in rebuilt.values())
    assert staged.committed_counts() == {"gmo_adoption": 2, "pesticides_le": 3,
                                         "acreage_yield": 6, "erosion": 1}


def test_csv_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 'a,"b"', 0.1 + 0.2, None), (2, None, 1e300, "x\ny"), (3, " pad ", -0.0, "")],
        "id int, text string, value double, note string",
    )
    out = export_tables(spark, {"t": df}, str(tmp_path / "out"))
    assert out.collect()[0]["row_count"] == 3
    back = read_csv(spark, str(tmp_path / "out" / "t"), df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][:3] == (1, 'a,"b"', 0.1 + 0.2)
    assert got[1][2] == 1e300
    assert got[2][1] == " pad "


def test_csv_read_rejects_wrong_header(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    write_csv(df, str(tmp_path / "t"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path / "t"), "other int, name string").collect()


def test_tsv_round_trip_keeps_cells_and_maps_tokens(spark, tmp_path):
    rows = [(" kg", "NA", "(D)"), ("a ", "", "x"), (" kg", "NA", "(D)")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_tsv(df, str(tmp_path / "t"))
    back = read_tsv(spark, str(tmp_path / "t"), df.columns)
    assert sorted(back.collect(), key=str) == sorted(
        [(" kg", None, "(D)"), ("a ", None, "x"), (" kg", None, "(D)")], key=str
    )


def test_tsv_rejects_invalid_utf8(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # Made-up bytes for the test: a Latin-1 "é" is not valid UTF-8.
    (folder / "part.txt").write_bytes(b"a\tb\ncaf\xe9\tx\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_tsv(spark, str(folder), ["a", "b"]).collect()


def test_typed_csv_round_trip_of_acreage(spark, golden_raw, tmp_path):
    ay = pipeline.staged_frames(golden_raw)["acreage_yield"]
    write_csv(ay, str(tmp_path / "ay"))
    back = read_csv(spark, str(tmp_path / "ay"), ay.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ay.collect()))
    assert back.where(F.col("hectares").isNull()).count() == 0


def test_single_ingests_are_found_under_their_names(spark, tmp_path):
    folder = golden_tables(spark, str(tmp_path / "raw"))
    with pytest.raises(FileNotFoundError):
        jobs.ingested_table(spark, folder, "gmo_adoption")
    for name, job in (("gmo_adoption", jobs.ingest_adoption), ("pesticides_le", jobs.ingest_pesticides)):
        stored = job(spark, folder)
        assert sorted(jobs.ingested_table(spark, folder, name).collect()) == sorted(stored.collect())


def test_jobs_rebuild_and_export_where_they_are_told(spark, tmp_path):
    folder = golden_tables(spark, str(tmp_path / "raw"))
    jobs.reuse_staged_tables(spark, folder)
    assert all(rebuilt for rebuilt, _ in report(jobs.reuse_staged_tables(spark, folder, refresh=True)).values())
    counts = {r["table_name"]: r["row_count"] for r in jobs.sink_csv(spark, folder, str(tmp_path / "out")).collect()}
    assert counts == {"gmo_adoption": 2, "pesticides_le": 3, "acreage_yield": 6, "erosion": 1, "panel": 6, "panel_collapsed": 3}
    assert spark.read.csv(str(tmp_path / "out" / "panel"), header=True).count() == 6


def test_a_stored_table_stays_readable_after_the_next_run(spark, tmp_path):
    path = str(tmp_path / "table")
    first = pipeline.store(spark, spark.range(3), path)
    second = pipeline.store(spark, spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
