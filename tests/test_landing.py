"""Landing-folder reading: encodings, delimiters, quoting, column order and validation."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelspark.plans import jobs
from panelspark.plans.ingest import (
    clean_erosion,
    erosion_cells,
    erosion_rate_labels,
    erosion_state_labels,
)
from panelspark.sources import landing
from tests.fixtures import landing_frame

HEADER = ["Area", "Erosion Type", "Estimate Type", "Rate Category", "Year", "Estimate"]
RECORDS = [
    ["Iowa", "Sheet and Rill", "Erosion Rate", "Total", "2002.0", "3.5"],
    ["Ohio", "Sheet and Rill", "Erosion Rate", "Total", "2007", "NA"],
    ["Texas", "Sheet & Rill", "Erosion Rate", "Total cropland", "2012", "4.25"],
]


def render(header, records, sep, newline="\n", order=None):
    idx = order or list(range(len(header)))
    lines = [sep.join(header[i] for i in idx)] + [sep.join(r[i] for i in idx) for r in records]
    return newline.join(lines) + newline


def variants():
    plain = render(HEADER, RECORDS, ",")
    return {
        "landing/nri/utf16_bom_tab.csv": render(HEADER, RECORDS, "\t", "\r\n").encode("utf-16"),
        "landing/nri/utf8_bom_comma.csv": b"\xef\xbb\xbf" + plain.encode("utf-8"),
        "landing/nri/utf16le_tab.txt": render(HEADER, RECORDS, "\t", "\r\n").encode("utf-16-le"),
        "landing/nri/latin1_semicolon.csv": render(HEADER, RECORDS, ";").encode("latin-1"),
        "landing/nri/reordered.csv": render(HEADER, RECORDS, ",", "\r\n", [4, 0, 5, 2, 1, 3]).encode(),
        "landing/nri/pipes.csv": render(HEADER, RECORDS, "|").encode(),
    }


def test_encoding_and_delimiter_detection(spark):
    files = landing_frame(spark, list(variants().items()))
    got = {r["path"]: (r["encoding"], r["delimiter"]) for r in landing.describe_files(files).collect()}
    assert got == {
        "landing/nri/utf16_bom_tab.csv": ("UTF-16", "\t"),
        "landing/nri/utf8_bom_comma.csv": ("UTF-8-BOM", ","),
        "landing/nri/utf16le_tab.txt": ("UTF-16LE", "\t"),
        "landing/nri/latin1_semicolon.csv": ("UTF-8", ";"),
        "landing/nri/reordered.csv": ("UTF-8", ","),
        "landing/nri/pipes.csv": ("UTF-8", "|"),
    }


def test_latin1_bytes_fall_back_to_latin1(spark):
    text = render(HEADER + ["Remarque"], [r + ["données"] for r in RECORDS], ";")
    files = landing_frame(spark, [("landing/nri/legacy.csv", text.encode("latin-1"))])
    row = landing.describe_files(files).first()
    assert row["encoding"] == "ISO-8859-1"
    cells = landing.long_cells(landing.file_records(files)).where(F.col("field") == "Remarque")
    assert {r["value"] for r in cells.collect()} == {"données"}


def test_every_variant_gives_the_same_cells(spark):
    files = landing_frame(spark, list(variants().items()))
    cells = landing.long_cells(landing.file_records(files))
    by_file = {}
    for r in cells.collect():
        by_file.setdefault(r["path"], set()).add((r["record"], r["field"], r["value"]))
    first = by_file["landing/nri/utf8_bom_comma.csv"]
    assert len(first) == len(RECORDS) * len(HEADER)
    assert ("2", "Estimate", None) not in first and (2, "Estimate", None) in first
    for path, got in by_file.items():
        assert got == first, path


def test_quoted_fields(spark):
    text = 'Year,Note,Value\r\n2001,"revised, see ""table 4""",1\r\n\r\n2002,"two\nlines",\n2003,NA,"3"\n'
    files = landing_frame(spark, [("landing/nass/q.csv", text.encode())])
    rows = landing.wide_cells(landing.file_records(files, delimiter=","), ["Year", "Note", "Value"])
    got = sorted((r["record"], r["Year"], r["Note"], r["Value"]) for r in rows.collect())
    assert got == [
        (1, "2001", 'revised, see "table 4"', "1"),
        (2, "2002", "two\nlines", None),
        (3, "2003", None, "3"),
    ]


def test_short_record_cells_are_null_and_long_record_fails(spark):
    short = landing_frame(spark, [("landing/nass/s.csv", b"A,B,C\n1,2\n")])
    cells = {r["field"]: r["value"] for r in landing.long_cells(landing.file_records(short)).collect()}
    assert cells == {"A": "1", "B": "2", "C": None}
    long = landing_frame(spark, [("landing/nass/l.csv", b"A,B\n1,2,3\n")])
    with pytest.raises(PySparkException):
        landing.long_cells(landing.file_records(long)).collect()


def test_validate_files_names_missing_columns(spark):
    files = landing_frame(spark, [
        ("landing/nri/ok.csv", render(HEADER, RECORDS, ",").encode()),
        ("landing/nri/margins.csv", b"Area,Erosion Type,Estimate Type,Rate Category,Year,Margin\n"),
        ("landing/nass/a.csv", b"YEAR,State,STATE,Value\n"),
        ("landing/nass/b.csv", b"Year,Region,Acres\n"),
        ("landing/nass/c.csv", b" Year ,state_name,VALUE\n"),
    ])
    got = {r["path"]: (r["ok"], r["missing"]) for r in landing.validate_files(files).collect()}
    assert got == {
        "landing/nri/ok.csv": (True, []),
        "landing/nri/margins.csv": (False, ["Estimate"]),
        "landing/nass/a.csv": (True, []),
        "landing/nass/b.csv": (False, ["State", "Value"]),
        "landing/nass/c.csv": (False, ["Year"]),
    }


def test_missing_erosion_column_fails_the_ingest(spark):
    files = landing_frame(spark, [
        ("landing/nri/margins.csv", b"Area,Erosion Type,Estimate Type,Rate Category,Year,Margin\n"),
    ])
    with pytest.raises(PySparkException, match="Estimate"):
        erosion_cells(files).collect()


def test_erosion_rules(spark):
    records = [
        ["Iowa", "Sheet and Rill", "Erosion Rate", "Total", "2002.0", "5.0"],
        ["Iowa", "Wind", "Erosion Rate", "Total", "2002", "9.0"],
        ["IOWA", "Sheet and Rill", "Erosion Rate", "Total", "2002", "7.0"],
        [" Ohio ", "sheet & rill", "erosion rate", "Total cropland", "2019.5", "1"],
        ["Ohio", "Sheet and Rill", "Erosion Rate", "Total", "2012.5", "2"],
        ["Ohio", "Sheet and Rill", "Margin of Error", "Total", "2012", "2"],
        ["Ohio", "Sheet and Rill", "Erosion Rate", "Cultivated", "2012", "2"],
        ["Ohio", "Sheet and Rill", "Erosion Rate", "Total", "2012", "1,234.5"],
        ["District of Columbia", "Sheet and Rill", "Erosion Rate", "Total", "2012", "1"],
        ["Ohio", "Sheet and Rill", "Erosion Rate", "Total", "1999", "1"],
    ]
    files = landing_frame(spark, [("landing/nri/x.csv", render(HEADER, records, "\t").encode())])
    got = sorted(tuple(r) for r in clean_erosion(erosion_cells(files)).collect())
    assert got == [(2002, "Iowa", 5.0), (2012, "Ohio", 2.0)]



def test_erosion_state_labels(spark):
    records = [
        ["Iowa", "Sheet and Rill", "Erosion Rate", "Total", "2002", "1"],
        ["Iowa", "Sheet and Rill", "Erosion Rate", "Total", "2007", "2"],
        ["IOWA", "Sheet and Rill", "Erosion Rate", "Total", "2002", "3"],
        [" Ohio ", "Sheet and Rill", "Erosion Rate", "Total", "2002", "4"],
        ["New  York", "Sheet and Rill", "Erosion Rate", "Total", "2002", "5"],
        ["Puerto Rico", "Sheet and Rill", "Erosion Rate", "Total", "2002", "6"],
        ["NA", "Sheet and Rill", "Erosion Rate", "Total", "2002", "7"],
    ]
    files = landing_frame(spark, [("landing/nri/x.csv", render(HEADER, records, ",").encode())])
    rows = erosion_state_labels(erosion_cells(files)).collect()
    assert len(rows) == 6
    got = {(r["area"], r["state"], r["kept"]) for r in rows}
    assert got == {
        ("Iowa", "Iowa", True),
        ("IOWA", "IOWA", False),
        (" Ohio ", "Ohio", True),
        ("New  York", "New  York", False),
        ("Puerto Rico", "Puerto Rico", False),
        (None, None, False),
    }


def test_erosion_rate_labels(spark):
    records = [
        ["Iowa", "Sheet and Rill", "Erosion Rate", "Total", "2002", "1"],
        ["Ohio", "Sheet and Rill", "Erosion Rate", "Total", "2002", "2"],
        ["Iowa", "sheet & RILL", " erosion rate ", "Total cropland", "2002", "3"],
        ["Iowa", "Wind", "Erosion Rate", "Total", "2002", "4"],
        ["Iowa", "Sheet and Rill", "Margin of Error", "Total", "2002", "5"],
        ["Iowa", "Sheet and Rill", "Erosion Rate", "Cultivated", "2002", "6"],
        ["Iowa", "Sheet and Rill", "Erosion Rate", "NA", "2002", "7"],
    ]
    files = landing_frame(spark, [("landing/nri/x.csv", render(HEADER, records, "\t").encode())])
    got = {
        (r["erosion_type"], r["estimate_type"], r["rate_category"]): r["kept"]
        for r in erosion_rate_labels(erosion_cells(files)).collect()
    }
    assert got == {
        ("Sheet and Rill", "Erosion Rate", "Total"): True,
        ("sheet & RILL", " erosion rate ", "Total cropland"): True,
        ("Wind", "Erosion Rate", "Total"): False,
        ("Sheet and Rill", "Margin of Error", "Total"): False,
        ("Sheet and Rill", "Erosion Rate", "Cultivated"): False,
        ("Sheet and Rill", "Erosion Rate", None): False,
    }


@pytest.mark.parametrize("delimiter", [",", "\t", ";", "|"])
def test_an_empty_first_field_keeps_its_place(spark, delimiter):
    records = [("", "2", "3"), ("a", "", "c"), ("", "", "")]
    table = spark.createDataFrame([(delimiter.join(r), delimiter) for r in records], "record string, delimiter string")
    got = table.select(landing.split_fields(F.col("record"), F.col("delimiter")).alias("f")).collect()
    assert sorted(tuple(r.f) for r in got) == sorted(records)


def test_survey_files_are_utf8_or_utf16(spark):
    files = [("a", "é".encode()), ("b", "é".encode("utf-16"))]
    table = spark.createDataFrame(files, "path string, content binary")
    names = {r.path: r.e for r in table.select("path", landing.survey_encoding(F.col("content")).alias("e")).collect()}
    assert names == {"a": landing.ENCODING_UTF8, "b": landing.ENCODING_UTF16}
    with pytest.raises(Exception, match="neither UTF-8 nor UTF-16"):
        latin = spark.createDataFrame([("c", "é".encode("latin-1"))], "path string, content binary")
        latin.select(landing.survey_encoding(F.col("content"))).collect()


def test_a_quoted_name_does_not_decide_the_delimiter(spark, tmp_path):
    headers = {
        '"Value, total";Year;State': (";", ["Value, total", "Year", "State"]),
        'Year,"Value, total"': (",", ["Year", "Value, total"]),
        '"a ""b"""|c, d': (",", ['a "b"|c', " d"]),
        '"a, b"|"c"': ("|", ["a, b", "c"]),
        "Year": (",", ["Year"]),
    }
    files = landing_frame(spark, [(f"landing/nass/{i}.csv", f"{h}\n1\n".encode()) for i, h in enumerate(headers)])
    files.write.parquet(str(tmp_path / "export_files.parquet"))
    found = jobs.scan_mixed_delimiter(spark, str(tmp_path)).orderBy("path").collect()
    assert [(r["delimiter"], r["columns"]) for r in found] == list(headers.values())
    aliases = {r["path"]: r for r in jobs.resolve_column_aliases(spark, str(tmp_path)).collect()}
    assert (aliases["landing/nass/0.csv"]["year_column"], aliases["landing/nass/0.csv"]["state_column"]) == ("Year", "State")
    missing = {r["path"]: r["missing"] for r in jobs.validate_inputs(spark, str(tmp_path)).collect()}
    assert missing["landing/nass/0.csv"] == ["Value"] and len(missing["landing/nass/4.csv"]) == 2
