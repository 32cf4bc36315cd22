"""Cleaning expressions: documented edge cases and properties against plain Python rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelspark.functions import (
    clean_state,
    coerce_number,
    coerce_year,
    crop_from_column_name,
    crop_from_keywords,
    erosion_year,
    is_national,
    na_to_null,
    normalize_label,
    parse_reported_number,
    title_case,
    trait_bucket,
)
from panelspark.functions.numbers import NUMBER_GRAMMAR


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_state_examples(spark):
    raw = ["NORTH  DAKOTA", "o'neil-x", "U.S. TOTAL", None, "  iowa ", "\t 　", "new\tyork"]
    assert one_column(spark, raw, clean_state) == [
        "North Dakota", "O'Neil-X", "U.S. Total", None, "Iowa", "", "New York",
    ]


def test_clean_state_is_idempotent_and_case_blind(spark):
    raw = ["sOuTh   CAROLINA", "South Carolina", "SOUTH CAROLINA "]
    once = one_column(spark, raw, clean_state)
    assert set(once) == {"South Carolina"}
    assert one_column(spark, once, clean_state) == once


# Letters, digits, punctuation and spaces, as found in place names.
place_text = st.text(alphabet=st.sampled_from(list("abcXYZ éÉßd'-.1 ")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(place_text, min_size=1, max_size=20))
def test_title_case_matches_python_title(spark, values):
    expected = [v.title() for v in values]
    assert one_column(spark, values, title_case) == expected


def test_normalize_labels_strips_unicode_white_space(spark):
    raw = ["  2,4-D ", " ATRAZINE\t", "   ", None, "A  B"]
    assert one_column(spark, raw, normalize_label) == ["2,4-D", "ATRAZINE", "", None, "A  B"]


def test_parse_reported_numbers(spark):
    raw = ["1,234.5", "1e3", ".5", "+3", " 12 ", "3E2", "5,420.3 "]
    assert one_column(spark, raw, parse_reported_number) == [1234.5, 1000.0, 0.5, 3.0, 12.0, 300.0, 5420.3]
    bad = ["(D)", "(Z)", "D", "Z", "", "*", "1d", "0x1p3", "nan", "inf", "1_000", "NA", "-", "12..5",
           "0x10", "7d", "1e400", None, "NaN"]
    assert one_column(spark, bad, parse_reported_number) == [None] * len(bad)


def test_coerce_numeric_keeps_commas_invalid(spark):
    assert one_column(spark, ["1,234", "4.25", " 12 ", "1.2e3", "(D)"], coerce_number) == [
        None, 4.25, 12.0, 1200.0, None,
    ]


ascii_numberish = st.text(alphabet=st.sampled_from(list("0123456789+-.eE,dfx ")), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(ascii_numberish, min_size=1, max_size=30))
def test_number_parser_follows_the_grammar(spark, values):
    grammar = re.compile(NUMBER_GRAMMAR)
    got = one_column(spark, values, coerce_number)
    for v, g in zip(values, got):
        s = v.strip()
        if grammar.match(s) and float(s) not in (float("inf"), float("-inf")):
            assert g == float(s), v
        else:
            assert g is None, v


def test_coerce_year_rules(spark):
    raw = ["2005", "2005.0", "2005.5", "abc", "FY2010", "20O5", " 2002.0 ", "2004.5", None]
    assert one_column(spark, raw, coerce_year) == [2005, 2005, None, None, None, None, 2002, None, None]
    assert one_column(spark, raw, erosion_year) == [2005, 2005, 2005, None, None, None, 2002, 2004, None]


def test_crop_keywords(spark):
    df = spark.createDataFrame(
        [("Soybeans", "corn"), (None, "soy"), ("Upland cotton", "Herbicide"), ("GE corn varieties  ", None)],
        "t string, a string",
    )
    got = [r[0] for r in df.select(crop_from_keywords("t", "a")).collect()]
    assert got == ["corn", "soybeans", None, "corn"]


def test_trait_buckets(spark):
    raw = ["herbicide and insect", "Subtotal", "Stacked gene varieties", "All GE varieties",
           "INSECT-RESISTANT (BT) ONLY", None]
    assert one_column(spark, raw, trait_bucket) == ["ht", "ir", None, None, "ir", None]


def test_crop_column_names():
    got = [crop_from_column_name(c) for c in ["CORN", "Soybeans", "Soy", "Sweet corn", " corn "]]
    assert got == ["corn", "soybeans", None, None, "corn"]


def test_national_labels(spark):
    raw = ["U.S.", " U.S. ", "US", "US total", "All", "non-U.S.", "United States", "total",
           "USA", "Russia", "Other States", "Iowa", None]
    assert one_column(spark, raw, is_national) == [True] * 8 + [False] * 5


def test_na_tokens(spark):
    raw = ["NA", "n/a", "NaN", "", " NA", "(D)", "#N/A N/A", "null", "x"]
    assert one_column(spark, raw, na_to_null) == [None, None, None, None, " NA", "(D)", None, None, "x"]


@pytest.mark.parametrize("value", ["1.0000000000000002", "123456789012345678", "2.5e-308"])
def test_parse_is_exact_decimal(spark, value):
    assert one_column(spark, [value], coerce_number) == [float(value)]
