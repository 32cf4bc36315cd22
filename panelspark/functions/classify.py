"""Keyword classifiers for crops, traits and national rows, as ordered ``when`` chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions.text import _col, strip_ws


def _lower_or_empty(c: Column | str) -> Column:
    return F.lower(F.coalesce(_col(c), F.lit("")))


def _any_contains(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def crop_from_keywords(
    table: Column | str,
    attribute: Column | str,
    corn: str = rules.CORN_KEYWORD,
    soy: str = rules.SOY_KEYWORD,
) -> Column:
    """``corn`` if either text mentions corn, else ``soybeans`` if either mentions soy."""
    t, a = _lower_or_empty(table), _lower_or_empty(attribute)
    return (
        F.when(t.contains(corn) | a.contains(corn), F.lit("corn"))
        .when(t.contains(soy) | a.contains(soy), F.lit("soybeans"))
    )


def trait_bucket(
    attribute: Column | str, ht=rules.HT_KEYWORDS, ir=rules.IR_KEYWORDS
) -> Column:
    """``ht`` for herbicide tolerance, else ``ir`` for insect resistance (``bt`` too)."""
    a = _lower_or_empty(attribute)
    return F.when(_any_contains(a, ht), F.lit("ht")).when(_any_contains(a, ir), F.lit("ir"))


def is_national(
    state: Column | str,
    labels=rules.NATIONAL_LABELS,
    substring: str = rules.NATIONAL_SUBSTRING,
    pattern: str = rules.NATIONAL_PATTERN,
) -> Column:
    """True when the stripped, lower-cased label denotes the national total; NULL is false."""
    s = F.lower(strip_ws(state))
    hit = s.isin(list(labels)) | s.contains(substring) | s.rlike(pattern)
    return F.coalesce(hit, F.lit(False))


def crop_from_column_name(name: str, crops=rules.PANEL_CROPS) -> str | None:
    """Panel crop of a wide table's column name by exact match after strip and lower-case.

    Column names are schema metadata, so this runs once per column on the driver.
    """
    cleaned = name.strip().lower()
    return cleaned if cleaned in crops else None
