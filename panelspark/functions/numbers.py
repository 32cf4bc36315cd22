"""Number and year parsing as native column expressions.

Spark's own string-to-double cast accepts ``inf``, ``NaN``, ``1d`` and hex floats, so
every parser first checks the text against one plain decimal grammar and only then
casts. Values that overflow to infinity become NULL, so a NaN or infinity can never
reach an average.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions.text import _col, strip_ws

# Optional sign; digits with an optional fraction, or a bare fraction; optional exponent.
NUMBER_GRAMMAR = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The characters the grammar uses.
NUMBER_CHARS = "0123456789+-.eE"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _finite(v: Column) -> Column:
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def parse_grammar(text: Column) -> Column:
    """Double of text that wholly matches the number grammar, else NULL (no trimming).

    Over the grammar's own characters, Spark's decimal cast accepts exactly the
    grammar (its extra forms, such as ``inf``, ``1d`` or hex, need other letters),
    so a ``translate`` check replaces the regular expression on the hot path.
    """
    only_number_chars = F.translate(text, NUMBER_CHARS, "") == ""
    return _finite(F.when(only_number_chars, text.try_cast("double")))


def coerce_number(c: Column | str) -> Column:
    """Strict parse: strip white space, then the grammar; commas are not removed."""
    return parse_grammar(strip_ws(c))


def reported_digits(c: Column | str) -> Column:
    """A reported figure's text ready for the grammar: stripped, thousands commas removed.

    The suppression codes ``(D)``, ``(Z)``, ``D``, ``Z`` and the empty text hold no
    digit, so the grammar rejects them with or without their commas.
    """
    return F.translate(strip_ws(c), ",", "")


def parse_reported_number(c: Column | str) -> Column:
    """Parse a reported figure: strip, suppression codes to NULL, drop thousands commas.

    ``1,234.5`` gives 1234.5 and ``(D)`` gives NULL.
    """
    return parse_grammar(reported_digits(c))


def whole_int(v: Column | str) -> Column:
    """The integer of a whole number that fits 32 bits, else NULL."""
    v = _col(v)
    return F.when((v == F.floor(v)) & v.between(_INT_MIN, _INT_MAX), v.cast("int"))


def coerce_year(c: Column | str) -> Column:
    """Integer year when the strict number is whole and fits 32 bits, else NULL."""
    return whole_int(coerce_number(c))


def without_point_zero(text: Column | str) -> Column:
    """The text without one trailing ``.0``."""
    s = _col(text)
    return F.when(s.endswith(".0"), s.substr(F.lit(1), F.length(s) - 2)).otherwise(s)


def erosion_year_number(c: Column | str) -> Column:
    """The erosion export's year as a number: strip, drop one trailing ``.0``, parse."""
    return parse_grammar(without_point_zero(strip_ws(c)))


def truncate_to_int(v: Column) -> Column:
    """Truncate toward zero when the result fits 32 bits, else NULL."""
    return F.when((v > _INT_MIN - 1) & (v < _INT_MAX + 1), v.cast("int"))


def erosion_year(c: Column | str) -> Column:
    """Erosion year rule: ``2002.0`` gives 2002 and ``2004.5`` truncates to 2004."""
    return truncate_to_int(erosion_year_number(c))


def in_period(year: Column | str, lo: int = rules.YEAR_MIN, hi: int = rules.YEAR_MAX) -> Column:
    return _col(year).between(lo, hi)
