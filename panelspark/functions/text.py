"""Text cleaning as native column expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark import rules

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, Ogham space mark, en quad
# through hair space (U+2000 to U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A character that is neither a letter nor a space: a letter after it starts a run.
_BREAK_AFTER = r"([^\p{L} ])"
_ASCII_LETTERS_AND_SPACE = "abcdefghijklmnopqrstuvwxyz "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL.

    ``trim`` with a character set needs no regular expression.
    """
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def collapse_ws(c: Column | str) -> Column:
    """Strip, and replace every inner run of Unicode white space by one space."""
    spaced = F.trim(F.translate(_col(c), UNICODE_WHITESPACE, " " * len(UNICODE_WHITESPACE)))
    return F.when(spaced.contains("  "), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def normalize_label(c: Column | str, lower: bool = False) -> Column:
    """Strip surrounding white space and optionally lower-case."""
    out = strip_ws(c)
    return F.lower(out) if lower else out


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Matches Python's ``str.title``: ``o'neil-x`` gives ``O'Neil-X`` and ``u.s.`` gives
    ``U.S.``. Non-letter characters are copied unchanged.

    ``initcap`` starts words only after spaces, so a space is inserted after every
    character that is neither a letter nor a space (which makes the next letter
    start a word), ``initcap`` is applied, and exactly those inserted spaces are
    removed again: each follows such a character directly. Text made only of ASCII
    letters and spaces, nearly every state name, takes ``initcap`` directly. Both
    paths are plain expressions, so the projection keeps whole-stage code generation.
    """
    col = _col(c)
    plain = F.translate(F.lower(col), _ASCII_LETTERS_AND_SPACE, "") == ""
    spaced = F.regexp_replace(col, _BREAK_AFTER, "$1 ")
    general = F.regexp_replace(F.initcap(spaced), _BREAK_AFTER + " ", "$1")
    return F.when(plain, F.initcap(col)).otherwise(general)


def clean_state(c: Column | str) -> Column:
    """Strip, collapse inner white space to one space, then title-case.

    ``NORTH  DAKOTA`` gives ``North Dakota``; white space only gives ``''``.
    """
    return title_case(collapse_ws(c))


def na_to_null(c: Column | str, tokens: Iterable[str] = rules.NA_TOKENS) -> Column:
    """NULL for an empty cell or an exact missing-value token, else the cell unchanged."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)) & (col != ""), col)
