"""Reading the landing folder: delimited exports of unknown encoding, delimiter and layout.

The landing folder is a table with one row per file (``path``, ``modified``,
``length``, ``content`` bytes). Every step is a native column expression applied to
each file's row, so files are decoded and parsed in parallel across tasks with no
Python in the loop:

1. encoding from the bytes: a UTF-16 byte-order mark, a UTF-8 mark, any zero byte
   (UTF-16LE without a mark), valid UTF-8, else Latin-1 (which decodes any bytes);
2. text via ``decode`` and the header line;
3. delimiter from the header: a tab when it holds three or more, a comma when it
   separates fields, else the most frequent of semicolon, pipe and tab;
4. records and fields with quote-aware regular expressions: a double-quoted field may
   hold delimiters, line breaks and doubled quotes; blank lines are skipped.

Fields are then matched to header names, never by position, so files with reordered
or extra columns give the same rows. A file is one row, so its size is bounded by
Spark's 2 GB binary limit; parallelism comes from the number of files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.functions.text import na_to_null

ENCODING_UTF16 = "UTF-16"
ENCODING_UTF8_BOM = "UTF-8-BOM"
ENCODING_UTF16LE = "UTF-16LE"
ENCODING_UTF8 = "UTF-8"
ENCODING_LATIN1 = "ISO-8859-1"

DELIMITERS = (",", "\t", ";", "|")

_BOM_UTF16 = (bytearray(b"\xff\xfe"), bytearray(b"\xfe\xff"))
_BOM_UTF8 = bytearray(b"\xef\xbb\xbf")
_ZERO = bytearray(b"\x00")
_MAX_LEN = 2147483647


def under(files: DataFrame, prefix: str) -> DataFrame:
    """Files whose relative path starts with the prefix."""
    return files.where(F.col("path").startswith(prefix))


def detect_encoding(content: Column) -> Column:
    """Encoding name decided from the bytes, first rule that holds."""
    head2 = F.substring(content, 1, 2)
    head3 = F.substring(content, 1, 3)
    return (
        F.when(head2.isin([F.lit(b) for b in _BOM_UTF16]), F.lit(ENCODING_UTF16))
        .when(head3 == F.lit(_BOM_UTF8), F.lit(ENCODING_UTF8_BOM))
        .when(F.contains(content, F.lit(_ZERO)), F.lit(ENCODING_UTF16LE))
        .when(F.is_valid_utf8(content.cast("string")), F.lit(ENCODING_UTF8))
        .otherwise(F.lit(ENCODING_LATIN1))
    )


def survey_encoding(content: Column) -> Column:
    """UTF-8 if the bytes are valid, else UTF-16 by its byte-order mark; anything else is an error."""
    return (
        F.when(F.substring(content, 1, 3) == F.lit(_BOM_UTF8), F.lit(ENCODING_UTF8_BOM))
        .when(F.is_valid_utf8(content.cast("string")), F.lit(ENCODING_UTF8))
        .when(F.substring(content, 1, 2).isin([F.lit(b) for b in _BOM_UTF16]), F.lit(ENCODING_UTF16))
        .otherwise(F.raise_error(F.lit("a survey file is neither UTF-8 nor UTF-16")).cast("string"))
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """The file's text in its encoding, without any byte-order mark."""
    return (
        F.when(encoding == ENCODING_UTF16, F.decode(content, "UTF-16"))
        .when(encoding == ENCODING_UTF8_BOM, F.decode(F.substring(content, 4, _MAX_LEN), "UTF-8"))
        .when(encoding == ENCODING_UTF16LE, F.decode(content, "UTF-16LE"))
        .when(encoding == ENCODING_UTF8, F.decode(content, "UTF-8"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )


def first_line(text: Column) -> Column:
    """Text up to the first line feed, without a trailing carriage return."""
    return F.regexp_replace(F.regexp_extract(text, r"^([^\n]*)", 1), r"\r\z", "")


def detect_delimiter(header: Column) -> Column:
    """Field separator decided from the header line."""
    tabs = F.regexp_count(header, F.lit("\t"))
    comma_fields = F.regexp_count(F.concat(F.lit(","), header), F.lit(_split_pattern(",")))
    semis = F.regexp_count(header, F.lit(";"))
    pipes = F.regexp_count(header, F.lit(r"\|"))
    return (
        F.when(tabs >= 3, F.lit("\t"))
        .when(comma_fields > 1, F.lit(","))
        .when((semis > 0) & (semis >= pipes) & (semis >= tabs), F.lit(";"))
        .when((pipes > 0) & (pipes >= tabs), F.lit("|"))
        .when(tabs > 0, F.lit("\t"))
        .otherwise(F.lit(","))
    )


def _field_pattern(delimiter: str) -> str:
    rest = rf"[^{re.escape(delimiter)}\r\n]*+"
    return rf'(?:"(?:[^"]|"")*+"{rest}|{rest})'


def _record_pattern(delimiter: str) -> str:
    f = _field_pattern(delimiter)
    return rf"{f}(?:{re.escape(delimiter)}{f})*+"


def _split_pattern(delimiter: str) -> str:
    return rf"{re.escape(delimiter)}({_field_pattern(delimiter)})"


def _by_delimiter(delimiter: Column, build) -> Column:
    out = None
    for d in DELIMITERS:
        out = (F.when if out is None else out.when)(delimiter == d, build(d))
    return out


def split_records(text: Column, delimiter: Column) -> Column:
    """Non-blank records of the text, quote-aware (a quoted field may span lines)."""
    found = _by_delimiter(delimiter, lambda d: F.regexp_extract_all(text, F.lit(_record_pattern(d)), 0))
    return F.filter(found, lambda r: r != "")


def unquote(field: Column) -> Column:
    """Remove the double quotes around a field's text, undouble those in it, and keep what follows."""
    quoted = r'(?s)^"((?:[^"]|"")*+)"(.*)$'
    inner = F.regexp_replace(F.regexp_extract(field, quoted, 1), '""', '"')
    return F.when(field.rlike(quoted), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)


def split_fields(record: Column, delimiter: Column) -> Column:
    """The record's fields, unquoted, untrimmed.

    A delimiter is put in front, so that every field, an empty first one too, follows one.
    """
    led = F.concat(delimiter, record)
    raw = _by_delimiter(delimiter, lambda d: F.regexp_extract_all(led, F.lit(_split_pattern(d)), 1))
    return F.transform(raw, unquote)


def describe_files(
    files: DataFrame, delimiter: str | None = None, encoding_of: Callable[[Column], Column] = detect_encoding
) -> DataFrame:
    """Per file: path, encoding, text, header line, delimiter and header column names.

    The decoded text comes out of a one-element generator, so a later filter on any
    derived column (a missing column, the encoding) tests it without decoding again.
    """
    enc = files.select("path", "content", encoding_of(F.col("content")).alias("encoding"))
    text = enc.select("path", F.inline(F.array(F.struct(
        F.col("encoding"), decode_text(F.col("content"), F.col("encoding")).alias("text"),
    ))))
    head = text.withColumn("header", first_line(F.col("text")))
    delim = F.lit(delimiter) if delimiter is not None else detect_delimiter(F.col("header"))
    with_delim = head.withColumn("delimiter", delim)
    return with_delim.withColumn("columns", split_fields(F.col("header"), F.col("delimiter")))


def _checked_fields(columns: Column, fields: Column) -> Column:
    too_many = F.size(fields) > F.size(columns)
    message = F.lit("record has more fields than the header")
    return F.when(too_many, F.raise_error(message).cast("array<string>")).otherwise(fields)


def file_records(
    files: DataFrame,
    delimiter: str | None = None,
    required: Sequence[str] = (),
    what: str = "landing file",
    skip_incomplete: bool = False,
    encoding_of: Callable[[Column], Column] = detect_encoding,
) -> DataFrame:
    """Per data record: path, record (1-based), columns (header names), fields (cells).

    Cells are unquoted and untrimmed; empty cells and NA tokens are NULL. All records
    of a file, header included, come from its one row, so the header is carried
    along with no join or shuffle. The file is cut into record lines first and each
    line is split into fields on its own row, so only one record's fields are held at
    a time; the split sits in a one-element generator, so a filter above cannot inline
    it again. When ``required`` is given, the job fails naming the missing columns of
    any file lacking one, even a file with no data records; with ``skip_incomplete``
    such a file gives no records instead.
    """
    described = describe_files(files, delimiter, encoding_of)
    delim = F.col("delimiter")
    with_recs = described.select("path", "delimiter", split_records(F.col("text"), delim).alias("recs"))
    with_cols = with_recs.select(
        "path", "delimiter", "recs",
        split_fields(F.try_element_at(F.col("recs"), F.lit(1)), delim).alias("columns"),
    )
    lines = F.slice(F.col("recs"), F.lit(2), F.greatest(F.size("recs") - 1, F.lit(0)))
    if required:
        missing = missing_required(F.col("columns"), required)
        message = F.concat(
            F.lit(f"{what} "), F.col("path"), F.lit(" missing columns: "), F.array_join(missing, ", ")
        )
        otherwise = (
            F.array().cast("array<string>") if skip_incomplete
            else F.raise_error(message).cast("array<string>")
        )
        lines = F.when(F.size(missing) == 0, lines).otherwise(otherwise)
    exploded = with_cols.select("path", "delimiter", "columns", F.posexplode(lines).alias("pos", "line"))
    fields = F.transform(split_fields(F.col("line"), delim), lambda v: na_to_null(v))
    return exploded.select(
        "path",
        (F.col("pos") + 1).cast("bigint").alias("record"),
        "columns",
        F.inline(F.array(F.struct(_checked_fields(F.col("columns"), fields).alias("fields")))),
    )


def long_cells(records: DataFrame) -> DataFrame:
    """One row per record and header field: (path, record, field, value).

    A field absent from a short record is NULL, like an empty or NA-token cell.
    """
    cells = F.transform(
        F.col("columns"),
        lambda name, i: F.struct(
            name.alias("field"),
            F.when(i < F.size(F.col("fields")), F.get(F.col("fields"), i)).alias("value"),
        ),
    )
    return records.select("path", "record", F.inline(cells))


def cell(name: str) -> Column:
    """The text cell under header name ``name`` (first match), NULL when absent or NA."""
    pos = F.array_position(F.col("columns"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("fields"), pos - 1))


def wide_cells(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per record with one text column per requested header name."""
    return records.select("path", "record", *[cell(n).alias(n) for n in names])


def missing_required(columns: Column, required: Sequence[str]) -> Column:
    """Required names absent from the column list, in order."""
    checks = F.array(*[F.when(~F.array_contains(columns, F.lit(r)), F.lit(r)) for r in required])
    return F.filter(checks, lambda x: x.isNotNull())


def missing_alias_groups(columns: Column, groups: Sequence[Sequence[str]]) -> Column:
    """For each alias group with no name present, the group's first name, in order."""
    checks = F.array(*[
        F.when(~F.arrays_overlap(columns, F.array(*[F.lit(a) for a in g])), F.lit(g[0]))
        for g in groups
    ])
    return F.filter(checks, lambda x: x.isNotNull())


def first_alias(columns: Column, aliases: Sequence[str]) -> Column:
    """The first alias that is a column name, or NULL."""
    return F.coalesce(*[
        F.when(F.array_contains(columns, F.lit(a)), F.lit(a)) for a in aliases
    ])


SURVEY_ALIAS_GROUPS = (rules.YEAR_ALIASES, rules.STATE_ALIASES, rules.VALUE_ALIASES)


def missing_for_path(path: Column, columns: Column) -> Column:
    """Missing required columns of a landing file, by its folder."""
    return (
        F.when(path.startswith(rules.EROSION_PREFIX), missing_required(columns, rules.EROSION_REQUIRED))
        .when(path.startswith(rules.SURVEY_PREFIX), missing_alias_groups(columns, SURVEY_ALIAS_GROUPS))
        .otherwise(F.array().cast("array<string>"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Per landing file: path, ok, missing (required names absent from its header)."""
    described = describe_files(files)
    missing = missing_for_path(F.col("path"), F.col("columns"))
    return described.select("path", missing.alias("missing")).select(
        "path", (F.size("missing") == 0).alias("ok"), "missing"
    )
