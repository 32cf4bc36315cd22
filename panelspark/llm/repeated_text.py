"""Remove long strings that occur earlier in the corpus, wherever they start.

Only the first ``size`` bytes of suffixes matter, so suffixes are sorted by those alone,
most significant digits first, and equal ones are the repeated strings. The passes:

1. The first digit of a string is its anchor: of its short substrings the one with the least
   hash. Neighbouring strings mostly have the same anchor, and equal strings always do, at
   the same place. So only one row for each anchor is exchanged, not one for each byte.
2. The next digit is what the strings of a few neighbouring starts have in common, counted from
   the anchor; the last one is the whole string.

Every pass sorts groups of neighbouring strings by such a digit, their core, and by all that the
group covers. A core that occurs once ends its group. What a group covers may have occurred
before: then all its strings are repeats. Only the first places of cores whose groups differ, that
is, near the ends of repeated passages, are divided further for the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import text_arrays
from panelspark.llm.tables import Temporary, documents, stored, temporary

REPEATED_BYTES = 100
ANCHOR_BYTES = 32
# Starts in a group of strings in the passes after the anchors; the last pass takes single strings.
GROUP_STARTS = (8, 1)
GROUP_TYPE = "core bigint, around bigint, first int, last int, at int"
RESULTS = ("n_bytes", "n_removed", "n_spans", "kept")


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    return text_arrays.mix((sums[ends] - sums[starts]) * inverse[starts])


def anchors(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, surroundings hash, first and last start of the strings of each anchor, and its place.

    Places are counted from the beginning of the row.
    """
    none = np.zeros(0, np.int64)
    if len(data) < size:
        return (none,) * 6
    inverse, sums = text_arrays.powers(text_arrays.INVERSE, len(data) + 1), text_arrays.prefix_sums(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = substring_hashes(sums, at, at + ANCHOR_BYTES, inverse)
    # The least hash, and the first of equal ones, among the substrings of each string.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach, wanted = 1, size - ANCHOR_BYTES + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchor))
    row = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + size <= bounds[row + 1]
    starts, anchor, row = starts[inside], anchor[inside], row[inside]
    if not len(starts):
        return (none,) * 6
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
    first, last = starts[new], starts[np.concatenate((new[1:], [len(starts)])) - 1]
    anchor, row = anchor[new], row[new]
    around = substring_hashes(sums, first, last + size, inverse)
    around = text_arrays.mix(around ^ ((anchor - first) * 4096 + last - first).astype(np.uint64))
    return row, hashes[anchor].view(np.int64), around.view(np.int64), *(at - bounds[row] for at in (first, last, anchor))


def anchor_rows(texts: DataFrame, size: int) -> DataFrame:
    """``id``, ``tag`` and the group of strings of each anchor of each text."""
    kind = dict(texts.dtypes)["id"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in text_arrays.text_blocks(batch["text"]):
                row, *columns = anchors(data, bounds, size)
                rows = pa.array(row + start)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["tag"].take(rows), *(pa.array(c) for c in columns[:2]),
                     *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                    ["id", "tag", "core", "around", "first", "last", "at"],
                )

    return texts.mapInArrow(found, f"id {kind}, tag int, {GROUP_TYPE}")


def divided(data: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray, size: int, starts: int) -> tuple[np.ndarray, ...]:
    """Divide groups of strings by their distance from the anchor, ``starts`` strings to a group.

    The core is what all strings of a full group share, so a group cut short has the same one.
    """
    nearest, farthest = (at - last) // starts, (at - first) // starts
    counts = farthest - nearest + 1
    of = np.repeat(np.arange(len(at)), counts)
    number = np.arange(len(of)) - (np.cumsum(counts) - counts - nearest)[of]
    inner = at[of] - number * starts
    begin, end = np.maximum(first[of], inner - starts + 1), np.minimum(last[of], inner)
    inverse, sums = text_arrays.powers(text_arrays.INVERSE, len(data) + 1), text_arrays.prefix_sums(data)
    core = text_arrays.mix(substring_hashes(sums, inner, inner - starts + 1 + size, inverse) ^ number.astype(np.uint64))
    around = substring_hashes(sums, begin, end + size, inverse)
    around = text_arrays.mix(around ^ ((inner - begin) * 4096 + end - begin).astype(np.uint64))
    return core.view(np.int64), around.view(np.int64), begin, end, at[of]


def divided_rows(texts: DataFrame, size: int, starts: int) -> DataFrame:
    """``id``, ``tag`` and the smaller groups of strings within the ``groups`` of each text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch["text"][i].as_py().encode(), np.uint8)
                groups = batch["groups"][i].values
                places = (groups.field(k).to_numpy().astype(np.int64) for k in range(3))
                core, around, *places = divided(data, *places, size, starts)
                rows = pa.array(np.full(len(core), i))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["tag"].take(rows), pa.array(core), pa.array(around), *(pa.array(p.astype(np.int32)) for p in places)],
                    ["id", "tag", "core", "around", "first", "last", "at"],
                )

    kind = dict(texts.dtypes)["id"]
    return texts.select("id", "tag", "text", "groups").mapInArrow(found, f"id {kind}, tag int, {GROUP_TYPE}")


def same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.tag") == F.col(f"{b}.tag"))


def sorted_groups(rows: DataFrame, size: int) -> tuple[DataFrame, Temporary]:
    """One pass: the spans of groups that occur earlier, and the first place of each distinct group."""
    groups = temporary(rows.select("core", "around", F.struct("id", "tag", "first", "last", "at").alias("place")), "string-groups")
    kinds = temporary(groups.rows.groupBy("core", "around").agg(F.min("place").alias("earliest"), F.count("*").alias("n")), "distinct-groups")
    repeats = groups.rows.join(kinds.rows.where("n > 1"), ["core", "around"]).where("place > earliest").select("place.*")
    spans = stored(repeats.select("id", "tag", F.col("first").alias("start"), (F.col("last") + size).alias("end")), "repeats")
    groups.drop()
    return spans, kinds


def repeated_spans(texts: DataFrame, size: int = REPEATED_BYTES) -> DataFrame:
    """Per ``id`` and ``tag`` the sorted ``spans`` (start, end) of strings that start earlier too.

    ``texts`` has ``id``, ``tag`` (tells texts of one id apart) and ``text``. Spans may overlap.
    """
    rows = anchor_rows(texts, size)
    often = rows.groupBy("core").count().where("count > 1").select("core")
    repeats, kinds = sorted_groups(rows.join(often, "core"), size)
    for starts in GROUP_STARTS:
        mixed = kinds.rows.groupBy("core").count().where("count > 1").select("core")
        undecided = kinds.rows.join(mixed, "core").select("earliest.*")
        groups = undecided.groupBy("id", "tag").agg(F.collect_set(F.struct("first", "last", "at")).alias("groups"))
        t, g = texts.alias("t"), groups.alias("g")
        rows = divided_rows(t.join(g, same_text("t", "g")).select("t.*", "g.groups"), size, starts)
        found, smaller = sorted_groups(rows, size)
        kinds.drop()
        repeats, kinds = repeats.union(found), smaller
    kinds.drop()
    return repeats.groupBy("id", "tag").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeats(texts: DataFrame, size: int = REPEATED_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte out that lies in a string of ``size`` bytes which also starts earlier.

    Earlier is a smaller id, or the same text and a smaller start. Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs cut out) and ``kept``, the remaining bytes, which may end within a character.
    A null text counts as empty. Repeated rows of one id and text are treated alike. Columns of
    ``texts`` with the names of the added ones are replaced; an empty table gives an empty one.
    """
    tagged = texts.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    tagged = tagged.withColumn("tag", F.hash("text"))
    spans = stored(repeated_spans(tagged, size), "spans").alias("r")

    kind = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"

    @F.arrow_udf(kind)
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(column, spans, strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                np.add.at(change, found.values.field(0).to_numpy(), 1)
                np.add.at(change, found.values.field(1).to_numpy(), -1)
            gone = np.cumsum(change) > 0
            runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
            out.append((len(data), int(gone.sum()), int(runs), data[~gone[:-1]].tobytes()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(RESULTS))

    t = texts.select(
        F.struct(*[F.col(f"`{c}`") for c in texts.columns]).alias("row"), F.col(id_column).alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    ).withColumn("tag", F.hash("text")).alias("t")
    joined = t.join(spans, same_text("t", "r"), "left").select("t.row", cut("t.text", "r.spans").alias("cut"))
    return joined.select(*(F.col(f"row.`{c}`") for c in texts.columns if c not in RESULTS), "cut.*")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the removal of repeated strings of 100 bytes leaves of every document."""
    found = remove_repeats(documents(spark, source_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
