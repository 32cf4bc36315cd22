"""Remove lines that repeat an earlier line of the corpus, but for a tenth of their words.

Two lines are near when replacing, inserting and leaving out words turns one into the other,
in as many edits as a tenth of the shorter line's words, and one at least.

Most lines have no near line. To find that out cheaply, each line is first known by a few of
its pairs of neighbouring words. An edit changes two pairs at most, so of any two near lines,
each keeps all but twice the edits of its pairs. If every line takes one pair more than that,
the first ones in an order that all lines share, then near lines have one of them in common.
The order starts with the longest words, which are the rarest.

Lines too short for two edits are found without comparing all that share a pair: each is written
out with each of its words left out in turn; near lines have such a variant in common, so equal
variants, joined by their hashes, find them. Of the lines that meet at a variant, only the
earliest is compared with the others: lines that leave out the word at the same place are all
near each other, and a line that equals the variant itself is near all of them.

Longer lines, which may differ in more words, are compared with lines of about their length that
share a pair with them: with the earliest ones first, and only those that are not near these with
all other earlier ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType
from pyspark.sql.window import Window

from panelspark.llm import text_arrays
from panelspark.llm.tables import documents, small_side, stored, temporary

# Of shorter lines only exact copies are removed: one word is much of their meaning.
MIN_WORDS = 6
# Near lines may differ by one edit for so many words of the shorter one, and by one at least.
WORDS_PER_EDIT = 10
# Lines of so many words or fewer are near each other only if they are one edit apart, or one of them has just so many.
SHORT_WORDS = 2 * WORDS_PER_EDIT
# Long lines are known by one pair more for so many words, and must share as many more.
WORDS_PER_MORE = 100
# A task remembers so many lines, to describe most copies only once.
SEEN_LINES = 1_000_000


def known_lines(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """What each line with words is compared by, which is much less than its text.

    ``key`` is the line's hash, ``place`` the id, the hash of the row and the line's number from 0.
    Only the first copy that a task meets has ``pairs``, and only lines of up to ``SHORT_WORDS`` words have ``line``.
    """
    lines = F.split(F.coalesce(text_column, F.lit("")), "\n")
    rows = texts.select(
        F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("keys"),
    )
    kind = StructType().add("id", texts.schema[id_column].dataType).add("row", LongType()).add("line_no", IntegerType())
    kind = kind.add("key", LongType()).add("words", IntegerType()).add("pairs", ArrayType(LongType()))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, done = batch["keys"].flatten().to_numpy(), 0
            for first, data, bounds in text_arrays.text_blocks(batch["text"], text_arrays.SMALL_BLOCK_BYTES):
                rows, line_no, bounds = line_bounds(data, bounds)
                key = keys[done : done + len(rows)]
                done += len(rows)
                found = text_arrays.words(data, bounds)
                sizes = np.bincount(found.rows, minlength=len(rows))
                some = np.flatnonzero(sizes)
                new = np.zeros(len(rows), bool)
                new[some] = [not (x in seen or seen.add(x)) for x in key[some].tolist()]
                if len(seen) > SEEN_LINES:
                    seen.clear()
                pairs, counts = first_pairs(found, sizes, new)
                ends = np.concatenate(([0], np.cumsum(counts[some]))).astype(np.int32)
                text = data.tobytes()
                short = [text[bounds[i] : bounds[i + 1]].removesuffix(b"\n") if sizes[i] <= SHORT_WORDS else None for i in some.tolist()]
                rows = pa.array(rows[some] + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(rows), batch["row"].take(rows), pa.array(line_no[some].astype(np.int32)), pa.array(key[some]),
                        pa.array(sizes[some].astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs)),
                        word_parity(found, some), pa.array(short, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "row", "line_no", "key", "words", "pairs", "parity", "line"],
                )

    found = rows.mapInArrow(known, kind.add("parity", ArrayType(LongType())).add("line", StringType()))
    return found.select("key", F.struct("id", "row", "line_no").alias("place"), "words", "pairs", "parity", "line")


def line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the number of each line of a block of texts, and the start of each, with the end of the last."""
    starts = np.flatnonzero(data == 10) + 1
    counts = np.diff(np.searchsorted(starts, bounds, "right")) + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    line_no = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, line_no, np.sort(np.concatenate((bounds, starts)))


def variants(lines: DataFrame) -> DataFrame:
    """The hash of each ``line`` with one ``word`` left out, by its place; -1: the whole line."""

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, data, bounds in text_arrays.text_blocks(batch["line"]):
                found = text_arrays.words(data, bounds)
                starts = np.searchsorted(found.rows, np.arange(len(bounds)))
                for first, last in zip(starts[:-1], starts[1:], strict=True):
                    sums = text_arrays.prefix_sums(found.hashes[first:last])
                    rest = (sums[-1] - sums[1:]) * np.uint64(text_arrays.INVERSE)
                    out.append(text_arrays.mix(np.concatenate((sums[-1:], sums[:-1] + rest))).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["no"], pa.array(out, pa.list_(pa.int64()))], ["no", "variants"])

    each = lines.mapInArrow(left_out, "no bigint, variants array<bigint>")
    return each.select("no", F.posexplode("variants").alias("word", "variant")).withColumn("word", F.col("word") - 1)


def first_pairs(found: text_arrays.Words, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of words that the ``wanted`` lines of a block are known by, and how many each line has.

    A pair is 48 bits wide: its length, longest first, and a hash. Below the number of its line, pairs so sort as plain numbers.
    """
    wanted = wanted & (sizes >= MIN_WORDS)
    same = np.flatnonzero((found.rows[1:] == found.rows[:-1]) & wanted[found.rows[1:]])
    lengths = found.ends - found.starts
    lengths = np.minimum(lengths[same] + lengths[same + 1], 63).astype(np.uint64)
    pairs = text_arrays.mix(found.hashes[same] * np.uint64(text_arrays.BASE) + found.hashes[same + 1])
    pairs = (np.uint64(63) - lengths) << np.uint64(42) | pairs >> np.uint64(22)
    rows, chosen, counts = found.rows[same], [np.zeros(0, np.int64)], np.zeros(len(sizes), np.int64)
    for first in range(0, len(sizes), 1 << 16):
        start, end = np.searchsorted(rows, (first, first + (1 << 16)))
        each = np.sort((rows[start:end] - first).astype(np.uint64) << np.uint64(48) | pairs[start:end])
        each = each[np.diff(each, prepend=~each[:1]) != 0]
        row = (each >> np.uint64(48)).astype(np.int64) + first
        per_row = np.bincount(row - first, minlength=1)
        rank = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        kept = rank <= 2 * np.maximum(1, sizes[row] // WORDS_PER_EDIT) + sizes[row] // WORDS_PER_MORE
        chosen.append((each[kept] & np.uint64((1 << 48) - 1)).view(np.int64))
        counts += np.bincount(row[kept], minlength=len(sizes))
    return np.concatenate(chosen), counts


def word_parity(found: text_arrays.Words, lines: np.ndarray) -> pa.Array:
    """256 bits for each of the ``lines`` that have words: whether the number of words with each low byte of the hash is odd.

    The first, second, ... copy of a word each has a hash of its own. An edit takes the last copy
    of one word away, adds one of another, or both, so it changes two bits at most.
    """
    parts = [np.zeros((0, 4), np.uint64)]
    for first in range(0, len(lines), 1 << 16):
        part = lines[first : first + (1 << 16)]
        start, end = np.searchsorted(found.rows, (part[0], part[-1] + 1))
        # Sorted as plain numbers, with the number of the line above 48 bits of the hash.
        place = np.searchsorted(part, np.arange(part[0], part[-1] + 1))
        rows = place[found.rows[start:end] - part[0]].astype(np.uint64)
        words = np.sort(rows << np.uint64(48) | found.hashes[start:end] >> np.uint64(16))
        starts = np.flatnonzero(np.diff(words, prepend=~words[:1]))
        copy = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
        low = (words ^ (copy.astype(np.uint64) * np.uint64(text_arrays.BASE) >> np.uint64(24))) & np.uint64(255)
        lines_from = np.searchsorted(words, np.arange(len(part), dtype=np.uint64) << np.uint64(48))
        bits, which = np.uint64(1) << (low & np.uint64(63)), low >> np.uint64(6)
        parts.append(np.stack([np.bitwise_xor.reduceat(np.where(which == i, bits, np.uint64(0)), lines_from) for i in range(4)], 1))
    ends = pa.array(np.arange(len(lines) + 1, dtype=np.int32) * 4)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).ravel().view(np.int64)))


def allowed_edits(words: Column) -> Column:
    """How many edits a line of so many words may be away from a longer one."""
    return F.greatest(F.lit(1), F.floor(words / WORDS_PER_EDIT))


def shared_pairs(lines: DataFrame) -> DataFrame:
    """``key``, ``words`` and ``pair`` for each pair by which different lines of about the same length are known.

    ``need`` is how many a near line shares at least: those that twice the allowed edits leave, or one.
    """
    need = F.greatest(F.lit(1), F.size("pairs") - 2 * allowed_edits(F.col("words"))).cast("int")
    pairs = lines.select("key", "words", need.alias("need"), F.explode("pairs").alias("pair"))
    same = Window.partitionBy("pair")
    shared = pairs.withColumns({"least": F.min("key").over(same), "most": F.max("key").over(same)}).where("least < most")
    # If the next shorter and the next longer line differ too much in length, so do all others.
    order = same.orderBy("words", "key")
    shared = shared.dropDuplicates(["pair", "key"]).withColumns({"shorter": F.lag("words").over(order), "longer": F.lead("words").over(order)})
    close = (F.col("words") - F.col("shorter") <= allowed_edits(F.col("shorter"))) | (F.col("longer") - F.col("words") <= allowed_edits(F.col("words")))
    return shared.where(close).select("key", "words", "need", "pair")


def word_edits(a: list[bytes], b: list[bytes]) -> int:
    """The fewest words to replace, insert or leave out to turn one list into the other.

    Myers' bit-parallel algorithm: bit i of ``up`` and ``down`` tells whether the distance
    rises or falls by one from the first i to the first i + 1 words of ``a``.
    """
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    same = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - same], b[: len(b) - same]
    if not a or not b:
        return len(a) + len(b)
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, edits = full, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        flat = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | (full & ~(flat | up)), up & flat
        edits += bool(right_up & last) - bool(right_down & last)
        right_up = (right_up << 1 | 1) & full
        right_down = (right_down << 1) & full
        vertical = equal | down
        up, down = right_down | (full & ~(vertical | right_up)), right_up & vertical
    return edits


@F.udf(BooleanType())
def near_lines(a: str, b: str) -> bool:
    """Whether two lines differ by no more edits than their length allows."""
    # Bytes are split at ASCII white space only, as everywhere here.
    a, b = a.encode().split(), b.encode().split()
    edits = max(1, min(len(a), len(b)) // WORDS_PER_EDIT)
    return len(set(a) - set(b)) <= edits and word_edits(a, b) <= edits


@F.udf(BooleanType())
def one_edit_apart(a: str, b: str) -> bool:
    """Whether one word replaced, inserted or left out, or none, turns one line into the other."""
    a, b = sorted((x.encode().split() for x in (a, b)), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def with_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of line numbers ``no`` and ``other``, with ``line`` and ``other_line``."""
    others = lines.select(F.col("no").alias("other"), F.col("line").alias("other_line"))
    return pairs.join(lines.select("no", "line"), "no").join(others, "other")


def lines_at(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``no`` and ``line`` of the lines at each ``place``, from the texts with their ``row`` hashes."""
    wanted = places.groupBy("place.row").agg(F.collect_list(F.struct("no", "place.line_no")).alias("wanted"))
    found = texts.join(small_side(stored(wanted, "wanted-lines")), "row").select("wanted", F.split("text", "\n").alias("lines"))
    found = found.select(F.explode(F.transform("wanted", lambda x: F.struct(x["no"].alias("no"), F.get("lines", x["line_no"]).alias("line")))).alias("found"))
    return found.select("found.*").dropDuplicates(["no"])


def near_earlier(numbered: DataFrame) -> DataFrame:
    """``no`` of the lines that have a near line at an earlier place.

    ``numbered`` holds ``line`` and ``no``, which rises with the place, of different lines.
    """
    each = variants(numbered.select("no", "line"))
    alike = each.groupBy("variant", "word").agg(F.min("no").alias("least"), F.count("*").alias("n"))
    whole = F.col("word") == -1
    by_variant = alike.groupBy("variant").agg(
        F.sum("n").alias("n"), F.min(F.when(whole, F.col("least"))).alias("whole"), F.min(F.when(~whole, F.col("least"))).alias("part")
    )
    firsts = temporary(
        alike.join(by_variant.where("n > 1").drop("n"), "variant").select(
            "variant", "word", F.least("least", F.when(whole, F.col("part")).otherwise(F.col("whole"))).alias("least")
        ),
        "first-variants",
    )
    pairs = each.join(firsts.rows, ["variant", "word"]).where("least < no").select("no", F.col("least").alias("other"))
    found = stored(with_lines(stored(pairs.distinct(), "line-pairs"), numbered).where(one_edit_apart("line", "other_line")).select("no").distinct(), "one-edit")
    firsts.drop()
    return found


def near_earlier_long(shared: DataFrame, lines: DataFrame, gone: DataFrame, texts: DataFrame) -> DataFrame:
    """``no`` of the lines, long enough for two edits or more, that have a near line at an earlier place.

    ``shared`` holds the shared pairs, ``lines`` the ``key``, ``no``, ``place`` and ``parity`` of different
    lines, ``gone`` the numbers that need no search, and ``texts`` the texts with their ``row`` hashes.
    """
    long = lines.where(F.col("words") >= 2 * WORDS_PER_EDIT).select("key", "no", "parity")
    long = long.join(gone.withColumn("gone", F.lit(True)), "no", "left")
    long = stored(shared.join(long, "key").drop("key"), "long-lines")
    # Most lines that are not near differ too much in length or parity, or share too few pairs, which spares reading them.
    edits = F.floor(F.least("words", "other_words") / WORDS_PER_EDIT)
    changed = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(4))
    close = (F.abs(F.col("words") - F.col("other_words")) <= edits) & (changed <= 2 * edits)

    def near(pairs: DataFrame) -> DataFrame:
        shared_by = pairs.where(close).groupBy("no", "other").agg(F.count("*").alias("n"), F.min(F.least("need", "other_need")).alias("need"))
        pairs = stored(shared_by.where("n >= need").select("no", "other"), "line-pairs")
        numbers = pairs.select("no").union(pairs.select("other")).distinct()
        found = stored(lines_at(texts, lines.select("no", "place").join(numbers, "no")), "long-texts")
        return stored(with_lines(pairs, found).where(near_lines("line", "other_line")).select("no").distinct(), "near-lines")

    # Near lines are in the same class of lengths or in neighbouring ones.
    size_class = F.floor(F.log("words") / math.log(1 + 1 / WORDS_PER_EDIT) + 1e-9).cast("int")
    compared = ("no", "words", "need", "parity")
    earliest = F.first(F.struct(*compared)).over(Window.partitionBy("pair", "class").orderBy("no"))
    first = long.withColumn("class", size_class).withColumn("first", earliest).where("gone IS NULL AND first.no < no")
    found = near(first.select(*compared, *(F.col(f"first.{c}").alias("other" if c == "no" else f"other_{c}") for c in compared)))
    open_lines = long.where("gone IS NULL").drop("gone").join(found, "no", "left_anti")
    near_class = F.explode(F.array(*(size_class + i for i in (-1, 0, 1)))).alias("class")
    others = long.select("pair", size_class.alias("class"), *(F.col(c).alias("other" if c == "no" else f"other_{c}") for c in compared))
    return found.union(near(open_lines.select("*", near_class).join(others, ["pair", "class"]).where("other < no")))


def dedup_lines(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each line that repeats an earlier one, but for a tenth of its words or a single one.

    Earlier is a smaller id, or the same document and a smaller line number. Lines are judged
    as they stand in the input. Of lines of fewer than ``MIN_WORDS`` words only exact copies are
    removed; lines without words stay. Adds ``n_lines`` and ``n_removed``. A null text stays null and has no lines; repeated rows of one id and text are
    treated alike. Every row and every other column stays.
    """
    lines = temporary(known_lines(texts, id_column, text_column), "known-lines")
    shared = temporary(shared_pairs(lines.rows), "shared-pairs")
    first = lines.rows.groupBy("key").agg(F.min(F.struct("place", "words", "parity", "line")).alias("first"), F.count("*").alias("copies"))
    first = first.join(shared.rows.select("key", F.lit(True).alias("wanted")).distinct(), "key", "left").where("wanted OR copies > 1")
    first = temporary(first.select("key", "first.*", "copies", "wanted"), "first-lines")
    compared = first.rows.where("wanted").drop("copies", "wanted").orderBy("place").withColumn("no", F.monotonically_increasing_id())
    compared = temporary(compared, "compared-lines")
    # A pair of lines of which one is too short for two edits has no longer one than this.
    one_edit = near_earlier(compared.rows.where(F.col("words") <= SHORT_WORDS))
    rows = texts.select(F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    repeated = one_edit.union(near_earlier_long(shared.rows, compared.rows, one_edit, rows))
    repeated = compared.rows.select("key", "no").join(repeated, "no").select("key", F.lit(True).alias("gone"))
    judged = first.rows.join(repeated, "key", "left").where("gone OR copies > 1")
    judged = judged.select("key", F.col("place").alias("kept"), F.coalesce("gone", F.lit(False)).alias("gone"))
    removed = (
        lines.rows.select("key", "place").join(judged, "key").where(F.col("gone") | (F.col("place") > F.col("kept")))
        .groupBy(F.col("place.row").alias("__row")).agg(F.collect_set("place.line_no").alias("__removed"))
    )
    removed = stored(removed, "removed-lines")
    for table in (lines, shared, first, compared):
        table.drop()
    split = F.split(text_column, "\n")
    none = F.array().cast("array<int>")
    out = texts.withColumn("__row", F.xxhash64(id_column, text_column)).join(removed, "__row", "left")
    out = out.withColumn("__removed", F.coalesce("__removed", none))
    kept = F.filter(split, lambda line, i: ~F.array_contains("__removed", i))
    return out.withColumns({
        "n_lines": F.coalesce(F.size(split), F.lit(0)).cast("long"),
        "n_removed": F.size("__removed").cast("long"),
        text_column: F.when(F.size("__removed") == 0, F.col(text_column)).otherwise(F.array_join(kept, "\n")),
    }).drop("__row", "__removed")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return dedup_lines(documents(spark, source_dir).select("doc_id", "text"))
