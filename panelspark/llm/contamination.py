"""Find the passages of test sets in a corpus with a positional index.

Each test item is cut into phrases of consecutive words. The corpus is searched from the
rarest word of each phrase: its postings (document and position) are looked up, shifted by
the word's offset in the phrase, and compared with the rest of the phrase at that place.
Frequent words are never looked up, so the number of candidates stays near the number of
real matches. All of it runs as native Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import documents, small_side, stored
from panelspark.sources.tables import read_table

PHRASE_WORDS = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A document is contaminated if at least one of so many of its words lies in a test phrase.
CONTAMINATED_ONE_IN = 20


def item_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A to Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def phrases(items: DataFrame, id_column: str = "item_id", text_column: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """Every run of ``size`` words of each item as ``item_id``, ``phrase`` and ``terms``.

    An item of fewer words is one phrase; an item without words has none.
    """
    split = items.select(F.col(id_column).cast("string").alias("item_id"), item_words(F.col(text_column)).alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1))))
    return (
        split.where(F.size("words") > 0)
        .select("item_id", "words", starts.alias("start"))
        .select("item_id", F.slice("words", F.col("start"), size).alias("terms"))
        .select("item_id", F.xxhash64("terms").alias("phrase"), "terms")
    )


def find_phrases(texts: DataFrame, found: DataFrame, key: str, text_column: str = "text", slop: int | None = None) -> DataFrame:
    """Occurrences of phrases in texts: ``key``, ``phrase``, ``start``, ``length`` and ``exact``.

    ``start`` is the 0-based position of a word. With ``slop``, proximity matches are returned too:
    places where all terms of a phrase occur, in any order, within its length plus ``slop``
    words around its rarest term.
    """
    found = found.dropDuplicates(["phrase"])
    terms = stored(found.select(F.explode("terms").alias("term")).distinct(), "phrase-terms")
    words = texts.select(key, item_words(F.col(text_column)).alias("words"))
    counts = words.select(F.explode("words").alias("term")).join(small_side(terms), "term").groupBy("term").count()
    places = found.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    # A phrase with a term that no text has cannot occur, so only phrases with all terms counted stay.
    rarest = (
        places.join(counts, "term")
        .groupBy("phrase", "length")
        .agg(F.count("*").alias("present"), F.min(F.struct("count", "term", "offset")).alias("rarest"))
        .where(F.col("present") == F.col("length"))
        .select("phrase", "length", "rarest.term", "rarest.offset")
    )
    if slop is not None:
        rarest = rarest.join(found.select("phrase", "terms"), "phrase")
    rarest = stored(rarest, "rarest-terms")
    postings = words.select(key, "words", F.posexplode("words").alias("position", "term"))
    start = F.col("position") - F.col("offset")
    exact = (start >= 0) & (F.xxhash64(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length"))) == F.col("phrase"))
    matches = exact
    if slop is not None:
        first = F.greatest(F.col("position") - F.col("length") - slop + 1, F.lit(0))
        around = F.slice("words", first + 1, F.col("position") - first + F.col("length") + slop)
        matches = exact | (F.size(F.array_except("terms", around)) == 0)
    return (
        postings.join(small_side(rarest), "term")
        .where(matches)
        .select(key, "phrase", F.greatest(start, F.lit(0)).alias("start"), "length", exact.alias("exact"))
    )


def covered_words(spans: Column) -> Column:
    """Number of positions in the union of sorted (start, end) spans."""
    state = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))

    def add(s: Column, x: Column) -> Column:
        more = F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))
        return F.struct((s["total"] + more).alias("total"), F.greatest(s["end"], x["end"]).alias("end"))

    return F.aggregate(spans, state, add, lambda s: s["total"])


def contamination(texts: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``texts``: its words, the words inside test phrases, the items, and the verdict.

    Rows are told apart by id and text together, so repeated or null ids do no harm. A null or
    empty text has no words and is never contaminated.
    """
    row = F.xxhash64(id_column, text_column)
    listed = stored(phrases(items), "phrases")
    hits = stored(
        find_phrases(texts.select(row.alias("row"), text_column), listed, "row", text_column)
        .select("row", "phrase", "start", "length")
        .distinct(),
        "phrase-hits",
    )
    end = F.col("start") + F.col("length")
    spans = F.array_sort(F.collect_set(F.struct("start", end.alias("end"))))
    covered = hits.groupBy("row").agg(covered_words(spans).cast("long").alias("n_hit"))
    names = hits.select("row", "phrase").join(listed.select("phrase", "item_id").distinct(), "phrase")
    named = names.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    counted = texts.select(id_column, row.alias("row"), F.size(item_words(F.col(text_column))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(covered.join(named, "row"), "row", "left").select(
        id_column,
        "row",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark's items."""
    texts = documents(spark, source_dir).select("doc_id", "text")
    found = contamination(texts, read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
