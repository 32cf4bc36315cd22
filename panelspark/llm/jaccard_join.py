"""Join documents whose sets of word n-grams are similar, by a grouped prefix join.

Sets are compared by hashes of their n-grams. With the hashes of every set in the same
order, two similar sets must share many of their first hashes, the head. So only heads are
exchanged at first: a set whose head has too few hashes in common with the others is done.
Of the rest, the most frequent hashes of a head are left out as far as a similar set is
still sure to share one of the remaining ones, the prefix.

Sets with the same prefix and size form a group. The groups that share a hash meet at the
set among them that has the fewest hashes of its own. Their members are verified against that
set first; only members that it doesn't link are compared with the others that meet there.
Large groups of copies so cost one comparison a member, and no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import text_arrays
from panelspark.llm.components import connected_components
from panelspark.llm.tables import documents, stored


def least_overlap(n, percent: int):
    """Hashes that a set of size n shares at least with a similar one."""
    return (n * percent + 99) // 100


def spare(n):
    """Hashes that a head has beyond the shortest prefix that is sure to meet a similar set's."""
    return n // 20


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the n-grams of each text; of all its words if they are fewer."""
    for _, data, bounds in text_arrays.text_blocks(column):
        found = text_arrays.words(text_arrays.lower_ascii(data), bounds)
        grams = text_arrays.windows(found.hashes, size)
        ends = np.searchsorted(found.rows, np.arange(len(bounds)))
        for first, last in zip(ends[:-1], ends[1:], strict=True):
            if last - first >= size:
                yield np.unique(grams[first : last - size + 1])
            else:
                yield text_arrays.windows(found.hashes[first:last], last - first) if last > first else found.hashes[:0]


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(text_arrays.mix(np.array([text_arrays.mix(hashes).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def heads(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``row``, ``n_shingles``, ``set`` and ``head`` for each ``row`` and ``text``, and its other columns."""
    names = [c for c in texts.columns if c != "text"]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, first = [], [], []
            for hashes in shingle_sets(batch["text"], size):
                n = len(hashes)
                sizes.append(n)
                sets.append(set_id(hashes))
                first.append(hashes[: n - least_overlap(n, percent) + 1 + spare(n)].view(np.int64))
            added = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(first, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *added], [*names, "n_shingles", "set", "head"])

    kept = ", ".join(f"`{c}` {t}" for c, t in texts.dtypes if c != "text")
    return texts.mapInArrow(sketched, f"{kept}, n_shingles bigint, set bigint, head array<bigint>")


def prefixes(sketches: DataFrame, percent: int) -> DataFrame:
    """``row``, ``set``, ``n``, ``rarity`` and ``prefix`` of the distinct sets that may have a similar one.

    The more other sets have the hashes of a head, the lower its ``rarity``.
    """
    sets = sketches.where("n_shingles > 0").groupBy("set").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("head").alias("head")
    )
    each = sets.select("set", "row", "n", F.size("head").alias("head_size"), F.explode("head").alias("hash"))
    counts = each.groupBy("hash").count().where("count > 1")
    shared = each.join(counts, "hash").groupBy("set", "row", "n", "head_size").agg(
        F.array_sort(F.collect_list(F.struct("count", "hash"))).alias("shared")
    )
    needed = F.expr(f"1 + (n * {percent} + 99) div 100 div 20").cast("int")  # spare() at the smallest similar size
    return shared.where(F.size("shared") >= needed).select(
        "set", "row", "n",
        (-F.aggregate("shared", F.lit(0).cast("long"), lambda total, x: total + x["count"]) / F.col("head_size")).alias("rarity"),
        F.slice("shared", F.lit(1), F.size("shared") - needed + 1)["hash"].alias("prefix"),
    )


def full_sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``set`` and all its ``hashes``, for the wanted ``row`` of ``texts``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                hashes = pa.array([x.view(np.int64) for x in shingle_sets(part["text"], size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["set"], hashes], ["set", "hashes"])

    rows = texts.select("row", "text").join(wanted.select("row", "set"), "row").select("set", "text")
    return rows.mapInArrow(hashed, "set bigint, hashes array<bigint>").groupBy("set").agg(F.first("hashes").alias("hashes"))


def lone_hashes(sets: DataFrame) -> DataFrame:
    """``set`` and ``lone``: how many of its hashes no other set has."""
    holders = sets.select("set", F.explode("hashes").alias("hash")).groupBy("hash")
    single = holders.agg(F.count("*").alias("n"), F.min("set").alias("set")).where("n = 1")
    return single.groupBy("set").agg(F.count("*").alias("lone"))


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays of distinct hashes overlap enough; sizes are compared first."""
    n, m = F.size(a), F.size(b)
    near = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    # The same as 100 * common >= percent * (n + m - common), with the intersection made once.
    return near & ((100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (n + m))


def links(texts: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of similar sets; enough of them to connect all that similar pairs connect."""
    found = stored(prefixes(sketches, percent).withColumn("group", F.xxhash64("n", "prefix")), "prefixes")
    sets = stored(full_sets(texts, found, size), "shingle-sets")
    # Hashes that only one set has are missing from every other set, which rules most of the rest out.
    found = found.join(lone_hashes(sets), "set", "left").fillna(0, "lone")
    found = stored(found.where(F.expr(f"100 * (n - lone) >= {percent} * n")), "close-prefixes")

    groups = found.groupBy("group").agg(
        F.first("prefix").alias("prefix"), F.first("n").alias("n"), F.min(F.struct(F.col("lone") / F.col("n"), "rarity", "set")).alias("best")
    )
    # Similar sets are in the same class of sizes or in neighbouring ones, so each set also visits the next.
    size_class = F.floor(F.log("n") / math.log(100 / percent) + 1e-9)
    postings = groups.select("group", "best", size_class.alias("class"), F.explode("prefix").alias("hash"))
    postings = postings.withColumn("class", F.explode(F.array("class", F.col("class") + 1)))
    centres = stored(postings.groupBy("hash", "class").agg(F.min("best").alias("centre")), "centres")
    meetings = postings.join(centres, ["hash", "class"]).select("group", F.col("centre.set").alias("centre")).distinct()
    members = found.select("group", "set", "n", "lone").join(meetings, "group").select("centre", "set", "n", "lone").join(sets, "set")
    central = sets.select(F.col("set").alias("centre"), F.col("hashes").alias("central"))
    linked = (F.col("set") == F.col("centre")) | similar(F.col("hashes"), F.col("central"), percent)
    judged = stored(members.join(central, "centre").select("centre", "set", "n", "lone", linked.alias("linked")), "judged")
    to_centre = judged.where("linked AND set != centre").select(F.col("set").alias("a"), F.col("centre").alias("b"))

    # Centres that are linked act as one hub; a member linked to any of them needs no more comparisons there.
    hubs = judged.where("linked").join(judged.select("centre").distinct().withColumnRenamed("centre", "set"), "set")
    hubs = hubs.groupBy(F.col("set").alias("centre")).agg(F.min("centre").alias("hub"))
    attached = stored(judged.join(hubs, "centre").groupBy("hub", "set", "n", "lone").agg(F.max("linked").alias("linked")), "attached")
    left = attached.where("NOT linked").select("hub", F.col("set").alias("a"), F.col("n").alias("m"), F.col("lone").alias("left_lone"))
    others = attached.join(left.select("hub").distinct(), "hub").join(sets, "set")
    left = left.join(sets.select(F.col("set").alias("a"), F.col("hashes").alias("left_hashes")), "a")
    new = F.col("linked") | (F.col("a") < F.col("set"))
    apart = F.expr(f"(lone + left_lone) * (100 + {percent}) <= (n + m) * (100 - {percent})")
    rest = left.join(others, "hub").where(new & apart & similar(F.col("left_hashes"), F.col("hashes"), percent))
    return to_centre.union(rest.select("a", F.when(F.col("linked"), F.col("hub")).otherwise(F.col("set")).alias("b")))


def similar_documents(texts: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` or more; a component is all that links connect, named by its
    smallest id. Words are in ASCII lower case. A text with fewer words is one n-gram; one
    without words has none, and is linked with nothing. Null ids never name a component of others.
    Sets are compared by 64-bit hashes.
    """
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    sketches = stored(heads(texts, size, percent), "heads")
    components = connected_components(links(texts.select("row", "text"), sketches, size, percent))
    named = sketches.where("n_shingles > 0").groupBy("set").agg(F.min("id").alias("first_id"))
    named = named.join(components.withColumnRenamed("node", "set"), "set", "left")
    named = stored(named.select("set", "first_id", F.coalesce("component", "set").alias("component")), "set-components")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, "component").select("set", "component_id")
    out = sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set"))
    return out.join(names, "set", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their four-word n-grams."""
    return similar_documents(documents(spark, source_dir), size=4, percent=85)
