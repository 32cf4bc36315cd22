"""Spread records over weighted shards by rendezvous hashing.

Every record scores each shard with a hash of its own key and the shard's number; the
highest score wins. The score depends on nothing else, so a new shard only takes the
records for which it scores highest, and no record moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.tables import documents, stored

SHARDS = 40


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that ``key`` belongs to.

    A shard's expected share of the keys is its weight divided by the sum of weights. Shards
    of weight 0 get nothing. A null key is a key like any other; equal keys share a shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one at least must be positive")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
            scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"]


def number_in_shards(assigned: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Rows are stored first and numbered within (shard, stored partition); the counts of the
    partitions before give each its start. So no task ever holds a whole shard, even if all
    rows are alike. An empty frame stays empty.
    """
    part, place, count, start = (f"__{x}_{slot}" for x in ("part", "place", "count", "start"))
    places = {part: F.spark_partition_id(), place: F.monotonically_increasing_id()}
    rows = stored(assigned.withColumns(places), "shards")
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(shard, part)
        .agg(F.count("*").alias(count))
        .select(shard, part, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(start))
    )
    within = Window.partitionBy(shard, part).orderBy(place)
    numbered = rows.withColumn(slot, F.row_number().over(within).cast("long") - 1)
    return numbered.join(starts, [shard, part]).withColumn(slot, F.col(slot) + F.col(start)).drop(part, place, start)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document, and its shard if one more were added.

    The size is the text's UTF-8 length plus 16 bytes of framing; a null text has no bytes.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    assigned = documents(spark, source_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return number_in_shards(assigned).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
