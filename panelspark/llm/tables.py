"""Reading the corpus tables and storing intermediate tables where every executor sees them."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.tables import read_table
from panelspark.sources.workspace import checkpoint_root


# A table of short rows is broadcast up to this length.
BROADCAST_ROWS = 200_000


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


class Temporary(NamedTuple):
    """A stored table that its maker drops when no later step reads it."""

    rows: DataFrame
    folder: str

    def drop(self) -> None:
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def temporary(df: DataFrame, name: str) -> Temporary:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir``, to be dropped in the same run."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return Temporary(spark.read.schema(df.schema).parquet(path), path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The result survives lost executors and is computed once, however often it is used.
    """
    return temporary(df, name).rows


def small_side(table: DataFrame) -> DataFrame:
    """A stored table of short rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def frequent_from(counts: DataFrame, column: str = "n", rows: int = BROADCAST_ROWS) -> int:
    """The least value of ``column`` from which on ``counts`` has at most ``rows`` rows.

    Found from a histogram of a few hundred classes, so the rows themselves are never gathered.
    """
    classes = counts.groupBy(F.floor(16 * F.log2(column)).alias("class")).agg(F.count("*").alias("size"), F.min(column).alias("least"))
    total, least = 0, 1 << 62
    for size, value in classes.orderBy(F.desc("class")).select("size", "least").collect():
        total += size
        if total > rows:
            break
        least = value
    return least
