"""Erosion files ingested as they land, failing files quarantined, rows tagged by file.

The landing table (one row per file with its bytes) is read as a stream. Each
micro-batch holds some arriving files; for each batch the job

1. drops files already recorded as processed by an earlier batch (a file delivered
   twice is applied once);
2. validates the header of every file; a file missing required columns goes to
   the quarantine table with its missing columns and adds no rows;
3. ingests every other file alone by the erosion rules (decode, clean, filter),
   tagging each row with the file's path, and appends the rows to the staged table;
4. records the batch's files as processed.

All three tables are written per batch id (``batch=<id>``), overwriting that batch's
own folder, so a batch replayed after a restart replaces its own output instead of
adding it twice; Spark's checkpoint records which batches committed, so a restart
resumes at the next file. Results do not depend on batch boundaries or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelspark import rules
from panelspark.plans.ingest import clean_erosion
from panelspark.sources import landing
from panelspark.sources.staging import path_exists

ROWS_SCHEMA = StructType([
    StructField("path", StringType(), True),
    StructField("year", IntegerType(), True),
    StructField("state", StringType(), True),
    StructField("erosion_sheet_rill_ton_acre_yr", DoubleType(), True),
])

QUARANTINE_SCHEMA = StructType([
    StructField("path", StringType(), True),
    StructField("missing", ArrayType(StringType()), True),
])

PROCESSED_SCHEMA = StructType([
    StructField("path", StringType(), True),
    StructField("ok", BooleanType(), True),
    StructField("batch_id", LongType(), True),
])


class LandingErosionTables:
    """Folders of the staged rows, the quarantine and the processed-files log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        path = self.folder(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).select(*schema.fieldNames())

    def rows(self) -> DataFrame:
        return self.read("erosion", ROWS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.read("quarantine", QUARANTINE_SCHEMA)

    def processed(self, before_batch: int | None = None) -> DataFrame:
        path = self.folder("processed")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], PROCESSED_SCHEMA)
        df = self.spark.read.parquet(path)
        if before_batch is not None:
            df = df.where(F.col("batch") < before_batch)
        return df.select(*PROCESSED_SCHEMA.fieldNames())

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder(name)}/batch={batch_id}")


def ingest_batch(tables: LandingErosionTables, files: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of landing files to the three tables."""
    done = tables.processed(before_batch=batch_id).select("path")
    # A file delivered more than once counts once, as first modified.
    row = F.struct(*[F.col(c) for c in files.columns])
    first = files.groupBy("path").agg(F.min_by(row, F.struct("modified", "length")).alias("file")).select("file.*")
    fresh = first.join(done, "path", "left_anti")
    checked = landing.validate_files(fresh)
    tables.write("quarantine", checked.where(~F.col("ok")).select("path", "missing"), batch_id)
    valid = fresh.join(checked.where("ok").select("path"), "path", "left_semi")
    records = landing.file_records(valid, required=rules.EROSION_REQUIRED, skip_incomplete=True)
    rows = clean_erosion(landing.wide_cells(records, rules.EROSION_REQUIRED), keep=["path"])
    tables.write("erosion", rows.select(*ROWS_SCHEMA.fieldNames()), batch_id)
    tables.write("processed", checked.select("path", "ok", F.lit(batch_id).cast("bigint").alias("batch_id")), batch_id)


def run_landing_erosion_stream(
    spark: SparkSession,
    source_path: str,
    target_dir: str,
    checkpoint_dir: str,
    prefix: str = rules.EROSION_PREFIX,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landing file available under ``source_path``, then stop.

    Returns the staged erosion rows, tagged by path, after the run.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = landing.under(reader.parquet(source_path), prefix)
    tables = LandingErosionTables(spark, target_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(tables, batch, batch_id)

    query = (
        files.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.rows()
