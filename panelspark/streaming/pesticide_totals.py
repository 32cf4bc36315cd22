"""Pesticide totals per (year, state, crop), maintained while pesticide rows arrive.

The stream is Spark's stateful aggregation: each micro-batch's rows are cleaned as
in the batch ingest and added to the per-key sums held in the state store, which is
saved in the checkpoint. In update mode each batch emits only the keys it changed,
with their new totals, which are written to a folder of that batch; a key's total is
the one of its latest batch. A restart resumes from the checkpoint's last committed
batch: a replayed batch rewrites its own folder with the same totals, so no row is
counted twice or lost, and the totals do not depend on how rows were split into batches.

No watermark is set: rows for any year may arrive late and still update their key.
The state holds one partial sum per key, bounded by years x states x crops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import rules
from panelspark.plans.ingest import ingest_pesticides, pesticide_totals
from panelspark.sources.staging import path_exists

TOTALS_SCHEMA = "year int, state string, crop string, pesticide_kg_total double"


def current_totals(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every key's total as of the latest batch that changed it; no rows before the first batch."""
    if not path_exists(spark, target_dir):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    changes = spark.read.schema(f"{TOTALS_SCHEMA}, batch long").parquet(target_dir)
    return changes.groupBy(*rules.KEY).agg(F.max_by("pesticide_kg_total", "batch").alias("pesticide_kg_total"))


def run_pesticide_totals_stream(
    spark: SparkSession,
    source_path: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every pesticide file available under ``source_path``, then stop.

    Returns the totals as they stand after the run.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_path)
    totals = pesticide_totals(ingest_pesticides(rows))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_dir}/batch={batch_id}")

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_totals(spark, target_dir)
