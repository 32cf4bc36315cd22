"""Prepare the documents of a corpus for training, from toxicity filter to tokens.

Every stage takes the documents that the one before kept, and all but the last return the
columns of ``documents``. Each result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, contamination, jaccard_join, line_dedup, toxicity
from panelspark.llm.tables import documents, stored
from panelspark.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier, fitted on the labelled ones, finds harmless."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, score_column="__toxicity").where("__toxicity < 0.5").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and the documents that consist of nothing else."""
    found = line_dedup.dedup_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return found.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def remove_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of similar ones, and those without an id."""
    groups = jaccard_join.similar_documents(docs.select("doc_id", "text"))
    gone = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark passages."""
    found = contamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    gone = found.where("contaminated").select(F.col("row").alias("__row")).distinct()
    return docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(gone, "__row", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids and whether they decode to its text."""
    return bpe.encode(docs, decoded_column="decoded").select(
        *docs.columns, "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_similar),
    ("benchmark decontamination", remove_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
