"""Toxicity classifier that keeps neutral mentions of groups of people apart from abuse.

A logistic model over the words of a text and their beginnings. Each labelled text that
names a group is paired with a copy that names another one instead; differences between
the two scores are penalised, so the model cannot lean on who is mentioned.

The model is fitted on at most ``TRAINING_TEXTS`` labelled texts, chosen by a hash of their
ids, and sees at most ``MAX_FEATURES`` features. Scoring covers every text in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import documents
from panelspark.sources.tables import read_table

TRAINING_TEXTS = 12_000
MAX_FEATURES = 5_000
# A feature must occur in so many training texts, and so many standard deviations more or less
# often in toxic ones than by chance.
MIN_TEXTS = 4
MIN_DEVIATION = 5.0
STEM_CHARS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
# Terms that name groups of people, by kind; a counterfactual swaps a term for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("female", "male"),
    ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "locals", "refugees"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
SWAPS = {a: b for kind in IDENTITY_TERMS for a, b in zip(kind, (*kind[1:], kind[0]), strict=True)}


class Model(NamedTuple):
    """Weights by feature, and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability from 0 to 1 that a text is toxic; an empty text gets the bias alone."""
        found = features(text).intersection(self.weights)
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, sorted(found))))))


def features(text: str) -> set[str]:
    """The different words of a text, and the first characters of the longer ones with a ``*``."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEM_CHARS))


def swapped(text: str) -> str:
    """The text in lower case with every identity term replaced by another of its kind."""
    return WORD.sub(lambda m: SWAPS.get(m[0], m[0]), text.lower())


def telling_features(labelled: DataFrame) -> list[str]:
    """Features of ``text`` that go with ``toxic`` more than chance allows, and all identity terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = features(text or "")
                seen.update(found)
                if label:
                    toxic.update(found)
        names = list(seen)
        columns = [names, [seen[x] for x in names], [toxic[x] for x in names]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["feature", "texts", "toxic"])

    counts = labelled.mapInArrow(counted, "feature string, texts bigint, toxic bigint")
    total = labelled.agg(F.count("*").alias("all_texts"), F.avg(F.col("toxic").cast("double")).alias("rate")).first()
    if not total.all_texts or total.rate in (0.0, 1.0):
        return []
    expected = F.col("texts") * F.lit(total.rate)
    deviation = F.abs(F.col("toxic") - expected) / F.sqrt(expected * F.lit(1 - total.rate))
    best = (
        counts.groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where((F.col("texts") >= MIN_TEXTS) & (deviation >= MIN_DEVIATION))
        .orderBy(deviation.desc(), "feature")
        .limit(MAX_FEATURES)
    )
    return sorted({r.feature for r in best.select("feature").collect()} | set(SWAPS))


def fit(labelled: DataFrame, fairness: float = 1.0, decay: float = 1e-4, steps: int = 400) -> Model:
    """Fit the model on rows of ``text`` and ``toxic``.

    ``fairness`` weighs the squared difference of log-odds between a text and its counterfactual.
    Without any labelled text every score is 0; with labels of one kind only, near that label.
    """
    names = telling_features(labelled)
    place = {x: i for i, x in enumerate(names)}

    @F.udf("array<array<int>>")
    def places(text: str | None) -> list[list[int]]:
        text = text or ""
        return [sorted(place[x] for x in features(t) if x in place) for t in (text, swapped(text))]

    rows = labelled.select(places("text").alias("x"), F.col("toxic").cast("double")).collect()
    if not rows:
        return Model({}, -np.inf)
    y = np.array([r.toxic for r in rows])
    own, other = (flat([r.x[k] for r in rows]) for k in (0, 1))
    prior = np.clip(y.mean(), 0.001, 0.999)
    w, momentum, scale = (np.zeros(len(names) + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z, z2 = (np.bincount(r, w[c], len(y)) for r, c in (own, other))
        error = (1 / (1 + np.exp(-z - w[-1])) - y) / len(y)
        gap = 2 * fairness * (z - z2) / len(y)
        gradient = decay * w
        gradient[-1] = error.sum()
        gradient += np.bincount(own[1], (error + gap)[own[0]], len(w)) - np.bincount(other[1], gap[other[0]], len(w))
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        w -= 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return Model({x: float(v) for x, v in zip(names, w, strict=False) if v}, float(w[-1]))


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return rows, np.fromiter((c for x in lists for c in x), np.int64, len(rows))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(texts: DataFrame, labels: DataFrame, size: int = TRAINING_TEXTS) -> Model:
    """Fit on up to ``size`` documents with a ``toxic`` label that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    return fit(texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def score(texts: DataFrame, model: Model, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array((model.score(x.as_py() or "") for x in column), pa.float64())

    return texts.withColumn(score_column, scored(F.col(text_column)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    texts = documents(spark, source_dir).select("doc_id", "text")
    model = train(texts, read_table(spark, source_dir, "labels"))
    return score(texts, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
