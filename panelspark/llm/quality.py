"""Quality filtering of documents by a short-circuit cascade of rules.

Each rule looks at one text and rejects it or not. On a small sample the cascade measures
what a rule costs and how many texts it rejects, and then tries the rules with the most
rejections per second first. A text is done at its first rejection. The order changes how
long the work takes, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from panelspark.llm import text_arrays
from panelspark.llm.tables import documents

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Texts that the cost and selectivity of the rules are measured on, and their greatest length.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 20_000


class Rule(NamedTuple):
    """``rejects`` takes a text and its words."""

    name: str
    rejects: Callable[[str, list[str]], bool]


def many_symbols(text: str, words: list[str]) -> bool:
    return 10 * sum(map(text.count, SYMBOLS)) > len(words)


def many_exclamations(text: str, words: list[str]) -> bool:
    return 2 * text.count("!") > len(words)


def mostly_capitals(text: str, words: list[str]) -> bool:
    return 2 * sum(map(str.isupper, words)) > len(words)


def few_different_words(text: str, words: list[str]) -> bool:
    return len(words) >= 50 and 4 * len(set(words)) < min(len(words), 1000)


def stuttering(text: str, words: list[str]) -> bool:
    """Over a fifth of the words repeat the word before."""
    return 5 * sum(map(str.__eq__, words, words[1:])) > len(words)


def repeated_lines(text: str, words: list[str]) -> bool:
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return 5 * (len(lines) - len(set(lines))) > 2 * len(lines)


RULES = (
    Rule("symbols", many_symbols),
    Rule("exclamations", many_exclamations),
    Rule("capitals", mostly_capitals),
    Rule("vocabulary", few_different_words),
    Rule("stuttering", stuttering),
    Rule("lines", repeated_lines),
)


def cascade_order(texts: Sequence[str], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejected texts per second on a sample, the best first."""
    split = [(t, t.split()) for t in texts]

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(rule.rejects(*x) for x in split)
        return rejected / (time.perf_counter() - began + 1e-9)

    return sorted(rules, key=worth, reverse=True)


def base_measures(column: pa.Array) -> list[np.ndarray]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows per text."""
    measures: list[list[np.ndarray]] = [[] for _ in range(5)]
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for first, data, bounds in text_arrays.text_blocks(column):
        n = len(bounds) - 1
        found = text_arrays.words(data, bounds)
        per_row = lambda flags, bounds=bounds: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
        in_word = (data != 32) & ((data < 9) | (data > 13)) & ((data & 0xC0) != 0x80)
        covered = np.zeros(len(found.hashes) + 1, np.int64)
        hashes = text_arrays.windows(found.hashes, REPEAT_WINDOW)
        if len(hashes):
            rows = found.rows[: len(hashes)]
            inside = np.flatnonzero(rows == found.rows[REPEAT_WINDOW - 1 :])
            keys = text_arrays.mix(hashes[inside] ^ text_arrays.mix(rows[inside].astype(np.uint64)))
            _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
            repeated = inside[counts[at] > 1]
            np.add.at(covered, repeated, 1)
            np.add.at(covered, repeated + REPEAT_WINDOW, -1)
        in_repeat = np.cumsum(covered)[:-1] > 0
        lines = [
            [x for x in (t.as_py() or "").split("\n") if x.strip(SPACES)] for t in column.slice(first, n)
        ]
        parts = (
            np.bincount(found.rows, minlength=n),
            per_row(in_word),
            per_row(is_symbol[data]),
            np.array([len(x) - len(set(x)) for x in lines]),
            np.bincount(found.rows[in_repeat], minlength=n),
        )
        for measure, part in zip(measures, parts, strict=True):
            measure.append(part.astype(np.int64))
    return [np.concatenate(x) if x else np.zeros(0, np.int64) for x in measures]


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(texts: DataFrame, column: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace the text by its measures, ``base_failed`` and ``kept``; other columns stay.

    A text of fewer than 20 words, or with over 30 percent of them in repeated windows of
    eight words, fails the base test and is not kept. So is a null or empty one.
    """
    short = texts.where(F.char_length(column) <= SAMPLE_CHARS).select(column)
    sample = [r[0] for r in short.orderBy(F.xxhash64(column)).limit(SAMPLE_TEXTS).collect()]
    ordered = cascade_order(sample, rules)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                measures = base_measures(part[column])
                n_words, repeated = measures[0], measures[4]
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
                kept = ~failed
                for i in np.flatnonzero(kept):
                    text = part[column][int(i)].as_py()
                    words = text.split()
                    kept[i] = not any(rule.rejects(text, words) for rule in ordered)
                rest = part.drop_columns([column])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, *map(pa.array, (*measures, failed, kept))],
                    [*rest.schema.names, *MEASURES, "base_failed", "kept"],
                )

    texts = texts.drop(*MEASURES, "base_failed", "kept")
    added = [*(StructField(m, LongType()) for m in MEASURES), StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    return texts.mapInArrow(judged, StructType([*(f for f in texts.schema.fields if f.name != column), *added]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(documents(spark, source_dir).select("doc_id", "text"))
