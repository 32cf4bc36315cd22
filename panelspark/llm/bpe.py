"""Byte-level BPE over a corpus, with a table of its distinct words.

Texts are split into words with the white space before them; BPE merges nothing beyond these.
The frequent words are encoded once, into a table of words and ids that is sent to all tasks;
each text then takes its ids from that table by position. Its size is bounded by
``TABLE_WORDS``. Rarer words, which would need the whole corpus shuffled word by word to save a
few merges, are encoded where they occur, once in each Python worker as long as it remembers
them. Decoding looks ids up in the table of pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from panelspark.llm.tables import documents, frequent_from, stored
from panelspark.llm.vocabulary import BYTE_BPE_WORD, byte_bpe, tokenizer, tokenizer_json

TABLE_WORDS = 50_000
MAX_WORD_CHARS = 64
# White space as Python and as the tokenizer see it differs in these characters alone.
SPACED_WORD, DOUBTFUL = re.compile(r"\s*\S+|\s+"), re.compile("[\x1c-\x1f]")
WORD = regex.compile(BYTE_BPE_WORD)
# Words that a Python worker remembers besides the table.
REMEMBERED_WORDS = 500_000
# Rows of a batch that are worked on at a time.
ROWS = 256


class Codec:
    """Encodes and decodes with one tokenizer definition, and remembers words."""

    def __init__(self, definition: str):
        self.encoder, self.pieces = byte_bpe(definition)
        self.special = {t.content: i for i, t in tokenizer(definition).get_added_tokens_decoder().items()}
        self.special_split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces |= {i: s.encode() for s, i in self.special.items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        split = WORD.findall if DOUBTFUL.search(text) else SPACED_WORD.findall
        if not any(s in text for s in self.special):
            return split(text)
        out, at = [], 0
        for found in self.special_split.finditer(text):
            out += [*split(text[at : found.start()]), found[0]]
            at = found.end()
        return out + split(text[at:])

    def encoded(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """The ids of each word."""
        encode = self.encoder.encode_ordinary
        return {w: (self.special[w],) if w in self.special else tuple(encode(w)) for w in words}

    def ids(self, texts: list[str | None], table: dict[str, tuple[int, ...]]) -> list[list[int]]:
        """Ids of each text; words that neither the table nor the worker's memory has are encoded once."""
        if not self.known or len(self.known) > REMEMBERED_WORDS + len(table):
            self.known = dict(table)
        split = [self.words(t or "") for t in texts]
        new = [w for w in set(chain.from_iterable(split)) if w not in self.known]
        self.known.update(self.encoded(new))
        out = [list(chain.from_iterable(map(self.known.__getitem__, found))) for found in split]
        for word in new:
            if len(word) > MAX_WORD_CHARS:
                del self.known[word]
        return out

    def text(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    """The codec of a definition, which keeps the words it has met for the later tasks of a Python worker."""
    return Codec(definition)


def word_table(texts: DataFrame, column: str, definition: str, size: int = TABLE_WORDS) -> dict[str, tuple[int, ...]]:
    """Ids of at most ``size`` words, the most frequent ones of all texts, each encoded once."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = codec(definition), Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(splitter.words(text.as_py() or ""))
            if len(counts) > 2 * size:
                yield counts_batch(counts)
                counts = Counter()
        yield counts_batch(counts)

    def counts_batch(counts: Counter) -> pa.RecordBatch:
        rows = [(w, n) for w, n in counts.items() if n > 1 and len(w) <= MAX_WORD_CHARS]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"]
        )

    counts = texts.select(column).mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    words = [r.word for r in counts.where(F.col("n") >= frequent_from(counts, rows=size)).select("word").collect()]
    return Codec(definition).encoded(words)


def encode(texts: DataFrame, column: str = "text", ids_column: str = "ids", definition: str | None = None, decoded_column: str | None = None) -> DataFrame:
    """Add the token ids of each text, as the tokenizer itself gives them without a template.

    With ``decoded_column``, also add what the ids decode to, without moving them once more.

    A null or empty text has no ids. Special tokens that a text spells out get their ids.
    """
    definition = definition or tokenizer_json()
    added = [StructField(ids_column, ArrayType(IntegerType()))]
    added += [StructField(decoded_column, StringType())] if decoded_column else []
    texts = texts.drop(*(f.name for f in added if f.name != column))
    known = texts.sparkSession.sparkContext.broadcast(word_table(texts, column, definition))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                ids = coder.ids(rows[column].to_pylist(), known.value)
                columns = [pa.array(ids, pa.list_(pa.int32()))]
                if decoded_column:
                    columns.append(pa.array(map(coder.text, ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, *(f.name for f in added)])

    # A map over batches rather than a column expression, which would run once for each use.
    return texts.mapInArrow(encoded, StructType([*texts.schema.fields, *added]))


def decode(encoded: DataFrame, ids_column: str = "ids", text_column: str = "text", definition: str | None = None) -> DataFrame:
    """Set ``text_column`` to the text of the token ids; null ids give an empty text."""
    definition = definition or tokenizer_json()

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(definition)
        for rows in columns:
            yield pa.array((coder.text(x.values.to_numpy().tolist() if x.is_valid else []) for x in rows), pa.string())

    return encoded.withColumn(text_column, decoded(F.col(ids_column)))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    return encode(documents(spark, source_dir).select("doc_id", "text"), decoded_column="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
