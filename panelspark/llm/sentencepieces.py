"""Encode and decode texts with a sentencepiece vocabulary of the merge type.

A text becomes one string in which U+2581 stands for each space, one more in front. Its
characters are merged pair by pair: an agenda holds all neighbouring symbols that form a
piece of the vocabulary, and gives the pair of the highest score first, the leftmost of equal
ones. No piece reaches from a word into the next, so each word is merged by itself, and once
for all its copies that a task meets. For every Arrow batch, the library encodes the words
that are new in it too, and a difference stops the job.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from panelspark.llm.tables import documents
from panelspark.llm.vocabulary import piece_model

SPACE = "▁"
# What a text is cut into: runs of letters, of digits and of other signs with the spaces before
# them, or, where a vocabulary has pieces that mix these, all that stands between spaces.
WORDS = tuple(
    re.compile(f"{SPACE}*(?:{run})|{SPACE}+|\n")
    for run in (rf"[^\W\d_²]+|(?:[^\w{SPACE}\n]|[_²])+|\d+", f"[^{SPACE}\n]+")
)
UNKNOWN = " ⁇ "
PLACE = (1 << 40) - 1
# Words that a Python worker remembers, and their greatest length.
REMEMBERED_WORDS = 600_000
REMEMBERED_CHARS = 64
# Rows of a batch that are worked on at a time.
ROWS = 256

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes with the vocabulary of one serialized model."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.byte_ids = {int(library.id_to_piece(i)[3:5], 16): i for i in every if library.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary has no piece for each byte")
        apart = {i for i in every if library.is_byte(i) or library.is_control(i) or library.is_unknown(i)}
        self.ids = {library.id_to_piece(i): i for i in every if i not in apart}
        self.word = next((w for w in WORDS if all(map(w.fullmatch, self.ids))), None)
        if not self.word:
            raise ValueError("the vocabulary has pieces that reach over the end of a word")
        order = {score: r for r, score in enumerate(sorted({library.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.ranks = {piece: order[library.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.bytes |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.bytes |= {i: UNKNOWN.encode() if library.is_unknown(i) else b"" for i in apart - self.bytes.keys()}
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, word: str) -> list[str]:
        """The pieces and single characters that the merges of the highest scores leave of a word."""
        rank, parts, end = self.ranks.get, list(word), len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # An entry is the rank of a pair's piece and, in the low bits, the place of its left symbol.
        agenda = [r << 40 | i for i, r in enumerate(map(rank, map(add, word, word[1:]))) if r is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            i = entry & PLACE
            j = after[i]
            if j == end or rank(piece := parts[i] + parts[j]) != entry >> 40:
                continue  # one of the two has been merged since
            parts[i], parts[j] = piece, ""
            after[i], after[j] = right, _ = after[j], end
            if right < end:
                before[right] = i
                if (r := rank(piece + parts[right])) is not None:
                    heappush(agenda, r << 40 | i)
            if (left := before[i]) >= 0 and (r := rank(parts[left] + piece)) is not None:
                heappush(agenda, r << 40 | left)
        return [p for p in parts if p]

    def word_ids(self, word: str) -> tuple[int, ...]:
        parts = self.merged(word)
        found = tuple(map(self.ids.get, parts))
        if None not in found:
            return found
        as_bytes = ([self.byte_ids[b] for b in part.encode()] if i is None else [i] for i, part in zip(found, parts, strict=True))
        return tuple(chain.from_iterable(as_bytes))

    def checked(self, words: Sequence[str]) -> dict[str, tuple[int, ...]]:
        """Ids of each word; raises if the library gives other ones."""
        # After a line break the library adds nothing to the word.
        start = tuple(self.library.encode("\n"))
        expected = self.library.encode(["\n" + w.replace(SPACE, " ") for w in words], num_threads=1)
        found = {w: self.word_ids(w) for w in words}
        for word, ids in zip(words, expected, strict=True):
            if start + found[word] != tuple(ids):
                raise ValueError(f"the library encodes {word!r} as {ids[len(start):]}, not as {found[word]}")
        return found

    def encode(self, texts: Sequence[str | None]) -> list[list[int]]:
        """Ids of each text; none for a null or empty one."""
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = self.checked([w for w in set(chain.from_iterable(split)) if w not in self.known])
        self.known.update(new)
        out = [list(chain.from_iterable(map(self.known.__getitem__, found))) for found in split]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.known[word]
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space that encoding put in front."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "each-byte")
        first = next((i for i in ids if not self.library.is_control(i)), None)
        return text[1:] if first is not None and self.library.id_to_piece(first).startswith(SPACE) else text


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model, which keeps the words it has met for the later tasks of a Python worker."""
    return PieceCodec(model)


def encode(texts: DataFrame, column: str = "text", ids_column: str = "ids", model: bytes | None = None, decoded_column: str | None = None) -> DataFrame:
    """Add the ids of each text, as the sentencepiece library gives them without begin or end ids.

    With ``decoded_column``, also add what the ids decode to, without moving them once more.
    A null or empty text has no ids, and decodes to an empty one. Every row stays, repeated ones
    too, and an empty table stays empty. Columns of the added names are replaced, all others stay.
    """
    model = model or piece_model()
    added = [StructField(ids_column, ArrayType(IntegerType()))]
    added += [StructField(decoded_column, StringType())] if decoded_column else []
    names = [f.name for f in added]
    kept = [f for f in texts.schema.fields if f.name not in names]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                ids = codec.encode(rows[column].to_pylist())
                columns = [pa.array(ids, pa.list_(pa.int32()))]
                if decoded_column:
                    columns.append(pa.array(map(codec.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*(rows[f.name] for f in kept), *columns], [*(f.name for f in kept), *names])

    return texts.mapInArrow(encoded, StructType([*kept, *added]))


def decode(encoded: DataFrame, ids_column: str = "ids", text_column: str = "text", model: bytes | None = None) -> DataFrame:
    """Set ``text_column`` to the text of the ids, as the library's ``decode`` gives it; null ids give an empty text."""
    model = model or piece_model()

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model)
        for rows in columns:
            yield pa.array((codec.decode(x.as_py() or []) for x in rows), pa.string())

    return encoded.withColumn(text_column, decoded(F.col(ids_column)))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    return encode(documents(spark, source_dir).select("doc_id", "text"), decoded_column="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
