"""Align the tokens of two vocabularies over a corpus, and count which ids stand for the same text.

Both tokenize every text in full. Places where a token of each ends are shared ends; those before
a token of each that starts with a space are anchors, which cut a text into short windows. A
window is known by the ids of its tokens in both vocabularies, and the same windows come again
and again, so a worker aligns each of them once.

Tokens are linked where their bytes overlap. How often two ids are linked is counted over the
whole corpus. The frequent pairs, of which there are few, are sent to all tasks to judge every
text's links in place; only the links of rare pairs are moved to their counts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from panelspark.llm.tables import documents, frequent_from, stored
from panelspark.llm.vocabulary import byte_bpe, piece_model, tokenizer_json

# Windows that a Python worker remembers, and the greatest size of one in bytes of ids.
REMEMBERED_WINDOWS = 900_000
REMEMBERED_BYTES = 256
ROWS = 256
# The groups of a window as text, their number, and its links, 8 bytes each.
Window = tuple[str, int, bytes]
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def piece_bytes(library: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes that each id of a sentencepiece vocabulary stands for; none for control ids."""
    out = {}
    for i in range(library.get_piece_size()):
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            out[i] = bytes([int(piece[3:5], 16)])
        else:
            out[i] = b"" if library.is_control(i) or library.is_unknown(i) else piece.replace("▁", " ").encode()
    return out


def aligned_window(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> Window:
    """Align the tokens of a window; a link is given as ``a << 32 | b``.

    Both lists of ids must cover the same number of bytes.
    """
    groups, links = [], []
    names_a, names_b = list(map(str, a)), list(map(str, b))
    i = j = group_i = group_j = 0
    ahead = size_a[a[0]] - size_b[b[0]]  # bytes that token i of a ends behind token j of b
    while True:
        links.append(a[i] << 32 | b[j])
        if ahead < 0:
            i += 1
            ahead += size_a[a[i]]
        elif ahead > 0:
            j += 1
            ahead -= size_b[b[j]]
        else:
            i, j = i + 1, j + 1
            groups.append(f"{','.join(names_a[group_i:i])}|{','.join(names_b[group_j:j])}")
            if i == len(a):
                return ";".join(groups), len(groups), array("q", links).tobytes()
            group_i, group_j = i, j
            ahead = size_a[a[i]] - size_b[b[j]]


class Aligner:
    """Tokenizes with a byte-level and a sentencepiece vocabulary, and remembers aligned windows."""

    def __init__(self, definition: str, model: bytes):
        self.encoder, self.bytes_a = byte_bpe(definition)
        self.library = SentencePieceProcessor(model_proto=model)
        self.bytes_b = piece_bytes(self.library)
        self.sizes, self.spaced = [], []
        for table in (self.bytes_a, self.bytes_b):
            pieces = [table.get(i, b"") for i in range(max(table) + 1)]
            self.sizes.append(np.array([len(p) for p in pieces]))
            self.spaced.append(np.array([p.startswith(b" ") for p in pieces]))
        self.lists = [x.tolist() for x in self.sizes]
        self.known: dict[bytes, Window | None] = {}

    def tokens(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each text in both vocabularies; None if it is empty or either changes its length."""
        pieces = self.library.encode([t or "" for t in texts], num_threads=1)
        for text, b in zip(texts, pieces, strict=True):
            if not text:
                yield None
                continue
            spaced = f" {text}"
            a, b = self.encoder.encode_to_numpy(spaced, disallowed_special=()).astype(np.int32), np.array(b, np.int32)
            size = len(spaced.encode())
            yield (a, b) if self.sizes[0][a].sum() == size == self.sizes[1][b].sum() else None

    def windows(self, a: np.ndarray, b: np.ndarray) -> list[bytes]:
        """The ids of each window of a text, those of the second vocabulary after the others and inverted."""
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        at = np.searchsorted(ends_b, ends_a)
        next_a = np.flatnonzero(ends_b[at] == ends_a)[:-1] + 1  # tokens after a shared end
        next_b = at[next_a - 1] + 1
        anchors = self.spaced[0][a[next_a]] & self.spaced[1][b[next_b]]
        cut_a, cut_b = (np.concatenate(([0], x[anchors], [n])) for x, n in ((next_a, len(a)), (next_b, len(b))))
        ids = np.empty(len(a) + len(b), np.int32)
        ids[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = a
        ids[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = ~b
        data, cut = ids.tobytes(), (4 * (cut_a + cut_b)).tolist()
        return [data[i:j] for i, j in zip(cut, cut[1:], strict=False)]

    def align_window(self, window: bytes) -> Window | None:
        """The alignment of a window; None if its bytes are not the same in both vocabularies.

        The first one keeps all bytes of a text, so this compares the second one with the text too.
        """
        ids = memoryview(window).cast("i").tolist()
        a, b = [i for i in ids if i >= 0], [~i for i in ids if i < 0]
        same = b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b))
        return aligned_window(a, b, *self.lists) if same else None

    def aligned(self, a: np.ndarray, b: np.ndarray) -> list[Window] | None:
        """The alignment of each window of a text; None if a vocabulary changes the text."""
        if len(self.known) > REMEMBERED_WINDOWS:
            self.known = {}
        found, known = self.windows(a, b), self.known
        new = list(set(found).difference(known))
        known.update(zip(new, map(self.align_window, new), strict=True))
        out = list(map(known.__getitem__, found))
        for window in new:
            if len(window) > REMEMBERED_BYTES:
                del known[window]
        return None if None in out else out


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept for the later tasks of a Python worker."""
    return Aligner(definition, model)


def align(texts: DataFrame, column: str = "text", definition: str | None = None, model: bytes | None = None, digest: bool = False) -> DataFrame:
    """Replace the text by its aligned tokens; every row and every other column stays.

    Adds ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``, or
    with ``digest`` its SHA-256), and the distinct pairs of linked ids with their number: ``a``, ``b`` and
    ``times``, arrays of one length. The first vocabulary encodes the text with a space in front, which
    the second adds itself. A null or empty text, and one whose bytes a vocabulary doesn't keep, has no
    tokens: its counts are 0, its groups empty. Earlier columns of the added names are replaced.
    """
    definition, model = definition or tokenizer_json(), model or piece_model()
    kept = [f for f in texts.schema.fields if f.name not in (column, *COUNTS, "groups", "a", "b", "times")]
    names = [f.name for f in kept]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(definition, model)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                counts, groups, links, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for tokens in both.tokens(rows[column].to_pylist()):
                    parts = tokens and both.aligned(*tokens)
                    aligned, sizes, linked = zip(*parts, strict=True) if parts else ((), (), ())
                    text = ";".join(aligned)
                    groups.append(sha256(text.encode()).hexdigest() if digest and text else text)
                    each = np.frombuffer(b"".join(linked), np.int64)
                    for column_parts, values in zip((links, times), np.unique(each, return_counts=True), strict=True):
                        column_parts.append(values)
                    counts.append((*(map(len, tokens) if parts else (0, 0)), sum(sizes), len(each)))
                ends = pa.array(np.cumsum([len(x) for x in links]).astype(np.int32))
                pairs = np.concatenate(links)
                values = (pairs >> 32, pairs & 0xFFFFFFFF, np.concatenate(times))
                arrays = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in values]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[n] for n in names), *(pa.array(x, pa.int64()) for x in zip(*counts, strict=True)), pa.array(groups, pa.string()), *arrays],
                    [*names, *COUNTS, "groups", "a", "b", "times"],
                )

    added = [*(StructField(n, LongType()) for n in COUNTS), StructField("groups", StringType())]
    added += [StructField(n, ArrayType(IntegerType())) for n in ("a", "b", "times")]
    return texts.mapInArrow(found, StructType([*kept, *added]))


def linked_ids(links: DataFrame) -> DataFrame:
    """Over rows of ``a``, ``b`` and ``times``: the number ``n`` of links of each pair, and whether no other ``a`` has more with its ``b``."""
    counts = stored(links.groupBy("a", "b").agg(F.sum("times").alias("n")), "linked-ids")
    # One row for each id of a vocabulary.
    most = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("most")))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def align_corpus(texts: DataFrame, column: str = "text", digest: bool = False) -> DataFrame:
    """``align`` without the pairs, but with what the whole corpus says of each text's links.

    ``n_best`` is the number of links whose pair is the most frequent one of its ``b`` id, ties
    included; ``count_sum`` adds up the corpus-wide counts of all links. Without links both are 0.
    """
    texts = texts.drop("n_best", "count_sum")
    found = stored(align(texts.withColumn("__row", F.monotonically_increasing_id()), column, digest=digest), "aligned")
    links = found.select("__row", F.inline(F.arrays_zip("a", "b", "times")))
    pairs = stored(linked_ids(links), "pairs")
    least = frequent_from(pairs)
    # At most BROADCAST_ROWS rows, however large the corpus is.
    frequent = F.broadcast(pairs.where(F.col("n") >= least))
    rare = links.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(pairs.where(F.col("n") < least), ["a", "b"])

    def summed(judged: DataFrame) -> DataFrame:
        return judged.groupBy("__row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
        )

    sums = summed(links.join(frequent, ["a", "b"])).union(summed(rare)).groupBy("__row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return found.drop("a", "b", "times").join(sums, "__row", "left").drop("__row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary align in every document."""
    found = align_corpus(documents(spark, source_dir).select("doc_id", "text"), digest=True)
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
