"""Turn conversations into training sequences of token ids with a loss mask.

Each turn is assembled from ids: a reserved id, the ids of its role, a reserved id, the
ids of its text, a reserved end id. Role and text are encoded apart from the template, so
no content can produce a reserved id. Written out as text, the reserved ids become control
strings; control strings inside the content are escaped, so they can be told apart there
too, and reading removes the escapes.

The sequence of a conversation is kept in one piece per turn, in turn order. A conversation
of any length thus needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.vocabulary import tokenizer, tokenizer_json

# Strings of the template, in the order of their reserved ids, which follow the vocabulary's.
TEMPLATE = ("<|turn|>", "<|text|>", "<|end|>")
# What follows the opening bracket in the control strings of this and other chat templates.
CONTROL_REST = r"(\|[^|<>\[\s]{1,40}\|>|/?s>|/?SYS>>|/?INST\])"
CONTROL = re.compile(r"([<\[])(\\*)" + CONTROL_REST)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL_REST)


def escape(text: str) -> str:
    """Put a backslash behind the opening bracket of every control string in ``text``."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: DataFrame, trained_role: str = "assistant", definition: str | None = None) -> DataFrame:
    """One piece per row of ``conv_id``, ``turn``, ``role``, ``text``: its ids and loss mask.

    The mask is 1 for the ids of the text of ``trained_role``, else 0. A null role or text
    counts as empty. Other columns are dropped. Adds ``formatted``, the piece as text.
    """
    definition = definition or tokenizer_json()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition, special_as_text=True)
        start, text_start, end = range(encoder.get_vocab_size(), encoder.get_vocab_size() + 3)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                roles = [x or "" for x in part["role"].to_pylist()]
                texts = [x or "" for x in part["text"].to_pylist()]
                content = [escape(x) for pair in zip(roles, texts, strict=True) for x in pair]
                encoded = [x.ids for x in encoder.encode_batch(content, add_special_tokens=False)]
                ids, masks, formatted = [], [], []
                for i, role in enumerate(roles):
                    role_ids, text_ids = encoded[2 * i : 2 * i + 2]
                    piece = [start, *role_ids, text_start, *text_ids, end]
                    edges = np.zeros(len(piece), np.int8)
                    if role == trained_role:
                        edges[len(role_ids) + 2] += 1
                        edges[-1] -= 1
                    ids.append(piece)
                    masks.append(np.cumsum(edges, dtype=np.int8))
                    formatted.append(TEMPLATE[0] + content[2 * i] + TEMPLATE[1] + content[2 * i + 1] + TEMPLATE[2])
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], part["turn"], pa.array(ids, pa.list_(pa.int32())),
                     pa.array(masks, pa.list_(pa.int8())), pa.array(formatted, pa.string())],
                    ["conv_id", "turn", "ids", "loss_mask", "formatted"],
                )

    turns = turns.select("conv_id", "turn", "role", "text")
    kinds = dict(turns.dtypes)
    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, ids array<int>, loss_mask array<tinyint>, formatted string"
    return turns.mapInArrow(pieces, schema)


def read_back(pieces: DataFrame, definition: str | None = None) -> DataFrame:
    """Digests of each conversation as its pieces tell it, decoded and unescaped.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask. Turns of equal
    number are ordered by their ids. Rows with a null ``conv_id`` form one conversation.
    Pieces are streamed in order, never gathered.
    """
    definition = definition or tokenizer_json()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = tokenizer(definition, special_as_text=True)
        start, text_start, end = range(decoder.get_vocab_size(), decoder.get_vocab_size() + 3)

        def decoded(ids: np.ndarray) -> str:
            return unescape(decoder.decode(ids.tolist(), skip_special_tokens=False))

        done: list[tuple] = []
        current, state = None, None

        def finished() -> tuple:
            n, all_text, chars, loss, formatted = state
            return (current[0], n, all_text.hexdigest(), chars, loss.hexdigest(), formatted)

        for batch in batches:
            for i, conv in enumerate(batch["conv_id"].to_pylist()):
                if current != (conv,):
                    if current is not None:
                        done.append(finished())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch["ids"][i].values.to_numpy(zero_copy_only=False)
                mask = batch["loss_mask"][i].values.to_numpy(zero_copy_only=False)
                split = int(np.flatnonzero(ids == text_start)[0])
                if ids[0] != start or ids[-1] != end:
                    raise ValueError("a piece must begin and end with the template's ids")
                role, text = decoded(ids[1:split]), decoded(ids[split + 1 : -1])
                trained = decoded(ids[mask == 1])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += batch["formatted_chars"][i].as_py()
            if done:
                yield rows(done)
                done = []
        if current is not None:
            yield rows([finished()])

    kind = dict(pieces.dtypes)["conv_id"]
    schema = (
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [arrow_kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    arrow_kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    ordered = (
        pieces.select("conv_id", "turn", "ids", "loss_mask", F.char_length("formatted").cast("long").alias("formatted_chars"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "ids")
    )
    return ordered.mapInArrow(digests, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe each as read back from the result."""
    return read_back(format_turns(conversations))
