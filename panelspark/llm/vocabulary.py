"""Public tokenizer definitions, read once where the job starts and sent to the tasks."""

from __future__ import annotations

import json
import os
from functools import cache

import tiktoken
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# The split that byte-level BPE tokenizers of this family are defined with.
BYTE_BPE_WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_chars() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer definition; by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE), encoding="utf-8") as f:
        return f.read()


@cache
def tokenizer(definition: str, special_as_text: bool = False) -> Tokenizer:
    """The tokenizer of a definition, without truncation or padding.

    ``special_as_text`` encodes the strings of special tokens like any other text.
    """
    loaded = Tokenizer.from_str(definition)
    loaded.no_truncation()
    loaded.no_padding()
    loaded.encode_special_tokens = special_as_text
    return loaded


def piece_model(path: str | None = None) -> bytes:
    """A serialized sentencepiece model; by default the merge-type one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE), "rb") as f:
        return f.read()


def byte_bpe(definition: str) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """An encoder of the vocabulary of a byte-level BPE definition without its special tokens, and the bytes of each id.

    Ids must rise in the order of the merges, as they do where a vocabulary was trained in one go.
    """
    found, as_byte = json.loads(definition), byte_chars()
    special = {t["id"] for t in found["added_tokens"]}
    ids = {bytes(as_byte[c] for c in piece): i for piece, i in found["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_BPE_WORD, mergeable_ranks=ids, special_tokens={})
    return encoding, {i: piece for piece, i in ids.items()}
