"""Vectorised hashing of the words in Arrow string columns.

Words are runs of bytes other than the ASCII white space characters; a word never spans
two rows. Hashes are 64 bits wide and depend on the bytes alone, so they agree between
tasks and machines. Blocks bound the memory that one step takes to a small multiple of
``BLOCK_BYTES`` or of the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
# Small blocks stay in the processor's cache, and so many powers are computed only once.
SMALL_BLOCK_BYTES = 1 << 18
KEPT_POWERS = SMALL_BLOCK_BYTES + 1
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Consecutive rows: their UTF-8 bytes and the start of each row, with the end of the last."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Every word of a block: hash, first byte, byte after the last, and row within the block."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of about ``limit`` bytes; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2 to the 64; not to be written to."""
    return first_powers(base)[:count] if count <= KEPT_POWERS else new_powers(base, count)


@lru_cache
def first_powers(base: int) -> np.ndarray:
    return new_powers(base, KEPT_POWERS)


def new_powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values times rising powers of the base.

    ``(sums[j] - sums[i]) * INVERSE ** i`` then depends on ``values[i:j]`` alone.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=sums[1:])
    return sums


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of a block, in order."""
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    breaks = np.zeros(len(data) + 1, bool)
    breaks[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    sums = prefix_sums(data)
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(bounds, starts, "right") - 1)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes (empty if there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + hashes[i : i + count]
    return mix(out)
