"""Vectorised splitting and hashing of words over Arrow text columns.

A word is a maximal run of bytes other than ASCII white space (space, tab to carriage return).
Words are represented by 64-bit hashes, so later steps work on NumPy arrays and never build
Python strings. Texts are handled in blocks of whole texts of about a megabyte, so memory is
bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U64(pow(int(_BASE), -1, 1 << 64))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_EXACT_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_FOLDED_BYTES = _EXACT_BYTES.copy()
_FOLDED_BYTES[ord("A"):ord("Z") + 1] = _EXACT_BYTES[ord("a"):ord("z") + 1]

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, _U64), np.ones(1, _U64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(32))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        def series(base):
            steps = np.full(n, base, _U64)
            steps[0] = 1
            return np.cumprod(steps, dtype=_U64)
        _powers = (series(_BASE), series(_BASE_INVERSE))
    return _powers


@dataclass
class Block:
    """Some consecutive texts of a column and their words."""

    row: int                # index of the first text in its column
    data: np.ndarray        # the texts' bytes, one after the other
    offsets: np.ndarray     # where each text begins in data, and the end of the last
    starts: np.ndarray      # where each word begins
    ends: np.ndarray
    sums: np.ndarray        # running sums from which hash_spans works
    hashes: np.ndarray      # a 64-bit hash of each word
    first: np.ndarray       # index of each text's first word, and the number of words

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal for equal bytes."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers_up_to(len(self.sums))[1][starts])

    def owners(self) -> np.ndarray:
        """The index, within the block, of each word's text."""
        return np.repeat(np.arange(self.texts), self.counts())


def word_blocks(column: pa.Array, fold_case: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of a text column in order; a NULL text is an empty one.

    fold_case: hash A-Z as a-z. block_bytes: a block ends before the text that would exceed it.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield _block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], fold_case)
        row = end


def _block(row: int, data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Block:
    size = len(data)
    inside = ~_SPACE[data]
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = offsets[(offsets > 0) & (offsets < size)]
    before[borders] = False
    after[borders - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    power, _ = _powers_up_to(size + 1)
    sums = np.zeros(size + 1, _U64)
    np.cumsum((_FOLDED_BYTES if fold_case else _EXACT_BYTES)[data] * power[:size], out=sums[1:])
    block = Block(row, data, offsets, starts, ends, sums, sums[:0], np.searchsorted(starts, offsets))
    block.hashes = block.hash_spans(starts, ends)
    return block


def windows(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` consecutive words of one text, and the index of each
    run's first word."""
    n = len(block.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    rolled = block.hashes[:n].copy()
    for k in range(1, width):
        rolled = rolled * _BASE + block.hashes[k:n + k]
    last_start = np.repeat(block.first[1:] - width, block.counts())[:n]
    at = np.flatnonzero(np.arange(n) <= last_start)
    return mix(rolled[at]), at


def hash_run(*words: np.ndarray) -> np.ndarray:
    """The hashes that :func:`windows` gives runs of these words."""
    rolled = words[0]
    for word in words[1:]:
        rolled = rolled * _BASE + word
    return mix(rolled)


class Lookup:
    """Values by 64-bit key, as two sorted arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float | int = 0):
        order = np.argsort(keys, kind="stable")  # quick where the keys are in order
        self.keys, self.values, self.default = keys[order], values[order], default

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), self.default, self.values.dtype)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], self.values.dtype.type(self.default))


def row_sums(block: Block, values: np.ndarray) -> np.ndarray:
    """Sums, by text, of one value for each word."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[block.first])
