"""Arrow string columns as NumPy arrays, for operators that work on bytes and words.

Everything here runs inside Spark tasks on one Arrow batch at a time.  Batches are cut into slices of
bounded text size first, so a task's memory does not depend on how many long documents share a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes per slice; a single longer document makes a slice of its own.
SLICE_BYTES = 2 << 20

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut every batch into runs of rows whose texts take about ``limit`` bytes at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first, base = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(first, last - first)
            base = int(ends[last - 1])
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and the offsets that bound each row's text (null is empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits given (murmur finaliser)."""
    with np.errstate(over="ignore"):
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xFF51AFD7ED558CCD)
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xC4CEB9FE1A85EC53)
        return values ^ (values >> np.uint64(33))


class Words(NamedTuple):
    """Words of a slice of documents, in order."""

    hashes: np.ndarray  # one 64-bit hash per word
    starts: np.ndarray  # byte at which each word begins
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # document i has the words bounds[i] to bounds[i + 1]


_BASE = 0x9E3779B97F4A7C15  # odd, so it can be inverted modulo 2**64
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept between calls up to a slice's size."""
    global _powers
    if len(_powers[0]) >= size:
        return _powers
    size = max(size, SLICE_BYTES + 1)
    tables = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    if size <= 4 * SLICE_BYTES:
        _powers = tables[0], tables[1]
    return tables[0], tables[1]


def split_words(column: pa.Array, lower: bool = False, separators: bytes = SPACES) -> Words:
    """Words between separator bytes (ASCII white space), each with a hash of its bytes.

    A word's hash is a polynomial over its bytes modulo 2**64: one multiplication by the powers of the
    base for the whole slice, one sum per word, and one division by the power at which the word starts.
    """
    data, offsets = utf8(column)
    if lower and len(data):
        data = lower_ascii()[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # first bytes of the texts that aren't empty
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[edges] = word[edges]
    finishes = word.copy()
    finishes[:-1] &= ~word[1:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    finishes[lasts] = word[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    if len(starts):
        up, down = _power_tables(len(data))
        values = np.where(word, _BYTE_VALUES[data], np.uint64(0))
        values *= up[: len(data)]
        hashes = mixed(np.add.reduceat(values, starts) * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; callers drop runs that cross documents."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    return mixed(total)
