"""Words of many texts at once, as arrays of 64-bit hashes.

Tasks that compare texts need no word strings, only their identity. A word is a
maximal run of characters other than space and U+0009 to U+000D. Its hash is a
polynomial over its UTF-8 bytes, read off prefix sums, so a whole Arrow column
is hashed in a few vector passes. Different words agree with probability about
2^-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Texts are hashed in runs of about so many bytes, which bounds the work arrays.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_SEPARATOR = np.isin(np.arange(256), SEPARATORS)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """``hashes`` of the words of consecutive texts; text i holds ``starts[i]:starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(RUN_BYTES * 2, 1 << int(n).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if size > RUN_BYTES * 2:  # rare long texts: build again rather than keep
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each span ``first:last`` of ``data``; equal bytes have equal hashes."""
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))


def _hash_run(data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    n = len(data)
    if n == 0:
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~_IS_SEPARATOR[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first = np.flatnonzero(begins)
    last = np.flatnonzero(ends) + 1
    return Words(hash_spans(data, first, last, lower), np.searchsorted(first, bounds))


def runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, byte bounds)`` of runs of whole texts; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        end = min(end, len(column))
        bounds = offsets[row : end + 1]
        yield row, end, data[bounds[0] : bounds[-1]], bounds - bounds[0]
        row = end


def word_runs(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """``(first row, end row, words)`` for runs of whole texts of a string column.

    ``lower`` maps A-Z to a-z first. Null and empty texts have no words.
    """
    for row, end, data, bounds in runs(column):
        yield row, end, _hash_run(data, bounds, lower)


def shingle_at(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each position with as many words behind it."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(size):
        total += hashes[k : k + n] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(total)


def within_texts(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of the first ``n`` positions begin ``size`` words of one text."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    return np.arange(n) + size <= starts[1:][text]


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each text, text by text and not yet distinct, with their bounds.

    A text with some but fewer than ``size`` words has one shingle, its whole sequence.
    """
    counts = np.diff(words.starts)
    shingles = shingle_at(words.hashes, size)
    shingles = shingles[within_texts(words.starts, size, len(shingles))]
    per_text = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        own = np.array(
            [shingle_at(words.hashes[words.starts[i] : words.starts[i + 1]], int(counts[i]))[0] for i in short],
            np.uint64,
        )
        at = np.concatenate(([0], np.cumsum(per_text)))[short]
        shingles = np.insert(shingles, at, own)
        per_text[short] = 1
    return shingles, np.concatenate(([0], np.cumsum(per_text)))
