"""Vectorised word and shingle hashes over Arrow text columns.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Hashing works on the UTF-8 buffer of a column directly, so no Python object is
made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _letters() -> np.ndarray:
    """One random 64-bit value a byte; A-Z share those of a-z, white space has 0."""
    values = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
    values = values * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[_IS_SPACE] = 0
    return values


_LETTERS = _letters()
_POWERS = {base: np.ones(1, np.uint64) for base in (_ODD, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_POWERS[base]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets into them) for runs of rows of about max_bytes.

    A longer text makes a slice of its own.  Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and, for each row, where its words begin (one more entry at the end)."""
    letter = ~_IS_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    sums = np.add.reduceat(_LETTERS[data] * _powers(_ODD, len(data)), starts)
    return mix(sums * _powers(_INVERSE, len(data))[starts]), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words of each row, and where each row's begin.

    A row with fewer words (but some) has one shingle: its whole sequence.
    """
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], made)
    left = np.repeat(first[1:], made) - at
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        term = padded[at + k] * np.uint64(pow(_ODD, k + 1, 1 << 64))
        total += term if k == 0 else np.where(left > k, term, np.uint64(0))
    return mix(total), begins
