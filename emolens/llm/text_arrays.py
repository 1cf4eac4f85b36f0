"""Words of many texts at once, as arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; A to Z count as a to z.
Words and word sequences are represented by 64-bit hashes that do not depend on the process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in slices of about so many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BYTE_VALUE[SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C17)
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins and ends; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about ``limit`` bytes: first and last row, bytes, offsets from 0."""
    data, offsets = utf8(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of a slice begin; no word crosses from one text to the next."""
    space = SPACE[data]
    begins = np.ones(len(data), bool)
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins & ~space)


def word_hashes(data: np.ndarray, starts: np.ndarray, byte_value: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """A 64-bit hash of each word; with values of its own for each byte, case and white space can count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.ones(int(lengths.max()), np.uint64)
    powers[1:] = _BASE
    powers = np.cumprod(powers, dtype=np.uint64)
    return mixed(np.add.reduceat(byte_value[data[starts[0] :]] * powers[place], starts - starts[0]))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word sequences.

    A text with fewer words has its whole sequence as the one element, a text without words none.
    """
    for first, last, data, offsets in slices(column):
        starts = word_starts(data, offsets)
        words = word_hashes(data, starts)
        bounds = np.searchsorted(starts, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = mixed(runs * _PLACE[k % 3] + words[k : k + len(runs)])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    short = mixed(short * _PLACE[(k - a) % 3] + words[k])
                yield short
            else:
                yield np.zeros(0, np.uint64)
