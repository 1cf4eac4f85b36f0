"""Token ids of whole texts by a tokenizer file, as little-endian unsigned 32-bit integers.

A tokenizer splits a text into words before it merges bytes, and never joins a character with white
space that follows it, nor a letter with a sign after it.  The parts between such places can therefore be
encoded once each and looked up from then on, which gives the ids of the whole text several times faster.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emolens.llm.text_arrays import slices, word_hashes

#: Cells of the table of remembered parts (a power of two), and the ids that it may hold before it starts anew.
CELLS = 1 << 20
REMEMBERED_IDS = 1 << 22
#: Texts are encoded in slices of about so many bytes: the library needs some hundred bytes for each token.
ENCODED_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240301)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for first, last in ranges:
        chosen[first : last + 1] = True
    return chosen


_SPACE = _bytes((0x09, 0x0A), (0x0D, 0x0D), (0x20, 0x20))
_LETTER = _bytes((0x41, 0x5A), (0x61, 0x7A))
_SIGN = _bytes((0x21, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: Second bytes of the accented letters U+00C0 to U+00FF.
_ACCENTED = _bytes((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
#: White space on which regular expression libraries differ.
_RARE_CONTROL = _bytes((0x0B, 0x0C), (0x1C, 0x1F))
_RARE_SPACES = [
    chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]


def _starts_of(part: bytes, text: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class Encoder:
    """Encodes texts as the tokenizer does, names of special tokens included, and remembers the ids of their parts.

    A part is found by a 64-bit hash in one of two cells; one that finds both taken replaces the first.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # other tasks use the other cores
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: Texts with one of these are encoded in one piece.
        self.undivided = [*(token.content.encode() for token in added), *_RARE_SPACES]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(CELLS, np.uint64)
        self.begins, self.counts = np.zeros(CELLS, np.int32), np.zeros(CELLS, np.int32)
        self.ids, self.used = np.zeros(1 << 20, "<u4"), 0

    @staticmethod
    def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple((hashes >> np.uint64(bits)).astype(np.int64) & (CELLS - 1) for bits in (1, 40))

    def _keep(self, ids: np.ndarray) -> int:
        """Store ids and return where they begin."""
        begin, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), "<u4")])
        self.ids[begin : self.used] = ids
        return begin

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the parts of texts begin that can be encoded on their own."""
        space, letter = _SPACE[data], _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
        begins = np.zeros(len(data), bool)
        begins[1:] = (space[1:] & ~space[:-1]) | (letter[:-1] & _SIGN[data[1:]])
        texts = offsets[:-1][offsets[:-1] < offsets[1:]]
        rare, whole = np.flatnonzero(_RARE_CONTROL[data]), data.tobytes()
        rare = {*rare.tolist(), *chain.from_iterable(_starts_of(part, whole) for part in self.undivided)}
        for text in np.unique(np.searchsorted(offsets, sorted(rare), "right") - 1):
            begins[offsets[text] : offsets[text + 1]] = False
        begins[texts] = True
        return np.flatnonzero(begins)

    def _encode_new(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode parts; returns where the ids of each begin and how many they are."""
        where, counts = np.zeros(len(begins), np.int64), np.zeros(len(begins), np.int64)
        # Parts that begin but do not end with white space stay apart when written one after another, which
        # costs less than one call each.
        apart = ((data[begins] == 0x20) | (data[begins] == 0x0A)) & ~_SPACE[data[ends - 1]]
        apart &= ends - begins < 200
        inner = np.flatnonzero(apart)
        if len(inner):
            lengths = (ends - begins)[inner]
            stops = np.cumsum(lengths)
            text = data[np.arange(stops[-1]) + np.repeat(begins[inner] - stops + lengths, lengths)]
            characters = np.cumsum((text & 0xC0) != 0x80)[stops - 1]
            found = self.tokenizer.encode(text.tobytes().decode(), add_special_tokens=False)
            starts = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
            bounds = np.append(0, np.searchsorted(starts, characters))
            where[inner] = self._keep(np.array(found.ids, "<u4")) + bounds[:-1]
            counts[inner] = np.diff(bounds)
        for k in np.flatnonzero(~apart).tolist():
            ids = self.tokenizer.encode(data[begins[k] : ends[k]].tobytes().decode(), add_special_tokens=False).ids
            where[k], counts[k] = self._keep(np.array(ids, "<u4")), len(ids)
        return where, counts

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts one after another, each followed by ``end_id``, and where the ids of each text end."""
        if self.used > REMEMBERED_IDS:
            self._forget()
        begins = self._parts(data, offsets) if len(data) else np.zeros(0, np.int64)
        hashes = word_hashes(data, begins, _BYTE_VALUE) | np.uint64(1)
        cell, other = self._cells(hashes)
        cell = np.where(self.hashes[cell] == hashes, cell, other)
        known = self.hashes[cell] == hashes
        where, counts = self.begins[cell].astype(np.int64), self.counts[cell].astype(np.int64)
        missed = np.flatnonzero(~known)
        if len(missed):
            new, first, again = np.unique(hashes[missed], return_index=True, return_inverse=True)
            first = missed[first]
            new_where, new_counts = self._encode_new(data, begins[first], np.append(begins, len(data))[first + 1])
            where[missed], counts[missed] = new_where[again], new_counts[again]
            cell, other = self._cells(new)
            cell = np.where((self.hashes[cell] != 0) & (self.hashes[other] == 0), other, cell)
            cell, one = np.unique(cell, return_index=True)
            self.hashes[cell], self.begins[cell], self.counts[cell] = new[one], new_where[one], new_counts[one]
        last = np.searchsorted(begins, offsets[1:])
        stops = np.append(0, np.cumsum(counts))
        ids = self.ids[np.arange(stops[-1]) + np.repeat(where - stops[:-1], counts)]
        ends = stops[last]
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per process."""
    return Encoder(path)


def encoded(column: pa.Array, path: str, end_id: int) -> Iterator[bytes]:
    """Ids of each text of a column, each followed by ``end_id``; a null text counts as empty."""
    for _, _, data, offsets in slices(column, ENCODED_BYTES):
        ids, ends = encoder(path).encode(data, offsets, end_id)
        ids = ids.astype("<u4", copy=False)
        for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            yield ids[begin:end].tobytes()
