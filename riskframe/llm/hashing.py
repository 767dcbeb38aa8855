"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Everything here runs inside Spark tasks on one Arrow batch at a time. A batch
is cut into small slices of text between documents, so temporary arrays stay
small however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text hashed at once. Temporary arrays take about forty times as much, in every Python worker.
SLICE_BYTES = 1 << 17
SHINGLE_WORDS = 5

_WHITE = [0x20, *range(0x09, 0x0E)]
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE_VALUES = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def word_bytes(letters_only: bool = False) -> np.ndarray:
    """A 256-entry map from byte to its lower-case form, 0 where the byte ends a word."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[_WHITE] = 0
    table[0] = 1  # a NUL byte is part of a word
    if letters_only:
        ascii_letters = np.zeros(128, dtype=bool)
        ascii_letters[ord("a"):ord("z") + 1] = ascii_letters[ord("A"):ord("Z") + 1] = True
        table[:128][~ascii_letters] = 0
    return table


WORDS = word_bytes()
LETTER_WORDS = word_bytes(letters_only=True)


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that nearby inputs give unrelated hashes."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    one = np.ones(1, dtype=np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(length, base, dtype=np.uint64)]))
                 for base in (_BASE, inverse))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, row offsets)``; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, row, start, end)`` of every word; a word never crosses two rows."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none.view(np.uint64), none, none, none
    mapped = table[data]
    inside = mapped != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    power, inverse = _powers(1 << max(17, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[mapped] * power[:len(data)], out=sums[1:])
    hashes = scramble((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def combine(words: np.ndarray) -> np.uint64:
    """Hash of one whole word sequence shorter than a shingle."""
    return scramble((words * _PLACE_VALUES[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))[0]


def shingle_positions(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of the ``width`` words that start at each word, rows not yet told apart."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, np.uint64(width), dtype=np.uint64)
    for place in range(width):
        total += words[place:place + count] * _PLACE_VALUES[place]
    return scramble(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingles of each row; a row with fewer words has its whole sequence as one."""
    words, _, starts, _ = hash_words(data, offsets)
    shingles = shingle_positions(words, width)
    bounds = np.searchsorted(starts, offsets)
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= width:
            found = np.sort(shingles[low:high - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif high > low:
            sets.append(np.array([combine(words[low:high])], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def list_column(arrays: list[np.ndarray], dtype: np.dtype = np.int64) -> pa.Array:
    """Arrow list column out of one array per row."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=dtype)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(dtype) if flat.dtype.itemsize == np.dtype(dtype).itemsize else flat.astype(dtype)))
