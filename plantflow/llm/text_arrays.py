"""Texts of an Arrow batch as flat numpy arrays: words, shingles and their hashes.

Tasks that look at every word of every text work on whole byte arrays instead
of Python strings.  A word is a run of bytes outside 0x20 and 0x09-0x0D; the
letters A-Z count as a-z.  Hashes are 64-bit polynomial sums over per-byte
random numbers, finished with a mixing step, and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def random_words(seed: int, count: int) -> np.ndarray:
    """``count`` fixed 64-bit numbers, the same for a seed on every machine."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 64, count, dtype=np.uint64)


def _byte_values() -> np.ndarray:
    values = random_words(11, 256)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE_VALUES = _byte_values()
_RAW_VALUES = random_words(14, 256)
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII characters other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PLACE_FACTORS = random_words(12, SHINGLE_WORDS) | np.uint64(1)
_SHORT_SALTS = random_words(13, SHINGLE_WORDS)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` (excluded) of a batch: UTF-8 bytes and row limits."""

    first: int
    last: int
    data: np.ndarray
    limits: np.ndarray


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of rows of about ``most_bytes``; a longer
    text gets a slice of its own.  Null texts count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    limits = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(limits, limits[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, last, data[limits[first]:limits[last]], limits[first:last + 1] - limits[first])
        first = last


class BytePrefixes:
    """Hashes of any byte strings of a slice, as they are, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_RAW_VALUES[data] * _powers_of(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _powers_of(_BASE_INVERSE, len(data) + 1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self._sums[starts + lengths] - self._sums[starts]) * self._inverse[starts])


class Words(NamedTuple):
    """Words of a slice in order; row ``i`` owns words ``rows[i]`` to ``rows[i + 1]``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """Hash of every word, or of its first ``most_bytes`` bytes."""
        ends = self.ends if most_bytes is None else np.minimum(self.ends, self.starts + most_bytes)
        inverse = _powers_of(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])


def words_of(part: TextSlice, gaps: np.ndarray = WHITE_SPACE) -> Words:
    """Words of a slice; ``gaps`` marks the bytes that separate them."""
    size = len(part.data)
    edge = np.zeros(size + 1, dtype=bool)
    edge[part.limits] = True
    space = np.ones(size + 2, dtype=bool)
    space[1:-1] = gaps[part.data]
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[part.data] * _powers_of(_BASE, size), out=sums[1:])
    return Words(np.searchsorted(starts, part.limits), starts, ends, sums)


def shingle_sets(part: TextSlice) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's five-word shingles.  A text with
    fewer words has its whole word sequence as its one shingle; a text without
    words has none."""
    words = words_of(part)
    hashes = words.hashes()
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    shingles = np.zeros(len(hashes), np.uint64)
    for place, factor in enumerate(_PLACE_FACTORS):
        shingles += padded[place:place + len(hashes)] * factor
    shingles = mix(shingles)
    sets = []
    for first, last in zip(words.rows[:-1], words.rows[1:]):
        count = last - first
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[first:last - SHINGLE_WORDS + 1]))
        elif count:
            whole = (hashes[first:last] * _PLACE_FACTORS[:count]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mix(whole + _SHORT_SALTS[count:count + 1]))
        else:
            sets.append(hashes[:0])
    return sets
