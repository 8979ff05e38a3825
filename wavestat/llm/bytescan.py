"""Vectorised word handling over the UTF-8 bytes of Arrow text columns.

Operators that look at every word of a corpus work on the raw bytes of a batch
with NumPy instead of creating one Python string for each word. Spark decides
which rows a task sees; these helpers only read one bounded slice at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words between ASCII white space.
SPACED_WORDS = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Words of digits, lower-case ASCII letters and every character beyond ASCII.
PLAIN_WORDS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Texts:
    """Consecutive texts of a batch: text i is ``data[offsets[i]:offsets[i + 1]]``; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one value for each byte over every text."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of rows with about ``most`` bytes; a longer text is a run of its own."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, last, Texts(data[own[0]:own[-1]], own - own[0])
        first = last


@dataclass
class Words:
    """Byte spans of the words of some texts; the words of text i are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words(texts: Texts, inside: np.ndarray) -> Words:
    """Longest runs of bytes for which ``inside`` is True; a word never crosses two texts."""
    mask = inside[texts.data]
    before = np.concatenate(([False], mask[:-1])) if len(mask) else mask.copy()
    after = np.concatenate((mask[1:], [False])) if len(mask) else mask.copy()
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(mask))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(mask & ~before)
    return Words(starts, np.flatnonzero(mask & ~after) + 1, np.searchsorted(starts, texts.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of a number modulo 2 to the 64, from the power 0."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class SpanHasher:
    """Hashes any byte spans of a piece of data; equal content has an equal 64-bit hash."""

    def __init__(self, data: np.ndarray):
        global _powers, _inverse_powers
        size = len(data) + 1
        if len(_powers) < size:
            _powers, _inverse_powers = _power_table(_MULTIPLIER, size), _power_table(_INVERSE, size)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverse_powers[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Texts, found: Words) -> np.ndarray:
    return SpanHasher(texts.data)(found.starts, found.ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, by the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_MULTIPLIER) + hashes[k:k + n]
    return mix(total)


def whole_runs(found: Words, length: int) -> np.ndarray:
    """First words of the runs of ``length`` words that lie within one text."""
    last = np.repeat(found.first[1:], found.counts())
    return np.flatnonzero(np.arange(len(last)) + length <= last)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``length`` words beginning at one of ``starts``."""
    if not len(starts):
        return np.zeros(size, bool)
    begun = np.bincount(starts, minlength=size + length)
    over = np.bincount(starts + length, minlength=size + length)
    return np.cumsum(begun[:size] - over[:size]) > 0
