"""Words and word n-grams of Arrow text columns as 64-bit fingerprints.

Everything here works on a whole batch at once with numpy, straight on the
UTF-8 bytes that Arrow holds, so no Python string is made per word. A word is
a run of bytes other than blank, tab and the four line-break characters.

A fingerprint mixes two polynomials over the bytes, one modulo 2**64 and one modulo a
prime: the running sum over a batch gives the value of any stretch by one
subtraction. The first alone would give some regular texts equal values, whatever its
base (long words of two letters in the Thue-Morse order); the second tells them apart.
Other pairs of different words share a fingerprint with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

# 2**31 - 1: products of two residues fit 64 bits, and so does a sum of 2**32 residues.
_PRIME = 2147483647

_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for later batches."""
    table = _powers.get((base, 0))
    if table is None or len(table) < size:
        length = max(size, _SLICE_BYTES + 1)
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        table = _powers[base, 0] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def _prime_table(base: int, size: int) -> np.ndarray:
    """The powers of base modulo the prime; kept for later batches."""
    table = _powers.get((base, _PRIME))
    if table is None or len(table) < size:
        length = max(size, _SLICE_BYTES + 1)
        table = np.ones(1, np.uint64)
        while len(table) < length:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), _PRIME)) % np.uint64(_PRIME)])
        _powers[base, _PRIME] = table
    return table[:size]


def _stretches(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The mixed polynomials of values[start:end] for each pair of bounds."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(base, len(values)), out=total[1:])
    inverse = _power_table(pow(base, -1, 2**64), len(values) + 1)
    whole = (total[end] - total[start]) * inverse[start]

    prime = np.uint64(_PRIME)
    np.cumsum((values >> np.uint64(33)) * _prime_table(base % _PRIME, len(values)) % prime, out=total[1:])
    inverse = _prime_table(pow(base, -1, _PRIME), len(values) + 1)
    return mix(whole ^ mix((total[end] - total[start]) % prime * inverse[start] % prime))


def byte_stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprint of data[start:end] for each pair of bounds."""
    return _stretches(_BYTE_VALUES[data], _BYTE_BASE, start, end)


@dataclass
class Words:
    """The words of some texts in order: text i has words first[i] to first[i+1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    value: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and index of the first word of every n-gram inside one text."""
        count = len(self.value)
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n, count + n) <= last)
        return _stretches(self.value, _WORD_BASE, at, at + n), at


def text_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive pieces of a text column of about ``limit`` bytes, never cutting a text."""
    offsets = plain_bytes(texts)[0]
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, texts.slice(at, to - at)
        at = to


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if not len(texts) or offsets is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], raw[offsets[0] : offsets[-1]]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a piece of a text column; ``lower`` treats A-Z as a-z."""
    offsets, data = plain_bytes(texts)
    word = np.ones(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    word[[0, -1]] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    value = _stretches((_LOWER_VALUES if lower else _BYTE_VALUES)[data], _BYTE_BASE, start, end)
    return Words(data, start, end, np.searchsorted(start, offsets), value)


@dataclass
class Column:
    """All words of a text column: fingerprints, byte bounds, and text i's words first[i]:first[i+1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    value: np.ndarray


def column_words(texts: pa.Array, lower: bool = False) -> Column:
    """The words of a whole text column, worked out piece by piece."""
    offsets, data = plain_bytes(texts)
    start, end, value, first, total = [], [], [], [np.zeros(1, np.int64)], 0
    for at, piece in text_slices(texts):
        words = split_words(piece, lower)
        start.append(words.start + offsets[at])
        end.append(words.end + offsets[at])
        value.append(words.value)
        first.append(words.first[1:] + total)
        total += len(words.value)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Column(data, join(start, np.int64), join(end, np.int64), join(first, np.int64), join(value, np.uint64))
