"""Whole batches of texts cut into words and hashed with array operations.

Words are runs of bytes other than ASCII white space, so UTF-8 text needs no decoding. A
word is known by a 64-bit polynomial hash of its bytes. Equal words have equal hashes, and
among a billion different words a chance collision has a probability of about 3%.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20_240_601)
BYTE_CODES = _random.integers(1, 2**64, 256, np.uint64, endpoint=False)
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Words of a batch: byte positions, the row each stands in, and rows' first words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    key: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mix)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo 2**64, for i below ``2 ** bits``."""
    tables = []
    for base in (int(BASE), pow(int(BASE), -1, 2**64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte span ``data[start:end]``; spans are in order, apart and not empty.

    Each byte's code is weighted by its place in the whole batch, and each sum is brought
    back to the span's start, so equal spans agree wherever they stand.
    """
    if not len(start):
        return np.empty(0, np.uint64)
    raised, lowered = powers(max(22, len(data).bit_length()))
    cuts = np.stack((start, end), axis=1).ravel()
    sums = np.add.reduceat(BYTE_CODES[data] * raised[:len(data)],
                           cuts[:-1] if cuts[-1] == len(data) else cuts)[::2]
    return mix(sums * lowered[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    if texts.buffers()[2] is None or ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def spans_between(stops: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of bytes that are no stop, cut at the given bounds too."""
    inside = ~stops
    edge = np.zeros(len(stops) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([True], stops[:-1])) if len(stops) else stops
    after = np.concatenate((stops[1:], [True])) if len(stops) else stops
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    return start, end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Cut texts into words. ``lower`` folds the letters A-Z, and no others, first."""
    data, bounds = text_bytes(texts)
    return words_of(LOWER[data] if lower else data, bounds)


def words_of(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """The words of texts given as bytes, also cut at the positions ``cuts``."""
    edges = bounds if cuts is None else np.concatenate((bounds, cuts))
    start, end = spans_between(SPACE[data], edges)
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, start, end, row, first, span_hashes(data, start, end))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one row, and their first words."""
    n = len(words.key) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(words.row[:n] == words.row[width - 1:])
    value = np.zeros(len(at), np.uint64)
    for i in range(width):
        value = mix(value * BASE + words.key[at + i])
    return value, at
