"""Ascending integers in little space, with direct access: Elias-Fano coding.

Each value is cut in two. The low bits stand side by side; the high part of the i-th value h is
a one at place h + i of a bit string, whose i-th one is found with counts per 64-bit word.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode integers in ascending order (equal ones allowed, none below 0)."""
    values = values.astype(np.uint64)
    n = max(1, len(values))
    width = max(0, (int(values[-1]) // n).bit_length() - 1) if len(values) else 0
    low = values & np.uint64((1 << width) - 1)
    at = np.arange(len(values), dtype=np.uint64) * np.uint64(width)
    lows = np.zeros(len(values) * width // 64 + 2, np.uint64)
    word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    np.bitwise_or.at(lows, word, low << bit)
    over = bit + np.uint64(width) > 64
    np.bitwise_or.at(lows, word[over] + 1, low[over] >> (np.uint64(64) - bit[over]))
    ones = (values >> np.uint64(width)) + np.arange(len(values), dtype=np.uint64)
    highs = np.zeros((int(ones[-1]) >> 6) + 1 if len(values) else 1, np.uint64)
    np.bitwise_or.at(highs, (ones >> np.uint64(6)).astype(np.int64),
                     np.uint64(1) << (ones & np.uint64(63)))
    counts = np.cumsum(np.bitwise_count(highs), dtype=np.int64)
    return {"width": np.array([width]), "lows": lows, "highs": highs,
            "before": np.concatenate(([0], counts[:-1]))}


def get(coded: dict[str, np.ndarray], i: np.ndarray) -> np.ndarray:
    """The values at the places ``i``."""
    width = int(coded["width"][0])
    word = np.searchsorted(coded["before"], i, side="right") - 1
    rest, bits = i - coded["before"][word], coded["highs"][word]
    place = np.zeros(len(i), np.int64)
    for half in (32, 16, 8, 4, 2, 1):  # go to the half of the word that has the one sought
        count = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
        upper = rest >= count
        rest = rest - count * upper
        bits = np.where(upper, bits >> np.uint64(half), bits)
        place += half * upper
    high = (word * 64 + place - i).astype(np.uint64)
    at = i.astype(np.uint64) * np.uint64(width)
    word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    above = np.where(bit > 0, coded["lows"][word + 1] << (np.uint64(64) - bit) % np.uint64(64),
                     np.uint64(0))
    low = (coded["lows"][word] >> bit | above) & np.uint64((1 << width) - 1)
    return (high << np.uint64(width) | low).astype(np.int64)
