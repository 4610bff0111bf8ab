"""Packing by counts gives what packing item by item gives, however many sequences stay open."""

import random
from collections import Counter

import numpy as np
import pytest

from fleetflow.llm import packing


@pytest.mark.parametrize("seed", range(40))
def test_counts_are_packed_like_single_items(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 20, 64])
    sizes = [rng.randint(1, capacity) for _ in range(rng.randrange(1, 300))] + [capacity // 2 + 1] * rng.choice([0, 50])
    bins, _ = packing.best_fit(np.array(sizes), capacity)
    held, items = {}, Counter()
    for size, first, last, start, offset in packing.best_fit_counts(Counter(sizes), capacity):
        for i in range(first, last + 1):
            items[size, i] += 1
            held.setdefault(start + i - first, []).append((offset, size))
    assert items == {(size, i): 1 for size, n in Counter(sizes).items() for i in range(n)}
    for parts in held.values():  # no gaps, no overlaps, never too long
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(held) == len(set(bins.tolist()))


def test_open_sequences_of_all_tasks_are_merged(spark):
    capacity, n = 100, 6000
    rows = spark.range(n, numPartitions=30).selectExpr(
        "id as row", "cast(case when id < 3000 then 60 when id % 200 = 0 then 40 else 100 end as int) as length")
    placed = packing.place_pieces(rows, capacity).join(rows, "row").collect()
    assert len(placed) == n
    sequences = {}
    for row in placed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    # each of the fifteen short pieces, all in different tasks, finds one of the 3,000 of length 60
    assert len(sequences) == n - 15
