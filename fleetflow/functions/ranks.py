"""Ordering helpers: "first row per key" and exact nearest-rank percentiles.

Nearest rank is the smallest value with at least a share ``q`` of the group at or below it,
so it is always a value that occurs in the data (Spark's ``percentile`` interpolates).
``exact_percentiles`` computes it without sorting any group on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order`` (give a total order for a deterministic result).

    ``row_number() == 1`` lets Spark insert a partial window-group limit before the
    shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, qs: dict[str, float],
                      accuracy: int = 10_000, margin: float = 5.0,
                      other_aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact nearest-rank percentiles per group without sorting any group on one task.

    1. A mergeable sketch (``percentile_approx``, rank error at most n/accuracy) gives, per
       group and percentile, a value bracket [lo, hi] around ranks ``q -+ margin/accuracy``;
       the exact nearest-rank value lies inside it. ``other_aggs`` (the caller's own
       aggregates over ``df``) are computed in the same pass.
    2. Rows are joined to their group's brackets (adaptive execution splits a skewed
       group's partition across tasks) and reduced by partial aggregation to the number
       of values below each bracket and the count of each distinct value inside it.
    3. The in-bracket values of a group are few (about 2 * margin * n / accuracy rows,
       fewer with ties), so they are collected per group and walked in order to the exact
       rank ``ceil(q * n)``.

    Returns one row per group of ``df``: the keys, the ``other_aggs``, ``n`` (count of
    non-NULL values) and one column per entry of ``qs`` (NULL when the group has no value).
    """
    keys = list(keys)
    dtype = df.schema[value].dataType
    spread = margin / accuracy
    sketch = [F.count(F.col(value)).alias("n")]
    for name, q in qs.items():
        sketch.append(F.percentile_approx(value, [max(q - spread, 0.0), min(q + spread, 1.0)],
                                          accuracy).alias(f"_b_{name}"))
    groups = df.groupBy(*keys).agg(*sketch, *other_aggs)
    bounds = groups.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "n",
                           *[f"_b_{name}" for name in qs])
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    cond = [vals[k].eqNullSafe(bounds[f"_k{i}"]) for i, k in enumerate(keys)]
    joined = vals.join(bounds, cond).select(*keys, "_v", "n", *[f"_b_{name}" for name in qs])
    # One row per (row, percentile): band 0 = below the bracket, 1 = inside, NULL = above.
    tags = []
    for name in qs:
        lo, hi = F.col(f"_b_{name}")[0], F.col(f"_b_{name}")[1]
        band = F.when(F.col("_v") < lo, 0).when(F.col("_v") <= hi, 1)
        tags.append(F.struct(F.lit(name).alias("q"), band.alias("band"),
                             F.when(band == 1, F.col("_v")).alias("v")))
    tagged = (joined.select(*keys, "n", F.explode(F.array(*tags)).alias("t"))
              .filter(F.col("t.band").isNotNull())
              .select(*keys, "n", "t.q", "t.band", "t.v"))
    per_value = tagged.groupBy(*keys, "q", "band", "v").agg(
        F.count(F.lit(1)).alias("c"), F.first("n").alias("n"))
    per_group = per_value.groupBy(*keys).agg(
        F.first("n").alias("n"), F.collect_list(F.struct("q", "band", "v", "c")).alias("_tags"))
    picked = per_group.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(keys)],
                              *[_pick(name, q, dtype).alias(name) for name, q in qs.items()])
    pcond = [groups[k].eqNullSafe(picked[f"_p{i}"]) for i, k in enumerate(keys)]
    kept = [c for c in groups.columns if not c.startswith("_b_")]
    return groups.join(picked, pcond, "left").select(*[groups[c] for c in kept],
                                                     *[picked[name] for name in qs])


def _pick(name: str, q: float, dtype) -> Column:
    """Walk one percentile's in-bracket values to the exact nearest rank."""
    mine = F.filter("_tags", lambda t: t["q"] == name)
    below = F.aggregate(F.filter(mine, lambda t: t["band"] == 0), F.lit(0).cast("bigint"),
                        lambda acc, t: acc + t["c"])
    cand = F.array_sort(F.transform(F.filter(mine, lambda t: t["band"] == 1),
                                    lambda t: F.struct(t["v"].alias("v"), t["c"].alias("c"))))
    target = F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1)) - below
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast(dtype).alias("hit"))
    walked = F.aggregate(cand, start, lambda acc, x: F.struct(
        (acc["seen"] + x["c"]).alias("seen"),
        F.when(acc["hit"].isNull() & (acc["seen"] + x["c"] >= target), x["v"]).otherwise(acc["hit"]).alias("hit")))
    return walked["hit"]
