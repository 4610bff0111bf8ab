"""Runs along a numbered sequence, and sums of events over intervals of time.

Both cut their input into chunks, so one busy key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.timecols import epoch_micros

CHUNK_ROWS = 65_536


def running_max(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[str],
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the key up to this row, in ``order``.

    Rows are sorted within chunks only (``chunk`` grows with ``order``); what earlier chunks
    found is carried in through a table with one row per chunk.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = df.withColumns({"_chunk": chunk, "_value": value}).withColumn("_local", F.max("_value").over(within))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = local.groupBy(*keys, "_chunk").agg(F.max("_value").alias("_most")).select(
        *keys, "_chunk", F.max("_most").over(earlier).alias("_carried"))
    return local.join(carried, [*keys, "_chunk"]).withColumn(
        name, F.greatest("_local", "_carried")).drop("_chunk", "_value", "_local", "_carried")


def last_marked(df: DataFrame, keys: Sequence[str], position: str, marked: Column, name: str,
                chunk: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: the greatest position of the key, up to this row's, where ``marked`` is true
    (NULL if there is none)."""
    return running_max(df, keys, F.floor(F.col(position) / chunk), [position],
                       F.when(marked, F.col(position)), name)


def over_intervals(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                   events: DataFrame, on: str, at: str,
                   measures: dict[str, tuple[Callable[[Column], Column], Column]],
                   minutes: int = 10) -> DataFrame:
    """Measures of the events in each interval, both ends included.

    ``keys`` identify an interval and hold ``on``, the column that its events share with it. A
    measure is a function and a column; the function must give the same result when it is
    applied to parts first (``F.sum``, ``F.max``, ``F.min``). Intervals without events have no
    row in the result.

    Time is cut into buckets of ``minutes``. Buckets that lie wholly inside an interval count
    with their totals, which are computed once however many intervals hold them; only the events
    in the first and the last bucket are compared with the interval's ends.
    """
    keys, width = list(keys), minutes * 60_000_000
    bucket = {name: F.floor(epoch_micros(name) / F.lit(width)) for name in (start, end)}
    placed = events.select(on, F.col(at).alias("_at"), F.floor(epoch_micros(at) / F.lit(width)
                                                               ).alias("_bucket"),
                           *[column.alias(name) for name, (_, column) in measures.items()])
    totals = [function(F.col(name)).alias(name) for name, (function, _) in measures.items()]
    cut = intervals.select(*keys, start, end, bucket[start].alias("_from"), bucket[end].alias("_to"))
    inner = cut.where(F.col("_to") - F.col("_from") > 1).select(
        *keys, F.explode(F.sequence(F.col("_from") + 1, F.col("_to") - 1)).alias("_bucket")).join(
        placed.groupBy(on, "_bucket").agg(*totals), [on, "_bucket"])
    ends = cut.select(*keys, start, end, F.explode(F.array_distinct(F.array("_from", "_to"))
                                                   ).alias("_bucket"))
    edges = ends.join(placed, [on, "_bucket"]).where(F.col("_at").between(F.col(start), F.col(end)))
    parts = [part.select(*keys, *measures) for part in (inner, edges)]
    return parts[0].unionByName(parts[1]).groupBy(*keys).agg(*totals)
