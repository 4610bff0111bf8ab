"""The fewest new indexes that serve every statement shape no existing index serves.

A shape needs an index that starts with its equality columns, in any order, and goes on with one
range column. One index serves several shapes if what each needs is part of what the next one
needs, so the task is to cover a table's needs with as few such chains as possible. That is a
matching problem on the distinct needs of one table: some dozens, whatever the size of the logs.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.session import materialised, ship_package


class Need(NamedTuple):
    """Equality columns, and the range column that follows them, if any."""

    equal: frozenset[str]
    range: str | None

    def columns(self) -> frozenset[str]:
        return self.equal | ({self.range} if self.range else frozenset())

    def before(self, other: Need) -> bool:
        """Whether an index can serve this need and, further on, the other one."""
        return self != other and (self.columns() <= other.equal or (
            self.equal == other.equal and self.range is None))


def chains(needs: list[Need]) -> list[list[Need]]:
    """The needs in as few chains as possible, each in the order in which an index serves it."""
    following: dict[Need, Need] = {}
    leading: dict[Need, Need] = {}

    def extend(need: Need, tried: set[Need]) -> bool:
        for other in needs:
            if need.before(other) and other not in tried:
                tried.add(other)
                if other not in leading or extend(leading[other], tried):
                    following[need], leading[other] = other, need
                    return True
        return False

    for need in needs:
        extend(need, set())
    found = []
    for need in needs:
        if need not in leading:
            found.append([need])
            while found[-1][-1] in following:
                found[-1].append(following[found[-1][-1]])
    return found


def index_of(chain: list[Need]) -> list[str]:
    columns: list[str] = []
    for need in chain:
        columns += sorted(need.equal - {*columns})
        columns += [need.range] if need.range and need.range not in columns else []
    return columns


def propose(needs: pd.DataFrame) -> pd.DataFrame:
    """The indexes to add to one table."""
    distinct = sorted({Need(frozenset(equal), None if pd.isna(after) else after)
                       for equal, after in zip(needs["equal"], needs["after"], strict=True)},
                      key=lambda need: (len(need.columns()), sorted(need.equal), need.range or ""))
    return pd.DataFrame({"table_name": needs["table_name"].iloc[0],
                         "index_columns": [index_of(chain) for chain in chains(distinct)]})


def index_advice(coverage: DataFrame, seconds: DataFrame) -> DataFrame:
    """Indexes to add, with the number of shapes that each serves and the time these took.

    ``coverage`` is the result of ``index_coverage``, and ``seconds`` has the ``total_time_s`` of
    each ``fp_hash``. A shape is unserved if its best index doesn't use all its equality columns
    and a range column. Of several range columns, the first by name counts.
    """
    ship_package(coverage.sparkSession)
    wanted = F.size("eq_columns") + (F.size("range_columns") > 0).cast("int")
    after = F.array_min(F.array_except("range_columns", "eq_columns"))
    unserved = materialised(coverage.where(F.col("n_usable") < wanted).select(
        "fp_hash", "table_name", F.array_sort("eq_columns").alias("equal"), after.alias("after")).distinct())
    indexes = unserved.select("table_name", "equal", "after").distinct().groupBy("table_name").applyInPandas(
        propose, "table_name string, index_columns array<string>")
    n = F.size("equal")
    serves = (F.array_sort(F.slice("index_columns", F.lit(1), n)) == F.col("equal")) & (
        F.col("after").isNull() | F.get("index_columns", n).eqNullSafe(F.col("after")))
    return indexes.join(unserved, "table_name").where(serves).select(
        "table_name", "index_columns", "fp_hash").distinct().join(seconds, "fp_hash").groupBy(
        "table_name", "index_columns").agg(F.count(F.lit(1)).alias("n_shapes"),
                                           F.sum("total_time_s").alias("total_time_s"))
