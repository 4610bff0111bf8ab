"""Comparison of near neighbours cell by cell, and the groups that their links form.

Every item is at home in one cell and visits the others that may hold a neighbour of it. So
two neighbours always meet, and it is enough to compare a cell's visitors with those at home.
Cells with many at home are split into blocks that all visitors see. A task reads its cells
in order, those at home first, and so holds one block and one batch of visitors at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.corpus import saved, with_python

BLOCK = 4096
COMPARED = 1 << 22


class Block:
    """The items at home in one block of a cell, and what their visitors have shown so far.

    ``near(visitors, home)`` gives the matrix of who is linked to whom. Links are reported as
    a spanning set: enough of them to keep every group together, at most one for each visitor
    and one for each change of a label, however many pairs a dense group has.
    """

    def __init__(self, near: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        self.near = near
        self.node = np.empty(0, np.int64)
        self.values: np.ndarray | None = None
        self.label = np.empty(0, np.int64)
        self.links = np.empty(0, np.int64)
        self.weight = np.empty(0, np.int64)

    def add(self, node: np.ndarray, values: np.ndarray, weight: np.ndarray) -> None:
        """More items at home. They visit the block themselves; those that were here before
        do not come again, so their links to the new ones are counted now."""
        links = np.zeros(len(node), np.int64)
        step = max(1, COMPARED // max(1, len(node)))
        for at in range(0, len(self.node), step):
            some = slice(at, at + step)
            links += self.weight[some] @ self.near(self.values[some], values)
        self.label = np.concatenate((self.label, len(self.node) + np.arange(len(node))))
        self.links = np.concatenate((self.links, links))
        self.weight = np.concatenate((self.weight, weight))
        self.values = values if self.values is None else np.concatenate((self.values, values))
        self.node = np.concatenate((self.node, node))

    def visit(self, node: np.ndarray, values: np.ndarray,
              weight: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare visitors with those at home; yields links as pairs of node arrays."""
        step = max(1, COMPARED // max(1, len(self.node)))
        for at in range(0, len(node), step):
            some = slice(at, at + step)
            linked = self.near(values[some], self.values)
            linked &= node[some, None] != self.node
            self.links += weight[some] @ linked
            linked = linked[met := linked.any(axis=1)]
            if not len(linked):
                continue
            while True:
                mine = np.where(linked, self.label, len(self.node)).min(axis=1)
                label = np.minimum(self.label, np.where(
                    linked, mine[:, None], len(self.node)).min(axis=0))
                changed = label < self.label
                if not changed.any():
                    break
                yield self.node[changed], self.node[label[changed]]
                self.label = label
            yield node[some][met], self.node[mine]


def split_cells(rows: DataFrame, max_home: int) -> DataFrame:
    """Rows (cell, home, ...) dealt to blocks: those at home to one, visitors to all blocks.

    Only cells with over ``max_home`` items at home have more than one block. There is at most
    one such cell for each ``max_home`` items, which bounds the table that is broadcast.
    """
    large = (rows.where("home").groupBy("cell").agg(F.count("*").alias("n"))
             .where(F.col("n") > max_home)
             .select("cell", F.ceil(F.col("n") / max_home).cast("int").alias("blocks")))
    dealt = rows.join(F.broadcast(large), "cell", "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1)))
    return dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
                            ).withColumn("home", F.col("home") & (
                                F.pmod(F.xxhash64("node"), "blocks") == F.col("block")))


def compare_cells(rows: DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
                  values: Callable[[pa.RecordBatch], np.ndarray], max_home: int = BLOCK) -> DataFrame:
    """Links between the items of ``rows`` (cell, node, home, weight, ...) as (a, b, n).

    A row with a = b says that links to items of total weight n were found for a; the others
    are a spanning set of the links. ``values`` gets the items to compare out of a batch.
    A task compares with at most about ``max_home`` items at home at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, Block(near)

        def result(a: np.ndarray, b: np.ndarray, n: np.ndarray | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"a": a, "b": b, "n": np.zeros(len(a), np.int64) if n is None else n})

        def totals() -> Iterator[pa.RecordBatch]:
            if (some := block.links > 0).any():
                yield result(block.node[some], block.node[some], block.links[some])

        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.stack([batch.column(c).to_numpy() for c in ("cell", "block")])
            node, weight = (batch.column(c).to_numpy() for c in ("node", "weight"))
            home = batch.column("home").to_numpy(zero_copy_only=False)
            items = values(batch)
            starts = np.concatenate(
                ([0], np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1))
            ends = np.concatenate((starts[1:], [len(node)]))
            # a cell with nobody at home, or with nobody else in it, has nothing to compare;
            # the first and the last one may go on in another batch
            worth = home[starts] & (ends - starts > 1)
            worth[[0, -1]] = True
            for a, b in zip(starts[worth], ends[worth], strict=True):
                if tuple(cell[:, a]) != current:
                    yield from totals()
                    current, block = tuple(cell[:, a]), Block(near)
                here = home[a:b]
                if here.any():
                    block.add(node[a:b][here], items[a:b][here], weight[a:b][here])
                if len(block.node):
                    for x, y in block.visit(node[a:b], items[a:b], weight[a:b]):
                        yield result(x, y)
        yield from totals()

    dealt = split_cells(rows, max_home).drop("blocks").repartition("cell", "block")
    ordered = dealt.sortWithinPartitions("cell", "block", F.desc("home"))
    return with_python(ordered).mapInArrow(run, "a bigint, b bigint, n bigint")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches, as (node, component).

    Each round hangs all neighbours of a node, itself included, under the smallest of them:
    first the larger neighbours, then the smaller ones. Stars remain when nothing changes, after
    about as many rounds as the logarithm of the longest path.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        joined = pairs.join(least, "a")
        moved = joined.where("b > a") if larger else joined.where("b < a")
        ends = moved.select(F.col("b").alias("x"), "low")
        if not larger:
            ends = ends.union(least.select(F.col("a").alias("x"), "low"))
        return ends.where("x <> low").distinct()

    current = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("x"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("x", "low").cast("decimal(38,0)"))
                           ).first()
        if seen == before:
            return current.select(F.col("x").alias("node"), F.col("low").alias("component"))
        before = seen
        down = current.select(F.col("x").alias("a"), F.col("low").alias("b"))
        both = down.union(down.select("b", "a"))
        raised = hang(both, larger=True).select(F.col("x").alias("a"), F.col("low").alias("b"))
        current = saved(hang(raised, larger=False))
