"""Near-duplicate embeddings: cosine links between vectors of equal label.

Spherical k-means cuts the vectors into cells. Two vectors whose cosine is at least c are at
most d = sqrt(2 - 2c) apart as unit vectors. So a vector can only have a neighbour at home in
another cell if it is no more than d from the plane halfway between the two centres, and it
visits exactly those cells. All links are found, wherever the centres lie.

Vectors without clusters visit nearly all cells of their label, so the number of cells follows
the largest label, not the table, and tasks pass visitors on in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.cells import BLOCK, compare_cells, connected
from fleetflow.llm.corpus import saved, with_python

SAMPLE_VECTORS = 10_000
VECTORS_PER_CELL = 4096
MAX_CELLS = 1024
BATCH_BYTES = 8 << 20
ROUNDS = 10


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centres of at most ``k`` cells: each round assigns the unit vectors to the centre
    of largest cosine and moves the centres to their members' direction."""
    random = np.random.default_rng(7)
    centres = np.unique(vectors[random.permutation(len(vectors))[:k]], axis=0)
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        moved = np.linalg.norm(sums, axis=1) > 1e-9
        centres[moved] = unit_rows(sums[moved])
    return np.unique(centres, axis=0)


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, distance: float,
                   max_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The cells that may hold a neighbour of each unit vector, as (row, cell, whether it is at
    home there), about ``max_rows`` at a time."""
    apart = np.stack([np.linalg.norm(centres - centre, axis=1) for centre in centres])
    step = max(1, max_rows // len(centres))
    for start in range(0, len(vectors), step):
        near = vectors[start:start + step] @ centres.T
        home = near.argmax(axis=1)
        row, cell = np.nonzero(
            near.max(axis=1, keepdims=True) - near <= distance * apart[home] + 1e-9)
        yield start + row, cell, home[row] == cell


def usable(column: str) -> Column:
    """True for vectors with a direction: not null or empty, all components finite, not zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """(id, n_links, component, kept) per row: the number of other rows of equal label and
    length with a cosine of at least ``min_cosine``, the smallest id reached over such links,
    and whether that is the row's own. Rows without label or direction have no links."""
    rows = saved(vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector")).withColumn(
        "usable", F.col("label").isNotNull() & usable("vector")))
    # equal vectors are one item with a weight; the number of the row names the item
    items = saved(rows.where("usable").groupBy("label", "vector").agg(
        F.count("*").alias("weight"), F.min("id").alias("first"))).withColumn(
        "node", F.monotonically_increasing_id())
    links = saved(link_items(items, min_cosine))
    groups = connected(links.select("a", "b"))
    counts = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    member = items.join(groups, "node", "left").join(counts, "node", "left").select(
        "label", "vector", "first", F.coalesce("component", "node").alias("root"),
        (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    named = member.join(member.groupBy("root").agg(F.min("first").alias("component")), "root"
                        ).select("label", "vector", "n_links", "component")
    found = rows.where("usable").join(named, ["label", "vector"]).select(
        "id", "n_links", "component")
    alone = rows.where("not usable").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return found.union(alone).select(
        F.col("id").alias(id_column), "n_links", "component",
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def link_items(items: DataFrame, min_cosine: float) -> DataFrame:
    """Links (a, b, n) between different vectors, found cell by cell."""
    lengths = [row["size"] for row in items.select(F.size("vector").alias("size")).distinct()
               .collect()]
    found = None
    for length in lengths:
        some = link_same_length(items.where(F.size("vector") == length), length, min_cosine)
        found = some if found is None else found.union(some)
    return found if found is not None else items.sparkSession.createDataFrame(
        [], "a bigint, b bigint, n bigint")


def link_same_length(items: DataFrame, length: int, min_cosine: float) -> DataFrame:
    """The centres are fitted to a sample of ``SAMPLE_VECTORS``: they set how much work the
    comparison is, not what it finds."""
    largest = items.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = items.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).select("vector").collect()
    centres = spherical_kmeans(unit_rows(np.array([row[0] for row in sample])),
                               min(MAX_CELLS, -(-largest // VECTORS_PER_CELL)))
    max_rows = max(1, BATCH_BYTES // (8 * length))
    distance = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("vector").flatten().to_numpy().reshape(-1, length)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                unit = unit_rows(matrix(batch))
                for row, cell, home in cells_to_visit(unit, centres, distance, max_rows):
                    taken = batch.select(["label", "node", "weight"]).take(pa.array(row))
                    vector = pa.ListArray.from_arrays(
                        pa.array(np.arange(len(row) + 1) * length, pa.int32()), unit[row].ravel())
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array(cell), pa.array(home), vector],
                        ["label", "node", "weight", "part", "home", "vector"])

    def near(visitors: np.ndarray, home: np.ndarray) -> np.ndarray:
        return visitors @ home.T >= min_cosine

    dealt = with_python(items.select("label", "node", "weight", "vector")).mapInArrow(
        assign, "label string, node bigint, weight bigint, part bigint, home boolean, "
        "vector array<double>")
    numbers = items.groupBy("label").agg(F.min("node").alias("group"))
    cells = dealt.join(numbers, "label").withColumn(
        "cell", F.col("group") * MAX_CELLS + F.col("part"))
    return compare_cells(cells.drop("label", "group", "part"), near, matrix,
                         max_home=max(BLOCK, max_rows))
