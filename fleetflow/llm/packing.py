"""Packing of tokenized documents into training sequences by hierarchical best fit.

Each task packs its own documents, largest first, each into the fullest sequence that still
has room. Sequences that are nearly full are final. The others become items themselves. They are
merged over all tasks as counts per length, of which there are no more than a sequence has
tokens, and these are packed again. So no task ever holds the sequences of others, however many
stay open, and none is closed for lack of room in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.corpus import map_text, saved, with_python
from fleetflow.llm.tokens import encoding, ids_crc32

NEARLY_FULL = 0.995
PLACED = "row bigint, sequence_id bigint, offset bigint, fill int, place bigint, task int"
MERGED = "fill int, first bigint, last bigint, bin bigint, shift bigint"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the fullest bin with room."""
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0  # bit r of rooms is set if some bin has room for exactly r
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = chosen, capacity - room
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets


def best_fit_counts(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """The result of ``best_fit`` for so many items of each size, as ranges.

    In (size, first, last, bin, offset), items ``first`` to ``last`` of a size go to as many bins,
    from ``bin`` on, at one offset.
    """
    found = []
    with_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # first bin, bins
    rooms, n_bins = 0, 0
    for size in sorted(counts, reverse=True):
        done, left = 0, counts[size]
        while left:
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                start, some = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, start, some = capacity, n_bins, left
            # a bin that has taken one item is the fullest with room, so it takes the next too
            each = min(room // size, left)
            used = min(some, left // each)
            for i in range(each):
                found.append((size, done, done + used - 1, start, capacity - room + i * size))
                done += used
            left -= used * each
            n_bins = max(n_bins, start + used)
            changed = [(room - each * size, start, used)]
            if fitting and used < some:
                changed.append((room, start + used, some - used))
            for now, first, n in changed:
                with_room[now].append((first, n))
                rooms |= 1 << now
    return found


def pack_task(rows: pa.Table, capacity: int, task: int) -> pa.Table:
    """Pack the pieces of one task. Those in sequences that stay open have the sequence's length
    (``fill``) and its ``place`` among the task's open ones of that length."""
    bins, offsets = best_fit(rows["length"].to_numpy().astype(np.int64), capacity)
    fill = np.bincount(bins, rows["length"].to_numpy()).astype(np.int64)
    order = np.argsort(fill, kind="stable")
    place = np.empty(len(fill), np.int64)
    place[order] = np.arange(len(fill)) - np.searchsorted(fill[order], fill[order])
    final = (fill >= NEARLY_FULL * capacity)[bins]
    return pa.table({
        "row": rows["row"], "sequence_id": (task << 32) + bins, "offset": offsets,
        "fill": pa.array(fill[bins], pa.int32(), mask=final), "place": place[bins],
        "task": pa.array(np.full(len(bins), task), pa.int32())})


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """A sequence and offset for each piece (row, length), as (row, sequence_id, offset)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(batch.num_rows for batch in held):
            yield from pack_task(pa.Table.from_batches(held), capacity, TaskContext.get().partitionId()
                                 ).to_batches(max_chunksize=100_000)

    packed = saved(with_python(pieces.select("row", "length")).mapInArrow(run, PLACED))
    final = packed.where(F.col("fill").isNull()).select("row", "sequence_id", "offset")
    rest = packed.where(F.col("fill").isNotNull())
    # every open sequence has one piece at its start
    sizes = saved(rest.where("offset = 0").groupBy("task", "fill").agg(F.count("*").alias("n")))
    counts = {row["fill"]: row["n"] for row in sizes.groupBy("fill").agg(F.sum("n").alias("n")).collect()}
    merged = pieces.sparkSession.createDataFrame(best_fit_counts(counts, capacity), MERGED)
    of_fill = Window.partitionBy("fill").orderBy("task")
    before = sizes.select("task", "fill", (F.sum("n").over(of_fill) - F.col("n")).alias("before"))
    numbered = rest.join(before, ["task", "fill"]).withColumn("item", F.col("before") + F.col("place"))
    # the ranges depend on the lengths that occur, not on how many sequences have them
    again = numbered.join(F.broadcast(merged), "fill").where(F.col("item").between(F.col("first"), F.col("last")))
    return final.union(again.select(
        "row", (-1 - F.col("bin") - F.col("item") + F.col("first")).alias("sequence_id"),
        F.col("offset") + F.col("shift")))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Tokenize all texts, close each with ``end_id``, and pack them into sequences.

    Only documents longer than ``capacity`` are cut. One row per piece: the document's id,
    ``piece`` (from 0), ``start`` (ids of its document before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` in the sequence and, if asked for, ``ids`` as little-endian
    unsigned 32-bit integers. Null texts count as empty and become a lone ``end_id``; rows
    with equal or null ids are documents of their own.
    """
    encode = encoding(tokenizer, end_id)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = encode(part.column("text"))
        count = -(-np.diff(bounds) // capacity)
        doc = np.repeat(np.arange(len(count)), count)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        start = bounds[doc] + piece * capacity
        stop = np.minimum(start + capacity, bounds[doc + 1])
        parts = [ids[a:b] for a, b in zip(start, stop, strict=True)]
        columns = {"id": part.column("id").take(pa.array(doc)),
                   "piece": pa.array(piece, pa.int32()), "start": start - bounds[doc],
                   "length": pa.array(stop - start, pa.int32()),
                   "ids_crc32": pa.array(map(ids_crc32, parts), pa.int64())}
        if with_ids:
            columns["ids"] = [x.astype("<u4").tobytes() for x in parts]
        return pa.RecordBatch.from_pydict(columns)

    schema = f"id {kind}, piece int, start bigint, length int, ids_crc32 bigint"
    pieces = saved(map_text(rows, "text", schema + ", ids binary" * with_ids, cut))
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    placed = place_pieces(pieces, capacity)
    return pieces.join(placed, "row").select(
        F.col("id").alias(id_column), "piece", "start", F.col("length").cast("long"),
        "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)
