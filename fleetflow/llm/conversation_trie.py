"""The prefix trie of a corpus of conversations: which openings are shared, and by how many.

A node is a sequence of first turns; its members are the conversations that start so. Training
on shared openings once instead of once for each conversation saves the tokens that the trie
adds up.

Conversations are sorted by their turns, so that those with a common opening lie together, and
cut into shards of a few thousand. A shard is indexed vertically: for each position and turn, a
bitset of the conversations that have this turn there. A depth-first walk intersects the
members of a node with the bitsets of the next position, which gives its children. Only the
nodes on the border between two shards are in both. Each shard knows its neighbours' paths, so
every node is counted in one shard alone and the shards' numbers simply add up, however many
conversations share an opening.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.corpus import saved, with_python

SHARD = 2048
NODE_ROWS = ("node bigint, parent bigint, depth bigint, conv_id bigint, n_convs bigint, "
             "n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>")
FACTOR, BITS = 0x9E3779B97F4A7C15, (1 << 64) - 1


class Trie(NamedTuple):
    """``nodes``: (node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens). ``ends``: for each node where conversations end, their ids in runs
    (node, depth, ends), in ascending order within and, by first id, between runs."""

    nodes: DataFrame
    ends: DataFrame


class Shard(NamedTuple):
    """Conversations in order of their paths, as keys and sizes of their turns."""

    ids: list[int]
    paths: list[list[int]]
    sizes: list[list[int]]


def shared_turns(a: list[int] | None, b: list[int] | None) -> int:
    """How many first turns two paths share; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b, strict=False)))


def walk_shard(shard: Shard, before: list[int] | None,
               after: list[int] | None) -> pa.RecordBatch:
    """The shard's nodes with what it adds to each. ``before`` and ``after`` are the paths next
    to the shard: a node that ``before`` has too was counted there already, and one that
    ``after`` has may still get children there."""
    old, open_ = shared_turns(before, shard.paths[0]), shared_turns(shard.paths[-1], after)
    postings: defaultdict[int, defaultdict[int, int]] = defaultdict(lambda: defaultdict(int))
    going_on: defaultdict[int, int] = defaultdict(int)
    for i, path in enumerate(shard.paths):
        bit = 1 << i
        for position, turn in enumerate(path):
            postings[position][turn] |= bit
            going_on[position] |= bit
    last = 1 << (len(shard.ids) - 1)
    node, parent, depth, conv, n, children, leaves, tokens, ends, above = ([] for _ in range(10))
    stack = [(2 * last - 1, 0, 0, -1, 0)]
    while stack:
        members, level, key, up, size = stack.pop()
        me, count = len(node), members.bit_count()
        is_new = not (members & 1 and level <= old)
        more = members & going_on[level]
        here = members & ~more
        first = (here & -here).bit_length() - 1
        ended = shard.ids[first:first + here.bit_count()] if here else []
        is_leaf = not more and not (members & last and level <= open_)
        node.append(key)
        above.append(up)
        parent.append(node[up] if up >= 0 else None)
        depth.append(level)
        conv.append(ended[0] if ended else None)
        n.append(count)
        children.append(0)
        leaves.append(int(is_leaf))
        tokens.append(count * size - is_new * size)
        ends.append(ended or None)
        if up >= 0 and is_new:
            children[up] += 1
        while more:
            i = (more & -more).bit_length() - 1
            turn = shard.paths[i][level]
            child = members & postings[level][turn]
            more &= ~child
            mixed = (key ^ turn & BITS) * FACTOR & BITS
            stack.append((child, level + 1, mixed ^ mixed >> 29, me, shard.sizes[i][level]))
    for me in range(len(node) - 1, 0, -1):  # children come after their parents
        up = above[me]
        leaves[up] += leaves[me]
        tokens[up] += tokens[me]
        conv[up] = conv[me] if conv[up] is None else min(conv[up], conv[me])
    signed = [pa.array(np.array([x or 0 for x in keys], np.uint64).view(np.int64))
              for keys in (node, parent)]
    numbers = [pa.array(x, pa.int64()) for x in (depth, conv, n, children, leaves, tokens)]
    return pa.RecordBatch.from_arrays(
        [*signed, *numbers, pa.array(ends, pa.list_(pa.int64()))],
        ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves",
         "saved_tokens", "ends"])


def shards_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Shard]]:
    """Cut the sorted rows of a task into shards, with the number of its range."""
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD):
            some = batch.slice(at, SHARD)
            yield some.column("range")[0].as_py(), Shard(
                *(some.column(name).to_pylist() for name in ("id", "path", "sizes")))


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id",
                turns_column: str = "turns") -> Trie:
    """The prefix trie of conversations, one row each with its turns in order as an array of
    (role, text).

    A null array counts as a conversation without turns, a null role or text as an empty one.
    Rows without an id are left out; rows with equal ids are members of their own. Other columns
    are not read. An empty table has no nodes. Per node: its smallest member (``conv_id``) and
    that of its parent (null for the root), its members, its children, the childless nodes in
    its subtree, and ``saved_tokens``, the characters of all turns in its subtree that sharing
    saves: for each node, those of its last text times its members but one.
    """
    turns = F.coalesce(F.col(turns_column), F.array().cast("array<struct<role:string,text:string>>"))
    empty = F.lit("")
    keyed = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(turns, lambda turn: F.xxhash64(
            F.coalesce(turn["role"], empty), F.coalesce(turn["text"], empty))).alias("path"),
        F.transform(turns, lambda turn: F.length(F.coalesce(turn["text"], empty))).alias("sizes"))
    # equal paths are told apart by id, so those of a very common conversation spread out too
    rows = saved(keyed.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
                 .withColumn("range", F.spark_partition_id()))
    borders = sorted(rows.groupBy("range").agg(
        F.min("path").alias("first"), F.max("path").alias("last")).collect())
    before = {b["range"]: a["last"] for a, b in zip(borders[:-1], borders[1:], strict=True)}
    after = {a["range"]: b["first"] for a, b in zip(borders[:-1], borders[1:], strict=True)}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, waiting = None, None
        for number, shard in shards_of(batches):
            if waiting is None:
                previous = before.get(number)
            else:
                yield walk_shard(waiting, previous, shard.paths[0])
                previous = waiting.paths[-1]
            waiting = shard
        if waiting is not None:
            yield walk_shard(waiting, previous, after.get(number))

    parts = saved(with_python(rows).mapInArrow(walk, NODE_ROWS))
    nodes = parts.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("parent").alias("parent"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves",
                                               "saved_tokens")])
    parents = nodes.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    return Trie(nodes.join(parents, ["parent", "depth"], "left").drop("parent"),
                parts.where(F.col("ends").isNotNull()).select("node", "depth", "ends"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256): the hash of each node's ended conversations as decimal
    ids, ascending, with commas. A list is hashed run by run and never held whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": [current[0]], "depth": [current[1]],
                                               "ends_sha256": [digest.hexdigest()]})

        for batch in batches:
            for node, depth, text in zip(*(batch.column(name).to_pylist() for name in
                                           ("node", "depth", "text")), strict=True):
                if (node, depth) == current:
                    digest.update(b",")
                else:
                    if current:
                        yield result()
                    current, digest = (node, depth), hashlib.sha256()
                digest.update(text.encode())
        if current:
            yield result()

    rows = ends.select("node", "depth", F.col("ends")[0].alias("first"),
                       F.array_join(F.col("ends").cast("array<string>"), ",").alias("text"))
    ordered = rows.repartition("node", "depth").sortWithinPartitions("node", "depth", "first")
    return with_python(ordered.select("node", "depth", "text")).mapInArrow(
        run, "node bigint, depth bigint, ends_sha256 string")
