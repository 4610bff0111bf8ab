"""Lock-wait analysis: hot spots, root blockers and deadlock cycles.

A lock-wait snapshot of one instance is a small directed graph: an edge goes from a
waiting transaction to the transaction blocking it. Snapshots are independent and bounded
by the number of concurrent transactions on one server, so the graph walks run in pandas
with ``applyInPandas``: Spark shuffles the edges by (instance, hour) and each call walks
that hour's snapshots one by one. Grouping by hour keeps each call bounded (one instance's
snapshots of one hour) while avoiding one Python call per tiny snapshot. Aggregations over
edges stay in built-in Spark SQL.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.timecols import bucket_start
from fleetflow.session import ship_package

SNAPSHOT = ["instance_id", "snapshot_at"]
EDGE = SNAPSHOT + ["waiting_trx_id", "blocking_trx_id"]


def distinct_edges(waits: DataFrame) -> DataFrame:
    """Repeated edges of a snapshot count once."""
    return waits.dropDuplicates(EDGE)


def wait_hotspots(waits: DataFrame) -> DataFrame:
    """Per instance, table and index: how many waits, snapshots, waiters and wait time."""
    return (distinct_edges(waits)
            .groupBy("instance_id", "locked_table", "locked_index")
            .agg(F.count(F.lit(1)).alias("n_waits"),
                 F.count_distinct("snapshot_at").alias("n_snapshots"),
                 F.sum("wait_ms").alias("total_wait_ms"), F.max("wait_ms").alias("max_wait_ms"),
                 F.count_distinct("waiting_trx_id").alias("n_waiters")))


BLOCKER_SCHEMA = ("instance_id bigint, snapshot_at timestamp_ntz, root_trx_id bigint, "
                  "n_direct bigint, n_blocked bigint, max_depth int, total_wait_ms bigint")


HOUR_GROUP = ["instance_id", "_hour"]


def _per_snapshot(walk):
    """Run ``walk`` on each snapshot of an (instance, hour) group and stack the results."""
    def run(edges: pd.DataFrame) -> pd.DataFrame:
        parts = [walk(g) for _, g in edges.groupby("snapshot_at", sort=True)]
        parts = [p for p in parts if len(p)]
        if not parts:
            return walk(edges.iloc[0:0])
        return pd.concat(parts, ignore_index=True)
    return run


def _blockers_of_snapshot(edges: pd.DataFrame) -> pd.DataFrame:
    """Root blockers of one snapshot by breadth-first search against the edges."""
    waiters_of: dict[int, set[int]] = {}
    waiting: set[int] = set()
    wait_ms_by_waiter: dict[int, int] = {}
    for w, b, ms in zip(edges["waiting_trx_id"], edges["blocking_trx_id"], edges["wait_ms"]):
        w, b = int(w), int(b)
        waiters_of.setdefault(b, set()).add(w)
        waiting.add(w)
        wait_ms_by_waiter[w] = wait_ms_by_waiter.get(w, 0) + (0 if pd.isna(ms) else int(ms))
    rows = []
    for root in sorted(set(waiters_of) - waiting):
        depth = {root: 0}
        queue = deque([root])
        while queue:
            node = queue.popleft()
            for nxt in waiters_of.get(node, ()):
                if nxt not in depth:
                    depth[nxt] = depth[node] + 1
                    queue.append(nxt)
        blocked = [t for t in depth if t != root]
        rows.append((root, len(waiters_of[root]), len(blocked),
                     max(depth[t] for t in blocked), sum(wait_ms_by_waiter.get(t, 0) for t in blocked)))
    out = pd.DataFrame(rows, columns=["root_trx_id", "n_direct", "n_blocked", "max_depth", "total_wait_ms"])
    out.insert(0, "snapshot_at", edges["snapshot_at"].iloc[0] if len(edges) else None)
    out.insert(0, "instance_id", edges["instance_id"].iloc[0] if len(edges) else None)
    return out.astype({"root_trx_id": "int64", "n_direct": "int64", "n_blocked": "int64",
                       "max_depth": "int32", "total_wait_ms": "int64"})


def lock_blockers(waits: DataFrame) -> DataFrame:
    """Root blockers per snapshot: direct waiters, all transactions held up, chain depth.

    A root blocks at least one transaction and waits for none. Transactions reach a root
    through any path (cycles are followed once); depth is the shortest path length.
    """
    ship_package(waits.sparkSession)
    edges = distinct_edges(waits).select(*EDGE, "wait_ms", bucket_start("snapshot_at", 60).alias("_hour"))
    return edges.groupBy(*HOUR_GROUP).applyInPandas(_per_snapshot(_blockers_of_snapshot), BLOCKER_SCHEMA)


CYCLE_SCHEMA = ("instance_id bigint, snapshot_at timestamp_ntz, members array<bigint>, "
                "cycle_len int, locked_tables array<string>")


def edges_on_cycles(succ: dict[int, list[int]]) -> dict[int, list[int]]:
    """The edges whose two ends reach each other. Only these can be part of a cycle, so a long
    queue without a deadlock leaves nothing to search."""
    def finished(graph: dict[int, list[int]], starts, group: dict[int, int]) -> list[int]:
        order = []
        for start in starts:
            if start in group:
                continue
            group[start] = start
            stack = [(start, iter(graph.get(start, ())))]
            while stack:
                node, rest = stack[-1]
                following = next((n for n in rest if n not in group), None)
                if following is None:
                    order.append(stack.pop()[0])
                else:
                    group[following] = start
                    stack.append((following, iter(graph.get(following, ()))))
        return order

    back: dict[int, list[int]] = {}
    for node, others in succ.items():
        for other in others:
            back.setdefault(other, []).append(node)
    group: dict[int, int] = {}
    finished(back, reversed(finished(succ, sorted(succ), {})), group)
    kept = {node: [n for n in others if group[n] == group[node]] for node, others in succ.items()}
    return {node: others for node, others in kept.items() if others}


def _cycles_of_snapshot(edges: pd.DataFrame) -> pd.DataFrame:
    """Every simple cycle of one snapshot, each once, starting from its smallest member.

    Depth-first search from each start s through members greater than s only: a cycle is
    found exactly once, from its smallest member.
    """
    succ: dict[int, list[int]] = {}
    table_of: dict[tuple[int, int], str] = {}
    for w, b, t in zip(edges["waiting_trx_id"], edges["blocking_trx_id"], edges["locked_table"]):
        w, b = int(w), int(b)
        succ.setdefault(w, []).append(b)
        table_of[(w, b)] = t
    for k in succ:
        succ[k] = sorted(set(succ[k]))
    succ = edges_on_cycles(succ)
    rows = []
    for start in sorted(succ):
        stack = [(start, iter(succ.get(start, ())))]
        path = [start]
        on_path = {start}
        while stack:
            node, it = stack[-1]
            nxt = next(it, None)
            if nxt is None:
                stack.pop()
                on_path.discard(path.pop())
                continue
            if nxt == start:
                cyc = list(path)
                tables = sorted({table_of[(cyc[i], cyc[(i + 1) % len(cyc)])] for i in range(len(cyc))})
                rows.append((cyc, len(cyc), tables))
            elif nxt > start and nxt not in on_path:
                path.append(nxt)
                on_path.add(nxt)
                stack.append((nxt, iter(succ.get(nxt, ()))))
    out = pd.DataFrame(rows, columns=["members", "cycle_len", "locked_tables"])
    out.insert(0, "snapshot_at", edges["snapshot_at"].iloc[0] if len(edges) else None)
    out.insert(0, "instance_id", edges["instance_id"].iloc[0] if len(edges) else None)
    return out.astype({"cycle_len": "int32"})


def deadlock_cycles(waits: DataFrame) -> DataFrame:
    """Every simple waits-for cycle within a snapshot, reported once."""
    ship_package(waits.sparkSession)
    edges = distinct_edges(waits).select(*EDGE, "locked_table", bucket_start("snapshot_at", 60).alias("_hour"))
    return edges.groupBy(*HOUR_GROUP).applyInPandas(_per_snapshot(_cycles_of_snapshot), CYCLE_SCHEMA)
