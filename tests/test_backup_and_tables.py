"""Backup round trips, restore verification, table changes and exact rounding.

The rows are made up for the test.
"""

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetflow.functions.decimals import half_up_ratio
from fleetflow.functions.ranks import exact_percentiles
from fleetflow.operators import backup, tables

SCHEMA = "order_id bigint, status string, amount decimal(18,2), note string, at timestamp_ntz"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


V1 = [(1, "PAID", Decimal("1.00"), None, datetime(2026, 6, 1)),
      (2, "PAID", Decimal("2.00"), "x", datetime(2026, 6, 1)),
      (3, None, Decimal("3.00"), "", None)]
V2 = [(1, "DONE", Decimal("1.00"), None, datetime(2026, 6, 1)),
      (3, None, Decimal("3.00"), "", None),
      (4, "CREATED", Decimal("-4.00"), "N", datetime(2026, 6, 2))]


def test_incremental_backup_restores_exactly(spark):
    root = tempfile.mkdtemp(prefix="backup-test-")
    v1, v2 = rows(spark, V1), rows(spark, V2)
    backup.backup_full(v1, root, 1)
    changes = backup.backup_incremental(v1, v2, ["order_id"], root, 2)
    kinds = {r["order_id"]: r["change_type"] for r in changes.collect()}
    assert kinds == {1: "U", 2: "D", 4: "I"}
    restored = backup.restore(root, backup.read_backup(v1, root, 1), ["order_id"], [2], f"{root}/restored")
    assert sorted(map(tuple, restored.collect())) == sorted(map(tuple, v2.collect()))


def test_restore_refuses_a_mismatch(spark):
    root = tempfile.mkdtemp(prefix="backup-test-")
    v1, v2 = rows(spark, V1), rows(spark, V2)
    backup.backup_full(v1, root, 1)
    backup.backup_incremental(v1, v2, ["order_id"], root, 2)
    # order 3 is not touched by the increment, so a corrupted copy of it must be caught
    tampered = rows(spark, V1[:2] + [(3, None, Decimal("9.99"), "", None)])
    with pytest.raises(backup.RestoreVerificationError):
        backup.restore(root, tampered, ["order_id"], [2], f"{root}/restored")
    with pytest.raises(Exception):
        spark.read.parquet(f"{root}/restored").count()


def test_update_sees_old_row_and_delete_keeps_unknown(spark):
    df = rows(spark, V1)
    updated = tables.update_rows(df, F.col("status") == "PAID",
                                 {"status": F.lit("X"), "note": F.concat(F.lit("was "), F.col("status"))})
    got = {r["order_id"]: (r["status"], r["note"]) for r in updated.collect()}
    assert got == {1: ("X", "was PAID"), 2: ("X", "was PAID"), 3: (None, "")}
    kept = tables.delete_rows(df, F.col("status") == "PAID")
    assert [r["order_id"] for r in kept.collect()] == [3]


def test_insert_conflict_policies(spark):
    target, new = rows(spark, V1), rows(spark, V2)
    assert tables.insert_rows(target, new, ["order_id"], "ignore").count() == 4
    replaced = tables.insert_rows(target, new, ["order_id"], "replace")
    assert {r["order_id"]: r["status"] for r in replaced.collect()}[1] == "DONE"
    with pytest.raises(tables.KeyConflict):
        tables.insert_rows(target, new, ["order_id"], "error")


@pytest.mark.parametrize("num,den,digits,expected", [
    ("1.00", 8, 2, "0.13"), ("-1.00", 8, 2, "-0.13"), ("2.00", 3, 2, "0.67"),
    ("100.00", 3, 4, "33.3333"), ("0.05", 1, 1, "0.1"), ("5.00", 0, 2, None),
])
def test_half_up_ratio(spark, num, den, digits, expected):
    df = spark.createDataFrame([(Decimal(num), den)], "n decimal(18,2), d bigint")
    got = df.select(half_up_ratio(F.col("n"), F.col("d"), digits)).first()[0]
    assert (None if got is None else str(got)) == expected


def test_nearest_rank(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [5, 1, 4, 2, 3]] + [(1, None), (2, None)],
                               "g int, v double")
    out = exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95})
    got = {r["g"]: (r["p50"], r["p95"]) for r in out.collect()}
    assert got == {1: (3.0, 5.0), 2: (None, None)}


def test_exact_percentiles_on_a_hot_group_with_ties(spark):
    import math
    import random
    rnd = random.Random(3)
    rows = ([("hot", rnd.randint(0, 50)) for _ in range(30000)] + [("cold", rnd.randint(0, 10**9)) for _ in range(37)]
            + [("one", 5), ("nul", None), (None, 2), (None, 1)])
    df = spark.createDataFrame(rows, "g string, v bigint")
    qs = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    out = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", qs, accuracy=1000).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(out) == set(groups) | {"nul"}
    assert out["nul"]["p50"] is None and out["nul"]["n"] == 0
    for g, vs in groups.items():
        vs.sort()
        for name, q in qs.items():
            assert out[g][name] == vs[max(math.ceil(q * len(vs)), 1) - 1], (g, name)


def test_partition_sync_replaces_only_present_partitions(spark):
    from fleetflow.sources.sinks import partition_sync
    target = tempfile.mkdtemp(prefix="sync-test-") + "/t"
    first = spark.createDataFrame([("2026-05", 1), ("2026-06", 2)], "order_month string, n bigint")
    partition_sync(first, target, ["order_month"])
    second = spark.createDataFrame([("2026-06", 5), ("2026-07", 7)], "order_month string, n bigint")
    partition_sync(second, target, ["order_month"])
    again = partition_sync(second, target, ["order_month"])
    assert sorted(tuple(r) for r in again.collect()) == [("2026-05", 1), ("2026-06", 5), ("2026-07", 7)]


def _table_rows(draw_rows):
    return [(k, s, None if a is None else Decimal(a) / 100, n, None) for k, s, a, n in draw_rows]


def test_restore_round_trip_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.integers(0, 12), st.sampled_from(["PAID", "DONE", None, ""]),
                    st.one_of(st.none(), st.integers(-500, 500)), st.sampled_from([None, "x", "N"]))

    @settings(max_examples=4, deadline=None)
    @given(st.lists(row, max_size=10, unique_by=lambda r: r[0]),
           st.lists(row, max_size=10, unique_by=lambda r: r[0]))
    def round_trip(old, new):
        root = tempfile.mkdtemp(prefix="backup-prop-")
        v1, v2 = rows(spark, _table_rows(old)), rows(spark, _table_rows(new))
        backup.backup_full(v1, root, 1)
        backup.backup_incremental(backup.read_backup(v1, root, 1), v2, ["order_id"], root, 2)
        restored = backup.restore(root, backup.read_backup(v1, root, 1), ["order_id"], [2], f"{root}/r")
        assert sorted(map(tuple, restored.collect()), key=repr) == sorted(map(tuple, v2.collect()), key=repr)

    round_trip()
