"""Flashbacks, change audits, stale reads and retention on rows made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetflow.functions.timecols import ntz_literal
from fleetflow.operators import cdc, repairs, reports, stale_reads
from fleetflow.sources.tables import SCHEMAS

T0 = datetime(2026, 6, 1)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def copied(order, status, remark=None):
    return (order, "s", "t", 7, None, status, None, "CNY", "p", None, None, remark, at(0))


def changed(n, minute, kind, old=None, **image):
    """A change message of one row, committed at a minute."""
    es = int((at(minute) - datetime(1970, 1, 1)).total_seconds() * 1000)
    row = {"shop_id": "7", "currency": "CNY", "province": "p"} | {k: v and str(v) for k, v in image.items()}
    return (0, n, "orders", None, at(minute), json.dumps({
        "database": "s", "table": "t", "isDdl": False, "type": kind, "es": es, "serverId": 1, "site": "dc-a",
        "binlog": "b", "pos": n, "data": [row], "old": old and [old]}))


@pytest.fixture
def tables(spark):
    return lambda snapshot, messages: (
        spark.createDataFrame(snapshot, SCHEMAS["order_snapshot"]),
        spark.createDataFrame(messages, SCHEMAS["change_messages"]))


def test_flashback_keeps_later_changes(tables):
    base, messages = tables([copied(i, "PAID", "r") for i in range(1, 7)], [
        changed(1, 15, "UPDATE", order_id=1, status="LOST", remark="r"),
        changed(2, 15, "UPDATE", order_id=2, status="LOST", remark="x"),
        changed(3, 25, "UPDATE", order_id=2, status="DONE", remark="x"),
        changed(4, 15, "DELETE", order_id=3, status="PAID", remark="r"),
        changed(5, 15, "INSERT", order_id=8, status="NEW"),
        changed(6, 15, "INSERT", order_id=9, status="NEW"),
        changed(7, 25, "UPDATE", order_id=9, status="DONE"),
        changed(8, 15, "UPDATE", order_id=4, status="LOST", remark="r"),
        changed(9, 25, "DELETE", order_id=4, status="LOST", remark="r"),
        changed(10, 25, "UPDATE", order_id=5, status="DONE", remark="r")])
    found = repairs.flashback(base, cdc.change_copies(messages), *[ntz_literal(str(at(m))) for m in (10, 20)])
    states = {r.order_id: (r.touched, r.action, r.repaired and (r.repaired.status, r.repaired.remark))
              for r in found.collect()}
    assert states == {
        1: (True, "update", ("PAID", "r")),
        2: (True, "update", ("DONE", "r")),  # the status has changed again since, the remark hasn't
        3: (True, "insert", ("PAID", "r")), 4: (True, "none", None),
        5: (False, "none", ("DONE", "r")), 6: (False, "none", ("PAID", "r")),
        8: (True, "delete", None), 9: (True, "none", ("DONE", None))}


def test_changes_that_do_not_fit_the_one_before(tables):
    fits = changed(2, 10, "UPDATE", {"status": "PAID", "coupon": None}, order_id=1, status="DONE")
    base, messages = tables([copied(1, "PAID"), copied(2, "PAID"), copied(3, "PAID")], [
        fits, fits,
        changed(4, 30, "UPDATE", {"status": "SHIPPED", "remark": "x"}, order_id=1, status="PAID"),
        changed(3, 40, "INSERT", order_id=1, status="PAID"),
        changed(5, 0, "INSERT", order_id=2),  # before the copy
        changed(6, 5, "DELETE", order_id=3), changed(7, 6, "DELETE", order_id=3),
        changed(8, 7, "INSERT", order_id=3), changed(9, 8, "UPDATE", {"status": "A"}, order_id=4)])
    found = repairs.change_chain_audit(base, messages).collect()
    assert {r.pos: (r.order_id, r.kind, r.columns, r.prev_commit_ts) for r in found} == {
        4: (1, "old_value_differs", ["remark", "status"], at(10)), 3: (1, "already_live", [], at(30)),
        7: (3, "not_live", [], at(5)), 9: (4, "not_live", [], None)}


def test_reads_on_replicas_that_were_behind(spark):
    fleet = spark.createDataFrame([(i, f"db{i}", "c", None, "8", "h", 1, "d", 1, T0, None) for i in (1, 2)],
                                  SCHEMAS["db_instances"])
    commits = spark.createDataFrame([(1, n, "g", at(m), 1, 1) for n, m in [(1, 0), (2, 10), (5, 100), (6, 200)]],
                                    SCHEMAS["txn_commits"])
    applies = spark.createDataFrame([(2, 1, 2, at(20)), (2, 1, 1, at(150)), (2, 1, 5, at(160)), (2, 1, 6, at(201)),
                                     (2, 1, 6, at(300))], SCHEMAS["replica_applies"])
    # minute of the read: minutes that the replica was behind
    expected = {-5: 0, 5: 5, 19: 19, 20: 0, 99: 0, 100: 0, 155: 55, 160: 0, 200.5: 0.5, 201: 0, 999: 0}
    reads = spark.createDataFrame([(2, "f", i, at(m), "h", "select") for i, m in enumerate(expected)]
                                  + [(1, "f", 0, at(50), "h", "select")],
                                  "instance_id long, file_name string, start_line long, ts timestamp_ntz, "
                                  "fp_hash string, fingerprint string")
    behind = stale_reads.reads_behind(reads, commits, applies, fleet)
    assert {r.ts: r.behind_ms for r in behind.collect()} == {at(m): b * 60_000 for m, b in expected.items()}
    assert tuple(stale_reads.stale_reads(behind).first()) == ("h", "select", 11, 4, 55 * 60_000, 55 * 60_000)


def test_next_commits_across_chunks(spark):
    numbers = [1, 2, 5, 11, 12, 40]
    commits = spark.createDataFrame([(1, n, "g", at(n), 1, 1) for n in numbers], SCHEMAS["txn_commits"])
    found = {r.txn_no: r.next_ts for r in stale_reads.next_commits(commits, chunk=5).collect()}
    assert found == {n: m and at(m) for n, m in zip([0, *numbers], [*numbers, None])}


def test_buyer_retention(spark):
    orders = spark.createDataFrame([
        (1, datetime(2025, 12, 31)), (1, datetime(2026, 2, 1)), (1, datetime(2026, 2, 2)), (2, datetime(2025, 12, 1)),
        (3, datetime(2026, 2, 1)), (None, datetime(2026, 3, 1)), (4, None)], "buyer_id long, created_at timestamp_ntz")
    assert sorted(tuple(r) for r in reports.buyer_retention(orders).collect()) == [
        ("2025-12", 0, 2, 1.0), ("2025-12", 1, 0, 0.0), ("2025-12", 2, 1, 0.5), ("2026-02", 0, 1, 1.0)]
