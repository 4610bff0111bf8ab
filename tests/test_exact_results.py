"""Jobs against expected values written by hand. All rows are made up for the tests."""

import json
import time
from datetime import datetime
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from fleetflow.functions.decimals import half_up_ratio
from fleetflow.operators import cdc, reports
from fleetflow.operators.locks import _cycles_of_snapshot
from fleetflow.plans.warehouse import refresh_summary
from fleetflow.sources.tables import SCHEMAS
from fleetflow.streaming.jobs import IDENTITY, with_identity

AT = datetime(2026, 6, 2)


def test_ratio_rounds_once(spark):
    rows = spark.createDataFrame(
        [(Decimal("10000.00"), Decimal("200000000.01")), (Decimal("0.05"), Decimal("10.00")),
         (Decimal("-1.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00"))],
        "a decimal(38,2), b decimal(38,2)")
    found = [r[0] for r in rows.select(half_up_ratio(F.col("a"), F.col("b"), 4)).collect()]
    assert found == [Decimal("0.0000"), Decimal("0.0050"), Decimal("-0.3333"), None]


def test_refreshed_total_stays_unknown_without_amounts(spark):
    schema = "province string, currency string, created_at timestamp_ntz, amount decimal(18,2)"
    unknown = ("zj", "CNY", AT, None)
    known = ("zj", "CNY", AT, Decimal("5.00"))
    before = spark.createDataFrame([unknown, known], schema)
    gone, nothing = spark.createDataFrame([known], schema), spark.createDataFrame([], schema)
    row = refresh_summary(reports.refreshable_report(before), gone, nothing).first()
    assert (row["n_orders"], row["amount_total"]) == (1, None)


def message(offset, **fields):
    payload = {"id": 1, "database": "shop_00", "table": "orders_0001", "isDdl": False,
               "type": "INSERT", "es": 1780000000000, "serverId": 7, "site": "dc-a",
               "binlog": "b.1", "pos": 4, "data": [{"order_id": "1"}]} | fields
    return (0, offset, "t", "k", AT, json.dumps(payload))


def test_unused_fields_do_not_reject_a_change(spark):
    rows = spark.createDataFrame([message(1, id="text", ts="soon", pkNames=5)],
                                 SCHEMAS["change_messages"])
    assert [r["kind"] for r in cdc.classify_messages(cdc.parse_messages(rows)).collect()] == ["change"]


def test_schema_changes_are_known_by_queue_position(spark):
    ddl = {"isDdl": True, "type": "ALTER", "data": None, "sql": "ALTER TABLE t ADD c INT"}
    rows = spark.createDataFrame([message(1, **ddl), message(2, **ddl), message(3), message(4)],
                                 SCHEMAS["change_messages"])
    keys = with_identity(rows).select(*IDENTITY).distinct()
    assert keys.count() == 3


def test_distinct_estimate_of_small_and_empty_groups(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None), (None, 3)],
                                 "g string, v bigint")
    assert {r["g"]: r["approx_n"] for r in reports.approx_distinct(rows, "g", "v").collect()} == {
        "a": 2, "b": 0, None: 1}


def snapshot(edges):
    return pd.DataFrame([{"instance_id": 1, "snapshot_at": AT, "waiting_trx_id": a,
                          "blocking_trx_id": b, "locked_table": f"t{a}"} for a, b in edges])


def test_long_lock_queue_without_deadlock_is_quick():
    began = time.perf_counter()
    assert _cycles_of_snapshot(snapshot([(i, j) for i in range(200) for j in range(i)])).empty
    assert time.perf_counter() - began < 1


def test_known_deadlocks_are_found():
    found = _cycles_of_snapshot(snapshot([(3, 1), (1, 2), (2, 3), (2, 1), (4, 1), (3, 5), (6, 6)]))
    assert sorted(found["members"]) == [[1, 2], [1, 2, 3], [6]]
