"""Columns that the code has never heard of reach the synced table. All messages and names are
made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from fleetflow.operators import schema_follow
from fleetflow.sources.tables import SCHEMAS


def message(offset, kind, es, row=None, **more):
    payload = {"database": "shop_00", "table": "orders_0001", "isDdl": False, "type": kind, "es": es,
               "serverId": 1, "site": "dc-a", "binlog": "bin.1", "pos": es, "data": row and [row]} | more
    return (0, offset, "orders", None, None, json.dumps(payload))


@pytest.fixture
def snapshot(spark):
    rows = [(i, "shop_00", "orders_0001", 7, None, "PAID", None, "CNY", "p", None, None, None, None)
            for i in (1, 2, 3)]
    return spark.createDataFrame(rows, SCHEMAS["order_snapshot"])


def followed(spark, snapshot, messages):
    orders, added = schema_follow.follow_schema(
        snapshot, spark.createDataFrame(messages, SCHEMAS["change_messages"]))
    values = schema_follow.added_values(orders, added)
    return orders, added, {(r.order_id, r.column_name): r.value for r in values.collect()}


def test_unknown_columns_arrive_with_the_last_value_of_each_order(spark, snapshot):
    first = message(1, "UPDATE", 10, {"order_id": "1", "Gift_Note": " For you "})
    messages = [
        message(2, "UPDATE", 30, {"order_id": "2", "gift_note": "late"}),
        message(3, "UPDATE", 20, {"order_id": "2", "gift_note": "early"}),  # arrives out of order
        first, first,
        message(4, "INSERT", 40, {"order_id": "9", "points": "007"}),
        message(5, "DELETE", 50, {"order_id": "3", "points": "1"}),
        message(6, "ALTER", 5, isDdl=True, sql="ALTER TABLE orders_0001 ADD `Parcel Size` int"),
    ]
    orders, added, values = followed(spark, snapshot, messages)
    assert added == ["gift_note", "parcel size", "points"]
    assert orders.columns[-3:] == added
    assert {k: v for k, v in values.items() if v is not None} == {
        (1, "gift_note"): " For you ", (2, "gift_note"): "late", (9, "points"): "007"}
    assert {order for order, _ in values} == {1, 2, 9} and len(values) == 9


def test_a_source_without_new_columns_adds_none(spark, snapshot):
    orders, added, values = followed(spark, snapshot, [message(1, "UPDATE", 1, {"order_id": "1"})])
    assert (added, values, orders.count()) == ([], {}, 3)


@pytest.mark.parametrize("sql, names", [
    ("ALTER TABLE t ADD COLUMN a varchar(32) DEFAULT NULL", ["a"]),
    ("alter table t add a decimal(18,2), add index b (c), ADD `index` int, add key (d)", ["a", "index"]),
    ("ALTER TABLE t ADD COLUMN (a int(11), `B c` decimal(18, 2) default (1)), ADD d int", ["a", "b c", "d"]),
    ("ALTER TABLE t ADD(a int, unique key u (x, y))", ["a"]),
    ("ALTER TABLE t ADD COLUMN IF NOT EXISTS a int COMMENT 'then ADD COLUMN b' /* add c int */", ["a"]),
    ("ALTER TABLE t DROP COLUMN a, ADD CONSTRAINT k FOREIGN KEY (a) REFERENCES u (b)", []),
    ("ALTER TABLE t\n  ADD\n  COLUMN\n  a int", ["a"]),
])
def test_columns_that_a_statement_adds(spark, sql, names):
    found = spark.createDataFrame([(sql,)], "sql string").select(schema_follow.added_by(F.col("sql"))).first()[0]
    assert sorted(found) == names
