"""Text dumps, mapped loads and order stages on rows made up for the tests."""

import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetflow.operators import cdc, order_stages
from fleetflow.sources.dumps import read_dump, write_dump
from fleetflow.sources.mapped_loads import Target, exact_value, load_mapped
from fleetflow.sources.tables import SCHEMAS

TEXTS = [None, "", r"\N", "\\", "\\\\n", "a\tb\nc\r\nd", "\\\t\\n", "ünï  码 \U0001f600", "  "]


def test_dump_gives_every_text_back(spark):
    folder = tempfile.mkdtemp(prefix="dump-test-")
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(TEXTS, TEXTS[::-1]))],
                                 "i int, a string, b string")
    write_dump(rows, f"{folder}/t")
    back = read_dump(spark, f"{folder}/t", rows.columns).withColumn("i", F.col("i").cast("int"))
    assert sorted(back.collect()) == sorted(rows.collect())


@pytest.mark.parametrize("kind, text, value", [
    ("int", "2147483647", 2147483647), ("int", "2147483648", None), ("int", "1.0", None),
    ("int", " 1", None), ("int", "", None), ("bigint", "-9223372036854775808", -2**63),
    ("decimal(5,2)", "-123.45", Decimal("-123.45")), ("decimal(5,2)", "1.2300", Decimal("1.23")),
    ("decimal(5,2)", "1.234", None), ("decimal(5,2)", "1000", None), ("decimal(5,2)", "1e1", None),
    ("date", "2026-02-28 23:59:59.9", datetime(2026, 2, 28).date()), ("date", "2026-02-30", None),
    ("date", "2026", None), ("string", "", ""),
])
def test_values_are_loaded_exactly_or_not_at_all(spark, kind, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(exact_value(F.col("t"), kind)).first()
    assert row[0] == value


@pytest.mark.parametrize("ratio, loaded", [(0.5, 2), (0.4, 0)])
def test_load_names_what_does_not_fit(spark, ratio, loaded):
    folder = tempfile.mkdtemp(prefix="load-test-")
    mapping = [Target("n", "a", "int"), Target("note", "b", tidy=F.upper, max_bytes=3)]
    rows = spark.createDataFrame([("1", "ok"), (None, None), ("x", "éé"), ("2", "long")], "a string, b string")
    table = load_mapped(rows, mapping, f"{folder}/t", f"{folder}/q", ratio)
    assert table.dtypes == [("n", "int"), ("note", "string")]
    assert sorted(tuple(map(str, r)) for r in table.collect()) == [("1", "OK"), ("None", "None")][:loaded]
    rejected = {r.a: [tuple(x) for x in r.rejects] for r in spark.read.parquet(f"{folder}/q").collect()}
    assert rejected == {"x": [("n", "not a int"), ("note", "longer than 3 bytes")],
                        "2": [("note", "longer than 3 bytes")]}


def test_order_stages(spark):
    t0 = datetime(2026, 6, 1)
    base = spark.createDataFrame([(1, "s", "t", 1, None, "PAID", None, "c", "p", t0, t0, None, t0)],
                                 SCHEMAS["order_snapshot"])
    history = {1: [(1, "U", "paid "), (5, "U", "SHIPPED"), (7, "U", "shipped"), (9, "U", "DONE")],
               2: [(1, "I", None), (4, "D", "x"), (6, "I", "UNKNOWN")]}
    changes = spark.createDataFrame(
        [(order, "a", "b", i, 0, op, t0 + timedelta(seconds=s), status)
         for order, events in history.items() for i, (s, op, status) in enumerate(events)],
        "order_id long, site string, binlog string, pos long, row_index int, op string, "
        "commit_ts timestamp_ntz, status string")
    changes = changes.withColumns({name: F.lit(None).cast(kind) for name, kind in [
        *cdc.ORDER_IMAGE, ("db_name", "string"), ("table_name", "string")] if name not in changes.columns})
    stages = order_stages.order_stages(base, changes)
    # the stage that began before the copy (PAID) is left out
    assert sorted(tuple(map(str, r)) for r in stages.collect()) == [
        ("1", "DONE", "OPEN", "None"), ("1", "SHIPPED", "DONE", "4000"),
        ("2", "UNKNOWN", "DELETED", "3000"), ("2", "UNKNOWN", "OPEN", "None")]
    times = {r[:2]: tuple(r)[2:] for r in order_stages.stage_times(stages).collect()}
    assert times["SHIPPED", "DONE"] == (1, 4000, 4000, 4000)
    assert times["UNKNOWN", "OPEN"] == (1, None, None, None)
