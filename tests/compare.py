"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["db_instances", "instance_settings", "metric_samples", "slowlog_lines",
          "errorlog_lines", "order_snapshot", "change_messages", "txn_commits",
          "replica_applies", "binlog_files", "lock_waits", "index_catalog"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def _exact_part(v):
    """The value with floats blanked, for pairing rows before comparing floats."""
    if isinstance(v, float):
        return None
    if isinstance(v, tuple):
        return tuple(_exact_part(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(_exact_part(x)), repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got_rows, want_rows) -> bool:
    got = sorted((tuple(norm(x) for x in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(norm(x) for x in r) for r in want_rows), key=_sort_key)
    return len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def assert_same_rows(spark_df, sql: str, data_dir: str):
    cols, expected = duckdb_rows(sql, data_dir)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got, want = normalise(got_rows), normalise(expected)
    if got != want and not same_rows(got_rows, expected):
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"only in Spark: {extra}\nonly in reference: {missing}")
