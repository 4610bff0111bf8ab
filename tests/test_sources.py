"""Sources: raw log files, CSV and JSON-lines exports with declared schemas, and the
accuracy of the approximate percentiles. Log text below is made up for the test."""

import math
import tempfile
from pathlib import Path

from fleetflow.operators import logs
from fleetflow.plans.logs import slow_records
from fleetflow.sources.logfiles import read_log_lines
from fleetflow.sources.tables import SCHEMAS, read_table, table_scan

from pyspark.sql import functions as F

from compare import normalise

SLOW_LOG = """/usr/sbin/server, started with:
Tcp port: 3306
Time                 Id Command    Argument
# Time: 2026-06-01T01:00:00.000001Z
# User@Host: app[app] @  [10.0.0.1]  Id: 7
# Query_time: 2.500000  Lock_time: 0.000100 Rows_sent: 1  Rows_examined: 10
use shop_01;
SET timestamp=1780275600;
SELECT * FROM orders_0001 WHERE note = 'a -- b' AND id = 5;
# Time: 2026-06-01T01:05:00Z
# User@Host: app[app] @  [10.0.0.1]  Id: 8
# Query_time: 0.250000  Lock_time: 0.000000 Rows_sent: 0  Rows_examined: 0
SET timestamp=1780275900;
UPDATE t2
SET v = 1
"""


def test_log_files_parse_like_line_tables(spark):
    root = Path(tempfile.mkdtemp(prefix="logs-test-"))
    (root / "instance=42").mkdir()
    (root / "instance=42" / "slow-20260601.log").write_text(SLOW_LOG)
    lines = read_log_lines(spark, str(root), r"/instance=(\d+)/")
    assert lines.count() == len(SLOW_LOG.rstrip("\n").split("\n"))
    recs = {r["start_line"]: r for r in logs.parse_slow_log(lines).collect()}
    assert set(recs) == {4, 10}
    assert recs[4]["instance_id"] == 42 and recs[4]["db_name"] == "shop_01" and recs[4]["conn_id"] == 7
    assert recs[4]["sql_text"].endswith("id = 5;") and recs[4]["complete"]
    assert recs[10]["sql_text"] == "UPDATE t2\nSET v = 1" and not recs[10]["complete"]


def test_csv_and_json_exports_round_trip(spark, root):
    src = read_table(spark, f"{root}/odd", "order_snapshot")
    out = tempfile.mkdtemp(prefix="export-test-")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    csv_opts = {"header": "true", "multiLine": "true", "escape": '"', "timestampNTZFormat": micros,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    src.write.options(**csv_opts).csv(f"{out}/csv")
    src.write.option("timestampNTZFormat", micros).json(f"{out}/json")
    schema = SCHEMAS["order_snapshot"]
    for fmt, opts in (("csv", csv_opts), ("json", {"timestampNTZFormat": micros})):
        back = table_scan(spark, f"{out}/{fmt}", fmt, schema, opts)
        assert normalise(back.collect()) == normalise(src.collect()), fmt


def test_approx_percentiles_within_rank_error(spark, root):
    records = slow_records(spark, f"{root}/sf0.01")
    approx = {r["instance_id"]: r for r in logs.approx_percentiles(records).collect()}
    values = {}
    for r in records.select("instance_id", "query_time_s").collect():
        if r["query_time_s"] is not None:
            values.setdefault(r["instance_id"], []).append(r["query_time_s"])
    for inst, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            got = approx[inst][col]
            exact_rank = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (inst, col)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1, (inst, col)


def test_validated_load_into_a_jdbc_table(spark):
    # an embedded in-memory database inside this test's JVM: no server and no port
    import uuid
    from decimal import Decimal

    from fleetflow.sources.loads import validated_load
    from fleetflow.sources.sinks import write_jdbc

    url = f"jdbc:derby:memory:load_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame(
        [(i, "PAID" if i % 10 else None, Decimal("1.50")) for i in range(1, 41)],
        "order_id bigint, status string, amount decimal(18,2)")
    rules = [("status is NULL", F.col("status").isNull())]
    quarantine = tempfile.mkdtemp(prefix="quarantine-test-") + "/q"
    refused = validated_load(rows, rules, None, quarantine, 0.05,
                             write_target=lambda df: write_jdbc(df, url, "ORDERS", props))
    assert tuple(refused.first()) == (40, 0, 4, False)
    ok = validated_load(rows, rules, None, quarantine + "2", 0.2,
                        write_target=lambda df: write_jdbc(df, url, "ORDERS", props, n_connections=2))
    assert tuple(ok.first()) == (40, 36, 4, True)
    assert spark.read.jdbc(url, "ORDERS", properties=props).count() == 36
