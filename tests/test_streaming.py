"""Streams give the batch answer for any order of arrival, across restarts and replayed batches.
The samples, events and log lines are made up for the tests."""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetflow.operators import cdc, logs, monitoring
from fleetflow.sources.tables import SCHEMAS, read_table
from fleetflow.streaming import fault_alerts, incidents, jobs, running

from compare import normalise

T0 = datetime(2026, 6, 1)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def land_parts(df, folder, n, order):
    """Land ``df`` in ``folder`` as ``n`` files written one after another, in ``order``."""
    parts = df.withColumn("_part", F.ntile(n).over(Window.orderBy(*order))).cache()
    for i in range(1, n + 1):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    parts.unpersist()


def land_rows(spark, folder, schema, *batches):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Each partition keeps a state of its own, which takes time on a small machine."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def same(a, b):
    return normalise(a.collect()) == normalise(b.collect())


def test_cdc_stream_restart_equals_batch(spark, root, work):
    messages = read_table(spark, f"{root}/odd", "change_messages")
    snapshot = read_table(spark, f"{root}/odd", "order_snapshot")
    order = ["received_at", "partition_no", "msg_offset"]
    first, second = messages.randomSplit([0.5, 0.5], seed=7)
    land_parts(second, f"{work}/landing", 2, order)  # the later half comes first
    jobs.cdc_stream_sync(spark, f"{work}/landing", snapshot, f"{work}/job")
    land_parts(first, f"{work}/landing", 2, order)
    result = jobs.cdc_stream_sync(spark, f"{work}/landing", snapshot, f"{work}/job")
    assert same(result, cdc.apply_changes(cdc.snapshot_base(snapshot), cdc.change_copies(messages)))
    quarantined = spark.read.parquet(f"{work}/job/quarantine")
    assert quarantined.count() == cdc.reject_messages(messages).count()


def test_message_dedup_keeps_the_earliest_copy(spark, root, work):
    messages = read_table(spark, f"{root}/odd", "change_messages")
    copies = messages.withColumn("received_at", F.timestamp_add("HOUR", F.lit(1), "received_at")).withColumn(
        "msg_offset", F.col("msg_offset") + 1_000_000).where(F.col("payload").contains('"type":"INSERT"'))
    jobs_input = copies.unionByName(messages)
    land_parts(jobs_input, f"{work}/landing", 3, [F.col("received_at").desc()])
    found = jobs.message_dedup_stream(spark, f"{work}/landing", f"{work}/job")
    assert found.count() > 0 and found.where("msg_offset >= 1000000").isEmpty()
    assert found.groupBy("partition_no", "msg_offset").count().where("count > 1").isEmpty()


def samples_of(seed):
    """Sparse samples of three instances over five days, with NULLs and repeated times."""
    rng = random.Random(seed)
    rows = []
    for instance in (1, 2, 3):
        for minute in rng.sample(range(0, 5 * 1440, 60), 60):
            cpu = rng.choice([None, 95.0, 81.0, 90.5, 99.0, 85.0, 20.0])
            rows += [(instance, at(minute), at(minute), cpu, 1.0, 2.0, 1, 1, 1, 1)] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.1:  # another sample of the same time
                rows.append((instance, at(minute), at(minute), 10.0, 5.0, None, 1, 1, 1, 1))
    rng.shuffle(rows)
    return rows


def test_fault_alerts_of_samples_in_any_order(spark, work):
    schema = SCHEMAS["metric_samples"]
    rows = samples_of(4)
    cuts = [0, 5, 60, 61, 120, len(rows)]
    parts = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
    landed = []
    for i in (0, 3):  # two runs of the job
        land_rows(spark, f"{work}/landing", schema, *parts[i:i + 3])
        landed += [row for part in parts[i:i + 3] for row in part]
        found = fault_alerts.fault_alert_stream(spark, f"{work}/landing", f"{work}/job")
        batch = monitoring.cpu_fault_alerts(spark.createDataFrame(landed, schema))
        assert batch.count() > 0 and same(found, batch)


def test_a_late_sample_moves_splits_and_withdraws_alerts(spark, work):
    def sample(minute, cpu):
        return (1, at(minute), at(minute), cpu, None, None, 1, 1, 1, 1)

    def alerts(*batch):
        land_rows(spark, f"{work}/landing", SCHEMAS["metric_samples"], list(batch))
        found = fault_alerts.fault_alert_stream(spark, f"{work}/landing", f"{work}/job")
        return sorted(tuple(r)[1:] for r in found.collect())

    day = 1440
    assert alerts(*[sample(m, 90.0) for m in (day - 2, day - 1, 3 * day, 3 * day + 1)]) == [
        (at(3 * day), None, 4, 90.0)]
    # a whole day in between, in order of the clock: both runs are now too short
    assert alerts(sample(2 * day, 5.0)) == []
    assert alerts(sample(day - 3, 99.0), sample(3 * day + 2, 10.0)) == [(at(day - 1), at(2 * day), 3, 99.0)]


def test_batch_that_stopped_after_writing_is_replayed(spark, work, monkeypatch):
    rows = samples_of(5)
    land_rows(spark, f"{work}/landing", SCHEMAS["metric_samples"], rows[:90], rows[90:])
    append_to = running.append_to

    def stops_in_the_second_batch(path):
        def write(batch, batch_id):
            append_to(path)(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped here")
        return write

    with monkeypatch.context() as patch:
        patch.setattr(running, "append_to", stops_in_the_second_batch)
        for job, name in [(fault_alerts.fault_alert_stream, "alerts"), (jobs.metric_rollup_stream, "hours")]:
            with pytest.raises(StreamingQueryException, match="stopped here"):
                job(spark, f"{work}/landing", f"{work}/{name}")
    batch = spark.createDataFrame(rows, SCHEMAS["metric_samples"])
    assert same(fault_alerts.fault_alert_stream(spark, f"{work}/landing", f"{work}/alerts"),
                monitoring.cpu_fault_alerts(batch))
    assert same(jobs.metric_rollup_stream(spark, f"{work}/landing", f"{work}/hours"),
                monitoring.hourly_stats(batch))


def test_a_late_event_joins_two_incidents(spark, work):
    def event(line, minute, code="E1", severity="ERROR"):
        return (7, "f", line, at(minute), 1, severity, code, "s", "m")

    def found(*batch):
        land_rows(spark, f"{work}/landing", incidents.EVENT_SCHEMA, list(batch))
        rows = incidents.error_incidents_stream(spark, f"{work}/landing", f"{work}/job").collect()
        return sorted(tuple(r)[1:] for r in rows)

    assert found(event(1, 5), event(2, 25, "E2"), event(2, 25, "E2"), event(9, 15, severity="WARNING")) == [
        (at(5), at(5), 1, ["E1"]), (at(25), at(25), 1, ["E2"])]
    assert found(event(3, 15, "E0"), event(1, 5)) == [(at(5), at(25), 3, ["E0", "E1", "E2"])]
    assert found(event(4, 4), event(5, 36)) == [
        (at(4), at(25), 4, ["E0", "E1", "E2"]), (at(36), at(36), 1, ["E1"])]


def test_incidents_of_events_in_any_order(spark, work):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2]), "f", i, at(rng.randrange(900)), 1, "ERROR", rng.choice("abc"), "s", "m")
            for i in range(150)]
    land_rows(spark, f"{work}/landing", incidents.EVENT_SCHEMA, rows[:50], rows[40:51], rows[51:])
    batch = logs.error_incidents(spark.createDataFrame(rows, incidents.EVENT_SCHEMA))
    assert batch.count() > 10
    assert same(incidents.error_incidents_stream(spark, f"{work}/landing", f"{work}/job"), batch)


def test_applies_may_come_before_their_commits(spark, work):
    land_rows(spark, f"{work}/applies", SCHEMAS["replica_applies"],
              [(2, 1, 1, at(9)), (2, 1, 2, at(9)), (3, 1, 1, at(1))])
    land_rows(spark, f"{work}/commits", SCHEMAS["txn_commits"], [(1, 2, "g", at(8), 1, 1)])

    def alerts():
        found = jobs.lag_alert_stream(spark, f"{work}/applies", f"{work}/commits", f"{work}/job")
        return [tuple(r) for r in found.collect()]

    assert alerts() == []
    land_rows(spark, f"{work}/commits", SCHEMAS["txn_commits"], [(1, 1, "g", at(0), 1, 1)])
    assert alerts() == [(2, 1, at(0), 540_000, 1)]
    # an earlier copy of the same apply shows that there was no lag
    land_rows(spark, f"{work}/applies", SCHEMAS["replica_applies"], [(2, 1, 1, at(0.5))])
    assert alerts() == []


def test_a_stream_has_no_more_state_partitions_than_its_cores_can_save(spark, work):
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    land_rows(spark, f"{work}/landing", jobs.STATEMENT_SCHEMA,
              *[[(1, "f", n, at(n), 1, 3.0, 0.0, 1, 1, "db", "SELECT 1", True)] for n in range(2)])
    found = jobs.slow_alert_stream(spark, f"{work}/landing", f"{work}/job", min_count=2)
    assert [(r.n_slow, r.max_time_s) for r in found.collect()] == [(2, 3.0)]
    kept = [name for name in os.listdir(f"{work}/job/checkpoint/state/0") if name.isdigit()]
    assert len(kept) == min(60, running.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "60"


def record(second, seconds, *sql):
    return [f"# Time: 2026-06-01T10:00:{second:02}.000000Z", "# User@Host: u[u] @ h []  Id: 1",
            f"# Query_time: {seconds}  Lock_time: 0 Rows_sent: 1  Rows_examined: 1",
            "SET timestamp=1;", *sql]
