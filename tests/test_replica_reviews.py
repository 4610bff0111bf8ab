"""Failover drills, binary-log retention, lag spikes and incidents on rows made up for the tests."""

from datetime import datetime, timedelta

import pytest

from fleetflow.functions.intervals import last_marked
from fleetflow.operators import failover, incidents, lag_causes, replication
from fleetflow.sources.tables import SCHEMAS

T0 = datetime(2026, 6, 1)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def instance(i, cluster, left=None):
    return (i, f"db-{i}", cluster, None, "8", "h", 1, "dc", 1, T0, left)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture
def fleet(spark):
    """Source 1 with replicas 2, 3 and 4 (4 left early); source 5 alone in its cluster."""
    return table(spark, "db_instances", [
        instance(1, "Pay "), instance(2, "pay"), instance(3, "PAY"), instance(4, "pay", at(5)),
        instance(5, "solo"), instance(6, "other")])


@pytest.fixture
def commits(spark):
    rows = [(1, n, "g", at(n), 10, 100) for n in range(1, 7)] + [(5, 1, "g", at(1), 1, 1)]
    return table(spark, "txn_commits", rows)


def test_failover_drill(spark, fleet, commits):
    applies = table(spark, "replica_applies", [
        (2, 1, 1, at(2)), (2, 1, 1, at(3)), (2, 1, 2, at(4)), (2, 1, 5, at(99)),
        (3, 1, 1, at(2)), (3, 1, 3, at(4)), (3, 3, 70, at(4)), (4, 1, 4, at(5))])
    found = failover.failover_drill(commits, applies, fleet, str(at(5)))
    # by the crash five transactions were committed; 4 was applied only by a replica that left
    assert sorted(tuple(r) for r in found.collect() if r[0] == 1) == [
        (1, 2, 3, 2, 0, True), (1, 3, 3, 2, 1, False)]
    assert [tuple(r) for r in found.collect() if r[0] == 5] == [(5, None, None, 1, None, False)]


def test_binlog_retention(spark, fleet, commits):
    applies = table(spark, "replica_applies", [(2, 1, n, at(9)) for n in (1, 3, 4, 5, 6)]
                    + [(3, 1, n, at(9)) for n in (1, 2, 3, 4, 5)])
    files = table(spark, "binlog_files", [
        (1, at(1), "bin.1", 1, T0, 1), (1, at(2), "bin.9", 5, T0, 1), (1, at(2), "bin.10", 3, T0, 1)])
    found = failover.binlog_retention(commits, applies, files, fleet)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 3, 2, 1, 1, "broken"), (5, None, None, None, None, "unknown")]


def test_lag_spikes_and_their_causes(spark):
    late, in_time = 90, 0
    lag = {1: late, 2: in_time, 3: late, 5: late, 6: in_time, 7: late}  # 4 was never applied
    commits = table(spark, "txn_commits", [(1, n, "g", at(10 * n), n, 100 * (n % 5)) for n in range(1, 20)])
    applies = table(spark, "replica_applies", [(2, 1, n, at(10 * n + m)) for n, m in lag.items()])
    samples = table(spark, "metric_samples", [
        (2, at(m), at(m), cpu, None, None, 1, 1, 1, 1) for m, cpu in [(30, 50.0), (140, 70.0), (141, 99.0)]])
    spikes = lag_causes.lag_spikes(replication.transaction_lags(commits, applies))
    found = {r.first_txn: r for r in lag_causes.spike_causes(spikes, commits, samples).collect()}
    assert {k: (r.last_txn, r.n_txn, r.peak_lag_ms) for k, r in found.items()} == {
        1: (1, 1, 5_400_000), 3: (5, 2, 5_400_000), 7: (7, 1, 5_400_000)}
    middle = found[3]
    # from 30 to 140 minutes, both included: transactions 3 to 14
    assert (middle.started_at, middle.caught_up_at) == (at(30), at(140))
    assert (middle.source_rows, middle.largest_txn) == (sum(range(3, 15)), 4)
    assert (middle.max_cpu, middle.max_io) == (70.0, None)


def test_last_marked_position_crosses_chunks(spark):
    marks = {3, 4, 11, 30}
    rows = spark.createDataFrame([("a", n, n in marks) for n in range(1, 40)], "k string, n long, m boolean")
    found = last_marked(rows, ["k"], "n", rows["m"], "last", chunk=5)
    assert {r.n: r["last"] for r in found.collect()} == {
        n: max((m for m in marks if m <= n), default=None) for n in range(1, 40)}


def test_incidents_of_a_cluster(spark, fleet):
    def signals(kind, rows):
        return incidents.signal(spark.createDataFrame(rows, "i long, t timestamp_ntz"), kind, "i", "t")

    found = incidents.cluster_incidents([
        signals("error", [(1, at(9)), (2, at(19)), (99, at(19)), (98, at(25)), (1, None)]),
        signals("cpu", [(3, at(9)), (2, at(29)), (1, at(40))]),
        signals("deadlock", [(5, at(19))])], fleet)
    # 9, 19 and 29 are ten minutes apart; 40 is eleven after 29; unknown instances share a cluster
    assert sorted((str(r.cluster), *tuple(r)[1:]) for r in found.collect()) == [
        ("None", at(19), at(25), "error", 2, 0, 0, 0, 2),
        ("pay", at(9), at(29), "error", 2, 2, 0, 0, 3),
        ("pay", at(40), at(40), "cpu", 0, 1, 0, 0, 1),
        ("solo", at(19), at(19), "deadlock", 0, 0, 0, 1, 1)]
