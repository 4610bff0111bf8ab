"""Fault alerts and counter rates on made-up metric samples, against brute force."""

from datetime import datetime, timedelta

from fleetflow.operators import monitoring
from fleetflow.sources.tables import SCHEMAS

T0 = datetime(2026, 6, 1, 23, 40)


def sample(i, minute, cpu, net=0):
    return (i, T0 + timedelta(minutes=minute), T0, None if cpu is None else float(cpu), 1.0, 1.0, 10, net, 1, 1)


def brute_force_alerts(rows, threshold=80.0, run=3):
    series = {}
    for inst, at, _, cpu, *_ in rows:
        if cpu is None:
            continue
        key = (inst, at)
        series[key] = max(series.get(key, cpu), cpu)
    out = []
    for inst in {k[0] for k in series}:
        points = sorted((at, cpu) for (i, at), cpu in series.items() if i == inst)
        streak = []
        for at, cpu in points + [(None, None)]:
            if cpu is not None and cpu > threshold:
                streak.append((at, cpu))
                continue
            if len(streak) >= run:
                out.append((inst, streak[run - 1][0], at, len(streak), max(c for _, c in streak)))
            streak = []
    return sorted(out)


ROWS = [
    sample(1, 0, 85), sample(1, 10, 90), sample(1, 15, None), sample(1, 20, 95),   # crosses midnight
    sample(1, 30, 99), sample(1, 40, 50), sample(1, 50, 81), sample(1, 60, 82),   # run of 2: no alert
    sample(1, 70, 10), sample(1, 20, 70),                                          # duplicate, maxed
    sample(2, 0, 90), sample(2, 5, 91), sample(2, 10, 92),                         # never resolved
    sample(3, 0, None),
]


def test_fault_alerts_match_brute_force(spark):
    df = spark.createDataFrame(list(reversed(ROWS)), SCHEMAS["metric_samples"])
    got = sorted(tuple(r) for r in monitoring.cpu_fault_alerts(df).collect())
    assert got == brute_force_alerts(ROWS)
    assert [g[0] for g in got] == [1, 2] and got[1][2] is None


def test_counter_rate_across_days_and_restarts(spark):
    rows = [sample(1, 0, 1, net=100), sample(1, 15, 1, net=400), sample(1, 30, 1, net=50),
            sample(1, 45, 1, net=80), sample(1, 45, 1, net=90)]
    df = spark.createDataFrame(rows, SCHEMAS["metric_samples"])
    got = sorted((r["sampled_at"], r["delta_bytes"], r["reset"], r["seconds"])
                 for r in monitoring.counter_rate(df).collect())
    assert got == [(T0 + timedelta(minutes=15), 300, False, 900.0),
                   (T0 + timedelta(minutes=30), 50, True, 900.0),
                   (T0 + timedelta(minutes=45), 40, False, 900.0)]
