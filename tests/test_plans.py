"""Plan shape: scans read only needed columns, nothing runs as a row-at-a-time Python UDF,
and no job plans a Cartesian product."""

import pytest

from fleetflow.plans import find_job

BATCH_JOBS = ["cdc_sync_report", "slowlog_digest", "metric_rollup", "replication_gaps",
              "index_redundancy", "bottleneck_attribution", "table_diff", "config_drift",
              "approx_distinct_buyers", "replication_lag", "shops_above_average", "hot_key_changes",
              "index_drift", "fleet_health_daily", "change_capture_delay", "shard_balance"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned(spark, root):
    from fleetflow.operators import reports
    from fleetflow.plans.orders import current_orders
    df = reports.synced_report(current_orders(spark, f"{root}/sf0.001"))
    text = plan_text(df)
    assert "remark" not in text.split("ReadSchema")[1] if "ReadSchema" in text else True
    assert "CartesianProduct" not in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_no_cartesian_or_python_udf(spark, root, job):
    df = find_job(job)(spark, f"{root}/sf0.001")
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_time_window_filter_reaches_the_scan(spark, root):
    df = find_job("metric_rollup")(spark, f"{root}/sf0.001")
    text = plan_text(df)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "metric_samples" in line]
    assert scans and any("PushedFilters: [" in s and "sampled_at" in s.split("PushedFilters: [")[1] for s in scans)
    # only the gauges the rollup uses are read
    assert all("disk_used_bytes" not in s.split("ReadSchema:")[1] for s in scans if "ReadSchema:" in s)
