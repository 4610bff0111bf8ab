"""Continuous jobs whose state is a streaming aggregation.

Every job reads a landing folder as a file stream with a declared schema, processes what has
landed (any trigger would do) and returns its result so far. The aggregates are chosen so that
neither the order of arrival, nor batch boundaries, nor records that arrive twice or days late
change the result, which equals that of the batch job over the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.timecols import bucket_start, epoch_micros
from fleetflow.operators import cdc, monitoring, replication
from fleetflow.sources.sinks import write_table
from fleetflow.sources.tables import SCHEMAS
from fleetflow.streaming.running import follow_updates, read_stream, run_available

MESSAGE_COLUMNS = ["partition_no", "msg_offset", "msg_key", "received_at", "payload"]
IDENTITY = ["is_change", "id_a", "id_b", "id_c"]
STATEMENT_SCHEMA = ("instance_id bigint, file_name string, start_line bigint, ts timestamp_ntz, "
                    "conn_id bigint, query_time_s double, lock_time_s double, rows_sent bigint, "
                    "rows_examined bigint, db_name string, sql_text string, complete boolean")


def cdc_stream_sync(spark: SparkSession, messages_dir: str, snapshot: DataFrame, out_root: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Keep the orders table current from a stream of change messages.

    The state is the last event of each order. Deletes are events too, so a late older update
    can't revive an order. Each run writes a new version of the table. Malformed messages are
    added to ``quarantine``.
    """
    messages = read_stream(spark, messages_dir, SCHEMAS["change_messages"], files_per_batch)
    run_available(cdc.reject_messages(messages), f"{out_root}/checkpoint-quarantine", "append",
                  path=f"{out_root}/quarantine")
    events = cdc.change_events(cdc.change_copies(messages))
    last = events.groupBy("order_id").agg(F.max_by(F.struct(*[
        name for name in events.columns if name != "order_id"]), cdc.event_place()).alias("last"))
    changed = follow_updates(last.select("order_id", "last.*"), ["order_id"], out_root)
    untouched = cdc.snapshot_base(snapshot).join(changed, "order_id", "left_anti")
    table = changed.where(F.col("op") != "D").select(*cdc.CURRENT_COLUMNS).unionByName(
        untouched.withColumn("coupon_code", F.lit(None).cast("string")).select(*cdc.CURRENT_COLUMNS))
    return write_table(table, f"{out_root}/orders-{uuid.uuid4().hex[:8]}")


def with_identity(messages: DataFrame) -> DataFrame:
    """Messages with the columns that tell them apart (``IDENTITY``): a row change is known by
    (serverId, binlog, pos), schema changes and malformed messages by their queue position."""
    m, is_change = F.col("msg"), F.col("kind") == "change"
    return cdc.classify_messages(cdc.parse_messages(messages)).select(
        *MESSAGE_COLUMNS, is_change.alias("is_change"),
        F.when(is_change, m["serverId"]).otherwise(F.col("partition_no")).alias("id_a"),
        F.when(is_change, m["binlog"]).alias("id_b"),
        F.when(is_change, m["pos"]).otherwise(F.col("msg_offset")).alias("id_c"))


def message_dedup_stream(spark: SparkSession, messages_dir: str, out_root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Pass each distinct change message once: of its copies, the one received first."""
    messages = read_stream(spark, messages_dir, SCHEMAS["change_messages"], files_per_batch)
    first = with_identity(messages).groupBy(*IDENTITY).agg(
        F.min_by(F.struct(*MESSAGE_COLUMNS), F.struct(*cdc.ARRIVAL)).alias("first"))
    return follow_updates(first, IDENTITY, out_root).select("first.*")


def slow_alert_stream(spark: SparkSession, statements_dir: str, out_root: str,
                      window_minutes: int = 5, min_time_s: float = 2.0, min_count: int = 10,
                      files_per_batch: int = 1) -> DataFrame:
    """Alert per instance and window with at least ``min_count`` slow statements."""
    records = read_stream(spark, statements_dir, STATEMENT_SCHEMA, files_per_batch)
    slow = records.where(F.col("ts").isNotNull() & (F.col("query_time_s") >= min_time_s))
    counts = slow.groupBy("instance_id", F.window("ts", f"{window_minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_slow"), F.max("query_time_s").alias("max_time_s")).select(
        "instance_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n_slow", "max_time_s")
    windows = follow_updates(counts, ["instance_id", "window_start"], out_root)
    return windows.where(F.col("n_slow") >= min_count)


def metric_rollup_stream(spark: SparkSession, samples_dir: str, out_root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Hourly gauge statistics per instance. The state of an hour is its distinct samples."""
    samples = read_stream(spark, samples_dir, SCHEMAS["metric_samples"], files_per_batch)
    keys = ["instance_id", "hour_start"]
    gauges = F.struct("sampled_at", *monitoring.PERCENT_GAUGES)
    hours = samples.withColumn("hour_start", bucket_start("sampled_at", 60)).groupBy(*keys).agg(
        F.collect_set(gauges).alias("samples"))
    newest = follow_updates(hours, keys, out_root)
    return monitoring.hourly_stats(newest.select("instance_id", F.inline("samples")))


def lag_alert_stream(spark: SparkSession, applies_dir: str, commits_dir: str, out_root: str,
                     minutes: int = 10, limit_ms: int = 60_000, files_per_batch: int = 1) -> DataFrame:
    """Replication-lag alerts per replica, source and window of commit time.

    Commits and applies are one stream, and the state of a transaction is its commit and its
    applies, so either may arrive first. Only transactions that some replica applied late are
    written.
    """
    key = ["source_instance_id", "txn_no"]
    commits = read_stream(spark, commits_dir, SCHEMAS["txn_commits"], files_per_batch)
    applies = read_stream(spark, applies_dir, SCHEMAS["replica_applies"], files_per_batch)
    both = commits.select(*key, "commit_ts").unionByName(applies, allowMissingColumns=True)
    apply = F.when(F.col("apply_ts").isNotNull(), F.struct("replica_instance_id", "apply_ts"))
    known = both.groupBy(*key).agg(F.max("commit_ts").alias("commit_ts"), F.collect_set(apply).alias("applies"))
    late = known.where(F.exists("applies", lambda one: epoch_micros(one["apply_ts"])
                                - epoch_micros("commit_ts") > limit_ms * 1000))
    found = follow_updates(late, key, out_root)
    lags = replication.transaction_lags(found.select(*key, "commit_ts"),
                                        found.select(*key, F.inline("applies")))
    return replication.lag_alert_windows(lags, minutes, limit_ms)
