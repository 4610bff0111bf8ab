"""Jobs over replication history, lock-wait snapshots and index listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.ranks import exact_percentiles
from fleetflow.operators import (failover, incidents, index_advice as advice, indexes, lag_causes, locks, monitoring,
                                 replication, stale_reads)
from fleetflow.plans.logs import error_events, fingerprinted, slow_records
from fleetflow.plans.orders import current_orders
from fleetflow.session import materialised
from fleetflow.sources.tables import read_table


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_commits")


def applies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replica_applies")


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return replication.transaction_lags(commits(spark, data_dir), applies(spark, data_dir))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p95 and maximum commit-to-apply lag per replica, source and day."""
    return replication.lag_by_day(lags(spark, data_dir))


def replication_lag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst and trailing-hour mean lag per replica in ten-minute steps."""
    return replication.lag_timeline(lags(spark, data_dir), 10, 6, 60_000)


def replication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of transactions missing from each replica, and runs found only on a replica."""
    return replication.replication_gaps(commits(spark, data_dir), applies(spark, data_dir),
                                        read_table(spark, data_dir, "db_instances"))


def lock_wait_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return locks.wait_hotspots(read_table(spark, data_dir, "lock_waits"))


def lock_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root blockers of each lock-wait snapshot, with how many they hold up and how deep."""
    return locks.lock_blockers(read_table(spark, data_dir, "lock_waits"))


def deadlock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deadlock cycle in the lock-wait snapshots, each reported once."""
    return locks.deadlock_cycles(read_table(spark, data_dir, "lock_waits"))


def index_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexes.index_redundancy(read_table(spark, data_dir, "index_catalog"))


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexes.index_drift(read_table(spark, data_dir, "index_catalog"))


def index_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-value ratio of the order indexes' leading parts on the current orders."""
    data = current_orders(spark, data_dir)
    lists = indexes.order_index_lists(read_table(spark, data_dir, "index_catalog"),
                                      r"^orders_[0-9]{4}$", data.columns)
    return indexes.index_selectivity(spark, data, lists)


def fleet_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health line per instance: CPU p95, slow statements, errors, replication lag.

    Each source is reduced to per-(instance, day) partial results first; one union and
    one grouping then combine them.
    """
    cpu = monitoring.distinct_samples(read_table(spark, data_dir, "metric_samples"), ["cpu_pct"])
    cpu = cpu.withColumn("day", F.to_date("sampled_at"))
    cpu_day = exact_percentiles(cpu, ["instance_id", "day"], "cpu_pct", {"p95_cpu": 0.95}).drop("n")
    slow_day = (slow_records(spark, data_dir).filter(F.col("ts").isNotNull())
                .groupBy("instance_id", F.to_date("ts").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_slow"), F.sum("query_time_s").alias("slow_time_s")))
    events = error_events(spark, data_dir).filter(F.col("ts").isNotNull())
    err_day = (events.groupBy("instance_id", F.to_date("ts").alias("day"))
               .agg(F.count_if(F.col("severity") == "ERROR").alias("n_errors")))
    lag_day = (lags(spark, data_dir)
               .groupBy(F.col("replica_instance_id").alias("instance_id"), F.to_date("commit_ts").alias("day"))
               .agg(F.max("lag_ms").alias("max_lag_ms")))
    applied_day = (applies(spark, data_dir)
                   .select(F.col("replica_instance_id").alias("instance_id"), F.to_date("apply_ts").alias("day"))
                   .distinct())
    sample_days = cpu.select("instance_id", "day").distinct()
    parts = [
        sample_days,
        cpu_day.select("instance_id", "day", "p95_cpu"),
        slow_day.select("instance_id", "day", "n_slow", "slow_time_s"),
        err_day.select("instance_id", "day", "n_errors"),
        lag_day.select("instance_id", "day", "max_lag_ms"),
        applied_day,
    ]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    return (combined.groupBy("instance_id", "day")
            .agg(F.max("p95_cpu").alias("p95_cpu"),
                 F.coalesce(F.sum("n_slow"), F.lit(0)).cast("bigint").alias("n_slow"),
                 F.coalesce(F.sum("slow_time_s"), F.lit(0.0)).alias("slow_time_s"),
                 F.coalesce(F.sum("n_errors"), F.lit(0)).cast("bigint").alias("n_errors"),
                 F.max("max_lag_ms").alias("max_lag_ms")))


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each slow-statement shape, the best usable index and whether it covers the
    statement's columns."""
    shapes = (fingerprinted(spark, data_dir).groupBy("fp_hash")
              .agg(F.min("fingerprint").alias("fingerprint"), F.count(F.lit(1)).alias("calls")))
    return indexes.index_coverage(shapes, read_table(spark, data_dir, "index_catalog"))


CRASH_AT = "2026-06-10 12:00:00"


def failover_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse a crash of every primary: what each replica lacks, and which one to promote."""
    return failover.failover_drill(commits(spark, data_dir), applies(spark, data_dir),
                                   read_table(spark, data_dir, "db_instances"), CRASH_AT)


def binlog_retention_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether replicas still need transactions that their primary's binary logs no longer have."""
    return failover.binlog_retention(commits(spark, data_dir), applies(spark, data_dir),
                                     read_table(spark, data_dir, "binlog_files"),
                                     read_table(spark, data_dir, "db_instances"))


def lag_spike_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each replication lag spike with the source's writes and the replica's load meanwhile."""
    spikes = materialised(lag_causes.lag_spikes(lags(spark, data_dir)))
    return lag_causes.spike_causes(spikes, commits(spark, data_dir),
                                   read_table(spark, data_dir, "metric_samples"))


def cluster_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, CPU breaches, replication lag and deadlocks merged into incidents per cluster."""
    samples = monitoring.distinct_samples(read_table(spark, data_dir, "metric_samples"), ["cpu_pct"])
    stuck = deadlock_cycles(spark, data_dir).select("instance_id", "snapshot_at").distinct()
    return incidents.cluster_incidents([
        incidents.signal(error_events(spark, data_dir).where(F.col("severity") == "ERROR"),
                         "error", "instance_id", "ts"),
        incidents.signal(samples.where(F.col("cpu_pct") > 80), "cpu", "instance_id", "sampled_at"),
        incidents.signal(lags(spark, data_dir).where(F.col("lag_ms") > lag_causes.SPIKE_MS),
                         "lag", "replica_instance_id", "commit_ts"),
        incidents.signal(stuck, "deadlock", "instance_id", "snapshot_at"),
    ], read_table(spark, data_dir, "db_instances"))


def index_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest new indexes that serve all slow statement shapes, with the time behind each.
    The shards of the orders table count as one table."""
    def one_table(text: Column) -> Column:
        return F.regexp_replace(text, r"\borders_[0-9]{4}\b", "orders")

    shapes = materialised(fingerprinted(spark, data_dir).groupBy("fp_hash").agg(
        one_table(F.min("fingerprint")).alias("fingerprint"), F.sum("query_time_s").alias("total_time_s")))
    catalog = read_table(spark, data_dir, "index_catalog").withColumn(
        "table_name", one_table(F.lower("table_name")))
    return advice.index_advice(indexes.index_coverage(shapes.drop("total_time_s"), catalog),
                               shapes.drop("fingerprint"))


def stale_replica_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow read shapes that ran on replicas, and how far these were behind."""
    reads = fingerprinted(spark, data_dir).where(F.col("fingerprint").startswith("select") & F.col("ts").isNotNull())
    behind = materialised(stale_reads.reads_behind(
        materialised(reads.select(*stale_reads.READ, "ts", "fp_hash", "fingerprint")), commits(spark, data_dir),
        applies(spark, data_dir), read_table(spark, data_dir, "db_instances")))
    return stale_reads.stale_reads(behind)
