"""Replication monitoring: commit-to-apply lag and missing or errant transactions.

``txn_commits`` lists the transactions each primary committed (numbered 1, 2, 3 ... per
source); ``replica_applies`` lists what each replica applied. Lag is the apply time minus
the commit time of the same (source, txn_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.texts import stripped
from fleetflow.functions.ranks import exact_percentiles
from fleetflow.functions.timecols import bucket_start, epoch_micros, millis_between

PAIR = ["replica_instance_id", "source_instance_id"]


def transaction_lags(commits: DataFrame, applies: DataFrame) -> DataFrame:
    """One row per applied transaction: commit time and lag in whole milliseconds.

    Repeated applies count once with the earliest apply time; applies with no commit are
    ignored. The de-duplication is a partial aggregation before the join.
    """
    first_apply = (applies.groupBy(*PAIR, "txn_no").agg(F.min("apply_ts").alias("apply_ts")))
    joined = first_apply.join(commits.select("source_instance_id", "txn_no", "commit_ts"),
                              ["source_instance_id", "txn_no"])
    return joined.withColumn("lag_ms", millis_between("apply_ts", "commit_ts"))


def lag_by_day(lags: DataFrame) -> DataFrame:
    """Median, p95 (nearest rank) and maximum lag per replica, source and commit day."""
    daily = lags.withColumn("day", F.to_date("commit_ts"))
    keys = PAIR + ["day"]
    stats = exact_percentiles(daily, keys, "lag_ms", {"p50_ms": 0.5, "p95_ms": 0.95},
                              other_aggs=[F.count(F.lit(1)).alias("n_txn"), F.max("lag_ms").alias("max_ms")])
    return stats.select(*keys, "n_txn", "p50_ms", "p95_ms", "max_ms")


def lag_timeline(lags: DataFrame, step_minutes: int = 10, trailing_steps: int = 6,
                 spike_ms: int = 60_000) -> DataFrame:
    """Worst lag per pair and step, with the mean lag of the hour ending at the step's end."""
    per_step = (lags.withColumn("bucket_start", bucket_start("commit_ts", step_minutes))
                .groupBy(*PAIR, "bucket_start")
                .agg(F.count(F.lit(1)).alias("n_txn"), F.max("lag_ms").alias("max_ms"),
                     F.sum("lag_ms").alias("_sum")))
    step_no = F.floor(epoch_micros("bucket_start") / F.lit(step_minutes * 60 * 1_000_000))
    w = (Window.partitionBy(*PAIR).orderBy(step_no)
         .rangeBetween(-(trailing_steps - 1), 0))
    return per_step.select(
        *PAIR, "bucket_start", "n_txn", "max_ms",
        (F.sum("_sum").over(w) / F.sum("n_txn").over(w)).alias("avg_1h_ms"),
        (F.col("max_ms") > spike_ms).alias("is_spike"))


def runs(keys_and_numbers: DataFrame, keys: list[str], number: str = "txn_no") -> DataFrame:
    """Maximal runs of consecutive numbers per key: ``first_txn``, ``last_txn``, ``n_txn``.

    A run starts at n when n - 1 is absent and ends at n when n + 1 is absent; both are
    found with anti joins, so no task ever holds all numbers of one key. The k-th start of
    a key pairs with its k-th end.
    """
    s = keys_and_numbers.select(*keys, number).distinct()
    prev = s.select(*keys, (F.col(number) + 1).alias(number))
    nxt = s.select(*keys, (F.col(number) - 1).alias(number))
    starts = s.join(prev, keys + [number], "left_anti")
    ends = s.join(nxt, keys + [number], "left_anti")
    order = Window.partitionBy(*keys).orderBy(number)
    starts = starts.select(*keys, F.col(number).alias("first_txn"),
                           F.row_number().over(order).alias("_k"))
    ends = ends.select(*keys, F.col(number).alias("last_txn"), F.row_number().over(order).alias("_k"))
    return (starts.join(ends, keys + ["_k"])
            .select(*keys, "first_txn", "last_txn",
                    (F.col("last_txn") - F.col("first_txn") + 1).alias("n_txn")))


def replication_gaps(commits: DataFrame, applies: DataFrame, instances: DataFrame) -> DataFrame:
    """Runs of transactions missing from each replica, and runs found only on a replica.

    Replicas of a source are the other members of its cluster (cluster names compared
    trimmed and case-insensitively).
    """
    cluster = instances.select("instance_id", F.lower(stripped("cluster_name")).alias("cluster"))
    sources = commits.select("source_instance_id").distinct()
    src = sources.join(cluster.withColumnRenamed("instance_id", "source_instance_id"), "source_instance_id")
    replicas = (src.join(cluster.withColumnRenamed("instance_id", "replica_instance_id"), "cluster")
                .filter(F.col("replica_instance_id") != F.col("source_instance_id"))
                .select("source_instance_id", "replica_instance_id"))
    expected = commits.select("source_instance_id", "txn_no").join(replicas, "source_instance_id")
    applied = applies.select(*PAIR, "txn_no")
    missing = expected.join(applied, PAIR + ["txn_no"], "left_anti")
    extra = applied.join(commits.select("source_instance_id", "txn_no"),
                         ["source_instance_id", "txn_no"], "left_anti")
    missing_runs = runs(missing, PAIR).withColumn("kind", F.lit("missing"))
    extra_runs = runs(extra, PAIR).withColumn("kind", F.lit("extra"))
    return (missing_runs.unionByName(extra_runs)
            .select(*PAIR, "kind", "first_txn", "last_txn", "n_txn"))


def lag_alert_windows(lags: DataFrame, minutes: int = 10, limit_ms: int = 60_000) -> DataFrame:
    """Windows of commit time per pair whose worst lag exceeds ``limit_ms``."""
    per_window = (lags.withColumn("window_start", bucket_start("commit_ts", minutes))
                  .groupBy(*PAIR, "window_start")
                  .agg(F.max("lag_ms").alias("max_ms"),
                       F.count_if(F.col("lag_ms") > limit_ms).alias("n_over")))
    return per_window.filter(F.col("max_ms") > limit_ms)
