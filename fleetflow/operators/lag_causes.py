"""What lay behind each replication lag spike.

A spike is a run of transactions that a replica applied late, with none in time between them.
For the time from the first late commit until the replica had caught up, the source's writes and
the replica's load are added up, which tells a burst of writes from a slow replica.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.intervals import last_marked, over_intervals
from fleetflow.operators.replication import PAIR

SPIKE_MS = 60_000
SPIKE_KEY = [*PAIR, "first_txn"]


def lag_spikes(lags: DataFrame, limit_ms: int = SPIKE_MS) -> DataFrame:
    """Maximal runs of transactions with a lag above ``limit_ms`` per replica and source, in
    order of their numbers. Transactions that were never applied don't break a run."""
    late = F.col("lag_ms") > limit_ms
    placed = last_marked(lags, PAIR, "txn_no", ~late, "_in_time")
    return placed.where(late).groupBy(*PAIR, "_in_time").agg(
        F.min("txn_no").alias("first_txn"), F.max("txn_no").alias("last_txn"),
        F.count(F.lit(1)).alias("n_txn"), F.max("lag_ms").alias("peak_lag_ms"),
        F.min("commit_ts").alias("started_at"), F.max("apply_ts").alias("caught_up_at")
    ).drop("_in_time")


def spike_causes(spikes: DataFrame, commits: DataFrame, samples: DataFrame) -> DataFrame:
    """Each spike with the rows and bytes that its source wrote meanwhile, the largest of these
    transactions (the first, if several are as large), and the replica's highest CPU and IO load
    (NULL without samples)."""
    largest = F.struct(F.col("event_bytes"), (-F.col("txn_no")).alias("minus_txn"))
    written = over_intervals(
        spikes, SPIKE_KEY, "started_at", "caught_up_at", commits, "source_instance_id", "commit_ts",
        {"source_rows": (F.sum, F.col("rows_changed").cast("bigint")),
         "source_bytes": (F.sum, F.col("event_bytes")), "largest": (F.max, largest)})
    loaded = over_intervals(
        spikes, SPIKE_KEY, "started_at", "caught_up_at",
        samples.withColumnRenamed("instance_id", "replica_instance_id"), "replica_instance_id",
        "sampled_at", {"max_cpu": (F.max, F.col("cpu_pct")), "max_io": (F.max, F.col("io_util_pct"))})
    return spikes.join(written, SPIKE_KEY, "left").join(loaded, SPIKE_KEY, "left").select(
        *PAIR, "first_txn", "last_txn", "n_txn", "peak_lag_ms", "started_at", "caught_up_at",
        "source_rows", "source_bytes", (-F.col("largest.minus_txn")).alias("largest_txn"),
        "max_cpu", "max_io")
