"""One timeline per cluster: errors, CPU breaches, replication lag and deadlocks that came close
together are one incident, and what came first is often its cause.

Signals are first counted per cluster, instance and time bucket as wide as the longest quiet time
within an incident. Two signals of one bucket always belong together, and signals two buckets
apart never do without one between, so incidents are runs of neighbouring buckets. Sorting
happens on buckets only, whose number grows with time and not with the signals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.timecols import bucket_start
from fleetflow.operators.logs import normalised_cluster

# Kinds of signals, in the order in which they count as first at equal times.
KINDS = {"error": "n_errors", "cpu": "n_cpu", "lag": "n_lag", "deadlock": "n_deadlocks"}


def signal(df: DataFrame, kind: str, instance: str, at: str) -> DataFrame:
    """The rows of ``df`` as signals: (kind, instance_id, ts)."""
    return df.select(F.lit(list(KINDS).index(kind)).alias("kind"), F.col(instance).alias("instance_id"),
                     F.col(at).alias("ts"))


def gap_exceeded(later: Column, earlier: Column, minutes: int) -> Column:
    return later > F.timestamp_add("MINUTE", F.lit(minutes), earlier)


def cluster_incidents(signals: list[DataFrame], instances: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Maximal runs of a cluster's signals, each at most ``gap_minutes`` after the one before.

    Clusters compare without surrounding white space and case; instances that the inventory
    lacks share the cluster NULL. Signals without a time are left out.
    """
    members = instances.select("instance_id", normalised_cluster().alias("cluster"))
    timed = reduce(DataFrame.unionByName, signals).where(F.col("ts").isNotNull())
    counts = [F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(KINDS.values())]
    per_instance = timed.groupBy("instance_id", bucket_start("ts", gap_minutes).alias("bucket")).agg(
        F.min(F.struct("ts", "kind")).alias("first"), F.max("ts").alias("last"), *counts).join(
        members, "instance_id", "left")
    buckets = per_instance.groupBy("cluster", "bucket").agg(
        F.min("first.ts").alias("from_ts"), F.max("last").alias("to_ts"))
    in_time = Window.partitionBy("cluster").orderBy("bucket")
    before = F.lag("to_ts").over(in_time)
    starts = buckets.withColumn("starts", before.isNull() | gap_exceeded(F.col("from_ts"), before, gap_minutes))
    numbered = starts.select(F.col("cluster").alias("of_cluster"), F.col("bucket").alias("at_bucket"),
                             F.count_if("starts").over(in_time).alias("incident"))
    placed = per_instance.join(numbered, F.col("cluster").eqNullSafe(F.col("of_cluster"))
                               & (F.col("bucket") == F.col("at_bucket")))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return placed.groupBy("cluster", "incident").agg(
        F.min("first").alias("first"), F.max("last").alias("end_ts"),
        *[F.sum(name).alias(name) for name in KINDS.values()],
        F.count_distinct("instance_id").alias("n_instances")).select(
        "cluster", F.col("first.ts").alias("start_ts"), "end_ts",
        names[F.col("first.kind")].alias("first_signal"), *KINDS.values(), "n_instances")
