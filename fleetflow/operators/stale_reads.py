"""How far behind replicas were when they answered reads.

A replica's position at a time is the highest transaction that it had applied by then, and it is
behind by the age of the source's next one. Both follow from a running maximum along the
replica's timeline, on which applied transactions and reads are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.intervals import CHUNK_ROWS, running_max
from fleetflow.functions.ranks import exact_percentiles
from fleetflow.functions.timecols import bucket_start, millis_between
from fleetflow.operators.failover import REPLICA, SOURCE, TRANSACTION, replicas_of
from fleetflow.operators.replication import PAIR

READ = ["instance_id", "file_name", "start_line"]


def next_commits(commits: DataFrame, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Each transaction, and an imaginary one before the first, with the commit time of the one
    after it (NULL for the last). Numbers may have gaps."""
    rows = commits.select(*TRANSACTION, "commit_ts", F.floor(F.col("txn_no") / chunk).alias("part"))
    in_part = Window.partitionBy(SOURCE, "part").orderBy("txn_no")
    heads = rows.groupBy(SOURCE, "part").agg(F.min_by("commit_ts", "txn_no").alias("head"))
    by_part = Window.partitionBy(SOURCE).orderBy("part")
    following = heads.select(SOURCE, "part", F.lead("head").over(by_part).alias("next_part"))
    linked = rows.withColumn("next_ts", F.lead("commit_ts").over(in_part)).join(following, [SOURCE, "part"])
    first = commits.groupBy(SOURCE).agg(F.min_by("commit_ts", "txn_no").alias("next_ts"))
    return linked.select(*TRANSACTION, F.coalesce("next_ts", "next_part").alias("next_ts")).unionByName(
        first.select(SOURCE, F.lit(0).cast("bigint").alias("txn_no"), "next_ts"))


def reads_behind(reads: DataFrame, commits: DataFrame, applies: DataFrame, instances: DataFrame) -> DataFrame:
    """Each read on a replica with ``behind_ms``: 0 if it was up to date, else how long ago the
    first transaction that it lacked was committed. Of several sources the worst counts."""
    replicas = replicas_of(commits, instances)
    commits_after = next_commits(commits)
    reached = applies.join(commits_after, TRANSACTION).select(
        *PAIR, F.col("apply_ts").alias("at"), F.struct("txn_no", "next_ts").alias("position"))
    start = replicas.join(commits_after.where("txn_no = 0"), SOURCE).select(
        *PAIR, F.lit("0001-01-01").cast("timestamp_ntz").alias("at"), F.struct("txn_no", "next_ts").alias("position"))
    asked = reads.join(replicas.withColumnRenamed(REPLICA, "instance_id"), "instance_id").select(
        F.col("instance_id").alias(REPLICA), SOURCE, F.col("ts").alias("at"), F.struct(*READ).alias("read"))
    timeline = reached.unionByName(start).unionByName(asked, allowMissingColumns=True).withColumn(
        "is_read", F.col("read").isNotNull())
    placed = running_max(timeline, PAIR, bucket_start("at", 60), ["at", "is_read"], F.col("position"), "known")
    lacking = F.col("known.next_ts")
    behind = F.when(lacking <= F.col("at"), millis_between("at", lacking)).otherwise(0)
    worst = placed.where("is_read").groupBy("read").agg(F.max(behind).alias("behind_ms"))
    return reads.join(worst.select("read.*", "behind_ms"), READ)


def stale_reads(reads: DataFrame) -> DataFrame:
    """Per statement shape: reads, those on a replica that was behind, and how far (p95 by nearest
    rank, and maximum, over all reads)."""
    return exact_percentiles(reads, ["fp_hash"], "behind_ms", {"p95_behind_ms": 0.95}, other_aggs=[
        F.min("fingerprint").alias("fingerprint"), F.count(F.lit(1)).alias("n_reads"),
        F.count_if(F.col("behind_ms") > 0).alias("n_stale"), F.max("behind_ms").alias("max_behind_ms")]).select(
        "fp_hash", "fingerprint", "n_reads", "n_stale", "p95_behind_ms", "max_behind_ms")
