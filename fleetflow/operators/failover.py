"""Would the replicas do if their primary were gone, and can they still catch up?

Both questions ask for transactions that some or all replicas lack. They are answered by
collecting the replicas that have each transaction, a set no larger than a cluster, instead of
pairing every transaction with every replica.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.texts import stripped
from fleetflow.functions.timecols import ntz_literal
from fleetflow.operators.replication import PAIR

SOURCE, REPLICA = "source_instance_id", "replica_instance_id"
TRANSACTION = [SOURCE, "txn_no"]


def replicas_of(commits: DataFrame, instances: DataFrame) -> DataFrame:
    """(source, replica): the other members of each source's cluster. Cluster names compare
    without surrounding white space and case."""
    members = instances.select("instance_id", F.lower(stripped("cluster_name")).alias("cluster"))
    sources = commits.select(SOURCE).distinct().join(
        members.withColumnRenamed("instance_id", SOURCE), SOURCE)
    return sources.join(members.withColumnRenamed("instance_id", REPLICA), "cluster").where(
        F.col(SOURCE) != F.col(REPLICA)).select(SOURCE, REPLICA)


def holders(applies: DataFrame, replicas: DataFrame) -> DataFrame:
    """The replicas that applied each transaction: (source, txn_no, held_by)."""
    return applies.join(replicas, PAIR).groupBy(*TRANSACTION).agg(
        F.collect_set(REPLICA).alias("held_by"))


def failover_drill(commits: DataFrame, applies: DataFrame, instances: DataFrame,
                   crash_at: str) -> DataFrame:
    """If every primary crashed at ``crash_at``: one row per source and replica.

    ``n_missing`` counts the source's transactions that the replica lacked, ``n_lost`` those that
    all of its replicas lacked, and ``n_errant`` the transactions that the replica has but no
    source ever committed. ``promote`` marks the replica that lacks least, then has the fewest
    errant transactions, then the smallest id. A source without replicas has one row, and all
    its transactions are lost.
    """
    at = ntz_literal(crash_at)
    in_service = instances.where(F.col("decommissioned_at").isNull() | (F.col("decommissioned_at") > at))
    replicas = replicas_of(commits, instances).join(
        in_service.select(F.col("instance_id").alias(REPLICA)), REPLICA, "left_semi")
    applied = applies.where(F.col("apply_ts") <= at)
    held = holders(applied, replicas).join(
        commits.where(F.col("commit_ts") <= at).select(*TRANSACTION), TRANSACTION)
    # the first holder of each transaction counts it as kept
    kept = held.select(SOURCE, F.posexplode("held_by").alias("place", REPLICA)).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_held"), F.count_if(F.col("place") == 0).alias("n_first"))
    errant = applied.join(commits, TRANSACTION, "left_anti").select(REPLICA, *TRANSACTION).distinct(
        ).groupBy(REPLICA).agg(F.count(F.lit(1)).alias("n_errant"))
    written = commits.groupBy(SOURCE).agg(F.count_if(F.col("commit_ts") <= at).alias("n_written"))
    rows = written.join(replicas, SOURCE, "left").join(kept, PAIR, "left").join(
        errant, REPLICA, "left").na.fill(0, ["n_held", "n_first", "n_errant"])
    of_source = Window.partitionBy(SOURCE)
    is_replica = F.col(REPLICA).isNotNull()
    missing = F.col("n_written") - F.col("n_held")
    best = F.row_number().over(of_source.orderBy(missing, "n_errant", REPLICA)) == 1
    return rows.select(
        SOURCE, REPLICA, F.when(is_replica, missing).alias("n_missing"),
        (F.col("n_written") - F.sum("n_first").over(of_source)).alias("n_lost"),
        F.when(is_replica, F.col("n_errant")).alias("n_errant"), (is_replica & best).alias("promote"))


def binlog_retention(commits: DataFrame, applies: DataFrame, files: DataFrame,
                     instances: DataFrame) -> DataFrame:
    """Per primary: do its replicas still need transactions that its binary logs no longer have?

    The oldest transaction retained is the smallest one in the latest listing of its files. A
    replica that needs an older one can't catch up by itself (``broken``). Without any listing
    the status is ``unknown``.
    """
    active = instances.where(F.col("decommissioned_at").isNull()).select(
        F.col("instance_id").alias(REPLICA))
    replicas = replicas_of(commits, instances).join(active, REPLICA, "left_semi")
    # the latest listing decides, so files purged since an earlier one don't count
    listed = files.groupBy(F.col("instance_id").alias(SOURCE), "listed_at").agg(
        F.min("first_txn_no").alias("oldest")).groupBy(SOURCE).agg(
        F.max_by("oldest", "listed_at").alias("oldest_txn_no"))
    members = replicas.groupBy(SOURCE).agg(F.collect_set(REPLICA).alias("all_replicas"))
    none = F.array().cast("array<bigint>")
    needed_by = F.array_except(F.coalesce("all_replicas", none), F.coalesce("held_by", none))
    state = (commits.select(*TRANSACTION).join(holders(applies, replicas), TRANSACTION, "left")
             .join(members, SOURCE, "left").join(listed, SOURCE, "left")
             .withColumn("needed_by", needed_by))
    needed = F.size("needed_by") > 0
    gone = needed & (F.col("txn_no") < F.col("oldest_txn_no"))
    totals = state.groupBy(SOURCE).agg(
        F.first("oldest_txn_no").alias("oldest_txn_no"),
        F.min(F.when(needed, F.col("txn_no"))).alias("first_needed_txn"),
        F.collect_set(F.when(gone, F.col("needed_by"))).alias("cut_off"),
        F.count_if(gone).alias("n_txn_gone"))
    known = F.col("oldest_txn_no").isNotNull()
    return totals.select(
        SOURCE, "oldest_txn_no", "first_needed_txn",
        F.when(known, F.size(F.array_distinct(F.flatten("cut_off"))).cast("bigint")
               ).alias("n_replicas_cut_off"),
        F.when(known, F.col("n_txn_gone")).alias("n_txn_gone"),
        F.when(~known, "unknown").when(F.col("n_txn_gone") > 0, "broken").otherwise("ok").alias("status"))
