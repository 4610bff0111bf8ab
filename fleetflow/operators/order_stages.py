"""How long orders stay in each status, from their change history.

A stage is a run of an order's versions with one status. It ends when a version with another
status starts, or when the order is deleted. An order's history is short, so the runs are found
with windows per order; only the heads of runs are kept before the durations are summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.ranks import exact_percentiles
from fleetflow.functions.texts import stripped
from fleetflow.functions.timecols import millis_between
from fleetflow.operators import cdc

DELETED, OPEN, UNKNOWN = "DELETED", "OPEN", "UNKNOWN"


def order_stages(base: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per stage: (order_id, from_status, to_status, duration_ms).

    ``to_status`` is the next stage's status, ``DELETED`` if a delete ended the stage, or
    ``OPEN`` (without a duration) if nothing did. Stages that were under way when the table was
    first copied are left out, since nobody knows when they began. Statuses compare without
    surrounding white space and case; a missing one is ``UNKNOWN``.
    """
    by_order = Window.partitionBy("order_id").orderBy(*cdc.event_order(descending=False))
    deleted = F.col("op") == "D"
    events = cdc.base_events(base, "copied_at").unionByName(cdc.change_events(changes)).withColumn(
        "stage", F.struct(deleted.alias("deleted"), F.when(~deleted, F.coalesce(
            F.upper(stripped("status")), F.lit(UNKNOWN))).alias("status")))
    heads = events.withColumn("before", F.lag("stage").over(by_order)).where(
        F.col("before").isNull() | (F.struct("stage") != F.struct("before")))
    following = heads.withColumns({"next": F.lead("stage").over(by_order),
                                   "until": F.lead("commit_ts").over(by_order)})
    to_status = (F.when(F.col("next").isNull(), F.lit(OPEN))
                 .when(F.col("next.deleted"), F.lit(DELETED)).otherwise(F.col("next.status")))
    return following.where(~deleted & (F.col("op") != "B")).select(
        "order_id", F.col("stage.status").alias("from_status"), to_status.alias("to_status"),
        millis_between("until", "commit_ts").alias("duration_ms"))


def stage_times(stages: DataFrame) -> DataFrame:
    """Stages and their median, p95 (nearest rank) and longest duration per pair of statuses."""
    keys = ["from_status", "to_status"]
    return exact_percentiles(stages, keys, "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95}, other_aggs=[
        F.count(F.lit(1)).alias("n_stages"), F.max("duration_ms").alias("max_ms")]).select(
        *keys, "n_stages", "p50_ms", "p95_ms", "max_ms")
