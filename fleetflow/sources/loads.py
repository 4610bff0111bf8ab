"""Validated bulk loads: bad rows set aside, and no load at all when too many are bad."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.sources.sinks import write_table


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose condition is true (NULL conditions don't fire)."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(rules)):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def validated_load(df: DataFrame, rules: Sequence[tuple[str, Column]], target: str | None,
                   quarantine: str, max_reject_ratio: float,
                   write_target: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Load ``df`` into ``target`` unless rejected rows exceed ``max_reject_ratio``.

    Rejected rows always go to ``quarantine`` with their reason. The counts come from one
    aggregation pass; the load decision is made on those two numbers. Accepted rows are
    written as Parquet at ``target``, or by ``write_target`` (for example a JDBC table via
    ``sinks.write_jdbc``). Returns one row: n_read, n_loaded, n_rejected, loaded.
    """
    spark = df.sparkSession
    tagged = df.withColumn("reject_reason", first_failed_rule(rules))
    counts = tagged.agg(F.count(F.lit(1)).alias("n_read"),
                        F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected")).first()
    n_read, n_rejected = counts["n_read"], counts["n_rejected"]
    write_table(tagged.filter(F.col("reject_reason").isNotNull()), quarantine)
    loaded = n_read == 0 or n_rejected <= max_reject_ratio * n_read
    n_loaded = 0
    if loaded:
        accepted = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        if write_target is not None:
            write_target(accepted)
        else:
            write_table(accepted, target)
        n_loaded = n_read - n_rejected
    return spark.createDataFrame([(n_read, n_loaded, n_rejected, loaded)],
                                 "n_read bigint, n_loaded bigint, n_rejected bigint, loaded boolean")
