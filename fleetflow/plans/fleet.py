"""Jobs over the fleet's metric samples, configuration listings and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import monitoring
from fleetflow.plans.logs import error_events, slow_records
from fleetflow.session import new_run_dir
from fleetflow.sources.sinks import write_table
from fleetflow.sources.tables import read_table

WINDOW_START = "2026-06-01 00:00:00"
WINDOW_END = "2026-06-15 00:00:00"
FRESH_AFTER = "2026-06-14 23:30:00"


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_instances")


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instance_settings")


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly CPU/IO/memory statistics per instance, empty hours as zero samples."""
    return monitoring.hourly_rollup(samples(spark, data_dir), WINDOW_START, WINDOW_END)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network byte rate between consecutive samples, counter restarts handled."""
    return monitoring.counter_rate(samples(spark, data_dir), "net_bytes_total")


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear disk growth per instance and days until the disk is full."""
    return monitoring.capacity_forecast(samples(spark, data_dir), instances(spark, data_dir), WINDOW_START)


def fleet_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily inspection of each in-service instance's latest sample against fixed rules."""
    return monitoring.fleet_inspection(samples(spark, data_dir), instances(spark, data_dir), FRESH_AFTER)


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings missing on an instance or differing from its cluster's majority."""
    return monitoring.config_drift(settings(spark, data_dir), instances(spark, data_dir))


def setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings whose value changed between consecutive collections on an instance."""
    return monitoring.setting_changes(settings(spark, data_dir))


def cpu_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.cpu_moving_average(samples(spark, data_dir), 60)


def cpu_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.cpu_day_over_day(samples(spark, data_dir))


def bottleneck_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each slow statement CPU, IO or memory bound from the latest prior sample."""
    return monitoring.bottleneck_attribution(slow_records(spark, data_dir), samples(spark, data_dir), 10)


def metric_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct, valid samples partitioned by day; impossible readings quarantined."""
    accepted, rejected = monitoring.clean_metric_load(samples(spark, data_dir))
    out = new_run_dir(spark, "metric_clean_load")
    write_table(rejected, f"{out}/quarantine")
    dated = accepted.withColumn("day", F.to_date("sampled_at"))
    written = write_table(dated, f"{out}/metric_samples", partition_by=["day"])
    return written.drop("day")


def instance_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.instance_name_parts(instances(spark, data_dir))


def instance_activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per instance seen in any source, with sample, slow and error counts.

    Each source contributes per-instance partial counts; one union and one grouping
    combine them (no chain of full outer joins).
    """
    zero = F.lit(0).cast("bigint")
    inv = instances(spark, data_dir).select("instance_id", F.lit(True).alias("inv"),
                                            zero.alias("s"), zero.alias("q"), zero.alias("e"))
    smp = (samples(spark, data_dir).groupBy("instance_id")
           .agg(F.count_distinct("sampled_at").alias("s"))
           .select("instance_id", F.lit(False).alias("inv"), "s", zero.alias("q"), zero.alias("e")))
    slow = (slow_records(spark, data_dir).groupBy("instance_id").agg(F.count(F.lit(1)).alias("q"))
            .select("instance_id", F.lit(False).alias("inv"), zero.alias("s"), "q", zero.alias("e")))
    err = (error_events(spark, data_dir).groupBy("instance_id")
           .agg(F.count_if(F.col("severity") == "ERROR").alias("e"))
           .select("instance_id", F.lit(False).alias("inv"), zero.alias("s"), zero.alias("q"), "e"))
    return (inv.unionByName(smp).unionByName(slow).unionByName(err)
            .groupBy("instance_id")
            .agg(F.bool_or("inv").alias("in_inventory"), F.sum("s").alias("n_samples"),
                 F.sum("q").alias("n_slow"), F.sum("e").alias("n_errors")))
