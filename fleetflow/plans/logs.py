"""Jobs over the fleet's slow logs and error logs.

Raw log text arrives one row per line (``slowlog_lines``, ``errorlog_lines``). The parse
jobs turn it into one typed row per statement or event and write that table; the reports
read the parsed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import logs
from fleetflow.session import new_run_dir
from fleetflow.sources.sinks import write_table
from fleetflow.sources.tables import read_table

WEEK_SPLIT = "2026-06-08 00:00:00"


def slow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed slow-log statements (lazy)."""
    return logs.parse_slow_log(read_table(spark, data_dir, "slowlog_lines"))


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed error-log events (lazy)."""
    return logs.parse_error_log(read_table(spark, data_dir, "errorlog_lines"))


def fingerprinted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete parsed statements with their fingerprint and its hash (lazy)."""
    return logs.with_fingerprint(slow_records(spark, data_dir).filter(F.col("complete")))


def slowlog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fleet's raw slow-log text into one row per statement and write it."""
    out = new_run_dir(spark, "slowlog_parse")
    return write_table(slow_records(spark, data_dir).select(*logs.SLOW_RECORD_COLUMNS),
                       f"{out}/statements")


def slowlog_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete statement's literal-free shape and the shape's MD5."""
    return fingerprinted(spark, data_dir).select(
        "instance_id", "file_name", "start_line", "fingerprint", "fp_hash")


def slowlog_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 statement shapes by total time across the fleet; writes the digest table.

    The fingerprinted statements are written first, so the shape aggregation and its
    exact percentile read them from storage instead of re-parsing the logs per branch.
    """
    out = new_run_dir(spark, "slowlog_digest")
    statements = write_table(fingerprinted(spark, data_dir).select(
        "instance_id", "ts", "query_time_s", "rows_sent", "rows_examined", "fingerprint", "fp_hash"),
        f"{out}/fingerprinted")
    return write_table(logs.slow_digest(statements, 20), f"{out}/digest")


def query_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes that got slower or faster between the two weeks, or appeared or vanished."""
    return logs.query_regression(fingerprinted(spark, data_dir), WEEK_SPLIT)


def errorlog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw error-log lines to one row per event, continuation lines folded in."""
    return error_events(spark, data_dir)


def errorlog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.error_summary(error_events(spark, data_dir))


def slow_query_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.slow_by_cluster(slow_records(spark, data_dir),
                                read_table(spark, data_dir, "db_instances"))


def slow_query_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.slow_bands(slow_records(spark, data_dir))


def slowest_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.slowest_per_instance(slow_records(spark, data_dir), 3)


def slow_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.slow_by_local_hour(slow_records(spark, data_dir), 8)


def approx_query_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.approx_percentiles(slow_records(spark, data_dir))


def slow_statement_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full example, the slowest, for every statement shape."""
    return logs.slowest_of_each_shape(fingerprinted(spark, data_dir))
