"""Declared schemas of the fleet's raw tables and a reader that enforces them.

Every table is read with its schema declared here rather than inferred, so a file with a
drifted column type fails loudly at the scan instead of deep inside a job, and Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "db_instances": _schema(
        ("instance_id", T.LongType()), ("instance_name", T.StringType()),
        ("cluster_name", T.StringType()), ("role", T.StringType()),
        ("engine_version", T.StringType()), ("host", T.StringType()),
        ("port", T.IntegerType()), ("datacenter", T.StringType()),
        ("disk_capacity_bytes", T.LongType()), ("created_at", _NTZ),
        ("decommissioned_at", _NTZ),
    ),
    "instance_settings": _schema(
        ("instance_id", T.LongType()), ("param_name", T.StringType()),
        ("param_value", T.StringType()), ("collected_at", _NTZ),
    ),
    "metric_samples": _schema(
        ("instance_id", T.LongType()), ("sampled_at", _NTZ), ("received_at", _NTZ),
        ("cpu_pct", T.DoubleType()), ("io_util_pct", T.DoubleType()),
        ("mem_used_pct", T.DoubleType()), ("disk_used_bytes", T.LongType()),
        ("net_bytes_total", T.LongType()), ("threads_running", T.IntegerType()),
        ("connections", T.IntegerType()),
    ),
    "slowlog_lines": _schema(
        ("instance_id", T.LongType()), ("file_name", T.StringType()),
        ("line_no", T.LongType()), ("line", T.StringType()),
    ),
    "errorlog_lines": _schema(
        ("instance_id", T.LongType()), ("file_name", T.StringType()),
        ("line_no", T.LongType()), ("line", T.StringType()),
    ),
    "order_snapshot": _schema(
        ("order_id", T.LongType()), ("shard_db", T.StringType()),
        ("shard_table", T.StringType()), ("shop_id", T.LongType()),
        ("buyer_id", T.LongType()), ("status", T.StringType()),
        ("amount", T.DecimalType(18, 2)), ("currency", T.StringType()),
        ("province", T.StringType()), ("created_at", _NTZ), ("updated_at", _NTZ),
        ("remark", T.StringType()), ("copied_at", _NTZ),
    ),
    "change_messages": _schema(
        ("partition_no", T.IntegerType()), ("msg_offset", T.LongType()),
        ("topic", T.StringType()), ("msg_key", T.StringType()),
        ("received_at", _NTZ), ("payload", T.StringType()),
    ),
    "txn_commits": _schema(
        ("source_instance_id", T.LongType()), ("txn_no", T.LongType()),
        ("gtid", T.StringType()), ("commit_ts", _NTZ), ("rows_changed", T.IntegerType()),
        ("event_bytes", T.LongType()),
    ),
    "replica_applies": _schema(
        ("replica_instance_id", T.LongType()), ("source_instance_id", T.LongType()),
        ("txn_no", T.LongType()), ("apply_ts", _NTZ),
    ),
    "binlog_files": _schema(
        ("instance_id", T.LongType()), ("listed_at", _NTZ), ("file_name", T.StringType()),
        ("first_txn_no", T.LongType()), ("started_at", _NTZ), ("size_bytes", T.LongType()),
    ),
    "lock_waits": _schema(
        ("snapshot_at", _NTZ), ("instance_id", T.LongType()),
        ("waiting_trx_id", T.LongType()), ("blocking_trx_id", T.LongType()),
        ("wait_started", _NTZ), ("wait_ms", T.LongType()),
        ("locked_table", T.StringType()), ("locked_index", T.StringType()),
        ("lock_mode", T.StringType()), ("waiting_query", T.StringType()),
    ),
    "index_catalog": _schema(
        ("instance_id", T.LongType()), ("schema_name", T.StringType()),
        ("table_name", T.StringType()), ("index_name", T.StringType()),
        ("column_names", T.ArrayType(T.StringType(), True)), ("is_unique", T.BooleanType()),
        ("cardinality", T.LongType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table export: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read one fleet table export with its declared schema.

    Parquet, CSV and JSON lines are accepted; CSV and JSON always get the declared schema
    (no inference), which is what makes them safe to read at scale.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    path = f"{data_dir.rstrip('/')}/{name}"
    return reader.format(fmt).load(path)


def table_scan(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str,
               options: dict | None = None) -> DataFrame:
    """Read any table export in Parquet, CSV or JSON lines with an explicit schema."""
    return spark.read.schema(schema).options(**(options or {})).format(fmt).load(path)
