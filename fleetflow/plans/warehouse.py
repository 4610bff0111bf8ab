"""Warehouse jobs: loads, partition syncs, checksums, diffs, backups, shards, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import backup, cdc, reconcile, reports, sharding
from fleetflow.plans.orders import base_orders, current_orders, orders_as_of, snapshot
from fleetflow.session import materialised, new_run_dir
from fleetflow.sources.jdbc import jdbc_extract
from fleetflow.functions.texts import stripped
from fleetflow.sources.dumps import read_dump
from fleetflow.sources.loads import validated_load
from fleetflow.sources.mapped_loads import Target, load_mapped
from fleetflow.sources.sinks import partition_sync, write_table
from fleetflow.sources.tables import SCHEMAS

KEY = ["order_id"]
RESTORED_COLUMNS = [c for c in cdc.CURRENT_COLUMNS if c not in ("shard_db", "shard_table")]
DIFF_COLUMNS = ["shop_id", "buyer_id", "status", "amount", "currency", "province",
                "created_at", "updated_at", "remark"]


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and checksum of the current orders table per order-id chunk (mod 16)."""
    return reconcile.chunk_checksums(current_orders(spark, data_dir), "order_id", 16)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders missing from, extra in, or changed in the current table against the copy."""
    return reconcile.table_diff(base_orders(spark, data_dir), current_orders(spark, data_dir),
                                KEY, DIFF_COLUMNS)


def backup_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full logical backup of the current orders table as version 1; returns the manifest."""
    root = new_run_dir(spark, "backup")
    return backup.backup_full(current_orders(spark, data_dir), root, 1)


def _two_versions(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Back up the table as of the week split as version 1 and the changes to now as 2."""
    v1 = orders_as_of(spark, data_dir).select(*cdc.CURRENT_COLUMNS)
    backup.backup_full(v1, root, 1)
    v1_files = backup.read_backup(v1, root, 1)
    return backup.backup_incremental(v1_files, current_orders(spark, data_dir), KEY, root, 2)


def backup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders inserted, updated and deleted between the week split and now, written as an
    incremental backup on top of a full one."""
    root = new_run_dir(spark, "backup")
    changes = _two_versions(spark, data_dir, root)
    return changes.select("order_id", "change_type", *RESTORED_COLUMNS[1:])


def backup_restore_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest version from the full backup and its increment; verified
    against the recorded checksum before anything is written."""
    root = new_run_dir(spark, "backup")
    _two_versions(spark, data_dir, root)
    v1 = backup.read_backup(current_orders(spark, data_dir), root, 1)
    restored = backup.restore(root, v1, KEY, [2], f"{root}/restored")
    return restored.select(*RESTORED_COLUMNS)


def shard_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every current order to its shard by the modulo rule; one folder per shard."""
    assigned = sharding.shard_split(current_orders(spark, data_dir), "order_id", "shard_table")
    out = new_run_dir(spark, "shard_split")
    written = write_table(sharding.cluster_by_shard(assigned, "order_id"), f"{out}/shards",
                          partition_by=["target_db", "target_table"])
    return written.select("order_id", "target_db", "target_table", "moved")


def shard_merge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the initial copy found in more than one shard table."""
    return sharding.shard_merge_check(snapshot(spark, data_dir))


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, moves and skew per shard if orders were sharded by shop instead of order id."""
    return sharding.shard_balance(current_orders(spark, data_dir), "order_id", "shop_id", 64)


def bulk_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial copy, quarantining bad rows; refuse the load above 5% bad rows."""
    rows = snapshot(spark, data_dir)
    _, expected_table = sharding.shard_names(F.col("order_id"))
    rules = [
        ("status is NULL", F.col("status").isNull()),
        ("amount not positive", ~(F.col("amount") > 0) | F.col("amount").isNull()),
        ("stale shard copy", ~F.col("shard_table").eqNullSafe(expected_table)),
    ]
    out = new_run_dir(spark, "bulk_load_orders")
    return validated_load(rows, rules, f"{out}/orders", f"{out}/quarantine", 0.05)


def partition_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the flagship report into a month-partitioned table, replacing only the months
    present in the new result."""
    report = reports.synced_report(current_orders(spark, data_dir))
    target = f"{new_run_dir(spark, 'partition_sync_report')}/report"
    return partition_sync(report, target, ["order_month"])


def jdbc_orders_extract(spark: SparkSession, url: str, table: str, n_partitions: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """Copy the source orders table out of the database in parallel key ranges and write
    the extract as files."""
    extract = jdbc_extract(spark, url, table, "order_id", n_partitions,
                           SCHEMAS["order_snapshot"], properties)
    out = new_run_dir(spark, "jdbc_extract")
    return write_table(extract, f"{out}/order_snapshot")


def refresh_summary(summary: DataFrame, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Apply changed rows to a stored (province, currency, month) summary.

    Old images are subtracted and new images added as signed rows; one union and one
    grouping merge them with the stored sums. Groups left with no orders disappear.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return (reports.refreshable_report(rows)
                .select("province", "currency", "order_month",
                        (F.col("n_orders") * sign).alias("n_orders"),
                        (F.col("n_amounts") * sign).alias("n_amounts"),
                        (F.col("amount_total") * sign).alias("amount_total")))
    merged = (summary.unionByName(signed(old_rows, -1)).unionByName(signed(new_rows, 1))
              .groupBy("province", "currency", "order_month")
              .agg(F.sum("n_orders").alias("n_orders"), F.sum("n_amounts").alias("n_amounts"),
                   F.sum("amount_total").cast(reports.MONEY_TOTAL).alias("amount_total")))
    return merged.filter(F.col("n_orders") != 0).withColumn(
        "amount_total", F.when(F.col("n_amounts") != 0, F.col("amount_total")))


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored report from changed orders only; equals a full recompute."""
    root = new_run_dir(spark, "backup")
    changes = _two_versions(spark, data_dir, root)
    v1 = backup.read_backup(current_orders(spark, data_dir), root, 1)
    stored = write_table(reports.refreshable_report(v1), f"{root}/summary_v1")
    changed_keys = changes.select(*KEY)
    old_rows = v1.join(changed_keys, KEY, "left_semi")
    new_rows = changes.filter(F.col("change_type") != "D").drop("change_type")
    refreshed = refresh_summary(stored, old_rows, new_rows)
    return write_table(refreshed, f"{root}/summary_v2").drop("n_amounts")


# The warehouse's own names and types for the columns of an orders export.
WAREHOUSE_ORDERS = [
    Target("order_key", "order_id", "bigint"),
    Target("order_day", "created_at", "date"),
    Target("shop_key", "shop_id", "int"),
    Target("buyer_key", "buyer_id", "bigint"),
    Target("status_code", "status", tidy=lambda text: F.upper(stripped(text))),
    Target("amount", "amount", "decimal(10,2)"),
    Target("region", "province"),
    Target("note", "remark", max_bytes=500),
]


def load_orders_dump(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Load a text dump of the orders table into the warehouse's columns. The load is refused
    if more than 5% of the rows don't fit."""
    out = new_run_dir(spark, "load_orders_dump")
    return load_mapped(read_dump(spark, path, columns), WAREHOUSE_ORDERS, f"{out}/orders",
                       f"{out}/quarantine", 0.05)


def table_diff_by_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the orders table since the week split, joining only rows of chunks whose
    checksums differ."""
    before, now = (materialised(orders.select(*KEY, *DIFF_COLUMNS)) for orders in (
        orders_as_of(spark, data_dir), current_orders(spark, data_dir)))
    return reconcile.diff_by_chunks(before, now, KEY, DIFF_COLUMNS)


def shard_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the orders table from 64 to 72 shards, moving one order in nine; one folder each."""
    key = F.col("order_id")
    old = F.pmod(key, F.lit(64)).cast("int")
    assigned = current_orders(spark, data_dir).withColumns(
        {"old_shard": old, "new_shard": sharding.expanded_shard(key, old, 64, 72)})
    out = new_run_dir(spark, "shard_expand")
    return write_table(sharding.cluster_by_shard(assigned, "order_id", 72, shard="new_shard"),
                       f"{out}/shards", partition_by=["new_shard"]).select("order_id", "old_shard", "new_shard")


def shard_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the orders table into 64 equal ranges that keep shops together; one folder each."""
    order = ["shop_id", "order_id"]
    out = new_run_dir(spark, "shard_by_range")
    ranges = write_table(sharding.shard_by_range(current_orders(spark, data_dir), order, 64),
                         f"{out}/ranges", partition_by=["shard_no"])
    return sharding.range_borders(ranges, order).withColumnRenamed("n_first", "n_shops")
