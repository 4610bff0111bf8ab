"""Jobs over the synchronised orders table: decode, apply, report.

The order database is copied once (``order_snapshot``) and then kept current from the
binlog change queue (``change_messages``). These jobs read both exports from a data folder
and write their results under the session's output root (see ``fleetflow.session``).

Every job is a function of ``(spark, data_dir)`` returning a DataFrame. Jobs that must
persist their result write it and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import cdc
from fleetflow.operators import order_stages, repairs, reports, schema_follow
from fleetflow.session import materialised, new_run_dir
from fleetflow.sources.sinks import write_table
from fleetflow.sources.tables import read_table


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_snapshot")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_messages")


def decoded(spark: SparkSession, data_dir: str) -> cdc.DecodedChanges:
    return cdc.decode_changes(messages(spark, data_dir))


def base_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.snapshot_base(snapshot(spark, data_dir))


def change_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of every message copy (lazy); enough for "last change wins"."""
    return cdc.change_copies(messages(spark, data_dir))


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current orders table (lazy): initial copy plus every decoded change."""
    return cdc.apply_changes(base_orders(spark, data_dir), change_copies(spark, data_dir))


def cdc_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the change queue into typed change rows; malformed messages are quarantined."""
    out = new_run_dir(spark, "cdc_decode_messages")
    result = decoded(spark, data_dir)
    write_table(result.rejects, f"{out}/quarantine")
    return write_table(result.changes.select(*cdc.CHANGE_COLUMNS), f"{out}/changes")


def cdc_apply_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current orders table: the last change per order wins."""
    out = new_run_dir(spark, "cdc_apply_current")
    return write_table(current_orders(spark, data_dir), f"{out}/orders")


def cdc_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: live orders and amount by province, currency and creation month."""
    out = new_run_dir(spark, "cdc_sync_report")
    report = reports.synced_report(current_orders(spark, data_dir))
    return write_table(report, f"{out}/report")


SNAPSHOT_AT = "2026-06-08 00:00:00"


def _at(text: str = SNAPSHOT_AT):
    return F.lit(text).cast("timestamp_ntz")


def orders_as_of(spark: SparkSession, data_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """The orders table as it stood at ``at`` (inclusive), lazily."""
    return cdc.apply_as_of(base_orders(spark, data_dir), change_copies(spark, data_dir), _at(at))


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table as it stood at 2026-06-08 00:00 UTC."""
    return orders_as_of(spark, data_dir).drop("shard_db", "shard_table")


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order with its validity interval."""
    return cdc.row_history(base_orders(spark, data_dir), decoded(spark, data_dir).changes)


def change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per ten-minute period and operation, flagging write bursts."""
    return cdc.change_activity(decoded(spark, data_dir).changes)


def multisite_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders written at both sites and the site whose write wins."""
    return cdc.multisite_conflicts(decoded(spark, data_dir).changes)


def update_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update exploded into one row per changed column with old and new text."""
    return cdc.update_column_changes(messages(spark, data_dir))


def ddl_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schema change in the change stream, once each."""
    return cdc.ddl_changes(messages(spark, data_dir))


def hot_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shops with the most changes, to size skew before keying by shop."""
    return cdc.hot_keys(decoded(spark, data_dir).changes, "shop_id", 10)


def never_changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copied orders that no change message ever touched."""
    touched = change_copies(spark, data_dir).select("order_id")
    return (base_orders(spark, data_dir).join(touched, "order_id", "left_anti")
            .select("order_id", "shard_table", "status", "created_at"))


def change_capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit-to-receipt delay of distinct change messages per queue partition and hour."""
    return cdc.capture_delay(messages(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed change messages per reason and queue partition."""
    return cdc.quarantine_summary(messages(spark, data_dir))


def cdc_schema_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the synced orders with every column that the source added, and list the values of
    the added columns."""
    out = new_run_dir(spark, "cdc_schema_follow")
    orders, added = schema_follow.follow_schema(snapshot(spark, data_dir), messages(spark, data_dir))
    return schema_follow.added_values(write_table(orders, f"{out}/orders"), added)


def order_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders stay in each status before they move on."""
    stages = order_stages.order_stages(base_orders(spark, data_dir), decoded(spark, data_dir).changes)
    return order_stages.stage_times(stages)


ACCIDENT = ("2026-06-05 00:00:00", "2026-06-06 00:00:00")


def flashback_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders table with the changes of one day undone and all later ones kept; lists
    the orders that changed on that day."""
    out = new_run_dir(spark, "flashback_orders")
    states = materialised(repairs.flashback(base_orders(spark, data_dir), change_copies(spark, data_dir),
                                            *[_at(text) for text in ACCIDENT]))
    write_table(states.where(F.col("repaired").isNotNull()).select("order_id", "repaired.*"), f"{out}/orders")
    return states.where("touched").select("order_id", "action", *[
        F.col("repaired")[name].alias(name) for name in repairs.VALUES])


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that don't fit the state in which the change before them left the order."""
    return repairs.change_chain_audit(base_orders(spark, data_dir), messages(spark, data_dir))
