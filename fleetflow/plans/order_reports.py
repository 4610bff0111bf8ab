"""Reports, table changes and SQL over the current orders table.

Each job derives the current orders table lazily from the initial copy and the change
queue (``plans.orders.current_orders``), so Catalyst prunes every column a report does not
use all the way down into the JSON decode and the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.texts import stripped
from fleetflow.operators import cdc, reports, tables
from fleetflow.plans.orders import base_orders, current_orders, decoded, snapshot
from fleetflow.session import new_run_dir
from fleetflow.sources.sinks import write_table

WINDOW_START = "2026-06-01 00:00:00"
WINDOW_END = "2026-06-15 00:00:00"


def dml_insert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert orders created through the change stream into the copied base table,
    ignoring keys that already exist."""
    target = base_orders(spark, data_dir).select(
        *[c for c in cdc.IMAGE_COLUMNS if c != "coupon_code"],
        F.lit(None).cast("string").alias("coupon_code"))
    new_rows = cdc.first_inserts(decoded(spark, data_dir).changes)
    return tables.insert_rows(target, new_rows, ["order_id"], on_conflict="ignore")


def dml_update_stale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel orders still CREATED before the cut-off, recording the old status."""
    current = current_orders(spark, data_dir)
    stale = ((F.upper(stripped("status")) == "CREATED")
             & (F.col("created_at") < F.lit("2026-06-08 00:00:00").cast("timestamp_ntz")))
    updated = tables.update_rows(current, stale, {
        "status": F.lit("CANCELLED"),
        "remark": F.concat(F.lit("auto-cancel, was "), F.col("status")),
    })
    return updated.select(*cdc.IMAGE_COLUMNS)


def dml_delete_old_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge cancelled orders created before 2026; unknown conditions keep the row."""
    current = current_orders(spark, data_dir)
    old_cancelled = ((F.col("status") == "CANCELLED")
                     & (F.col("created_at") < F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")))
    return tables.delete_rows(current, old_cancelled).select("order_id", "status", "amount", "created_at")


MIGRATED_ORDER = ["order_id", "shop_id", "buyer_id", "status", "amount_cents", "currency",
                  "region_code", "created_at", "updated_at", "coupon_code", "channel", "cast_failed"]


def schema_migrate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the current orders to the new schema and write the migrated table."""
    current = current_orders(spark, data_dir)
    migrated = tables.migrate_schema(
        current, rename={"province": "region_code"},
        drop=["remark", "amount", "shard_db", "shard_table"],
        add={"channel": "string"},
        derive={"amount_cents": (F.col("amount") * F.lit(100), "bigint")},
        order=MIGRATED_ORDER)
    out = new_run_dir(spark, "schema_migrate_orders")
    return write_table(migrated, f"{out}/orders_v2")


SHOP_DAILY_SQL = """
SELECT to_date(created_at) AS day, status, count(*) AS n_orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM {orders}
WHERE shop_id = :shop
  AND created_at >= CAST(:from_ts AS TIMESTAMP_NTZ)
  AND created_at < CAST(:to_ts AS TIMESTAMP_NTZ)
GROUP BY to_date(created_at), status
"""


def sql_shop_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shop's daily orders and amount by status, through parameterised SQL."""
    return tables.sql_query(spark, SHOP_DAILY_SQL, {"orders": current_orders(spark, data_dir)},
                            {"shop": 10001, "from_ts": WINDOW_START, "to_ts": WINDOW_END})


def shop_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shop_status_summary(current_orders(spark, data_dir), 100)


def distinct_buyers_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_buyers_per_shop(current_orders(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per province over every copied and changed order row."""
    rows = (snapshot(spark, data_dir).select("province", "buyer_id")
            .unionByName(decoded(spark, data_dir).changes.select("province", "buyer_id")))
    return (reports.approx_distinct(rows, "province", "buyer_id")
            .withColumnRenamed("approx_n", "approx_buyers"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_rollup(current_orders(spark, data_dir))


def top_shops_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_shops_per_province(current_orders(spark, data_dir), 5)


def daily_amount_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_amount_change(current_orders(spark, data_dir), WINDOW_START, WINDOW_END)


def running_shop_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_shop_amount(current_orders(spark, data_dir), WINDOW_START, WINDOW_END)


def order_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third page of fifty orders by amount (descending, NULL last), then order id."""
    order = [F.col("amount").desc_nulls_last(), F.col("order_id").asc()]
    paged = reports.page(current_orders(spark, data_dir), order, page_no=3, page_size=50)
    return paged.select("position", "order_id", "amount", "shop_id")


def returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.returning_buyers(current_orders(spark, data_dir), WINDOW_START, WINDOW_END)


def shops_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shops_above_average(current_orders(spark, data_dir))


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_bands(current_orders(spark, data_dir), 100)


def orders_with_buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_with_buyer_history(current_orders(spark, data_dir))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the buyers who first ordered in a month, how many order again in each later month."""
    return reports.buyer_retention(current_orders(spark, data_dir))
