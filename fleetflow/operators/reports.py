"""Reports over the current orders table.

All money sums are exact decimals. Group-wise rankings use ``row_number`` windows with a
total order, so ties never make the output depend on the plan. Windows are partitioned by
the report's own grouping (a province, a shop, a currency) over already-aggregated rows,
so a hot shop or province costs one row per day or band, not one row per order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.decimals import half_up_ratio
from fleetflow.functions.texts import stripped
from fleetflow.functions.timecols import ntz_literal
from fleetflow.session import materialised

MONEY_TOTAL = "decimal(38,2)"


def money_sum(col: str = "amount") -> Column:
    return F.sum(F.col(col)).cast(MONEY_TOTAL)


def synced_report(current: DataFrame) -> DataFrame:
    """Live order count and amount by province, currency and creation month."""
    return (current.groupBy("province", "currency",
                            F.date_format("created_at", "yyyy-MM").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), money_sum().alias("amount_total")))


def refreshable_report(current: DataFrame) -> DataFrame:
    """``synced_report`` with the number of known amounts, which tells a group whose total is
    unknown from one whose total is zero when rows are taken away later."""
    return (current.groupBy("province", "currency",
                            F.date_format("created_at", "yyyy-MM").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count("amount").alias("n_amounts"),
                 money_sum().alias("amount_total")))


def created_between(df: DataFrame, start: str, end: str) -> DataFrame:
    """Orders created in [start, end)."""
    return df.filter((F.col("created_at") >= ntz_literal(start)) & (F.col("created_at") < ntz_literal(end)))


def shop_status_summary(current: DataFrame, min_orders: int = 100) -> DataFrame:
    """Per shop with at least ``min_orders`` live orders: counts and amount statistics."""
    cancelled = F.upper(stripped("status")) == "CANCELLED"
    per_shop = (current.groupBy("shop_id")
                .agg(F.count(F.lit(1)).alias("n_orders"), money_sum().alias("amount_total"),
                     F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max"),
                     F.count_if(cancelled).alias("n_cancelled")))
    return (per_shop.filter(F.col("n_orders") >= min_orders)
            .select("shop_id", "n_orders", "amount_total",
                    half_up_ratio(F.col("amount_total"), F.col("n_orders"), 2).alias("amount_avg"),
                    "amount_min", "amount_max", "n_cancelled"))


def distinct_buyers_per_shop(current: DataFrame) -> DataFrame:
    """Exact distinct buyers, guest orders and all orders per shop."""
    return (current.groupBy("shop_id")
            .agg(F.count_distinct("buyer_id").alias("n_buyers"),
                 F.count_if(F.col("buyer_id").isNull()).alias("n_guest_orders"),
                 F.count(F.lit(1)).alias("n_orders")))


def approx_distinct(rows: DataFrame, group: str, col: str, precision: int = 14) -> DataFrame:
    """Distinct non-NULL ``col`` per ``group``, estimated by one mergeable HyperLogLog sketch
    per group in a single pass. The typical relative error is below 1%."""
    sketch = F.hll_sketch_agg(col, precision)
    return rows.groupBy(group).agg(F.hll_sketch_estimate(sketch).alias("approx_n"))


def revenue_rollup(current: DataFrame, hierarchy: Sequence[str] = ("province", "currency", "status")) -> DataFrame:
    """Live amount with subtotals along ``hierarchy`` and a grand total.

    ``level`` is the number of grouping columns present, so NULL data values are told
    apart from rolled-up NULLs.
    """
    cols = list(hierarchy)
    present = sum((1 - F.grouping(c)) for c in cols)
    return (current.rollup(*cols)
            .agg(F.count(F.lit(1)).alias("n_orders"), money_sum().alias("amount_total"),
                 present.cast("int").alias("level"))
            .select("level", *cols, "n_orders", "amount_total"))


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (a total order), with ``rank``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_shops_per_province(current: DataFrame, k: int = 5) -> DataFrame:
    per_shop = (current.groupBy("province", "shop_id")
                .agg(money_sum().alias("amount_total"), F.count(F.lit(1)).alias("n_orders")))
    ranked = top_per_group(per_shop, "province",
                           [F.col("amount_total").desc(), F.col("shop_id").asc_nulls_last()], k)
    return ranked.select("province", "rank", "shop_id", "amount_total", "n_orders")


def daily_amount_change(current: DataFrame, start: str, end: str) -> DataFrame:
    """Daily created amount per province and its change from the previous calendar day."""
    daily = (created_between(current, start, end)
             .groupBy("province", F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_orders"), money_sum().alias("amount_total")))
    w = Window.partitionBy("province").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_amt = F.lag("amount_total").over(w)
    with_prev = daily.withColumn(
        "prev_amount", F.when(prev_day == F.date_sub("day", 1), prev_amt).cast(MONEY_TOTAL))
    pct = half_up_ratio(F.lit(100) * (F.col("amount_total") - F.col("prev_amount")), F.col("prev_amount"), 2)
    return with_prev.select(
        "province", "day", "n_orders", "amount_total", "prev_amount",
        F.when(F.col("prev_amount").isNotNull() & (F.col("prev_amount") != 0), pct)
         .cast(MONEY_TOTAL).alias("change_pct"))


def running_shop_amount(current: DataFrame, start: str, end: str, trailing_days: int = 7) -> DataFrame:
    """Per shop and day: day amount, running total and trailing ``trailing_days`` sum."""
    daily = (created_between(current, start, end)
             .groupBy("shop_id", F.to_date("created_at").alias("day"))
             .agg(money_sum().alias("day_amount")))
    day_no = F.unix_date("day")
    running = Window.partitionBy("shop_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    trailing = (Window.partitionBy("shop_id").orderBy(day_no)
                .rangeBetween(-(trailing_days - 1), 0))
    return daily.select(
        "shop_id", "day", "day_amount",
        F.sum("day_amount").over(running).cast(MONEY_TOTAL).alias("running_amount"),
        F.sum("day_amount").over(trailing).cast(MONEY_TOTAL).alias("sum_7d"))


def page(df: DataFrame, order: Sequence[Column], page_no: int, page_size: int) -> DataFrame:
    """Rows of 1-based page ``page_no`` in ``order`` (a total order), with ``position``.

    Only the first ``page_no * page_size`` rows are kept per partition and merged (a
    top-k), so paging never sorts the whole table on one task.
    """
    upto = page_no * page_size
    head = df.orderBy(*order).limit(upto)
    w = Window.orderBy(*order)
    numbered = head.withColumn("position", F.row_number().over(w).cast("int"))
    return numbered.filter(F.col("position") > upto - page_size)


def returning_buyers(current: DataFrame, start: str, end: str) -> DataFrame:
    """Buyers active in [start, end): 'returning' if they ordered before ``start``, else 'new'."""
    buyers = current.filter(F.col("buyer_id").isNotNull())
    before = buyers.filter(F.col("created_at") < ntz_literal(start)).select("buyer_id")
    during = created_between(buyers, start, end).select("buyer_id")
    returning = during.intersect(before).withColumn("kind", F.lit("returning"))
    new = during.subtract(before).withColumn("kind", F.lit("new"))
    return returning.unionByName(new)


def shops_above_average(current: DataFrame) -> DataFrame:
    """Shops whose live amount exceeds the mean over shops, with their share of the total."""
    per_shop = materialised(
        current.groupBy("shop_id").agg(money_sum().alias("amount_total")))
    mean = per_shop.agg(F.avg("amount_total")).scalar()
    total = per_shop.agg(F.sum("amount_total").cast("double")).scalar()
    return (per_shop.filter(F.col("amount_total") > mean)
            .select("shop_id", "amount_total",
                    (F.col("amount_total").cast("double") / total).alias("share")))


def amount_bands(current: DataFrame, width: int = 100) -> DataFrame:
    """Orders per currency and amount band, with averages and share of the currency total."""
    banded = current.filter(F.col("amount").isNotNull()).withColumn(
        "band_floor", (F.floor(F.col("amount") / width) * width).cast("bigint"))
    per_band = (banded.groupBy("currency", "band_floor")
                .agg(F.count(F.lit(1)).alias("n_orders"), money_sum().alias("amount_total")))
    cur_total = F.sum("amount_total").over(Window.partitionBy("currency"))
    share = half_up_ratio(F.lit(100) * F.col("amount_total"), cur_total, 4)
    return per_band.select(
        "currency", "band_floor", "n_orders", "amount_total",
        half_up_ratio(F.col("amount_total"), F.col("n_orders"), 2).alias("amount_avg"),
        F.when(cur_total != 0, share).cast("decimal(38,4)").alias("share_pct"))


def orders_with_buyer_history(current: DataFrame) -> DataFrame:
    """Each buyer's orders with the number of earlier orders and the previous order time.

    Orders are numbered per (buyer, creation month); the counts and the last order of the
    buyer's earlier months are carried in through a small per-month table, so a buyer with
    very many orders spreads over its months.
    """
    orders = (current.filter(F.col("buyer_id").isNotNull())
              .select("order_id", "buyer_id", "created_at",
                      F.trunc(F.to_date("created_at"), "month").alias("_month")))
    key = ["buyer_id", "_month"]
    w = Window.partitionBy(*key).orderBy("created_at", "order_id")
    per_month = orders.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("created_at", F.struct("created_at", "order_id")).alias("_last"))
    months = Window.partitionBy("buyer_id").orderBy("_month")
    carry = per_month.select(
        *key, F.coalesce(F.sum("_n").over(months.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_before"),
        F.lag("_last").over(months).alias("_prev_month_last"))
    numbered = orders.join(carry, key).select(
        "order_id", "buyer_id", "created_at",
        (F.row_number().over(w) - 1 + F.col("_before")).cast("bigint").alias("prior_orders"),
        F.coalesce(F.lag("created_at").over(w), F.col("_prev_month_last")).alias("prev_created_at"))
    return numbered


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Distinct buyers per month of their first order and number of months since, with their share
    of the buyers who started in that month. Months without orders count 0, up to the last month
    of the input. Guest orders and orders without a time are left out."""
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")
    buyers = orders.where(F.col("buyer_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "buyer_id", month).groupBy("buyer_id").agg(F.collect_set("month").alias("months"))
    start = F.array_min("months")
    # one row per pair of months, however many buyers there are
    counts = materialised(buyers.select(start.alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", "month").agg(F.count(F.lit(1)).alias("n_buyers")))
    sizes = counts.where(F.col("cohort") == F.col("month")).select("cohort", F.col("n_buyers").alias("n_all"))
    last = counts.agg(F.max("month")).scalar()
    grid = sizes.select("cohort", "n_all", F.explode(F.sequence("cohort", last)).alias("month"))
    n_buyers = F.coalesce("n_buyers", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"),
                        (F.col("cohort") % 12 + 1).cast("int")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("month_no"), n_buyers.alias("n_buyers"),
        (n_buyers / F.col("n_all")).alias("share"))
