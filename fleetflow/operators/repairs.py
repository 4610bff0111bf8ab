"""Checking and repairing the orders table by its change history.

Both jobs look at single orders, whose history is short, so all of an order's changes meet in
one task and nothing else does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.ranks import keep_first
from fleetflow.operators import cdc

VALUES = [name for name in cdc.IMAGE_COLUMNS if name != "order_id"]


def differ(a: Column, b: Column) -> Column:
    """Whether two states of an order differ in any value; NULL equals NULL."""
    return reduce(Column.__or__, [~a[name].eqNullSafe(b[name]) for name in VALUES])


def flashback(base: DataFrame, changes: DataFrame, before: Column, after: Column) -> DataFrame:
    """Undo what happened to orders from ``before`` up to ``after``, keeping every later change.

    One row per order ever seen: ``touched`` (it changed in that time), the ``action`` that
    repairs the current table ('insert', 'update', 'delete' or 'none'), and ``repaired``, the
    order as it should be (NULL if it should not exist). A value goes back to what it was unless
    it has changed again since. An order that was added goes unless it has changed since, and
    one that was deleted returns unless it has returned by itself.
    """
    events = cdc.base_events(base).unionByName(cdc.change_events(changes))
    state = F.struct("op", "shard_db", "shard_table", *VALUES)
    place, at = cdc.event_place(), F.coalesce(F.col("commit_ts"), F.lit("0001-01-01").cast("timestamp_ntz"))
    last = events.groupBy("order_id").agg(*[
        F.max_by(state, F.when(seen, place)).alias(name)
        for name, seen in [("a", at < before), ("b", at < after), ("c", F.lit(True))]])
    live = last.select("order_id", *[F.when(F.col(f"{name}.op") != "D", F.col(name)).alias(name) for name in "abc"])
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    mended = F.struct(c["shard_db"].alias("shard_db"), c["shard_table"].alias("shard_table"), *[
        F.when(~b[name].eqNullSafe(a[name]) & c[name].eqNullSafe(b[name]), a[name]).otherwise(c[name]).alias(name)
        for name in VALUES])
    plain = {name: F.when(F.col(name).isNotNull(), F.struct(*[
        F.col(name)[field].alias(field) for field in ("shard_db", "shard_table", *VALUES)])) for name in "ac"}
    touched = F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(differ(a, b))
    repaired = (F.when(~touched | (c.isNull() & b.isNotNull()), plain["c"])
                .when(a.isNull(), F.when(differ(c, b), plain["c"]))
                .when(b.isNull(), F.coalesce(plain["c"], plain["a"]))
                .otherwise(mended))
    r = F.col("repaired")
    action = (F.when(c.isNull() & r.isNotNull(), "insert").when(c.isNotNull() & r.isNull(), "delete")
              .when(c.isNotNull() & differ(c, r), "update").otherwise("none"))
    return live.select("*", touched.alias("touched"), repaired.alias("repaired")).select(
        "order_id", "touched", action.alias("action"), "repaired")


def payload_text(base: DataFrame) -> Column:
    """The values of a copied order as the change stream writes them: times to the second."""
    def text(name: str, kind: str) -> Column:
        column = F.col(name)
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss") if kind == "timestamp_ntz" else column.cast("string")

    return F.create_map(*[part for name, kind in cdc.ORDER_IMAGE if name in base.columns
                          for part in (F.lit(name), text(name, kind))])


def change_chain_audit(base: DataFrame, messages: DataFrame) -> DataFrame:
    """Changes that don't fit the state in which the order was just before: signs that a change
    was lost or put in the wrong order.

    ``already_live``: an insert of an order that exists; ``not_live``: an update or delete of one
    that doesn't; ``old_value_differs``: an update whose old values are others than the order
    had, with the names of these ``columns``. The state is the previous change's image, or the
    copied row for the first change (not checked if it was committed before the copy).
    """
    copies = cdc.change_copies(messages, [F.col("image"), F.get("old", F.col("row_index")).alias("old")])
    changes = keep_first(copies, cdc.CHANGE_KEY, [F.col(name).asc_nulls_last() for name in cdc.ARRIVAL]).where(
        F.col("order_id").isNotNull())
    events = changes.select("order_id", *cdc.CHANGE_KEY, "site", "op", "commit_ts", "image", "old", *cdc.ARRIVAL,
                            F.lit(1).alias("_src")).unionByName(
        base.select("order_id", F.lit("B").alias("op"), F.lit(0).alias("_src"), payload_text(base).alias("image"),
                    F.col("copied_at")), allowMissingColumns=True)
    by_order = Window.partitionBy("order_id").orderBy(*cdc.event_order(descending=False))
    before = F.lag(F.struct("op", "image", "commit_ts", "copied_at")).over(by_order)
    known = events.withColumn("before", before).where(F.col("op") != "B")
    exists = F.coalesce(F.col("before.op") != "D", F.lit(False))
    wrong = F.array_sort(F.map_keys(F.map_filter("old", lambda name, value: ~value.eqNullSafe(
        F.try_element_at(F.col("before.image"), name)))))
    columns = F.when(exists & (F.col("op") == "U"), wrong)
    kind = (F.when((F.col("op") == "I") & exists, "already_live").when((F.col("op") != "I") & ~exists, "not_live")
            .when(F.size(columns) > 0, "old_value_differs"))
    unchecked = F.coalesce((F.col("before.op") == "B") & (F.col("commit_ts") <= F.col("before.copied_at")), F.lit(False))
    return known.where(~unchecked).withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        *cdc.CHANGE_KEY, "order_id", "kind",
        F.when(F.col("kind") == "old_value_differs", columns).otherwise(F.array().cast("array<string>")).alias("columns"),
        F.col("before.commit_ts").alias("prev_commit_ts"), "commit_ts")
