"""Sharding: assign rows to database/table shards, merge shards, and size a resharding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.ranks import keep_first
from fleetflow.session import materialised


def shard_names(key: Column, n_tables: int = 64, tables_per_db: int = 8,
                db_prefix: str = "shop_", table_prefix: str = "orders_") -> tuple[Column, Column]:
    """Database and table shard names under the modulo rule."""
    table_no = F.pmod(key, F.lit(n_tables))
    db_no = F.floor(table_no / tables_per_db)
    db = F.concat(F.lit(db_prefix), F.lpad(db_no.cast("string"), 2, "0"))
    table = F.concat(F.lit(table_prefix), F.lpad(table_no.cast("string"), 4, "0"))
    return db, table


def shard_split(df: DataFrame, key: str, current_table: str) -> DataFrame:
    """Each row's target database and table shard, and whether it would move."""
    db, table = shard_names(F.col(key))
    return df.select("*", db.alias("target_db"), table.alias("target_table")).withColumn(
        "moved", ~F.col("target_table").eqNullSafe(F.col(current_table)))


def cluster_by_shard(assigned: DataFrame, key: str, n_tables: int = 64,
                     writers_per_shard: int | None = None, shard: str = "target_table") -> DataFrame:
    """Group rows by target shard before a folder-per-shard write.

    Without this, every task writes a file into every shard folder it has rows for (up to
    ``n_tables`` small files per task). Hashing on (shard, key-derived salt) gives each
    shard ``writers_per_shard`` writers (default: shuffle partitions / shards, at least
    one), so a shard is written as a few large files, and the salt spreads a large shard
    over several tasks.
    """
    spark = assigned.sparkSession
    if writers_per_shard is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        writers_per_shard = max(1, partitions // n_tables)
    salt = F.pmod(F.floor(F.col(key) / n_tables), F.lit(writers_per_shard))
    return assigned.repartition(n_tables * writers_per_shard, F.col(shard), salt)


def shard_merge_check(snapshot: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys found in more than one shard table, with the copy a merge would keep."""
    kept = keep_first(snapshot, [key], [F.col("updated_at").desc_nulls_last(),
                                        F.col("shard_table").asc_nulls_last()]).select(
        key, F.col("shard_table").alias("kept_table"))
    per_key = (snapshot.groupBy(key)
               .agg(F.count(F.lit(1)).cast("int").alias("n_copies"),
                    F.array_sort(F.collect_set("shard_table")).alias("shard_tables"))
               .filter(F.size("shard_tables") >= 2))
    _, expected = shard_names(F.col(key))
    return (per_key.join(kept, key)
            .select(key, "n_copies", "shard_tables", expected.alias("expected_table"), "kept_table",
                    F.array_contains("shard_tables", expected).alias("in_expected")))


def shard_balance(df: DataFrame, old_key: str, new_key: str, n_shards: int = 64) -> DataFrame:
    """Rows per shard under a new rule, rows that would move, and skew against the mean.

    Every shard number appears, empty ones included (the shard list is generated, not
    joined from the data).
    """
    spark = df.sparkSession
    old = F.pmod(F.col(old_key), F.lit(n_shards))
    new = F.coalesce(F.pmod(F.col(new_key), F.lit(n_shards)), F.lit(0))
    per_shard = (df.select(old.alias("_old"), new.cast("int").alias("shard_no"))
                 .groupBy("shard_no")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(~F.col("_old").eqNullSafe(F.col("shard_no"))).alias("n_moved")))
    shards = spark.range(n_shards).select(F.col("id").cast("int").alias("shard_no"))
    counted = shards.join(per_shard, "shard_no", "left").select(
        "shard_no", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_moved", F.lit(0)).cast("bigint").alias("n_moved"))
    # The total is summed over the shard rows (``n_shards`` of them).
    total = F.sum("n_rows").over(Window.partitionBy())
    return counted.select("shard_no", "n_rows", "n_moved",
                          F.try_divide(F.col("n_rows").cast("double"),
                                       total.cast("double") / F.lit(n_shards)).alias("skew"))


def expanded_shard(key: Column, old_shard: Column, n_old: int, n_new: int) -> Column:
    """The shard of a key after shards ``n_old`` to ``n_new - 1`` were added.

    Each added shard k takes its share, one key in k + 1, evenly from all shards before it, so
    keys move to added shards only and all shards end up even. A hash of key and shard decides,
    hence a key's shard follows from the key alone, and a later expansion can go on from here.
    """
    shard = old_shard.cast("int")
    for k in range(n_old, n_new):
        takes = F.pmod(F.xxhash64(key, F.lit(k)), F.lit(k + 1)) == 0
        shard = F.when(takes, F.lit(k)).otherwise(shard)
    return shard


def shard_by_range(df: DataFrame, order: Sequence[str], n_shards: int) -> DataFrame:
    """Add ``shard_no``: the table cut into ranges of ``order`` that hold equally many rows.

    ``order`` should tell all rows apart. Its first column keeps related rows together, and the
    others cut a value that has more rows than a range may hold. The rows are sorted over all
    tasks and written; a row's position is its place in its task plus the rows of earlier tasks,
    of which there is one number per task.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = materialised(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_task"), in_task.alias("_place")))
    tasks = Window.orderBy("_task")
    sizes = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_task", (F.sum("_rows").over(tasks) - F.col("_rows")).alias("_before"),
                          F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    return placed.join(before, "_task").withColumn(
        "shard_no", F.expr(f"cast((_before + _place) * {n_shards} div _all as int)")).drop("_task", "_place", "_before", "_all")


def range_borders(ranges: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows, distinct values of the first column, and first and last row of each range."""
    row = F.struct(*order)
    return ranges.groupBy("shard_no").agg(
        F.min(row).alias("first"), F.max(row).alias("last"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(order[0])).alias("n_first")).select(
        "shard_no", *[F.col(f"{end}.{name}").alias(f"{end}_{name}") for end in ("first", "last") for name in order],
        "n_rows", "n_first")
