"""Shard expansion, range shards, chunked differences and prefix counts on made-up rows."""

import random
from math import sqrt

from pyspark.sql import functions as F

from fleetflow.operators import reconcile, sharding


def test_expansion_moves_an_even_share_to_the_added_shards_only(spark):
    n = 40_000
    old = F.pmod("id", F.lit(8))
    keys = spark.range(n).select("id", old.cast("int").alias("old"),
                                 sharding.expanded_shard(F.col("id"), old, 8, 10).alias("new"))
    assert keys.where("new <> old and new < 8").isEmpty()
    sizes = {r["new"]: r["count"] for r in keys.groupBy("new").count().collect()}
    assert sizes.keys() == set(range(10))
    assert all(abs(size - n / 10) <= 5 * sqrt(n / 10) + 5 for size in sizes.values())
    # a key's shard doesn't depend on its neighbours
    few = spark.range(5, 50, 7).select("id", sharding.expanded_shard(
        F.col("id"), F.pmod("id", F.lit(8)), 8, 10).alias("again"))
    assert few.join(keys, "id").where("again <> new").isEmpty()


def test_ranges_are_even_and_cut_a_hot_value(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, 7, 7, 7, rng.randrange(20)]), i) for i in range(1003)]
    table = spark.createDataFrame(rows, "shop long, id long").repartition(5)
    cut = sharding.shard_by_range(table, ["shop", "id"], 10)
    in_order = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    assert {r.id: r.shard_no for r in cut.collect()} == {
        row[1]: place * 10 // len(rows) for place, row in enumerate(in_order)}
    borders = {r.shard_no: r for r in sharding.range_borders(cut, ["shop", "id"]).collect()}
    assert (borders[0].first_shop, borders[0].first_id) == in_order[0]
    assert (borders[9].last_shop, borders[9].last_id) == in_order[-1]
    assert sharding.shard_by_range(table.limit(0), ["shop", "id"], 10).isEmpty()


def test_chunked_difference_equals_the_full_one(spark):
    left = spark.range(500).select("id", (F.col("id") % 7).alias("a"), F.lit(None).cast("string").alias("b"))
    right = left.where("id <> 3").withColumn("b", F.when(F.col("id") == 9, "x")).union(
        spark.createDataFrame([(900, 1, None)], "id long, a long, b string"))
    found = reconcile.diff_by_chunks(left, right, ["id"], ["a", "b"], 64)
    assert sorted(tuple(r) for r in found.collect()) == [
        (3, "missing", []), (9, "changed", ["b"]), (900, "extra", [])]
    assert sorted(found.collect()) == sorted(reconcile.table_diff(left, right, ["id"], ["a", "b"]).collect())
