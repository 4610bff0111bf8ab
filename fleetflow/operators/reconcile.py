"""Comparing two copies of a table: chunked checksums and row-level differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.checksum import CHECKSUM_TYPE, row_hash
from fleetflow.session import materialised


def chunk_checksums(df: DataFrame, key: str, n_chunks: int, columns: list[str] | None = None) -> DataFrame:
    """Row count and checksum per key chunk (``key mod n_chunks``).

    Two copies agree on a chunk exactly when their counts and checksums agree, so only
    disagreeing chunks need a row-level diff.
    """
    hashed = df.select(F.pmod(F.col(key), F.lit(n_chunks)).cast("int").alias("chunk_no"),
                       row_hash(df, columns).alias("_h"))
    return (hashed.groupBy("chunk_no")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_h").cast(CHECKSUM_TYPE).alias("checksum")))


def table_diff(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keys only in the source ('missing'), only in the target ('extra'), or in both with
    differing values ('changed', naming the columns in ``compare`` order).

    NULL equals NULL. One full outer join on the keys.
    """
    keys = list(keys)
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_in_s"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in compare], F.lit(True).alias("_in_t"))
    joined = s.join(t, keys, "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}")), F.lit(c)) for c in compare]))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    kind = (F.when(in_s & ~in_t, F.lit("missing"))
             .when(~in_s & in_t, F.lit("extra"))
             .when(F.size(diffs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (joined.withColumn("diff_type", kind).filter(F.col("diff_type").isNotNull())
            .select(*keys, "diff_type",
                    F.when(F.col("diff_type") == "changed", diffs).otherwise(empty).alias("changed_columns")))


def diff_by_chunks(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str],
                   n_chunks: int = 65_536) -> DataFrame:
    """The result of ``table_diff`` for copies that hardly differ.

    Both copies are cut into chunks by a hash of the keys, and each chunk is reduced to a row
    count and a checksum. Only rows of chunks that disagree are joined; all others never leave
    their tasks. The list of such chunks has at most ``n_chunks`` numbers.
    """
    chunk = F.pmod(F.xxhash64(*keys), F.lit(n_chunks)).cast("int").alias("chunk_no")
    columns = [*keys, *compare]

    def sums(df: DataFrame, name: str) -> DataFrame:
        return df.select(chunk, row_hash(df, columns).alias("h")).groupBy("chunk_no").agg(
            F.struct(F.count(F.lit(1)).alias("n"), F.sum("h").cast(CHECKSUM_TYPE).alias("h")).alias(name))

    unequal = materialised(sums(source, "s").join(sums(target, "t"), "chunk_no", "full_outer").where(
        ~F.col("s").eqNullSafe(F.col("t"))).select("chunk_no"))
    left, right = (df.select(*columns, chunk).join(F.broadcast(unequal), "chunk_no", "left_semi")
                   for df in (source, target))
    return table_diff(left, right, keys, compare)
