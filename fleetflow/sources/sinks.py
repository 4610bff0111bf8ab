"""Writing job results: plain tables, partition-replacing syncs and read-back.

Results are written as Parquet to a folder the job owns. Reading the written table back
gives the caller a DataFrame whose lineage starts at durable storage, so a lost executor
never forces the whole job to be recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a table written from ``df`` with ``df``'s schema and column order."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def partition_sync(df: DataFrame, target: str, partition_cols: Sequence[str]) -> DataFrame:
    """Replace only the partitions present in ``df`` in the partitioned table ``target``.

    Partitions absent from ``df`` keep their rows. Running the same input twice leaves
    the same table (dynamic partition overwrite is idempotent per partition).
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(target))
    return read_back(df, target)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
               batch_size: int = 10_000, n_connections: int | None = None) -> None:
    """Write ``df`` into a database table over JDBC, one connection per partition.

    ``n_connections`` caps the writers (by coalescing partitions) so a large DataFrame
    does not open more connections than the database accepts.
    """
    out = df.coalesce(n_connections) if n_connections else df
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode=mode, properties=props)
