"""Logical backups: full snapshots, incremental change sets and verified restores.

A backup root holds one folder per version: ``v<N>/data`` (the table or its changes) and
``v<N>/manifest`` (one row: version, row count and checksum of the whole table at that
version). A restore rebuilds the latest version from the full snapshot plus increments and
refuses to write anything unless its count and checksum equal the manifest's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.checksum import table_checksum
from fleetflow.sources.sinks import read_back, write_table


class RestoreVerificationError(RuntimeError):
    """The restored table's row count or checksum differs from the recorded manifest."""


def _manifest(df: DataFrame, version: int) -> DataFrame:
    return table_checksum(df).select(F.lit(version).cast("int").alias("version"), "n_rows", "checksum")


def backup_full(df: DataFrame, root: str, version: int = 1) -> DataFrame:
    """Write ``df`` as version ``version`` and its manifest; returns the manifest.

    The manifest is computed from the files just written, so it describes exactly what the
    backup holds.
    """
    data = write_table(df, f"{root}/v{version}/data")
    return write_table(_manifest(data, version), f"{root}/v{version}/manifest")


def changes_between(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows inserted ('I'), updated ('U') or deleted ('D') from ``old`` to ``new``.

    Image columns carry the new values (all NULL for 'D'); equal rows give nothing. Rows
    are compared NULL-safely on every non-key column. One full outer join on the keys.
    """
    keys = list(keys)
    values = [c for c in new.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in values], F.lit(True).alias("_in_o"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in values], F.lit(True).alias("_in_n"))
    joined = o.join(n, keys, "full_outer")
    in_o = F.coalesce(F.col("_in_o"), F.lit(False))
    in_n = F.coalesce(F.col("_in_n"), F.lit(False))
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    change = (F.when(in_n & ~in_o, F.lit("I")).when(in_o & ~in_n, F.lit("D"))
               .when(~same, F.lit("U")))
    return (joined.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
            .select(*keys, "change_type", *[F.col(f"_n_{c}").alias(c) for c in values]))


def backup_incremental(old: DataFrame, new: DataFrame, keys: Sequence[str], root: str,
                       version: int) -> DataFrame:
    """Write the changes from ``old`` to ``new`` as version ``version`` with the manifest of
    ``new``; returns the written change rows."""
    changes = write_table(changes_between(old, new, keys), f"{root}/v{version}/data")
    write_table(_manifest(new, version), f"{root}/v{version}/manifest")
    return changes


def restore(root: str, base: DataFrame, keys: Sequence[str], versions: Sequence[int],
            target: str) -> DataFrame:
    """Rebuild the last of ``versions`` from the full snapshot ``base`` (version 1) and the
    increments, verify it against the last manifest, then write it to ``target``.

    Raises ``RestoreVerificationError`` (and writes nothing) on a count or checksum
    mismatch.
    """
    spark = base.sparkSession
    keys = list(keys)
    table = base
    for v in versions:
        inc = spark.read.parquet(f"{root}/v{v}/data")
        kept = table.join(inc.select(*keys), keys, "left_anti")
        images = inc.filter(F.col("change_type") != "D").select(*table.columns)
        table = kept.unionByName(images)
    expected = spark.read.parquet(f"{root}/v{versions[-1]}/manifest").first()
    got = table_checksum(table).first()
    if (got["n_rows"], got["checksum"]) != (expected["n_rows"], expected["checksum"]):
        raise RestoreVerificationError(
            f"restored {got['n_rows']} rows with checksum {got['checksum']}, "
            f"manifest says {expected['n_rows']} rows with checksum {expected['checksum']}")
    return write_table(table, target)


def read_backup(df_like: DataFrame, root: str, version: int) -> DataFrame:
    return read_back(df_like, f"{root}/v{version}/data")
