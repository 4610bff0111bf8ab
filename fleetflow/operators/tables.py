"""Table changes (insert, update, delete, schema migration) as pure DataFrame functions.

Each function returns a new DataFrame and never modifies its input; persisting the result
is the caller's choice. They follow SQL semantics: an update's assignments all see the old
row, and a delete keeps rows whose condition is unknown (NULL).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyConflict(ValueError):
    """Raised by ``insert_rows(on_conflict='error')`` when a new key already exists."""


def insert_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                on_conflict: str = "error") -> DataFrame:
    """Add ``rows`` to ``target``; an existing key is an error, ignored or replaced.

    ``rows`` must hold at most one row per key. Conflicts are found with a semi/anti join
    on the keys, so the check shuffles only key columns.
    """
    keys = list(keys)
    rows = rows.select(*target.columns)
    if on_conflict == "ignore":
        return target.unionByName(rows.join(target.select(*keys), keys, "left_anti"))
    if on_conflict == "replace":
        return target.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    if on_conflict == "error":
        clash = rows.join(target.select(*keys), keys, "left_semi")
        if not clash.isEmpty():
            raise KeyConflict(f"rows to insert share keys {keys} with the target")
        return target.unionByName(rows)
    raise ValueError(f"unknown conflict policy {on_conflict!r}")


def update_rows(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows matching ``predicate`` get ``assignments``; every assignment sees the old row.

    A NULL predicate leaves the row unchanged. One projection, no shuffle.
    """
    matched = F.coalesce(predicate, F.lit(False))
    cols = []
    for name in df.columns:
        if name in assignments:
            new = assignments[name].cast(df.schema[name].dataType)
            cols.append(F.when(matched, new).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is NULL are kept."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def migrate_schema(df: DataFrame, rename: Mapping[str, str] | None = None,
                   drop: Sequence[str] = (), add: Mapping[str, str] | None = None,
                   derive: Mapping[str, tuple[Column, str]] | None = None,
                   order: Sequence[str] | None = None,
                   flag: str = "cast_failed") -> DataFrame:
    """Rewrite ``df`` to a new schema and flag rows whose conversion fails.

    ``derive`` maps a new column to ``(expression, type)``; the expression is converted
    with ``try_cast``, and a NULL result marks the row in ``flag``. ``add`` adds NULL
    columns of the given types. ``order`` fixes the output column order.
    """
    rename = dict(rename or {})
    derived = {name: expr.try_cast(dtype) for name, (expr, dtype) in (derive or {}).items()}
    out = df.select(
        *[F.col(c).alias(rename.get(c, c)) for c in df.columns if c not in drop],
        *[F.lit(None).cast(t).alias(n) for n, t in (add or {}).items()],
        *[e.alias(n) for n, e in derived.items()],
        (F.lit(False) if not derived else
         F.greatest(*[e.isNull() for e in derived.values()], F.lit(False))).alias(flag),
    )
    return out.select(*order) if order else out


def sql_query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
              args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a parameterised Spark SQL query over named DataFrames.

    Tables are referenced as ``{name}`` and parameters as ``:name``; parameters are bound
    as literals by Spark, never pasted into the text.
    """
    return spark.sql(text, args=dict(args or {}), **tables)
