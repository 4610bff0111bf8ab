"""Tab-separated text dumps, as database tools export and import them.

One line per row. A tab, line break or backslash in a value is written as ``\\t``, ``\\n`` or
``\\\\``, and NULL as ``\\N``, so every text survives, NULL differs from empty text, and a file
can be cut at any line: many tasks read one large file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = r"\N"


def _swap(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def write_dump(df: DataFrame, path: str) -> None:
    """Write all columns of ``df`` as text."""
    def field(name: str) -> Column:
        text = _swap(F.col(f"`{name}`").cast("string"), "\\", "\\\\")
        return F.coalesce(_swap(_swap(text, "\t", r"\t"), "\n", r"\n"), F.lit(NULL))

    df.select(F.concat_ws("\t", *[field(name) for name in df.columns])).write.text(path, lineSep="\n")


def read_dump(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a dump; every column is text. A line with too few fields has NULL in the others."""
    def value(field: Column) -> Column:
        # cut at escaped backslashes first: what follows one is no escape
        parts = F.transform(F.split(field, r"\\\\"), lambda part: _swap(
            _swap(part, r"\t", "\t"), r"\n", "\n"))
        return F.when(field != NULL, F.array_join(parts, "\\"))

    fields = F.split("value", "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        *[value(F.get(fields, F.lit(i))).alias(name) for i, name in enumerate(columns)])
