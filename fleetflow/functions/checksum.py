"""Order-independent table checksums that can be compared across copies and engines.

Each row becomes a canonical text: every field is 'N' when NULL, else its character
length, ':' and its text; fields are joined by '|'. Length-prefixing keeps ('ab', 'c')
apart from ('a', 'bc'), and 'N' keeps NULL apart from the text 'N'. Numbers are plain
decimals, decimals keep their scale, times are 'yyyy-MM-dd HH:mm:ss.SSSSSS'.

A row's hash is the first 15 hex digits of the MD5 of that text, as an integer, and a
table's checksum is the exact (DECIMAL) sum of its row hashes. A sum, unlike XOR, does
not cancel repeated rows, and it is a mergeable aggregate: per-partition sums combine
without any ordering or shuffle of whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKSUM_TYPE = "decimal(38,0)"


def field_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.when(col.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text))


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    return F.concat_ws("|", *[field_text(df, c) for c in (columns or df.columns)])


def row_hash(df: DataFrame, columns: list[str] | None = None) -> Column:
    """First 15 hex digits of the row text's MD5, as an exact integer."""
    digest = F.md5(F.encode(row_text(df, columns), "UTF-8"))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast(CHECKSUM_TYPE)


def table_checksum(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``n_rows`` and ``checksum`` (sum of row hashes) of the whole table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.coalesce(F.sum(row_hash(df, columns)), F.lit(0)).cast(CHECKSUM_TYPE).alias("checksum"))
