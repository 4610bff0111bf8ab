"""Loads of text exports into tables with other column names and types.

The mapping is declared, one entry per target column. A value is loaded only if the target can
hold it as it is: nothing is cut, rounded or turned into NULL. Rows with a value that doesn't fit
are set aside whole, with each such column and the reason.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.sources.sinks import write_table

INTEGER = r"^[+-]?[0-9]+$"
DAY_OR_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


class Target(NamedTuple):
    """A target column: its ``source`` column, Spark type, a function that tidies the text
    first, and the most bytes that a text may take in UTF-8."""

    name: str
    source: str
    type: str = "string"
    tidy: Callable[[Column], Column] = lambda text: text
    max_bytes: int | None = None


def exact_value(text: Column, kind: str) -> Column:
    """The text as a value of the type, NULL unless the type holds it exactly. A date takes the
    day of a time; a number may have zeros beyond the type's scale."""
    if kind == "string":
        return text
    if kind in ("tinyint", "smallint", "int", "bigint"):
        form, value = INTEGER, text
    elif kind == "date":
        form, value = DAY_OR_TIME, text.try_cast("timestamp_ntz")
    elif kind == "timestamp_ntz":
        form, value = DAY_OR_TIME, text
    elif scale := re.fullmatch(r"decimal\(\d+,\s*(\d+)\)", kind):
        form, value = rf"^[+-]?[0-9]+(\.[0-9]{{0,{scale[1]}}}0*)?$", text
    else:
        raise ValueError(f"no exact conversion from text to {kind}")
    return F.when(text.rlike(form), value).try_cast(kind)


def mapped(rows: DataFrame, mapping: Sequence[Target]) -> DataFrame:
    """The target columns, and ``rejects``: (column, reason) for each value that doesn't fit."""
    values, rejects = [], []
    for target in mapping:
        text = target.tidy(F.col(target.source))
        value = exact_value(text, target.type)
        values.append(value.alias(target.name))
        reason = F.when(text.isNotNull() & value.isNull(), F.lit(f"not a {target.type}"))
        if target.max_bytes is not None:
            reason = reason.when(F.octet_length(text) > target.max_bytes,
                                 F.lit(f"longer than {target.max_bytes} bytes"))
        rejects.append(F.when(reason.isNotNull(), F.struct(
            F.lit(target.name).alias("column"), reason.alias("reason"))))
    return rows.select("*", F.struct(*values).alias("_target"),
                       F.array_compact(F.array(*rejects)).alias("rejects"))


def load_mapped(rows: DataFrame, mapping: Sequence[Target], target: str, quarantine: str,
                max_reject_ratio: float) -> DataFrame:
    """Write the rows that fit at ``target`` and return that table.

    Rows that don't fit go to ``quarantine`` as they came, with ``rejects``. If they are more
    than ``max_reject_ratio`` of all rows, the load is refused: nothing is written at
    ``target``, and the returned table is empty.
    """
    checked = mapped(rows, mapping)
    fits = F.size("rejects") == 0
    rejected = write_table(checked.where(~fits).drop("_target"), quarantine)
    accepted = checked.where(fits).select("_target.*")
    if rejected.count() > max_reject_ratio * rows.count():
        return rows.sparkSession.createDataFrame([], accepted.schema)
    return write_table(accepted, target)
