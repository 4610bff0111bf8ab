"""Time expressions that do not depend on the session time zone.

All fleet times are TIMESTAMP_NTZ in UTC. These helpers stay in that type, so results are
the same whatever ``spark.sql.session.timeZone`` says, and they are all built-in
expressions that run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_TEXT = "1970-01-01 00:00:00"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.lit(_EPOCH_TEXT).cast("timestamp_ntz")


def ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ constant such as ``'2026-06-08 00:00:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def millis_to_ntz(millis: Column | str) -> Column:
    """Epoch milliseconds to a UTC TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", col_of(millis), epoch())


def micros_to_ntz(micros: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", col_of(micros), epoch())


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", epoch(), col_of(ts))


def bucket_start(ts: Column | str, minutes: int) -> Column:
    """Start of the aligned ``minutes``-long interval holding ``ts``."""
    width = minutes * 60 * 1_000_000
    micros = epoch_micros(ts)
    return micros_to_ntz(F.floor(micros / F.lit(width)).cast("bigint") * F.lit(width))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return epoch_micros(later) - epoch_micros(earlier)


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, floored (may be negative)."""
    diff = micros_between(later, earlier)
    return F.floor(diff / F.lit(1000)).cast("bigint")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def add_minutes(ts: Column | str, minutes: int | Column) -> Column:
    amount = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", amount, col_of(ts))
