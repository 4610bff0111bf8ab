"""Incidents from error events that arrive in any order.

The state of an instance is its events by time bucket, as wide as the longest quiet time within
an incident. An incident is then a run of neighbouring buckets. A late event changes one bucket,
and only the incident around it is put together again, which may be two that it joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetflow.functions.timecols import epoch_micros, micros_to_ntz
from fleetflow.session import ship_package
from fleetflow.streaming.running import follow_updates, read_stream

EVENT_SCHEMA = ("instance_id bigint, file_name string, line_no bigint, ts timestamp_ntz, "
                "thread_id bigint, severity string, code string, subsystem string, message string")
INCIDENT = ("instance_id bigint, start_ts bigint, end_ts bigint, n_events bigint, "
            "codes array<string>, withdrawn boolean")


class Incidents(StatefulProcessor):
    """``buckets``: first and last event, number of events, codes, and the start of the incident
    that was last reported from this bucket (NULL if none starts here). ``seen``: the lines
    whose event was counted."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.buckets = handle.getMapState("buckets", "bucket bigint", (
            "first bigint, last bigint, n bigint, codes array<string>, reported bigint"))
        self.seen = handle.getMapState("seen", "file_name string, line_no bigint", "at bigint")

    def add(self, bucket: int, at: int, code: str | None) -> None:
        first, last, n, codes, reported = (self.buckets.getValue((bucket,))
                                           if self.buckets.containsKey((bucket,)) else (at, at, 0, [], None))
        known = sorted({*codes} | ({code} if code is not None else set()))
        self.buckets.updateValue((bucket,), (min(first, at), max(last, at), n + 1, known, reported))

    def around(self, bucket: int) -> dict[int, tuple]:
        """The buckets of the incident that this one is part of, in order."""
        found = {bucket: self.buckets.getValue((bucket,))}
        for step in (-1, 1):
            at = bucket
            while self.buckets.containsKey((at + step,)):
                here, there = found[at], self.buckets.getValue((at + step,))
                quiet = here[0] - there[1] if step < 0 else there[0] - here[1]
                if quiet > self.gap:
                    break
                at += step
                found[at] = there
        return dict(sorted(found.items()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        touched = set()
        for part in rows:
            for file, line, at, code in zip(part["file_name"], part["line_no"], part["at"], part["code"], strict=True):
                if not self.seen.containsKey((file, int(line))):
                    self.seen.updateValue((file, int(line)), (int(at),))
                    touched.add(int(at) // self.gap)
                    self.add(int(at) // self.gap, int(at), code)
        changes: dict[int, tuple | None] = {}
        while touched:
            incident = self.around(min(touched))
            touched -= incident.keys()
            start = next(iter(incident.values()))[0]
            for bucket, (first, last, n, codes, reported) in incident.items():
                if reported is not None and reported != start:
                    changes.setdefault(reported, None)
                mine = start if first == start else None
                if reported != mine:
                    self.buckets.updateValue((bucket,), (first, last, n, codes, mine))
            parts = list(incident.values())
            changes[start] = (parts[-1][1], sum(part[2] for part in parts),
                              sorted({code for part in parts for code in part[3]}))
        if changes:
            ends, counts, codes = zip(*[change or (None, None, None) for change in changes.values()], strict=True)
            yield pd.DataFrame({
                "instance_id": key[0], "start_ts": list(changes), "end_ts": pd.array(ends, "Int64"),
                "n_events": pd.array(counts, "Int64"), "codes": codes,
                "withdrawn": [change is None for change in changes.values()]})

    def close(self) -> None:
        pass


def error_incidents_stream(spark: SparkSession, events_dir: str, out_root: str, gap_minutes: int = 10,
                           files_per_batch: int = 1) -> DataFrame:
    """Group an instance's ERROR events into incidents: each event comes at most
    ``gap_minutes`` after the one before.

    Events may arrive in any order and more than once. An incident that a late event extends or
    joins to another is reported anew, and the one that it took in is withdrawn.
    """
    ship_package(spark)
    errors = read_stream(spark, events_dir, EVENT_SCHEMA, files_per_batch).where(
        (F.col("severity") == "ERROR") & F.col("ts").isNotNull())
    changes = errors.select("instance_id", "file_name", "line_no", epoch_micros("ts").alias("at"), "code"
                            ).groupBy("instance_id").transformWithStateInPandas(
        Incidents(gap_minutes * 60_000_000), INCIDENT, "Update", "None")
    incidents = follow_updates(changes, ["instance_id", "start_ts"], out_root)
    return incidents.where(~F.col("withdrawn")).select(
        "instance_id", micros_to_ntz("start_ts").alias("start_ts"),
        micros_to_ntz("end_ts").alias("end_ts"), "n_events", "codes")
