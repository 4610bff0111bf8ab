"""CPU fault alerts from samples that arrive in any order.

The state of an instance is its samples by day, each day with the run of breaches that was still
open at its end. A late sample changes its own day only. Later days are looked at again only as
long as the open run that they started from has changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetflow.functions.timecols import epoch_micros, micros_to_ntz
from fleetflow.session import ship_package
from fleetflow.sources.tables import SCHEMAS
from fleetflow.streaming.running import follow_updates, read_stream

DAY = 86_400_000_000  # microseconds
ALERT = ("instance_id bigint, fired_at bigint, resolved_at bigint, n_breaches bigint, "
         "peak_cpu double, withdrawn boolean")


class Run(NamedTuple):
    """Breaches in a row so far; ``fired_at`` is None until there are enough for an alert."""

    n: int = 0
    fired_at: int | None = None
    peak: float = 0.0


class Alert(NamedTuple):
    resolved_at: int | None
    n_breaches: int
    peak_cpu: float


def alerts_of_day(times: list[int], cpu: list[float], run: Run, threshold: float,
                  needed: int) -> tuple[dict[int, Alert], Run]:
    """Alerts that fire or resolve on a day that starts within ``run``, by the time they fired,
    and the run at its end."""
    found = {}
    for time, value in zip(times, cpu, strict=True):
        if value > threshold:
            n = run.n + 1
            run = Run(n, time if n == needed else run.fired_at, max(run.peak, value) if run.n else value)
        else:
            if run.fired_at is not None:
                found[run.fired_at] = Alert(time, run.n, run.peak)
            run = Run()
    if run.fired_at is not None:
        found[run.fired_at] = Alert(None, run.n, run.peak)
    return found, run


class FaultAlerts(StatefulProcessor):
    def __init__(self, threshold: float, needed: int):
        self.threshold, self.needed = threshold, needed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day bigint", (
            "times array<bigint>, cpu array<double>, fired array<bigint>, "
            "n bigint, open_alert bigint, peak double"))
        self.known = handle.getValueState("known", "days array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        samples = pd.concat(rows)
        new = {int(day): part.groupby("at")["cpu"].max() for day, part in samples.groupby(samples["at"] // DAY)}
        known = list(self.known.get()[0]) if self.known.exists() else []
        days = sorted({*known, *new})
        if len(days) > len(known):
            self.known.update((days,))
        alerts: dict[int, Alert | None] = {}
        before = was = Run()  # the run in which a day starts, now and until this batch
        changed = False
        for place, day in enumerate(days):
            if not changed and day not in new:
                continue
            if not changed and place:
                before = was = Run(*self.days.getValue((days[place - 1],))[3:])
            times, cpu, fired = [], [], []
            if day in known:
                times, cpu, fired, *end = self.days.getValue((day,))
                was = Run(*end)
            if day in new:
                series = pd.Series(list(cpu), index=list(times), dtype=float)
                series = pd.concat([series, new[day]]).groupby(level=0).max()
                times, cpu = [int(time) for time in series.index], series.tolist()
            found, after = alerts_of_day(times, cpu, before, self.threshold, self.needed)
            changed = after != was
            firing = [time for time in found if time // DAY == day]
            alerts |= {time: None for time in fired if time not in found}
            # an open alert that later days know more about is theirs to tell
            alerts |= {time: alert for time, alert in found.items()
                       if changed or time != after.fired_at}
            self.days.updateValue((day,), (list(times), list(cpu), firing, *after))
            before = after
        if alerts:
            yield pd.DataFrame({
                "instance_id": key[0], "fired_at": list(alerts),
                **{name: pd.array([alert and getattr(alert, name) for alert in alerts.values()], kind)
                   for name, kind in [("resolved_at", "Int64"), ("n_breaches", "Int64"), ("peak_cpu", "Float64")]},
                "withdrawn": [alert is None for alert in alerts.values()]})

    def close(self) -> None:
        pass


def fault_alert_stream(spark: SparkSession, samples_dir: str, out_root: str, threshold: float = 80.0,
                       run: int = 3, files_per_batch: int = 1) -> DataFrame:
    """Fire after ``run`` CPU breaches in a row on an instance, resolve at the next sample
    without one.

    Samples take their turn by the time they were taken, whenever they arrive. Of several
    samples of one time the highest counts, and samples without a CPU value are skipped. An
    alert that a late sample moves or disproves is withdrawn.
    """
    ship_package(spark)
    samples = read_stream(spark, samples_dir, SCHEMAS["metric_samples"], files_per_batch).where(
        F.col("cpu_pct").isNotNull() & F.col("sampled_at").isNotNull())
    changes = samples.select("instance_id", epoch_micros("sampled_at").alias("at"),
                             F.col("cpu_pct").alias("cpu")).groupBy("instance_id").transformWithStateInPandas(
        FaultAlerts(threshold, run), ALERT, "Update", "None")
    alerts = follow_updates(changes, ["instance_id", "fired_at"], out_root)
    return alerts.where(~F.col("withdrawn")).select(
        "instance_id", micros_to_ntz("fired_at").alias("fired_at"),
        micros_to_ntz("resolved_at").alias("resolved_at"), "n_breaches", "peak_cpu")
