"""Fleet monitoring: metric samples, configuration listings and inventory.

Metric samples are keyed by (instance, sample time). Copies of a sample count once; when
copies differ, each gauge takes its maximum. Per-instance series are bounded by the
observed window and the sampling cadence, not by fleet size, so per-instance windows stay
small as the fleet grows; the as-of join with slow statements is an equi-join on
(instance, time bucket) and never a per-instance sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.texts import stripped
from fleetflow.functions.ranks import exact_percentiles, keep_first
from fleetflow.functions.timecols import bucket_start, epoch_micros, micros_between, ntz_literal

GAUGES = ["cpu_pct", "io_util_pct", "mem_used_pct", "disk_used_bytes", "net_bytes_total",
          "threads_running", "connections"]
PERCENT_GAUGES = ["cpu_pct", "io_util_pct", "mem_used_pct"]


def distinct_samples(samples: DataFrame, gauges: list[str] = GAUGES) -> DataFrame:
    """One row per (instance, sampled_at); each gauge is the maximum over copies."""
    return (samples.groupBy("instance_id", "sampled_at")
            .agg(*[F.max(g).alias(g) for g in gauges]))


def hourly_rollup(samples: DataFrame, start: str, end: str) -> DataFrame:
    """Hourly gauge statistics per instance over [start, end), empty hours included.

    The hour grid is generated per instance with ``sequence`` (no join against a hour
    table), then the hourly aggregates are joined on (instance, hour).
    """
    inside = distinct_samples(samples, PERCENT_GAUGES).filter(
        (F.col("sampled_at") >= ntz_literal(start)) & (F.col("sampled_at") < ntz_literal(end)))
    hourly = inside.withColumn("hour_start", bucket_start("sampled_at", 60))
    stats = exact_percentiles(
        hourly, ["instance_id", "hour_start"], "cpu_pct", {"p95_cpu": 0.95},
        other_aggs=[F.count(F.lit(1)).alias("n_samples"), F.avg("cpu_pct").alias("avg_cpu"),
                    F.max("cpu_pct").alias("max_cpu"),
                    F.avg("io_util_pct").alias("avg_io"), F.max("mem_used_pct").alias("max_mem")])
    hours = F.sequence(ntz_literal(start), F.timestamp_add("HOUR", F.lit(-1), ntz_literal(end)),
                       F.expr("INTERVAL 1 HOUR"))
    grid = (samples.select("instance_id").distinct()
            .select("instance_id", F.explode(hours).alias("hour_start")))
    return (grid.join(stats, ["instance_id", "hour_start"], "left")
            .select("instance_id", "hour_start",
                    F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
                    "avg_cpu", "max_cpu", "p95_cpu", "avg_io", "max_mem"))


def counter_rate(samples: DataFrame, counter: str = "net_bytes_total") -> DataFrame:
    """Per-second rate between consecutive samples; a drop is a restart from zero.

    The series is cut into (instance, day) partitions so one busy instance is spread over
    its days. Inside a day the predecessor is a ``lag``; the first sample of a day takes the
    last sample of the instance's previous day with data, carried through a small
    per-day table.
    """
    series = distinct_samples(samples, [counter]).withColumn("_day", F.to_date("sampled_at"))
    day_key = ["instance_id", "_day"]
    w = Window.partitionBy(*day_key).orderBy("sampled_at")
    in_day = series.select(*day_key, "sampled_at", F.col(counter).alias("_v"),
                           F.lag(counter).over(w).alias("_pv"), F.lag("sampled_at").over(w).alias("_pt"))
    day_last = series.groupBy(*day_key).agg(
        F.max_by(F.struct(F.col("sampled_at").alias("t"), F.col(counter).alias("v")), "sampled_at").alias("_last"))
    days = Window.partitionBy("instance_id").orderBy("_day")
    carry = day_last.select(*day_key, F.lag("_last").over(days).alias("_prev_day"))
    joined = in_day.join(carry, day_key, "left")
    with_prev = joined.select(
        "instance_id", "sampled_at", "_v",
        F.when(F.col("_pt").isNull(), F.col("_prev_day.v")).otherwise(F.col("_pv")).alias("_pv"),
        F.coalesce(F.col("_pt"), F.col("_prev_day.t")).alias("_pt"))
    reset = F.col("_v") < F.col("_pv")
    delta = F.when(reset, F.col("_v")).otherwise(F.col("_v") - F.col("_pv"))
    seconds = micros_between("sampled_at", "_pt") / F.lit(1_000_000.0)
    return (with_prev.filter(F.col("_pt").isNotNull())
            .select("instance_id", "sampled_at", seconds.alias("seconds"),
                    delta.cast("bigint").alias("delta_bytes"),
                    F.try_divide(delta.cast("double"), seconds).alias("bytes_per_s"),
                    reset.alias("reset")))


def capacity_forecast(samples: DataFrame, instances: DataFrame, origin: str) -> DataFrame:
    """Least-squares disk growth per instance and days until the disk is full."""
    disk = (samples.filter(F.col("disk_used_bytes").isNotNull())
            .groupBy("instance_id", "sampled_at").agg(F.max("disk_used_bytes").alias("used")))
    x = micros_between("sampled_at", ntz_literal(origin)) / F.lit(86_400_000_000.0)
    fit = (disk.withColumn("x", x)
           .groupBy("instance_id")
           .agg(F.count(F.lit(1)).alias("n_samples"),
                F.regr_slope(F.col("used").cast("double"), F.col("x")).alias("slope_bytes_per_day"),
                F.max_by("used", "sampled_at").alias("last_used_bytes"))
           .filter(F.col("n_samples") >= 2))
    cap = instances.select("instance_id", F.col("disk_capacity_bytes").alias("capacity_bytes"))
    out = fit.join(cap, "instance_id", "left")
    growing = (F.col("slope_bytes_per_day") > 0) & F.col("capacity_bytes").isNotNull()
    days = (F.col("capacity_bytes") - F.col("last_used_bytes")) / F.col("slope_bytes_per_day")
    return out.select("instance_id", "n_samples", "slope_bytes_per_day", "last_used_bytes",
                      "capacity_bytes", F.when(growing, days).alias("days_to_full"))


# Inspection rules: id, gauge, threshold (breach when above), severity.
INSPECTION_RULES = [
    ("cpu_high", "cpu_pct", 80.0, "critical"),
    ("io_high", "io_util_pct", 70.0, "warning"),
    ("mem_high", "mem_used_pct", 90.0, "critical"),
    ("threads_high", "threads_running", 30.0, "warning"),
]
STALE_RULE = ("no_recent_sample", "critical")


def fleet_inspection(samples: DataFrame, instances: DataFrame, fresh_after: str) -> DataFrame:
    """Check each in-service instance's latest sample against the rule table."""
    latest = keep_first(distinct_samples(samples), ["instance_id"], [F.col("sampled_at").desc()])
    in_service = instances.filter(F.col("decommissioned_at").isNull()).select("instance_id")
    joined = in_service.join(latest, "instance_id", "left")
    checks = [F.struct(F.lit(rule).alias("rule_id"), F.lit(sev).alias("severity"),
                       F.col(gauge).cast("double").alias("observed"),
                       F.coalesce(F.col(gauge) > limit, F.lit(False)).alias("breached"))
              for rule, gauge, limit, sev in INSPECTION_RULES]
    stale = F.col("sampled_at").isNull() | (F.col("sampled_at") < ntz_literal(fresh_after))
    checks.append(F.struct(F.lit(STALE_RULE[0]).alias("rule_id"), F.lit(STALE_RULE[1]).alias("severity"),
                           F.lit(None).cast("double").alias("observed"), stale.alias("breached")))
    exploded = joined.select("instance_id", "sampled_at", F.explode(F.array(*checks)).alias("c"))
    return (exploded.filter(F.col("c.breached"))
            .select("instance_id", "c.rule_id", "c.severity", "c.observed", "sampled_at"))


def normalised_settings(settings: DataFrame) -> DataFrame:
    """Settings with lower-case names and a comparison form of the value (trimmed,
    lower-cased); one row per (instance, collection, name)."""
    named = settings.withColumn("param", F.lower(F.col("param_name")))
    one = keep_first(named, ["instance_id", "collected_at", "param"],
                     [F.col("param_name").asc(), F.col("param_value").asc_nulls_last()])
    return one.withColumn("norm_value", F.lower(stripped("param_value")))


def setting_changes(settings: DataFrame) -> DataFrame:
    """Collections whose value of a setting differs from the previous collection's."""
    norm = normalised_settings(settings)
    w = Window.partitionBy("instance_id", "param").orderBy("collected_at")
    with_prev = norm.select("instance_id", "param", "collected_at", "param_value", "norm_value",
                            F.lag("collected_at").over(w).alias("prev_at"),
                            F.lag("param_value").over(w).alias("old_value"),
                            F.lag("norm_value").over(w).alias("prev_norm"))
    changed = with_prev.filter(F.col("prev_at").isNotNull()
                               & ~F.col("norm_value").eqNullSafe(F.col("prev_norm")))
    return changed.select("instance_id", F.col("param").alias("param_name"), "prev_at",
                          F.col("collected_at").alias("changed_at"), "old_value",
                          F.col("param_value").alias("new_value"))


def config_drift(settings: DataFrame, instances: DataFrame, skip: tuple[str, ...] = ("read_only",)) -> DataFrame:
    """Settings missing on an instance or differing from its cluster's majority value."""
    norm = normalised_settings(settings)
    last = F.max("collected_at").over(Window.partitionBy("instance_id"))
    latest = norm.withColumn("_last", last).filter(F.col("collected_at") == F.col("_last"))
    cluster = instances.select("instance_id", F.lower(stripped("cluster_name")).alias("cluster"))
    members = latest.select("instance_id").distinct().join(cluster, "instance_id")
    held = (latest.filter(~F.col("param").isin(*skip) & F.col("norm_value").isNotNull())
            .join(cluster, "instance_id")
            .select("cluster", "instance_id", "param", "norm_value"))
    votes = held.groupBy("cluster", "param", "norm_value").agg(F.count(F.lit(1)).alias("n_agree"))
    majority = keep_first(votes, ["cluster", "param"],
                          [F.col("n_agree").desc(), F.col("norm_value").asc()]).select(
        "cluster", "param", F.col("norm_value").alias("majority_value"), "n_agree")
    differs = (held.join(majority, ["cluster", "param"])
               .filter(F.col("norm_value") != F.col("majority_value"))
               .select("cluster", "instance_id", "param", F.lit("differs").alias("kind"),
                       F.col("norm_value").alias("value"), "majority_value", "n_agree"))
    missing = (majority.join(members, "cluster")
               .join(held.select("instance_id", "param"), ["instance_id", "param"], "left_anti")
               .select("cluster", "instance_id", "param", F.lit("missing").alias("kind"),
                       F.lit(None).cast("string").alias("value"), "majority_value", "n_agree"))
    return (differs.unionByName(missing)
            .withColumnRenamed("param", "param_name")
            .select("cluster", "instance_id", "param_name", "kind", "value", "majority_value", "n_agree"))


def cpu_moving_average(samples: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Trailing moving average and maximum of CPU over (t - window, t] at every sample.

    Windows run per (instance, day) so a busy instance spreads over its days; samples in
    the last ``window`` of a day are also copied into the next day's partition (flagged),
    so the first samples of a day see their full trailing window. Copies are dropped from
    the output.
    """
    span = window_minutes * 60 * 1_000_000
    series = distinct_samples(samples, ["cpu_pct"]).withColumn("_day", F.to_date("sampled_at"))
    next_day_start = F.date_add("_day", 1).cast("timestamp_ntz")
    copies = (series.filter(F.col("sampled_at") > F.timestamp_add("MINUTE", F.lit(-window_minutes), next_day_start))
              .withColumn("_day", F.date_add("_day", 1)).withColumn("_copy", F.lit(True)))
    rows = series.withColumn("_copy", F.lit(False)).unionByName(copies)
    rows = rows.withColumn("_us", epoch_micros("sampled_at"))
    w = Window.partitionBy("instance_id", "_day").orderBy("_us").rangeBetween(-(span - 1), 0)
    windowed = rows.select("instance_id", "sampled_at", "cpu_pct", "_copy",
                           F.avg("cpu_pct").over(w).alias("avg_cpu_1h"),
                           F.max("cpu_pct").over(w).alias("max_cpu_1h"),
                           F.count(F.lit(1)).over(w).alias("n_in_window"))
    return windowed.filter(~F.col("_copy")).drop("_copy")


def cpu_day_over_day(samples: DataFrame) -> DataFrame:
    """Daily mean CPU per instance against the previous calendar day."""
    daily = (distinct_samples(samples, ["cpu_pct"]).filter(F.col("cpu_pct").isNotNull())
             .groupBy("instance_id", F.to_date("sampled_at").alias("day"))
             .agg(F.avg("cpu_pct").alias("avg_cpu")))
    w = Window.partitionBy("instance_id").orderBy("day")
    prev = F.when(F.lag("day").over(w) == F.date_sub("day", 1), F.lag("avg_cpu").over(w))
    return (daily.withColumn("prev_avg_cpu", prev)
            .withColumn("change", F.col("avg_cpu") - F.col("prev_avg_cpu")))


def bottleneck_attribution(records: DataFrame, samples: DataFrame, tolerance_minutes: int = 10) -> DataFrame:
    """Label each slow statement by the highest gauge of the latest sample at or before it.

    As-of join without a per-instance sort: samples are keyed by (instance, bucket of
    ``tolerance`` minutes); each statement looks up its own bucket and the one before,
    which together hold every sample within the tolerance. Each statement meets only the
    few samples of two buckets, so a busy instance spreads over all of its buckets.
    """
    width = tolerance_minutes
    gauges = distinct_samples(samples, PERCENT_GAUGES).withColumn(
        "bucket", bucket_start("sampled_at", width))
    key = ["instance_id", "file_name", "start_line"]
    probes = records.select(*key, "ts").withColumn(
        "bucket", F.explode(F.array(bucket_start("ts", width),
                                    F.timestamp_add("MINUTE", F.lit(-width), bucket_start("ts", width)))))
    within = ((F.col("sampled_at") <= F.col("ts"))
              & (F.col("sampled_at") >= F.timestamp_add("MINUTE", F.lit(-width), F.col("ts"))))
    candidates = probes.join(gauges, ["instance_id", "bucket"]).filter(within)
    chosen = keep_first(candidates, key, [F.col("sampled_at").desc()])
    labelled = records.select(*key, "ts").join(
        chosen.select(*key, "sampled_at", *PERCENT_GAUGES), key, "left")
    top = F.greatest(*[F.col(g) for g in PERCENT_GAUGES])
    label = (F.when(F.col("cpu_pct") == top, F.lit("cpu"))
              .when(F.col("io_util_pct") == top, F.lit("io"))
              .when(F.col("mem_used_pct") == top, F.lit("memory"))
              .otherwise(F.lit("unknown")))
    return labelled.select(*key, "ts", F.col("sampled_at").alias("sample_at"), label.alias("label"))


def clean_metric_load(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct samples split into accepted rows and rejected rows with a reason."""
    distinct = samples.distinct()
    out_of_range = [F.col(g).isNotNull() & ((F.col(g) < 0) | (F.col(g) > 100)) for g in PERCENT_GAUGES]
    reason = (F.when(F.greatest(*out_of_range), F.lit("percentage outside [0, 100]"))
               .when(F.coalesce(F.col("disk_used_bytes") < 0, F.lit(False)), F.lit("negative disk bytes"))
               .when(F.coalesce(F.col("net_bytes_total") < 0, F.lit(False)), F.lit("negative network bytes"))
               .when(F.coalesce(F.col("received_at") < F.col("sampled_at"), F.lit(False)),
                     F.lit("received before sampled")))
    tagged = distinct.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return accepted, rejected


def cluster_key(col: str = "cluster_name") -> Column:
    return F.lower(stripped(col))


def instance_name_parts(instances: DataFrame) -> DataFrame:
    """Normalised inventory text: cluster key, service, member letter, short host, endpoint."""
    ck = cluster_key()
    host_short = F.lower(F.substring_index(F.col("host"), ".", 1))
    return instances.select(
        "instance_id", ck.alias("cluster_key"),
        F.substring_index(ck, "-", 1).alias("service"),
        F.substring_index(F.col("instance_name"), "-", -1).alias("member"),
        host_short.alias("host_short"),
        F.concat(host_short, F.lit(":"), F.col("port").cast("string")).alias("endpoint"))


def cpu_fault_alerts(samples: DataFrame, threshold: float = 80.0, run: int = 3) -> DataFrame:
    """Alerts after ``run`` consecutive CPU breaches, resolved at the first non-breach.

    Samples are de-duplicated (CPU maxed), NULL CPU samples skipped, and taken in
    sampled_at order per instance. A run of breaches is numbered by the count of
    non-breaches before it (gaps and islands). That running count is computed per
    (instance, day) and offset by the counts of the instance's earlier days (a small
    per-day table), so a busy instance spreads over its days and a run may cross
    midnight. The non-breach that ends run r is the one that starts number r + 1.
    """
    series = (distinct_samples(samples, ["cpu_pct"]).filter(F.col("cpu_pct").isNotNull())
              .withColumn("_day", F.to_date("sampled_at"))
              .withColumn("_breach", F.col("cpu_pct") > threshold))
    day_key = ["instance_id", "_day"]
    in_day = Window.partitionBy(*day_key).orderBy("sampled_at").rowsBetween(Window.unboundedPreceding, 0)
    local = series.withColumn("_local", F.sum(F.when(F.col("_breach"), 0).otherwise(1)).over(in_day))
    per_day = series.groupBy(*day_key).agg(F.count_if(~F.col("_breach")).alias("_ok"))
    earlier = Window.partitionBy("instance_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*day_key, F.coalesce(F.sum("_ok").over(earlier), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, day_key).withColumn("_run", F.col("_local") + F.col("_offset"))
    runs = (numbered.filter("_breach")
            .groupBy("instance_id", "_run")
            .agg(F.count(F.lit(1)).alias("n_breaches"), F.max("cpu_pct").alias("peak_cpu"),
                 F.sort_array(F.collect_list("sampled_at")).alias("_times")))
    ends = (numbered.filter(~F.col("_breach"))
            .select("instance_id", (F.col("_run") - 1).alias("_run"), F.col("sampled_at").alias("resolved_at")))
    return (runs.filter(F.col("n_breaches") >= run)
            .join(ends, ["instance_id", "_run"], "left")
            .select("instance_id", F.try_element_at("_times", F.lit(run)).alias("fired_at"), "resolved_at",
                    "n_breaches", "peak_cpu"))


def hourly_stats(samples: DataFrame) -> DataFrame:
    """Hourly sample count and gauge statistics for hours that have samples."""
    hourly = distinct_samples(samples, PERCENT_GAUGES).withColumn(
        "hour_start", bucket_start("sampled_at", 60))
    return (hourly.groupBy("instance_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("n_samples"), F.avg("cpu_pct").alias("avg_cpu"),
                 F.max("cpu_pct").alias("max_cpu"), F.avg("io_util_pct").alias("avg_io"),
                 F.max("mem_used_pct").alias("max_mem")))
