"""Slow-log and error-log analysis: multi-line text into typed records, then reports.

Logs arrive as one row per text line, tagged with instance, file name and line number.
A record starts at a marker line and runs to the next marker or the end of the file.

Assigning lines to records is an "as-of" problem along the line numbers of a file. A
window per file would put a whole file on one task, and one busy instance can own a large
share of all lines, so lines are cut into fixed-size chunks of line numbers instead:

1. inside each (file, chunk) a running maximum gives the last record start seen so far;
2. per chunk, the last start is aggregated (one small row per chunk), and a running
   maximum over chunks carries it into the following chunks;
3. lines whose chunk holds no earlier start take the carried value.

Records are then grouped by (file, start line) -- bounded groups of one statement each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.texts import stripped
from fleetflow.session import materialised
from fleetflow.functions.fingerprint import statement_fingerprint
from fleetflow.functions.ranks import exact_percentiles, keep_first
from fleetflow.functions.timecols import ntz_literal

FILE_KEY = ["instance_id", "file_name"]
LINE_KEY = FILE_KEY + ["line_no"]
CHUNK_LINES = 65_536
RECORD_START = "# Time: "

SLOW_RECORD_COLUMNS = ["instance_id", "file_name", "start_line", "ts", "conn_id",
                       "query_time_s", "lock_time_s", "rows_sent", "rows_examined",
                       "db_name", "sql_text", "complete"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines shipped more than once count once (copies are identical by key)."""
    return lines.dropDuplicates(LINE_KEY)


def assign_record_start(lines: DataFrame, is_start: Column, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``start_line``: the line number of the record each line belongs to.

    Lines before a file's first record get NULL. See the module notes for the chunked
    plan that keeps one large file from becoming one task. The carry between chunks is
    derived from the windowed rows themselves, so the lines are scanned and shuffled once
    and keep their (file, chunk) partitioning through the join with the small carry table.
    Repeated copies of a line are harmless here (they carry the same values).
    """
    marked = (lines.withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines))
                   .withColumn("_start", F.when(is_start, F.col("line_no"))))
    chunk_key = FILE_KEY + ["_chunk"]
    in_chunk = Window.partitionBy(*chunk_key).orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumn("_local_start", F.max("_start").over(in_chunk))
    per_chunk = local.groupBy(*chunk_key).agg(F.max("_start").alias("_chunk_last"))
    earlier = Window.partitionBy(*FILE_KEY).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_chunk.select(*chunk_key, F.max("_chunk_last").over(earlier).alias("_carried"))
    joined = local.join(carried, chunk_key, "left")
    return (joined.withColumn("start_line", F.coalesce("_local_start", "_carried"))
                  .drop("_chunk", "_start", "_local_start", "_carried"))


def _record_lines(lines: DataFrame, is_start: Column) -> DataFrame:
    """One row per record with its lines in order (``lines`` array of strings).

    Lines shipped more than once are identical (line number and text), so collecting
    the record's lines as a set drops the copies without a separate de-duplication
    shuffle over all lines.
    """
    assigned = assign_record_start(lines, is_start)
    grouped = (assigned.filter(F.col("start_line").isNotNull())
               .groupBy(*FILE_KEY, "start_line")
               .agg(F.array_sort(F.collect_set(F.struct("line_no", "line"))).alias("_l")))
    return grouped.select(*FILE_KEY, "start_line",
                          F.transform("_l", lambda x: x["line"]).alias("lines"))


def _num(text: Column, dtype: str) -> Column:
    return F.nullif(text, F.lit("")).try_cast(dtype)


def _iso_utc(text: Column) -> Column:
    """ISO-8601 UTC text such as 2026-06-01T00:38:23.905841Z as TIMESTAMP_NTZ."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def line_at(i) -> Column:
    """The i-th (1-based) line of a record's ``lines`` array; NULL past the end."""
    return F.try_element_at("lines", i if isinstance(i, Column) else F.lit(i))


def is_header(line: Column) -> Column:
    return line.startswith("# User@Host:") | line.startswith("# Query_time:")


def parse_slow_log(lines: DataFrame) -> DataFrame:
    """Slow-log lines to one typed row per logged statement.

    A record is '# Time:', then the '# User@Host:' and '# Query_time:' header lines, an
    optional 'use <db>;' line, a 'SET timestamp=...;' line (dropped) and the statement
    lines, which are joined by newlines with trailing white space removed.
    """
    return typed_statements(_record_lines(lines, F.col("line").startswith(RECORD_START)))


def typed_statements(recs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Records (``lines`` in order) to typed statements, with ``more`` columns as they are."""
    p2 = F.when(F.coalesce(is_header(line_at(2)), F.lit(False)), 3).otherwise(2)
    p3 = F.when(F.coalesce(is_header(line_at(p2)), F.lit(False)) & (p2 == 3), 4).otherwise(p2)
    headers = F.slice("lines", 2, p3 - 2)
    use_line = line_at(p3)
    has_use = F.coalesce(use_line.rlike(r"^use\s+[^;\s]+\s*;\s*$"), F.lit(False))
    p4 = F.when(has_use, p3 + 1).otherwise(p3)
    has_set = F.coalesce(line_at(p4).startswith("SET timestamp="), F.lit(False))
    p5 = F.when(has_set, p4 + 1).otherwise(p4)
    user_line = F.try_element_at(F.filter(headers, lambda h: h.startswith("# User@Host:")), F.lit(1))
    qt_line = F.try_element_at(F.filter(headers, lambda h: h.startswith("# Query_time:")), F.lit(1))
    body = F.slice("lines", p5, F.greatest(F.size("lines") - p5 + 1, F.lit(0)))
    sql_text = F.regexp_replace(F.array_join(body, "\n"), r"\s+$", "")
    parsed = recs.select(
        *FILE_KEY, "start_line", *more,
        _iso_utc(F.regexp_extract(line_at(1), r"^# Time:\s*(\S+)", 1)).alias("ts"),
        _num(F.regexp_extract(user_line, r"Id:\s*(\d+)", 1), "bigint").alias("conn_id"),
        _num(F.regexp_extract(qt_line, r"Query_time:\s*([0-9.]+)", 1), "double").alias("query_time_s"),
        _num(F.regexp_extract(qt_line, r"Lock_time:\s*([0-9.]+)", 1), "double").alias("lock_time_s"),
        _num(F.regexp_extract(qt_line, r"Rows_sent:\s*(\d+)", 1), "bigint").alias("rows_sent"),
        _num(F.regexp_extract(qt_line, r"Rows_examined:\s*(\d+)", 1), "bigint").alias("rows_examined"),
        F.when(has_use, F.regexp_extract(use_line, r"^use\s+([^;\s]+)", 1)).alias("db_name"),
        sql_text.alias("sql_text"))
    return parsed.withColumn("complete", F.col("sql_text").endswith(";"))


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Add ``fingerprint`` (literal-free statement shape) and ``fp_hash`` (its MD5)."""
    fp = statement_fingerprint(F.col("sql_text"))
    return (records.withColumn("fingerprint", fp)
                   .withColumn("fp_hash", F.md5(F.encode("fingerprint", "UTF-8"))))


def slow_digest(fingerprinted: DataFrame, top: int = 20) -> DataFrame:
    """Statement shapes ranked by total time, with calls, p95, time share and ratios."""
    per_shape = exact_percentiles(
        fingerprinted, ["fp_hash"], "query_time_s", {"p95_time_s": 0.95},
        other_aggs=[F.min("fingerprint").alias("fingerprint"),
                      F.count(F.lit(1)).alias("calls"),
                      F.sum("query_time_s").alias("total_time_s"),
                      F.avg("query_time_s").alias("avg_time_s"),
                      F.max("query_time_s").alias("max_time_s"),
                      F.sum("rows_examined").alias("_examined"),
                      F.sum("rows_sent").alias("_sent"),
                      F.count_distinct("instance_id").alias("n_instances"),
                      F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")])
    # the totals per shape are written once and read for the grand total and the ranking
    shapes = materialised(per_shape)
    grand = shapes.agg(F.sum("total_time_s")).scalar()
    order = [F.col("total_time_s").desc_nulls_last(), F.col("fp_hash").asc()]
    top_rows = shapes.orderBy(*order).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "fp_hash", "fingerprint", "calls", "total_time_s", "avg_time_s", "p95_time_s",
        "max_time_s", (F.col("total_time_s") / grand).alias("time_share"),
        F.when(F.col("_sent") != 0, F.col("_examined") / F.col("_sent")).alias("examined_per_sent"),
        "n_instances", "first_seen", "last_seen")


def query_regression(fingerprinted: DataFrame, split_at: str, min_calls: int = 5,
                     ratio: float = 1.5) -> DataFrame:
    """Shapes that got slower or faster across ``split_at``, or appeared or vanished."""
    before = F.col("ts") < ntz_literal(split_at)
    after = ~before | F.col("ts").isNull()
    per_shape = (fingerprinted.groupBy("fp_hash")
                 .agg(F.count_if(before).alias("calls_before"),
                      F.count_if(after).alias("calls_after"),
                      F.avg(F.when(before, F.col("query_time_s"))).alias("avg_before"),
                      F.avg(F.when(after, F.col("query_time_s"))).alias("avg_after")))
    both = (F.col("calls_before") >= min_calls) & (F.col("calls_after") >= min_calls)
    status = (F.when(F.col("calls_before") == 0, F.lit("new"))
               .when(F.col("calls_after") == 0, F.lit("gone"))
               .when(both & (F.col("avg_after") >= F.lit(ratio) * F.col("avg_before")), F.lit("slower"))
               .when(both & (F.col("avg_after") * F.lit(ratio) <= F.col("avg_before")), F.lit("faster")))
    return (per_shape.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("fp_hash", "status", "calls_before", "calls_after", "avg_before", "avg_after",
                    (F.col("avg_after") / F.col("avg_before")).alias("ratio")))


ERROR_EVENT = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z?) (\d+) "
               r"\[([^\]]*)\] \[([^\]]*)\] \[([^\]]*)\] ?(.*)$")


def parse_error_log(lines: DataFrame) -> DataFrame:
    """Error-log lines to one row per event; continuation lines join the message."""
    is_start = F.col("line").rlike(ERROR_EVENT)
    recs = _record_lines(lines, is_start)
    first = F.try_element_at("lines", F.lit(1))
    rest = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    head_msg = F.regexp_extract(first, ERROR_EVENT, 6)
    message = F.when(F.size(rest) > 0, F.concat_ws("\n", head_msg, F.array_join(rest, "\n"))).otherwise(head_msg)
    return recs.select(
        *FILE_KEY, F.col("start_line").alias("line_no"),
        _iso_utc(F.regexp_extract(first, ERROR_EVENT, 1)).alias("ts"),
        _num(F.regexp_extract(first, ERROR_EVENT, 2), "bigint").alias("thread_id"),
        F.upper(F.regexp_extract(first, ERROR_EVENT, 3)).alias("severity"),
        F.regexp_extract(first, ERROR_EVENT, 4).alias("code"),
        F.regexp_extract(first, ERROR_EVENT, 5).alias("subsystem"),
        message.alias("message"))


def error_summary(events: DataFrame) -> DataFrame:
    """Errors and warnings per instance and code, with first/last time and active days."""
    return (events.filter(F.col("severity").isin("ERROR", "WARNING"))
            .groupBy("instance_id", "code", "severity")
            .agg(F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.count_distinct(F.to_date("ts")).cast("int").alias("n_days")))


# Duration bands of slow statements: label, lower bound (inclusive) in seconds.
DURATION_BANDS = [("<1s", 0), ("1-2s", 1), ("2-5s", 2), ("5-10s", 5), ("10-30s", 10), (">=30s", 30)]


def duration_band(seconds: Column) -> Column:
    band = F.lit(None).cast("string")
    for label, lower in DURATION_BANDS:
        band = F.when(seconds >= lower, F.lit(label)).otherwise(band)
    return band


def slow_bands(records: DataFrame) -> DataFrame:
    banded = records.withColumn("band", duration_band(F.col("query_time_s")))
    return (banded.filter(F.col("band").isNotNull())
            .groupBy("instance_id", "band")
            .agg(F.count(F.lit(1)).alias("n_statements"), F.sum("query_time_s").alias("total_time_s")))


def normalised_cluster(col: str = "cluster_name") -> Column:
    """Cluster key: surrounding white space removed, lower-cased."""
    return F.lower(stripped(col))


def slow_by_cluster(records: DataFrame, instances: DataFrame) -> DataFrame:
    """Slow-statement load per cluster and role (unknown instances are dropped)."""
    inv = instances.select("instance_id", normalised_cluster().alias("cluster"), "role")
    return (records.join(inv, "instance_id", "inner")
            .groupBy("cluster", "role")
            .agg(F.count_distinct("instance_id").alias("n_instances"),
                 F.count(F.lit(1)).alias("n_statements"),
                 F.sum("query_time_s").alias("total_time_s"),
                 F.max("query_time_s").alias("max_time_s")))


def slowest_per_instance(records: DataFrame, k: int = 3) -> DataFrame:
    """The k slowest statements of each instance (a partial top-k runs before the shuffle)."""
    w = Window.partitionBy("instance_id").orderBy(
        F.col("query_time_s").desc_nulls_last(), F.col("ts").asc_nulls_last(),
        F.col("file_name").asc(), F.col("start_line").asc())
    return (records.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("instance_id", "rank", "file_name", "start_line", "ts", "query_time_s", "sql_text"))


def slowest_of_each_shape(fingerprinted: DataFrame) -> DataFrame:
    """The slowest statement of every shape, whole, with where it was logged. Ties go to the
    earliest, then to the smallest instance, file and line. Each map task sends one statement
    per shape at most."""
    return keep_first(fingerprinted, ["fp_hash"], [
        F.col("query_time_s").desc_nulls_last(), F.col("ts").asc_nulls_last(),
        F.col("instance_id").asc(), F.col("file_name").asc(), F.col("start_line").asc()]).select(
        "fp_hash", "fingerprint", "instance_id", "file_name", "start_line", "ts", "query_time_s",
        "db_name", "sql_text")


def slow_by_local_hour(records: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Slow statements by weekday (1 = Monday) and hour in a fixed-offset business zone."""
    local = F.timestamp_add("HOUR", F.lit(offset_hours), F.col("ts"))
    with_local = records.filter(F.col("ts").isNotNull()).withColumn("_local", local)
    return (with_local.groupBy((F.weekday("_local") + 1).cast("int").alias("weekday"),
                               F.hour("_local").cast("int").alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("n_statements"), F.sum("query_time_s").alias("total_time_s"),
                 F.date_format(F.min("_local"), "yyyy-MM-dd HH:mm:ss").alias("first_local")))


def approx_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per instance: exact count and approximate p50/p95/p99 from a mergeable sketch."""
    q = F.percentile_approx("query_time_s", [0.5, 0.95, 0.99], accuracy)
    return (records.groupBy("instance_id")
            .agg(F.count(F.lit(1)).alias("n_statements"), q.alias("_q"))
            .select("instance_id", "n_statements", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s")))


def error_incidents(events: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Bursts of events per instance: a new incident starts after more than ``gap`` of quiet.

    Events are ordered per (instance, day); the first event of a day compares with the
    last event of the instance's previous day with events (a small carried table). An
    incident id is the running count of incident starts, offset by the starts of earlier
    days, so an incident may cross midnight and one busy instance spreads over its days.
    """
    order = ["ts", "file_name", "line_no"]
    ev = events.filter(F.col("ts").isNotNull()).withColumn("_day", F.to_date("ts"))
    day_key = ["instance_id", "_day"]
    w = Window.partitionBy(*day_key).orderBy(*order)
    day_last = ev.groupBy(*day_key).agg(F.max("ts").alias("_last"))
    days = Window.partitionBy("instance_id").orderBy("_day")
    carry = day_last.select(*day_key, F.lag("_last").over(days).alias("_prev_day_last"))
    prev = F.coalesce(F.lag("ts").over(w), F.col("_prev_day_last"))
    flagged = (ev.join(carry, day_key)
               .withColumn("_new", F.when(prev.isNull() | (F.col("ts") > F.timestamp_add(
                   "MINUTE", F.lit(gap_minutes), prev)), 1).otherwise(0)))
    local = flagged.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = flagged.groupBy(*day_key).agg(F.sum("_new").alias("_starts"))
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(*day_key, F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, day_key).withColumn("_incident", F.col("_local") + F.col("_offset"))
    return (numbered.groupBy("instance_id", "_incident")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.array_sort(F.collect_set("code")).alias("codes"))
            .drop("_incident"))
