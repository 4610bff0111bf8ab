"""Change data capture: decode binlog change messages and apply them to a table copy.

Change messages are JSON envelopes read from a queue. Each envelope names the source
primary (``serverId``), the binlog file and position, the operation and an array of full
row images. The same envelope can arrive more than once (redelivery keeps its queue
offset, a producer retry gets a new one), out of commit order and hours late.

Ordering rule used by every job here: changes of one key are ordered by commit time, then
site, binlog file, position and the row's position in the envelope; rows of the initial
copy come before every change. Ordering never depends on arrival, so the result is the
same for any delivery order and any number of repeats.

Scale notes: all per-key work is keyed by ``order_id`` (many small groups). "Last change
wins" is a ``row_number() == 1`` window, which Spark plans with a partial window-group
limit before the shuffle, so each map task forwards at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.functions.ranks import keep_first
from fleetflow.functions.timecols import bucket_start, epoch_micros, millis_to_ntz
from fleetflow.session import materialised

_ROW_MAP = T.MapType(T.StringType(), T.StringType(), True)

# Only the fields that jobs use: an odd value in any other must not reject a change.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("isDdl", T.BooleanType()),
    T.StructField("type", T.StringType()),
    T.StructField("es", T.LongType()),
    T.StructField("serverId", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("binlog", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("sql", T.StringType()),
    T.StructField("data", T.ArrayType(_ROW_MAP, True)),
    T.StructField("old", T.ArrayType(_ROW_MAP, True)),
    # Filled with the raw text when the payload is not valid JSON; the other fields are
    # then NULL rather than a partial parse of a truncated message.
    T.StructField("_corrupt_record", T.StringType()),
])
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record"}

# Operation codes of the change rows, keyed by the envelope's ``type``.
OP_CODES = {"INSERT": "I", "UPDATE": "U", "DELETE": "D"}

# Columns of a row image of the orders table and their types. ``coupon_code`` was added
# by a schema change; images from before it carry no such field and decode to NULL.
ORDER_IMAGE: list[tuple[str, str]] = [
    ("order_id", "bigint"), ("shop_id", "bigint"), ("buyer_id", "bigint"),
    ("status", "string"), ("amount", "decimal(18,2)"), ("currency", "string"),
    ("province", "string"), ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"), ("remark", "string"), ("coupon_code", "string"),
]
IMAGE_COLUMNS = [name for name, _ in ORDER_IMAGE]

CHANGE_KEY = ["server_id", "binlog", "pos", "row_index"]
CHANGE_COLUMNS = ["server_id", "site", "binlog", "pos", "row_index", "op", "commit_ts",
                  "db_name", "table_name"] + IMAGE_COLUMNS

CURRENT_COLUMNS = ["order_id", "shard_db", "shard_table", "shop_id", "buyer_id", "status",
                   "amount", "currency", "province", "created_at", "updated_at", "remark",
                   "coupon_code"]

_SEQ = ["commit_ts", "site", "binlog", "pos", "row_index"]


class DecodedChanges(NamedTuple):
    changes: DataFrame
    rejects: DataFrame


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload once with the declared envelope schema (column ``msg``).

    The parse runs inside a one-element ``explode`` (a Generate node): filters on the
    parsed fields cannot be pushed beneath it, so Catalyst never substitutes one
    ``from_json`` call per field use and each payload is parsed exactly once.
    """
    parsed = F.from_json("payload", PAYLOAD_SCHEMA, _JSON_OPTIONS)
    return messages.select("*", F.explode(F.array(parsed)).alias("msg"))


def _reject_reason() -> Column:
    m = F.col("msg")
    unparsed = (m.isNull() | m["_corrupt_record"].isNotNull()
                | (m["type"].isNull() & m["isDdl"].isNull() & m["data"].isNull() & m["serverId"].isNull()))
    return (F.when(unparsed, F.lit("not a JSON envelope"))
             .when(~m["type"].isin(*OP_CODES) | m["type"].isNull(), F.lit("unknown type"))
             .when(m["data"].isNull() | (F.size(m["data"]) == 0), F.lit("no row images"))
             .when(F.exists(m["data"], lambda r: r.isNull()), F.lit("row image not an object")))


def _is_ddl() -> Column:
    return F.coalesce(F.col("msg")["isDdl"], F.lit(False))


def classify_messages(parsed: DataFrame) -> DataFrame:
    """Add ``kind`` ('change', 'ddl' or 'reject') and ``reason`` to parsed messages."""
    reason = _reject_reason()
    return (parsed
            .withColumn("kind", F.when(_is_ddl() & F.col("msg").isNotNull()
                                       & F.col("msg")["_corrupt_record"].isNull()
                                       & F.col("msg")["type"].isNotNull(), F.lit("ddl"))
                                 .when(reason.isNull(), F.lit("change"))
                                 .otherwise(F.lit("reject")))
            .withColumn("reason", F.when(F.col("kind") == "reject", reason)))


def _earliest_copy(df: DataFrame, identity: list[Column]) -> DataFrame:
    named = df.select("*", *[c.alias(f"_id{i}") for i, c in enumerate(identity)])
    keys = [f"_id{i}" for i in range(len(identity))]
    first = keep_first(named, keys, [F.col("received_at").asc_nulls_last(),
                                     F.col("partition_no").asc_nulls_last(),
                                     F.col("msg_offset").asc_nulls_last()])
    return first.drop(*keys)


def _image_value(image: Column, name: str, dtype: str) -> Column:
    raw = image[name]
    return raw if dtype == "string" else raw.try_cast(dtype)


ARRIVAL = ["received_at", "partition_no", "msg_offset"]


def _arrival_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ARRIVAL]


def change_copies(messages: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Typed change rows of every valid message copy, with the copy's queue position, and
    ``more`` columns taken from the row's ``image`` (a map of field names to text) or the
    message's ``old`` values.

    Repeated copies of a change are all present here; they share the change identity and
    the ordering columns, so "last change wins" over these rows (with arrival as the
    final tie-breaker) equals "last change wins" over the de-duplicated rows, without a
    de-duplication shuffle.
    """
    classified = classify_messages(parse_messages(messages))
    m = F.col("msg")
    valid = classified.filter(F.col("kind") == "change").select(
        *ARRIVAL,
        m["serverId"].alias("server_id"), m["site"].alias("site"),
        m["binlog"].alias("binlog"), m["pos"].alias("pos"),
        m["type"].alias("type"), m["es"].alias("es"),
        m["database"].alias("db_name"), m["table"].alias("table_name"), m["old"].alias("old"),
        F.posexplode(m["data"]).alias("row_index", "image"))
    op = F.create_map(*[x for k, v in OP_CODES.items() for x in (F.lit(k), F.lit(v))])
    return valid.select(
        *ARRIVAL,
        "server_id", "site", "binlog", "pos", F.col("row_index").cast("int").alias("row_index"),
        op[F.col("type")].alias("op"), millis_to_ntz("es").alias("commit_ts"),
        "db_name", "table_name",
        *[_image_value(F.col("image"), n, t).alias(n) for n, t in ORDER_IMAGE], *more)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Malformed messages with their queue position and the reason."""
    classified = classify_messages(parse_messages(messages))
    return (classified.filter(F.col("kind") == "reject")
            .select("partition_no", "msg_offset", "received_at", "reason", "payload"))


def decode_changes(messages: DataFrame) -> DecodedChanges:
    """Typed change rows, one per row image of each distinct change, plus rejects.

    ``messages`` has the columns of the change queue export (``partition_no``,
    ``msg_offset``, ``received_at``, ``payload``). A change is identified by
    (serverId, binlog, pos, row_index); repeated envelopes yield one row, taken from the
    earliest-received copy. The de-duplication runs on exploded, column-pruned change
    rows, so only the fields a caller uses cross the shuffle. Malformed envelopes come
    back in ``rejects`` with their queue position and a reason; schema-change (DDL)
    envelopes are neither.
    """
    copies = change_copies(messages)
    distinct = keep_first(copies, CHANGE_KEY, _arrival_order()).select(*CHANGE_COLUMNS)
    return DecodedChanges(distinct, reject_messages(messages))


def ddl_changes(messages: DataFrame) -> DataFrame:
    """Every schema change in the stream once, with the number of queue rows carrying it."""
    parsed = parse_messages(messages).filter(
        F.col("msg").isNotNull() & F.col("msg")["_corrupt_record"].isNull()
        & F.coalesce(F.col("msg")["isDdl"], F.lit(False)))
    m = F.col("msg")
    keyed = parsed.select(
        m["serverId"].alias("server_id"), m["binlog"].alias("binlog"), m["pos"].alias("pos"),
        F.struct(F.col("received_at"), F.col("partition_no"), F.col("msg_offset")).alias("arrival"),
        F.struct(m["database"].alias("db_name"), m["table"].alias("table_name"),
                 millis_to_ntz(m["es"]).alias("commit_ts"), m["sql"].alias("ddl_sql")).alias("d"))
    return (keyed.groupBy("server_id", "binlog", "pos")
            .agg(F.min_by("d", "arrival").alias("d"), F.count(F.lit(1)).alias("n_copies"))
            .select("server_id", "binlog", "pos", "d.db_name", "d.table_name", "d.commit_ts",
                    "d.ddl_sql", "n_copies"))


def update_column_changes(messages: DataFrame) -> DataFrame:
    """One row per changed column of every distinct UPDATE row image: old and new text."""
    classified = classify_messages(parse_messages(messages))
    m = F.col("msg")
    updates = classified.filter((F.col("kind") == "change") & (m["type"] == "UPDATE"))
    distinct_msgs = _earliest_copy(updates, [m["serverId"], m["binlog"], m["pos"]])
    rows = distinct_msgs.select(
        m["serverId"].alias("server_id"), m["binlog"].alias("binlog"), m["pos"].alias("pos"),
        millis_to_ntz(m["es"]).alias("commit_ts"), m["old"].alias("old"),
        F.posexplode(m["data"]).alias("row_index", "image"))
    with_old = rows.withColumn("old_image", F.try_element_at("old", F.col("row_index") + 1))
    cols = with_old.select(
        "server_id", "binlog", "pos", F.col("row_index").cast("int").alias("row_index"),
        "commit_ts", "image", F.explode("old_image").alias("column_name", "old_value"))
    return cols.select(
        "server_id", "binlog", "pos", "row_index", "column_name",
        F.col("image")["order_id"].try_cast("bigint").alias("order_id"), "commit_ts",
        "old_value", F.col("image")[F.col("column_name")].alias("new_value"))


def snapshot_base(snapshot: DataFrame) -> DataFrame:
    """One row per order of the initial copy: the copy with the latest ``updated_at``.

    Stale copies sit in a wrong shard with an older ``updated_at``; ties go to the
    smallest shard table name.
    """
    return keep_first(snapshot, ["order_id"],
                      [F.col("updated_at").desc_nulls_last(), F.col("shard_table").asc_nulls_last()])


def base_events(base: DataFrame, base_time: str | None = None) -> DataFrame:
    """Rows of the initial copy as events that sort before every change."""
    return base.select(
        *[F.col(c) for c in IMAGE_COLUMNS if c != "coupon_code"],
        F.lit(None).cast("string").alias("coupon_code"),
        "shard_db", "shard_table",
        F.lit(0).alias("_src"),
        (F.col(base_time) if base_time else F.lit(None).cast("timestamp_ntz")).alias("commit_ts"),
        F.lit(None).cast("string").alias("site"), F.lit(None).cast("string").alias("binlog"),
        F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("int").alias("row_index"),
        F.lit("B").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(None).cast("int").alias("partition_no"),
        F.lit(None).cast("bigint").alias("msg_offset"))


def change_events(changes: DataFrame) -> DataFrame:
    """Change rows as events, with the same columns as ``base_events``.

    ``changes`` may be de-duplicated change rows or raw copies (``change_copies``); the
    arrival columns are NULL when absent.
    """
    arrival = [F.col(c) if c in changes.columns else F.lit(None).cast(t).alias(c)
               for c, t in zip(ARRIVAL, ["timestamp_ntz", "int", "bigint"])]
    return changes.filter(F.col("order_id").isNotNull()).select(
        *IMAGE_COLUMNS,
        F.col("db_name").alias("shard_db"), F.col("table_name").alias("shard_table"),
        F.lit(1).alias("_src"), *_SEQ, "op", *arrival)


def _events(base: DataFrame, changes: DataFrame, base_time: str | None = None) -> DataFrame:
    """Base rows and change rows in one frame with the ordering columns."""
    return base_events(base, base_time).unionByName(change_events(changes))


def event_order(descending: bool) -> list[Column]:
    """Change order: base rows first, then commit time, site, binlog, position, row."""
    return _event_order(descending)


def _event_order(descending: bool) -> list[Column]:
    """Event order; among copies of one change, the earliest-received copy counts."""
    cols = ["_src"] + _SEQ
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols] + _arrival_order()
    return [F.col(c).asc_nulls_first() for c in cols] + _arrival_order()


def event_place() -> Column:
    """The place of an event in the change order, for ``max_by``: the last event is greatest, and
    of its copies the one received first."""
    return F.struct("_src", *_SEQ, -epoch_micros("received_at"), -F.col("partition_no"), -F.col("msg_offset"))


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Current table: per order, the last event decides; a delete removes the order.

    ``base`` is one row per order (see ``snapshot_base``); ``changes`` are decoded change
    rows. Orders never changed keep their base values.
    """
    last = keep_first(_events(base, changes), ["order_id"], _event_order(descending=True))
    return last.filter(F.col("op") != "D").select(*CURRENT_COLUMNS)


def first_inserts(changes: DataFrame) -> DataFrame:
    """The image of each order's first insert, in change order."""
    inserts = changes.filter((F.col("op") == "I") & F.col("order_id").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in _SEQ]
    return keep_first(inserts, ["order_id"], order).select(*IMAGE_COLUMNS)


def apply_as_of(base: DataFrame, changes: DataFrame, at: Column) -> DataFrame:
    """The table as it stood at ``at`` (inclusive): only changes committed by then."""
    return apply_changes(base, changes.filter(F.col("commit_ts") <= at))


def row_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every order with its half-open validity interval.

    The base row is valid from its copy time; each insert or update starts a version; a
    delete only closes the previous one.
    """
    events = _events(base, changes, base_time="copied_at")
    by_order = Window.partitionBy("order_id").orderBy(*_event_order(descending=False))
    with_next = events.withColumn("valid_to", F.lead("commit_ts").over(by_order))
    versions = with_next.filter(F.col("op") != "D")
    numbered = versions.withColumn("version_no", F.row_number().over(by_order))
    return numbered.select(
        "order_id", F.col("version_no").cast("int").alias("version_no"),
        F.col("commit_ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "shop_id", "buyer_id", "status", "amount", "currency", "province", "created_at",
        "updated_at", "remark")


def change_activity(changes: DataFrame, minutes: int = 10, burst_factor: float = 5.0) -> DataFrame:
    """Changes per aligned period and operation; a period is a burst above k x median."""
    buckets = (changes.withColumn("bucket_start", bucket_start("commit_ts", minutes))
               .groupBy("bucket_start")
               .agg(F.count_if(F.col("op") == "I").alias("n_insert"),
                    F.count_if(F.col("op") == "U").alias("n_update"),
                    F.count_if(F.col("op") == "D").alias("n_delete"),
                    F.count_distinct("order_id").alias("n_orders")))
    counted = buckets.withColumn("n_changes", F.col("n_insert") + F.col("n_update") + F.col("n_delete"))
    # The median is taken over the period rows (one per period), not over the changes.
    median = F.median("n_changes").over(Window.partitionBy())
    return counted.select(
        "bucket_start", "n_insert", "n_update", "n_delete", "n_changes", "n_orders",
        (F.col("n_changes") > F.lit(burst_factor) * median).alias("is_burst"))


def multisite_conflicts(changes: DataFrame) -> DataFrame:
    """Orders written at more than one site, and which write wins the merge."""
    seq = F.struct(*[F.col(c) for c in _SEQ])
    winner = F.struct(F.col("site"), F.col("commit_ts"),
                      F.when(F.col("op") != "D", F.col("status")).alias("status"))
    per_order = (changes.filter(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count_distinct("site").cast("int").alias("n_sites"),
                      F.count(F.lit(1)).alias("n_changes"),
                      F.min("commit_ts").alias("first_ts"), F.max("commit_ts").alias("last_ts"),
                      F.max_by(winner, seq).alias("w")))
    return (per_order.filter(F.col("n_sites") > 1)
            .select("order_id", "n_sites", "n_changes", "first_ts", "last_ts",
                    F.col("w.site").alias("winner_site"),
                    F.col("w.commit_ts").alias("winner_commit_ts"),
                    F.col("w.status").alias("winner_status")))


def hot_keys(changes: DataFrame, key: str = "shop_id", top: int = 10) -> DataFrame:
    """The keys with the most changes, with their share of all change rows.

    The counts are a partial (map-side combined) aggregation, and the top k is taken with
    a per-partition top-k followed by a merge of k rows per partition.
    """
    counts = (changes.groupBy(key)
              .agg(F.count(F.lit(1)).alias("n_changes"),
                   F.count_distinct("order_id").alias("n_orders")))
    counts = materialised(counts)
    total = counts.agg(F.sum("n_changes")).scalar()
    ranked = counts.orderBy(F.col("n_changes").desc(), F.col(key).asc_nulls_last()).limit(top)
    w = Window.orderBy(F.col("n_changes").desc(), F.col(key).asc_nulls_last())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), key, "n_changes", "n_orders",
        (F.col("n_changes").cast("double") / total).alias("share"))


def capture_delay(messages: DataFrame) -> DataFrame:
    """Delay from commit to receipt of each distinct change message, per queue partition
    and commit hour: count, median, p95 (nearest rank) and maximum in milliseconds."""
    from fleetflow.functions.ranks import exact_percentiles
    from fleetflow.functions.timecols import millis_between

    classified = classify_messages(parse_messages(messages))
    m = F.col("msg")
    valid = classified.filter(F.col("kind") == "change").select(
        *ARRIVAL, m["serverId"].alias("server_id"), m["binlog"].alias("binlog"),
        m["pos"].alias("pos"), millis_to_ntz(m["es"]).alias("commit_ts"))
    first = keep_first(valid, ["server_id", "binlog", "pos"], _arrival_order())
    delays = first.select("partition_no", bucket_start("commit_ts", 60).alias("hour_start"),
                          millis_between("received_at", "commit_ts").alias("delay_ms"))
    keys = ["partition_no", "hour_start"]
    stats = exact_percentiles(delays, keys, "delay_ms", {"p50_ms": 0.5, "p95_ms": 0.95},
                              other_aggs=[F.count(F.lit(1)).alias("n_messages"), F.max("delay_ms").alias("max_ms")])
    return stats.select(*keys, "n_messages", "p50_ms", "p95_ms", "max_ms")


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Malformed change messages per reason and queue partition."""
    return (reject_messages(messages)
            .groupBy("reason", "partition_no")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))
