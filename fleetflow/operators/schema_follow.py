"""Follow the source's schema: columns that were added there appear in the synced table.

Nothing here names an added column. Names are found in the data: the fields of row images,
and the ``ADD`` clauses of the schema changes in the change stream, so a column also appears
while no order has a value for it yet. Names compare without case and back-ticks.

The names are the only rows that reach the driver. A source table has a few thousand columns
at most, however many orders and changes there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.fingerprint import STRING_OR_COMMENT
from fleetflow.functions.ranks import keep_first
from fleetflow.operators import cdc

# Words that follow ADD where no column of that name is added.
NOT_COLUMNS = ["check", "column", "constraint", "foreign", "fulltext", "index", "key",
               "partition", "primary", "spatial", "unique"]
_NAME = r"(`[^`]+`|[\w$]+)"
_ADD_ONE = r"\badd (column )?(?:if not exists )?" + _NAME


def column_name(text: Column) -> Column:
    """A column's name in the form used for comparing: no back-ticks, lower case."""
    return F.lower(F.replace(text, F.lit("`"), F.lit("")))


def added_by(sql: Column) -> Column:
    """The columns that an ALTER statement adds, as an array of names.

    Reads ``ADD [COLUMN] name type`` and ``ADD [COLUMN] (name type, name type)``, any number of
    them, and skips indexes, keys and constraints. A back-ticked name is a column even if it is
    such a word. Text in strings and comments is not looked at.
    """
    text = F.regexp_replace(F.lower(sql), STRING_OR_COMMENT, "$1$2")
    text = F.regexp_replace(F.regexp_replace(text, r"\s*\(", " ("), r"\s+", " ")
    # drop the brackets of types, defaults and indexes; those of column lists stay
    text = F.regexp_replace(text, r"(?<!\badd )(?<!\badd column )\((?:[^()]++|\([^()]*+\))*+\)", "")
    lists = F.regexp_extract_all(text, F.lit(r"\(([^()]*)\)"), 1)
    listed = F.transform(F.flatten(F.transform(lists, lambda part: F.split(part, ","))),
                         lambda item: F.struct(F.lit("").alias("keyword"), F.regexp_extract(
                             item, r"^\s*" + _NAME, 1).alias("name")))
    single = F.zip_with(F.regexp_extract_all(text, F.lit(_ADD_ONE), 1),
                        F.regexp_extract_all(text, F.lit(_ADD_ONE), 2),
                        lambda keyword, name: F.struct(keyword.alias("keyword"), name.alias("name")))
    columns = F.filter(F.concat(single, listed), lambda found: (found["name"] != "") & (
        (found["keyword"] != "") | ~found["name"].isin(NOT_COLUMNS)))
    return F.transform(columns, lambda found: column_name(found["name"]))


def added_columns(messages: DataFrame, known: Sequence[str]) -> list[str]:
    """Names of the columns that changes carry or schema changes add, beyond the ``known``."""
    parsed = cdc.classify_messages(cdc.parse_messages(messages))
    m = F.col("msg")
    fields = F.transform(F.flatten(F.transform(m["data"], F.map_keys)), column_name)
    is_alter = (F.col("kind") == "ddl") & (F.upper(m["type"]) == "ALTER")
    names = (F.when(F.col("kind") == "change", fields)
             .when(is_alter & m["sql"].isNotNull(), added_by(m["sql"])))
    found = parsed.select(F.explode(F.array_distinct(names)).alias("name")).distinct()
    kept = found.filter(~F.col("name").isin([name.lower() for name in known]))
    return sorted(row["name"] for row in kept.collect())


def field_text(image: Column, name: str) -> Column:
    """The text of an image's field, whatever the case of its name; NULL if it has none."""
    same = F.filter(F.map_entries(image), lambda entry: column_name(entry["key"]) == name)
    return F.try_element_at(same, F.lit(1))["value"]


def follow_schema(snapshot: DataFrame, messages: DataFrame) -> tuple[DataFrame, list[str]]:
    """The current orders with every added column as a column of its own, and their names.

    An added column holds the field's text in the order's last change: NULL if that image lacks
    it, and for orders that never changed. It stays when later images lack it. Values keep the
    text of the change stream, since a type that suits one shard table need not suit the next.
    """
    added = added_columns(messages, snapshot.columns)
    extra = F.struct(F.lit(True).alias("_"), *[
        field_text(F.col("image"), name).alias(f"c{i}") for i, name in enumerate(added)])
    copies = cdc.change_copies(messages, [extra.alias("added")])
    changes = copies.filter(F.col("order_id").isNotNull()).withColumn("_src", F.lit(1))
    last = keep_first(changes, ["order_id"], cdc.event_order(descending=True))
    base = cdc.snapshot_base(snapshot)
    stored = [name for name in cdc.CURRENT_COLUMNS if name in snapshot.columns]
    untouched = base.join(last, "order_id", "left_anti").select(
        *stored, *[F.lit(None).cast("string").alias(name) for name in added])
    changed = last.filter(F.col("op") != "D").withColumns(
        {"shard_db": F.col("db_name"), "shard_table": F.col("table_name")}).select(
        *stored, *[F.col("added")[f"c{i}"].alias(name) for i, name in enumerate(added)])
    return untouched.unionByName(changed), added


def added_values(orders: DataFrame, added: Sequence[str]) -> DataFrame:
    """One row per order and added column: (order_id, column_name, value)."""
    pairs = [F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value"))
             for name in added]
    none = F.array().cast("array<struct<column_name:string,value:string>>")
    return orders.select("order_id", F.inline(F.array(*pairs) if pairs else none))
