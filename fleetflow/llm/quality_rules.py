"""Quality rules for web text: measures of one text, and line frequency across documents.

A line that many different documents of one host carry is page furniture: menus, notices,
slogans. Such lines are removed, and a document with little else is rejected.

Copies of a document repeat all its lines too, which does not make them furniture. So each
line is counted twice: over the distinct texts that hold it, and over the *families* of
those texts. A text's family is the smallest hash of its *own* lines: those that are neither
frequent on the host nor a frequent line with a few changed words. Near copies have no own
lines and are one family; pages that only share their furniture are each their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.corpus import map_text, saved
from fleetflow.llm.words import (
    SPACE,
    mix,
    span_hashes,
    spans_between,
    split_words,
    text_bytes,
    window_hashes,
)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

MAX_DOCUMENTS = 20
MAX_SHARE = 0.02
MIN_FAMILY_SHARE = 0.25
EDGE_CHARACTERS = 12
MIN_SHARE_LEFT = 0.3
MAX_BROADCAST = 200_000


def repeated(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their row: marks of all such values, and of
    those that follow an equal one."""
    keys = mix(values + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    anywhere, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    anywhere[order[:-1][same]] = True
    return anywhere | later, later


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words that lie in
    a run of five words found twice or more in the text."""
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    n = len(texts)

    def per_row(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])

    windows, at = window_hashes(words, WINDOW)
    cover = np.zeros(len(words.key) + 1, np.int64)
    again = at[repeated(windows, words.row[at])[0]]
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    start, end = spans_between(data == ord("\n"), bounds)
    letters = np.concatenate(([0], np.cumsum(~SPACE[data])))
    worded = letters[end] > letters[start]
    start, end = start[worded], end[worded]
    line_row = np.searchsorted(bounds, start, side="right") - 1
    copies = repeated(span_hashes(data, start, end), line_row)[1]
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_row(~SPACE[data] & CHARACTER_STARTS[data]),
        "n_symbols": per_row(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row[copies], minlength=n),
        "n_repeat_words": np.bincount(words.row[covered], minlength=n),
    }


def normal_lines(text: Column) -> Column:
    """Lines in lower case with single spaces, in order."""
    flat = F.regexp_replace(F.lower(text), r"[ \t\x0B\f\r]+", " ")
    return F.transform(F.split(flat, "\n"), F.trim)


def keyed_lines(text: Column) -> Column:
    """Hash and word count of each line that is not blank, and hashes of its two ends."""
    lines = F.filter(normal_lines(text), lambda line: line != "")
    return F.transform(lines, lambda line: F.struct(
        F.xxhash64(line).alias("key"), F.size(F.split(line, " ")).alias("words"),
        F.xxhash64(F.left(line, F.lit(EDGE_CHARACTERS))).alias("head"),
        F.xxhash64(F.right(line, F.lit(EDGE_CHARACTERS))).alias("tail")))


def frequent_lines(lines: DataFrame, max_documents: int = MAX_DOCUMENTS,
                   max_share: float = MAX_SHARE) -> DataFrame:
    """Lines (host, key) found in more than ``max_documents`` texts and more than ``max_share``
    of all texts of one host, if these belong to enough different families. ``lines`` has host,
    text_key and lines per document."""
    texts = lines.where(F.size("lines") > 0).groupBy("host", "text_key").agg(
        F.any_value("lines").alias("lines"))
    held = texts.select("host", "text_key", F.inline(F.array_distinct("lines")))
    sizes = texts.groupBy("host").agg((F.count("*") * max_share).alias("limit"))
    often = saved(held.groupBy("host", "key").agg(
        F.count("*").alias("texts"), F.any_value("head").alias("head"),
        F.any_value("tail").alias("tail")).where(F.col("texts") > max_documents).join(
        sizes, "host").where(F.col("texts") > F.col("limit")).drop("limit"))
    few = often.count() <= MAX_BROADCAST

    def listed(*names: str) -> DataFrame:
        rows = often.select("host", *names).distinct()
        return F.broadcast(rows) if few else rows

    # a changed word leaves at least one end of a line as it was
    own = held.join(listed("head"), ["host", "head"], "left_anti").join(
        listed("tail"), ["host", "tail"], "left_anti")
    families = own.groupBy("host", "text_key").agg(F.min("key").alias("family"))
    by_family = (held.select("host", "text_key", "key").join(listed("key"), ["host", "key"])
                 .join(families, ["host", "text_key"], "left")
                 .groupBy("host", "key", "family").agg(F.count("*").alias("texts")))
    counted = by_family.groupBy("host", "key").agg(
        F.sum("texts").alias("texts"), F.count("*").alias("families"))
    return counted.where(F.col("families") >= MIN_FAMILY_SHARE * F.col("texts")
                         ).select("host", "key")


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source", max_documents: int = MAX_DOCUMENTS,
                    max_share: float = MAX_SHARE) -> DataFrame:
    """Measures and verdict per document, one row per input row.

    Columns: the id, the five measures, ``base_failed`` (under ten words, or over a fifth of
    the words in repeated runs), ``removed`` (hashes of its lines that are furniture),
    ``kept``, and ``host`` and ``text_key`` (a hash), on which all of this depends. A document is
    kept unless a base rule fails or less than 30% of its words are left without furniture. A
    null or empty text has no words and fails. Documents without a host share one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                       text.alias("text"), F.xxhash64(text).alias("text_key"),
                       keyed_lines(text).alias("lines"))
    kind = rows.schema["id"].dataType.simpleString()

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        found = {name: pa.array(values, pa.int64())
                 for name, values in measure_texts(part.column("text")).items()}
        kept = {name: part.column(name) for name in ("id", "host", "text_key", "lines")}
        return pa.RecordBatch.from_pydict(kept | found)

    measured = saved(map_text(
        rows, "text", f"id {kind}, host string, text_key bigint, "
        "lines array<struct<key: bigint, words: int, head: bigint, tail: bigint>>, "
        + ", ".join(f"{name} bigint" for name in MEASURES), measure))
    numbered = measured.withColumn("row", F.monotonically_increasing_id())
    removed = (numbered.select("row", "host", F.inline("lines")).drop("head", "tail")
               .join(frequent_lines(measured, max_documents, max_share), ["host", "key"])
               .groupBy("row").agg(F.collect_set("key").alias("removed"),
                                   F.sum("words").alias("lost")))
    judged = numbered.join(removed, "row", "left").withColumn(
        "base_failed", (F.col("n_words") < 10)
        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return judged.select(
        F.col("id").alias(id_column), *MEASURES, "base_failed",
        F.coalesce("removed", F.array().cast("array<bigint>")).alias("removed"),
        (~F.col("base_failed") & (left >= MIN_SHARE_LEFT * F.col("n_words"))).alias("kept"),
        "host", "text_key")


def apply_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                host_column: str = "source") -> DataFrame:
    """The documents that the rules keep, all columns as they were, without furniture lines.

    Rows with equal texts on one host have the same verdict, whatever their ids. Texts without
    furniture stay as they are.
    """
    verdicts = judge_documents(docs, id_column, text_column, host_column).where("kept").groupBy(
        "host", "text_key").agg(F.any_value("removed").alias("removed"))
    text = F.col(f"doc.{text_column}")
    # the row is one column here, so its names can't clash with those of the verdicts
    rows = docs.select(F.struct("*").alias("doc")).withColumns({
        "host": F.coalesce(F.col(f"doc.{host_column}").cast("string"), F.lit("")), "text_key": F.xxhash64(text)})
    lines = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(
        "removed", F.xxhash64(normal_lines(line)[0])))
    changed = F.when(F.size("removed") > 0, F.array_join(lines, "\n")).otherwise(text)
    return rows.join(verdicts, ["host", "text_key"]).select(*[
        (changed if name == text_column else F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])
