"""Personal data in texts: fixed patterns, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card and phone numbers have forms of their own. They are the
seeds of a bootstrap: the words before them form lexical patterns ("customer id"), and a
pattern that mostly introduces known identifiers marks the unknown ones after it too. Patterns
and instances form a graph. Its scores are computed in rounds, so that a newly found
identifier can support further patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.corpus import map_text, saved
from fleetflow.llm.words import LOWER, mix, span_hashes, split_words, text_bytes

KINDS = ["email", "ip", "card", "phone"]
FOUND = "id"
LOCAL = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
                                     b"0123456789._%+-"))
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(rb"[^0-9]+")
# what may be an unknown identifier: one word with three digits or more among letters and marks
CANDIDATE = re.compile(rb"[A-Za-z0-9](?:[A-Za-z0-9_./:=-]*[A-Za-z0-9])?")

ROUNDS = 3
MIN_SEEDS = 3
MIN_SCORE = 0.8


def luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each is sought from its @, so that a long run of letters
    is read once."""
    free, at = 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > free and LOCAL[text[start - 1]]:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find(b"@", max(free, at + 1))


def fixed_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the base kinds, by start and kind. Matches that fail the check
    of their kind are dropped."""
    found = [(a, b, 0) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip(b"0")) <= 3 and int(part) <= 255 for part in m[0].split(b".")):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        digits = DIGITS.sub(b"", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 10 <= len(DIGITS.sub(b"", m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def candidates(text: bytes, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Words that may be identifiers and lie outside the spans already taken."""
    found, i = [], 0
    for m in re.finditer(rb"[^\x20\t-\r]*[0-9][^\x20\t-\r]*", text):
        a, b = m.span()
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        core = CANDIDATE.search(m[0])
        if (i == len(taken) or taken[i][0] >= b) and core and len(DIGITS.sub(b"", core[0])) >= 3:
            found.append((a + core.start(), a + core.end()))
    return found


def examine(texts: pa.Array) -> tuple[list, list[list[dict]]]:
    """Per text: its base spans, and the contexts of all identifiers known or possible, with
    positions in code points. A context is the word before, or the two words before. ``seen``
    shares out how often the text has the pattern among the identifiers that follow it."""
    data, bounds = text_bytes(texts)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    words = split_words(texts, lower=True)
    pairs = np.zeros(len(words.key), np.uint64)
    if len(pairs) > 1:
        same = words.row[1:] == words.row[:-1]
        pairs[1:][same] = mix(words.key[:-1][same] * np.uint64(3) + words.key[1:][same])
    raw, spans, contexts = data.tobytes(), [], []
    for row in range(len(texts)):
        begin = int(bounds[row])
        text = raw[begin:int(bounds[row + 1])]
        fixed = fixed_spans(text)
        place = points[begin:int(bounds[row + 1]) + 1] - points[begin]
        spans.append([{"start": int(place[a]), "end": int(place[b]), "kind": k}
                      for a, b, k in fixed])
        marks = [(a, b, True) for a, b, _ in fixed] + [
            (a, b, False) for a, b in candidates(text, fixed)]
        own = slice(words.first[row], words.first[row + 1])
        sorted_keys = [np.sort(keys[own]) for keys in (words.key, pairs)]
        found = []
        for a, b, known in marks:
            before = int(np.searchsorted(words.start[own], begin + a, side="right")) - 2
            if before < 0:
                continue
            instance = span_hashes(LOWER[data[begin + a:begin + b]], np.array([0]),
                                   np.array([b - a]))[0]
            for keys, in_order in zip((words.key[own], pairs[own]), sorted_keys, strict=True):
                if key := keys[before]:
                    first, last = (np.searchsorted(in_order, key, side) for side in ("left", "right"))
                    found.append([key, instance, known, int(last - first), int(place[a]), int(place[b])])
        times: dict[int, int] = {}
        for x in found:
            times[x[0]] = times.get(x[0], 0) + 1
        contexts.append([{
            "pattern": int(x[0].astype(np.int64)), "instance": int(x[1].astype(np.int64)),
            "known": x[2], "seen": x[3] / times[x[0]],
            "start": x[4], "end": x[5]} for x in found])
    return spans, contexts


def good_patterns(edges: DataFrame) -> DataFrame:
    """Patterns that introduce identifiers, from (pattern, instance, known, n, seen).

    A pattern's score is the share of its appearances that a known identifier follows, each
    counted by its own score. An instance that no base kind knows has the best score of its
    patterns. A pattern needs ``MIN_SEEDS`` different known instances.
    """
    def trusted(scored: DataFrame) -> DataFrame:
        return scored.groupBy("pattern").agg(
            (F.sum(F.col("score") * F.col("n")) / F.sum("seen")).alias("trust"),
            F.count_if(F.col("score") >= MIN_SCORE).alias("seeds"),
        ).where((F.col("seeds") >= MIN_SEEDS) & (F.col("trust") >= MIN_SCORE))

    patterns = trusted(edges.withColumn("score", F.col("known").cast("double")))
    for _ in range(ROUNDS - 1):
        instances = edges.where("not known").join(patterns, "pattern").groupBy("instance").agg(
            F.max(F.least("trust", F.lit(1.0))).alias("better"))
        patterns = trusted(edges.join(instances, "instance", "left").withColumn(
            "score", F.greatest(F.col("known").cast("double"), F.coalesce("better", F.lit(0.0)))))
    return patterns.select("pattern")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(id, base, spans) per document, each an array of (start, end, kind) in code points by
    start and kind: ``base`` has the fixed kinds, ``spans`` the learned ones (``id``) too.
    Null texts count as empty; rows with equal or null ids are documents of their own."""
    found = spans_beside(docs.select(F.col(id_column).alias("carried"),
                                     F.col(text_column).alias("text")))
    return found.select(F.col("carried").alias(id_column), "base", "spans")


def spans_beside(rows: DataFrame) -> DataFrame:
    """(carried, base, spans) for each row (carried, text): what is carried stays beside the
    spans of its own text, so rows need no key."""
    kind = rows.schema["carried"].dataType.simpleString()
    span = "array<struct<start: bigint, end: bigint, kind: int>>"
    context = ("array<struct<pattern: bigint, instance: bigint, known: boolean, seen: double, "
               "start: bigint, end: bigint>>")
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                    ("kind", pa.int32())]))
    context_type = pa.list_(pa.struct([
        ("pattern", pa.int64()), ("instance", pa.int64()), ("known", pa.bool_()),
        ("seen", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        spans, contexts = examine(part.column("text"))
        return pa.RecordBatch.from_pydict({
            "carried": part.column("carried"), "base": pa.array(spans, span_type),
            "contexts": pa.array(contexts, context_type)})

    seen = saved(map_text(rows, "text", f"carried {kind}, base {span}, contexts {context}", run)
                 ).withColumn("row", F.monotonically_increasing_id())
    contexts = seen.select("row", F.inline("contexts"))
    edges = saved(contexts.groupBy("pattern", "instance").agg(
        F.max("known").alias("known"), F.count("*").alias("n"), F.sum("seen").alias("seen")))
    learned = (contexts.where("not known").join(good_patterns(edges), "pattern")
               .select("row", "start", "end").distinct().groupBy("row").agg(F.collect_list(
                   F.struct("start", "end", F.lit(len(KINDS)).alias("kind"))).alias("more")))
    by_start = F.concat("base", F.coalesce("more", F.array().cast(span)))
    return seen.join(learned, "row", "left").select(
        "carried", "base",
        F.array_sort(by_start, lambda a, b: F.when(
            (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["kind"] < b["kind"])),
            -1).otherwise(1)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, FOUND]))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    number = [*KINDS, FOUND].index(kind)
    return F.size(F.filter(spans, lambda x: x["kind"] == number)).cast("long")


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind, as in ``<email>``; of overlapping
    spans the first counts. Rows may share an id or have none, and other columns may have any
    name. A null text becomes an empty one."""
    # columns go by number until the end
    whole = F.struct(*[docs[name].alias(f"c{i}") for i, name in enumerate(docs.columns)])
    found = spans_beside(docs.select(whole.alias("carried"), F.col(text_column).alias("text")))
    kinds = ", ".join(f"c{i} {field.dataType.simpleString()}" for i, field in enumerate(docs.schema))
    at = docs.columns.index(text_column)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column(at).to_pylist()
        for i, found in enumerate(part.column("spans").to_pylist()):
            if found:
                texts[i] = masked(texts[i], [(x["start"], x["end"], x["kind"]) for x in found])
        return part.set_column(at, f"c{at}", pa.array(texts, pa.string())).select(
            [name for name in part.schema.names if name != "spans"])

    return map_text(found.select("carried.*", "spans"), f"c{at}", kinds, run).toDF(*docs.columns)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{[*KINDS, FOUND][kind]}>"]
            at = end
    return "".join([*parts, text[at:]])
