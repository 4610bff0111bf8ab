"""License notices in texts, found by diagonal voting with joins and groupings alone.

Each pair of neighbouring words of a text meets the places where a template has the same
pair, and votes for the offset between the two: the diagonal. A template that stands in the
text gathers its votes on one diagonal; left-out or added words move the rest of them to a
neighbouring one. So neighbouring diagonals are merged, and a span counts if it covers enough
of the template's pairs, or all but those of one changed word. The words that tell one license
from another may not be the changed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# short names that count only where their words stand next to each other
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
# sentences of common license notices, which may be slightly changed in a text
NOTICES = [
    ("all-rights-reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
]
MAX_SHIFT = 3
MIN_COVER = 0.8
# a changed word breaks two pairs; templates of fewer than four would keep less than half
CHANGED_PAIRS = 2
NAMES = ["apache", "attribution", "gnu", "mit", "mozilla", "nc", "sa"]
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, in lower case."""
    return F.filter(F.split(F.lower(text), NO_WORD), lambda word: word != "")


def word_pairs(rows: DataFrame) -> DataFrame:
    """Each word of ``words`` with its place and the next word; the last has none. A row
    without words stays, with nulls."""
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    others = [name for name in rows.columns if name != "words"]
    zipped = rows.select(*others, F.posexplode_outer(F.arrays_zip(
        F.col("words").alias("a"), following.alias("b"))).alias("place", "pair"))
    return zipped.select(*others, "place", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))


def named_words(words: Column) -> Column:
    """A bit for each word of a template that is one of ``NAMES``."""
    bits = F.transform(words, lambda word, place: F.when(
        word.isin(NAMES), F.call_function("shiftleft", F.lit(1).cast("long"), place)
    ).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def template_pairs(spark: SparkSession, phrases: list[tuple[str, str]],
                   notices: list[tuple[str, str]]) -> DataFrame:
    """All templates' word pairs with their hash and bit, a row each. The templates are part
    of the code, so the table is small. One holds up to 63 pairs."""
    listed = [(i, label, text, i < len(phrases))
              for i, (label, text) in enumerate([*phrases, *notices])]
    if any(len(text.split()) > 64 for _, _, text, _ in listed):
        raise ValueError("a template may have 64 words at most")
    rows = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"),
                 F.lit(exact).alias("exact"), words(F.lit(text)).alias("words"))
        for i, label, text, exact in listed])))
    pairs = word_pairs(rows.withColumn("pairs", F.size("words") - 1).withColumn(
        "names", named_words(F.col("words")))).where("b is not null")
    return pairs.select("template", "label", "exact", "pairs", "names", F.col("place").alias("at"),
                        F.pow(F.lit(2.0), "place").cast("long").alias("bit"),
                        F.xxhash64("a", "b").alias("key"), F.col("a").alias("ta"),
                        F.col("b").alias("tb"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_exact`` places of a phrase with the
    first and last of them (words from 0; null if none), ``exact_labels``, ``labels`` (of
    notices too; both sorted, comma-joined), ``score`` (the best cover, 0 to 1) and ``spans``
    (label, first and last word) of all that was found. Null texts count as empty; rows with
    equal or null ids are documents of their own."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        words(F.coalesce(F.col(text_column), F.lit(""))).alias("words"))
    pairs = word_pairs(texts.withColumn("n_words", F.size("words").cast("long")))
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    doc = ["row", "id", "n_words"]
    template = ["template", "label", "exact", "pairs", "names"]
    met = pairs.withColumn("key", F.xxhash64("a", "b")).join(
        templates, ["key"], "left").withColumn(
        "same", (F.col("a") == F.col("ta")) & (F.col("b") == F.col("tb")))
    # a pair that meets no template only says that its document exists
    hit = {name: F.when(F.col("same"), F.col(name)).alias(name) for name in template}
    diagonals = met.groupBy(*doc, *hit.values(), F.when(
        F.col("same"), F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.when(F.col("same"), F.col("bit"))).alias("cover"),
        F.min(F.when(F.col("same"), F.col("place"))).alias("first"),
        (F.max(F.when(F.col("same"), F.col("place"))) + 1).alias("last"))
    # a phrase has all its pairs on one diagonal; a notice may have moved by a few words
    line = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(line) > MAX_SHIFT)
    runs = diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("new").over(line))
    spans = runs.groupBy(*doc, *template, "run").agg(
        F.bit_or("cover").alias("bits"),
        F.min("first").alias("first"), F.max("last").alias("last")).withColumn(
        "cover", F.bit_count("bits") / F.col("pairs"))
    # a pair covers its own word and the next
    covered = F.col("bits").bitwiseOR(F.shiftleft("bits", 1))
    one_changed = ((F.col("pairs") >= 2 * CHANGED_PAIRS)
                   & (F.bit_count("bits") >= F.col("pairs") - CHANGED_PAIRS)
                   & (covered.bitwiseAND(F.col("names")) == F.col("names")))
    found = F.when(F.col("exact"), F.col("cover") == 1).otherwise(
        ((F.col("cover") >= MIN_COVER) | one_changed)
        & (F.col("last") - F.col("first") <= F.col("pairs") + MAX_SHIFT))
    place = F.when(found & F.col("exact"), F.col("first").cast("long"))

    def listed(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    return spans.groupBy(*doc).agg(
        F.count(place).alias("n_exact"), F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        listed(F.when(place.isNotNull(), F.col("label"))).alias("exact_labels"),
        listed(F.when(found, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("cover"))), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(found, F.struct("label", "first", "last"))).alias("spans"),
    ).drop("row").withColumnRenamed("id", id_column)
