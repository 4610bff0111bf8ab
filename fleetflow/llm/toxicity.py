"""Toxicity of texts from labelled documents: a linear model on character n-grams.

Features are the runs of three to eight characters that a text has, in lower case and with a
space at both ends. They need no words, so they hold in any script and for changed spellings.
Each is scaled by its naive Bayes log-count ratio: how much more often toxic documents have it
than others. Few n-grams set toxic texts apart, and the scale lets these outweigh the many that
any text has. A logistic model is fitted to the scaled features.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.corpus import map_text, saved, with_python

GRAMS = (3, 4, 5, 6, 8)
FEATURE_BITS = 20
SLICE_BYTES = 1 << 19  # a text takes some hundred times its room while its features are found
MAX_ROWS = 4_000
TOXIC_SCORE = 0.5
ROUNDS = 12
RATE = 0.5
PENALTY = 1e-4
SURE = 3.5
SPREAD, FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def text_features(texts: pa.Array, telling: np.ndarray | None = None
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each text, hashed, as (text, feature) in order of texts. With
    ``telling``, marks of features, only the marked ones."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    size = np.fromiter(map(len, padded), np.int64, len(padded))
    points = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4")
    ends = np.cumsum(size)
    codes = (points + np.uint64(1)) * SPREAD
    value, found = codes, []
    for width in range(2, max(GRAMS) + 1):
        value = (value[:-1] ^ (value[:-1] >> np.uint64(29))) * FACTOR + codes[width - 1:]
        if width in GRAMS:
            feature = (value >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            at = np.arange(len(value)) if telling is None else np.flatnonzero(telling[feature])
            row = np.searchsorted(ends, at, side="right")
            inside = at + width <= ends[row]
            found.append((row << FEATURE_BITS | feature[at])[inside])
    both = np.unique(np.concatenate(found))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


class Model(NamedTuple):
    """Weight and scale of each feature, and the bias."""

    weights: np.ndarray
    scales: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 per text; one without n-grams is scored by the bias."""
        row, feature = text_features(texts, self.scales != 0)
        norm = np.sqrt(np.bincount(row, self.scales[feature] ** 2, len(texts)))
        margin = np.bincount(row, self.weights[feature], len(texts)) / np.maximum(norm, 1e-9)
        return probability(margin + self.bias)


def probability(margin: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(features: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray) -> Model:
    """Fit the logistic model to scaled features, one text at a time, with steps that shrink
    for each feature as it is used (AdaGrad). With one class alone, or none, every text gets the
    share of label 1 among the rows and two more."""
    positive = labels > 0
    if positive.all() or not positive.any():
        share = (positive.sum() + 1) / (len(labels) + 2)
        nothing = np.zeros(len(ratio), np.float32)
        return Model(nothing, nothing, float(np.log(share / (1 - share))))
    values = [ratio[at] / max(np.linalg.norm(ratio[at]), 1e-9) for at in features]
    random = np.random.default_rng(5)
    weights, used = np.zeros(len(ratio)), np.full(len(ratio), 1e-6)
    bias, bias_used = 0.0, 1e-6
    for _ in range(ROUNDS):
        for i in random.permutation(len(features)):
            at, x = features[i], values[i]
            error = float(probability(weights[at] @ x + bias)) - positive[i]
            step = error * x + PENALTY * weights[at]
            used[at] += step * step
            weights[at] -= RATE * step / np.sqrt(used[at])
            bias_used += error * error
            bias -= RATE * error / np.sqrt(bias_used)
    return Model((weights * ratio).astype(np.float32), ratio.astype(np.float32), bias)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str,
                   label_column: str, max_rows: int) -> DataFrame:
    """(id, label, text) of at most ``max_rows / 2`` labelled ids of each label, chosen by the
    hashes of their ids."""
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), (F.col(label_column) > 0).cast("int").alias("label"))
    chosen = reduce(DataFrame.union, [
        known.where(F.col("label") == i).orderBy(F.xxhash64("id"), "id").limit(max_rows // 2)
        for i in (0, 1)])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "label", "text")


def log_count_ratios(rows: DataFrame) -> np.ndarray:
    """How much more often positive texts have each feature, as a logarithm. Where chance alone
    may explain it (within ``SURE`` standard errors), it is 0: the feature says nothing."""
    texts = {row["label"]: row["n"] + 1.0 for row in
             rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    ratio = np.zeros(1 << FEATURE_BITS)
    if len(texts) < 2:
        return ratio

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        row, feature = text_features(part.column("text"))
        keys, n = np.unique(feature << 1 | part.column("label").to_numpy()[row],
                            return_counts=True)
        return pa.RecordBatch.from_pydict({"feature": keys >> 1, "label": keys & 1, "n": n})

    counts = map_text(rows, "text", "feature bigint, label bigint, n bigint", count, SLICE_BYTES
                      ).groupBy("feature").agg(
        *[(F.sum(F.when(F.col("label") == i, F.col("n")).otherwise(0)) + 0.5).alias(f"n{i}")
          for i in (0, 1)])
    error = F.sqrt(1 / F.col("n0") + 1 / F.col("n1") - 1 / texts[0] - 1 / texts[1])
    told = counts.select("feature", F.log(F.col("n1") / texts[1] * texts[0] / F.col("n0")
                                          ).alias("ratio"), error.alias("error")
                         ).where(F.abs("ratio") > SURE * F.col("error")).toPandas()
    ratio[told["feature"].to_numpy(np.int64)] = told["ratio"].to_numpy()
    return ratio


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic",
          max_rows: int = MAX_ROWS) -> Model:
    """Learn from at most ``max_rows`` labelled documents, of any length.

    Rows of ``labels`` without an id or label are not used; an id that is labelled twice, or
    that several documents share, counts each time. The n-grams of the chosen texts are counted
    over all tasks; one task then fits the model to those that tell the classes apart.
    """
    rows = saved(labelled_texts(docs, labels, id_column, text_column, label_column, max_rows))
    ratio = log_count_ratios(rows)
    telling = ratio != 0

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        row, feature = text_features(part.column("text"), telling)
        ends = np.searchsorted(row, np.arange(part.num_rows + 1))
        return pa.RecordBatch.from_pydict({
            "key": part.column("key"), "label": part.column("label"),
            "features": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(feature, pa.int32()))})

    def learn(batches):
        features, known = [], [np.empty(0, np.int32)]
        for batch in batches:
            features += [x.values.to_numpy() for x in batch.column("features")]
            known.append(batch.column("label").to_numpy())
        model = fit(features, np.concatenate(known), ratio)
        yield pa.RecordBatch.from_pydict({
            "weights": [model.weights.tobytes()], "scales": [model.scales.tobytes()],
            "bias": [model.bias]})

    extracted = map_text(rows.withColumn("key", F.xxhash64("id", "text")), "text",
                         "key bigint, label int, features array<int>", extract, SLICE_BYTES)
    found = with_python(extracted.repartition(1).sortWithinPartitions("key", "label")).mapInArrow(
        learn, "weights binary, scales binary, bias double").first()
    if found is None:
        return fit([], np.empty(0), ratio)
    return Model(np.frombuffer(found["weights"], np.float32),
                 np.frombuffer(found["scales"], np.float32), found["bias"])


def score(docs: DataFrame, model: Model, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """(id, score) per document, from its whole text alone. A null text counts as empty, which
    is scored like one that says nothing; repeated rows are scored each, and an empty table
    gives an empty result."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_text(rows, "text", f"id {kind}, score double", lambda part:
                    pa.RecordBatch.from_pydict({"id": part.column("id"),
                                                "score": model.scores(part.column("text"))}),
                    SLICE_BYTES).select(F.col("id").alias(id_column), "score")
