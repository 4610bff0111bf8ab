"""Text quality from labelled documents: a linear model on Naive Bayes features.

Features are n-grams of words, in lower case, and n-grams of word *shapes*, which hold for
words and languages never seen: a shape keeps the order of letter case, digits and marks, and
tells a word that repeats the one before. Each n-gram's indicator is scaled by its log-count ratio between the classes, and a
hinge-loss model is fitted to that by dual coordinate descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.corpus import map_text, with_python
from fleetflow.llm.words import Words, span_hashes, split_words, window_hashes

FEATURE_BITS = 21  # the first tells words from shapes
MAX_WORDS = 3
MAX_ROWS = 20_000
KEEP_SCORE = 0.7
COST = 1.0
ROUNDS = 20

# a letter's case, a digit and each mark are told apart; bytes of other letters say nothing
SHAPES = np.zeros(256, np.uint8)
SHAPES[33:127] = np.arange(33, 127)
SHAPES[ord("a"):ord("z") + 1] = ord("a")
SHAPES[ord("A"):ord("Z") + 1] = ord("A")
SHAPES[ord("0"):ord("9") + 1] = ord("0")
REPEATED = np.uint64(0x5DEECE66D)


def word_shapes(words: Words) -> np.ndarray:
    """A hash of each word's shape: its kinds of characters in order, runs taken as one."""
    shapes = SHAPES[words.data]
    at = np.flatnonzero(shapes)
    word = np.searchsorted(words.start, at, side="right") - 1
    changes = np.ones(len(at), bool)
    changes[1:] = (shapes[at[1:]] != shapes[at[:-1]]) | (word[1:] != word[:-1])
    runs, word = shapes[at[changes]], word[changes]
    start = np.searchsorted(word, np.arange(len(words.key)))
    end = np.searchsorted(word, np.arange(len(words.key)), side="right")
    found = np.zeros(len(words.key), np.uint64)
    shaped = end > start
    found[shaped] = span_hashes(runs, start[shaped], end[shaped])
    again = (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])
    found[1:][again] ^= REPEATED
    return found


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different features of each text, as (text, feature) in order of texts."""
    words = split_words(texts)
    shaped = words._replace(key=word_shapes(words))
    pairs = []
    for kind, some in enumerate((shaped, split_words(texts, lower=True))):
        for width in range(1, MAX_WORDS + 1):
            value, at = window_hashes(some, width)
            feature = (value >> np.uint64(65 - FEATURE_BITS)).astype(np.int64)
            pairs.append(some.row[at] << FEATURE_BITS | kind << (FEATURE_BITS - 1) | feature)
    both = np.unique(np.concatenate(pairs))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


class Model(NamedTuple):
    """Weights of the features, and how a margin becomes a probability."""

    weights: np.ndarray
    scales: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 per text; one without words is scored by the bias."""
        row, feature = text_features(texts)
        n = len(texts)
        norm = np.sqrt(np.bincount(row, self.scales[feature] ** 2, n))
        margin = np.bincount(row, self.weights[feature], n) / np.maximum(norm, 1e-9) + self.bias
        return probability(self.slope * margin + self.shift)


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def dual_descent(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) of the hinge-loss model, one dual variable at a time.
    The classes count alike, however many rows each has."""
    random = np.random.default_rng(11)
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    share = np.bincount((labels > 0).astype(int), minlength=2) / len(labels)
    limit = COST / (2 * share[(labels > 0).astype(int)])
    dual = np.zeros(len(rows))
    for _ in range(ROUNDS):
        largest = 0.0
        for i in random.permutation(len(rows)):
            at, values = rows[i]
            slope = labels[i] * (weights[at] @ values) - 1
            new = min(max(dual[i] - slope / (values @ values), 0.0), limit[i])
            if new != dual[i]:
                weights[at] += (new - dual[i]) * labels[i] * values
                largest = max(largest, abs(new - dual[i]))
                dual[i] = new
        if largest < 1e-3:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the probability of label 1 by Newton's method, slightly damped."""
    x, y = np.stack((margins, np.ones_like(margins)), axis=1), (labels > 0).astype(float)
    y = y * (1 - 2 / (len(y) + 2)) + 1 / (len(y) + 2)
    at = np.array([1.0, 0.0])
    for _ in range(30):
        p = probability(x @ at)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                               x.T @ (p - y) + 1e-3 * (at - [1.0, 0.0]))
        at = at - np.clip(step, -2, 2)
    return float(max(at[0], 1e-3)), float(at[1])


def fit(features: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit the model; every fifth row only sets how margins become probabilities. With
    one class alone, or none, every text gets the share of label 1 among rows and two more."""
    size = 1 << FEATURE_BITS
    positive = labels > 0
    if positive.all() or not positive.any():
        share = (positive.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(size), np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, size))
    for at, one in zip(features, positive, strict=True):
        counts[int(one), at] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[counts.sum(axis=0) == 2] = 0  # a feature never seen says nothing
    rows = []
    for at in features:
        values = ratio[at] / max(np.linalg.norm(ratio[at]), 1e-9)
        rows.append((np.append(at, np.int32(size)), np.append(values, 1.0).astype(np.float32)))
    signs = np.where(positive, 1.0, -1.0)
    learn = np.arange(len(rows)) % 5 != 4
    if len(set(signs[learn])) < 2 or learn.all():
        learn[:] = True
    weights = dual_descent([rows[i] for i in np.flatnonzero(learn)], signs[learn])
    rest = np.flatnonzero(~learn) if not learn.all() else np.arange(len(rows))
    margins = np.array([weights[rows[i][0]] @ rows[i][1] for i in rest])
    slope, shift = fit_sigmoid(margins, signs[rest])
    return Model(weights[:size] * ratio, ratio, float(weights[size]), slope, shift)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality",
          max_rows: int = MAX_ROWS) -> Model:
    """Fit the model in one task, on at most ``max_rows`` labelled documents: those whose ids
    have the lowest hashes. Rows of ``labels`` without an id or label are not used."""
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .select(F.col(id_column).alias("id"),
                      F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "label", "text")
    kind = rows.schema["id"].dataType.simpleString()

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        row, feature = text_features(part.column("text"))
        ends = np.searchsorted(row, np.arange(part.num_rows + 1))
        return pa.RecordBatch.from_pydict({
            "id": part.column("id"), "label": part.column("label"),
            "features": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(feature, pa.int32()))})

    def learn(batches):
        features, known = [], []
        for batch in batches:
            features += [x.values.to_numpy() for x in batch.column("features")]
            known.append(batch.column("label").to_numpy())
        model = fit(features, np.concatenate([*known, np.empty(0, np.int32)]))
        yield pa.RecordBatch.from_pydict({
            "weights": [model.weights.astype(np.float32).tobytes()],
            "scales": [model.scales.astype(np.float32).tobytes()],
            "bias": [model.bias], "slope": [model.slope], "shift": [model.shift]})

    extracted = map_text(rows, "text", f"id {kind}, label int, features array<int>", extract)
    # every task extracts its own rows' features; only these meet in one task
    found = with_python(extracted.repartition(1).sortWithinPartitions(F.xxhash64("id"), "label")
                        ).mapInArrow(learn, "weights binary, scales binary, bias double, "
                                     "slope double, shift double").first()
    if found is None:
        return fit([], np.empty(0))
    return Model(np.frombuffer(found["weights"], np.float32),
                 np.frombuffer(found["scales"], np.float32),
                 found["bias"], found["slope"], found["shift"])


def score(docs: DataFrame, model: Model, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """(id, score) per document, from its text alone; a null text counts as empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_text(rows, "text", f"id {kind}, score double", lambda part:
                    pa.RecordBatch.from_pydict({"id": part.column("id"),
                                                "score": model.scores(part.column("text"))})
                    ).select(F.col("id").alias(id_column), "score")


def keep_good(docs: DataFrame, model: Model, text_column: str = "text",
              min_score: float = KEEP_SCORE) -> DataFrame:
    """The documents whose text scores at least ``min_score``, all columns as they were but for
    null texts, which become empty ones."""
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(model.scores(part.column(text_column)) >= min_score))

    return map_text(docs, text_column, kinds, run)
