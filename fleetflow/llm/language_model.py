"""A word-pair language model in memory-mapped files, trained on a corpus and applied to it.

The model is a trie of two levels. The first has all words in order of their hashes, with
exact counts; a word's id is its place there. The second has the successors of each word that
were seen. Pointers lead from a word to its successors: they ascend and are
Elias-Fano coded. Successors are sorted within their context, where a search finds them, and
each has its smoothed probability in one byte. Both levels are cut into files by range, so no
task holds a whole level while it is made, and readers map the files instead of loading them.

Probabilities are smoothed by absolute discounting: a seen pair has (n - 0.75) / c(first word)
plus the context's left-over mass times the single word's probability; an unseen one has the
latter alone.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import monotone
from fleetflow.llm.corpus import map_text, saved, with_python
from fleetflow.llm.storage import arrays_to_chunks, new_folder, open_arrays, write_file
from fleetflow.llm.words import split_words

END = np.int64(-0x61C8864680B583EB)
DISCOUNT = 0.75
STEPS = 32  # of a quantised probability, per power of ten
FILE_TOKENS = 1 << 21
FILES = "low bigint, high bigint, n bigint, uri string"


class Level(NamedTuple):
    """Files of one level by range of keys: first key, number of entries before, and place."""

    low: tuple[int, ...]
    before: tuple[int, ...]
    uri: tuple[str, ...]


class Model(NamedTuple):
    words: Level
    pairs: Level
    tokens: int
    distinct: int

    def single(self, count: np.ndarray) -> np.ndarray:
        """Probability of a word that was seen ``count`` times."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


@lru_cache(maxsize=4096)
def mapped(uri: str) -> dict[str, np.ndarray]:
    return open_arrays(uri)


def quantised(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * np.log10(np.maximum(probability, 1e-9))), 0, 255).astype(
        np.uint8)


def restored(code: np.ndarray) -> np.ndarray:
    return 10.0 ** (-code.astype(np.float64) / STEPS)


def by_file(level: Level, keys: np.ndarray):
    """For keys in ascending order: each file that may hold some, with their range."""
    cuts = np.searchsorted(keys, np.array(level.low[1:], np.int64))
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)], strict=True)):
        if a < b and i < len(level.uri):
            yield level.before[i], mapped(level.uri[i]), slice(a, b)


def look_up_words(model: Model, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and count of each word; -1 and 0 if it is unknown."""
    unique, place = np.unique(keys, return_inverse=True)
    ids, counts = np.full(len(unique), -1), np.zeros(len(unique), np.int64)
    for before, file, some in by_file(model.words, unique):
        at = np.minimum(np.searchsorted(file["key"], unique[some]), len(file["key"]) - 1)
        known = file["key"][at] == unique[some]
        ids[some] = np.where(known, before + at, -1)
        counts[some] = np.where(known, file["count"][at], 0)
    return ids[place], counts[place]


def look_up_pairs(model: Model, first: np.ndarray,
                  second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stored probability of each pair of ids (0 if not stored), and the left-over mass of
    its context (1 if the context has no successors)."""
    pairs, place = np.unique(first << 32 | second + 1, return_inverse=True)
    found, left = np.zeros(len(pairs)), np.ones(len(pairs))
    for _, file, some in by_file(model.pairs, pairs):
        context = (pairs[some] >> 32) - file["first"][0]
        inside = (context >= 0) & (context < len(file["left"]))
        at = np.where(inside, context, 0)
        low, high = (monotone.get(file, at + i) for i in (0, 1))
        inside &= high > low
        left[some] = np.where(inside, restored(file["left"][at]), 1.0)
        wanted, end, last = pairs[some] & 0xFFFFFFFF, high, len(file["next"]) - 1
        while (low < high).any():  # all contexts are searched at once
            middle = (low + high) // 2
            less = file["next"][np.minimum(middle, last)] < wanted
            low, high = (np.where(less & (low < high), middle + 1, low),
                         np.where(less, high, np.minimum(high, middle)))
        seen = inside & (low < end) & (file["next"][np.minimum(low, last)] == wanted)
        found[some] = np.where(seen, restored(file["code"][np.minimum(low, last)]), 0.0)
    return found[place], left[place]


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text's words, and where each text starts."""
    words = split_words(texts, lower=True)
    return (np.insert(words.key.view(np.int64), words.first[1:], END),
            words.first + np.arange(len(words.first)))


def contexts_of(ids: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The id before each token; an end stands before a text's first one."""
    before = np.concatenate(([end], ids[:-1]))
    before[bounds[:-1]] = end
    return before


def listed(files: DataFrame, tight: bool = False) -> Level:
    """The list of a level's files, one small row each. ``tight``: a file whose first context
    does not begin in the one before starts with that context, not with its first pair."""
    rows = sorted(files.collect(), key=lambda row: row["low"])
    low = [row["low"] for row in rows]
    if tight:
        ends = [-1] + [row["high"] >> 32 for row in rows[:-1]]
        low = [x if x >> 32 == end else x >> 32 << 32 for x, end in zip(low, ends, strict=True)]
    before = np.cumsum([0] + [row["n"] for row in rows])[:-1].tolist()
    return Level(tuple(low), tuple(before), tuple(row["uri"] for row in rows))


def write_level(rows: DataFrame, key: str, folder: str, name: str, arrays) -> DataFrame:
    """Sort rows by key over all tasks; each task writes its range as one file."""

    def write(batches):
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            uri = write_file(folder, name, arrays_to_chunks(arrays(table)))
            yield pa.RecordBatch.from_pydict(file_row(table[key].to_numpy(), uri))

    ordered = rows.repartitionByRange(key).sortWithinPartitions(key)
    return saved(with_python(ordered).mapInArrow(write, FILES))


def file_row(keys: np.ndarray, uri: str) -> dict[str, object]:
    return {"low": keys[:1], "high": keys[-1:], "n": [len(keys)], "uri": [uri]}


def word_arrays(table: pa.Table) -> dict[str, np.ndarray]:
    return {"key": table["key"].to_numpy(), "count": table["n"].to_numpy()}


def frequent_words(words: DataFrame, model: Model, min_count: int) -> dict[int, int]:
    """Ids and counts of the words seen more than ``min_count`` times."""

    def find(batches):
        for batch in batches:
            if batch.num_rows:
                ids, counts = look_up_words(model, batch.column("key").to_numpy())
                yield pa.RecordBatch.from_pydict({"id": ids, "n": counts})

    rows = with_python(words.where(F.col("n") > min_count)).mapInArrow(find, "id bigint, n bigint")
    return {row["id"]: row["n"] for row in rows.collect()}


def pair_cuts(model: Model, frequent: dict[int, int], share: int) -> np.ndarray:
    """Where pairs are cut into ranges that about ``share`` tokens fall into.

    Ids follow the words' hashes, so equal ranges of ids have about as many tokens each, but
    for frequent words. Such a word has ranges of its own, cut by the word that follows.
    """
    ranges = -(-model.tokens // share)
    cuts = {i * model.distinct // ranges << 32 for i in range(1, ranges)}
    for word, count in frequent.items():
        pieces = -(-count // share)
        cuts |= {(word << 32) + i * model.distinct // pieces for i in range(pieces)}
        cuts.add(word + 1 << 32)
    return np.array(sorted(cuts), np.int64)


def pair_arrays(model: Model, pair: np.ndarray, n: np.ndarray,
                successors: int | None = None) -> dict[str, np.ndarray]:
    """Successors with their probabilities, and for each context from the first to the last
    its left-over mass and the pointer to its successors. ``successors``: how many the only
    context has, if some of them are in other files."""
    first = pair[0] >> 32
    context = (pair >> 32) - first
    pointers = np.searchsorted(context, np.arange(context[-1] + 2))
    total = count_of_ids(model, first + np.arange(context[-1] + 1))
    left = DISCOUNT * (np.diff(pointers) if successors is None else successors) / total
    single = model.single(count_of_ids(model, (pair & 0xFFFFFFFF) - 1))
    probability = (n - DISCOUNT) / total[context] + left[context] * single
    return {"first": np.array([first]), "left": quantised(left),
            "next": (pair & 0xFFFFFFFF).astype(np.uint32),
            "code": quantised(probability), **monotone.encode(pointers)}


def write_pairs(counts: DataFrame, ranges: int, model: Model, frequent: dict[int, int],
                folder: str) -> DataFrame:
    """Add up the counts (range, pair, n) of each range in a task, which writes it as one file.

    A frequent word's left-over mass depends on all its files. They hold plain counts at first
    and are written again when the number of its successors is known.
    """

    def write(batches):
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            pair = table["pair"].to_numpy()
            new = np.flatnonzero(np.diff(pair, prepend=-1))
            pair, n = pair[new], np.add.reduceat(table["n"].to_numpy(), new)
            context = int(pair[0] >> 32)
            shared = context if context in frequent else None
            arrays = pair_arrays(model, pair, n) if shared is None else {"pair": pair, "n": n}
            uri = write_file(folder, "pairs", arrays_to_chunks(arrays))
            yield pa.RecordBatch.from_pydict(
                file_row(pair, uri) | {"shared": pa.array([shared], pa.int64())})

    dealt = counts.repartitionById(ranges, "range").select("pair", "n").sortWithinPartitions("pair")
    files = saved(with_python(dealt).mapInArrow(write, f"{FILES}, shared bigint"))
    if not frequent:
        return files
    successors = {row["shared"]: row["n"] for row in files.where("shared is not null").groupBy(
        "shared").agg(F.sum("n").alias("n")).collect()}

    def finish(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counted = open_arrays(row["uri"])
                arrays = pair_arrays(model, counted["pair"], counted["n"], successors[row["shared"]])
                uri = write_file(folder, "pairs", arrays_to_chunks(arrays))
                yield pa.RecordBatch.from_pydict(file_row(counted["pair"], uri))

    finished = with_python(files.where("shared is not null")).mapInArrow(finish, FILES)
    return files.where("shared is null").drop("shared").union(finished)


def train(docs: DataFrame, text_column: str = "text", folder: str | None = None,
          share: int = FILE_TOKENS) -> Model:
    """Count words and pairs over all texts and write the model's files. About ``share`` tokens
    go into a file of pairs."""
    folder = folder or new_folder(docs.sparkSession, "language_model")
    texts = docs.select(F.col(text_column).alias("text"))

    def count_words(part: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(tokens_of(part.column("text"))[0], return_counts=True)
        return pa.RecordBatch.from_pydict({"key": keys, "n": counts})

    words = saved(map_text(texts, "text", "key bigint, n bigint", count_words)
                  .groupBy("key").agg(F.sum("n").alias("n")))
    totals = words.agg(F.sum("n"), F.count("*")).first()
    nothing = Level((), (), ())
    if not totals[1]:
        return Model(nothing, nothing, 0, 0)
    model = Model(listed(write_level(words, "key", folder, "words", word_arrays)), nothing, totals[0], totals[1])
    frequent = frequent_words(words, model, share)
    cuts = pair_cuts(model, frequent, share)

    def count_pairs(part: pa.RecordBatch) -> pa.RecordBatch:
        keys, bounds = tokens_of(part.column("text"))
        ids, _ = look_up_words(model, keys)
        before = contexts_of(ids, bounds, int(ids[bounds[1] - 1]))
        pairs, n = np.unique(before << 32 | ids + 1, return_counts=True)
        return pa.RecordBatch.from_pydict({
            "range": np.searchsorted(cuts, pairs, side="right").astype(np.int32), "pair": pairs, "n": n})

    counts = map_text(texts, "text", "range int, pair bigint, n bigint", count_pairs)
    return model._replace(pairs=listed(
        write_pairs(counts, len(cuts) + 1, model, frequent, folder), tight=True))


def count_of_ids(model: Model, ids: np.ndarray) -> np.ndarray:
    """How often the words with these ids were seen."""
    file = np.searchsorted(model.words.before, ids, side="right") - 1
    found = np.zeros(len(ids), np.int64)
    for i in np.unique(file):
        some = file == i
        found[some] = mapped(model.words.uri[i])["count"][ids[some] - model.words.before[i]]
    return found


def score(docs: DataFrame, model: Model, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Log10 probability of each text: (id, n_tokens, n_known, base_score, score).

    ``base_score`` is that of single words, ``score`` that of the whole model. A null text
    counts as empty: it is an end alone.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        keys, bounds = tokens_of(part.column("text"))
        ids, counts = look_up_words(model, keys)
        single = model.single(counts)
        before = contexts_of(ids, bounds, int(ids[bounds[1] - 1]))
        pair, left = np.zeros(len(ids)), np.ones(len(ids))
        seen = before >= 0
        pair[seen], left[seen] = look_up_pairs(model, before[seen], ids[seen])
        whole = np.where(pair > 0, pair, left * single)
        starts = bounds[:-1]
        return pa.RecordBatch.from_pydict({
            "id": part.column("id"), "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(single), starts),
            "score": np.add.reduceat(np.log10(whole), starts)})

    return map_text(rows, "text", f"id {kind}, n_tokens bigint, n_known bigint, "
                    "base_score double, score double", run).withColumnRenamed("id", id_column)
