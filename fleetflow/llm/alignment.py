"""Alignment of two tokenizers' tokens over the same texts.

A byte-level vocabulary (A) and a SentencePiece vocabulary (B) cut each text in their own way.
Where tokens of both end at the same byte, a group ends; two tokens are linked if their bytes
overlap. How often two ids are linked in the whole corpus shows which ids stand for each other.

Both tokenizers report the span of each token, and these spans are the first, coarse cuts. A
token that is only part of a character has the span of the whole character (A), or none (B), so
its end is refined with the bytes that its id stands for.

Texts are cut into segments at places that no token of either vocabulary spans. Equal segments
have equal tokens, so each Python process encodes one once and looks up the rest.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetflow.llm.corpus import map_text
from fleetflow.llm.language_model import Level, by_file, listed, write_level
from fleetflow.llm.storage import new_folder
from fleetflow.llm.tokens import ranges
from fleetflow.llm.words import SPACE, span_hashes, text_bytes

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20  # the groups of a text take some five times its room
KNOWN_SEGMENTS = 700_000
JOINED_SEGMENTS = 5_000
BLANK, APOSTROPHE = 32, 39
ALPHANUMERIC = np.isin(np.arange(256), [b for b in range(128) if chr(b).isalnum()])
# first bytes of the characters that may be white space outside ASCII
WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_symbols() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for: printable ones stand
    for themselves, the others follow from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The bytes of each id, all in a row."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(token) for token in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decoded(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.start[ids], self.length[ids])]

    def neighbours(self) -> np.ndarray:
        """Which bytes stand side by side in some token, as a table of 256 x 256 marks."""
        found = np.zeros((256, 256), bool)
        inside = np.ones(len(self.data), bool)
        inside[self.start[self.length > 0]] = False
        at = np.flatnonzero(inside)
        found[self.data[at - 1], self.data[at]] = True
        return found


class Encoders:
    """Both tokenizers, and the ends of their tokens in bytes."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        symbols = byte_symbols()
        names = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        special = {i for i, token in self.a.get_added_tokens_decoder().items() if token.special}
        self.bytes_a = Vocabulary([b"" if i in special else bytes(symbols[s] for s in name)
                                   for name, i in names])
        b = self.b
        self.bytes_b = Vocabulary([
            b"" if b.is_control(i) or b.is_unknown(i)
            else bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i)
            else b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(b.get_piece_size())])
        self.safe = ~(self.bytes_a.neighbours() | self.bytes_b.neighbours())

    def ends_a(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self.a.encode(text, add_special_tokens=False)
        ids, spans = np.array(found.ids, np.int64), np.array(found.offsets).reshape(-1, 2)
        character = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        return ids, refined(character[spans[:, 0]], character[spans[:, 1]], self.bytes_a, ids)

    def ends_b(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        # the line break keeps the space that the tokenizer adds away from the text; the two
        # pieces are left out again
        found = self.b.encode(["\n" + text], return_type="proto", num_threads=1)[0].pieces[2:]
        ids = np.array([piece.id for piece in found], np.int64)
        begin = np.array([piece.begin for piece in found], np.int64)
        end = np.array([piece.end for piece in found], np.int64)
        return ids, refined(begin - 1, end - 1, self.bytes_b, ids)

    def cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where segments start: at each text, and wherever a cut changes no token. No token
        spans such a place, and runs of white space and apostrophes, which tokenizer A reads
        together with what follows, stay whole."""
        before, after = data[:-1], data[1:]
        white = SPACE[data]
        wide = np.zeros(len(data), bool)  # the character that ends here may be white space
        wide[1:] = data[:-1] == 0xC2
        wide[2:] |= WIDE[data[:-2]]
        run = np.zeros(len(data), bool)
        run[1:] = white[1:] & (white[:-1] | wide[:-1])
        free = self.safe[before, after] & ((after & 0xC0) != 0x80) & ~WIDE[after]
        free &= ~wide[:-1] & ~run[:-1] & ~(white[:-1] & white[1:])
        free &= (after != APOSTROPHE) | ALPHANUMERIC[before]
        starts = np.append(free, False)
        starts = np.concatenate(([True], starts[:-1]))
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        return np.flatnonzero(starts)


def refined(begin: np.ndarray, end: np.ndarray, vocabulary: Vocabulary,
            ids: np.ndarray) -> np.ndarray:
    """Ends of tokens: those of their spans where these are as long as the token's bytes, else
    counted from the bytes of all tokens so far."""
    length = vocabulary.length[ids]
    return np.where(end - begin == length, end, np.cumsum(length))


class Encoded(NamedTuple):
    """What is known of some segments, one after the other: counts, whether both tokenizers
    give their bytes back, links as pairs of ids (B's above A's), and groups as text."""

    numbers: np.ndarray
    whole: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    n_text: np.ndarray
    text: np.ndarray


NOTHING = Encoded(np.empty((0, len(COUNTS)), np.int64), np.empty(0, bool), np.empty(0, np.int64),
                  np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint8))


class SegmentTable:
    """The segments met so far, in order of their hashes. ``counts`` has the corpus-wide counts
    of links; without them only links are kept, and no text."""

    def __init__(self, path_a: str, path_b: str, counts: Level | None = None):
        self.encoders = Encoders(path_a, path_b)
        self.counts = counts
        size = max(len(self.encoders.bytes_a.length), len(self.encoders.bytes_b.length))
        self.decimals = Vocabulary([b"%d," % i for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.known = NOTHING
        self.link_start = self.text_start = np.empty(0, np.int64)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each segment in this table, the first segment of each text (and the
        end), and which texts both tokenizers give back byte for byte. A space leads each."""
        data, bounds = text_bytes(texts)
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], np.uint8(BLANK))
        bounds = bounds + np.concatenate(([0], np.cumsum(filled)))
        if not len(data):
            return np.empty(0, np.int64), bounds, filled
        start = self.encoders.cut(data, bounds)
        end = np.append(start[1:], len(data))
        keys, first, place = np.unique(span_hashes(data, start, end), return_index=True,
                                       return_inverse=True)
        if len(self.keys) > KNOWN_SEGMENTS:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self.learn(keys[new], data, start[first[new]], end[first[new]])
        at = np.searchsorted(self.keys, keys)[place]
        first_segment = np.searchsorted(start, bounds)
        broken = np.concatenate(([0], np.cumsum(~self.known.whole[at])))[first_segment]
        return at, first_segment, filled & (np.diff(broken) == 0)

    def learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray,
              end: np.ndarray) -> None:
        """Encode segments not seen before; ``keys`` are their hashes in ascending order.

        Most are encoded together, with line breaks between them: those with no white space
        but one leading blank, which have the same tokens there."""
        marks = np.concatenate(([0], np.cumsum(SPACE[data] | WIDE[data])))
        plain = (marks[end] - marks[start] == (data[start] == BLANK)) & (
            (end - start > 1) | (data[start] != BLANK))
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        segments = [data[a:b].tobytes() for a, b in zip(start[order], end[order], strict=True)]
        n_plain = int(plain.sum())
        cuts = [*range(0, n_plain, JOINED_SEGMENTS), *range(n_plain, len(order) + 1)]
        new = joined([self.encode(segments[a:b])
                      for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        if self.counts is not None:
            segment = np.repeat(np.arange(len(order)), new.n_links)
            count, best = self.counts_of(new.links)
            new.numbers[:, 4] = np.bincount(segment, best, len(order))
            np.add.at(new.numbers[:, 5], segment, count)
        links = len(self.known.links) + np.cumsum(new.n_links) - new.n_links
        text = len(self.known.text) + np.cumsum(new.n_text) - new.n_text
        # rows go to the places of their keys; links and texts stay in order of arrival
        sort = np.argsort(np.concatenate((self.keys, keys[order])))
        both = joined([self.known, new])
        self.keys = np.concatenate((self.keys, keys[order]))[sort]
        self.link_start = np.concatenate((self.link_start, links))[sort]
        self.text_start = np.concatenate((self.text_start, text))[sort]
        self.known = Encoded(both.numbers[sort], both.whole[sort], both.n_links[sort],
                             both.links, both.n_text[sort], both.text)

    def counts_of(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair of ids is linked in the corpus, and whether no other pair of
        its B id is linked more often."""
        pairs, place = np.unique(links, return_inverse=True)
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        for _, file, some in by_file(self.counts, pairs):
            at = np.minimum(np.searchsorted(file["key"], pairs[some]), len(file["key"]) - 1)
            known = file["key"][at] == pairs[some]
            count[some] = np.where(known, file["count"][at], 0)
            best[some] = known & (file["best"][at] > 0)
        return count[place], best[place]

    def encode(self, segments: list[bytes]) -> Encoded:
        """Tokens, groups and links of segments that are encoded as one text. A segment whose
        bytes the tokens don't give back has none of these."""
        whole = b"\n".join(segments)
        data, text = np.frombuffer(whole, np.uint8), whole.decode("utf-8", "replace")
        both = self.encoders
        (ids_a, ends_a), (ids_b, ends_b) = both.ends_a(text, data), both.ends_b(text)
        if not (np.array_equal(both.bytes_a.decoded(ids_a), data)
                and np.array_equal(both.bytes_b.decoded(ids_b), data)):
            if len(segments) > 1:
                return joined([self.encode([segment]) for segment in segments])
            none = np.zeros(1, np.int64)
            return NOTHING._replace(numbers=np.zeros((1, len(COUNTS)), np.int64),
                                    whole=none > 0, n_links=none, n_text=none)
        size = np.array([len(segment) for segment in segments])
        stop = np.cumsum(size + 1) - 1
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        first = np.searchsorted(ends, stop - size, side="right")
        last = np.searchsorted(ends, stop) + 1
        # tokens of each before the first group, before the second, and so on
        before_a, before_b = (np.concatenate(([0], np.searchsorted(x, ends, side="right")))
                              for x in (ends_a, ends_b))
        low = np.searchsorted(ends_b, np.concatenate(([0], ends_a[:-1])), side="right")
        n = np.searchsorted(ends_b, ends_a, side="left") + 1 - low
        linked = np.concatenate(([0], np.cumsum(n)))
        from_a, to_a = before_a[first], before_a[last]
        n_links = linked[to_a] - linked[from_a]
        links = (ids_b[ranges(low, n)] << 32 | np.repeat(ids_a, n))[
            ranges(linked[from_a], n_links)]
        numbers = np.zeros((len(segments), len(COUNTS)), np.int64)
        numbers[:, 0], numbers[:, 1] = to_a - from_a, before_b[last] - before_b[first]
        numbers[:, 2], numbers[:, 3] = last - first, n_links
        found = Encoded(numbers, np.ones(len(segments), bool), n_links, links,
                        np.zeros(len(segments), np.int64), NOTHING.text)
        if self.counts is None:
            return found
        # the ids in the order of the text, A's of a group before B's, each with a mark after it
        ids = np.empty(len(ids_a) + len(ids_b), np.int64)
        ids[np.arange(len(ids_a)) + before_b[np.searchsorted(ends, ends_a)]] = ids_a
        ids[np.arange(len(ids_b)) + before_a[np.searchsorted(ends, ends_b) + 1]] = ids_b
        names = self.decimals.decoded(ids)
        place = np.concatenate(([0], np.cumsum(self.decimals.length[ids])))
        names[place[before_a[1:] + before_b[:-1]] - 1] = ord("|")
        names[place[before_a[1:] + before_b[1:]] - 1] = ord(";")
        from_text = place[before_a[first] + before_b[first]]
        n_text = place[before_a[last] + before_b[last]] - from_text
        return found._replace(n_text=n_text, text=names[ranges(from_text, n_text)])

    def groups(self, at: np.ndarray, first: np.ndarray, whole: np.ndarray) -> pa.Array:
        """The groups of each text's segments as one text; empty for texts without tokens."""
        at = at[np.repeat(whole, np.diff(first))]
        length = self.known.n_text[at]
        data = self.known.text[ranges(self.text_start[at], length)]
        ends = np.concatenate(([0], np.cumsum(length)))
        kept = np.concatenate(([0], np.cumsum(np.diff(first) * whole)))
        ends = ends[kept]
        data = np.delete(data, ends[1:][whole] - 1)  # the mark after the last group
        ends = ends - np.concatenate(([0], np.cumsum(whole)))
        return pa.LargeStringArray.from_buffers(
            len(whole), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def joined(parts: list[Encoded]) -> Encoded:
    return Encoded(*(np.concatenate(column) for column in zip(*parts, strict=True)))


@lru_cache(maxsize=1)
def segment_table(path_a: str, path_b: str, counts: Level | None) -> SegmentTable:
    """The table of this Python process."""
    return SegmentTable(path_a, path_b, counts)


def count_links(docs: DataFrame, path_a: str, path_b: str,
                text_column: str = "text") -> DataFrame:
    """How often each pair of ids is linked in all texts: (pair, n), with B's id in the upper
    half of ``pair`` and A's in the lower one."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        table = segment_table(path_a, path_b, None)
        at, first, whole = table.look_up(part.column("text"))
        seen = np.bincount(at[np.repeat(whole, np.diff(first))], minlength=len(table.keys))
        some = np.flatnonzero(seen)
        n = table.known.n_links[some]
        pairs, place = np.unique(table.known.links[ranges(table.link_start[some], n)],
                                 return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.repeat(seen[some], n))
        return pa.RecordBatch.from_pydict({"pair": pairs, "n": total})

    return map_text(docs.select(F.col(text_column).alias("text")), "text",
                    "pair bigint, n bigint", run).groupBy("pair").agg(F.sum("n").alias("n"))


def write_counts(counts: DataFrame, folder: str) -> Level:
    """Write the pairs in files by range, with a mark on the most frequent of each B id."""
    of_b = Window.partitionBy(F.shiftright("pair", 32))  # at most as many rows as A has ids
    marked = counts.withColumn("best", F.col("n") == F.max("n").over(of_b))
    return listed(write_level(marked, "pair", folder, "links", lambda table: {
        "key": table["pair"].to_numpy(), "count": table["n"].to_numpy(),
        "best": table["best"].to_numpy().astype(np.uint8)}))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id",
                 text_column: str = "text", folder: str | None = None) -> DataFrame:
    """Align the tokens of both vocabularies over a space and each text.

    One row per input row: the id; the numbers of A's tokens (``n_a``), B's tokens (``n_b``),
    groups and links; ``n_best``, the links that are the most frequent of their B id;
    ``count_sum``, the corpus-wide counts of all its links; and ``groups``, the ids of each
    group as ``a1,a2|b1;a3|b2,b3``. Names of special tokens in a text are plain text. A null or
    empty text, and one that either tokenizer doesn't give back byte for byte, has no tokens: its
    numbers are 0 and ``groups`` is empty. Repeated rows count each time; other columns are
    not read; an empty table gives an empty result.

    The corpus-wide counts lie in files that tasks map into memory, in ``folder`` or a new one.
    There is at most one entry for each pair of ids that some text links.
    """
    counts = write_counts(count_links(docs, path_a, path_b, text_column),
                          folder or new_folder(docs.sparkSession, "token_alignment"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        table = segment_table(path_a, path_b, counts)
        at, first, whole = table.look_up(part.column("text"))
        sums = np.concatenate((np.zeros((1, len(COUNTS)), np.int64),
                               np.cumsum(table.known.numbers[at], axis=0)))[first]
        numbers = np.diff(sums, axis=0) * whole[:, None]
        return pa.RecordBatch.from_pydict(
            {"id": part.column("id")} | {name: numbers[:, i] for i, name in enumerate(COUNTS)}
            | {"groups": table.groups(at, first, whole)})

    schema = f"id {kind}, " + ", ".join(f"{name} bigint" for name in COUNTS) + ", groups string"
    return map_text(rows, "text", schema, run, SLICE_BYTES).withColumnRenamed("id", id_column)
