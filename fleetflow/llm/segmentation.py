"""Sampled SentencePiece segmentations of whole texts, and decoding of their ids.

A text's possible segmentations are the paths of a lattice. A piece weighs as its rank in the
vocabulary suggests (Zipf's law), which gives each path a probability. Gumbel top-k draws k
different paths, the likely ones more often: each path's log-probability gets Gumbel noise, and
the k largest sums win. A best-first search finds them without listing all paths. Each set of
paths that share a beginning has its largest sum drawn at once, and the set with the largest one
is opened next.

All noise comes from the row's key, so a row's samples are the same in any run and on any
cluster.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Collection
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetflow.llm.corpus import map_text, with_python
from fleetflow.llm.words import mix, powers

MODEL_FILE = "piece_bpe_32k.model"
UNIT = re.compile("▁+[^▁]*|[^▁]+")  # pieces never hold a word border behind another character
SLICE_BYTES = 1 << 17  # a lattice takes some hundred times the room of its text
KEPT_EDGES = 3 << 19  # a process keeps the lattices of the words it met, about 32 bytes an edge
PIECE_LIMIT = 64  # characters; a node has at most one edge for each length
MARK_BITS = 20  # leading bits of a hash that say whether a piece may begin so
DECODED_ROWS = 200  # texts that a task holds at a time while it decodes
DRAWS = 16  # numbers drawn ahead for each path
STEP, LAYER = np.uint64(0xD1342543DE82EF95), np.uint64(0xA0761D6478BD642F)


def uniform(seed: np.ndarray | np.uint64, number: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on seed and number alone."""
    with np.errstate(over="ignore"):
        bits = mix(mix(np.atleast_1d(seed) + np.asarray(number).astype(np.uint64) * STEP) * LAYER)
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def characters(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all units in a row with a 0 after each, and where each unit starts."""
    sizes = np.fromiter(map(len, units), np.int64, len(units)) + 1
    return (np.frombuffer("\0".join([*units, ""]).encode("utf-32-le"), "<u4"),
            np.cumsum(sizes) - sizes)


class Pieces:
    """The vocabulary: hash, id and log weight of each piece, in order of hashes."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        p = self.processor
        ids = [i for i in range(p.get_piece_size()) if not (
            p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        ids.sort(key=lambda i: -p.get_score(i))
        names = [p.id_to_piece(i) for i in ids]
        sizes = np.array([len(name) for name in names])
        points, start = characters(names)
        sums = running_sums(points)
        keys = np.empty(len(ids), np.uint64)
        self.begun = np.zeros((int(sizes.max()) + 1, 1 << MARK_BITS), bool)
        for size in range(1, int(sizes.max()) + 1):
            begun = hashes(sums, start[sizes >= size], size)
            self.begun[size, marks(begun)] = True
            keys[sizes == size] = begun[sizes[sizes >= size] == size]
        order = np.argsort(keys)
        total = np.log(len(ids)) + 1
        self.longest = int(sizes.max())
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.ids, self.weights = np.array(ids)[order], -np.log((order + 2) * total)
        self.place = np.searchsorted(
            self.keys, np.arange(1 << MARK_BITS, dtype=np.uint64) << np.uint64(64 - MARK_BITS))
        self.rare = float(-np.log((len(ids) + 2) * total))


    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of the first piece whose hash is not below each key."""
        place = self.place[marks(keys)]
        below = np.flatnonzero(self.keys[place] < keys)
        while len(below):
            place[below] += 1
            below = below[self.keys[place[below]] < keys[below]]
        return np.minimum(place, len(self.ids) - 1)


def running_sums(points: np.ndarray) -> np.ndarray:
    """Sums of the characters' codes, each weighted by its place, up to every place."""
    raised, _ = powers(max(20, len(points).bit_length()))
    return np.concatenate(([np.uint64(0)], np.cumsum(
        mix(points + np.uint64(1)) * raised[:len(points)], dtype=np.uint64)))


def hashes(sums: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters from each place on."""
    _, lowered = powers(max(20, (len(sums) - 1).bit_length()))
    return (sums[at + size] - sums[at]) * lowered[at]


def marks(keys: np.ndarray) -> np.ndarray:
    """The leading bits of hashes."""
    return (keys >> np.uint64(64 - MARK_BITS)).astype(np.int64)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Pieces:
    """The vocabulary of this Python process."""
    return Pieces(path)


class Lattice(NamedTuple):
    """The lattices of some units in shared arrays. A node is a place in a unit; its edges are
    the pieces from there on, the longest first."""

    start: np.ndarray  # first node of each unit
    first: np.ndarray  # first edge of each node
    node: np.ndarray  # of each edge, as all that follows
    piece: np.ndarray
    share: np.ndarray  # log probability, given that the path is at the node
    upto: np.ndarray  # probability of the edge or one before it
    target: np.ndarray  # next node, or -1 at the end of the unit


def lattice(pieces: Pieces, units: list[str]) -> Lattice:
    """Build the lattices of all units together, from their ends to their starts."""
    points, start = characters(units)
    sums, inside = running_sums(points), points != 0
    ends = np.flatnonzero(~inside)
    to_end = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(points))
    inner = at = np.flatnonzero(inside)
    if not len(inner):
        nothing = np.empty(0, np.int64)
        return Lattice(start, nothing, nothing, nothing, nothing, nothing, nothing)
    by_length, counts = [], np.zeros(len(points), np.int64)
    for length in range(1, min(pieces.longest, int(to_end.max())) + 1):
        at = at[to_end[at] >= length]
        keys = hashes(sums, at, length)
        if length > 1:  # go on only where some piece may begin with these characters
            begun = pieces.begun[length, marks(keys)]
            at, keys = at[begun], keys[begun]
        found = pieces.find(keys)
        known = pieces.keys[found] == keys
        if length == 1:  # a character without a piece is spelled in bytes
            edges = (at, np.where(known, pieces.ids[found], -1 - points[at].astype(np.int64)),
                     np.where(known, pieces.weights[found], pieces.rare))
        else:
            edges = at[known], pieces.ids[found[known]], pieces.weights[found[known]]
        counts[edges[0]] += 1
        by_length.append(edges)
    left = to_end[inner]  # narrow integers sort in linear time
    order = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")
    nodes, left = inner[order], left[order]
    counts = counts[nodes]
    begins = np.cumsum(counts) - counts
    first = np.zeros(len(points), np.int64)
    first[nodes] = begins
    node = np.repeat(nodes, counts)
    target, piece, weight = np.empty_like(node), np.empty_like(node), np.empty(len(node))
    free = first.copy()
    for length in range(len(by_length), 0, -1):
        at, ids, weights = by_length[length - 1]
        place = free[at]
        free[at] += 1
        target[place], piece[place], weight[place] = at + length, ids, weights
    steps = np.searchsorted(left, np.arange(1, left[-1] + 2))
    reach = np.zeros(len(points))
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        some = slice(begins[a], begins[b] if b < len(begins) else len(node))
        weight[some] += reach[target[some]]
        reach[nodes[a:b]] = np.logaddexp.reduceat(weight[some], begins[a:b] - begins[a])
    share = weight - reach[node]
    upto = np.exp(share)
    place, more = begins, counts
    while len(place):  # add up within each node alone, so that a word's numbers never vary
        some = more > 1
        place, more = place[some] + 1, more[some] - 1
        upto[place] += upto[place - 1]
    upto[begins + counts - 1] = 2.0  # the last edge takes what rounding leaves
    return Lattice(start, first, node, piece, share, upto, np.where(inside[target], target, -1))


class Lattices:
    """The lattices of the words that this process met, in shared arrays. When these are full,
    all words are forgotten."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.make_room(KEPT_EDGES, KEPT_EDGES)

    def make_room(self, nodes: int, edges: int) -> None:
        self.start: dict[str, int] = {}
        self.nodes = self.edges = 0
        self.all = None  # old and new arrays never take room together
        self.all = Lattice(np.empty(0, np.int64), np.empty(nodes, np.int32),
                           np.full(edges, -1, np.int32), np.empty(edges, np.int32), np.empty(edges),
                           np.empty(edges), np.empty(edges, np.int32))

    def add(self, words: Collection[str]) -> None:
        """Build the lattices of words not known yet."""
        new = [word for word in words if word not in self.start]
        found = lattice(self.pieces, new)
        nodes, edges = self.nodes + len(found.first), self.edges + len(found.node)
        if nodes > len(self.all.first) or edges > len(self.all.node):
            if self.start:
                self.make_room(KEPT_EDGES, KEPT_EDGES)
                return self.add(words)
            self.make_room(nodes, edges)
        kept, own = self.all, slice(self.edges, edges)
        kept.first[self.nodes:nodes] = found.first + self.edges
        kept.node[own] = found.node + self.nodes
        kept.target[own] = np.where(found.target < 0, -1, found.target + self.nodes)
        kept.piece[own], kept.share[own], kept.upto[own] = found.piece, found.share, found.upto
        self.start.update(zip(new, (found.start + self.nodes).tolist(), strict=True))
        self.nodes, self.edges = nodes, edges


@lru_cache(maxsize=1)
def known_lattices(path: str) -> Lattices:
    """The lattices of this Python process."""
    return Lattices(vocabulary(path))


def walk(found: Lattice, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random path through each unit's lattice: all edges in order, and their units."""
    first, upto, target = found.first, found.upto, found.target
    unit, edges, units, step = np.arange(len(node)), [], [], 0
    length = np.zeros(len(node), np.int64)
    while len(node):
        draw, edge = uniform(seed[unit], step), first[node]
        more = np.flatnonzero(upto[edge] < draw)
        while len(more):
            edge[more] += 1
            more = more[upto[edge[more]] < draw[more]]
        edges.append(edge)
        units.append(unit)
        length[unit] += 1
        node = target[edge]
        unit, node, step = unit[node >= 0], node[node >= 0], step + 1
    start, result = np.cumsum(length) - length, np.empty(length.sum(), np.int64)
    for step, (edge, unit) in enumerate(zip(edges, units, strict=True)):
        result[start[unit] + step] = edge
    return result, np.repeat(np.arange(len(length)), length)


def finish(found: Lattice, node: int, draws: list[float], seed: np.uint64) -> list[int]:
    """The edges of one random path from a node to the end of its unit."""
    edges = []
    while node >= 0:
        if len(edges) == len(draws):
            draws = draws + uniform(seed, DRAWS + len(draws) + np.arange(64)).tolist()
        edge, draw = int(found.first[node]), draws[len(edges)]
        while found.upto[edge] < draw:
            edge += 1
        edges.append(edge)
        node = found.target[edge]
    return edges


class Path(NamedTuple):
    """A path through all units of a text."""

    edges: np.ndarray
    units: np.ndarray  # of each edge
    reached: np.ndarray  # log probability of the path's beginning, before each edge and at the end


class Branch(NamedTuple):
    """The paths that leave a drawn path at one of its edges from ``since`` up to ``stop``, and
    there take no edge of ``taken``. ``best`` is the largest sum among them."""

    best: float
    path: Path
    since: int
    stop: int
    taken: tuple[int, ...] = ()


def path_through(found: Lattice, edges: np.ndarray, units: np.ndarray) -> Path:
    return Path(edges, units, np.concatenate(([0.0], np.cumsum(found.share[edges]))))


def below(place: float, bound: float, draw: float) -> float:
    """Gumbel noise around ``place``, given that the sum is below ``bound``."""
    return place - math.log(math.exp(min(place - bound, 700.0)) - math.log(draw))


def leaving(path: Path, since: int, stop: int, bound: float, draw: float) -> list[Branch]:
    """The branch of a range of edges, if any path leaves there. The largest of many sums with
    Gumbel noise has Gumbel noise itself, around the log of their whole probability."""
    kept = path.reached[stop] - path.reached[since]
    if kept >= 0.0:
        return []
    return [Branch(below(path.reached[since] + math.log(-math.expm1(kept)), bound, draw),
                   path, since, stop)]


def leaving_edge(branch: Branch, draw: float) -> int:
    """Where the branch's best path leaves: an edge, drawn by the probability that leaves there."""
    kept = branch.path.reached[branch.since + 1:branch.stop + 1] - branch.path.reached[branch.since]
    level = max(math.log1p(draw * math.expm1(kept[-1])), kept[-1])
    return branch.since + int(np.searchsorted(-kept, -level))


def sample_text(found: Lattice, layers: list[tuple[np.ndarray, np.ndarray]],
                seeds: np.ndarray, noise: list[list[float]]) -> tuple[list[Path], float]:
    """The paths with the largest sums, best first, and the next sum after them. ``layers``
    has one independent random path through all units for each of them, ``seeds`` a seed and
    ``noise`` the first ``DRAWS`` numbers drawn from it."""
    root, first, *_ = noise[0]
    root = -math.log(-math.log(root))
    paths = [path_through(found, *layers[0])]
    branches = leaving(paths[0], 0, len(paths[0].edges), root, first)
    for number in range(1, len(layers)):
        if not branches:
            break
        branch = max(branches, key=lambda x: x.best)
        branches.remove(branch)
        best, path, since, stop, taken = branch
        draws = noise[number]
        at = since if taken else leaving_edge(branch, draws[0])
        if not taken:
            taken = (int(path.edges[at]),)
            branches += leaving(path, since, at, best, draws[1])
            branches += leaving(path, at + 1, stop, best, draws[2])
        # leave the path at this edge for one not taken there yet
        origin = found.node[path.edges[at]]
        from_here = found.node[found.first[origin]:found.first[origin] + PIECE_LIMIT] == origin
        free = [e for e in (found.first[origin] + np.flatnonzero(from_here)).tolist()
                if e not in taken]
        odds = np.cumsum(np.exp(found.share[free]))
        edge = free.pop(min(int(np.searchsorted(odds, draws[3] * odds[-1])), len(free) - 1))
        if free:
            place = path.reached[at] + float(np.logaddexp.reduce(found.share[free]))
            branches.append(Branch(below(place, best, draws[4]), path, at, at + 1, (*taken, edge)))
        # finish the unit; those after it follow this number's own random path
        tail = [edge, *finish(found, found.target[edge], draws[6:], seeds[number])]
        edges, units = layers[number]
        onward = int(np.searchsorted(units, path.units[at], side="right"))
        paths.append(path_through(
            found, np.concatenate((path.edges[:at], tail, edges[onward:])),
            np.concatenate((path.units[:at], np.full(len(tail), path.units[at]), units[onward:]))))
        branches += leaving(paths[-1], at + 1, len(paths[-1].edges), best, draws[5])
    return paths, max((branch.best for branch in branches), default=-math.inf)


def piece_ids(processor: SentencePieceProcessor, pieces: np.ndarray) -> np.ndarray:
    """Ids of pieces; a character without a piece stands as a negative code and gives the ids
    of its UTF-8 bytes."""
    odd = np.flatnonzero(pieces < 0)
    if not len(odd):
        return pieces.astype("<u4")
    parts, at = [], 0
    for i in odd:
        spelled = [processor.piece_to_id(f"<0x{b:02X}>") for b in chr(-pieces[i] - 1).encode()]
        parts += [pieces[at:i], spelled]
        at = i + 1
    return np.concatenate([*parts, pieces[at:]]).astype("<u4")


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 3,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Up to ``samples`` different segmentations of each text, a row each.

    Columns: the id, ``sample`` (from 0, by falling perturbed score), ``ids`` (little-endian
    unsigned 32-bit integers), ``log_prob`` and ``inclusion``: the probability that this
    segmentation is among those drawn, given the best score left out. A text with fewer
    segmentations has fewer rows, all with inclusion 1. Null texts count as empty and have one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        pieces = vocabulary(model_file)
        seeds = np.array([zlib.crc32(str(x).encode()) for x in part.column("id").to_pylist()],
                         np.uint64)
        units = [UNIT.findall(pieces.processor.normalize(x))
                 for x in part.column("text").to_pylist()]
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        lattices = known_lattices(model_file)
        lattices.add(dict.fromkeys(chain.from_iterable(units)))
        found = lattices.all
        nodes = np.fromiter(map(lattices.start.__getitem__, chain.from_iterable(units)),
                            np.int64, sizes.sum())
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        place = np.arange(len(nodes)) - np.repeat(bounds[:-1], sizes)
        own = mix(np.repeat(mix(seeds * LAYER), sizes) + place.astype(np.uint64))
        layers = []
        for number in range(samples):
            edges, unit = walk(found, nodes, own * LAYER + np.uint64(number))
            layers.append((edges, unit, np.searchsorted(unit, bounds)))
        own = mix(seeds[:, None] + np.arange(1, samples + 1, dtype=np.uint64) * LAYER)
        noise = uniform(own[:, :, None], np.arange(DRAWS)).tolist()
        result = []
        for i in range(len(seeds)):
            drawn, following = sample_text(found, [
                (edges[cut[i]:cut[i + 1]], unit[cut[i]:cut[i + 1]])
                for edges, unit, cut in layers], own[i], noise[i])
            for number, path in enumerate(drawn):
                log_prob = float(path.reached[-1])
                chance = -math.expm1(-math.exp(min(log_prob - following, 700.0)))
                result.append((i, number, piece_ids(pieces.processor, found.piece[path.edges]).tobytes(),
                               log_prob, chance))
        row, number, ids, log_prob, inclusion = zip(*result, strict=True)
        return pa.RecordBatch.from_pydict({
            "id": part.column("id").take(pa.array(row)), "sample": pa.array(number, pa.int32()),
            "ids": pa.array(ids, pa.binary()), "log_prob": log_prob, "inclusion": inclusion})

    return map_text(rows, "text", f"id {kind}, sample int, ids binary, log_prob double, "
                    "inclusion double", run, SLICE_BYTES).withColumnRenamed("id", id_column)


def spelled_pieces(processor: SentencePieceProcessor) -> np.ndarray:
    """The bytes that each id stands for."""
    p, spelled = processor, np.empty(processor.get_piece_size(), object)
    for i in range(len(spelled)):
        name = p.id_to_piece(i)
        spelled[i] = (" ⁇ ".encode() if p.is_unknown(i) else b"" if p.is_control(i) else
                      bytes([int(name[3:5], 16)]) if p.is_byte(i) else
                      name.replace("▁", " ").encode())
    return spelled


def decode_ids(rows: DataFrame, model_file: str, ids_column: str = "ids") -> DataFrame:
    """The rows with the text that their ids stand for in place of the ids; null stays null."""
    others = [f for f in rows.schema if f.name != ids_column]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)

    def run(batches):
        processor = SentencePieceProcessor(model_file=model_file)
        spelled = spelled_pieces(processor)

        def decoded(ids: bytes | None) -> str | None:
            if ids is None:
                return None
            numbers = np.frombuffer(ids, "<u4")
            try:
                return b"".join(spelled[numbers].tolist()).decode().removeprefix(" ")
            except UnicodeDecodeError:  # the library has its own way with broken characters
                return processor.decode(numbers.tolist())

        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                texts = [decoded(ids) for ids in part.column(ids_column).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), pa.array(texts, pa.string())],
                    [*(f.name for f in others), "text"])

    return with_python(rows).mapInArrow(run, f"{kinds}, `text` string")
