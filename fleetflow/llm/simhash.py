"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints meet at the words of a covering code. Of two fingerprints with at most three
different bits, one half differs in at most one. The Hamming code of length 31 is perfect:
each half is at most one bit from exactly one code word, its anchor. So a neighbour's half is
at most two bits from that anchor, and each fingerprint visits all anchors that near.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.cells import compare_cells, connected
from fleetflow.llm.corpus import map_text, saved

SEED = 42
LENGTH = 31
MAX_BITS = 3
HASHES_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half the hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    start = np.cumsum(lengths) - lengths
    width = min(shingle_words, len(words))
    end = (start + lengths - 1)[width - 1:].tolist()
    start = start[:len(end)].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(end), HASHES_AT_ONCE):
        some = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(start[some], end[some], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(end), bitorder="little"), "little",
                          signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fingerprint) per document; the 64 bits are held in a signed long. Letters A-Z are
    lowered. A null text counts as empty, and empty texts have fingerprint zero."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").cast(pa.large_binary())
        return pa.RecordBatch.from_pydict({"id": part.column("id"), "fingerprint": pa.array(
            [fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())})

    kind = rows.schema["id"].dataType.simpleString()
    return map_text(rows, "text", f"id {kind}, fingerprint bigint", run)


def syndrome(half: Column) -> Column:
    """Which bit (from 1) leads from a half to its anchor; 0 if it is a code word itself."""
    total = F.lit(0)
    for k in range(5):
        checked = sum(1 << (i - 1) for i in range(1, LENGTH + 1) if i >> k & 1)
        total += (F.bit_count(half.bitwiseAND(F.lit(checked).cast("long"))) % 2) * (1 << k)
    return total.cast("int")


def flipped(bit: Column) -> Column:
    """The half with only this bit set (from 1); nothing for 0."""
    return F.when(bit == 0, 0).otherwise(F.pow(F.lit(2.0), bit - 1)).cast("long")


def anchor_rows(found: DataFrame) -> DataFrame:
    """Each fingerprint at its anchors: cell, node, home and weight."""
    halves = found.select(F.col("fingerprint").alias("node"), F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit((1 << LENGTH) - 1)),
        F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit((1 << LENGTH) - 1)),
    )).alias("side", "half")).withColumn("s", syndrome(F.col("half")))
    # flipping i and i xor s leads from the half to a code word; i = s does so alone
    flips = F.filter(F.sequence(F.lit(1), F.lit(LENGTH)),
                     lambda i: (i == F.col("s")) | (i < i.bitwiseXOR(F.col("s"))))
    flips = F.when(F.col("s") == 0, F.array(F.lit(0))).otherwise(flips)
    at = halves.select("node", "side", "half", "s", F.explode(flips).alias("i"))
    other = F.when(F.col("i") == F.col("s"), F.lit(0)).otherwise(
        F.col("i").bitwiseXOR(F.col("s")))
    anchor = F.col("half").bitwiseXOR(flipped(F.col("i"))).bitwiseXOR(flipped(other))
    return at.select((F.col("side") * (1 << LENGTH) + anchor).alias("cell"), "node",
                     (F.col("i") == F.col("s")).alias("home"), F.lit(1).cast("long").alias("weight"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component) per document: documents whose fingerprints are linked,
    directly or over others, by at most ``max_bits`` (up to 3) different bits share a
    component, named by the smallest id in it. Null ids never name one that has others."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find links of 0 to {MAX_BITS} bits")
    found = saved(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = saved(found.groupBy("fingerprint").agg(F.min("id").alias("first")))

    def near(visitors: np.ndarray, home: np.ndarray) -> np.ndarray:
        return np.bitwise_count((visitors[:, None] ^ home).view(np.uint64)) <= max_bits

    links = compare_cells(anchor_rows(distinct), near, lambda b: b.column("node").to_numpy())
    groups = connected(links.select("a", "b"))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    named = member.join(member.groupBy("root").agg(F.min("first").alias("component")), "root")
    return found.join(named.select("fingerprint", "component"), "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id. Rows without an id
    come last; rows of equal id are copies like any others."""
    numbered = saved(docs.select(F.struct("*").alias("doc"),
                                 F.monotonically_increasing_id().alias("row")))
    named = numbered.select(
        F.struct(F.col("doc")[id_column].isNull().alias("unnamed"),
                 F.col("doc")[id_column].alias("id"), "row").alias("name"),
        F.col("doc")[text_column].alias("text"))
    first = near_duplicates(named, shingle_words, max_bits, "name", "text").where(
        F.col("name.row") == F.col("component.row")).select("name.row")
    return numbered.join(first, "row", "left_semi").select("doc.*")
