"""Token ids of a corpus in binary files, each document compressed for itself.

A dictionary that all documents share makes short documents compress well without a
neighbour, so a reader can fetch any one of them. A file holds, in this order:

- ``TOKZ``, then the hash of the dictionary (8 bytes) and the bytes per id (4 bytes);
- a zstandard frame per document with its ids, end id included, as little-endian integers;
- the index: document id, whether it has one, frame offset, and number of ids per document;
- the number of documents (8 bytes).

The dictionary lies beside the files. Ids of documents are integers in ascending order, over
all files too; documents without an id come first.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.corpus import saved, text_slices, with_python
from fleetflow.llm.storage import new_folder, open_bytes, write_file
from fleetflow.llm.tokens import encoding

MAGIC = b"TOKZ"
HEADER = struct.Struct("<4sQI")
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("at", "<i8"), ("n_tokens", "<i8")])
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 4096
DICTIONARY_BYTES = 32 << 10
LEVEL = 3


def id_type(n_ids: int) -> np.dtype:
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


def shared_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of the samples; empty if they are too few or too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def compression_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


class FileWriter:
    """Yields the bytes of one file while documents are added, and keeps its index."""

    def __init__(self, dictionary: bytes, dtype: np.dtype):
        self.dictionary, self.dtype = dictionary, dtype
        self.index: list[tuple[int, bool, int, int]] = []

    def chunks(self, documents: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[bytes]:
        compressor = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=compression_dictionary(self.dictionary))
        yield HEADER.pack(MAGIC, xxhash.xxh64_intdigest(self.dictionary), self.dtype.itemsize)
        at = HEADER.size
        for doc_id, ids in documents:
            frame = compressor.compress(ids.astype(self.dtype).tobytes())
            self.index.append((doc_id or 0, doc_id is not None, at, len(ids)))
            at += len(frame)
            yield frame
        yield np.array(self.index, INDEX).tobytes()
        yield struct.pack("<Q", len(self.index))


class FileReader:
    """Random access to the documents of one file."""

    def __init__(self, content: pa.Buffer, dictionary: bytes):
        self.content = memoryview(content)
        magic, mark, width = HEADER.unpack(self.content[:HEADER.size])
        if magic != MAGIC or mark != xxhash.xxh64_intdigest(dictionary):
            raise ValueError("not a token file of this dictionary")
        n = struct.unpack("<Q", self.content[-8:])[0]
        self.end = len(self.content) - 8 - n * INDEX.itemsize
        self.index = np.frombuffer(self.content[self.end:-8], INDEX)
        self.dtype = np.dtype(f"<u{width}")
        self.decompressor = zstandard.ZstdDecompressor(
            dict_data=compression_dictionary(dictionary))

    def ids(self, i: int) -> np.ndarray:
        """The ids of the i-th document of the file."""
        stop = self.index["at"][i + 1] if i + 1 < len(self.index) else self.end
        frame = self.content[self.index["at"][i]:stop]
        return np.frombuffer(self.decompressor.decompress(frame), self.dtype)


def train_on_sample(docs: DataFrame, encode, dtype: np.dtype) -> bytes:
    """The shared dictionary, from the first ids of the ``SAMPLE_DOCUMENTS`` documents whose
    ids have the lowest hashes. It affects the size of the files, never their content."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            ids, bounds = encode(part.column("text"))
            size = SAMPLE_BYTES // dtype.itemsize
            yield pa.RecordBatch.from_pydict({"ids": [
                ids[a:min(a + size, b)].astype(dtype).tobytes()
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)]})

    sample = docs.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    rows = with_python(sample).mapInArrow(serialize, "ids binary").collect()
    return shared_dictionary([bytes(row["ids"]) for row in rows])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, n_ids: int = 49_408,
                      id_column: str = "doc_id", text_column: str = "text",
                      folder: str | None = None) -> DataFrame:
    """Write the ids of all texts, each closed with ``end_id``, in ascending order of id.

    Returns the list of files: number, uri, dictionary (uri), documents and tokens. Null texts
    count as empty; repeated ids are kept, in order of their texts.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token_files")
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    encode, dtype = encoding(tokenizer, end_id), id_type(n_ids)
    dictionary = train_on_sample(rows, encode, dtype)
    dictionary_uri = write_file(folder, "dictionary", [dictionary])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        writer = FileWriter(dictionary, dtype)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for part in text_slices(batches, "text"):
                ids, bounds = encode(part.column("text"))
                for i, doc_id in enumerate(part.column("id").to_pylist()):
                    yield doc_id, ids[bounds[i]:bounds[i + 1]]

        uri = write_file(folder, f"part-{number:05d}", writer.chunks(documents()))
        yield pa.RecordBatch.from_pydict({
            "number": pa.array([number], pa.int64()), "uri": [uri],
            "dictionary": [dictionary_uri],
            "documents": pa.array([len(writer.index)], pa.int64()),
            "tokens": pa.array([sum(x[3] for x in writer.index)], pa.int64())})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return saved(with_python(ordered).mapInArrow(
        write, "number bigint, uri string, dictionary string, documents bigint, tokens bigint"))


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the listed files: id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.where("documents > 0").select(
        "uri", "dictionary", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dictionary = open_bytes(row["dictionary"]).to_pybytes()
                reader = FileReader(open_bytes(row["uri"]), dictionary)
                index = reader.index
                starts = row["start"] + np.cumsum(index["n_tokens"]) - index["n_tokens"]
                size = np.cumsum(index["n_tokens"]) // (1 << 20)
                for some in np.split(np.arange(len(index)), np.flatnonzero(np.diff(size)) + 1):
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array(index["doc_id"][some], mask=index["has_id"][some] == 0),
                        "start": starts[some], "n_tokens": index["n_tokens"][some],
                        "ids": [reader.ids(i).astype("<u4").tobytes() for i in some]})

    spread = listed.repartition(max(1, files.rdd.getNumPartitions()), "uri")
    return with_python(spread).mapInArrow(
        read, "id bigint, start bigint, n_tokens bigint, ids binary")
