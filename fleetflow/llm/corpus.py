"""Shared plumbing of the corpus operators: reading tables, arranging columns, and cutting
Arrow batches so that Python tasks hold a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.session import checkpoint_dir, ship_package

SLICE_BYTES = 2 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus: ``<data_dir>/<name>.parquet``, columns as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_python(df: DataFrame) -> DataFrame:
    """The same rows, with this package importable by the session's Python workers."""
    ship_package(df.sparkSession)
    return df


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder: later stages read them from there
    instead of computing them again, also after an executor is lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(Column.__and__, conditions)


def bucket_of(key: Column, buckets: int) -> Column:
    """Fixed pseudo-random bucket of a key: the CRC-32 of its text, modulo ``buckets``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % buckets


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text; one longer text is a
    slice of its own. A null text becomes an empty one."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = batch.set_column(at, column, texts)
        ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield batch.slice(start, stop - start)
            start = stop


def map_text(df: DataFrame, column: str, schema: str,
             function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
             max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply a function to every slice of rows in turn; it returns the rows to keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column, max_bytes):
            result = function(part)
            if result is not None and result.num_rows:
                yield result

    return with_python(df).mapInArrow(run, schema)
