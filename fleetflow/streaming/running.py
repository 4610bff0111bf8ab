"""Running streams and reading what they found.

Keyed state lives in Structured Streaming itself: in the state store of an aggregation or of
``transformWithState``, which Spark checkpoints together with the progress of the source. No
stream here has a watermark, so no record is ever too late.

A stream in update mode gives the rows that a batch changed. They are appended as plain Parquet
with the number of the batch, and the newest row of each key is the result. A batch that is
replayed after a stop appends the same rows once more, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.functions.ranks import keep_first

BATCH = "batch_id"
PARTITIONS = "spark.sql.shuffle.partitions"
PARTITIONS_PER_CORE = 2
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a batch saves what it changed, not all files of the state
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, folder: str, schema: T.StructType | str,
                files_per_batch: int | None = 1) -> DataFrame:
    """Files as they land in a folder, so many a batch or all that are there."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB, on disk instead of in memory.

    Every partition saves its state in every batch, also if nothing in it has changed. So a new
    stream gets ``PARTITIONS_PER_CORE`` for each core, or the session's number of shuffle
    partitions if that is smaller. It keeps this number when it is started again.
    """
    partitions = min(int(spark.conf.get(PARTITIONS)), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = {**STATE_SETTINGS, PARTITIONS: str(partitions)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_available(stream: DataFrame, checkpoint: str, output_mode: str,
                  on_batch: Callable[[DataFrame, int], None] | None = None,
                  path: str | None = None) -> None:
    """Process what has landed since the last run. Each batch goes to ``on_batch``, or is added
    to the Parquet table at ``path``, where Spark makes sure that it arrives exactly once."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True)
    writer = writer.foreachBatch(on_batch) if on_batch else writer.format("parquet").option("path", path)
    with state_on_disk(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


def append_to(path: str) -> Callable[[DataFrame, int], None]:
    """For ``on_batch``: add the batch's rows, with its number, to the Parquet files at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("append").parquet(path)

    return write


def written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has written so far; no rows if no batch has come yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def follow_updates(stream: DataFrame, keys: Sequence[str], out_root: str) -> DataFrame:
    """Run a stream in update mode and return the newest row of each key."""
    path = f"{out_root}/updates"
    run_available(stream, f"{out_root}/checkpoint", "update", append_to(path))
    schema = T.StructType([*stream.schema.fields, T.StructField(BATCH, T.LongType())])
    updates = written(stream.sparkSession, path, schema)
    return keep_first(updates, keys, [F.col(BATCH).desc()]).drop(BATCH)
