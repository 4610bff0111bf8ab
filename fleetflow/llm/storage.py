"""Files that tasks write and read themselves, in folders every executor can reach."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from fleetflow.session import new_run_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, under the session's shared output folder."""
    return new_run_dir(spark, name)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_file(folder: str, stem: str, chunks) -> str:
    """Write byte chunks to a new file and return its URI. Each attempt of a task has a file
    of its own, and only those that a finished task names are ever read."""
    uri = f"{folder}/{stem}-{uuid.uuid4().hex}"
    files, path = file_system(uri)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with files.open_output_stream(path, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
    return uri


def open_bytes(uri: str) -> pa.Buffer:
    """The bytes of a file: memory-mapped on a local or mounted path, read whole elsewhere."""
    files, path = file_system(uri)
    if isinstance(files, pafs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return source.read_buffer()
    with files.open_input_file(path) as source:
        return source.read_buffer()


def arrays_to_chunks(arrays: dict[str, np.ndarray]) -> list[bytes]:
    """Named arrays as an Arrow file, which ``open_arrays`` maps without copying."""
    sink = pa.BufferOutputStream()
    names = list(arrays)
    schema = pa.schema([(n, pa.large_list(pa.from_numpy_dtype(arrays[n].dtype))) for n in names])
    columns = [pa.LargeListArray.from_arrays(pa.array([0, len(arrays[n])], pa.int64()),
                                             pa.array(arrays[n])) for n in names]
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.record_batch(columns, schema=schema))
    return [sink.getvalue()]


def open_arrays(uri: str) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_file(open_bytes(uri)).get_batch(0)
    return {name: batch.column(name).values.to_numpy(zero_copy_only=True)
            for name in batch.schema.names}
