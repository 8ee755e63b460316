"""Stream binary files between tasks and a shared file system, for formats that Spark has no writer for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession

_BUFFER_BYTES = 1 << 20


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path` as Spark resolves it, so that tasks use the same location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI.

    Raises FileExistsError if the directory is not empty. Existing content is never deleted.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{path} is not empty.")
    fs.mkdirs(hadoop_path)
    return resolve_uri(spark, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def published_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to `name` once the write completes.

    A failed task leaves a hidden temporary file, which readers skip. A retried task overwrites its earlier output.
    """
    fs, dir_path = FileSystem.from_uri(folder_uri)
    temp_path = f"{dir_path}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{dir_path}/{name}")


@contextmanager
def working_files(folder_uri: str) -> Iterator[FileSystem]:
    """Yield a file system rooted at a new temporary directory for one task attempt. Delete the directory on exit."""
    fs, dir_path = FileSystem.from_uri(folder_uri)
    temp_dir = f"{dir_path}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)
