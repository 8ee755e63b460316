"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fareledger.session import is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Each process uses its own uniquely named folder.
_PROCESS_FOLDER_NAME = f"fareledger-{uuid.uuid4().hex}"
_scratch_folders: set[str] = set()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="fareledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in shared scratch storage."""
    process_dir = f"{get_checkpoint_folder(spark)}/{_PROCESS_FOLDER_NAME}"
    _scratch_folders.add(process_dir)
    return f"{process_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder path and delete the folder on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        _remove_scratch_folder(spark, path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage like a checkpoint, but downstream steps can still prune columns, and the optimizer
    knows the actual size when it picks a join strategy.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data on exit so that streams don't leak files on every micro-batch."""
    with temporary_folder(rows.sparkSession, label) as path:
        yield _write_and_read(rows, path)


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. DataFrames backed by them become unreadable."""
    while _scratch_folders:
        _remove_scratch_folder(spark, _scratch_folders.pop())


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`, which must have been allocated by `new_scratch_path` in this process."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
