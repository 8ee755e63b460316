"""Small, durable job metadata records: cursors, run outcomes and manifests of each table's current folders."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in `folder` that match a glob pattern, non-recursively. A missing folder gives an empty list."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().getName() for match in matches or []]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )


class Journal:
    """A single-writer, append-only log of numbered JSON records in a folder on any Hadoop file system.

    Records are written atomically and are never modified or deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._newest = 0

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, with its sequence number under 'entry', or None if the journal is empty."""
        if not self._newest:
            record_files = self._files.globStatus(self._path(f"{self._folder}/*.json"))
            if not record_files:
                return None
            self._newest = int(
                record_files[len(record_files) - 1]
                .getPath()
                .getName()
                .removesuffix(".json")
            )
        # Probe for newer records instead of relisting the folder, which grows very large under a long-running stream.
        while self._files.exists(self._record(self._newest + 1)):
            self._newest += 1
        stream = self._files.open(self._record(self._newest))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, record: dict[str, Any], entry: int | None = None) -> None:
        """Append a record. If an `entry` number is given, fail if another writer has already committed it."""
        entry = entry or (self.last() or {"entry": 0})["entry"] + 1
        temp_path = self._path(f"{self._folder}/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps({**record, "entry": entry}).encode())
        finally:
            stream.close()
        final_path = self._record(entry)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"Another job wrote record {entry} of {self._folder} first."
            )

    def read(self, schema: str) -> DataFrame:
        """Read all records as a DataFrame."""
        return self._spark.read.schema(schema).json(self._folder)

    def _record(self, entry: int) -> Any:
        return self._path(f"{self._folder}/{entry:010d}.json")
