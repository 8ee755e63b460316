"""Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes the old table before writing the new one, so a failed job leaves no readable
data. Instead, each write goes to a new directory, and a single journal entry lists every table's current
directories. Data is never deleted: `superseded_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareledger.scratch import new_scratch_path
from fareledger.sources.buckets import BucketSpec
from fareledger.sources.journal import Journal, get_folder_size, list_names


class TableStore:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or create an empty one in the shared scratch directory."""
        self.spark = spark
        self.root = root or new_scratch_path(spark, "tables")
        self.journal = Journal(spark, f"{self.root}/commits")

    def begin(self) -> Revision:
        """Begin a transaction from the latest committed snapshot."""
        return Revision(self)

    def has(self, name: str) -> bool:
        return self.begin().has(name)

    def read(self, name: str) -> DataFrame:
        """Read the table as of the latest commit. Later commits don't affect the returned DataFrame."""
        return self.begin().read(name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a table, commit, and return the stored rows."""
        revision = self.begin()
        stored_df = revision.replace(df, name)
        revision.commit()
        return stored_df

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from old or aborted revisions, safe to delete once no reader uses them."""
        current = self.begin()
        in_use = {folder for name in current.names for folder in current.folders(name)}
        return [
            path
            for table in list_names(self.spark, self.root, "*")
            for folder in list_names(self.spark, f"{self.root}/{table}", "revision-*")
            if int(folder.split("-")[1]) < current.number
            and (path := f"{self.root}/{table}/{folder}") not in in_use
        ]


class Revision:
    """A transaction on a `TableStore`. It reads its own writes, which are invisible to others until `commit`.

    `notes` holds lightweight job metadata, such as progress, and is committed atomically with the tables.
    """

    def __init__(self, store: TableStore):
        last_commit = store.journal.last() or {"entry": 0, "batch": None, "tables": {}}
        self._store = store
        self._tables = last_commit["tables"]
        self.last_batch = last_commit["batch"]
        self.notes: dict[str, Any] = last_commit.get("notes", {})
        self.number = last_commit["entry"] + 1

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has already been committed."""
        return self.last_batch is not None and batch_id <= self.last_batch

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        return [
            f"{self._store.root}/{folder}" for folder in self._tables[name]["folders"]
        ]

    def folder_bytes(self, name: str) -> list[int]:
        return [
            get_folder_size(self._store.spark, folder) for folder in self.folders(name)
        ]

    def read(
        self,
        name: str,
        folder_slice: slice = slice(None),
        scope: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or a slice of its directories. For a bucketed table, `scope` limits the read to those keys."""
        if not self.has(name):
            raise KeyError(f"{self._store.root} has no table {name!r}.")
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        if scope is None:
            return self._store.spark.read.schema(schema).parquet(
                *self.folders(name)[folder_slice]
            )
        folder_glob = ",".join(
            folder.removeprefix(f"{name}/")
            for folder in metadata["folders"][folder_slice]
        )
        return BucketSpec(**metadata["buckets"]).read(
            f"{self._store.root}/{name}/{{{folder_glob}}}", schema, scope
        )

    def append(
        self, df: DataFrame, name: str, bucket_by: str | None = None
    ) -> DataFrame:
        """Append `df` to a table, and return the new rows read back from storage."""
        return self.replace(
            df, name, len(self.folders(name)) if self.has(name) else 0, bucket_by
        )

    def replace(
        self,
        df: DataFrame,
        name: str,
        keep_oldest: int = 0,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Replace all but the first `keep_oldest` directories with `df`, and return the new rows read from storage."""
        spark = self._store.spark
        folder = f"{name}/revision-{self.number:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self._store.root}/{folder}"
        initial_metadata = {
            "folders": [],
            "buckets": bucket_by and asdict(BucketSpec.for_cluster(spark, bucket_by)),
        }
        metadata = self._tables[name] if keep_oldest else initial_metadata
        if metadata.get("buckets"):
            BucketSpec(**metadata["buckets"]).write(df, path)
        else:
            df.write.parquet(path)
        self._tables[name] = metadata | {
            "schema": df.schema.jsonValue(),
            "folders": [*metadata["folders"][:keep_oldest], folder],
        }
        return spark.read.schema(df.schema).parquet(path)

    def commit(self, batch_id: int | None = None) -> None:
        """Atomically commit all writes, along with the ID of the input batch they complete."""
        record = {
            "batch": self.last_batch if batch_id is None else batch_id,
            "notes": self.notes,
            "tables": self._tables,
        }
        self._store.journal.append(record, self.number)
