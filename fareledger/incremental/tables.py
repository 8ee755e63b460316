"""Three incremental table types for a `TableStore`, where a batch writes and shuffles only the rows it affects.

Every batch appends a folder. At the compaction threshold the newest folders are merged, but never into an older
folder that exceeds their combined size. This keeps the commit record small and limits write amplification.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fareledger.operators.changes import DELETE, get_changed_rows
from fareledger.operators.joins import null_safe_join
from fareledger.operators.state import AggregationRules, fold, latest_state
from fareledger.sources.store import Revision

COMPACTION_THRESHOLD = 16

DELETED = "_deleted"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table whose rows are appended and never updated or deleted."""

    name: str
    compact_at: int = COMPACTION_THRESHOLD

    def add(self, revision: Revision, rows: DataFrame) -> DataFrame:
        """Append rows, and return them as read back from storage."""
        if (
            keep_count := _folders_to_keep(revision, self.name, self.compact_at)
        ) is not None:
            revision.replace(
                revision.read(self.name, slice(keep_count, None)).hint("rebalance"),
                self.name,
                keep_count,
            )
        return revision.append(rows, self.name)


@dataclass(frozen=True)
class AffectedStates:
    """The values of a table's first key that a batch affects, and their aggregated states before and after it."""

    scope: DataFrame
    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class MergeOnReadTable:
    """Partial states, written as blind appends and aggregated per key on read. Bucketed by the first key."""

    name: str
    keys: Sequence[str]
    rules: AggregationRules
    compact_at: int = COMPACTION_THRESHOLD

    def add(
        self,
        revision: Revision,
        states: DataFrame,
        revisit: Callable[[DataFrame], DataFrame] | None = None,
    ) -> AffectedStates:
        """Append a batch. `revisit` filters all partial states to the rows whose keys also count as affected."""
        bucket_key = self.keys[0]
        if (
            keep_count := _folders_to_keep(revision, self.name, self.compact_at)
        ) is not None:
            revision.replace(
                self.fold(revision.read(self.name, slice(keep_count, None))),
                self.name,
                keep_count,
                bucket_key,
            )
        appended = revision.append(self.fold(states), self.name, bucket_key)
        scope = appended.select(bucket_key)
        if len(revision.folders(self.name)) == 1:
            return AffectedStates(scope, appended.limit(0), appended)
        if revisit:
            extra_keys = revisit(revision.read(self.name)).select(bucket_key)
            scope = revision.replace(
                scope.union(extra_keys).distinct(), f"{self.name}_touched"
            )
        previous = revision.read(self.name, slice(-1), scope)
        return AffectedStates(
            scope, self.fold(previous), self.fold(previous.unionByName(appended))
        )

    def fold(self, states: DataFrame) -> DataFrame:
        return fold(states, self.keys, self.rules)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, bucketed by the first key column. Row versions are stored in `<name>_versions`."""

    name: str
    keys: Sequence[str]
    compact_at: int = COMPACTION_THRESHOLD

    @property
    def _versions(self) -> str:
        return f"{self.name}_versions"

    def exists(self, revision: Revision) -> bool:
        return revision.has(self._versions)

    def read(self, revision: Revision, scope: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to those whose first key is in `scope`."""
        current = base = revision.read(self._versions, slice(1))
        if scope is not None:
            current = self._latest(revision.read(self._versions, scope=scope))
        elif len(revision.folders(self._versions)) > 1:
            # The base folder holds most of a compacted table, so anti-join it and aggregate only the deltas.
            deltas = revision.read(self._versions, slice(1, None))
            unchanged = null_safe_join(
                base, deltas.select(*self.keys), self.keys, "left_anti"
            )
            current = unchanged.unionByName(self._latest(deltas))
        return (
            current.filter(~col(DELETED))
            .select(*base.columns)
            .drop("_revision", DELETED)
        )

    def upsert(self, revision: Revision, rows: DataFrame) -> None:
        """Insert or replace rows by key, without looking up the existing rows."""
        self.merge(revision, rows.withColumn(DELETED, lit(False)))

    def refresh(
        self,
        revision: Revision,
        scope: DataFrame,
        rows: DataFrame,
        **audit_columns: Column,
    ) -> None:
        """Overwrite the table's contents within `scope` with `rows`."""
        existing = (
            self.read(revision, scope) if self.exists(revision) else rows.limit(0)
        )
        self.rewrite(revision, existing, rows, **audit_columns)

    def rewrite(
        self,
        revision: Revision,
        existing: DataFrame,
        rows: DataFrame,
        **audit_columns: Column,
    ) -> None:
        """Replace the given `existing` rows with `rows`, writing only the differences.

        `audit_columns` are extra columns set on changed rows. Unchanged rows keep their previous values.
        """
        changes = get_changed_rows(existing, rows, self.keys).select(
            *self.keys, "new.*", "change"
        )
        self.merge(
            revision,
            changes.select(
                *rows.columns,
                *[value.alias(name) for name, value in audit_columns.items()],
                (col("change") == DELETE).alias(DELETED),
            ),
        )

    def merge(self, revision: Revision, versions: DataFrame) -> None:
        """Like `upsert`, except that a row whose DELETED column is true is a tombstone that deletes its key."""
        if (
            keep_count := _folders_to_keep(revision, self._versions, self.compact_at)
        ) is not None:
            merged = self._latest(
                revision.read(self._versions, slice(keep_count, None))
            )
            # Retain tombstones as long as an older folder may still contain the deleted row.
            revision.replace(
                merged if keep_count else merged.filter(~col(DELETED)),
                self._versions,
                keep_count,
                self.keys[0],
            )
        revision.append(
            versions.withColumn("_revision", lit(revision.number)),
            self._versions,
            self.keys[0],
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return latest_state(versions, self.keys, "_revision")


def _folders_to_keep(revision: Revision, name: str, compact_at: int) -> int | None:
    """Return how many of a table's oldest folders to exclude from compaction, or None if compaction isn't due."""
    if not revision.has(name) or len(revision.folders(name)) < compact_at:
        return None
    sizes = revision.folder_bytes(name)
    return next(
        (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
