"""Read access to build outputs, for consumers that only know the warehouse location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains

from fareledger.operators.checks import FAILED_CHECKS
from fareledger.sources.store import TableStore
from fareledger.sources.tables import register_view

CHECK_RESULTS = "check_results"


def get_failed_rows_store(store: TableStore, build_no: int) -> TableStore:
    """Return the store for rows that failed a build's checks. Later builds never modify it."""
    return TableStore(store.spark, f"{store.root}/builds/{build_no}")


class Warehouse:
    """A point-in-time snapshot of a store, unaffected by builds that finish later."""

    def __init__(self, store: TableStore):
        self._store, self._current = store, store.begin()
        self.last_build: int | None = self._current.notes.get("last_build")
        self.published_build: int | None = self._current.notes.get("published_build")

    def publish_views(self) -> None:
        """Register views for the published marts, the last build's `check_results` and any other tables."""
        for name in self._current.names:
            register_view(self._current.read(name), name)

    def failed_rows(self, check_name: str, build_no: int | None = None) -> DataFrame:
        """Return the full rows that failed a check in the given build, defaulting to the last build."""
        build_no = build_no or self.last_build
        revision = get_failed_rows_store(self._store, build_no).begin()
        if check_name not in revision.notes:
            raise KeyError(
                f"Build {build_no} of {self._store.root} ran no check {check_name!r}."
            )
        failed_df = revision.read(revision.notes[check_name])
        return failed_df.filter(array_contains(FAILED_CHECKS, check_name)).drop(
            FAILED_CHECKS
        )
