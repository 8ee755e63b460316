"""Incremental ingestion of log files, applying each row exactly once in batches by arrival month.

Progress is tracked per log and per file rather than by timestamp, so no rows are lost when a log lags behind the
others or has duplicate timestamps. While files are only added, only new files are read. If a processed file is
modified or deleted, the full log is diffed against the rows already ingested, using EXCEPT ALL semantics.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fareledger.functions.dates import utc_month
from fareledger.incremental.pricing import lookups_changed
from fareledger.incremental.tables import AppendOnlyTable
from fareledger.operators.changes import skew_safe_except_all
from fareledger.parallel import run_in_parallel
from fareledger.sources.schemas import SCHEMAS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables, Tables

ApplyBatch = Callable[[Revision, Tables, date], None]

_MONTH = "received_month"
_FILE_KEY = ["path", "length", "modificationTime"]
_INITIAL_MONTH = "1970-01-01"


def apply_monthly_batches(
    store: TableStore,
    tables: ParquetTables,
    logs: Sequence[str],
    apply_batch: ApplyBatch,
    lookups: Tables | None = None,
) -> None:
    """Call `apply_batch` once per arrival month with that month's new rows from `logs`.

    Each batch's writes are committed together with the pending months, so an interrupted run resumes at the first
    incomplete month. If there are no new rows, one empty batch still runs when the store is new or `lookups` have
    changed since its results were computed. `lookups` defaults to the lookups in `tables`.
    """
    _apply_pending(store, store.begin(), logs, apply_batch)
    revision = store.begin()
    months_by_log = run_in_parallel(
        store.spark, logs, lambda log: _stage_new_rows(revision, tables, log)
    )
    months = sorted(
        {
            month.isoformat()
            for log_months in months_by_log.values()
            for month in log_months
        }
    )
    if not months and (
        "month" not in revision.notes or lookups_changed(revision, lookups or tables)
    ):
        months = [revision.notes.get("month", _INITIAL_MONTH)]
    revision.notes.update(
        pending_months=months, pending_logs=[log for log in logs if months_by_log[log]]
    )
    if not months:
        revision.commit()
    _apply_pending(store, revision, logs, apply_batch)


def latest_month(revision: Revision) -> date:
    """Return the latest batch month so far, including the current batch.

    With late-arriving files, the current batch may belong to an earlier month.
    """
    return date.fromisoformat(revision.notes["month"])


def _apply_pending(
    store: TableStore, revision: Revision, logs: Sequence[str], apply_batch: ApplyBatch
) -> None:
    while pending := revision.notes.get("pending_months"):
        month = date.fromisoformat(pending[0])
        revision.notes.update(
            pending_months=pending[1:],
            month=max(pending[0], revision.notes.get("month", "")),
        )
        apply_batch(
            revision, {log: _read_batch(revision, log, month) for log in logs}, month
        )
        revision.commit()
        revision = store.begin()


def _read_batch(revision: Revision, log: str, month: date) -> DataFrame:
    last_staged = revision.read(f"{log}_taken", slice(-1, None))
    return last_staged.filter(
        (col(_MONTH) == month) & (log in revision.notes["pending_logs"])
    ).drop(_MONTH)


def _stage_new_rows(revision: Revision, tables: ParquetTables, log: str) -> list[date]:
    """Save a log's file listing, stage its new rows and return their distinct arrival months."""
    spark = tables.spark
    ingested_table = AppendOnlyTable(f"{log}_taken")
    files_table = f"{log}_files"
    listing = spark.read.load(
        tables.path(log), "binaryFile", recursiveFileLookup=True
    ).select(*_FILE_KEY)
    is_first_run = not revision.has(files_table)
    known_files = listing.limit(0) if is_first_run else revision.read(files_table)
    current_files = revision.replace(listing, files_table)
    was_rewritten = (
        not is_first_run
        and not known_files.join(current_files, _FILE_KEY, "left_anti").isEmpty()
    )

    # Safe to collect: Spark already lists at least this many paths on the driver to plan any read of the log.
    files_to_read = (
        (
            current_files
            if was_rewritten
            else current_files.join(known_files, _FILE_KEY, "left_anti")
        )
        .select("path")
        .collect()
    )
    if not files_to_read and not is_first_run:
        return []
    df = spark.read.schema(SCHEMAS[log]).parquet(
        *[re.sub(r"[][*?{}\\]", r"\\\g<0>", row.path) for row in files_to_read]
    )
    arrival_column = "received_at" if "received_at" in df.columns else "changed_at"
    df = df.withColumn(
        _MONTH, coalesce(utc_month(arrival_column), lit(_INITIAL_MONTH).cast("date"))
    )
    if was_rewritten:
        df = skew_safe_except_all(df, revision.read(ingested_table.name))
    # Sort by month so each batch can skip the Parquet pages of other months.
    staged = ingested_table.add(revision, df.sortWithinPartitions(_MONTH))
    return [row[_MONTH] for row in staged.select(_MONTH).distinct().collect()]
