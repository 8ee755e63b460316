"""The daily run: ingest all sources, stop if nothing is new, otherwise rebuild and check the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from fareledger.jobs.build import ChecksFailed, build
from fareledger.jobs.ingest import (
    IngestResult,
    ingest,
    land_new_rows,
    read_cursors,
    filter_up_to_cursor,
)
from fareledger.jobs.reference_data import current_lookups, sync_reference
from fareledger.jobs.repair import repair_zone
from fareledger.operators.checks import ERROR
from fareledger.operators.frames import create_literal_df
from fareledger.operators.freshness import windows_without_success
from fareledger.parallel import run_in_parallel
from fareledger.quality.drift import diff_schemas
from fareledger.scratch import new_scratch_path
from fareledger.sources.journal import Journal
from fareledger.sources.landing import LandingZone
from fareledger.sources.schemas import (
    EVENT_LOGS,
    REFERENCE_DATA,
    SCHEMAS,
    SOURCE_TABLES,
)
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables

log = logging.getLogger(__name__)

# Run log statuses. A run whose last status is STARTED or FAILED did not complete.
STARTED = "started"
FAILED = "failed"
SKIPPED = "skipped"
PUBLISHED = "published"
HELD_BACK = "held_back"
REPAIRING = "repairing"


@dataclass(frozen=True)
class RunResult:
    """The ingest result for each source, and the build's verdict, which is None if the build was skipped."""

    deliveries: dict[str, IngestResult]
    verdict: str | None


def open_run_log(spark: SparkSession, home: str) -> Journal:
    """Open the log of each run's start time and outcome, including the step and cause of any failure."""
    return Journal(spark, f"{home}/runs")


def days_without_success(runs: Journal, until: datetime) -> DataFrame:
    """Return the UTC days since the first run with no PUBLISHED or SKIPPED run, including days with no runs."""
    records = runs.read("at timestamp, status string").withColumn("job", lit("daily"))
    succeeded = col("status").isin(PUBLISHED, SKIPPED)
    return windows_without_success(records, ["job"], "at", succeeded, until=lit(until))


class DailyJob:
    """Reads the tables in `input_dir` and writes `landing`, `warehouse` and the `runs` log under `home`."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        home: str,
        lookback: timedelta = timedelta(),
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._lookback = lookback
        self.zone = LandingZone(spark, f"{home}/landing")
        self.warehouse = TableStore(spark, f"{home}/warehouse")
        self.runs = open_run_log(spark, home)

    def take_over(self) -> None:
        """Bootstrap from another system's cursors: backfill the events it already ingested, and store its cursors."""
        cursors = read_cursors(
            ParquetTables(self._spark, self._input_dir)["ingest_cursors"]
        )

        def backfill_source(source: str) -> None:
            if cursors[source] is None or self.zone.cursor(source) is not None:
                return
            if source in EVENT_LOGS:
                land_new_rows(
                    self.zone,
                    source,
                    filter_up_to_cursor(self._as_sent(source), source, cursors[source]),
                )
            self.zone.advance(source, cursors[source])

        run_in_parallel(self._spark, SOURCE_TABLES, backfill_source)

    def run(self) -> RunResult:
        """Run the job once. After a repair or an incomplete run, rebuild even if there is no new data."""
        force_rebuild = (self.runs.last() or {}).get("status") in (
            STARTED,
            FAILED,
            REPAIRING,
        )
        self._record(STARTED)
        with self._step("ingest"):
            results = run_in_parallel(self._spark, SOURCE_TABLES, self._ingest)
        updated_sources = [
            source for source, result in results.items() if result.new_records
        ]
        if not updated_sources and not force_rebuild:
            self._record(SKIPPED)
            return RunResult(results, None)

        with self._step("schema_check"):
            run_in_parallel(
                self._spark,
                updated_sources,
                lambda source: self._log_schema_changes(source, results[source]),
            )
        with self._step("build"):
            verdict = self._build()
        return RunResult(results, verdict)

    def repair(self) -> DataFrame:
        """Repair the landed partitions that differ from the full input logs, and report on all partitions."""
        self._record(REPAIRING)
        return repair_zone(
            self.zone, {source: self._as_sent(source) for source in EVENT_LOGS}
        )

    def _as_sent(self, source: str) -> DataFrame:
        """Read a source with its merged file schema, so landing preserves fields that no model uses yet."""
        path = ParquetTables(self._spark, self._input_dir).path(SOURCE_TABLES[source])
        return self._spark.read.option("mergeSchema", True).parquet(path)

    def _ingest(self, source: str) -> IngestResult:
        if source == REFERENCE_DATA:
            return sync_reference(
                self.zone,
                self._as_sent(source),
                ParquetTables(self._spark, self._input_dir),
            )
        return ingest(self.zone, source, self._as_sent(source), self._lookback)

    def _log_schema_changes(self, source: str, result: IngestResult) -> None:
        landed_schema = self.zone.landed_schema(source, result.first_date)
        for change in diff_schemas(SCHEMAS[SOURCE_TABLES[source]], landed_schema):
            log.warning("Schema change in %s, not applied: %s", source, change)

    def _build(self) -> str:
        event_logs = run_in_parallel(self._spark, EVENT_LOGS, self.zone.read)
        lookups = current_lookups(
            self.zone, ParquetTables(self._spark, self._input_dir)
        )
        try:
            verdict = build({**event_logs, **lookups}, self.warehouse).verdict
        except ChecksFailed as error:
            self._record(HELD_BACK, step="checks", cause=str(error))
            return ERROR
        self._record(PUBLISHED)
        return verdict

    @contextmanager
    def _step(self, name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self._record(FAILED, step=name, cause=f"{type(error).__name__}: {error}")
            raise

    def _record(self, status: str, **details: str) -> None:
        self.runs.append(
            {"at": datetime.now(timezone.utc).isoformat(), "status": status, **details}
        )


def new_record_counts(spark: SparkSession, runs: Sequence[RunResult]) -> DataFrame:
    """Return each run's landed row counts per source and in 'total', its next cursors, and whether it rebuilt."""
    rows = []
    for run_no, run in enumerate(runs, 1):
        rebuilt = run.verdict is not None
        for source, result in run.deliveries.items():
            rows.append(
                (run_no, source, result.new_records, result.next_cursor, rebuilt)
            )
        rows.append(
            (
                run_no,
                "total",
                sum(result.new_records for result in run.deliveries.values()),
                None,
                rebuilt,
            )
        )
    schema = "run_no int, source_name string, new_records bigint, next_cursor bigint, rebuilt boolean"
    return create_literal_df(spark, rows, schema).withColumn(
        "next_cursor", timestamp_micros("next_cursor")
    )


def scheduled_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Bootstrap from the input's cursors and run the daily job `runs` times. Runs after the first are no-ops."""
    job = DailyJob(spark, data_dir, output_dir or new_scratch_path(spark, "daily"))
    job.take_over()
    return new_record_counts(spark, [job.run() for _ in range(runs)])
