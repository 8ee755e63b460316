"""Check that streaming jobs converge to the batch result despite out-of-order rows and two restarts."""

import random
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fareledger.cli import STREAM_JOBS, parse_arguments
from fareledger.sources.landing import LandingZone
from fareledger.sources.schemas import EVENT_LOGS, GDS, LCC, LOOKUPS, PAYMENTS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables
from fareledger.sql_definitions import get_sql
from fareledger.streaming.bookings import OPEN_ALERTS, read_latest_state
from fareledger.streaming.landing import start_landing_stream
from fareledger.streaming.payments import BURSTS, CLEAN_PAYMENTS, GATEWAY_HEALTH
from fareledger.streaming.runtime import StreamedTables, replay
from fareledger.streaming.unmatched import read_unmatched
from tests.datasets import (
    make_arrow_table,
    assert_matches_sql,
    read_tables,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)
from tests.rows import AGENCY, gds, lcc, payment, rate, utc

OUTPUT_READERS = {
    "latest_state": read_latest_state,
    "net_bookings": lambda revision: revision.read("net_bookings_mart"),
    "settlement_alerts": OPEN_ALERTS.read,
    "dedup_payments": lambda revision: revision.read(CLEAN_PAYMENTS),
    "gateway_health": GATEWAY_HEALTH.read,
    "payment_bursts": BURSTS.read,
    "unmatched_payments": read_unmatched,
}


class StreamingInputFolder:
    """A streaming file source where each delivery appends one Parquet file to each of the given event logs."""

    def __init__(self, spark, folder, lookups):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.store = TableStore(spark, str(folder / "out"))
        for name in LOOKUPS:
            pq.write_table(
                make_arrow_table(name, lookups[name]), folder / f"{name}.parquet"
            )
        for name in EVENT_LOGS:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, events_by_source):
        self.deliveries += 1
        for name, events in events_by_source.items():
            temp_file = self.folder / f"{name}.parquet" / "_draft"
            pq.write_table(make_arrow_table(name, events), temp_file)
            temp_file.rename(temp_file.with_name(f"{self.deliveries}.parquet"))

    def catch_up(self, job):
        STREAM_JOBS[job](
            StreamedTables(self.spark, str(self.folder)), self.store
        ).awaitTermination()
        return OUTPUT_READERS[job](self.store.begin())


def split_into_random_halves(tables):
    shuffled = {
        name: random.Random(1).sample(tables[name], len(tables[name]))
        for name in EVENT_LOGS
    }
    return [
        {name: rows[offset::2] for name, rows in shuffled.items()} for offset in (0, 1)
    ]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_recovers_from_failures_just_after_and_just_before_commit(
    spark, dirty_dir, tmp_path, job
):
    tables = read_tables(dirty_dir)
    original_commit = Revision.commit
    stream_input, (first_half, second_half) = StreamingInputFolder(
        spark, tmp_path, tables
    ), split_into_random_halves(tables)

    def failing_commit(revision, batch):
        if batch == 0:
            original_commit(revision, batch)
        raise OSError("stopped")

    for delivery in (first_half, second_half):
        stream_input.deliver(delivery)
        with patch.object(Revision, "commit", failing_commit), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            stream_input.catch_up(job)
    assert_matches_sql(stream_input.catch_up(job), get_sql(f"stream_{job}"), dirty_dir)


def test_landing_ingests_rows_exactly_once_across_restarts(spark, tmp_path):
    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    args = parse_arguments(
        [
            "stream",
            "landing",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "zone"),
        ]
    )
    for delivery in [
        *split_into_random_halves(AGENCY),
        {GDS: [gds(None, None), *AGENCY[GDS]]},
        {},
    ]:
        stream_input.deliver(delivery)
        assert args.run(spark, args) == 0
    for name in EVENT_LOGS:
        landed_df = LandingZone(spark, args.output).read(name).drop("created_date")
        source_df = ParquetTables(spark, args.input)[name]
        assert sorted(map(repr, landed_df.collect())) == sorted(
            map(repr, source_df.collect())
        )


@pytest.mark.parametrize("streamed", [False, True])
def test_landing_splits_only_skewed_date_partitions_across_tasks(
    spark, configured, tmp_path, streamed
):
    configured(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.files.minPartitionNum": "4",
        }
    )
    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    zone = LandingZone(spark, str(tmp_path / "zone"))
    peak_day_payments = [payment(str(i), "G") for i in range(3000)]
    for _ in range(4):
        stream_input.deliver(
            {PAYMENTS: [*peak_day_payments, payment("quiet", "G", at="2026-05-02")]}
        )
    if streamed:
        start_landing_stream(
            StreamedTables(spark, str(tmp_path)), PAYMENTS, zone
        ).awaitTermination()
    else:
        zone.land(ParquetTables(spark, str(tmp_path))[PAYMENTS], PAYMENTS)
    files_per_partition = Counter(
        file.split("/")[-2] for file in zone.read(PAYMENTS).inputFiles()
    )
    assert files_per_partition == {
        "created_date=2026-05-01": 4,
        "created_date=2026-05-02": 1,
    }


def test_replay_splits_single_and_multi_file_logs_into_micro_batches(
    spark, dirty_dir, tmp_path
):
    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    for event in AGENCY[PAYMENTS]:
        stream_input.deliver({PAYMENTS: [event]})
    for folder in (
        dirty_dir,
        str(tmp_path),
        write_tables(tmp_path / "one month", AGENCY),
    ):
        with replay(spark, folder, [PAYMENTS]) as tables:
            query = STREAM_JOBS["dedup_payments"](tables, TableStore(spark))
            query.awaitTermination()
        assert (
            len(
                [progress for progress in query.recentProgress if progress.numInputRows]
            )
            == 3
        )


def test_settlement_alert_is_raised_updated_and_cleared(spark, tmp_path):
    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    for delivery, expected in [
        ({PAYMENTS: [payment("1", "G"), payment("1", "G")]}, []),
        ({GDS: [gds("G")]}, [1000]),
        (
            {PAYMENTS: [payment("2", "G", "998.99", status="REFUNDED")]},
            [pytest.approx(1.01)],
        ),
        ({PAYMENTS: [payment("3", "G", "0.01", status="REFUNDED")]}, []),
    ]:
        stream_input.deliver(delivery)
        assert (
            list(
                map(
                    float,
                    collect_sorted_values(
                        stream_input.catch_up("settlement_alerts"), "difference_pkr"
                    ),
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("net_bookings", "net_revenue_pkr"),
        ("settlement_alerts", "fare_amount_pkr"),
        ("gateway_health", "captured_pkr"),
    ],
)
def test_stream_applies_late_fx_rate_while_running_and_correction_after_restart(
    spark, tmp_path, job, column
):
    def publish_rate(value):
        pq.write_table(
            make_arrow_table("fx_rates", [rate("2026-05-09", "USD", value)]),
            tmp_path / "fx_rates.parquet",
        )

    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    day = "2026-05-09"
    payments = [
        payment("1", "L", 10, "USD", at=day),
        payment("2", "L", 4, "USD", "REFUNDED", day),
    ]
    stream_input.deliver(
        {LCC: [lcc("L", day, amount=10, currency="USD")], PAYMENTS: payments}
    )
    query = STREAM_JOBS[job](
        StreamedTables(spark, str(tmp_path)),
        stream_input.store,
        {"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
        publish_rate(280)
        stream_input.deliver(
            {
                LCC: [lcc("other", state="DROPPED")],
                PAYMENTS: [payment("3", "other", at=None)],
            }
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert set(
        collect_sorted_values(OUTPUT_READERS[job](stream_input.store.begin()), column)
    ) == {2800}
    publish_rate(290)
    assert set(collect_sorted_values(stream_input.catch_up(job), column)) == {2900}


def test_late_status_mapping_applies_to_stored_state(spark, tmp_path):
    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    stream_input.deliver({GDS: [gds("G", status="NEW")]})
    assert collect_sorted_values(
        stream_input.catch_up("latest_state"), "canonical_status"
    ) == [None]
    mapping = [dict(feed=GDS, raw_status="NEW", canonical_status="PENDING")]
    pq.write_table(
        make_arrow_table("status_codes", mapping), tmp_path / "status_codes.parquet"
    )
    assert collect_sorted_values(
        stream_input.catch_up("latest_state"), "canonical_status"
    ) == ["PENDING"]


def test_late_payment_attempt_merges_two_bursts(spark, tmp_path):
    def make_failed_payments(*times):
        return {
            PAYMENTS: [
                payment("p", "G", status="FAILED", at=f"2026-05-01 {time}")
                for time in times
            ]
        }

    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    stream_input.deliver(
        make_failed_payments(*["10:00"] * 3, *["10:20"] * 3, "10:30:00.000001")
    )
    assert collect_sorted_values(
        stream_input.catch_up("payment_bursts"), "failures"
    ) == [3, 3]
    stream_input.deliver(make_failed_payments("10:10"))
    assert collect_sorted_rows(
        stream_input.catch_up("payment_bursts"), "last_at", "failures"
    ) == [(utc("2026-05-01 10:20"), 7)]


def test_late_booking_event_matches_captures_within_one_day_inclusive(spark, tmp_path):
    capture_times = {
        "too early": "2026-05-01 09:59:59.999999",
        "earliest": "2026-05-01 10:00",
        "latest": "2026-05-03 10:00",
        "in the gap": "2026-05-03 10:00:00.000001",
        "before the next": "2026-05-03 11:00",
    }
    stream_input = StreamingInputFolder(spark, tmp_path, AGENCY)
    captures = [
        payment(payment_id, "G", at=event_time)
        for payment_id, event_time in capture_times.items()
    ]
    stream_input.deliver({PAYMENTS: [payment("unreferenced", None), *captures]})
    assert stream_input.catch_up("unmatched_payments").count() == 6
    stream_input.deliver(
        {
            GDS: [gds("G", "2026-05-02 10:00"), gds(None)],
            LCC: [lcc("G", "2026-05-04 11:00")],
        }
    )
    assert collect_sorted_values(
        stream_input.catch_up("unmatched_payments"), "payment_id"
    ) == ["in the gap", "too early", "unreferenced"]
