"""Command-line interface: `python -m fareledger <command>` or `spark-submit fareledger/__main__.py <command>`."""

from __future__ import annotations

import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareledger.catalog import QUERIES, get_query_description
from fareledger.jobs.build import ChecksFailed, build
from fareledger.jobs.daily import DailyJob, days_without_success, open_run_log
from fareledger.jobs.text_files import build_from_exports
from fareledger.jobs.warehouse import Warehouse
from fareledger.operators.checks import ERROR
from fareledger.plans.models import LAYERS, Models
from fareledger.plans.vocabulary import REPORTING_CURRENCY
from fareledger.scratch import release_scratch
from fareledger.session import create_session
from fareledger.sources.files import read_log_files, read_lookup_files
from fareledger.sources.landing import LandingZone
from fareledger.sources.lookups import DuplicateLookupKeysError
from fareledger.sources.schemas import EVENT_LOGS
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables, Tables, register_view
from fareledger.streaming.bookings import (
    start_latest_state,
    start_net_bookings,
    start_settlement_alerts,
)
from fareledger.streaming.landing import start_landing_stream
from fareledger.streaming.payments import (
    start_dedup_payments,
    start_gateway_health,
    start_payment_bursts,
)
from fareledger.streaming.runtime import AVAILABLE_NOW_TRIGGER, StreamedTables
from fareledger.streaming.unmatched import start_unmatched_payments

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "latest_state": start_latest_state,
    "net_bookings": start_net_bookings,
    "settlement_alerts": start_settlement_alerts,
    "dedup_payments": start_dedup_payments,
    "gateway_health": start_gateway_health,
    "payment_bursts": start_payment_bursts,
    "unmatched_payments": start_unmatched_payments,
}


def run_build(spark: SparkSession, args: Namespace) -> int:
    """Build and check all models, and publish the marts. Exits with 1 if an error-level check fails."""
    build(
        _load_input_tables(spark, args),
        TableStore(spark, args.output),
        args.default_currency,
    )
    return 0


def run_load(spark: SparkSession, args: Namespace) -> int:
    """Build both marts from the text files in <input>/<log>/ without quality checks, and quarantine invalid lines."""
    build_from_exports(
        args.input, args.lookups or args.input, TableStore(spark, args.output)
    )
    return 0


def run_daily(spark: SparkSession, args: Namespace) -> int:
    """Ingest new records and rebuild if there are any. Exits with 1 if an error-level check fails."""
    job = DailyJob(spark, args.input, args.output, timedelta(args.lookback_days))
    if args.take_over:
        job.take_over()
    result = job.run()
    for source, delivery in result.deliveries.items():
        log.info("%s: %d new records", source, delivery.new_records)
    return int(result.verdict == ERROR)


def run_missed(spark: SparkSession, args: Namespace) -> int:
    """Print the past UTC days on which no daily run succeeded. Exits with 1 if yesterday is one of them."""
    yesterday = datetime.now(timezone.utc).replace(
        hour=0, minute=0, second=0, microsecond=0
    ) - timedelta(days=1)
    missed_days = days_without_success(
        open_run_log(spark, args.output), until=yesterday
    )
    missed_days.orderBy("window_start", ascending=False).show(truncate=False)
    return int(not missed_days.filter(missed_days.window_start == yesterday).isEmpty())


def run_repair(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the daily job's landing partitions with the full logs, then repair and print those that differ."""
    repaired = DailyJob(spark, args.input, args.output).repair().filter("repaired")
    repaired.orderBy("source_name", "created_date").show(
        repaired.count(), truncate=False
    )
    return 0


def run_stream(spark: SparkSession, args: Namespace) -> int:
    """Run a streaming job that updates its output as files arrive in the log directories."""
    tables = StreamedTables(spark, args.input, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    if args.job == "landing":
        queries = [
            start_landing_stream(tables, name, LandingZone(spark, args.output), trigger)
            for name in EVENT_LOGS
        ]
    else:
        queries = [
            STREAM_JOBS[args.job](tables, TableStore(spark, args.output), trigger)
        ]
    if args.every:
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()
    return 0


def run_query(spark: SparkSession, args: Namespace) -> int:
    """Run a query by name. Use `list` to see the available queries."""
    return _output_result(QUERIES[args.name](spark, args.input), args)


def run_sql(spark: SparkSession, args: Namespace) -> int:
    """Run a Spark SQL statement on a warehouse's published tables, or on models computed from the input."""
    if args.warehouse:
        Warehouse(TableStore(spark, args.warehouse)).publish_views()
    else:
        models = Models(_load_input_tables(spark, args))
        tokens = set(re.findall(r"\w+", args.statement.lower()))
        for name in tokens.intersection(
            name for names in LAYERS.values() for name in names
        ):
            register_view(models[name], name)
    return _output_result(spark.sql(args.statement), args)


def run_failures(spark: SparkSession, args: Namespace) -> int:
    """List the rows that failed a given check, as of the selected build."""
    return _output_result(
        Warehouse(TableStore(spark, args.warehouse)).failed_rows(
            args.check, args.build
        ),
        args,
    )


def run_tables(spark: SparkSession, args: Namespace) -> int:
    """Print the active or superseded Parquet directories of a job's output tables."""
    store = TableStore(spark, args.output)
    revision = store.begin()
    active_folders = [
        folder for name in revision.names for folder in revision.folders(name)
    ]
    print(
        *(store.superseded_folders() if args.superseded else active_folders), sep="\n"
    )
    return 0


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="fareledger",
        description="Booking and settlement analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every query and say what it returns.")

    def add_command(
        name: str,
        run: Callable[[SparkSession, Namespace], int],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=partial(_run_with_error_handling, run))
        return subparser

    input_opts, store_opts, result_opts, text_opts, lookup_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    input_opts.add_argument("--input", required=True, help="folder of the input tables")
    store_opts.add_argument(
        "--output",
        required=True,
        help="folder in which the job keeps its tables and state",
    )
    result_opts.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of printing",
    )
    result_opts.add_argument(
        "--rows", type=int, default=20, help="number of rows to print"
    )
    text_opts.add_argument(
        "--text",
        action="store_true",
        help="the input is JSON and CSV files, not Parquet",
    )
    lookup_opts.add_argument(
        "--lookups",
        help="folder of the lookups as CSV files, if it isn't the input folder",
    )

    subparser = add_command("query", run_query, input_opts, result_opts)
    subparser.add_argument("name", choices=QUERIES, metavar="name")

    subparser = add_command("sql", run_sql, text_opts, lookup_opts, result_opts)
    subparser.add_argument("statement")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--warehouse", help="output folder of earlier builds")
    source_group.add_argument(
        "--input",
        help="folder of the input tables, to compute the models from, unchecked",
    )

    subparser = add_command("failures", run_failures, result_opts)
    subparser.add_argument("check", help="a check_name from the table check_results")
    subparser.add_argument(
        "--warehouse", required=True, help="output folder of earlier builds"
    )
    subparser.add_argument(
        "--build", type=int, help="number of the build, from 1, if not the last"
    )

    subparser = add_command(
        "build", run_build, input_opts, text_opts, lookup_opts, store_opts
    )
    subparser.add_argument(
        "--default-currency",
        default=REPORTING_CURRENCY,
        help="for low-cost fares that name none",
    )

    add_command("load", run_load, input_opts, lookup_opts, store_opts)

    subparser = add_command("daily", run_daily, input_opts, store_opts)
    subparser.add_argument(
        "--take-over",
        action="store_true",
        help="first catch up to the input's ingest_cursors",
    )
    subparser.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="also land late rows this far behind a cursor",
    )

    add_command("missed", run_missed, store_opts)
    add_command("repair", run_repair, input_opts, store_opts)

    subparser = add_command("stream", run_stream, input_opts, store_opts)
    subparser.add_argument("job", choices=["landing", *STREAM_JOBS])
    subparser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    subparser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of each log that one batch takes",
    )

    subparser = add_command("tables", run_tables, store_opts)
    subparser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer in use",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    if args.command == "list":
        print("\n".join(f"{name:32}{get_query_description(name)}" for name in QUERIES))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareledger").setLevel(logging.INFO)
    with create_session() as spark:
        try:
            return args.run(spark, args)
        finally:
            release_scratch(spark)


def _run_with_error_handling(
    run: Callable[[SparkSession, Namespace], int], spark: SparkSession, args: Namespace
) -> int:
    try:
        return run(spark, args)
    except (ChecksFailed, DuplicateLookupKeysError) as error:
        log.error("Nothing was published. %s", error)
        return 1


def _load_input_tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.text:
        return {
            **read_log_files(spark, args.input),
            **read_lookup_files(spark, args.lookups or args.input),
        }
    return ParquetTables(spark, args.input)


def _output_result(result: DataFrame, args: Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
