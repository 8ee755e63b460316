"""Command-line interface for the corpus queries."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fareledger.llm import queries
from fareledger.scratch import release_scratch
from fareledger.session import create_session

QUERIES = (
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.repeated_passage_report,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.shard_assignments,
    queries.stored_tokens,
    queries.archived_pages,
)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="fareledger.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query, files=None)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet, instead of printing",
        )
        if "output_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--files",
                help="new folder in which to keep the files that the query writes",
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    result_df = args.query(
        spark, args.input, **({"output_dir": args.files} if args.files else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with create_session() as spark:
        try:
            run(spark, args)
        finally:
            release_scratch(spark)
