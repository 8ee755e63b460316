"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Results are checkpointed to Parquet and read back, so
executor loss only forces recomputation of the current stage. Every stage handles long texts without truncation and
returns empty output for empty input. All stages but the last preserve every input column, regardless of its name
and including null values.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from fareledger.llm.decontamination import drop_contaminated
from fareledger.llm.packing import pack_documents
from fareledger.llm.quality import filter_by_quality
from fareledger.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    PASSAGE_WORDS,
    read_table,
)
from fareledger.llm.repeated_passages import remove_repeated_passages
from fareledger.llm.simhash import drop_near_duplicates
from fareledger.llm.tokens import get_tokenizer_path
from fareledger.scratch import release_scratch
from fareledger.session import create_session
from fareledger.sources.store import TableStore


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or do not resemble any language.

    Null and empty texts count as too short. Documents with no language are checked against the closest match.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null, empty and zero-word texts form one group. Null ids sort last. Exactly one duplicate or tied row is kept.
    """
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of any remaining duplicate passage of at least 400 bytes or more than 50 words.

    Character counts are recomputed for modified texts. Null and empty texts are unchanged. Documents with no text
    left are dropped, including all copies of a duplicate row that is itself such a passage. Ids are ignored.
    """
    return remove_repeated_passages(
        docs, length_column="n_chars", min_words=PASSAGE_WORDS
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table in `sf_dir`.

    Null and empty texts are kept, and nothing is dropped if the benchmark is empty. Duplicate rows are either all
    kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    Null and empty texts produce only the end token id. Duplicate rows and rows with a null id are packed as usual.
    Ties between sequences are broken in favor of the older one.
    """
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run STAGES on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes a table of the same name to `output_dir`. A rerun resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = TableStore(spark, output_dir)
    for name, stage in STAGES:
        docs = (
            store.read(name)
            if store.has(name)
            else store.replace(stage(spark, docs, sf_dir), name)
        )
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean, deduplicate and pack a corpus.")
    parser.add_argument(
        "--input", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder in which every stage's result is kept"
    )
    args = parser.parse_args()
    with create_session() as spark:
        try:
            run(spark, args.input, args.output)
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
