"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    log,
    log1p,
    sha2,
    size,
    split,
    xxhash64,
)

from fareledger.llm import quality
from fareledger.llm.decontamination import find_contamination
from fareledger.llm.frames import utf8
from fareledger.llm.language_id import identify_languages, fit_language_model
from fareledger.llm.packing import pack_documents
from fareledger.llm.repeated_passages import find_repeated_passages
from fareledger.llm.sharding import assign_shards
from fareledger.llm.simhash import near_duplicate_groups
from fareledger.llm.spans import total_length
from fareledger.llm.token_store import read_documents, write_token_store
from fareledger.llm.tokens import get_tokenizer_path
from fareledger.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from fareledger.llm.warc import read_archives, resolve_revisits, write_archives
from fareledger.operators.frames import create_literal_df
from fareledger.scratch import new_scratch_path

# Fifty words of prose are usually under 400 bytes, so the byte threshold alone would miss such passages.
PASSAGE_WORDS = 51

SHARDS = 40
ROW_OVERHEAD_BYTES = 16

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, distances to the nearest language, and quality verdict."""
    verdicts = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *quality.COUNT_COLUMNS, *quality.VERDICT_COLUMNS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark items, with a count and digest of those items."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages, with a digest of the remaining content.

    Passages of at least 400 bytes are removed. `n_repeated_words` counts the words in repeated passages of over
    50 words, regardless of byte length.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeated_passages(docs, min_words=PASSAGE_WORDS).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        total_length("repeated_spans").alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        total_length("repeated_word_spans").alias("n_repeated_words"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of near-equal size, clustered by language, document size and average line length."""
    content = utf8("text")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        (length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        (length(content) / size(split("text", "\n"))).alias("line_bytes"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    dimensions = ["lang", log("size"), log1p("line_bytes")]
    return assign_shards(
        metadata, "size", dimensions, shards=SHARDS, group="text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return each page's record."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(pages, archive_dir)
    records = resolve_revisits(
        read_archives(spark, archive_dir, with_payloads=False).records
    )
    page_id, refers_to = (
        col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    ).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under URL_RULES."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to a compressed token store, then read back each one's offset, token count and checksum."""
    store_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir,
        get_tokenizer_path(STORE_TOKENIZER),
        STORE_END_ID,
    )
    return read_documents(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
