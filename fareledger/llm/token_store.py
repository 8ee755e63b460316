"""Random-access storage for a tokenized corpus, using binary files of Re-Pair compressed shards.

A store is a directory of `*.tokens` files, each a sequence of shards, and a Parquet `index` with one row per shard.
The index is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from fareledger.llm.batches import to_binary_array, iter_slices
from fareledger.llm.files import (
    create_output_dir,
    open_file,
    published_file,
    resolve_uri,
)
from fareledger.llm.frames import Columns, nested_literal, map_batches, utf8
from fareledger.llm.token_shards import Shard, encode_shard
from fareledger.llm.tokens import (
    ENCODE_SLICE_BYTES,
    ID_TYPE,
    encoder_for,
    broadcast_tokenizer,
)
from fareledger.scratch import materialized
from fareledger.session import shuffle_partitions

SHARD_TOKENS = 1 << 19

INDEX_SCHEMA = "part int, file string, offset long, n_bytes long, n_docs long, min_id long, max_id long, start long, n_tokens long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each document's token ids and `end_id` to a new directory, sorted by integer id, and return the index.

    Each shard has its own grammar and holds whole documents totaling at most `shard_tokens`; a longer document gets
    its own shard. Each shuffle partition writes one file, and only per-partition totals are collected to the driver.

    A null or empty text is encoded as just `end_id`. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).cast("long").alias("id"), utf8(text_column).alias("text")
    )
    # `origin` doesn't affect the result. It acts as a salt, spreading heavily duplicated rows across range partitions.
    keyed = texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sorted_df = (
        keyed.repartitionByRange("id", "tie", "origin")
        .sortWithinPartitions("id", "tie")
        .select("id", "text")
    )
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    folder_uri = create_output_dir(spark, folder)
    write = partial(
        _write_file,
        folder=folder_uri,
        tokenizer=tokenizer,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )

    with materialized(map_batches(sorted_df, write, INDEX_SCHEMA), "shards") as shards:
        totals = dict(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
        partition_offsets = accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
        )
        global_start = (
            col("start")
            + nested_literal(list(partition_offsets), "array<long>")[col("part")]
        )
        shards.withColumn("start", global_start).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which holds each shard's file location, document id range, token offset and token count."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_documents(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read all documents, or decode only those whose id is in the inclusive range `between`.

    `start` is the document's global token offset, and `ids` holds its `n_tokens` ids as little-endian 32-bit integers.
    """

    def read_shard(shard: Shard, shard_start: int) -> Iterator[Columns]:
        doc_idx = np.arange(len(shard.doc_ids))
        if between:
            in_range = pc.and_(
                pc.greater_equal(shard.doc_ids, between[0]),
                pc.less_equal(shard.doc_ids, between[1]),
            )
            doc_idx = pc.indices_nonzero(in_range).to_numpy()
        if len(doc_idx):
            bounds = shard.bounds[doc_idx[0] : doc_idx[-1] + 2]
            ids = to_binary_array(
                shard.ids(bounds[0], bounds[-1]),
                (bounds - bounds[0]) * ID_TYPE.itemsize,
            )
            starts = shard_start + bounds[:-1]
            yield {
                "doc_id": shard.doc_ids.take(doc_idx),
                "start": starts,
                "n_tokens": np.diff(bounds),
                "ids": ids,
            }

    overlaps = (
        (col("max_id") >= between[0]) & (col("min_id") <= between[1])
        if between
        else lit(True)
    )
    return _map_shards(
        spark,
        folder,
        overlaps,
        read_shard,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the token ids in `[start, end)` across document boundaries, as one row of `start` and `ids` per shard."""

    def read_shard(shard: Shard, shard_start: int) -> Iterator[Columns]:
        local_start = max(start - shard_start, 0)
        local_end = min(end - shard_start, shard.bounds[-1])
        yield {
            "start": [shard_start + local_start],
            "ids": [shard.ids(local_start, local_end).tobytes()],
        }

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(end)
    )
    return _map_shards(spark, folder, overlaps, read_shard, "start long, ids binary")


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast[str],
    end_id: int,
    shard_tokens: int,
) -> Iterator[Columns]:
    slices = (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], ENCODE_SLICE_BYTES)
    )
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    start = 0
    entries = []
    filename = f"part-{partition_id:06d}.tokens"
    with published_file(folder, filename) as file:
        for docs in chain([first_slice], slices):
            ids, bounds = encoder_for(tokenizer.value).encode(docs["text"], end_id)
            tokenized = to_binary_array(ids, bounds * ID_TYPE.itemsize)
            for rows in iter_slices(tokenized, shard_tokens * ID_TYPE.itemsize):
                doc_ids, offsets = docs["id"][rows], bounds[rows.start : rows.stop + 1]
                shard, n_tokens = encode_shard(
                    doc_ids, ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                ), int(offsets[-1] - offsets[0])
                location = {
                    "part": partition_id,
                    "file": filename,
                    "offset": file.tell(),
                    "n_bytes": len(shard),
                }
                id_range = {
                    "min_id": pc.min(doc_ids).as_py(),
                    "max_id": pc.max(doc_ids).as_py(),
                }
                entries.append(
                    {
                        **location,
                        **id_range,
                        "n_docs": len(doc_ids),
                        "start": start,
                        "n_tokens": n_tokens,
                    }
                )
                file.write(shard)
                start += n_tokens
    yield {column: [entry[column] for entry in entries] for column in entries[0]}


def _map_shards(
    spark: SparkSession,
    folder: str,
    predicate: Column,
    read_fn: Callable[[Shard, int], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    folder_uri = resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{folder_uri}/{entry['file']}") as file:
                yield from read_fn(Shard(file, entry["offset"]), entry["start"])

    # Set the partition count explicitly: each tiny index row expands to a whole shard, so Spark mustn't size by bytes.
    entries = (
        read_index(spark, folder).filter(predicate).select("file", "offset", "start")
    )
    return map_batches(
        entries.repartition(shuffle_partitions(spark), "start"), read_partition, schema
    )
