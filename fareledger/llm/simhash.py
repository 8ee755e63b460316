"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and covering LSH.

Texts are scanned once to compute fingerprints. Later stages operate on distinct fingerprints, so any number of
exact duplicates is processed as a single row.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lower, lpad, struct, xxhash64
from xxhash import xxh64_intdigest

from fareledger.llm.batches import WHITE_SPACE, TokenizedWords
from fareledger.llm.covering_lsh import BUCKET_LIMIT, find_spanning_edges
from fareledger.llm.frames import AliasedFrame, Columns, map_text_batches, utf8
from fareledger.operators.components import connected_components
from fareledger.operators.joins import salted_join
from fareledger.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each input row's id, hex `fingerprint` and `component_id` (the minimum id in its connected component).

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half
    of the shingles' XXH64 hashes, so a tie gives 0. Documents are connected if their fingerprints are within Hamming
    distance `max_distance`, and connections are transitive.

    A text shorter than a shingle is treated as one shingle. Null or blank texts have fingerprint zero and are matched
    normally. Long texts are not truncated. Duplicate rows are preserved, and a shared id does not connect documents.
    `component_id` is null only if all ids in the component are. Other columns are ignored. Empty input gives no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    representatives = _find_representatives(fingerprints_df, max_distance, bucket_limit)
    return salted_join(
        fingerprints_df, representatives, ["value"], "inner", spread_by=["id"]
    ).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row from each of the `near_duplicate_groups`: the one with the minimum id, nulls last.

    Ties on id are broken by row contents, so the result is deterministic across runs.
    """
    representatives = _find_representatives(
        _compute_fingerprints(docs, id_column, text_column, shingle_words),
        max_distance,
        BUCKET_LIMIT,
    )
    keys_to_keep = representatives.filter(col("value") == col("leader.value")).select(
        "leader.identity.*"
    )
    other_columns = struct("*").dropFields(text_column).cast("string")
    aliased = AliasedFrame(
        docs, identity=_row_key(id_column, text_column), tie=xxhash64(other_columns)
    )
    # Spark also applies the rank limit in each task before the shuffle, so heavily duplicated rows don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(keys_to_keep.columns).orderBy("tie")
    )
    deduplicated_df = (
        aliased.rows.select("*", "identity.*")
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
    )
    return aliased.restore(
        deduplicated_df.join(keys_to_keep, keys_to_keep.columns, "left_semi")
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Columns:
    """Compute each text's SimHash as a signed 64-bit `value`."""
    text_idx, shingles = TokenizedWords(texts, WHITE_SPACE).windows(shingle_words)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_idx)
    )
    n_shingles = np.bincount(text_idx, minlength=len(texts))

    # Building a histogram per byte takes one eighth of the steps needed to count each bit separately.
    bin_offsets = 256 * text_idx
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
    )
    return {"value": bits.view("<i8").ravel()}


def _row_key(id_column: str, text_column: str) -> Column:
    return struct(
        xxhash64(id_column).alias("id_hash"), xxhash64(text_column).alias("text_hash")
    )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    texts = docs.select(
        id_column, _row_key(id_column, text_column), utf8(text_column)
    ).toDF("id", "identity", "text")
    fingerprints_df = map_text_batches(
        texts, "text", partial(fingerprints, shingle_words=shingle_words), "value long"
    )
    return materialize(fingerprints_df.drop("text"), "fingerprints")


def _find_representatives(
    fingerprints_df: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct fingerprint `value` to `leader`, the first-ranked member of its connected component."""
    sort_key = struct(isnull("id").alias("lacks_id"), "id", "identity", "value")
    nodes = materialize(
        fingerprints_df.groupBy("value").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    edges = find_spanning_edges(nodes.select("value"), max_distance, bucket_limit)
    roots = connected_components(edges, "value", "other").withColumnRenamed(
        "node", "value"
    )
    labeled = materialize(
        nodes.join(roots, "value", "left").withColumn(
            "root", coalesce("root", "value")
        ),
        "roots",
    )
    representatives = labeled.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_join(
        labeled.select("value", "root"), representatives, ["root"], "inner"
    ).drop("root")
