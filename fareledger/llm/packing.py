"""Pack tokenized documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first, each into the open sequence with the tightest fit across all three. See
Panigrahy et al., "Heuristics for vector bin packing" (2011).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from fareledger.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    enumerate_items,
    iter_slices,
)
from fareledger.llm.frames import Columns, hash_bucket, map_batches, map_groups, utf8
from fareledger.llm.tokens import (
    ENCODE_SLICE_BYTES,
    ID_TYPE,
    encoder_for,
    broadcast_tokenizer,
)
from fareledger.scratch import materialize

PIECES_PER_GROUP = 40_000

_PIECE_COLUMNS = (
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
    "ids",
)
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingRule:
    """Per-sequence capacity limits and the heuristic used to score a fit.

    `weights` apply to tokens, documents and attention, in that order. Both measures are normalized by capacity:
    "norm" is the weighted squared norm of the residual capacity after placing the piece, and "dot" is the weighted
    dot product of the current residual capacity and the piece's demand.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    measure: Literal["norm", "dot"] = "dot"

    @property
    def capacity(self) -> np.ndarray:
        """The (tokens, documents, attention) limits. Attention defaults to the cost of one full-length piece."""
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def looseness(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        residual_frac = residuals / self.capacity
        demand_frac = demand / self.capacity
        return (
            (residual_frac - demand_frac) ** 2
            if self.measure == "norm"
            else residual_frac * demand_frac
        ) @ np.array(self.weights)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rule: PackingRule = PackingRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its `sequence_id` and `offset` in that sequence.

    Each document is encoded as its token ids followed by `end_id`. A document is split only if it can't fit in one
    sequence, in which case every piece has the maximum length except possibly the first. `piece` is the zero-based
    piece index, `start` is its token offset in the document, `ids` holds its token ids as little-endian 32-bit
    integers, and `ids_crc32` is their checksum.

    Pieces are distributed evenly across groups of about `pieces_per_group`, and each group is packed by one task
    using only the lengths. Skewed document ids or texts therefore can't overload a task, and token ids are shuffled
    only if the caller reads them.

    A null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null id are packed normally,
    ties go to the sequence opened first, other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs_df.select(
        col(id_column).alias("id"), utf8(text_column).alias("text")
    )
    tokenize = partial(
        _tokenize_and_split,
        tokenizer=broadcast_tokenizer(docs_df.sparkSession, tokenizer_path),
        end_id=end_id,
        rule=rule,
    )
    schema = f"id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids_crc32 long, ids binary"
    indexed_df = map_batches(texts_df, tokenize, schema).withColumn(
        "ordinal", monotonically_increasing_id()
    )
    pieces = materialize(indexed_df, "pieces")

    group_id = hash_bucket(pieces.count(), pieces_per_group, "ordinal").alias("group")
    lengths_df = pieces.select(
        group_id, "ordinal", "length", xxhash64("id", "piece", "ids_crc32").alias("tie")
    )
    pack = partial(_pack_group, rule=rule)
    assignments_df = map_groups(
        lengths_df, "group", pack, "ordinal long, sequence_id long, offset long"
    )
    return pieces.join(assignments_df, "ordinal").select(
        col("id").alias(id_column), *_PIECE_COLUMNS
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the piece start `offsets` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, col("parts.offset").alias("offsets"))
    )


def best_fit_decreasing(
    lengths: np.ndarray, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece. `lengths` must be sorted in descending order.

    Adding a piece only makes a sequence a tighter fit for the next piece of the same length, so equal-length pieces
    are placed in one step: fill the best-fitting sequence, then the next best, and finally open new sequences.
    """
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    residuals = np.tile(rule.capacity, (len(lengths), 1))
    n_open = 0
    for length, start, count in reversed(
        list(zip(*np.unique(lengths, return_index=True, return_counts=True)))
    ):
        demand = np.array([length, 1, length**2])
        feasible = np.flatnonzero((residuals[:n_open] >= demand).all(axis=1))
        ranked = feasible[
            np.argsort(rule.looseness(residuals[feasible], demand), kind="stable")
        ]
        candidates = np.append(ranked, np.arange(n_open, n_open + count))[:count]
        assigned_counts = np.diff(
            np.minimum(
                sizes_to_bounds((residuals[candidates] // demand).min(axis=1)), count
            )
        )
        candidate_indices, positions = enumerate_items(assigned_counts)
        sequences[start : start + count] = candidates[candidate_indices]
        offsets[start : start + count] = (
            rule.tokens
            - residuals[candidates[candidate_indices], 0]
            + positions * length
        )
        residuals[candidates] -= np.outer(assigned_counts, demand)
        n_open = max(n_open, candidates[candidate_indices].max() + 1)
    return sequences, offsets


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast[str],
    end_id: int,
    rule: PackingRule,
) -> Iterator[Columns]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], ENCODE_SLICE_BYTES)
    ):
        token_ids, doc_bounds = encoder_for(tokenizer.value).encode(
            docs["text"], end_id
        )
        piece_counts = -(-np.diff(doc_bounds) // rule.longest_piece)
        doc_indices, piece_indices = enumerate_items(piece_counts)
        piece_bounds = np.append(
            0,
            doc_bounds[doc_indices + 1]
            - (piece_counts[doc_indices] - piece_indices - 1) * rule.longest_piece,
        )
        yield {
            "id": docs["id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(piece_bounds.tolist())
            ],
            "ids": to_binary_array(token_ids, piece_bounds * ID_TYPE.itemsize),
        }


def _pack_group(pieces: pa.Table, rule: PackingRule) -> Columns:
    pieces = pieces.sort_by(
        [("length", "descending"), ("tie", "ascending"), ("ordinal", "ascending")]
    )
    sequences, offsets = best_fit_decreasing(pieces["length"].to_numpy(), rule)
    sequence_ids = (
        pieces["group"].to_numpy().astype(np.int64) << _SEQUENCE_BITS | sequences
    )
    return {
        "ordinal": pieces["ordinal"].to_numpy(),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
