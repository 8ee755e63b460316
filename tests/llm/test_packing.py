import math
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareledger.llm.packing import (
    PackingRule,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from fareledger.llm.queries import PACKING_TOKENIZER, packed_pieces
from fareledger.llm.tokens import get_tokenizer_path
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, records, with_clashing_columns


def brute_force_pack(lengths, rule):
    residuals = []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        candidate_bins = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        best_bin = min(
            candidate_bins,
            key=lambda i: round(rule.looseness(residuals[i], demand), 12),
            default=None,
        )
        if best_bin is None:
            best_bin, residuals = len(residuals), [*residuals, rule.capacity]
        yield best_bin, rule.tokens - residuals[best_bin][0]
        residuals[best_bin] = residuals[best_bin] - demand


def pack_into_sequences(pieces_df, rule):
    sorted_pieces = records(pieces_df, "sequence_id", "offset")
    sequences = [
        list(sequence)
        for _, sequence in groupby(sorted_pieces, lambda piece: piece["sequence_id"])
    ]
    for sequence in sequences:
        lengths = np.array([piece["length"] for piece in sequence])
        assert [piece["offset"] for piece in sequence] == list(
            accumulate(lengths[:-1], initial=0)
        )
        assert (
            [lengths.sum(), len(sequence), lengths @ lengths] <= rule.capacity
        ).all()
    return sequences


@pytest.mark.parametrize("measure", ["norm", "dot"])
@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_batching_equal_lengths_matches_brute_force_best_fit(measure, lengths):
    rule = PackingRule(
        tokens=32, documents=4, attention=256, weights=(1, 0.5, 2), measure=measure
    )
    lengths.sort(reverse=True)
    assert list(zip(*best_fit_decreasing(np.array(lengths, int), rule))) == list(
        brute_force_pack(lengths, rule)
    )


def test_weights_determine_sequence_assignment():
    lengths = np.array([9, 4, 4, 1])
    assert best_fit_decreasing(lengths, PackingRule(10, 3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert best_fit_decreasing(lengths, PackingRule(10, 3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_chunks_edge_case_documents_from_the_end(spark, odd_dir, odd_rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text, *_ in odd_rows["documents"]:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -1024))])
        ):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    pieces_df = packed_pieces(spark, odd_dir)
    assert (
        Counter(collect_sorted_rows(pieces_df.drop("sequence_id", "offset")))
        == expected
    )
    assert pack_into_sequences(pieces_df, PackingRule())


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, data_root):
    sequences = pack_into_sequences(
        packed_pieces(spark, f"{data_root}/sf0.01"), PackingRule()
    )
    assert len(sequences) <= 1.01 * math.ceil(
        sum(piece["length"] for sequence in sequences for piece in sequence) / 1024
    )


def test_respects_capacity_limits_across_multiple_groups(spark):
    rule = PackingRule(tokens=64, documents=3, attention=2000)
    docs_df = with_clashing_columns(
        documents(spark, [generate_text(i, i % 40) for i in range(120)]),
        "length",
        "offset",
    )
    pieces_df = pack_documents(
        docs_df, get_tokenizer_path(PACKING_TOKENIZER), 2, rule, pieces_per_group=50
    )
    expected = [
        (
            sequence[0]["sequence_id"],
            b"".join(piece["ids"] for piece in sequence),
            [piece["offset"] for piece in sequence],
        )
        for sequence in pack_into_sequences(pieces_df, rule)
    ]
    assert collect_sorted_rows(assemble_sequences(pieces_df)) == expected


def test_empty_input(spark, no_rows_dir):
    assert packed_pieces(spark, no_rows_dir).isEmpty()
