import zlib
from collections import Counter
from itertools import accumulate, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareledger.llm import pair_grammar
from fareledger.llm.pair_grammar import MIN_USES, compress
from fareledger.llm.queries import STORE_TOKENIZER, stored_tokens
from fareledger.llm.token_shards import Shard, encode_shard
from fareledger.llm.token_store import (
    read_documents,
    read_token_range,
    write_token_store,
)
from fareledger.llm.tokens import get_tokenizer_path
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, records, with_clashing_columns

TOKEN_SEQUENCES = st.lists(st.sampled_from([0, 1, 70_000]), min_size=1)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(STORE_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def make_shard(ids):
    return Shard(
        pa.BufferReader(
            b"..." + encode_shard(pa.array([5]), ids, np.array([0, len(ids)]))
        ),
        3,
    )


@settings(deadline=None)
@given(st.lists(st.tuples(TOKEN_SEQUENCES, st.integers(1, 40)), min_size=1), st.data())
def test_any_shard_range_decodes_to_original_ids(repeats, data):
    ids = np.concatenate(
        [np.tile(sequence, count) for sequence, count in repeats]
    ).astype("<u4")
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    shard = make_shard(ids)
    assert (shard.ids(0, len(ids)) == ids).all() and (
        shard.ids(start, end) == ids[start:end]
    ).all()


def test_compress_builds_nested_rules_with_expansion_lengths():
    grammar, symbols = compress(np.array([7, 8, 9] * 5 + [7, 8], "<u4"))
    assert grammar.terminals.tolist() == [7, 8, 9] and grammar.rules.tolist() == [
        [0, 1],
        [3, 2],
    ]
    assert grammar.lengths.tolist() == [1, 1, 1, 2, 3] and symbols.tolist() == [
        4,
        4,
        4,
        4,
        4,
        3,
    ]
    assert len(compress(np.zeros(100_000, "<u4"))[1]) < 50


def test_sparsely_repeated_passage_compresses_to_one_symbol():
    passage, *fillers = np.split(
        np.random.default_rng(1).permutation(50_100).astype("<u4"),
        range(100, 50_000, 10_000),
    )
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    grammar, symbols = compress(ids)
    assert (
        len(symbols) == 50_000 + 5
        and (grammar.expand(symbols, 0, len(ids)) == ids).all()
    )


def test_ascending_ids_produce_shallow_grammar():
    grammar, symbols = compress(np.tile(np.arange(4000, dtype="<u4"), 5))
    depths = [0] * len(grammar.terminals)
    for left, right in grammar.rules.tolist():
        depths.append(1 + max(depths[left], depths[right]))
    assert len(symbols) == 5 and max(depths) < 30


@settings(deadline=None)
@given(st.lists(st.tuples(TOKEN_SEQUENCES, st.integers(1, 8)), min_size=1))
def test_remaining_pair_counts_are_below_min_uses(repeats):
    symbols = compress(
        np.concatenate(
            [np.tile(sequence, count) for sequence, count in repeats]
        ).astype("<u4")
    )[1]
    text = "".join(map(chr, symbols))
    assert all(text.count(text[i : i + 2]) < MIN_USES for i in range(len(text) - 1))


def test_infrequent_pairs_are_not_sorted_every_iteration():
    passage, *fillers = np.split(
        np.random.default_rng(1).permutation(50_500).astype("<u4"),
        range(500, 50_000, 10_000),
    )
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    with patch.object(
        pair_grammar, "_frequent_pairs", wraps=pair_grammar._frequent_pairs
    ) as frequent_pairs_spy:
        symbols = compress(ids)[1]
    assert len(symbols) == 50_000 + 5
    assert (
        sum(len(call.args[0]) for call in frequent_pairs_spy.call_args_list)
        < len(ids) / 4
    )


def test_frequent_pairs_are_replaced_despite_hash_collisions():
    ids = np.random.default_rng(1).integers(100, size=40_000).astype("<u4")
    with patch.object(pair_grammar, "_SLOT_BITS", 8):
        grammar, symbols = compress(ids)
    pair_counts = Counter(
        (left, right) for left, right in pairwise(symbols.tolist()) if left != right
    )
    assert (
        max(pair_counts.values()) < MIN_USES
        and (grammar.expand(symbols, 0, len(ids)) == ids).all()
    )


def test_shard_supports_symbols_beyond_uint16_range():
    ids = np.tile(np.random.default_rng(1).permutation(70_000).astype("<u4"), 5)
    assert (make_shard(ids).ids(1000, 349_000) == ids[1000:349_000]).all()


def test_edge_case_rows_round_trip_in_order(spark, odd_dir, odd_rows, ids_of):
    stored = records(stored_tokens(spark, odd_dir), "start")
    tokenized = [(doc_id, ids_of(text)) for doc_id, text, *_ in odd_rows["documents"]]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in tokenized]
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in stored
    ) == Counter(expected)
    assert [row["start"] for row in stored] == list(
        accumulate([row["n_tokens"] for row in stored[:-1]], initial=0)
    )
    assert [row["doc_id"] for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in expected if row[0] is not None),
    ]


def test_store_supports_document_and_token_range_reads(spark, tmp_path, ids_of):
    texts = [generate_text(doc_id, 400) for doc_id in range(120)]
    store_dir = str(tmp_path / "store")
    docs_df = with_clashing_columns(documents(spark, texts), "start", "origin")
    index = records(
        write_token_store(
            docs_df,
            store_dir,
            get_tokenizer_path(STORE_TOKENIZER),
            1,
            shard_tokens=20_000,
        ),
        "start",
    )
    assert len(index) > 3 and all(
        shard["n_bytes"] < 1.7 * shard["n_tokens"] for shard in index[:-1]
    )

    expected = [ids_of(text) for text in texts]
    subset_df = read_documents(spark, store_dir, between=(17, 61))
    assert collect_sorted_rows(subset_df, "doc_id", "ids") == [
        (doc_id, expected[doc_id].tobytes()) for doc_id in range(17, 62)
    ]
    range_bytes = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            read_token_range(spark, store_dir, 12_345, 54_321)
        )
    )
    assert range_bytes == np.concatenate(expected)[12_345:54_321].tobytes()


def test_empty_input(spark, no_rows_dir):
    assert stored_tokens(spark, no_rows_dir).isEmpty()
