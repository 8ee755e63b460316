import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fareledger.llm.batches import SLICE_ROWS, TokenizedWords
from fareledger.llm.decontamination import (
    RESULT_COLUMNS,
    drop_contaminated,
    find_contamination,
)
from fareledger.llm.queries import benchmark_contamination, read_table
from fareledger.llm.wu_manber import PhraseSearch
from fareledger.sql_definitions import get_sql
from tests.datasets import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    records,
    table,
    with_clashing_columns,
)

# The last two words have a hash collision, so only an exact comparison distinguishes them.
WORD = st.sampled_from([b"a", b"b", b"long-word-1", b"long-word-2"])


@settings(deadline=None)
@given(st.lists(st.lists(WORD, max_size=300), max_size=4), st.integers(1, 7), st.data())
def test_phrase_search_finds_all_occurrences(texts, length, data):
    phrases = data.draw(
        st.sets(
            st.lists(WORD, min_size=length, max_size=length).map(b" ".join), min_size=1
        )
    )
    words = TokenizedWords(
        pa.array([b"  ".join(text) for text in texts], pa.binary()), b" "
    )
    ngrams = [
        (i, pos, b" ".join(text[pos : pos + length]))
        for i, text in enumerate(texts)
        for pos in range(len(text))
    ]
    matches = PhraseSearch(list(phrases), length).occurrences(words)
    assert list(matches) == [ngram for ngram in ngrams if ngram[2] in phrases]


def test_phrase_search_finds_overlapping_phrases_across_slices():
    texts = [generate_text(seed, 100).lower().encode().split() for seed in range(100)]
    ngrams = [
        (i, pos, b" ".join(text[pos : pos + 13]))
        for i, text in enumerate(texts)
        for pos in range(len(text) - 12)
    ]
    phrases = {phrase for i, _, phrase in ngrams if i % 10}
    assert len(phrases) > 3 * SLICE_ROWS
    search = PhraseSearch(random.Random(1).sample(sorted(phrases), len(phrases)), 13)
    matches = search.occurrences(
        TokenizedWords(pa.array(map(b" ".join, texts), pa.binary()), b" ")
    )
    assert list(matches) == [ngram for ngram in ngrams if ngram[2] in phrases]


def test_edge_cases_match_sql_without_shuffle(spark, odd_dir):
    result_df = benchmark_contamination(spark, odd_dir)
    assert_matches_sql(result_df, get_sql("benchmark_contamination"), odd_dir)
    assert result_df.filter(
        "contaminated"
    ).count() == 6 and "Exchange" not in get_physical_plan(result_df)


def test_reports_hit_spans_and_applies_contamination_threshold(spark):
    item_words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(item_words[:13] + ["x"] * 247),
        " ".join(item_words[:13] + ["x"] * 248),
        " ".join(item_words[:12]),
        "-".join(
            ["x", *item_words[:14], "x", *item_words[5:], *item_words[:13]]
        ).upper(),
    ]
    benchmark_df = table(
        spark, [(10, " ".join(item_words)), (9, " ".join(item_words[7:]))], "benchmark"
    )
    docs_df = with_clashing_columns(documents(spark, texts), "n_hit", "new_spans")
    results = records(find_contamination(docs_df, benchmark_df), "doc_id")
    assert [(row["n_hit"], row["contaminated"]) for row in results] == [
        (13, True),
        (13, False),
        (0, False),
        (42, True),
    ]
    assert results[3]["hit_spans"] == [
        {"start": 1, "end": 15},
        {"start": 16, "end": 44},
    ]
    assert results[3]["item_ids"] == ["10", "9"]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(1,), (2,)]


def test_result_is_independent_of_benchmark_block_size(spark, odd_dir):
    tables = [read_table(spark, odd_dir, name) for name in ("documents", "benchmark")]
    single_block_df, multi_block_df = (
        find_contamination(*tables, block_bytes=limit) for limit in (1 << 20, 4000)
    )
    assert records(multi_block_df, "doc_id", *RESULT_COLUMNS) == records(
        single_block_df, "doc_id", *RESULT_COLUMNS
    )


def test_empty_corpus_or_benchmark(spark, no_rows_dir):
    assert benchmark_contamination(spark, no_rows_dir).isEmpty()
    result_df = find_contamination(
        documents(spark, [generate_text(1)]), table(spark, [], "benchmark")
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [(150, 0, [], [], False)]
