import hashlib
import random
import re
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareledger.llm.batches import sizes_to_bounds
from fareledger.llm.collection_bwt import build_index
from fareledger.llm.files import working_files
from fareledger.llm.queries import repeated_passage_report
from fareledger.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from fareledger.llm.segments import split_into_segments
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    records,
    with_clashing_columns,
    write_corpus,
)

STRINGS = st.lists(st.lists(st.integers(0, 2), max_size=40).map(bytes), max_size=6)


def brute_force_spans(texts, window):
    """Yield each text's repeated spans and remaining bytes by counting all sliding byte windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    for data, hashes in zip(encoded_texts, hashes_by_doc):
        removal_mask = np.zeros(len(data), bool)
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removal_mask[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        yield [{"start": run[0], "end": run[-1] + 1} for run in runs], np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()


def brute_force_removal(texts, min_bytes, min_words):
    """Yield each text with repeated passages removed by counting all byte windows and word n-grams."""
    encoded_texts = [text.encode() for text in texts]
    words_by_doc = [list(re.finditer(rb"\S+", data.lower())) for data in encoded_texts]
    ngrams_by_doc = [
        [
            words[start : start + min_words]
            for start in range(len(words) - min_words + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(
        tuple(word[0] for word in ngram) for ngrams in ngrams_by_doc for ngram in ngrams
    )
    for data, ngrams, (spans, _) in zip(
        encoded_texts, ngrams_by_doc, brute_force_spans(texts, min_bytes)
    ):
        removed_ranges = [range(span["start"], span["end"]) for span in spans]
        removed_ranges += [
            range(ngram[0].start(), ngram[-1].end())
            for ngram in ngrams
            if counts[tuple(word[0] for word in ngram)] > 1
        ]
        removed_offsets = set().union(*removed_ranges)
        yield bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        ).decode(errors="ignore")


def brute_force_repeated_word_indices(texts, min_words):
    """Yield each text's word indices that fall within a repeated n-gram by counting all word n-grams."""
    words_by_doc = [tuple((text or "").encode().lower().split()) for text in texts]
    hashes_by_doc = [
        [
            hash(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram_hash for hashes in hashes_by_doc for ngram_hash in hashes)
    for hashes in hashes_by_doc:
        yield sorted(
            {
                start + i
                for start, ngram_hash in enumerate(hashes)
                if counts[ngram_hash] > 1
                for i in range(min_words)
            }
        )


def flatten_byte_strings(strings):
    return np.frombuffer(b"".join(strings), np.uint8), sizes_to_bounds(
        [len(string) for string in strings]
    )


@settings(deadline=None, max_examples=60)
@given(STRINGS, st.sampled_from([3, 1000]))
def test_index_matches_brute_force_suffix_sort(tmp_path_factory, strings, page_rows):
    data, bounds = flatten_byte_strings(strings)
    suffixes = sorted(
        (data[pos:end].tobytes(), pos)
        for start, end in pairwise(bounds)
        for pos in range(start, end)
    )
    work_dir = tmp_path_factory.mktemp("columns")
    with working_files(work_dir.as_uri()) as files:
        index = build_index(data, bounds, files, page_rows)
    assert index.starts.tolist() == [start for _, start in suffixes]
    assert index.common.tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *(s for s, _ in suffixes)])
    ]
    assert not list(work_dir.iterdir())


@settings(deadline=None)
@given(STRINGS, st.integers(1, 12))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    strings, ngram_size
):
    positions, anchors = [], {}
    for text_index, offset, length, anchor, _, periodic in zip(
        *split_into_segments(*flatten_byte_strings(strings), 12, ngram_size)
    ):
        starts = range(offset, offset + length - 11)
        windows = {strings[text_index][start : start + 12] for start in starts}
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert length <= 24 - ngram_size and (periodic or len(windows) == len(starts))
        positions += [(text_index, start) for start in starts]
    assert positions == [
        (text_index, start)
        for text_index, string in enumerate(strings)
        for start in range(len(string) - 11)
    ]


def test_edge_cases_match_brute_force(spark, odd_dir, odd_rows):
    doc_ids, texts = zip(*[row[:2] for row in odd_rows["documents"]])
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(
            doc_ids,
            [len((t or "").encode()) for t in texts],
            brute_force_spans(texts, 400),
        )
    ]
    expected = [
        (*row, len(indices))
        for row, indices in zip(expected, brute_force_repeated_word_indices(texts, 51))
    ]
    assert Counter(
        collect_sorted_rows(repeated_passage_report(spark, odd_dir))
    ) == Counter(expected)


def test_report_counts_passages_over_50_words_below_byte_threshold(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {at_threshold} two",
        at_threshold.upper().replace(" ", "\n"),
        f"three {below_threshold}",
        f"{below_threshold} four",
    ]
    texts += [generate_text("clean", 2000), None]
    report_df = repeated_passage_report(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert [tuple(row.values()) for row in records(report_df, "doc_id")] == [
        (
            doc_id,
            len(data),
            0,
            0,
            hashlib.sha256(data).hexdigest(),
            51 if doc_id < 2 else 0,
        )
        for doc_id, data in enumerate((text or "").encode() for text in texts)
    ]


def test_word_spans_of_frequent_passage_do_not_affect_byte_results(spark):
    shared_passage = generate_text("common", 30)
    texts = [
        f"{generate_text(seed, seed % 20)} {shared_passage} {generate_text(-seed - 100, seed % 7)}"
        for seed in range(60)
    ]
    texts += [
        "z " * 21,
        "y " * 22,
        "x w " * 40,
        f"{generate_text('long', 20_000)} {shared_passage}",
        *[generate_text("copy")] * 3,
        None,
        "",
    ]
    results = records(
        find_repeated_passages(
            documents(spark, texts), collection_bytes=4000, min_words=21
        ),
        "doc_id",
    )
    spans_by_doc = [
        [(span["start"], span["end"]) for span in row["repeated_word_spans"]]
        for row in results
    ]
    assert [
        [i for span in spans for i in range(*span)] for spans in spans_by_doc
    ] == list(brute_force_repeated_word_indices(texts, 21))
    assert all(
        end < start
        for spans in spans_by_doc
        for (_, end), (start, _) in pairwise(spans)
    )
    assert [(row["repeated_spans"], row["kept_bytes"]) for row in results] == list(
        brute_force_spans(texts, 400)
    )


@pytest.mark.parametrize(
    ("window", "collection_bytes"), [(400, 1 << 19), (48, 600), (13, 1 << 19)]
)
def test_boundary_overlapping_and_frequent_passages_match_brute_force(
    spark, window, collection_bytes
):
    rng = random.Random(window)

    def generate_noise(length):
        return "".join(rng.choices("abcdefghé", k=length))

    exact, near_miss, split, shared = (
        generate_text(seed, 300)[:window] for seed in range(4)
    )
    texts = [
        f"1{exact}1",
        f"2{exact}2",
        f"3{near_miss[1:]}3",
        f"4{near_miss[1:]}4",
        split,
        split[:5],
        split[5:],
    ]
    texts += [
        "z" * window,
        "y" * (window + 1),
        f"5{'xw' * window}5",
        f"6{(intra_doc_repeat := generate_noise(window))}77{intra_doc_repeat}8",
    ]
    texts += [
        generate_noise(rng.randrange(2 * window))
        + 2 * shared
        + generate_noise(rng.randrange(window))
        for _ in range(60)
    ]
    results = records(
        find_repeated_passages(
            documents(spark, texts), "text", window, collection_bytes
        ),
        "doc_id",
    )
    assert [(row["repeated_spans"], row["kept_bytes"]) for row in results] == list(
        brute_force_spans(texts, window)
    )
    assert [len(row["repeated_spans"]) for row in results[:11]] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        2,
    ]


def test_removal_preserves_character_boundaries_and_other_columns(spark):
    passage = generate_text(1)
    texts = [f"start {passage}é end", f"{passage}è", None, "", generate_text(2)]
    docs_df = with_clashing_columns(
        documents(spark, texts), "rest", "ranges", "repeated_spans"
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, "start  end"),
        (2, None),
        (3, ""),
        (4, generate_text(2)),
    ]


def test_removes_repeated_word_ngrams_regardless_of_byte_length(spark):
    def make_passage(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    at_threshold = make_passage("é", 51)
    below_threshold = make_passage("b", 50)
    long_words = make_passage("c" * 30, 20)
    wrapped = make_passage("d", 60)
    intra_doc_repeat = make_passage("e", 51)
    letters = " ".join(generate_text("letters").replace(" ", "")[:51])
    texts = [
        f"one {at_threshold} two",
        f"three\n{at_threshold}\nfour",
        f"five {below_threshold} six",
        f"seven {below_threshold} eight",
    ]
    texts += [
        f"1 {wrapped} 2",
        "3 " + wrapped.upper().replace(" ", " \n") + " 4",
        f"5 {intra_doc_repeat} 6 {intra_doc_repeat} 7",
    ]
    texts += [
        f"8 {long_words} {at_threshold} 9",
        f"10 {long_words} 11",
        f"{letters} 12",
        f"13 {letters}",
    ]
    texts += [generate_text("clean", 5000), *[make_passage("f", 40)] * 30]
    deduped_df = remove_repeated_passages(
        documents(spark, [*texts, None, "", " " * 200, at_threshold]), min_words=51
    )
    actual = [row["text"] for row in records(deduped_df, "doc_id")]
    assert actual == [*brute_force_removal(texts, 400, 51), None, "", " " * 200]
    assert actual[:7] == [
        "one  two",
        "three\n\nfour",
        *texts[2:4],
        "1  2",
        "3  4",
        "5  6  7",
    ]


def test_empty_input(spark, no_rows_dir):
    assert repeated_passage_report(spark, no_rows_dir).isEmpty()
