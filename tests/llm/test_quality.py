import math
import re
from collections import Counter
from statistics import median

import pytest

from fareledger.llm.quality import (
    COUNT_COLUMNS,
    ReferenceProfile,
    fit_references,
    evaluate_quality,
    filter_by_quality,
)
from fareledger.llm.queries import quality_verdicts, read_table
from fareledger.sql_definitions import get_sql
from tests.datasets import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    get_physical_plan,
    generate_text,
    records,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        table(
            spark,
            [
                (i, generate_text(i, 200, lang), lang)
                for lang in LANGUAGES
                for i in range(12)
            ],
        )
    )


def jensen_shannon_distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    pairs = [
        *zip(observed_probs, reference_probs),
        *zip(reference_probs, observed_probs),
    ]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def test_edge_case_counts_match_sql(spark, odd_dir):
    quality_df = quality_verdicts(spark, odd_dir)
    assert_matches_sql(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        get_sql("quality_counts"),
        odd_dir,
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(quality_df))


def test_reference_stores_median_frequencies_of_top_words(references):
    texts = [generate_text(seed, 200, "de").split() for seed in range(12)]
    counts = Counter(word for words in texts for word in words)
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:24]
    median_freqs = {
        word: freq
        for word in top_words
        if (freq := median(words.count(word) / 200 for words in texts))
    }
    assert [reference.lang for reference in references] == [
        "de",
        "en",
        "ru",
    ] and references[0].words == list(median_freqs)
    assert references[0].word_shares[:-1] == pytest.approx(list(median_freqs.values()))


def test_keeps_clean_documents_when_one_third_of_rows_are_duplicate_spam(spark):
    docs_df = documents(
        spark,
        [*[generate_text(seed, 400) for seed in range(40)], *["BUY $$$ " * 5000] * 20],
    )
    assert collect_sorted_rows(filter_by_quality(docs_df), "doc_id") == [
        (doc_id,) for doc_id in range(40)
    ]


def test_computes_distances_to_nearest_reference(spark):
    near = ReferenceProfile(
        "near", [0.7, 0.2, 0, 0.05, 0.05, 0, 0, 0, 0], ["aa", "zz"], [0.3, 0.1, 0.6]
    )
    far = ReferenceProfile("en", [0, 0.2, 0.8, 0, 0, 0, 0, 0, 0], ["zz"], [0.9, 0.1])
    text = " ".join(f"aa B{i:02}." for i in range(30))
    (row,) = records(evaluate_quality(documents(spark, [text]), [far, near]), "doc_id")
    assert row["nearest_lang"] == "near"
    assert row["word_distance"] == pytest.approx(
        jensen_shannon_distance([30, 0, 30], near.word_shares)
    )
    assert row["class_distance"] == pytest.approx(
        jensen_shannon_distance([60, 59, 0, 30, 30, 0, 0, 60, 0], near.class_shares)
    )


def test_quality_rules_and_minimum_length_guards(spark, references):
    # The low-quality samples are synthetic.
    words = generate_text("junk", 300).split()
    rare_words = [word for word in words if len(word) > 4]
    cases = [
        (generate_text("good", 300, "ru"), None),
        (" ".join(words[:10]), None),
        (" ".join(words[:9]), "too_short"),
        (None, "too_short"),
        (" ".join(words[:45] + words[:5]), None),
        (" ".join(words[:44] + words[:5]), "repetitive"),
        ("$$$ ".join(words), "odd_characters"),
        (" ".join(words).upper(), "odd_characters"),
        (" ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), None),
        (" ".join(rare_words), "odd_words"),
        (" ".join(rare_words[:49]), None),
    ]
    quality_df = evaluate_quality(
        documents(spark, [text for text, _ in cases]), references
    )
    assert [(row["reason"], row["kept"]) for row in records(quality_df, "doc_id")] == [
        (reason, not reason) for _, reason in cases
    ]


def test_unknown_language_uses_nearest_reference(spark, references):
    # The low-quality samples are synthetic.
    clean_text = generate_text(1, 300)
    rare_word_text = " ".join(word for word in clean_text.split() if len(word) > 4)
    reasons = {
        clean_text: None,
        clean_text.upper(): "odd_characters",
        rare_word_text: "odd_words",
    }
    cases = [(text, lang) for text in reasons for lang in ("xx", None, "en")]
    results = records(
        evaluate_quality(
            table(spark, [(i, *case) for i, case in enumerate(cases)]), references
        ),
        "doc_id",
    )
    assert [(row["reason"], row["kept"]) for row in results] == [
        (reasons[text], text == clean_text) for text, _ in cases
    ]


def test_fits_one_reference_per_language_at_high_cardinality(spark):
    langs = [f"l{i:03}" for i in range(300)]
    profiles = fit_references(
        table(spark, [(i, f"{lang} word", lang) for i, lang in enumerate(langs * 10)])
    )
    assert [(profile.lang, profile.words) for profile in profiles] == [
        (lang, [lang, "word"]) for lang in langs
    ]


def test_distance_is_null_without_references(spark):
    uppercase_text = generate_text(1, 300).upper()
    assert collect_sorted_rows(
        evaluate_quality(table(spark, [(0, uppercase_text)])), "kept", "class_distance"
    ) == [(True, None)]


def test_other_columns_pass_through(spark, references):
    docs_df = with_clashing_columns(
        documents(spark, [generate_text(1), "short"]),
        "words",
        "kept",
        "rest",
        "n_words",
    )
    filtered_df = filter_by_quality(docs_df, references)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,)]
    assert collect_sorted_rows(
        evaluate_quality(docs_df, references), "n_words", "kept"
    ) == [(1, False), (150, True)]


def test_quality_results_agree_with_labels(spark, data_root):
    input_dir = f"{data_root}/sf0.01"
    labelled_df = quality_verdicts(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_sorted_rows(labelled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )


def test_empty_input(spark, no_rows_dir):
    assert quality_verdicts(spark, no_rows_dir).isEmpty()
