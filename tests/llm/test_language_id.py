import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fareledger.llm.language_id import (
    identify_languages,
    fit_language_model,
    letter_vectors,
    compute_profiles,
)
from fareledger.llm.queries import predicted_languages, read_table
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    write_corpus,
)


def brute_force_profile(text, dimensions):
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    letters = ["\0", *"\0".join(words), "\0"]
    profile = np.zeros(dimensions, int)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        first, second, third = letter_vectors(
            np.array(list(map(ord, trigram))), dimensions
        )
        profile += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
    return profile


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_profiles_are_weighted_sums_of_trigram_vectors():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 600, lang) for lang in LANGUAGES
    ]
    expected = np.array([brute_force_profile(text, 100) for text in texts])
    encoded = pa.array([text.encode() for text in texts])
    assert (compute_profiles(encoded, 100) == expected).all()
    assert (
        compute_profiles(encoded, 100, np.arange(len(texts)) % 2)
        == [expected[::2].sum(0), expected[1::2].sum(0)]
    ).all()


def test_held_out_accuracy(spark, data_root):
    input_dir = f"{data_root}/sf0.01"
    docs_df = read_table(spark, input_dir, "documents")
    held_out_df = (
        predicted_languages(spark, input_dir).filter("held_out").join(docs_df, "doc_id")
    )
    assert (
        np.mean(
            [
                lang == predicted
                for lang, predicted in collect_sorted_rows(
                    held_out_df, "lang", "lang_pred"
                )
            ]
        )
        > 0.98
    )


def test_handles_edge_cases_without_leaking_held_out_labels(
    spark, odd_dir, odd_rows, tmp_path
):
    docs = odd_rows["documents"]
    predicted = collect_sorted_rows(predicted_languages(spark, odd_dir))
    expected = [
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in docs
    ]
    assert Counter(
        (doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in predicted
    ) == Counter(expected)
    assert all(
        lang in LANGUAGES and 0 <= score <= 1 or (lang, score) == ("und", 0)
        for *_, lang, score in predicted
    )

    relabelled = [(*row[:2], "xx") if is_held_out(row[0]) else row for row in docs]
    assert (
        collect_sorted_rows(
            predicted_languages(spark, write_corpus(tmp_path, documents=relabelled))
        )
        == predicted
    )


def test_model_is_independent_of_partitioning(spark):
    rows = [
        (i, generate_text(i, 50, lang), lang) for lang in LANGUAGES for i in range(5)
    ] + [(9, "123", "xx"), (9, "abc")]
    model_a, model_b = (
        fit_language_model(table(spark, rows, partitions=count)) for count in (1, 4)
    )
    assert (
        model_a.languages == model_b.languages == ["de", "en", "ru"]
        and (model_a.prototypes == model_b.prototypes).all()
    )


def test_breaks_language_ties_alphabetically(spark):
    model = fit_language_model(
        table(spark, [(1, "same text", "b"), (2, "Same, text!", "a")])
    )
    docs_df = with_clashing_columns(documents(spark, ["SAME TEXT"]), "score")
    assert collect_sorted_rows(
        identify_languages(docs_df, model), "lang_pred", "score"
    ) == [("a", pytest.approx(1))]


def test_empty_input(spark, no_rows_dir):
    assert predicted_languages(spark, no_rows_dir).isEmpty()
    empty_model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["text"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
