import pytest

import corpus_pipeline
from fareledger.llm.queries import read_table
from fareledger.scratch import materialize
from tests.datasets import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import (
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def test_each_stage_removes_only_expected_rows_and_passages(spark, tmp_path):
    passage = generate_text("passage", 100)
    benchmark_text = generate_text("item", 30)
    injected_texts = {
        20: None,
        21: "",
        22: generate_text("junk").replace(" ", "### "),
        23: generate_text(0),
        24: generate_text(1).replace(" ", "\t"),
        25: f"{generate_text(25)}1{passage}",
        26: f"{passage}2{generate_text(26)}",
        27: f"{generate_text(27)} {benchmark_text}",
        28: generate_text(28, 40_000),
    }
    clean_texts = {doc_id: generate_text(doc_id) for doc_id in range(20)}
    rows = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    input_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[5], (None, generate_text("no id"))],
        benchmark=[(1, benchmark_text)],
    )
    docs_df = with_clashing_columns(
        read_table(spark, input_dir, "documents"), "kept", "n_words", "rest"
    )
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, input_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            collect_sorted_values(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id")), "doc_id"
            )
        )
        docs_df = output_df
    assert dropped_ids == [[20, 21, 22], [5, 23, 24], [], [27]]

    texts = {
        **clean_texts,
        25: f"{generate_text(25)}1",
        26: f"2{generate_text(26)}",
        28: injected_texts[28],
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        *expected,
        (None, generate_text("no id"), None),
    ]
    assert collect_sorted_values(
        corpus_pipeline.packing(spark, docs_df, input_dir).filter("piece = 0"), "doc_id"
    ) == [*texts, None]


@pytest.mark.parametrize(
    ("stage", "null_or_empty", "copies"),
    [
        ("quality_rules", 0, 20),
        ("near_dedup", 1, 1),
        ("passage_dedup", 3, 0),
        ("decontamination", 3, 20),
    ],
)
def test_stage_handles_edge_cases_in_isolation(
    spark, odd_dir, stage, null_or_empty, copies
):
    output_df = dict(corpus_pipeline.STAGES)[stage](
        spark, read_table(spark, odd_dir, "documents"), odd_dir
    )
    texts = collect_sorted_values(output_df, "text")
    assert (
        texts.count(None) + texts.count(""),
        texts.count(generate_text("copy")),
    ) == (null_or_empty, copies)
    assert {
        generate_text("long", 60_000),
        generate_text("no id"),
        generate_text("same id"),
    } <= set(texts)


@pytest.mark.parametrize(("n_words", "is_cut"), [(50, False), (51, True)])
def test_removes_repeated_passage_under_400_bytes_only_if_over_50_words(
    spark, n_words, is_cut
):
    passage = " ".join(f"w{i}" for i in range(n_words))
    deduped_df = corpus_pipeline.passage_dedup(
        spark, documents(spark, [f"a {passage} b", f"c {passage} d"]), ""
    )
    expected_passage = "" if is_cut else passage
    assert collect_sorted_values(deduped_df, "text") == [
        f"a {expected_passage} b",
        f"c {expected_passage} d",
    ]


def test_handles_empty_input_and_skips_completed_stages_on_rerun(
    spark, no_rows_dir, tmp_path
):
    for _ in range(2):
        assert corpus_pipeline.run(spark, no_rows_dir, str(tmp_path)).isEmpty()
    assert len(list(tmp_path.glob("*/revision-*"))) == len(corpus_pipeline.STAGES)
