"""Quality filters that reject documents whose character or word distributions match no reference language.

Reference profiles are fitted on the whole corpus, after which evaluating a document is a projection with no shuffle.
Only built-in expressions are used; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    length,
    lit,
    median,
    octet_length,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from fareledger.llm.frames import (
    AliasedFrame,
    with_columns_computed_once,
    nested_literal,
)
from fareledger.llm.text_statistics import (
    CHARACTER_CLASSES,
    class_count,
    duplicate_lines,
    jensen_shannon_distance,
    with_class_counts,
    with_repeated_word_count,
    with_word_counts,
    split_words,
)
from fareledger.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "reason",
    "nearest_lang",
    "class_distance",
    "word_distance",
)

# Longer strings are not treated as common words. This bounds the size of a reference profile.
_MAX_COMMON_WORD_LENGTH = 40
_NUM_CLASSES = len(CHARACTER_CLASSES) + 1
_REFERENCE_TYPE = "struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>>"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Each histogram is checked only if the text meets its minimum (guard) length.

    The last two settings control reference fitting: words per profile and minimum documents per language.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    class_guard_chars: int = 100
    max_class_distance: float = 0.15
    word_guard_words: int = 50
    max_word_distance: float = 0.22
    common_words: int = 24
    min_reference_documents: int = 10


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's character class and word distributions. The last share in each list is the "other" bin."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> list[ReferenceProfile]:
    """Fit a reference profile for each language with enough documents, using all its texts with at least one word.

    Each share is the median across documents, which is robust to a minority of junk or duplicates. Top words that
    are absent from most documents are excluded. Documents without a language are ignored, and ties between words
    or languages are broken by name.
    """
    texts = _alias_inputs(docs, text_column, lang_column).rows.select("text", "lang")
    top_words = _top_words_by_language(texts, rules)
    return _build_references(_with_histograms(texts, top_words.values()), top_words)


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile] | None = None,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Replace each row's text with COUNT_COLUMNS and VERDICT_COLUMNS. Fit `references` on `docs` if not provided.

    `base_failed` is true if a document has too few words or too many inside repeated windows. Other documents are
    `kept` unless their character class or common word histogram is too far from the nearest reference. Each threshold
    is widened by the sampling noise expected for a text of that length. `reason` names the first failed rule.

    A document's language label does not affect its verdict, so text in a language without a reference must resemble
    one of the reference languages. A distance is null, and its check is skipped, if the text is below the minimum
    length or there are no references. Null text is treated as empty, and long texts are not truncated. Duplicate
    rows get the same verdict, ties are broken by language name, and empty input gives empty output. Input columns
    with the same name as an output column are overwritten.
    """
    aliased = _alias_inputs(docs, text_column, lang_column)
    aliased.drop(text_column)
    if references is None:
        # Fitting and evaluation use the same histograms, so compute them once and materialize them.
        top_words = _top_words_by_language(aliased.rows, rules)
        metrics = materialize(
            _compute_text_metrics(aliased.rows, top_words.values()), "histograms"
        )
        references = _build_references(metrics, top_words)
    else:
        metrics = _compute_text_metrics(
            aliased.rows, [reference.words for reference in references]
        )
    return aliased.restore(
        _with_verdict(metrics, references, rules), *COUNT_COLUMNS, *VERDICT_COLUMNS
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile] | None = None,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Fitting rescans `docs` to avoid materializing text."""
    if references is None:
        references = fit_references(docs, rules, text_column, lang_column)
    aliased = _alias_inputs(docs, text_column, lang_column)
    metrics = _compute_text_metrics(
        aliased.rows, [reference.words for reference in references]
    )
    return aliased.restore(_with_verdict(metrics, references, rules).filter("kept"))


def _alias_inputs(docs: DataFrame, text_column: str, lang_column: str) -> AliasedFrame:
    return AliasedFrame(
        docs, text=coalesce(text_column, lit("")), lang=col(lang_column).cast("string")
    )


def _top_words_by_language(
    texts: DataFrame, rules: QualityRules
) -> dict[str, list[str]]:
    """Return each language's top words by exact count. Tasks keep only their local top-k before the ranking shuffle."""
    langs = (
        texts.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .filter(col("count") >= rules.min_reference_documents)
    )
    top_words = {row.lang: [] for row in sorted(langs.collect())}

    words = texts.filter(col("lang").isin(*top_words)).select(
        "lang", explode(split_words(col("text"))).alias("word")
    )
    counts = (
        words.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("lang", "word")
        .count()
    )
    ranked = counts.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word")),
    )
    for row in sorted(
        ranked.filter(col("rank") <= rules.common_words).collect(),
        key=lambda row: row.rank,
    ):
        top_words[row.lang].append(row.word)
    return top_words


def _build_references(
    histograms: DataFrame, top_words: Mapping[str, list[str]]
) -> list[ReferenceProfile]:
    lang_words = try_element_at(
        nested_literal(top_words, "map<string, array<string>>"), col("lang")
    )
    training_df = histograms.filter(col("lang").isin(*top_words) & (col("n_words") > 0))
    shares = with_columns_computed_once(
        training_df, shares=concat(_class_shares(), _word_shares(lang_words))
    )
    # Rounded shares have few distinct values, so their exact median needs little memory.
    n_bins = _NUM_CLASSES + max(map(len, top_words.values()), default=0)
    medians_expr = array(
        *[median(F.round(get("shares", index), 3)) for index in range(n_bins)]
    )

    references = []
    for lang, medians in sorted(shares.groupBy("lang").agg(medians_expr).collect()):
        words = {
            word: share
            for word, share in zip(top_words[lang], medians[_NUM_CLASSES:])
            if share
        }
        word_shares = _normalize_shares(
            [*words.values(), max(0.0, 1 - sum(words.values()))]
        )
        if any(medians[:_NUM_CLASSES]):
            references.append(
                ReferenceProfile(
                    lang,
                    _normalize_shares(medians[:_NUM_CLASSES]),
                    list(words),
                    word_shares,
                )
            )
    return references


def _normalize_shares(shares: Sequence[float]) -> list[float]:
    return [share / sum(shares) for share in shares]


def _compute_text_metrics(
    texts: DataFrame, word_lists: Iterable[list[str]]
) -> DataFrame:
    """Replace `text` with COUNT_COLUMNS and the character class and word histograms."""
    counts = {
        "word_chars": col("n_chars") - class_count("white_space"),
        "n_symbols": class_count("symbols").cast("long"),
        "n_dup_lines": duplicate_lines(col("text")).cast("long"),
    }
    return (
        with_repeated_word_count(_with_histograms(texts, word_lists), "words")
        .withColumns(counts)
        .drop("text", "words")
    )


def _with_histograms(texts: DataFrame, word_lists: Iterable[list[str]]) -> DataFrame:
    df = with_columns_computed_once(
        texts, words=split_words(col("text")), n_chars=length("text").cast("long")
    )
    df = with_word_counts(
        with_class_counts(df, "text"), "words", sorted(set().union(*word_lists))
    )
    return df.withColumn("n_words", size("words").cast("long"))


def _class_shares() -> Column:
    return transform("class_counts", lambda count: count / col("n_chars"))


def _word_shares(words: Column) -> Column:
    """Return the relative frequency of each of `words` in a document, followed by that of all other words combined."""
    counts = transform(
        words, lambda word: coalesce(try_element_at("word_counts", word), lit(0))
    )
    other_count = aggregate(counts, col("n_words"), lambda acc, count: acc - count)
    return transform(
        array_append(counts, other_count), lambda count: count / col("n_words")
    )


def _with_verdict(
    df: DataFrame, references: Sequence[ReferenceProfile], rules: QualityRules
) -> DataFrame:
    n_words = col("n_words")
    n_chars = col("n_chars")
    distances = transform(
        nested_literal(list(map(asdict, references)), f"array<{_REFERENCE_TYPE}>"),
        _reference_distances,
    )
    df = with_columns_computed_once(df, distances=when(n_words > 0, distances))
    nearest = array_min("distances")
    has_enough_words = n_words >= rules.word_guard_words
    df = df.withColumns(
        {
            "nearest_lang": when(has_enough_words, nearest["lang"]),
            "word_distance": when(has_enough_words, nearest["words"]),
            "class_distance": when(
                n_chars >= rules.class_guard_chars, array_min("distances.classes")
            ),
        }
    )

    class_bins = len(CHARACTER_CLASSES)
    word_bins = max((len(reference.words) for reference in references), default=0)
    too_short = n_words < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    # Characters of the same class cluster (e.g. in phone numbers), so count one independent sample per two words.
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            _exceeds_divergence_limit(
                "class_distance", rules.max_class_distance, class_bins, n_words / 2
            ),
            "odd_characters",
        )
        .when(
            _exceeds_divergence_limit(
                "word_distance", rules.max_word_distance, word_bins, n_words
            ),
            "odd_words",
        )
    )
    return df.withColumns(
        {
            "base_failed": too_short | repetitive,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _reference_distances(reference: Column) -> Column:
    """Return a document's Jensen-Shannon distances to one reference, as a struct that sorts by word distance."""
    return struct(
        jensen_shannon_distance(
            _word_shares(reference["words"]), reference["word_shares"]
        ).alias("words"),
        reference["lang"].alias("lang"),
        jensen_shannon_distance(_class_shares(), reference["class_shares"]).alias(
            "classes"
        ),
    )


def _exceeds_divergence_limit(
    distance_column: str, limit: float, dof: int, n_samples: Column
) -> Column:
    """Check whether a distance exceeds `limit` after allowing for sampling noise.

    With `dof` degrees of freedom, even a sample drawn from the reference is expected to diverge from it by
    `dof / (8 ln 2 n_samples)` bits.
    """
    return F.pow(distance_column, 2) > limit**2 + try_divide(
        lit(dof / (8 * math.log(2))), n_samples
    )
