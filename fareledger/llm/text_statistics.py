"""Per-text counts and histograms using built-in Spark expressions. All run in O(n log n) time or better."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fareledger.llm.frames import with_columns_computed_once, let

REPEAT_WINDOW_WORDS = 5

_START_BITS = 31
_WHITE_SPACE = r"\x20\x09-\x0D"

# Disjoint character classes, typically most frequent first. All remaining characters form one extra class.
CHARACTER_CLASSES = {
    "lower_case": r"[\p{Ll}]",
    "white_space": f"[{_WHITE_SPACE}]",
    "other_letters": r"[\p{Lo}\p{Lm}\p{M}]",
    "upper_case": r"[\p{Lu}\p{Lt}]",
    "stops": r"[.,;:]",
    "symbols": r"[#*$%&|<>]",
    "exclamations": r"[!?]",
    "digits": r"[\p{N}]",
}


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{_WHITE_SPACE}]"), "")


def with_class_counts(df: DataFrame, text_column: str) -> DataFrame:
    """Add `class_counts`: the code point count for each of the CHARACTER_CLASSES, followed by the unmatched count.

    Each pass strips one class from the previous pass's output, so only the first pass scans the full text.
    """
    counts_df = df.withColumns(
        {"rest": col(text_column), "left_0": length(text_column)}
    )
    for i, pattern in enumerate(CHARACTER_CLASSES.values(), 1):
        counts_df = counts_df.withColumn(
            "rest", regexp_replace("rest", f"{pattern}+", "")
        )
        counts_df = counts_df.withColumn(f"left_{i}", length("rest"))
    remaining = [col(f"left_{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    counts = array(
        *[before - after for before, after in zip(remaining, remaining[1:])],
        remaining[-1],
    )
    return with_columns_computed_once(counts_df, class_counts=counts).select(
        *df.columns, "class_counts"
    )


def class_count(name: str) -> Column:
    """Return the `class_counts` entry for the named character class."""
    return col("class_counts")[list(CHARACTER_CLASSES).index(name)]


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def with_repeated_word_count(
    df: DataFrame, words_column: str, width: int = REPEAT_WINDOW_WORDS
) -> DataFrame:
    """Add `n_repeat_words`: the number of words covered by `width`-word n-grams that occur more than once in the text.

    Most texts short-circuit because their n-gram hashes are all distinct. For the rest, each hash is packed with its
    start index and sorted to find candidate duplicates. Only those candidates are sorted and compared as strings.
    """
    hashes = col("hashes")
    keys = col("keys")
    starts = col("starts")

    def hash_ngram(first: Column, start: Column) -> Column:
        return reduce(
            lambda acc, n: acc.bitwiseXOR(shiftleft(get(hashes, start + n), n)),
            range(1, width),
            first,
        )

    def pack_with_start(key: Column, start: Column) -> Column:
        return key.bitwiseAND(-1 << _START_BITS).bitwiseOR(start)

    def extract_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        ngram = concat_ws(" ", *[get(words_column, start + n) for n in range(width)])
        return struct(ngram.alias("window"), start.alias("start"))

    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(width))

    candidates = _filter_duplicate_keys(
        transform(keys, pack_with_start), lambda x: shiftright(x, _START_BITS)
    )
    repeats = _filter_duplicate_keys(
        transform(candidates, extract_ngram), lambda entry: entry["window"]
    )
    may_repeat = size(array_distinct(keys)) < size(keys)
    first_hashes = F.slice(hashes, 1, greatest(size(hashes) - width + 1, lit(0)))

    result_df = with_columns_computed_once(
        df, hashes=transform(words_column, lambda word: xxhash64(word))
    )
    result_df = with_columns_computed_once(
        result_df, keys=transform(first_hashes, hash_ngram)
    )
    result_df = with_columns_computed_once(
        result_df, starts=when(may_repeat, sort_array(repeats["start"]))
    )
    n_covered = aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )
    return result_df.select(
        *df.columns, coalesce(n_covered, lit(0)).cast("long").alias("n_repeat_words")
    )


def with_word_counts(
    df: DataFrame, words_column: str, vocab: Sequence[str]
) -> DataFrame:
    """Add `word_counts`: a map from each vocabulary word found in the text to its number of occurrences."""
    vocab_words = col("known")
    run_ends = col("ends")

    def get_run_end(word: Column, i: Column) -> Column:
        return when(~word.eqNullSafe(get(vocab_words, i + 1)), i + 1)

    def build_entry(end: Column, i: Column) -> Column:
        return struct(
            get(vocab_words, end - 1), end - coalesce(get(run_ends, i - 1), lit(0))
        )

    counts_df = with_columns_computed_once(
        df, known=sort_array(F.filter(words_column, lambda w: w.isin(*vocab)))
    )
    counts_df = with_columns_computed_once(
        counts_df, ends=array_compact(transform(vocab_words, get_run_end))
    )
    counts_df = with_columns_computed_once(
        counts_df, word_counts=map_from_entries(transform(run_ends, build_entry))
    )
    return counts_df.select(*df.columns, "word_counts")


def jensen_shannon_distance(p_dist: Column, q_dist: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence: 0 for equal distributions, 1 for disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(p_dist, q_dist, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(
        greatest(aggregate(terms, lit(0.0), lambda acc, x: acc + x) / 2, lit(0.0))
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(ordered, i - 1))) | (
                key(entry) == key(get(ordered, i + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(sort_array(entries), keep_duplicates)
