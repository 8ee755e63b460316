"""Exact substring deduplication: find and remove passages that repeat in a corpus, using suffix arrays.

A single suffix array over the whole corpus would need a shuffle in every construction round. Instead, texts are
split into short segments so that identical windows always fall in segments with the same anchor, and anchors are
hash-partitioned into collections of bounded size. Each task builds its collections' suffix and longest common prefix
(LCP) arrays column by column. Two adjacent suffixes whose common prefix covers a full window mark a repeat.

Segments are counted by hash before their content is shuffled. Non-periodic segments with a unique anchor cannot
contain a repeat, and two copies of a segment are enough to detect duplication, so at most two enter a collection.
Every removed range is derived from the LCP array of an index.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from fareledger.llm.batches import (
    sizes_to_bounds,
    enumerate_items,
    flatten_to_bytes,
    iter_slices,
)
from fareledger.llm.collection_bwt import build_index
from fareledger.llm.files import create_output_dir, working_files
from fareledger.llm.frames import (
    AliasedFrame,
    Columns,
    with_columns_computed_once,
    hash_bucket,
    map_batches,
    map_groups,
    map_text_batches,
    utf8,
)
from fareledger.llm.segments import split_into_segments
from fareledger.llm.spans import SPANS_TYPE, merge_spans
from fareledger.llm.word_codes import (
    WORD_HASH_BYTES,
    to_text_ranges,
    hash_words,
    to_word_ranges,
)
from fareledger.operators.frames import union_all
from fareledger.operators.joins import salted_join
from fareledger.scratch import materialize, materialized, temporary_folder
from fareledger.session import default_settings

MIN_BYTES = 400
COLLECTION_BYTES = 1 << 19

# Maximum bytes per index symbol. Wider symbols need fewer rounds but more memory.
_SYMBOL_BYTES = 80

_VARIANT_KEY = ["anchor", "digest"]
_RANGE_KINDS = ("ranges", "code_ranges")

# Every step's result is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_repeated_passages(
    docs: DataFrame,
    text_column: str = "text",
    min_bytes: int = MIN_BYTES,
    collection_bytes: int = COLLECTION_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add `repeated_spans` and `kept_bytes`, the content with those spans removed, to every row.

    A byte of UTF-8 text is repeated if it is in a substring of `min_bytes` that also occurs at another position in any
    document. All occurrences count, including the first and overlapping ones; none crosses a document boundary.
    Spans are the maximal runs of repeated bytes, zero-based and sorted. They may start or end mid-character.

    If `min_words` is set, also add `repeated_word_spans`: the maximal zero-based word ranges covered by a sequence of
    `min_words` words that also occurs elsewhere, regardless of byte length. Matching ignores differences in whitespace
    and ASCII case. These ranges are only reported and do not affect the other two output columns.

    Null text is treated as empty, and text shorter than `min_bytes` has no byte spans. Long texts are not truncated.
    Duplicate rows count as repeats of each other, and ids are ignored. Empty input gives empty output. Input columns
    with the same name as an output column are overwritten. Task memory is bounded by about 300 times
    `collection_bytes`, which does not affect the results.
    """
    aliased, df = _with_spans(docs, text_column, min_bytes, min_words, collection_bytes)
    df = _remove_spans(df, array().cast(SPANS_TYPE), whole_characters=False)
    output_columns = {"kept_bytes": coalesce("rest", "content")}
    if min_words:
        output_columns["repeated_word_spans"] = to_word_ranges(
            merge_spans(col("code_spans"))
        )
    return aliased.restore(
        df.withColumns(output_columns), "repeated_spans", *output_columns
    )


def remove_repeated_passages(
    docs: DataFrame,
    text_column: str = "text",
    min_bytes: int = MIN_BYTES,
    collection_bytes: int = COLLECTION_BYTES,
    length_column: str | None = None,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages`, updating `length_column` (if set) for modified texts.

    If `min_words` is set, also remove every sequence of that many words that occurs elsewhere, regardless of byte
    length. These are found by a second search over the output of `hash_words`, which ignores differences in whitespace
    and ASCII case. Both searches run on the original input, independently of each other.

    Partially removed characters are dropped entirely, as are rows with no text remaining. Texts without repeats are
    left unchanged, even if null or empty.
    """
    aliased, df = _with_spans(docs, text_column, min_bytes, min_words, collection_bytes)
    df = _remove_spans(df, col("code_spans"), whole_characters=True)
    cleaned_text = col("rest").cast("string")
    updates = {
        text_column: cleaned_text,
        **({length_column: length(cleaned_text)} if length_column else {}),
    }
    updated = {
        aliased.name_of(name): coalesce(value, aliased.name_of(name))
        for name, value in updates.items()
    }
    return aliased.restore(df.filter(~cleaned_text.eqNullSafe("")).withColumns(updated))


def _with_spans(
    docs: DataFrame,
    text_column: str,
    min_bytes: int,
    min_words: int | None,
    collection_bytes: int,
) -> tuple[AliasedFrame, DataFrame]:
    """Add `content`, its repeated byte ranges (`repeated_spans`) and its repeated word hash ranges (`code_spans`)."""
    ranges = _find_ranges_to_remove(
        docs.select(utf8(text_column).alias("content")),
        min_bytes,
        min_words,
        collection_bytes,
    )
    aggregations = [collect_list(name).alias(name) for name in _RANGE_KINDS]
    spans = ranges.distinct().groupBy("source").agg(*aggregations)

    aliased = AliasedFrame(docs)
    content = utf8(aliased.name_of(text_column))
    # Short texts have no spans. Give them a non-matching, per-partition join key so that duplicates cause no skew.
    min_length = min(min_bytes, 2 * min_words - 1) if min_words else min_bytes
    join_key = when(length(content) >= min_length, _content_hash(content)).otherwise(
        utf8(F.hex(spark_partition_id()))
    )
    # Duplicate texts of at least `min_bytes` have a repeat at offset 0. Shorter duplicates show only in the input rows.
    skew_candidates = (
        ranges.filter(col("ranges.start") == 0) if min_length == min_bytes else None
    )
    df = salted_join(
        aliased.rows.withColumn("source", join_key),
        spans,
        ["source"],
        "left",
        skew_candidates,
        spread_by=(),
    )
    byte_spans, code_spans = (
        coalesce(name, array().cast(SPANS_TYPE)) for name in _RANGE_KINDS
    )
    # Word hash ranges are not merged: the whitespace between two adjacent ranges belongs to neither repeat.
    df = df.withColumns(
        {
            "content": content,
            "repeated_spans": merge_spans(byte_spans),
            "code_spans": code_spans,
        }
    )
    return aliased, df


def _remove_spans(
    df: DataFrame, word_hash_spans: Column, whole_characters: bool
) -> DataFrame:
    """Add `rest`: `content` without its `repeated_spans` and `word_hash_spans`, or null if the row has no repeats."""

    def strip_spans(
        contents: pa.Array, byte_spans: pa.Array, code_spans: pa.Array
    ) -> pa.Array:
        rows = zip(
            contents.to_pylist(),
            _spans_to_tuples(byte_spans),
            _spans_to_tuples(code_spans),
        )
        cleaned = (
            text
            and _remove_byte_ranges(
                text, ranges + to_text_ranges(text, code_ranges), whole_characters
            )
            for text, ranges, code_ranges in rows
        )
        return pa.array(cleaned, pa.binary())

    matched_content = when(isnotnull("ranges"), col("content"))
    return with_columns_computed_once(
        df,
        rest=arrow_udf(strip_spans, "binary")(
            matched_content, "repeated_spans", word_hash_spans
        ),
    )


def _spans_to_tuples(spans: pa.Array) -> list[list[tuple[int, int]]]:
    return [
        [(span["start"], span["end"]) for span in row_spans]
        for row_spans in spans.to_pylist()
    ]


def _remove_byte_ranges(
    content: bytes, ranges: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    """Remove byte ranges from `content`. Starts and ends are sorted separately, so overlaps yield empty slices."""
    starts, ends = map(sorted, zip((0, 0), *ranges, (len(content), len(content))))
    pieces = (content[end:start] for end, start in zip(ends, starts[1:]))
    return b"".join(
        piece.decode(errors="ignore").encode() if whole_characters else piece
        for piece in pieces
    )


def _find_ranges_to_remove(
    texts: DataFrame, min_bytes: int, min_words: int | None, collection_bytes: int
) -> DataFrame:
    """Return one row per repeat: the text's `source` and a byte range (`ranges`) or word hash range (`code_ranges`)."""

    def find_ranges(df: DataFrame, window: int, gram: int, unit: int) -> DataFrame:
        ranges = _find_repeated_ranges(
            df, window * unit, max(1, gram) * unit, unit, collection_bytes
        )
        return ranges.select("source", struct("start", "end").alias("ranges"))

    texts = texts.withColumns(
        {"source": _content_hash("content"), "copies": lit(1).cast("long")}
    )
    with default_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        byte_ranges = find_ranges(texts, min_bytes, 2 * min_bytes // 5, unit=1)
        code_ranges = byte_ranges.limit(0)
        if min_words:
            hashed = map_text_batches(
                texts,
                "content",
                lambda contents: {"codes": hash_words(contents)},
                "codes binary",
            )
            with materialized(
                hashed.select("source", "copies", col("codes").alias("content")),
                "codes",
            ) as codes_df:
                code_ranges = find_ranges(
                    codes_df, min_words, min_words // 5, unit=WORD_HASH_BYTES
                )
    return union_all(
        [byte_ranges, code_ranges.withColumnRenamed("ranges", "code_ranges")]
    )


def _content_hash(content: Column | str) -> Column:
    """Return the first 128 bits of the content's SHA-256, used to identify a text."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def _find_repeated_ranges(
    texts: DataFrame, window: int, gram: int, unit: int, collection_bytes: int
) -> DataFrame:
    """Return materialized ranges (`source`, `start`, `end`) covering exactly the repeated bytes of the weighted texts.

    A skewed anchor whose distinct segments do not fit in one collection, such as the boundary of a passage shared by
    many documents, is searched recursively as its own corpus with longer grams. Each level splits it further. The
    recursion ends at the latest when the gram is the whole window, since each anchor then has one distinct segment.

    Windows start every `unit` bytes, so none begins in the middle of a word hash.
    """
    spark = texts.sparkSession
    texts = texts.filter(length("content") >= window)
    with (
        _find_candidate_segments(texts, window, gram, unit) as candidates,
        materialized(_deduplicate_segments(candidates, texts), "variants") as variants,
        temporary_folder(spark, "columns") as work_dir,
    ):
        anchor_sizes = variants.groupBy("anchor").agg(
            F.sum(col("length") * col("copies")).alias("size")
        )
        total_size, max_size = anchor_sizes.agg(F.sum("size"), F.max("size")).first()
        repeats = []
        if gram < window and (max_size or 0) > collection_bytes:
            skewed_anchors = anchor_sizes.filter(col("size") > collection_bytes)
            flagged = salted_join(
                variants, skewed_anchors, ["anchor"], "left", spread_by=["digest"]
            )
            variants, skewed = flagged.filter(isnull("size")), materialize(
                flagged.filter(isnotnull("size")), "crowded"
            )
            longer_gram = window - (window - gram) // (6 * unit) * unit
            subcorpus = skewed.withColumn("source", _content_hash("content"))
            subranges = _find_repeated_ranges(
                subcorpus.select(texts.columns),
                window,
                longer_gram,
                unit,
                collection_bytes,
            )
            repeats.append(
                subranges.join(subcorpus, "source").select(
                    *_VARIANT_KEY, "start", "end"
                )
            )

        collection = hash_bucket(total_size or 0, collection_bytes, "anchor").alias(
            "collection"
        )
        search = partial(
            _search_collection,
            window=window,
            unit=unit,
            work_dir=create_output_dir(spark, work_dir),
        )
        collections = variants.select(collection, *_VARIANT_KEY, "copies", "content")
        segment_ranges = map_groups(
            collections,
            "collection",
            search,
            "anchor long, digest long, start long, end long",
        )
        repeats.append(materialize(segment_ranges, "segment-repeats"))

        occurrences = salted_join(candidates, union_all(repeats), _VARIANT_KEY, "inner")
        absolute_bounds = [
            (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
        ]
        return materialize(occurrences.select("source", *absolute_bounds), "repeats")


@contextmanager
def _find_candidate_segments(
    texts: DataFrame, window: int, gram: int, unit: int
) -> Iterator[DataFrame]:
    """Yield the segments that may contain a repeat: those that are periodic or whose anchor occurs more than once."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["content"])
        ):
            segmented = split_into_segments(
                *flatten_to_bytes(rows["content"]), window, gram, unit
            )
            yield {
                name: rows[name].take(segmented.text) for name in ("source", "copies")
            } | segmented._asdict()

    schema = "source binary, offset int, length int, anchor long, digest long, periodic boolean, copies long"
    with ExitStack() as stack:
        with materialized(
            map_batches(texts, segment_batches, schema), "segments"
        ) as segments:
            may_repeat = ((F.sum("copies") > 1) | bool_or("periodic")).alias(
                "may_repeat"
            )
            anchors = (
                segments.groupBy("anchor")
                .agg(may_repeat)
                .filter("may_repeat")
                .select("anchor")
            )
            candidates = stack.enter_context(
                materialized(
                    salted_join(segments, anchors, ["anchor"], "inner"), "shared"
                )
            )
        yield candidates


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with the `copies` to index (capped at two) and its `content` from one text."""
    location = F.min(struct("source", "offset", "length")).alias("place")
    variants = segments.groupBy(_VARIANT_KEY).agg(
        least(F.sum("copies"), lit(2)).alias("copies"), location
    )
    source_texts = texts.select("source", "content").dropDuplicates(["source"])
    content = substring("content", col("place.offset") + 1, col("place.length")).alias(
        "content"
    )
    joined = source_texts.join(variants, col("source") == col("place.source"))
    return joined.select(*_VARIANT_KEY, "copies", "place.length", content)


def _search_collection(
    segments: pa.Table, window: int, unit: int, work_dir: str
) -> Columns:
    """Find the maximal runs of overlapping repeated windows in each distinct segment.

    Each symbol encodes `width` bytes. A segment is indexed as a separate string from each `unit` offset in its first
    `width` bytes, so that a suffix starts at every unit and a window is a whole number of symbols.

    Second copies are indexed last. A segment's first and last windows overlap and together cover the whole segment,
    so a second copy needs only the strings that contain those two windows.
    """
    data, bounds = flatten_to_bytes(segments["content"].combine_chunks())
    width = max(
        divisor
        for divisor in range(unit, _SYMBOL_BYTES + 1, unit)
        if window % divisor == 0
    )
    n_windows = (np.diff(bounds) - window) // unit + 1
    segment_ids, phases = enumerate_items(np.minimum(n_windows, width // unit))
    lengths = (np.diff(bounds)[segment_ids] - unit * phases) // width
    string_ids, columns = enumerate_items(lengths)
    offsets = (bounds[segment_ids] + unit * phases)[string_ids] + width * columns
    grams = pa.py_buffer(sliding_window_view(data, width)[offsets])
    symbols = (
        pa.Array.from_buffers(pa.binary(width), len(offsets), [None, grams])
        .dictionary_encode()
        .indices
    )
    has_boundary_window = (phases == 0) | (
        phases == (n_windows[segment_ids] - 1) % (width // unit)
    )
    has_copy = has_boundary_window & (segments["copies"].to_numpy()[segment_ids] > 1)
    symbols, offsets = (
        np.append(values, values[has_copy[string_ids]])
        for values in (symbols.to_numpy(), offsets)
    )
    with working_files(work_dir) as files:
        index = build_index(
            symbols, sizes_to_bounds(np.append(lengths, lengths[has_copy])), files
        )

    is_repeated = np.zeros(len(data), bool)
    match_ranks = np.flatnonzero(index.common >= window // width)
    is_repeated[offsets[index.starts[np.append(match_ranks - 1, match_ranks)]]] = True
    segment_index, window_index = enumerate_items(n_windows)
    repeat_mask = is_repeated[bounds[segment_index] + unit * window_index]
    segment_index, start = segment_index[repeat_mask], unit * window_index[repeat_mask]
    is_run_start = (np.diff(segment_index, prepend=-1) != 0) | (
        np.diff(start, prepend=0) >= window
    )
    return {
        **{
            name: segments[name].to_numpy()[segment_index[is_run_start]]
            for name in _VARIANT_KEY
        },
        "start": start[is_run_start],
        "end": start[np.roll(is_run_start, -1)] + window,
    }
