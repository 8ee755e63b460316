"""Detect evaluation benchmark passages in a training corpus by running a Wu-Manber search in each task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from fareledger.llm.batches import TokenizedWords, iter_slices
from fareledger.llm.frames import (
    AliasedFrame,
    Columns,
    map_batches,
    map_text_batches,
    utf8,
)
from fareledger.llm.spans import SPANS_TYPE, merge_spans, total_length
from fareledger.llm.wu_manber import PhraseSearch
from fareledger.scratch import materialize, materialized

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 64 << 20

RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Memory overhead per window in the search tables, excluding the window's bytes and its item id.
_BYTES_PER_ENTRY = 200


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    item_columns: tuple[str, str] = ("item_id", "text"),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add RESULT_COLUMNS to `docs_df`. `item_columns` names the id and text columns of `benchmark_df`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
    `window_words` words from a benchmark item; a shorter item forms a single window. `hit_spans` holds the merged,
    zero-based word ranges of a document that match a window, and `n_hit` is their total length. `item_ids` lists
    the matching items' ids as sorted strings. `contaminated` is true if there is at least one hit and the hits
    cover at least `min_hit_percent` of the words.

    The corpus is never shuffled. The windows' memory size is estimated first, and they are broadcast in blocks of
    about `block_bytes`; each additional block costs one more pass over the corpus.

    Null texts and texts without words produce no words or windows, and long texts are not truncated. An item with
    a null id produces hits but isn't listed, and items that share an id are listed once. Duplicate documents get
    the same result, and an empty benchmark produces no hits. Result columns replace input columns of the same name.
    """
    aliased = AliasedFrame(docs_df, text=utf8(text_column))
    searched_df = _search_all_blocks(
        aliased.rows,
        _build_search_blocks(benchmark_df, item_columns, window_words, block_bytes),
    )
    return aliased.restore(
        searched_df.withColumn("contaminated", _is_contaminated(min_hit_percent)),
        *RESULT_COLUMNS,
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    item_columns: tuple[str, str] = ("item_id", "text"),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    aliased = AliasedFrame(docs_df, text=utf8(text_column))
    searched_df = _search_all_blocks(
        aliased.rows,
        _build_search_blocks(benchmark_df, item_columns, window_words, block_bytes),
    )
    return aliased.restore(searched_df.filter(~_is_contaminated(min_hit_percent)))


class _SearchBlock:
    """A search index over one block of windows and their item ids.

    Each window length has its own tables, so that short windows don't limit the shift distance for longer ones.
    """

    def __init__(self, windows: pa.Table):
        self._items: dict[bytes, list[str | None]] = defaultdict(list)
        for window, item_id in zip(
            windows["window"].to_pylist(), windows["item"].to_pylist()
        ):
            self._items[window].append(item_id)
        windows_by_length = defaultdict(list)
        for window in self._items:
            windows_by_length[window.count(b" ") + 1].append(window)
        self._searches = [
            PhraseSearch(phrases, length)
            for length, phrases in windows_by_length.items()
        ]

    def search(self, texts: pa.Array) -> Columns:
        words = TokenizedWords(texts, _SEPARATORS)
        spans = [[] for _ in range(len(texts))]
        item_ids = [set() for _ in range(len(texts))]
        for matcher in self._searches:
            matches = set()
            for text_idx, start, window in matcher.occurrences(words):
                if (
                    spans[text_idx]
                    and spans[text_idx][-1]["start"]
                    <= start
                    <= spans[text_idx][-1]["end"]
                ):
                    spans[text_idx][-1]["end"] = max(
                        spans[text_idx][-1]["end"], start + matcher.length
                    )
                else:
                    spans[text_idx].append(
                        {"start": start, "end": start + matcher.length}
                    )
                matches.add((text_idx, window))
            for text_idx, window in matches:
                item_ids[text_idx].update(self._items[window])
        non_null_ids = [list(ids - {None}) for ids in item_ids]
        return {
            "n_words": np.diff(words.bounds),
            "new_spans": spans,
            "new_items": non_null_ids,
        }


def _build_search_blocks(
    benchmark_df: DataFrame,
    item_columns: tuple[str, str],
    window_words: int,
    block_bytes: int,
) -> Iterator[_SearchBlock]:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for items in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            item_indices, phrases = TokenizedWords(items["text"], _SEPARATORS).windows(
                window_words
            )
            yield {"window": list(phrases), "item": items["item"].take(item_indices)}

    id_column, text_column = item_columns
    items_df = benchmark_df.select(
        col(id_column).cast("string").alias("item"), utf8(text_column).alias("text")
    )
    with materialized(
        map_batches(items_df, extract_windows, "window binary, item string").distinct(),
        "windows",
    ) as windows_df:
        estimated_bytes = F.sum(
            F.length("window") + F.length(utf8("item")) + _BYTES_PER_ENTRY
        )
        n_blocks = math.ceil(
            (windows_df.agg(estimated_bytes).first()[0] or 1) / block_bytes
        )
        for block_idx in range(n_blocks):
            yield _SearchBlock(
                windows_df.filter(
                    pmod(xxhash64("window", "item"), lit(n_blocks)) == block_idx
                ).toArrow()
            )


def _search_all_blocks(df: DataFrame, blocks: Iterator[_SearchBlock]) -> DataFrame:
    df = df.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for block_idx, block in enumerate(blocks):
        # Materialize earlier passes so that their search tables aren't in memory at the same time as this block's.
        df = _search_pass(
            materialize(df.drop("n_words"), "searched") if block_idx else df, block
        )
    return df.withColumn("n_hit", total_length("hit_spans"))


def _search_pass(df: DataFrame, block: _SearchBlock) -> DataFrame:
    broadcast_block = df.sparkSession.sparkContext.broadcast(block)
    schema = f"n_words long, new_spans {SPANS_TYPE}, new_items array<string>"
    searched_df = map_text_batches(
        df, "text", lambda texts: broadcast_block.value.search(texts), schema
    )
    return searched_df.withColumns(
        {
            "hit_spans": merge_spans(concat("hit_spans", "new_spans")),
            "item_ids": sort_array(array_union("item_ids", "new_items")),
        }
    ).drop("new_spans", "new_items")


def _is_contaminated(min_hit_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_hit_percent * col("n_words"))
