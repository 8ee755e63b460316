"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Every letter has a random vector
of +1 and -1 values. A trigram's vector is the element-wise product of its letters' vectors, each rotated by its
distance from the end. A text's profile is the sum of its trigram vectors, and a language's prototype is the sum of
its texts' profiles. A text is assigned the language whose prototype has the highest cosine similarity.

Each trigram is weighted by the bit length of its count in the text, so that a heavily repeated word doesn't
dominate the profile. All sums are integers, so results don't depend on how the rows are partitioned.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from fareledger.llm.batches import sizes_to_bounds, mix64, iter_slices
from fareledger.llm.frames import (
    AliasedFrame,
    Columns,
    map_batches,
    map_text_batches,
    utf8,
)

DIMENSIONS = 2048
MAX_LANGUAGES = 1000
UNDETERMINED = "und"

_GRAM_LETTERS = 3
_LETTER_BITS = sys.maxunicode.bit_length()
_BLANK = 0

# Number of trigram vectors to generate at a time.
_TILE_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels sorted by name, with one row of `prototypes` per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguageModel:
    """Fit one prototype per language by summing text profiles. Each task emits one partial sum per language it sees.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time they occur. To
    bound the model size, raises ValueError if there are more than MAX_LANGUAGES distinct languages.
    """
    labelled_df = docs_df.select(
        col(lang_column).cast("string").alias("lang"), utf8(text_column).alias("text")
    ).dropna()
    sum_profiles = partial(_sum_profiles_by_language, dimensions=dimensions)
    partial_sums_df = map_batches(
        labelled_df, sum_profiles, "lang string, bundle array<long>"
    )
    components_df = (
        partial_sums_df.select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    prototype = sort_array(collect_list(struct("pos", "total")))["total"].alias(
        "prototype"
    )
    prototype_rows = (
        components_df.groupBy("lang")
        .agg(prototype)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_column} has more than {MAX_LANGUAGES} values, so it doesn't seem to hold languages."
        )
    prototypes = np.array([row.prototype for row in prototype_rows], np.int64).reshape(
        -1, dimensions
    )
    return LanguageModel([row.lang for row in prototype_rows], prototypes)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its `score`, the cosine similarity clipped to [0, 1]. Predictions use only the text column.

    The prediction is UNDETERMINED with score 0 if the text is null or has no letters, or if the model has no
    languages. Long texts are not truncated. Ties are broken by language name, duplicate rows get the same
    prediction, and empty input gives empty output. Result columns replace input columns of the same name.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    aliased = AliasedFrame(docs_df, text=utf8(text_column))
    predictions_df = map_text_batches(
        aliased.rows,
        "text",
        lambda texts: _predict_nearest_language(texts, broadcast_model.value),
        "lang_pred string, score double",
    )
    return aliased.restore(predictions_df, "lang_pred", "score")


def compute_profiles(
    texts: pa.Array, dimensions: int = DIMENSIONS, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return one profile per text or, if `group_ids` assigns each text to a group, the summed profile per group."""
    trigrams, text_indices = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    pair_keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_indices,
        return_counts=True,
    )
    (trigram_ids, rows), weights = np.divmod(pair_keys, len(texts)), np.frexp(counts)[1]
    rows, n_rows = (
        (rows, len(texts))
        if group_ids is None
        else (group_ids[rows], group_ids.max() + 1)
    )

    vocabulary = encoded.dictionary.to_numpy()
    profiles = np.zeros((n_rows, dimensions), np.float32)
    for start in range(0, len(vocabulary), _TILE_SIZE):
        vectors = gram_vectors(vocabulary[start : start + _TILE_SIZE], dimensions)
        tile = slice(*trigram_ids.searchsorted([start, start + _TILE_SIZE]))
        tile_weights = np.bincount(
            rows[tile] * len(vectors) + trigram_ids[tile] - start,
            weights[tile],
            n_rows * len(vectors),
        )
        profiles += tile_weights.reshape(n_rows, -1).astype(np.float32) @ vectors
    return profiles.astype(np.int64)


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash each code point to a pseudorandom +1/-1 vector, so that tasks don't need a lookup table of all letters."""
    seeds = code_points.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(
        1, dimensions // 64 + 2, dtype=np.uint64
    )
    bits = np.unpackbits(
        mix64(mix64(mix64(seeds))).astype("<u8").view(np.uint8),
        axis=1,
        count=dimensions,
    )
    return 1 - 2 * bits.view(np.int8)


def gram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute each trigram's vector as the element-wise product of its rotated letter vectors.

    Each trigram is given as code points packed into one integer, with the last letter in the lowest bits.
    """
    vectors = np.ones((len(trigrams), dimensions), np.int8)
    for distance in range(_GRAM_LETTERS):
        code_points, inverse = np.unique(
            trigrams >> distance * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        vectors *= np.roll(letter_vectors(code_points, dimensions), distance, axis=1)[
            inverse
        ]
    return vectors.astype(np.float32)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all packed trigrams and the index of each one's source text.

    Texts are normalized to lowercase letters, with a single blank before, between and after words.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    bounds = sizes_to_bounds(list(map(len, padded)))
    letters = _lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = letters != _BLANK
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[bounds[:-1]] = True
    ends = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64).cumsum()
    letters = letters[keep_mask].astype(np.int64)

    trigrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    in_same_text = text_indices[:-2] == text_indices[2:]
    return trigrams[in_same_text], text_indices[2:][in_same_text]


@cache
def _lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to `_BLANK`."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _BLANK for char in characters),
        np.int32,
    )


def _sum_profiles_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[Columns]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        labels = docs["lang"].dictionary_encode()
        profiles = compute_profiles(docs["text"], dimensions, labels.indices.to_numpy())
        for lang, profile in zip(labels.dictionary.to_pylist(), profiles):
            if profile.any():
                totals[lang] += profile
        # Stop early to avoid exhausting task memory; the driver rejects this many languages anyway.
        if len(totals) > MAX_LANGUAGES:
            break
    yield {"lang": list(totals), "bundle": list(totals.values())}


def _predict_nearest_language(texts: pa.Array, model: LanguageModel) -> Columns:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    profiles = compute_profiles(texts, model.prototypes.shape[1]).astype(float)
    prototypes = model.prototypes.astype(float)
    norms = np.linalg.norm(profiles, axis=1)
    similarities = (
        profiles
        @ prototypes.T
        / np.maximum(np.outer(norms, np.linalg.norm(prototypes, axis=1)), 1)
    )
    predictions = np.array(model.languages, object)[similarities.argmax(axis=1)]
    return {
        "lang_pred": np.where(norms > 0, predictions, UNDETERMINED),
        "score": similarities.max(axis=1).clip(0, 1),
    }
