"""Tokenize text with a `tokenizers` file, caching the token ids of each distinct word.

Common pre-tokenizers never merge across the start of a word, or between a word and trailing punctuation. Texts are
split at these boundaries, so the ids exactly match those of the unsplit text and most pieces are cache hits.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fareledger.llm.batches import (
    SPACE,
    to_binary_array,
    sizes_to_bounds,
    flatten_to_bytes,
    iter_slices,
)

MAX_DEFINITION_BYTES = 64 << 20
ENCODE_SLICE_BYTES = 6 << 20
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
# Small enough for the split point search to stay in the CPU cache.
_SPLIT_SLICE_BYTES = 128 << 10
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())

# Latin and Cyrillic letters, excluding the dotted capital I. A word of these letters is a single pre-token and is
# normalized character by character, so it can bypass the normalizer and pre-tokenizer.
_PLAIN_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x130), *range(0x131, 0x250), *range(0x400, 0x482)]),
    )
)
_PLAIN_WORD = f"^ ?[{_PLAIN_LETTERS}]+$"

_WORD_ENDINGS = ".,;:!? \n"
# These also terminate an alphabetic word, unless they occur in one of the tokenizer's added tokens.
_OTHER_ENDINGS = "\"#$%&'()*+-/<=>@" + string.digits
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer pipelines that support word-by-word encoding. Only the relevant settings are listed.
_WORDWISE_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False},
    ],
)

# Lookup table for whether two bytes, read as a big-endian integer, end in a plain letter.
_LETTER_CODES = [int.from_bytes(letter.encode()) for letter in _PLAIN_LETTERS]
_ENDS_IN_LETTER = np.isin(np.arange(1 << 16), _LETTER_CODES) | np.isin(
    np.arange(1 << 16) & 0xFF, _LETTER_CODES
)
# Control characters and the UTF-8 lead bytes of all whitespace characters.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer definition so that executors don't need access to the file."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_DEFINITION_BYTES} bytes, which is too large for a tokenizer."
        )
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Cached `Tokenizer.encode(text, add_special_tokens=False)`. Unsupported pipelines encode texts unsplit."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._wordwise = _supports_wordwise_encoding(json.loads(definition))
        self._known_words = self._known_ids = _EMPTY_BINARY_ARRAY
        if self._wordwise:
            char_map = {
                ord(char): self._as_the_model_sees(char)
                for char in f" {_PLAIN_LETTERS}"
            }
            self._spelling = pa.array(
                [
                    char_map.get(code_point, "")
                    for code_point in range(max(char_map) + 1)
                ]
            )
            added_token_chars = "".join(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            delimiters = set(_WORD_ENDINGS + _OTHER_ENDINGS) - set(added_token_chars)
            self._ends_word = np.isin(np.arange(256), list(map(ord, delimiters)))
            # The model only receives cache misses, so its own cache would be pure overhead.
            self._tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the text boundary offsets."""
        data, bounds = flatten_to_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = True
        if self._wordwise:
            for rows in iter_slices(texts, _SPLIT_SLICE_BYTES):
                chunk = slice(bounds[rows.start], bounds[rows.stop])
                is_split[chunk][
                    _find_safe_split_points(
                        data[chunk], is_split[chunk], self._ends_word
                    )
                ] = True
        split_points = np.flatnonzero(is_split)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, word_bounds = flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        id_bounds = (
            word_bounds[np.searchsorted(split_points, bounds)] // ID_TYPE.itemsize
        )
        return np.insert(
            ids.view(ID_TYPE), id_bounds[1:], end_id
        ), id_bounds + np.arange(len(id_bounds))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word as bytes, encoding and caching any misses. Words must be distinct."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known_words = self._known_ids = _EMPTY_BINARY_ARRAY
        matches = pc.index_in(self._known_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_idx < 0)
        is_plain = self._wordwise & _plain_word_mask(words.take(misses))
        plain, other = misses[is_plain], misses[~is_plain]
        cache_idx[np.append(plain, other)] = len(self._known_words) + np.arange(
            len(misses)
        )
        plain = words.take(plain)
        other = words.take(other)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._plain_ids(plain), self._other_ids(other)]
        )
        self._known_words = pa.concat_arrays([self._known_words, plain, other])
        return self._known_ids.take(cache_idx)

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        """Encode plain words by normalizing them in one vectorized pass and calling the model directly."""
        if not len(words):
            return _EMPTY_BINARY_ARRAY
        code_points = np.frombuffer(
            flatten_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_bounds = sizes_to_bounds(
            pc.utf8_length(words.view(pa.large_string())).to_numpy()
        )
        data, char_bounds = flatten_to_bytes(self._spelling.take(code_points))
        normalized = to_binary_array(data, char_bounds.take(word_bounds)).view(
            pa.large_string()
        )
        tokenized = map(
            self._tokenizer.model.tokenize, normalized.to_numpy(zero_copy_only=False)
        )
        return _as_bytes([token.id for token in tokens] for tokens in tokenized)

    def _other_ids(self, words: pa.Array) -> pa.Array:
        texts = (word.decode(errors="replace") for word in words.to_pylist())
        return _as_bytes(
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )

    def _as_the_model_sees(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = char if normalizer is None else normalizer.normalize_str(char)
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def _as_bytes(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize)


def _plain_word_mask(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(
        words.view(pa.large_string()), _PLAIN_WORD
    ).to_numpy(zero_copy_only=False)


def _find_safe_split_points(
    data: np.ndarray, is_text_start: np.ndarray, is_delimiter: np.ndarray
) -> np.ndarray:
    """Find split offsets before a word's leading space, at the end of an alphabetic word, and after a lone newline."""
    offsets = np.flatnonzero(data[1:-1] < ord("A")) + 1
    word_follows = ~_MAY_BE_WHITESPACE.take(data[1:].take(offsets))
    is_word_start = (data.take(offsets) == SPACE) & word_follows
    word_starts = offsets.compress(is_word_start)
    remaining_idx = np.flatnonzero(~is_word_start)
    offsets = offsets.take(remaining_idx)
    word_follows = word_follows.take(remaining_idx)

    prev_byte = data.take(offsets - 1)
    curr_byte = data.take(offsets)
    prev_pair = data.take(offsets - 2, mode="clip").astype(np.uint16) << 8 | prev_byte
    split_before = (
        is_delimiter.take(curr_byte)
        & _ENDS_IN_LETTER.take(prev_pair)
        & ~is_text_start.take(offsets - 1)
    )
    split_after = (
        (curr_byte == ord("\n"))
        & word_follows
        & (prev_byte > SPACE)
        & (prev_byte < 0x80)
    )
    return np.concatenate(
        [word_starts, offsets[split_before], offsets[split_after] + 1]
    )


def _supports_wordwise_encoding(definition: dict) -> bool:
    steps = [
        step
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        if definition.get(stage)
        for step in definition[stage].get(steps_key, [definition[stage]])
    ]
    is_known = any(
        len(steps) == len(pipeline)
        and all(
            required.items() <= step.items() for required, step in zip(pipeline, steps)
        )
        for pipeline in _WORDWISE_PIPELINES
    )
    has_spanning_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_WORD_ENDINGS)
        for token in definition.get("added_tokens", [])
    )
    # Plain words bypass added-token matching, so no added token may be purely alphabetic.
    has_word_token = any(
        token["content"].isalpha() for token in definition.get("added_tokens", [])
    )
    model = definition["model"]
    is_uncacheable = (
        definition.get("truncation")
        or definition.get("padding")
        or model.get("dropout")
    )
    return (
        is_known
        and model["type"] == "BPE"
        and not has_spanning_token
        and not has_word_token
        and not is_uncacheable
    )
