"""Encode text as fixed-width word hashes, so that byte-level matching finds identical word sequences."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import struct, transform
from xxhash import xxh32_intdigest

from fareledger.llm.batches import WHITE_SPACE, TokenizedWords, to_binary_array

WORD_HASH_BYTES = 4

_WORD = re.compile(b"[^%s]+" % WHITE_SPACE)


def hash_words(texts: pa.Array) -> pa.Array:
    """Encode each text as 32-bit word hashes, splitting on ASCII whitespace and lowercasing A-Z."""
    words = TokenizedWords(texts, WHITE_SPACE)
    encoded = to_binary_array(words.data, words.starts).dictionary_encode()
    hashes = np.fromiter(
        map(xxh32_intdigest, encoded.dictionary.to_pylist()), f"<u{WORD_HASH_BYTES}"
    )
    return to_binary_array(
        hashes[encoded.indices.to_numpy()], words.bounds * WORD_HASH_BYTES
    ).cast(pa.binary())


def to_word_ranges(hash_ranges: Column) -> Column:
    """Convert hash-aligned byte ranges in `hash_words` output to zero-based word index ranges."""

    def to_word_range(span: Column) -> Column:
        return struct(
            *[
                (span[field] / WORD_HASH_BYTES).cast("long").alias(field)
                for field in ("start", "end")
            ]
        )

    return transform(hash_ranges, to_word_range)


def to_text_ranges(
    text: bytes, hash_ranges: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Map byte ranges in `hash_words` output to byte ranges in `text`, ignoring partially covered hashes."""
    if not hash_ranges:
        return []
    word_offsets = np.fromiter(
        map(re.Match.span, _WORD.finditer(text)), np.dtype((np.int64, 2))
    )
    word_ranges = [
        (-(-start // WORD_HASH_BYTES), end // WORD_HASH_BYTES)
        for start, end in hash_ranges
    ]
    return [
        (word_offsets[start, 0], word_offsets[end - 1, 1])
        for start, end in word_ranges
        if start < end
    ]
