"""NumPy views over Arrow batches, sliced to bound per-task memory usage."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

# The golden ratio as a 64-bit fraction, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets, from 0 to the total length. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. The inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most `max_bytes` of text each. An oversized text gets its own slice."""
    offsets, start = flatten_to_bytes(texts)[1], 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_items(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item counts per group, return each item's group index and zero-based position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_bounds(counts)[group_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedWords:
    """Word tokens for a batch of texts, ASCII-lowercased and indexed across the whole batch.

    `data` holds each word followed by one space. Word n starts at `starts[n]`, and text t spans word indices
    `bounds[t]` to `bounds[t + 1]` (exclusive). `separators` must include the space character.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        upper = string.ascii_uppercase.encode()
        lower = string.ascii_lowercase.encode()
        translation = bytes.maketrans(
            upper + separators, lower + b" " * len(separators)
        )
        raw, text_offsets = flatten_to_bytes(texts)
        normalized = np.frombuffer(
            np.insert(raw, text_offsets[1:], SPACE).tobytes().translate(translation),
            np.uint8,
        )
        keep_mask = normalized != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        self.data = normalized[keep_mask]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.bounds = np.searchsorted(
            word_ends, text_offsets + np.arange(len(text_offsets))
        )

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words in each half-open range of word indices."""
        data = self.data.tobytes()
        byte_spans = zip(
            memoryview(self.starts[start_indices]),
            memoryview(self.starts[end_indices] - 1),
        )
        return (data[start:stop] for start, stop in byte_spans)

    def windows(self, width: int) -> tuple[np.ndarray, Iterator[bytes]]:
        """Return (text indices, n-grams) for windows of `width` words. A shorter, non-empty text is one n-gram."""
        n_words = np.diff(self.bounds)
        text_indices, positions = enumerate_items(
            np.maximum(n_words - width + 1, n_words > 0)
        )
        starts = self.bounds[text_indices] + positions
        return text_indices, self.phrases(
            starts, np.minimum(starts + width, self.bounds[text_indices + 1])
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1
