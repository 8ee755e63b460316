"""Multi-pattern phrase search, based on Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).

Matching operates on words rather than characters. A cursor marks a candidate phrase end, and the preceding block of
words is hashed. The shift table gives how far the cursor can advance without skipping a match. When the shift is
zero, the suffix and prefix block hashes select a bucket of phrases, which are verified by exact comparison.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from fareledger.llm.batches import TokenizedWords, sliding_uint64, mix64, iter_slices

BLOCK_WORDS = 3

# Each cursor scans a segment of this many words. All cursors advance in one vectorized step.
_SEGMENT_WORDS = 128
_HALF_HASH_BITS = np.uint64(32)


class PhraseSearch:
    """Wu-Manber index over distinct phrases of `length` words each, lowercased and joined by single spaces."""

    def __init__(self, phrases: Sequence[bytes], length: int):
        self.length = length
        self._block = min(BLOCK_WORDS, (length + 1) // 2)
        max_shift = length - self._block + 1
        slot_bits = max(16, (2 * max_shift * len(phrases)).bit_length())
        self._unused_bits = np.uint64(64 - slot_bits)
        self._shifts = np.full(1 << slot_bits, max_shift, np.min_scalar_type(max_shift))

        phrase_array = pa.array(phrases, pa.large_binary())
        keys = []
        for chunk in iter_slices(phrase_array):
            hasher = _BlockHasher(TokenizedWords(phrase_array[chunk], b" "))
            ends = hasher.words.bounds[1:]
            for shift in range(max_shift):
                # Phrases from any chunk can collide on a slot. Keep the minimum shift so that no match is skipped.
                slots = hasher.hashes(ends - shift, self._block) >> self._unused_bits
                self._shifts[slots] = np.minimum(self._shifts[slots], shift)
            keys.append(self._bucket_keys(hasher, ends))
        entries = sorted(zip(np.concatenate(keys).tolist(), phrases))
        self._keys = np.array([key for key, _ in entries], np.uint64)
        self._phrases = [phrase for _, phrase in entries]

    def occurrences(self, words: TokenizedWords) -> Iterator[tuple[int, int, bytes]]:
        """Yield (text index, start word index in that text, phrase) for every match, including overlapping ones."""
        hasher = _BlockHasher(words)
        ends = self._possible_ends(hasher)
        text_indices = words.text_of(ends - 1)
        keys = self._bucket_keys(hasher, ends)
        starts = ends - self.length - words.bounds[text_indices]
        lows = self._keys.searchsorted(keys)
        highs = self._keys.searchsorted(keys, "right")
        is_candidate = (starts >= 0) & (lows < highs)
        candidates = zip(
            *[
                values[is_candidate].tolist()
                for values in (text_indices, starts, lows, highs)
            ]
        )
        phrases = words.phrases(ends[is_candidate] - self.length, ends[is_candidate])
        for phrase, (text_index, start, low, high) in zip(phrases, candidates):
            # Binary search the sorted bucket, since many templated phrases can share a prefix and suffix.
            index = bisect_left(self._phrases, phrase, low, high)
            if index < high and self._phrases[index] == phrase:
                yield text_index, start, phrase

    def _possible_ends(self, hasher: _BlockHasher) -> np.ndarray:
        """Return the candidate phrase end positions that the shift table cannot rule out, in ascending order."""
        scan_end = len(hasher.words.starts)
        cursors = np.arange(self.length, scan_end, _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, scan_end)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                hasher.hashes(cursors, self._block) >> self._unused_bits
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.sort(np.concatenate(candidate_ends))

    def _bucket_keys(self, hasher: _BlockHasher, ends: np.ndarray) -> np.ndarray:
        suffixes = hasher.hashes(ends, self._block)
        prefixes = hasher.hashes(ends - self.length + self._block, self._block)
        return (
            suffixes >> _HALF_HASH_BITS << _HALF_HASH_BITS | prefixes >> _HALF_HASH_BITS
        )


class _BlockHasher:
    """Hashes blocks on demand from each word's length and first eight bytes, so skipped words are never hashed."""

    def __init__(self, words: TokenizedWords):
        self.words = words
        self._heads = sliding_uint64(words.data)

    def hashes(self, ends: np.ndarray, block_size: int) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(block_size):
            starts = self.words.starts[ends - offset - 1]
            lengths = (self.words.starts[ends - offset] - starts).astype(np.uint64)
            hashes = mix64(
                mix64(hashes + lengths)
                ^ self._heads[starts] << 64 - 8 * np.minimum(lengths, 8)
            )
        return mix64(hashes)
