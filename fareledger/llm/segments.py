"""Split texts into short, overlapping segments so that identical windows always share the same anchor.

A window's anchor is its minimizer: the minimum hash of its n-grams (Schleimer et al., "Winnowing", 2003).
It depends only on the window's bytes. A segment is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from fareledger.llm.batches import sliding_uint64, enumerate_items, mix64

# Hash windows in chunks of this size so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, offset within that text, length, anchor and content hash.

    Only segments flagged as `periodic` can contain duplicate windows.
    """

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    periodic: np.ndarray


def split_into_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int, unit: int = 1
) -> Segments:
    """Split texts into segments of at most `2 * window - gram` bytes, covering every window exactly once.

    Windows and n-grams start every `unit` bytes. `unit` must divide `window`, `gram`, every text length, and 8.
    """
    if len(data) < window:
        return Segments(*np.zeros((5, 0), np.int64), np.zeros(0, bool))
    change_offsets, anchors = map(
        np.concatenate, zip(*_anchor_changes(data, window, gram, unit))
    )
    run_starts = np.union1d(change_offsets, bounds[bounds < len(data)])
    text_idx = np.searchsorted(bounds, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(data)), bounds[text_idx + 1] - window + unit
    )

    # Periodic text can keep the same anchor indefinitely, so split long runs.
    max_run_length = window - gram + unit
    run_idx, part_idx = enumerate_items(
        -(-np.maximum(run_ends - run_starts, 0) // max_run_length)
    )
    starts = run_starts[run_idx] + part_idx * max_run_length
    stops = np.minimum(starts + max_run_length, run_ends[run_idx]) + window - unit
    raw_bytes = data.tobytes()
    contents = [
        raw_bytes[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return Segments(
        text=text_idx[run_idx],
        offset=starts - bounds[text_idx[run_idx]],
        length=stops - starts,
        anchor=anchors[np.searchsorted(change_offsets, starts, "right") - 1].view(
            np.int64
        ),
        digest=np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(np.int64),
        periodic=np.array(
            [_core_recurs(content, window) for content in contents], bool
        ),
    )


def _core_recurs(segment: bytes, window: int) -> bool:
    """Check whether the core (the overlap of all windows) recurs later, as it must if two windows are equal."""
    core_start = len(segment) - window
    return segment.find(segment[core_start:window], core_start + 1) >= 0


def _anchor_changes(
    data: np.ndarray, window: int, gram: int, unit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the offsets and anchors of windows whose anchor differs from the previous window's."""
    prev_anchor = None
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        anchors = _gram_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], gram, unit
        )
        for step in _doubling_steps(1, (window - gram) // unit + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        change_idx = np.flatnonzero(
            np.append(anchors[0] != prev_anchor, anchors[1:] != anchors[:-1])
        )
        yield chunk_start + unit * change_idx, anchors[change_idx]
        prev_anchor = anchors[-1]


def _gram_hashes(data: np.ndarray, gram: int, unit: int) -> np.ndarray:
    width = min(gram, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - width + 1 : unit] & np.uint64(256**width - 1)
    )
    for step in _doubling_steps(width // unit, gram // unit):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from `width` to `target_width` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step
