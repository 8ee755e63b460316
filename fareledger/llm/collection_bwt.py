"""Build the Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection, column by column.

See Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of string collections"
(2013), and Cox et al., "Lightweight LCP construction for very large collections of strings" (2016).

There is one row per suffix, in sorted order. Each row holds the symbol preceding the suffix and the length of its
longest common prefix (LCP) with the previous row. Iteration j inserts every string's suffix of length j: it reads
the previous iteration's file once and writes a new one, page by page. Every string has its own end marker, so a
common prefix never crosses a string boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

PAGE_ROWS = 1 << 17
MAX_LENGTH = np.iinfo(np.int16).max

_ROW_BITS = 32


class SuffixIndex(NamedTuple):
    """The start offset of each suffix and its LCP length with the previous suffix, in sorted order."""

    starts: np.ndarray
    common: np.ndarray


class _Page(NamedTuple):
    symbols: np.ndarray
    common: np.ndarray


class _RowUpdates(NamedTuple):
    """New values for a subset of a file's rows, sorted by row index."""

    rows: np.ndarray
    values: np.ndarray

    def within(self, start: int, end: int) -> _RowUpdates:
        """Return the updates for rows in [start, end), with row indices relative to `start`."""
        page_slice = slice(*self.rows.searchsorted([start, end]))
        return _RowUpdates(self.rows[page_slice] - start, self.values[page_slice])


def build_index(
    text: np.ndarray, bounds: np.ndarray, fs: FileSystem, page_rows: int = PAGE_ROWS
) -> SuffixIndex:
    """Sort all non-empty suffixes of the strings `text[bounds[n]:bounds[n + 1]]`, breaking ties by string order.

    Symbols must be small non-negative integers. Runtime is proportional to the collection size times the length of
    the longest string.
    """
    ends, lengths = bounds[1:], np.diff(bounds)
    if lengths.max(initial=0) > MAX_LENGTH:
        raise ValueError(
            f"A string of the collection has more than {MAX_LENGTH} symbols."
        )
    if not len(text):
        return SuffixIndex(np.zeros(0, np.int64), np.zeros(0, np.int16))
    end_marker = int(text.max()) + 1
    symbol_counts = np.zeros(end_marker, np.int64)

    # The first iteration inserts the empty suffixes in string order.
    string_ids = rows = np.arange(len(ends))
    lcp_updates = [_RowUpdates(rows, np.zeros(len(rows), np.int16))]
    pages: Iterable[_Page] = [_Page(np.zeros(0, np.int32), np.zeros(0, np.int16))]
    for column in range(lengths.max() + 1):
        is_active = lengths[string_ids] > column
        string_ids = string_ids[is_active]
        symbols = np.full(len(rows), end_marker, np.int32)
        symbols[is_active] = active_symbols = text[ends[string_ids] - column - 1]
        np.add.at(symbol_counts, active_symbols, 1)

        scanner = _PageScanner(active_symbols, end_marker)
        with fs.open_output_stream(f"column-{column}") as sink:
            for page in _merge_pages(pages, _RowUpdates(rows, symbols), lcp_updates):
                _write_page(sink, page, page_rows)
                scanner.add(page)
        pages = _consume_pages(fs, f"column-{column}")

        order, n_following, lcp_prev, lcp_next = scanner.extend(
            rows[is_active], active_symbols
        )
        string_ids = string_ids[order]
        rows = (
            len(ends) + symbol_counts.cumsum()[active_symbols[order]] - n_following - 1
        )
        lcp_updates = [_RowUpdates(rows, lcp_prev), _RowUpdates(rows + 1, lcp_next)]
    bwt, lcp = map(np.concatenate, zip(*pages))
    return SuffixIndex(_suffix_starts(bwt, ends, lengths), lcp[len(ends) :])


class _PageScanner:
    """Scans a file's pages, recording the rows that hold a `wanted` symbol and the minimum LCP between them."""

    def __init__(self, wanted: np.ndarray, end_marker: int):
        self._is_wanted = np.zeros(end_marker + 1, bool)
        self._is_wanted[wanted] = True
        self._rows_seen = 0
        self._noted: list[tuple[np.ndarray, ...]] = []

    def add(self, page: _Page) -> None:
        is_recorded = self._is_wanted.take(page.symbols)
        # Always record the last row so that the minimum LCP of the page's tail carries over to the next page.
        is_recorded[-1] = True
        rows = is_recorded.nonzero()[0]
        min_lcp = np.minimum.reduceat(page.common, np.append(0, rows[:-1] + 1))
        self._noted.append((rows + self._rows_seen, page.symbols[rows], min_lcp))
        self._rows_seen += len(page.symbols)

    def extend(self, rows: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rank the new suffixes formed by prepending each row's symbol to its suffix.

        Suffixes with the same first symbol keep the order of their source rows, and the LCP of two adjacent ones is
        one more than the minimum LCP between those rows. Returns the sort order of the new suffixes and, for each
        in that order: the number of later suffixes with the same first symbol, its LCP with the previous row, and
        its LCP with the next row.
        """
        recorded_rows, recorded_symbols, min_lcp = map(
            np.concatenate, zip(*self._noted)
        )
        symbol_order = _stable_argsort(recorded_symbols)
        source_indices = np.full(len(recorded_rows), -1)
        source_indices[recorded_rows.searchsorted(rows)] = np.arange(len(rows))
        source_indices = source_indices[symbol_order]
        positions = (source_indices >= 0).nonzero()[0]
        order = source_indices[positions]

        sorted_symbols = recorded_symbols[symbol_order]
        n_following = (
            sorted_symbols.searchsorted(symbols[order], "right") - positions - 1
        )
        has_prev = (positions > 0) & (sorted_symbols[positions - 1] == symbols[order])
        has_neighbor = np.append(has_prev, n_following > 0)
        pair_ends = np.append(positions, positions + 1)[has_neighbor]
        lcp = np.zeros(len(has_neighbor), np.int16)
        lcp[has_neighbor] = (
            _range_minima(
                min_lcp, symbol_order[pair_ends - 1] + 1, symbol_order[pair_ends] + 1
            )
            + 1
        )
        return order, n_following, lcp[: len(rows)], lcp[len(rows) :]


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` by sorting packed (symbol, index) keys, which is several times faster."""
    keys = symbols.astype(np.int64) << _ROW_BITS | np.arange(len(symbols))
    keys.sort()
    return keys & (1 << _ROW_BITS) - 1


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range `values[start:end]`, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    level_starts = levels * len(values)
    return np.minimum(
        table.take(level_starts + starts),
        table.take(level_starts + ends - (1 << levels)),
    )


def _merge_pages(
    pages: Iterable[_Page], inserts: _RowUpdates, lcp_updates: list[_RowUpdates]
) -> Iterator[_Page]:
    """Yield each page with the new rows' symbols inserted and the LCP updates applied."""
    old_rows_before = inserts.rows - np.arange(len(inserts.rows))
    rows_read = start = 0
    for page in pages:
        rows_read += len(page.symbols)
        end = rows_read + int(old_rows_before.searchsorted(rows_read, "right"))
        page_inserts = inserts.within(start, end)
        is_old = np.ones(end - start, bool)
        is_old[page_inserts.rows] = False
        symbols = np.empty(end - start, np.int32)
        lcp = np.empty(end - start, np.int16)
        symbols[is_old], lcp[is_old] = page
        symbols[page_inserts.rows] = page_inserts.values
        for updates in lcp_updates:
            page_updates = updates.within(start, end)
            lcp[page_updates.rows] = page_updates.values
        yield _Page(symbols, lcp)
        start = end


def _write_page(sink: pa.NativeFile, page: _Page, page_rows: int) -> None:
    """Append a page to `sink`, splitting it evenly if it exceeds `page_rows`."""
    size = len(page.symbols)
    n_parts = -(-size // page_rows)
    for part in range(n_parts):
        rows = slice(size * part // n_parts, size * (part + 1) // n_parts)
        sink.write((rows.stop - rows.start).to_bytes(4, "little"))
        sink.write(page.symbols[rows])
        sink.write(page.common[rows])


def _consume_pages(fs: FileSystem, path: str) -> Iterator[_Page]:
    """Yield the pages of one iteration's file, then delete the file."""
    with fs.open_input_stream(path) as source:
        while size := int.from_bytes(source.read(4), "little"):
            yield _Page(
                np.frombuffer(source.read(4 * size), np.int32),
                np.frombuffer(source.read(2 * size), np.int16),
            )
    fs.delete_file(path)


def _suffix_starts(
    bwt: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Recover the suffix array by traversing every string backwards through the final BWT's LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[_stable_argsort(bwt)] = np.arange(len(bwt))
    starts = np.empty(len(bwt) - len(ends), np.int64)
    string_ids = rows = np.arange(len(ends))
    for length in range(1, lengths.max() + 1):
        is_active = lengths[string_ids] >= length
        string_ids = string_ids[is_active]
        ranks = lf_mapping[rows[is_active]]
        starts[ranks] = ends[string_ids] - length
        rows = ranks + len(ends)
    return starts
