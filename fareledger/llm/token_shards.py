"""Binary format for a grammar-compressed shard of tokenized documents. All numbers are little-endian.

The header is followed by these arrays:

    doc_ids     int64, per document
    has_id      bool, per document
    bounds      uint32: the token offset of each document, followed by the total token count
    terminals   uint32: the token id of each terminal symbol
    rules       two symbols per rule
    lengths     uint32: the number of tokens that each rule expands to
    marks       uint32: seek checkpoints, holding the token offset of every 256th symbol
    symbols     the compressed sequence
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from fareledger.llm.pair_grammar import Grammar, compress

_MAGIC = b"PAIRTOK1"

# Magic bytes, bytes per symbol, and the document, terminal, rule and symbol counts.
_HEADER = struct.Struct("<8s5I")
_SYMBOLS_PER_CHECKPOINT = 256


def encode_shard(doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray) -> bytes:
    """Compress and serialize a shard from concatenated token ids, with document offsets given by `bounds`."""
    grammar, symbols = compress(token_ids)
    block_lengths = np.add.reduceat(
        grammar.lengths.take(symbols),
        np.arange(0, len(symbols), _SYMBOLS_PER_CHECKPOINT),
    )
    symbol_type = f"<u{symbols.itemsize}"
    arrays = (
        (doc_ids.fill_null(0), "<i8"),
        (doc_ids.is_valid(), "?"),
        (bounds, "<u4"),
        (grammar.terminals, "<u4"),
        (grammar.rules, symbol_type),
        (grammar.lengths[len(grammar.terminals) :], "<u4"),
        (block_lengths.cumsum() - block_lengths, "<u4"),
        (symbols, symbol_type),
    )
    header = _HEADER.pack(
        _MAGIC,
        symbols.itemsize,
        *map(len, (doc_ids, grammar.terminals, grammar.rules, symbols)),
    )
    return header + b"".join(
        np.asarray(values).astype(dtype).tobytes() for values, dtype in arrays
    )


class Shard:
    """Reader for the shard at a file offset. Loads document metadata and the grammar eagerly, and symbols on demand."""

    def __init__(self, file: pa.NativeFile, offset: int):
        self._file, self._offset = file, offset
        header = self._next("B", _HEADER.size)
        magic, symbol_bytes, n_docs, n_terminals, n_rules, self._n_symbols = (
            _HEADER.unpack(header)
        )
        if magic != _MAGIC:
            raise ValueError(f"There is no token shard at offset {offset}.")
        self._symbol_type = np.dtype(f"<u{symbol_bytes}")
        self.doc_ids = pa.array(
            self._next("<i8", n_docs), mask=~self._next("?", n_docs)
        )
        self.bounds = self._next("<u4", n_docs + 1).astype(np.int64)
        self._grammar = Grammar(
            terminals=self._next("<u4", n_terminals),
            rules=self._next(self._symbol_type, 2 * n_rules).reshape(-1, 2),
            lengths=np.append(
                np.ones(n_terminals, np.uint32), self._next("<u4", n_rules)
            ),
        )
        self._marks = self._next("<u4", -(-self._n_symbols // _SYMBOLS_PER_CHECKPOINT))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in `[start, end)`, reading only the symbols between the enclosing checkpoints."""
        block = int(self._marks.searchsorted(start, "right")) - 1
        first = block * _SYMBOLS_PER_CHECKPOINT
        stop = int(self._marks.searchsorted(end)) * _SYMBOLS_PER_CHECKPOINT
        count = min(stop, self._n_symbols) - first
        symbols = self._read(
            self._offset + first * self._symbol_type.itemsize, self._symbol_type, count
        )
        token_offset = int(self._marks[block])
        return self._grammar.expand(symbols, start - token_offset, end - token_offset)

    def _next(self, dtype: np.dtype | str, count: int) -> np.ndarray:
        values = self._read(self._offset, dtype, count)
        self._offset += values.nbytes
        return values

    def _read(self, offset: int, dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )
