"""Re-Pair grammar compression of token ids: Larsson and Moffat, "Off-line dictionary-based compression" (2000).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. In this implementation, each round
replaces a batch of pairs that meet a count threshold. Where two occurrences overlap, the more frequent pair takes
priority, so the most frequent pair is always replaced. Rounds continue until no pair occurs often enough for a rule.

Exact counts are computed only at candidate positions. Early rounds use hash slot counts to prune pairs below the
threshold. Once the threshold drops to `min_uses`, only the previous round's matches and the positions next to its
new symbols need checking, because no other pair's count can increase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fareledger.llm.batches import sizes_to_bounds

# A rule stores two symbols and a length, so it needs at least this many uses to save space.
MIN_USES = 5

# Each round lowers the count threshold to at most this fraction of the previous one, down to `min_uses`.
_BAND_RATIO = 1 / 8

_SLOT_BITS = 19
# The golden ratio as a 32-bit fraction, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol n maps to the token id `terminals[n]`; later symbols map to `rules`, in order.

    `lengths` holds the number of token ids that each symbol expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        """Decode the token ids in the range [`start`, `end`). Symbols outside that range are not expanded."""
        ids = np.empty(end - start, self.terminals.dtype)
        offsets = sizes_to_bounds(self.lengths.take(symbols)) - start
        is_partial = start > 0 or offsets[-1] > len(ids)
        offsets = offsets[:-1]
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(ids)) & (
                    offsets + self.lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= len(self.terminals)
            leaves = (~is_rule).nonzero()[0]
            branches = is_rule.nonzero()[0]
            ids[offsets.take(leaves)] = self.terminals.take(symbols.take(leaves))
            left, right = self.rules.take(
                symbols.take(branches).astype(np.int64) - len(self.terminals), axis=0
            ).T
            offsets = offsets.take(branches)
            symbols = np.append(left, right)
            offsets = np.append(offsets, offsets + self.lengths.take(left))
        return ids


def compress(ids: np.ndarray, min_uses: int = MIN_USES) -> tuple[Grammar, np.ndarray]:
    """Compress `ids` into a grammar and a symbol sequence, using the smallest dtype that fits the symbols."""
    is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_used[ids] = True
    terminals = is_used.nonzero()[0].astype(ids.dtype)
    symbols = (is_used.cumsum() - 1).astype(np.uint32).take(ids)
    rules = [np.zeros((0, 2), np.uint32)]
    lengths = np.ones(len(terminals), np.uint32)

    threshold, active_positions = len(symbols), None
    while len(symbols) > min_uses:
        base, n_symbols = len(lengths), len(symbols)
        if active_positions is None:
            active_positions = _frequent_slot_positions(
                symbols, base, threshold, min_uses
            )
        pairs = _encode_pairs(
            symbols.take(active_positions), symbols[1:].take(active_positions), base
        )
        frequent, counts = _frequent_pairs(pairs, active_positions, min_uses)
        if not len(frequent):
            break
        threshold = _next_count_threshold(threshold, counts, min_uses)
        eligible = (counts >= threshold).nonzero()[0]
        selected_pairs = frequent[eligible[counts[eligible].argsort(kind="stable")]]

        candidates, ranks = _find_candidates(pairs, selected_pairs)
        exact_matches = (
            selected_pairs.take(ranks) == pairs.take(candidates)
        ).nonzero()[0]
        candidates = active_positions.take(candidates)
        positions, ranks = _disjoint_occurrences(
            candidates.take(exact_matches), ranks.take(exact_matches)
        )
        meets_min_uses = np.bincount(ranks, minlength=len(selected_pairs)) >= min_uses
        replace_mask = meets_min_uses.take(ranks)
        positions = positions[replace_mask]
        symbols[positions] = (base - 1 + meets_min_uses.cumsum()).take(
            ranks[replace_mask]
        )
        keep_mask = np.ones(n_symbols, bool)
        keep_mask[positions + 1] = False
        # Boolean indexing is faster than compress() only when the mask drops few elements.
        symbols = (
            symbols[keep_mask]
            if 32 * len(positions) < n_symbols
            else symbols.compress(keep_mask)
        )
        active_positions = (
            _active_pair_positions(candidates, positions, keep_mask)
            if threshold == min_uses
            else None
        )
        rules.append(
            np.column_stack(np.divmod(selected_pairs[meets_min_uses], base)).astype(
                np.uint32
            )
        )
        lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32))
    symbol_type = np.min_scalar_type(len(lengths))
    return Grammar(
        terminals, np.concatenate(rules).astype(symbol_type), lengths
    ), symbols.astype(symbol_type)


def _encode_pairs(left: np.ndarray, right: np.ndarray, base: int) -> np.ndarray:
    """Encode each pair of symbols as a single integer. All symbols must be less than `base`."""
    pairs = np.multiply(left, base, dtype=np.uint32 if base < 1 << 16 else np.uint64)
    pairs += right
    return pairs


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    return pairs.astype(np.uint32, copy=False) * _GOLDEN_RATIO >> 32 - _SLOT_BITS


def _next_count_threshold(wanted: int, counts: np.ndarray, min_uses: int) -> int:
    """Compute this round's count threshold from its pair counts and the previous threshold, `wanted`."""
    return max(min_uses, int(min(wanted, counts.max(initial=0)) * _BAND_RATIO))


def _frequent_slot_positions(
    symbols: np.ndarray, base: int, wanted: int, min_uses: int
) -> np.ndarray:
    """Return positions of pairs whose hash slot count, an upper bound on their own, may meet the next threshold."""
    pairs = _encode_pairs(symbols[:-1], symbols[1:], base)
    slots = _hash_slots(pairs).astype(np.intp)
    slot_counts = np.zeros(1 << _SLOT_BITS, np.uint32)
    np.add.at(slot_counts, slots, np.uint32(1))
    # A threshold computed from a single slot's pairs is a lower bound on the true threshold.
    positions = (slots == slot_counts.argmax()).nonzero()[0]
    min_count = _next_count_threshold(
        wanted, _frequent_pairs(pairs.take(positions), positions, min_uses)[1], min_uses
    )
    return (slot_counts >= min_count).take(slots).nonzero()[0]


def _active_pair_positions(
    candidates: np.ndarray, replaced: np.ndarray, keep_mask: np.ndarray
) -> np.ndarray:
    """Return the positions, after compaction, of the remaining candidate pairs and of pairs with a new symbol."""
    remaining = candidates.compress(
        keep_mask.take(candidates) & keep_mask[1:].take(candidates)
    )
    inserted = replaced - np.arange(len(replaced))
    is_active = np.zeros(len(keep_mask) - len(replaced), bool)
    is_active[remaining - replaced.searchsorted(remaining)] = is_active[inserted] = (
        is_active[inserted - 1]
    ) = True
    return is_active[:-1].nonzero()[0]


def _frequent_pairs(
    pairs: np.ndarray, places: np.ndarray, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs with at least `min_uses` non-overlapping occurrences at these positions, and their counts."""
    ordered = np.delete(
        pairs,
        _alternate_run_positions((pairs[1:] == pairs[:-1]) & (np.diff(places) == 1))
        + 1,
    )
    ordered.sort()
    shifted = ordered[min_uses - 1 :]
    is_frequent = shifted == ordered[: len(shifted)]
    is_edge = np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])
    starts = (is_frequent & is_edge[: len(shifted)]).nonzero()[0]
    ends = (is_frequent & is_edge[min_uses:]).nonzero()[0]
    return ordered[starts], ends - starts + min_uses


def _find_candidates(
    pairs: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that share a hash slot with a selected pair, and that selected pair's rank.

    The hash table has no chaining: a selected pair overwritten by a collision is still returned as a candidate,
    but its replacement is deferred to the next round.
    """
    table = np.zeros(1 << _SLOT_BITS, np.min_scalar_type(len(selected_pairs)))
    table[_hash_slots(selected_pairs)] = np.arange(1, len(selected_pairs) + 1)
    entries = table.take(_hash_slots(pairs))
    candidates = (entries > 0).nonzero()[0]
    return candidates, entries.take(candidates) - 1


def _disjoint_occurrences(
    places: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select non-overlapping pair occurrences, preferring higher ranks. Return their positions and ranks."""
    # In a chain of overlapping pairs with monotonic ranks, or a run of one symbol, drop only every other pair.
    # Keeping only the highest-ranked pair would make a long chain take one round per pair.
    overlaps = np.diff(places) == 1
    next_is_higher = ranks[1:] > ranks[:-1]
    keep_mask = np.ones(len(places), bool)
    keep_mask[_alternate_run_positions(overlaps & ~next_is_higher) + 1] = False
    keep_mask[::-1][
        _alternate_run_positions((overlaps & next_is_higher)[::-1]) + 1
    ] = False
    selected = keep_mask.nonzero()[0]
    return places.take(selected), ranks.take(selected)


def _alternate_run_positions(mask: np.ndarray) -> np.ndarray:
    """Return every other position in each run of True values, starting with the first."""
    positions = mask.nonzero()[0].astype(np.int32)
    run_starts = np.maximum.accumulate(
        positions * (np.diff(positions, prepend=np.int32(-2)) > 1)
    )
    return positions.compress((positions - run_starts) & 1 == 0)
