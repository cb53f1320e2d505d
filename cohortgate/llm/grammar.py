"""Re-Pair grammars of token ids (Larsson and Moffat, "Off-line dictionary-based compression")."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortgate.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

# Storing a rule takes two symbols and a length, so replacing rarer pairs would not save space.
MIN_PAIR_COUNT = 5


class Grammar(NamedTuple):
    """A grammar-compressed sequence of token ids.

    A symbol below ``len(terminals)`` represents the id ``terminals[symbol]``. Higher symbols are
    consecutively numbered nonterminals: ``rules`` holds the two child symbols of each, and
    ``lengths`` the number of ids it expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only rules that overlap the range."""
        n_terminals = len(self.terminals)
        symbol_lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        left, right = np.pad(
            self.rules.astype(np.int64), ((n_terminals, 0), (0, 0))
        ).T.copy()
        offsets = lengths_to_offsets(symbol_lengths.take(self.symbols))
        is_partial = start > 0 or stop < offsets[-1]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:last].astype(np.int64)
        offsets = offsets[first:last] - start
        decoded = np.empty(stop - start, np.int64)
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(decoded)) & (
                    offsets + symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
                decoded[offsets[offsets >= 0]] = symbols[offsets >= 0]
            else:
                decoded[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            symbols = symbols[nonterminal_indices]
            offsets = offsets[nonterminal_indices]
            left_symbols = left[symbols]
            symbols = np.concatenate([left_symbols, right[symbols]])
            offsets = np.concatenate([offsets, offsets + symbol_lengths[left_symbols]])
        return self.terminals[decoded]


def _sort_by_pair(
    symbols: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``positions`` by the symbol pair starting at each, as a ragged array."""
    pairs = symbols[positions].astype(np.int64) * n_symbols + symbols[1:][positions]
    position_bits = len(symbols).bit_length()
    if n_symbols**2 << position_bits >= 2**63:
        order = np.argsort(pairs)
        return positions[order], run_offsets(pairs[order])
    # Pack the position into the low bits, since sort is several times faster than argsort.
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    return pairs & (2**position_bits - 1), run_offsets(pairs >> position_bits)


def _non_overlapping_mask(
    positions: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the pair occurrences that do not overlap a more frequent pair.

    In a run such as ``aaaa``, every other occurrence is selected.
    """
    ranks = np.empty(len(counts), np.int32)
    # Break ties pseudo-randomly, or only one pair of a repeated passage would be replaced per pass.
    tiebreakers = np.arange(len(counts), dtype=np.uint32) * np.uint32(0x9E3779B1)
    ranks[np.argsort(counts << 32 | tiebreakers)] = np.arange(1, len(counts) + 1)
    padded = np.zeros(size + 2, np.int32)
    prev_rank = padded[:-2]
    rank = padded[1:-1]
    next_rank = padded[2:]
    rank[positions] = np.repeat(ranks, counts)
    is_selected = (rank > prev_rank) & (rank >= next_rank)
    repeats = np.flatnonzero((rank == prev_rank) & (rank > 0))
    runs = run_offsets(repeats - np.arange(len(repeats)))
    run_starts = repeats[runs[:-1]][offsets_to_row_indices(runs)] - 1
    is_selected[repeats] = ((repeats - run_starts) % 2 == 0) & (
        rank[repeats] >= next_rank[repeats]
    )
    return is_selected[positions]


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Replace frequent pairs with nonterminals until none can be replaced ``min_count`` times.

    Each pass replaces many pairs at once. Where occurrences overlap, the more frequent pair takes
    priority, as it would if pairs were replaced one at a time. A new pair is never more frequent
    than the previous pair at the same boundary, so symbols between two rare pairs are final and are
    pruned from later passes.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    rules = [np.empty((0, 2), np.int32)]
    symbol_lengths = np.ones(len(terminals), np.int64)
    positions = np.arange(len(ids) - 1)
    input_positions = np.arange(len(ids), dtype=np.int32)
    # The symbol starting at each input position, or -1 for positions inside a symbol.
    sequence = symbols.copy()
    while len(positions):
        positions, group_offsets = _sort_by_pair(
            symbols, positions, len(symbol_lengths)
        )
        counts = np.diff(group_offsets)
        positions = positions[np.repeat(counts >= min_count, counts)]
        counts = counts[counts >= min_count]
        is_selected = _non_overlapping_mask(positions, counts, len(symbols))
        selected_counts = np.add.reduceat(
            is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        replaced = positions[
            np.flatnonzero(
                is_selected & np.repeat(selected_counts >= min_count, counts)
            )
        ]
        selected_counts = selected_counts[selected_counts >= min_count]
        if not len(selected_counts):
            break
        rule_positions = replaced[lengths_to_offsets(selected_counts)[:-1]]
        rules.append(
            np.stack([symbols[rule_positions], symbols[rule_positions + 1]], axis=1)
        )
        symbols[replaced] = np.repeat(
            np.arange(len(selected_counts), dtype=np.int32) + len(symbol_lengths),
            selected_counts,
        )
        replaced = np.flatnonzero(symbols >= len(symbol_lengths))
        sequence[input_positions[replaced]], sequence[input_positions[replaced + 1]] = (
            symbols[replaced],
            -1,
        )
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[rules[-1]].sum(axis=1)]
        )
        # Whether each symbol starts a frequent pair, with one leading padding element.
        starts_pair = np.zeros(len(symbols) + 1, bool)
        starts_pair[1:][positions] = True
        starts_pair[1:][replaced] = starts_pair[2:][replaced]
        is_active = starts_pair[1:] | starts_pair[:-1]
        is_active[1:][replaced] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        input_positions = input_positions[active]
        positions = np.flatnonzero(starts_pair[1:][active])
    symbols = sequence[np.flatnonzero(sequence >= 0)]
    dtype = "<u2" if len(symbol_lengths) <= 2**16 else "<u4"
    lengths = symbol_lengths[len(terminals) :].astype("<u4")
    return Grammar(
        terminals, np.concatenate(rules).astype(dtype), lengths, symbols.astype(dtype)
    )
