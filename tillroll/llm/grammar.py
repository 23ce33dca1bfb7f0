"""Re-Pair grammar compression (Larsson and Moffat, 1999) of token ids. Each shard is compressed in a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.support.arrays import (
    run_start_mask,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    sort_with_positions,
)

# Fibonacci hashing: an odd multiplier near 2**32 divided by the golden ratio mixes 32-bit integers without collisions.
_HASH_MULTIPLIER = 0x9E3779B1

_MERGED = -1


class Grammar(NamedTuple):
    """A grammar-compressed sequence. Terminal symbols (the token ids) come first, then one nonterminal per rule.

    Each rule expands to its symbols in ``lefts`` and ``rights``. A fully expanded symbol has ``lengths[symbol]`` ids.
    """

    sequence: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray

    def expand_all(self) -> np.ndarray:
        """Decompress all ids, expanding each symbol once and copying the result to every occurrence."""
        expansions = self._replace(sequence=np.arange(len(self.lengths))).expand()
        return flatten(
            to_binary_array(expansions, lengths_to_offsets(self.lengths)).take(
                self.sequence
            ),
            np.int32,
        )[0]

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``. Symbols outside the range are skipped without being expanded."""
        num_terminals = len(self.lengths) - len(self.lefts)
        offsets = lengths_to_offsets(self.lengths[self.sequence])
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        ids = np.empty(max(0, stop - start), np.int32)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols):
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (
                    positions + self.lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            terminal_idx = np.flatnonzero(symbols < num_terminals)
            nonterminal_idx = np.flatnonzero(symbols >= num_terminals)
            ids[positions.take(terminal_idx)] = symbols.take(terminal_idx)
            rules = symbols.take(nonterminal_idx) - num_terminals
            positions = positions.take(nonterminal_idx)
            lefts = self.lefts.take(rules)
            symbols = np.concatenate([lefts, self.rights.take(rules)])
            positions = np.concatenate(
                [positions, positions + self.lengths.take(lefts)]
            )
        return ids


def compress(ids: np.ndarray, min_count: int) -> Grammar:
    """Replace adjacent pairs with new symbols until every pair occurs fewer than ``min_count`` times.

    To reduce the number of passes, each pass replaces every frequent pair that outranks both overlapping pairs.
    An infrequent pair stays infrequent until one of its symbols changes, so it is not recounted until then.
    """
    sequence, size = ids.astype(np.int32), len(ids)
    lengths = np.ones(sequence.max(initial=-1) + 1, np.int32)
    lefts = rights = np.empty(0, np.int32)
    # Each symbol is stored at the position of its first id, so the next symbol is at position + length.
    prev_positions = np.arange(-1, size, dtype=np.int32)
    positions = np.arange(size - 1)
    next_positions = np.arange(1, size)
    pair_keys = sequence[:-1].astype(np.int64)
    next_symbols = sequence[1:]
    while len(positions):
        pair_keys *= len(lengths)
        pair_keys += next_symbols
        frequent_pairs, ranks = _rank_frequent_keys(pair_keys, min_count)
        selected = _select_non_overlapping_pairs(
            ranks, overlaps=next_positions[:-1] == positions[1:]
        )

        # Defer pairs that lost most occurrences to overlaps until the next pass, as they may no longer justify a rule.
        selected_ranks = ranks[selected].astype(np.intp)
        needs_rule = (
            2 * np.bincount(selected_ranks, minlength=len(frequent_pairs) + 1)
            >= min_count
        )
        has_rule = needs_rule[selected_ranks]
        selected = selected[has_rule]
        new_symbols = (len(lengths) - 1 + np.cumsum(needs_rule))[
            selected_ranks[has_rule]
        ]
        left, right = (
            side.astype(np.int32)
            for side in np.divmod(frequent_pairs[needs_rule[1:]], len(lengths))
        )
        lefts = np.append(lefts, left)
        rights = np.append(rights, right)
        lengths = np.append(lengths, lengths[left] + lengths[right])

        replaced = positions[selected]
        removed = next_positions[selected]
        sequence[replaced], sequence[removed] = new_symbols, _MERGED
        prev_positions[replaced + lengths[new_symbols]] = replaced
        needs_recount = np.zeros(size, bool)
        needs_recount[positions] = ranks > 0
        needs_recount[removed], needs_recount[prev_positions[replaced]] = False, True
        positions = np.flatnonzero(needs_recount[: prev_positions[size]])
        pair_keys = sequence[positions].astype(np.int64)
        next_positions = positions + lengths[pair_keys]
        next_symbols = sequence[next_positions]
    return Grammar(sequence.compress(sequence != _MERGED), lefts, rights, lengths)


def _rank_frequent_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent keys by ascending count, and each input key's 1-based rank among them (0 if infrequent)."""
    sorted_keys, positions = sort_with_positions(keys)
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    counts = np.diff(starts, append=len(keys))
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[
        np.argsort(counts[frequent] << 32 | frequent * _HASH_MULTIPLIER & 0xFFFFFFFF)
    ]
    rank_by_key = np.zeros(len(starts), np.int32)
    ranks = np.empty(len(keys), np.min_scalar_type(len(frequent)))
    rank_by_key[frequent] = np.arange(1, len(frequent) + 1)
    ranks[positions] = np.repeat(rank_by_key.astype(ranks.dtype), counts)
    return sorted_keys[starts[frequent]], ranks


def _select_non_overlapping_pairs(
    ranks: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Return the indices of frequent pairs that no overlapping pair outranks.

    In a run of identical symbols, every other pair is selected.
    """
    is_selected = ranks > 0
    in_run = np.flatnonzero(overlaps & is_selected[1:] & (ranks[1:] == ranks[:-1])) + 1
    is_selected[1:] &= ~overlaps | (ranks[1:] >= ranks[:-1])
    is_selected[:-1] &= ~overlaps | (ranks[:-1] >= ranks[1:])
    run_starts = np.maximum.accumulate(
        np.where(np.diff(in_run, prepend=-1) > 1, in_run - 1, 0)
    )
    is_selected[in_run[(in_run - run_starts) % 2 == 1]] = False
    return np.flatnonzero(is_selected)
