"""A suffix array over the word ids of one shard, with vectorised phrase search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbstone.llm.arrays import run_start_mask

# Sentinel symbol that matches nothing, not even itself. Every sequence must end with one.
BARRIER = -1

# Number of symbols compared per lookahead step, in total across all active query suffixes.
LOOKAHEAD = 1024


class Matches(NamedTuple):
    """Suffixes ranked in [``low``, ``high``) share exactly ``length`` symbols with a phrase."""

    phrase: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: int


class SuffixArray(NamedTuple):
    """``order`` holds the offsets of the sorted suffixes, except those starting with a sentinel."""

    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> SuffixArray:
        """Build by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
        n = len(symbols)
        order = np.flatnonzero(symbols != BARRIER)
        # Each sentinel has a unique rank below all other symbols, so ties never extend past one.
        rank = np.arange(n)
        rank[order] = n + symbols[order].astype(np.int64)
        tied, prefix_len = np.arange(len(order)), 1
        while len(tied):
            starts = order[tied]
            keys = rank[starts] << 32 | rank[starts + prefix_len]
            sort_indices = np.argsort(keys)
            order[tied] = starts = starts[sort_indices]
            run_starts = run_start_mask(keys[sort_indices])
            rank[starts] = n + np.maximum.accumulate(tied * run_starts)
            tied = tied[~(run_starts & np.append(run_starts[1:], True))]
            prefix_len = 2 * prefix_len
        return cls(symbols, order)

    def search(
        self, query: np.ndarray, min_lengths: np.ndarray, skip_tails: bool = False
    ) -> Iterator[Matches]:
        """Yield all matches of each ``query`` suffix that reach its length in ``min_lengths``.

        Binary search narrows each suffix's rank range one symbol at a time until it is empty.
        Entries that leave the range have reached their full match length.

        A duplicated passage of n symbols also matches at each of its suffixes, and extending them
        all takes n * n / 2 steps. With ``skip_tails``, a query suffix is pruned once all its
        matches are known to be suffixes of the previous one's matches.
        """
        phrases = np.flatnonzero(query != BARRIER)
        low = np.zeros_like(phrases)
        high = np.full_like(phrases, len(self.order))
        depth = 0
        while len(phrases):
            targets = query[phrases + depth]
            next_low = self._first_at_least(targets, depth, low, high)
            limit = np.where(targets == BARRIER, next_low, high)
            next_high = self._first_at_least(targets + 1, depth, next_low, limit)
            for start, stop in ((low, next_low), (next_high, high)):
                if (ended := (start < stop) & (depth >= min_lengths[phrases])).any():
                    yield Matches(phrases[ended], start[ended], stop[ended], depth)
            active = next_low < next_high
            if skip_tails:
                # Pruning earlier would leave the next suffix with no predecessor to compare with.
                can_prune = (np.diff(phrases) == 1) & (
                    depth >= min_lengths[phrases[1:]]
                )
                active[1:] &= ~(
                    can_prune & ((high - low)[1:] == (next_high - next_low)[:-1])
                )
            phrases = phrases[active]
            low = next_low[active]
            high = next_high[active]
            depth += 1 + self._shared_ahead(query, phrases, depth + 1, low, high)

    def _shared_ahead(
        self,
        query: np.ndarray,
        phrases: np.ndarray,
        depth: int,
        low: np.ndarray,
        high: np.ndarray,
    ) -> int:
        """Count the symbols to skip from ``depth`` because both ends of every range match them."""
        offsets = depth + np.arange(LOOKAHEAD // (len(phrases) + 1))
        targets = query.take(phrases[:, None] + offsets, mode="clip")
        is_match = targets != BARRIER
        for rank in (low, high - 1):
            is_match &= (
                self.symbols.take(self.order[rank, None] + offsets, mode="clip")
                == targets
            )
        return int(np.append(is_match.all(axis=0), False).argmin())

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low
