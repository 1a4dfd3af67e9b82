"""A run-length compressed Burrows-Wheeler transform (BWT) with the suffix array sampled at run boundaries.

The index size is proportional to the number of runs, which stays small for highly repetitive text (Gagie, Navarro and
Prezza, 2020). It computes matching statistics for the indexed texts against themselves, and for query texts by
streaming them backwards through the BWT (Boucher et al., "PHONI", 2021).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cardlake.llm import arrays


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    bits = size.bit_length()
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    keys = symbols.astype(np.int64)
    depth = 1
    while len(rows):
        if int(keys.max()).bit_length() + bits < 64:
            packed = np.sort(keys << bits | suffixes[rows])
            keys = packed >> bits
            tied_suffixes = packed & (2**bits - 1)
        else:
            order = np.argsort(keys)
            keys = keys[order]
            tied_suffixes = suffixes[rows][order]
        suffixes[rows] = tied_suffixes
        group_starts = arrays.run_starts(keys)
        group_sizes = np.diff(group_starts, append=len(rows))
        ranks = np.repeat(rows[group_starts], group_sizes)
        rank[tied_suffixes] = ranks
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        rows = rows[still_tied]
        keys = ranks[still_tied] << bits | rank[tied_suffixes[still_tied] + depth]
        depth *= 2
    return suffixes


class _ConcatenatedTexts:
    """Concatenated texts with a terminator after each, for common prefix queries that stop at text boundaries."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.terminators = offsets[1:] + np.arange(len(offsets) - 1)
        self.room = np.repeat(self.terminators, np.diff(offsets) + 1) - np.arange(
            len(data) + len(self.terminators)
        )
        self._width = data.itemsize
        self._blocks = arrays.sliding_uint64_view(
            np.insert(data, offsets[1:], 0).view(np.uint8)
        )

    def common_lengths(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each position pair's common prefix length, capped at ``limits``. Compares eight bytes at a time."""
        limits = np.minimum(limits, self.room[right])
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        byte_offset = 0
        left = left * self._width
        right = right * self._width
        max_bytes = limits * self._width
        while len(active):
            diff = (
                self._blocks[left[active] + byte_offset]
                ^ self._blocks[right[active] + byte_offset]
            )
            lengths[active] = (
                byte_offset + np.bitwise_count(~diff & (diff - 1)).astype(np.int64) // 8
            )
            byte_offset += 8
            active = active[(diff == 0) & (max_bytes[active] > byte_offset)]
        return np.minimum(lengths // self._width, limits)


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT of multiple texts, with suffix array samples for each run's first and last row.

    A text is a sequence of unsigned integers of up to 32 bits, such as bytes or word ids. Positions refer to the
    concatenated texts, each followed by a unique terminator symbol.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        text = np.insert(
            data.astype(np.int64),
            offsets[1:],
            256**data.itemsize + np.arange(len(offsets) - 1),
        )
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        run_starts = arrays.run_starts(bwt)
        lengths = np.diff(run_starts, append=len(text))
        return cls(
            bwt[run_starts],
            lengths,
            suffixes[run_starts],
            suffixes[run_starts + lengths - 1],
        )

    @cached_property
    def _heads(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.lengths)

    @cached_property
    def _by_symbol(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run indices sorted by symbol and row, their search keys, and the cumulative row count before each."""
        runs = np.argsort(self.symbols, kind="stable")
        return (
            runs,
            self._key(self.symbols[runs], self._heads[runs]),
            arrays.lengths_to_offsets(self.lengths[runs]),
        )

    def _key(self, symbols: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
        return symbols.astype(np.int64) * (self._heads[-1] + 1) + rows

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol in the BWT before the corresponding row."""
        return self.step_back(symbols, rows) - self.step_back(
            symbols, np.zeros_like(rows)
        )

    def step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Apply the last-to-first (LF) mapping: return the row of each suffix after prepending the given symbol."""
        runs, keys, rows_before = self._by_symbol
        insert_idx = np.searchsorted(keys, self._key(symbols, rows))
        prev_run = runs[insert_idx - 1]
        overcount = np.where(
            (insert_idx > 0) & (self.symbols[prev_run] == symbols),
            self._heads[prev_run + 1] - rows,
            0,
        )
        return rows_before[insert_idx] - np.maximum(overcount, 0)

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each indexed position, the length of the longest substring from there that also occurs elsewhere.

        A suffix's longest match is adjacent to it in the suffix array. Within a run, that match is the previous
        position's match minus one symbol, so text is compared only at run boundaries and a running maximum fills in
        the rest.
        """
        text = _ConcatenatedTexts(data, offsets)
        above = self.last_samples[:-1]
        below = self.first_samples[1:]
        lcp = text.common_lengths(above, below, text.room[above])
        positions = np.arange(len(text.room))
        match_ends = np.zeros(len(positions), np.int64)
        match_ends[above] = above + lcp
        match_ends[below] = np.maximum(match_ends[below], below + lcp)
        return np.delete(
            np.maximum(np.maximum.accumulate(match_ends) - positions, 0),
            text.terminators,
        )

    def stream(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        patterns: np.ndarray,
        pattern_offsets: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        """Return the longest match length in the index for each position of ``patterns``, capped at ``max_length``.

        All patterns are processed backwards in lockstep, each tracking the row and text position of a longest match.
        If that match cannot be extended, the longest one that can is at a sampled boundary of the nearest run of the
        required symbol.
        """
        text, (runs, keys, _) = _ConcatenatedTexts(data, offsets), self._by_symbol
        longest_first = np.argsort(-np.diff(pattern_offsets), kind="stable")
        sizes = np.diff(pattern_offsets)[longest_first]
        ends = pattern_offsets[1:][longest_first]
        state = np.zeros((3, len(sizes)), np.int64) + np.array(
            [[0], [self.first_samples[0]], [0]]
        )
        statistics = np.zeros(len(patterns), np.int64)
        for step in range(1, sizes.max(initial=0) + 1):
            cursors = ends[: np.count_nonzero(sizes >= step)] - step
            symbols, (row, position, length) = (
                patterns[cursors],
                state[:, : len(cursors)],
            )
            next_idx = np.searchsorted(keys, self._key(symbols, row), "right")
            above = runs[next_idx - 1]
            below = runs[next_idx % len(runs)]
            misses = np.flatnonzero(
                (self.symbols[above] != symbols) | (row >= self._heads[above + 1])
            )
            if len(misses):
                nearest_runs = np.concatenate([above[misses], below[misses]])
                tiled_misses = np.tile(misses, 2)
                samples = np.concatenate(
                    [
                        self.last_samples[above[misses]],
                        self.first_samples[below[misses]],
                    ]
                )
                lcp = text.common_lengths(
                    position[tiled_misses], samples, length[tiled_misses]
                )
                lcp[self.symbols[nearest_runs] != symbols[tiled_misses]] = -1
                use_below = lcp[len(misses) :] > lcp[: len(misses)]
                best = np.arange(len(misses)) + len(misses) * use_below
                row[misses] = np.where(
                    use_below,
                    self._heads[nearest_runs[best]],
                    self._heads[nearest_runs[best] + 1] - 1,
                )
                position[misses], length[misses] = samples[best], lcp[best]
            # A symbol missing from the index resets the match length to 0, so any row is valid.
            in_index = length >= 0
            row[in_index] = self.step_back(symbols[in_index], row[in_index])
            position -= in_index
            statistics[cursors] = np.minimum(length + 1, max_length, out=length)
        return statistics
