"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics over one task's passages.

The BWT of repetitive text has few runs. The occurrences of a left-maximal repeat are preceded by
different symbols, so the repeat appears at a run boundary. Suffix array samples at the run boundaries
are therefore enough to find the longest repeat at every position.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1
_MAX_STEP_SIZE = 1024
_SYMBOL_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class RunLengthIndex:
    """The indexed ``text``, plus the symbol, length, and first and last suffix of each BWT run."""

    text: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, passages: Sequence[bytes]) -> "RunLengthIndex":
        """Index the concatenated passages, terminating each with a unique sentinel so no match can span two."""
        data = np.frombuffer(b"".join(passages), np.uint8).astype(np.int32)
        text = np.insert(
            data,
            np.cumsum([len(passage) for passage in passages]),
            256 + np.arange(len(passages)),
        )
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols")
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_bounds = np.flatnonzero(np.diff(bwt, prepend=-1, append=-1))
        return cls(
            text,
            bwt[run_bounds[:-1]],
            np.diff(run_bounds),
            suffix_array[run_bounds[:-1]],
            suffix_array[run_bounds[1:] - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        Symbols are compared only at the sampled suffixes. Other lengths are propagated left to right: a match
        shrinks by one at each position until a later sample's match extends further.
        """
        return self._streamed(self.last_suffixes[:-1], self.first_suffixes[1:])

    def preceding_matches(self) -> np.ndarray:
        """Return, for each position, the length of its longest common prefix with a lexicographically smaller suffix.

        Among all occurrences of a substring, exactly one has a value less than the substring's length.
        """
        return self._streamed(self.first_suffixes[1:])

    @cached_property
    def _shared_between_runs(self) -> np.ndarray:
        return _common_prefix_lengths(
            self.text, self.last_suffixes[:-1], self.first_suffixes[1:]
        )

    def _streamed(self, *sample_arrays: np.ndarray) -> np.ndarray:
        positions = np.arange(len(self.text))
        match_ends = positions.copy()
        for samples in sample_arrays:
            match_ends[samples] = np.maximum(
                match_ends[samples], samples + self._shared_between_runs
            )
        return np.maximum.accumulate(match_ends) - positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(text)
    position_bits = size.bit_length()
    symbol_bits = int(text.max()).bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]

    rank = np.empty(size, np.int32)
    suffixes = sorted_positions = np.arange(size)
    while len(suffixes):
        keys <<= position_bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & (1 << position_bits) - 1
        keys >>= position_bits
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ranks = np.maximum.accumulate(sorted_positions * is_group_start[:-1])
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        sorted_positions = sorted_positions.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_ranks.take(tied) << position_bits | rank.take(
            suffixes + prefix_length
        )
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of distinct suffixes, comparing in growing blocks."""
    padded = np.pad(text, (0, _MAX_STEP_SIZE))
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    step = 16
    while len(active_pairs):
        windows = sliding_window_view(padded, step)
        still_active = []
        for pairs in np.array_split(
            active_pairs, len(active_pairs) * step // _SYMBOL_BATCH_SIZE + 1
        ):
            mismatches = (
                windows[left[pairs] + lcp[pairs]] != windows[right[pairs] + lcp[pairs]]
            )
            first_mismatch = mismatches.argmax(axis=1)
            is_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[pairs] += np.where(is_equal, step, first_mismatch)
            still_active.append(pairs[is_equal])
        active_pairs = np.concatenate(still_active)
        step = min(4 * step, _MAX_STEP_SIZE)
    return lcp
