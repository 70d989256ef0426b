"""Approximate matching of items against word sequences by edit distance, within a single task.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence. Each
step emits the current word, then advances or stays according to a random bit derived from the step and
the word. Two walks misaligned by an edit tend to realign, so a small edit distance maps to a small Hamming
distance. Sampling bits from the embeddings therefore gives a locality-sensitive hash (LSH) for edit distance.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import concat_ranges

_SAMPLED_STEPS = 2
_CALIBRATION_TRIALS = 300
_MAX_WALKS = 4096
_WALK_BATCH_SIZE = 1 << 16


class RandomWalks:
    """Independent random walks for sequences of a fixed length, each with its own bit-sampling masks."""

    def __init__(self, length: int, num_walks: int) -> None:
        rng = np.random.default_rng([length, num_walks])
        num_steps = 2 * length
        self.coins = rng.integers(
            0, 2**64, (num_steps, num_walks), np.uint64
        ) | np.uint64(1)
        self.sampled = np.zeros((num_steps, num_walks), np.uint64)
        for sampled_steps in rng.integers(0, num_steps, (_SAMPLED_STEPS, num_walks)):
            self.sampled[sampled_steps, np.arange(num_walks)] = rng.integers(
                0, 2**64, num_walks, np.uint64
            )

    def signatures(self, sequences: np.ndarray) -> np.ndarray:
        """Return an LSH signature for each row of word hashes and each walk, by hashing the embedding's sampled bits."""
        words = sequences.ravel()
        length = sequences.shape[1]
        row_starts = np.arange(len(sequences), dtype=np.int64)[:, None] * length
        positions = np.repeat(row_starts, self.coins.shape[1], axis=1)
        last_positions = row_starts + length - 1
        signatures = np.zeros(positions.shape, np.uint64)
        for multipliers, masks in zip(self.coins, self.sampled):
            current_words = words.take(positions)
            signatures += (current_words & masks) * multipliers
            positions += (current_words * multipliers).view(np.int64) < 0
            np.minimum(positions, last_positions, out=positions)
        return signatures


def estimate_num_walks(length: int, edits: int, target_recall: float) -> int:
    """Estimate by simulation how many walks reach ``target_recall`` on copies with ``edits`` random edits."""
    rng = np.random.default_rng(length)
    originals = rng.integers(0, 2**64, (_CALIBRATION_TRIALS, length + edits), np.uint64)
    copies = originals
    positions = np.arange(length + edits)
    for _ in range(edits):
        # A shift of -1 is an insertion, 0 a substitution and 1 a deletion.
        edit_pos = rng.integers(0, length, (len(copies), 1))
        shift = rng.integers(-1, 2, (len(copies), 1))
        copies = np.take_along_axis(
            copies,
            np.clip(positions + shift * (positions >= edit_pos), 0, positions[-1]),
            axis=1,
        )
        copies = np.where(
            (positions == edit_pos) & (shift < 1),
            rng.integers(0, 2**64, edit_pos.shape, np.uint64),
            copies,
        )
    num_walks = 8
    while num_walks <= _MAX_WALKS:
        walks = RandomWalks(length, num_walks)
        collisions = walks.signatures(originals[:, :length]) == walks.signatures(
            copies[:, :length]
        )
        if collisions.any(axis=1).mean() >= target_recall:
            return num_walks
        num_walks *= 2
    raise ValueError(
        f"A recall of {target_recall} is out of reach for {edits} edits in {length} words"
    )


def least_edits(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``item`` and any span of ``text``, using Myers's bit-vector algorithm."""
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    top_bit = len(item) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(item)
    min_distance = len(item)
    for word in text:
        eq = match_masks.get(word, 0) | v_neg
        diag_zero = ((eq & v_pos) + v_pos) ^ v_pos | eq
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


class _CandidateMatch(NamedTuple):
    """A text index, a span of that text's words, and the signature table rows of the items that may occur in it."""

    text: int
    stretch: np.ndarray
    rows: np.ndarray


class _SignatureTable:
    """LSH table for items of the same length, one per row. Rows are bucketed by their signatures from all walks."""

    def __init__(self, items: np.ndarray, num_walks: int) -> None:
        self.items = items
        self.walks = RandomWalks(items.shape[1], num_walks)
        signatures = self.walks.signatures(items).ravel()
        order = np.argsort(signatures)
        self.rows = order // num_walks
        self.signatures, self.firsts, self.sizes = np.unique(
            signatures[order], return_index=True, return_counts=True
        )

    def buckets_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and bucket index of every signature collision, ordered by window."""
        query_signatures = self.walks.signatures(windows)
        bucket_indices = self.signatures.searchsorted(query_signatures)
        is_match = self.signatures.take(bucket_indices, mode="clip") == query_signatures
        return np.nonzero(is_match)[0], bucket_indices[is_match]

    def rows_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the distinct rows in the given buckets."""
        buckets = np.unique(buckets)
        return np.unique(
            self.rows[concat_ranges(self.firsts[buckets], self.sizes[buckets])]
        )


class ItemIndex:
    """LSH index over the items, with one table per item length. Items are arrays of word hashes.

    ``plans`` maps each length to its maximum edit distance and number of walks. Embedding is expensive, so
    windows first pass through a bigram count filter. An edit destroys at most two of an item's word bigrams,
    so a matching window must contain at least the remaining number of bigrams from items of that length.
    The filter has no false negatives.
    """

    def __init__(
        self, items: Sequence[np.ndarray], plans: Mapping[int, tuple[int, int]]
    ) -> None:
        self.items, self.plans = items, plans
        self.bits = min(23, sum(map(len, items)).bit_length() + 4)
        self.lengths_of_pair = np.zeros(1 << self.bits, np.uint64)
        self.members = defaultdict(list)
        self.pairs_needed = {}
        self.tables = {}
        for item_idx, item in enumerate(items):
            length = len(item)
            max_lost_bigrams = 2 * plans[len(item)][0]
            slots = self._pair_slots(item)
            # Repeated-word bigrams would let any spam that repeats a word pass the filter. Most items can omit them.
            informative_slots = slots[item[1:] != item[:-1]]
            if (
                2 * (len(informative_slots) - max_lost_bigrams)
                > len(slots) - max_lost_bigrams
            ):
                slots = informative_slots
            self.lengths_of_pair[slots] |= np.uint64(1 << length % 64)
            self.pairs_needed[length] = min(
                self.pairs_needed.get(length, length), len(slots) - max_lost_bigrams
            )
            self.members[length].append(item_idx)

    def matches(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) per verified match. ``bounds`` delimits the texts in ``words``."""
        length_masks = self.lengths_of_pair.take(self._pair_slots(words))
        hit_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[hit_positions]
        for length in self.members:
            starts = self._possible_starts(
                hit_positions[
                    (length_masks & np.uint64(1 << length % 64)).astype(bool)
                ],
                length,
            )
            if len(starts):
                yield from self._verified(
                    self._collisions(words, bounds, starts, length), length
                )

    def _verified(
        self, candidates: Iterable[_CandidateMatch], length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Return the minimum edit distance per text and item, for the pairs within the edit limit.

        Items generated from the same template all collide with a text that quotes any one of them. Each word
        missing from the text costs an edit, so this lower bound prunes most of them before alignment.
        """
        max_edits = self.plans[length][0]
        item_matrix = self._table(length).items
        min_edits = {}
        for text_idx, span, rows in candidates:
            num_missing = np.isin(item_matrix[rows], span, invert=True).sum(axis=1)
            for row in rows[num_missing <= max_edits].tolist():
                if current_min := min_edits.get((text_idx, row), length):
                    min_edits[text_idx, row] = min(
                        current_min,
                        least_edits(item_matrix[row].tolist(), span.tolist()),
                    )
        return (
            (text_idx, self.members[length][row], edits)
            for (text_idx, row), edits in min_edits.items()
            if edits <= max_edits
        )

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (
            (words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def _possible_starts(self, hit_positions: np.ndarray, length: int) -> np.ndarray:
        """Return the start offsets of the windows that contain enough of the bigram hits at ``hit_positions``."""
        min_hits = self.pairs_needed[length]
        max_offset = length + self.plans[length][0] - 2
        earliest = hit_positions[min_hits - 1 :] - max_offset
        is_dense = earliest <= hit_positions[: len(earliest)]
        earliest, latest = earliest[is_dense], hit_positions[: len(earliest)][is_dense]
        earliest = np.maximum(earliest, np.concatenate([[0], latest + 1])[:-1])
        return concat_ranges(earliest, latest + 1 - earliest)

    def _collisions(
        self, words: np.ndarray, bounds: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[_CandidateMatch]:
        """Yield candidate matches for the items whose signature equals a window's in any walk.

        Each text is split into segments of ``length`` words. Windows that start in the same segment are looked
        up together, so a large bucket is read only once for all of them.
        """
        table = self._table(length)
        num_walks = self.plans[length][1]
        windows = sliding_window_view(np.pad(words, (0, length)), length)
        for batch in np.array_split(
            starts, len(starts) * num_walks // _WALK_BATCH_SIZE + 1
        ):
            hits, buckets = table.buckets_of(windows[batch])
            text_indices = bounds.searchsorted(batch[hits], "right") - 1
            segment_starts, first_hits = np.unique(
                batch[hits] - (batch[hits] - bounds[text_indices]) % length,
                return_index=True,
            )
            for start, text_idx, hit_buckets in zip(
                segment_starts.tolist(),
                text_indices[first_hits].tolist(),
                np.split(buckets, first_hits[1:]),
            ):
                span = words[
                    max(bounds[text_idx], start - length) : min(
                        bounds[text_idx + 1], start + 3 * length
                    )
                ]
                yield _CandidateMatch(text_idx, span, table.rows_in(hit_buckets))

    def _table(self, length: int) -> _SignatureTable:
        if length not in self.tables:
            item_matrix = np.stack(
                [self.items[item_idx] for item_idx in self.members[length]]
            )
            self.tables[length] = _SignatureTable(item_matrix, self.plans[length][1])
        return self.tables[length]
