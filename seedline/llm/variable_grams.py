"""Variable-length grams (VGRAM; Li, Wang and Yang, 2007) for batches of words. Runs on executors.

Each word is padded with a boundary marker at both ends. One gram starts at each position: the
shortest that the dictionary does not list as frequent. Common substrings therefore get long, more
selective grams, and rare substrings get short grams, which fewer edits overlap. A gram depends only
on its own characters, so an edit affects only the grams that cover it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedline.llm.words import HASH_MULTIPLIER

MIN_GRAM_SIZE = 2
MAX_GRAM_SIZE = 8
BITMAP_WORDS = 2
# Maximum number of evenly spaced positions indexed per word. Searches use only those positions.
_INDEXED_POSITIONS = 32
_MARK, _BEYOND = -1, -2


def group_by_word_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by ``word`` length and yield the rows with marker-padded code points."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            code_points = np.frombuffer(
                "".join(rows["word"].to_pylist()).encode("utf-32-le"), "<i4"
            )
            char_matrix = code_points.reshape(len(rows), length).astype(np.int64)
            yield rows, np.pad(char_matrix, ((0, 0), (1, 1)), constant_values=_MARK)


def gram_size_limit(padded_length: int) -> int:
    """Return the maximum gram size. Two grams must fit in a word, so no edit affects them all."""
    return min(MAX_GRAM_SIZE, padded_length // 2)


def gram_hashes(padded_words: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Yield the gram hashes at every position, for each gram size from 1 to ``max_size``."""
    extended = np.pad(padded_words, ((0, 0), (0, max_size)), constant_values=_BEYOND)
    hashes = np.ones_like(padded_words)
    for offset in range(max_size):
        hashes = _mix_hashes(
            hashes, extended[:, offset : offset + padded_words.shape[1]]
        )
        yield hashes


@dataclass(frozen=True)
class GramDictionary:
    """Sorted hashes of the frequent grams and their occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def frequencies(self, grams: np.ndarray) -> np.ndarray:
        """Look up the count of each gram, returning 0 for grams pruned as rare."""
        if not len(self.hashes):
            return np.zeros_like(grams)
        indices = np.searchsorted(self.hashes, grams) % len(self.hashes)
        return np.where(self.hashes[indices] == grams, self.counts[indices], 0)


class Grams:
    """Grams of equal-length words, for matching against words ``length_diff`` characters shorter."""

    def __init__(
        self, padded_words: np.ndarray, dictionary: GramDictionary, length_diff: int = 0
    ):
        width = padded_words.shape[1]
        self._surplus = length_diff
        self._partner_width = width - length_diff
        self._limit = gram_size_limit(self._partner_width)
        self._hashes, self._sizes, self._counts = (
            np.zeros_like(padded_words) for _ in range(3)
        )
        extend_mask = np.ones(padded_words.shape, bool)
        prefix_hashes = []
        for size, hashes in enumerate(gram_hashes(padded_words, self._limit), 1):
            self._hashes[extend_mask], self._sizes[extend_mask] = (
                hashes[extend_mask],
                size,
            )
            prefix_hashes.append(hashes[:, 0])
            if size >= MIN_GRAM_SIZE:
                self._counts[extend_mask] = dictionary.frequencies(hashes[extend_mask])
                extend_mask &= self._counts > 0
        # Prefixes count as grams too, as if the word had extra leading padding. The same holds for
        # suffixes, so the first and last characters carry as much weight as those in the middle.
        self._openings = np.stack(prefix_hashes, axis=1)[:, 1:-1]
        self._ends = np.arange(width) + self._sizes
        self._places = np.arange(
            0, self._partner_width, -(-self._partner_width // _INDEXED_POSITIONS)
        )

    def affected(self) -> np.ndarray:
        """Return the maximum number of grams that a single edit can affect in each word."""
        width = self._sizes.shape[1]
        coverage = np.zeros_like(self._sizes)
        for offset in range(self._limit):
            coverage[:, offset:] += self._sizes[:, : width - offset] > offset
        for size in range(2, self._limit):
            coverage[:, :size] += 1
        return coverage.max(axis=1)

    def bitmaps(self) -> list[np.ndarray]:
        """Return each word's bitmap signature, with one hashed bit per gram."""
        bits = (np.hstack([self._openings, self._hashes]) >> 32) % (64 * BITMAP_WORDS)
        masks = (
            np.where(bits // 64 == part, 1 << bits % 64, 0)
            for part in range(BITMAP_WORDS)
        )
        return [np.bitwise_or.reduce(mask, axis=1) for mask in masks]

    def own_lists(self) -> pa.ListArray:
        """Return the posting list keys under which each word is indexed."""
        in_bounds = self._ends[:, self._places] <= self._partner_width
        return _to_list_array(self._keys(0)[in_bounds], in_bounds.sum(axis=1))

    def lists_to_read(self) -> pa.ListArray:
        """Return each word's probe keys: its rarest pair of grams that no edit can affect together.

        An edit after the first gram leaves it in position. Any other edit precedes the second.
        """
        positions = self._places
        n_positions = len(self._places)
        sentinel_cost = np.iinfo(np.int64).max // (4 * n_positions)
        shifted = positions + self._surplus
        in_bounds = self._ends[:, shifted] <= self._ends.shape[1]
        costs = np.where(
            in_bounds, self._counts[:, shifted], sentinel_cost
        ) * n_positions + np.arange(n_positions)
        costs = np.pad(
            costs, ((0, 0), (0, 1)), constant_values=sentinel_cost * n_positions
        )
        suffix_min = np.minimum.accumulate(costs[:, ::-1], axis=1)[:, ::-1]
        next_disjoint = np.searchsorted(shifted, self._ends[:, positions])
        second_costs = np.take_along_axis(suffix_min, next_disjoint, axis=1)
        rows = np.arange(len(second_costs))
        first = (self._counts[:, positions] + second_costs // n_positions).argmin(
            axis=1
        )
        second = second_costs[rows, first] % n_positions
        keys = self._keys(0)[rows, first], self._keys(self._surplus)[rows, second]
        return _to_list_array(np.stack(keys, axis=1).ravel(), np.full(len(rows), 2))

    def _keys(self, shift: int) -> np.ndarray:
        """Build posting list keys by hashing the gram, its position and the word length."""
        grams = self._hashes[:, self._places + shift]
        return _mix_hashes(_mix_hashes(grams, self._places), self._partner_width)


def _mix_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return ((hashes ^ (hashes >> 29)) + values) * HASH_MULTIPLIER


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
