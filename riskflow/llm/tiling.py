"""Greedy string tiling of two sequences of term hashes."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from riskflow.llm.words import HASH_BASE


class Tile(NamedTuple):
    """A contiguous run of terms shared by an item and a text, with zero-based start positions."""

    item_start: int
    text_start: int
    length: int


class _TilingSequence:
    """A term sequence with a mask of marked terms and prefix sums for Karp-Rabin hashing."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.marked = np.zeros(len(terms), bool)
        powers = np.cumprod(np.full(len(terms), HASH_BASE))
        self._sums = np.cumulative_sum(terms * powers, include_initial=True)
        inverse = np.uint64(pow(int(HASH_BASE), -1, 2**64))
        self._inverse_powers = np.cumprod(np.full(len(terms), inverse))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked windows of the given length."""
        marked_counts = np.cumulative_sum(self.marked, include_initial=True)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        window_sums = self._sums[starts + length] - self._sums[starts]
        return starts, window_sums * self._inverse_powers[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Checking the endpoints is enough: earlier tiles are at least this long, so any overlapping
        tile covers one of them.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    item_terms: np.ndarray, text_terms: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest unmarked match until none has at least ``min_length`` terms.

    Ties are broken by earliest position in the item, then in the text. Matches are never
    enumerated pairwise, so memory stays linear even if both sequences are one repeated term.
    """
    item = _TilingSequence(item_terms)
    text = _TilingSequence(text_terms)
    tiles: list[Tile] = []
    max_length = min(len(item_terms), len(text_terms))
    while length := _find_longest_match_length(item, text, min_length, max_length):
        tiles += _mark_matches(item, text, length)
        max_length = min(length - 1, int(np.count_nonzero(~item.marked)))
    return tiles


def _find_longest_match_length(
    item: _TilingSequence, text: _TilingSequence, low: int, high: int
) -> int:
    """Binary search ``[low, high]`` for the longest unmarked match length; return 0 if none."""
    longest, length = 0, high
    while low <= high:
        if np.isin(item.free_windows(length)[1], text.free_windows(length)[1]).any():
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def _mark_matches(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> list[Tile]:
    item_starts, item_hashes = item.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    is_shared = np.isin(text_hashes, item_hashes)
    text_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        text_starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        while text_starts_by_hash[window_hash] and item.is_free(start, length):
            text_start = text_starts_by_hash[window_hash].popleft()
            item_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                item.terms[item_span], text.terms[text_span]
            ):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
