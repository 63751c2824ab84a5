"""Longest common subsequence (LCS) of two lists of lines, computed in linear space."""

from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

_STRIPE = 8192


def find_lcs_positions(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the ascending positions in ``left`` of one LCS of ``left`` and ``right``."""
    shared = set(left).intersection(right)
    positions = [position for position, line in enumerate(left) if line in shared]
    aligned = _align(
        [left[p] for p in positions], [line for line in right if line in shared]
    )
    return [positions[index] for index in aligned]


def _align(left: list[Hashable], right: list[Hashable]) -> list[int]:
    """Apply Hirschberg's algorithm: halve ``left`` and find the optimal split of ``right``."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    middle = len(left) // 2
    forward = _lcs_lengths_by_prefix(left[:middle], right)
    backward = _lcs_lengths_by_prefix(left[middle:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    suffix_positions = [
        middle + index for index in _align(left[middle:], right[split:])
    ]
    return _align(left[:middle], right[:split]) + suffix_positions


def _lcs_lengths_by_prefix(left: list[Hashable], right: list[Hashable]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``.

    Each row of the DP table is an integer bit vector with a zero wherever the length increases
    (Crochemore et al., 2001). Columns are processed in stripes, propagating carries between them.
    """
    increments = [False]
    carries = bytearray(len(left))
    for start in range(0, len(right), _STRIPE):
        stripe = right[start : start + _STRIPE]
        masks: dict[Hashable, int] = defaultdict(int)
        for bit, line in enumerate(stripe):
            masks[line] |= 1 << bit
        row = all_ones = (1 << len(stripe)) - 1
        for index, line in enumerate(left):
            matched = row & masks.get(line, 0)
            total = row + matched + carries[index]
            carries[index] = total >> len(stripe)
            row = (total | (row - matched)) & all_ones
        increments += [bit == "0" for bit in reversed(f"{row:0{len(stripe)}b}")]
    return np.cumsum(increments)
