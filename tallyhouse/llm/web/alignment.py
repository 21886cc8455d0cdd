"""Longest common subsequence (LCS) of two integer sequences, in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

import numpy as np


def lcs_indices(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence of ``left`` and ``right``.

    Values found on only one side are dropped and the common prefix and suffix are matched directly,
    which resolves most page pairs. The remainder is split recursively where an LCS crosses its midpoint.
    """
    common = set(left).intersection(right)
    if not common:
        return []
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )

    if len(left) <= 1 or not right:
        inner_indices = [0] if left and left[0] in right else []
    else:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        inner_indices = lcs_indices(left[:mid], right[:split])
        inner_indices += [mid + i for i in lcs_indices(left[mid:], right[split:])]
    return (
        indices[:prefix_len]
        + [indices[prefix_len + i] for i in inner_indices]
        + indices[len(indices) - suffix_len :]
    )


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_values == value)),
            out=lengths[1:],
        )
    return lengths
