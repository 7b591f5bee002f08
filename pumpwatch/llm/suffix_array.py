"""Maximal repeats in one block of excerpts, from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pumpwatch.llm.batches import concat_ranges


class Repeats(NamedTuple):
    """Repeated substrings and their occurrences.

    ``length`` and ``n_members`` have one entry per repeat. ``excerpt`` and ``offset`` have one entry per
    occurrence, stored contiguously by repeat.
    """

    length: np.ndarray
    n_members: np.ndarray
    excerpt: np.ndarray
    offset: np.ndarray


def find_maximal_repeats(
    data: np.ndarray, lengths: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> Repeats:
    """Find repeated substrings of at least ``min_length`` bytes that cannot be extended without losing an occurrence.

    ``data`` holds concatenated excerpts of the given ``lengths``; repeats never cross excerpt boundaries. An excerpt
    flagged in ``has_duplicates`` represents several identical excerpts, so the whole excerpt counts as a repeat even
    if it occurs only once in ``data``.
    """
    n_suffixes = lengths - min_length + 1 + has_duplicates
    excerpt = np.repeat(np.arange(len(lengths)), n_suffixes)
    suffix_idx = concat_ranges(-has_duplicates.astype(np.int64), n_suffixes)
    is_synthetic = suffix_idx < 0
    offset = np.maximum(suffix_idx, 0)

    width = int(lengths.max())
    padded = np.zeros((len(lengths), 2 * width - min_length), np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    suffixes = sliding_window_view(padded, width, axis=1)[excerpt, offset]
    order, lcp = _build_enhanced_suffix_array(suffixes, lengths[excerpt] - offset)
    excerpt = excerpt[order]
    offset = offset[order]
    is_synthetic = is_synthetic[order]

    length, start, end = _lcp_intervals(np.where(lcp >= min_length, lcp, 0))
    # A suffix at the start of an excerpt has no preceding byte, so use a unique sentinel as its left context.
    prev_byte = np.where(
        offset > 0, padded[excerpt, offset - 1], -1 - np.arange(len(offset))
    )
    cum_changes = np.concatenate([[0], np.cumsum(prev_byte[1:] != prev_byte[:-1])])
    is_left_maximal = cum_changes[end - 1] > cum_changes[start]
    length = length[is_left_maximal]
    start = start[is_left_maximal]
    end = end[is_left_maximal]

    cum_occurrences = np.concatenate([[0], np.cumsum(~is_synthetic)])
    occurrences = concat_ranges(start, end - start)
    occurrences = occurrences[~is_synthetic[occurrences]]
    return Repeats(
        length,
        cum_occurrences[end] - cum_occurrences[start],
        excerpt[occurrences],
        offset[occurrences],
    )


def _build_enhanced_suffix_array(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of zero-padded suffixes.

    ``lcp[r]`` is the common prefix length of ranks r - 1 and r. The first and last entries are zero.
    """
    by_length = np.argsort(lengths, kind="stable")
    order = by_length[
        np.argsort(
            suffixes.view(f"S{suffixes.shape[1]}").ravel()[by_length], kind="stable"
        )
    ]
    suffixes = suffixes[order]
    lengths = lengths[order]
    is_mismatch = suffixes[1:] != suffixes[:-1]
    mismatch_idx = is_mismatch.argmax(axis=1)
    prefix_lengths = np.where(
        is_mismatch[np.arange(len(mismatch_idx)), mismatch_idx],
        mismatch_idx,
        suffixes.shape[1],
    )
    return order, np.pad(
        np.minimum(prefix_lengths, np.minimum(lengths[1:], lengths[:-1])), 1
    )


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Traverse the LCP interval tree bottom-up and return three rows: depths, start ranks and exclusive end ranks."""
    change_ranks = np.flatnonzero(np.diff(lcp)) + 1
    intervals, stack = [], [(0, 0)]
    for rank, depth in zip(change_ranks.tolist(), lcp[change_ranks].tolist()):
        start = rank - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            intervals += (length, start, rank)
        if depth > stack[-1][0]:
            stack.append((depth, start))
    return np.array(intervals, np.int64).reshape(-1, 3).T
