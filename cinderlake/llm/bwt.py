"""The Burrows-Wheeler transform (BWT) of a collection of short strings, built column by column.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets", 2012). Each iteration extends every string's current suffix by one
symbol to the left and merges the new suffixes into the arrays in a sequential pass. Suffixes are never
compared directly.
"""

from typing import NamedTuple

import numpy as np

# Start-of-string sentinel. This byte never occurs in valid UTF-8.
START = 0xFF


class SuffixIndex(NamedTuple):
    """The start offset, preceding byte and longest common prefix (LCP) length with the previous suffix,
    for each non-empty suffix in sorted order. Equal suffixes keep the order of their source strings.
    """

    suffixes: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


def build_suffix_index(data: np.ndarray, offsets: np.ndarray) -> SuffixIndex:
    """Build the suffix index of non-empty strings given as a flat byte buffer and offsets."""
    num_strings = len(offsets) - 1
    lengths = np.diff(offsets)
    preceding = np.roll(data, 1)
    preceding[offsets[:-1]] = START

    # Start with only the empty suffixes. ``positions`` tracks each string's longest suffix so far.
    suffixes = offsets[1:].astype(np.int32)
    positions = np.arange(num_strings)
    bwt, lcp = data[suffixes - 1], np.zeros(
        num_strings, np.min_scalar_type(lengths.max(initial=0))
    )
    while len(positions):
        # A stable sort of the BWT gives the order of the suffixes extended by one symbol.
        sort_order = np.argsort(bwt, kind="stable")
        is_longest = np.zeros(len(bwt), bool)
        is_longest[positions] = True
        ranks = np.flatnonzero(is_longest[sort_order])
        new_suffixes = suffixes[sort_order[ranks]] - 1
        successor_ranks = ranks[ranks + 1 < len(bwt) - num_strings + len(ranks)] + 1
        new_lcp, successor_lcp = (
            _compute_lcp(bwt, lcp, sort_order, indices)
            for indices in (ranks, successor_ranks)
        )

        positions = num_strings + ranks
        is_old = np.ones(len(bwt) + len(positions), bool)
        is_old[positions] = False
        suffixes = _merge_arrays(suffixes, is_old, positions, new_suffixes)
        bwt = _merge_arrays(bwt, is_old, positions, preceding[new_suffixes])
        lcp = _merge_arrays(lcp, is_old, positions, new_lcp)
        lcp[num_strings + successor_ranks] = successor_lcp
        positions = positions[bwt[positions] != START]
    return SuffixIndex(suffixes[num_strings:], bwt[num_strings:], lcp[num_strings:])


def _compute_lcp(
    bwt: np.ndarray, lcp: np.ndarray, sort_order: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the LCP length between each extended suffix at ``ranks`` and its predecessor.

    If both were extended by the same symbol, this is one plus the minimum LCP between the original suffixes.
    """
    previous = sort_order[ranks - 1]
    current = sort_order[ranks]
    matches = np.flatnonzero((bwt[previous] == bwt[current]) & (ranks > 0))[::-1]
    prefix_lengths = np.zeros(len(ranks), lcp.dtype)
    # Descending order lets reduceat skip the gaps between consecutive ranges.
    bounds = np.column_stack([previous[matches], current[matches]]).ravel() + 1
    prefix_lengths[matches] = (
        np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds)[::2] + 1
    )
    return prefix_lengths


def _merge_arrays(
    old: np.ndarray, is_old: np.ndarray, positions: np.ndarray, new: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(is_old), old.dtype)
    merged[is_old], merged[positions] = old, new
    return merged
