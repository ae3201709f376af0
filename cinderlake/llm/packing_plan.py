"""Bin-packing plans computed from a histogram of piece lengths.

A pattern lists the piece lengths in one sequence and is repeated as often as the counts allow. Each pattern
exhausts or nearly exhausts a length, so plan size depends on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that cover all pieces, with each pattern summing to at most ``capacity``.

    Each pattern starts with the longest remaining piece, and ``SumIndex`` looks up one to three pieces that
    fill the free space exactly. Pieces with no exact fit are packed last using best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    index = SumIndex(counts, capacity)
    patterns = []
    residuals = {}
    for max_length in sorted(counts, reverse=True):
        while remaining := int(index.counts[max_length]):
            if pattern := index.full_pattern(max_length):
                patterns.append((pattern, index.consume(pattern)))
            else:
                residuals[max_length] = remaining
                index.consume((max_length,))
    return patterns + best_fit(residuals, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing, batching pieces of equal length and sequences with the same pattern."""
    get_free_space = itemgetter(0)
    groups = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern, num_sequences = groups.pop(
                bisect_left(groups, length, key=get_free_space)
            )
            repeats = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // repeats)
            insort(
                groups,
                (
                    free_space - repeats * length,
                    pattern + (length,) * repeats,
                    num_filled,
                ),
                key=get_free_space,
            )
            if num_filled < num_sequences:
                insort(
                    groups,
                    (free_space, pattern, num_sequences - num_filled),
                    key=get_free_space,
                )
            remaining -= num_filled * repeats
    return [(pattern, num_sequences) for _, pattern, num_sequences in groups if pattern]


class SumIndex:
    """Index of remaining piece counts and the number of ways to form each sum from one, two or three lengths.

    The tables are arrays indexed directly by sum, and are updated whenever a length is exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.array(
            [counts.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            for num_terms in (1, 2, 3):
                self._ways[num_terms, length:] += self._ways[num_terms - 1, :-length]

    def full_pattern(self, max_length: int) -> Pattern | None:
        """Return an available exact-fit pattern that starts with ``max_length``, or None if none is found.

        While the free space is too large for any three pieces, the longest remaining pieces are added first.
        """
        lengths = np.flatnonzero(self.counts[: max_length + 1])[::-1].tolist()
        piece_lengths = (
            length for length in lengths for _ in range(self.counts[length])
        )
        prefix, free_space = (), self.capacity
        for length in piece_lengths:
            prefix = (*prefix, length)
            free_space = free_space - length
            for num_terms in range(4):
                for complement in self._complements(free_space, num_terms, length):
                    if self._uses(prefix + complement):
                        return prefix + complement
            if free_space <= 2 * length:
                break
        return None

    def consume(self, pattern: Pattern) -> int:
        """Remove the pieces for as many sequences of ``pattern`` as the counts allow, and return that number."""
        num_sequences = self._uses(pattern)
        for length, repeats in Counter(pattern).items():
            self.counts[length] -= num_sequences * repeats
            if not self.counts[length]:
                for num_terms in (3, 2, 1):
                    self._ways[num_terms, length:] -= self._ways[
                        num_terms - 1, :-length
                    ]
        return num_sequences

    def _uses(self, pattern: Pattern) -> int:
        return min(
            int(self.counts[length]) // repeats
            for length, repeats in Counter(pattern).items()
        )

    def _complements(
        self, free_space: int, num_terms: int, max_length: int
    ) -> Iterator[Pattern]:
        """Yield tuples of ``num_terms`` lengths summing to ``free_space``, most balanced first to conserve short pieces."""
        if not self._ways[num_terms, free_space]:
            return
        if not num_terms:
            yield ()
            return
        candidates = np.arange(
            -(-free_space // num_terms), min(free_space, max_length) + 1
        )
        for first in candidates[
            (self.counts[candidates] > 0)
            & (self._ways[num_terms - 1, free_space - candidates] > 0)
        ].tolist():
            for rest in self._complements(free_space - first, num_terms - 1, first):
                yield first, *rest
