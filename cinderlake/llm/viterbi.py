"""Viterbi segmentation of a character stream into vocabulary pieces.

A unigram vocabulary scores each piece by its log-probability. A byte-pair encoding (BPE) vocabulary ranks
merges instead, and a segmentation matches the BPE output if and only if every pair of adjacent pieces,
encoded in isolation, yields those same two pieces. BPE transitions therefore score 0 for such pairs and
-inf for all others, and the same search finds the only valid path.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from math import inf

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 1_500_000


class Memo(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Streaming Viterbi search. Each out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self.max_length = max(map(len, scores))
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end]: piece[:end]
            for piece in scores
            for end in range(len(piece) + 1)
        }
        score_transition = self._merge_step if by_merges else self._unigram_step
        self._steps = Memo(lambda piece: Memo(partial(score_transition, piece)))
        self._windows = Memo(self._read_window)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as soon as they are final, buffering only the boundaries since the last yielded piece.

        A future piece can only start at one of the last ``max_length`` boundaries. Every ``max_length``
        characters, the paths to those boundaries are backtracked to the point where they converge.
        """
        windows = self._windows
        window = ""
        scores = [0.0]
        pieces = [""]
        next_flush = 2 * self.max_length
        for character in characters:
            window, candidates = windows[window + character]
            best_score, best_piece = -inf, character
            for piece, offset, transitions in candidates:
                if (score := scores[offset] + transitions[pieces[offset]]) > best_score:
                    best_score, best_piece = score, piece
                    if not score:
                        break
            scores.append(best_score)
            pieces.append(best_piece)
            if len(pieces) > next_flush:
                convergence_point = self._meeting_point(pieces)
                yield from _backtrack(pieces, convergence_point)
                del scores[:convergence_point], pieces[:convergence_point]
                next_flush = len(pieces) + self.max_length
        yield from _backtrack(pieces, len(pieces) - 1)

    def limit_memory(self) -> None:
        """Clear the window and transition caches if they exceed the size limit."""
        if (
            8 * len(self._windows) + sum(map(len, self._steps.values()))
            > _MAX_CACHE_SIZE
        ):
            self._windows.clear()
            self._steps.clear()

    def _meeting_point(self, pieces: list[str]) -> int:
        boundaries = set(range(len(pieces) - self.max_length, len(pieces)))
        while len(boundaries) > 1:
            boundaries.remove(last := max(boundaries))
            boundaries.add(last - len(pieces[last]))
        return boundaries.pop()

    def _read_window(self, text: str) -> tuple[str, tuple]:
        """Return the longest suffix of ``text`` that is a piece prefix, and the pieces that end ``text``, longest first."""
        suffixes = [
            self._prefixes[text[start:]]
            for start in range(len(text) + 1)
            if text[start:] in self._prefixes
        ]
        pieces = [
            suffix for suffix in suffixes if len(suffix) > 1 and suffix in self._scores
        ] + [text[-1]]
        return suffixes[0], tuple(
            (piece, -len(piece), self._steps[piece]) for piece in pieces
        )

    def _unigram_step(self, piece: str, previous: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, piece: str, previous: str) -> float:
        parts = list(previous + piece)
        get_rank = self._scores.get
        ranks = [get_rank(left + right, -inf) for left, right in pairwise(parts)]
        while (best_rank := max(ranks, default=-inf)) > -inf:
            merge_index = ranks.index(best_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in (merge_index - 1, merge_index):
                if 0 <= i < len(ranks):
                    ranks[i] = get_rank(parts[i] + parts[i + 1], -inf)
        return 0.0 if parts == ([previous, piece] if previous else [piece]) else -inf


def _backtrack(pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(piece := pieces[boundary])
        boundary -= len(piece)
    return path[::-1]
