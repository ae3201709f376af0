"""Word shingling, MinHash signatures, and an inverted-index similarity join over a bounded set of documents."""

from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from cinderlake.llm.arrays import from_buffers, mix64, lengths_to_offsets, concat_ranges

NUM_PERMUTATIONS = 128
_MULTIPLIERS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1
_SHINGLES_PER_STEP = 512
_PERMUTATIONS_PER_SKIP = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. ``miss_rate`` bounds the MinHash false negative rate for a pair at that threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-7

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates required for an exact set comparison."""
        threshold = self.percent / 100
        binomial_pmf = (
            comb(NUM_PERMUTATIONS, n)
            * threshold**n
            * (1 - threshold) ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)))


class Shingles:
    """Word shingles for a batch of texts.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        tokenized = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
        words = tokenized.flatten().dictionary_encode()
        word_counts = tokenized.value_lengths().to_numpy()
        padding = np.maximum(size - word_counts, 0)
        shingle_counts = np.where(
            pc.binary_length(trimmed).to_numpy() > 0,
            word_counts + padding - size + 1,
            0,
        )
        self._size = size
        self._vocabulary = words.dictionary
        self._words = np.insert(
            words.indices.to_numpy(),
            np.repeat(lengths_to_offsets(word_counts)[1:], padding),
            -1,
        )
        self._starts = concat_ranges(
            lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        self._cuts = lengths_to_offsets(shingle_counts)[1:-1]

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes that are stable across tasks."""
        words = self._vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*words, b""]), np.uint64
        )[self._words]
        hashes = np.uint64(0)
        for column in sliding_window_view(word_hashes, self._size).T:
            hashes = hashes * _MULTIPLIERS[0] + column
        return self._sets(mix64(hashes[self._starts]))

    def exact_sets(self) -> tuple[list[np.ndarray], int]:
        """Return each text's distinct shingles as collision-free ids, and the total number of distinct ids."""
        shingles = sliding_window_view(self._words, self._size)[self._starts].ravel()
        encoded = from_buffers(
            shingles, np.arange(len(self._starts) + 1) * self._size
        ).dictionary_encode()
        return self._sets(encoded.indices.to_numpy()), len(encoded.dictionary)

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        sorted_groups = map(np.sort, np.split(values, self._cuts))
        return [
            np.concatenate([group[:1], group[1:][group[1:] != group[:-1]]])
            for group in sorted_groups
        ]


def signature(hashes: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash signature, encoding each coordinate's index in the low bits of its value."""
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        permuted = np.multiply.outer(
            _MULTIPLIERS, hashes[start : start + _SHINGLES_PER_STEP]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.view(np.int64) * NUM_PERMUTATIONS + np.arange(NUM_PERMUTATIONS)


def find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a minimal set of edges (``a``, ``b``) between ``component`` values that connects all similar rows.

    Rows flagged ``posted`` are added to an inverted index on signature value. Rows flagged ``probing`` merge the
    posting lists for their prefix ``coordinates``. Rows already in the same component are not compared.
    """
    tile = tile.sort_by(
        [("posted", "descending"), ("doc_id", "ascending"), ("variant", "ascending")]
    )
    shingles = Shingles(tile["text"].combine_chunks(), similarity.shingle_words)
    signatures = np.stack(list(map(signature, shingles.hashed_sets())))
    shingle_sets, num_distinct_shingles = shingles.exact_sets()
    set_sizes = np.array(list(map(len, shingle_sets)))
    in_probe_set = np.zeros(num_distinct_shingles, bool)
    components = tile["component"].to_numpy().copy()
    prefixes = tile["coordinates"].to_numpy()
    edges = []
    inverted_index = {
        value: array("q")
        for row, prefix in enumerate(prefixes)
        for value in signatures[row, prefix].tolist()
    }

    def verify_candidates(row: int, candidates: np.ndarray) -> None:
        """Check exact Jaccard similarity and merge matches. Batches start small because a merge can prune the rest."""
        in_probe_set[shingle_sets[row]], batch_size = True, 1
        while len(candidates := candidates[components[candidates] != components[row]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                batch_size * 16,
            )
            is_shared = in_probe_set[
                np.concatenate([shingle_sets[candidate] for candidate in batch])
            ]
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(set_sizes[batch])[:-1], dtype=np.int64
            )
            matches = batch[
                100 * intersection_sizes
                >= similarity.percent
                * (set_sizes[row] + set_sizes[batch] - intersection_sizes)
            ]
            for component in sorted(set(components[matches].tolist())):
                edges.append((components[row], component))
                components[components == max(edges[-1])] = min(edges[-1])
        in_probe_set[shingle_sets[row]] = False

    row_metadata = zip(prefixes, tile["probing"].to_numpy(), tile["posted"].to_numpy())
    for row, (prefix, is_probe_side, is_build_side) in enumerate(row_metadata):
        posting_lists = [
            inverted_index[value] for value in signatures[row, prefix].tolist()
        ]
        if is_probe_side and any(posting_lists):
            collisions = np.bincount(
                np.frombuffer(b"".join(posting_lists), np.int64), minlength=len(tile)
            )
            collisions[components == components[row]] = 0
            verify_candidates(
                row,
                _skip_merge(
                    signatures, row, prefix, collisions, similarity.min_collisions
                ),
            )
        if is_build_side:
            for value in inverted_index.keys() & signatures[row].tolist():
                inverted_index[value].append(row)
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _skip_merge(
    signatures: np.ndarray,
    row: int,
    prefix: np.ndarray,
    prefix_collisions: np.ndarray,
    min_collisions: int,
) -> np.ndarray:
    """Return the candidate rows with at least ``min_collisions`` collisions, highest count first.

    Counts start from ``prefix_collisions``. Posting lists outside the prefix are long, so rather than scan
    them, the merge skips to the rows that can still reach the threshold (Li, Lu and Lu, "Efficient merging
    and filtering algorithms for approximate string searches", 2008).
    """
    candidates = np.flatnonzero(prefix_collisions)
    remaining = np.delete(np.arange(NUM_PERMUTATIONS), prefix)
    counts = prefix_collisions[candidates]
    while len(candidates):
        coordinates = remaining[:_PERMUTATIONS_PER_SKIP]
        remaining = remaining[_PERMUTATIONS_PER_SKIP:]
        counts += (
            signatures[candidates[:, None], coordinates] == signatures[row, coordinates]
        ).sum(axis=1)
        can_reach_threshold = counts + len(remaining) >= min_collisions
        candidates = candidates[can_reach_threshold]
        counts = counts[can_reach_threshold]
        if not len(remaining):
            break
    return candidates[np.argsort(-counts, kind="stable")]
