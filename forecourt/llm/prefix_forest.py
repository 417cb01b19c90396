"""LSH Forest index over a block of vectors, for nearest-neighbour search by cosine similarity (Bawa et al., 2005).

Each tree hashes a vector to one bit per random hyperplane. Hashes are stored in a sorted array, so those with a common
prefix form a contiguous range. A search starts at the query's longest matching prefix and ascends all trees
synchronously. It stops once any vector as similar as the current k-th result would have been found with high
probability.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)

HASH_BITS = 32


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for a top-``k`` search that misses each true neighbour with a probability of about ``miss_rate``.

    If ``skip_own`` is set, vectors with the same id as the query are excluded.
    """

    k: int = 5
    miss_rate: float = 0.05
    skip_own: bool = True
    trees: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.trees) < 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "k and trees must be at least 1, and miss_rate between 0 and 1."
            )

    def covered_at(self, depth: int) -> float:
        """Return the minimum cosine at which a ``depth``-bit prefix match in any tree satisfies ``miss_rate``."""
        if not depth:
            return -math.inf
        bit_collision_prob = (1 - self.miss_rate ** (1 / self.trees)) ** (1 / depth)
        return math.cos(math.pi * (1 - bit_collision_prob))


class SearchResult(NamedTuple):
    """A query's neighbours (nearest first), the number of vectors scored, and the lowest cosine the search covered."""

    ids: np.ndarray
    cosines: np.ndarray
    n_scored: int
    covered: float


class PrefixForest:
    """LSH index of finite, non-zero vectors of equal dimension.

    All trees share one sorted array, with the tree index in the high bits of each hash.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, search: SearchConfig):
        self._ids = ids
        self._search = search
        self._vectors, self._norms = _rescale_with_norms(vectors)
        self._planes = np.random.default_rng(search.seed).standard_normal(
            (search.trees, vectors.shape[1], HASH_BITS)
        )
        hashes = self._hash(self._vectors).T
        order = hashes.argsort(axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def find(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        budget: float = math.inf,
    ) -> list[SearchResult]:
        """Find each query's neighbours, stopping early at its minimum score or after scoring ``budget`` vectors."""
        queries, norms = _rescale_with_norms(queries)
        return [
            self._ascend(*query, budget)
            for query in zip(ids, queries, norms, self._hash(queries), min_scores)
        ]

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        norm: float,
        hashes: np.ndarray,
        min_score: float,
        budget: float,
    ) -> SearchResult:
        visited = (self._ids == query_id) & self._search.skip_own
        ids = self._ids[:0]
        cosines = np.empty(0)
        n_scored = 0
        starts = stops = self._strings.searchsorted(hashes)
        for depth in range(self._longest_match(hashes, starts), -1, -1):
            suffix_mask = (1 << HASH_BITS - depth) - 1
            lows, highs = self._strings.searchsorted(
                [hashes & ~suffix_mask, (hashes | suffix_mask) + 1]
            )
            is_candidate = np.full(len(visited), depth == 0)
            if depth:
                is_candidate[
                    self._rows[
                        _concat_ranges(np.append(lows, stops), np.append(starts, highs))
                    ]
                ] = True
            new_rows = np.flatnonzero(is_candidate & ~visited)
            visited[new_rows], starts, stops, n_scored = (
                True,
                lows,
                highs,
                n_scored + len(new_rows),
            )

            scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), query
            ) / (self._norms[new_rows] * norm)
            ids, cosines = _select_top_k(
                np.append(ids, self._ids[new_rows]),
                np.append(cosines, scores),
                self._search.k,
            )
            if len(ids) == self._search.k:
                min_score = max(min_score, cosines[-1])
            if self._search.covered_at(depth) <= min_score or n_scored >= budget:
                return SearchResult(
                    ids, cosines, n_scored, self._search.covered_at(depth)
                )

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        signatures = (
            np.packbits(vectors @ planes > 0, axis=1).view(">u4")
            for planes in self._planes
        )
        return np.hstack(
            [
                tree << HASH_BITS | signature.astype(np.int64)
                for tree, signature in enumerate(signatures)
            ]
        )

    def _longest_match(self, hashes: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the length of the longest prefix match in any tree, which is always next to an insertion point."""
        adjacent_hashes = self._strings.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return max(0, HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length())


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling preserves cosines and prevents overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sizes = stops - starts
    return np.repeat(stops - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def _select_top_k(
    ids: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k distinct ids and their cosines, highest cosine first, breaking ties by smaller id."""
    n_candidates = k
    while True:
        cutoff = (
            np.partition(cosines, -n_candidates)[-n_candidates]
            if n_candidates < len(ids)
            else -np.inf
        )
        candidates = np.flatnonzero(cosines >= cutoff)
        candidates = candidates[np.lexsort((ids[candidates], -cosines[candidates]))]
        top_k = candidates[
            np.sort(np.unique(ids[candidates], return_index=True)[1])[:k]
        ]
        if len(top_k) == k or n_candidates >= len(ids):
            return ids[top_k], cosines[top_k]
        n_candidates *= 4
