"""Block-max WAND (Ding and Suel, 2011) on one shard of an inverted index.

A document is scored only if both its list-level and block-level upper bounds reach the threshold,
which is the k-th best score so far. The checks are vectorized with NumPy over all documents in
the shard instead of advancing cursors. Pivots are scored in descending order of their upper
bound, so that the threshold rises early.
"""

import numpy as np

from tastemesh.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

BLOCK_DOCS = 16
# A block's maximum applies to all its documents, so the bound is tight only if many of them are in the list.
LONG_LIST_SHARE = 0.25


class Shard:
    """Concatenated posting lists, each sorted by document, with an impact score per posting.

    A *long* list, which covers a large fraction of the documents, stores a maximum per document block.
    In shorter lists, each posting is its own block, so the block maximum is its impact.
    Each contribution is rounded to an integer, so scores do not depend on summation order.
    """

    def __init__(
        self,
        n_docs: int,
        list_lengths: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self._n_docs = n_docs
        self._lengths = list_lengths
        self._starts = lengths_to_offsets(list_lengths)
        self._docs, self._impacts = docs, impacts
        self.n_scored = 0

        n_blocks = n_docs // BLOCK_DOCS + 1
        self._is_long = list_lengths >= LONG_LIST_SHARE * n_docs
        self._long_number = np.cumsum(self._is_long) - 1
        postings = concat_ranges(
            self._starts[:-1][self._is_long], list_lengths[self._is_long]
        )
        list_indices = offsets_to_parent_indices(
            lengths_to_offsets(list_lengths[self._is_long])
        ).astype(np.int64)
        self._block_max = np.zeros((self._is_long.sum(), n_blocks))
        np.maximum.at(
            self._block_max.reshape(-1),
            list_indices * n_blocks + docs[postings] // BLOCK_DOCS,
            impacts[postings],
        )
        self._list_max = self._block_max.max(axis=1)
        # Append a sentinel key so that binary search results are always in bounds.
        self._long_keys = np.append(
            list_indices * n_docs + docs[postings], np.iinfo(np.int64).max
        )
        self._long_impacts = np.append(impacts[postings], 0)

    def search(
        self, list_indices: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents that reach or tie the top k, and their scores. `top_scores` is the current top k, ascending."""
        is_long = self._is_long[list_indices]
        short_lists = list_indices[~is_long]
        long_lists = self._long_number[list_indices[is_long]]
        long_weights = weights[is_long]
        postings = concat_ranges(self._starts[short_lists], self._lengths[short_lists])
        contributions = np.rint(
            np.repeat(weights[~is_long], self._lengths[short_lists])
            * self._impacts[postings]
        )
        partial_scores = np.bincount(self._docs[postings], contributions, self._n_docs)

        pivots = np.flatnonzero(
            partial_scores
            >= top_scores[0] - np.rint(long_weights * self._list_max[long_lists]).sum()
        )
        if not len(pivots):
            return pivots, np.empty(0)
        block_bounds = np.rint(long_weights[:, None] * self._block_max[long_lists]).sum(
            axis=0
        )
        upper_bounds = partial_scores[pivots] + block_bounds[pivots // BLOCK_DOCS]
        candidates = np.flatnonzero(upper_bounds >= top_scores[0])
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        pivots = pivots[candidates]
        upper_bounds = upper_bounds[candidates]

        scores, k = np.empty(0), len(top_scores)
        while len(scores) < len(pivots) and upper_bounds[len(scores)] >= top_scores[0]:
            batch = slice(len(scores), 3 * len(scores) + 2 * k)
            docs = pivots[batch][upper_bounds[batch] >= top_scores[0]]
            batch_scores = partial_scores[docs] + self._long_scores(
                long_lists, long_weights, docs
            )
            scores = np.append(scores, batch_scores)
            top_scores = np.sort(np.append(top_scores, batch_scores))[-k:]
        self.n_scored += len(scores)
        hits = np.flatnonzero(scores >= top_scores[0])
        return pivots[hits], scores[hits]

    def _long_scores(
        self, long_lists: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Look up each document in each long list and sum the weighted impacts of the matching postings."""
        lookup_keys = long_lists[:, None] * self._n_docs + docs
        positions = np.searchsorted(self._long_keys, lookup_keys)
        return np.rint(
            weights[:, None]
            * self._long_impacts[positions]
            * (self._long_keys[positions] == lookup_keys)
        ).sum(axis=0)
