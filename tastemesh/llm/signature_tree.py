"""Set similarity self-join over the token sets of one tile, using a signature tree.

Every token shared by at least two sets in the tile gets a dedicated bit, so bitmaps never
saturate from hash collisions. The number of bits common to two nodes is an upper bound on the
overlap of any two sets below them, and is the exact overlap for two leaves.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FANOUT = 4
MAX_BATCH_WORDS = 2**20


class Level(NamedTuple):
    """The nodes of one tree level. The children of node `i` start at index `FANOUT * i` in the level below.

    tokens: bitwise OR of the token bitmaps of the sets in the subtree.
    marks: bitwise AND of their marks. Two sets that share a mark are compared in another tile.
    min_size, max_size: the range of their sizes.
    """

    tokens: np.ndarray
    marks: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.tokens), FANOUT)
        reducers = (np.bitwise_or, np.bitwise_and, np.minimum, np.maximum)
        return Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of node pairs that share no mark and whose Jaccard upper bound reaches `percent`."""
        n_common = np.bitwise_count(self.tokens[a] & self.tokens[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            n_common, np.minimum(self.max_size[a], self.max_size[b])
        )
        min_union = self.min_size[a] + self.min_size[b] - max_overlap
        return (100 * max_overlap >= percent * min_union) & ~(
            self.marks[a] & self.marks[b]
        ).any(axis=1)


def build_shared_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitmap of 64-bit words per set, with a bit for each value that also occurs in another set."""
    rows = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, value_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = rows[is_shared[value_ids]]
    bits = (np.cumsum(is_shared) - 1)[value_ids[is_shared[value_ids]]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        rows * bitmaps.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def find_similar_pairs(
    sets: Sequence[np.ndarray], marks: Sequence[np.ndarray], percent: int
) -> np.ndarray:
    """Return the (2, n) index pairs of non-empty sets with at least `percent` Jaccard similarity and no shared mark."""
    sizes = np.array([len(values) for values in sets])
    leaves = Level(
        build_shared_bitmaps(sets), build_shared_bitmaps(marks), sizes, sizes
    )
    candidates = np.flatnonzero(
        100 * np.bitwise_count(leaves.tokens).sum(axis=1, dtype=np.int64)
        >= percent * sizes
    )
    matches = [np.empty((2, 0), np.int64)]
    if len(candidates) > 1:
        # Sort by marks, minimum token and size to cluster similar sets and tighten the node bounds.
        min_tokens = [sets[row].min() for row in candidates]
        order = candidates[
            np.lexsort((sizes[candidates], min_tokens, *leaves.marks[candidates].T))
        ]
        levels = [Level(*(field[order] for field in leaves))]
        while len(levels[-1].tokens) > 1:
            levels.append(levels[-1].parents())
        matches += [
            order[pairs]
            for pairs in _descend(levels[:-1], np.zeros((2, 1), np.int64), percent)
        ]
    return np.concatenate(matches, axis=1)


def _descend(
    levels: Sequence[Level], parent_pairs: np.ndarray, percent: int
) -> Iterator[np.ndarray]:
    """Yield the matching leaf pairs under `parent_pairs`, traversing depth-first in batches of bounded size."""
    *lower_levels, level = levels
    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    batch_size = (
        MAX_BATCH_WORDS // (FANOUT**2 * (level.tokens.shape[1] + level.marks.shape[1]))
        + 1
    )
    for start in range(0, parent_pairs.shape[1], batch_size):
        a, b = pairs = (
            FANOUT * parent_pairs[:, start : start + batch_size, None] + child_offsets
        ).reshape(2, -1)
        pairs = pairs[:, (a <= b if lower_levels else a < b) & (b < len(level.tokens))]
        pairs = pairs[:, level.may_link(*pairs, percent)]
        if lower_levels:
            yield from _descend(lower_levels, pairs, percent)
        else:
            yield pairs
