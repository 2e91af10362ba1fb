"""Test tile arithmetic against nested-loop reference implementations."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.plans import cells
from tastemesh.plans.cells import EXPANDED, TERM, Tile

IDS = st.sampled_from([-(2**63), -3, 0, 1, 2, 7, 2**63 - 2, 2**63 - 1])
SPARSE_MATRICES = st.dictionaries(
    st.tuples(IDS, IDS), st.integers(-3, 3).map(float), min_size=1, max_size=40
)


def build_tile(left: dict, right: dict) -> Tile:
    common_fields = {"lane": 0, "hub": EXPANDED}
    postings = defaultdict(dict)
    for (join_key, col), value in right.items():
        postings[join_key][col] = value
    return Tile(
        pa.Table.from_pylist(
            [
                {"row": row, "via": join_key, "x": x, "role": TERM} | common_fields
                for (row, join_key), x in left.items()
            ]
        ),
        pa.Table.from_pylist(
            [
                {"via": join_key, "col": [*ys], "y": [*ys.values()]} | common_fields
                for join_key, ys in postings.items()
            ]
        ),
    )


@settings(deadline=None, database=None)
@given(
    SPARSE_MATRICES,
    SPARSE_MATRICES,
    st.sampled_from([1, 10, 1000]),
    st.sampled_from([1, 2, 9]),
)
def test_sums_and_ranks_match_nested_loops(left, right, batch_terms, k):
    sums = defaultdict(float)
    for (row, left_key), x in left.items():
        for (right_key, col), y in right.items():
            if left_key == right_key:
                sums[row, col] += x * y
    expected = []
    for row, score, col in sorted(
        (row, -score, col) for (row, col), score in sums.items() if row != col
    ):
        expected.append(
            (row, col, -score, 1 + sum(entry[0] == row for entry in expected))
        )

    actual = []
    with patch.object(cells, "BATCH_TERMS", batch_terms, k):
        for batch in build_tile(left, right).batches():
            scores = batch.terms.sum(batch.terms.left("x") * batch.terms.right("y"))
            indices, ranks = batch.best(
                np.where(batch.row == batch.col, np.nan, scores), k
            )
            actual += zip(
                batch.row[indices], batch.col[indices], scores[indices], ranks
            )
    assert actual == [entry for entry in expected if entry[-1] <= k]


@settings(deadline=None, database=None)
@given(st.integers(0, 1000), st.integers(1, 6), st.sampled_from([0.0, 0.5, 0.99]))
def test_top_k_of_long_rows_matches_full_sort(seed, k, nan_fraction):
    postings = {
        (join_key, col): 1.0
        for join_key, length in enumerate((700, 3, 101))
        for col in range(length)
    }
    (batch,) = build_tile({(row, row): 1.0 for row in range(3)}, postings).batches()
    rng = np.random.default_rng(seed)
    scores = np.where(
        rng.random(len(postings)) < nan_fraction,
        np.nan,
        rng.integers(-40, 40, len(postings)),
    )
    ranked_cells = sorted(
        np.flatnonzero(~np.isnan(scores)), key=lambda cell: -scores[cell]
    )
    expected = [
        [cell for cell in ranked_cells if batch.row[cell] == row][:k]
        for row in range(3)
    ]
    assert batch.best(scores, k)[0].tolist() == sum(expected, [])


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 5, 2**40, 2**62])))
def test_argsort_is_stable_even_for_keys_too_wide_to_pack(keys):
    assert cells._stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )
