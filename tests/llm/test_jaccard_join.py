"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tastemesh.llm.signature_tree import Level, find_similar_pairs
from tests.llm.support import (
    edge_case_rows,
    reference_components,
    create_test_df,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples, session_with_limits


def generate_corpus() -> list[tuple]:
    """Generate variants above and below the threshold, a near-duplicate chain and cluster, and texts sharing a passage."""
    rng, texts = random.Random(1), []
    shared_passage = generate_text(rng, 60)
    words = generate_text(rng, 500).split()
    for size in (2, 3, 5, 12, 30, 80, 200, 400) * 3:
        original = generate_text(rng, size).split()
        texts += [
            " ".join(apply_random_edits(rng, original, n_edits, words))
            for n_edits in (0, 0, 1, 2, 4, 8)
        ]
    chain_words, cluster_words = (
        generate_text(rng, 150).split(),
        generate_text(rng, 120).split(),
    )
    texts += [
        " ".join(chain_words := apply_random_edits(rng, chain_words, 2, words))
        for _ in range(40)
    ]
    texts += [
        "\n".join(apply_random_edits(rng, cluster_words, 2, words)).upper()
        for _ in range(80)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(1, 20))} {shared_passage}"
        for _ in range(60)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def brute_force_join(
    rows: list[tuple], width: int, percent: int
) -> tuple[list[set], list[tuple], dict]:
    tokenized_docs = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    pairs = (
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    edges = [
        (i, j)
        for i, j, overlap in pairs
        if overlap
        and 100 * overlap
        >= percent * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
    ]
    return shingle_sets, edges, reference_components(range(len(rows)), edges)


@pytest.mark.parametrize(
    ("width", "percent", "block_texts"), [(3, 90, 1024), (5, 80, 8)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, block_texts
):
    rows = generate_corpus()
    shingle_sets, edges, components = brute_force_join(rows, width, percent)
    component_ids = [
        min({rows[member][0] for member in components[i]} - {None}, default=None)
        for i in range(len(rows))
    ]
    n_links = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    expected = sort_rows(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            component_ids,
            n_links,
        )
    )
    assert (
        collect_sorted_tuples(
            jaccard_components(create_test_df(spark, rows), width, percent, block_texts)
        )
        == expected
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = generate_corpus()
    components = {
        frozenset(members) for members in brute_force_join(rows, 5, 80)[2].values()
    }
    docs_df = create_test_df(session_with_limits(spark, broadcast_bytes=0), rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = (
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    )
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "node")) == sort_rows(
        (doc_id, "extra node") for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_test_df(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
)
def test_signature_tree_matches_brute_force(sets, percent):
    actual = find_similar_pairs(
        [np.array(list(elements)) for elements in sets],
        [np.empty(0, int)] * len(sets),
        percent,
    )
    pairs = combinations(enumerate(sets), 2)
    expected = [
        [i, j] for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert sorted(np.sort(actual.T).tolist()) == expected


def test_signature_tree_prunes_most_pairs():
    sets = [np.arange(50) + 100 * (i % 256) for i in range(512)]
    with patch.object(
        Level, "may_link", autospec=True, side_effect=Level.may_link
    ) as may_link_spy:
        assert find_similar_pairs(sets, [np.empty(0, int)] * 512, 90).shape == (2, 256)
    assert sum(len(call.args[1]) for call in may_link_spy.call_args_list) < 512**2 / 100
