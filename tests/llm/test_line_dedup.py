"""Test line deduplication against full-matrix edit distances over all pairs."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import line_dedup, segments, sketches
from tastemesh.llm.edit_distance import (
    WORD_BAND_WIDTH,
    maybe_within_edits,
    within_edits,
)
from tastemesh.llm.line_dedup import dedup_lines
from tests.llm.support import (
    edge_case_rows,
    reference_components,
    create_test_df,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tests.support import recorded_plans, collect_sorted_tuples


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(a, b, limit):
    assert within_edits(a, b, limit) == (edit_distance(a, b) <= limit)


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=40), st.integers(0, 8), st.randoms())
def test_large_edit_limit_fallback_matches_full_matrix(a, n_edits, rng):
    b = "".join(apply_random_edits(rng, list(f"{a}b"), n_edits, list("abé")))
    distance = edit_distance(a, b)
    with patch("tastemesh.llm.edit_distance.DIAGONAL_LIMIT", -1):
        assert within_edits(a, b, distance) and not (
            distance and within_edits(a, b, distance - 1)
        )


def test_banded_edit_distance_handles_widely_spaced_edits():
    rng = random.Random(2)
    for _ in range(300):
        a = rng.choices("ab", k=70)
        a, b = "".join(a), "".join(apply_random_edits(rng, a, 6, ["a", "b", "字"]))
        distance = edit_distance(a, b)
        assert within_edits(a, b, distance) and not (
            distance and within_edits(a, b, distance - 1)
        )


def test_batch_prefilter_matches_full_matrix():
    rng, texts, cases = random.Random(4), [], []
    for _ in range(200):
        a = rng.choices("abc字", k=rng.choice([0, 1, 16, 40, 130]))
        b = apply_random_edits(rng, a, rng.randrange(40), list("abc字"))[
            rng.choice([0, 25]) :
        ] + ["z"] * rng.choice([0, 25, 54])
        texts += sorted(("".join(a), "".join(b)), key=len)
        distance = edit_distance(*texts[-2:])
        for limit in {0, max(distance - 1, 0), distance, WORD_BAND_WIDTH - 1}:
            cases.append(
                (
                    len(texts) - 2,
                    len(texts) - 1,
                    limit,
                    distance <= limit or limit >= WORD_BAND_WIDTH,
                )
            )
    *pairs, expected = np.array(cases).T
    assert maybe_within_edits(texts, *pairs).tolist() == expected.tolist()


def test_near_miss_cluster_avoids_pairwise_verification():
    # The lines and their edits are synthetic.
    rng = random.Random(5)
    alphabet = list("abcd")
    limit = segments.EditLimit(2, 5)
    original = rng.choices(alphabet, k=200)
    lines = sorted(
        ("".join(apply_random_edits(rng, original, 13, alphabet)) for _ in range(120)),
        key=len,
    )
    indices = range(len(lines))
    lengths = np.array([len(line) for line in lines])
    similar_pairs = [
        (a, b)
        for a, b in combinations(indices, 2)
        if within_edits(lines[a], lines[b], len(lines[a]) // 20)
    ]
    with patch.object(
        line_dedup, "within_edits", wraps=within_edits
    ) as within_edits_spy:
        roots = line_dedup._find_cluster_roots(
            lines, lengths, np.array(indices), np.array([set() for _ in indices]), limit
        )
    assert similar_pairs and reference_components(
        indices, enumerate(roots.tolist())
    ) == reference_components(indices, similar_pairs)
    assert within_edits_spy.call_count < 2 * len(lines)


@pytest.mark.parametrize(("max_edits", "block_texts"), [(2, 1024), (3, 4)])
def test_keeps_only_first_line_per_cluster(spark, max_edits, block_texts):
    rng, alphabet, lines = random.Random(3), list("abcé字🙂"), []
    for length in (3, 7, 8, 9, 10, 11, 12, 20, 21, 22, 40):
        original = rng.choices(alphabet, k=length)
        lines += [
            "".join(apply_random_edits(rng, original, rng.randrange(7), alphabet))
            for _ in range(20)
        ]
    lines += [
        "one long and common opening " + "".join(rng.choices(alphabet, k=6))
        for _ in range(40)
    ] + [" ", ""] * 3
    rng.shuffle(lines)
    candidate_pairs = combinations({line for line in lines if len(line) >= 8}, 2)
    similar_pairs = (
        (a, b)
        for a, b in candidate_pairs
        if abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits
    )
    clusters = reference_components(lines, similar_pairs)
    keep_mask = [
        not line.strip() or not clusters[line] & set(lines[:i])
        for i, line in enumerate(lines)
    ]

    starts = range(0, len(lines), 7)
    expected_lines = {
        start: [lines[i] for i in range(start, start + 7) if keep_mask[i]]
        for start in starts
    }
    docs_df = create_test_df(
        spark, [(start, "\n".join(lines[start : start + 7])) for start in starts]
    )
    result = dedup_lines(docs_df, max_edits, 8, block_texts).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert collect_sorted_tuples(result) == [
        (start, "\n".join(doc_lines), 7 - len(doc_lines))
        for start, doc_lines in expected_lines.items()
    ]


def test_long_line_with_one_replaced_word_is_duplicate(spark):
    # The lines and their edits are synthetic.
    text = generate_text(random.Random(6), 200)
    line = f"{text[:200]} yesterday {text[200:389]}"
    short_line = text[400:440]
    at_limit, over_limit_base = (
        "".join(marker if n % 20 == 7 else char for n, char in enumerate(line))
        for marker in "#%"
    )
    lines = [
        line,
        line.replace("yesterday", "now"),
        at_limit,
        f"%{over_limit_base[1:]}",
        short_line,
        f"###{short_line[3:]}",
    ]
    result = dedup_lines(create_test_df(spark, list(enumerate(lines)))).select(
        "doc_id", "n_removed_lines"
    )
    assert collect_sorted_tuples(result) == list(enumerate([0, 1, 1, 0, 0, 0]))


@pytest.mark.parametrize(
    ("percent", "shard_segments"), [(5, segments.SHARD_SEGMENTS), (12, 40)]
)
def test_edit_limit_scales_with_shorter_line_length(
    spark, monkeypatch, percent, shard_segments
):
    monkeypatch.setattr(segments, "SHARD_SEGMENTS", shard_segments)
    rng = random.Random(7)
    alphabet = list("abcdé字🙂")
    rows = []
    expected = []
    for length in range(30, 330):
        line = rng.choices(alphabet, k=length)
        max_edits = max(2, length * percent // 100)
        # Evenly spaced edits leave few segments intact and shift those by the maximum offset.
        edited, n_edits, edit_ops = (
            list(line),
            max_edits + (length % 3 == 0),
            rng.choices([(0, "#"), (1, "#"), (1, "")], k=2),
        )
        for segment in sorted(rng.sample(range(max_edits + 1), n_edits), reverse=True):
            position, (n_deleted, inserted) = (
                segment * (length // (max_edits + 1)) + 1,
                edit_ops[2 * segment > max_edits],
            )
            edited[position : position + n_deleted] = inserted
        a, b = "".join(line), "".join(edited)
        min_length = min(len(a), len(b))
        rows.append((length, f"{a}\n{b}"))
        expected.append(
            (
                length,
                int(
                    min_length >= 30
                    and edit_distance(a, b) <= max(2, min_length * percent // 100)
                ),
            )
        )
    assert (
        collect_sorted_tuples(
            dedup_lines(create_test_df(spark, rows), edit_percent=percent).select(
                "doc_id", "n_removed_lines"
            )
        )
        == expected
    )


@settings(max_examples=500, deadline=None)
@given(st.text("abé🙂", min_size=1, max_size=40), st.integers(0, 3), st.randoms())
def test_sketch_hamming_distance_is_bounded_per_edit(a, n_edits, rng):
    b = "".join(apply_random_edits(rng, list(a), n_edits, list("abé🙂"))) or "a"
    sketch_a, sketch_b = map(int.from_bytes, sketches.sketches_of([a, b]).to_pylist())
    assert (sketch_a ^ sketch_b).bit_count() <= 2 * sketches.NGRAM_SIZE * edit_distance(
        a, b
    )


def test_lines_sharing_only_a_phrase_are_pruned_before_tiling(spark):
    # The lines are synthetic.
    rng = random.Random(8)
    phrase = "as has often been said here and elsewhere, "
    lines = [
        phrase + "".join(rng.choices("abcdefghijklmnop ", k=160)) for _ in range(300)
    ]
    docs_df = create_test_df(spark, list(enumerate([*lines, lines[7][:-3]])))
    with patch.object(
        line_dedup, "map_tiles", wraps=line_dedup.map_tiles
    ) as map_tiles_spy:
        assert collect_sorted_tuples(
            dedup_lines(docs_df).filter("n_removed_lines > 0").select("doc_id")
        ) == [(300,)]
    assert collect_sorted_tuples(
        map_tiles_spy.call_args.args[1].selectExpr("size(groups)")
    ) == [(1,), (1,)]


def get_removed_lines_and_membership_count(
    spark, lines: list[str]
) -> tuple[list[int], int]:
    """Return the indices of removed lines and the number of group memberships produced by segment matching."""
    with patch.object(
        line_dedup, "likely_members", wraps=line_dedup.likely_members
    ) as likely_members_spy:
        removed_df = (
            dedup_lines(create_test_df(spark, list(enumerate(lines))))
            .filter("n_removed_lines > 0")
            .select("doc_id")
        )
    return [
        n for (n,) in collect_sorted_tuples(removed_df)
    ], likely_members_spy.call_args.args[1].selectExpr("explode(groups)").count()


def test_incidental_rare_phrase_matches_are_not_grouped(spark):
    # The lines are synthetic.
    rng = random.Random(10)
    phrases = ["".join(rng.choices("abcdefghijklmnop ", k=40)) for _ in range(200)]
    lines = ["".join(rng.sample(phrases, 6)) for _ in range(1000)]
    removed_ids, n_memberships = get_removed_lines_and_membership_count(
        spark, [*lines, lines[7][:-3]]
    )
    assert removed_ids == [1000] and n_memberships <= 2 * 13


def test_near_duplicate_cluster_produces_few_group_memberships(spark):
    # The lines and their edits are synthetic.
    rng = random.Random(11)
    alphabet = list("abcdefghijklmnop ")
    original = rng.choices(alphabet, k=425)
    removed_ids, n_memberships = get_removed_lines_and_membership_count(
        spark,
        ["".join(apply_random_edits(rng, original, 6, alphabet)) for _ in range(600)],
    )
    assert removed_ids == list(range(1, 600)) and n_memberships <= 2 * 600


def test_large_shuffles_run_in_multiple_passes_with_same_result(spark, monkeypatch):
    # The lines and their edits are synthetic.
    rng = random.Random(9)
    alphabet = list("abcdefgh ")
    originals = [rng.choices(alphabet, k=length) for length in (50, 90, 200, 210)]
    docs_df = create_test_df(
        spark,
        list(
            enumerate(
                "".join(apply_random_edits(rng, line, 1, alphabet))
                for line in originals * 12
            )
        ),
    )
    monkeypatch.setattr(segments, "SHARD_SEGMENTS", 10)
    monkeypatch.setattr(line_dedup, "MIN_WAVE_BYTES", 3000)
    with recorded_plans() as plans:
        result = dedup_lines(docs_df, block_texts=2).select("doc_id", "n_removed_lines")
    assert collect_sorted_tuples(result) == [(n, int(n >= 4)) for n in range(48)]
    assert sum("_join_lanes" in plan for plan in plans) > 4
    assert (
        sum("hashpartitioning(tile" in plan and "copies" in plan for plan in plans) > 1
    )


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    long_line = dict(rows)[9007]
    duplicates = [(9100, f"x{long_line}y"), (None, "One"), (9101, "One")]
    result = dedup_lines(create_test_df(spark, rows + duplicates)).select(
        "doc_id", "text", "n_removed_lines", "removed"
    )
    # The long line is four edits away from the one in document -9008, which sorts first.
    expected = [(*row, 0) for row in rows if row[0] != 9007] + [(9007, "", 1)]
    expected += [(doc_id, "", 1) for doc_id, _ in duplicates]
    assert collect_sorted_tuples(result) == sort_rows(
        (*row, "extra removed") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_test_df(spark, [])).collect() == []
