"""Test bin packing against exhaustive search and per-item best fit, and packed sequences against the tokenizer."""

import random
from collections import Counter
from functools import cache
from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tastemesh.llm import bin_plan, packing, tokens
from tests.llm.support import edge_case_rows, create_test_df, sort_rows, generate_text

CAPACITY = 30
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=11)


def expand_bin_patterns(patterns: list[bin_plan.BinPattern]) -> list[list[int]]:
    return [
        [size for size, count in contents for _ in range(count)]
        for n_bins, contents in patterns
        for _ in range(n_bins)
    ]


def optimal_bin_count(sizes) -> int:
    @cache
    def solve(remaining: tuple) -> tuple[int, int]:
        subproblems = (
            (*solve(remaining[:i] + remaining[i + 1 :]), size)
            for i, size in enumerate(remaining)
        )
        candidates = (
            (n_bins, load + size) if load + size <= CAPACITY else (n_bins + 1, size)
            for n_bins, load, size in subproblems
        )
        return min(candidates, default=(0, CAPACITY))

    return solve(tuple(sorted(sizes)))[0]


@settings(max_examples=500, deadline=None)
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = bin_plan.reduce_by_dominance(Counter(sizes), CAPACITY)
    assert all(sum(items) <= CAPACITY for items in expand_bin_patterns(fixed))
    assert sum(map(Counter, expand_bin_patterns(fixed)), remaining) == Counter(sizes)
    assert len(expand_bin_patterns(fixed)) + optimal_bin_count(
        remaining.elements()
    ) == optimal_bin_count(sizes)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, remaining = bin_plan.reduce_by_dominance(
        Counter([99, 70, 30, 50, 26, 22, 21]), 100
    )
    assert (
        expand_bin_patterns(fixed) == [[99], [70, 30], [50, 26, 22], [21]]
        and not remaining
    )


@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 30)))
def test_histogram_best_fit_matches_per_item_best_fit(counts):
    loads: list[int] = []
    for size in sorted(Counter(counts).elements(), reverse=True):
        if feasible_loads := [load for load in loads if load + size <= CAPACITY]:
            loads[loads.index(max(feasible_loads))] += size
        else:
            loads.append(size)
    assert sorted(
        map(sum, expand_bin_patterns(bin_plan.best_fit_decreasing(counts, CAPACITY)))
    ) == sorted(loads)


def test_plan_size_does_not_grow_with_corpus_size():
    assert (
        len(bin_plan.plan_bins({size: 10**12 // size for size in range(1, 2049)}, 2048))
        < 4 * 2048
    )


def test_sequences_contain_every_token_once_without_gaps(spark):
    rng = random.Random(6)
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    capacity = 64
    rows = [
        (n, generate_text(rng, rng.randrange(60))) for n in range(200)
    ] + edge_case_rows()
    rows += [(300 + n, " a" * n) for n in (62, 63, 64, 127, 128)] + [
        (500, "the same")
    ] * 100
    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    tokens.pack_token_ids(ids[start:end]),
                )
            )

    packed_df = packing.pack_documents(create_test_df(spark, rows), path, capacity)
    pieces = packed_df.orderBy("offset").collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    sequences: dict[int, bytes] = {}
    for piece in pieces:
        assert 4 * piece.offset == len(sequences.setdefault(piece.sequence_id, b""))
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= sum(piece.length for piece in pieces) / capacity + 3
    assert (
        dict(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
        == sequences
    )


def test_rejects_pieces_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.assign_sequences(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_documents(
            create_test_df(spark, []), tokens.tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )


@cache
def byte_level(normalizes: bool = False) -> tuple[Tokenizer, tokens.WordwiseEncoder]:
    tokenizer = Tokenizer.from_file(str(tokens.tokenizer_path("byte_bpe_50k.json")))
    if normalizes:
        tokenizer.normalizer = normalizers.NFD()
    return tokenizer, packing._build_encoder(tokenizer.to_str())


# Synthetic fragments for building test inputs.
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x00\xa0\u3000.,!?)\"'@[aZ7é字🙂",
    " the",
    "'s",
    "'ll",
    "  ",
    "ing",
    "<|endoftext|>",
    "<|",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    ),
    st.booleans(),
)
def test_word_token_ids_are_independent_of_batch_contents(texts, normalizes):
    tokenizer, encoder = byte_level(normalizes)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_uncached_words_are_tokenized_once_and_batched_into_phrases(monkeypatch):
    tokenizer = byte_level()[0]
    tokenizer_spy = Mock(
        wraps=tokenizer,
        normalizer=None,
        pre_tokenizer=tokenizer.pre_tokenizer,
        model=tokenizer.model,
    )
    monkeypatch.setattr(packing, "load_tokenizer", lambda definition: tokenizer_spy)
    text = "".join(f" {n}th{suffix}" for n in range(1000) for suffix in ("", ",", "."))
    assert (
        packing._build_encoder("").encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )
    phrases = [
        phrase
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for phrase in call.args[0]
    ]
    assert len(phrases) < 50 and "".join(phrases).count(" 999th") == 1
