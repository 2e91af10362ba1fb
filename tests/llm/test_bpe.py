"""Test BPE encoding and decoding against the `tokenizers` reference implementation."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemesh.llm import bpe, tokens
from tests.llm.support import edge_case_rows, create_test_df, sort_rows
from tests.support import collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r 　\u0085\x1ćΣİaA1.",
    "\n\n",
    "'s",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokens.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BytePairCodec(path.read_text())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
@example(["ends in\n\n", "next", ""])
@example(["alone\n\n"])
def test_encode_and_decode_match_reference_for_arbitrary_texts(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = codec.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert codec.decode(ids, offsets).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


@given(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)))
def test_decode_matches_reference_for_arbitrary_ids(codec, library, ids):
    assert codec.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))[
        0
    ].as_py() == library.decode(ids, False)


def test_splits_exactly_at_byte_pairs_absent_from_vocabulary(codec, library):
    piece = "".join(
        piece for piece, _ in library.pre_tokenizer.pre_tokenize_str("thequickéñ字9zq")
    )
    vocabulary = " ".join(
        token.removesuffix("</w>")
        for token in library.get_vocab(with_added_tokens=False)
    )
    split_offsets = [
        index
        for index in range(1, len(piece))
        if piece[index - 1 : index + 1] not in vocabulary
    ]
    assert split_offsets and np.cumsum(
        [len(fragment) for fragment in codec.fragments(piece)]
    ).tolist() == [*split_offsets, len(piece)]


def test_full_cache_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 0)
    for text in ("one two", "two three two"):
        assert codec.encode(pa.array([text]))[0].tolist() == library.encode(text).ids


def test_round_trip_matches_reference_for_edge_cases(spark, path, library):
    rows = [*edge_case_rows(), (1, "ab" * 50_000)]
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded = bpe.encode(create_test_df(spark, rows), path)
    assert collect_sorted_tuples(encoded) == sort_rows(
        (doc_id, len(ids), tokens.pack_token_ids(ids)) for doc_id, ids in expected
    )
    assert collect_sorted_tuples(bpe.decode(encoded, path)) == sort_rows(
        (doc_id, library.decode(ids, False)) for doc_id, ids in expected
    )
    assert bpe.encode(create_test_df(spark, []), path).collect() == []


def test_rejects_tokenizer_incompatible_with_per_word_encoding():
    config = json.loads(tokens.tokenizer_path("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="word by word"):
        bpe.BytePairCodec(json.dumps(config))
