"""Byte-pair encoding (BPE) and decoding with forced token boundaries.

Two bytes that are not adjacent in any vocabulary token can never be merged, so the position
between them is a token boundary regardless of context. Words are split at these boundaries and
each fragment is merged independently. Fragments are shorter than words and repeat more often.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tastemesh.llm import batches
from tastemesh.llm.columns import select_id_and_text
from tastemesh.llm.tokens import (
    ID_TYPE,
    WordwiseEncoder,
    pack_token_ids,
    load_tokenizer,
)

CACHED_FRAGMENTS = 2**18
MAX_CACHED_FRAGMENT_BYTES = 32


def encode(
    docs: DataFrame, tokenizer_file: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Encode each row's `text` as token `ids`, matching the `tokenizers` library without added special tokens.

    Returns `doc_id`, `n_tokens` and `ids` for every row, regardless of its id. Null or empty text yields
    no tokens, and other columns are ignored. `with_decoded` adds a `decoded` column with the round-tripped text.
    """
    get_codec = batches.cache_per_worker(
        docs.sparkSession,
        BytePairCodec,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches):
            ids, offsets = get_codec().encode(batch["text"])
            packed_ids = batches.from_byte_buffer(ids, offsets * ID_TYPE.itemsize).cast(
                pa.binary()
            )
            decoded = (
                {"decoded": get_codec().decode(ids, offsets)} if with_decoded else {}
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": packed_ids,
                }
                | decoded
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. Keeps special tokens, skips unknown ids and treats null as empty."""
    get_codec = batches.cache_per_worker(
        encoded_df.sparkSession,
        BytePairCodec,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def decode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches, "ids"):
            data, offsets = batches.to_byte_buffer(batch["ids"])
            text = get_codec().decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class BytePairCodec:
    """Byte-level BPE codec using the vocabulary, merges, normalizer and pre-tokenizer of a `tokenizer.json`."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        model = config["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        # Every pair of adjacent symbols in a token was joined by some merge rule.
        self._joinable = {(left[-1], right[0]) for left, right in self._ranks}
        self._cached_merge = lru_cache(CACHED_FRAGMENTS)(self._merge)
        self._words = WordwiseEncoder(
            tokenizer, lambda words: map(self._encode_word, words)
        )

        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only the byte-level decoder, or none, is supported.")
        # Without a decoder, decoding joins the tokens with spaces.
        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self._separator = b"" if config["decoder"] else b" "
        self._spellings = pa.array(
            _decode_byte_level_tokens(tokens) if config["decoder"] else tokens,
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        return self._words.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        in_vocab = ids < len(self._spellings)
        tokens = batches.lists(
            self._spellings.take(ids[in_vocab]),
            batches.lengths_to_offsets(in_vocab)[offsets],
        )
        joined = batches.as_strings(pc.binary_join(tokens, self._separator))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def fragments(self, pre_token: str) -> list[str]:
        """Split a pre-token (one symbol per byte) at its forced token boundaries."""
        boundaries = (
            pos
            for pos, pair in enumerate(pairwise(pre_token), 1)
            if pair not in self._joinable
        )
        return [
            pre_token[start:end]
            for start, end in pairwise([0, *boundaries, len(pre_token)])
        ]

    def _encode_word(self, word: str) -> bytes:
        encoded = []
        for part in self._special.split(word):
            if part in self._special_ids:
                encoded.append(pack_token_ids([self._special_ids[part]]))
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                merge = (
                    self._cached_merge
                    if len(pre_token) <= MAX_CACHED_FRAGMENT_BYTES
                    else self._merge
                )
                *leading_fragments, last_fragment = self.fragments(pre_token)
                encoded += [merge(fragment, "") for fragment in leading_fragments]
                encoded.append(merge(last_fragment, self._word_end))
        return b"".join(encoded)

    def _merge(self, fragment: str, suffix: str) -> bytes:
        """Apply all BPE merges, lowest rank first and leftmost on ties, in O(n log n) using a heap and linked list."""
        get_rank = self._ranks.get
        symbols = [*fragment[:-1], fragment[-1] + suffix, None]
        prev_index = list(range(-1, len(fragment)))
        next_index = list(range(1, len(fragment) + 1))
        heap = [
            (rank, left)
            for left, pair in enumerate(pairwise(symbols))
            if (rank := get_rank(pair)) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = symbols[left] + symbols[right], None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for first, second in ((prev_index[left], left), (left, next_index[left])):
                if (rank := get_rank((symbols[first], symbols[second]))) is not None:
                    heappush(heap, (rank, first))
        return pack_token_ids(
            [self._ids[symbol] for symbol in symbols if symbol in self._ids]
        )


def _decode_byte_level_tokens(tokens: list[str]) -> list[bytes]:
    """Convert tokens to bytes, reversing the byte-level mapping of non-visible Latin-1 bytes to code points 256+."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    table = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    translated = [token.translate(table) for token in tokens]
    return [
        text.encode("latin-1") if max(text) <= "\xff" else token.encode()
        for text, token in zip(translated, tokens)
    ]
