"""Tokenize texts by encoding their distinct words and reusing the token ids.

Ids are stored as binary arrays of little-endian unsigned 32-bit integers, the layout that training
loaders memory-map. Read them with `numpy.frombuffer(ids, ID_TYPE)`.
"""

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tastemesh.llm import batches

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 128 * 2**20
CACHE_BYTES_PER_ENTRY = 150
# UTF-8 lead bytes of Unicode whitespace characters.
SPACE_LEADS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Test input for detecting tokenizers that do not encode words independently.
PROBE = "It's a\tprobe:\n\n 12 naïve  words, 字 and 🙂 "
WORDS_PER_CALL = 4096
WORDS_PER_PHRASE = 64
CLOSING_MARKS = b'.,;:!?)"'


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from the contents of a `tokenizer.json`, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordwiseEncoder:
    """Encodes texts word by word, keeping each word's token ids in a size-limited cache.

    Texts are split before the last whitespace character preceding each word. This is safe for
    tokenizers that drop whitespace or attach its last character to the next word, as byte-level
    tokenizers do. Other tokenizers are rejected.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_words: Callable[[list[str]], Iterable[bytes]]
    ):
        added_lead_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._encode_words = encode_words
        self._starts_word = np.ones(256, dtype=bool)
        self._starts_word[[*SPACE_LEADS, *added_lead_bytes]] = False
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        if (
            self.encode(pa.array([PROBE]))[0].tolist()
            != tokenizer.encode(PROBE, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer is not a byte-level one that works word by word."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        pieces = batches.split_texts(texts, self._cuts)
        encoded = pa.array(
            self._ids_of(batches.as_strings(pieces.distinct)), pa.large_binary()
        )
        data, offsets = batches.to_byte_buffer(encoded.take(pieces.codes))
        return data.view(ID_TYPE), offsets[pieces.bounds] // ID_TYPE.itemsize

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        return self._before_words(data, text_offsets)

    def _before_words(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        starts_word = np.append(self._starts_word[data], False)
        starts_word[text_offsets] = False
        return batches.is_space(data) & starts_word[1:]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        new_words = [words[index] for index in cache_misses]
        new_ids = list(self._encode_words(new_words))
        for index, ids in zip(cache_misses, new_ids, strict=True):
            encoded[index] = ids
        self._known.update(zip(new_words, new_ids))
        self._known_bytes += (
            sum(map(len, chain(new_words, new_ids)))
            + len(cache_misses) * CACHE_BYTES_PER_ENTRY
        )
        return encoded


class PhrasewiseEncoder(WordwiseEncoder):
    """Batches uncached words into phrases, since a tokenizer call costs about as much as encoding a word.

    Tokens must reproduce the input byte for byte, so that word boundaries can be recovered from token
    lengths. Punctuation after a letter is also split off, which reduces the number of distinct words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        tokens_by_id = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(tokens_by_id) + 1, np.int32)
        self._token_bytes[list(tokens_by_id)] = list(map(len, tokens_by_id.values()))
        self._closes_word = np.zeros(256, dtype=bool)
        self._closes_word[
            list(set(CLOSING_MARKS).difference(*added_tokens.values()))
        ] = True
        super().__init__(tokenizer, self._encode_in_phrases)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer is a plain byte-level BPE that never adds, drops or changes bytes."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and all(
                "!" <= character <= "~"
                for token in added_tokens
                for character in token.content
            )
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        split_mask = self._before_words(data, text_offsets)
        before_punctuation = np.flatnonzero(self._closes_word[data[1:]])
        lowercased = data[before_punctuation] | 0x20
        split_mask[
            before_punctuation[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
        ] = True
        return split_mask

    def _encode_in_phrases(self, words: list[str]) -> Iterator[bytes]:
        for chunk in batched(words, WORDS_PER_CALL):
            data, word_offsets = batches.to_byte_buffer(
                pa.array(chunk, pa.large_string())
            )
            # Concatenate words only at valid split points.
            continues_phrase = self._before_words(data, word_offsets)[word_offsets[:-1]]
            continues_phrase[::WORDS_PER_PHRASE] = False
            phrase_starts = np.flatnonzero(~continues_phrase).tolist()
            phrases = [
                "".join(chunk[start:end])
                for start, end in pairwise([*phrase_starts, len(chunk)])
            ]
            encoded = self._tokenizer.encode_batch_fast(
                phrases, add_special_tokens=False
            )
            ids = b"".join(pack_token_ids(phrase.ids) for phrase in encoded)
            token_offsets = batches.lengths_to_offsets(
                self._token_bytes[np.frombuffer(ids, ID_TYPE)]
            )
            id_offsets = np.searchsorted(token_offsets, word_offsets) * ID_TYPE.itemsize
            yield from [ids[start:end] for start, end in pairwise(id_offsets.tolist())]
