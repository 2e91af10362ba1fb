"""Vectorized helpers for processing Arrow batches of text without per-word Python overhead."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 * 2**20
ASCII_SPACES = " \t\n\v\f\r"
TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
HASH_BASE = 0x9E3779B5
# Process rows in small chunks so that their hashes fit in the CPU cache.
CACHED_ROWS = 512


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that builds `factory(*args)` once per worker. `args` are broadcast, so must be of bounded size."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    is_boundary = np.ones(len(keys) + 1, dtype=bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and value offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_tuples(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` of `column` each, to bound downstream memory use."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch[column])
        for start, end in pairwise(find_run_offsets(offsets[:-1] // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def chunk_by_size[T](
    sized_items: Iterator[tuple[T, int]], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each as soon as it reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item, item_size in sized_items:
        chunk.append(item)
        chunk_size += item_size
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by an integer key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_run_start = find_run_offsets(keys)[-2]
        if last_run_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


class EncodedPieces(NamedTuple):
    """Texts split into dictionary-encoded pieces.

    Piece `i` is `distinct[codes[i]]` and starts at byte offset `starts[i]` in the concatenated texts.
    Text `t` consists of the pieces from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def after_spaces(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, so that each piece is a word plus its trailing whitespace."""
    space_mask = is_space(data)
    return np.roll(space_mask, 1) & ~space_mask


def split_texts(
    texts: pa.Array,
    boundary_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = after_spaces,
) -> EncodedPieces:
    """Split between texts and before each byte flagged by `boundary_fn`. The split is lossless, with no empty pieces."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.append(boundary_fn(data, text_offsets), True)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary)
    encoded = from_byte_buffer(data, starts).dictionary_encode()
    dictionary = encoded.dictionary.view(pa.large_string())
    return EncodedPieces(
        dictionary,
        encoded.indices.to_numpy(),
        starts[:-1],
        np.searchsorted(starts, text_offsets),
    )


def extract_terms(words: EncodedPieces) -> EncodedPieces:
    """Tokenize words into lowercase runs of Unicode letters and digits. Each term inherits its word's start offset."""
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(words.distinct), TERM_SEPARATOR_PATTERN
    )
    is_nonempty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    terms = tokens.flatten().filter(is_nonempty).dictionary_encode()
    word_offsets = lengths_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    term_codes = lists(terms.indices, word_offsets).take(words.codes)
    offsets = term_codes.offsets.to_numpy()
    starts = np.repeat(words.starts, np.diff(offsets))
    return EncodedPieces(
        terms.dictionary, term_codes.flatten().to_numpy(), starts, offsets[words.bounds]
    )


def window_hashes(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each `width`-character sliding window of the concatenated texts, and the text offsets."""
    code_points = np.frombuffer(
        "".join([*texts, " " * (width - 1)]).encode("utf-32-le"), np.uint32
    )
    hashes = code_points * np.uint32(HASH_BASE)
    buffer = np.empty_like(code_points)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        next_hashes = np.multiply(
            hashes[:-step],
            np.uint32(pow(HASH_BASE, current_width, 2**32)),
            buffer[: len(hashes) - step],
        )
        next_hashes += hashes[step:]
        hashes, buffer, current_width = next_hashes, hashes, current_width + step
    return hashes, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def as_strings(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()
