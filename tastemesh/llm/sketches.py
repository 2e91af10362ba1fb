"""Filter out false positive segment matches before shuffling their text.

As a corpus grows, more of a line's phrases occur elsewhere and the line belongs to more groups.
Lines are therefore compared first by *sketch*: a bit vector holding the parity of the line's n-gram
count in each hash bucket. An edit removes at most `NGRAM_SIZE` n-grams and adds at most as many, so
lines cannot be similar if the Hamming distance of their sketches exceeds `2 * NGRAM_SIZE` per allowed edit.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_set

from tastemesh.llm.batches import (
    CACHED_ROWS,
    as_strings,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    find_run_offsets,
    window_hashes,
)
from tastemesh.llm.edit_distance import EditLimit
from tastemesh.llm.tiles import find_component_roots, map_groups
from tastemesh.plans.staging import stage

NGRAM_SIZE = 4
# Sketch sizes are powers of two, so a longer sketch can be XOR-folded to the size of a shorter one.
MIN_BITS = 128
MIN_BITS_PER_CHAR = 1.5
# Number of 64-bit words compared per batch.
COMPARISON_BATCH_WORDS = 2**17


def likely_members(
    lines: DataFrame,
    members: DataFrame,
    limit: EditLimit,
    block_texts: int,
    wave_bytes: int,
) -> DataFrame:
    """Return the `route` and new `groups` of members that pass the sketch filter. Similar lines still share a group."""
    sketches = lines.select("route", "length", "sketch")
    member_sketches = stage(
        sketches.join(members.hint("merge"), "route").withColumnRenamed(
            "route", "node"
        ),
        compact=True,
    )
    filter_tiles = partial(_filter_tile_candidates, limit=limit)
    candidates = map_groups(
        member_sketches,
        filter_tiles,
        "route bigint, group bigint",
        block_texts,
        wave_bytes,
        "sketch",
        ["length"],
    )
    return candidates.groupBy("route").agg(collect_set("group").alias("groups"))


def compute_sketch(text_col: str) -> Column:
    """Return the `sketch` column for `text_col`, which must not contain null or empty strings."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            as_strings(texts.slice(start, CACHED_ROWS))
            for start in range(0, len(texts), CACHED_ROWS)
        )
        return (
            pa.chunked_array(map(sketches_of, chunks), pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )

    return arrow_udf(sketch_batch, "binary")(text_col).alias("sketch")


def sketches_of(texts: list[str]) -> pa.Array:
    """Return one sketch per text. All texts must be non-empty."""
    hashes, offsets = window_hashes(texts, NGRAM_SIZE)
    # Trailing n-grams extend past the end of their line, so assign them all to one bucket.
    for from_end in range(1, NGRAM_SIZE):
        hashes[np.maximum(offsets[1:] - from_end, offsets[:-1])] = 0
    lengths = np.diff(offsets)
    sizes = 1 << np.ceil(
        np.log2(np.maximum(MIN_BITS_PER_CHAR * lengths, MIN_BITS))
    ).astype(np.int64)
    starts = lengths_to_offsets(sizes)
    # XOR the better-mixed high bits into the low bits, which determine the bucket after folding.
    hashes ^= hashes >> np.uint32(16)
    hashes &= np.repeat((sizes - 1).astype(np.uint32), lengths)
    counts = np.zeros(starts[-1], np.uint8)
    np.add.at(counts, np.repeat(starts[:-1], lengths) + hashes, np.uint8(1))
    return from_byte_buffer(np.packbits(counts & 1), starts // 8)


def fold_sketches(sketches: pa.Array, width: int | None = None) -> np.ndarray:
    """XOR-fold the sketches into rows of `width` 64-bit words, defaulting to the width of the shortest sketch."""
    data, offsets = to_byte_buffer(sketches)
    sizes = np.diff(offsets) // 8
    return _fold_sketch_words(
        data.view(np.uint64), offsets[:-1] // 8, sizes, width or sizes.min()
    )


def sketches_within_edits(
    sketches: np.ndarray,
    rows: np.ndarray,
    other_sketches: np.ndarray,
    other_rows: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Compare pairs of folded sketches, returning False where the edit distance is guaranteed to exceed `max_edits`."""
    hamming_distances = np.empty(len(rows), np.int64)
    batch_size = COMPARISON_BATCH_WORDS // sketches.shape[1] + 1
    for chunk in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        diff_words = sketches.take(rows[chunk], axis=0) ^ other_sketches.take(
            other_rows[chunk], axis=0
        )
        hamming_distances[chunk] = np.bitwise_count(diff_words).sum(
            axis=1, dtype=np.int64
        )
    return hamming_distances <= 2 * NGRAM_SIZE * max_edits


def _filter_tile_candidates(
    batch: pa.RecordBatch, tile_rows: list[slice], limit: EditLimit
) -> pa.RecordBatch:
    """Return the lines whose sketch is close to another sketch in the same tile.

    A group that fits in one tile is split into connected components. Each component is labeled with
    its smallest route, which deduplicates the many groups that two near-duplicates have in common.
    """
    tiles = np.repeat(
        np.arange(len(tile_rows)), [tile.stop - tile.start for tile in tile_rows]
    )
    batch = batch.take(np.lexsort((batch["length"].to_numpy(), tiles)))
    routes = batch["node"].to_numpy()
    lengths = batch["length"].to_numpy()
    roots = np.arange(len(batch))
    sides = np.where(
        batch["across"].to_numpy(zero_copy_only=False), batch["block"].to_numpy(), roots
    )
    data, offsets = to_byte_buffer(batch["sketch"])
    words = data.view(np.uint64)
    starts = offsets[:-1] // 8
    sizes = np.diff(offsets) // 8
    widths = np.minimum.reduceat(sizes, [tile.start for tile in tile_rows])[tiles]
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        sketches = _fold_sketch_words(words, starts[rows], sizes[rows], width)
        roots[rows] = rows[
            _find_sketch_components(
                sketches,
                tiles[rows] << 32 | lengths[rows],
                limit.of(lengths[rows]),
                sides[rows],
            )
        ]

    min_routes = routes.copy()
    np.minimum.at(min_routes, roots, routes)
    groups = np.where(
        batch["blocks"].to_numpy() == 1, min_routes[roots], batch["group"].to_numpy()
    )
    has_match = np.bincount(roots)[roots] > 1
    return pa.record_batch({"route": routes[has_match], "group": groups[has_match]})


def _fold_sketch_words(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """XOR-fold sketches from a flat word buffer into rows of `width` words."""
    folded = np.empty((len(starts), width), np.uint64)
    for size in np.unique(sizes):
        sketches = words[starts[sizes == size, None] + np.arange(size)]
        folded[sizes == size] = np.bitwise_xor.reduce(
            sketches.reshape(len(sketches), -1, width), axis=1
        )
    return folded


def _find_sketch_components(
    sketches: np.ndarray,
    sort_keys: np.ndarray,
    max_edits: np.ndarray,
    sides: np.ndarray,
) -> np.ndarray:
    """Return the lowest row index in each row's connected component. Rows must be sorted by `sort_keys` (tile, length)."""
    roots = np.arange(len(sort_keys))
    window_starts = (sort_keys + max_edits).searchsorted(sort_keys)
    counts = roots - window_starts
    for start, end in pairwise(
        find_run_offsets(
            lengths_to_offsets(counts)[:-1]
            * sketches.shape[1]
            // COMPARISON_BATCH_WORDS
        )
    ):
        shorter = concat_ranges(window_starts[start:end], counts[start:end])
        longer = np.repeat(np.arange(start, end), counts[start:end])
        should_compare = (sides[shorter] != sides[longer]) & (
            roots[shorter] != roots[longer]
        )
        shorter = shorter[should_compare]
        longer = longer[should_compare]
        is_close = sketches_within_edits(
            sketches, shorter, sketches, longer, max_edits[shorter]
        )
        if is_close.any():
            roots = find_component_roots(
                len(roots), roots[shorter[is_close]], roots[longer[is_close]]
            )[roots]
    return roots
