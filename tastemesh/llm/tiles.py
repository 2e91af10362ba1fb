"""Co-locate candidate texts for a similarity join without materializing candidate pairs.

Each text has a few *indexed* keys and a larger set of *probing* keys, such that for any two
similar texts, one probes a key that the other indexes. All texts that probe a key are assigned to
the *group* of the lowest routing key that indexes it. Near-duplicates share many keys but few
groups, so a text is replicated only a few times, and texts without candidates are left out.

A group that is too large for one task is split into blocks, and each pair of blocks forms a *tile*.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tastemesh.functions.shapes import total
from tastemesh.llm.batches import find_run_offsets, slice_batches, rebatch_by_key
from tastemesh.llm.columns import fingerprint
from tastemesh.llm.joins import prepare_hash_join_side
from tastemesh.plans.skew import broadcast_if_small
from tastemesh.plans.staging import stage

BLOCK_TEXTS = 1024
# Longer texts count as multiple texts, so that block size is also bounded in bytes.
BYTES_PER_TEXT = 2048
# Per-row shuffle overhead, excluding the text.
ROW_BYTES = 48

TileComparator = Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch]


def routing_key(text: Column | str) -> Column:
    """Hash a text to a compact routing key. A collision only sends texts to the same groups."""
    return xxhash64(text).alias("route")


def assign_candidate_groups(indexed: DataFrame, probing: DataFrame) -> DataFrame:
    """Return each `route` that shares a `key` with another, with its `groups` and shared key count `n_keys`.

    Each text's probing keys must include its own indexed keys.
    """
    key_groups = prepare_hash_join_side(
        indexed.groupBy("key").agg(F.min("route").alias("group"))
    )
    matches = probing.join(key_groups, "key").filter("route != group")
    members = matches.select(
        "key", "group", explode(array("route", "group")).alias("route")
    ).distinct()
    return members.groupBy("route").agg(
        collect_set("group").alias("groups"), count("*").alias("n_keys")
    )


def map_tiles(
    texts: DataFrame,
    members: DataFrame,
    compare: TileComparator,
    schema: str,
    block_texts: int = BLOCK_TEXTS,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles, passing the row slice of each tile.

    Each row holds a distinct `text`, its fingerprint (`node`), its occurrence count (`copies`), the
    tile's `group`, all `groups` of the text, its `block`, and whether the tile spans two blocks (`across`).
    """
    routed = texts.select("text", routing_key("text")).join(
        prepare_hash_join_side(members.select("route", "groups")), "route"
    )
    deduplicated = routed.groupBy(
        fingerprint("text").alias("node"), "text", "groups"
    ).agg(count("*").alias("copies"))
    nodes = stage(deduplicated, compact=True)
    return map_groups(
        nodes, compare, schema, block_texts, wave_bytes, "text", ["copies", "groups"]
    )


def map_groups(
    nodes: DataFrame,
    compare: TileComparator,
    schema: str,
    block_texts: int,
    wave_bytes: int | None,
    payload_col: str,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Like `map_tiles`, for staged rows with `node`, `groups`, a string or binary `payload_col` and `extra_cols`.

    If `wave_bytes` is set, tiles run in sequential waves to keep on-disk shuffle data to about that size.
    """
    payload_bytes = octet_length(payload_col).cast("bigint")
    memberships = nodes.withColumn("group", explode("groups"))
    row_weight = greatest(payload_bytes / BYTES_PER_TEXT, lit(1)).cast("bigint")
    n_blocks = least(F.ceil(F.sum(row_weight) / block_texts), count("*")).alias(
        "blocks"
    )
    large_groups = broadcast_if_small(
        memberships.groupBy("group").agg(n_blocks).filter("blocks > 1")
    )
    memberships = memberships.join(large_groups, "group", "left").fillna({"blocks": 1})

    with_blocks = memberships.withColumn("block", pmod(xxhash64("node"), "blocks"))
    with_blocks = with_blocks.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile = xxhash64("group", least("block", "other"), greatest("block", "other")).alias(
        "tile"
    )
    tile_rows = with_blocks.select(
        tile,
        "node",
        payload_col,
        *extra_cols,
        "group",
        "block",
        "blocks",
        expr("block != other AS across"),
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(slice_batches(batches, payload_col), "tile"):
            offsets = np.union1d(
                find_run_offsets(batch["tile"].to_numpy()),
                find_run_offsets(batch["group"].to_numpy()),
            )
            yield compare(
                batch, [slice(start, end) for start, end in pairwise(offsets.tolist())]
            )

    def compare_wave(wave: DataFrame) -> DataFrame:
        return (
            wave.repartition("tile")
            .sortWithinPartitions("tile", "group")
            .mapInArrow(compare_partition, schema)
        )

    shuffle_estimate = memberships.agg(
        total((payload_bytes + ROW_BYTES) * col("blocks"))
    )
    n_waves = ceil(shuffle_estimate.first()[0] / wave_bytes) if wave_bytes else 1
    if n_waves <= 1:
        return compare_wave(tile_rows)
    waves = (
        tile_rows.filter(pmod("tile", lit(n_waves)) == wave_index)
        for wave_index in range(n_waves)
    )
    return reduce(
        DataFrame.union, (stage(compare_wave(wave), compact=True) for wave in waves)
    )


def find_component_roots(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in the connected component of each of `n` rows, given the edges `src` to `dst`."""
    roots = np.arange(n)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
