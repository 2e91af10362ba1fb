"""Corpus-wide line deduplication by exact match or bounded edit distance.

This is a segment-partition join (Pass-Join; Li, Deng, Wang and Feng, 2011). With k edits allowed, a line
is split into k + 1 segments, so any similar line contains one of them unchanged at nearly the same
position. Lines that share such a segment (`segments`) are filtered for chance matches (`sketches`) and
co-located in tiles (`tiles`). Each tile then probes the actual segments and verifies the candidates.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    posexplode,
    struct,
)

from tastemesh.functions.shapes import total
from tastemesh.llm.batches import as_strings, offsets_to_parent_indices, window_hashes
from tastemesh.llm.columns import (
    WORD_PATTERN,
    document_key,
    fingerprint,
    split_lines,
    pack_columns,
    unpack_columns,
    remove_lines,
)
from tastemesh.llm.edit_distance import EditLimit, maybe_within_edits, within_edits
from tastemesh.llm.joins import prepare_hash_join_side
from tastemesh.llm.segments import segment_groups
from tastemesh.llm.sketches import likely_members, compute_sketch
from tastemesh.llm.tiles import BLOCK_TEXTS, map_tiles, routing_key
from tastemesh.plans.components import connected_components
from tastemesh.plans.staging import stage, stage_with_metrics

PROFILE_BITS = 8
# Minimum number of pairs worth prefiltering as a batch, and the buffer size that triggers a flush.
MIN_SIFTED_PAIRS = 64
MAX_WAITING_PAIRS = 16_384
# A step runs in waves if its shuffle exceeds both this fraction of the distinct lines' size and this many bytes.
WAVE_SHARE = 0.75
MIN_WAVE_BYTES = 128 * 2**20


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_fuzzy_chars: int = 30,
    block_texts: int = BLOCK_TEXTS,
    edit_percent: int = 5,
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first line in each cluster of similar lines.

    Text is split on line feeds. Two lines are similar if they are equal, or if both have at least
    `min_fuzzy_chars` characters and their edit distance is at most the larger of `max_edits` and
    `edit_percent` of the shorter line's length. Clusters are connected components of similar lines.
    Blank lines are always kept. Lines are ordered by `doc_id` (nulls last), then by position in the
    document. Different texts with the same id are ordered by fingerprint, and rows with the same
    id and text are treated as one document and get the same result.

    Returns every input row and column, with the deduplicated `text` (null stays null) and
    `n_removed_lines`, which overwrites any input column of that name.
    """
    lines = _explode_lines(docs)
    clusters = prepare_hash_join_side(
        cluster_similar_lines(
            lines, EditLimit(max_edits, edit_percent), min_fuzzy_chars, block_texts
        )
    )
    clustered = (
        lines.withColumn("node", fingerprint("text"))
        .drop("text")
        .join(clusters, "node", "left")
    )
    cluster_id = coalesce("component", "node").alias("class")
    occurrences = stage(
        clustered.select(cluster_id, "doc_id", "document", "line_no"), compact=True
    )

    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "document", "line_no")
    canonical = (
        occurrences.groupBy("class")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = occurrences.join(prepare_hash_join_side(canonical), "class").filter(
        "document != first.document OR line_no != first.line_no"
    )
    removed = prepare_hash_join_side(
        duplicates.groupBy("document").agg(collect_set("line_no").alias("removed"))
    )

    rows = pack_columns(docs, document_key().alias("document")).join(
        removed, "document", "left"
    )
    n_removed = coalesce(array_size("removed"), lit(0)).cast("bigint")
    return unpack_columns(
        rows,
        text=remove_lines(col("row.text"), col("removed")),
        n_removed_lines=n_removed,
    )


def cluster_similar_lines(
    lines: DataFrame, limit: EditLimit, min_chars: int, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return the fingerprint (`node`) and `component` of each `text` within the edit `limit` of a different text."""
    if not (0 <= limit.least < min_chars and 0 <= limit.percent < 100):
        raise ValueError(
            "Lines that are compared need more characters than the edits allowed."
        )
    distinct = lines.select("text").filter(F.length("text") >= min_chars).distinct()
    length = F.length("text").cast("bigint").alias("length")
    features = distinct.select(
        "text", routing_key("text"), length, compute_sketch("text")
    )
    long_lines, metrics = stage_with_metrics(
        features, compact=True, chars=total("length")
    )
    wave_bytes = max(MIN_WAVE_BYTES, int(WAVE_SHARE * metrics["chars"]))

    members = segment_groups(long_lines, limit, min_chars, wave_bytes)
    members = likely_members(long_lines, members, limit, block_texts, wave_bytes)
    join_fn = partial(_join_tiles, limit=limit)
    edges = map_tiles(
        long_lines, members, join_fn, "a binary, b binary", block_texts, wave_bytes
    )
    return connected_components(stage(edges, compact=True))


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", document_key().alias("document"), "text")
    lines = keyed.select(
        "doc_id",
        "document",
        posexplode(split_lines(col("text"))).alias("line_no", "text"),
    )
    return lines.filter(col("text").rlike(WORD_PATTERN))


def _join_tiles(
    batch: pa.RecordBatch, tile_rows: list[slice], limit: EditLimit
) -> pa.RecordBatch:
    """Return an edge from each non-root line to the root of its cluster within the tile."""
    lines = as_strings(batch["text"])
    roots = np.arange(len(batch))
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    # Lines on the same join side are not compared here. In a cross-block tile, each block is one side.
    sides = np.where(
        batch["across"].to_numpy(zero_copy_only=False), batch["block"].to_numpy(), roots
    )
    memberships = zip(
        batch["group"].to_numpy(), batch["groups"].to_numpy(zero_copy_only=False)
    )
    lower_groups = np.array(
        [set(groups[groups < group].tolist()) for group, groups in memberships]
    )
    for tile in tile_rows:
        rows = tile.start + lengths[tile].argsort()
        roots[rows] = rows[
            _find_cluster_roots(
                [lines[row] for row in rows],
                lengths[rows],
                sides[rows],
                lower_groups[rows],
                limit,
            )
        ]
    linked = np.flatnonzero(roots != np.arange(len(batch)))
    return pa.record_batch(
        {"a": batch["node"].take(linked), "b": batch["node"].take(roots[linked])}
    )


def _find_cluster_roots(
    lines: Sequence[str],
    lengths: np.ndarray,
    sides: np.ndarray,
    lower_groups: np.ndarray,
    limit: EditLimit,
) -> np.ndarray:
    """Return each line's cluster root. Lines must be sorted by ascending length.

    Each line is compared with the earlier lines that pass the length filter. Pairs already in the same
    cluster are skipped, and pairs that share a lower group are verified in that group. A line that fails
    one comparison usually fails the rest, so its remaining pairs are buffered and prefiltered in bulk.
    """
    roots = np.arange(len(lines))
    max_edits = limit.of(lengths)
    histograms = _bigram_histograms(lines)
    pending: list[tuple[int, int]] = []

    def try_merge(candidate: int, row: int) -> bool:
        pair = lines[candidate], lines[row], int(max_edits[candidate])
        if (
            roots[candidate] != roots[row]
            and _shares_segment(*pair)
            and within_edits(*pair)
        ):
            roots[roots == roots[row]] = roots[candidate]
        return roots[candidate] == roots[row]

    def flush_pending() -> None:
        if len(pending) >= MIN_SIFTED_PAIRS:
            pairs = np.array(pending)
            pairs = pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]
            pending[:] = pairs[
                maybe_within_edits(lines, *pairs.T, max_edits[pairs[:, 0]])
            ].tolist()
        while pending:
            try_merge(*pending.pop())

    for row, start in enumerate((lengths + max_edits).searchsorted(lengths).tolist()):
        if start == row:
            continue
        # Each edit removes at most two bigrams from a line and adds at most two.
        within_bound = (
            np.abs(histograms[start:row] - histograms[row]).sum(axis=1)
            <= 4 * max_edits[start:row]
        )
        candidates = (
            start + (within_bound & (sides[start:row] != sides[row])).nonzero()[0]
        )
        should_verify = lower_groups[row].isdisjoint
        while len(candidates):
            candidate, candidates = candidates[-1], candidates[:-1]
            if should_verify(lower_groups[candidate]):
                if not try_merge(candidate, row):
                    break
                candidates = candidates[roots[candidates] != roots[row]]
        pending.extend(
            (candidate, row)
            for candidate in candidates.tolist()
            if should_verify(lower_groups[candidate])
        )
        if len(pending) >= MAX_WAITING_PAIRS:
            flush_pending()
    flush_pending()
    return roots


def _bigram_histograms(lines: Sequence[str]) -> np.ndarray:
    """Return a histogram of hashed character bigrams for each line."""
    hashes, offsets = window_hashes(lines, 2)
    buckets = (offsets_to_parent_indices(offsets) << PROFILE_BITS) + (
        hashes >> np.uint32(32 - PROFILE_BITS)
    )
    counts = np.bincount(buckets, minlength=len(lines) << PROFILE_BITS).astype(np.int32)
    # Exclude the bigram starting at each line's last character, since it extends past the end of the line.
    counts[buckets[offsets[1:] - 1]] -= 1
    return counts.reshape(len(lines), -1)


def _shares_segment(shorter: str, longer: str, max_edits: int) -> bool:
    """Check if any segment `i` of `shorter` occurs in `longer`, allowing `i` edits before it and the rest after it."""
    length_diff = len(longer) - len(shorter)
    for segment in range(max_edits + 1):
        start = len(shorter) * segment // (max_edits + 1)
        end = len(shorter) * (segment + 1) // (max_edits + 1)
        left = max(-segment, length_diff - max_edits + segment)
        right = min(segment, length_diff + max_edits - segment)
        if longer.find(shorter[start:end], start + left, end + right) >= 0:
            return True
    return False
