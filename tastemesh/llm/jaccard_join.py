"""Exact Jaccard similarity self-join of documents on their word shingles.

Signature trees find and verify similar pairs (`signature_tree`). A single tree over the whole corpus
would have every bit set in its upper levels, so Spark first partitions the documents into tiles using
prefix filtering (`tiles`): under any global shingle ordering, two similar sets share a shingle in their
prefixes. The ordering only affects how many false candidates are shuffled; it never affects recall.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
)

from tastemesh.llm import batches
from tastemesh.llm.columns import (
    document_key,
    fingerprint,
    select_id_and_text,
    pack_columns,
)
from tastemesh.llm.joins import prepare_hash_join_side
from tastemesh.llm.signature_tree import find_similar_pairs
from tastemesh.llm.tiles import (
    BLOCK_TEXTS,
    assign_candidate_groups,
    find_component_roots,
    map_tiles,
    routing_key,
)
from tastemesh.plans.components import connected_components
from tastemesh.plans.skew import top_per_group
from tastemesh.plans.staging import stage, stage_with_metrics

# Maximum number of frequent shingles to broadcast (16 bytes each). These sort last in the prefix ordering.
MAX_COMMON_SHINGLES = 250_000
PREFIX_SCHEMA = """doc_id bigint, node binary, route bigint,
    n_shingles bigint, n_indexed int, needed int, prefix array<bigint>"""
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `width` words
    yields one shingle. A null or blank text yields none and matches nothing, including its own
    duplicates. Shingles are compared by their 64-bit hashes.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component; null if all its ids are null) and `n_links` (the number of other rows it
    matches, including duplicate rows). Other columns are ignored.
    """
    prefixes, components = _find_components(docs, width, percent, block_texts)
    return prefixes.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `jaccard_components`.

    Keeps the smallest id, sorting nulls last and keeping one row on ties. Rows without words are always kept.
    """
    prefixes, components = _find_components(docs, width, percent, block_texts)
    members = prefixes.join(components, "node").groupBy(
        "component", "doc_id", document_key("node").alias("document")
    )
    members = stage(members.agg(F.count("*").alias("n_rows")), compact=True)
    canonical = top_per_group(
        members, ["component"], [asc_nulls_last("doc_id"), "document"], 1
    )
    canonical, metrics = stage_with_metrics(
        canonical, repeated=count_if(col("n_rows") > 1)
    )

    rows = pack_columns(docs, document_key().alias("document"))
    duplicates = members.join(
        canonical.filter("n_rows = 1"), "document", "left_anti"
    ).select("document")
    deduped = rows.join(prepare_hash_join_side(duplicates), "document", "left_anti")
    if metrics["repeated"]:
        # Duplicate rows of a canonical document share a key, so the anti join dropped them all. Add one back.
        deduped = deduped.union(
            rows.join(
                canonical.filter("n_rows > 1"), "document", "left_semi"
            ).dropDuplicates(["document"])
        )
    return deduped.select("row.*")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted hashes. Long shingles, which tend to be rare, sort first."""
    words = batches.split_texts(
        pc.ascii_ltrim(pc.ascii_lower(texts), batches.ASCII_SPACES)
    )
    vocab = pc.ascii_rtrim(words.distinct, batches.ASCII_SPACES).cast(pa.large_binary())
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, batches.as_strings(vocab)), np.uint64, len(vocab)
    )
    word_lengths = np.minimum(pc.binary_length(vocab).to_numpy(), 127 // width).astype(
        np.uint8
    )

    # Pad each text with `width` empty words so that a short text's only shingle is just its first window.
    n_words = np.diff(words.bounds)
    starts = batches.lengths_to_offsets(n_words + width)
    positions = batches.concat_ranges(starts[:-1], n_words)
    hashes = np.zeros(starts[-1] + width, np.uint64)
    lengths = np.zeros(starts[-1] + width, np.uint8)
    hashes[positions], lengths[positions] = (
        word_hashes[words.codes],
        word_lengths[words.codes],
    )

    window_hashes = np.zeros(starts[-1], np.uint64)
    length_rank = np.full(starts[-1], 127, np.uint8)
    for offset in range(width):
        window_hashes = (
            window_hashes ^ (window_hashes >> 29) ^ hashes[offset : offset - width]
        ) * HASH_MULTIPLIER
        length_rank -= lengths[offset : offset - width]
    shingles = ((length_rank.astype(np.uint64) << 56) | (window_hashes >> 8)).view(
        np.int64
    )
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return [
        batches.sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _find_components(
    docs: DataFrame, width: int, percent: int, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's prefix and text fingerprint (`node`), and each linked node's component and link count."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity a percentage from 1 to 100."
        )
    texts = select_id_and_text(docs)
    prefix_fn = partial(
        _extract_prefixes,
        width=width,
        percent=percent,
        common=_broadcast_common_shingles(texts, width),
    )
    keyed = texts.select(
        "doc_id", fingerprint("text").alias("node"), routing_key("text"), "text"
    )
    prefixes = stage(keyed.mapInArrow(prefix_fn, PREFIX_SCHEMA), compact=True)

    members = assign_candidate_groups(
        indexed=prefixes.select(
            "route", explode(F.slice("prefix", 1, col("n_indexed"))).alias("key")
        ),
        probing=prefixes.select("route", explode("prefix").alias("key")),
    )
    min_overlaps = prefixes.groupBy("route").agg(F.min("needed").alias("needed"))
    members = members.join(min_overlaps, "route").filter("n_keys >= needed")
    join_fn = partial(_join_tiles, width=width, percent=percent)
    edges = stage(
        map_tiles(
            texts, members, join_fn, "a binary, b binary, partners bigint", block_texts
        ),
        compact=True,
    )

    occurrences = prefixes.filter("n_shingles > 0").select(
        "node", "doc_id", lit(1).alias("partners")
    )
    nodes = occurrences.unionByName(
        edges.selectExpr("a AS node", "partners"), allowMissingColumns=True
    ).groupBy("node")
    linked = nodes.agg(
        F.min("doc_id").alias("first_id"), (F.sum("partners") - 1).alias("n_links")
    ).filter("n_links > 0")
    labelled = linked.join(connected_components(edges.filter("a != b")), "node", "left")
    labelled = stage(labelled.withColumn("component", coalesce("component", "node")))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return prefixes, labelled.join(
        prepare_hash_join_side(component_ids), "component"
    ).drop("first_id")


def _broadcast_common_shingles(texts: DataFrame, width: int) -> Broadcast:
    """Broadcast the shingles that repeat most often within batches, sorted by hash, along with their counts."""

    def count_repeated(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(rows):
            sets = shingle_sets(batch["text"].unique(), width)
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "n": counts[counts > 1]}
            )

    by_shingle = (
        texts.select("text")
        .mapInArrow(count_repeated, "shingle bigint, n bigint")
        .groupBy("shingle")
    )
    top_shingles = (
        by_shingle.agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    table = stage(top_shingles, compact=True).toArrow().sort_by("shingle")
    # Append a sentinel larger than any shingle so that binary search always returns a valid index.
    shingles = np.append(table["shingle"].to_numpy(), np.iinfo(np.int64).max)
    return texts.sparkSession.sparkContext.broadcast(
        (shingles, np.append(table["n"].to_numpy(), 0))
    )


def _extract_prefixes(
    rows: Iterator[pa.RecordBatch], width: int, percent: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each text's prefix (its rarest shingles) for prefix filtering.

    A prefix overlaps the first `n_indexed` shingles of every similar text of equal or smaller size.
    Prefixes are extended slightly beyond the length that guarantees one shared shingle. Each extra
    position raises the required overlap (`needed`) by one, which prunes texts that share only a
    phrase or a short passage with others.
    """

    def prefix_extension(sizes: np.ndarray) -> np.ndarray:
        return sizes * percent * (100 - percent) // 30_000

    shingles, counts = common.value
    for batch in batches.slice_batches(rows):
        sets = shingle_sets(batch["text"], width)
        sizes = np.array([len(hashes) for hashes in sets])
        n_probing = np.minimum(
            sizes * (100 - percent) // 100 + 1 + prefix_extension(sizes), sizes
        )
        n_indexed = np.minimum(
            sizes * (100 - percent) // (100 + percent) + 1 + prefix_extension(sizes),
            sizes,
        )
        min_overlap = 1 + prefix_extension(sizes * percent // 100)
        prefixes = []
        for hashes, length in zip(sets, n_probing):
            indices = np.searchsorted(shingles, hashes)
            prefixes.append(
                hashes[
                    np.argsort(
                        counts[indices] * (shingles[indices] == hashes), kind="stable"
                    )[:length]
                ]
            )
        prefix = batches.lists(
            np.concatenate(prefixes), batches.lengths_to_offsets(n_probing)
        )
        key_cols = {name: batch[name] for name in ("doc_id", "node", "route")}
        size_cols = {
            "n_shingles": sizes,
            "n_indexed": n_indexed.astype(np.int32),
            "needed": min_overlap.astype(np.int32),
        }
        yield pa.record_batch(key_cols | size_cols | {"prefix": prefix})


def _join_tiles(
    batch: pa.RecordBatch, tile_rows: list[slice], width: int, percent: int
) -> pa.RecordBatch:
    """Return each matched text `a` with its component root `b` and match count `partners` within its tile.

    Each pair is counted once: in the lowest group containing both texts, in the tile for their blocks.
    """
    sets = shingle_sets(batch["text"], width)
    copies, group, block = (
        batch[name].to_numpy() for name in ("copies", "group", "block")
    )
    groups = batch["groups"].flatten().to_numpy()
    group_offsets = batches.lengths_to_offsets(
        batch["groups"].value_lengths().to_numpy()
    )
    exclusion_keys = []
    for row, ((start, end), is_cross_block) in enumerate(
        zip(pairwise(group_offsets), batch["across"].to_pylist())
    ):
        lower_groups = groups[start:end][groups[start:end] < group[row]]
        exclusion_keys.append(
            np.append(lower_groups, group[row] + block[row])
            if is_cross_block
            else lower_groups
        )

    roots = np.arange(len(batch))
    match_counts = np.zeros(len(batch), np.int64)
    for rows in tile_rows:
        pairs = find_similar_pairs(sets[rows], exclusion_keys[rows], percent)
        if pairs.size:
            roots[rows] = rows.start + find_component_roots(
                rows.stop - rows.start, *pairs
            )
            np.add.at(
                match_counts[rows], pairs.ravel(), copies[rows][pairs[::-1].ravel()]
            )
    linked = np.flatnonzero(match_counts)
    nodes = batch["node"]
    return pa.record_batch(
        {
            "a": nodes.take(linked),
            "b": nodes.take(roots[linked]),
            "partners": match_counts[linked],
        }
    )
