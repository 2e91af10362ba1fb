"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own partition, so building the index needs no shuffle. Shards store only raw
counts. Document frequencies and the mean length are aggregated across all shards, so scores are
independent of sharding and the per-shard top-k results (`wand`) merge into the exact global top-k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
)

from tastemesh.functions.shapes import total
from tastemesh.llm import batches
from tastemesh.llm.columns import select_id_and_text, null_to_empty
from tastemesh.llm.joins import prepare_hash_join_side
from tastemesh.llm.wand import Shard
from tastemesh.plans.skew import top_per_group
from tastemesh.plans.staging import stage, stage_with_metrics

# Postings consist of shard-local document indices and term frequencies, in posting list order.
# Each array is stored as little-endian unsigned integers of the smallest width that fits.
SHARD_SCHEMA = """shard int, total_length bigint, doc_ids array<bigint>, doc_lengths array<int>,
    terms array<string>, list_lengths array<int>, posting_docs binary, posting_counts binary"""
# Fixed-point unit for scores. Summing integer multiples of it is exact, so identical documents tie exactly.
SCORE_UNIT = 2.0**-30
# A lane is a partition of shards searched by one task. More shards per lane improve pruning and
# reduce query replication, but make task retries more expensive.
SHARDS_PER_LANE = 32


@dataclass(frozen=True)
class InvertedIndex:
    """An inverted index with one row per shard, which can be saved as Parquet and reloaded with `of_shards`."""

    shards: DataFrame
    n_shards: int
    n_docs: int
    total_length: int

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = 7 * 2**20) -> "InvertedIndex":
        """Index the `text` column in shards of about `shard_bytes` of input. Terms are lowercased alphanumeric runs.

        Null and empty texts count as documents but never match. Rows with null or duplicate ids are
        indexed like any other document. Other columns are ignored.
        """
        shards = select_id_and_text(docs).mapInArrow(
            partial(_index_shards, shard_bytes=shard_bytes), SHARD_SCHEMA
        )
        return cls.of_shards(stage(shards, compact=True, wide=True))

    @classmethod
    def of_shards(cls, shards: DataFrame) -> "InvertedIndex":
        return cls(
            shards,
            *shards.agg(
                F.count("*"), total(size("doc_lengths")), total("total_length")
            ).first(),
        )

    def term_weights(self) -> DataFrame:
        """Return each `term` with its global inverse document frequency as `weight`, which is always positive."""
        shard_doc_freqs = self.shards.select(
            inline(arrays_zip("terms", "list_lengths")).alias("term", "n")
        )
        doc_freq = F.sum("n")
        return shard_doc_freqs.groupBy("term").agg(
            log1p((self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 2_000_000,
    ) -> DataFrame:
        """Return the top `k` documents per (`query_id`, `text`) row as `query_id`, 1-based `rank`, `doc_id` and `score`.

        Query terms are deduplicated. A document must contain at least one of them to match, so a null
        or empty query returns no rows. Ties are broken by ascending id, nulls last. Rows with null or
        duplicate query ids each get their own results.

        Queries are processed in blocks of about `block_terms` terms. Each block is replicated to a few
        lanes (partitions of shards), and within a lane a query's pruning threshold carries over between
        shards. Blocks run sequentially, so only one shuffled copy of the index is on disk at a time.
        """
        texts = queries.select(
            col("query_id").cast("bigint"), null_to_empty("text").alias("text")
        )
        tokenized = texts.mapInArrow(
            _query_terms, "query_id bigint, terms array<string>"
        )
        keyed_queries = tokenized.withColumn("query", monotonically_increasing_id())
        tokenized, metrics = stage_with_metrics(
            keyed_queries, compact=True, terms=total(size("terms"))
        )
        query_terms = tokenized.select(
            "query", "query_id", explode("terms").alias("term")
        )
        query_terms = query_terms.join(
            prepare_hash_join_side(self.term_weights()), "term"
        )
        weighted = query_terms.groupBy("query", "query_id").agg(
            collect_list(struct("term", "weight")).alias("asked")
        )

        n_blocks = max(1, ceil(metrics["terms"] / block_terms))
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_lanes = max(
            1, min(self.n_shards, parallelism), ceil(self.n_shards / SHARDS_PER_LANE)
        )
        search_lane = partial(
            _search_lane,
            k=k,
            k1=k1,
            b=b,
            mean_length=self.total_length / max(self.n_docs, 1),
        )
        if n_blocks > 1:
            weighted = stage(weighted, compact=True)

        def search_block(block: int) -> DataFrame:
            block_queries = weighted.filter(pmod(F.hash("query"), n_blocks) == block)
            block_queries = block_queries.withColumn(
                "lane", explode(sequence(lit(0), lit(n_lanes - 1)))
            )
            shards = self.shards.withColumn("lane", col("shard") % n_lanes)
            rows = block_queries.unionByName(shards, allowMissingColumns=True)
            queries_first = rows.repartitionById(n_lanes, "lane").sortWithinPartitions(
                "shard"
            )
            hits = queries_first.mapInArrow(
                search_lane,
                "query bigint, query_id bigint, doc_id bigint, score double",
            )
            top_hits = top_per_group(
                hits, ["query"], [desc("score"), asc_nulls_last("doc_id")], k
            )
            return stage(
                top_hits.select("query_id", "rank", "doc_id", "score"), compact=True
            )

        return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _index_shards(
    rows: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    sized_batches = ((batch, batch.nbytes) for batch in batches.slice_batches(rows))
    for shard_id, chunk in enumerate(
        batches.chunk_by_size(sized_batches, shard_bytes),
        TaskContext.get().partitionId(),
    ):
        docs = pa.concat_batches(chunk)
        # Documents of similar length score similarly, so sorting by length tightens the block-max bounds.
        docs = docs.take(pc.sort_indices(pc.binary_length(docs["text"])))
        terms = batches.extract_terms(batches.split_texts(docs["text"]))
        term_doc_keys = terms.codes.astype(np.int64) * len(
            docs
        ) + batches.offsets_to_parent_indices(terms.bounds)
        postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
        arrays = {
            "doc_ids": docs["doc_id"],
            "doc_lengths": np.diff(terms.bounds).astype(np.int32),
            "terms": terms.distinct.cast(pa.string()),
            "list_lengths": np.bincount(postings // len(docs)).astype(np.int32),
        }
        row = {
            name: batches.lists(values, [0, len(values)])
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "total_length": [len(terms.codes)],
            }
            | row
            | {
                "posting_docs": [_pack_uints(postings % len(docs))],
                "posting_counts": [_pack_uints(term_freqs)],
            }
        )


def _pack_uints(values: np.ndarray) -> bytes:
    return values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    ).tobytes()


def _unpack_uints(buffer: pa.Buffer, count: int) -> np.ndarray:
    return np.frombuffer(buffer, f"<u{len(buffer) // count if count else 1}").astype(
        np.intp
    )


def _query_terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        terms = batches.extract_terms(batches.split_texts(batch["text"]))
        query_term_keys = batches.sorted_distinct(
            batches.offsets_to_parent_indices(terms.bounds).astype(np.int64) << 32
            | terms.codes
        )
        term_strings = terms.distinct.cast(pa.string()).take(
            query_term_keys & 0xFFFFFFFF
        )
        distinct_terms = batches.lists(
            term_strings,
            np.searchsorted(query_term_keys >> 32, np.arange(len(batch) + 1)),
        )
        yield pa.record_batch({"query_id": batch["query_id"], "terms": distinct_terms})


def _search_lane(
    rows: Iterator[pa.RecordBatch], k: int, k1: float, b: float, mean_length: float
) -> Iterator[pa.RecordBatch]:
    """Buffer a block of queries in compact form, then search one shard at a time. Query rows must precede shard rows."""
    query_batches: list[_QueryBatch] = []
    for batch in rows:
        n_queries = batch["shard"].null_count
        if n_queries:
            query_batches.append(_QueryBatch(batch.slice(0, n_queries), k))
        for row in batch.slice(n_queries).to_struct_array() if query_batches else ():
            shard = _open_shard(row, k1, b, mean_length)
            for query_batch in query_batches:
                query_batch.search(shard, row["terms"].values, row["doc_ids"].values)
    yield from (query_batch.results() for query_batch in query_batches)


def _open_shard(row: pa.StructScalar, k1: float, b: float, mean_length: float) -> Shard:
    list_lengths = row["list_lengths"].values.to_numpy()
    packed_postings = (row[f"posting_{name}"] for name in ("docs", "counts"))
    docs, term_freqs = (
        _unpack_uints(packed.as_buffer(), list_lengths.sum())
        for packed in packed_postings
    )
    length_norms = k1 * (1 - b + b * row["doc_lengths"].values.to_numpy() / mean_length)
    impacts = term_freqs * (k1 + 1) / (term_freqs + length_norms[docs])
    return Shard(len(length_norms), list_lengths, docs, impacts)


class _QueryBatch:
    """A batch of queries and their running top-k hits, each stored as (negated score, id is null, id)."""

    def __init__(self, queries: pa.RecordBatch, k: int):
        terms, weights = queries["asked"].flatten().flatten()
        # Copy the data so the input batch can be freed, storing each distinct term and its weight once.
        self._queries = queries.select(["query", "query_id"]).take(
            np.arange(len(queries))
        )
        self._k = k
        self._terms = terms.dictionary_encode()
        self._weights = np.empty(len(self._terms.dictionary))
        self._weights[self._terms.indices.to_numpy()] = weights.to_numpy() / SCORE_UNIT
        self._bounds = batches.lengths_to_offsets(
            queries["asked"].value_lengths().to_numpy()
        )
        self._hits: list[list[tuple]] = [[] for _ in range(len(queries))]
        self._best = np.ones((len(queries), k))

    def search(self, shard: Shard, terms: pa.Array, doc_ids: pa.Array) -> None:
        codes = self._terms.indices.to_numpy()
        list_ids = (
            pc.index_in(self._terms.dictionary, terms).fill_null(-1).to_numpy()[codes]
        )
        offsets = batches.lengths_to_offsets(list_ids >= 0)[self._bounds]
        weights = self._weights[codes[list_ids >= 0]]
        list_ids = list_ids[list_ids >= 0]
        ids = doc_ids.to_pylist()
        id_ranks = pc.rank(doc_ids).to_numpy()
        for query, hits in enumerate(self._hits):
            term_slice = slice(offsets[query], offsets[query + 1])
            docs, scores = shard.search(
                list_ids[term_slice], weights[term_slice], self._best[query]
            )
            if len(docs):
                top = np.lexsort((id_ranks[docs], -scores))[: self._k]
                shard_hits = [
                    (-score, ids[doc] is None, ids[doc] or 0)
                    for doc, score in zip(docs[top], scores[top])
                ]
                hits[:] = sorted(hits + shard_hits)[: self._k]
                self._best[query, -len(hits) :] = [-hit[0] for hit in reversed(hits)]

    def results(self) -> pa.RecordBatch:
        hits = [hit for query_hits in self._hits for hit in query_hits]
        query_indices = np.repeat(
            np.arange(len(self._hits)), [len(query_hits) for query_hits in self._hits]
        )
        query_keys = self._queries.select(["query", "query_id"]).take(query_indices)
        ids = pa.array(
            [None if is_null else doc_id for _, is_null, doc_id in hits], pa.int64()
        )
        scores = pa.array([-hit[0] * SCORE_UNIT for hit in hits], pa.float64())
        return query_keys.append_column("doc_id", ids).append_column("score", scores)
