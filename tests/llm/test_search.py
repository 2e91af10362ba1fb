"""Test BM25 search against brute-force scoring of every document."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from tastemesh.llm.search import InvertedIndex, _search_lane
from tastemesh.llm.wand import Shard
from tests.llm.support import edge_case_rows, create_test_df, sort_rows, generate_text
from tests.support import collect_sorted_tuples

QUERIES_SCHEMA = "query_id bigint, text string"


def terms(text: str | None) -> Counter:
    return Counter(
        regex.findall(r"[\pL\pM\pN]+", "".join(char.lower()[0] for char in text or ""))
    )


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_terms = [(doc_id, terms(text)) for doc_id, text in docs]
    avg_doc_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.log(1 + (len(doc_terms) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def compute_bm25(query_terms: Counter, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return math.fsum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in query_terms.keys() & tf.keys()
        )

    rows = []
    for query_id, query_terms in (
        (query_id, terms(text)) for query_id, text in queries
    ):
        top_k = sorted(
            (-compute_bm25(query_terms, tf), doc_id is None, doc_id or 0)
            for doc_id, tf in doc_terms
        )[:k]
        hits = [
            (None if is_null_id else doc_id, -neg_score)
            for neg_score, is_null_id, doc_id in top_k
            if neg_score
        ]
        rows += [(query_id, rank, *hit) for rank, hit in enumerate(hits, 1)]
    return sort_rows(rows)


@pytest.mark.parametrize(("partitions", "block_terms"), [(1, 10**6), (19, 2000)])
def test_top_ten_match_brute_force_regardless_of_partitioning(
    spark, partitions, block_terms
):
    rng = random.Random(9)
    docs = [
        (n, generate_text(rng, rng.choice([3, 20, 200]))) for n in range(500)
    ] + edge_case_rows()
    docs += [(n, "Many copies, all tied.") for n in (None, *range(630, 600, -1))]
    queries = [
        *docs[:500:25],
        *edge_case_rows(),
        (700, "tied"),
        (701, "unheard"),
        (702, "de"),
    ]
    index = InvertedIndex.build(create_test_df(spark, docs).repartition(partitions))
    assert (index.n_shards, index.n_docs) == (partitions, len(docs))
    actual = collect_sorted_tuples(
        index.search(
            create_test_df(spark, queries, QUERIES_SCHEMA), block_terms=block_terms
        )
    )
    expected = brute_force_search(docs, queries, 10)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


def test_score_upper_bounds_prune_most_documents():
    rng, n_docs = np.random.default_rng(10), 4000
    impacts = (
        rng.random((60, n_docs)) < np.geomspace(0.9, 0.002, 60)[:, None]
    ) * rng.uniform(1, 2, (60, n_docs))
    weights, (term_ids, doc_ids) = np.linspace(100, 6000, 60), np.nonzero(impacts)
    shard = Shard(n_docs, np.bincount(term_ids), doc_ids, impacts[term_ids, doc_ids])
    hit_ids, scores = shard.search(np.arange(60), weights, np.ones(10))
    exact_scores = np.rint(weights[:, None] * impacts).sum(axis=0)
    assert dict(zip(hit_ids, scores)) == {
        doc_id: exact_scores[doc_id]
        for doc_id in np.flatnonzero(exact_scores >= np.sort(exact_scores)[-10])
    }
    assert shard.n_scored < n_docs / 4


def test_shards_are_written_in_small_row_groups(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    index = InvertedIndex.build(
        session.range(0, 30, 1, 1).selectExpr("id AS doc_id", "'word' AS text"),
        shard_bytes=1,
    )
    (metadata,) = (
        pq.read_metadata(uri.removeprefix("file:")) for uri in index.shards.inputFiles()
    )
    assert index.n_shards == 30
    assert (
        max(metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)) <= 4
    )


def test_search_does_not_retain_query_batches_in_memory():
    query_terms = [[{"term": f"term{n}", "weight": 1.0} for n in range(500)]] * 50
    allocated_bytes = []

    def generate_batches():
        for _ in range(10):
            ids = pa.array(range(50))
            null_shards = pa.nulls(50, pa.int32())
            yield pa.record_batch(
                {
                    "query": ids,
                    "query_id": ids,
                    "asked": query_terms,
                    "shard": null_shards,
                }
            )
            allocated_bytes.append(pa.total_allocated_bytes())

    assert not any(map(len, _search_lane(generate_batches(), 10, 1.2, 0.75, 1.0)))
    assert allocated_bytes[-1] - allocated_bytes[0] < 3 * pa.array(query_terms).nbytes


def test_empty_input_returns_no_rows(spark):
    sample_rows = [(1, "word")]
    for docs, queries in (
        ([], sample_rows),
        ([(1, None)], sample_rows),
        (sample_rows, []),
    ):
        assert (
            InvertedIndex.build(create_test_df(spark, docs))
            .search(create_test_df(spark, queries, QUERIES_SCHEMA))
            .collect()
            == []
        )
