"""Test corpus queries against their reference SQL on the supplied tables and a synthetic edge-case corpus."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemesh.llm import queries
from tests.llm.support import edge_case_rows, generate_text
from tests.support import assert_same_rows, run_sql, get_reference_sql

# On the synthetic corpus, each query must return rows matching its predicate, so the comparison cannot pass vacuously.
EXPECTED_ROW_PREDICATES = {
    queries.near_duplicate_components: "component_id = 100 AND doc_id = 107 AND n_links < 7",
    queries.archive_round_trip: "record_type = 'revisit' AND payload_bytes = 1000",
    queries.quality_verdicts: "NOT base_failed AND NOT kept",
}


def generate_documents() -> pa.Table:
    """Generate edge cases, a near-duplicate chain with dissimilar ends, and long and short texts sharing a footer."""
    rng = random.Random(5)
    words = generate_text(rng, 240).split()
    footer = generate_text(rng, 30)
    chain_rows = [
        (100 + step, " ".join(words[5 * step : 5 * step + 200])) for step in range(8)
    ]
    footer_rows = [
        (
            200 + size,
            f"{generate_text(rng, 3 * size)}\n{footer.upper() if size % 3 else footer}!",
        )
        for size in range(16)
    ]
    ids, texts = zip(
        *edge_case_rows(),
        *chain_rows,
        *footer_rows,
        (300, "one two three four five six\n" * 3),
    )
    return pa.table(
        {
            "doc_id": ids,
            "text": texts,
            "source": [(None, "web")[i % 2] for i in range(len(ids))],
        }
    )


def generate_pages() -> pa.Table:
    """Generate duplicate payloads on both sides of the revisit size threshold, with null and duplicate IDs."""
    payloads = [None, "", "x" * 999, "é" * 500, "<p>long</p>" * 500]
    rows = [
        (10 * i + id_offset, payload)
        for i, payload in enumerate(payloads)
        for id_offset in (0, 1, 1, 2, 2)
    ]
    ids, sources = zip(*rows, (None, payloads[-1]))
    return pa.table(
        {
            "page_id": ids,
            "url": [f"https://example.org/{page_id}" for page_id in ids],
            "html": sources,
        }
    )


@pytest.fixture(scope="module")
def compute(spark, tables, tmp_path_factory):
    data_dirs = {
        "supplied": tables["medium"],
        "made_up": str(tmp_path_factory.mktemp("corpus")),
    }
    pq.write_table(generate_documents(), f"{data_dirs['made_up']}/documents.parquet")
    pq.write_table(generate_pages(), f"{data_dirs['made_up']}/pages.parquet")

    def run_query_and_reference(query, corpus: str) -> tuple[pa.Table, pa.Table]:
        inputs = {
            name: pq.read_table(f"{data_dirs[corpus]}/{name}.parquet")
            for name in ("documents", "pages")
        }
        expected = run_sql(get_reference_sql(query), tables["small"], **inputs)
        if corpus == "made_up":
            assert run_sql(
                f"FROM expected WHERE {EXPECTED_ROW_PREDICATES[query]}",
                tables["small"],
                expected=expected,
            ).num_rows
        return query(spark.newSession(), data_dirs[corpus]).toArrow(), expected

    return run_query_and_reference


@pytest.mark.parametrize("corpus", ["supplied", "made_up"])
@pytest.mark.parametrize("query", EXPECTED_ROW_PREDICATES)
def test_query_matches_reference_sql(outcome, query, corpus):
    assert_same_rows(*outcome)
