"""Test the corpus pipeline stages individually and end to end."""

import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tastemesh.llm import queries, tokens
from tests.llm.support import DOCS_SCHEMA, edge_case_rows, create_test_df, generate_text
from tests.support import collect_sorted_tuples

SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"


def test_pipeline_packs_filtered_and_cleaned_documents(spark, tmp_path):
    rng = random.Random(13)
    texts = [generate_text(rng, 120) for _ in range(8)]
    # The password is a dummy test value.
    raw_docs = {n: f"{texts[n]}\nAll rights reserved." for n in range(5)} | {
        10: "too short",
        11: "buy it now " * 30,
        12: texts[0],
        13: f"{texts[5]}\n{texts[1]}!",
        14: f"{texts[2]} and some more",
        15: f"{texts[6]} password: hunter2hunter2",
        16: texts[3].replace(" ", "\t"),
    }
    create_test_df(
        spark, [(*row, "en", "web", 0) for row in raw_docs.items()], SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    cleaned_docs = {n: texts[n] for n in range(5)} | {
        13: texts[5],
        15: f"{texts[6]} password: [SECRET]",
    }
    tokenizer = Tokenizer.from_file(str(tokens.tokenizer_path(queries.BYTE_TOKENIZER)))
    expected = [
        (n, zlib.crc32(tokens.pack_token_ids([*tokenizer.encode(text).ids, 0])))
        for n, text in cleaned_docs.items()
    ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids_crc32")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "lost_ids"),
    [
        ("quality_rules", {9001, 9002, 9003, 9004, 9005}),
        ("line_dedup", {9007}),
        ("near_duplicates", {9005, 9007}),
        ("secret_scan", set()),
        ("packing", set()),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, lost_ids):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(*row, None, None, None) for row in edge_case_rows()]
    result = run_stage(spark, create_test_df(spark, rows, SCHEMA), "")
    output_rows = result.collect()
    assert {row[0] for row in rows} - {row.doc_id for row in output_rows} == lost_ids
    if name != "packing":
        assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in output_rows
        )
    assert run_stage(spark, create_test_df(spark, [], SCHEMA), "").collect() == []
