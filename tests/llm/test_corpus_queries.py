"""Tests for the built-in corpus queries on the supplied tables."""

import html
import re
import zlib
from hashlib import sha1, sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tastemesh.llm import queries, tokens
from tests.llm import test_jaccard_join, test_quality_rules, test_search
from tests.support import collect_sorted_tuples


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def folder(tables) -> str:
    return tables["medium"]


@pytest.fixture(scope="module")
def docs(folder) -> list[tuple]:
    return read_rows(folder, "documents", "doc_id", "text")


def test_repartitions_only_single_small_file(
    spark, folder, docs, tmp_path, monkeypatch
):
    def is_repartitioned(data_dir) -> bool:
        return (
            "Repartition"
            in queries.read_corpus_table(spark, data_dir)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    monkeypatch.setattr(queries, "MIN_TASK_BYTES", 1000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    queries.read_corpus_table(spark, folder).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    reloaded_df = queries.read_corpus_table(spark, str(tmp_path))
    assert len(reloaded_df.inputFiles()) == 4
    assert collect_sorted_tuples(reloaded_df.select("doc_id", "text")) == docs
    assert is_repartitioned(folder) and not is_repartitioned(tmp_path)
    monkeypatch.setattr(queries, "ROW_GROUP_BYTES", 1000)
    assert not is_repartitioned(folder)


def test_near_duplicate_components(spark, folder, docs):
    shingle_sets, _, components = test_jaccard_join.brute_force_join(docs, 3, 90)
    expected = [
        (doc_id, len(shingle_sets[i]), docs[min(components[i])][0])
        for i, (doc_id, _) in enumerate(docs)
    ]
    assert (
        collect_sorted_tuples(
            queries.near_duplicate_components(spark, folder).drop("n_links")
        )
        == expected
    )


def test_token_round_trip(spark, folder, docs):
    tokenizer = Tokenizer.from_file(str(tokens.tokenizer_path(queries.WORD_TOKENIZER)))
    for (doc_id, text), row in zip(
        docs,
        collect_sorted_tuples(queries.token_round_trip(spark, folder)),
        strict=True,
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(data).hexdigest()
            for data in (
                tokens.pack_token_ids(ids),
                tokenizer.decode(ids, False).encode(),
            )
        )
        assert row == (doc_id, len(ids), *digests)


def test_deduplicated_lines(spark, folder, docs):
    rows = queries.deduplicated_lines(spark, folder).collect()
    lines = [line for row in rows for line in row.text.splitlines()]
    assert len(set(lines)) == len(lines)
    assert len(lines) + sum(row.n_removed_lines for row in rows) == sum(
        text.count("\n") + 1 for _, text in docs
    )


def test_archive_round_trip(spark, folder):
    pages = [
        (page_id, source.encode())
        for page_id, source in read_rows(folder, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), sha1(payload).hexdigest(), "response", None)
        for page_id, payload in pages
    ]
    assert collect_sorted_tuples(queries.archive_round_trip(spark, folder)) == expected


def test_main_texts(spark, folder):
    def extract_article_text(source: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, extract_article_text(source))
        for page_id, source in read_rows(folder, "pages", "page_id", "html")
    ]
    assert (
        collect_sorted_tuples(
            queries.main_texts(spark, folder).select("page_id", "text")
        )
        == expected
    )


def test_toxicity_is_accurate_on_holdout_without_label_leakage(spark, folder, tmp_path):
    labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out_ids = {doc_id for doc_id in labels if predictions[doc_id].held_out}
    assert sum(labels[doc_id] for doc_id in held_out_ids) > 5
    assert (
        sum(predictions[doc_id].predicted != labels[doc_id] for doc_id in held_out_ids)
        <= 1
    )

    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    for row in queries.toxicity_scores(spark, str(tmp_path)).collect():
        assert row.score == predictions[row.doc_id].score


def test_similar_documents(spark, folder, docs):
    expected = test_search.brute_force_search(
        docs, [row for row in docs if row[0] % 100 == 0], 10
    )
    assert collect_sorted_tuples(
        queries.similar_documents(spark, folder).drop("score")
    ) == [row[:3] for row in expected]


def test_packed_pieces_waste_under_one_percent_of_capacity(spark, folder):
    pieces = queries.packed_pieces(spark, folder).collect()
    assert max(piece.offset + piece.length for piece in pieces) == 2048
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.01 * sum(piece.length for piece in pieces) / 2048
    )


def test_secret_spans(spark, folder):
    rows = queries.secret_spans(spark, folder).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert row[1:5] == (
            *map(pattern_spans.count, ("assign", "access", "hex")),
            sha256(pattern_spans.encode()).hexdigest(),
        )


def test_quality_verdicts(spark, folder, docs):
    rows = collect_sorted_tuples(queries.quality_verdicts(spark, folder))
    assert [row[:7] for row in rows] == [
        (doc_id, *test_quality_rules.reference_statistics(text))
        for doc_id, text in docs
    ]
    assert sum(row[7] for row in rows) > 0.99 * sum(not row[6] for row in rows)
