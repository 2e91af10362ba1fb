"""Test held-out toxicity accuracy and offending sentence spans. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from tastemesh.llm.toxicity import BIAS, ToxicityModel, fit_toxicity
from tests.llm.support import edge_case_rows, create_test_df, sort_rows, generate_text
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_document(doc_id: int) -> tuple[str, list[str]]:
    """Return a document and its toxic sentences. Every fifth document has two insults with unique suffixes."""
    rng = random.Random(doc_id)
    sentences = [f"É {generate_text(rng, 8)}." for _ in range(rng.randrange(2, 30))]
    toxic_indices = (
        sorted(rng.sample(range(len(sentences)), 2)) if doc_id % 5 == 0 else []
    )
    for index in toxic_indices:
        sentences[index] = (
            f"{generate_text(rng, 4)} {rng.choice(['Zorgh', 'quüxw'])}{generate_text(rng, 1, 10**9)} {generate_text(rng, 3)}!"
        )
    return " ".join(sentences), [sentences[index] for index in toxic_indices]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs_df = create_test_df(
        spark,
        [(doc_id, generate_document(doc_id)[0]) for doc_id in range(600)]
        + edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
        (9003, 1),
        (9006, 0),
        (9006, 0),
        (77_777, 1),
    ]
    return fit_toxicity(
        docs_df, create_test_df(spark, labels, LABELS_SCHEMA), max_rows_per_class=200
    )


def test_classifies_held_out_documents_and_locates_toxic_spans(spark, model):
    doc_ids = range(1000, 1300)
    for row in model.score(
        create_test_df(
            spark, [(doc_id, generate_document(doc_id)[0]) for doc_id in doc_ids]
        )
    ).collect():
        text, toxic_sentences = generate_document(row.doc_id)
        assert row.predicted == bool(toxic_sentences)
        assert [
            text[span.start : span.end].strip() for span in row.offending
        ] == toxic_sentences


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = ". ".join(
        generate_text(random.Random(seed), 10) for seed in range(3000)
    )
    scored_df = model.score(
        create_test_df(
            spark, [(1, clean_text), (2, f"{clean_text}. Zorghba! Quüxwde!")]
        )
    )
    assert collect_sorted_tuples(scored_df.select("doc_id", "predicted")) == [
        (1, 0),
        (2, 1),
    ]


def test_combines_sentence_scores_with_noisy_or(spark):
    # "no" makes a sentence toxic with probability 1/3 and "ha" with 3/5; the leak probability is 1/10.
    ngrams = np.array([int.from_bytes(word, "little") for word in (b" ha ", b" no ")])
    weights = np.log((1 + np.exp(BIAS)) / np.array([2 / 5, 2 / 3]) - 1) - BIAS
    row = (
        ToxicityModel(ngrams, weights, -np.log(0.9))
        .score(create_test_df(spark, [(1, "Oh. Ah, HA!\nno way")]))
        .first()
    )
    assert row.score == pytest.approx(1 - 0.9 * 2 / 5 * 2 / 3)
    assert [tuple(span) for span in row.offending] == [(4, 12, pytest.approx(3 / 5))]


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    scored_df = model.score(create_test_df(spark, edge_case_rows()))
    assert collect_sorted_tuples(scored_df.select("doc_id", "predicted")) == sort_rows(
        (doc_id, 0) for doc_id, _ in edge_case_rows()
    )
    assert (
        collect_sorted_tuples(
            scored_df.filter("doc_id IN (9001, 9002)").select("score")
        )
        == [(-np.expm1(-model.leak),)] * 2
    )


def test_model_fitted_on_empty_data_predicts_non_toxic(spark):
    model = fit_toxicity(
        create_test_df(spark, []), create_test_df(spark, [], LABELS_SCHEMA)
    )
    assert model.score(create_test_df(spark, [])).collect() == []
    assert (
        model.score(create_test_df(spark, [(1, generate_document(0)[0])])).first().score
        < 0.01
    )
