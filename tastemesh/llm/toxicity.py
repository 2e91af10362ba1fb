"""Toxicity classification by multiple-instance learning: a sentence model trained on document labels.

A document is toxic if any of its sentences is, so its score is the noisy-or of its sentence scores.
Fitting this to document labels trains a logistic model to identify the toxic sentences. Features
are byte n-grams of words, which generalize to inflected forms. Weights are non-negative, so
harmless words around an insult cannot lower its score. A sentence with no matching n-gram has
probability zero, so length alone never makes a document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    xxhash64,
)

from tastemesh.functions.shapes import total
from tastemesh.llm import batches
from tastemesh.llm.columns import select_id_and_text
from tastemesh.plans.staging import stage, stage_with_metrics

SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]”»]*\s*$|\n"""
# At most eight bytes, so that an n-gram can be used directly as a 64-bit key.
NGRAM_BYTE_LENGTHS = range(4, 9)
# Feature selection thresholds: toxic-to-clean frequency ratio, and log-likelihood ratio against chance.
MIN_LIFT, MIN_SURPRISE = 4, 9
STEPS, LEARNING_RATE = 300, 0.3
PENALTY = 5.0
# Logit of a sentence with no features. Fixed so that the penalty has the same effect on any sample.
BIAS = -3.0
THRESHOLD = 0.5


class Sentences(NamedTuple):
    """Sentence segmentation of a batch of texts: start byte positions, per-text sentence offsets, and terms."""

    starts: np.ndarray
    bounds: np.ndarray
    terms: batches.EncodedPieces
    sentence_of_term: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        words = batches.split_texts(texts)
        ends_sentence = pc.match_substring_regex(
            words.distinct, SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False)
        starts_sentence = np.append(True, ends_sentence[words.codes])
        starts_sentence[words.bounds] = True
        first_words = np.flatnonzero(starts_sentence[:-1])
        terms = batches.extract_terms(words)
        starts = words.starts[first_words]
        sentence_of_term = np.searchsorted(starts, terms.starts, "right") - 1
        return cls(
            starts, np.searchsorted(first_words, words.bounds), terms, sentence_of_term
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted noisy-or model: sorted `grams`, their `weights`, and the `leak` (baseline document hazard)."""

    grams: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5) and `offending` sentences per row.

        Offending sentences have `start` and `end` character offsets and a `score`. They are the sentences
        scoring at least 0.5, or the top-scoring ones if a document predicted toxic has none. Null or empty
        texts get the minimum score, given by the leak. Ids, duplicate rows and other columns do not affect scores.
        """
        schema = "doc_id bigint, score double, offending array<struct<start: bigint, end: bigint, score: double>>"
        scored = select_id_and_text(docs).mapInArrow(self._score_batches, schema)
        predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
        return scored.select("doc_id", "score", predicted, "offending")

    def _score_batches(
        self, rows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(rows):
            starts, offsets, terms, sentence_of_term = Sentences.of(batch["text"])
            term_indices, features = _extract_features(terms.distinct, self.grams)
            term_weights = np.bincount(
                term_indices, self.weights[features], len(terms.distinct)
            )
            hazards = _compute_hazards(
                np.bincount(sentence_of_term, term_weights[terms.codes], len(starts))
            )
            doc_indices = batches.offsets_to_parent_indices(offsets)
            scores = _hazard_to_probability(
                self.leak + np.bincount(doc_indices, hazards, len(batch))
            )
            max_hazards = np.zeros(len(batch))
            np.maximum.at(max_hazards, doc_indices, hazards)
            is_candidate = (_hazard_to_probability(hazards) >= THRESHOLD) | (
                hazards == max_hazards[doc_indices]
            )
            flagged = np.flatnonzero(is_candidate & (scores[doc_indices] >= THRESHOLD))

            data, text_starts = batches.to_byte_buffer(batch["text"])
            byte_offsets = np.stack(
                [
                    text_starts[doc_indices[flagged]],
                    starts[flagged],
                    np.append(starts, len(data))[flagged + 1],
                ]
            )
            # Convert to character offsets by subtracting UTF-8 continuation bytes (10xxxxxx).
            doc_start, start, end = byte_offsets - np.searchsorted(
                np.flatnonzero(data >> 6 == 0b10), byte_offsets
            )
            spans = pa.record_batch(
                {
                    "start": start - doc_start,
                    "end": end - doc_start,
                    "score": _hazard_to_probability(hazards[flagged]),
                }
            )
            offending = batches.lists(
                spans.to_struct_array(), np.searchsorted(flagged, offsets)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "offending": offending}
            )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 5000,
    max_features: int = 8192,
) -> ToxicityModel:
    """Train a model using only `labels` (`doc_id`, `toxic`) and the `text` of the labeled documents.

    Up to `max_rows_per_class` documents per class are sampled by id hash and reweighted to the true
    class distribution. Label rows containing nulls are ignored, and a document with multiple labels
    is toxic if any of them is. Without toxic examples, every text scores near 0.
    """
    sample, class_weights = _sample_training_data(
        select_id_and_text(docs), labels, max_rows_per_class
    )
    grams, lifts = _select_ngram_features(sample, max_features)
    schema = "order bigint, toxic boolean, sentences array<int>, features array<int>"
    bags = sample.withColumn("order", xxhash64("text", "toxic")).mapInArrow(
        partial(_build_feature_bags, grams=grams), schema
    )
    # Sort so that floating-point sums are bitwise reproducible regardless of partitioning.
    weights, leak = _maximise_likelihood(
        bags.toArrow().sort_by("order"), class_weights, lifts
    )
    return ToxicityModel(grams[weights > 0], weights[weights > 0], leak)


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return the logistic model's hazard for each sum of weights, minus its hazard with no features."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert a hazard `-log(1 - p)` to its probability `p`. Hazards are additive under noisy-or."""
    return -np.expm1(-hazards)


def _extract_ngrams(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of term indices and byte n-grams, padding each term with a space on both sides.

    N-grams ending just before the trailing space are skipped, to distinguish a prefix from a whole word.
    """
    space, separator = (pa.scalar(text, terms.type) for text in (" ", ""))
    data, offsets = batches.to_byte_buffer(
        pc.binary_join_element_wise(space, terms, space, separator)
    )
    term_indices = batches.offsets_to_parent_indices(offsets)
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    masks = np.array([256**size - 1 for size in NGRAM_BYTE_LENGTHS], np.uint64)
    remaining_bytes = (offsets[term_indices + 1] - np.arange(len(data)))[:, None]
    lengths = np.array(NGRAM_BYTE_LENGTHS)
    positions, length_indices = np.nonzero(
        (remaining_bytes == lengths) | (remaining_bytes > lengths + 1)
    )
    return term_indices[positions], (windows[positions] & masks[length_indices]).view(
        np.int64
    )


def _extract_features(
    terms: pa.Array, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term and feature indices of each n-gram found in the sorted `grams`, ordered by term."""
    term_indices, term_grams = _extract_ngrams(terms)
    feature_indices = np.searchsorted(grams, term_grams)
    in_vocabulary = np.append(grams, 0)[feature_indices] == term_grams
    return term_indices[in_vocabulary], feature_indices[in_vocabulary].astype(np.int32)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of distinct (`text`, `toxic`) rows and the (clean, toxic) class weights."""
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    doc_labels, counts = stage_with_metrics(doc_labels, toxic=count_if("toxic"))
    clean, toxic = (
        doc_labels.filter(condition).orderBy(xxhash64("doc_id")).limit(max_rows)
        for condition in ("NOT toxic", "toxic")
    )
    sampled_docs = docs.join(broadcast(stage(clean.union(toxic))), "doc_id")
    sample = (
        sampled_docs.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .filter("text != ''")
    )
    class_sizes = np.array([counts["count"] - counts["toxic"], counts["toxic"]])
    weights = np.maximum(class_sizes / max_rows, 1)
    return (
        stage(sample.select("text", "toxic").distinct(), compact=True),
        weights / weights.min(),
    )


def _select_ngram_features(
    sample: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most significantly overrepresented in toxic documents, sorted, and their lifts.

    A word counts once per distinct preceding word, so duplicates and shared passages do not inflate counts.
    """

    def extract_bigrams(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(rows):
            terms = batches.extract_terms(batches.split_texts(batch["text"]))
            doc_indices = batches.offsets_to_parent_indices(terms.bounds)
            term = terms.distinct.cast(pa.string()).take(terms.codes)
            previous_term = term.take(
                np.maximum(np.arange(len(term)) - 1, terms.bounds[doc_indices])
            )
            yield pa.record_batch(
                {
                    "term": term,
                    "before": previous_term,
                    "toxic": batch["toxic"].take(doc_indices),
                }
            )

    def count_ngrams(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            term_indices, grams = _extract_ngrams(batch["term"])
            distinct_grams, gram_indices = np.unique(grams, return_inverse=True)
            toxic, clean = (
                np.bincount(gram_indices, batch[name].to_numpy()[term_indices])
                for name in ("toxic", "clean")
            )
            yield pa.record_batch(
                {
                    "gram": distinct_grams,
                    "toxic": toxic.astype(np.int64),
                    "clean": clean.astype(np.int64),
                }
            )

    bigrams_by_term = (
        sample.mapInArrow(extract_bigrams, "term string, before string, toxic boolean")
        .distinct()
        .groupBy("term")
    )
    term_counts = bigrams_by_term.agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    term_counts, totals = stage_with_metrics(
        term_counts, compact=True, toxic=total("toxic"), clean=total("clean")
    )
    toxic_fraction = (totals["toxic"] + 1) / (totals["toxic"] + totals["clean"] + 2)

    gram_counts = term_counts.mapInArrow(
        count_ngrams, "gram bigint, toxic bigint, clean bigint"
    ).groupBy("gram")
    gram_counts = gram_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood_term(count: Column, fraction: float) -> Column:
        return coalesce(count * log(count / ((toxic + clean) * fraction)), lit(0))

    lift = toxic / toxic_fraction / ((clean + 0.5) / (1 - toxic_fraction))
    scored = gram_counts.withColumns(
        {
            "lift": lift,
            "test": log_likelihood_term(toxic, toxic_fraction)
            + log_likelihood_term(clean, 1 - toxic_fraction),
        }
    )
    significant = scored.filter(
        (col("lift") >= MIN_LIFT) & (col("test") >= MIN_SURPRISE)
    )
    selected = (
        significant.orderBy(desc("test"), "gram").limit(limit).toArrow().sort_by("gram")
    )
    return selected["gram"].to_numpy(), selected["lift"].to_numpy()


def _build_feature_bags(
    rows: Iterator[pa.RecordBatch], grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each document's feature occurrences and their sentence indices."""
    for batch in batches.slice_batches(rows):
        _, offsets, terms, sentence_of_term = Sentences.of(batch["text"])
        term_indices, features = _extract_features(terms.distinct, grams)
        term_features = batches.lists(
            features, np.searchsorted(term_indices, np.arange(len(terms.distinct) + 1))
        ).take(terms.codes)
        term_offsets = term_features.offsets.to_numpy()
        local_sentence_indices = (
            sentence_of_term - offsets[batches.offsets_to_parent_indices(terms.bounds)]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "order": batch["order"],
                "toxic": batch["toxic"],
                "sentences": batches.lists(
                    np.repeat(local_sentence_indices, np.diff(term_offsets)),
                    term_offsets[terms.bounds],
                ),
                "features": batches.lists(
                    term_features.flatten(), term_offsets[terms.bounds]
                ),
            }
        )


def _maximise_likelihood(
    bags: pa.Table, class_weights: np.ndarray, lifts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and the leak by running projected Adam on the noisy-or likelihood.

    The n-grams of a word are correlated, so each one's step is scaled down by the number of co-occurring
    features. An L2 penalty shrinks each weight towards its log lift, scaled the same way. Shrinking
    towards 0 would drop an insult whenever other features happened to explain its documents.
    """
    toxic = bags["toxic"].to_numpy()
    n_features = len(lifts)
    features, local_sentence_indices = (
        pc.list_flatten(bags[name]).to_numpy().astype(np.intp)
        for name in ("features", "sentences")
    )
    bag_of_occurrence = pc.list_parent_indices(bags["features"]).to_numpy()
    sentence_offsets = batches.find_run_offsets(
        bag_of_occurrence << 32 | local_sentence_indices
    )
    sentence_indices = batches.offsets_to_parent_indices(sentence_offsets).astype(
        np.intp
    )
    bag_of_sentence = bag_of_occurrence[sentence_offsets[:-1]]
    cooccurrences = np.bincount(
        features, np.diff(sentence_offsets)[sentence_indices], n_features
    )
    scales = np.append(
        (np.bincount(features, minlength=n_features) + 1) / (cooccurrences + 1), 1
    )
    prior = scales[:-1] * np.log(lifts)

    def compute_gradient(weights: np.ndarray, log_leak: float) -> np.ndarray:
        weight_sums = np.bincount(
            sentence_indices, weights[features], len(bag_of_sentence)
        )
        bag_hazards = np.exp(log_leak) + np.bincount(
            bag_of_sentence, _compute_hazards(weight_sums), len(bags)
        )
        bag_grad = np.where(
            toxic,
            -class_weights[1]
            * np.exp(-bag_hazards)
            / _hazard_to_probability(bag_hazards),
            class_weights[0],
        )
        sentence_grad = bag_grad[bag_of_sentence] / (1 + np.exp(-BIAS - weight_sums))
        weight_grad = np.bincount(
            features, sentence_grad[sentence_indices], n_features
        ) + PENALTY * (weights - prior)
        # Add a pseudo-count of one clean document, which determines the leak when there are no examples.
        return np.append(weight_grad, (bag_grad.sum() + 1) * np.exp(log_leak))

    params = np.append(prior, BIAS)
    lower_bounds = np.append(np.zeros(n_features), 4 * BIAS)
    first_moment = second_moment = np.zeros(len(params))
    for step in range(1, STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-12)
        )
        params = np.maximum(
            params - LEARNING_RATE * min(1, 2 - 2 * step / STEPS) * scales * direction,
            lower_bounds,
        )
    return params[:-1], float(np.exp(params[-1]))
