"""Detect credentials in text using regex patterns and statistical randomness tests.

Patterns match secrets with a known format. Any other long token in a known encoding's alphabet is
run through a set of randomness tests (`randomness_p_value`) and flagged if it passes. Short
non-random tokens can pass by chance, so the threshold is calibrated per encoding and length band
from all such tokens in the corpus to control the false discovery rate.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    explode,
    explode_outer,
    lit,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tastemesh.llm.batches import as_strings, from_tuples
from tastemesh.llm.columns import null_to_empty
from tastemesh.llm.randomness import infer_encoding, randomness_p_value

# Known formats as (regex, minimum secret length). The secret is the last capture group, or the whole match if none.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
# A key may be embedded in a longer candidate such as a path, so also split on `/` and `+`, on `-` and `_`, and on all four.
SUBTOKEN_PATTERNS = (r"[A-Za-z0-9_-]{16,}", r"[A-Za-z0-9+/]{16,}", r"[A-Za-z0-9]{16,}")
# Token lengths at which a new band begins.
LENGTH_BANDS = (20, 24, 32, 48, 64, 128)
# Candidate p-value thresholds. Tokens below the first are never flagged.
P_VALUE_THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5)
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
TOKEN_SCORE_SCHEMA = pa.schema(
    {"encoding": pa.string(), "band": pa.int32(), "passed": pa.int32()}
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add or replace a `spans` column with the locations of the secrets in each row's `text`.

    A span has a `kind` and `start` and `end` character offsets. The kind is a key of `PATTERNS`, whose
    matches may overlap, or `random_<encoding>` for tokens that no pattern covers. Spans are sorted by
    start, then by kind in that order. Null or empty texts have no spans. All rows are preserved, and
    tokens are deduplicated for threshold calibration.

    An assignment's span covers its value; with `whole_matches` it starts at the name, such as `password`.
    """
    threshold_levels = calibrate_thresholds(docs, false_discovery_rate)

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_spans(text.as_py(), threshold_levels, whole_matches)
                for text in texts
            ],
            SPANS_TYPE,
        )

    return docs.withColumn("spans", find_spans_udf(null_to_empty("text")))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the spans `scan_secrets` finds in `text` with `marker`, preserving all rows, other columns and nulls."""
    threshold_levels = calibrate_thresholds(docs, false_discovery_rate)

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for _, start, end in find_spans(text, threshold_levels):
            parts += [text[cursor:start], marker] if start >= cursor else []
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                redact(text.as_py()).encode() if text.is_valid else None
                for text in texts
            ],
            pa.string(),
        )

    return docs.withColumn("text", redact_udf("text"))


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[tuple[str, int], int]:
    """Return how many `P_VALUE_THRESHOLDS` a token must pass, for each encoding and length band in the corpus."""

    def score_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from_tuples(
                [
                    score
                    for token in as_strings(batch["token"])
                    if (score := _score_token(token))
                ],
                TOKEN_SCORE_SCHEMA,
            )

    candidates = docs.select(
        explode_outer(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)).alias(
            "run"
        )
    ).dropna()
    subtokens = (
        regexp_extract_all("run", lit(pattern), 0) for pattern in SUBTOKEN_PATTERNS
    )
    tokens = candidates.select(explode(concat(array("run"), *subtokens)).alias("token"))
    scores = tokens.distinct().mapInArrow(
        score_tokens, from_arrow_schema(TOKEN_SCORE_SCHEMA)
    )
    histograms: dict[tuple[str, int], list[int]] = defaultdict(
        lambda: [0] * (len(P_VALUE_THRESHOLDS) + 1)
    )
    for encoding, band, n_passed, count in (
        scores.groupBy(*TOKEN_SCORE_SCHEMA.names).count().collect()
    ):
        histograms[encoding, band][n_passed] = count
    return {
        stratum: select_threshold_level(counts, false_discovery_rate)
        for stratum, counts in histograms.items()
    }


def select_threshold_level(counts: Sequence[int], false_discovery_rate: float) -> int:
    """Return the lowest 1-based threshold level that meets the false discovery rate, or the highest if none does.

    `counts[i]` is the number of tokens that pass exactly `i` thresholds. Random tokens have uniform
    p-values and others rarely reach the highest threshold, so the count above it estimates the number
    of random tokens (Storey, 2002). At each threshold, any excess over the expected random count is
    treated as false positives. A margin of two standard errors keeps noise from raising the threshold.
    """
    n_random = (counts[-1] + 2 * sqrt(counts[-1]) + 2) / (1 - P_VALUE_THRESHOLDS[-1])
    for level, threshold in enumerate(P_VALUE_THRESHOLDS, 1):
        if n_random * (1 - threshold) >= (1 - false_discovery_rate) * sum(
            counts[level:]
        ):
            return level
    return len(P_VALUE_THRESHOLDS)


def find_spans(
    text: str,
    threshold_levels: Mapping[tuple[str, int], int],
    whole_matches: bool = False,
) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.re.groups)
            if end - start >= min_length:
                spans.append(Span(kind, match.start() if whole_matches else start, end))
                covered[start:end] = b"\1" * (end - start)
    for start, end in _find_candidate_spans(text):
        if covered.find(0, start, end) >= 0 and (
            score := _score_token(text[start:end])
        ):
            encoding, band, n_passed = score
            if n_passed >= threshold_levels.get((encoding, band), 1):
                spans.append(Span(f"random_{encoding}", start, end))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each candidate token and then of its subtokens, longest first."""
    for candidate in re.finditer(CANDIDATE_PATTERN, text):
        subtoken_spans = {
            match.span()
            for pattern in SUBTOKEN_PATTERNS
            for match in re.compile(pattern).finditer(text, *candidate.span())
        }
        yield from sorted(
            subtoken_spans | {candidate.span()},
            key=lambda span: (span[0] - span[1], span),
        )


def _score_token(token: str) -> tuple[str, int, int] | None:
    """Return the token's encoding, length band and number of thresholds passed, or None if it has no encoding."""
    if (encoding := infer_encoding(token)) is None:
        return None
    return (
        encoding,
        bisect_right(LENGTH_BANDS, len(token)),
        bisect_right(P_VALUE_THRESHOLDS, randomness_p_value(token, encoding)),
    )
