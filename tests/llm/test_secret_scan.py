"""Tests for secret patterns, randomness checks and threshold calibration. All credentials here are fake."""

import random
from hashlib import sha256

import pytest

from tastemesh.llm.queries import secret_spans
from tastemesh.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
    randomness_p_value,
)
from tastemesh.llm.secret_scan import (
    calibrate_thresholds,
    find_spans,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import edge_case_rows, create_test_df, sort_rows
from tests.support import collect_sorted_tuples

HEX_SECRET = "9f2c41d07be8a3565d10c9e47fb2836a"
RANDOM_SECRET = "q7ZpL2xVt9KcRw4mYb8NfHd3"


def generate_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'🙂 API_Key" : "{HEX_SECRET}"', [("assign", 14, 46), ("hex", 14, 46)]),
        ("password=1234567 secret=12345678", [("assign", 24, 32)]),
        ("token: secret: 12345678", []),
        ("ſecret=12345678 toKen=12345678", []),
        ("AKIA01234567890 xAKIA012345678901y", [("access", 17, 33)]),
        (f"{'0' * 31} {'0' * 32}g", [("hex", 32, 64)]),
        (f"é ({RANDOM_SECRET})", [("random_base62", 3, 27)]),
    ],
)
def test_finds_expected_spans(text, spans):
    assert find_spans(text, {}) == spans


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [24, 100])
def test_random_tokens_have_approximately_uniform_p_values(encoding, length):
    rng = random.Random(11)
    p_values = sorted(
        randomness_p_value(generate_token(rng, encoding, length), encoding)
        for _ in range(1000)
    )
    assert (
        p_values[15] > 0.001
        and 0.05 < p_values[100] < 0.15
        and 0.42 < p_values[500] < 0.58
    )
    assert infer_encoding(generate_token(rng, encoding, 2000)) == encoding


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbols", "a1a11aa1a1a111aa1a1aa11a1a11a1aa"),
        ("classes", "fadebcafdbecabfdceabdfecb1adcefb"),
        ("runs", "90417263581729406385fadbecbdface"),
        ("serial", "0123456789abcdeffedcba9876543210"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert run_randomness_tests(token, "hex")[test] < 0.001


@pytest.mark.parametrize(
    ("before", "key", "after"),
    [
        ("https://example.com/v1/web-hooks/", RANDOM_SECRET, ""),
        ("/services/notifications/subscriptions/", RANDOM_SECRET, "/settings"),
        ("com/v1/web-hooks/", f"{RANDOM_SECRET[:12]}_{RANDOM_SECRET[12:]}", "/send"),
        ("live_key-", f"{RANDOM_SECRET[:12]}+{RANDOM_SECRET[12:]}", "-old"),
        ("bare ", RANDOM_SECRET[:16], " key"),
    ],
)
def test_detects_short_and_embedded_keys(before, key, after):
    spans = find_spans(before + key + after, {})
    assert any(
        span.start <= len(before) and len(before + key) <= span.end for span in spans
    )


def test_embedded_tokens_are_included_in_calibration_and_redacted(spark):
    docs_df = create_test_df(spark, [(1, f"See web-hooks/for/my_{RANDOM_SECRET}.")])
    assert ("base62", 2) in calibrate_thresholds(docs_df, 0.05)
    assert redact_secrets(docs_df).first().text.endswith("[SECRET].")


def test_does_not_flag_words_identifiers_or_numbers():
    text = """Donaudampfschifffahrtsgesellschaft state-of-the-art-of-2024-edition /usr/local/lib/python3/site-packages
        AbstractSingletonProxyFactoryBean MAX_RETRIES_BEFORE_GIVING_UP 314159265358979323846264338"""
    assert find_spans(text, {}) == []


def test_threshold_increases_only_for_lengths_with_many_false_positives(spark):
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz"
    secrets = [
        generate_token(rng, "base62", length)
        for length in (21, 40)
        for _ in range(1000)
    ]
    identifiers = [
        "".join("".join(rng.choices(letters, k=5)).title() for _ in range(4)) + "2"
        for _ in range(3000)
    ]
    thresholds = calibrate_thresholds(
        create_test_df(spark, list(enumerate(secrets + identifiers + identifiers))),
        0.05,
    )
    assert thresholds["base62", 1] > thresholds["base62", 3] == 1

    def count_flagged(tokens: list[str], thresholds: dict) -> int:
        return len(find_spans(" ".join(tokens), thresholds))

    assert count_flagged(identifiers, {}) > 1000
    assert count_flagged(identifiers, thresholds) < 0.15 * count_flagged(
        secrets[:1000], thresholds
    )
    assert count_flagged(secrets[1000:], thresholds) > 980


def test_scan_and_redact_preserve_rows_and_columns(spark):
    rows = [
        *edge_case_rows(),
        (1, f"{'word ' * 200_000}token='{HEX_SECRET}' and {RANDOM_SECRET}."),
    ]
    docs_df = create_test_df(spark, rows)
    scanned_df = scan_secrets(docs_df).selectExpr("doc_id", "spans.start", "ids")
    expected_starts = {1: [1_000_007, 1_000_007, 1_000_045]}
    assert collect_sorted_tuples(scanned_df) == sort_rows(
        (doc_id, expected_starts.get(doc_id, []), "extra ids") for doc_id, _ in rows
    )
    expected_redacted = [
        *edge_case_rows(),
        (1, f"{'word ' * 200_000}token='[SECRET]' and [SECRET]."),
    ]
    assert collect_sorted_tuples(
        redact_secrets(docs_df).select("doc_id", "text")
    ) == sort_rows(expected_redacted)
    assert scan_secrets(create_test_df(spark, [])).collect() == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    create_test_df(
        spark, [(1, f'🙂 API_Key" : "{HEX_SECRET}" token=short')]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:46,hex:14:46"
    assert collect_sorted_tuples(secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)
    ]
