"""Test text statistics against a pure-Python reference, and boilerplate removal on small hosts."""

import random
import re
from collections import Counter

from tastemesh.llm.quality import STATISTICS, QualityRules, apply_quality_rules
from tests.llm.support import (
    DOCS_SCHEMA,
    edge_case_rows,
    create_test_df,
    sort_rows,
    generate_text,
)
from tests.support import recorded_plans, collect_sorted_tuples

SCHEMA = f"{DOCS_SCHEMA}, source string"


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a\n", "b\t", "é# ", "\n", "\r\n", "<🙂>", " "]
    rows = (
        [(n, "".join(rng.choices(fragments, k=n % 70))) for n in range(300)]
        + edge_case_rows()
        + [(8000, "x " * 30_000)]
    )
    result = apply_quality_rules(
        create_test_df(spark, [(*row, None) for row in rows], SCHEMA)
    )
    expected = sort_rows(
        (doc_id, *reference_statistics(text or ""), "extra host")
        for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(
            result.select("doc_id", *STATISTICS, "base_failed", "host")
        )
        == expected
    )
    assert collect_sorted_tuples(
        result.where("doc_id = 9001").select("text", "kept")
    ) == [(None, False)]


def test_removes_frequent_lines_and_rejects_documents_left_too_short(spark):
    rng = random.Random(5)
    notice = "Subscribe to our letter today, and never miss one of our stories!"
    bodies = [generate_text(rng, 30) for _ in range(40)]
    rows = [
        (
            n,
            f"{bodies[n]}\n---\n{notice.upper() if n % 2 else notice.strip('!')}",
            "shop",
        )
        for n in range(5)
    ]
    rows += [(5, f"{notice}\nToo little is left.", "shop")]
    rows += [(n, f"{notice}\n{bodies[n]}", "blog") for n in range(10, 14)]
    rows += [(n, bodies[20], "mirror") for n in range(20, 30)]
    rows += [(n, f"{notice}\n{bodies[n]}", None) for n in (30, 31, 32, 33, 34, 34)]
    expected = [(n, f"{bodies[n]}\n---", 12, True) for n in range(5)] + [
        (5, "Too little is left.", 12, False)
    ]
    expected += [(n, text, 0, True) for n, text, _ in rows[6:20]] + [
        (n, bodies[n], 12, True) for n, _, _ in rows[20:]
    ]
    docs_df = create_test_df(spark, rows, SCHEMA)
    assert (
        collect_sorted_tuples(
            apply_quality_rules(docs_df).select(
                "doc_id", "text", "n_removed_words", "kept"
            )
        )
        == expected
    )
    assert (
        apply_quality_rules(docs_df, QualityRules(max_line_share=1.0))
        .where("n_removed_lines > 0")
        .isEmpty()
    )


def test_removes_long_line_from_large_host_below_share_threshold(spark):
    footer = "Printed by the gardening desk, all rights reserved."
    quote = "A sentence that a few articles quote."
    last_lines = [footer] * 11 + [quote] * 10 + ["Introduction"] * 20 + ["Log in"] * 21
    rows = [
        (n, f"Article {n}\n{last_lines[n] if n < len(last_lines) else ''}", "portal")
        for n in range(4000)
    ]
    result = apply_quality_rules(create_test_df(spark, rows, SCHEMA)).where(
        "n_removed_lines > 0"
    )
    assert collect_sorted_tuples(result.select("doc_id", "text")) == [
        (n, f"Article {n}") for n in (*range(11), *range(41, 62))
    ]


def test_query_plans_contain_no_python_udfs(spark, tables):
    with recorded_plans() as plans:
        apply_quality_rules(
            spark.read.parquet(f"{tables['small']}/documents.parquet")
        ).toArrow()
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_test_df(spark, [], SCHEMA)).collect() == []
