"""Document quality rules based on text statistics and per-host line frequency (boilerplate detection).

Uses only built-in Spark functions, so everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemesh.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    bind_once,
    split_lines,
    null_to_empty,
    pack_columns,
    unpack_columns,
    remove_lines,
    split_words,
)
from tastemesh.llm.joins import prepare_hash_join_side
from tastemesh.plans.skew import broadcast_if_small
from tastemesh.plans.staging import stage

SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality checks and boilerplate detection.

    min_words: minimum word count, both before and after boilerplate removal.
    max_repeat_percent: maximum percentage of words covered by repeated word 5-grams.
    max_line_documents, max_line_share: a line is boilerplate if it appears in more than this number,
        and more than this fraction, of the host's documents.
    min_remaining_percent: minimum percentage of words that must remain after boilerplate removal.
    max_long_line_documents, long_line_chars: a line with at least `long_line_chars` letters and digits is
        boilerplate if it appears in more than this number of documents, however large the host is.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 4
    max_line_share: float = 0.005
    min_remaining_percent: int = 20
    max_long_line_documents: int = 10
    long_line_chars: int = 20


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute text statistics, remove boilerplate lines and flag whether each document should be kept.

    Lines are compared after lowercasing and stripping punctuation and whitespace; lines with no letter
    or digit are always kept. Identical texts count as one document, so duplicates are not penalised.
    Null hosts are grouped as one host. A null text has no words, fails the checks and stays null.

    Returns every input row and column with the cleaned `text`, plus the columns below, which overwrite
    input columns of the same name. The first six describe the original text.

    n_words, word_chars: number of words (split on ASCII whitespace) and their total length.
    n_symbols: number of characters typical of markup and spam.
    n_dup_lines: number of non-blank lines that duplicate an earlier line.
    n_repeat_words: number of words covered by 5-grams that occur more than once.
    base_failed: whether the document has too few words or too many repeated words.
    n_removed_lines, n_removed_words: amount of boilerplate removed.
    kept: whether the document passes the base checks and has enough words left after removal.
    """
    text = null_to_empty("text")
    keys = (null_to_empty(host).alias("host"), fingerprint(text).alias("document"))
    boilerplate = _find_boilerplate_lines(docs.select(*keys, "text"), rules)
    # Use a generator so the statistics are evaluated once, however many downstream filters and columns use them.
    rows = pack_columns(docs, *keys, inline(array(text_statistics(text)))).join(
        boilerplate, ["host", "document"], "left"
    )

    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    remaining = n_words - n_removed_words
    too_few_remaining = (remaining < rules.min_words) | (
        100 * remaining < rules.min_remaining_percent * n_words
    )
    return unpack_columns(
        rows,
        text=remove_lines(col("row.text"), col("removed")),
        **{name: col(name) for name in STATISTICS},
        base_failed=failed,
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("bigint"),
        n_removed_words=n_removed_words,
        kept=~failed & ~too_few_remaining,
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTICS` fields for a non-null text."""

    def compute_stats(words: Column) -> Column:
        lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            when(size(words) > WINDOW_WORDS, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values)
            )
        )

    return bind_once(split_words(text), compute_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. A hash check rules out most texts; only the rest need an n-gram sort."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(repeated_starts, index - 1), lit(WINDOW_WORDS))

        return _array_sum(transform(repeated_starts, count_new_words))

    all_distinct = size(array_distinct(hashes)) == size(words) - WINDOW_WORDS + 1
    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return when(all_distinct, 0).otherwise(
        bind_once(bind_once(sorted_ngrams, find_repeated_starts), count_covered_words)
    )


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return boilerplate line numbers (`removed`) and `n_removed_words` for each affected `host` and `document`."""
    exploded = docs.select(
        "host",
        "document",
        posexplode(split_lines(col("text"))).alias("line_no", "text"),
    )
    normalised = lower(regexp_replace("text", NON_ALPHANUMERIC_PATTERN, ""))
    is_long = length(normalised) >= rules.long_line_chars
    features = {
        "line": xxhash64(normalised),
        "is_long": is_long,
        "n_words": size(split_words(col("text"))),
    }
    lines = stage(
        exploded.filter(col("text").rlike(r"[\p{L}\p{N}]"))
        .withColumns(features)
        .drop("text"),
        compact=True,
    )

    n_documents = count_distinct(xxhash64("document"))
    host_counts = lines.groupBy("host").agg(n_documents.alias("n_in_host"))
    n = col("n")
    counts = (
        lines.groupBy("host", "line", "is_long")
        .agg(n_documents.alias("n"))
        .filter(n > rules.max_line_documents)
    )
    exceeds_count = col("is_long") & (n > rules.max_long_line_documents)
    exceeds_share = n > rules.max_line_share * col("n_in_host")
    frequent = counts.join(prepare_hash_join_side(host_counts), "host").filter(
        exceeds_count | exceeds_share
    )

    matches = lines.join(
        broadcast_if_small(frequent.select("host", "line")), ["host", "line"]
    )
    per_document = matches.groupBy("host", "document").agg(
        collect_set(struct("line_no", "n_words")).alias("lines")
    )
    removed_cols = (
        col("lines.line_no").alias("removed"),
        _array_sum(col("lines.n_words")).alias("n_removed_words"),
    )
    return prepare_hash_join_side(
        per_document.select("host", "document", *removed_cols)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
