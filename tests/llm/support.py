"""Synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row node document host route removed component component_id class line kept n_words spans ids length piece
    offset score layout page content original payload toxic n_removed_lines""".split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text from pronounceable pseudo-words with a heavily skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("bdfgklmnst"[int(d)] + "aeiou"[int(d) % 5] for d in str(n))
        for n in word_ids
    )


def apply_random_edits(
    rng: random.Random, items: list, n_edits: int, alphabet: list
) -> list:
    items = list(items)
    for _ in range(n_edits):
        index = rng.randrange(len(items) + 1)
        items[index : index + rng.randrange(2)] = rng.choices(
            alphabet, k=rng.randrange(2)
        )
    return items


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null and duplicate IDs and rows; null, empty, blank, short and very long texts; unusual characters."""
    long_text = generate_text(random.Random(0), 60_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c \n"),
        (9004, "One"),
        (9005, " one\n"),
        (None, "A row without an id, which has more than ten words to say."),
        (None, None),
        (9006, "This row comes twice, with the same id and the very same text."),
        (9006, "This row comes twice, with the same id and the very same text."),
        (9006, "This id comes again, but with quite another text than before it."),
        (9007, long_text),
        (-9008, long_text + " end"),
        (
            2**63 - 1,
            "ÉCOLE İstanbul ΟΔΟΣ é x y \x00\x1c 字字。🙂 \u0085\r\nit's 12 <|endoftext|>",
        ),
    ]


def create_test_df(spark, rows: list[tuple], schema: str = DOCS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that operators must tolerate without name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_cols = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(lit(f"extra {name}").alias(name) for name in extra_cols))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, set[T]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components
