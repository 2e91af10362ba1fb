"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FINGERPRINT_BYTES = 16


def null_to_empty(col_name: str) -> Column:
    return coalesce(col_name, lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def fingerprint(text: Column | str) -> Column:
    """Hash text with SHA-256 truncated to 128 bits, enough to make collisions negligible across trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 2 * FINGERPRINT_BYTES))


def document_key(fingerprint_col: str | None = None) -> Column:
    """Build a join key from the `text` fingerprint and `doc_id`, so joins stay correct with null or duplicate ids."""
    return concat(
        fingerprint_col or fingerprint(null_to_empty("text")),
        concat_ws("", "doc_id").cast("binary"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once; a plain column would be inlined into every lambda using it."""
    return transform(array(value), lambda x: func(x))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers`. If `line_numbers` is null, return the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        bind_once(split_lines(text), join_remaining_lines)
    )


def pack_columns(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_columns(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `pack_columns` and add `results`, replacing input columns of the same name."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            input_cols | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )
