"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed capacity.

The whole corpus is solved as a single bin packing problem. Spark counts the pieces of each length,
`bin_plan` packs that histogram, which has at most `capacity` entries, and Spark assigns the pieces
to the planned slots by rank.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tastemesh.llm import batches
from tastemesh.llm.bin_plan import plan_bins
from tastemesh.llm.columns import select_id_and_text, pack_columns, unpack_columns
from tastemesh.llm.tokens import (
    ID_TYPE,
    WORDS_PER_CALL,
    PhrasewiseEncoder,
    WordwiseEncoder,
    pack_token_ids,
    load_tokenizer,
)
from tastemesh.plans.skew import broadcast_if_small, with_global_position
from tastemesh.plans.staging import stage

SLOT_COLUMNS = (
    "length",
    "first_position",
    "last_position",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Split documents into pieces with `tokenize_and_split`, then pack them with `assign_sequences`."""
    return assign_sequences(
        tokenize_and_split(docs, tokenizer_file, capacity, end_id), capacity
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise `text`, append `end_id`, and split into pieces of `capacity` tokens; only piece 0 may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`.
    A null or empty text yields only `end_id`. Rows with null or duplicate ids are packed like any
    other row, and other columns are ignored.
    """
    get_encoder = batches.cache_per_worker(
        docs.sparkSession,
        _build_encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def tokenize_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(rows):
            ids, offsets = get_encoder().encode(batch["text"])
            n_full = np.diff(offsets) // capacity
            first_lengths = np.diff(offsets) % capacity + 1
            piece_offsets = batches.lengths_to_offsets(n_full + 1)
            row = batches.offsets_to_parent_indices(piece_offsets)
            piece = np.arange(len(row)) - piece_offsets[row]
            length = np.where(piece == 0, first_lengths[row], capacity)
            packed_ids = batches.from_byte_buffer(
                np.insert(ids, offsets[1:], end_id),
                batches.lengths_to_offsets(length) * ID_TYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": first_lengths[row] + piece * capacity - length,
                    "length": length,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it; sequences are filled contiguously from 0.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Pieces of equal length are
    assigned to slots in id order. Other columns are passed through.
    """
    sort_cols = ["length", "doc_id", "piece", "arrival"]
    rows = stage(
        pack_columns(
            pieces, *sort_cols[:-1], monotonically_increasing_id().alias("arrival")
        ),
        compact=True,
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")

    slots = broadcast_if_small(
        pieces.sparkSession.createDataFrame(_plan_slots(counts, capacity))
    )
    assigned = (
        with_global_position(rows, sort_cols)
        .join(slots, "length")
        .filter("position BETWEEN first_position AND last_position")
    )
    return unpack_columns(
        assigned,
        sequence_id=expr(
            "first_sequence + (position - first_position) DIV per_sequence"
        ),
        offset=expr(
            "first_offset + (position - first_position) % per_sequence * length"
        ),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_encoder(definition: str) -> WordwiseEncoder:
    tokenizer = load_tokenizer(definition)
    if PhrasewiseEncoder.suits(tokenizer):
        return PhrasewiseEncoder(tokenizer)

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for batch in batched(words, WORDS_PER_CALL):
            yield from (
                pack_token_ids(encoding.ids)
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    return WordwiseEncoder(tokenizer, encode_words)


def _plan_slots(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Return the packing plan as position ranges, where a position is a piece's 1-based row number by length."""
    lengths = sorted(counts)
    next_position = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=1))
    )
    slots, sequence_id = [], 0
    for n_bins, contents in plan_bins(counts, capacity):
        offset = 0
        for length, per_sequence in contents:
            first_position = next_position[length]
            next_position[length] += n_bins * per_sequence
            slots.append(
                (
                    length,
                    first_position,
                    next_position[length] - 1,
                    sequence_id,
                    offset,
                    per_sequence,
                )
            )
            offset += length * per_sequence
        sequence_id += n_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )
