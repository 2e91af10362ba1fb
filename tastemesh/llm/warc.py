"""Read and write web archives compressed with a shared Zstandard dictionary (`.warc.zst`).

Each record is a separate frame, which allows random access. A single record is too short to
compress well, so common headers and markup come from a dictionary trained on the archived
records. The dictionary is embedded in a skippable frame at the start of every file.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh.llm import batches, warc_format
from tastemesh.llm.columns import null_to_empty, pack_columns, unpack_columns
from tastemesh.llm.joins import prepare_hash_join_side
from tastemesh.plans.skew import broadcast_if_small
from tastemesh.sources import filesystem

SUFFIX = ".warc.zst"
DICTIONARY_BYTES = 112_640
# The dictionary is trained on a sample of truncated records, at most 32 MiB in total.
SAMPLE_RECORDS = 2048
SAMPLE_PAYLOAD_BYTES = 15 * 2**10
SAMPLE_URL_CHARS = 256
MIN_SAMPLE_RECORDS = 32
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 * 2**20,
    level: int = 6,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to files of about `archive_bytes` in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest (`page_id`, `url`),
    with nulls sorting lowest, becomes the response and the others become revisits of it. Rows that match
    on all three columns produce identical records. Null html becomes an empty payload, a null or empty URL
    becomes `about:blank`, whitespace in URLs is percent-encoded, and other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("bigint"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(rows, date, level)

    page_key = struct("page_id", "url")
    hashed = rows.withColumn("content", sha2("payload", 256))
    large_payloads = hashed.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        large_payloads.agg(F.max(page_key).alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    with_originals = hashed.join(
        broadcast_if_small(originals), "content", "left"
    ).select(
        *rows.columns,
        when(col("original") != page_key, col("original")).alias("original"),
    )

    # Write each archive as one "line" with Spark's text writer, which passes bytes through unchanged,
    # supports every file system, and commits only the output of successful tasks.
    compress = partial(
        _build_archives,
        dictionary=dictionary,
        date=date,
        level=level,
        archive_bytes=archive_bytes,
    )
    archives = with_originals.mapInArrow(compress, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep="\n"
    )
    filesystem.rename_file_extensions(pages.sparkSession, path, ".txt", SUFFIX)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all `.warc.zst` files in a directory into a DataFrame with `RECORD_SCHEMA`.

    A task holds one compressed file at a time. The `payload` of a revisit is empty; see
    `resolve_revisits`. A corrupt file fails the job rather than silently dropping records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("content").mapInArrow(
        _parse_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the referenced response, and add that response's `page_id` as `refers_to`.

    These values are null if the response is missing. `records` is read twice, so it should be staged.
    """
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.select(
        col("record_id").alias("target"), struct("page_id", *columns).alias("original")
    )
    is_revisit = col("row.record_type") == "revisit"
    # Records without a reference use their own id as the join key, to avoid skew on null keys.
    rows = pack_columns(
        records, coalesce("refers_to_record", "record_id").alias("target")
    )
    return unpack_columns(
        rows.join(prepare_hash_join_side(originals), "target", "left"),
        **{
            name: when(is_revisit, col("original")[name]).otherwise(col("row")[name])
            for name in columns
        },
        refers_to=when(is_revisit, col("original.page_id")),
    )


def _train_dictionary(rows: DataFrame, date: str, level: int) -> bytes:
    sample = rows.sample(min(1.0, SAMPLE_RECORDS / max(rows.count(), 1)), seed=1)
    truncated_cols = (
        substring("url", 1, SAMPLE_URL_CHARS),
        substring("payload", 1, SAMPLE_PAYLOAD_BYTES),
    )
    pages = sample.select("page_id", *truncated_cols).limit(SAMPLE_RECORDS).collect()
    # The trainer rejects very small samples, so pad with empty records, which still contribute headers.
    pages += [(page_id, None, b"") for page_id in range(len(pages), MIN_SAMPLE_RECORDS)]
    records = [
        warc_format.build_page_record(page_id, url, bytes(payload), date, None)
        for page_id, url, payload in pages
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=512, d=8, level=level
    ).as_bytes()


def _build_archives(
    rows: Iterator[pa.RecordBatch],
    dictionary: bytes,
    date: str,
    level: int,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    dictionary_frame = warc_format.build_dictionary_frame(dictionary)

    def iter_frames() -> Iterator[tuple[bytes, int]]:
        for batch in batches.slice_batches(rows, "payload"):
            for page in batch.to_pylist():
                frame = compressor.compress(
                    warc_format.build_page_record(**page, date=date)
                )
                yield frame, len(frame)

    for chunk in batches.chunk_by_size(iter_frames(), archive_bytes):
        # The newline appended by the text writer becomes the content of a trailing skippable frame.
        yield pa.record_batch(
            {
                "archive": [
                    b"".join(
                        [dictionary_frame, *chunk, warc_format.PADDING_FRAME_HEADER]
                    )
                ]
            }
        )


def _parse_archives(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple[tuple, int]]:
        for content in (content for batch in files for content in batch["content"]):
            for fields, block in warc_format.iter_archive_records(content.as_py()):
                is_http = fields.get("content-type", "").startswith("application/http")
                record = (
                    fields.get("warc-record-id"),
                    fields.get("warc-type"),
                    (
                        int(page_id)
                        if (page_id := fields.get("warc-page-id", ""))
                        .removeprefix("-")
                        .isdecimal()
                        else None
                    ),
                    fields.get("warc-target-uri"),
                    fields.get("warc-date"),
                    fields.get("warc-refers-to"),
                    block.partition(warc_format.BLANK_LINE)[2] if is_http else block,
                )
                yield record, len(block) + sum(map(len, fields.values()))

    for chunk in batches.chunk_by_size(iter_records(), batches.SLICE_BYTES):
        yield batches.from_tuples(chunk, RECORD_SCHEMA)
