"""Test WARC archive round trips, zstd frame layout and corruption detection."""

import random
import struct
from pathlib import Path

import pytest
import zstandard

from tastemesh.llm import warc, warc_format
from tests.llm.support import create_test_df, sort_rows, generate_text
from tests.support import collect_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"
TEMPLATE = generate_text(random.Random(7), 200)
ROWS = [
    (
        n,
        f"https://example.org/{n}",
        f"<p>{TEMPLATE}</p>{generate_text(random.Random(n), 40)}",
    )
    for n in range(300)
] + [
    (400, "https://example.org/a", "é" * 500),
    (402, "https://example.org/b", "é" * 500),
    (402, "https://example.org/b", "é" * 500),
    (None, "https://example.org/c", "é" * 500),
    (410, "https://example.org/a", "x" * 999),
    (411, "https://example.org/b", "x" * 999),
    (420, None, None),
    (
        -421,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00\n",
    ),
    (422, "", "long " * 1_000_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(
        create_test_df(spark, ROWS, SCHEMA), str(path), archive_bytes=10_000
    )
    return path


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, folder
):
    records_df = warc.read_archives(spark, str(folder))
    assert collect_sorted_tuples(
        records_df.filter("record_type = 'revisit'").select("page_id", "payload")
    ) == [(None, b""), (400, b"")]
    resolved_df = warc.resolve_revisits(records_df, "payload").select(
        "page_id", "payload", "refers_to"
    )
    expected = (
        (page_id, (html or "").encode(), 402 if page_id in (400, None) else None)
        for page_id, _, html in ROWS
    )
    assert collect_sorted_tuples(resolved_df) == sort_rows(expected)
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[420], urls[-421]) == (
        "about:blank",
        "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    )


def test_each_record_is_an_independent_frame_using_the_shared_dictionary(folder):
    files = list(folder.glob("*.warc.zst"))
    records = []
    compressed_size = 0
    for file in files:
        remaining = file.read_bytes()
        magic, length = struct.unpack_from("<II", remaining)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(remaining[8 : 8 + length])
        )
        remaining = remaining[8 + length :]
        compressed_size += len(remaining)
        while remaining.startswith(zstandard.FRAME_HEADER):
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert remaining == struct.pack("<II", 0x184D2A50, 1) + b"\n"
    assert len(files) > 3 and len(records) == len(ROWS)
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert (
        compressed_size
        < sum(len(zstandard.compress(record, 6)) for record in records) / 2
    )


def test_corrupted_archive_raises(folder):
    archive = max((file.read_bytes() for file in folder.glob("*.warc.zst")), key=len)
    # Deliberately corrupt the archive by truncating it or flipping a bit.
    for corrupted in (
        archive[:-60],
        archive[:-60] + bytes([archive[-60] ^ 1]) + archive[-59:],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc_format.iter_archive_records(corrupted))


def test_write_fails_if_output_directory_exists(spark, folder):
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(create_test_df(spark, ROWS[:1], SCHEMA), str(folder))


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(create_test_df(spark, [], SCHEMA), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").collect() == []
