"""Test reading and parsing text files. The malformed lines are synthetic."""

import gzip

import pytest

from tastemesh.operators.checks import LineCountMismatchError, check_deliveries
from tastemesh.sources import lines
from tests.sample_data import HIGHEST, LOWEST
from tests.support import collect_sorted_tuples


def parse_and_collect(spark, parse, raw_lines, *columns) -> dict:
    parsed_df = parse(
        spark.createDataFrame([(line,) for line in raw_lines], "line string")
    )
    return {
        line: tuple(values)
        for line, *values in parsed_df.select("line", *columns).collect()
    }


def test_parse_rating_lines(spark):
    accepted = {
        " 1\t7\t5 \t881250949": (1, 7, 5.0),
        '+001\t-0\t03.50\t"\t\t': (1, 0, 3.5),
        f"{LOWEST}\t{'0' * 30}{HIGHEST}\t1": (LOWEST, HIGHEST, 1.0),
    }
    rejected = {
        "too_few_fields": ["", "1\t2", "1 2 3"],
        "bad_id": [
            "\t\t",
            "user\titem\trating",
            "1.0\t2\t3",
            f"{HIGHEST + 1}\t2\t3",
            "1\t٢\t3",
            "1 \t2\t9",
            "-\t2\t3",
        ],
        "bad_rating": [
            f"1\t2\t{text}"
            for text in (
                "",
                "0.99",
                "5.01",
                "3,5",
                "NaN",
                "+3",
                "3.",
                "3e0",
                "3d",
                "3\n",
            )
        ],
    }
    expected = {line: (*values, "ok") for line, values in accepted.items()}
    expected |= {
        line: (None, None, None, status)
        for status, raw_lines in rejected.items()
        for line in raw_lines
    }
    assert (
        parse_and_collect(
            spark,
            lines.parse_rating_lines,
            expected,
            "user_id",
            "item_id",
            "rating",
            "status",
        )
        == expected
    )


def test_parse_personal_lines(spark):
    many_quotes = 'a"' * 20_000
    accepted = {
        "1,Plain (1995),": (1, "Plain (1995)", None),
        " +01 , Padded , 4.5 ": (1, "Padded", 4.5),
        "1,No last comma": (1, "No last comma", None),
        '7, "Comma, The" ,4': (7, "Comma, The", 4.0),
        '7," ""Inner"" "': (7, ' "Inner" ', None),
        '7,6" back\\slash; 🎬,1': (7, '6" back\\slash; 🎬', 1.0),
        "7,": (7, None, None),
        '7,"",5': (7, None, 5.0),
        '7,"' + many_quotes.replace('"', '""') + '",2': (7, many_quotes, 2.0),
    }
    rejected = [
        "",
        "7",
        "item,title,rating",
        "7;A;4",
        '7, "Open,4',
        '7,"A"B,4',
        "7,A,B,4",
        "7,A,4,",
        "7,A,7",
        ",A,4",
    ]
    expected = {line: (*values, True) for line, values in accepted.items()}
    expected |= dict.fromkeys(rejected, (None, None, None, False))
    assert (
        parse_and_collect(
            spark,
            lines.parse_personal_lines,
            expected,
            "item_id",
            "title",
            "rating",
            "accepted",
        )
        == expected
    )


def test_reads_compressed_files_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"1\t2\t3\r\n\r\n4\t5\t1")
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(b"6\t7\t2\n"))
    actual = collect_sorted_tuples(
        lines.read_lines(spark, str(tmp_path)).select("file_name", "line")
    )
    assert actual == [
        ("a.tsv", ""),
        ("a.tsv", "1\t2\t3"),
        ("a.tsv", "4\t5\t1"),
        ("b.tsv.gz", "6\t7\t2"),
    ]


def test_strict_check_requires_line_counts_to_match_manifest(spark):
    received_df = spark.createDataFrame([("a",), ("a",), ("b",)], "file_name string")

    def check_manifest(*entries):
        manifest_df = spark.createDataFrame(
            entries, "file_name string, expected_lines bigint"
        )
        return check_deliveries(manifest_df, received_df, strict=True)

    assert check_manifest(("a", 2), ("b", 1)).count() == 2
    with pytest.raises(LineCountMismatchError, match=r"a \(short\), b \(unannounced\)"):
        check_manifest(("a", 3))
