"""File-based integration tests for batch jobs: reports, quarantine, reruns and recovery after interruption."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest

from tastemesh.__main__ import main
from tastemesh.jobs import ingest, reports
from tastemesh.operators.checks import LineCountMismatchError
from tastemesh.operators.similarity import explode_neighbors
from tastemesh.plans.staging import scratch_scope
from tastemesh.queries import files, inputs, sql
from tastemesh.sources import lines
from tastemesh.sources.store import StoredTable
from tastemesh.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_sql,
    fetch_sql_row,
    collect_sorted_tuples,
)
from tests.test_worked_example import TEST, TRAIN, close_to


@pytest.fixture
def paths(tmp_path):
    """Write synthetic train, test and personal rating files, each with a header that must be rejected."""
    train = [
        (user, movie, rating)
        for user, ratings in TRAIN.items()
        for movie, rating in ratings.items()
    ]
    for name, rows in (("train", train), ("test", TEST)):
        (tmp_path / name).write_text(
            "user\titem\trating\n" + "".join(f"{u}\t{i}\t{r}\t0\n" for u, i, r in rows)
        )
    (tmp_path / "personal").write_text(
        'item,title,rating\n1,One,5\n3,Three,1\n4,"Four, The",\n6,Six\n5,Five,\n'
    )
    return {
        name: str(tmp_path / name) for name in ("train", "test", "personal", "report")
    }


def read_rejected_lines(spark, path) -> list[tuple]:
    return collect_sorted_tuples(
        StoredTable(spark, path, ingest.QUARANTINE_SCHEMA).read()
    )


def run_command(spark, *args: str) -> None:
    with patch("tastemesh.__main__.build_session", return_value=spark):
        main(args)


def test_similarity_report(spark, paths, tmp_path, capsys):
    run_command(
        spark,
        "similarity",
        "--train",
        paths["train"],
        "--test",
        paths["test"],
        "--json",
        paths["report"],
    )
    assert json.loads((tmp_path / "report").read_text()) == {
        "cosine": close_to({"mae": 0.330485, "minus_baseline": 0.330485 - 0.7669}),
        "jaccard": close_to({"mae": 0.955377, "minus_cosine": 0.955377 - 0.330485}),
        "similarities": {"computations": 25, "bytes": 184},
        "corated_movies": close_to(
            {"min": 0, "max": 3, "mean": 1.72, "stddev": 0.775629}
        ),
    }
    assert capsys.readouterr().out == (tmp_path / "report").read_text()
    assert read_rejected_lines(spark, f"{paths['report']}.rejected/test") == [
        ("test", "user\titem\trating", "bad_id")
    ]


def test_knn_report(spark, paths, tmp_path):
    reports.knn_report(
        spark,
        paths["train"],
        paths["test"],
        paths["report"],
        train_lines=14,
        test_lines=7,
    )
    report = json.loads((tmp_path / "report").read_text())
    assert report["neighborhoods"][-1] == close_to(
        {"k": 943, "mae": 0.330485, "min_bytes": 8 * 943 * 5}
    )
    assert report["lowest_k_beating_baseline"] == close_to(
        {"k": 10, "minus_baseline": 0.330485 - 0.7669}
    )
    assert report["memory"] == {"ram_bytes": 8_000_000_000, "users_in_ram": 33_333_333}


def test_line_count_mismatch_fails_before_writing_report(spark, paths, tmp_path):
    with pytest.raises(LineCountMismatchError, match="expected 8 lines, found 7"):
        reports.knn_report(
            spark, paths["train"], paths["test"], paths["report"], test_lines=8
        )
    assert not (tmp_path / "report").exists()


def test_recommender_writes_one_json_file_for_single_user(spark, paths, tmp_path):
    path_args = (
        "--data",
        paths["train"],
        "--personal",
        paths["personal"],
        "--json",
        paths["report"],
    )
    run_command(spark, "recommend", *path_args, "--personal-lines", "6")
    report = json.loads((tmp_path / "report").read_text())
    assert [movie["title"] for movie in report["top_with_k30"]] == [
        "Four, The",
        "Five",
        "Six",
    ]
    assert [movie["prediction"] for movie in report["top_with_k300"]] == close_to(
        [4.404121, 3, 3]
    )
    assert read_rejected_lines(spark, f"{paths['report']}.rejected/personal") == [
        ("personal", "item,title,rating", "malformed")
    ]


def test_recommender_writes_one_record_per_user_to_shared_file(spark, tables, tmp_path):
    for _ in range(2):
        users = collect_sorted_tuples(
            files.personal_recommender_job(
                spark, tables["awkward"], str(tmp_path)
            ).select("user_id")
        )
    assert collect_sorted_tuples(
        spark.read.json(f"{tmp_path}/report/current").select("user_id")
    ) == sorted(set(users))
    assert len(list(tmp_path.glob("report/current/*.json"))) == 1
    file_names = {
        name
        for name, _, _ in read_rejected_lines(
            spark, f"{tmp_path}/report.rejected/ratings"
        )
    }
    assert "007 train=%2F+ü🎬.tsv" in file_names


def test_import_from_dataframe_returns_one_status_per_row(spark, tmp_path):
    # Synthetic lines that would not survive a round trip through a text file.
    rows = [
        ("a.tsv", "\ufeff1\t2\t3"),
        ("a.tsv", "1\t2\t3\r"),
        ("b.tsv", "1\t2\t3\t0\r4\t5\t1"),
    ]
    lines_df = spark.createDataFrame(rows, "file_name string, line string")
    status_df = ingest.import_rating_files(spark, lines_df, str(tmp_path)).select(
        "file_name", "status"
    )
    assert collect_sorted_tuples(status_df) == [
        ("a.tsv", "bad_id"),
        ("a.tsv", "bad_rating"),
        ("b.tsv", "ok"),
    ]


def test_cleaning_quarantines_invalid_ratings_and_is_idempotent(
    spark, tables, tmp_path
):
    current_df = ingest.publish_current_ratings(
        read_table(spark, tables["awkward"], "train_ratings"), f"{tmp_path}/once"
    )
    invalid = fetch_sql_row(
        f"SELECT count(*) AS n FROM train_ratings WHERE NOT {sql.IS_VALID_RATING}",
        tables["awkward"],
    )
    reason_counts = dict(
        spark.read.parquet(f"{tmp_path}/once/quarantine/*")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert set(reason_counts) == {"missing_id", "bad_rating"}
    assert sum(reason_counts.values()) == invalid["n"]
    assert collect_sorted_tuples(
        ingest.publish_current_ratings(current_df, f"{tmp_path}/twice")
    ) == collect_sorted_tuples(current_df)


def test_exported_split_round_trips(spark, tables, tmp_path):
    split_df, output_paths = ingest.export_split(
        inputs.read_rating_log(spark, tables["awkward"]), str(tmp_path)
    )
    for dataset, path in output_paths.items():
        actual_df = lines.accepted_ratings(
            lines.parse_rating_lines(lines.read_lines(spark, path))
        ).drop("file_name")
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
            split_df.filter(f"dataset = '{dataset}'").select(*actual_df.columns)
        )


def test_append_files_is_idempotent(spark, tables, tmp_path):
    base_df = inputs.rating_lines(spark, tables["awkward"])
    personal_df = inputs.personal_lines(spark, tables["awkward"])
    first_user_df = personal_df.filter("user_id = 7")
    for parsed_df, source in (
        (base_df, "base"),
        (first_user_df, "personal"),
        (base_df, "base"),
        (personal_df, "personal"),
    ):
        combined_df = ingest.append_files(parsed_df, source, str(tmp_path))
    assert_same_rows(
        combined_df.drop("file_name").toArrow(),
        run_sql(files.APPEND_RATINGS_SQL, tables["awkward"]),
    )
