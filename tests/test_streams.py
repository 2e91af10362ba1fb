"""Streams give the batch result, however their input is ordered, cut into batches and interrupted."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemesh.queries import inputs, sql, streams
from tastemesh.sources.lines import stream_lines
from tastemesh.sources.store import APPEND, UPSERT
from tastemesh.sources.tables import stream_table
from tastemesh.streaming.ratings import RatingChanges, RatingFiles, UserProfiles
from tastemesh.streaming.serving import (
    DailyErrors,
    PersonalRecommendations,
    Predictions,
    TrendingMovies,
)
from tastemesh.streaming.similarity import JaccardSimilarities
from tests.support import (
    assert_same_rows,
    run_sql,
    fetch_sql_row,
    stopping_at,
    collect_sorted_tuples,
)

# For each job: the table it reads, what else it needs, and its final result.
JOBS = {
    PersonalRecommendations: (
        "personal_lines",
        [inputs.base_matrix],
        streams.STREAM_PERSONAL_RECOMMENDATIONS_SQL,
    ),
    UserProfiles: ("rating_updates", [inputs.train], streams.STREAM_USER_PROFILES_SQL),
    JaccardSimilarities: ("train_ratings", [], streams.STREAM_JACCARD_SIMILARITY_SQL),
    DailyErrors: ("rating_updates", [inputs.model], streams.STREAM_DAILY_MAE_SQL),
    Predictions: ("test_ratings", [inputs.model], streams.STREAM_PREDICTIONS_SQL),
    RatingFiles: ("rating_lines", [], streams.STREAM_RATING_FILES_SQL),
    RatingChanges: ("rating_updates", [], streams.STREAM_RATING_CHANGES_SQL),
    TrendingMovies: (
        "rating_updates",
        [inputs.movies],
        streams.STREAM_TRENDING_MOVIES_SQL,
    ),
}
REJECTED_ROWS_SQL = {
    RatingFiles: f"{sql.RATING_LINES} WHERE status <> 'ok'",
    PersonalRecommendations: f"{sql.PERSONAL_LINES} WHERE NOT accepted",
}


@pytest.fixture(scope="module")
def compute(spark, tables, tmp_path_factory):
    def run(job_type):
        name, loaders, _ = JOBS[job_type]
        folder = base / job_type.__name__
        landing = folder / f"{name}.parquet"
        landing.mkdir(parents=True)
        rows = pq.read_table(f"{tables['awkward']}/{name}.parquet")
        parts = np.array_split(np.random.default_rng(3).permutation(rows.num_rows), 3)
        arguments = (
            spark,
            str(folder / "job"),
            *(load(spark, tables["awkward"]) for load in loaders),
        )

        class Interrupted(job_type):
            """Stops after the second batch is written but before Spark has recorded that."""

            def apply(self, batch, label):
                super().apply(batch, label)
                if label == "batch1":
                    raise InterruptedError("stopped by the test")

        def deliver(*numbers):
            for number in numbers:
                pq.write_table(rows.take(parts[number]), landing / f"{number}.parquet")
            return stream_table(spark, str(folder), name, files_per_batch=1)

        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            Interrupted(*arguments).catch_up(deliver(0, 1))
        job = job_type(*arguments)
        return job, job.catch_up(deliver(2)).toArrow()

    base = tmp_path_factory.mktemp("streams")
    return run


@pytest.mark.parametrize("job_type", JOBS)
def test_final_result(job_type, outcome, tables):
    job, result = outcome
    assert_same_rows(result, run_sql(JOBS[job_type][2], tables["awkward"]))
    if job_type in REJECTED_ROWS_SQL:
        expected = fetch_sql_row(
            f"SELECT count(*) AS n FROM {REJECTED_ROWS_SQL[job_type]}",
            tables["awkward"],
        )
        assert job.quarantine.read().count() == expected["n"]


@pytest.mark.parametrize(
    ("job_type", "last_write"),
    [(JaccardSimilarities, ("rated", APPEND)), (UserProfiles, ("profiles", UPSERT))],
)
def test_a_stop_between_the_writes_of_one_batch(
    spark, tables, tmp_path, job_type, last_write
):
    name, loaders, statement = JOBS[job_type]
    folder = tables["small"]
    job = job_type(spark, str(tmp_path), *(load(spark, folder) for load in loaders))
    with stopping_at(*last_write):
        job.catch_up(stream_table(spark, folder, name))
    assert_same_rows(
        job.catch_up(stream_table(spark, folder, name)).toArrow(),
        run_sql(statement, folder),
    )


def test_a_query_carries_on_in_its_output_folder(spark, tables, tmp_path):
    for _ in range(2):
        result = streams.stream_rating_files(spark, tables["small"], str(tmp_path))
    assert_same_rows(
        result.toArrow(), run_sql(streams.STREAM_RATING_FILES_SQL, tables["small"])
    )
    assert (
        len(list(tmp_path.glob("checkpoint/commits/[0-9]")))
        == len(list(tmp_path.glob("ratings/*")))
        == 1
    )


def test_a_running_job_picks_up_text_files_as_they_land(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "dataset=train").mkdir(parents=True)
    job = RatingFiles(spark, str(tmp_path / "job"))
    running = job.start(
        stream_lines(spark, str(landing), ["dataset string"]),
        interval="200 milliseconds",
    )
    try:
        # The broken line is made up for this test.
        for name, text in (
            ("a.tsv", "1\t2\t4\nbroken\n"),
            ("b.tsv", "1\t2\t3\n5\t2\t1\n"),
        ):
            (tmp_path / name).write_text(text)
            (landing / "dataset=train" / name).hardlink_to(tmp_path / name)
            running.processAllAvailable()
    finally:
        running.stop()
    assert collect_sorted_tuples(job.result()) == [
        ("train", 1, 2, 4.0, 2),
        ("train", 5, 2, 1.0, 1),
    ]
    assert collect_sorted_tuples(job.quarantine.read()) == [
        ("a.tsv", "broken", "too_few_fields")
    ]
