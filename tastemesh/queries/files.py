"""Queries on the delivered text files, whose raw lines are archived in `rating_lines` and `personal_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemesh.jobs import ingest, reports
from tastemesh.operators import personal
from tastemesh.operators.checks import check_deliveries
from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.measures import Neighborhood
from tastemesh.operators.similarity import neighbor_lists, explode_neighbors
from tastemesh.plans.staging import run_concurrently, scratch_path
from tastemesh.queries import inputs, sql
from tastemesh.sources.tables import read_table

_FILE_MODEL = sql.model(
    sql.file_ratings("dataset = 'train'"), sql.file_ratings("dataset = 'test'")
)
_PERSONAL_MODEL = sql.model(
    sql.file_ratings(),
    f"(FROM {sql.OWNER_MOVIES} WHERE rating IS NULL)",
    newcomers=f"(FROM {sql.OWNER_MOVIES} WHERE rating IS NOT NULL)",
)


def _lines_by_dataset(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    lines = read_table(spark, data_dir, "rating_lines")
    return [lines.filter(col("dataset") == dataset) for dataset in ingest.DATASETS]


SIMILARITY_REPORT_JOB_SQL = f"""{_FILE_MODEL}
SELECT cosine_mae, cosine_mae - 0.7669 AS cosine_minus_baseline, jaccard_mae,
       jaccard_mae - cosine_mae AS jaccard_minus_cosine, n_pairs AS similarity_computations,
       corated_min, corated_max, corated_mean, corated_stddev, similarity_bytes
FROM {sql.CORATED_STATS}, (SELECT {sql.MAE} AS cosine_mae FROM {sql.PREDICTIONS["cosine"]}),
     (SELECT {sql.MAE} AS jaccard_mae FROM {sql.PREDICTIONS["jaccard"]})"""


def similarity_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report cosine and Jaccard MAE and the cost of computing similarities, from the train and test files."""
    report_path = f"{output or scratch_path(spark)}/report.json"
    return reports.similarity_report(
        spark, *_lines_by_dataset(spark, data_dir), report_path
    )


KNN_REPORT_JOB_SQL = f"""{_FILE_MODEL}, errors AS {sql.knn_sweep("cosine")}
SELECT k, mae, 8 * k * (SELECT count(*) FROM users) AS min_bytes, lowest_k, lowest_k_minus_baseline,
       8000000000 AS ram_bytes, ram_bytes // (24 * lowest_k) AS users_in_ram
FROM errors, (SELECT min(k) AS lowest_k, min_by(mae, k) - 0.7669 AS lowest_k_minus_baseline
              FROM errors WHERE mae < 0.7669)"""


def knn_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the MAE and storage cost of each neighbourhood size, from the train and test files."""
    report_path = f"{output or scratch_path(spark)}/report.json"
    return reports.knn_report(spark, *_lines_by_dataset(spark, data_dir), report_path)


PERSONAL_RECOMMENDER_JOB_SQL = _PERSONAL_MODEL + sql.union(
    f"""SELECT user_id, {k} AS k, {sql.row_number("user_id", "round(p.prediction, 9) DESC, item_id")} AS rank,
               item_id, title, round(p.prediction, 9) AS prediction
        FROM {sql.predictions(sql.neighbors(k=k - 1))} p QUALIFY rank <= 5"""
    for k in (30, 300)
)


def personal_recommender_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend each owner's top five unrated movies for two values of k, from the rating and personal files."""
    lines = (
        read_table(spark, data_dir, name) for name in ("rating_lines", "personal_lines")
    )
    return reports.personal_recommender(
        spark, *lines, f"{output or scratch_path(spark)}/report"
    )


READ_RATINGS_TSV_SQL = f"FROM {sql.RATING_LINES}"


def read_ratings_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each line of the rating files into a typed rating or a rejection reason."""
    return ingest.import_rating_files(
        spark,
        read_table(spark, data_dir, "rating_lines"),
        output or scratch_path(spark),
    )


READ_OPTIONAL_RATINGS_CSV_SQL = f"SELECT * EXCLUDE (line) FROM {sql.PERSONAL_LINES}"


def read_optional_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each line of the personal files into movie, title and optional rating, or flag it as rejected."""
    lines = read_table(spark, data_dir, "personal_lines")
    return ingest.import_personal_files(spark, lines, output or scratch_path(spark))


ROW_COUNT_CHECK_SQL = """
SELECT file_name, coalesce(n, 0) AS actual_lines, expected_lines,
       CASE WHEN announced IS NULL THEN 'unannounced' WHEN expected_lines IS NULL THEN 'unknown'
            WHEN actual_lines = expected_lines THEN 'ok' WHEN actual_lines = 0 THEN 'missing'
            WHEN actual_lines < expected_lines THEN 'short' ELSE 'long' END AS status
FROM (SELECT *, true AS announced FROM deliveries) FULL JOIN (
    SELECT file_name, count(*) AS n
    FROM (SELECT file_name FROM rating_lines UNION ALL SELECT file_name FROM personal_lines)
    GROUP BY ALL) USING (file_name)"""


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's line count with the expected count declared by its sender."""
    file_name_dfs = [
        read_table(spark, data_dir, table).select("file_name")
        for table in ("rating_lines", "personal_lines")
    ]
    return check_deliveries(
        read_table(spark, data_dir, "deliveries"),
        file_name_dfs[0].union(file_name_dfs[1]),
    )


PERSONAL_FILE_CHECK_SQL = f"""
SELECT user_id, count(*) AS n_lines, count(*) FILTER (NOT accepted) AS rejected_lines,
       count(*) FILTER (regexp_matches(line, '^[0-9]+;')) AS semicolon_lines,
       count(DISTINCT item_id) FILTER (rating IS NOT NULL) AS rated_movies,
       count(DISTINCT item_id) - rated_movies AS unrated_movies, rated_movies >= 20 AND semicolon_lines = 0 AS usable
FROM {sql.PERSONAL_LINES} GROUP BY user_id"""


def personal_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each owner's file has enough rated movies and is comma-delimited."""
    return personal.check_files(inputs.personal_lines(spark, data_dir))


APPEND_RATINGS_SQL = sql.union(
    f"SELECT user_id, item_id, rating, '{source}' AS source FROM {lines} WHERE rating IS NOT NULL"
    for source, lines in (("base", sql.RATING_LINES), ("personal", sql.PERSONAL_LINES))
)


def append_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the base ratings, append the owners' personal ratings and return the combined table."""
    ratings_path = f"{output or scratch_path(spark)}/ratings"
    ingest.append_files(inputs.rating_lines(spark, data_dir), "base", ratings_path)
    return ingest.append_files(
        inputs.personal_lines(spark, data_dir), "personal", ratings_path
    ).drop("file_name")


RATED_ITEMS_SQL = (
    f"SELECT user_id, item_id, rating FROM {sql.OWNER_MOVIES} WHERE rating IS NOT NULL"
)


def rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's highest rating for every movie they rated."""
    return personal.rated(personal.owner_movies(inputs.personal_lines(spark, data_dir)))


UNRATED_ITEMS_SQL = (
    f"SELECT user_id, item_id, title FROM {sql.OWNER_MOVIES} WHERE rating IS NULL"
)


def unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's recommendation candidates: the movies they listed but did not rate."""
    return personal.filter_unrated(
        personal.owner_movies(inputs.personal_lines(spark, data_dir))
    )


PERSONAL_NEIGHBORS_SQL = f"{_PERSONAL_MODEL} FROM {sql.neighbors(k=299)}"


def personal_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each owner's 299 nearest base users, without computing similarities between base users."""
    base_entries, owner_entries = run_concurrently(
        spark,
        lambda: inputs.base_matrix(spark, data_dir).entries,
        lambda: RatingMatrix(rated_items(spark, data_dir)).entries,
    )
    return explode_neighbors(
        neighbor_lists(
            owner_entries,
            Neighborhood(k=max(personal.PERSONAL_KS) - 1),
            base_entries,
            newcomers=True,
        )
    )
