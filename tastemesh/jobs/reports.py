"""Three end-to-end jobs that read text files, return a DataFrame and optionally write a JSON report.

Each input is a file path, a folder path or a DataFrame of lines. A job fails if an input doesn't
have the expected line count. Rejected lines are written to `quarantine_path`, which defaults to
`<report_path>.rejected`, or to a scratch path if no report is requested.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemesh.functions.shapes import explode_records, make_struct
from tastemesh.jobs.ingest import validate_and_quarantine
from tastemesh.operators import evaluation, personal, sizing
from tastemesh.operators.evaluation import BASELINE_MAE, Split
from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.prediction import STANDARD_METHODS
from tastemesh.operators.ratings import highest_ratings
from tastemesh.plans.staging import (
    run_concurrently,
    scratch_path,
    stage,
    stage_with_cleanup,
)
from tastemesh.sources import lines
from tastemesh.sources.lines import LineSource
from tastemesh.sources.reports import export_documents, collect_movie_list, write_report


def _resolve_quarantine_path(
    spark: SparkSession, quarantine_path: str | None, report_path: str | None
) -> str:
    return quarantine_path or (
        f"{report_path.rstrip('/')}.rejected" if report_path else scratch_path(spark)
    )


def _read_ratings(
    spark: SparkSession,
    name: str,
    path: LineSource,
    expected: int | None,
    quarantine: str,
) -> DataFrame:
    parsed = lines.parse_rating_lines(
        lines.read_lines(spark, path).select("file_name", "line")
    )
    return highest_ratings(
        validate_and_quarantine(parsed, name, f"{quarantine}/{name}", expected)
    )


def _read_split(
    spark: SparkSession, quarantine: str, **datasets: tuple[LineSource, int | None]
) -> Split:
    """Read `train` and `test` concurrently, each given as a (source, expected line count) tuple."""
    readers = (
        partial(_read_ratings, spark, name, *dataset, quarantine)
        for name, dataset in datasets.items()
    )
    return Split(*run_concurrently(spark, *readers))


def similarity_report(
    spark: SparkSession,
    train_path: LineSource,
    test_path: LineSource,
    report_path: str | None = None,
    *,
    train_lines: int | None = None,
    test_lines: int | None = None,
    quarantine_path: str | None = None,
    baseline_mae: float = BASELINE_MAE,
) -> DataFrame:
    """Report the MAE of cosine and Jaccard predictions and the similarity computation cost in a single row."""
    quarantine = _resolve_quarantine_path(spark, quarantine_path, report_path)
    split = _read_split(
        spark, quarantine, train=(train_path, train_lines), test=(test_path, test_lines)
    )
    methods = {name: STANDARD_METHODS[name] for name in ("cosine", "jaccard")}
    errors, stats = run_concurrently(
        spark,
        lambda: evaluation.mean_errors(split, methods).first(),
        lambda: stage(sizing.corated_stats(split.train.ratings)),
    )
    cosine_mae, jaccard_mae = (lit(errors[name]).cast("double") for name in methods)
    result = stats.select(
        cosine_mae.alias("cosine_mae"),
        (cosine_mae - baseline_mae).alias("cosine_minus_baseline"),
        jaccard_mae.alias("jaccard_mae"),
        (jaccard_mae - cosine_mae).alias("jaccard_minus_cosine"),
        col("n_pairs").alias("similarity_computations"),
        *(
            "corated_min",
            "corated_max",
            "corated_mean",
            "corated_stddev",
            "similarity_bytes",
        ),
    )
    if report_path:
        write_report(spark, report_path, similarity_document(result))
    return result


def similarity_document(result: DataFrame) -> dict:
    row = result.first()
    return {
        "cosine": {"mae": row.cosine_mae, "minus_baseline": row.cosine_minus_baseline},
        "jaccard": {"mae": row.jaccard_mae, "minus_cosine": row.jaccard_minus_cosine},
        "similarities": {
            "computations": row.similarity_computations,
            "bytes": row.similarity_bytes,
        },
        "corated_movies": {
            name: row[f"corated_{name}"] for name in ("min", "max", "mean", "stddev")
        },
    }


def knn_report(
    spark: SparkSession,
    train_path: LineSource,
    test_path: LineSource,
    report_path: str | None = None,
    *,
    train_lines: int | None = None,
    test_lines: int | None = None,
    quarantine_path: str | None = None,
    baseline_mae: float = BASELINE_MAE,
    ram_bytes: int = sizing.RAM_BYTES,
) -> DataFrame:
    """Report MAE and storage in one row per neighbourhood size k, with the smallest k that beats the baseline."""
    quarantine = _resolve_quarantine_path(spark, quarantine_path, report_path)
    split = _read_split(
        spark, quarantine, train=(train_path, train_lines), test=(test_path, test_lines)
    )
    methods = evaluation.neighborhoods_by_k(sizing.SWEEP_KS)
    mae_by_k = evaluation.mean_errors(split, methods).select(
        explode_records(
            make_struct(k=method.k, mae=col(name)) for name, method in methods.items()
        ),
        evaluation.first_below_threshold(methods, lit(baseline_mae)).alias("best"),
    )
    result = mae_by_k.select(
        "k",
        "mae",
        sizing.min_bytes(col("k"), split.train).alias("min_bytes"),
        col("best.k").alias("lowest_k"),
        (col("best.mae") - baseline_mae).alias("lowest_k_minus_baseline"),
        lit(ram_bytes).cast("bigint").alias("ram_bytes"),
        sizing.users_in_ram(col("best.k"), ram_bytes).alias("users_in_ram"),
    )
    result = stage(result)
    if report_path:
        write_report(spark, report_path, knn_document(result))
    return result


def knn_document(result: DataFrame) -> dict:
    rows = sorted(result.collect())
    return {
        "neighborhoods": [
            {"k": row.k, "mae": row.mae, "min_bytes": row.min_bytes} for row in rows
        ],
        "lowest_k_beating_baseline": {
            "k": rows[0].lowest_k,
            "minus_baseline": rows[0].lowest_k_minus_baseline,
        },
        "memory": {
            "ram_bytes": rows[0].ram_bytes,
            "users_in_ram": rows[0].users_in_ram,
        },
    }


def personal_recommender(
    spark: SparkSession,
    ratings_path: LineSource,
    personal_path: LineSource,
    report_path: str | None = None,
    *,
    owner: int | None = None,
    rating_lines: int | None = None,
    personal_lines: int | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Recommend the top five unrated movies for each owner at k=30 and k=300.

    For a single personal file or an explicit `owner`, the report is one JSON file. For multi-owner
    input it is written to the folder `<report_path>/current`, with one JSON document per owner.
    """
    quarantine = _resolve_quarantine_path(spark, quarantine_path, report_path)

    def read_rating_matrix() -> RatingMatrix:
        return RatingMatrix(
            _read_ratings(spark, "ratings", ratings_path, rating_lines, quarantine)
        )

    def read_owner_movies() -> DataFrame:
        parsed = lines.parse_personal_lines(
            lines.read_personal_lines(spark, personal_path, owner)
        )
        return stage(
            personal.owner_movies(
                validate_and_quarantine(
                    parsed, "personal", f"{quarantine}/personal", personal_lines
                )
            )
        )

    recommendations = stage_with_cleanup(
        spark,
        lambda: personal.recommend_to_owners(
            *run_concurrently(spark, read_rating_matrix, read_owner_movies)
        ),
    )
    if report_path and lines.has_single_owner(spark, personal_path, owner):
        write_report(spark, report_path, personal_document(recommendations))
    elif report_path:
        export_documents(
            recommendations.groupBy("user_id").agg(*_top_movies_per_k()), report_path
        )
    return recommendations


def personal_document(lists: DataFrame) -> dict:
    """Build the report document from a single owner's recommendation lists."""
    return lists.agg(*_top_movies_per_k()).first().asDict(recursive=True)


def _top_movies_per_k() -> list[Column]:
    return [
        collect_movie_list(col("k") == k).alias(f"top_with_k{k}")
        for k in personal.PERSONAL_KS
    ]
