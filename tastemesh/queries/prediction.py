"""Queries that predict test ratings and evaluate prediction quality."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import evaluation
from tastemesh.operators.approximate import predict_from_sampled_raters
from tastemesh.operators.measures import JACCARD
from tastemesh.operators.prediction import STANDARD_METHODS, predict_with
from tastemesh.queries import inputs, sql

BACKTEST_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def _predictions(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    split = inputs.split(spark, data_dir)
    return predict_with(split.train, split.test, STANDARD_METHODS[method])


def _predictions_sql(method: str) -> str:
    return f"""{sql.MODEL}
SELECT user_id, item_id, rating, round(coalesce(w, 0), 9) AS weighted_deviation, prediction
FROM {sql.PREDICTIONS[method]}"""


PREDICT_COSINE_SQL = _predictions_sql("cosine")
PREDICT_JACCARD_SQL = _predictions_sql("jaccard")
PREDICT_KNN_SQL = _predictions_sql("knn")
PREDICT_BASELINE_SQL = _predictions_sql("baseline")


def predict_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from all other raters of the movie, weighted by cosine similarity."""
    return _predictions(spark, data_dir, "cosine")


def predict_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from all other raters of the movie, weighted by Jaccard similarity."""
    return _predictions(spark, data_dir, "jaccard")


def predict_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from the user's 30 nearest neighbors."""
    return _predictions(spark, data_dir, "knn")


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from all raters of the movie, weighted equally."""
    return _predictions(spark, data_dir, "baseline")


def _covered_deviations_sql(method: str) -> str:
    return f"""{sql.MODEL}
SELECT user_id, item_id, round(w, 9) AS weighted_deviation FROM {sql.PREDICTIONS[method]} WHERE w IS NOT NULL"""


WEIGHTED_DEVIATION_COSINE_SQL = _covered_deviations_sql("cosine")
WEIGHTED_DEVIATION_JACCARD_SQL = _covered_deviations_sql("jaccard")
WEIGHTED_DEVIATION_KNN_SQL = _covered_deviations_sql("knn")


def weighted_deviation_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine-weighted deviation for test pairs with at least one other contributing rater."""
    return evaluation.covered_deviations(
        inputs.split(spark, data_dir), STANDARD_METHODS["cosine"]
    )


def weighted_deviation_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard-weighted deviation for test pairs with at least one other contributing rater."""
    return evaluation.covered_deviations(
        inputs.split(spark, data_dir), STANDARD_METHODS["jaccard"]
    )


def weighted_deviation_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted deviation for test pairs where any of the 30 nearest neighbors contributes."""
    return evaluation.covered_deviations(
        inputs.split(spark, data_dir), STANDARD_METHODS["knn"]
    )


def _mae(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return evaluation.mean_errors(
        inputs.split(spark, data_dir), {"mae": STANDARD_METHODS[method]}
    )


MAE_COSINE_SQL = f"{sql.MODEL} SELECT count(*) AS n_test, {sql.MAE} AS mae FROM {sql.PREDICTIONS['cosine']}"
MAE_JACCARD_SQL = f"{sql.MODEL} SELECT count(*) AS n_test, {sql.MAE} AS mae FROM {sql.PREDICTIONS['jaccard']}"


def mae_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error (MAE) of the cosine predictions."""
    return _mae(spark, data_dir, "cosine")


def mae_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error (MAE) of the Jaccard predictions."""
    return _mae(spark, data_dir, "jaccard")


_METHOD_ERRORS = sql.union(
    f"""SELECT '{method}' AS method, count(*) AS n_test, {sql.MAE} AS mae,
               sqrt(avg(pow(prediction - rating, 2))) AS rmse FROM {subquery}"""
    for method, subquery in (sql.MEAN_PREDICTIONS | sql.PREDICTIONS).items()
)
MAE_COMPARISON_SQL = f"""{sql.MODEL}, errors AS ({_METHOD_ERRORS})
SELECT *, mae - 0.7669 AS minus_fixed, mae - (SELECT mae FROM errors WHERE method = 'cosine') AS minus_cosine
FROM errors"""


def mae_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of the neighborhood predictors against simple baselines."""
    return evaluation.compare_methods(inputs.split(spark, data_dir))


MAE_SIGNIFICANCE_SQL = sql.MODEL + sql.union(
    f"""SELECT '{method}' AS method, count(*) AS n_users, avg(a.mae - b.mae) AS mean_difference,
               stddev_samp(a.mae - b.mae) / sqrt(count(*)) AS std_error,
               mean_difference - 1.96 * std_error AS ci_low, mean_difference + 1.96 * std_error AS ci_high
        FROM (SELECT user_id, {sql.MAE} AS mae FROM {sql.PREDICTIONS[method]} GROUP BY ALL) a
        JOIN (SELECT user_id, {sql.MAE} AS mae FROM {sql.PREDICTIONS["cosine"]} GROUP BY ALL) b USING (user_id)"""
    for method in ("baseline", "jaccard", "knn")
)


def mae_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each predictor's MAE differs significantly from the cosine predictor's."""
    return evaluation.error_differences(inputs.split(spark, data_dir))


ERROR_BY_SEGMENT_SQL = f"""{sql.MODEL}
SELECT {sql.count_bucket("u.n")} AS user_band, {sql.count_bucket("i.n")} AS item_band, count(*) AS n_test, {sql.MAE} AS mae,
       avg(rating) AS mean_rating, avg(prediction) AS mean_prediction
FROM {sql.PREDICTIONS["knn"]}
LEFT JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY ALL) u USING (user_id)
LEFT JOIN (SELECT item_id, count(*) AS n FROM train GROUP BY ALL) i USING (item_id) GROUP BY ALL"""


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the k-NN error by the number of training ratings per user and per movie."""
    return evaluation.error_by_segment(inputs.split(spark, data_dir))


RANKING_QUALITY_SQL = sql.MODEL + sql.union(
    f"""SELECT '{method}' AS method, count(*) AS n_users, avg(gain / best_gain) AS ndcg, avg(liked) AS liked_share
        FROM (SELECT sum(rating / log2(place + 1)) FILTER (place <= 5) AS gain,
                     sum(rating / log2(best + 1)) FILTER (best <= 5) AS best_gain,
                     avg((rating >= 4)::INT) FILTER (place <= 5) AS liked
              FROM (SELECT *, {sql.row_number("user_id", "round(prediction, 9) DESC, item_id")} AS place,
                           {sql.row_number("user_id", "rating DESC")} AS best FROM {subquery})
              GROUP BY user_id HAVING count(*) >= 2)"""
    for method, subquery in sql.PREDICTIONS.items()
)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@5 and precision@5 for each predictor's ranking of users' held-out movies."""
    return evaluation.ranking_quality(inputs.split(spark, data_dir))


KNN_MAE_SWEEP_SQL = f"{sql.MODEL} FROM {sql.knn_sweep('cosine')}"
JACCARD_KNN_MAE_SWEEP_SQL = f"{sql.MODEL} FROM {sql.knn_sweep('jaccard')}"


def knn_mae_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and coverage for nine values of k using cosine similarity."""
    return evaluation.sweep_k(inputs.split(spark, data_dir))


def jaccard_knn_mae_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and coverage for nine values of k using Jaccard similarity."""
    return evaluation.sweep_k(inputs.split(spark, data_dir), JACCARD)


LOWEST_K_BEATING_BASELINE_SQL = f"""{sql.MODEL}
SELECT baseline, baseline_mae, min(k) AS lowest_k, min_by(e.mae, k) AS mae,
       min_by(e.mae, k) - baseline_mae AS difference
FROM (SELECT 'fixed' AS baseline, 0.7669::DOUBLE AS baseline_mae
      UNION ALL SELECT 'user_mean', {sql.MAE} FROM {sql.MEAN_PREDICTIONS["user_mean"]}
      UNION ALL SELECT 'item_deviation', {sql.MAE} FROM {sql.PREDICTIONS["baseline"]})
LEFT JOIN {sql.knn_sweep("cosine")} e ON round(e.mae, 9) < round(baseline_mae, 9) GROUP BY baseline, baseline_mae"""


def lowest_k_beating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of three baselines, find the smallest k with a lower MAE."""
    return evaluation.lowest_k(inputs.split(spark, data_dir))


MIN_OVERLAP_SWEEP_SQL = sql.MODEL + sql.union(
    f"""SELECT {overlap} AS min_overlap,
               (SELECT count(cosine) FROM pairs WHERE n_corated >= {overlap}) AS n_similarities, {sql.MAE} AS mae
        FROM {sql.predictions(sql.neighbors(min_overlap=overlap))}"""
    for overlap in (1, 2, 3, 5, 10)
)


def min_overlap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how requiring a minimum number of co-rated movies affects MAE and storage."""
    return evaluation.sweep_min_overlap(inputs.split(spark, data_dir))


def _cv_fold_errors_sql(fold: int) -> str:
    train_test_queries = (
        f"(FROM {sql.TRAIN} WHERE {sql.CV_FOLD} {comparison} {fold})"
        for comparison in ("<>", "=")
    )
    return sql.model(*train_test_queries) + sql.union(
        f"""SELECT {fold} AS fold, {k} AS k, count(*) AS n_test, {sql.MAE} AS mae
            FROM {sql.predictions(sql.neighbors(k=k))} HAVING count(*) > 0"""
        for k in (30, 300)
    )


CROSS_VALIDATE_KNN_SQL = sql.union(map(_cv_fold_errors_sql, range(5)))


def cross_validate_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation for two values of k."""
    return evaluation.cross_validate(inputs.train(spark, data_dir))


_PAST_AND_FUTURE = [
    sql.latest_ratings(
        f"(FROM {sql.ALL_RATINGS} WHERE rated_at {comparison} TIMESTAMPTZ '{BACKTEST_CUTOFF}')"
    )
    for comparison in ("<", ">=")
]
TEMPORAL_BACKTEST_SQL = f"""{sql.model(*_PAST_AND_FUTURE)}
SELECT date_trunc('month', make_timestamp(epoch_us(rated_at)))::DATE AS month_start, count(*) AS n_test,
       count(*) FILTER (mean_rating IS NULL) AS n_unknown_user, {sql.MAE} AS mae
FROM {sql.PREDICTIONS["knn"]} GROUP BY ALL"""


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before the cutoff and compute monthly MAE on the rest to measure model decay."""
    return evaluation.backtest(inputs.read_rating_log(spark, data_dir), BACKTEST_CUTOFF)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of each neighborhood predictor's absolute error."""
    methods = {name: STANDARD_METHODS[name] for name in ("cosine", "jaccard", "knn")}
    return evaluation.error_quantiles(
        inputs.split(spark, data_dir), methods, (25, 50, 75, 90, 99)
    )


def sampled_rater_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using cosine similarities computed from at most 100 sampled raters per movie."""
    split = inputs.split(spark, data_dir)
    return predict_from_sampled_raters(split.train, split.test)
