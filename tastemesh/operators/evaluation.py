"""Evaluate predictions against held-out ratings."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log2,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tastemesh.functions.dates import utc_month
from tastemesh.functions.formulas import LIKED_RATING, N_FOLDS, assign_band, round_score
from tastemesh.functions.shapes import explode_records, make_struct, total
from tastemesh.operators.checks import require_one_prediction
from tastemesh.operators.features import (
    RatingMatrix,
    rating_counts,
    filter_nonzero_variance,
)
from tastemesh.operators.measures import COSINE, Measure, Neighborhood
from tastemesh.operators.prediction import (
    STANDARD_METHODS,
    Baseline,
    Method,
    unpivot_predictions,
    predict,
    weighted_deviations,
)
from tastemesh.operators.ratings import USER_ITEM_KEY, latest_ratings, with_split
from tastemesh.operators.sizing import SWEEP_KS, overlap_histogram
from tastemesh.plans.skew import lookup_join_all, top_per_group
from tastemesh.plans.staging import run_concurrently, stage

# The fixed MAE baseline that neighbourhood predictors are expected to beat.
BASELINE_MAE = 0.7669

# The normal quantile of a two-sided 95% confidence interval.
Z_95 = 1.96


class Split:
    """A train/test split in which each set has one rating per user-item pair."""

    def __init__(self, train: DataFrame, test: DataFrame):
        self.train, self.test = run_concurrently(
            train.sparkSession, partial(RatingMatrix, train), partial(stage, test)
        )

    def predictions(self, methods: Mapping[str, Method]) -> DataFrame:
        return predict(self.train, self.test, methods)

    def checked_predictions(self, methods: Mapping[str, Method]) -> DataFrame:
        """Return predictions, validating that every test pair has exactly one per method."""
        return require_one_prediction(
            self.test, self.predictions(methods), methods, self.train.n_users > 0
        )


def abs_error(method: str) -> Column:
    return F.abs(col(method) - col("rating"))


def covered_deviations(split: Split, neighborhood: Neighborhood) -> DataFrame:
    """Return `weighted_deviation` for test pairs whose movie was rated by a neighbour with nonzero weight."""
    entries = split.train.entries
    deviations = weighted_deviations(
        entries, entries, split.test, {"weighted": neighborhood}
    ).dropna()
    return deviations.select(
        *USER_ITEM_KEY, round_score(col("weighted")).alias("weighted_deviation")
    )


def mean_errors(split: Split, methods: Mapping[str, Method]) -> DataFrame:
    """Return one row with `n_test` and a mean absolute error (MAE) column named after each method."""
    errors = (avg(abs_error(name)).alias(name) for name in methods)
    return split.checked_predictions(methods).agg(count("*").alias("n_test"), *errors)


def compare_methods(split: Split, baseline_mae: float = BASELINE_MAE) -> DataFrame:
    """Compute error metrics for the standard methods and the global-mean and user-mean baselines."""
    methods = {
        "global_mean": Baseline.GLOBAL_MEAN,
        "user_mean": Baseline.USER_MEAN,
    } | STANDARD_METHODS

    def error_metrics(name: str) -> Column:
        mae = avg(abs_error(name))
        return make_struct(
            method=name,
            n_test=count("*"),
            mae=mae,
            rmse=sqrt(avg(abs_error(name) ** 2)),
            minus_fixed=mae - baseline_mae,
            minus_cosine=mae - avg(abs_error("cosine")),
        )

    return split.checked_predictions(methods).select(
        explode_records(map(error_metrics, methods))
    )


def error_differences(split: Split, reference_method: str = "cosine") -> DataFrame:
    """Compute each standard method's mean per-user MAE difference from `reference_method`, with a 95% CI."""
    errors = (avg(abs_error(name)).alias(name) for name in STANDARD_METHODS)
    user_errors = split.predictions(STANDARD_METHODS).groupBy("user_id").agg(*errors)

    def confidence_interval(name: str) -> Column:
        difference = col(name) - col(reference_method)
        mean = avg(difference)
        std_error = try_divide(stddev_samp(difference), sqrt(count("*")))
        return make_struct(
            method=name,
            n_users=count("*"),
            mean_difference=mean,
            std_error=std_error,
            ci_low=mean - Z_95 * std_error,
            ci_high=mean + Z_95 * std_error,
        )

    return user_errors.select(
        explode_records(
            confidence_interval(name)
            for name in STANDARD_METHODS
            if name != reference_method
        )
    )


def error_quantiles(
    split: Split, methods: Mapping[str, Method], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each method's absolute error, with a rank error of at most 0.1%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_exprs = (
        percentile_approx(abs_error(name), probabilities, 1000).alias(name)
        for name in methods
    )
    summary = split.predictions(methods).agg(
        count("*").alias("n_test"), *quantile_exprs
    )
    return summary.select(
        explode_records(
            make_struct(
                method=name,
                pct=percentile,
                n_test=col("n_test"),
                abs_error=col(name)[index],
            )
            for name in methods
            for index, percentile in enumerate(percentiles)
        )
    )


def error_by_segment(split: Split, method: Method = Neighborhood()) -> DataFrame:
    """Compute MAE segmented by the user's and the movie's number of training ratings."""
    predictions = stage(
        split.predictions({"prediction": method}).select(
            *USER_ITEM_KEY, "rating", "prediction"
        )
    )
    predictions = lookup_join_all(
        predictions,
        {
            key: rating_counts(split.train.ratings, key, f"{key}_count")
            for key in USER_ITEM_KEY
        },
        "left",
    )
    bands = (
        assign_band(col(f"{entity}_id_count")).alias(f"{entity}_band")
        for entity in ("user", "item")
    )
    return predictions.groupBy(*bands).agg(
        count("*").alias("n_test"),
        avg(abs_error("prediction")).alias("mae"),
        avg("rating").alias("mean_rating"),
        avg("prediction").alias("mean_prediction"),
    )


def ranking_quality(split: Split, n: int = 5) -> DataFrame:
    """Compute NDCG and the fraction of liked movies in each user's top `n` test movies, averaged per method."""
    # Ranking by the true rating gives the ideal DCG, the maximum for any ordering.
    predictions = split.predictions(STANDARD_METHODS).withColumn("ideal", col("rating"))
    scored = unpivot_predictions(predictions, [*STANDARD_METHODS, "ideal"]).withColumn(
        "prediction", round_score(col("prediction"))
    )
    top_n = top_per_group(
        scored, ["user_id", "method"], [desc("prediction"), "item_id"], n
    )

    def dcg(name: str) -> Column:
        return F.sum(when(col("method") == name, col("rating") / log2(col("rank") + 1)))

    def ranking_metrics(name: str) -> Column:
        liked = when(
            col("method") == name, (col("rating") >= LIKED_RATING).cast("double")
        )
        return make_struct(ndcg=dcg(name) / dcg("ideal"), liked=avg(liked)).alias(name)

    n_ranked = count_if(col("method") == "ideal").alias("n_taken")
    user_metrics = (
        top_n.groupBy("user_id")
        .agg(n_ranked, *map(ranking_metrics, STANDARD_METHODS))
        .filter("n_taken >= 2")
    )
    return user_metrics.select(
        explode_records(
            make_struct(
                method=name,
                n_users=count("*"),
                ndcg=avg(f"{name}.ndcg"),
                liked_share=avg(f"{name}.liked"),
            )
            for name in STANDARD_METHODS
        )
    )


def neighborhoods_by_k(
    ks: Iterable[int], measure: Measure = COSINE
) -> dict[str, Neighborhood]:
    """Build one method per neighbourhood size, in ascending order of k."""
    return {f"k{k}": Neighborhood(measure, k) for k in sorted(ks)}


def sweep_k(
    split: Split, measure: Measure = COSINE, ks: Iterable[int] = SWEEP_KS
) -> DataFrame:
    """Compute MAE and coverage for each neighbourhood size, reusing a single neighbour ranking."""
    methods = neighborhoods_by_k(ks, measure)
    return split.checked_predictions(methods).select(
        explode_records(
            make_struct(
                k=method.k,
                n_test=count("*"),
                n_covered=count(f"{name}_deviation"),
                mae=avg(abs_error(name)),
            )
            for name, method in methods.items()
        )
    )


def first_below_threshold(
    methods: Mapping[str, Neighborhood], threshold: Column
) -> Column:
    """Select `k` and `mae` of the first method below `threshold` in a `mean_errors` row, or null if none is."""
    return coalesce(
        *(
            when(
                round_score(col(name)) < round_score(threshold),
                make_struct(k=method.k, mae=col(name)),
            )
            for name, method in methods.items()
        )
    )


def lowest_k(
    split: Split, ks: Iterable[int] = SWEEP_KS, baseline_mae: float = BASELINE_MAE
) -> DataFrame:
    """Find the smallest k that beats each baseline: fixed, user mean and item deviation."""
    methods = neighborhoods_by_k(ks)
    baseline_methods = {
        "user_mean": Baseline.USER_MEAN,
        "item_deviation": Baseline.ITEM_DEVIATION,
    }
    thresholds = {"fixed": lit(baseline_mae)} | {
        name: col(name) for name in baseline_methods
    }
    baselines = mean_errors(split, methods | baseline_methods).select(
        *methods,
        explode_records(
            make_struct(baseline=name, baseline_mae=threshold)
            for name, threshold in thresholds.items()
        ),
    )
    best_per_baseline = baselines.select(
        "baseline",
        "baseline_mae",
        first_below_threshold(methods, col("baseline_mae")).alias("best"),
    )
    return best_per_baseline.select(
        "baseline",
        "baseline_mae",
        col("best.k").alias("lowest_k"),
        "best.mae",
        (col("best.mae") - col("baseline_mae")).alias("difference"),
    )


def sweep_min_overlap(
    split: Split, overlaps: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Compute MAE and the similarity count for each minimum number of co-rated movies."""
    methods = {
        f"shared{overlap}": Neighborhood(min_overlap=overlap) for overlap in overlaps
    }
    errors = mean_errors(split, methods).select(
        explode_records(
            make_struct(min_overlap=method.min_overlap, mae=col(name))
            for name, method in methods.items()
        )
    )
    histogram = overlap_histogram(filter_nonzero_variance(split.train.entries))

    def count_similarities(overlap: int) -> Column:
        non_self_pairs = when(
            col("n_corated") >= overlap, col("n_pairs") - col("n_self_pairs")
        )
        return make_struct(min_overlap=overlap, n_similarities=total(non_self_pairs))

    return histogram.select(explode_records(map(count_similarities, overlaps))).join(
        errors, "min_overlap"
    )


def cross_validate(ratings: DataFrame, ks: Sequence[int] = (30, 300)) -> DataFrame:
    """Compute MAE for each held-out fold and k, evaluating the folds concurrently."""
    ratings_with_fold = stage(
        with_split(ratings).select(*USER_ITEM_KEY, "rating", "fold")
    )

    def evaluate_fold(fold: int) -> DataFrame:
        split = Split(
            ratings_with_fold.filter(col("fold") != fold),
            ratings_with_fold.filter(col("fold") == fold),
        )
        return stage(
            sweep_k(split, ks=ks).select(lit(fold).alias("fold"), "k", "n_test", "mae")
        )

    fold_results = run_concurrently(
        ratings.sparkSession, *(partial(evaluate_fold, fold) for fold in range(N_FOLDS))
    )
    return reduce(DataFrame.union, fold_results).filter("n_test > 0")


def backtest(
    rating_log: DataFrame, cutoff: datetime, method: Method = Neighborhood()
) -> DataFrame:
    """Train on ratings before `cutoff` and compute monthly MAE on ratings at or after it."""
    is_train = col("rated_at") < lit(cutoff)
    test = latest_ratings(rating_log.filter(~is_train)).withColumn(
        "month_start", utc_month(col("rated_at"))
    )
    predictions = Split(latest_ratings(rating_log.filter(is_train)), test).predictions(
        {"prediction": method}
    )
    return predictions.groupBy("month_start").agg(
        count("*").alias("n_test"),
        count_if(col("mean_rating").isNull()).alias("n_unknown_user"),
        avg(abs_error("prediction")).alias("mae"),
    )
