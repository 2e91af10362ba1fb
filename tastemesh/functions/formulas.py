"""Rating scale constants and formulas for normalizing and denormalizing ratings.

The `_array` functions are bit-identical NumPy equivalents for use within a tile.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, pmod, signum, when

# Rating scale bounds, and the minimum rating that counts as a like.
MIN_RATING = 1.0
MAX_RATING = 5.0
LIKED_RATING = 4.0

N_FOLDS = 5

# Lower bounds of the bands that reports use to bucket users and movies by rating count.
COUNT_BANDS = (0, 1, 5, 20, 100)

# Compare scores at nine decimal places so that summation order cannot affect rankings.
ROUNDING_SCALE = 1e9

# Differences below this tolerance are floating-point error caused by summation order.
FLOAT_TOLERANCE = 1e-12


def is_valid_rating(value: Column) -> Column:
    """Check whether a value is within the rating scale; false for null, NaN and infinity."""
    return value.isNotNull() & value.between(MIN_RATING, MAX_RATING)


def clip_rating(value: Column) -> Column:
    """Clip a value to the rating scale, preserving nulls."""
    return when(
        value.isNotNull(), least(greatest(value, lit(MIN_RATING)), lit(MAX_RATING))
    )


def round_score(value: Column) -> Column:
    """Round to nine decimal places, half away from zero, without the cost of decimal arithmetic."""
    return (
        signum(value).cast("long")
        * floor(F.abs(value) * ROUNDING_SCALE + 0.5)
        / ROUNDING_SCALE
    )


def round_score_array(values: np.ndarray) -> np.ndarray:
    return (
        np.trunc(values * ROUNDING_SCALE + np.copysign(0.5, values)) / ROUNDING_SCALE
        + 0.0
    )


def normalize_rating(rating: Column, mean: Column) -> Column:
    """Return the deviation from the user's mean, divided by the mean's distance to the scale bound on that side."""
    scale = when(rating > mean, MAX_RATING - mean).otherwise(mean - MIN_RATING)
    return when(rating == mean, 0.0).otherwise((rating - mean) / scale)


def denormalize_rating(mean: Column, deviation: Column) -> Column:
    """Convert a normalized deviation back to a rating. Inverse of `normalize_rating`."""
    return mean + deviation * when(deviation > 0, MAX_RATING - mean).otherwise(
        mean - MIN_RATING
    )


def denormalize_rating_array(mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    return mean + deviation * np.where(
        deviation > 0, MAX_RATING - mean, mean - MIN_RATING
    )


def assign_fold(user_id: Column, item_id: Column) -> Column:
    """Compute the fold as (31 * user_id + 17 * item_id) mod `N_FOLDS`, reducing each id first to avoid overflow."""
    return ((31 * pmod(user_id, N_FOLDS) + 17 * pmod(item_id, N_FOLDS)) % N_FOLDS).cast(
        "int"
    )


def assign_band(count: Column, bands: Sequence[int] = COUNT_BANDS) -> Column:
    """Return the largest band lower bound that is at most `count`. Null counts map to the first band."""
    return greatest(lit(bands[0]), *(when(count >= band, band) for band in bands))


def jaccard_similarity(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    """Return the intersection size divided by the union size."""
    return intersection_size / (left_size + right_size - intersection_size)
