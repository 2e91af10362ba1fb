"""Cosine and Jaccard similarity measures, and neighbour selection criteria."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rint, signum, when

from tastemesh.functions.formulas import (
    FLOAT_TOLERANCE,
    jaccard_similarity,
    round_score,
    round_score_array,
)
from tastemesh.functions.shapes import explode_records, make_struct
from tastemesh.plans.cells import Cells, EntryPairs
from tastemesh.plans.ranking import CandidateQueues

DEFAULT_K = 30


def signed_queues(hub_entries: DataFrame, value: Column) -> DataFrame:
    """Build three candidate queues per hot key, for negative, zero and positive multipliers of `value`."""
    lanes = (make_struct(lane=sign + 2, key=sign * value) for sign in (-1, 0, 1))
    return hub_entries.select("via", "col", explode_records(lanes))


def signed_lane(factor: Column) -> Column:
    """Return the id (`lane`) of the queue in `signed_queues` that sorts `factor * value` in descending order."""
    return signum(factor).cast("int") + 2


class Measure(ABC):
    """A similarity between two users, computed from one `column` of their entries."""

    column: str

    @abstractmethod
    def similarity(self, terms: EntryPairs) -> np.ndarray:
        """Return one similarity per cell; the value is unspecified for cells without terms."""

    @abstractmethod
    def queues(self, hub_entries: DataFrame, deferred: DataFrame) -> CandidateQueues:
        """Build queues of each hot movie's raters, most similar first; `n_hubs` counts a row's deferred entries."""


class Cosine(Measure):
    """Cosine similarity of two deviation vectors. Undefined for users whose ratings are all equal."""

    column = "unit"

    def similarity(self, terms: EntryPairs) -> np.ndarray:
        return round_score_array(terms.sum(terms.left("unit") * terms.right("unit")))

    def queues(self, hub_entries: DataFrame, deferred: DataFrame) -> CandidateQueues:
        unit = col("unit")
        deferred_l1_norm = F.sum(F.abs(unit)).over(Window.partitionBy("row"))
        readers = deferred.withColumns(
            {"lane": signed_lane(unit), "all_hubs": deferred_l1_norm}
        )

        def upper_bound(key: Column) -> Column:
            max_key = key + FLOAT_TOLERANCE
            return round_score(
                max_key * when(max_key > 0, col("all_hubs")).otherwise(F.abs(unit))
            )

        return CandidateQueues(
            signed_queues(hub_entries, rint(unit / FLOAT_TOLERANCE) * FLOAT_TOLERANCE),
            readers,
            upper_bound,
        )


class Jaccard(Measure):
    """Jaccard similarity: the number of movies both users rated, divided by the number either rated."""

    column = "n_ratings"

    def similarity(self, terms: EntryPairs) -> np.ndarray:
        size_sums = np.ones(terms.n_cells)
        size_sums[terms.cell] = terms.left("n_ratings") + terms.right("n_ratings")
        overlaps = terms.counts
        return overlaps / (size_sums - overlaps)

    def queues(self, hub_entries: DataFrame, deferred: DataFrame) -> CandidateQueues:
        raters_by_size = hub_entries.select(
            "via", "col", lit(1).alias("lane"), (-col("n_ratings")).alias("key")
        )

        def upper_bound(key: Column) -> Column:
            return jaccard_similarity(
                col("n_hubs"), col("n_ratings"), greatest(-key, "n_hubs")
            )

        return CandidateQueues(
            raters_by_size, deferred.withColumn("lane", lit(1)), upper_bound
        )


COSINE = Cosine()
JACCARD = Jaccard()


@dataclass(frozen=True)
class Neighborhood:
    """The `k` most similar other users (all if None) with at least `min_overlap` co-rated movies."""

    measure: Measure = COSINE
    k: int | None = DEFAULT_K
    min_overlap: int = 1

    def __post_init__(self):
        if self.min_overlap < 1 or (self.k is not None and self.k < 1):
            raise ValueError("k and min_overlap must be at least 1.")

    def similarity(self, cells: Cells, rows_are_new_users: bool = False) -> np.ndarray:
        """Return one similarity per cell, or NaN where the two users are not eligible as neighbours.

        If `rows_are_new_users` is set, matching row and col ids are different users, not self-pairs.
        """
        eligible = cells.terms.counts >= self.min_overlap
        if not rows_are_new_users:
            eligible &= cells.row != cells.col
        return np.where(eligible, self.measure.similarity(cells.terms), np.nan)
