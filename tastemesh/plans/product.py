"""Sparse matrix product of two tables, aggregated without shuffling the intermediate pairs.

Similarities, predictions and recommendations all join `left(row, via)` with `right(via, col)`
and aggregate the pairs of each row. For user similarities, `row` and `col` are users and the join
key `via` is a movie; for recommendations, `row` is a user, `via` a neighbour and `col` a movie. A
plain join would shuffle every pair. Here Spark shuffles only the inputs, into tiles (see `tiling`),
and each task aggregates a tile's pairs as they are generated (see `cells`).

A hub is a hot join key with so many entries on both sides that its pairs outnumber the entire
input, such as a movie that everyone rated. Left entries can defer a hub: they then create no cells
of their own and only contribute to the cells created by the row's other entries.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    count,
    desc,
    lit,
    rint,
    struct,
    when,
    xxhash64,
)

from tastemesh.functions.formulas import FLOAT_TOLERANCE
from tastemesh.plans.cells import EXPANDED, TERM, Cells
from tastemesh.plans.limits import Limits
from tastemesh.plans.skew import enrich, lookup_join, top_per_group
from tastemesh.plans.staging import stage, stage_with_metrics
from tastemesh.plans.tiling import (
    LINK_KEYS,
    Links,
    Reduction,
    Tiling,
    deferred,
    filter_expanded,
)


def _fill_defaults(entries: DataFrame, **defaults: int) -> DataFrame:
    missing_columns = {
        name: lit(value)
        for name, value in defaults.items()
        if name not in entries.columns
    }
    return entries.withColumns(missing_columns).fillna(defaults)


def _matches_vias(vias: Sequence[int]) -> Column:
    return (col("lane") == 0) & col("via").isin(list(vias))


def _via_index(vias: Sequence[int]) -> Column:
    return (array_position(lit(list(vias)).cast("array<bigint>"), col("via")) - 1).cast(
        "int"
    )


class Product:
    """A sparse matrix product of `left` and `right`.

    `left` has `row`, `via` and optionally `lane` and `role`; `right` has `via`, `col` and optionally
    `lane`. Additional columns must be numeric and are passed to the reducer. Both sides are read
    several times, so they should be cheap views of staged tables. Rows are co-located if they share
    join keys in `left`, or in `kinship` (`row`, `via`), which can be supplied as a better locality hint.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        hubs: Sequence[int] = (),
        kinship: DataFrame | None = None,
    ):
        self.left = _fill_defaults(left, lane=0, role=TERM, hub=EXPANDED)
        self.right = _fill_defaults(right, lane=0, hub=EXPANDED)
        self.hubs, self._kinship = list(hubs), kinship

    def with_left(self, left: DataFrame) -> "Product":
        return Product(left, self.right, self.hubs, self._kinship)

    def without_surplus_copies(
        self, value_columns: Sequence[str], keep: int
    ) -> "Product":
        """Prune cols with identical join keys and `value_columns`, retaining the `keep` smallest of each group.

        Duplicates tie in every row, so the pruned cols cannot appear in a top-k list with k below
        `keep`. The check only runs if multiple hubs suggest a large number of duplicates.
        """
        if len(self._busiest_links) < 2:
            return self
        entries = self.right.select(
            "col",
            *LINK_KEYS,
            *(rint(col(name) / FLOAT_TOLERANCE).alias(name) for name in value_columns)
        )
        entries = entries.select(
            "col", struct(*LINK_KEYS, *value_columns).alias("entry")
        )
        fingerprint = struct(
            count("*").alias("size"), bit_xor(xxhash64("entry")).alias("hash")
        ).alias("content")
        col_fingerprints = stage(entries.groupBy("col").agg(fingerprint))
        groups = col_fingerprints.groupBy("content").agg(
            F.min("col").alias("first"), count("*").alias("n")
        )
        candidates = lookup_join(
            col_fingerprints, groups.filter(col("n") > keep), "content"
        ).select("col", "first", "content.size")
        candidates, metrics = stage_with_metrics(candidates)
        if not metrics["count"]:
            return self

        # Hashes can collide, so verify that all of a candidate's entries also appear in its group's first col.
        candidate_entries = stage(lookup_join(entries, candidates, "col"))
        matched_entries = lookup_join(
            candidate_entries,
            candidate_entries.filter("col = first").select("first", "entry"),
            ["first", "entry"],
            "left_semi",
        )
        duplicates = stage(
            matched_entries.groupBy("col", "first", "size")
            .count()
            .filter("count = size")
        )
        retained_cols = top_per_group(duplicates, ["first"], ["col"], keep)
        pruned_cols, metrics = stage_with_metrics(
            duplicates.select("col").join(retained_cols, "col", "left_anti")
        )
        if not metrics["count"]:
            return self
        return Product(
            self.left,
            enrich(self.right, pruned_cols, "col", "*", how="left_anti"),
            self.hubs,
            self._kinship,
        )

    def deferring(
        self, condition: Column | None = None, max_hubs: int | None = None
    ) -> "Product":
        """Return a product in which left entries matching `condition` (default: terms) defer their hub.

        The condition is evaluated only on hub entries, with `hub` indexed from the hottest key, so
        it may use a window over `row`. Hubs beyond `max_hubs` are expanded like any other join key.
        """
        hubs = self._busiest_links[:max_hubs]
        if not hubs:
            return self
        should_defer = col("role") == TERM if condition is None else condition
        left_hub_entries = self.left.filter(_matches_vias(hubs)).withColumn(
            "hub", _via_index(hubs)
        )
        left_hub_entries = left_hub_entries.withColumn(
            "hub", when(should_defer, col("hub")).otherwise(EXPANDED)
        )
        return Product(
            self.left.filter(~_matches_vias(hubs)).unionByName(left_hub_entries),
            self.right,
            hubs,
            self._kinship,
        )

    def marking_deferred(self) -> "Product":
        """Return the same product with an `is_deferred` flag on the left entries for the reducer to read."""
        product = self.with_left(
            self.left.withColumn(
                "is_deferred", (col("hub") != EXPANDED).cast("tinyint")
            )
        )
        product._shipped, product._links = self._shipped, self._links
        return product

    def extended(
        self, left: DataFrame, right: DataFrame, slightly: bool = False
    ) -> "Product":
        """Return the product with entries appended. With `slightly`, a small product reuses its join key statistics."""
        product = Product(
            self.left.unionByName(left, allowMissingColumns=True),
            self.right.unionByName(right, allowMissingColumns=True),
            self.hubs,
            self._kinship,
        )
        if slightly and not self.hubs and self._links.fit_one_tile():
            product._links = self._links
        return product

    @property
    def deferred(self) -> DataFrame:
        """The left entries that defer their hub."""
        return deferred(self.left)

    @property
    def hub_entries(self) -> DataFrame:
        """The right entries of the hubs, with their `hub` index."""
        return self.right.filter(_matches_vias(self.hubs)).withColumn(
            "hub", _via_index(self.hubs)
        )

    @property
    def heavy_rows(self) -> DataFrame | None:
        """The rows that are reduced in slices, or None if there are none."""
        return self._tiling.heavy_rows

    def partial_rows(self) -> DataFrame | None:
        """Return the rows whose cells are not all available in a single tile, or None if there can be none."""
        heavy_rows = self.heavy_rows
        if not self.hubs:
            return heavy_rows
        deferred_rows = self.deferred.select("row")
        return (
            deferred_rows if heavy_rows is None else deferred_rows.union(heavy_rows)
        ).distinct()

    def reduce(
        self,
        reducer: Callable[[Cells], dict],
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda partials: partials,
        per_row: DataFrame | None = None,
        linear: Sequence[str] = (),
    ) -> DataFrame:
        """Pass every cell once to `reducer`, which returns the columns of `schema` as arrays.

        `merge` combines the partial results from the slices of heavy rows. The columns of
        `per_row` are joined to the left entries on `row`. A reducer must not read the join key
        of a term. If rows have multiple probes it must emit results per probe, because an
        oversized cell is passed again for each subset of the probes.

        The terms of an oversized cell are pre-aggregated where their values are equal. They may differ in
        the `linear` columns: those that the reducer only sums, as a product if both sides have them.
        """
        left = (
            self.left
            if per_row is None
            else lookup_join(self.left, per_row, "row", "left")
        )
        return self._tiling.reduce(
            left, self._shipped, Reduction(reducer, schema, linear), merge
        )

    @cached_property
    def _busiest_links(self) -> list[int]:
        """The `via` values that qualify as hubs, by descending pair count.

        A hub's pairs outnumber all entries, so the hub count is below the square root of the entry count.
        """
        key_stats = self._links
        limits = Limits.of(self.left.sparkSession)
        threshold = max(
            limits.hub_terms,
            max(limits.hub_ratio, 1)
            * (key_stats.left_entries + key_stats.right_entries),
        )
        if key_stats.busiest <= threshold:
            return []
        hot_keys = key_stats.table.filter(
            (col("lane") == 0) & (col("terms") > threshold)
        )
        return [
            key.via
            for key in hot_keys.orderBy(desc("terms"), "via").select("via").collect()
        ]

    @cached_property
    def _shipped(self) -> DataFrame:
        """The right entries, plus a copy of the hub entries with the same `col` for each entry sent to a tile."""
        if not self.hubs:
            return self.right
        expanded_hubs = (
            filter_expanded(self.left)
            .filter(_matches_vias(self.hubs))
            .select("via")
            .distinct()
        )
        fully_deferred_hubs = set(self.hubs) - {
            key.via for key in expanded_hubs.collect()
        }
        reachable_entries = self.right.filter(
            ~_matches_vias(sorted(fully_deferred_hubs))
        ).select(*LINK_KEYS, "col")
        return stage(
            self.right.unionByName(
                lookup_join(reachable_entries, self.hub_entries.drop(*LINK_KEYS), "col")
            )
        )

    @cached_property
    def _links(self) -> Links:
        return Links.measure(self.left, self._shipped)

    @cached_property
    def _tiling(self) -> Tiling:
        locality_entries = (
            filter_expanded(self.left) if self._kinship is None else self._kinship
        )
        return Tiling(self.left, self._links, locality_entries.select("row", "via"))
