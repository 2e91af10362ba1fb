"""Partition both sides of a sparse matrix product into tiles of bounded size.

Rows are packed into blocks, and each block receives the posting lists (the right entries of one
link) that its rows use. Two kinds of skew need special handling:

* A heavy row, such as an account that rated most movies, is sliced by `col` across many tiles.
  For a very long row, each slice gets about one entry per posting list, so its terms are shuffled
  as individual pairs.
* When such a row joins an equally long col, a single cell has too many terms. Spark then combines
  them by partial aggregation, and the tile receives their mean and count.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.plans.cells import EXPANDED, PROBE, Cells, split_tile, split_joined_pairs
from tastemesh.plans.limits import Limits
from tastemesh.plans.locality import assign_home_clusters
from tastemesh.plans.skew import (
    enrich,
    lookup_join,
    with_running_total,
    build_salt_table,
    salted_join,
)
from tastemesh.plans.staging import stage, stage_with_metrics

# Join keys between left and right entries. Lanes let one id map to several posting lists.
LINK_KEYS = ["via", "lane"]
AGGREGATED_LANE = -1

MAX_PARTITIONS = 200_000
MIN_TASK_TERMS = 250_000

# A row slice is reduced as a unit, so it is limited to this fraction of a tile's entries.
SLICE_SHARE = 0.25

# Unrelated rows of a large product share few postings, so nearly every term needs its own right
# entry. Their tiles are limited to this fraction of the usual terms.
UNSHARED_SHARE = 0.25

# Clustering related rows only pays off with many tiles and heavily reused postings.
MIN_TILES_TO_GROUP = 48
MIN_USES_TO_GROUP = 24
WORK_TIERS = 16


def filter_expanded(entries: DataFrame) -> DataFrame:
    return entries.where(col("hub") == EXPANDED)


def deferred(entries: DataFrame) -> DataFrame:
    return entries.where(col("hub") != EXPANDED)


def _bucket(n_buckets: Column | int, key: str) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))


def _replicate_across_slices(entries: DataFrame) -> DataFrame:
    return entries.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))


def _build_posting_lists(right: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect right entries into one row of parallel arrays per link; callers must keep them below `row_terms`."""
    keys = [*LINK_KEYS, "hub", *extra_keys]
    value_cols = [name for name in right.columns if name not in keys]
    entries = collect_list(struct(*value_cols))
    return right.groupBy(*keys).agg(*(entries[name].alias(name) for name in value_cols))


def _aggregate_linear_terms(pairs: DataFrame, linear: Sequence[str]) -> DataFrame:
    """Aggregate each cell's terms (structs `left` and `right`) that differ only in the magnitude of `linear` fields.

    If both sides have such a field, their product is stored on the right and the left is set to 1.
    """
    left, right = col("left"), col("right")
    linear_fields = [
        name
        for name, dtype in pairs.select("right.*").dtypes
        if dtype == "double" and name in linear
    ]
    values = {name: right[name] for name in linear_fields}
    for name in set(linear_fields) & set(pairs.select("left.*").columns):
        values[name] *= col("left")[name]
        left = left.withField(name, lit(1.0))
    signs = reduce(
        lambda acc, name: acc.withField(name, signum(values[name])),
        linear_fields,
        right,
    )
    grouped = pairs.groupBy("row", "col", left.alias("like"), signs.alias("signs"))
    aggregated = grouped.agg(
        F.count("*").alias("copies"),
        *(avg(value).alias(name) for name, value in values.items()),
    )
    means = reduce(
        lambda acc, name: acc.withField(name, col(name)), linear_fields, col("signs")
    )
    return aggregated.select(
        "row", "col", col("like").alias("left"), means.alias("right"), "copies"
    )


@dataclass(frozen=True)
class Reduction:
    """A reducer that maps a batch of cells to one array per column of `schema`."""

    reducer: Callable[[Cells], dict]
    schema: str
    linear: Sequence[str] = ()

    def apply(
        self, left: DataFrame, postings: DataFrame, tile_keys: list[str]
    ) -> DataFrame:
        reduce_tile = self._of_tile(Limits.of(left.sparkSession).tile_entries)
        # Create new attribute ids: both sides derive from `left`, which would make the keys ambiguous.
        postings = postings.toDF(*postings.columns)
        return (
            left.groupBy(*tile_keys)
            .cogroup(postings.groupBy(*tile_keys))
            .applyInArrow(reduce_tile, self.schema)
        )

    def apply_to_pairs(self, pairs: DataFrame, tile_keys: list[str]) -> DataFrame:
        reduce_tile = self._of_tile(Limits.of(pairs.sparkSession).tile_entries)

        def reduce_pairs(tile_pairs: pa.Table) -> pa.Table:
            return reduce_tile(*split_joined_pairs(tile_pairs))

        return pairs.groupBy(*tile_keys).applyInArrow(reduce_pairs, self.schema)

    def _of_tile(self, max_entries: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        reducer = self.reducer
        schema = to_arrow_schema(StructType.fromDDL(self.schema))

        def reduce_tile(entries: pa.Table, postings: pa.Table) -> pa.Table:
            batches = (
                cells
                for subtile in split_tile(entries, postings, max_entries)
                for cells in subtile.batches()
            )
            return pa.Table.from_batches(
                [pa.record_batch(reducer(cells), schema) for cells in batches], schema
            )

        return reduce_tile


@dataclass(frozen=True)
class Links:
    """Link statistics: a `table` of entry counts (`n_left`, `n_right`) and joined `terms` per link, plus totals."""

    table: DataFrame
    count: int
    used: int
    left_entries: int
    right_entries: int
    used_right_entries: int
    longest: int
    terms: float
    busiest: float

    @classmethod
    def measure(cls, left: DataFrame, right: DataFrame) -> "Links":
        sides = (
            filter_expanded(left)
            .select(*LINK_KEYS, lit(True).alias("is_left"))
            .union(right.select(*LINK_KEYS, lit(False)))
        )
        links = sides.groupBy(*LINK_KEYS).agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
        n_left = col("n_left")
        n_right = col("n_right")
        table, totals = stage_with_metrics(
            links.withColumn("terms", n_left.cast("double") * n_right),
            used=count_if(n_left > 0),
            left_entries=F.sum(n_left),
            right_entries=F.sum(n_right),
            used_right_entries=F.sum(when(n_left > 0, n_right)),
            longest=F.max(n_right),
            terms=F.sum("terms"),
            busiest=F.max("terms"),
        )
        return cls(table, **{name: value or 0 for name, value in totals.items()})

    @property
    def work(self) -> float:
        return self.terms + self.left_entries

    def fit_one_tile(self) -> bool:
        """Check whether all postings plus a row using every link fit in one tile, so any block assignment works."""
        limits = Limits.of(self.table.sparkSession)
        return (
            self.right_entries + self.count <= limits.tile_terms
            and self.longest <= limits.row_terms
        )


class Tiling:
    """Tile assignment for a product's `left` side; co-locates rows with similar links in `locality_entries`."""

    def __init__(self, left: DataFrame, links: Links, kinship: DataFrame):
        self._links = links
        self._limits = Limits.of(left.sparkSession)
        has_many_tiles = links.terms > MIN_TILES_TO_GROUP * self._limits.tile_terms
        should_cluster = (
            has_many_tiles
            and links.terms > MIN_USES_TO_GROUP * links.used_right_entries
        )
        self._load = links.terms + links.left_entries * self._limits.entry_terms
        self._cores = left.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = self._count_blocks(self._cores, should_cluster)
        self._partitions = self._count_tasks(
            links.left_entries + links.used_right_entries
        )
        self._slice_terms = min(
            self._limits.row_terms, SLICE_SHARE * self._limits.tile_entries
        )
        self._placement: DataFrame | None = None
        self.heavy_rows: DataFrame | None = None

        if should_cluster or not links.fit_one_tile():
            row_stats = self._sized_rows(left)
            if should_cluster:
                row_stats = row_stats.join(
                    assign_home_clusters(kinship, math.isqrt(self._limits.tile_terms)),
                    "row",
                    "left",
                )
            row_stats, metrics = stage_with_metrics(
                row_stats,
                slices=F.max("slices"),
                length=F.max("length"),
                whole=count_if(col("slices") == 1),
                paired=F.sum(when(col("is_paired"), col("length"))),
                packed=F.sum(
                    when((col("slices") > 1) & ~col("is_paired"), col("work"))
                ),
                pairs=F.sum(when(col("is_paired"), col("work"))),
            )
            self._n_rows = metrics["count"]
            self._paired_entries = metrics["paired"] or 0
            self._paired_terms = metrics["pairs"] or 0
            self._packed_terms = metrics["packed"] or 0
            self._placement = (
                self._packed(row_stats)
                if should_cluster
                else row_stats.withColumn("block", self._block_of("row"))
            )
            self._has_long_rows = (metrics["length"] or 0) > self._slice_terms
            self._has_whole_rows = bool(metrics["whole"])
            if (metrics["slices"] or 0) > 1:
                self.heavy_rows = row_stats.where("slices > 1").select("row")

    def reduce(
        self,
        left: DataFrame,
        right: DataFrame,
        reduction: Reduction,
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self._placement is None:
            return self._reduce_whole(
                left.withColumn("block", self._block_of("row")),
                self._packable(right),
                reduction,
            )
        placement = self._placement.select("row", "slices", "is_paired", "block")
        left = enrich(left, placement, "row", "*", n_rows=self._n_rows)
        results = []
        if self._has_whole_rows or self.heavy_rows is None:
            unsliced_entries = left.where("slices = 1").drop("is_paired")
            results.append(
                self._reduce_whole(unsliced_entries, self._packable(right), reduction)
            )
        if self.heavy_rows is not None:
            heavy_entries = stage(
                left.where("slices > 1").withColumn(
                    "entry", monotonically_increasing_id()
                )
            )
            results.append(merge(self._reduce_heavy(heavy_entries, right, reduction)))
        return reduce(DataFrame.unionByName, results)

    def _count_blocks(self, cores: int, is_clustered: bool) -> int:
        """Return a block count that respects the tile size and, given enough work, fills every task wave."""
        min_blocks = math.ceil(self._load / self._limits.tile_terms)
        if (
            not is_clustered
            and self._links.used_right_entries > self._limits.tile_terms
        ):
            min_blocks = max(
                min_blocks,
                math.ceil(
                    self._links.terms / (UNSHARED_SHARE * self._limits.tile_terms)
                ),
            )
        return max(
            1,
            min_blocks,
            min(
                cores * math.ceil(min_blocks / cores),
                math.ceil(self._links.work / MIN_TASK_TERMS),
            ),
        )

    def _count_tasks(self, n_entries: int) -> int:
        """Return the task count for `n_entries`, in full waves and at most linear in the input size.

        The tile count can grow quadratically with the input, and every task adds driver overhead
        and shuffle blocks. Each task therefore processes several tiles sequentially.
        """
        n_entries = min(n_entries, self._links.left_entries + self._links.right_entries)
        waves = max(1, math.ceil(n_entries / (self._limits.tile_entries * self._cores)))
        return min(waves * self._cores, self._n_blocks, MAX_PARTITIONS)

    def _block_of(self, key: str) -> Column:
        return _bucket(self._n_blocks, key).cast("int")

    def _sized_rows(self, left: DataFrame) -> DataFrame:
        """Compute each row's `length`, `work`, required `slices` (a power of two) and `is_paired` flag."""
        links = self._links.table.where("n_left > 0").select(*LINK_KEYS, "n_right")
        entry_sizes = lookup_join(
            filter_expanded(left).select("row", *LINK_KEYS),
            links,
            LINK_KEYS,
            n_rows=self._links.used,
        )
        row_stats = entry_sizes.groupBy("row").agg(
            F.count("*").alias("length"), F.sum(col("n_right") + 1).alias("work")
        )
        max_terms = self._limits.row_terms
        max_entries = SLICE_SHARE * self._limits.tile_entries
        # In a slice of a very long row, nearly every term needs its own entry.
        slice_capacity = when(col("length") > max_entries, self._slice_terms).otherwise(
            max_terms
        )
        log2_slices = greatest(ceil(log2(col("work") / slice_capacity)), lit(0))
        row_stats = row_stats.withColumn(
            "slices",
            lit(1) if self._links.fit_one_tile() else F.pow(2, log2_slices).cast("int"),
        )
        return row_stats.withColumn(
            "is_paired", (col("slices") > 1) & (col("length") > max_entries)
        )

    def _packed(self, row_stats: DataFrame) -> DataFrame:
        """Sort rows by `home` cluster and split them into contiguous blocks of equal load.

        Users who rated the same very popular movie have similarly high work, so the work tier sorts first.
        """
        tier = floor(col("work") * WORK_TIERS / self._limits.row_terms)
        load = col("work") + col("length") * (self._limits.entry_terms - 1)
        cumulative_loads = with_running_total(
            row_stats, [tier, "home", "row"], ceil(load / col("slices")), "filled"
        )
        return cumulative_loads.withColumn(
            "block", ((col("filled") - 1) / self._load * self._n_blocks).cast("int")
        )

    def _packable(self, right: DataFrame) -> DataFrame:
        """Filter `right` to links that unsliced rows can use, by semi or anti join, whichever needs fewer links."""
        links = self._links
        if (
            links.longest <= self._limits.row_terms
            and 2 * links.used_right_entries >= links.right_entries
        ):
            return right
        is_usable = (col("n_left") > 0) & (col("n_right") <= self._limits.row_terms)
        if 2 * links.used < links.count:
            return lookup_join(
                right,
                stage(links.table.where(is_usable).select(*LINK_KEYS)),
                LINK_KEYS,
                "left_semi",
                links.used,
            )
        excluded_links = stage(links.table.where(~is_usable).select(*LINK_KEYS))
        return lookup_join(
            right, excluded_links, LINK_KEYS, "left_anti", links.count - links.used
        )

    @cached_property
    def _widely_copied(self) -> DataFrame | None:
        """The salt table for links whose postings are replicated to more tiles than one task should handle."""
        if self._links.busiest <= self._limits.tile_terms:
            return None
        n_replicas = least("n_left", lit(self._n_blocks))
        return build_salt_table(
            self._links.table,
            LINK_KEYS,
            n_replicas / self._limits.tile_terms * col("n_right"),
        )

    def _reduce_whole(
        self, left: DataFrame, right: DataFrame, reduction: Reduction, n_tasks: int = 0
    ) -> DataFrame:
        link_blocks = filter_expanded(left).select(*LINK_KEYS, "block").distinct()
        postings = salted_join(
            link_blocks, _build_posting_lists(right), LINK_KEYS, self._widely_copied
        )
        left, postings = (
            side.repartitionById(n_tasks or self._partitions, "block")
            for side in (left, postings)
        )
        return reduction.apply(left, postings, ["block"])

    def _reduce_heavy(
        self, left: DataFrame, right: DataFrame, reduction: Reduction
    ) -> DataFrame:
        if not self._has_long_rows:
            return self._reduce_sliced(left, right, reduction)
        # Slicing by col cannot split a cell, so any col that would overflow a slice is reduced separately.
        col_lengths = filter_expanded(right).groupBy("col").count()
        long_cols = [
            record.col
            for record in col_lengths.where(col("count") > self._slice_terms).collect()
        ]
        if not long_cols:
            return self._reduce_sliced(left, right, reduction)
        is_long = col("col").isNotNull() & col("col").isin(long_cols)
        short_col_results = self._reduce_sliced(left, right.where(~is_long), reduction)
        long_col_entries = filter_expanded(right).where(is_long)
        return short_col_results.unionByName(
            self._reduce_long_cells(
                left.drop("is_paired", "entry"), long_col_entries, reduction
            )
        )

    def _reduce_sliced(
        self, left: DataFrame, right: DataFrame, reduction: Reduction
    ) -> DataFrame:
        results = []
        if self._paired_entries:
            results.append(
                self._reduce_paired(
                    left.where("is_paired").drop("is_paired", "block"), right, reduction
                )
            )
        if self._packed_terms:
            results.append(
                self._reduce_packed(
                    left.where("NOT is_paired").drop("is_paired", "entry"),
                    right,
                    reduction,
                )
            )
        return reduce(DataFrame.unionByName, results)

    def _reduce_paired(
        self, left: DataFrame, right: DataFrame, reduction: Reduction
    ) -> DataFrame:
        """Send each term's left and right entry to its slice as a single row, using one join and one shuffle."""
        right_structs = right.select(
            *LINK_KEYS, struct(*right.drop(*LINK_KEYS).columns).alias("right")
        )
        pairs = lookup_join(
            right_structs, filter_expanded(left), LINK_KEYS, n_rows=self._paired_entries
        )
        pairs = pairs.withColumn("slice", _bucket(col("slices"), "right.col"))
        pairs = pairs.unionByName(
            _replicate_across_slices(deferred(left)), allowMissingColumns=True
        ).drop("slices")
        tile_keys = ["row", "slice"]
        return reduction.apply_to_pairs(
            pairs.repartition(self._count_tasks(self._paired_terms), *tile_keys),
            tile_keys,
        )

    def _reduce_packed(
        self, left: DataFrame, right: DataFrame, reduction: Reduction
    ) -> DataFrame:
        """Slice the postings by `col`, and send each left entry only to the slices where it has matches."""
        join_keys = [*LINK_KEYS, "slices"]
        tile_keys = ["block", "slices", "slice"]
        link_blocks = filter_expanded(left).select(*join_keys, "block").distinct()
        right = lookup_join(
            right, filter_expanded(left).select(*join_keys).distinct(), LINK_KEYS
        )
        posting_slices = stage(
            _build_posting_lists(
                right.withColumn("slice", _bucket(col("slices"), "col")),
                "slices",
                "slice",
            )
        )

        postings = salted_join(
            link_blocks, posting_slices, join_keys, self._widely_copied
        )
        entries = salted_join(
            filter_expanded(left),
            filter_expanded(posting_slices).select(*join_keys, "slice"),
            join_keys,
            self._widely_copied,
        )
        entries = entries.unionByName(_replicate_across_slices(deferred(left)))
        n_tasks = self._count_tasks(self._packed_terms)
        entries, postings = (
            side.repartition(n_tasks, *tile_keys) for side in (entries, postings)
        )
        return reduction.apply(entries, postings, tile_keys)

    def _reduce_long_cells(
        self, left: DataFrame, right: DataFrame, reduction: Reduction
    ) -> DataFrame:
        """Pre-aggregate like terms into their mean and count (`copies`), and partition the probes by link."""

        def nest_values(entries: DataFrame, id_col: str, struct_name: str) -> DataFrame:
            value_cols = entries.drop(*LINK_KEYS, id_col, "hub", "block").columns
            return entries.select(
                *LINK_KEYS,
                id_col,
                struct(lit(EXPANDED).alias("hub"), *value_cols).alias(struct_name),
            )

        is_probe = col("role") == PROBE
        # Both sides hold a very long vector, so file size is not a safe guide for broadcasting.
        sides = nest_values(left.where(~is_probe), "row", "left"), nest_values(
            right, "col", "right"
        )
        pairs = lookup_join(*sides, LINK_KEYS, n_rows=self._links.right_entries)
        synthetic_link = {
            "via": monotonically_increasing_id(),
            "lane": lit(AGGREGATED_LANE),
        }
        aggregated = stage(
            _aggregate_linear_terms(pairs, reduction.linear).withColumns(synthetic_link)
        )

        probe_columns = {
            "hub": lit(EXPANDED),
            "copies": lit(1),
            "block": self._block_of("via"),
        }
        probes = left.where(is_probe).withColumns(probe_columns)
        unprobed_rows = aggregated.select("row").join(
            probes.select("row").distinct(), "row", "left_anti"
        )
        row_blocks = (
            probes.select("row", "block")
            .union(unprobed_rows.withColumn("block", self._block_of("row")))
            .distinct()
        )
        terms = lookup_join(
            row_blocks, aggregated.select(*LINK_KEYS, "row", "copies", "left.*"), "row"
        )
        right = right.unionByName(aggregated.select(*LINK_KEYS, "col", "right.*"))
        return self._reduce_whole(
            terms.unionByName(probes),
            right,
            reduction,
            self._count_tasks(self._paired_entries),
        )
