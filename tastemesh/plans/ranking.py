"""The exact best k cells of every row of a sparse product.

Without hubs each tile ranks its own rows. A row that defers a hub also has to consider the
columns that only the hub reaches. It reads them from a queue in which the most promising come
first, and stops once nothing further down can enter its list; rows that are not yet certain
read a longer head of the queue. This is the threshold algorithm of Fagin, Lotem and Naor (2001).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tastemesh.plans.cells import SEED, Cells
from tastemesh.plans.product import Product
from tastemesh.plans.skew import lookup_join, top_per_group
from tastemesh.plans.staging import stage, stage_with_metrics
from tastemesh.plans.tiling import LINK_KEYS

# Gives `score` (NaN for cells that don't qualify) and any details, one value per cell.
Scorer = Callable[[Cells], dict[str, np.ndarray]]

# A head ends at this entry of a sample of its queue; thinner samples give longer heads.
HEAD_SAMPLES = 64
HEAD_GROWTH = 32


@dataclass(frozen=True)
class CandidateQueues:
    """Ordered columns that rows reach without multiplying them out; a few queues per hub.

    entries: `via`, `lane`, `col` and `key`. A queue runs by falling key, then by rising col.
    readers: left entries (`row`, `via`, `lane`) that say which queues a row reads.
    ceiling: for a key, and from a reader's columns, a score that never falls as the key grows.
        A column reached through queues alone scores at most the largest of its ceilings.
    """

    entries: DataFrame
    readers: DataFrame
    ceiling: Callable[[Column], Column]


def explode_ranked_lists(lists: DataFrame, **arrays: str) -> DataFrame:
    """One row per list position, with its `rank`; `name="array"` names each array's element."""
    (first_name, first), *others = arrays.items()
    rows = lists.select("*", posexplode(first).alias("place", "element"))
    kept = [name for name in lists.columns if name not in arrays.values()]
    elements = [col(array)[col("place")].alias(name) for name, array in others]
    return rows.select(
        *kept,
        (col("place") + 1).alias("rank"),
        col("element").alias(first_name),
        *elements,
    )


def merge_top_k(lists: DataFrame, k: int) -> DataFrame:
    """Keep the best k places of each owner's lists; the columns are ordered as `best_cells` gives them."""
    owner, *arrays = lists.columns
    ids, scores = arrays[:2]
    best = top_per_group(
        explode_ranked_lists(lists, **{name: name for name in arrays}),
        [owner],
        [desc(scores), ids],
        k,
    )
    packed = best.groupBy(owner).agg(
        sort_array(collect_list(struct("rank", *arrays))).alias("best")
    )
    return packed.select(owner, *(col("best")[name].alias(name) for name in arrays))


def top_k_cells(
    product: Product,
    scorer: Scorer,
    k: int,
    details: Sequence[str] = (),
    queues: CandidateQueues | None = None,
    linear: Sequence[str] = (),
) -> DataFrame:
    """Per `row`, arrays of `col`, `score` and the `details` of its best cells; ties go to the smaller col."""
    if k < 1:
        raise ValueError(f"A list needs at least one place, not {k}.")
    if queues is None:
        return _rank_tiles(product, scorer, k, details, linear)

    readers, settled = queues.readers, []
    stride = math.ceil(2 * k / HEAD_SAMPLES)
    while True:
        heads, frontiers = _get_queue_heads(queues.entries, stride)
        seeds = readers.select(
            *(name for name in readers.columns if name in product.left.columns)
        ).drop("hub")
        seeded = product.extended(
            seeds.withColumn("role", lit(SEED)), heads, slightly=not settled
        )
        lists = stage(_rank_tiles(seeded, scorer, k, details, linear))
        uncertain, found = stage_with_metrics(
            _find_unresolved_rows(lists, k, readers, frontiers, queues.ceiling)
        )
        if not found["count"]:
            return reduce(DataFrame.unionByName, settled, lists)
        settled.append(lists.join(uncertain, "row", "left_anti"))
        product = product.with_left(
            stage(lookup_join(product.left, uncertain, "row", "left_semi"))
        )
        readers = queues.readers.join(uncertain, "row", "left_semi")
        stride *= HEAD_GROWTH


def _rank_tiles(
    product: Product,
    scorer: Scorer,
    k: int,
    details: Sequence[str],
    linear: Sequence[str],
) -> DataFrame:
    values = ["col", "score", *details]

    def best_of_rows(cells: Cells) -> dict:
        columns = scorer(cells) | {"col": cells.col}
        best, ranks = cells.best(columns["score"], k)
        starts = np.flatnonzero(ranks == 1)
        offsets = np.append(starts, len(best))
        lists = {
            name: pa.ListArray.from_arrays(offsets, columns[name][best])
            for name in values
        }
        return {"row": cells.row[best[starts]], **lists}

    schema = ", ".join(
        [
            "row bigint",
            "col array<bigint>",
            *(f"{name} array<double>" for name in values[1:]),
        ]
    )
    return product.reduce(
        best_of_rows, schema, merge=lambda parts: merge_top_k(parts, k), linear=linear
    )


def _get_queue_heads(entries: DataFrame, stride: int) -> tuple[DataFrame, DataFrame]:
    """The first entries of every queue, and one row per unfinished queue on where its head ends."""
    sample = entries.filter(pmod(xxhash64("col"), lit(stride)) == 0)
    last = top_per_group(sample, LINK_KEYS, [desc("key"), "col"], HEAD_SAMPLES).filter(
        col("rank") == HEAD_SAMPLES
    )
    ends = stage(
        last.select(
            *LINK_KEYS, col("key").alias("last_key"), col("col").alias("last_col")
        )
    )

    marked = entries.join(broadcast(ends), LINK_KEYS, "left")
    lower = col("key") < col("last_key")
    unread = lower | ((col("key") == col("last_key")) & (col("col") > col("last_col")))
    heads = marked.filter(col("last_col").isNull() | ~unread).select(*LINK_KEYS, "col")
    next_key = F.max(when(lower, col("key"))).alias("next_key")
    return heads, marked.filter(unread).groupBy(*LINK_KEYS, "last_key", "last_col").agg(
        next_key
    )


def _find_unresolved_rows(
    lists: DataFrame,
    k: int,
    readers: DataFrame,
    frontiers: DataFrame,
    ceiling: Callable[[Column], Column],
) -> DataFrame:
    """The rows whose list an unread column could still enter."""
    worst = col("worst")
    worst_col = col("worst_col")
    last_places = lists.select(
        "row", get("score", k - 1).alias("worst"), get("col", k - 1).alias("worst_col")
    )
    same_key = ceiling(col("last_key"))
    lower_key = ceiling(col("next_key"))
    could_enter = (
        worst.isNull()
        | (same_key > worst)
        | ((same_key == worst) & (col("last_col") < worst_col))
        | (col("next_key").isNotNull() & (lower_key >= worst))
    )
    unfinished = readers.join(broadcast(frontiers), LINK_KEYS)
    return (
        unfinished.join(last_places, "row", "left")
        .filter(could_enter)
        .select("row")
        .distinct()
    )
