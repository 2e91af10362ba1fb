"""NumPy kernels for a single tile of a sparse matrix product.

Spark assigns rows and posting lists to tiles (see `tiling`). This module joins them in small
batches of rows, so the pairs are aggregated locally and never materialized as Spark rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Roles of a left entry: a TERM contributes to the sums of its cells, a PROBE queries its cells,
# and a SEED only ensures that its cells exist.
TERM, PROBE, SEED = ROLES = range(3)

# Sentinel `hub` value for entries that are expanded into pairs; all other entries hold their hub index.
EXPANDED = -1

# Pairs per batch, sized to fit in the CPU cache.
BATCH_TERMS = 100_000
RANK_CHUNK = 8


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Convert to NumPy. Null floats become NaN; null integers become 0, since floats cannot hold 64-bit ids."""
    return (
        column.fill_null(0) if pa.types.is_integer(column.type) else column
    ).to_numpy()


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length)."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, packing key and index into one word for speed if they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)


def _rank_within_rows(
    rows: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order by row and descending score, and each sorted element's rank within its row."""
    dense_ranks = np.unique(-scores, return_inverse=True)[1]
    row_sizes = np.bincount(rows)
    return _stable_argsort(rows * len(rows) + dense_ranks), _concat_ranges(
        np.ones_like(row_sizes), row_sizes
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class Tile:
    """The left entries of a subset of rows, and the posting lists for all of their join keys."""

    def __init__(self, left: pa.Table, postings: pa.Table):
        # Sum terms in join key order so that (a, b) and (b, a) get bitwise identical results.
        left = left.sort_by([("row", "ascending"), ("via", "ascending")])
        list_columns = [
            field.name for field in postings.schema if pa.types.is_list(field.type)
        ]
        self.left = {name: _to_numpy(left[name]) for name in left.column_names}
        self.right = {
            name: _to_numpy(pc.list_flatten(postings[name])) for name in list_columns
        }
        self.col_codes, self.col_ids = pd.factorize(self.right["col"], sort=True)
        self.row_codes = np.cumsum(run_starts(self.left["row"])) - 1
        self.row_starts = np.flatnonzero(run_starts(self.left["row"]))

        sizes = pc.list_value_length(postings["col"]).to_numpy().astype(np.int64)
        index = (
            postings.select(["via", "lane", "hub"])
            .to_pandas()
            .assign(start=np.cumsum(sizes) - sizes, size=sizes)
        )
        joined = (
            left.select(["via", "lane", "hub"])
            .to_pandas()
            .merge(index[index["hub"] == EXPANDED], how="left")
        )
        self.starts, self.sizes = (
            joined[name].fillna(0).to_numpy(np.int64) for name in ("start", "size")
        )

        hubs = np.repeat(index["hub"].to_numpy(), sizes)
        hub_entries = np.flatnonzero(hubs != EXPANDED)
        keys = (
            hubs[hub_entries].astype(np.int64) * len(self.col_ids)
            + self.col_codes[hub_entries]
        )
        keys, first_indices = np.unique(keys, return_index=True)
        self.riders = hub_entries[first_indices]
        self.rider_index = pd.Index(keys)

    def batches(self) -> Iterator["Cells"]:
        """Yield the tile's cells in batches, without splitting any row across batches."""
        term_offsets = (np.cumsum(self.sizes) - self.sizes)[self.row_starts]
        batch_starts = self.row_starts[run_starts(term_offsets // BATCH_TERMS)]
        for entries in np.split(np.arange(len(self.sizes)), batch_starts[1:]):
            if self.sizes[entries].any():
                yield Cells(self, entries)


def split_tile(left: pa.Table, postings: pa.Table, max_entries: int) -> Iterator[Tile]:
    """Partition a tile by row and unpack one sub-tile at a time, each with the posting lists it needs."""
    if not (left.num_rows and postings.num_rows):
        return
    n_partitions = math.ceil(
        (left.num_rows + pc.sum(pc.list_value_length(postings["col"])).as_py())
        / max_entries
    )
    if n_partitions == 1:
        yield Tile(left, postings)
        return
    partition_ids = pd.factorize(_to_numpy(left["row"]))[0] % n_partitions
    for partition_id in range(partition_ids.max() + 1):
        entries = left.filter(partition_ids == partition_id)
        matched_postings = postings.filter(
            pc.is_in(postings["via"], pc.unique(entries["via"]))
        )
        if matched_postings.num_rows:
            yield Tile(entries, matched_postings)


def split_joined_pairs(pairs: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a left-joined tile into its left entries and posting lists.

    `pairs` has one row per left `entry` and matching `right` entry; `right` is null if there is no match.
    """
    left = pairs.drop_columns(["entry", "right"]).take(
        np.unique(_to_numpy(pairs["entry"]), return_index=True)[1]
    )
    matched = pairs.select(["entry", "via", "lane", "right"]).filter(
        pc.is_valid(pairs["right"])
    )
    right = {
        field.name: pc.struct_field(matched["right"], field.name)
        for field in matched["right"].type
    }
    join_keys = pa.table(
        {"via": matched["via"], "lane": matched["lane"], "hub": right.pop("hub")}
    )

    key_arrays = [_to_numpy(column) for column in join_keys.columns]
    entry_ids = _to_numpy(matched["entry"])
    order = np.lexsort(key_arrays)
    is_first = np.logical_or.reduce([run_starts(key[order]) for key in key_arrays])
    entry_ids = entry_ids[order]
    # The join repeats a key's posting list for every left entry, so keep only the first entry's copy.
    keep_mask = entry_ids == entry_ids[is_first][np.cumsum(is_first) - 1]
    offsets = np.append(np.flatnonzero(is_first[keep_mask]), keep_mask.sum())
    postings = join_keys.take(order[is_first])
    for name, column in right.items():
        list_array = pa.ListArray.from_arrays(
            offsets, column.take(order[keep_mask]).combine_chunks()
        )
        postings = postings.append_column(name, list_array)
    return left, postings


@dataclass(frozen=True)
class EntryPairs:
    """Matched pairs of left and right entries, each in one cell. Left entries are weighted by `copies`, if present."""

    tile: Tile
    n_cells: int
    cell: np.ndarray
    left_entry: np.ndarray
    right_entry: np.ndarray

    def left(self, name: str) -> np.ndarray:
        return self.tile.left[name][self.left_entry]

    def right(self, name: str) -> np.ndarray:
        return self.tile.right[name][self.right_entry]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of pairs in each cell."""
        weights = self.left("copies") if "copies" in self.tile.left else None
        return np.bincount(self.cell, weights, self.n_cells).astype(
            np.int64, copy=False
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-pair values by cell."""
        return np.bincount(
            self.cell, self._for_all_copies(values), self.n_cells
        ).astype(float, copy=False)

    def sum_by_entry(
        self, key_columns: Sequence[str], **values: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Sum per-pair values by left entry and return the sums with each entry's `key_columns`."""
        starts = np.flatnonzero(run_starts(self.left_entry))
        entry_keys = {
            name: self.tile.left[name][self.left_entry[starts]] for name in key_columns
        }
        return entry_keys | {
            name: np.add.reduceat(self._for_all_copies(array), starts)
            for name, array in values.items()
        }

    def _for_all_copies(self, values: np.ndarray) -> np.ndarray:
        return values * self.left("copies") if "copies" in self.tile.left else values


class Cells:
    """The (row, col) output cells produced by a batch of left entries, sorted by row and col."""

    def __init__(self, tile: Tile, entries: np.ndarray):
        self._tile = tile
        self._entries = [entries[tile.left["role"][entries] == role] for role in ROLES]
        entries_by_role = np.concatenate(self._entries)
        left = np.repeat(entries_by_role, tile.sizes[entries_by_role])
        right = _concat_ranges(
            tile.starts[entries_by_role], tile.sizes[entries_by_role]
        )

        col_bits = len(tile.col_ids).bit_length()
        keys = tile.row_codes[left] << col_bits | tile.col_codes[right]
        order = _stable_argsort(keys)
        keys = keys[order]
        is_new_cell = run_starts(keys)
        cell = np.empty_like(order)
        cell[order] = np.cumsum(is_new_cell) - 1
        keys = keys[is_new_cell]

        self._row_codes = keys >> col_bits
        self._col_codes = keys & (2**col_bits - 1)
        self.row, self.col = self.of_row("row"), tile.col_ids[self._col_codes]
        role_ends = np.cumsum(
            [tile.sizes[role_entries].sum() for role_entries in self._entries[:-1]]
        )
        expanded_pairs = list(
            zip(*(np.split(index, role_ends) for index in (cell, left, right)))
        )
        self.terms, self.probes = (
            self._with_hubs(role, expanded_pairs[role]) for role in (TERM, PROBE)
        )

    def _with_hubs(
        self, role: int, expanded_pairs: tuple[np.ndarray, ...]
    ) -> EntryPairs:
        """Append the pairs of deferred entries by looking up their hub for every cell in their row."""
        tile, entries = self._tile, self._entries[role]
        deferred = entries[tile.left["hub"][entries] != EXPANDED]
        if not len(deferred):
            return EntryPairs(tile, len(self.row), *expanded_pairs)
        starts, ends = (
            np.searchsorted(self._row_codes, tile.row_codes[deferred], side)
            for side in ("left", "right")
        )
        cell = _concat_ranges(starts, ends - starts)
        left = np.repeat(deferred, ends - starts)
        hub = tile.left["hub"][left].astype(np.int64)
        indexer = tile.rider_index.get_indexer(
            hub * len(tile.col_ids) + self._col_codes[cell]
        )
        hub_pairs = (
            cell[indexer >= 0],
            left[indexer >= 0],
            tile.riders[indexer[indexer >= 0]],
        )
        return EntryPairs(
            tile, len(self.row), *map(np.concatenate, zip(expanded_pairs, hub_pairs))
        )

    def of_row(self, name: str) -> np.ndarray:
        """Return the left column `name` for each cell. The column must be constant within a row."""
        return self._tile.left[name][self._tile.row_starts[self._row_codes]]

    def best(self, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and 1-based ranks of each row's top `k` cells, skipping NaN and breaking ties by col."""
        rows = self._row_codes - self._row_codes[0]
        row_sizes = np.bincount(rows)
        thresholds = np.full(len(row_sizes), -np.inf)
        if len(rows) > 2 * RANK_CHUNK * k * len(row_sizes):
            # The k-th largest chunk maximum in a row is a lower bound on the row's top k scores.
            is_chunk_start = run_starts(rows)
            is_chunk_start[::RANK_CHUNK] = True
            chunk_starts = np.flatnonzero(is_chunk_start)
            chunk_maxima = np.fmax(np.fmax.reduceat(scores, chunk_starts), -np.inf)
            order, ranks = _rank_within_rows(rows[chunk_starts], chunk_maxima)
            thresholds[rows[chunk_starts[order[ranks == k]]]] = chunk_maxima[
                order[ranks == k]
            ]
        candidates = np.flatnonzero(scores >= np.repeat(thresholds, row_sizes))
        order, ranks = _rank_within_rows(rows[candidates], scores[candidates])
        return candidates[order[ranks <= k]], ranks[ranks <= k]
