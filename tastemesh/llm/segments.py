"""Find candidate near-duplicates: lines that contain a segment of another line at a nearby position.

Each line indexes one more segment than its edit limit, so a similar line of equal or greater length
contains at least one of them unchanged. With a high limit that segment can start at almost any offset,
and one join key per character would be too much to shuffle. Instead, substrings are shuffled and then
hashed within a *lane*, which handles one band of line lengths and one zone (range of positions).
Lanes run in sequential waves to keep the shuffle data on disk proportional to the input.

False positives grow quadratically with corpus size, so a lane filters its matches locally by comparing
the lines' `sketches`. Only very frequent segments defer that check to the tiles of their group.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
)

from tastemesh.llm.batches import (
    CACHED_ROWS,
    as_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    sorted_distinct,
    window_hashes,
)
from tastemesh.llm.edit_distance import EditLimit
from tastemesh.llm.sketches import sketches_within_edits, fold_sketches
from tastemesh.llm.tiles import ROW_BYTES
from tastemesh.plans.staging import stage, stage_with_metrics

BAND_RATIO = 1.1
# Bands with more segments are split into zones, and oversized zones into shards. A zone's probes are replicated to each shard.
SHARD_SEGMENTS = 2_000_000
LANE = ("band", "lane")
# Compare a probe with the lines that share its segment only if there are at most this many.
MAX_COMPARED_LINES = 64
BATCH_PAIRS = 2**16


def segment_groups(
    lines: DataFrame, limit: EditLimit, min_chars: int, wave_bytes: int
) -> DataFrame:
    """Return the `route` and `groups` of each line that has a candidate match. Similar lines share a group.

    `lines` is a staged table with one row per distinct `text`, along with its `route`, `length` and `sketch`.
    """
    length, edits, width, zones, shards = map(
        col, ("length", "edits", "width", "zones", "shards")
    )
    probe_bands = sequence(
        _band(greatest(length - edits, lit(min_chars))), _band(length)
    )
    banded_lines = lines.withColumn("edits", limit.column(length)).withColumn(
        "band", explode(probe_bands)
    )
    is_index_band = col("band") == _band(length)

    min_length = greatest(floor(F.pow(BAND_RATIO, "band")), lit(min_chars))
    max_length = F.ceil(F.pow(BAND_RATIO, col("band") + 1))
    required_lanes = F.ceil(
        F.sum(when(is_index_band, edits + 1)) / SHARD_SEGMENTS
    ).alias("needed")
    zone_overhead_bytes = F.sum(1.5 * edits + octet_length("sketch") + ROW_BYTES).alias(
        "per_zone"
    )
    bands = (
        banded_lines.groupBy("band")
        .agg(required_lanes, zone_overhead_bytes, F.sum(length).alias("chars"))
        .where("needed > 0")
        .withColumns(
            {
                "width": limit.segment_width(min_length),
                "segments": limit.column(max_length) + 1,
            }
        )
        .withColumn("zones", least("needed", "segments"))
        .withColumn("shards", F.ceil(col("needed") / zones))
    )
    shuffle_bytes = F.sum((col("chars") + col("per_zone") * zones) * shards)
    bands, metrics = stage_with_metrics(
        bands, compact=True, bytes=shuffle_bytes, lanes=F.sum(zones * shards)
    )
    n_waves = (
        min(ceil(metrics["bytes"] / wave_bytes), metrics["lanes"])
        if metrics["count"]
        else 1
    )
    banded_lines = banded_lines.join(broadcast(bands), "band")

    def run_wave(wave: int) -> DataFrame:
        first = pmod(wave - col("band"), lit(n_waves))
        last = zones * shards - 1
        rows = banded_lines.where(first <= last).withColumn(
            "lane", explode(sequence(first, last, lit(n_waves)))
        )
        zone = col("lane") % zones
        shard = floor(col("lane") / zones)
        start, end = (
            floor(col("segments") * boundary / zones) * width
            for boundary in (zone, zone + 1)
        )
        n_indexed = when(
            is_index_band & (pmod("route", shards) == shard),
            least(end / width, edits + 1) - start / width,
        )
        # In a line of equal or greater length, each left shift costs two edits: a deletion and a compensating insertion.
        text_start = greatest(start - floor(edits / 2), lit(0))
        text = substring(
            "text", (text_start + 1).cast("int"), (end + edits - text_start).cast("int")
        ).alias("text")
        numeric_columns = {
            name: col(name) for name in (*LANE, "length", "edits", "width")
        }
        numeric_columns |= {
            "start": text_start,
            "own_start": start,
            "n_own": greatest(n_indexed, lit(0)),
        }
        int_columns = (
            column.cast("int").alias(name) for name, column in numeric_columns.items()
        )
        substrings = rows.select("route", text, "sketch", *int_columns)
        lanes = substrings.repartition(*LANE).withColumn(
            "guest", (col("n_own") == 0).cast("tinyint")
        )
        matches = lanes.sortWithinPartitions(*LANE, "guest").mapInArrow(
            _join_lanes, "route bigint, group bigint"
        )
        return stage(matches, compact=True)

    members = reduce(DataFrame.union, map(run_wave, range(n_waves)))
    return members.groupBy("route").agg(collect_set("group").alias("groups"))


def _band(length: Column) -> Column:
    return floor(log(BAND_RATIO, length))


def _join_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash join each lane: index the leading build-side rows, then probe with those and the streamed `guest` rows."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            offsets = reduce(
                np.union1d,
                (find_run_offsets(batch[name].to_numpy()) for name in (*LANE, "guest")),
            )
            for start, end in pairwise(
                np.union1d(offsets, np.arange(0, len(batch), CACHED_ROWS))
            ):
                yield batch.slice(start, end - start)

    for _, lane in groupby(
        iter_runs(), lambda run: [run[name][0].as_py() for name in LANE]
    ):
        index = None
        for is_probe_only, runs in groupby(lane, lambda run: run["guest"][0].as_py()):
            if not is_probe_only:
                runs = list(runs)
                index = _SegmentIndex(runs)
            if index:
                yield from filter(len, map(index.followers, runs))
        if index and index.is_met.any():
            yield index.met_lines()


def _bloom_filter_mask(keys: np.ndarray) -> np.ndarray:
    return np.uint32(1) << (keys & 31) | np.uint32(1) << (keys >> 5 & 31)


class _SegmentIndex:
    """A hash index of build-side segments. Segments with the same hash share a *slot*, which maps to one group."""

    def __init__(self, batches: Sequence[pa.RecordBatch]):
        build_side = pa.Table.from_batches(batches)
        self.routes, self.lengths, self.edits = (
            build_side[name].to_numpy() for name in ("route", "length", "edits")
        )
        self.sketches = fold_sketches(build_side["sketch"].combine_chunks())
        keys, positions = map(np.concatenate, zip(*map(self._segments, batches)))
        # Sorting the key and index packed into one 64-bit word is faster than an argsort.
        packed = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        keys = (packed >> 32).astype(np.uint32)
        order = packed.astype(np.uint32)
        self.lines = offsets_to_parent_indices(
            lengths_to_offsets(build_side["n_own"].to_numpy())
        )[order]
        self.places = positions[order]
        self.is_met = np.zeros(len(order), bool)

        offsets = find_run_offsets(keys).astype(np.int32)
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        keys = keys[offsets[:-1]]
        self.first, self.last = self._extremes(self.places)
        self.shortest, self.longest = self._extremes(self.lengths[self.lines])
        self.groups = self._groups()
        self.keys = pd.Index(keys)
        self.first_routes = self.routes[self.lines[self.starts]]
        # A blocked Bloom filter (both bits of a key in one word) rejects most probes without an index lookup.
        bits = max(len(keys).bit_length() - 1, 1)
        self.shift = np.uint32(32 - bits)
        self.present = np.zeros(2**bits, np.uint32)
        np.bitwise_or.at(self.present, keys >> self.shift, _bloom_filter_mask(keys))

    @staticmethod
    def _segments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        width = batch["width"][0].as_py()
        hashes, offsets = window_hashes(as_strings(batch["text"]), width)
        counts = batch["n_own"].to_numpy()
        rows = offsets_to_parent_indices(lengths_to_offsets(counts))
        positions = (
            concat_ranges(batch["own_start"].to_numpy() // width, counts) * width
        )
        return hashes[
            (offsets[:-1] - batch["start"].to_numpy())[rows] + positions
        ], positions.astype(np.int32)

    def _extremes(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum.reduceat(values, self.starts), np.maximum.reduceat(
            values, self.starts
        )

    def _groups(self) -> np.ndarray:
        """Return the representative line that identifies each slot's group.

        Any choice is correct. A slot's leader is its line with the smallest route. Leaders are merged into
        similar leaders with a smaller route, so the many slots of a near-duplicate cluster map to few groups.
        """
        by_route = np.argsort(self.routes).astype(np.int32)
        ranks = np.argsort(by_route).astype(np.int32)[self.lines]
        labels = np.arange(len(by_route), dtype=np.int32)
        leaders = np.minimum.reduceat(ranks, self.starts)
        leader_ranks = np.repeat(leaders, self.sizes)
        edges = sorted_distinct(
            ranks[ranks != leader_ranks].astype(np.int64) * len(labels)
            + leader_ranks[ranks != leader_ranks]
        )
        src, dst = np.divmod(edges, len(labels))
        is_close = sketches_within_edits(
            self.sketches,
            by_route[src],
            self.sketches,
            by_route[dst],
            self.edits[by_route[src]],
        )
        np.minimum.at(labels, src[is_close], dst[is_close].astype(np.int32))
        return by_route[labels[labels]][leaders]

    def followers(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each probe-side `route` with the `group` of every slot that may contain a similar line."""
        rows, slots, positions = self._hits(batch)
        is_candidate = self.sizes[slots] > MAX_COMPARED_LINES
        if not is_candidate.all():
            is_candidate[~is_candidate] = self._meet(
                batch,
                rows[~is_candidate],
                slots[~is_candidate],
                positions[~is_candidate],
            )
        return self._seats(
            batch["route"].to_numpy(), rows[is_candidate], slots[is_candidate]
        )

    def met_lines(self) -> pa.RecordBatch:
        """Return each build-side `route` with the `group` of every slot in which a probe matched it."""
        matched = np.flatnonzero(self.is_met)
        return self._seats(
            self.routes,
            self.lines[matched],
            self.starts.searchsorted(matched, "right") - 1,
        )

    def _hits(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the row, slot and position of hash matches within the position and length bounds, skipping self-only matches."""
        width = batch["width"][0].as_py()
        routes = batch["route"].to_numpy()
        hashes, offsets = window_hashes(as_strings(batch["text"]), width)
        bloom_masks = _bloom_filter_mask(hashes)
        hits = np.flatnonzero(
            self.present.take(hashes >> self.shift, mode="wrap") & bloom_masks
            == bloom_masks
        )
        slots = self.keys.get_indexer(hashes[hits])
        hits, slots = hits[slots >= 0], slots[slots >= 0]
        rows = offsets_to_parent_indices(hits.searchsorted(offsets))
        is_shared = (self.sizes[slots] > 1) | (self.first_routes[slots] != routes[rows])
        hits, slots, rows = hits[is_shared], slots[is_shared], rows[is_shared]

        length, edits, start = (
            batch[name].to_numpy()[rows] for name in ("length", "edits", "start")
        )
        positions = start + hits - offsets[rows]
        in_bounds = (self.first[slots] - edits // 2 <= positions) & (
            positions - edits <= self.last[slots]
        )
        in_bounds &= (self.shortest[slots] <= length) & (
            length - edits <= self.longest[slots]
        )
        in_bounds &= hits + width <= offsets[rows + 1]
        return rows[in_bounds], slots[in_bounds], positions[in_bounds]

    def _meet(
        self,
        batch: pa.RecordBatch,
        rows: np.ndarray,
        slots: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of hits that may be similar to another line in their slot, and mark those segments in `is_met`."""
        probe_rows, rows = np.unique(rows, return_inverse=True)
        routes, lengths = (
            batch[name].to_numpy()[probe_rows] for name in ("route", "length")
        )
        sketches = fold_sketches(
            batch["sketch"].take(probe_rows), self.sketches.shape[1]
        )
        sizes = self.sizes[slots]
        is_close = np.zeros(len(rows), bool)
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // BATCH_PAIRS)
        ):
            segment = concat_ranges(self.starts[slots[start:end]], sizes[start:end])
            hit = np.repeat(np.arange(start, end), sizes[start:end])
            line, row = self.lines[segment], rows[hit]
            edits = self.edits[line]
            length_diff = lengths[row] - self.lengths[line]
            shift = positions[hit] - self.places[segment]
            candidates = (
                (0 <= length_diff)
                & (np.abs(shift) + np.abs(length_diff - shift) <= edits)
                & (self.routes[line] != routes[row])
            )
            candidates = np.flatnonzero(candidates)
            # Long lines match on many segments, so deduplicate the pairs before comparing sketches.
            pairs, pair_indices = np.unique(
                row[candidates] * len(self.routes) + line[candidates],
                return_inverse=True,
            )
            row, line = np.divmod(pairs, len(self.routes))
            matches = candidates[
                sketches_within_edits(
                    self.sketches, line, sketches, row, self.edits[line]
                )[pair_indices]
            ]
            is_close[hit[matches]] = self.is_met[segment[matches]] = True
        return is_close

    def _seats(
        self, routes: np.ndarray, rows: np.ndarray, slots: np.ndarray
    ) -> pa.RecordBatch:
        memberships = sorted_distinct(
            rows.astype(np.int64) * len(self.routes) + self.groups[slots]
        )
        rows, groups = np.divmod(memberships, len(self.routes))
        return pa.record_batch({"route": routes[rows], "group": self.routes[groups]})
