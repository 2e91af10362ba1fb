"""Versioned output tables that support overwrite, append and upsert on plain Parquet files.

Each write creates a numbered version directory, committed once Spark writes its `_SUCCESS` marker.
Readers therefore never see incomplete writes, an interrupted job can be rerun, and an upsert's cost is
proportional to the changed rows. This module never deletes versions: those before the latest `full` one
are superseded and may be removed by a retention policy. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tastemesh.plans.limits import Limits
from tastemesh.plans.skew import lookup_join
from tastemesh.plans.staging import scratch_scope, stage_with_metrics
from tastemesh.sources import filesystem

FULL, APPEND, UPSERT = "full", "append", "upsert"
FOLDER_NAME = re.compile(
    rf"(\d+)-({FULL}|{APPEND}|{UPSERT})-([\w.-]*)-[0-9a-f]{{8}}(?:-in(\d+))?"
)
# Label of a compacted version, which supersedes the existing versions from this number onward.
FOLDING = re.compile(r"folded-since-(\d+)")

# Above this many active versions, the most recent ones are compacted to keep reads cheap.
MAX_PARTIAL_WRITES = 16
MAX_PARTS = 2**16


class Version(NamedTuple):
    number: int
    kind: str
    label: str
    parts: int
    path: str


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """List the committed versions under `path`, oldest first."""
    matches = filter(
        None, map(FOLDER_NAME.fullmatch, filesystem.list_committed_folders(spark, path))
    )
    return sorted(
        Version(int(m[1]), m[2], m[3], int(m[4] or 1), f"{path}/{m[0]}")
        for m in matches
    )


def next_version_path(
    spark: SparkSession, path: str, kind: str = FULL, label: str = ""
) -> str:
    """Return a unique path for the next version. Uncommitted directories of failed attempts are not reused."""
    number = (
        max((version.number for version in list_versions(spark, path)), default=0) + 1
    )
    name = f"{number:08d}-{kind}-{label}-{uuid4().hex[:8]}"
    if not FOLDER_NAME.fullmatch(name):
        raise ValueError(
            f"A label consists of letters, digits, '.', '_' and '-': {label!r}"
        )
    return f"{path}/{name}"


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, for use as a label that detects repeated input."""
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{count}.{int(checksum or 0) % 2**64:x}"


@dataclass(frozen=True)
class StoredTable:
    """A table with a fixed `schema` under `path`; upserts replace all rows with matching `keys`.

    A write may carry a `label`, such as a batch ID, as an idempotency key. Each label is written at most
    once, and `read(before=label)` returns the snapshot preceding that write, so steps are safe to retry.

    If `parted_by` is set, each write is hash-partitioned on that column into partitions of about `part_rows`
    rows, which lets `matching` prune partitions. If the table has keys, `parted_by` must be one of them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    parted_by: str | None = None

    def exists(self, before: str = "") -> bool:
        return bool(self._current(before))

    def has(self, label: str) -> bool:
        return bool(label) and any(
            version.label == label for version in list_versions(self.spark, self.path)
        )

    def read(self, before: str = "") -> DataFrame:
        """Return the table snapshot, which is empty if nothing has been written yet."""
        return self._in_force(self._current(before))

    def matching(self, lookup_df: DataFrame, before: str = "") -> DataFrame:
        """Return the snapshot rows whose `parted_by` value appears in `lookup_df`, which should be staged."""
        active_versions = self._current(before)
        partition_ids = None
        if any(version.parts > 1 for version in active_versions):
            partition_ids = [
                row.part
                for row in lookup_df.select(self._part(MAX_PARTS)).distinct().collect()
            ]
        lookup_keys = lookup_df.select(self.parted_by).distinct()
        return self._conform(
            lookup_join(
                self._in_force(active_versions, partition_ids),
                lookup_keys,
                self.parted_by,
                "left_semi",
            )
        )

    def written(self, label: str) -> DataFrame:
        """Return the rows written under `label`, including tombstones (rows with `deleted` set)."""
        return self._load(
            [
                version
                for version in list_versions(self.spark, self.path)
                if version.label == label
            ]
        )

    def replace(self, df: DataFrame, label: str = "") -> "StoredTable":
        return self._write(self._conform(df), FULL, label)

    def append(self, df: DataFrame, label: str = "") -> "StoredTable":
        return self._write(self._conform(df), APPEND, label)._fold()

    def upsert(
        self, df: DataFrame, deleted: DataFrame | Column | None = None, label: str = ""
    ) -> "StoredTable":
        """Delete the rows whose keys appear in `df` or `deleted`, then insert `df`.

        If `deleted` is a boolean Column, it flags the rows of `df` that are tombstones.
        """
        if isinstance(deleted, Column):
            return self._write(
                self._conform(df, deleted.alias("deleted")), UPSERT, label
            )._fold()
        if not self.exists():
            return self.replace(df, label)
        changes = self._conform(df)
        if deleted is not None:
            tombstones = deleted.select(*self.keys, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(changes, UPSERT, label)._fold()

    def _fold(self) -> "StoredTable":
        """Compact recent versions, stopping at one larger than their total size to limit write amplification."""
        active_versions = self._current()
        if len(active_versions) <= MAX_PARTIAL_WRITES:
            return self
        sizes = [
            filesystem.folder_size(self.spark, version.path)
            for version in active_versions
        ]
        start = len(active_versions) - 2
        while start and (
            sizes[start - 1] <= sum(sizes[start:])
            or len({v.kind for v in active_versions[start:]}) > 1
        ):
            start -= 1
        compacted = self._in_force(active_versions[start:])
        label = f"folded-since-{active_versions[start].number}"
        if not start:
            return self.replace(compacted)
        if active_versions[start].kind == APPEND:
            return self.append(compacted, label)
        return self.upsert(
            compacted,
            self._load(active_versions[start:]).select(*self.keys).distinct(),
            label,
        )

    def _conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        columns = (
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        )
        return df.select(*columns, *extra_cols)

    def _part(self, n_partitions: int) -> Column:
        return pmod(xxhash64(col(self.parted_by).cast("bigint")), n_partitions).alias(
            "part"
        )

    def _current(self, before: str = "") -> list[Version]:
        """Return the latest full version and all later versions not superseded by compaction."""
        active_versions: list[Version] = []
        for version in list_versions(self.spark, self.path):
            if before and version.label == before:
                break
            if version.kind == FULL:
                active_versions = []
            elif compaction_match := FOLDING.fullmatch(version.label):
                active_versions = [
                    v for v in active_versions if v.number < int(compaction_match[1])
                ]
            active_versions.append(version)
        return active_versions

    def _in_force(
        self,
        active_versions: list[Version],
        partition_ids: Collection[int] | None = None,
    ) -> DataFrame:
        def union_versions(versions: list[Version]) -> DataFrame:
            dfs = (
                self._load([v], partition_ids).withColumn("version", lit(v.number))
                for v in versions
            )
            return reduce(DataFrame.union, dfs)

        upserts = [version for version in active_versions if version.kind == UPSERT]
        if not upserts:
            return self._load(active_versions, partition_ids).drop("deleted")
        latest_upserts = (
            union_versions(upserts)
            .groupBy(*self.keys)
            .agg(F.max("version").alias("replaced_in"))
        )
        df = lookup_join(
            union_versions(active_versions).filter("deleted IS NOT TRUE"),
            latest_upserts,
            self.keys,
            "left",
        )
        return self._conform(df.filter("replaced_in IS NULL OR version >= replaced_in"))

    def _load(
        self, versions: Sequence[Version], partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        paths = []
        for version in versions:
            path = filesystem.escape_glob(version.path)
            if partition_ids is None or version.parts == 1:
                paths.append(path)
                continue
            path += f"/part={{{','.join(sorted({str(partition_id % version.parts) for partition_id in partition_ids}))}}}"
            if filesystem.glob_exists(self.spark, path):
                paths.append(path)
        return self.spark.read.load(
            paths,
            "parquet",
            f"{self.schema}, deleted boolean",
            recursiveFileLookup=True,
        )

    def _write(self, df: DataFrame, kind: str, label: str) -> "StoredTable":
        if self.has(label) and not FOLDING.fullmatch(label):
            return self
        path = next_version_path(self.spark, self.path, kind, label)
        n_partitions = 1
        with scratch_scope(self.spark):
            if self.parted_by:
                df, metrics = stage_with_metrics(df)
                n_partitions = min(
                    2
                    ** (
                        metrics["count"] // Limits.of(self.spark).part_rows
                    ).bit_length(),
                    MAX_PARTS,
                )
            writer = df.write
            if n_partitions > 1:
                writer = (
                    df.select("*", self._part(n_partitions))
                    .hint("rebalance", "part")
                    .write.partitionBy("part")
                )
                path += f"-in{n_partitions}"
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
        return self
