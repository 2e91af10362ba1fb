"""Per-task size limits. They affect the choice of execution plan, never the result."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

PREFIX = "spark.tastemesh."


@dataclass(frozen=True)
class Limits:
    """Planning thresholds, each configurable on the session as `spark.tastemesh.<field>`.

    tile_terms: maximum multiplications per tile of a sparse product, which also bounds its input size.
    tile_entries: maximum left entries per tile, and maximum entries from both sides that a task unpacks at once.
    row_terms: multiplications per product row above which the row is sliced across tiles.
    hub_terms: multiplications per join key (movie or user) above which the key is treated as a hub.
    hub_ratio: factor by which a hub's multiplications must also exceed the input row count.
    hot_rows: rows per join key above which the key is salted.
    small_bytes: maximum input size for which a join skips hot key detection.
    broadcast_bytes: maximum measured, uncompressed size of a table to broadcast.
    part_rows: rows per partition of a stored table, the unit that is read when looking up a few keys.
    wave_rows: maximum total input rows of concurrent steps; above it they run sequentially to limit disk usage.
    """

    tile_terms: int = 8_000_000
    tile_entries: int = 500_000
    row_terms: int = 1_000_000
    hub_terms: int = 100_000_000
    hub_ratio: int = 64
    hot_rows: int = 500_000
    small_bytes: int = 64 * 2**20
    broadcast_bytes: int = 8 * 2**20
    part_rows: int = 1_000_000
    wave_rows: int = 10_000_000

    @property
    def entry_terms(self) -> int:
        """The cost of one left entry against a tile's budget, in multiplications."""
        return max(1, self.tile_terms // self.tile_entries)

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        return cls(
            *(
                int(spark.conf.get(PREFIX + field.name, str(field.default)))
                for field in fields(cls)
            )
        )
