"""SparkSession builder with the project's default configuration."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs retain late data, so their state grows with the input and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterations, folds and batches repeat the same query plans, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tastemesh").config(
        map=SETTINGS | (config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
