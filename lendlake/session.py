"""Build a Spark session tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.app.name": "lendlake",
    # Record accurate sizes for skewed shuffle blocks so that skew is detected at high partition counts.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every expression takes longer than running a short report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeatedly execute the same few hundred plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_DEFAULT_CONFIG = {
    # Adaptive query execution checks the size of a join side before broadcasting it, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the feed, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster's SQL configuration take precedence over the defaults."""
    spark = SparkSession.builder.config(
        map=_STARTUP_CONFIG | dict(settings or {})
    ).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
