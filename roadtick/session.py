"""Spark session settings that the library relies on."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE = "spark.sql.adaptive.enabled"

# On a local disk, the default checkpoint file manager spawns a ``readlink`` process per rename.
_LOCAL_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Static configs that must be set before the session starts. None is required for correctness.
STARTUP_SETTINGS = {
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many stages reuse generated classes, but Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults, applied only to keys that are not already set on the session.
_PREFERRED_SETTINGS = {
    # The legacy INT96 encoding has no statistics, so period filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot keys compress so well that millions of rows can stay under the default 256 MB threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Streams that allow unbounded lateness hold more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for traffic jobs and return it.

    The time zone is always set to UTC: message timestamps have no time zone, and some of them
    would be nonexistent local times in any zone with daylight saving.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(_PREFERRED_SETTINGS)
    if is_local(spark):
        defaults[_SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _LOCAL_CHECKPOINT_FILES
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def starting_streams(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap shuffle partitions at the core count for streams started in this context.

    A stream opens one state store per shuffle partition and, unlike a batch job, never coalesces
    partitions.
    """
    original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    if is_local(spark):
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            min(original_partitions, spark.sparkContext.defaultParallelism),
        )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE, which streaming queries disable even for their micro-batch writes."""
    original_value = spark.conf.get(_ADAPTIVE)
    spark.conf.set(_ADAPTIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE, original_value)


def build_session(app_name: str = "roadtick") -> SparkSession:
    """Get or create a configured session, leaving the master and resources to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure(builder.getOrCreate())
