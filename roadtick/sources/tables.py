"""Readers for the input tables, each a file or folder ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.schemas import TABLES
from roadtick.session import configure
from roadtick.sources.folders import get_size_bytes
from roadtick.sources.topics import ParquetTopic

# Limits reprocessing after a failure; a larger backlog is split across micro-batches.
_BATCH_BYTES_PER_CORE = 512 * 2**20

# Spark does not divide a file into input splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read a table. Timestamps without a time zone are read as UTC."""
    return (
        configure(spark).read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if small to parallelise expensive parsing or formatting."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session and read the table of position messages as a stream."""
    path = table_path(data_dir, "position_messages")
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    topic = ParquetTopic(
        configure(spark), path, {"maxBytesPerTrigger": str(batch_bytes)}
    )
    return repartition_small_input(topic.stream(), path)


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source at ``path`` is too small to give each core a split."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if get_size_bytes(spark, path) < cores * _MIN_SPLIT_BYTES
        else df
    )
