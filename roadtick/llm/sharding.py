"""Shuffle a table into a uniformly random order and split it into evenly sized shards.

Implements a two-pass external shuffle. A seeded hash assigns records to buckets that fit in memory,
then each bucket is permuted with a Fisher-Yates shuffle. Concatenating the buckets gives a uniform
permutation (Sanders, "Random Permutations on Distributed, External and Hierarchical Memory",
1998). Only Spark's built-in functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shuffle,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from roadtick.toolkit.joins import broadcast_if_small
from roadtick.workspace import ScratchTables, materialise

# Target bucket size. A task needs about ten times this much memory to process its bucket.
BUCKET_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64
_COPIES_PER_CHUNK = 1024


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. The order depends on the row values and the arguments,
    not on input partitioning, so task retries are deterministic. Any schema is supported, including
    null values; existing ``shard`` or ``slot`` columns are replaced. Duplicate rows are preserved
    and shuffled independently. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed.")
    keyed_df = _add_record_keys(df.drop("shard", "slot"))

    with ScratchTables(df.sparkSession) as scratch:
        counts_df = keyed_df.groupBy("key").agg(
            count("*").alias("copies"), F.sum("size").alias("size")
        )
        counts_df = scratch.materialise(counts_df, "record-tally")
        num_keys, num_rows, num_bytes = counts_df.agg(
            count("*"), F.sum("copies"), F.sum("size")
        ).first()
        num_buckets = max(num_shards, math.ceil((num_bytes or 0) / bucket_bytes))
        offsets_df = _compute_bucket_offsets(
            _assign_buckets(_explode_copies(counts_df), seed, num_buckets)
        )

    if num_keys < (num_rows or 0):
        deduplicated_df = keyed_df.groupBy("key").agg(
            count("*").alias("copies"), first("record").alias("record")
        )
        indexed_df = _explode_copies(deduplicated_df)
    else:
        indexed_df = keyed_df.withColumn("copy", lit(0).cast("long"))
    bucketed_df = _assign_buckets(indexed_df, seed, num_buckets)
    bucketed_df = bucketed_df.join(
        broadcast_if_small(offsets_df, num_buckets), "bucket"
    )

    rank, safe_num_rows = col("rank"), num_rows or 1
    shard = call_function("div", rank * num_shards, lit(safe_num_rows))
    shard_offset = call_function(
        "div", shard * safe_num_rows + num_shards - 1, lit(num_shards)
    )
    return _shuffle_buckets(bucketed_df, seed, num_buckets).select(
        "record.*",
        shard.cast("int").alias("shard"),
        (rank - shard_offset).alias("slot"),
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the ``shuffle_into_shards`` output to a new directory ``path`` and read it back.

    Each ``shard=<n>`` partition contains Parquet files of consecutive slots, sorted by slot.
    """
    sharded_df = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _add_record_keys(df: DataFrame) -> DataFrame:
    """Wrap each row in a ``record`` struct, adding its ``size`` and a 128-bit row hash ``key``."""
    values = [_to_hashable(field) for field in df.schema]
    null_flags = [value.isNull() for value in values]
    key = struct(*(xxhash64(lit(seed), *null_flags, *values) for seed in range(2)))
    column_sizes = (
        coalesce(octet_length(value.cast("string")), lit(0)) for value in values
    )
    row_size = sum(column_sizes, lit(_ROW_OVERHEAD_BYTES).cast("long"))
    return df.select(struct("*").alias("record")).withColumns(
        {"key": key, "size": row_size}
    )


def _to_hashable(field: StructField) -> Column:
    value = col("record")[field.name]
    is_nested = isinstance(
        field.dataType, ArrayType | MapType | StructType | VariantType
    )
    return to_json(value) if is_nested else value


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``; large counts are split across tasks."""
    last_index = col("copies") - 1
    chunk_size = lit(_COPIES_PER_CHUNK)
    overflow_df = df.filter(last_index >= chunk_size).withColumn(
        "from", explode(sequence(chunk_size, last_index, chunk_size))
    )
    chunks_df = df.withColumn("from", lit(0)).unionByName(
        overflow_df.repartition("key", "from")
    )
    copy_indices = sequence("from", least(col("from") + chunk_size - 1, last_index))
    return chunks_df.withColumn("copy", explode(copy_indices))


def _assign_buckets(df: DataFrame, seed: int, num_buckets: int) -> DataFrame:
    row_hash = xxhash64(lit(seed), "key", "copy")
    return df.withColumns(
        {"draw": row_hash, "bucket": pmod(row_hash, lit(num_buckets)).cast("int")}
    )


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Compute each ``bucket``'s start offset: the number of rows in all preceding buckets."""
    preceding = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offset = coalesce(F.sum("count").over(preceding), lit(0)).alias("start")
    return materialise(
        bucketed_df.groupBy("bucket").count().select("bucket", offset), "buckets"
    )


def _shuffle_buckets(bucketed_df: DataFrame, seed: int, num_buckets: int) -> DataFrame:
    """Shuffle within each bucket and return each ``record`` with its global ``rank``.

    ``F.shuffle`` is Spark's Fisher-Yates shuffle. It adds the partition index to its seed, so it is
    deterministic only because partition n contains just bucket n, which is sorted beforehand.
    """
    sorted_entries = array_sort(
        collect_list(struct("draw", "record")),
        lambda a, b: (a.draw > b.draw).cast("int") - (a.draw < b.draw).cast("int"),
    )
    grouped_df = (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket", "start")
        .agg(sorted_entries["record"].alias("records"))
    )
    shuffled_df = grouped_df.select("start", shuffle("records", seed).alias("records"))
    exploded_df = shuffled_df.select(
        "start", posexplode("records").alias("place", "record")
    )
    return exploded_df.select("record", (col("start") + col("place")).alias("rank"))
