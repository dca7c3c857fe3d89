"""Document identity keys, skew-aware joins on those keys, and deterministic sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from roadtick.toolkit.joins import broadcast_if_small
from roadtick.workspace import materialise

MAX_LABELS = 256

# A ``doc_id`` with more rows than this is salted to spread its join across multiple tasks.
HOT_KEY_ROW_THRESHOLD = 50_000

_FRACTION_BITS = 53


def identity(docs: DataFrame) -> Column:
    """Build a compact, non-null row key from ``doc_id`` and a hash of ``text``.

    The key distinguishes different texts even if their ids are equal or null.
    """
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def join_by_identity(
    df: DataFrame,
    results_df: DataFrame,
    key: str,
    how: str,
    are_rare: bool = False,
    rows_per_id: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join ``df`` to ``results_df`` on the ``identity`` column ``key``, salting hot keys.

    ``results_df`` should have few rows per key. Duplicate rows have no distinguishing value to salt
    on, so ids with more than ``rows_per_id`` rows are salted by input partition id, and their
    results are replicated for every salt. If ``are_rare`` is set, the results are counted and
    broadcast when small enough.
    """
    id_hash = xxhash64(col(key)["doc_id"])
    counts_df = df.groupBy(id_hash.alias("_crowded")).count()
    hot_keys_df = materialise(
        counts_df.filter(col("count") > rows_per_id).drop("count"), "crowded-ids"
    )
    hot_keys_df = broadcast_if_small(hot_keys_df, hot_keys_df.count())
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(isnull("_crowded"), 1).otherwise(num_partitions)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = side_df.join(hot_keys_df, id_hash == col("_crowded"), "left")
        return flagged_df.withColumn("_salt", salt).drop("_crowded")

    salted_df = add_salt(df, spark_partition_id() % num_salts)
    replicated_df = add_salt(results_df, explode(sequence(lit(0), num_salts - 1)))
    if are_rare:
        replicated_df = materialise(replicated_df, "findings")
        replicated_df = broadcast_if_small(replicated_df, replicated_df.count())
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*cols), 64 - _FRACTION_BITS) / 2.0**_FRACTION_BITS
    )


def sample_per_label(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` distinct (``label``, ``text``) rows per label, dropping nulls.

    Rows are filtered map-side, so only about twice the sample size is shuffled. Raises
    ``ValueError`` for more than ``MAX_LABELS`` labels, which suggests the wrong column was used.
    """
    df = df.select(col("label").cast("string"), "text").dropna()
    counts = df.groupBy("label").agg(approx_count_distinct("text")).take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")
    fractions = map_from_arrays(
        lit([label for label, _ in counts]).cast("array<string>"),
        lit([2 * size / count for _, count in counts]).cast("array<double>"),
    )
    sample_key = uniform(lit(seed), "text")
    candidates_df = df.filter(sample_key < fractions[col("label")]).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sample_key))
    return (
        candidates_df.withColumn("place", row_number)
        .filter(col("place") <= size)
        .drop("place")
    )
