"""Join helpers that handle null keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

# With a few numeric columns per row, this limit gives a hash table of tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 2


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a ``lookup`` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup only if its size is under the session's threshold. Otherwise,
    adaptive query execution splits skewed partitions across tasks, which requires a new shuffle on
    both sides. A plain join skips that shuffle if the lookup was just aggregated by the join key;
    the null-safe comparison hashes differently, so the shuffle always happens.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``join_lookup`` salted with a hash of ``salt_by`` to spread each key across all tasks.

    Lookup rows are replicated only for the salts that occur with their key, so low-volume keys add
    no unnecessary copies. ``rows`` is read twice.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(_SALTS_PER_TASK * num_tasks))
    )
    salted_lookup = join_lookup(salted.select(*keys, "_salt").distinct(), lookup, keys)
    return join_lookup(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(narrow_df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``max_rows`` is within the limit, otherwise a sort-merge join.

    ``max_rows`` must be a guaranteed upper bound on the row count. Intended for join inputs built
    with ``explode``, whose growth is not reflected in Spark's size estimate.
    """
    return narrow_df.hint("broadcast" if max_rows <= BROADCAST_ROW_LIMIT else "merge")
