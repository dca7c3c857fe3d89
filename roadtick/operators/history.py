"""Raw history maintenance: deduplication, retention and probe vehicle sampling."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    to_date,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import LongType

from roadtick.functions.clock import Period, timestamp_literal
from roadtick.operators.link_stats import link_stats
from roadtick.schemas import (
    EVENT_FIELDS,
    LINK_STATS,
    LINK_STATS_KEY,
    build_schema,
    get_field_types,
)
from roadtick.sources.stores import AppendTable, KeyedTable

_SAMPLE_HASH_BUCKETS = 2**53


def deduplicate(history: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its lowest ``record_id`` and number of ``copies``."""
    return (
        history.groupBy(*EVENT_FIELDS)
        .agg(F.min("record_id").alias("record_id"), count("*").alias("copies"))
        .select("record_id", *EVENT_FIELDS, "copies")
    )


def sample_vehicles(events: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample vehicles with probability ``fraction`` and return all of their events.

    Sampling hashes the name, so it is deterministic and a larger fraction yields a superset.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The chance must be between 0 and 1, not {fraction}.")
    hash_bucket = pmod(xxhash64("name", lit(seed)), lit(_SAMPLE_HASH_BUCKETS))
    return events.filter(
        isnotnull("name") & (hash_bucket < int(fraction * _SAMPLE_HASH_BUCKETS))
    )


class StatsArchive:
    """Archive of link statistics for the events expired from one history table.

    Each expiry run stores its own partial aggregate per key. Late-arriving events are added to the
    key by a later run, while a retry after a crash overwrites that run's partial aggregate.
    """

    _SHARES = build_schema(
        **get_field_types(LINK_STATS), speeds=LongType(), expiry=LongType()
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._shares = KeyedTable(
            spark, folder, self._SHARES, [*LINK_STATS_KEY, "expiry"], "time"
        )

    def expire(self, history: AppendTable, cutoff: datetime) -> None:
        """Archive statistics for events before ``cutoff``, then delete those events from history.

        Later dates and events with a null time are neither read nor written.
        """
        is_expired = col("time") < timestamp_literal(cutoff)
        expiry_id = history.rewrites("expire")

        def archive_and_drop(events: DataFrame) -> DataFrame:
            partial_stats = link_stats(
                events.filter(is_expired), count("speed").alias("speeds")
            )
            self._shares.upsert(partial_stats.withColumn("expiry", lit(expiry_id)))
            return events.filter(~is_expired)

        expired_period = Period(datetime.min, cutoff - timedelta(microseconds=1))
        history.rewrite("expire", archive_and_drop, expired_period)

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the archived statistics, merged into one row per time and link."""
        vspeed = try_divide(F.sum(col("vspeed") * col("speeds")), F.sum("speeds"))
        return (
            self._shares.read(period)
            .groupBy(*LINK_STATS_KEY)
            .agg(F.sum("vcount").alias("vcount"), vspeed.alias("vspeed"))
        )


def build_retention_report(
    retained_events: DataFrame, archived_stats: DataFrame
) -> DataFrame:
    """Report retained events, archived keys and total archived ``vcount`` per event date."""
    event_date = to_date("time").alias("event_date")
    return (
        retained_events.select(event_date)
        .unionByName(
            archived_stats.select(event_date, "vcount"), allowMissingColumns=True
        )
        .groupBy("event_date")
        .agg(
            count_if(isnull("vcount")).alias("kept_events"),
            count("vcount").alias("archived_keys"),
            coalesce(F.sum("vcount"), lit(0)).alias("archived_vcount"),
        )
    )
