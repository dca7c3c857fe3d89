"""Batch maintenance of the stores: backfill, rebuild, upsert, compaction, retention and audits."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.functions.clock import Period, parse_bound_datetime
from roadtick.operators import events, history, link_stats, quality
from roadtick.plans.defaults import LAST_BUILD, PERIOD_END, PERIOD_START, RETAIN_FROM
from roadtick.plans.replay import conformed_events, replayed_events
from roadtick.sources import console
from roadtick.sources.stores import AppendTable, KeyedTable, TrafficStore
from roadtick.sources.tables import read_table, read_tables
from roadtick.workspace import materialise, new_folder_path, materialise_to_parquet


def history_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle count and mean speed per timestamp and link over the full history."""
    return link_stats.link_stats(read_table(spark, data_dir, "raw_positions"))


def rebuild_link_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recompute the statistics from the history and overwrite the stats table in ``folder``."""
    stats_table = TrafficStore.at(
        spark, folder or new_folder_path(spark, "store")
    ).stats
    stats_table.replace(history_link_stats(spark, data_dir))
    return stats_table.read()


def show_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a preview of the history's link statistics and return the full result."""
    stats_df = materialise(history_link_stats(spark, data_dir), "link-stats")
    console.show(stats_df, "Link statistics")
    return stats_df


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all stored events to a new history table and read it back."""
    return _copy_history_table(spark, data_dir).read()


def history_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and replayed events without writing the result."""
    history_df = read_table(spark, data_dir, "raw_positions")
    return events.union_batches(history_df, replayed_events(spark, data_dir))


def backfill_history_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the replayed events to a copy of the history, bypassing the broker."""
    history_table = _copy_history_table(spark, data_dir)
    history_table.append(conformed_events(spark, data_dir), label="backfill")
    return history_table.read()


def upsert_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all update batches into a copy of the stats table and read it back."""
    return _copy_stats_with_updates(spark, data_dir).read()


def revised_stats_in_period(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Upsert all updates into a copy of the stats table and read only the period's partitions."""
    return _copy_stats_with_updates(spark, data_dir).read(Period.parse(start, end))


def compact_stat_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the update log to the latest row per key in a new ``folder`` and read it back."""
    compacted_df = link_stats.compact_updates(
        read_table(spark, data_dir, "link_stat_updates")
    )
    return materialise_to_parquet(
        compacted_df, folder or new_folder_path(spark, "compacted-updates")
    )


def refresh_stats_for_late_rows(
    spark: SparkSession,
    data_dir: str,
    last_build: str = LAST_BUILD,
    folder: str | None = None,
) -> DataFrame:
    """Build the statistics as of ``last_build``; upsert and return only the keys with late rows."""
    history_df = read_table(spark, data_dir, "raw_positions")
    built_at = parse_bound_datetime(last_build)
    stats_table = TrafficStore.at(
        spark, folder or new_folder_path(spark, "store")
    ).stats
    stats_table.replace(link_stats.compute_stats_as_of(history_df, built_at))
    revisions_df = materialise(
        link_stats.compute_revisions_since(history_df, built_at), "revisions"
    )
    stats_table.upsert(revisions_df)
    return revisions_df


def reconcile_stats_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose stored statistics do not match the history."""
    return link_stats.reconcile(
        *read_tables(spark, data_dir, "stored_link_stats", "raw_positions")
    )


def deduplicate_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the history to a new ``folder``, dropping duplicates caused by resends and restarts."""
    deduplicated_df = history.deduplicate(read_table(spark, data_dir, "raw_positions"))
    return materialise_to_parquet(
        deduplicated_df, folder or new_folder_path(spark, "deduplicated-history")
    )


def expire_old_history(
    spark: SparkSession, data_dir: str, retain_from: str = RETAIN_FROM
) -> DataFrame:
    """Archive stats for old events, drop the events from a history copy and report on retention."""
    history_table = _copy_history_table(spark, data_dir)
    archive = history.StatsArchive(spark, new_folder_path(spark, "archive"))
    archive.expire(history_table, parse_bound_datetime(retain_from))
    history_table.vacuum()
    return history.build_retention_report(history_table.read(), archive.read())


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, duplicate and unknown-link events per ingestion date."""
    return quality.build_history_quality_report(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def probe_vehicle_sample(
    spark: SparkSession, data_dir: str, chance: float = 0.1
) -> DataFrame:
    """Return the full history of a reproducible random sample of vehicles."""
    history_df = read_table(spark, data_dir, "raw_positions")
    return history.sample_vehicles(history_df, chance).drop("stored_at")


def _copy_history_table(spark: SparkSession, data_dir: str) -> AppendTable:
    history_table = TrafficStore.at(spark, new_folder_path(spark, "store")).history
    history_table.append(read_table(spark, data_dir, "raw_positions"), label="stored")
    return history_table


def _copy_stats_with_updates(spark: SparkSession, data_dir: str) -> KeyedTable:
    stats_df, updates_df = read_tables(
        spark, data_dir, "stored_link_stats", "link_stat_updates"
    )
    stats_table = TrafficStore.at(spark, new_folder_path(spark, "store")).stats
    stats_table.replace(stats_df)
    stats_table.upsert(link_stats.get_latest_updates(updates_df))
    return stats_table
