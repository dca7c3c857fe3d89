"""Test the Parquet stores: retries, crash recovery, rewrites and expiry."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from roadtick.functions.clock import DAY, HOUR, Period
from roadtick.operators.fixes import select_fixes
from roadtick.operators.history import StatsArchive
from roadtick.plans import upkeep, upkeep_sql
from roadtick.schemas import EVENT, LINK_STATS, LINK_STATS_KEY
from roadtick.sources import stores
from roadtick.sources.stores import (
    WRITES_PER_MERGE,
    GroupedTable,
    KeyedTable,
    TrafficStore,
)
from tests.building import NAN, at, event, create_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def store(spark, folder) -> TrafficStore:
    return TrafficStore.at(spark, f"{folder} with spaces [and brackets]")


def stats(spark, *rows):
    return create_df(spark, LINK_STATS, list(rows)).coalesce(1)


def events(spark, *rows):
    return create_df(spark, EVENT, list(rows)).coalesce(1)


def collect_names(table) -> list[int]:
    return sorted(name for (name,) in collect_rows(table.read().select("name")))


def test_new_store_is_empty_with_expected_schema(store):
    assert store.history.read().schema == EVENT
    assert store.stats.read(Period(at(0), at(5))).isEmpty()


def test_upsert_replaces_entire_rows_and_matches_null_keys(spark, store):
    keys = [(at(0), "A"), (None, None), (at(0), "")]
    store.stats.upsert(stats(spark, *((*key, 5, 1.0) for key in keys)))
    store.stats.upsert(stats(spark, (at(0), "A", 9, 9.0), (None, None, 1, NAN)))
    store.stats.upsert(stats(spark, (at(0), "A", 2, None), (at(DAY), None, 3, 3.0)))
    store.stats.upsert(stats(spark))
    assert_same_rows(
        store.stats.read(),
        [
            (at(0), "A", 2, None),
            (None, None, 1, NAN),
            (at(0), "", 5, 1.0),
            (at(DAY), None, 3, 3.0),
        ],
    )


def test_batch_redelivery_is_idempotent(spark, store):
    assert store.history.append(events(spark, event(1)), "batch-1")
    assert not store.history.append(events(spark, event(1)), "batch-1")
    assert collect_names(store.history) == [1]

    for label, vcount in [("old", 1), ("new", 2), ("old", 1)]:
        store.stats.upsert(stats(spark, (at(0), "A", vcount, 1.0)), label)
    assert_same_rows(store.stats.read(), [(at(0), "A", 2, 1.0)])


def test_alternating_writers_see_each_others_commits(spark, folder):
    writer_a, writer_b = (TrafficStore.at(spark, folder).stats for _ in range(2))
    for table, label, vcount in [
        (writer_a, "a", 1),
        (writer_b, "b", 2),
        (writer_a, "c", 3),
        (writer_a, "b", 2),
    ]:
        table.upsert(stats(spark, (at(0), "A", vcount, 1.0)), label)
    assert_same_rows(writer_b.read(), [(at(0), "A", 3, 1.0)])


def test_read_returns_latest_value_after_many_commits(spark, folder):
    for vcount in range(12):
        TrafficStore.at(spark, folder).stats.upsert(
            stats(spark, (at(0), "A", vcount, 1.0))
        )
    assert_same_rows(
        TrafficStore.at(spark, folder).stats.read(), [(at(0), "A", 11, 1.0)]
    )


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, store):
    uncommitted_path = (
        f"{store.history.folder}/commit=0000000001/label=batch-1/event_date=2024-06-01"
    )
    events(spark, event(1)).write.parquet(uncommitted_path)
    assert collect_names(store.history) == []
    assert store.history.append(events(spark, event(1), event(2)), "batch-1")
    assert collect_names(store.history) == [1, 2]


def test_select_fixes_deduplicates_stored_history_keeping_first_record(spark, store):
    assert select_fixes(store.history.read_records()).isEmpty()
    store.history.append(events(spark, event(1, 5), event(speed=2.0), event(speed=1.0)))
    store.history.append(events(spark, event(speed=3.0), event(1, DAY)))
    records = store.history.read_records(Period(at(0), at(5)))
    assert records.select("record_id").distinct().count() == 4
    assert_same_rows(
        select_fixes(records).select("time", "speed"), [(at(0), 2.0), (at(5), 10.0)]
    )


def test_append_rejects_path_traversal_in_label(spark, store):
    with pytest.raises(ValueError):
        store.history.append(events(spark), "../other")


def test_period_read_prunes_date_partitions(spark, store):
    daily_events = [event(day, day * DAY) for day in range(3)]
    store.history.append(events(spark, *daily_events, event(9, None)))
    second_day = store.history.read(Period(at(DAY), at(DAY)))
    assert [Path(file).parent.name for file in second_day.inputFiles()] == [
        "event_date=2024-06-02"
    ]
    assert collect_rows(second_day.select("name")) == [(1,)]


def test_compaction_preserves_rows_and_deletes_no_files(spark, store):
    for vcount in (1, 2, 3):
        store.stats.upsert(
            stats(spark, (at(0), "A", vcount, 1.0), (at(DAY), "A", vcount, 1.0))
        )
    rows_before = collect_rows(store.stats.read())

    store.stats.compact(Period(at(0), at(0)))
    assert_same_rows(store.stats.read(), rows_before)
    assert [folder[-10:] for folder in store.stats.obsolete_folders()] == [
        "2024-06-01"
    ] * 3

    store.stats.compact()
    assert_same_rows(store.stats.read(), rows_before)
    assert len(store.stats.read().inputFiles()) == 2
    assert all(
        Path(f.removeprefix("file:")).exists() for f in store.stats.obsolete_folders()
    )


def test_obsolete_folders_contain_only_superseded_data(spark, store):
    for name in (1, 2, 3):
        store.history.append(events(spark, event(name)), f"batch-{name}")
    store.history.compact()
    assert [
        folder.partition("/history/")[2] for folder in store.history.obsolete_folders()
    ] == [
        "commit=0000000001",
        "commit=0000000002",
        "commit=0000000003/label=batch-3/event_date=2024-06-01",
    ]


def test_rewrite_preserves_concurrent_upsert(spark, store):
    store.stats.upsert(stats(spark, (at(0), "A", 1, 1.0), (at(0), "B", 1, 1.0)))

    def upsert_during_rewrite(df):
        store.stats.upsert(stats(spark, (at(0), "A", 2, 2.0)))
        return df

    store.stats.rewrite("slow", upsert_during_rewrite)
    assert_same_rows(store.stats.read(), [(at(0), "A", 2, 2.0), (at(0), "B", 1, 1.0)])


def test_grouped_table_upsert_replaces_all_rows_for_key(spark, folder):
    table = GroupedTable(spark, folder, LINK_STATS, ["time"], "time")
    table.upsert(
        stats(spark, (at(0), "A", 1, 1.0), (at(0), "B", 1, 1.0), (at(5), "A", 1, 1.0))
    )
    table.upsert(stats(spark, (at(0), "C", 2, 2.0)))
    assert_same_rows(table.read(), [(at(0), "C", 2, 2.0), (at(5), "A", 1, 1.0)])


def test_hourly_table_reads_only_hours_affected_by_batch(spark, folder):
    table = KeyedTable(spark, folder, LINK_STATS, LINK_STATS_KEY, "time", hourly=True)
    table.upsert(stats(spark, (at(0), "A", 1, 1.0), (at(HOUR), "A", 1, 1.0)), "first")
    table.upsert(stats(spark, (at(5), "B", 2, 2.0)), "second")
    actual = table.read_touched_hours("second")
    assert_same_rows(actual, [(at(0), "A", 1, 1.0), (at(5), "B", 2, 2.0)])


def test_rebuild_overwrites_existing_table(spark, awkward_dir, folder):
    TrafficStore.at(spark, folder).stats.upsert(stats(spark, (at(0), "stale", 1, 1.0)))
    rebuilt = upkeep.rebuild_link_stats(spark, awkward_dir, folder)
    assert_matches_sql(rebuilt, awkward_dir, upkeep_sql.REBUILD_LINK_STATS)


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, folder):
    upkeep.refresh_stats_for_late_rows(spark, awkward_dir, folder=folder)
    refreshed = TrafficStore.at(spark, folder).stats.read()
    assert_matches_sql(refreshed, awkward_dir, upkeep_sql.REBUILD_LINK_STATS)


@pytest.mark.parametrize("time_column", ["time", None])
def test_empty_batch_leaves_no_files(spark, folder, time_column):
    assert KeyedTable(spark, folder, LINK_STATS, LINK_STATS_KEY, time_column).upsert(
        stats(spark)
    )
    assert list(Path(folder).iterdir()) == []


def test_multi_partition_batch_writes_one_file_per_date(spark, store):
    daily_events = [event(i, i % 2 * DAY) for i in range(40)]
    store.history.append(events(spark, *daily_events).repartition(8))
    assert len(store.history.read().inputFiles()) == 2


class TestMerging:
    @staticmethod
    def append(table, names) -> None:
        for name in names:
            table.append(events(table.spark, event(name)), f"batch-{name}")
            table.tidy()

    @staticmethod
    def files(table) -> list[Path]:
        return list(Path(table.folder).rglob("*.parquet"))

    def test_compacts_latest_values_into_one_file(self, spark, folder):
        table = KeyedTable(spark, folder, LINK_STATS, LINK_STATS_KEY)
        for batch_id in range(WRITES_PER_MERGE):
            table.upsert(
                stats(spark, (at(batch_id % 2), "A", batch_id, 1.0)),
                f"batch-{batch_id}",
            )
            table.tidy()
        table.vacuum()
        assert len(table.read().inputFiles()) == 1
        assert_same_rows(table.read(), [(at(0), "A", 6, 1.0), (at(1), "A", 7, 1.0)])
        reopened = KeyedTable(spark, folder, LINK_STATS, LINK_STATS_KEY)
        assert not reopened.upsert(stats(spark, (at(1), "A", 0, 0.0)), "batch-7")

    def test_deduplication_keeps_first_record_after_merge(
        self, spark, store, settings, monkeypatch
    ):
        settings("spark.sql.adaptive.coalescePartitions.enabled", False)
        monkeypatch.setattr(stores, "WRITES_PER_MERGE", 2)
        for num_duplicates in (3, 40):
            speeds = range(num_duplicates, 2 * num_duplicates)
            store.history.append(
                events(spark, *(event(speed=float(speed)) for speed in speeds))
            )
        store.history.tidy()
        assert all("merge" in file for file in store.history.read().inputFiles())
        assert collect_rows(
            select_fixes(store.history.read_records()).select("speed")
        ) == [(3.0,)]

    def test_large_merged_file_is_not_rewritten(self, spark, store, monkeypatch):
        monkeypatch.setattr(stores, "_SMALL_MERGE_BYTES", 0)
        monkeypatch.setattr(stores, "WRITES_PER_MERGE", 2)
        store.history.append(
            events(spark, *(event(-n, position=n / 7) for n in range(1, 9000)))
        )
        self.append(store.history, [1])
        [large_file] = store.history.read().inputFiles()
        self.append(store.history, [2, 3, 4, 5])
        store.history.vacuum()
        assert (
            large_file in store.history.read().inputFiles()
            and len(self.files(store.history)) == 2
        )
        assert collect_names(store.history) == [*range(-8999, 0), 1, 2, 3, 4, 5]

    def test_previous_run_files_are_listed_as_obsolete_but_not_deleted(
        self, spark, folder
    ):
        previous_writer, current_writer = (
            TrafficStore.at(spark, folder).history for _ in range(2)
        )
        self.append(previous_writer, range(3))
        self.append(current_writer, range(3, WRITES_PER_MERGE))
        current_writer.vacuum()
        assert collect_names(current_writer) == list(range(WRITES_PER_MERGE))
        assert (
            len(current_writer.obsolete_folders()) == 3
            and len(self.files(current_writer)) == 4
        )

    def test_merge_does_not_span_in_progress_rewrite(self, spark, folder, monkeypatch):
        monkeypatch.setattr(stores, "WRITES_PER_MERGE", 2)
        stream_writer, rewriter = (
            TrafficStore.at(spark, folder).history for _ in range(2)
        )
        self.append(stream_writer, [1, 2, 3])

        def append_during_rewrite(df):
            self.append(stream_writer, [4, 5, 6, 7])
            stream_writer.vacuum()
            return df.filter("name != 2")

        rewriter.rewrite("slow", append_during_rewrite)
        assert collect_names(rewriter) == [1, 3, 4, 5, 6, 7]


class TestExpiry:
    @pytest.fixture
    def archive(self, spark, store, folder) -> StatsArchive:
        old_events = [
            event(1, -DAY, speed=10.0),
            event(2, -DAY, speed=None),
            event(3, 4),
        ]
        store.history.append(
            events(spark, *old_events, event(4, 5), event(5, DAY), event(6, None))
        )
        return StatsArchive(spark, folder)

    ARCHIVED = [(at(-DAY), "AB", 2, 10.0), (at(4), "AB", 1, 10.0)]

    def test_expire_is_idempotent(self, store, archive):
        for _ in range(2):
            archive.expire(store.history, at(5))
            assert collect_names(store.history) == [4, 5, 6]
            assert_same_rows(archive.read(), self.ARCHIVED)

    def test_partitions_after_cutoff_are_not_rewritten(self, store, archive):
        next_day = Period(at(DAY), at(DAY))
        files = store.history.read(next_day).inputFiles()
        archive.expire(store.history, at(5))
        assert store.history.read(next_day).inputFiles() == files

    def test_late_event_is_merged_into_archived_stats(self, spark, store, archive):
        archive.expire(store.history, at(5))
        store.history.append(events(spark, event(7, -DAY, speed=20.0)))
        archive.expire(store.history, at(5))
        assert_same_rows(
            archive.read(), [(at(-DAY), "AB", 3, 15.0), (at(4), "AB", 1, 10.0)]
        )

    def test_crash_after_archiving_does_not_double_count_on_retry(
        self, store, archive, monkeypatch
    ):
        original_rewrite = store.history.rewrite

        def failing_rewrite(purpose, transform, period):
            failing_predicate = raise_error(lit("executor lost")).isNull()
            original_rewrite(
                purpose, lambda df: transform(df).filter(failing_predicate), period
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="executor lost"
        ):
            patch.setattr(store.history, "rewrite", failing_rewrite)
            archive.expire(store.history, at(5))
        assert collect_names(store.history) == [1, 2, 3, 4, 5, 6]

        archive.expire(store.history, at(5))
        assert_same_rows(archive.read(), self.ARCHIVED)

    def test_vacuum_removes_expired_rows_from_disk(self, spark, store, archive):
        archive.expire(store.history, at(5))
        store.history.vacuum()
        files = Path(store.history.folder).rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in files) == 3
        assert collect_names(store.history) == [4, 5, 6]
