"""Parquet tables with idempotent appends and upserts for streaming and batch jobs.

A table supports a single writer plus one concurrent ``rewrite``. The writer compacts the table with
``tidy`` and reclaims storage with ``vacuum``. It deletes only folders that it wrote itself; those of
other runs are listed by ``obsolete_folders``. See ``roadtick.sources.commits`` for the layout.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    split_part,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType, StringType, StructType

from roadtick.functions.clock import HOUR, Period, as_utc, window_index
from roadtick.schemas import (
    EVENT,
    LINK_STATS,
    LINK_STATS_KEY,
    build_schema,
    get_field_types,
)
from roadtick.sources import commits, folders
from roadtick.sources.commits import Commit, DateRange, Part
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranking import filter_top_ranked

WRITES_PER_MERGE = 8

# Earlier merges below this size are always included in the next merge.
_SMALL_MERGE_BYTES = 128 * 2**20


class ParquetTable:
    """Base class with the read and rewrite operations shared by all table types.

    If ``time_column`` is set, rows are partitioned by its date, and also by its hour if ``hourly``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time_column: str | None = None,
        hourly: bool = False,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = build_schema(**get_field_types(schema))
        self.time_column = time_column
        self._write_folders = commits.WriteFolders(spark, self.folder)
        self._own_folders = folders.ManagedFolders(spark)
        self._own_parents = folders.ManagedFolders(spark)
        self._has_superseded = False
        self._partitions = {"event_date": DateType()} if time_column else {}
        if hourly:
            self._partitions["event_hour"] = LongType()

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``period`` with date partition pruning."""
        df = self._current_rows(self._commits(), _to_date_range(period)).select(
            *self.schema.names
        )
        return df.filter(period.contains(self.time_column)) if period else df

    def read_written(self, label: str) -> DataFrame:
        """Read the rows written under ``label``."""
        return self._scan(commits.parts_labelled(self._commits(), label)).select(
            *self.schema.names
        )

    def read_touched_dates(self, label: str) -> DataFrame:
        """Read all current rows in the date partitions (null included) written under ``label``."""
        snapshot = self._commits()
        dates = {part.date for part in commits.parts_labelled(snapshot, label)}
        df = self._resolve(
            [part for part in commits.live_parts(snapshot) if part.date in dates]
        )
        return df.select(*self.schema.names)

    def read_touched_hours(self, label: str) -> DataFrame:
        """Read all current rows of an hourly table in the partitions written under ``label``."""
        snapshot = self._commits()
        written_parts = [
            part for part in commits.parts_labelled(snapshot, label) if part.date
        ]
        dates = {part.date for part in written_parts}
        hours = {
            int(folder.rpartition("=")[2])
            for part in written_parts
            for folder in folders.glob_paths(self.spark, part.folder, "event_hour=*")
        }
        df = self._resolve(
            [part for part in commits.live_parts(snapshot) if part.date in dates]
        )
        return df.filter(col("event_hour").isin(sorted(hours))).select(
            *self.schema.names
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.rewrite("replace", lambda _: rows)

    def compact(self, period: Period | None = None) -> None:
        """Compact the small files written by micro-batches into larger ones, clustered by hour."""
        self.rewrite("compact", self._in_large_files, period)

    def tidy(self) -> None:
        """Merge recent commits once enough have accumulated. The writer calls this between writes.

        An earlier merge is included unless it is larger than all later commits combined, so commit
        count and write amplification are logarithmic in table size. Superseded folders are vacuumed
        just before the next merge, which gives in-flight readers time to finish.
        """
        snapshot = self._commits()
        if len(snapshot) < WRITES_PER_MERGE or any(
            c.purpose for c in snapshot[-WRITES_PER_MERGE:]
        ):
            return
        self.vacuum()

        to_merge, total_bytes = [], 0
        for commit in reversed({commit.number: commit for commit in snapshot}.values()):
            commit_bytes = folders.get_size_bytes(self.spark, commit.folder)
            is_too_large = commit.purpose and commit_bytes > max(
                total_bytes, _SMALL_MERGE_BYTES
            )
            if is_too_large or commits.is_being_rewritten(self.spark, commit):
                break
            to_merge, total_bytes = [commit, *to_merge], total_bytes + commit_bytes
        if len(to_merge) >= WRITES_PER_MERGE:
            folder = self._own_folders.claim(
                commits.folder_for_merge(self.spark, to_merge)
            )
            self._merge([part for commit in to_merge for part in commit.parts], folder)
            self._has_superseded = True

    def vacuum(self) -> None:
        """Delete the folders that this instance wrote and has since merged or rewritten.

        A read that started before they were superseded may fail and must be retried.
        """
        if not self._has_superseded:
            return
        all_commits = self._commits(merged_too=True)
        obsolete = set(commits.obsolete_folders(all_commits))
        for commit in all_commits:
            if commits.parent_of(commit.folder) in obsolete:
                self._discard(commit.folder)
            for folder in obsolete.intersection(part.folder for part in commit.parts):
                self._own_folders.remove(folder)
        self._has_superseded = False

    def rewrite(
        self,
        purpose: str,
        transform: Callable[[DataFrame], DataFrame],
        period: Period | None = None,
    ) -> None:
        """Replace the current rows with the result of applying ``transform`` to them.

        If ``period`` is set, only the date partitions that it overlaps are read and replaced, each
        in full, and ``transform`` must keep its rows within those dates.
        """
        snapshot, dates = self._commits(), _to_date_range(period)
        if dates and not any(
            part.within(dates) for part in commits.live_parts(snapshot)
        ):
            return

        # The new folder acts as a merge barrier, provided it is created before the next write.
        while True:
            folder = commits.folder_for_rewrite(
                self.spark, self.folder, snapshot, purpose, dates
            )
            folders.create(self.spark, self._own_folders.claim(folder))
            snapshot, previous_snapshot = self._commits(), snapshot
            if snapshot == previous_snapshot:
                break
            self._own_folders.remove(folder)
        self._save(
            transform(self._current_rows(snapshot, dates).select(*self.schema.names)),
            folder,
        )
        self._has_superseded = True

    def rewrites(self, purpose: str) -> int:
        """Return the number of completed rewrites with the given ``purpose``."""
        return sum(commit.purpose == purpose for commit in self._commits())

    def obsolete_folders(self) -> list[str]:
        """List the fully superseded folders, which new readers no longer scan."""
        return commits.obsolete_folders(self._commits(merged_too=True))

    def _resolve(self, parts: list[Part]) -> DataFrame:
        """Return the current version of the rows in the live ``parts``."""
        return self._scan(parts)

    def _merge(self, parts: list[Part], folder: str) -> None:
        self._save(self._in_large_files(self._resolve(parts)), folder)

    def _commits(self, merged_too: bool = False) -> list[Commit]:
        return commits.list_commits(
            self.spark, self.folder, bool(self.time_column), merged_too
        )

    def _in_large_files(self, rows: DataFrame) -> DataFrame:
        if not self.time_column:
            return rows.hint("rebalance")
        # Unlike repartitioning, rebalancing splits a skewed hour across multiple tasks.
        with_hour = rows.withColumn("_hour", window_index(self.time_column, HOUR))
        return with_hour.hint("rebalance", "_hour")

    def _current_rows(
        self, snapshot: list[Commit], dates: DateRange | None = None
    ) -> DataFrame:
        return self._resolve(
            [part for part in commits.live_parts(snapshot) if part.within(dates)]
        )

    def _scan(self, parts: list[Part]) -> DataFrame:
        schema = build_schema(
            **get_field_types(self.schema),
            commit=LongType(),
            label=StringType(),
            **self._partitions,
        )
        reader = self.spark.read.schema(schema)
        if parts:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*(folders.escape_glob(part.folder) for part in parts))

    def _commit(self, rows: DataFrame, label: str | None) -> bool:
        folder = self._write_folders.next_for(label or uuid.uuid4().hex)
        if not folder:
            return False
        self._own_parents.claim(commits.parent_of(folder))
        self._save(self._in_large_files(rows), self._own_folders.claim(folder))
        if self._holds_no_rows(folder):
            self._discard(folder)
        return True

    def _holds_no_rows(self, folder: str) -> bool:
        if self.time_column:
            return not any(folders.glob_paths(self.spark, folder, "event_date=*"))
        return (
            self.spark.read.schema(self.schema)
            .parquet(folders.escape_glob(folder))
            .isEmpty()
        )

    def _discard(self, folder: str) -> None:
        self._own_folders.remove(folder)
        self._own_parents.remove_if_empty(commits.parent_of(folder))

    def _save(self, rows: DataFrame, folder: str, order: Column | None = None) -> None:
        typed_columns = [
            col(f.name).cast(f.dataType).alias(f.name) for f in self.schema
        ]
        rows = rows.select(*typed_columns, lit(order).alias("_order"))
        if "event_date" in self._partitions:
            rows = rows.withColumn("event_date", to_date(self.time_column))
        if "event_hour" in self._partitions:
            rows = rows.withColumn("event_hour", window_index(self.time_column, HOUR))
        if order is not None:
            rows = rows.orderBy(*self._partitions, "_order")
        writer = rows.drop("_order").write.mode("append").partitionBy(*self._partitions)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)


class AppendTable(ParquetTable):
    """A table that appends rows without deduplicating them."""

    def append(self, rows: DataFrame, label: str | None = None) -> bool:
        """Append rows unless ``label`` is already committed. Return whether they were written."""
        return self._commit(rows, label)

    def read_records(self, period: Period | None = None) -> DataFrame:
        """Like ``read``, but add the ``record_id`` and ``stored_at`` that history operations need.

        The ID is a struct that sorts rows with the same timestamp in storage order, even after
        merges. A rewrite assigns new values to both columns.
        """
        df = self._current_rows(self._commits(), _to_date_range(period)).select(
            _storage_order_key().alias("record_id"),
            *self.schema.names,
            col("_metadata.file_modification_time").alias("stored_at"),
        )
        return df.filter(period.contains(self.time_column)) if period else df

    def _merge(self, parts: list[Part], folder: str) -> None:
        time_columns = [self.time_column] if self.time_column else []
        self._save(
            self._scan(parts), folder, order=struct(*time_columns, _storage_order_key())
        )


class KeyedTable(ParquetTable):
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    An upsert writes only the incoming rows, and readers take the latest row for each key. The
    ``time_column``, if set, must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        time_column: str | None = None,
        hourly: bool = False,
    ):
        if time_column and time_column not in key:
            raise ValueError(
                f"The time column {time_column!r} must be part of the key."
            )
        super().__init__(spark, folder, schema, time_column, hourly)
        self.key = list(key)

    def upsert(self, rows: DataFrame, label: str | None = None) -> bool:
        """Upsert rows, which must have unique keys, unless ``label`` is already committed.

        Return whether they were written.
        """
        return self._commit(rows, label)

    def _resolve(self, parts: list[Part]) -> DataFrame:
        # After compaction, each date's oldest part holds most of the data. It is only anti-joined,
        # which avoids a shuffle as long as the updates are small enough for Spark to broadcast.
        base_parts = {}
        for part in parts:
            base_parts.setdefault(part.date, part)
        base = self._scan(list(base_parts.values())).drop("label")
        update_parts = [part for part in parts if part is not base_parts[part.date]]
        if not update_parts:
            return base

        updates = self._scan(update_parts)
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest = updates.groupBy(*self.key, *self._partitions).agg(
            F.max("commit").alias("commit"),
            *(max_by(c, "commit").alias(c) for c in value_columns),
        )
        unchanged = join_lookup(base, updates.select(*self.key), self.key, "left_anti")
        return unchanged.unionByName(latest)


class GroupedTable(KeyedTable):
    """A keyed table that allows multiple rows per key. An upsert replaces all rows for a key."""

    def _resolve(self, parts: list[Part]) -> DataFrame:
        df = self._scan(parts)
        if len({part.commit for part in parts}) <= 1:
            return df
        return filter_top_ranked(df, "commit", F.max, per=self.key)


class TrafficStore(NamedTuple):
    """The history and link statistics tables, written by ingestion and read by period queries."""

    history: AppendTable
    stats: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TrafficStore":
        """Open the store in ``folder``, which need not exist yet."""
        return cls(
            AppendTable(spark, f"{folder}/history", EVENT, "time"),
            KeyedTable(
                spark, f"{folder}/link_stats", LINK_STATS, LINK_STATS_KEY, "time"
            ),
        )


def _storage_order_key() -> Column:
    task_id = (
        split_part("_metadata.file_name", lit("-"), lit(2)).cast("int").alias("task")
    )
    return struct(
        "commit", task_id, xxhash64("_metadata.file_path"), "_metadata.row_index"
    )


def _to_date_range(period: Period | None) -> DateRange | None:
    if period is None:
        return None
    return (
        as_utc(period.start).date().isoformat(),
        as_utc(period.end).date().isoformat(),
    )
