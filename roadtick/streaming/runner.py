"""Run streaming queries into tables, once or continuously, with exactly-once recovery."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadtick.session import adaptive, starting_streams
from roadtick.sources import console
from roadtick.sources.stores import KeyedTable, ParquetTable

# Takes a micro-batch and an idempotency key that is stable across replays of that batch. Returns
# False if it skipped the batch without reading it because it had already been written.
BatchWriter = Callable[[DataFrame, str], bool]

_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame, the writer for its new or updated rows, and its target ``tables``.

    ``name`` is the checkpoint subdirectory. Table maintenance runs after every micro-batch.
    """

    name: str
    rows: DataFrame
    write: BatchWriter
    tables: Sequence[ParquetTable]

    def start(self, checkpoint_dir: str, interval: str | None) -> StreamingQuery:
        """Start the query, triggered every ``interval`` if given, else with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with starting_streams(self.rows.sparkSession):
            return (
                self.rows.writeStream.outputMode("update")
                .option("checkpointLocation", f"{checkpoint_dir}/{self.name}")
                .foreachBatch(self._handle)
                .trigger(**trigger)
                .start()
            )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID and the batch ID sequence both persist for the lifetime of the checkpoint.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with adaptive(batch.sparkSession):
            if not self.write(batch, f"{query_id}-{batch_id}"):
                # Force evaluation: Spark only commits a batch's state when the batch is computed.
                batch.write.format("noop").mode("append").save()
        for table in self.tables:
            table.tidy()


@dataclass(frozen=True)
class StreamJob:
    """A set of concurrent flows and a ``read`` callable that returns their current result."""

    flows: Sequence[Flow]
    checkpoint: str
    read: Callable[[], DataFrame]

    @property
    def tables(self) -> list[ParquetTable]:
        """The target tables of all flows."""
        return [table for flow in self.flows for table in flow.tables]

    def run(self, interval: str | None = None) -> list[StreamingQuery]:
        """Process the data that has arrived since the last run and return the stopped queries.

        With a trigger ``interval`` such as ``"10 seconds"``, run until interrupted. If a flow fails
        or the caller is interrupted, all flows are stopped before the exception propagates.
        Superseded files are vacuumed whether or not the run succeeds.
        """
        queries = []
        try:
            for flow in self.flows:
                queries.append(flow.start(self.checkpoint, interval))
            _await_termination(queries)
        finally:
            for query in queries:
                query.stop()
            for table in self.tables:
                table.vacuum()
        return queries

    def drain(self) -> DataFrame:
        """Process all available data and return the result."""
        self.run()
        return self.read()


def _await_termination(queries: Sequence[StreamingQuery]) -> None:
    # Poll from Python instead of blocking in the JVM so that interrupts are handled cleanly.
    active_queries = list(queries)
    while active_queries:
        time.sleep(_POLL_SECONDS)
        for query in [query for query in active_queries if not query.isActive]:
            query.awaitTermination()
            active_queries.remove(query)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def with_console_output(writer: BatchWriter, title: str) -> BatchWriter:
    """Wrap ``writer`` so that each batch it writes is also printed to the console."""

    def write_and_show(batch: DataFrame, batch_key: str) -> bool:
        with cached(batch):
            written = writer(batch, batch_key)
            if written:
                console.show(batch, title)
        return written

    return write_and_show


def upsert_job(
    updates: DataFrame,
    folder: str,
    key_columns: Sequence[str],
    time_column: str | None = None,
    view: Callable[[DataFrame], DataFrame] = lambda df: df,
    title: str | None = None,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a keyed table in ``folder``.

    ``view`` is applied on read. If ``title`` is set, each batch is also printed to the console.
    """
    spark = updates.sparkSession
    table = KeyedTable(
        spark, f"{folder}/table", updates.schema, key_columns, time_column
    )
    writer = with_console_output(table.upsert, title) if title else table.upsert
    flow = Flow("table", updates, writer, [table])
    return StreamJob([flow], f"{folder}/checkpoint", lambda: view(table.read()))
