"""Replay captured messages to a streaming job in their original arrival order."""

import math
from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from roadtick.functions.clock import timestamp_literal
from roadtick.schemas import MESSAGE_ID
from roadtick.sources import folders
from roadtick.sources.topics import ParquetTopic
from roadtick.streaming.runner import StreamJob
from roadtick.workspace import new_folder_path

MESSAGES_PER_BATCH = 2_000_000

_MESSAGES_PER_FILE = 100_000


def replay_in_arrival_order(
    backlog: DataFrame,
    min_batches: int,
    messages_per_batch: int | None = MESSAGES_PER_BATCH,
    folder: str | None = None,
) -> DataFrame:
    """Replay captured messages as a stream with micro-batches ordered by ``broker_time``.

    Produces ``min_batches`` batches given enough messages, and more if needed to limit each to
    about ``messages_per_batch``. The messages are range-partitioned once into files in ``folder``;
    a resumable stream must pass ``folder`` explicitly so that the files are reused on restart.
    """
    spark = backlog.sparkSession
    num_messages = backlog.count()
    num_batches = max(
        min_batches, math.ceil(num_messages / (messages_per_batch or math.inf)), 1
    )
    files_per_batch = max(math.ceil(num_messages / num_batches / _MESSAGES_PER_FILE), 1)
    options = {"maxFilesPerTrigger": str(files_per_batch)}
    topic = ParquetTopic(spark, folder or new_folder_path(spark, "topic"), options)

    if not any(folders.glob_paths(spark, topic.path, "_SUCCESS")):
        sort_columns = ("broker_time", *MESSAGE_ID)
        topic.deliver(
            backlog.repartitionByRange(num_batches * files_per_batch, *sort_columns)
        )
    files = folders.glob_paths(spark, topic.path, "part-*")
    folders.set_increasing_mtimes(
        spark, sorted(files, key=lambda file: (len(file), file))
    )
    return topic.stream()


class StagedReplay:
    """Replays a ``backlog`` in stages through an initially empty topic in the shared folder.

    The streaming job is stopped and restarted between stages.
    """

    def __init__(self, backlog: DataFrame):
        folder = new_folder_path(backlog.sparkSession, "topic")
        folders.create(backlog.sparkSession, folder)
        self._backlog = backlog
        self._topic = ParquetTopic(backlog.sparkSession, folder)

    def stream(self) -> DataFrame:
        """Read the replay topic as a stream."""
        return self._topic.stream()

    def even_stops(self, num_stages: int) -> list[datetime]:
        """Return ``broker_time`` cutoffs that split the backlog into roughly equal-sized stages."""
        probabilities = [stage / num_stages for stage in range(1, num_stages)]
        arrival_times = self._backlog.select(
            unix_seconds("broker_time").alias("second")
        )
        quantiles = arrival_times.approxQuantile(
            "second", probabilities, relativeError=0.01
        )
        return [
            datetime.fromtimestamp(epoch_seconds, timezone.utc)
            for epoch_seconds in quantiles
        ]

    def feed(self, job: StreamJob, cutoffs: Sequence[datetime]) -> None:
        """Deliver the backlog in stages split at ``cutoffs``, running ``job`` after each stage."""
        for start, end in pairwise([None, *sorted(cutoffs), None]):
            messages = self._backlog
            if start:
                messages = messages.filter(
                    col("broker_time") >= timestamp_literal(start)
                )
            if end:
                messages = messages.filter(col("broker_time") < timestamp_literal(end))
            self._topic.deliver(messages)
            job.run()
