"""Sources and sinks for position messages. All return the columns of ``roadtick.schemas.MESSAGE``.

A stream starts at the earliest message or resumes from its checkpoint.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from roadtick.schemas import MESSAGE
from roadtick.sources.folders import escape_glob, is_file

DEFAULT_TOPIC = "vehicle_positions"

_ABSENT = "absent"


def has_offsets(messages: DataFrame) -> bool:
    """Return whether the messages come from a source that provides offsets."""
    return _ABSENT not in messages.schema["topic_offset"].metadata


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    ``partitions`` is the topic's partition count, required only for ordered publishing.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        """Read the topic as a stream."""
        return self._load(self.spark.readStream)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return self._load(self.spark.read)

    def publish(self, messages: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Publish each row's ``value`` without a key, sorted by ``order_by`` in each partition."""
        writer = self.to_records(messages, order_by).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def to_records(
        self, messages: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Convert messages to Kafka sink records."""
        if not order_by:
            return messages.select("value")
        if not self.partitions:
            raise ValueError(
                "Publishing in order needs the topic's number of partitions."
            )
        # Kafka guarantees ordering only per producer, so use one task per topic partition.
        ordered = messages.repartition(self.partitions).sortWithinPartitions(*order_by)
        return ordered.select("value", spark_partition_id().alias("partition"))

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema."""
        return records.select(
            col("partition").cast("long").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("broker_time"),
            "value",
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        return self.from_records(reader.format("kafka").options(**options).load())


@dataclass(frozen=True)
class LineTopic:
    """A folder of text files with one message per line, for running without a broker.

    A file acts as a partition and its modification time as the arrival time. Lines have no offset.
    ``options`` are passed to the stream reader, e.g. ``maxFilesPerTrigger`` to rate-limit a replay.
    """

    spark: SparkSession
    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        """Stream messages as new files arrive."""
        return self._as_messages(
            self.spark.readStream.options(**self.options).text(self.folder)
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the folder as a batch."""
        return self._as_messages(self.spark.read.text(self.folder))

    def publish(self, messages: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Append each row's ``value`` as a line, sorted by ``order_by`` within each new file."""
        ordered = messages.sortWithinPartitions(*order_by) if order_by else messages
        ordered.select(col("value").cast("string")).write.mode("append").text(
            self.folder
        )

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            xxhash64("_metadata.file_name").alias("topic_partition"),
            lit(None).cast("long").alias("topic_offset", metadata={_ABSENT: True}),
            col("_metadata.file_modification_time").alias("broker_time"),
            col("value").cast("binary").alias("value"),
        )


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet file or folder of messages with their partitions, offsets and arrival times.

    ``options`` are passed to the stream reader, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        """Stream messages as new files arrive."""
        path = self.path
        if is_file(self.spark, path):
            # The file stream source rejects a single file's path but accepts a glob matching it.
            folder, separator, file_name = escape_glob(path).rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        return (
            self.spark.readStream.schema(MESSAGE).options(**self.options).parquet(path)
        )

    def read(self) -> DataFrame:
        """Read all currently stored messages as a batch."""
        return self.spark.read.schema(MESSAGE).parquet(self.path)

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, an offset and an arrival time."""
        messages.select(*MESSAGE.names).write.mode("append").parquet(self.path)
