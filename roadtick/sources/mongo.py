"""MongoDB backend for the traffic store. Requires MongoDB Spark Connector 10 on the classpath."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error, struct, to_json
from pyspark.sql.types import StructType

from roadtick.functions.clock import Period
from roadtick.schemas import EVENT, LINK_STATS, LINK_STATS_KEY, MESSAGE_ID
from roadtick.sources.stores import TrafficStore

# Default names of the database and its two collections.
DATABASE = "vehicle_data"
HISTORY_COLLECTION = "raw_positions"
STATS_COLLECTION = "processed_data"


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection that can replace a Parquet table for ingestion and period queries.

    Each document's ``_id`` is derived from the ``identity`` columns and every write upserts by
    ``_id``, so executors can write in parallel and task and batch retries are idempotent.
    """

    spark: SparkSession
    uri: str
    database: str
    collection: str
    schema: StructType
    identity: Sequence[str]

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the collection. The connector pushes the period filter down to the server."""
        df = self.spark.read.load(
            format="mongodb", schema=self.schema, **self.options()
        )
        return df.filter(period.contains()) if period else df

    def upsert(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert rows by ``_id``. The write is already idempotent, so ``label`` is ignored."""
        writer = self.to_documents(df).write.format("mongodb").mode("append")
        writer.options(
            **self.options(), operationType="replace", upsertDocument="true"
        ).save()
        return True

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Insert rows, failing on null ``identity`` values, which would cause ``_id`` collisions."""
        for name in self.identity:
            null_key_error = raise_error(
                lit(f"Cannot append a row without {name} to MongoDB.")
            )
            df = df.withColumn(name, coalesce(name, null_key_error))
        return self.upsert(df, label)

    def tidy(self) -> None:
        """No-op: MongoDB updates documents in place."""

    def vacuum(self) -> None:
        """No-op: MongoDB reclaims its own storage."""

    def options(self) -> dict[str, str]:
        """Return the connector options for this collection."""
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }

    def to_documents(self, df: DataFrame) -> DataFrame:
        """Select the schema columns and add an ``_id`` derived from the ``identity`` columns."""
        document_id = to_json(struct(*self.identity), {"ignoreNullFields": "false"})
        return df.select(document_id.alias("_id"), *self.schema.names)


def mongo_store(
    spark: SparkSession, uri: str, database: str = DATABASE
) -> TrafficStore:
    """Create a MongoDB-backed store. History events must have a topic partition and offset."""
    return TrafficStore(
        MongoCollection(spark, uri, database, HISTORY_COLLECTION, EVENT, MESSAGE_ID),
        MongoCollection(
            spark, uri, database, STATS_COLLECTION, LINK_STATS, LINK_STATS_KEY
        ),
    )
