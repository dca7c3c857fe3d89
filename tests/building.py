"""Helpers for building test rows, DataFrames and tables."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtick.schemas import EVENT_FIELDS, TABLES

NAN = float("nan")
INF = float("inf")
START = datetime(2024, 6, 1, 10)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def event(name=1, second=0, link="AB", position=0.0, speed=10.0, **overrides) -> dict:
    """Build an event, using default values for unspecified fields."""
    time = None if second is None else at(second)
    values = (name, "A", "B", time, link, position, -1.0, speed)
    return dict(zip(EVENT_FIELDS, values)) | overrides


def road(
    from_node: str, to_node: str, length_m=500.0, free_flow_speed=20.0, **overrides
) -> dict:
    """Build a ``road_links`` row."""
    link_fields = {
        "link": from_node + to_node,
        "from_node": from_node,
        "to_node": to_node,
    }
    return (
        link_fields
        | {"length_m": length_m, "free_flow_speed": free_flow_speed}
        | overrides
    )


def encode_payload(fields: dict) -> bytes:
    """Serialize an event in the producer's JSON format."""
    payload = {name: fields[name] for name in EVENT_FIELDS}
    if isinstance(payload["time"], datetime):
        payload["time"] = payload["time"].strftime("%d/%m/%Y %H:%M:%S")
    return json.dumps(payload).encode()


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples, treating timestamps as UTC.

    ``schema`` may be a StructType, a table name or a DDL string.
    """
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def history(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Create a ``raw_positions`` DataFrame from events, assigning record IDs in input order."""
    rows = [
        {"record_id": i, "stored_at": START} | fields for i, fields in enumerate(events)
    ]
    return create_df(spark, "raw_positions", rows)


def write_table(
    output_dir: Path, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to a Parquet file using the named table's schema and timezone-naive timestamps."""
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(TABLES[name], timestamp_utc=False)
    )
    pq.write_table(table, output_dir / (file_name or f"{name}.parquet"))
