"""Schemas of the traffic tables. Units are metres, seconds and metres per second."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of field names to data types, as accepted by ``build_schema``."""
    return {field.name: field.dataType for field in schema}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``. Missing columns and failed casts become null."""
    missing_columns = {
        name: lit(None) for name in schema.names if name not in df.columns
    }
    cast_columns = [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    return df.withColumns(missing_columns).select(*cast_columns)


# A vehicle observed ``t`` seconds into a run, with position ``x``, spacing ``s`` and speed ``v``.
OBSERVATION = build_schema(
    name=LongType(),
    orig=StringType(),
    dest=StringType(),
    t=DoubleType(),
    link=StringType(),
    x=DoubleType(),
    s=DoubleType(),
    v=DoubleType(),
)

# An observation with its run ID and platoon size ``dn``.
TRAJECTORY = build_schema(
    **{"run_id": LongType(), "name": LongType(), "dn": IntegerType()}
    | get_field_types(OBSERVATION)
)

EVENT = build_schema(
    name=LongType(),
    origin=StringType(),
    destination=StringType(),
    time=TimestampType(),
    link=StringType(),
    position=FloatType(),
    spacing=FloatType(),
    speed=FloatType(),
)
EVENT_FIELDS = tuple(EVENT.names)
READING_FIELDS = ("position", "spacing", "speed")

# An event in the message wire format, with its timestamp as a day-first string.
RAW_EVENT = build_schema(**get_field_types(EVENT) | {"time": StringType()})

# Same as ``RAW_EVENT``, but with readings as doubles instead of 32-bit floats.
PRECISE_RAW_EVENT = build_schema(
    **get_field_types(RAW_EVENT) | dict.fromkeys(READING_FIELDS, DoubleType())
)

MESSAGE = build_schema(
    topic_partition=LongType(),
    topic_offset=LongType(),
    broker_time=TimestampType(),
    value=BinaryType(),
)
MESSAGE_ID = ("topic_partition", "topic_offset")

LINK_STATS = build_schema(
    time=TimestampType(), link=StringType(), vcount=LongType(), vspeed=DoubleType()
)
LINK_STATS_KEY = ("time", "link")

TABLES = {
    "trajectories": TRAJECTORY,
    "trajectory_csv_lines": build_schema(
        run_id=LongType(), line_no=LongType(), line_text=StringType()
    ),
    "replay_runs": build_schema(run_id=LongType(), started_at=TimestampType()),
    "position_messages": MESSAGE,
    "raw_positions": build_schema(
        record_id=LongType(), **get_field_types(EVENT), stored_at=TimestampType()
    ),
    "stored_link_stats": LINK_STATS,
    "link_stat_updates": build_schema(
        batch_id=LongType(), **get_field_types(LINK_STATS)
    ),
    "period_requests": build_schema(
        request_id=LongType(),
        start_text=StringType(),
        end_text=StringType(),
        choice=StringType(),
    ),
    "road_links": build_schema(
        link=StringType(),
        from_node=StringType(),
        to_node=StringType(),
        length_m=DoubleType(),
        free_flow_speed=DoubleType(),
        lanes=IntegerType(),
        signal_group=IntegerType(),
    ),
    "road_nodes": build_schema(
        node=StringType(),
        x=DoubleType(),
        y=DoubleType(),
        green_seconds=ArrayType(IntegerType()),
    ),
}
