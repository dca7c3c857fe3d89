"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

IN_PERIOD = (
    "time BETWEEN TIMESTAMP '2024-06-04 08:15:30' AND TIMESTAMP '2024-06-05 08:16:00'"
)

EVENT_COLUMNS = "name, origin, destination, time, link, position, spacing, speed"

STATS_COLUMNS = "count(name) AS vcount, avg(speed) AS vspeed"

FIVE_MINUTE_START = "time_bucket(INTERVAL 5 MINUTE, time)"

IS_FIX = """name IS NOT NULL AND time IS NOT NULL AND link IS NOT NULL
    AND isfinite(position) AND position >= 0 AND isfinite(speed) AND speed >= 0"""

FIXES = f"""fixes AS (
    SELECT * FROM raw_positions WHERE {IS_FIX}
    QUALIFY row_number() OVER (PARTITION BY name, time ORDER BY record_id) = 1
)"""

# Adds the previous fix's values and the trip and visit numbers to each fix.
TRACKS = f"""{FIXES},
steps AS (
    SELECT *,
        lag(time) OVER w AS previous_time,
        lag(link) OVER w AS previous_link,
        lag(position) OVER w AS previous_position,
        lag(speed) OVER w AS previous_speed,
        coalesce(time <= lag(time) OVER w + INTERVAL 60 SECOND, false) AS continues
    FROM fixes WINDOW w AS (PARTITION BY name ORDER BY time)
),
tracks AS (
    SELECT *,
        count(*) FILTER (NOT continues) OVER w AS trip,
        count(*) FILTER (NOT continues OR link <> previous_link) OVER w AS visit
    FROM steps WINDOW w AS (PARTITION BY name ORDER BY time)
)"""

VISITS = """visits AS (
    SELECT name, trip, visit, link, min(time) AS entered,
        max(position)::DOUBLE - min(position)::DOUBLE AS span
    FROM tracks GROUP BY ALL
)"""

TRIPS = """trips AS (
    SELECT name, trip, min(time) AS start_time, max(time) AS end_time,
        date_diff('microsecond', min(time), max(time)) / 1e6 AS seconds,
        first(origin ORDER BY time) FILTER (origin IS NOT NULL) AS origin,
        first(destination ORDER BY time) FILTER (destination IS NOT NULL) AS destination,
        count(*) AS fixes, avg(speed) AS mean_speed,
        count(*) FILTER (continues AND speed < 1 AND previous_speed >= 1) AS stops
    FROM tracks GROUP BY name, trip
)"""

TRAFFIC = """traffic AS (
    SELECT * FROM stored_link_stats
    WHERE time IS NOT NULL AND link IS NOT NULL AND vcount > 0 AND isfinite(vspeed) AND vspeed >= 0
)"""

ROADS = """roads AS (
    SELECT * REPLACE (CASE WHEN lanes >= 1 THEN lanes ELSE 1 END AS lanes) FROM road_links
    WHERE isfinite(length_m) AND length_m > 0 AND isfinite(free_flow_speed) AND free_flow_speed > 0
)"""

ON_TICK = "t IN (SELECT range::DOUBLE FROM range(0, 3600, 5))"

NOT_WAITING = "link IS DISTINCT FROM 'waiting at origin node'"

TICK_TIME = "date_trunc('second', started_at) + to_seconds(TRY_CAST(t AS INT))"


def replayed(source: str) -> str:
    """Build the ``replayed`` CTE, which converts the ``source`` observations to replay events."""
    return f"""replayed AS (
    SELECT name, orig AS origin, dest AS destination, {TICK_TIME} AS time, link,
        x AS position, s AS spacing, v AS speed
    FROM {source} JOIN replay_runs USING (run_id) WHERE {ON_TICK} AND {NOT_WAITING}
)"""


CONFORMED = """conformed AS (
    SELECT * REPLACE (position::FLOAT AS position, spacing::FLOAT AS spacing, speed::FLOAT AS speed)
    FROM replayed
)"""


def _json_field(name: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ({json_types})
            THEN TRY_CAST(doc ->> '$.{name}' AS {sql_type}) END AS {name}"""


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_JSON_STRING_TYPES = "'VARCHAR'"

# ``sent`` extracts each message's JSON fields, and ``decoded`` also parses its timestamp.
DECODED = rf"""texts AS (SELECT *, TRY(decode(value)) AS text FROM position_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS doc
    FROM texts
),
sent AS MATERIALIZED (
    SELECT *,
        {_json_field("name", _JSON_INTEGER_TYPES, "BIGINT")},
        {_json_field("origin", _JSON_STRING_TYPES, "VARCHAR")},
        {_json_field("destination", _JSON_STRING_TYPES, "VARCHAR")},
        {_json_field("time", _JSON_STRING_TYPES, "VARCHAR")},
        {_json_field("link", _JSON_STRING_TYPES, "VARCHAR")},
        {_json_field("position", _JSON_NUMBER_TYPES, "FLOAT")},
        {_json_field("spacing", _JSON_NUMBER_TYPES, "FLOAT")},
        {_json_field("speed", _JSON_NUMBER_TYPES, "FLOAT")}
    FROM objects
),
decoded AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(time, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d')
            THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS time
    ) FROM sent
)"""

POSITION_SPAN = """nullif(
        max(position::DOUBLE) FILTER (NOT isnan(position))
        - min(position::DOUBLE) FILTER (NOT isnan(position)), 'NaN'::DOUBLE)"""


def answers(source: str, window_expr: str) -> str:
    """Build the ``answers`` CTE, with the top-ranked ``source`` links per window and question."""
    return f"""timed AS (SELECT *, {window_expr} AS start FROM {source} WHERE time IS NOT NULL),
instants AS (SELECT start, time, link, {STATS_COLUMNS} FROM timed GROUP BY ALL),
candidates AS (
    SELECT start, 'fewest' AS question, link, vcount::DOUBLE AS metric FROM instants
    UNION SELECT start, 'fastest', link, vspeed FROM instants
    UNION SELECT start, 'longest', link, {POSITION_SPAN} FROM timed GROUP BY start, link
),
answers AS (
    SELECT * FROM candidates WHERE NOT isnan(metric)
    QUALIFY rank() OVER (
        PARTITION BY start, question ORDER BY if(question = 'fewest', metric, -metric)
    ) = 1
)"""
