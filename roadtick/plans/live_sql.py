"""DuckDB SQL reference queries for ``roadtick.plans.live``."""

from roadtick.plans.common_sql import (
    DECODED,
    EVENT_COLUMNS,
    IS_FIX,
    ROADS,
    STATS_COLUMNS,
    answers,
)

_IS_VALID_SPEED = "isfinite(speed) AND speed >= 0"

RUNNING_LINK_STATS = (
    f"WITH {DECODED} SELECT time, link, {STATS_COLUMNS} FROM decoded GROUP BY ALL"
)

# Per-key lower and upper bounds on the events counted with a ten-minute watermark.
BOUNDED_STATE_LIMITS = f"""
WITH {DECODED},
rated AS (
    SELECT *, time > max(time) OVER (ORDER BY broker_time) - INTERVAL 10 MINUTE AS safe
    FROM decoded WHERE time IS NOT NULL
)
SELECT time, link, bool_or(safe) AS any_safe, bool_and(safe) AS all_safe,
    count(name) FILTER (safe) AS safe_vcount, {STATS_COLUMNS}
FROM rated GROUP BY ALL
"""

STREAM_DEDUPLICATED_LINK_STATS = f"""
WITH {DECODED}
SELECT time, link, {STATS_COLUMNS} FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM decoded) GROUP BY ALL
"""

STREAM_STATS_WITH_LATE_CUTOFF = f"""
WITH {DECODED},
rated AS (SELECT *, broker_time > time + INTERVAL 120 SECOND AS late FROM decoded)
SELECT time, link, count(name) FILTER (NOT late) AS vcount, avg(speed) FILTER (NOT late) AS vspeed,
    count(*) FILTER (late) AS late_events
FROM rated WHERE time IS NOT NULL GROUP BY ALL
"""

STREAM_SLIDING_LINK_STATS = f"""
WITH {DECODED}
SELECT date_trunc('minute', time) - to_minutes(back) AS window_start, link, count(name) AS vcount,
    avg(speed) FILTER ({_IS_VALID_SPEED}) AS mean_speed,
    max(speed::DOUBLE) FILTER ({_IS_VALID_SPEED}) AS max_speed
FROM (SELECT *, unnest(range(5)) AS back FROM decoded)
WHERE time IS NOT NULL AND link IS NOT NULL GROUP BY ALL
"""

STREAM_CONGESTION_ALERTS = f"""
WITH {DECODED}, {ROADS}
SELECT link, date_trunc('minute', time) AS minute_start, count(*) AS readings,
    avg(speed) AS mean_speed, avg(speed) / max(free_flow_speed) AS speed_ratio
FROM decoded JOIN roads USING (link) WHERE time IS NOT NULL AND {_IS_VALID_SPEED}
GROUP BY ALL HAVING readings >= 5 AND speed_ratio < 0.5
"""

STREAM_LIVE_ANSWERS = f"""
WITH {DECODED}, {answers("decoded", "date_trunc('hour', time)")}
SELECT start AS hour_start, question, link, metric FROM answers
"""

STREAM_LATEST_POSITIONS = f"""
WITH {DECODED}
SELECT {EVENT_COLUMNS} FROM decoded WHERE name IS NOT NULL AND time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY name ORDER BY time DESC, topic_partition DESC, topic_offset DESC
)
"""

STREAM_VEHICLE_TRIPS = f"""
WITH {DECODED},
marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY name ORDER BY time) + INTERVAL 60 SECOND AS cut
    FROM decoded WHERE name IS NOT NULL AND time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (cut) OVER (PARTITION BY name ORDER BY time) AS trip FROM marked
)
SELECT name, min(time) AS start_time, max(time) AS end_time, count(*) AS events,
    avg(speed) FILTER ({_IS_VALID_SPEED}) AS mean_speed
FROM numbered GROUP BY name, trip
"""

STREAM_LINK_CHANGES = f"""
WITH {DECODED},
located AS (
    SELECT DISTINCT name, time, link FROM decoded WHERE isfinite(position) AND position >= 0
)
SELECT later.name, later.time, earlier.link AS from_link, later.link AS to_link
FROM located earlier JOIN located later
    ON later.name = earlier.name AND later.time = earlier.time + INTERVAL 5 SECOND
WHERE later.link <> earlier.link
"""

STREAM_STALLED_VEHICLES = f"""
WITH {DECODED},
fixes AS (
    SELECT * FROM decoded WHERE {IS_FIX}
    QUALIFY row_number() OVER (PARTITION BY name, time ORDER BY topic_partition, topic_offset) = 1
),
marked AS (
    SELECT *, lag(speed) OVER w < 1 AND lag(link) OVER w = link
        AND time <= lag(time) OVER w + INTERVAL 60 SECOND AS continues
    FROM fixes WINDOW w AS (PARTITION BY name ORDER BY time)
),
numbered AS (
    SELECT *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY name ORDER BY time) AS stall
    FROM marked WHERE speed < 1
)
SELECT name, min(time) AS start_time, max(time) AS end_time, link,
    arg_min(position, time) AS position, count(*) AS fixes
FROM numbered GROUP BY name, stall, link HAVING end_time >= start_time + INTERVAL 60 SECOND
"""
