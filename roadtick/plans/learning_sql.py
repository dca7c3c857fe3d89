"""DuckDB SQL reference queries for ``roadtick.plans.learning``.

For a model, the query returns the rows it must score, without the prediction column.
"""

from roadtick.plans.common_sql import FIXES, ROADS, TRACKS, TRAFFIC

_TRAIN_CUTOFF = "TIMESTAMP '2024-06-06'"

_MINUTE_STATS = f"""{TRAFFIC},
minutes AS (
    SELECT link, date_trunc('minute', time) AS minute_start,
        sum(vcount * vspeed) / sum(vcount) AS mean_speed
    FROM traffic GROUP BY ALL
)"""

FIT_SPEED_DENSITY = f"""
WITH {TRAFFIC}, {ROADS},
points AS (
    SELECT *, 1000 * vcount / (length_m * lanes) AS density FROM traffic JOIN roads USING (link)
)
SELECT link, count(*) AS samples, regr_intercept(vspeed, density) AS free_speed,
    regr_slope(vspeed, density) AS slope,
    CASE WHEN slope < -0.000001 THEN -free_speed / slope END AS jam_density
FROM points GROUP BY link
HAVING samples >= 10 AND count(DISTINCT vcount) > 1 AND count(DISTINCT vspeed) > 1
"""

LINK_SPEED_ANOMALIES = f"""
WITH {_MINUTE_STATS},
centred AS (
    SELECT *, median(mean_speed) OVER w AS usual_speed
    FROM minutes WINDOW w AS (PARTITION BY link) QUALIFY count(*) OVER w >= 10
),
scaled AS (
    SELECT *, greatest(0.5, 1.4826 * median(abs(mean_speed - usual_speed)) OVER w) AS spread
    FROM centred WINDOW w AS (PARTITION BY link)
)
SELECT *, (mean_speed - usual_speed) / spread AS score FROM scaled WHERE abs(score) > 3.5
"""

LINK_PROFILES = f"""
WITH {TRAFFIC}, {ROADS}
SELECT link, least(1, sum(vcount * vspeed) / sum(vcount) / max(free_flow_speed)) AS speed_ratio,
    avg((vspeed < 1)::INT) AS standing_share, avg((vcount > 1)::INT) AS crowded_share
FROM traffic JOIN roads USING (link) GROUP BY link
"""

MINUTES_TO_FORECAST = f"""
WITH {_MINUTE_STATS}
SELECT later.link, later.minute_start,
    earlier.mean_speed AS previous_speed, later.mean_speed AS actual_speed
FROM minutes earlier JOIN minutes later
    ON later.link = earlier.link AND later.minute_start = earlier.minute_start + INTERVAL 1 MINUTE
WHERE later.minute_start >= {_TRAIN_CUTOFF}
"""

TRIP_DURATIONS = f"""
WITH {TRACKS}
SELECT name, min(time) AS start_time, first(origin ORDER BY time) AS origin,
    first(destination ORDER BY time) AS destination,
    date_diff('microsecond', min(time), max(time)) / 1e6 AS actual_seconds
FROM tracks GROUP BY name, trip
"""

TRIPS_TO_PREDICT = (
    f"SELECT * FROM ({TRIP_DURATIONS}) WHERE start_time >= {_TRAIN_CUTOFF}"
)

LINK_CHOICES = f"""
WITH {TRACKS}
SELECT name, previous_time AS time, previous_link AS link, tracks.link AS actual_link,
    tracks.time AS completed
FROM tracks WHERE continues AND tracks.link <> previous_link
"""

CHOICES_TO_PREDICT = (
    f"SELECT * EXCLUDE (completed) FROM ({LINK_CHOICES}) WHERE time >= {_TRAIN_CUTOFF}"
)

STOPS_TO_PREDICT = f"""
WITH {FIXES}
SELECT earlier.name, earlier.time, later.speed < 1 AS standing
FROM fixes earlier JOIN fixes later
    ON later.name = earlier.name AND later.time = earlier.time + INTERVAL 10 SECOND
WHERE earlier.time >= {_TRAIN_CUTOFF}
"""

LOCATED_SPEEDS = """
SELECT record_id, time, CASE WHEN isfinite(speed) AND speed >= 0 THEN speed END AS actual_speed
FROM raw_positions
WHERE name IS NOT NULL AND time IS NOT NULL AND link IS NOT NULL
    AND isfinite(position) AND position >= 0
"""

SPEEDS_TO_ESTIMATE = f"""
SELECT record_id, actual_speed FROM ({LOCATED_SPEEDS}) WHERE actual_speed IS NULL OR time >= {_TRAIN_CUTOFF}
"""
