"""DuckDB SQL equivalents of the plans in ``roadtick.plans.vehicles``."""

from roadtick.plans.common_sql import FIXES, IN_PERIOD, TRACKS, TRIPS, VISITS

VEHICLE_TRIPS = f"""
WITH {TRACKS}, {VISITS}, {TRIPS},
driven AS (SELECT name, trip, count(*) AS visits, sum(span) AS distance FROM visits GROUP BY ALL)
SELECT name, start_time, end_time, origin, destination, fixes, visits, distance, mean_speed, stops
FROM trips JOIN driven USING (name, trip)
"""

ORIGIN_DESTINATION_MATRIX = f"""
WITH {TRACKS}, {TRIPS}
SELECT origin, destination, date_trunc('hour', start_time) AS hour_start, count(*) AS trips,
    count(DISTINCT name) AS vehicles, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM trips GROUP BY ALL
"""

POPULAR_ROUTES = f"""
WITH {TRACKS}, {VISITS}, {TRIPS},
routes AS (
    SELECT name, trip, string_agg(link, '>' ORDER BY visit) AS route FROM visits GROUP BY name, trip
)
SELECT origin, destination,
    row_number() OVER (PARTITION BY origin, destination ORDER BY count(*) DESC, route) AS place,
    route, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY origin, destination) AS share
FROM trips JOIN routes USING (name, trip) WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination, route QUALIFY place <= 3
"""

LINK_TRAVEL_TIMES = f"""
WITH {TRACKS}, {VISITS},
traversals AS (
    SELECT link, entered, date_diff('microsecond', entered, lead(entered) OVER w) / 1e6 AS seconds
    FROM visits WINDOW w AS (PARTITION BY name, trip ORDER BY visit)
    QUALIFY lag(visit) OVER w IS NOT NULL AND seconds IS NOT NULL
)
SELECT link, date_trunc('hour', entered) AS hour_start, count(*) AS traversals,
    avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds
FROM traversals GROUP BY ALL
"""

TURNING_MOVEMENTS = f"""
WITH {TRACKS},
turns AS (
    SELECT a.link AS from_link, b.link AS to_link, date_trunc('hour', time) AS hour_start,
        a.to_node AS node, count(*) AS turns
    FROM tracks
        JOIN road_links a ON a.link = previous_link
        JOIN road_links b ON b.link = tracks.link
    WHERE continues AND a.link <> b.link AND a.to_node = b.from_node GROUP BY ALL
)
SELECT *, turns / sum(turns) OVER (PARTITION BY from_link, hour_start) AS share FROM turns
"""

IMPLAUSIBLE_MOVES = f"""
WITH {TRACKS}
SELECT name, time, tracks.link, previous_time, previous_link, CASE
        WHEN tracks.link <> previous_link THEN if(a.to_node <> b.from_node, 'disconnected', NULL)
        WHEN position < previous_position THEN 'backwards'
        WHEN position::DOUBLE - previous_position::DOUBLE
            > 50 * (date_diff('microsecond', previous_time, time) / 1e6) THEN 'too_fast'
    END AS fault
FROM tracks
    LEFT JOIN road_links a ON a.link = previous_link
    LEFT JOIN road_links b ON b.link = tracks.link
WHERE continues AND fault IS NOT NULL
"""

FARTHEST_DRIVEN_VEHICLES = f"""
WITH {TRACKS},
driven AS (
    SELECT name, count(*) AS moves, sum(CASE
        WHEN tracks.link = previous_link THEN greatest(position::DOUBLE - previous_position, 0)
        ELSE position::DOUBLE + greatest(coalesce(length_m - previous_position, 0), 0) END
    ) AS distance
    FROM tracks LEFT JOIN road_links ON road_links.link = previous_link
    WHERE continues AND {IN_PERIOD} AND previous_{IN_PERIOD} GROUP BY name
)
SELECT name, distance, moves, row_number() OVER (ORDER BY distance DESC, name) AS place
FROM driven QUALIFY place <= 100
"""

CLOSING_CONFLICTS = f"""
WITH {FIXES},
following AS (
    SELECT name, time, link, lead(name) OVER w AS leader,
        lead(position::DOUBLE) OVER w - position AS gap,
        speed - lead(speed::DOUBLE) OVER w AS closing_speed
    FROM fixes WINDOW w AS (PARTITION BY time, link ORDER BY position, name)
)
SELECT *, gap / closing_speed AS seconds_to_reach FROM following
WHERE gap > 0 AND closing_speed > 0 AND seconds_to_reach < 3
"""
