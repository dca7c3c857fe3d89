"""DuckDB SQL equivalents of the plans in ``roadtick.plans.roads``."""

from roadtick.plans.common_sql import FIVE_MINUTE_START, FIXES, ROADS, TRACKS, TRAFFIC

LINK_STATS_ROLLUP = f"""
WITH {TRAFFIC},
grained AS (
    SELECT *, '5min' AS grain, {FIVE_MINUTE_START} AS period_start FROM traffic
    UNION ALL SELECT *, 'hour', date_trunc('hour', time) FROM traffic
    UNION ALL SELECT *, 'day', date_trunc('day', time) FROM traffic
)
SELECT grain, period_start, link, count(*) AS stat_rows, sum(vcount)::BIGINT AS observations,
    max(vcount) AS peak_vcount, sum(vcount * vspeed) / sum(vcount) AS mean_speed
FROM grained GROUP BY grain, period_start, ROLLUP (link)
"""

BUSIEST_LINKS_PER_HOUR = """
WITH hourly AS (
    SELECT date_trunc('hour', time) AS hour_start, link, sum(vcount)::BIGINT AS observations
    FROM stored_link_stats WHERE time IS NOT NULL AND link IS NOT NULL AND vcount > 0 GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY hour_start ORDER BY observations DESC) AS place,
    observations / sum(observations) OVER (PARTITION BY hour_start) AS share
FROM hourly QUALIFY place <= 10
"""

LINK_SPEED_PERCENTILES = """
SELECT link, time::DATE AS event_date, count(*) AS readings,
    quantile_cont(speed::DOUBLE, 0.15) AS p15,
    quantile_cont(speed::DOUBLE, 0.5) AS p50,
    quantile_cont(speed::DOUBLE, 0.85) AS p85,
    avg((speed::DOUBLE > free_flow_speed)::INT) AS above_free_flow
FROM raw_positions LEFT JOIN road_links USING (link)
WHERE time IS NOT NULL AND link IS NOT NULL AND isfinite(speed) AND speed >= 0 GROUP BY ALL
"""

LINK_FLOW_AND_DENSITY = f"""
WITH {TRAFFIC}, {ROADS}
SELECT link, {FIVE_MINUTE_START} AS window_start,
    1000 * 5 * sum(vcount) / (300 * length_m * lanes) AS density,
    3600 * 5 * sum(vcount * vspeed) / (300 * length_m * lanes) AS flow,
    sum(vcount * vspeed) / sum(vcount) AS mean_speed,
    sum(5 * vcount * greatest(0, 1 - vspeed / free_flow_speed)) AS lost_seconds
FROM traffic JOIN roads USING (link) GROUP BY link, window_start, length_m, lanes
"""

CONGESTION_EPISODES = f"""
WITH {TRAFFIC}, {ROADS},
rated AS (SELECT *, vspeed < free_flow_speed / 2 AS slow FROM traffic JOIN roads USING (link)),
marked AS (
    SELECT *, lag(slow) OVER w AND time <= lag(time) OVER w + INTERVAL 10 SECOND AS continues
    FROM rated WINDOW w AS (PARTITION BY link ORDER BY time)
),
numbered AS (
    SELECT *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY link ORDER BY time) AS episode
    FROM marked WHERE slow
)
SELECT link, min(time) AS start_time, max(time) AS end_time, count(*) AS instants,
    max(vcount) AS peak_vcount, sum(vcount * vspeed) / sum(vcount) AS mean_speed
FROM numbered GROUP BY link, episode HAVING end_time >= start_time + INTERVAL 30 SECOND
"""

SIGNAL_QUEUE_LENGTHS = f"""
WITH {FIXES},
queues AS (
    SELECT link, time, count(*) FILTER (speed < 1) AS queued,
        max(if(speed < 1, greatest(length_m - position::DOUBLE, 0), 0)) AS reach
    FROM fixes JOIN road_links USING (link) WHERE signal_group IS NOT NULL GROUP BY ALL
)
SELECT link, {FIVE_MINUTE_START} AS window_start, count(*) AS instants,
    max(queued) AS max_queued, avg(queued) AS mean_queued, max(reach) AS max_reach
FROM queues GROUP BY ALL
"""

JUNCTION_DELAY = f"""
WITH {FIXES},
phases AS (
    SELECT to_node AS node, signal_group, date_trunc('hour', time) AS hour_start,
        count(DISTINCT name) AS vehicles, 5 * count(*) FILTER (speed < 1) AS standing_seconds
    FROM fixes JOIN road_links USING (link) WHERE signal_group IS NOT NULL GROUP BY ALL
)
SELECT phases.*, standing_seconds / vehicles AS delay_per_vehicle,
    CASE WHEN signal_group >= 0 AND list_sum(green_seconds) > 0
        THEN green_seconds[signal_group + 1] / list_sum(green_seconds) END AS green_share
FROM phases LEFT JOIN road_nodes USING (node)
"""

TIME_SPACE_SPEEDS = f"""
WITH {FIXES}
SELECT link, floor(position::DOUBLE / 50) * 50 AS stretch_start,
    date_trunc('minute', time) AS minute_start, count(*) AS fixes, count(DISTINCT name) AS vehicles,
    avg(speed) AS mean_speed, avg((speed < 1)::INT) AS standing_share
FROM fixes GROUP BY ALL
"""

TRAFFIC_MAP_FRAMES = f"""
WITH {FIXES},
points AS (SELECT * FROM road_nodes WHERE isfinite(x) AND isfinite(y)),
placed AS (
    SELECT *, least(1, position::DOUBLE / length_m) AS fraction
    FROM fixes JOIN road_links USING (link) WHERE isfinite(length_m) AND length_m > 0
)
SELECT date_trunc('minute', time) AS minute_start,
    floor(round(a.x + fraction * (b.x - a.x), 3) / 250)::BIGINT AS cell_x,
    floor(round(a.y + fraction * (b.y - a.y), 3) / 250)::BIGINT AS cell_y,
    count(*) AS fixes, count(DISTINCT name) AS vehicles, avg(speed) AS mean_speed
FROM placed JOIN points a ON a.node = from_node JOIN points b ON b.node = to_node GROUP BY ALL
"""

RETIME_SIGNALS = f"""
WITH {TRACKS},
loads AS (
    SELECT a.to_node AS node, a.signal_group AS phase,
        count(*) / CASE WHEN a.lanes >= 1 THEN a.lanes ELSE 1 END AS load
    FROM tracks JOIN road_links a ON a.link = previous_link
        JOIN road_links b ON b.link = tracks.link AND b.from_node = a.to_node
    WHERE a.link <> b.link AND time <= previous_time + INTERVAL 10 SECOND
    GROUP BY a.link, a.to_node, a.signal_group, a.lanes
),
plans AS (
    SELECT node, (generate_subscripts(green_seconds, 1) - 1)::INTEGER AS phase,
        unnest(green_seconds) AS planned_green
    FROM road_nodes WHERE len(list_filter(green_seconds, lambda g: g IS NULL OR g <= 0)) = 0
),
phases AS (
    SELECT node, phase, planned_green, coalesce(max(load), 0) AS critical_load
    FROM plans LEFT JOIN loads USING (node, phase) GROUP BY ALL
)
SELECT *, CASE WHEN sum(critical_load) OVER w = 0 THEN planned_green
    ELSE least(5, planned_green) + sum(greatest(planned_green - 5, 0)) OVER w
        * critical_load / sum(critical_load) OVER w END AS proposed_green
FROM phases WINDOW w AS (PARTITION BY node)
"""

BEFORE_AFTER_SPEED_STUDY = f"""
WITH {FIXES},
vehicles AS (
    SELECT link, time >= TIMESTAMP '2024-06-05' AS is_after, name, avg(speed) AS speed FROM fixes
    WHERE time BETWEEN TIMESTAMP '2024-06-03' AND TIMESTAMP '2024-06-04 23:59:59'
        OR time BETWEEN TIMESTAMP '2024-06-05' AND TIMESTAMP '2024-06-07 23:59:59'
    GROUP BY ALL
),
periods AS (
    SELECT link, is_after, count(*) AS n, avg(speed) AS mean, var_samp(speed) / count(*) AS error
    FROM vehicles GROUP BY ALL
)
SELECT link, coalesce(b.n, 0) AS vehicles_before, coalesce(a.n, 0) AS vehicles_after,
    b.mean AS speed_before, a.mean AS speed_after, sqrt(b.error + a.error) AS standard_error,
    CASE WHEN vehicles_before < 10 OR vehicles_after < 10 THEN 'too_few'
        WHEN abs(a.mean - b.mean) <= 3 * standard_error + 0.000001 THEN 'unclear'
        WHEN a.mean < b.mean THEN 'slower' ELSE 'faster' END AS verdict
FROM (FROM periods WHERE NOT is_after) b FULL JOIN (FROM periods WHERE is_after) a USING (link)
"""
