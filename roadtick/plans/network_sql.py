"""DuckDB SQL reference queries for ``roadtick.plans.network``."""

from roadtick.plans.common_sql import ROADS, TRACKS, TRAFFIC, VISITS

# Inputs for results with no single exact answer, due to ties or iterative convergence.
ROAD_TIMES = f"""
WITH {TRAFFIC}, {ROADS},
observed AS (
    SELECT link, greatest(sum(vcount * vspeed) / sum(vcount), 1) AS speed FROM traffic GROUP BY link
)
SELECT link, from_node, to_node, length_m / coalesce(speed, free_flow_speed) AS seconds
FROM roads LEFT JOIN observed USING (link)
"""

LINK_CHANGE_COUNTS = f"""
WITH {TRACKS}
SELECT previous_link, link, count(*) AS changes FROM tracks
WHERE continues AND link <> previous_link GROUP BY ALL
"""

ROUTE_HOLES = f"""
WITH {TRACKS}, {ROADS}
SELECT name, previous_time, time, previous_link, b.link, a.to_node, b.from_node
FROM tracks JOIN roads a ON a.link = previous_link JOIN roads b ON b.link = tracks.link
WHERE time <= previous_time + INTERVAL 120 SECOND AND a.link <> b.link AND a.to_node <> b.from_node
"""

ROAD_LENGTHS = f"WITH {ROADS} SELECT link, from_node, to_node, length_m FROM roads"

TRIP_DETOURS = f"""
WITH RECURSIVE {TRACKS}, {VISITS}, {ROADS},
legs AS (
    SELECT *, from_node = lag(to_node, 1, from_node) OVER (PARTITION BY name, trip ORDER BY visit)
        AS follows_on
    FROM visits LEFT JOIN roads USING (link)
),
driven AS MATERIALIZED (
    SELECT name, min(entered) AS start_time, arg_min(from_node, visit) AS from_node,
        arg_max(to_node, visit) AS to_node, sum(length_m) AS driven_m
    FROM legs GROUP BY name, trip HAVING bool_and(follows_on IS TRUE)
),
reached(source, node, metres, reach) USING KEY (source, node) AS (
    SELECT from_node, from_node, 0::DOUBLE, max(driven_m) + 1 FROM driven GROUP BY from_node
    UNION ALL
    SELECT front.source, to_node, min(front.metres + length_m), max(front.reach)
    FROM reached front JOIN roads ON from_node = front.node
        LEFT JOIN recurring.reached known ON known.source = front.source AND known.node = to_node
    WHERE front.metres + length_m < coalesce(known.metres, front.reach)
    GROUP BY front.source, to_node
)
SELECT driven.*, least(metres, driven_m) AS shortest_m
FROM driven JOIN reached ON source = from_node AND node = to_node
"""

CONGESTION_CLUSTERS = f"""
WITH RECURSIVE {TRAFFIC}, {ROADS},
slow AS (
    SELECT link, date_trunc('minute', time) AS minute_start, from_node, to_node
    FROM traffic JOIN roads USING (link) GROUP BY ALL
    HAVING sum(vcount * vspeed) / sum(vcount) < max(free_flow_speed) / 2
),
cells AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY minute_start, link) AS id FROM slow),
leading_into AS (
    SELECT a.id AS one, b.id AS other FROM cells a JOIN cells b
        ON a.link = b.link AND a.minute_start + INTERVAL 1 MINUTE = b.minute_start
    UNION SELECT a.id, b.id FROM cells a JOIN cells b
        ON a.to_node = b.from_node AND a.minute_start = b.minute_start
),
touching AS MATERIALIZED (FROM leading_into UNION SELECT other, one FROM leading_into),
connected(id, peer) AS (
    SELECT id, id FROM cells UNION SELECT id, other FROM connected JOIN touching ON peer = one
)
SELECT cell.link, cell.minute_start, min(mate.minute_start) AS jam_start,
    arg_min(mate.link, mate.id) AS jam_link, count(*) AS jam_cells,
    count(DISTINCT mate.link) AS jam_links
FROM cells cell JOIN connected USING (id) JOIN cells mate ON mate.id = peer GROUP BY ALL
"""

NETWORK_STRONG_COMPONENTS = """
WITH RECURSIVE nodes AS (SELECT DISTINCT unnest([from_node, to_node]) AS node FROM road_links),
reaches(node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT node, to_node FROM reaches JOIN road_links ON from_node = other
)
SELECT node, min(other) AS component, count(*) AS nodes
FROM (FROM reaches INTERSECT SELECT other, node FROM reaches) GROUP BY node
"""
