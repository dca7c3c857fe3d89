"""DuckDB SQL equivalents of the plans in ``roadtick.plans.replay``."""

from roadtick.plans.common_sql import (
    CONFORMED,
    EVENT_COLUMNS,
    NOT_WAITING,
    ON_TICK,
    TICK_TIME,
    replayed,
)

_WIRE_TIME = "strftime(time, '%d/%m/%Y %H:%M:%S') AS time"

_LOADED = r"""files AS (
    SELECT run_id, line_no, line_text,
        line_no = min(line_no) OVER (PARTITION BY run_id) AS is_header,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM trajectory_csv_lines
),
quoted_cells AS (
    SELECT * EXCLUDE (fields), len(fields) AS width,
        unnest(fields) AS quoted, generate_subscripts(fields, 1) AS place
    FROM files
),
cells AS (
    SELECT *, nullif(if(quoted LIKE '"%"', replace(quoted[2:-2], '""', '"'), quoted), '') AS text
    FROM quoted_cells
),
titled AS (
    SELECT cell.run_id, cell.line_no, cell.width, cell.text, title.text AS title,
        CASE WHEN regexp_full_match(cell.text, '[+-]?\d+')
            THEN TRY_CAST(cell.text AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(cell.text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
            THEN TRY_CAST(cell.text AS DOUBLE) END AS number
    FROM cells cell LEFT JOIN cells title
        ON title.is_header AND title.run_id = cell.run_id AND title.place = cell.place
    WHERE NOT cell.is_header AND cell.line_text <> ''
),
loaded AS (
    SELECT run_id, line_no,
        max(whole) FILTER (title = 'name') AS name,
        max(text) FILTER (title = 'orig') AS orig,
        max(text) FILTER (title = 'dest') AS dest,
        max(number) FILTER (title = 't') AS t,
        max(text) FILTER (title = 'link') AS link,
        max(number) FILTER (title = 'x') AS x,
        max(number) FILTER (title = 's') AS s,
        max(number) FILTER (title = 'v') AS v,
        max(width) <> max(header_width) OR 0 < count(text) FILTER (
            (title = 'name' AND whole IS NULL) OR (title IN ('t', 'x', 's', 'v') AND number IS NULL)
        ) AS damaged
    FROM titled JOIN (SELECT run_id, len(fields) AS header_width FROM files WHERE is_header)
        USING (run_id)
    GROUP BY run_id, line_no
)"""

EXPORT_TRAJECTORIES_CSV = """
SELECT * REPLACE (nullif(orig, '') AS orig, nullif(dest, '') AS dest, nullif(link, '') AS link)
FROM trajectories
"""

EXPORTED_OBSERVATIONS = (
    f"SELECT * EXCLUDE (run_id, dn) FROM ({EXPORT_TRAJECTORIES_CSV})"
)

LOAD_TRAJECTORY_CSV = f"WITH {_LOADED} SELECT * FROM loaded"

ON_TICK_OBSERVATIONS = f"SELECT * FROM trajectories WHERE {ON_TICK}"

ENTERED_OBSERVATIONS = f"SELECT * FROM trajectories WHERE {NOT_WAITING}"

OBSERVATION_TIMES = f"""
SELECT run_id, name, t, {TICK_TIME} AS time
FROM trajectories JOIN replay_runs USING (run_id) WHERE {ON_TICK}
"""

REPLAYED_EVENTS = f"WITH {replayed('trajectories')} SELECT * FROM replayed"

CONFORMED_EVENTS = (
    f"WITH {replayed('trajectories')}, {CONFORMED} SELECT * FROM conformed"
)

WIRE_TIMES = f"SELECT record_id, {_WIRE_TIME} FROM raw_positions"

REPLAY_CSV_TO_TOPIC = f"""
WITH {_LOADED}, {replayed("loaded")} SELECT * REPLACE ({_WIRE_TIME}) FROM replayed
"""

REPLAY_TRAJECTORIES = f"SELECT * REPLACE ({_WIRE_TIME}) FROM ({REPLAYED_EVENTS})"

REPUBLISH_HISTORY = f"""
SELECT * REPLACE ({_WIRE_TIME}), 8 AS field_count FROM (SELECT {EVENT_COLUMNS} FROM raw_positions)
"""

REPLAY_DROP_AUDIT = f"""
WITH classed AS (
    SELECT run_id, CASE
        WHEN t IS NULL OR isnan(t) THEN 'no_time'
        WHEN t < 0 OR t >= 3600 THEN 'outside_horizon'
        WHEN NOT {ON_TICK} THEN 'off_tick'
        WHEN {NOT_WAITING} THEN 'sendable'
        ELSE 'waiting' END AS fate
    FROM trajectories
)
SELECT run_id, count(started_at) > 0 AS replayed, count(fate) AS total_rows,
    count(*) FILTER (fate = 'no_time') AS no_time,
    count(*) FILTER (fate = 'outside_horizon') AS outside_horizon,
    count(*) FILTER (fate = 'off_tick') AS off_tick,
    count(*) FILTER (fate = 'waiting') AS waiting,
    count(*) FILTER (fate = 'sendable') AS sendable
FROM classed FULL JOIN replay_runs USING (run_id) GROUP BY run_id
"""

OBSERVED_DEMAND = """
WITH departures AS (
    SELECT run_id, orig, dest, name, floor(min(t) / 30) * 30 AS interval_start,
        max(CASE WHEN dn >= 1 THEN dn ELSE 1 END) AS size
    FROM trajectories
    WHERE name IS NOT NULL AND orig IS NOT NULL AND dest IS NOT NULL AND isfinite(t) AND t >= 0
    GROUP BY ALL
)
SELECT run_id, orig, dest, interval_start,
    count(*) AS platoons, sum(size)::BIGINT AS vehicles, sum(size) / 30 AS rate
FROM departures GROUP BY ALL
"""

ORIGIN_WAITING_TIMES = """
WITH observed AS (
    SELECT *, min(t) FILTER (link = 'waiting at origin node')
        OVER (PARTITION BY run_id, orig, name) AS since
    FROM trajectories WHERE name IS NOT NULL AND orig IS NOT NULL AND isfinite(t) AND t >= 0
),
vehicles AS (
    SELECT run_id, orig, since, min(t) FILTER (t > since AND isfinite(x) AND x >= 0) - since AS wait
    FROM observed GROUP BY run_id, orig, name, since
)
SELECT run_id, orig, count(*) AS vehicles, count(since) AS waited,
    count(since) FILTER (wait IS NULL) AS stranded, avg(wait) AS mean_wait, max(wait) AS max_wait
FROM vehicles GROUP BY ALL
"""

RESAMPLE_TRAJECTORIES = """
WITH kept AS (
    SELECT * FROM trajectories
    WHERE name IS NOT NULL AND link IS NOT NULL AND isfinite(t) AND t >= 0
        AND isfinite(x) AND x >= 0 AND isfinite(v) AND v >= 0
    QUALIFY row_number() OVER (PARTITION BY run_id, name, t ORDER BY link, x, v) = 1
),
gaps AS (
    SELECT *, lead(t) OVER w AS t2, lead(x) OVER w AS x2, lead(v) OVER w AS v2
    FROM kept WINDOW w AS (PARTITION BY run_id, name ORDER BY t)
    QUALIFY lead(link) OVER w = link AND t2 - t <= 30
),
ticks AS (SELECT range::INT AS tick FROM range(0, 3600, 5))
SELECT run_id, name, tick, link, x, v, true AS observed FROM kept JOIN ticks ON t = tick
UNION ALL
SELECT run_id, name, tick, link,
    x + (x2 - x) * (tick - t) / (t2 - t), v + (v2 - v) * (tick - t) / (t2 - t), false
FROM gaps JOIN ticks ON t < tick AND tick < t2
"""
