"""DuckDB SQL reference queries for ``roadtick.plans.periods``."""

from roadtick.plans.common_sql import (
    FIVE_MINUTE_START,
    FIXES,
    IN_PERIOD,
    POSITION_SPAN,
    answers,
)

STATS_IN_PERIOD = f"SELECT * FROM stored_link_stats WHERE {IN_PERIOD}"

POSITIONS_IN_PERIOD = (
    f"SELECT * EXCLUDE (stored_at) FROM raw_positions WHERE {IN_PERIOD}"
)

MIN_VCOUNT = (
    f"SELECT min(vcount) AS vcount FROM ({STATS_IN_PERIOD}) HAVING count(*) > 0"
)

MAX_VSPEED = f"""
SELECT max(vspeed) AS vspeed FROM ({STATS_IN_PERIOD}) WHERE NOT isnan(vspeed) HAVING count(*) > 0
"""

FEWEST_VEHICLE_LINKS = f"""
SELECT DISTINCT link, vcount FROM ({STATS_IN_PERIOD}) WHERE vcount = ({MIN_VCOUNT})
"""

FASTEST_LINKS = f"""
SELECT DISTINCT link, vspeed FROM ({STATS_IN_PERIOD}) WHERE vspeed = ({MAX_VSPEED})
"""

LINK_RECORDS = f"""
SELECT link, min(vcount) AS vcount, max(vspeed) FILTER (NOT isnan(vspeed)) AS vspeed
FROM ({STATS_IN_PERIOD}) GROUP BY link
"""

LINK_EXTENTS = f"""
SELECT link,
    min(position::DOUBLE) FILTER (NOT isnan(position)) AS min_position,
    max(position::DOUBLE) FILTER (NOT isnan(position)) AS max_position
FROM ({POSITIONS_IN_PERIOD}) GROUP BY link
"""

LINK_DISTANCES = f"SELECT link, {POSITION_SPAN} AS distance FROM ({POSITIONS_IN_PERIOD}) GROUP BY link"

MAX_DISTANCE = f"""
SELECT max(distance) AS distance FROM ({LINK_DISTANCES}) HAVING count(distance) > 0
"""

LONGEST_ROUTES = f"SELECT * FROM ({LINK_DISTANCES}) WHERE distance = ({MAX_DISTANCE})"

LINKS_BY_DISTANCE = f"""
SELECT *, row_number() OVER (ORDER BY distance DESC NULLS LAST, link NULLS LAST) AS place
FROM (
    SELECT *, nullif(max_position - min_position, 'NaN'::DOUBLE) AS distance FROM ({LINK_EXTENTS})
)
"""

EMPTY_LINKS_IN_PERIOD = f"""
SELECT link,
    max(time) FILTER (time < TIMESTAMP '2024-06-04 08:15:30') AS last_before,
    min(time) FILTER (time > TIMESTAMP '2024-06-05 08:16:00') AS first_after
FROM road_links LEFT JOIN (SELECT * FROM stored_link_stats WHERE vcount > 0) USING (link)
GROUP BY link HAVING count(*) FILTER ({IN_PERIOD}) = 0
"""


def _parse_bound_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?:\d\d?')
        THEN try_strptime({column}, '%-d/%-m/%Y %-H:%-M:%-S') END"""


_PARSED_REQUESTS = f"""parsed AS (
    SELECT request_id, choice,
        {_parse_bound_sql("start_text")} AS start_time, {_parse_bound_sql("end_text")} AS end_time
    FROM period_requests
)"""

_REQUESTED_ROWS = f"""{_PARSED_REQUESTS},
requested_stats AS (
    SELECT * FROM parsed JOIN stored_link_stats ON time BETWEEN start_time AND end_time
),
requested_spans AS (
    SELECT request_id, choice, link, count(*) AS events, {POSITION_SPAN} AS distance
    FROM parsed JOIN raw_positions ON time BETWEEN start_time AND end_time GROUP BY ALL
)"""

REQUEST_BOUNDS = f"WITH {_PARSED_REQUESTS} SELECT * EXCLUDE (choice) FROM parsed"

ANSWER_PERIOD_REQUESTS = f"""
WITH {_REQUESTED_ROWS},
candidates AS (
    SELECT request_id, choice, link, vcount::DOUBLE AS metric
    FROM requested_stats WHERE choice = '1'
    UNION SELECT request_id, choice, link, vspeed FROM requested_stats WHERE choice = '2'
    UNION SELECT request_id, choice, link, distance FROM requested_spans WHERE choice = '3'
),
winners AS (
    SELECT request_id, link, metric FROM candidates WHERE NOT isnan(metric)
    QUALIFY rank() OVER (PARTITION BY request_id ORDER BY if(choice = '1', metric, -metric)) = 1
)
SELECT request_id, CASE
        WHEN start_time IS NULL OR end_time IS NULL THEN 'bad_period'
        WHEN choice IS NULL OR choice NOT IN ('1', '2', '3') THEN 'bad_choice'
        WHEN metric IS NULL THEN 'no_data'
        ELSE 'answered' END AS status,
    link, metric
FROM parsed LEFT JOIN winners USING (request_id)
"""

PERIOD_EXTREMES = f"""
WITH {_REQUESTED_ROWS},
of_stats AS (
    SELECT request_id, count(*) AS stat_rows, min(vcount) AS min_vcount,
        max(vspeed) FILTER (NOT isnan(vspeed)) AS max_vspeed
    FROM requested_stats GROUP BY ALL
),
of_events AS (
    SELECT request_id, sum(events)::BIGINT AS event_rows, max(distance) AS max_distance
    FROM requested_spans GROUP BY ALL
)
SELECT request_id, start_time, end_time, coalesce(stat_rows, 0) AS stat_rows,
    coalesce(event_rows, 0) AS event_rows, min_vcount, max_vspeed, max_distance
FROM parsed LEFT JOIN of_stats USING (request_id) LEFT JOIN of_events USING (request_id)
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
"""

VEHICLE_POSITIONS_AS_OF = f"""
WITH {_PARSED_REQUESTS}, {FIXES}
SELECT request_id, name, end_time AS as_of, time, link, position, speed
FROM parsed JOIN fixes ON time BETWEEN end_time - INTERVAL 60 SECOND AND end_time
QUALIFY row_number() OVER (PARTITION BY request_id, name ORDER BY time DESC) = 1
"""

WINDOWED_PERIOD_ANSWERS = f"""
WITH {answers("raw_positions", FIVE_MINUTE_START)}
SELECT start AS window_start, question, link, metric FROM answers
"""
