"""DuckDB SQL reference queries for ``roadtick.plans.ingest``."""

from roadtick.plans.common_sql import (
    CONFORMED,
    DECODED,
    EVENT_COLUMNS,
    IN_PERIOD,
    STATS_COLUMNS,
    answers,
    replayed,
)
from roadtick.plans.periods_sql import ANSWER_PERIOD_REQUESTS
from roadtick.plans.replay_sql import EXPORT_TRAJECTORIES_CSV

MESSAGE_LOG = """
SELECT * EXCLUDE (value), octet_length(value) AS payload_bytes FROM position_messages
"""

FLAT_EVENTS = (
    f"WITH {DECODED} SELECT topic_partition, topic_offset, {EVENT_COLUMNS} FROM sent"
)

CONSUME_POSITION_TOPIC = FLAT_EVENTS

CONSUME_WITH_RESTART = FLAT_EVENTS

MESSAGE_TIMES = f"""
WITH {DECODED}
SELECT topic_partition, topic_offset, sent.time AS sent_time, decoded.time
FROM sent JOIN decoded USING (topic_partition, topic_offset)
"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {DECODED}
SELECT topic_partition, topic_offset, CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN NOT list_has_all(json_keys(doc), string_split('{EVENT_COLUMNS}', ', '))
            THEN 'missing_field'
        WHEN (name IS NULL AND json_type(doc, '$.name') <> 'NULL')
            OR (position IS NULL AND json_type(doc, '$.position') <> 'NULL')
            OR (spacing IS NULL AND json_type(doc, '$.spacing') <> 'NULL')
            OR (speed IS NULL AND json_type(doc, '$.speed') <> 'NULL') THEN 'wrong_type'
        WHEN time IS NULL THEN 'bad_time' END AS reason,
    octet_length(value) AS payload_bytes
FROM decoded WHERE reason IS NOT NULL
"""

TOPIC_DELIVERY_DELAY = f"""
WITH {DECODED},
arrivals AS (
    SELECT *, date_diff('microsecond', time, broker_time) / 1e6 AS delay,
        max(time) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS newest
    FROM decoded
)
SELECT topic_partition, date_trunc('hour', broker_time) AS hour_start, count(*) AS messages,
    count(*) - count(time) AS untimed, avg(delay) AS mean_delay, max(delay) AS max_delay,
    count(*) FILTER (time < newest) AS out_of_order
FROM arrivals GROUP BY ALL
"""

INGEST_POSITIONS_AND_STATS = f"""
WITH {DECODED} SELECT time, link, {STATS_COLUMNS}, count(*) AS raw_rows FROM decoded GROUP BY ALL
"""

INGEST_RESUME_AFTER_STOP = f"""
WITH {DECODED}
SELECT {EVENT_COLUMNS}, count(name) OVER w AS vcount, avg(speed) OVER w AS vspeed
FROM decoded WINDOW w AS (PARTITION BY time, link)
"""

TRAJECTORIES_TO_ANSWERS = f"""
WITH exported AS ({EXPORT_TRAJECTORIES_CSV}), {replayed("exported")}, {CONFORMED},
asked AS (SELECT * FROM conformed WHERE {IN_PERIOD}),
{answers("asked", "'whole period'")}
SELECT question, link, metric FROM answers
"""

ANSWER_REQUESTS_FROM_INGEST = f"""
WITH {DECODED},
raw_positions AS (SELECT {EVENT_COLUMNS} FROM decoded),
stored_link_stats AS (SELECT time, link, {STATS_COLUMNS} FROM decoded GROUP BY ALL)
SELECT * FROM ({ANSWER_PERIOD_REQUESTS})
"""

INGEST_WITH_STORE_UPKEEP = f"""
SELECT date_trunc('hour', time) AS hour_start, link, sum(raw_rows)::BIGINT AS events,
    count(*) AS stat_rows, sum(vcount)::BIGINT AS observations,
    max(vspeed) FILTER (NOT isnan(vspeed)) AS max_vspeed
FROM ({INGEST_POSITIONS_AND_STATS}) GROUP BY ALL
"""
