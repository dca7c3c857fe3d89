"""DuckDB SQL equivalents of the plans in ``roadtick.plans.upkeep``."""

from roadtick.plans.common_sql import EVENT_COLUMNS, IN_PERIOD, STATS_COLUMNS
from roadtick.plans.replay_sql import CONFORMED_EVENTS

HISTORY_LINK_STATS = (
    f"SELECT time, link, {STATS_COLUMNS} FROM raw_positions GROUP BY ALL"
)

REBUILD_LINK_STATS = HISTORY_LINK_STATS

SHOW_LINK_STATS = HISTORY_LINK_STATS

APPEND_HISTORY = f"SELECT {EVENT_COLUMNS} FROM raw_positions"

HISTORY_WITH_RUNS = f"{APPEND_HISTORY} UNION ALL ({CONFORMED_EVENTS})"

BACKFILL_HISTORY_FROM_RUNS = HISTORY_WITH_RUNS

UPSERT_LINK_STATS = """
SELECT time, link, vcount, vspeed
FROM (SELECT * FROM stored_link_stats UNION ALL BY NAME SELECT * FROM link_stat_updates)
QUALIFY row_number() OVER (PARTITION BY time, link ORDER BY batch_id DESC NULLS LAST) = 1
"""

REVISED_STATS_IN_PERIOD = f"SELECT * FROM ({UPSERT_LINK_STATS}) WHERE {IN_PERIOD}"

COMPACT_STAT_UPDATES = """
SELECT time, link, batch_id, vcount, vspeed,
    count(DISTINCT batch_id) OVER (PARTITION BY time, link) AS revisions
FROM link_stat_updates
QUALIFY row_number() OVER (PARTITION BY time, link ORDER BY batch_id DESC) = 1
"""

REFRESH_STATS_FOR_LATE_ROWS = f"""
SELECT time, link, {STATS_COLUMNS},
    CASE WHEN bool_or(is_old) THEN count(name) FILTER (is_old) END AS old_vcount,
    avg(speed) FILTER (is_old) AS old_vspeed
FROM (SELECT *, stored_at <= TIMESTAMP '2024-06-06 08:16:00' AS is_old FROM raw_positions)
GROUP BY time, link HAVING NOT bool_and(is_old)
"""

RECONCILE_STATS_WITH_HISTORY = f"""
SELECT coalesce(kept.time, due.time) AS time, coalesce(kept.link, due.link) AS link, CASE
        WHEN kept.vcount IS NULL THEN 'missing'
        WHEN due.vcount IS NULL THEN 'orphan'
        WHEN kept.vcount <> due.vcount THEN 'count'
        WHEN kept.vspeed IS DISTINCT FROM due.vspeed
            AND (abs(kept.vspeed - due.vspeed) <= 0.000001) IS NOT TRUE THEN 'speed' END AS problem,
    kept.vcount AS stored_vcount, kept.vspeed AS stored_vspeed,
    due.vcount AS expected_vcount, due.vspeed AS expected_vspeed
FROM stored_link_stats kept FULL JOIN ({HISTORY_LINK_STATS}) due
    ON kept.time IS NOT DISTINCT FROM due.time AND kept.link IS NOT DISTINCT FROM due.link
WHERE problem IS NOT NULL
"""

DEDUPLICATE_HISTORY = f"""
SELECT min(record_id) AS record_id, {EVENT_COLUMNS}, count(*) AS copies
FROM raw_positions GROUP BY ALL
"""

EXPIRE_OLD_HISTORY = """
SELECT time::DATE AS event_date, count(*) FILTER (NOT expired) AS kept_events,
    count(DISTINCT (time, link)) FILTER (expired) AS archived_keys,
    count(name) FILTER (expired) AS archived_vcount
FROM (SELECT *, (time < TIMESTAMP '2024-06-05') IS TRUE AS expired FROM raw_positions) GROUP BY ALL
"""

HISTORY_QUALITY_REPORT = """
SELECT stored_at::DATE AS stored_date, count(*) AS events,
    count(*) - count(name) AS no_name,
    count(*) - count(time) AS no_time,
    count(*) - count(link) AS no_link,
    count(link) FILTER (link NOT IN (SELECT link FROM road_links)) AS unknown_link,
    count(*) FILTER ((isfinite(position) AND position >= 0) IS NOT TRUE) AS bad_position,
    count(*) FILTER ((isfinite(speed) AND speed >= 0) IS NOT TRUE) AS bad_speed,
    count(*) FILTER (name IS NOT NULL AND time IS NOT NULL AND record_id > first_id) AS repeated
FROM (SELECT *, min(record_id) OVER (PARTITION BY name, time) AS first_id FROM raw_positions)
GROUP BY ALL
"""
