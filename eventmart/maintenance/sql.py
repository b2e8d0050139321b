"""DuckDB reference SQL for this package's queries, used by the tests to compute expected results."""

from eventmart.operators.sql import DIM_USERS, FACT_EVENTS, SEGMENT, USER_ATTRIBUTES
from eventmart.sources.sql import LIST_TABLES, WRITE_STAR

UPSERT_FACT_EVENTS = f"""
    SELECT *, 'kept' AS action FROM fact_events WHERE event_id NOT IN (SELECT event_id FROM staged_events)
    UNION ALL
    SELECT *, CASE WHEN event_id IN (SELECT event_id FROM fact_events) THEN 'replaced' ELSE 'inserted' END
    FROM ({FACT_EVENTS})
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY event_time DESC NULLS LAST, user_id, event_type, content_id) = 1"""

MERGE_USER_DIMENSIONS = f"""
    SELECT 'dim_users' AS table_name, *, false AS is_new FROM dim_users
    UNION ALL BY NAME
    SELECT 'dim_users' AS table_name, *, {SEGMENT} AS user_segment, true AS is_new
    FROM (SELECT user_id, region FROM ({DIM_USERS}) EXCEPT SELECT user_id, region FROM dim_users)
    UNION ALL BY NAME SELECT 'dim_user_platforms' AS table_name, *, false AS is_new FROM dim_user_platforms
    UNION ALL BY NAME
    SELECT 'dim_user_platforms' AS table_name, *, true AS is_new
    FROM ({USER_ATTRIBUTES} EXCEPT SELECT user_id, region, platform FROM dim_user_platforms)"""

APPEND_FACT_DAYS = f"""
    SELECT nullif(date_key, '') AS date_key, count(*) FILTER (NOT is_added) AS rows_before,
           count(*) FILTER (is_added) AS rows_added, count(*) AS rows_after
    FROM (SELECT date_key, false AS is_added FROM fact_events UNION ALL SELECT date_key, true FROM ({FACT_EVENTS}))
    GROUP BY 1"""

UPDATE_REGION_REPORT = """
    WITH earlier AS (SELECT region, count(*) AS activity FROM fact_events JOIN dim_users USING (user_id) GROUP BY ALL),
    rebuilt AS (
        SELECT region, count(*) AS activity
        FROM (SELECT user_id FROM fact_events UNION ALL SELECT user_id FROM staged_events)
        JOIN (SELECT user_id, region FROM dim_users UNION SELECT user_id, metadata.region FROM staged_events)
            USING (user_id)
        GROUP BY ALL)
    SELECT rebuilt.region, coalesce(earlier.activity, 0) AS activity_before, rebuilt.activity AS activity_after
    FROM rebuilt LEFT JOIN earlier ON rebuilt.region IS NOT DISTINCT FROM earlier.region"""

PURGE_AUTOMATED_ACCOUNTS = f"""
    SELECT name AS table_name, count(stored.table_name) AS rows_before, count(purged.user_id) AS rows_deleted,
           count(DISTINCT purged.user_id) AS users_deleted,
           count(stored.table_name) - count(purged.user_id) AS rows_after
    FROM ({LIST_TABLES})
    LEFT JOIN ({WRITE_STAR}) stored ON stored.table_name = name
    LEFT JOIN account_labels purged ON purged.user_id = stored.user_id AND automated = 1
    GROUP BY name"""

REPAIR_DATE_KEYS = (
    "SELECT * REPLACE (strftime(event_time, '%Y%m%d') AS date_key) FROM fact_events"
)

DEDUPLICATE_FACT_EVENTS = """
    SELECT * FROM fact_events
    QUALIFY event_id = '' OR row_number() OVER (
        PARTITION BY event_id ORDER BY event_time DESC NULLS LAST, user_id, event_type, content_id, date_key) = 1"""

ARCHIVE_OLD_EVENTS = """
    SELECT event_time::DATE AS date, event_type,
           CASE WHEN event_time < '2025-12-01' THEN 'archive' ELSE 'live' END AS tier, count(*) AS events
    FROM fact_events GROUP BY ALL"""
