"""DuckDB SQL equivalents of this package's streaming queries, used as reference results in tests."""

from eventmart.analytics.sql import IS_REACTION
from eventmart.operators.sql import PARSED_TIME, STAGED_EVENTS
from eventmart.plans.sql import INGEST_AND_STAGE

STREAM_FILES_TO_STAR = f"""
    SELECT event_id, user_id, event_type, content_id,
           "timestamp" AS event_time, strftime("timestamp", '%Y%m%d') AS date_key
    FROM ({INGEST_AND_STAGE})"""

STREAM_DEDUPLICATE = """
    SELECT * EXCLUDE (metadata) FROM raw_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY batch_time, user_id NULLS FIRST, event_type NULLS FIRST, content_id NULLS FIRST,
                 "timestamp" NULLS FIRST) = 1"""

STREAM_HOURLY_COUNTS = f"""
    SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS events
    FROM (SELECT *, {PARSED_TIME} AS event_time FROM raw_events WHERE event_id IS NOT NULL)
    WHERE event_time BETWEEN batch_time - INTERVAL 30 DAY AND batch_time GROUP BY ALL"""

STREAM_LIVE_KPIS = f"""
    WITH staged AS ({STAGED_EVENTS})
    SELECT (SELECT count(*) FROM staged) AS total_events,
           coalesce((SELECT upper(event_type) FROM staged
                     GROUP BY event_type ORDER BY count(*) DESC, event_type LIMIT 1), 'N/A') AS top_event,
           (SELECT count(*) FROM (SELECT DISTINCT region FROM staged WHERE user_id IS NOT NULL)) AS active_regions,
           coalesce((SELECT upper(seen.device)
                     FROM staged JOIN (SELECT DISTINCT user_id, device FROM staged) seen USING (user_id)
                     GROUP BY seen.device ORDER BY count(*) DESC, seen.device LIMIT 1), 'N/A') AS top_platform"""

STREAM_REGION_ACTIVITY = """
    SELECT "timestamp"::DATE AS date, region, dim_users.user_id IS NOT NULL AS known_user, count(*) AS activity
    FROM staged_events LEFT JOIN dim_users ON dim_users.user_id = staged_events.user_id GROUP BY ALL"""

STREAM_TRENDING_CONTENT = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, "timestamp") - to_hours(earlier) AS period_start, content_id,
           count(*) AS reactions
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM staged_events)
    WHERE {IS_REACTION} AND "timestamp" IS NOT NULL AND content_id <> ''
    GROUP BY ALL HAVING count(*) >= 10"""

STREAM_POST_REACTIONS = f"""
    WITH events AS (SELECT * FROM staged_events WHERE user_id <> '' AND content_id <> '')
    SELECT DISTINCT content_id, post.user_id AS author, post."timestamp" AS posted_at, reaction.event_id,
           reaction.user_id, reaction.event_type, reaction."timestamp" AS reacted_at
    FROM events post JOIN events reaction USING (content_id)
    WHERE post.event_type = 'post' AND reaction.{IS_REACTION} AND reaction.user_id <> post.user_id
      AND reaction."timestamp" BETWEEN post."timestamp" AND post."timestamp" + INTERVAL 24 HOUR"""

STREAM_SESSIONS = """
    WITH gaps AS (
        SELECT user_id, "timestamp" AS seen_at,
               "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS gap
        FROM staged_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY seen_at) AS session_no
        FROM gaps)
    SELECT user_id, min(seen_at) AS started, max(seen_at) AS ended, count(*) AS events
    FROM numbered GROUP BY user_id, session_no"""

STREAM_USER_STATE = f"""
    SELECT user_id, count(*) AS events, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
           first(region ORDER BY "timestamp" DESC, region, device) FILTER ("timestamp" IS NOT NULL) AS region,
           first(device ORDER BY "timestamp" DESC, region, device) FILTER ("timestamp" IS NOT NULL) AS platform
    FROM ({STAGED_EVENTS}) WHERE user_id IS NOT NULL GROUP BY user_id"""
