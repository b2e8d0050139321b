"""DuckDB reference SQL that the tests use to verify this package's queries."""

from eventmart.operators.sql import (
    IS_VALID_EVENT,
    COMPLETE_DIMENSIONS,
    DIM_USERS,
    FACT_EVENTS,
    LANDED_EVENTS,
    JSON_OBJECTS,
    PARSED_TIME,
)
from eventmart.quality.sql import STAR_INTEGRITY_CHECK

INGEST_AND_STAGE = f"""
    SELECT * EXCLUDE (file_name, event) REPLACE ({PARSED_TIME} AS "timestamp")
    FROM (SELECT * FROM ({LANDED_EVENTS}) WHERE {IS_VALID_EVENT})"""

VALIDATE_RAW_EVENTS = f"""
    SELECT event_id, batch_time, "timestamp" AS time_text,
           CASE WHEN event_id IS NOT NULL THEN {PARSED_TIME} END AS event_time,
           CASE WHEN event_id IS NULL THEN 'null_id' WHEN {IS_VALID_EVENT} THEN 'staged' ELSE 'bad_time' END AS outcome
    FROM raw_events"""

INCREMENTAL_INGEST = f"""
    SELECT file_name, CASE WHEN file_name < 'events_20260516' THEN 1 ELSE 2 END AS run,
           CASE WHEN {JSON_OBJECTS} IS NULL THEN 'rejected' ELSE 'loaded' END AS status, coalesce(staged, 0) AS staged
    FROM raw_batches
    LEFT JOIN (SELECT file_name, count(*) AS staged FROM ({LANDED_EVENTS}) WHERE {IS_VALID_EVENT} GROUP BY ALL)
        USING (file_name)
    WHERE ends_with(file_name, '.json')"""

BUILD_STAR_SCHEMA = f"""
    SELECT 'fact_events' AS table_name, * FROM ({FACT_EVENTS})
    UNION ALL BY NAME SELECT 'dim_users' AS table_name, * FROM ({DIM_USERS})
    UNION ALL BY NAME
    SELECT DISTINCT 'dim_user_platforms' AS table_name, user_id, metadata.region AS region, metadata.device AS platform
    FROM staged_events"""

LOAD_WAREHOUSE = """
    SELECT 'fact_events' AS name, count(*) AS row_count, count(DISTINCT user_id) AS users,
           'content_id,date_key,event_id,event_time,event_type,user_id' AS column_names
    FROM fact_events
    UNION ALL SELECT 'dim_users', count(*), count(DISTINCT user_id), 'region,user_id,user_segment' FROM dim_users
    UNION ALL
    SELECT 'dim_user_platforms', count(*), count(DISTINCT user_id), 'platform,region,user_id' FROM dim_user_platforms"""

PUBLISH_WAREHOUSE_ATOMICALLY = f"""
    WITH stored AS ({LOAD_WAREHOUSE}),
    completed AS (
        SELECT name, count(table_name) AS row_count, count(DISTINCT user_id) AS users
        FROM stored
        LEFT JOIN (SELECT table_name, user_id FROM ({COMPLETE_DIMENSIONS})
                   UNION ALL SELECT 'fact_events', user_id FROM fact_events) ON table_name = name
        GROUP BY name),
    faults AS (
        SELECT * FROM ({STAR_INTEGRITY_CHECK})
        WHERE check_name IN ('orphan_event', 'dimension_mismatch') AND violations > 0),
    seen(load_name, outcome, "release", table_name, row_count, users) AS (
        SELECT 'completed', 'published', 1, * FROM completed
        UNION ALL SELECT 'as_is', 'rolled_back', 1, * FROM completed WHERE EXISTS (FROM faults)
        UNION ALL SELECT 'as_is', 'published', 2, name, row_count, users FROM stored WHERE NOT EXISTS (FROM faults))
    SELECT * FROM seen"""

RAW_FILES_TO_REPORTS = f"""
    WITH kept AS MATERIALIZED ({INGEST_AND_STAGE})
    SELECT 'by_type' AS report, event_type AS label, count(*) AS events FROM kept GROUP BY event_type
    UNION ALL SELECT 'by_day', "timestamp"::DATE::VARCHAR AS day, count(*) FROM kept GROUP BY day
    UNION ALL
    SELECT 'by_region', seen.region, count(*)
    FROM kept JOIN (SELECT DISTINCT user_id, region FROM kept) seen USING (user_id) GROUP BY seen.region
    UNION ALL
    SELECT 'by_platform', seen.device, count(*)
    FROM kept JOIN (SELECT DISTINCT user_id, device FROM kept) seen USING (user_id) GROUP BY seen.device"""

UNION_EVOLVING_BATCHES = f"""
    SELECT file_name, event_id, event ->> 'app_version' AS app_version, event ->> 'caption' AS caption,
           event ->> '$.metadata.network' AS network, event ->> 'retry' AS retry,
           CASE WHEN json_type(event, '$.tags') = 'ARRAY' THEN json_array_length(event, '$.tags')::INT END AS tag_count
    FROM ({LANDED_EVENTS})"""

STAGE_EXTRA_FIELDS = f"""
    SELECT event_id, user_id, {PARSED_TIME} AS "timestamp", region, event ->> '$.metadata.network' AS network,
           event ->> 'app_version' AS app_version,
           CASE WHEN json_type(event, '$.tags') = 'ARRAY'
                THEN coalesce(list_aggregate(json_extract_string(event, '$.tags[*]'), 'string_agg', ','), '')
           END AS tag_list,
           event ->> '$.origin.event_id' AS origin_event_id, event ->> '$.origin.screen' AS origin_screen
    FROM (SELECT * FROM ({LANDED_EVENTS}) WHERE {IS_VALID_EVENT})"""

REBUILD_OR_KEEP_OUTPUTS = f"""
    WITH good AS (SELECT user_id, metadata.region, metadata.device FROM raw_events WHERE {IS_VALID_EVENT}),
    bad AS (SELECT * FROM raw_events WHERE event_id IS NOT NULL AND NOT {IS_VALID_EVENT}),
    earlier AS (
        SELECT name, row_count, users FROM ({LOAD_WAREHOUSE})
        UNION ALL SELECT 'staged_events', count(*), count(DISTINCT user_id) FROM staged_events),
    rebuilt AS (
        SELECT unnest(['staged_events', 'fact_events']), count(*), count(DISTINCT user_id) FROM good
        UNION ALL SELECT 'dim_users', count(DISTINCT (user_id, region)), count(DISTINCT user_id) FROM good
        UNION ALL
        SELECT 'dim_user_platforms', count(DISTINCT (user_id, region, device)), count(DISTINCT user_id) FROM good),
    seen(run, status, table_name, row_count, users) AS (
        SELECT 1, 'failed', * FROM earlier WHERE EXISTS (FROM bad)
        UNION ALL SELECT 1, 'replaced', * FROM rebuilt WHERE NOT EXISTS (FROM bad)
        UNION ALL SELECT 2, 'replaced', * FROM rebuilt)
    SELECT * FROM seen"""

# A prefix ending in "}" contains only complete events if and only if appending "]" makes it a valid JSON array.
SALVAGE_DAMAGED_BATCHES = f"""
    WITH damaged AS MATERIALIZED (
        SELECT file_name, string_split(body, '}}') AS pieces FROM raw_batches
        WHERE ends_with(file_name, '.json') AND starts_with(body, '[') AND {JSON_OBJECTS} IS NULL),
    completed AS (
        SELECT file_name, kept, array_to_string(pieces[:kept], '}}') || '}}]' AS body
        FROM (SELECT *, unnest(range(1, len(pieces))) AS kept FROM damaged)),
    longest AS (SELECT file_name, arg_max({JSON_OBJECTS}, kept) AS events FROM completed GROUP BY file_name)
    SELECT file_name, position::INT AS position, event ->> 'event_id' AS event_id, event ->> 'user_id' AS user_id,
           event ->> 'event_type' AS event_type, event ->> 'content_id' AS content_id,
           event ->> 'timestamp' AS "timestamp",
           event ->> '$.metadata.device' AS device, event ->> '$.metadata.region' AS region
    FROM (SELECT file_name, generate_subscripts(events, 1) AS position, unnest(events) AS event FROM longest)"""

LOAD_NEW_DELIVERIES = f"""
    WITH runs(run) AS (VALUES (1), (2), (3)),
    loaded AS (
        SELECT run, user_id, event_type, {PARSED_TIME} AS event_time, metadata.region, metadata.device
        FROM runs JOIN raw_events ON run > 1 OR batch_time < '2026-04-16' WHERE {IS_VALID_EVENT}),
    fact AS (
        SELECT run, user_id, event_type, event_time FROM runs, fact_events
        UNION ALL SELECT run, user_id, event_type, event_time FROM loaded),
    places(run, user_id, report, label) AS (
        SELECT run, user_id, 'by_region', region FROM runs, dim_users
        UNION SELECT run, user_id, 'by_platform', platform FROM runs, dim_user_platforms
        UNION SELECT run, user_id, 'by_region', region FROM loaded
        UNION SELECT run, user_id, 'by_platform', device FROM loaded)
    SELECT run, report, label, count(*) AS events FROM places JOIN fact USING (run, user_id) GROUP BY ALL
    UNION ALL SELECT run, 'by_type', event_type, count(*) FROM fact GROUP BY ALL
    UNION ALL SELECT run, 'by_day', event_time::DATE::VARCHAR, count(*) FROM fact GROUP BY ALL"""
