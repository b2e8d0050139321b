"""DuckDB reference SQL that the tests use to verify this package's queries."""

from eventmart.operators.sql import (
    DELIVERED_EVENTS,
    LANDED_EVENTS,
    JSON_OBJECTS,
    PARSED_TIME,
    SEGMENT,
    STAGED_EVENTS,
)

RAW_FILE_AUDIT = f"""
    WITH files AS (SELECT *, CASE WHEN ends_with(file_name, '.json') THEN {JSON_OBJECTS} END AS objects FROM raw_batches)
    SELECT file_name,
           CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored' WHEN objects IS NULL THEN 'malformed'
                WHEN len(objects) = 0 THEN 'empty' ELSE 'ok' END AS status,
           strlen(body) AS bytes, len(objects) AS events,
           len(list_filter(objects, lambda event: (event ->> 'event_id') IS NULL)) AS null_ids,
           (SELECT min(other.file_name) FROM files other
            WHERE len(files.objects) > 0 AND len(other.objects) > 0
              AND other.body = files.body AND other.file_name < files.file_name) AS copy_of
    FROM files"""

SCHEMA_DRIFT_REPORT = f"""
    WITH events AS MATERIALIZED (SELECT file_name, event FROM ({LANDED_EVENTS})),
    fields AS (
        SELECT file_name, field.key AS path, field.type FROM events, json_each(event) field
        UNION ALL
        SELECT file_name, 'metadata.' || field.key, field.type
        FROM (SELECT * FROM events WHERE json_type(event, '$.metadata') = 'OBJECT'),
             json_each(event, '$.metadata') field)
    SELECT path,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS events, count(DISTINCT file_name) AS files, min(file_name) AS first_file,
           path IN ('event_id', 'user_id', 'event_type', 'content_id', 'timestamp',
                    'metadata', 'metadata.device', 'metadata.region') AS declared
    FROM fields GROUP BY ALL"""

NULL_ID_AUDIT = """
    SELECT count(*) AS total_rows, count(*) - count(event_id) AS null_ids, count(*) > count(event_id) AS has_null_ids
    FROM raw_events"""

FIELD_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) - count({column}) AS nulls, count(*) FILTER ({column} = '') AS empties,
           count(DISTINCT {column}) AS distinct_values, max(length({column}))::INT AS max_length,
           (SELECT {column} FROM raw_events WHERE {column} IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
           (SELECT count(*) FROM raw_events WHERE {column} IS NOT NULL
            GROUP BY {column} ORDER BY 1 DESC LIMIT 1) AS top_count
    FROM raw_events"""
    for field in (
        "event_id",
        "user_id",
        "event_type",
        "content_id",
        "timestamp",
        "metadata.device",
        "metadata.region",
    )
    for column in [f"raw_events.{field}"]
)

VALUE_DOMAIN_AUDIT = """
    WITH letters AS (SELECT chr(code::INT) AS letter FROM range(65, 91) codes(code)),
    allowed(field, spelling) AS (
        SELECT 'event_type', unnest(['post', 'like', 'share', 'comment', 'follow'])
        UNION ALL SELECT 'device', unnest(['iOS', 'Android', 'Web'])
        UNION ALL SELECT 'region', one.letter || two.letter FROM letters one, letters two),
    cells(user_id, field, value) AS (
        SELECT user_id, unnest(['event_type', 'device', 'region']),
               unnest([event_type, metadata.device, metadata.region])
        FROM staged_events)
    SELECT cells.field, value, count(*) AS events, count(DISTINCT user_id) AS users, spelling AS suggestion
    FROM cells
    LEFT JOIN allowed ON allowed.field = cells.field AND upper(spelling) = upper(trim(value, ' '))
                     AND strlen(value) = length(value)
    WHERE value IS NOT NULL AND value IS DISTINCT FROM spelling
    GROUP BY ALL"""

STANDARDIZE_VALUES = f"""
    WITH audit AS MATERIALIZED ({VALUE_DOMAIN_AUDIT})
    SELECT staged.* REPLACE (coalesce(kinds.suggestion, event_type) AS event_type,
                             coalesce(devices.suggestion, device) AS device,
                             coalesce(regions.suggestion, region) AS region)
    FROM ({STAGED_EVENTS}) staged
    LEFT JOIN audit kinds ON kinds.field = 'event_type' AND kinds.value = event_type
    LEFT JOIN audit devices ON devices.field = 'device' AND devices.value = device
    LEFT JOIN audit regions ON regions.field = 'region' AND regions.value = region"""

DEDUPLICATE_EVENTS = f"""
    SELECT *, count(*) OVER same_id AS deliveries,
           count(DISTINCT [user_id, event_type, content_id, "timestamp", device, region]) OVER same_id AS variants
    FROM ({DELIVERED_EVENTS}) WHERE event_id IS NOT NULL
    WINDOW same_id AS (PARTITION BY event_id)
    QUALIFY row_number() OVER (
        same_id ORDER BY batch_time DESC, user_id, event_type, content_id, "timestamp", device, region) = 1"""

LATE_ARRIVAL_REPORT = f"""
    SELECT *, sum(events) OVER (ORDER BY days_late) / sum(events) OVER () AS cumulative_share
    FROM (SELECT (batch_time::DATE - ({PARSED_TIME})::DATE)::INT AS days_late,
                 count(*) AS events, count(DISTINCT batch_time) AS batches
          FROM raw_events WHERE event_id IS NOT NULL GROUP BY 1)
    WHERE days_late IS NOT NULL"""

DELIVERY_HEALTH = f"""
    SELECT batch_time, count(*) AS events, count(*) FILTER (event_id IS NULL) AS null_ids,
           count(event_id) FILTER ("timestamp" <> '' AND event_time IS NULL) AS bad_times,
           count(event_id) FILTER (event_time < batch_time - INTERVAL 24 HOUR) AS late,
           count(event_id) FILTER (delivery > 1) AS repeats,
           (epoch_us(batch_time) - epoch_us(lag(batch_time) OVER (ORDER BY batch_time))) / 3.6e9 AS hours_since_previous
    FROM (SELECT *, {PARSED_TIME} AS event_time,
                 row_number() OVER (PARTITION BY event_id ORDER BY batch_time) AS delivery
          FROM raw_events)
    GROUP BY batch_time"""

STAR_INTEGRITY_CHECK = f"""
    WITH one AS (SELECT user_id, region FROM dim_users), other AS (SELECT user_id, region FROM dim_user_platforms)
    SELECT 'repeated_event_id' AS check_name, count(*) - count(DISTINCT event_id) AS violations FROM fact_events
    UNION ALL SELECT 'null_user', count(*) FROM fact_events WHERE user_id IS NULL
    UNION ALL
    SELECT 'wrong_date_key', count(*) FROM fact_events WHERE date_key IS DISTINCT FROM strftime(event_time, '%Y%m%d')
    UNION ALL
    SELECT 'orphan_event', count(user_id) FROM fact_events ANTI JOIN dim_users USING (user_id)
    UNION ALL
    SELECT 'idle_user', count(DISTINCT user_id) FROM dim_users ANTI JOIN fact_events USING (user_id)
    UNION ALL
    SELECT 'multi_region_user', count(user_id) FROM (SELECT user_id FROM dim_users GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'wrong_segment', count(*) FROM dim_users WHERE user_segment <> {SEGMENT}
    UNION ALL
    SELECT 'dimension_mismatch', count(*) FROM ((FROM one EXCEPT FROM other) UNION ALL (FROM other EXCEPT FROM one))"""

JOIN_FANOUT_AUDIT = """
    SELECT dim_rows, count(DISTINCT user_id) AS users, count(*) AS events, sum(dim_rows)::BIGINT AS joined_rows
    FROM (SELECT user_id, (SELECT count(*) FROM dim_users WHERE dim_users.user_id = fact_events.user_id) AS dim_rows
          FROM fact_events WHERE user_id IS NOT NULL)
    GROUP BY ALL"""

UPSERT_PREVIEW = """
    WITH winners AS (
        SELECT * FROM staged_events
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY "timestamp" DESC NULLS LAST, user_id, event_type, content_id) = 1),
    compared AS (
        SELECT event_id, count(*) AS stored_rows,
               concat_ws(',', max('user_id') FILTER (stored.user_id IS DISTINCT FROM winners.user_id),
                         max('event_type') FILTER (stored.event_type IS DISTINCT FROM winners.event_type),
                         max('content_id') FILTER (stored.content_id IS DISTINCT FROM winners.content_id),
                         max('event_time') FILTER (event_time IS DISTINCT FROM "timestamp")) AS listed
        FROM winners JOIN fact_events stored USING (event_id) GROUP BY event_id)
    SELECT CASE WHEN listed IS NULL THEN 'inserted' WHEN listed = '' THEN 'unchanged' ELSE 'changed' END AS effect,
           nullif(listed, '') AS fields, count(*) AS events, coalesce(sum(stored_rows), 0)::BIGINT AS stored_rows
    FROM winners LEFT JOIN compared USING (event_id) GROUP BY listed"""
