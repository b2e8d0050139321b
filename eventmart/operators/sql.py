"""DuckDB reference SQL for this package's queries, used by the tests to compute expected results."""

ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"

# Parse the "timestamp" string column, returning null if it is invalid.
PARSED_TIME = rf"""
    CASE WHEN regexp_full_match("timestamp", '{ISO_TIMESTAMP_PATTERN}') AND "timestamp" >= '0001'
         THEN try_strptime(replace(left("timestamp", 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(rpad(regexp_extract("timestamp", '\.(\d+)', 1), 6, '0')::BIGINT)
    END"""

IS_VALID_EVENT = f"""(event_id IS NOT NULL AND (coalesce("timestamp", '') = '' OR {PARSED_TIME} IS NOT NULL))"""

SEGMENT = "CASE WHEN region = 'US' THEN 'Domestic' ELSE 'International' END"

# Extract the objects from a file body, or null if it is not a single JSON array of objects. DuckDB accepts
# trailing commas, NaN and Infinity, so check for those explicitly outside string literals.
JSON_OBJECTS = r"""
    CASE WHEN NOT json_valid(body) THEN NULL
         WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') THEN NULL
         WHEN json_type(body) <> 'ARRAY' THEN NULL
         WHEN len(list_filter(json_type(body, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
         THEN json_extract(body, '$[*]')
    END"""

LANDED_EVENTS = f"""
    SELECT file_name, event, event ->> 'event_id' AS event_id, event ->> 'user_id' AS user_id,
           event ->> 'event_type' AS event_type, event ->> 'content_id' AS content_id,
           event ->> 'timestamp' AS "timestamp",
           event ->> '$.metadata.device' AS device, event ->> '$.metadata.region' AS region
    FROM (SELECT file_name, unnest({JSON_OBJECTS}) AS event FROM raw_batches WHERE ends_with(file_name, '.json'))"""

DELIVERED_EVENTS = "SELECT * EXCLUDE (metadata), metadata.device AS device, metadata.region AS region FROM raw_events"

STAGED_EVENTS = "SELECT * EXCLUDE (metadata), metadata.device AS device, metadata.region AS region FROM staged_events"

UNION_BATCHES = f"{DELIVERED_EVENTS} UNION ALL BY NAME SELECT * EXCLUDE (event) FROM ({LANDED_EVENTS})"

DROP_NULL_IDS = f"{DELIVERED_EVENTS} WHERE event_id IS NOT NULL"

PARSE_TIMESTAMP = (
    f"""SELECT * REPLACE ({PARSED_TIME} AS "timestamp") FROM ({DELIVERED_EVENTS})"""
)

STAGE_EVENTS = f"""
    SELECT * EXCLUDE (batch_time) REPLACE ({PARSED_TIME} AS "timestamp")
    FROM ({DELIVERED_EVENTS} WHERE {IS_VALID_EVENT})"""

USER_ATTRIBUTES = "SELECT user_id, metadata.region AS region, metadata.device AS platform FROM staged_events"

USER_SEGMENT = f"SELECT *, {SEGMENT} AS user_segment FROM ({USER_ATTRIBUTES})"

EVENT_ATTRIBUTES = f"""
    SELECT event_id, user_id, region, device AS platform, {SEGMENT} AS user_segment, "timestamp"::DATE AS date
    FROM ({STAGED_EVENTS})"""

DATE_KEY = """SELECT event_id, strftime("timestamp", '%Y%m%d') AS date_key FROM staged_events"""

EVENT_DATE = "SELECT event_id, event_time::DATE AS date FROM fact_events"

STAGED_DAYS = """
    SELECT *, row_number() OVER (ORDER BY date NULLS LAST)::INT AS position
    FROM (SELECT "timestamp"::DATE AS date, count(*) AS events FROM staged_events GROUP BY ALL)"""

FACT_EVENTS = """
    SELECT event_id, user_id, event_type, content_id,
           "timestamp" AS event_time, strftime("timestamp", '%Y%m%d') AS date_key
    FROM staged_events"""

DIM_USERS = f"SELECT DISTINCT user_id, region, user_segment FROM ({USER_SEGMENT})"

DIM_DATES = """
    SELECT strftime(date, '%Y%m%d') AS date_key, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
           month(date)::INT AS month, date_trunc('week', date)::DATE AS week, isodow(date)::INT AS weekday,
           dayname(date) IN ('Saturday', 'Sunday') AS is_weekend
    FROM (SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE AS date
          FROM fact_events)"""

COMPLETE_DIMENSIONS = f"""
    WITH listed AS (SELECT user_id, region FROM dim_users UNION SELECT user_id, region FROM dim_user_platforms),
    needed AS (
        FROM listed
        UNION SELECT user_id, NULL FROM fact_events ANTI JOIN listed USING (user_id) WHERE user_id IS NOT NULL)
    SELECT 'dim_users' AS table_name, * FROM dim_users
    UNION ALL BY NAME
    SELECT 'dim_users' AS table_name, *, {SEGMENT} AS user_segment
    FROM (FROM needed EXCEPT SELECT user_id, region FROM dim_users)
    UNION ALL BY NAME SELECT 'dim_user_platforms' AS table_name, * FROM dim_user_platforms
    UNION ALL BY NAME
    SELECT 'dim_user_platforms' AS table_name, *
    FROM (FROM needed EXCEPT SELECT user_id, region FROM dim_user_platforms)"""

BUILD_STAR = f"""
    SELECT 'fact_events' AS name, count(*) AS row_count FROM staged_events
    UNION ALL SELECT 'dim_users', count(*) FROM ({DIM_USERS})
    UNION ALL SELECT 'dim_user_platforms', count(*) FROM (SELECT DISTINCT * FROM ({USER_ATTRIBUTES}))"""

EVENTS_WITH_USERS = "SELECT * FROM fact_events JOIN dim_users USING (user_id)"
