"""DuckDB reference SQL that tests use to compute the expected results of this package's queries."""

from eventmart.operators.sql import DELIVERED_EVENTS, LANDED_EVENTS, STAGED_EVENTS

LAND_RAW_BATCHES = """
    SELECT 'events_' || strftime(batch_time, '%Y%m%d%H%M%S') AS batch_name, * EXCLUDE (metadata, batch_time),
           metadata IS NOT NULL AS has_metadata, metadata.device AS device, metadata.region AS region
    FROM raw_events"""

WRITE_RAW_BATCH = f"SELECT * EXCLUDE (batch_time) FROM ({DELIVERED_EVENTS})"

SCAN_RAW_JSON = f"SELECT * EXCLUDE (file_name, event) FROM ({LANDED_EVENTS})"

SCAN_PARQUET = "SELECT * FROM fact_events"

WRITE_STAGING = STAGED_EVENTS

WRITE_STAR = """
    SELECT 'fact_events' AS table_name, * FROM fact_events
    UNION ALL BY NAME SELECT 'dim_users' AS table_name, * FROM dim_users
    UNION ALL BY NAME SELECT 'dim_user_platforms' AS table_name, * FROM dim_user_platforms"""

REPLACE_TABLE = "SELECT * FROM dim_users"

LIST_TABLES = (
    "SELECT unnest(['dim_user_platforms', 'dim_users', 'fact_events']) AS name"
)

SCAN_TABLE = "SELECT * FROM fact_events"
