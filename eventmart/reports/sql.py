"""Reference DuckDB SQL for this package's queries, used by the tests to compute expected results."""

EVENTS_BY_TYPE = """
    SELECT *, row_number() OVER (ORDER BY "count" DESC, event_type NULLS LAST)::INT AS position
    FROM (SELECT event_type, count(*) AS "count" FROM fact_events GROUP BY ALL)"""

ACTIVITY_BY_REGION = """
    SELECT *, row_number() OVER (ORDER BY activity DESC, region NULLS LAST)::INT AS position
    FROM (SELECT region, count(*) AS activity FROM fact_events JOIN dim_users USING (user_id) GROUP BY ALL)"""

EVENTS_BY_DAY = """
    SELECT *, row_number() OVER (ORDER BY date NULLS LAST)::INT AS position
    FROM (SELECT event_time::DATE AS date, count(*) AS events FROM fact_events GROUP BY ALL)"""

EVENTS_BY_PLATFORM = """
    SELECT *, row_number() OVER (ORDER BY events DESC, platform NULLS LAST)::INT AS position
    FROM (SELECT platform, count(*) AS events
          FROM fact_events JOIN (SELECT DISTINCT user_id, platform FROM dim_user_platforms) USING (user_id)
          GROUP BY ALL)"""

USER_ACTIVITY = """
    SELECT DISTINCT * FROM dim_user_platforms
    JOIN (SELECT user_id, count(*) AS events FROM fact_events GROUP BY ALL) USING (user_id)"""

RANKED_USER_ACTIVITY = f"""
    SELECT *, row_number() OVER (ORDER BY events DESC, user_id, region, platform) AS position
    FROM ({USER_ACTIVITY})"""

TOP_USERS = f"SELECT * REPLACE (position::INT AS position) FROM ({RANKED_USER_ACTIVITY}) WHERE position <= 20"

REGION_SHARE = f"""
    SELECT region, activity, 100 * activity::DOUBLE / sum(activity) OVER () AS share_pct FROM ({ACTIVITY_BY_REGION})"""

APPORTIONED_REGION_ACTIVITY = """
    SELECT region, count(*) AS activity, sum(weight) AS events
    FROM fact_events
    JOIN (SELECT *, 1 / count(*) OVER (PARTITION BY user_id) AS weight FROM dim_users) USING (user_id) GROUP BY ALL"""

EVENTS_BY_ORIGIN = """
    SELECT grouping(region, platform, event_type)::INT AS level, region, platform, event_type,
           count(*) AS events, count(DISTINCT user_id) AS users
    FROM (SELECT *, metadata.region AS region, metadata.device AS platform FROM staged_events)
    GROUP BY CUBE (region, platform, event_type) HAVING count(*) > 0"""

REFRESH_REPORTS = f"""
    SELECT 'by_type' AS report, * RENAME ("count" AS events) FROM ({EVENTS_BY_TYPE})
    UNION ALL BY NAME SELECT 'by_day' AS report, * FROM ({EVENTS_BY_DAY})
    UNION ALL BY NAME SELECT 'by_region' AS report, * RENAME (activity AS events) FROM ({ACTIVITY_BY_REGION})
    UNION ALL BY NAME SELECT 'by_platform' AS report, * FROM ({EVENTS_BY_PLATFORM})
    UNION ALL BY NAME SELECT 'top_users' AS report, * FROM ({TOP_USERS})"""

TOTAL_EVENTS = "SELECT count(*) AS total_events FROM fact_events"

TOP_EVENT = f"SELECT coalesce(upper(max(event_type)), 'N/A') AS top_event FROM ({EVENTS_BY_TYPE}) WHERE position = 1"

ACTIVE_REGIONS = f"SELECT count(*) AS active_regions FROM ({ACTIVITY_BY_REGION})"

TOP_PLATFORM = f"""
    SELECT coalesce(upper(max(platform)), 'N/A') AS top_platform FROM ({EVENTS_BY_PLATFORM}) WHERE position = 1"""

KPI_SUMMARY = f"""
    SELECT total_events, format('{{:,}}', total_events) AS total_events_label, ({TOP_EVENT}) AS top_event,
           ({ACTIVE_REGIONS}) AS active_regions, ({TOP_PLATFORM}) AS top_platform
    FROM ({TOTAL_EVENTS})"""
