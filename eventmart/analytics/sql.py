"""Reference implementations of this package's queries in DuckDB SQL, used by the tests for expected results."""

from eventmart.operators.sql import SEGMENT, STAGED_EVENTS

IS_REACTION = "event_type IN ('like', 'share', 'comment', 'follow')"

USER_EVENTS = (
    "SELECT * FROM fact_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
)

USER_WEEKS = f"SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week FROM ({USER_EVENTS})"

ENGAGEMENTS = "SELECT DISTINCT user_id, content_id FROM fact_events WHERE user_id <> '' AND content_id <> ''"

DAILY_VOLUME = """
    SELECT date, count(event_time) AS events
    FROM (SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE AS date
          FROM fact_events)
    LEFT JOIN fact_events ON event_time::DATE = date
    GROUP BY date"""

DAILY_TREND = f"""
    SELECT *, avg(events) OVER (by_date ROWS 6 PRECEDING) AS avg_7d,
           (sum(events) OVER by_date)::BIGINT AS running_total,
           100 * (events - lag(events, 7) OVER by_date) / nullif(lag(events, 7) OVER by_date, 0) AS week_change_pct
    FROM ({DAILY_VOLUME}) WINDOW by_date AS (ORDER BY date)"""

DAILY_ANOMALIES = f"""
    WITH days AS ({DAILY_VOLUME}),
    history AS (
        SELECT today.*, earlier.events AS earlier, median(earlier.events) OVER (PARTITION BY today.date) AS baseline
        FROM days today JOIN days earlier ON today.date - earlier.date BETWEEN 1 AND 28)
    SELECT date, events, baseline, median(abs(earlier - baseline)) AS spread,
           CASE WHEN events - baseline > 5 * spread THEN 'spike'
                WHEN baseline - events > 5 * spread THEN 'drop' ELSE 'normal' END AS flag
    FROM history GROUP BY date, events, baseline HAVING count(*) = 28"""

WEEKDAY_HOUR_PROFILE = """
    SELECT *, events / sum(events) OVER (PARTITION BY platform) AS share
    FROM (SELECT metadata.device AS platform, isodow("timestamp")::INT AS weekday, hour("timestamp")::INT AS hour,
                 count(*) AS events
          FROM staged_events WHERE "timestamp" IS NOT NULL GROUP BY ALL)"""

ACTIVE_USERS = f"""
    WITH seen AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM ({USER_EVENTS}))
    SELECT date, count(DISTINCT user_id) FILTER (day = date) AS dau,
           count(DISTINCT user_id) FILTER (day > date - 7) AS wau, count(DISTINCT user_id) AS mau,
           dau / mau AS stickiness
    FROM (SELECT DISTINCT day AS date FROM seen) JOIN seen ON day BETWEEN date - 29 AND date
    GROUP BY date"""

ACTIVITY_FREQUENCY = f"""
    SELECT month, active_days, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM (SELECT user_id, date_trunc('month', event_time)::DATE AS month,
                 count(DISTINCT event_time::DATE) AS active_days
          FROM ({USER_EVENTS}) GROUP BY ALL)
    GROUP BY month, active_days"""

ENGAGEMENT_CONCENTRATION = """
    WITH counts(field, n) AS (
        SELECT 'user_id', count(*) FROM fact_events WHERE user_id IS NOT NULL GROUP BY user_id
        UNION ALL SELECT 'content_id', count(*) FROM fact_events WHERE content_id IS NOT NULL GROUP BY content_id),
    ranked AS (
        SELECT *, count(*) OVER same_field AS size, row_number() OVER (same_field ORDER BY n DESC) AS place
        FROM counts WINDOW same_field AS (PARTITION BY field))
    SELECT field, size AS distinct_values, sum(n)::BIGINT AS events,
           sum(n) FILTER (place <= ceil(size / 100)) / events AS top_1_share,
           sum(n) FILTER (place <= ceil(size / 10)) / events AS top_10_share,
           sum(n) FILTER (place <= ceil(size / 2)) / events AS top_50_share,
           sum(n * (size + 1 - 2 * place)) / size / events AS gini
    FROM ranked GROUP BY field, size"""

COHORT_RETENTION = f"""
    WITH weeks AS ({USER_WEEKS}),
    cohorts AS (
        SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM weeks GROUP BY user_id)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS users, cohort_size,
           count(*) / cohort_size AS retention
    FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, week_offset, cohort_size"""

GROWTH_ACCOUNTING = f"""
    WITH weeks AS ({USER_WEEKS}),
    calendar AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM weeks),
    standings AS (
        SELECT calendar.week, bool_or(weeks.week = calendar.week) AS is_active,
               bool_or(weeks.week = calendar.week - 7) AS was_active, bool_or(weeks.week < calendar.week) AS is_known
        FROM calendar JOIN weeks ON weeks.week <= calendar.week GROUP BY calendar.week, user_id)
    SELECT week, count(*) FILTER (is_active) AS active_users, count(*) FILTER (NOT is_known) AS new_users,
           count(*) FILTER (is_active AND was_active) AS retained_users,
           count(*) FILTER (is_active AND is_known AND NOT was_active) AS returning_users,
           count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
    FROM standings GROUP BY week"""

SEGMENT_ENGAGEMENT = f"""
    SELECT date_trunc('week', event_time)::DATE AS week, user_segment, count(DISTINCT user_id) AS users,
           count(*) FILTER (event_type = 'post') AS posts, count(*) FILTER (event_type = 'like') AS likes,
           count(*) FILTER (event_type = 'share') AS shares, count(*) FILTER (event_type = 'comment') AS comments,
           count(*) FILTER (event_type = 'follow') AS follows,
           count(*) - posts - likes - shares - comments - follows AS others
    FROM ({USER_EVENTS}) JOIN (SELECT DISTINCT user_id, user_segment FROM dim_users) USING (user_id)
    GROUP BY 1, 2"""

USER_PROFILES = f"""
    WITH staged AS ({STAGED_EVENTS} WHERE user_id IS NOT NULL),
    days AS (SELECT DISTINCT user_id, "timestamp"::DATE AS day FROM staged WHERE "timestamp" IS NOT NULL),
    streaks AS (
        SELECT user_id, count(*) AS days
        FROM (SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS start FROM days)
        GROUP BY user_id, start)
    SELECT user_id, count(*) AS events, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
           count(DISTINCT "timestamp"::DATE) AS active_days,
           (SELECT coalesce(max(days), 0) FROM streaks WHERE user_id = own.user_id) AS longest_streak,
           (SELECT region FROM staged WHERE user_id = own.user_id AND region IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS main_region,
           (SELECT device FROM staged WHERE user_id = own.user_id AND device IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS main_platform
    FROM staged own GROUP BY user_id"""

USER_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
        FROM ({USER_EVENTS})),
    numbered AS (
        SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
        FROM gaps)
    SELECT user_id, session_no::INT AS session_no, min(event_time) AS started, max(event_time) AS ended,
           count(*) AS events, count(DISTINCT content_id) AS contents
    FROM numbered GROUP BY ALL"""

EVENT_TRANSITIONS = f"""
    WITH steps AS (
        SELECT lag(event_type) OVER in_order AS from_type, event_type AS to_type,
               event_time - lag(event_time) OVER in_order AS gap
        FROM (SELECT DISTINCT user_id, event_time, event_id, event_type FROM ({USER_EVENTS})
              WHERE event_type IS NOT NULL)
        WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id, event_type))
    SELECT from_type, to_type, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
    FROM steps WHERE gap <= INTERVAL 30 MINUTE GROUP BY from_type, to_type"""

PLATFORM_SWITCHES = f"""
    WITH steps AS (
        SELECT user_id, lag(device) OVER in_order AS from_platform, device AS to_platform,
               "timestamp" - lag("timestamp") OVER in_order AS gap
        FROM ({STAGED_EVENTS}) WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND device IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_id ORDER BY "timestamp", device))
    SELECT from_platform, to_platform, count(*) AS switches, count(DISTINCT user_id) AS users,
           count(*) FILTER (gap <= INTERVAL 30 MINUTE) AS within_visit
    FROM steps WHERE from_platform <> to_platform GROUP BY ALL"""

ENGAGEMENT_FUNNEL = f"""
    WITH RECURSIVE steps(step, event_type) AS (VALUES (1, 'like'), (2, 'comment'), (3, 'share'), (4, 'post')),
    tries AS (SELECT user_id, step, event_time FROM ({USER_EVENTS}) JOIN steps USING (event_type)),
    reached(user_id, step, reached_at, hours) AS (
        SELECT user_id, 1, min(event_time), NULL::DOUBLE FROM tries WHERE step = 1 GROUP BY user_id
        UNION ALL
        SELECT tries.user_id, tries.step, min(event_time), min(epoch_us(event_time) - epoch_us(reached_at)) / 3.6e9
        FROM reached JOIN tries
            ON tries.user_id = reached.user_id AND tries.step = reached.step + 1 AND event_time > reached_at
        GROUP BY tries.user_id, tries.step)
    SELECT step, event_type, count(user_id) AS users,
           count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY step), 0) AS conversion, avg(hours) AS mean_hours
    FROM steps LEFT JOIN reached USING (step) GROUP BY step, event_type"""

CONTENT_ENGAGEMENT = f"""
    SELECT content_id, first(user_id ORDER BY event_time, user_id) FILTER (event_type = 'post') AS author,
           min(event_time) FILTER (event_type = 'post') AS posted_at,
           count(*) FILTER (event_type = 'like') AS likes, count(*) FILTER (event_type = 'share') AS shares,
           count(*) FILTER (event_type = 'comment') AS comments, count(*) FILTER (event_type = 'follow') AS follows,
           count(DISTINCT user_id) FILTER ({IS_REACTION}) AS audience
    FROM fact_events WHERE content_id <> '' GROUP BY content_id"""

TRENDING_CONTENT = f"""
    WITH audiences AS (
        SELECT content_id, event_time::DATE AS date, count(DISTINCT user_id) AS users
        FROM ({USER_EVENTS}) WHERE content_id <> '' GROUP BY ALL),
    gains AS (
        SELECT today.*, today.users - coalesce(yesterday.users, 0) AS gain
        FROM audiences today
        LEFT JOIN audiences yesterday ON yesterday.content_id = today.content_id AND yesterday.date = today.date - 1)
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY gain DESC, content_id)::INT AS position
    FROM gains WHERE gain > 0 QUALIFY position <= 10"""

REACTION_DELAY = f"""
    WITH posts AS (
        SELECT content_id, min(event_time) AS posted_at FROM fact_events
        WHERE event_type = 'post' AND content_id <> '' GROUP BY ALL),
    delays AS (
        SELECT event_type, count(*) AS n, list_sort(list((epoch_us(event_time) - epoch_us(posted_at)) / 1e6)) AS delay
        FROM fact_events JOIN posts USING (content_id) WHERE {IS_REACTION} AND event_time >= posted_at GROUP BY ALL)
    SELECT event_type, n AS reactions, delay[(n * 50 + 99) // 100] AS median_seconds,
           delay[(n * 90 + 99) // 100] AS p90_seconds, delay[(n * 99 + 99) // 100] AS p99_seconds
    FROM delays"""

RELATED_CONTENT = f"""
    WITH audiences AS ({ENGAGEMENTS})
    SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY shared_users DESC, related_id)::INT AS position
    FROM (SELECT a.content_id, b.content_id AS related_id, count(*) AS shared_users
          FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.content_id <> b.content_id
          GROUP BY ALL HAVING count(*) >= 3)
    QUALIFY position <= 5"""

BURST_ACCOUNTS = f"""
    WITH loads AS (
        SELECT user_id, event_time,
               count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING) AS events
        FROM (SELECT DISTINCT user_id, event_time, event_id FROM ({USER_EVENTS})))
    SELECT user_id, max(events) AS peak_events, first(event_time ORDER BY events DESC, event_time) AS peak_time,
           count(DISTINCT event_time::DATE) AS burst_days
    FROM loads WHERE events >= 10 GROUP BY user_id"""

COORDINATED_ACCOUNTS = f"""
    WITH reactions AS (SELECT * FROM fact_events WHERE {IS_REACTION} AND user_id <> '' AND content_id <> '')
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT content_id) AS contents
    FROM reactions a JOIN reactions b USING (content_id, event_type)
    WHERE a.user_id < b.user_id AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 300000000
    GROUP BY ALL HAVING contents >= 5"""

SIMILAR_ACCOUNTS = f"""
    WITH sets AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM ({ENGAGEMENTS}) QUALIFY size >= 10)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sets a JOIN sets b ON a.content_id = b.content_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5"""

TOP_USERS_PER_REGION = """
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY events DESC, user_id)::INT AS position,
           events / sum(events) OVER (PARTITION BY region) AS share
    FROM (SELECT metadata.region AS region, user_id, count(*) AS events
          FROM staged_events WHERE user_id IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 20"""

REGION_AUDIENCE_OVERLAP = """
    WITH placed AS (SELECT *, count(*) OVER (PARTITION BY region) AS size FROM dim_users WHERE user_id IS NOT NULL)
    SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM placed a JOIN placed b ON a.user_id = b.user_id AND a.region < b.region
    GROUP BY a.region, b.region, a.size, b.size"""

REGION_OBSERVATIONS = """
    SELECT user_id, "timestamp" AS seen_at, min(metadata.region) AS region FROM staged_events
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND metadata.region IS NOT NULL GROUP BY ALL"""

USER_REGION_HISTORY = f"""
    SELECT user_id, (row_number() OVER in_order)::INT AS version, region, {SEGMENT} AS user_segment,
           seen_at AS valid_from, lead(seen_at) OVER in_order AS valid_to
    FROM (SELECT * FROM ({REGION_OBSERVATIONS})
          QUALIFY region IS DISTINCT FROM lag(region) OVER (PARTITION BY user_id ORDER BY seen_at))
    WINDOW in_order AS (PARTITION BY user_id ORDER BY seen_at)"""

FILL_MISSING_REGIONS = f"""
    SELECT event_id, event.user_id, event."timestamp", coalesce(event.region, seen.region) AS region,
           CASE WHEN event.region IS NOT NULL THEN 'own'
                WHEN seen.region IS NOT NULL THEN 'last_seen' ELSE 'unknown' END AS source
    FROM ({STAGED_EVENTS}) event
    ASOF LEFT JOIN ({REGION_OBSERVATIONS}) seen ON event.user_id = seen.user_id AND event."timestamp" >= seen_at"""

# Sweep line: each event adds 1 unless its user is already active, and subtracts 1 when the 30-minute timeout
# expires unless the user has another event by then.
PEAK_CONCURRENT_USERS = """
    WITH seen AS (
        SELECT event_time AS arrives, event_time + INTERVAL 30 MINUTE AS leaves,
               lag(event_time) OVER own + INTERVAL 30 MINUTE AS last_left, lead(event_time) OVER own AS is_back
        FROM (SELECT DISTINCT user_id, event_time FROM fact_events WHERE user_id NOTNULL AND event_time NOTNULL)
        WINDOW own AS (PARTITION BY user_id ORDER BY event_time)),
    steps(instant, step) AS (
        SELECT arrives, 1 FROM seen WHERE last_left IS NULL OR last_left < arrives
        UNION ALL SELECT leaves, -1 FROM seen WHERE is_back IS NULL OR is_back > leaves
        UNION ALL SELECT date_trunc('hour', leaves), 0 FROM seen),
    present AS (SELECT instant, sum(sum(step)) OVER (ORDER BY instant)::BIGINT AS users FROM steps GROUP BY instant)
    SELECT date_trunc('hour', instant) AS hour_start, max(users) AS peak_users,
           first(instant ORDER BY users DESC, instant) AS peak_time
    FROM present WHERE users > 0 GROUP BY ALL"""
