"""DuckDB SQL reference implementations of this package's queries, used by the tests to verify results."""

from eventmart.analytics.sql import IS_REACTION

POSTS = """
    SELECT DISTINCT user_id, content_id FROM fact_events
    WHERE event_type = 'post' AND user_id <> '' AND content_id <> '' """

LINKS = f"""
    SELECT reaction.user_id AS source, post.user_id AS target, count(*) AS reactions
    FROM fact_events reaction JOIN ({POSTS}) post USING (content_id)
    WHERE {IS_REACTION} AND reaction.user_id NOT IN ('', post.user_id) GROUP BY ALL"""

LINKED_USERS = """
    SELECT user_id, count(*) FILTER (NOT outgoing) AS links_in, count(*) FILTER (outgoing) AS links_out
    FROM (SELECT source AS user_id, true AS outgoing FROM links UNION ALL SELECT target, false FROM links)
    GROUP BY ALL"""

CREATOR_REACH = f"""
    WITH links AS ({LINKS})
    SELECT user_id, posts, coalesce(sum(received.reactions), 0)::BIGINT AS reactions,
           count(received.source) AS audience, count(returned.source) AS mutuals
    FROM (SELECT user_id, count(*) AS posts FROM ({POSTS}) GROUP BY ALL)
    LEFT JOIN links received ON received.target = user_id
    LEFT JOIN links returned ON returned.source = user_id AND returned.target = received.source
    GROUP BY user_id, posts"""

INFLUENCE_RANK = f"""
    WITH RECURSIVE links AS MATERIALIZED ({LINKS}),
    users AS MATERIALIZED (SELECT *, count(*) OVER () AS n FROM ({LINKED_USERS})),
    scores(step, user_id, links_in, links_out, score, unsent) AS (
        SELECT 0, user_id, links_in, links_out, 1 / n, count(*) FILTER (links_out = 0) OVER () / n FROM users
        UNION ALL
        SELECT *, coalesce(sum(score) FILTER (links_out = 0) OVER (), 0)
        FROM (SELECT own.step + 1, own.user_id, own.links_in, own.links_out,
                     0.15::DOUBLE / n + 0.85 * (own.unsent / n + coalesce(sum(fan.score / fan.links_out), 0)) AS score
              FROM scores own JOIN users USING (user_id)
              LEFT JOIN links ON target = own.user_id LEFT JOIN scores fan ON fan.user_id = source
              WHERE own.step < 20 GROUP BY own.step, own.user_id, own.links_in, own.links_out, own.unsent, n))
    SELECT user_id, links_in, links_out, score FROM scores WHERE step = 20"""

HOPS_TO_TOP_CREATOR = f"""
    WITH RECURSIVE links AS MATERIALIZED ({LINKS}),
    users AS MATERIALIZED (
        SELECT *, first(user_id) OVER (ORDER BY links_in DESC, user_id) AS creator FROM ({LINKED_USERS})),
    reached(user_id, hops, via) USING KEY (user_id) AS (
        SELECT user_id, 0, NULL::VARCHAR FROM users WHERE user_id = creator
        UNION ALL
        SELECT source, min(hops) + 1, min(target) FROM links JOIN reached ON target = user_id
        WHERE source NOT IN (SELECT user_id FROM recurring.reached) GROUP BY source)
    SELECT user_id, creator, hops, via FROM users LEFT JOIN reached USING (user_id)"""

INTERACTION_COMPONENTS = f"""
    WITH RECURSIVE links AS MATERIALIZED ({LINKS}),
    edges AS MATERIALIZED (SELECT source, target FROM links UNION SELECT target, source FROM links),
    smallest(user_id, component) USING KEY (user_id) AS (
        SELECT DISTINCT source, source FROM edges
        UNION ALL
        SELECT target, min(changed.component)
        FROM smallest changed JOIN edges ON source = changed.user_id
        JOIN recurring.smallest known ON known.user_id = target AND changed.component < known.component
        GROUP BY target)
    SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest"""
