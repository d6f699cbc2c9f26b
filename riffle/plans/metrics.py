"""Usage-metric jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riffle.operators import metrics
from riffle.plans.inputs import Inputs
from riffle.sources.tables import Tables


def event_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed event-type dimension (the folder is not read: the values belong to the application)."""
    return metrics.event_definitions(spark)


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return metrics.event_counts(t.user_events, t.event_definitions)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weekly_retention(Tables(spark, folder).user_events)


def daily_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_acceptance(Tables(spark, folder).user_events)


def most_liked_tracks(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    i = Inputs(spark, folder)
    return metrics.most_liked_tracks(i.user_events, i.clean, limit)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_activity(Tables(spark, folder).user_events)


def daily_activity_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_activity_pivot(Tables(spark, folder).user_events)


def daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_engagement(Tables(spark, folder).user_events)


def ignored_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ignored_recommendations(Tables(spark, folder).page_interactions)


def exhausted_lists(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.exhausted_lists(Tables(spark, folder).page_interactions)


# DuckDB/ANSI SQL statements of the same results, used to check the DataFrame jobs.
# ``{clean}`` is the clean-catalog query.
EVENT_TYPES_SQL = """
SELECT * FROM (VALUES (1, 'user_signed_up'), (2, 'user_logged_in'), (3, 'user_added_track'),
  (4, 'user_liked_recommended_track'), (5, 'user_disliked_recommended_track'),
  (6, 'user_requested_recommendations'), (7, 'user_ignored_recommendations')) t(event_id, event_name)
"""

EVENT_COUNTS_SQL = """
SELECT d.event_name, count(*) AS event_count
FROM user_events e JOIN event_definitions d ON d.event_id = e.event_id
GROUP BY d.event_name
"""

DAILY_ACCEPTANCE_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, recommendation_type,
       count(*) FILTER (event_id = 4) AS likes, count(*) FILTER (event_id = 5) AS dislikes,
       count(*) FILTER (event_id = 4) / count(*) AS acceptance
FROM user_events
WHERE event_id IN (4, 5) AND event_timestamp IS NOT NULL AND recommendation_type IS NOT NULL
GROUP BY 1, 2
"""

MOST_LIKED_SQL = """
WITH clean AS ({clean}),
top AS (SELECT track_id, count(*) AS like_count,
               row_number() OVER (ORDER BY count(*) DESC, track_id) AS rank
        FROM user_events WHERE event_id = 4 AND track_id IS NOT NULL
        GROUP BY track_id ORDER BY like_count DESC, track_id LIMIT 10)
SELECT t.track_id, c.track_name, t.like_count, CAST(t.rank AS INT) AS rank
FROM top t JOIN clean c ON c.track_id = t.track_id
"""

DAILY_ACTIVITY_SQL = """
SELECT event_date, event_id, avg(n) AS avg_event_count
FROM (SELECT CAST(event_timestamp AS DATE) AS event_date, event_id, user_id, count(*) AS n
      FROM user_events WHERE event_id BETWEEN 1 AND 7 AND event_timestamp IS NOT NULL
      GROUP BY 1, 2, 3)
GROUP BY event_date, event_id
"""

DAILY_ACTIVITY_MATRIX_SQL = f"""
WITH a AS ({DAILY_ACTIVITY_SQL})
SELECT event_date,
       coalesce(max(CASE WHEN event_id = 1 THEN avg_event_count END), 0) AS user_signed_up,
       coalesce(max(CASE WHEN event_id = 2 THEN avg_event_count END), 0) AS user_logged_in,
       coalesce(max(CASE WHEN event_id = 3 THEN avg_event_count END), 0) AS user_added_track,
       coalesce(max(CASE WHEN event_id = 4 THEN avg_event_count END), 0) AS user_liked_recommended_track,
       coalesce(max(CASE WHEN event_id = 5 THEN avg_event_count END), 0) AS user_disliked_recommended_track,
       coalesce(max(CASE WHEN event_id = 6 THEN avg_event_count END), 0) AS user_requested_recommendations,
       coalesce(max(CASE WHEN event_id = 7 THEN avg_event_count END), 0) AS user_ignored_recommendations
FROM a GROUP BY event_date
"""

DAILY_ENGAGEMENT_SQL = f"""
WITH p AS ({DAILY_ACTIVITY_MATRIX_SQL}),
u AS (SELECT CAST(event_timestamp AS DATE) AS event_date,
             count(DISTINCT CASE WHEN event_id = 1 THEN user_id END) AS new_users,
             count(DISTINCT CASE WHEN event_id = 2 THEN user_id END) AS returning_users
      FROM user_events WHERE event_id BETWEEN 1 AND 7 AND event_timestamp IS NOT NULL
      GROUP BY 1)
SELECT p.event_date,
       user_liked_recommended_track / nullif(user_disliked_recommended_track, 0) AS like_dislike_ratio,
       user_requested_recommendations / nullif(user_ignored_recommendations, 0) AS refresh_ignore_ratio,
       new_users / CAST(nullif(returning_users, 0) AS DOUBLE) AS new_returning_ratio
FROM p JOIN u ON u.event_date = p.event_date
"""

IGNORED_REQUESTS_SQL = """
SELECT seq, user_id, session_id,
       NOT EXISTS (SELECT 1 FROM page_interactions x
                   WHERE x.session_id = p.session_id AND x.action = 'reaction' AND x.seq < p.seq) AS ignored
FROM page_interactions p WHERE action = 'request'
"""

EXHAUSTED_LISTS_SQL = """
WITH x AS (
  SELECT seq, user_id, session_id, action,
         count(CASE WHEN action = 'reaction' THEN 1 END)
           OVER (PARTITION BY session_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS reaction_count,
         last_value(CASE WHEN action = 'request' AND list_size > 0 THEN list_size END IGNORE NULLS)
           OVER (PARTITION BY session_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS in_force
  FROM page_interactions)
SELECT seq, user_id, session_id, CAST(reaction_count AS INT) AS reaction_count, CAST(in_force AS INT) AS list_size
FROM x WHERE action = 'reaction' AND reaction_count = in_force
"""

WEEKLY_RETENTION_SQL = """
WITH e AS (SELECT user_id, event_id, event_timestamp AS ts FROM user_events WHERE event_timestamp IS NOT NULL),
s AS (SELECT user_id, CAST(date_trunc('week', min(ts)) AS DATE) AS signup_week FROM e WHERE event_id = 1 GROUP BY user_id),
n AS (SELECT signup_week, count(*) AS new_users FROM s GROUP BY signup_week),
l AS (SELECT signup_week, CAST(datediff('day', signup_week, CAST(date_trunc('week', ts) AS DATE)) // 7 AS INT) AS week_number,
             count(DISTINCT user_id) AS returned
      FROM e JOIN s USING (user_id) WHERE event_id = 2 AND date_trunc('week', ts) >= signup_week GROUP BY ALL),
w AS (SELECT signup_week, week_number FROM l UNION SELECT signup_week, 0 FROM n)
SELECT signup_week, week_number, new_users, coalesce(returned, 0) AS returned, coalesce(returned, 0) / new_users AS retention
FROM w JOIN n USING (signup_week) LEFT JOIN l USING (signup_week, week_number)
"""
