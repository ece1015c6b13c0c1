"""Profiling and daily timeline queries over the activity log and its clean form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import cleaning, profiling, timeline
from retentio.plans.cleaning import PREPARED_LOG_CTE
from retentio.sources.tables import read_log

SESSION_USERS_CTE = """
session_sets AS (
  SELECT sessionId, list_sort(list(DISTINCT userId)) AS users, count(DISTINCT userId) AS n_users
  FROM listen_log WHERE sessionId IS NOT NULL AND userId IS NOT NULL GROUP BY sessionId)
"""

SESSION_USERS_SQL = "WITH " + SESSION_USERS_CTE + """
SELECT sessionId, users, n_users FROM session_sets
"""

SESSION_MAPPING_SUMMARY_SQL = "WITH " + SESSION_USERS_CTE + """
SELECT count(*) AS total_sessions, count(*) FILTER (WHERE n_users = 1) AS single_user_sessions,
       count(*) FILTER (WHERE n_users >= 2) AS multi_user_sessions,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n_users = 1) / count(*) ELSE 0.0 END AS single_user_share,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n_users >= 2) / count(*) ELSE 0.0 END AS multi_user_share,
       count(*) FILTER (WHERE n_users >= 2) = 0 AS can_reassign
FROM session_sets
"""

SESSION_CONFLICTS_TOP_SQL = "WITH " + SESSION_USERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY s.n_users DESC, f.first_seq) AS INTEGER) AS rank,
       s.sessionId, s.n_users, s.users
FROM session_sets s JOIN (SELECT sessionId, min(seq) AS first_seq FROM listen_log GROUP BY sessionId) f
  USING (sessionId)
WHERE s.n_users >= 2
ORDER BY s.n_users DESC, f.first_seq LIMIT 5
"""

RETURNED_AFTER_CANCEL_SQL = """
WITH r AS (SELECT * FROM listen_log WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL),
last_cancel AS (
  SELECT userId, ts AS cancel_ts, seq AS cancel_seq, sessionId AS cancel_session, page AS cancel_page
  FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, seq DESC) AS k
        FROM r WHERE auth = 'Cancelled') WHERE k = 1)
SELECT c.userId, c.cancel_ts, c.cancel_session, c.cancel_page, count(*) AS logins_after
FROM last_cancel c JOIN r ON r.userId = c.userId AND r.auth = 'Logged In'
  AND (r.ts > c.cancel_ts OR (r.ts = c.cancel_ts AND r.seq > c.cancel_seq))
GROUP BY ALL
"""

LOG_OVERVIEW_SQL = "WITH " + PREPARED_LOG_CTE + """
SELECT count(*) AS events, count(DISTINCT userId) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean_log
"""

DAILY_CTE = PREPARED_LOG_CTE + """,
daily AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS events,
         count(*) FILTER (WHERE auth = 'Cancelled') AS cancellations
  FROM clean_log WHERE ts IS NOT NULL AND ts <> 0 GROUP BY ALL)
"""

DAILY_ACTIVITY_SQL = "WITH " + DAILY_CTE + """
SELECT day, events, cancellations FROM daily
"""

DAILY_EVENT_SUMMARY_SQL = "WITH " + DAILY_CTE + """
SELECT min(day) AS first_day, max(day) AS last_day, CAST(max(day) - min(day) + 1 AS BIGINT) AS span_days,
       count(*) AS active_days, CAST(sum(events) AS BIGINT) AS total_events, avg(events) AS mean_events,
       CAST(quantile_cont(events, 0.5) AS DOUBLE) AS median_events, min(events) AS min_events,
       max(events) AS max_events, stddev_pop(events) AS std_events
FROM daily
"""

DAILY_CANCEL_SUMMARY_SQL = "WITH " + DAILY_CTE + """
SELECT CAST(coalesce(sum(cancellations), 0) AS BIGINT) AS total_cancellations,
       count(*) FILTER (WHERE cancellations > 0) AS days_with,
       count(*) FILTER (WHERE cancellations <= 0) AS days_without,
       CASE WHEN count(*) FILTER (WHERE cancellations > 0) > 0
            THEN sum(cancellations) / count(*) FILTER (WHERE cancellations > 0) ELSE 0.0 END AS mean_on_days_with,
       CAST(coalesce(max(cancellations), 0) AS BIGINT) AS max_per_day
FROM daily
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir)


def session_users(spark, data_dir):
    """Distinct user ids seen in each session id."""
    return profiling.session_users(_log(spark, data_dir))


def session_mapping_summary(spark, data_dir):
    """Single-user against shared sessions."""
    return profiling.session_mapping_summary(profiling.session_users(_log(spark, data_dir)))


def session_conflicts_top(spark, data_dir):
    """The five shared sessions with the most users."""
    log = _log(spark, data_dir)
    return profiling.session_conflicts_top(log, profiling.session_users(log))


def returned_after_cancel(spark, data_dir):
    """Users who logged in again after their last cancellation."""
    return profiling.returned_after_cancel(_log(spark, data_dir))


def log_overview(spark, data_dir):
    """Events, users and time range of the clean log."""
    return profiling.log_overview(cleaning.clean_log(_log(spark, data_dir)))


def approx_profile_cardinality(spark, data_dir):
    """Rows, exact nulls and estimated distinct values per log column."""
    return profiling.approx_profile_cardinality(_log(spark, data_dir))


def daily_activity(spark, data_dir):
    """Events and cancellations per UTC day of the clean log."""
    return timeline.daily_activity(cleaning.clean_log(_log(spark, data_dir)))


def daily_event_summary(spark, data_dir):
    """Summary statistics of the daily event counts."""
    return timeline.daily_event_summary(timeline.daily_activity(cleaning.clean_log(_log(spark, data_dir))))


def daily_cancel_summary(spark, data_dir):
    """Summary of daily cancellations."""
    return timeline.daily_cancel_summary(timeline.daily_activity(cleaning.clean_log(_log(spark, data_dir))))


STREAM_DAILY_ACTIVITY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(DISTINCT seq) AS events,
       count(DISTINCT seq) FILTER (WHERE auth = 'Cancelled') AS cancellations
FROM listen_log WHERE ts IS NOT NULL AND ts <> 0 GROUP BY ALL
"""
