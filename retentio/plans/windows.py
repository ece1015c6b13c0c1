"""Cutoff schedule, observation windows, active users and churn labels over the clean log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.config import Schedule
from retentio.operators import cleaning, windows
from retentio.plans.cleaning import PREPARED_LOG_CTE
from retentio.plans.cleaning import clean_table
from retentio.sources.tables import read_log

SCHEDULE = Schedule()


def _cutoff_list_sql(schedule=SCHEDULE) -> str:
    return ", ".join(str(c) for c in schedule.cutoffs)


# Clean log, cutoffs and window rows (with and without in-window cancellers) as CTE text.
WINDOW_CTE = PREPARED_LOG_CTE + f""",
cutoffs AS (
  SELECT CAST(row_number() OVER (ORDER BY c) AS INTEGER) AS fold, c AS cutoff
  FROM (SELECT unnest([{_cutoff_list_sql()}]::BIGINT[]) AS c)),
window_all AS (
  SELECT k.cutoff, l.* FROM clean_log l JOIN cutoffs k
    ON l.ts >= k.cutoff - {SCHEDULE.window_ms} AND l.ts < k.cutoff),
in_window_cancellers AS (
  SELECT DISTINCT cutoff, userId FROM window_all WHERE page = 'Cancellation Confirmation'),
window_rows AS (
  SELECT * FROM window_all w
  WHERE NOT EXISTS (SELECT 1 FROM in_window_cancellers x WHERE x.cutoff = w.cutoff AND x.userId = w.userId)),
labels AS (
  SELECT k.cutoff, f.userId,
         CAST(EXISTS (SELECT 1 FROM clean_log z WHERE z.userId = f.userId
                        AND z.page = 'Cancellation Confirmation'
                        AND z.ts >= k.cutoff AND z.ts < k.cutoff + {SCHEDULE.label_ms}) AS INTEGER) AS churn
  FROM (SELECT userId, min(ts) AS first_ts FROM clean_log WHERE ts IS NOT NULL GROUP BY userId) f
  JOIN cutoffs k ON f.first_ts < k.cutoff)
"""

CUTOFF_SCHEDULE_SQL = "WITH " + WINDOW_CTE + f"""
SELECT k.fold, k.cutoff, make_timestamp(k.cutoff * 1000) AS cutoff_time,
       CAST((SELECT count(*) FROM clean_log l WHERE l.ts >= k.cutoff - {SCHEDULE.window_ms}
             AND l.ts < k.cutoff) AS BIGINT) AS window_rows,
       CAST((SELECT count(*) FROM clean_log l WHERE l.ts >= k.cutoff
             AND l.ts < k.cutoff + {SCHEDULE.label_ms}) AS BIGINT) AS label_rows
FROM cutoffs k
"""

OBSERVATION_WINDOW_SQL = "WITH " + WINDOW_CTE + """
SELECT * FROM window_all
"""

ACTIVE_USERS_SQL = "WITH " + WINDOW_CTE + """
SELECT cutoff, userId, count(*) AS rows FROM window_rows GROUP BY cutoff, userId
"""

CHURN_LABELS_SQL = "WITH " + WINDOW_CTE + """
SELECT cutoff, userId, churn FROM labels
"""


def cutoff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fold cutoffs with the clean rows in each fold's observation and label windows."""
    return windows.cutoff_schedule(clean_table(spark, data_dir, ("ts",)), SCHEDULE)


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows in the 28 days before each cutoff, tagged with the cutoff."""
    return windows.observation_window(cleaning.clean_log(read_log(spark, data_dir)), SCHEDULE)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with window activity and no cancellation inside their window, per cutoff."""
    clean = clean_table(spark, data_dir, ("ts", "userId", "page"))
    return windows.active_users(windows.observation_window(clean, SCHEDULE, ("userId", "page")))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user cancels within 14 days of each cutoff."""
    return windows.churn_labels(clean_table(spark, data_dir, ("ts", "userId", "page")), SCHEDULE)
