"""The clean log kept up to date, the retention curve, and window lengths for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import DAY_MS, PAGE_CANCEL_CONFIRM, WEEK_MS
from retentio.operators import cleaning, retention, splits, timeline
from retentio.plans.cleaning import PREPARED_LOG_CTE, clean_table
from retentio.plans.ingest import MERGE_LATE_LINES_SQL
from retentio.plans.training import CONFIG, SPLIT_CTE
from retentio.session import new_folder, stored
from retentio.sources import jsonl
from retentio.sources.tables import read_by_day, read_log, read_table, write_by_day

# The days that the loaded log covers: 2025-03-02 to 2025-04-27 00:00 UTC.
LOG_START, LOG_END = 1_740_873_600_000, 1_745_712_000_000
OBSERVATION_DAYS = (28, 30)
LABEL_DAYS = (7, 14, 30)

REFRESH_CLEAN_LOG_SQL = f"WITH merged AS ({MERGE_LATE_LINES_SQL}),\n" + PREPARED_LOG_CTE.replace("listen_log", "merged") + """
SELECT * FROM clean_log
"""

RETENTION_CURVE_SQL = "WITH " + PREPARED_LOG_CTE + f""",
users AS (
  SELECT userId, min(registration) AS r,
         max(ts) FILTER (WHERE page = '{PAGE_CANCEL_CONFIRM}' AND ts >= {LOG_START} AND ts < {LOG_END}) AS gone
  FROM clean_log GROUP BY userId),
seen AS (
  SELECT r, gone, greatest(r, {LOG_START}) AS a, coalesce(gone, {LOG_END - 1}) AS b FROM users
  WHERE r IS NOT NULL AND greatest(r, {LOG_START}) <= coalesce(gone, {LOG_END - 1})),
weeks AS (
  SELECT w, count(*) AS at_risk, count(*) FILTER (WHERE gone IS NOT NULL AND w = (b - r) // {WEEK_MS}) AS cancelled
  FROM (SELECT *, unnest(range((a - r) // {WEEK_MS}, (b - r) // {WEEK_MS} + 1)) AS w FROM seen) GROUP BY w)
SELECT CAST(w AS INTEGER) AS account_week, at_risk, cancelled, product(1 - cancelled / at_risk) OVER (ORDER BY w) AS retained
FROM weeks
"""

PLAN_VALIDATION_WINDOWS_SQL = "WITH " + PREPARED_LOG_CTE + f""",
{SPLIT_CTE},
grid AS (
  SELECT o, l, unnest(range({LOG_START} + o * {DAY_MS}, {LOG_END}, {WEEK_MS})) AS c
  FROM (SELECT unnest({list(OBSERVATION_DAYS)}::BIGINT[]) AS o), (SELECT unnest({list(LABEL_DAYS)}::BIGINT[]) AS l)),
active AS (
  SELECT g.o, g.c, r.userId FROM (SELECT DISTINCT o, c FROM grid) g
  JOIN clean_log r ON r.ts >= g.c - g.o * {DAY_MS} AND r.ts < g.c
  GROUP BY ALL HAVING count(*) FILTER (WHERE r.page = '{PAGE_CANCEL_CONFIRM}') = 0),
marked AS (
  SELECT g.o, g.l, g.c, s.split, a.userId IS NOT NULL AS found,
         EXISTS (SELECT 1 FROM clean_log z WHERE z.userId = a.userId AND z.page = '{PAGE_CANCEL_CONFIRM}'
                 AND z.ts >= g.c AND z.ts < g.c + g.l * {DAY_MS}) AS churn
  FROM grid g LEFT JOIN active a ON a.o = g.o AND a.c = g.c LEFT JOIN split_users s ON s.userId = a.userId),
counts AS (
  SELECT o, l, c, count(*) FILTER (WHERE split = 'train') AS train_users, count(*) FILTER (WHERE split = 'test') AS test_users,
         count(*) FILTER (WHERE split = 'train' AND churn) AS train_churners,
         count(*) FILTER (WHERE split = 'test' AND churn) AS test_churners
  FROM marked GROUP BY o, l, c)
SELECT CAST(o AS INTEGER) AS observation_days, CAST(l AS INTEGER) AS label_days, c AS cutoff, train_users, test_users,
       train_churners, test_churners, c + l * {DAY_MS} <= {LOG_END} AS label_complete,
       train_users > 0 AND test_users > 0 AND train_churners > 0 AS usable
FROM counts
"""


def run_refresh_job(log: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge newly landed lines into the log, clean all of it and publish the result by day.

    A late cancellation or user id can change the fate of old rows, so the whole
    merged log is cleaned. Writes ``clean_log`` (by day), ``clean_audit`` and
    ``quarantine`` (bad lines, and lines without seq) under `out_dir`. Every
    table is replaced, so running again, also after a stop, leaves the same ones.
    Returns the clean log as published.
    """
    parsed = jsonl.parse(lines)
    unkeyed = parsed.filter(F.col("seq").isNull()).select("line_id").join(lines, "line_id").select(
        "line_id", "file_name", "line_no", "line", F.lit("no_seq").alias("reason"))
    jsonl.quarantined(lines).unionByName(unkeyed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    merged = stored(timeline.merge_first_delivery(log, parsed), "merged-log")
    write_by_day(cleaning.clean_log(merged), f"{out_dir}/clean_log")
    cleaning.clean_audit(merged).write.mode("overwrite").parquet(f"{out_dir}/clean_audit")
    return read_by_day(log.sparkSession, f"{out_dir}/clean_log").drop("day")


def refresh_clean_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean log with all newly landed lines merged in, published under `out_dir`."""
    return run_refresh_job(read_log(spark, data_dir), read_table(spark, data_dir, "log_lines"),
                           out_dir or new_folder(spark, "refresh"))


def retention_curve(spark: SparkSession, data_dir: str, start_ms: int = LOG_START, end_ms: int = LOG_END) -> DataFrame:
    """Share of accounts still subscribed after each week of account age."""
    clean = cleaning.clean_log(read_log(spark, data_dir)).select("userId", "ts", "page", "registration")
    return retention.retention_curve(clean, start_ms, end_ms)


def plan_validation_windows(spark: SparkSession, data_dir: str, start_ms: int = LOG_START, end_ms: int = LOG_END,
                            observation_days=OBSERVATION_DAYS, label_days=LABEL_DAYS) -> DataFrame:
    """Users and churners that each observation and label window length leaves per weekly cutoff."""
    clean = clean_table(spark, data_dir, ("ts", "userId", "page"))
    split = splits.user_split(clean, CONFIG.test_size, CONFIG.seed)
    return retention.window_lengths(clean, split, start_ms, end_ms, observation_days, label_days)
