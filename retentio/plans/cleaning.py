"""Cleaning jobs over a data folder holding ``listen_log.parquet``.

Each query function takes (spark, data_dir) and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over a table named
``listen_log``; tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retentio.config import LOG_COLUMN_NAMES
from retentio.operators import cleaning
from retentio.session import new_folder
from retentio.sources.jsonl import write_jsonl
from retentio.sources.tables import read_by_day, read_log, write_by_day

# --- The same results in SQL (checked by the tests in DuckDB) ------------------------------------

# Prepared log (u, ts0, guest, a row id) and the session segments, as CTE text.
PREPARED_LOG_CTE = r"""
prepared AS (
  SELECT *, coalesce(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '') AS u,
         coalesce(ts, 0) AS ts0, coalesce(auth = 'Guest', false) AS guest,
         row_number() OVER () AS rid
  FROM listen_log),
anchor_rows AS (
  SELECT sessionId, ts0, seq, u, itemInSession,
         lag(u) OVER w AS prev_u, lag(itemInSession) OVER w AS prev_item,
         row_number() OVER w AS pos
  FROM prepared
  WHERE NOT guest AND sessionId IS NOT NULL AND itemInSession IS NOT NULL AND u <> ''
  WINDOW w AS (PARTITION BY sessionId ORDER BY ts0, seq)),
starts AS (
  SELECT sessionId, ts0 AS start_ts, seq, u FROM anchor_rows
  WHERE pos = 1 OR itemInSession < prev_item OR u <> prev_u),
segments AS (
  SELECT sessionId,
         CAST(row_number() OVER (PARTITION BY sessionId ORDER BY start_ts, seq) AS INTEGER) AS segment_no,
         u AS userId, start_ts,
         lead(start_ts) OVER (PARTITION BY sessionId ORDER BY start_ts, seq) - 1 AS end_ts
  FROM starts),
cancels AS (
  SELECT u, max(ts0) AS cancel_ts FROM prepared WHERE auth = 'Cancelled' AND u <> '' GROUP BY u),
fills AS (
  SELECT b.rid, arg_min(s.userId, s.segment_no) AS fill_u
  FROM prepared b JOIN segments s
    ON s.sessionId = b.sessionId AND s.start_ts <= b.ts0 AND (s.end_ts IS NULL OR b.ts0 <= s.end_ts)
  WHERE NOT b.guest AND b.u = ''
  GROUP BY b.rid),
outcomes AS (
  SELECT p.*,
         CASE WHEN p.guest THEN 'guest'
              WHEN p.u <> '' AND p.ts0 > c.cancel_ts THEN 'after_cancel'
              WHEN p.u <> '' THEN 'kept'
              WHEN f.fill_u IS NOT NULL THEN 'filled'
              ELSE 'unfillable' END AS outcome,
         CASE WHEN p.guest THEN NULL WHEN p.u <> '' THEN p.u ELSE f.fill_u END AS resolved_userId
  FROM prepared p LEFT JOIN cancels c ON c.u = p.u LEFT JOIN fills f ON f.rid = p.rid),
clean_log AS (
  SELECT seq, ts, resolved_userId AS userId, sessionId, page, auth, level, itemInSession, song,
         artist, length, location, userAgent, gender, registration, firstName, lastName, method,
         status
  FROM outcomes WHERE outcome IN ('kept', 'filled'))
"""

CLEAN_ROW_OUTCOMES_SQL = "WITH " + PREPARED_LOG_CTE + """
SELECT seq, outcome, resolved_userId FROM outcomes
"""

CLEAN_LOG_BY_DAY_SQL = "WITH " + PREPARED_LOG_CTE + """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, * FROM clean_log
"""

CLEAN_ACTIVITY_LOG_SQL = "WITH " + PREPARED_LOG_CTE + """
SELECT * FROM clean_log
"""

SESSION_SEGMENTS_SQL = "WITH " + PREPARED_LOG_CTE + """
SELECT sessionId, segment_no, userId, start_ts, end_ts FROM segments
"""

CANCELLATION_TIMES_SQL = r"""
SELECT trim_u AS userId, max(ts) AS cancel_ts
FROM (SELECT regexp_replace(userId, '^\s+|\s+$', '', 'g') AS trim_u, ts, auth FROM listen_log)
WHERE auth = 'Cancelled' AND trim_u IS NOT NULL AND trim_u <> '' AND ts IS NOT NULL
GROUP BY trim_u
"""

CLEAN_AUDIT_SQL = "WITH " + PREPARED_LOG_CTE + r""",
o AS (
  SELECT count(*) AS total_lines,
         count(*) FILTER (WHERE outcome = 'guest') AS guest_removed,
         count(*) FILTER (WHERE NOT guest AND u = '') AS empty_userId_found,
         count(*) FILTER (WHERE outcome = 'filled') AS empty_userId_filled,
         count(*) FILTER (WHERE outcome = 'unfillable') AS unfillable,
         count(*) FILTER (WHERE outcome = 'after_cancel') AS after_cancel,
         count(*) FILTER (WHERE outcome IN ('kept', 'filled')) AS written
  FROM outcomes),
s AS (
  SELECT count(*) AS n_seg, count(*) FILTER (WHERE segment_no > 1) AS resets,
         count(DISTINCT sessionId) AS n_sessions FROM segments)
SELECT CAST(total_lines AS BIGINT) AS total_lines, CAST(guest_removed AS BIGINT) AS guest_removed,
       CAST(empty_userId_found AS BIGINT) AS empty_userId_found,
       CAST(empty_userId_filled AS BIGINT) AS empty_userId_filled,
       CAST(unfillable AS BIGINT) AS empty_userId_unfillable,
       CAST(unfillable AS BIGINT) AS unfillable_removed,
       CAST(written AS BIGINT) AS records_written, CAST(n_seg AS BIGINT) AS segments_created,
       CAST(resets AS BIGINT) AS resets_detected,
       CAST((SELECT count(DISTINCT trim_u) FROM (
           SELECT regexp_replace(userId, '^\s+|\s+$', '', 'g') AS trim_u FROM listen_log
           WHERE auth = 'Cancelled' AND ts IS NOT NULL) WHERE trim_u IS NOT NULL AND trim_u <> '')
            AS BIGINT) AS cancelled_users,
       CAST(after_cancel AS BIGINT) AS records_after_cancellation,
       CAST(total_lines - written AS BIGINT) AS total_removed,
       CAST(n_sessions AS BIGINT) AS sessions_with_segments,
       CASE WHEN total_lines > 0 THEN written / total_lines ELSE 0.0 END AS retention
FROM o, s
"""

DEDUPE_REPLAYS_SQL = """
SELECT DISTINCT ON (seq) * FROM listen_log
"""

# --- Queries ------------------------------------------------------------------------------------


def store_clean(log: DataFrame, columns=LOG_COLUMN_NAMES) -> DataFrame:
    """`day` and `columns` of the clean log, computed once and stored by day for steps that read it repeatedly."""
    path = new_folder(log.sparkSession, "clean-log")
    write_by_day(cleaning.clean_log(log), path, columns)
    return read_by_day(log.sparkSession, path, columns)


def clean_table(spark: SparkSession, data_dir: str, columns=LOG_COLUMN_NAMES) -> DataFrame:
    """The clean log of `data_dir`, stored by day (see `store_clean`)."""
    return store_clean(read_log(spark, data_dir), columns)


def clean_log_by_day(spark: SparkSession, data_dir: str, first_day: date | None = None, last_day: date | None = None,
                     path: str | None = None) -> DataFrame:
    """The clean log with its UTC day, whole or from first_day to last_day.

    Reads the day-partitioned table at `path`; without one, cleans the log of
    `data_dir` and stores it first.
    """
    if path is None:
        path = new_folder(spark, "clean-log")
        write_by_day(cleaning.clean_log(read_log(spark, data_dir)), path)
    return read_by_day(spark, path, first_day=first_day, last_day=last_day)


def clean_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean activity log: guests and post-cancellation rows removed, blank ids recovered."""
    return cleaning.clean_log(read_log(spark, data_dir))


def clean_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with what cleaning does to it: seq, outcome, resolved_userId."""
    return cleaning.row_outcomes(read_log(spark, data_dir)).select("seq", "outcome", "resolved_userId")


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user time segments of reused session ids."""
    return cleaning.session_segments(read_log(spark, data_dir))


def cancellation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified user's last cancellation time."""
    return cleaning.cancellation_times(read_log(spark, data_dir))


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of cleaning counters."""
    return cleaning.clean_audit(read_log(spark, data_dir))


def dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log with re-delivered copies removed, one row per seq."""
    return cleaning.dedupe_replays(read_log(spark, data_dir))


# --- Batch job ----------------------------------------------------------------------------------


def run_cleaning_job(log: DataFrame, out_dir: str, jsonl_dir: str | None = None) -> DataFrame:
    """Clean `log` and write the results under `out_dir`; returns the audit row.

    Writes ``clean_log`` (Parquet partitioned by UTC day), ``row_outcomes``,
    ``session_segments`` and ``clean_audit``, and with `jsonl_dir` the clean log
    as JSON Lines in (ts, seq) order too. Every write replaces its folder, so a
    re-run never appends twice.
    """
    outcomes = cleaning.row_outcomes(log)
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/row_outcomes")
    stored = log.sparkSession.read.parquet(f"{out_dir}/row_outcomes")
    write_by_day(cleaning.clean_from_outcomes(stored), f"{out_dir}/clean_log")
    segments = cleaning.session_segments(log)
    segments.write.mode("overwrite").parquet(f"{out_dir}/session_segments")
    cleaning.clean_audit(log).write.mode("overwrite").parquet(f"{out_dir}/clean_audit")
    if jsonl_dir:
        write_jsonl(cleaning.clean_from_outcomes(stored), jsonl_dir)
    return log.sparkSession.read.parquet(f"{out_dir}/clean_audit")
