"""Point-in-time windows: cutoff schedule, observation windows, active users and labels.

A row belongs to the observation window of cutoff C when C - window <= ts < C.
With weekly cutoffs and a 28-day window a row lies in at most four windows, so
rows are matched to cutoffs by exploding the (literal, fixed-size) list of
cutoffs whose window holds them: a projection, with no join and no shuffle.
Of a log stored by day, only the days that some window needs are read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import LOG_COLUMN_NAMES, PAGE_CANCEL_CONFIRM


def _cutoff_array(cutoffs) -> F.Column:
    return F.array(*[F.lit(int(c)).cast("bigint") for c in cutoffs])


def cutoffs_containing(ts: F.Column, cutoffs, before_ms: int, after_ms: int) -> F.Column:
    """Array of the cutoffs c with c - before_ms <= ts < c + after_ms."""
    return F.filter(_cutoff_array(cutoffs),
                    lambda c: (c - F.lit(before_ms) <= ts) & (ts < c + F.lit(after_ms)))


def rows_between(rows: DataFrame, low_ms: int, high_ms: int) -> DataFrame:
    """Rows with low_ms <= ts < high_ms. Of a table partitioned by `day`, only the days in between are read."""
    ts = F.col("ts")
    kept = rows.filter((ts >= F.lit(int(low_ms))) & (ts < F.lit(int(high_ms))))
    if "day" not in rows.columns:
        return kept
    first, last = (datetime.fromtimestamp(ms // 1000, timezone.utc).date() for ms in (low_ms, high_ms - 1))
    return kept.filter(F.col("day").between(F.lit(first), F.lit(last)))


def schedule_frame(spark: SparkSession, cutoffs) -> DataFrame:
    """Small table (fold, cutoff): folds numbered from 1 in cutoff order."""
    rows = [(i + 1, int(c)) for i, c in enumerate(cutoffs)]
    return spark.createDataFrame(rows, "fold int, cutoff bigint")


def observation_window(clean: DataFrame, schedule, columns=LOG_COLUMN_NAMES) -> DataFrame:
    """One row per clean row and cutoff whose window holds it: cutoff, then `columns`."""
    cutoffs = schedule.cutoffs
    return (rows_between(clean, min(cutoffs) - schedule.window_ms, max(cutoffs))
            .select(F.explode(cutoffs_containing(F.col("ts"), cutoffs, schedule.window_ms, 0)).alias("cutoff"),
                    *columns))


def window_summary(window_rows: DataFrame) -> DataFrame:
    """Per (cutoff, userId): rows and whether a cancellation confirmation falls in the window."""
    return window_rows.groupBy("cutoff", "userId").agg(
        F.count("*").alias("rows"),
        F.max(F.coalesce(F.col("page") == F.lit(PAGE_CANCEL_CONFIRM), F.lit(False))).alias("cancelled"))


def active_users(window_rows: DataFrame) -> DataFrame:
    """(cutoff, userId, rows) for users with window rows and no in-window cancellation."""
    return window_summary(window_rows).filter(~F.col("cancelled")).select("cutoff", "userId", "rows")


def churn_labels(clean: DataFrame, schedule) -> DataFrame:
    """(cutoff, userId, churn) for every user with a clean row before the cutoff.

    churn = 1 when a cancellation confirmation falls in [C, C + label window).
    The per-user table is one row per user, so the labels never touch the
    event rows again after two partial aggregations.
    """
    cutoffs = schedule.cutoffs
    ts = F.col("ts")
    first_seen = clean.filter(ts.isNotNull()).groupBy("userId").agg(F.min("ts").alias("first_ts"))
    pairs = first_seen.select(
        F.explode(F.filter(_cutoff_array(cutoffs), lambda c: F.col("first_ts") < c)).alias("cutoff"),
        "userId")
    churned = (rows_between(clean, min(cutoffs), max(cutoffs) + schedule.label_ms)
               .filter(F.col("page") == F.lit(PAGE_CANCEL_CONFIRM))
               .select(F.explode(cutoffs_containing(ts, cutoffs, 0, schedule.label_ms)).alias("cutoff"), "userId")
               .distinct().withColumn("churn", F.lit(1)))
    return (pairs.join(churned, ["cutoff", "userId"], "left")
            .select("cutoff", "userId", F.coalesce(F.col("churn"), F.lit(0)).cast("int").alias("churn")))


def cutoff_schedule(clean: DataFrame, schedule) -> DataFrame:
    """(fold, cutoff, cutoff_time, window_rows, label_rows) for each fold of the schedule."""
    spark = clean.sparkSession
    cutoffs = schedule.cutoffs
    ts = F.col("ts")
    lo = min(cutoffs) - schedule.window_ms
    hi = max(cutoffs) + schedule.label_ms
    rows = rows_between(clean, lo, hi).select("ts")
    in_window = rows.select(F.explode(cutoffs_containing(ts, cutoffs, schedule.window_ms, 0)).alias("cutoff"),
                            F.lit(1).alias("w"), F.lit(0).alias("l"))
    in_label = rows.select(F.explode(cutoffs_containing(ts, cutoffs, 0, schedule.label_ms)).alias("cutoff"),
                           F.lit(0).alias("w"), F.lit(1).alias("l"))
    counts = in_window.unionByName(in_label).groupBy("cutoff").agg(
        F.sum("w").cast("bigint").alias("window_rows"), F.sum("l").cast("bigint").alias("label_rows"))
    return (schedule_frame(spark, cutoffs).join(F.broadcast(counts), "cutoff", "left")
            .select("fold", "cutoff", F.timestamp_millis("cutoff").alias("cutoff_time"),
                    F.coalesce("window_rows", F.lit(0)).cast("bigint").alias("window_rows"),
                    F.coalesce("label_rows", F.lit(0)).cast("bigint").alias("label_rows")))
