"""Daily activity timeline, arrival lateness and late-line merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.config import AUTH_CANCELLED, HOUR_MS, LOG_COLUMN_NAMES
from retentio.functions.columns import floor_div, utc_date


def daily_activity(clean: DataFrame) -> DataFrame:
    """(day, events, cancellations) per UTC date of ts; null and zero ts skipped."""
    rows = clean.filter(F.col("ts").isNotNull() & (F.col("ts") != 0))
    return rows.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("auth") == F.lit(AUTH_CANCELLED)).alias("cancellations"))


def daily_event_summary(daily: DataFrame) -> DataFrame:
    """Covered days, totals, mean, exact median, extremes and population deviation of daily events."""
    return daily.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        (F.datediff(F.max("day"), F.min("day")) + 1).cast("bigint").alias("span_days"),
        F.count("*").alias("active_days"), F.sum("events").cast("bigint").alias("total_events"),
        F.avg("events").alias("mean_events"), F.median("events").cast("double").alias("median_events"),
        F.min("events").alias("min_events"), F.max("events").alias("max_events"),
        F.stddev_pop("events").alias("std_events"))


def daily_cancel_summary(daily: DataFrame) -> DataFrame:
    """Total cancellations, days with and without any, mean on days with any, daily maximum."""
    s = daily.agg(F.coalesce(F.sum("cancellations"), F.lit(0)).cast("bigint").alias("total_cancellations"),
                  F.count_if(F.col("cancellations") > 0).alias("days_with"),
                  F.count_if(F.col("cancellations") <= 0).alias("days_without"),
                  F.coalesce(F.max("cancellations"), F.lit(0)).cast("bigint").alias("max_per_day"))
    return s.select("total_cancellations", "days_with", "days_without",
                    F.when(F.col("days_with") > 0, F.col("total_cancellations") / F.col("days_with"))
                    .otherwise(F.lit(0.0)).alias("mean_on_days_with"), "max_per_day")


def lateness(log: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Rows with ts > 0 and their lateness: max ts of rows with a smaller seq minus ts, at least 0.

    The running maximum over seq order is computed per seq bucket and carried
    across buckets by a small per-bucket summary, so no task holds the log.
    """
    rows = log.filter(F.col("ts") > 0).select("seq", "ts").withColumn("__b", floor_div(F.col("seq"), bucket_size))
    before = Window.partitionBy("__b").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("__local", F.max("ts").over(before))
    per_bucket = rows.groupBy("__b").agg(F.max("ts").alias("__bmax"))
    carry = per_bucket.select("__b", F.max("__bmax").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    prior = F.greatest(F.col("__local"), F.col("__carry"))
    return (local.join(F.broadcast(carry), "__b", "left")
            .select("seq", "ts", F.greatest(F.coalesce(prior - F.col("ts"), F.lit(0)), F.lit(0))
                    .cast("bigint").alias("lateness")))


def late_row_report(log: DataFrame, late_ms: int = HOUR_MS, bucket_size: int = 1 << 20) -> DataFrame:
    """Per UTC day of ts: rows, rows later than `late_ms`, and the largest lateness."""
    late = lateness(log, bucket_size)
    return late.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("lateness") > late_ms).alias("late_rows"),
        F.max("lateness").alias("max_lateness_ms"))


def merge_first_delivery(log: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Upsert keyed by seq: the loaded log's row wins, else the first line by (file_name, line_no)."""
    cols = list(LOG_COLUMN_NAMES)
    loaded = log.select(F.lit(0).alias("__src"), F.lit(None).cast("string").alias("__file"),
                        F.lit(None).cast("int").alias("__line"), *cols)
    landed = parsed_lines.filter(F.col("seq").isNotNull()).select(
        F.lit(1).alias("__src"), F.col("file_name").alias("__file"), F.col("line_no").alias("__line"), *cols)
    both = loaded.unionByName(landed).filter(F.col("seq").isNotNull())
    win = both.groupBy("seq").agg(F.min_by(F.struct(*cols), F.struct("__src", "__file", "__line")).alias("r"))
    return win.select("r.*")
