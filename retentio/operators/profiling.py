"""Profiling of the activity log: session reuse, returns after cancelling, overview, cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.config import AUTH_CANCELLED, AUTH_LOGGED_IN, LOG_COLUMN_NAMES
from retentio.functions.columns import day_number
from retentio.session import materialize


def session_users(log: DataFrame) -> DataFrame:
    """Per sessionId: distinct userId values as stored ('' counts) in code-point order, and their number.

    Distinct (session, user) pairs are reduced map-side first, so a session's
    rows never gather in one task; only its distinct users do.
    """
    pairs = log.filter(F.col("sessionId").isNotNull() & F.col("userId").isNotNull()) \
        .select("sessionId", "userId").distinct()
    return pairs.groupBy("sessionId").agg(F.array_sort(F.collect_list("userId")).alias("users"),
                                          F.count("*").alias("n_users"))


def session_mapping_summary(per_session: DataFrame) -> DataFrame:
    """One row: total, single-user and multi-user sessions, shares, and can_reassign."""
    s = per_session.agg(F.count("*").alias("total_sessions"),
                        F.count_if(F.col("n_users") == 1).alias("single_user_sessions"),
                        F.count_if(F.col("n_users") >= 2).alias("multi_user_sessions"))

    def share(c):
        return F.when(F.col("total_sessions") > 0, F.col(c) / F.col("total_sessions")).otherwise(F.lit(0.0))

    return s.select("total_sessions", "single_user_sessions", "multi_user_sessions",
                    share("single_user_sessions").alias("single_user_share"),
                    share("multi_user_sessions").alias("multi_user_share"),
                    (F.col("multi_user_sessions") == 0).alias("can_reassign"))


def session_conflicts_top(log: DataFrame, per_session: DataFrame, top: int = 5) -> DataFrame:
    """The `top` shared sessions with most users; ties by the session's smallest seq."""
    first_seq = log.filter(F.col("sessionId").isNotNull()).groupBy("sessionId").agg(F.min("seq").alias("first_seq"))
    shared = per_session.filter(F.col("n_users") >= 2).join(first_seq, "sessionId")
    best = shared.orderBy(F.col("n_users").desc(), F.col("first_seq"), F.col("sessionId")).limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.col("n_users").desc(), "first_seq", "sessionId"))
                       .cast("int").alias("rank"), "sessionId", "n_users", "users")


def returned_after_cancel(log: DataFrame) -> DataFrame:
    """Users with a Logged In row after their last Cancelled row in (ts, seq) order.

    Logins are counted per user and day first. Single rows are compared for the
    day of the cancellation only, so no user's log gathers in one task.
    """
    rows = log.filter(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull())
    last_cancel = materialize(rows.filter(F.col("auth") == F.lit(AUTH_CANCELLED)).groupBy("userId").agg(
        F.max(F.struct("ts", "seq", "sessionId", "page")).alias("c"))).withColumn("day", day_number(F.col("c.ts")))
    logins = rows.filter(F.col("auth") == F.lit(AUTH_LOGGED_IN)).select("userId", "ts", "seq", day_number(F.col("ts")).alias("day"))
    days = last_cancel.select("userId", F.col("day").alias("cancel_day"))
    later = (logins.groupBy("userId", "day").agg(F.count("*").alias("n")).join(days, "userId")
             .filter(F.col("day") > F.col("cancel_day")).select("userId", "n"))
    same_day = (logins.join(last_cancel, ["userId", "day"])
                .filter(F.struct("ts", "seq") > F.struct(F.col("c.ts"), F.col("c.seq"))).select("userId", F.lit(1).alias("n")))
    counts = later.unionByName(same_day).groupBy("userId").agg(F.sum("n").alias("logins_after"))
    return counts.join(last_cancel, "userId").select(
        "userId", F.col("c.ts").alias("cancel_ts"), F.col("c.sessionId").alias("cancel_session"),
        F.col("c.page").alias("cancel_page"), "logins_after")


def log_overview(log: DataFrame) -> DataFrame:
    """One row: events, distinct users, first and last non-null ts."""
    return log.agg(F.count("*").alias("events"), F.count_distinct("userId").alias("users"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def approx_profile_cardinality(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, exact nulls and a HyperLogLog++ estimate of distinct non-null values.

    One aggregation pass over the log; the relative standard deviation `rsd`
    keeps estimates well inside 5% of the exact counts.
    """
    aggs = [F.count("*").alias("n_rows")]
    for c in LOG_COLUMN_NAMES:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"nd_{c}"))
    one = log.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("n_rows").alias("n_rows"), F.col(f"null_{c}").alias("n_null"),
                 F.col(f"nd_{c}").cast("double").alias("n_distinct_approx")) for c in LOG_COLUMN_NAMES])).alias("r")
    ).select("r.*")
