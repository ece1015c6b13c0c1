"""How long accounts stay subscribed, and how window lengths divide a log's users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.config import DAY_MS, PAGE_CANCEL_CONFIRM, WEEK_MS, ExplicitSchedule
from retentio.functions.columns import floor_div
from retentio.operators.windows import active_users, cutoffs_containing, observation_window, rows_between


def retention_curve(clean: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Share of accounts still subscribed after each week of account age: account_week, at_risk, cancelled, retained.

    A user is observed from their registration, or `start_ms` if that is later,
    to their last cancellation in the period, or its end. Users who registered
    before the period count from the week of age in which it finds them.
    `retained` is the product of the weekly shares of users who stayed.
    """
    ts = F.col("ts")
    cancelled = (F.col("page") == F.lit(PAGE_CANCEL_CONFIRM)) & (ts >= F.lit(start_ms)) & (ts < F.lit(end_ms))
    users = clean.groupBy("userId").agg(F.min("registration").alias("r"), F.max(F.when(cancelled, ts)).alias("left"))
    seen = users.filter(F.col("r").isNotNull()).select(
        "r", F.greatest("r", F.lit(start_ms)).alias("from"), F.coalesce("left", F.lit(end_ms - 1)).alias("to"),
        F.col("left").isNotNull().cast("int").alias("left")).filter(F.col("from") <= F.col("to"))

    def week(moment: str):
        return floor_div(F.col(moment) - F.col("r"), WEEK_MS)

    # A user enters in one week and leaves after another, so nobody is repeated for the weeks in between.
    events = seen.select(F.inline(F.array(
        F.struct(week("from").alias("week"), F.lit(1).alias("change"), F.lit(0).alias("cancelled")),
        F.struct(week("to").alias("week"), F.lit(0).alias("change"), F.col("left").alias("cancelled")),
        F.struct((week("to") + 1).alias("week"), F.lit(-1).alias("change"), F.lit(0).alias("cancelled")))))
    changes = events.groupBy("week").agg(F.sum("change").alias("change"), F.sum("cancelled").alias("cancelled"))
    first, last = seen.agg(F.min(week("from")), F.max(week("to"))).first()
    weeks = clean.sparkSession.range(first or 0, (last if last is not None else -1) + 1).withColumnRenamed("id", "week")
    order = Window.orderBy("week")  # one row per week of account age
    at_risk = weeks.join(changes, "week", "left").select(
        "week", F.sum(F.coalesce("change", F.lit(0))).over(order).alias("at_risk"),
        F.coalesce("cancelled", F.lit(0)).alias("cancelled")).filter("at_risk > 0")
    return at_risk.select(F.col("week").cast("int").alias("account_week"), "at_risk", "cancelled",
                          F.product(1 - F.col("cancelled") / F.col("at_risk")).over(order).alias("retained"))


def window_lengths(clean: DataFrame, split: DataFrame, start_ms: int, end_ms: int, observation_days=(28, 30),
                   label_days=(7, 14, 30)) -> DataFrame:
    """Users and churners that each pair of window lengths leaves per weekly cutoff.

    `split` gives every user's side. Columns: observation_days, label_days,
    cutoff, train_users, test_users, train_churners, test_churners,
    label_complete (the log covers the label window) and usable (both sides have
    users, the training side churners).
    """
    spark = clean.sparkSession
    cutoffs = {days: tuple(range(start_ms + days * DAY_MS, end_ms, WEEK_MS)) for days in observation_days}
    grid = spark.createDataFrame(
        [(days, label, c, c + label * DAY_MS <= end_ms) for days in observation_days for label in label_days
         for c in cutoffs[days]], "observation_days int, label_days int, cutoff bigint, label_complete boolean")
    moments = sorted({c for all_of in cutoffs.values() for c in all_of})
    if not moments:
        moments = [start_ms]
    active = None
    for days in observation_days:
        schedule = ExplicitSchedule(cutoffs[days] or (start_ms,), days * DAY_MS)
        found = active_users(observation_window(clean, schedule, ("userId", "page"))).select(
            F.lit(days).alias("observation_days"), "cutoff", "userId")
        active = found if active is None else active.unionByName(found)
    cancels = rows_between(clean, moments[0], moments[-1] + max(label_days) * DAY_MS).filter(
        F.col("page") == F.lit(PAGE_CANCEL_CONFIRM))
    labels = F.array(*[F.struct(F.lit(label).alias("label_days"), cutoffs_containing(
        F.col("ts"), moments, 0, label * DAY_MS).alias("cutoffs")) for label in label_days])
    churned = cancels.select("userId", F.inline(labels)).select(
        "userId", "label_days", F.explode("cutoffs").alias("cutoff")).distinct().withColumn("churn", F.lit(True))
    pairs = (active.join(split, "userId").withColumn("label_days", F.explode(F.array(*map(F.lit, label_days))))
             .join(churned, ["userId", "cutoff", "label_days"], "left"))
    churn = F.col("churn").isNotNull()
    sides = [(f"{side}_{kind}", (F.col("split") == side) & keep) for kind, keep in (("users", F.lit(True)), ("churners", churn))
             for side in ("train", "test")]
    counts = pairs.groupBy("observation_days", "label_days", "cutoff").agg(*[F.count_if(c).alias(n) for n, c in sides])
    table = grid.join(counts, ["observation_days", "label_days", "cutoff"], "left").fillna(0)
    return table.select("observation_days", "label_days", "cutoff", *[n for n, _ in sides], "label_complete", (
        (F.col("train_users") > 0) & (F.col("test_users") > 0) & (F.col("train_churners") > 0)).alias("usable"))
