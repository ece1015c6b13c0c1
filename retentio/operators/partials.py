"""Partial results of the rows in overlapping windows, each row counted once.

All window edges of a schedule cut time into intervals, and every interval lies
wholly inside or outside each window. So rows are aggregated per user, interval,
session and hour first, and only these few partial results are repeated for the
windows that hold them. Counts add up; first and last times merge. Values that
depend on single rows (a user's first row, or the two halves of their activity)
read the rows of those hours again, and no others.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.config import (DAY_MS, HOUR_MS, PAGE_ADVERT, PAGE_CANCEL_CONFIRM, PAGE_SONG, PAGE_THUMBS_DOWN,
                             PAGE_THUMBS_UP)
from retentio.functions.columns import floor_div
from retentio.operators.windows import cutoffs_containing, rows_between
from retentio.session import materialize

KEYS = ("cutoff", "userId")

# Columns of the clean log that the partial results read.
COLUMNS = ("seq", "ts", "userId", "sessionId", "page", "level", "gender", "location", "registration", "userAgent",
           "status", "artist", "song", "length")

# Pages counted per window (column suffix, page name).
PAGE_COUNTS = (
    ("songs", PAGE_SONG), ("thumbs_up", PAGE_THUMBS_UP), ("thumbs_down", PAGE_THUMBS_DOWN),
    ("advert", PAGE_ADVERT), ("add_friend", "Add Friend"), ("add_to_playlist", "Add to Playlist"),
    ("about", "About"), ("settings", "Settings"), ("help", "Help"), ("downgrade", "Downgrade"),
    ("upgrade", "Upgrade"), ("submit_downgrade", "Submit Downgrade"), ("submit_upgrade", "Submit Upgrade"),
    ("home", "Home"), ("logout", "Logout"), ("login", "Login"), ("error", "Error"),
    ("save_settings", "Save Settings"), ("submit_registration", "Submit Registration"),
    ("cancel_confirm", PAGE_CANCEL_CONFIRM),
)
STATUS_CODES = (404, 307, 200)
_MOBILE_WORDS = ("mobile", "android", "iphone", "ipad")
_DESKTOP_WORDS = ("windows", "macintosh", "x11")


def _any_word(text: Column, words) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | text.contains(w)
    return F.coalesce(out, F.lit(False))


def weekday_of(day: Column) -> Column:
    """Weekday of a day number, Monday 0 to Sunday 6."""
    return F.pmod(day + F.lit(3), F.lit(7))


class WindowPartials:
    """The rows of a clean log in the windows of `schedule`, and what is known about them.

    `rows` holds single rows with their interval; `per_cutoff` repeats partial
    results (with a column `interval`) for every cutoff whose window holds them.
    """

    def __init__(self, clean: DataFrame, schedule):
        self.clean, self.schedule = clean, schedule
        cutoffs = schedule.cutoffs
        edges = sorted({*cutoffs, *(c - schedule.window_ms for c in cutoffs)})
        interval = F.lit(edges[0])
        for edge in edges[1:]:
            interval = F.when(F.col("ts") >= F.lit(edge), F.lit(edge)).otherwise(interval)
        self.rows = rows_between(clean, edges[0], edges[-1]).select(
            *COLUMNS, interval.cast("bigint").alias("interval"), floor_div(F.col("ts"), HOUR_MS).alias("hour"))

    def per_cutoff(self, partial: DataFrame) -> DataFrame:
        containing = cutoffs_containing(F.col("interval"), self.schedule.cutoffs, self.schedule.window_ms, 0)
        return partial.select(F.explode(containing).alias("cutoff"), *[c for c in partial.columns if c != "interval"])

    def counts_per_cutoff(self, rows: DataFrame, name: str, *by: str) -> DataFrame:
        """Rows in the window of each cutoff per value of `by`, where there are any.

        All windows are counted side by side, so a value that lies in several is moved once.
        """
        interval, window = F.col("interval"), self.schedule.window_ms
        counts = rows.groupBy(*by).agg(*[F.count_if((interval >= F.lit(c - window)) & (interval < F.lit(c))).alias(f"__{c}")
                                         for c in self.schedule.cutoffs])
        found = F.explode(F.array(*[F.struct(F.lit(c).cast("bigint").alias("cutoff"), F.col(f"__{c}").alias(name))
                                    for c in self.schedule.cutoffs])).alias("__found")
        return counts.select(found, *by).filter(F.col(f"__found.{name}") > 0).select("__found.cutoff", *by, f"__found.{name}")

    @cached_property
    def hours(self) -> DataFrame:
        """Counts and times per user, interval, session and hour since 1970; fixed-width buffers only."""
        page, agent = F.col("page"), F.lower(F.col("userAgent"))
        mobile = _any_word(agent, _MOBILE_WORDS)
        level = F.when(F.col("level").isNotNull(), F.xxhash64("level"))
        # Decimals add up to the same sum in any order.
        length = F.when(page == F.lit(PAGE_SONG), F.col("length").try_cast("decimal(18,8)"))
        return materialize(self.rows.groupBy("userId", "interval", "sessionId", "hour").agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(page == F.lit(name)).alias(f"n_{key}") for key, name in PAGE_COUNTS],
            *[F.count_if(F.col("status") == code).alias(f"n_{code}") for code in STATUS_CODES],
            F.sum(length).alias("length_sum"), F.count(length).alias("length_count"),
            F.max(mobile).alias("any_mobile"), F.max(~mobile & _any_word(agent, _DESKTOP_WORDS)).alias("any_desktop"),
            F.min(level).alias("level_low"), F.max(level).alias("level_high"),
            F.min("ts").alias("t0"), F.max("ts").alias("t1"),
            F.min(F.when(F.col("registration").isNotNull(), F.col("ts"))).alias("t_reg")))

    @cached_property
    def users(self) -> DataFrame:
        """Users without a cancellation in their window: counts and times per cutoff and user."""
        sums = ["n_rows", *[f"n_{key}" for key, _ in PAGE_COUNTS], *[f"n_{code}" for code in STATUS_CODES],
                "length_sum", "length_count"]
        weekend = weekday_of(floor_div(F.col("hour"), DAY_MS // HOUR_MS)) >= 5
        merged = self.per_cutoff(self.hours).groupBy(*KEYS).agg(
            *[F.sum(c).alias(c) for c in sums], F.coalesce(F.sum(F.when(weekend, F.col("n_rows"))), F.lit(0)).alias("n_weekend"),
            *[F.max(c).alias(c) for c in ("any_mobile", "any_desktop", "level_high", "t1")],
            *[F.min(c).alias(c) for c in ("level_low", "t0", "t_reg")])
        return materialize(merged.filter(F.col("n_cancel_confirm") == 0))

    @cached_property
    def sessions(self) -> DataFrame:
        """Songs, first and last time per cutoff, user and session."""
        return materialize(
            self.per_cutoff(self.hours).filter(F.col("sessionId").isNotNull()).groupBy(*KEYS, "sessionId")
            .agg(F.sum("n_songs").alias("songs"), F.min("t0").alias("s_min"), F.max("t1").alias("s_max")))

    @cached_property
    def days(self) -> DataFrame:
        """Rows, first and last time per cutoff, user and UTC day."""
        return (self.per_cutoff(self.hours).groupBy(*KEYS, floor_div(F.col("hour"), DAY_MS // HOUR_MS).alias("day"))
                .agg(F.sum("n_rows").alias("rows"), F.min("t0").alias("d_min"), F.max("t1").alias("d_max")))

    @cached_property
    def middles(self) -> DataFrame:
        """Twice the middle of each user's time span, and the hour that holds it."""
        both = F.col("t0") + F.col("t1")
        return self.users.select(*KEYS, both.alias("mid2"), floor_div(both, 2 * HOUR_MS).alias("mid_hour"))

    @cached_property
    def single_rows(self) -> DataFrame:
        """The rows per cutoff of the hours in which a user's first, last or middle moment lies."""
        times = F.array("t0", "t1", "t_reg", floor_div(F.col("t0") + F.col("t1"), 2))
        wanted = self.users.select("userId", F.explode(F.array_distinct(F.transform(times, lambda t: floor_div(t, HOUR_MS))))
                                   .alias("hour")).distinct()
        rows = self.rows.select("userId", "interval", "hour", "seq", "ts", "page", "gender", "location", "level", "registration")
        return self.per_cutoff(materialize(rows.join(wanted, ["userId", "hour"], "left_semi")))
