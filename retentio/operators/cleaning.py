"""Cleaning and identity resolution of the activity log.

Rules, in precedence order:

* guest rows (auth = 'Guest') are dropped;
* rows of an identified user u (stripped userId, '' when null) with
  ts > cancel(u), the user's last cancellation time, are dropped;
* other identified rows are kept;
* blank-user rows take the user of the session segment that covers their ts,
  or are dropped when none does.

Session ids are reused by different users, so each session is split into
segments over its *anchors* (non-guest rows with a session, a counter and a
user) in (ts, seq) order: a segment starts at the first anchor and wherever the
counter drops or the user changes, and covers its start through the next
start minus 1 ms. A null ts counts as 0 throughout.

One pass over a few columns finds each user's last cancellation and the last
anchor of every session and day. With these at hand, each session and day is
scanned on its own, so a session that holds much of the log is spread over many
tasks, and one scan yields both the segment starts and the recovered users: the
segment that covers a row has the user of the last anchor before it. Identified
rows never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.config import AUTH_CANCELLED, AUTH_GUEST, DAY_MS, LOG_COLUMN_NAMES
from retentio.functions.columns import floor_div, user_key
from retentio.session import materialize, spread

SENT_CANCELLATIONS = 1_000_000
OUTCOMES = ("guest", "after_cancel", "kept", "filled", "unfillable")


def _prepared(log: DataFrame) -> DataFrame:
    """Log with the matching keys: u (stripped user), ts0 (ts, 0 when null), guest flag."""
    return (log.withColumn("__u", user_key(F.col("userId")))
            .withColumn("__ts0", F.coalesce(F.col("ts"), F.lit(0).cast("bigint")))
            .withColumn("__guest", F.coalesce(F.col("auth") == F.lit(AUTH_GUEST), F.lit(False))))


def _in_session() -> Column:
    """Rows that are an anchor of a session or look for one."""
    return ~F.col("__guest") & F.col("sessionId").isNotNull() & ((F.col("__u") == "") | F.col("itemInSession").isNotNull())


def _marks(prepared: DataFrame) -> DataFrame:
    """Two kinds of rows: a user's last cancellation, and the last anchor of a session on a day.

    Columns: user, cancel_ts and dated (cancellations with a ts), or sessionId,
    day, anchor (null on a day with blank rows only) and n (anchors and blank rows).
    """
    user, day = F.col("__u"), floor_div(F.col("__ts0"), DAY_MS)
    anchor = F.when(user != "", F.struct("__ts0", "seq", "itemInSession", "__u"))
    entries = F.array(
        F.struct(F.when((F.col("auth") == F.lit(AUTH_CANCELLED)) & (user != ""), user).alias("user"),
                 F.lit(None).cast("bigint").alias("sessionId"), F.lit(None).cast("bigint").alias("day"),
                 F.col("__ts0"), F.col("ts"), F.when(F.lit(False), anchor).alias("anchor")),
        F.struct(F.lit(None).cast("string").alias("user"), F.when(_in_session(), F.col("sessionId")).alias("sessionId"),
                 day.alias("day"), F.col("__ts0"), F.col("ts"), anchor.alias("anchor")))
    return (prepared.select(F.inline(entries)).filter("user IS NOT NULL OR sessionId IS NOT NULL")
            .groupBy("user", "sessionId", "day")
            .agg(F.max("__ts0").alias("cancel_ts"), F.count("ts").alias("dated"), F.max("anchor").alias("anchor"),
                 F.count("*").alias("n")))


def _scanned(prepared: DataFrame, marks: DataFrame) -> DataFrame:
    """Anchors and blank rows of all sessions, each with the anchor before it.

    Columns: sessionId, __ts0, seq, __u, __blank, __row (the log's columns, for
    blank rows only), __before (itemInSession and __u of the anchor) and __start
    (whether an anchor starts a segment). At equal ts anchors come first, so a
    blank row belongs to the new segment.
    """
    blank = F.col("__u") == ""
    anchor = F.struct("itemInSession", "__u")
    before = Window.partitionBy("sessionId", "__day").orderBy("__ts0", "__blank", "seq").rowsBetween(
        Window.unboundedPreceding, -1)
    days = Window.partitionBy("sessionId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = marks.filter("sessionId IS NOT NULL")
    carried = per_day.select(
        "sessionId", F.col("day").alias("__day"), F.last("anchor", ignorenulls=True).over(days).alias("__carried"))
    rows = prepared.filter(_in_session()).select(
        "sessionId", floor_div(F.col("__ts0"), DAY_MS).alias("__day"), "__ts0", "seq", "__u", "itemInSession",
        blank.alias("__blank"), F.when(blank, F.struct(*LOG_COLUMN_NAMES)).alias("__row"))
    last = F.col("__before")
    return (spread(rows, per_day.agg(F.sum("n")).first()[0] or 0, "sessionId", "__day").withColumn("__before", F.last(F.when(~F.col("__blank"), anchor), ignorenulls=True).over(before))
            .join(carried, ["sessionId", "__day"], "left")
            .withColumn("__before", F.coalesce(last, F.when(F.col("__carried").isNotNull(), F.struct(
                F.col("__carried.itemInSession").alias("itemInSession"), F.col("__carried.__u").alias("__u")))))
            .withColumn("__start", ~F.col("__blank") & (last.isNull() | (F.col("itemInSession") < last["itemInSession"])
                                                        | (F.col("__u") != last["__u"])))
            .select("sessionId", "__ts0", "seq", "__u", "__blank", "__row", "__before", "__start"))


def session_segments(log: DataFrame) -> DataFrame:
    """One row per segment: sessionId, segment_no, userId, start_ts, end_ts (null when open)."""
    p = _prepared(log)
    day = floor_div(F.col("__ts0"), DAY_MS)
    starts = materialize(_scanned(p, materialize(_marks(p))).filter("__start").select(
        "sessionId", "__ts0", "seq", F.col("__u").alias("userId"), day.alias("__day")))
    # Within a day by a window; across days by one row per session and day.
    order = Window.partitionBy("sessionId", "__day").orderBy("__ts0", "seq")
    days = Window.partitionBy("sessionId").orderBy("__day")
    per_day = (starts.groupBy("sessionId", "__day").agg(F.count("*").alias("__n"), F.min("__ts0").alias("__first"))
               .select("sessionId", "__day", F.lead("__first").over(days).alias("__later"),
                       F.sum("__n").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier")))
    return (starts.withColumn("__rank", F.row_number().over(order)).withColumn("__next", F.lead("__ts0").over(order))
            .join(per_day, ["sessionId", "__day"])
            .select("sessionId", (F.coalesce("__earlier", F.lit(0)) + F.col("__rank")).cast("int").alias("segment_no"),
                    "userId", F.col("__ts0").alias("start_ts"),
                    (F.coalesce("__next", "__later") - F.lit(1)).alias("end_ts")))


def cancellation_times(log: DataFrame) -> DataFrame:
    """Last cancellation per identified user: userId (stripped), cancel_ts. Rows with a null ts are ignored."""
    return (log.filter(F.col("auth") == F.lit(AUTH_CANCELLED))
            .select(user_key(F.col("userId")).alias("userId"), F.col("ts").alias("__ts"))
            .filter((F.col("userId") != "") & F.col("__ts").isNotNull())
            .groupBy("userId").agg(F.max("__ts").alias("cancel_ts")))


def _settled(prepared: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Outcomes that need no session: guests, identified rows and blank rows without a session."""
    named = ~F.col("__guest") & (F.col("__u") != "")
    # Other rows get a key of their own that no stripped user id equals, so they do not meet in one task.
    key = F.when(named, F.col("__u")).otherwise(F.concat(F.lit(" "), F.col("seq").cast("string")))
    cancel = cancellations.select(F.col("userId").alias("__key"), "cancel_ts")
    # Spark cannot tell how few cancellations there are; where they go to the log's rows, the log is neither moved nor sorted.
    if cancellations.count() <= SENT_CANCELLATIONS:
        cancel = F.broadcast(cancel)
    rows = prepared.filter(F.col("__guest") | (F.col("__u") != "") | F.col("sessionId").isNull())
    return (rows.withColumn("__key", key).join(cancel, "__key", "left")
            .select(*LOG_COLUMN_NAMES,
                    F.when(F.col("__guest"), "guest").when(~named, "unfillable")
                    .when(F.col("__ts0") > F.col("cancel_ts"), "after_cancel").otherwise("kept").alias("outcome"),
                    F.when(named, F.col("__u")).alias("resolved_userId")))


def _filled(scanned: DataFrame) -> DataFrame:
    """Outcomes of the scanned blank rows."""
    user = F.col("__before.__u")
    return scanned.filter("__blank").select(
        "__row.*", F.when(user.isNotNull(), "filled").otherwise("unfillable").alias("outcome"),
        user.alias("resolved_userId"))


def _cancel_marks(marks: DataFrame) -> DataFrame:
    return marks.filter("user IS NOT NULL").select(F.col("user").alias("userId"), "cancel_ts")


def row_outcomes(log: DataFrame, cancellations: DataFrame | None = None) -> DataFrame:
    """Every log row with its columns plus `outcome` and `resolved_userId`.

    One output row per input row. `cancellations` (userId, cancel_ts) defaults
    to the log's own, with a null ts counted as 0; an incremental job passes the
    table kept over all input.
    """
    p = _prepared(log)
    marks = materialize(_marks(p))
    cancel = _cancel_marks(marks) if cancellations is None else cancellations
    return _settled(p, cancel).unionByName(_filled(_scanned(p, marks)))


def clean_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """The clean log: kept and filled rows with the resolved user as userId."""
    return (outcomes.filter(F.col("outcome").isin("kept", "filled"))
            .withColumn("userId", F.col("resolved_userId"))
            .select(*LOG_COLUMN_NAMES))


def clean_log(log: DataFrame) -> DataFrame:
    """Clean the activity log (see the module rules)."""
    return clean_from_outcomes(row_outcomes(log))


def clean_audit(log: DataFrame) -> DataFrame:
    """One row of cleaning counters: outcomes, segments and cancelled users.

    Outcomes and segment starts leave the same scan as tagged rows, so every
    counter comes out of one aggregation.
    """
    p = _prepared(log)
    marks = materialize(_marks(p))
    settled = _settled(p, _cancel_marks(marks)).select(
        F.when(user_key(F.col("userId")) == "", "blank").otherwise("named").alias("kind"), "outcome")
    scanned = _scanned(p, marks).filter("__blank OR __start").select(
        F.when(F.col("__blank"), "blank").when(F.col("__before").isNull(), "session").otherwise("reset").alias("kind"),
        F.when(F.col("__blank"), F.when(F.col("__before").isNotNull(), "filled").otherwise("unfillable")).alias("outcome"))
    cancelled = marks.filter("user IS NOT NULL AND dated > 0").select(
        F.lit("cancelled").alias("kind"), F.lit(None).cast("string").alias("outcome"))
    kind, out = F.col("kind"), F.col("outcome")
    counts = settled.unionByName(scanned).unionByName(cancelled).agg(
        F.count("outcome").alias("total_lines"),
        F.count_if(out == "guest").alias("guest_removed"),
        F.count_if((out != "guest") & (kind == "blank")).alias("empty_userId_found"),
        F.count_if(out == "filled").alias("empty_userId_filled"),
        F.count_if(out == "unfillable").alias("empty_userId_unfillable"),
        F.count_if(out == "after_cancel").alias("records_after_cancellation"),
        F.count_if(out.isin("kept", "filled")).alias("records_written"),
        F.count_if(kind.isin("session", "reset")).alias("segments_created"),
        F.count_if(kind == "reset").alias("resets_detected"),
        F.count_if(kind == "session").alias("sessions_with_segments"),
        F.count_if(kind == "cancelled").alias("cancelled_users"))
    return counts.select(
        "total_lines", "guest_removed", "empty_userId_found", "empty_userId_filled",
        "empty_userId_unfillable", F.col("empty_userId_unfillable").alias("unfillable_removed"),
        "records_written", "segments_created", "resets_detected", "cancelled_users",
        "records_after_cancellation",
        (F.col("total_lines") - F.col("records_written")).alias("total_removed"),
        "sessions_with_segments",
        F.when(F.col("total_lines") > 0, F.col("records_written") / F.col("total_lines"))
        .otherwise(F.lit(0.0)).alias("retention"))


def dedupe_replays(log: DataFrame) -> DataFrame:
    """One row per seq: re-delivered copies (identical rows with the same seq) collapse.

    dropDuplicates aggregates map-side first, so a seq delivered many times
    never gathers its copies in one task before the reduction.
    """
    return log.dropDuplicates(["seq"])
