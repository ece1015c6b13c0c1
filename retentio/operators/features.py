"""Point-in-time behavioural features per (cutoff, userId).

Window rows are the clean rows in the 28 days before each cutoff; users with a
cancellation confirmation inside their window are left out at that cutoff.

A feature group names its columns, the partial results it needs and an
expression per column. Partial results come from `WindowPartials`, which reads
each row once however many windows hold it, and all are aggregates with
map-side partial aggregation, so a user with a third of the log never sends
their rows to one task. Own groups work like the built-in ones:

    recent = FeatureGroup("recent", ("late_songs",), lambda: {"late_songs": F.col("late")}, (count_late,))
    build_features(clean, schedule, (*BASE_GROUPS, recent))

where `count_late` takes the `WindowPartials` and returns a DataFrame keyed by
cutoff and userId, or by userId alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.config import DAY_MS, HOUR_MS, PAGE_SONG
from retentio.functions.columns import div0, floor_div, location_code
from retentio.functions.ordered import with_previous
from retentio.operators.partials import KEYS, WindowPartials, weekday_of

# Column names of each feature group, in output order.
GROUPS: dict[str, tuple[str, ...]] = {
    "feat_songs": ("total_songs_played", "thumbs_up_count", "thumbs_down_count", "thumbs_up_ratio",
                   "thumbs_down_ratio", "thumbs_up_down_ratio", "avg_song_length"),
    "feat_sessions": ("num_sessions", "avg_songs_per_session", "avg_session_length_minutes",
                      "max_session_length_minutes", "min_session_length_minutes"),
    "feat_devices": ("is_mobile", "is_desktop", "is_both_mobile_desktop"),
    "feat_http": ("count_404", "count_307", "count_200", "ratio_404", "ratio_307"),
    "feat_engagement": ("total_ads_seen", "ads_per_session", "avg_unique_artists_per_session"),
    "feat_actions": ("num_add_friend", "num_add_to_playlist", "num_about_page", "num_settings_page",
                     "num_help_page", "is_downgrade_clicked", "is_upgrade_clicked", "is_downgraded",
                     "is_upgraded"),
    "feat_diversity": ("num_unique_artists", "num_unique_songs", "song_diversity", "artist_diversity",
                       "top_artist_play_count", "top_artist_ratio"),
    "feat_recency": ("days_since_last_activity", "hours_since_last_activity", "days_since_registration",
                     "account_age_weeks", "active_days_count", "observation_window_days",
                     "active_days_ratio", "max_gap_between_sessions_hours",
                     "avg_gap_between_sessions_hours", "min_gap_between_sessions_hours",
                     "std_gap_between_sessions_hours", "days_since_first_activity_in_window"),
    "feat_trends": ("songs_early_period", "songs_recent_period", "songs_trend_ratio", "songs_trend_diff",
                    "sessions_early_period", "sessions_recent_period", "sessions_trend_ratio",
                    "sessions_trend_diff", "active_days_early_period", "active_days_recent_period",
                    "active_days_trend_ratio", "events_early_period", "events_recent_period",
                    "events_trend_ratio", "thumbs_up_trend_ratio"),
    "feat_profile": ("is_paid_user", "level_changed", "is_male", "is_female", "location_hash"),
    "feat_navigation": ("num_home_visits", "num_logout", "num_login", "num_error_page",
                        "num_save_settings", "num_submit_registration", "logout_ratio", "home_ratio",
                        "error_ratio"),
    "feat_time_patterns": ("unique_hours_active", "hour_diversity", "unique_days_of_week_active",
                           "weekend_activity_count", "weekday_activity_count", "weekend_to_weekday_ratio",
                           "peak_hour", "peak_hour_activity_count", "peak_hour_ratio",
                           "daily_activity_std", "daily_activity_mean"),
}
BASE_GROUPS = ("feat_songs", "feat_sessions", "feat_devices", "feat_http", "feat_engagement",
               "feat_actions", "feat_diversity")
EXTENDED_GROUPS = BASE_GROUPS + ("feat_recency", "feat_trends", "feat_profile", "feat_navigation",
                                 "feat_time_patterns")
BASE_FEATURES = tuple(c for g in BASE_GROUPS for c in GROUPS[g])
EXTENDED_FEATURES = tuple(c for g in EXTENDED_GROUPS for c in GROUPS[g])


@dataclass(frozen=True)
class FeatureGroup:
    """Features computed together.

    `values` gives an expression for every name in `columns`, over the columns of
    `WindowPartials.users` and of all `parts`. A part that lacks a user leaves its
    columns null for them.
    """

    name: str
    columns: tuple[str, ...]
    values: Callable[[], Mapping[str, Column]]
    parts: tuple[Callable[[WindowPartials], DataFrame], ...] = ()


def _session_values(p: WindowPartials) -> DataFrame:
    minutes = (F.col("s_max") - F.col("s_min")) / F.lit(60000.0)
    return p.sessions.groupBy(*KEYS).agg(
        F.count("*").alias("n_sessions"), F.avg("songs").alias("songs_per_session"),
        F.avg(minutes).alias("session_minutes_avg"), F.max(minutes).alias("session_minutes_max"),
        F.min(minutes).alias("session_minutes_min"))


def _gap_values(p: WindowPartials) -> DataFrame:
    starts = p.sessions.select(*KEYS, "sessionId", "s_min")
    prev = with_previous(starts, list(KEYS), ["s_min", "sessionId"], ["s_min"], floor_div(F.col("s_min"), DAY_MS), "prev")
    gap = (F.col("s_min") - F.col("prev.s_min")) / F.lit(float(HOUR_MS))
    return (prev.filter(F.col("prev").isNotNull()).groupBy(*KEYS).agg(
        F.max(gap).alias("gap_max"), F.avg(gap).alias("gap_avg"), F.min(gap).alias("gap_min"),
        F.stddev_samp(gap).alias("gap_std")))


def _session_halves(p: WindowPartials) -> DataFrame:
    return p.sessions.join(p.middles, list(KEYS)).groupBy(*KEYS).agg(
        F.count_if(F.col("s_min") * 2 < F.col("mid2")).alias("sessions_early"),
        F.count_if(F.col("s_max") * 2 >= F.col("mid2")).alias("sessions_recent"))


def _day_values(p: WindowPartials) -> DataFrame:
    return p.days.groupBy(*KEYS).agg(
        F.count("*").alias("n_days"), F.stddev_samp("rows").alias("daily_std"),
        F.count_distinct(weekday_of(F.col("day"))).alias("n_weekdays"))


def _day_halves(p: WindowPartials) -> DataFrame:
    return p.days.join(p.middles, list(KEYS)).groupBy(*KEYS).agg(
        F.count_if(F.col("d_min") * 2 < F.col("mid2")).alias("days_early"),
        F.count_if(F.col("d_max") * 2 >= F.col("mid2")).alias("days_recent"))


def _hour_values(p: WindowPartials) -> DataFrame:
    hours = p.per_cutoff(p.hours).groupBy(*KEYS, F.pmod("hour", F.lit(24)).cast("int").alias("hour")).agg(F.sum("n_rows").alias("n"))
    return hours.groupBy(*KEYS).agg(
        F.count("*").alias("n_hours"),
        F.max_by("hour", F.struct(F.col("n"), -F.col("hour"))).alias("peak_hour"),
        F.max("n").alias("peak_n"))


def _plays(p: WindowPartials, *by: str) -> DataFrame:
    """Plays per cutoff, user and the given columns, none of them null."""
    played = p.rows.filter(F.col("page") == F.lit(PAGE_SONG)).dropna(subset=list(by))
    return p.counts_per_cutoff(played, "plays", "userId", *by)


def _artist_values(p: WindowPartials) -> DataFrame:
    return _plays(p, "artist").groupBy(*KEYS).agg(F.count("*").alias("n_artists"), F.max("plays").alias("top_artist"))


def _session_artists(p: WindowPartials) -> DataFrame:
    return _plays(p, "sessionId", "artist").groupBy(*KEYS).agg(F.count("*").alias("session_artists"))


def _song_values(p: WindowPartials) -> DataFrame:
    return _plays(p, "song").groupBy(*KEYS).agg(F.count("*").alias("n_songs_distinct"))


def _halves(p: WindowPartials) -> DataFrame:
    """Rows before and from the middle of a user's time span: whole hours, and the rows of the hour that it cuts."""
    kinds = {"events": "n_rows", "songs": "n_songs", "thumbs": "n_thumbs_up"}
    hours = p.per_cutoff(p.hours).select(*KEYS, "hour", *kinds.values()).join(p.middles, list(KEYS)).filter("hour <> mid_hour")
    hours = hours.select(*KEYS, (F.col("hour") < F.col("mid_hour")).alias("early"), *kinds.values())
    page = F.col("page")
    rows = p.single_rows.join(p.middles, list(KEYS)).filter("hour = mid_hour").select(
        *KEYS, (F.col("ts") * 2 < F.col("mid2")).alias("early"), F.lit(1).alias("n_rows"),
        (page == F.lit(PAGE_SONG)).cast("int").alias("n_songs"), (page == F.lit("Thumbs Up")).cast("int").alias("n_thumbs_up"))
    return hours.unionByName(rows).groupBy(*KEYS).agg(
        *[F.sum(F.when(when, F.col(n))).alias(f"{kind}_{half}") for kind, n in kinds.items()
          for half, when in (("early", F.col("early")), ("recent", ~F.col("early")))])


def _edge_values(p: WindowPartials) -> DataFrame:
    """Values of the first row, the last row and the first row with a registration, by (ts, seq)."""
    ts = F.col("ts")
    return p.single_rows.join(p.users.select(*KEYS, "t0", "t1", "t_reg"), list(KEYS)).groupBy(*KEYS).agg(
        F.min(F.when(ts == F.col("t0"), F.struct("seq", "gender", "location"))).alias("first_row"),
        F.max(F.when(ts == F.col("t1"), F.struct("seq", "level"))).alias("last_row"),
        F.min(F.when((ts == F.col("t_reg")) & F.col("registration").isNotNull(),
                     F.struct("seq", "registration"))).alias("first_registration"))


def _registration(p: WindowPartials) -> DataFrame:
    """First non-null registration per user over the whole clean log, rows without ts last."""
    return (p.clean.filter(F.col("registration").isNotNull()).groupBy("userId")
            .agg(F.min(F.struct(F.col("ts").isNull(), F.col("ts"), F.col("seq"), F.col("registration"))).alias("r"))
            .select("userId", F.col("r.registration").alias("registration_any")))


def _z(name: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(kind)


def _zd(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def _ratio_plus_one(num: Column, den: Column) -> Column:
    return num.cast("double") / (den + F.lit(1)).cast("double")


def _feature_expressions() -> dict[str, Column]:
    c = F.col
    songs = c("n_songs")
    has_songs = songs > 0
    thumbs_up = F.when(has_songs, c("n_thumbs_up")).otherwise(F.lit(0)).cast("bigint")
    thumbs_down = F.when(has_songs, c("n_thumbs_down")).otherwise(F.lit(0)).cast("bigint")
    n = c("n_rows")
    sessions = _z("n_sessions")
    day_ms = F.lit(DAY_MS)
    cutoff = c("cutoff")
    reg = F.coalesce(c("first_registration.registration"), c("registration_any"))
    days_since_reg = F.when(reg.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.floor((cutoff - reg) / day_ms).cast("bigint"))
    active_days = _z("n_days")
    window_days = F.floor((c("t1") - c("t0")) / day_ms).cast("bigint") + F.lit(1)
    weekend = c("n_weekend").cast("bigint")
    weekday = (n - c("n_weekend")).cast("bigint")
    first_gender = c("first_row.gender")
    return {
        "total_songs_played": songs.cast("bigint"),
        "thumbs_up_count": thumbs_up,
        "thumbs_down_count": thumbs_down,
        "thumbs_up_ratio": div0(thumbs_up, songs),
        "thumbs_down_ratio": div0(thumbs_down, songs),
        "thumbs_up_down_ratio": _ratio_plus_one(thumbs_up, thumbs_down),
        "avg_song_length": div0(c("length_sum"), c("length_count")),
        "num_sessions": sessions,
        "avg_songs_per_session": _zd("songs_per_session"),
        "avg_session_length_minutes": _zd("session_minutes_avg"),
        "max_session_length_minutes": _zd("session_minutes_max"),
        "min_session_length_minutes": _zd("session_minutes_min"),
        "is_mobile": _flag(c("any_mobile")),
        "is_desktop": _flag(c("any_desktop")),
        "is_both_mobile_desktop": _flag(c("any_mobile") & c("any_desktop")),
        "count_404": c("n_404").cast("bigint"),
        "count_307": c("n_307").cast("bigint"),
        "count_200": c("n_200").cast("bigint"),
        "ratio_404": div0(c("n_404"), n),
        "ratio_307": div0(c("n_307"), n),
        "total_ads_seen": c("n_advert").cast("bigint"),
        "ads_per_session": div0(c("n_advert"), sessions),
        "avg_unique_artists_per_session": div0(_z("session_artists"), sessions),
        "num_add_friend": c("n_add_friend").cast("bigint"),
        "num_add_to_playlist": c("n_add_to_playlist").cast("bigint"),
        "num_about_page": c("n_about").cast("bigint"),
        "num_settings_page": c("n_settings").cast("bigint"),
        "num_help_page": c("n_help").cast("bigint"),
        "is_downgrade_clicked": _flag(c("n_downgrade") > 0),
        "is_upgrade_clicked": _flag(c("n_upgrade") > 0),
        "is_downgraded": _flag(c("n_submit_downgrade") > 0),
        "is_upgraded": _flag(c("n_submit_upgrade") > 0),
        "num_unique_artists": _z("n_artists"),
        "num_unique_songs": _z("n_songs_distinct"),
        "song_diversity": div0(_z("n_songs_distinct"), songs),
        "artist_diversity": div0(_z("n_artists"), songs),
        "top_artist_play_count": _z("top_artist"),
        "top_artist_ratio": div0(_z("top_artist"), songs),
        "days_since_last_activity": F.floor((cutoff - c("t1")) / day_ms).cast("bigint"),
        "hours_since_last_activity": (cutoff - c("t1")).cast("double") / F.lit(float(HOUR_MS)),
        "days_since_registration": days_since_reg,
        "account_age_weeks": days_since_reg.cast("double") / F.lit(7.0),
        "active_days_count": active_days,
        "observation_window_days": window_days,
        "active_days_ratio": div0(active_days, window_days),
        "max_gap_between_sessions_hours": _zd("gap_max"),
        "avg_gap_between_sessions_hours": _zd("gap_avg"),
        "min_gap_between_sessions_hours": _zd("gap_min"),
        "std_gap_between_sessions_hours": _zd("gap_std"),
        "days_since_first_activity_in_window": F.floor((cutoff - c("t0")) / day_ms).cast("bigint"),
        "songs_early_period": _z("songs_early"),
        "songs_recent_period": _z("songs_recent"),
        "songs_trend_ratio": _ratio_plus_one(_z("songs_recent"), _z("songs_early")),
        "songs_trend_diff": _z("songs_recent") - _z("songs_early"),
        "sessions_early_period": _z("sessions_early"),
        "sessions_recent_period": _z("sessions_recent"),
        "sessions_trend_ratio": _ratio_plus_one(_z("sessions_recent"), _z("sessions_early")),
        "sessions_trend_diff": _z("sessions_recent") - _z("sessions_early"),
        "active_days_early_period": _z("days_early"),
        "active_days_recent_period": _z("days_recent"),
        "active_days_trend_ratio": _ratio_plus_one(_z("days_recent"), _z("days_early")),
        "events_early_period": _z("events_early"),
        "events_recent_period": _z("events_recent"),
        "events_trend_ratio": _ratio_plus_one(_z("events_recent"), _z("events_early")),
        "thumbs_up_trend_ratio": _ratio_plus_one(_z("thumbs_recent"), _z("thumbs_early")),
        "is_paid_user": _flag(F.coalesce(c("last_row.level") == F.lit("paid"), F.lit(False))),
        "level_changed": _flag(F.coalesce(c("level_low") != c("level_high"), F.lit(False))),
        "is_male": _flag(F.coalesce(first_gender == F.lit("M"), F.lit(False))),
        "is_female": _flag(F.coalesce(first_gender == F.lit("F"), F.lit(False))),
        "location_hash": location_code(c("first_row.location")),
        "num_home_visits": c("n_home").cast("bigint"),
        "num_logout": c("n_logout").cast("bigint"),
        "num_login": c("n_login").cast("bigint"),
        "num_error_page": c("n_error").cast("bigint"),
        "num_save_settings": c("n_save_settings").cast("bigint"),
        "num_submit_registration": c("n_submit_registration").cast("bigint"),
        "logout_ratio": div0(c("n_logout"), n),
        "home_ratio": div0(c("n_home"), n),
        "error_ratio": div0(c("n_error"), n),
        "unique_hours_active": _z("n_hours"),
        "hour_diversity": _z("n_hours").cast("double") / F.lit(24.0),
        "unique_days_of_week_active": _z("n_weekdays"),
        "weekend_activity_count": weekend,
        "weekday_activity_count": weekday,
        "weekend_to_weekday_ratio": _ratio_plus_one(weekend, weekday),
        "peak_hour": F.col("peak_hour").cast("int"),
        "peak_hour_activity_count": _z("peak_n"),
        "peak_hour_ratio": div0(_z("peak_n"), n),
        "daily_activity_std": _zd("daily_std"),
        "daily_activity_mean": div0(n, active_days),
    }


_PARTS = {
    "feat_sessions": (_session_values,), "feat_engagement": (_session_values, _session_artists),
    "feat_diversity": (_artist_values, _song_values),
    "feat_recency": (_day_values, _gap_values, _edge_values, _registration),
    "feat_trends": (_halves, _session_halves, _day_halves),
    "feat_profile": (_edge_values,), "feat_time_patterns": (_hour_values, _day_values),
}
BUILT_IN = {name: FeatureGroup(name, columns, _feature_expressions, _PARTS.get(name, ())) for name, columns in GROUPS.items()}


def check_groups(groups) -> tuple[list[FeatureGroup], dict[str, Column]]:
    """The groups (built-in ones for names) and the expression of every column; ValueError for a group of the wrong form."""
    found, seen, known = [], set(KEYS), {}
    for group in groups:
        group = BUILT_IN.get(group, group) if isinstance(group, str) else group
        if not isinstance(group, FeatureGroup):
            raise ValueError(f"not a feature group: {group!r}")
        if group.values not in known:
            known[group.values] = group.values()
        missing = set(group.columns) - set(known[group.values])
        if missing or not group.columns or not all(callable(part) for part in group.parts):
            raise ValueError(f"feature group {group.name}: no columns, no expression for {sorted(missing)}, or a part is no function")
        if repeated := seen.intersection(group.columns):
            raise ValueError(f"feature group {group.name}: {sorted(repeated)} exist already")
        seen.update(group.columns)
        found.append(group)
    return found, {c: known[group.values][c] for group in found for c in group.columns}


def build_features(clean: DataFrame, schedule, groups=EXTENDED_GROUPS) -> DataFrame:
    """Wide table: cutoff, userId, then the columns of `groups` in order, one row per active pair.

    `groups` holds names of built-in groups and `FeatureGroup`s. Only the
    partial results that they need are computed.
    """
    chosen, values = check_groups(groups)
    partials = WindowPartials(clean, schedule)
    table = partials.users
    for part in dict.fromkeys(part for group in chosen for part in group.parts):
        found = part(partials)
        table = table.join(found, [k for k in KEYS if k in found.columns], "left")
    return table.select(*KEYS, *[value.alias(c) for c, value in values.items()])


def to_long(wide: DataFrame, features) -> DataFrame:
    """(cutoff, userId, feature, value double): one row per pair and feature."""
    return wide.select(*KEYS, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        list(KEYS), list(features), "feature", "value")


def to_wide(long: DataFrame, features, keys=KEYS) -> DataFrame:
    """Inverse of `to_long` for a known feature list (a pivot with fixed values)."""
    return long.groupBy(*keys).pivot("feature", list(features)).agg(F.first("value"))
