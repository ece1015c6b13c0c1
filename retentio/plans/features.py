"""Feature snapshots per (cutoff, userId) over the clean log, and the jobs that store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import ExplicitSchedule, Schedule
from retentio.operators import cleaning, features, windows
from retentio.operators.partials import COLUMNS
from retentio.plans.cleaning import clean_table
from retentio.plans.windows import SCHEDULE, WINDOW_CTE
from retentio.sources.tables import read_log, replace_partitions

# All 90 features in plain SQL over the window rows (row-level formulation).
FEATURES_CTE = WINDOW_CTE + r""",
rows_x AS (
  SELECT *, CAST(floor(ts / 86400000) AS BIGINT) AS day_no,
         CAST(floor(ts / 3600000) AS BIGINT) % 24 AS hour_no,
         (CAST(floor(ts / 86400000) AS BIGINT) + 3) % 7 AS weekday_no,
         min(ts) OVER (PARTITION BY cutoff, userId) AS t0,
         max(ts) OVER (PARTITION BY cutoff, userId) AS t1
  FROM window_rows),
per_user AS (
  SELECT cutoff, userId, count(*) AS n,
         count(*) FILTER (WHERE page = 'NextSong') AS s,
         count(*) FILTER (WHERE page = 'Thumbs Up') AS tu,
         count(*) FILTER (WHERE page = 'Thumbs Down') AS td,
         coalesce(avg(length) FILTER (WHERE page = 'NextSong'), 0.0) AS avg_len,
         bool_or(regexp_matches(lower(userAgent), 'mobile|android|iphone|ipad')) AS mob,
         bool_or(NOT regexp_matches(lower(userAgent), 'mobile|android|iphone|ipad')
                 AND regexp_matches(lower(userAgent), 'windows|macintosh|x11')) AS desk,
         count(*) FILTER (WHERE status = 404) AS c404,
         count(*) FILTER (WHERE status = 307) AS c307,
         count(*) FILTER (WHERE status = 200) AS c200,
         count(*) FILTER (WHERE page = 'Roll Advert') AS ads,
         count(*) FILTER (WHERE page = 'Add Friend') AS add_friend,
         count(*) FILTER (WHERE page = 'Add to Playlist') AS add_playlist,
         count(*) FILTER (WHERE page = 'About') AS about,
         count(*) FILTER (WHERE page = 'Settings') AS settings,
         count(*) FILTER (WHERE page = 'Help') AS help,
         count(*) FILTER (WHERE page = 'Downgrade') AS downgrade,
         count(*) FILTER (WHERE page = 'Upgrade') AS upgrade,
         count(*) FILTER (WHERE page = 'Submit Downgrade') AS sub_down,
         count(*) FILTER (WHERE page = 'Submit Upgrade') AS sub_up,
         count(DISTINCT artist) FILTER (WHERE page = 'NextSong') AS n_artists,
         count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS n_songs,
         min(t0) AS t0, min(t1) AS t1,
         count(DISTINCT day_no) AS active_days,
         count(*) FILTER (WHERE 2 * ts < t0 + t1 AND page = 'NextSong') AS songs_early,
         count(*) FILTER (WHERE 2 * ts >= t0 + t1 AND page = 'NextSong') AS songs_recent,
         count(DISTINCT sessionId) FILTER (WHERE 2 * ts < t0 + t1) AS sessions_early,
         count(DISTINCT sessionId) FILTER (WHERE 2 * ts >= t0 + t1) AS sessions_recent,
         count(DISTINCT day_no) FILTER (WHERE 2 * ts < t0 + t1) AS days_early,
         count(DISTINCT day_no) FILTER (WHERE 2 * ts >= t0 + t1) AS days_recent,
         count(*) FILTER (WHERE 2 * ts < t0 + t1) AS events_early,
         count(*) FILTER (WHERE 2 * ts >= t0 + t1) AS events_recent,
         count(*) FILTER (WHERE 2 * ts < t0 + t1 AND page = 'Thumbs Up') AS tu_early,
         count(*) FILTER (WHERE 2 * ts >= t0 + t1 AND page = 'Thumbs Up') AS tu_recent,
         last(level ORDER BY ts, seq) AS last_level,
         count(DISTINCT level) AS n_levels,
         first(gender ORDER BY ts, seq) AS first_gender,
         first(location ORDER BY ts, seq) AS first_location,
         first(registration ORDER BY ts, seq) FILTER (WHERE registration IS NOT NULL) AS reg_window,
         count(*) FILTER (WHERE page = 'Home') AS home,
         count(*) FILTER (WHERE page = 'Logout') AS logout,
         count(*) FILTER (WHERE page = 'Login') AS login,
         count(*) FILTER (WHERE page = 'Error') AS error,
         count(*) FILTER (WHERE page = 'Save Settings') AS save_settings,
         count(*) FILTER (WHERE page = 'Submit Registration') AS submit_registration,
         count(DISTINCT hour_no) AS n_hours,
         count(DISTINCT weekday_no) AS n_weekdays,
         count(*) FILTER (WHERE weekday_no >= 5) AS weekend
  FROM rows_x GROUP BY cutoff, userId),
sessions_x AS (
  SELECT cutoff, userId, sessionId, count(*) FILTER (WHERE page = 'NextSong') AS songs,
         (max(ts) - min(ts)) / 60000.0 AS minutes, min(ts) AS start_ts,
         count(DISTINCT artist) FILTER (WHERE page = 'NextSong') AS artists
  FROM window_rows WHERE sessionId IS NOT NULL GROUP BY cutoff, userId, sessionId),
session_user AS (
  SELECT cutoff, userId, count(*) AS n_sessions, avg(songs) AS songs_ps, avg(minutes) AS min_avg,
         max(minutes) AS min_max, min(minutes) AS min_min, avg(artists) AS artists_ps
  FROM sessions_x GROUP BY cutoff, userId),
gaps AS (
  SELECT cutoff, userId, max(g) AS gmax, avg(g) AS gavg, min(g) AS gmin, stddev_samp(g) AS gstd
  FROM (SELECT cutoff, userId,
               (start_ts - lag(start_ts) OVER (PARTITION BY cutoff, userId ORDER BY start_ts)) / 3600000.0 AS g
        FROM sessions_x) WHERE g IS NOT NULL GROUP BY cutoff, userId),
daily AS (
  SELECT cutoff, userId, stddev_samp(cnt) AS dstd
  FROM (SELECT cutoff, userId, day_no, count(*) AS cnt FROM rows_x GROUP BY ALL) GROUP BY cutoff, userId),
hourly AS (
  SELECT cutoff, userId, hour_no AS peak_hour, cnt AS peak_n FROM (
    SELECT cutoff, userId, hour_no, cnt,
           row_number() OVER (PARTITION BY cutoff, userId ORDER BY cnt DESC, hour_no) AS r
    FROM (SELECT cutoff, userId, hour_no, count(*) AS cnt FROM rows_x GROUP BY ALL)) WHERE r = 1),
top_artist AS (
  SELECT cutoff, userId, max(cnt) AS top FROM (
    SELECT cutoff, userId, artist, count(*) AS cnt FROM window_rows
    WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY ALL) GROUP BY cutoff, userId),
reg_any AS (
  SELECT userId, arg_min(registration, (ts IS NULL, ts, seq)) AS reg FROM clean_log
  WHERE registration IS NOT NULL GROUP BY userId),
features_wide AS (
  SELECT u.cutoff, u.userId,
    u.s AS total_songs_played,
    CASE WHEN u.s > 0 THEN u.tu ELSE 0 END AS thumbs_up_count,
    CASE WHEN u.s > 0 THEN u.td ELSE 0 END AS thumbs_down_count,
    CASE WHEN u.s > 0 THEN u.tu / u.s ELSE 0.0 END AS thumbs_up_ratio,
    CASE WHEN u.s > 0 THEN u.td / u.s ELSE 0.0 END AS thumbs_down_ratio,
    (CASE WHEN u.s > 0 THEN u.tu ELSE 0 END) / ((CASE WHEN u.s > 0 THEN u.td ELSE 0 END) + 1.0) AS thumbs_up_down_ratio,
    u.avg_len AS avg_song_length,
    coalesce(su.n_sessions, 0) AS num_sessions,
    coalesce(su.songs_ps, 0.0) AS avg_songs_per_session,
    coalesce(su.min_avg, 0.0) AS avg_session_length_minutes,
    coalesce(su.min_max, 0.0) AS max_session_length_minutes,
    coalesce(su.min_min, 0.0) AS min_session_length_minutes,
    CAST(coalesce(u.mob, false) AS INTEGER) AS is_mobile,
    CAST(coalesce(u.desk, false) AS INTEGER) AS is_desktop,
    CAST(coalesce(u.mob, false) AND coalesce(u.desk, false) AS INTEGER) AS is_both_mobile_desktop,
    u.c404 AS count_404, u.c307 AS count_307, u.c200 AS count_200,
    u.c404 / u.n AS ratio_404, u.c307 / u.n AS ratio_307,
    u.ads AS total_ads_seen,
    CASE WHEN coalesce(su.n_sessions, 0) > 0 THEN u.ads / su.n_sessions ELSE 0.0 END AS ads_per_session,
    coalesce(su.artists_ps, 0.0) AS avg_unique_artists_per_session,
    u.add_friend AS num_add_friend, u.add_playlist AS num_add_to_playlist, u.about AS num_about_page,
    u.settings AS num_settings_page, u.help AS num_help_page,
    CAST(u.downgrade > 0 AS INTEGER) AS is_downgrade_clicked,
    CAST(u.upgrade > 0 AS INTEGER) AS is_upgrade_clicked,
    CAST(u.sub_down > 0 AS INTEGER) AS is_downgraded,
    CAST(u.sub_up > 0 AS INTEGER) AS is_upgraded,
    u.n_artists AS num_unique_artists, u.n_songs AS num_unique_songs,
    CASE WHEN u.s > 0 THEN u.n_songs / u.s ELSE 0.0 END AS song_diversity,
    CASE WHEN u.s > 0 THEN u.n_artists / u.s ELSE 0.0 END AS artist_diversity,
    coalesce(ta.top, 0) AS top_artist_play_count,
    CASE WHEN u.s > 0 THEN coalesce(ta.top, 0) / u.s ELSE 0.0 END AS top_artist_ratio,
    CAST(floor((u.cutoff - u.t1) / 86400000) AS BIGINT) AS days_since_last_activity,
    (u.cutoff - u.t1) / 3600000.0 AS hours_since_last_activity,
    CASE WHEN coalesce(u.reg_window, ra.reg) IS NULL THEN 0
         ELSE CAST(floor((u.cutoff - coalesce(u.reg_window, ra.reg)) / 86400000) AS BIGINT) END AS days_since_registration,
    (CASE WHEN coalesce(u.reg_window, ra.reg) IS NULL THEN 0
         ELSE CAST(floor((u.cutoff - coalesce(u.reg_window, ra.reg)) / 86400000) AS BIGINT) END) / 7.0 AS account_age_weeks,
    u.active_days AS active_days_count,
    CAST(floor((u.t1 - u.t0) / 86400000) AS BIGINT) + 1 AS observation_window_days,
    u.active_days / (CAST(floor((u.t1 - u.t0) / 86400000) AS BIGINT) + 1) AS active_days_ratio,
    coalesce(g.gmax, 0.0) AS max_gap_between_sessions_hours,
    coalesce(g.gavg, 0.0) AS avg_gap_between_sessions_hours,
    coalesce(g.gmin, 0.0) AS min_gap_between_sessions_hours,
    coalesce(g.gstd, 0.0) AS std_gap_between_sessions_hours,
    CAST(floor((u.cutoff - u.t0) / 86400000) AS BIGINT) AS days_since_first_activity_in_window,
    u.songs_early AS songs_early_period, u.songs_recent AS songs_recent_period,
    u.songs_recent / (u.songs_early + 1.0) AS songs_trend_ratio,
    u.songs_recent - u.songs_early AS songs_trend_diff,
    u.sessions_early AS sessions_early_period, u.sessions_recent AS sessions_recent_period,
    u.sessions_recent / (u.sessions_early + 1.0) AS sessions_trend_ratio,
    u.sessions_recent - u.sessions_early AS sessions_trend_diff,
    u.days_early AS active_days_early_period, u.days_recent AS active_days_recent_period,
    u.days_recent / (u.days_early + 1.0) AS active_days_trend_ratio,
    u.events_early AS events_early_period, u.events_recent AS events_recent_period,
    u.events_recent / (u.events_early + 1.0) AS events_trend_ratio,
    u.tu_recent / (u.tu_early + 1.0) AS thumbs_up_trend_ratio,
    CAST(coalesce(u.last_level = 'paid', false) AS INTEGER) AS is_paid_user,
    CAST(u.n_levels > 1 AS INTEGER) AS level_changed,
    CAST(coalesce(u.first_gender = 'M', false) AS INTEGER) AS is_male,
    CAST(coalesce(u.first_gender = 'F', false) AS INTEGER) AS is_female,
    CASE WHEN u.first_location IS NULL OR u.first_location = '' THEN 0
         ELSE CAST(('0x' || md5(u.first_location))::UHUGEINT % 1000000 AS BIGINT) END AS location_hash,
    u.home AS num_home_visits, u.logout AS num_logout, u.login AS num_login, u.error AS num_error_page,
    u.save_settings AS num_save_settings, u.submit_registration AS num_submit_registration,
    u.logout / u.n AS logout_ratio, u.home / u.n AS home_ratio, u.error / u.n AS error_ratio,
    u.n_hours AS unique_hours_active, u.n_hours / 24.0 AS hour_diversity,
    u.n_weekdays AS unique_days_of_week_active,
    u.weekend AS weekend_activity_count, u.n - u.weekend AS weekday_activity_count,
    u.weekend / (u.n - u.weekend + 1.0) AS weekend_to_weekday_ratio,
    CAST(h.peak_hour AS INTEGER) AS peak_hour, h.peak_n AS peak_hour_activity_count,
    h.peak_n / u.n AS peak_hour_ratio,
    coalesce(d.dstd, 0.0) AS daily_activity_std,
    u.n / u.active_days AS daily_activity_mean
  FROM per_user u
  LEFT JOIN session_user su USING (cutoff, userId)
  LEFT JOIN gaps g USING (cutoff, userId)
  LEFT JOIN daily d USING (cutoff, userId)
  LEFT JOIN hourly h USING (cutoff, userId)
  LEFT JOIN top_artist ta USING (cutoff, userId)
  LEFT JOIN reg_any ra USING (userId))
"""


def _group_sql(columns) -> str:
    casts = []
    for c in columns:
        casts.append(c)
    return "WITH " + FEATURES_CTE + "\nSELECT cutoff, userId, " + ", ".join(casts) + " FROM features_wide\n"


FEAT_SONGS_SQL = _group_sql(features.GROUPS["feat_songs"])
FEAT_SESSIONS_SQL = _group_sql(features.GROUPS["feat_sessions"])
FEAT_DEVICES_SQL = _group_sql(features.GROUPS["feat_devices"])
FEAT_HTTP_SQL = _group_sql(features.GROUPS["feat_http"])
FEAT_ENGAGEMENT_SQL = _group_sql(features.GROUPS["feat_engagement"])
FEAT_ACTIONS_SQL = _group_sql(features.GROUPS["feat_actions"])
FEAT_DIVERSITY_SQL = _group_sql(features.GROUPS["feat_diversity"])
FEAT_RECENCY_SQL = _group_sql(features.GROUPS["feat_recency"])
FEAT_TRENDS_SQL = _group_sql(features.GROUPS["feat_trends"])
FEAT_PROFILE_SQL = _group_sql(features.GROUPS["feat_profile"])
FEAT_NAVIGATION_SQL = _group_sql(features.GROUPS["feat_navigation"])
FEAT_TIME_PATTERNS_SQL = _group_sql(features.GROUPS["feat_time_patterns"])
FEATURES_BASE_SQL = _group_sql(features.BASE_FEATURES)
FEATURES_EXTENDED_SQL = "WITH " + FEATURES_CTE + "\nSELECT cutoff, userId, feature, value FROM (UNPIVOT (SELECT cutoff, userId, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in features.EXTENDED_FEATURES) + " FROM features_wide) ON " + ", ".join(
    features.EXTENDED_FEATURES) + " INTO NAME feature VALUE value)\n"

ACTIVE_USER_CHURN_SLICE_SQL = "WITH " + FEATURES_CTE + """
SELECT f.cutoff, f.userId, f.total_songs_played, f.num_sessions, f.days_since_last_activity, l.churn
FROM features_wide f JOIN labels l USING (cutoff, userId)
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, COLUMNS)


def feature_group(spark: SparkSession, data_dir: str, group: str, schedule=SCHEDULE) -> DataFrame:
    return features.build_features(_clean(spark, data_dir), schedule, (group,))


def feat_songs(spark, data_dir):
    """Song plays, thumbs and song length per user and cutoff."""
    return feature_group(spark, data_dir, "feat_songs")


def feat_sessions(spark, data_dir):
    """Session count, songs per session and session durations per user and cutoff."""
    return feature_group(spark, data_dir, "feat_sessions")


def feat_devices(spark, data_dir):
    """Mobile / desktop client flags per user and cutoff."""
    return feature_group(spark, data_dir, "feat_devices")


def feat_http(spark, data_dir):
    """HTTP status counts and shares per user and cutoff."""
    return feature_group(spark, data_dir, "feat_http")


def feat_engagement(spark, data_dir):
    """Adverts and distinct artists per session per user and cutoff."""
    return feature_group(spark, data_dir, "feat_engagement")


def feat_actions(spark, data_dir):
    """Social and settings page counts and plan-change flags per user and cutoff."""
    return feature_group(spark, data_dir, "feat_actions")


def feat_diversity(spark, data_dir):
    """Catalogue diversity and top-artist concentration per user and cutoff."""
    return feature_group(spark, data_dir, "feat_diversity")


def feat_recency(spark, data_dir):
    """Recency, tenure, active days and session-start gaps per user and cutoff."""
    return feature_group(spark, data_dir, "feat_recency")


def feat_trends(spark, data_dir):
    """Early against recent activity within each user's own span."""
    return feature_group(spark, data_dir, "feat_trends")


def feat_profile(spark, data_dir):
    """Current plan, plan change, gender and location code per user and cutoff."""
    return feature_group(spark, data_dir, "feat_profile")


def feat_navigation(spark, data_dir):
    """Home, login, logout, error and settings visits per user and cutoff."""
    return feature_group(spark, data_dir, "feat_navigation")


def feat_time_patterns(spark, data_dir):
    """Hour-of-day and weekday habits per user and cutoff."""
    return feature_group(spark, data_dir, "feat_time_patterns")


def features_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38-column base snapshot per user at each cutoff."""
    return features.build_features(_clean(spark, data_dir), SCHEDULE, features.BASE_GROUPS)


def features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90-feature snapshot in long form: cutoff, userId, feature, value."""
    wide = features.build_features(_clean(spark, data_dir), SCHEDULE, features.EXTENDED_GROUPS)
    return features.to_long(wide, features.EXTENDED_FEATURES)


def active_user_churn_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, sessions, days since last visit and the churn label of active users per cutoff."""
    clean = _clean(spark, data_dir)
    wide = features.build_features(clean, SCHEDULE, ("feat_songs", "feat_sessions", "feat_recency"))
    labels = windows.churn_labels(clean, SCHEDULE)
    return wide.join(labels, ["cutoff", "userId"]).select(
        "cutoff", "userId", "total_songs_played", "num_sessions", "days_since_last_activity", "churn")


# --- Jobs ---------------------------------------------------------------------------------------


def write_feature_snapshot(wide: DataFrame, table_dir: str) -> None:
    """Store a wide snapshot keyed by (cutoff, userId), one folder per cutoff.

    Only the cutoffs present in `wide` are replaced (dynamic partition
    overwrite), so other cutoffs stay untouched and a re-run is idempotent.
    Each cutoff's files are committed by one job, so a stopped run leaves no
    partial cutoff visible.
    """
    # Rebalancing keeps a cutoff's rows together but splits large cutoffs over several tasks.
    replace_partitions(wide.hint("rebalance", "cutoff"), table_dir, ["cutoff"])


def refresh_cutoff(clean: DataFrame, cutoff_ms: int, table_dir: str,
                   window_ms: int = Schedule().window_ms) -> DataFrame:
    """Add or replace one cutoff's 90-feature snapshot in the table at `table_dir`.

    Returns the long rows of that cutoff as stored.
    """
    schedule = ExplicitSchedule((int(cutoff_ms),), window_ms=window_ms)
    wide = features.build_features(clean, schedule, features.EXTENDED_GROUPS)
    write_feature_snapshot(wide, table_dir)
    stored = clean.sparkSession.read.parquet(table_dir).filter(F.col("cutoff") == F.lit(int(cutoff_ms)))
    return features.to_long(stored.select("cutoff", "userId", *features.EXTENDED_FEATURES),
                            features.EXTENDED_FEATURES)


def weekly_feature_values(spark: SparkSession, data_dir: str, cutoff_ms: int = 1_745_712_000_000) -> DataFrame:
    """The long feature rows a weekly refresh stores for one cutoff (default 2025-04-27)."""
    schedule = ExplicitSchedule((int(cutoff_ms),))
    wide = features.build_features(_clean(spark, data_dir), schedule, features.EXTENDED_GROUPS)
    return features.to_long(wide, features.EXTENDED_FEATURES)


WEEKLY_FEATURE_REFRESH_SQL = FEATURES_EXTENDED_SQL.replace(
    "unnest([" + ", ".join(str(c) for c in SCHEDULE.cutoffs) + "]::BIGINT[])", "unnest([1745712000000]::BIGINT[])")
