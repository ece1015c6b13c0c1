import math
import os

import pytest

from retentio.config import LOG_COLUMNS, LOG_DDL, ExplicitSchedule
from retentio.operators.partials import WindowPartials
from retentio.plans import features as fplans
from retentio.plans import windows as wplans
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("cutoff_schedule", wplans.cutoff_schedule, wplans.CUTOFF_SCHEDULE_SQL),
    ("observation_window", wplans.observation_window, wplans.OBSERVATION_WINDOW_SQL),
    ("active_users", wplans.active_users, wplans.ACTIVE_USERS_SQL),
    ("churn_labels", wplans.churn_labels, wplans.CHURN_LABELS_SQL),
    ("features_base", fplans.features_base, fplans.FEATURES_BASE_SQL),
    ("features_extended", fplans.features_extended, fplans.FEATURES_EXTENDED_SQL),
    ("feat_recency", fplans.feat_recency, fplans.FEAT_RECENCY_SQL),
    ("feat_trends", fplans.feat_trends, fplans.FEAT_TRENDS_SQL),
    ("feat_time_patterns", fplans.feat_time_patterns, fplans.FEAT_TIME_PATTERNS_SQL),
    ("feat_profile", fplans.feat_profile, fplans.FEAT_PROFILE_SQL),
    ("active_user_churn_slice", fplans.active_user_churn_slice, fplans.ACTIVE_USER_CHURN_SLICE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_refresh_replaces_only_its_cutoff(spark, sf_small, scratch_dir):
    from pyspark.sql import functions as F

    from retentio.operators import cleaning, features
    from retentio.sources.tables import read_log
    clean = cleaning.clean_log(read_log(spark, sf_small))
    table = os.path.join(scratch_dir, "features")
    fplans.write_feature_snapshot(features.build_features(clean, fplans.SCHEDULE), table)
    last = fplans.SCHEDULE.cutoffs[-1]

    def rows(cond):
        return sorted(tuple(r) for r in spark.read.parquet(table).filter(cond).select(
            "cutoff", "userId", *features.EXTENDED_FEATURES).collect())

    others = rows(F.col("cutoff") != last)
    target = rows(F.col("cutoff") == last)
    fplans.refresh_cutoff(clean, last, table)
    fplans.refresh_cutoff(clean, last, table)
    assert rows(F.col("cutoff") != last) == others
    assert rows(F.col("cutoff") == last) == target
    new = 1_745_712_000_000
    long = fplans.refresh_cutoff(clean, new, table)
    assert long.select("cutoff").distinct().collect() in ([], [(new,)])
    assert rows(F.col("cutoff") != new) == others + target


def test_experiment_log_dry_run_and_append(spark, sf_mid, scratch_dir):
    from retentio.plans import evaluation as eplans
    rows = eplans.experiment_log(spark, sf_mid)
    assert eplans.append_experiment_log(rows, None) == 0
    n = eplans.append_experiment_log(rows, os.path.join(scratch_dir, "log"))
    eplans.append_experiment_log(rows, os.path.join(scratch_dir, "log"))
    assert spark.read.parquet(os.path.join(scratch_dir, "log")).count() == 2 * n


def test_one_user_by_hand(spark):
    """Made-up single-user log with values worked out by hand (cutoff 2024-01-15, 14-day window)."""
    import datetime as dt

    from retentio.config import DAY_MS, ExplicitSchedule, LOG_DDL
    from retentio.operators import features, windows

    def ms(day, hour, minute=0):
        return int(dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc).timestamp() * 1000)

    events = [  # ts, session, page, artist, song, length, level, gender
        (ms(6, 23), 1, "Home", None, None, None, "free", None),
        (ms(6, 23, 30), 1, "NextSong", "A", "x", 200.0, "free", "M"),
        (ms(7, 0, 30), 1, "NextSong", "A", "y", 100.0, "free", "M"),
        (ms(8, 12), 2, "Thumbs Up", None, None, None, "paid", "M"),
        (ms(12, 23), 3, "NextSong", "B", "x", 300.0, "paid", "M"),
        (ms(15, 0), 4, "Cancellation Confirmation", None, None, None, "paid", "M"),
    ]
    rows = [(i + 1, ts, "u1", sid, page, "Logged In", level, i, song, artist, length, "Akron, OH",
             "Mozilla (Windows NT)", gender, ms(1, 0) - 40 * DAY_MS, "F", "L", "GET", 200)
            for i, (ts, sid, page, artist, song, length, level, gender) in enumerate(events)]
    clean = spark.createDataFrame(rows, LOG_DDL)
    schedule = ExplicitSchedule((ms(15, 0),), window_ms=14 * DAY_MS, label_ms=7 * DAY_MS)
    got = features.build_features(clean, schedule).collect()[0].asDict()
    want = {
        "total_songs_played": 3, "thumbs_up_count": 1, "avg_song_length": 200.0,
        "num_sessions": 3, "avg_songs_per_session": 1.0, "avg_session_length_minutes": 30.0,
        "max_session_length_minutes": 90.0, "min_session_length_minutes": 0.0,
        "avg_unique_artists_per_session": 2 / 3, "num_unique_artists": 2, "num_unique_songs": 2,
        "days_since_last_activity": 2, "hours_since_last_activity": 49.0, "active_days_count": 4,
        "observation_window_days": 7, "days_since_first_activity_in_window": 8,
        "max_gap_between_sessions_hours": 107.0, "avg_gap_between_sessions_hours": 72.0,
        "min_gap_between_sessions_hours": 37.0, "std_gap_between_sessions_hours": math.sqrt(2450.0),
        "songs_early_period": 2, "songs_recent_period": 1, "events_early_period": 4, "events_recent_period": 1,
        "is_paid_user": 1, "level_changed": 1, "is_male": 0, "is_female": 0, "location_hash": 225904,
        "unique_hours_active": 3, "weekend_activity_count": 3, "weekday_activity_count": 2, "peak_hour": 23,
        "peak_hour_activity_count": 3, "daily_activity_std": 0.5, "daily_activity_mean": 1.25,
        "days_since_registration": 54, "is_desktop": 1, "is_mobile": 0,
    }
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], v)
    label = windows.churn_labels(clean, schedule).collect()
    assert [(r.userId, r.churn) for r in label] == [("u1", 1)]


def test_own_feature_group_and_a_hot_user(spark):
    """Made-up log in which one user has nearly all rows; an own group counts late songs."""
    from pyspark.sql import functions as F

    from retentio.config import DAY_MS, HOUR_MS, LOG_DDL, ExplicitSchedule
    from retentio.operators import features
    end = 20_000 * DAY_MS
    rows = [(i, end - 20 * DAY_MS + i * 80_000, "hot" if i % 50 else f"u{i % 7}", i // 40, "NextSong" if i % 3 else "Home",
             "Logged In", "free", i, f"s{i % 97}", f"a{i % 13}", 100.0, None, None, "M", None, "F", "L", "PUT", 200)
            for i in range(20_000)]
    clean = spark.createDataFrame(rows, LOG_DDL)
    schedule = ExplicitSchedule((end - 6 * DAY_MS, end - 3 * DAY_MS - HOUR_MS // 3, end), window_ms=9 * DAY_MS)

    def late_songs(partials):
        late = partials.rows.filter("page = 'NextSong'").groupBy("userId", "interval").agg(F.count("*").alias("n"))
        return partials.per_cutoff(late).filter(F.col("n") > 0).groupBy("cutoff", "userId").agg(F.sum("n").alias("late"))

    own = features.FeatureGroup("late", ("late_songs",), lambda: {"late_songs": F.col("late")}, (late_songs,))
    got = {(r.cutoff, r.userId): r for r in features.build_features(clean, schedule, (*features.EXTENDED_GROUPS, own)).collect()}
    for cutoff in schedule.cutoffs:
        mine = [r for r in rows if r[2] == "hot" and cutoff - 9 * DAY_MS <= r[1] < cutoff]
        middle = (mine[0][1] + mine[-1][1]) / 2
        r = got[cutoff, "hot"]
        assert r.late_songs == r.total_songs_played == sum(x[4] == "NextSong" for x in mine)
        assert r.events_early_period == sum(x[1] < middle for x in mine)
        assert r.songs_recent_period == sum(x[1] >= middle and x[4] == "NextSong" for x in mine)
        assert r.num_unique_artists == len({x[9] for x in mine if x[4] == "NextSong"})
    for wrong in ("feat_unknown", own, features.FeatureGroup("x", ("y",), dict)):
        with pytest.raises(ValueError):
            features.build_features(clean, schedule, (own, wrong))


def test_window_queries_read_only_their_days(spark, sf_small):
    plan = wplans.active_users(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "ReadSchema: struct<ts:bigint,userId:string,page:string>" in plan


def test_counts_per_cutoff_move_each_value_once(spark):
    # Made-up plays: one artist in both windows, one in the earlier window only.
    day = 86_400_000
    schedule = ExplicitSchedule((10 * day, 12 * day), window_ms=4 * day)
    blank = {c: None for c, _ in LOG_COLUMNS}
    rows = [blank | {"seq": i, "ts": d * day, "userId": "u", "page": "NextSong", "artist": a}
            for i, (d, a) in enumerate([(6, "A"), (9, "A"), (9, "A"), (11, "A"), (7, "B"), (12, "B")])]
    partials = WindowPartials(spark.createDataFrame([tuple(r.values()) for r in rows], LOG_DDL), schedule)
    counts = partials.counts_per_cutoff(partials.rows, "plays", "userId", "artist")
    assert {(r.cutoff // day, r.artist): r.plays for r in counts.collect()} == {(10, "A"): 3, (12, "A"): 3, (10, "B"): 1}
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
