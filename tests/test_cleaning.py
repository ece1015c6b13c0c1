import os

import pytest
from pyspark.sql import functions as F

from retentio import session
from retentio.operators import cleaning
from retentio.plans import cleaning as plans
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("clean_activity_log", plans.clean_activity_log, plans.CLEAN_ACTIVITY_LOG_SQL),
    ("clean_log_by_day", plans.clean_log_by_day, plans.CLEAN_LOG_BY_DAY_SQL),
    ("clean_row_outcomes", plans.clean_row_outcomes, plans.CLEAN_ROW_OUTCOMES_SQL),
    ("session_segments", plans.session_segments, plans.SESSION_SEGMENTS_SQL),
    ("cancellation_times", plans.cancellation_times, plans.CANCELLATION_TIMES_SQL),
    ("clean_audit", plans.clean_audit, plans.CLEAN_AUDIT_SQL),
    ("dedupe_replays", plans.dedupe_replays, plans.DEDUPE_REPLAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), sql, data_dir)


# Hand-made session 7 and 8: anonymous rows before, between and after three users.
SMALL_LOG = [
    # seq, ts, userId, sessionId, itemInSession, auth
    (1, 1000, "", 7, 0, "Logged Out"),
    (2, 2000, "a", 7, 1, "Logged In"),
    (3, 3000, "", 7, 2, "Logged Out"),
    (4, 4000, "", 7, 3, "Guest"),
    (5, 5000, "", 7, 0, "Logged Out"),
    (6, 6000, "", 7, 0, "Logged Out"),
    (7, 6000, "b", 7, 0, "Logged In"),
    (8, 7000, "b", 7, 5, "Logged In"),
    (9, 8000, "b", 7, 2, "Logged In"),
    (10, 9000, " c\t", 7, 9, "Logged In"),
    (11, 10000, "c", 7, 10, "Cancelled"),
    (12, 11000, "c", 7, 11, "Logged In"),
    (13, 12000, "", 7, 12, "Logged Out"),
    (14, 13000, None, 8, 0, "Logged Out"),
]
EXPECTED = {
    1: ("unfillable", None), 2: ("kept", "a"), 3: ("filled", "a"), 4: ("guest", None),
    5: ("filled", "a"), 6: ("filled", "b"), 7: ("kept", "b"), 8: ("kept", "b"), 9: ("kept", "b"),
    10: ("kept", "c"), 11: ("kept", "c"), 12: ("after_cancel", "c"), 13: ("filled", "c"),
    14: ("unfillable", None),
}


def small_log(spark, rows=SMALL_LOG):
    from retentio.config import LOG_DDL
    full = [(s, ts, u, sid, "Home", auth, "free", item) + (None,) * 11 for s, ts, u, sid, item, auth in rows]
    return spark.createDataFrame(full, LOG_DDL)


def test_small_case_outcomes(spark):
    got = {r.seq: (r.outcome, r.resolved_userId) for r in cleaning.row_outcomes(small_log(spark)).collect()}
    assert got == EXPECTED


def test_small_case_segments(spark):
    segs = sorted(tuple(r) for r in cleaning.session_segments(small_log(spark)).collect())
    assert segs == [(7, 1, "a", 2000, 5999), (7, 2, "b", 6000, 7999), (7, 3, "b", 8000, 8999),
                    (7, 4, "c", 9000, None)]


def test_segments_cross_day_buckets(spark):
    # The same session over three days: the previous anchor comes from an earlier day's bucket.
    day = 86_400_000
    rows = [(1, 10, "a", 5, 0, "Logged In"), (2, day + 10, "", 5, 1, "Logged Out"),
            (3, 3 * day, "a", 5, 1, "Logged In"), (4, 3 * day + 5, "b", 5, 2, "Logged In"),
            (5, 5 * day, "", 5, 3, "Logged Out")]
    out = {r.seq: (r.outcome, r.resolved_userId) for r in cleaning.row_outcomes(small_log(spark, rows)).collect()}
    assert out == {1: ("kept", "a"), 2: ("filled", "a"), 3: ("kept", "a"), 4: ("kept", "b"),
                   5: ("filled", "b")}
    segs = sorted(tuple(r) for r in cleaning.session_segments(small_log(spark, rows)).collect())
    assert segs == [(5, 1, "a", 10, 3 * day + 4), (5, 2, "b", 3 * day + 5, None)]


def test_audit_law(spark, sf_mid):
    row = plans.clean_audit(spark, sf_mid).collect()[0]
    assert row.total_lines == (row.records_written + row.guest_removed + row.unfillable_removed
                               + row.records_after_cancellation)


def test_cleaning_job_rerun_replaces(spark, sf_small, scratch_dir):
    from retentio.sources.tables import read_log
    log = read_log(spark, sf_small)
    plans.run_cleaning_job(log, scratch_dir)
    audit = plans.run_cleaning_job(log, scratch_dir).collect()[0]
    written = spark.read.parquet(os.path.join(scratch_dir, "clean_log"))
    assert written.count() == audit.records_written
    assert written.select(F.col("day")).distinct().count() > 1


def test_jsonl_round_trip(spark, sf_small, scratch_dir):
    from retentio.config import LOG_DDL
    from retentio.sources.tables import read_log
    log = read_log(spark, sf_small)
    audit = plans.run_cleaning_job(log, scratch_dir + "/t", jsonl_dir=scratch_dir + "/j").collect()[0]
    back = spark.read.schema(LOG_DDL).json(scratch_dir + "/j")
    want = cleaning.clean_log(log)
    assert back.count() == audit.records_written
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in want.collect())


def test_log_is_read_three_times(spark, sf_small):
    # One read finds the marks before the plan is built; the plan itself holds the other two.
    plan = plans.clean_activity_log(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_log_is_not_moved_for_cancellations(spark):
    # As for a log whose cancellations Spark cannot size: it must not fall back to sorting all rows by user.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = cleaning.clean_log(small_log(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(__key" not in plan and "BroadcastHashJoin [__key" in plan


def test_long_logs_are_sorted_in_more_tasks(spark, sf_small, monkeypatch):
    few = plans.clean_activity_log(spark, sf_small)
    monkeypatch.setattr(session, "ROWS_OF_A_TASK", 50)
    many = plans.clean_activity_log(spark, sf_small)
    assert "REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_ranges_of_days_read_their_partitions(spark, sf_small, scratch_dir):
    from datetime import date, timedelta
    days = os.path.join(scratch_dir, "days")
    from retentio.sources.tables import read_log, write_by_day
    write_by_day(cleaning.clean_log(read_log(spark, sf_small)), days)
    first, middle, last = date(2025, 3, 9), date(2025, 3, 20), date(2025, 3, 31)

    def rows(*bounds):
        return plans.clean_log_by_day(spark, sf_small, *bounds, path=days)

    assert "PartitionFilters: [isnotnull(day" in rows(first, last)._jdf.queryExecution().executedPlan().toString()
    joined = rows(first, middle).union(rows(middle + timedelta(1), last))
    assert joined.count() > 0 and sorted(map(str, joined.collect())) == sorted(map(str, rows(first, last).collect()))
    assert rows(date(1999, 1, 1), date(1999, 1, 2)).count() == 0
    assert rows().count() == cleaning.clean_log(read_log(spark, sf_small)).count()
