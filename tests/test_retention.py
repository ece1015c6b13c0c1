import glob
import os

import pytest

from retentio.config import DAY_MS, LOG_DDL, WEEK_MS
from retentio.operators import retention
from retentio.plans import retention as rplans
from retentio.session import checkpoint_location
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("refresh_clean_log", rplans.refresh_clean_log, rplans.REFRESH_CLEAN_LOG_SQL),
    ("retention_curve", rplans.retention_curve, rplans.RETENTION_CURVE_SQL),
    ("plan_validation_windows", rplans.plan_validation_windows, rplans.PLAN_VALIDATION_WINDOWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_refresh_again_leaves_the_same_tables(spark, sf_small, scratch_dir):
    first = sorted(map(str, rplans.refresh_clean_log(spark, sf_small, scratch_dir).collect()))
    again = rplans.refresh_clean_log(spark, sf_small, scratch_dir)
    assert sorted(map(str, again.collect())) == first
    assert spark.read.parquet(scratch_dir + "/clean_audit").first().records_written == len(first)


def test_refresh_keeps_the_merged_log_as_columns(spark, sf_small):
    merged = checkpoint_location(spark).removeprefix("file:") + "/merged-log-*/*.parquet"
    before = len(glob.glob(merged))
    rplans.refresh_clean_log(spark, sf_small)
    assert len(glob.glob(merged)) > before


def test_curve_by_hand(spark):
    # Made-up users: a leaves in week 0, b in week 2, c stays, d registered three weeks before the period, e is unknown.
    start = 20_000 * DAY_MS
    users = [("a", start, "Cancellation Confirmation", start + DAY_MS), ("b", start, "Cancellation Confirmation", start + 2 * WEEK_MS),
             ("c", start, "Home", start), ("d", start - 3 * WEEK_MS, "Home", start), ("e", None, "Home", start)]
    log = spark.createDataFrame([(i, ts, u, 1, page, "Logged In", "free", i, *[None] * 6, r, *[None] * 4)
                                 for i, (u, r, page, ts) in enumerate(users * 2)], LOG_DDL)
    got = [tuple(r) for r in retention.retention_curve(log, start, start + 3 * WEEK_MS).orderBy("account_week").collect()]
    assert [r[:3] for r in got] == [(0, 3, 1), (1, 2, 0), (2, 2, 1), (3, 1, 0), (4, 1, 0), (5, 1, 0)]
    assert [round(r[3], 9) for r in got] == [round(x, 9) for x in (2 / 3, 2 / 3, 1 / 3, 1 / 3, 1 / 3, 1 / 3)]
    assert retention.retention_curve(log.limit(0), start, start + WEEK_MS).count() == 0
