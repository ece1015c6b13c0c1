import os

import pytest
from pyspark.sql import functions as F

from retentio.operators import timeline
from retentio.plans import ingest, profiling
from tests.conftest import data_root
from tests.oracle import assert_same, run_sql

CASES = [
    ("read_jsonl_tolerant", ingest.read_jsonl_tolerant, ingest.READ_JSONL_TOLERANT_SQL),
    ("quarantined_lines", ingest.quarantined_lines, ingest.QUARANTINED_LINES_SQL),
    ("validate_raw_log", ingest.validate_raw_log, ingest.VALIDATE_RAW_LOG_SQL),
    ("required_violations", ingest.required_violations, ingest.REQUIRED_VIOLATIONS_SQL),
    ("load_events_strict", ingest.load_events_strict, ingest.LOAD_EVENTS_STRICT_SQL),
    ("merge_late_lines", ingest.merge_late_lines, ingest.MERGE_LATE_LINES_SQL),
    ("late_row_report", ingest.late_row_report, ingest.LATE_ROW_REPORT_SQL),
    ("session_users", profiling.session_users, profiling.SESSION_USERS_SQL),
    ("session_mapping_summary", profiling.session_mapping_summary, profiling.SESSION_MAPPING_SUMMARY_SQL),
    ("session_conflicts_top", profiling.session_conflicts_top, profiling.SESSION_CONFLICTS_TOP_SQL),
    ("returned_after_cancel", profiling.returned_after_cancel, profiling.RETURNED_AFTER_CANCEL_SQL),
    ("log_overview", profiling.log_overview, profiling.LOG_OVERVIEW_SQL),
    ("daily_activity", profiling.daily_activity, profiling.DAILY_ACTIVITY_SQL),
    ("daily_event_summary", profiling.daily_event_summary, profiling.DAILY_EVENT_SUMMARY_SQL),
    ("daily_cancel_summary", profiling.daily_cancel_summary, profiling.DAILY_CANCEL_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_bad_line_kinds(spark):
    # Made-up landing lines covering each bad kind.
    lines = ['{"seq": 1, "ts": "12", "userId": " 7 "}', "", "   ", '{"ts": 1', "{'ts': 1}", '{"ts": 1}{"ts": 2}',
             '{"ts": 1} trailing', '[{"ts": 1}]', "5", '"text"', "null", '{"seq": 2, "length": ""}']
    df = spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    from retentio.sources import jsonl
    reasons = {r.line_id: r.reason for r in jsonl.quarantined(df).collect()}
    assert reasons == {1: "empty", 2: "empty", 3: "unparsable", 4: "unparsable", 5: "unparsable",
                       6: "unparsable", 7: "not_object", 8: "not_object", 9: "not_object", 10: "not_object"}
    good = {r.line_id: r for r in jsonl.parse(df).collect()}
    assert good[0].ts == 12 and good[0].userId == " 7 " and good[11].length is None


def test_approx_cardinality_within_tolerance(spark, sf_mid):
    got = {r.column: r for r in profiling.approx_profile_cardinality(spark, sf_mid).collect()}
    want = run_sql("SELECT " + ", ".join(f"count(DISTINCT \"{c}\") AS \"{c}\"" for c in got) + " FROM listen_log",
                   sf_mid).iloc[0]
    nulls = run_sql("SELECT " + ", ".join(f"count(*) - count(\"{c}\") AS \"{c}\"" for c in got) + " FROM listen_log",
                    sf_mid).iloc[0]
    assert len(got) == 19
    for c, r in got.items():
        assert abs(r.n_distinct_approx - want[c]) <= 0.05 * want[c]
        assert r.n_null == nulls[c]


def test_analyze_raw_log_counts(spark, sf_mid):
    prof = {r.field: r for r in ingest.analyze_raw_log(spark, sf_mid).collect()}
    assert prof["page"].n_distinct >= 10 and len(prof["page"].first_values) <= 25
    assert prof["page"].first_values == sorted(prof["page"].first_values)
    seq = prof["seq"]
    assert seq.n_more + len(seq.first_values) + int(seq.has_null) == seq.n_distinct


def test_lateness_buckets_agree(spark, sf_mid):
    log = spark.read.parquet(os.path.join(sf_mid, "listen_log.parquet"))
    a = timeline.late_row_report(log, bucket_size=1 << 30).orderBy("day").collect()
    b = timeline.late_row_report(log, bucket_size=997).orderBy("day").collect()
    assert a == b


def test_upsert_is_idempotent(spark, sf_small, scratch_dir):
    log = spark.read.parquet(os.path.join(sf_small, "listen_log.parquet"))
    lines = spark.read.parquet(os.path.join(sf_small, "log_lines.parquet"))
    table = os.path.join(scratch_dir, "merged")
    ingest.write_merged_log(log, table, bucket_size=500)
    ingest.upsert_lines(lines, table, os.path.join(scratch_dir, "q"), "monday", bucket_size=500)
    once = sorted(tuple(r) for r in spark.read.parquet(table).drop("seq_bucket").collect())
    ingest.upsert_lines(lines, table, os.path.join(scratch_dir, "q"), "monday", bucket_size=500)
    twice = sorted(tuple(r) for r in spark.read.parquet(table).drop("seq_bucket").collect())
    want = sorted(tuple(r) for r in ingest.merge_late_lines(spark, sf_small).collect())
    assert once == twice == want
    assert spark.read.parquet(table).select("seq").distinct().count() == len(once)


def test_each_drop_keeps_its_quarantine(spark, sf_small, scratch_dir):
    log = spark.read.parquet(os.path.join(sf_small, "listen_log.parquet"))
    table, quarantine = os.path.join(scratch_dir, "merged"), os.path.join(scratch_dir, "q")
    ingest.write_merged_log(log, table, bucket_size=500)

    def drop(name, number, text):  # one made-up broken line
        lines = spark.createDataFrame([(number, f"{name}.jsonl", 1, text)],
                                      "line_id bigint, file_name string, line_no int, line string")
        return [r.line for r in ingest.upsert_lines(lines, table, quarantine, name, bucket_size=500).collect()]

    assert drop("monday", 1, "{broken") == ["{broken"]
    assert drop("tuesday", 2, '{"page": "Home"}') == ['{"page": "Home"}']
    assert drop("tuesday", 2, '{"page": "Home"}') == ['{"page": "Home"}']
    stored = spark.read.parquet(quarantine).select("drop", "line_id", "reason").collect()
    assert sorted(map(tuple, stored)) == [("monday", 1, "unparsable"), ("tuesday", 2, "no_seq")]
