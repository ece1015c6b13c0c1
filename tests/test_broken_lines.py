"""Lines that look like JSON objects but are not, repeated keys and number texts. All lines are made up."""

from retentio.sources import jsonl

LINES = [
    '{"seq":1}', '{"seq":2}]', '{"seq":3}] more', '{"seq":NaN}', '{"seq":4} {"seq":5}', '[{"seq":6}]', '', '  {"seq":7} ',
    '{"length":12.50,"song":"no 1.50","song":"no 2.50"}', '{"length":1.5e3,"song":"a \\"3\\" b","ts":-0.10}', "{'seq':8}",
]


def _lines(spark):
    return spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(LINES)],
                                 "line_id long, file_name string, line_no int, line string")


def test_only_whole_objects_are_good(spark):
    assert sorted(r.line_id for r in jsonl.parse(_lines(spark)).collect()) == [0, 7, 8, 9]
    reasons = {r.line_id: r.reason for r in jsonl.quarantined(_lines(spark)).collect()}
    assert reasons == {1: "unparsable", 2: "unparsable", 3: "unparsable", 4: "unparsable", 5: "not_object", 6: "empty",
                       10: "unparsable"}


def test_profile_keeps_numbers_and_the_last_of_repeated_keys(spark):
    rows = {r.field: r for r in jsonl.profile(_lines(spark)).collect()}
    assert rows["length"].first_values == ["1.5e3", "12.50"]
    assert rows["ts"].first_values == ["-0.10"]
    assert rows["song"].first_values == ['a "3" b', "no 2.50"]
    assert rows["seq"].first_values == ["1", "7"]
    assert {r.records for r in rows.values()} == {4}


def test_a_line_is_judged_by_one_parse(spark):
    plan = jsonl.quarantined(_lines(spark).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all(line.count("from_json") <= 1 for line in filters)
