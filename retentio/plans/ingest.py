"""Raw landing lines (``log_lines``): tolerant parsing, quarantine, profiling, validation, merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import LOG_COLUMNS, REQUIRED_FIELDS
from retentio.functions.columns import floor_div
from retentio.operators import timeline
from retentio.session import materialize
from retentio.sources import jsonl
from retentio.sources.tables import load_events_strict as strict_load, read_log, read_table, replace_partitions

_SQL_TYPES = {"bigint": "BIGINT", "string": "VARCHAR", "double": "DOUBLE", "int": "INTEGER"}


def _field_sql(name: str, kind: str) -> str:
    text = f"json_extract_string(t, '$.{name}')"
    if kind == "string":
        return f"{text} AS {name}"
    return f"TRY_CAST({text} AS {_SQL_TYPES[kind]}) AS {name}"


LINES_CTE = r"""
lines_t AS (
  SELECT *, regexp_replace(coalesce(line, ''), '^\s+|\s+$', '', 'g') AS t FROM log_lines),
lines_c AS (
  SELECT *, CASE WHEN t = '' THEN 'empty'
                 WHEN NOT json_valid(t) THEN 'unparsable'
                 WHEN json_type(t) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM lines_t),
good AS (SELECT * FROM lines_c WHERE reason IS NULL)
"""

READ_JSONL_TOLERANT_SQL = "WITH " + LINES_CTE + "\nSELECT line_id, file_name, line_no, " + ", ".join(
    _field_sql(n, k) for n, k in LOG_COLUMNS) + " FROM good\n"

QUARANTINED_LINES_SQL = "WITH " + LINES_CTE + """
SELECT line_id, file_name, line_no, line, reason FROM lines_c WHERE reason IS NOT NULL
"""

_MISSING = {n: f"(json_extract_string(t, '$.{n}') IS NULL OR json_extract_string(t, '$.{n}') = '')"
            for n in REQUIRED_FIELDS}

REQUIRED_VIOLATIONS_SQL = "WITH " + LINES_CTE + """
SELECT line_id, file_name, line_no, missing_fields FROM (
  SELECT line_id, file_name, line_no, list_filter([""" + ", ".join(
    f"CASE WHEN {_MISSING[n]} THEN '{n}' END" for n in REQUIRED_FIELDS) + """], lambda x: x IS NOT NULL) AS missing_fields
  FROM good) WHERE len(missing_fields) > 0
"""

VALIDATE_RAW_LOG_SQL = "WITH " + LINES_CTE + """,
totals AS (
  SELECT (SELECT count(*) FROM log_lines) AS total_lines, count(*) AS good_lines,
         count(*) FILTER (WHERE """ + " OR ".join(_MISSING[n] for n in REQUIRED_FIELDS) + """) AS invalid
  FROM good),
per_field AS (""" + " UNION ALL ".join(
    f"SELECT '{n}' AS field, {i} AS pos, count(*) FILTER (WHERE {_MISSING[n]}) AS missing FROM good"
    for i, n in enumerate(REQUIRED_FIELDS)) + """)
SELECT field, CAST(missing AS BIGINT) AS missing,
       CASE WHEN good_lines > 0 THEN missing / good_lines ELSE 0.0 END AS missing_share,
       CAST(total_lines AS BIGINT) AS total_lines, CAST(good_lines - invalid AS BIGINT) AS valid_records,
       CAST(invalid AS BIGINT) AS invalid_records,
       CASE WHEN total_lines > 0 THEN (good_lines - invalid) / total_lines ELSE 0.0 END AS valid_share
FROM per_field, totals
"""

LOAD_EVENTS_STRICT_SQL = """
SELECT *, make_timestamp(ts * 1000) AS ts_dt, make_timestamp(registration * 1000) AS registration_dt
FROM listen_log
"""

PARSED_LINES_CTE = LINES_CTE + ",\nparsed AS (SELECT line_id, file_name, line_no, " + ", ".join(
    _field_sql(n, k) for n, k in LOG_COLUMNS) + " FROM good)"

MERGE_LATE_LINES_SQL = "WITH " + PARSED_LINES_CTE + """,
candidates AS (
  SELECT 0 AS src, NULL AS f, NULL AS n, seq, ts, userId, sessionId, page, auth, level, itemInSession, song,
         artist, length, location, userAgent, gender, registration, firstName, lastName, method, status
  FROM listen_log
  UNION ALL
  SELECT 1, file_name, line_no, seq, ts, userId, sessionId, page, auth, level, itemInSession, song,
         artist, length, location, userAgent, gender, registration, firstName, lastName, method, status
  FROM parsed WHERE seq IS NOT NULL)
SELECT seq, ts, userId, sessionId, page, auth, level, itemInSession, song, artist, length, location,
       userAgent, gender, registration, firstName, lastName, method, status
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY src, f, n) AS r FROM candidates
      WHERE seq IS NOT NULL) WHERE r = 1
"""

LATE_ROW_REPORT_SQL = """
WITH r AS (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM listen_log WHERE ts > 0)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE greatest(coalesce(prior - ts, 0), 0) > 3600000) AS late_rows,
       CAST(max(greatest(coalesce(prior - ts, 0), 0)) AS BIGINT) AS max_lateness_ms
FROM r GROUP BY ALL
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def read_jsonl_tolerant(spark, data_dir):
    """Good landing lines as typed log rows."""
    return jsonl.parse(_lines(spark, data_dir))


def quarantined_lines(spark, data_dir):
    """Landing lines that are not exactly one JSON object, with the reason."""
    return jsonl.quarantined(_lines(spark, data_dir))


def analyze_raw_log(spark, data_dir):
    """Field profile of the good landing lines."""
    return jsonl.profile(_lines(spark, data_dir))


def validate_raw_log(spark, data_dir):
    """Missing required fields per field, with overall validity counts."""
    return jsonl.required_summary(_lines(spark, data_dir))


def required_violations(spark, data_dir):
    """Good landing lines that miss a required field."""
    return jsonl.required_violations(_lines(spark, data_dir))


def load_events_strict(spark, data_dir):
    """The typed log with ts_dt and registration_dt; fails on a schema mismatch."""
    return strict_load(read_table(spark, data_dir, "listen_log"))


def merge_late_lines(spark, data_dir):
    """The loaded log merged with newly landed lines, one row per seq, first delivery wins."""
    return timeline.merge_first_delivery(read_log(spark, data_dir), jsonl.parse(_lines(spark, data_dir)))


def late_row_report(spark, data_dir):
    """Per event day: rows, late rows (over an hour) and the largest lateness."""
    return timeline.late_row_report(read_log(spark, data_dir))


# --- Jobs ---------------------------------------------------------------------------------------

SEQ_BUCKET = 1 << 20
QUARANTINE = "line_id bigint, file_name string, line_no int, line string, reason string"


def write_merged_log(log: DataFrame, table_dir: str, bucket_size: int = SEQ_BUCKET) -> None:
    """Create the merged log table from the loaded log, partitioned by seq bucket."""
    first = timeline.merge_first_delivery(log, log.limit(0).select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"), *log.columns))
    _write_buckets(first, table_dir, bucket_size)


def _write_buckets(rows: DataFrame, table_dir: str, bucket_size: int) -> None:
    keyed = rows.withColumn("seq_bucket", floor_div(F.col("seq"), bucket_size))
    replace_partitions(keyed.hint("rebalance", "seq_bucket"), table_dir, ["seq_bucket"])


def upsert_lines(lines: DataFrame, table_dir: str, quarantine_dir: str, drop: str,
                 bucket_size: int = SEQ_BUCKET) -> DataFrame:
    """Merge a drop of landing lines into the merged log table; returns the drop's quarantined lines.

    Only the seq buckets the drop touches are read and rewritten (dynamic
    partition overwrite), so the cost follows the drop, not the log. Stored rows
    are first deliveries, so they win over any line; running the same drop
    again, or after a stop, rewrites the same buckets with the same rows.
    Bad lines and lines without seq go to `quarantine_dir` under the name `drop`;
    those of other drops stay.
    """
    spark = lines.sparkSession
    parsed = jsonl.parse(lines)
    bad = jsonl.quarantined(lines).unionByName(
        parsed.filter(F.col("seq").isNull()).join(lines.select("line_id", "line"), "line_id")
        .select("line_id", "file_name", "line_no", "line", F.lit("no_seq").alias("reason")))
    replace_partitions(bad.withColumn("drop", F.lit(drop)), quarantine_dir, ["drop"])
    fresh = parsed.filter(F.col("seq").isNotNull())
    touched = fresh.select(floor_div(F.col("seq"), bucket_size).alias("seq_bucket")).distinct()
    stored = spark.read.parquet(table_dir).join(touched, "seq_bucket", "left_semi").drop("seq_bucket")
    merged = timeline.merge_first_delivery(stored, fresh)
    # Computed before the write: the touched buckets are read and replaced in one run.
    _write_buckets(materialize(merged), table_dir, bucket_size)
    return spark.read.schema(f"{QUARANTINE}, drop string").parquet(quarantine_dir).filter(F.col("drop") == drop)
