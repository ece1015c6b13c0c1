import os

from pyspark.sql import functions as F

from retentio.config import LOG_COLUMNS
from retentio.operators import cleaning
from retentio.sources import jsonl
from retentio.streaming import clean as clean_stream
from retentio.streaming import daily as daily_stream
from retentio.streaming import ingest as ingest_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _feed(drops, landing, start):
    query = None
    for i, drop in enumerate(drops):
        drop.coalesce(1).write.mode("append").parquet(landing)
        query = query or start()
        query.processAllAvailable()
        if i == 1:  # stop and resume from the checkpoint
            query.stop()
            query = start()
    query.processAllAvailable()
    query.stop()


def _by_seq(df, n=4):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).collect()[0]
    step = (hi - lo) // n + 1
    return [df.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) for i in range(n)]


def test_clean_stream_equals_batch(spark, sf_small, scratch_dir):
    log = spark.read.parquet(os.path.join(sf_small, "listen_log.parquet"))
    paths = {k: os.path.join(scratch_dir, k) for k in ("landing", "state", "out", "ckpt")}
    _feed(_by_seq(log), paths["landing"], lambda: clean_stream.start_clean_stream(
        spark, paths["landing"], paths["state"], paths["out"], paths["ckpt"], buckets=8))
    assert _rows(clean_stream.read_clean(spark, paths["out"])) == _rows(cleaning.clean_log(log))


def test_clean_stream_writes_few_files_a_bucket(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 16).select(
        F.col("id").alias("seq"), (F.col("id") + 1).alias("ts"), F.lit("7").alias("userId"), (F.col("id") % 100).alias("sessionId"),
        F.lit("Logged In").alias("auth"), F.col("id").alias("itemInSession"))
    batch = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in LOG_COLUMNS])
    state, out = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "out")
    clean_stream.clean_batch(spark, batch, 0, state, out, buckets=8)
    assert clean_stream.read_clean(spark, out).count() == 4000
    for folder in (os.path.join(state, "raw"), out):
        files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
        assert len(files) <= 16, folder


def test_daily_stream_counts_each_seq_once(spark, sf_small, scratch_dir):
    log = spark.read.parquet(os.path.join(sf_small, "listen_log.parquet"))
    paths = {k: os.path.join(scratch_dir, k) for k in ("landing", "state", "out", "ckpt")}
    _feed(_by_seq(log), paths["landing"], lambda: daily_stream.start_daily_stream(
        spark, paths["landing"], paths["state"], paths["out"], paths["ckpt"]))
    want = (log.filter(F.col("ts").isNotNull() & (F.col("ts") != 0)).dropDuplicates(["seq"])
            .groupBy(F.date_from_unix_date(F.floor(F.col("ts") / 86400000).cast("int")).alias("day"))
            .agg(F.count("*").alias("events"), F.count_if(F.col("auth") == "Cancelled").alias("cancellations")))
    assert _rows(daily_stream.read_daily(spark, paths["out"])) == _rows(want)


def test_ingest_stream_equals_batch(spark, sf_mid, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf_mid, "log_lines.parquet"))
    paths = {k: os.path.join(scratch_dir, k) for k in ("landing", "typed", "bad", "ckpt")}
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).collect()[0]
    step = (hi - lo) // 3 + 1
    drops = [lines.filter((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
             for i in range(3)]
    _feed(drops, paths["landing"], lambda: ingest_stream.start_line_ingest(
        spark, paths["landing"], paths["typed"], paths["bad"], paths["ckpt"]))
    typed, bad = ingest_stream.read_outputs(spark, paths["typed"], paths["bad"])
    assert _rows(typed) == _rows(jsonl.parse(lines))
    assert _rows(bad) == _rows(jsonl.quarantined(lines))


def test_far_future_time_loses_no_later_row(spark, scratch_dir):
    day = 86_400_000
    # Made-up rows: the second drop holds a time in the year 2243, the third comes late and repeats an event.
    drops = [[(1, 20_000 * day, "Logged In")], [(2, 100_000 * day, "Logged In"), (3, None, "Logged In")],
             [(1, 20_000 * day, "Logged In"), (4, 20_000 * day + 5, "Cancelled"), (5, 19_950 * day, None)]]
    paths = {k: os.path.join(scratch_dir, k) for k in ("landing", "state", "out", "ckpt")}
    _feed([spark.createDataFrame(d, "seq bigint, ts bigint, auth string") for d in drops], paths["landing"],
          lambda: daily_stream.start_daily_stream(spark, paths["landing"], paths["state"], paths["out"], paths["ckpt"]))
    counts = daily_stream.read_daily(spark, paths["out"]).select(F.unix_date("day"), "events", "cancellations")
    assert _rows(counts) == [(19_950, 1, 0), (20_000, 2, 1), (100_000, 1, 0)]
