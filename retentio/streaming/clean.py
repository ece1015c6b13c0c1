"""Continuous cleaning of the activity log, converging to the batch-cleaned log.

A clean row's fate depends on later input in two ways: a later cancellation
of its user can drop it, and a later anchor in its session can fill or move
the user of a blank row. The job therefore keeps the raw rows as state and,
per micro-batch, recomputes only what the batch can change:

* raw rows are stored by session bucket (``sbucket``), so a session's rows are
  always recomputed together and segments come out exactly as in batch;
* a small table of each user's last cancellation is folded forward;
* the buckets that hold the batch's sessions, plus the buckets holding rows of
  users whose cancellation moved, are re-cleaned and replace their partitions
  of the output.

Every write replaces whole partitions keyed by the batch id or the bucket, so
running a batch again after a stop gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio.config import AUTH_CANCELLED, LOG_COLUMN_NAMES, LOG_COLUMNS, LOG_DDL
from retentio.functions.columns import user_key
from retentio.operators import cleaning
from retentio.sources.tables import replace_partitions
from retentio.streaming.sinks import read_if_exists


_LOG_TYPES = tuple(LOG_COLUMNS)


def session_bucket(buckets: int) -> F.Column:
    return F.when(F.col("sessionId").isNull(), F.lit(-1)).otherwise(
        F.pmod(F.xxhash64("sessionId"), F.lit(buckets))).cast("int")


def _cancel_rows(batch: DataFrame) -> DataFrame:
    return (batch.filter(F.col("auth") == F.lit(AUTH_CANCELLED))
            .select(user_key(F.col("userId")).alias("userId"),
                    F.coalesce(F.col("ts"), F.lit(0).cast("bigint")).alias("ts0"))
            .filter(F.col("userId") != ""))


def clean_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, output_dir: str,
                buckets: int) -> None:
    """Fold one micro-batch of raw rows into the state and the clean output."""
    raw_dir, cancel_dir, index_dir = f"{state_dir}/raw", f"{state_dir}/cancel", f"{state_dir}/user_buckets"
    tagged = batch.select(*LOG_COLUMN_NAMES).withColumn("sbucket", session_bucket(buckets)) \
        .withColumn("batch_id", F.lit(int(batch_id))).persist()
    # A bucket's rows are brought together before a write; else every task would add a file to every bucket.
    replace_partitions(tagged.hint("rebalance", "sbucket"), raw_dir, ["sbucket", "batch_id"])
    index = tagged.select(user_key(F.col("userId")).alias("userId"), "sbucket", "batch_id") \
        .filter(F.col("userId") != "").distinct()
    replace_partitions(index, index_dir, ["batch_id"])

    # Cancellation state as of this batch: earlier batches' table plus this batch.
    previous = read_if_exists(spark, cancel_dir, "userId string, cancel_ts bigint, batch_id int")
    if previous is not None:
        previous = previous.filter(F.col("batch_id") < batch_id)
        last_id = previous.agg(F.max("batch_id")).collect()[0][0]
        before = previous.filter(F.col("batch_id") == F.lit(last_id)).select("userId", "cancel_ts") \
            if last_id is not None else None
    else:
        before = None
    fresh = _cancel_rows(tagged).groupBy("userId").agg(F.max("ts0").alias("cancel_ts"))
    merged = fresh if before is None else before.unionByName(fresh).groupBy("userId").agg(
        F.max("cancel_ts").alias("cancel_ts"))
    merged = merged.persist()
    replace_partitions(merged.withColumn("batch_id", F.lit(int(batch_id))), cancel_dir, ["batch_id"])

    moved = fresh.select("userId") if before is None else fresh.join(
        before.withColumnRenamed("cancel_ts", "old"), "userId", "left").filter(
        F.col("old").isNull() | (F.col("cancel_ts") > F.col("old"))).select("userId")
    all_index = spark.read.schema("userId string, sbucket int, batch_id int").parquet(index_dir) \
        .filter(F.col("batch_id") <= batch_id)
    touched = tagged.select("sbucket").union(all_index.join(moved, "userId").select("sbucket")).distinct()

    rows = (spark.read.schema(LOG_DDL + ", sbucket int, batch_id int").parquet(raw_dir)
            .filter(F.col("batch_id") <= batch_id)
            .join(F.broadcast(touched), "sbucket", "left_semi"))
    outcomes = cleaning.row_outcomes(rows.select(*LOG_COLUMN_NAMES), merged)
    clean = (outcomes.filter(F.col("outcome").isin("kept", "filled"))
             .withColumn("userId", F.col("resolved_userId"))
             .select(*LOG_COLUMN_NAMES, session_bucket(buckets).alias("sbucket"), F.lit(False).alias("placeholder")))
    # One placeholder row per touched bucket, so a bucket whose rows all
    # dropped out is still replaced (by a partition holding no log row).
    marks = touched.select(*[F.lit(None).cast(t).alias(c) for c, t in _LOG_TYPES], "sbucket",
                           F.lit(True).alias("placeholder"))
    replace_partitions(clean.unionByName(marks).hint("rebalance", "sbucket"), output_dir, ["sbucket"])
    tagged.unpersist()
    merged.unpersist()


def start_clean_stream(spark: SparkSession, source_dir: str, state_dir: str, output_dir: str,
                       checkpoint_dir: str, buckets: int = 64, files_per_batch: int = 1) -> StreamingQuery:
    """Start cleaning drops of raw log rows (Parquet, the 19 log columns) arriving in `source_dir`."""
    stream = (spark.readStream.schema(LOG_DDL).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    return (stream.writeStream
            .foreachBatch(lambda batch, batch_id: clean_batch(spark, batch, batch_id, state_dir, output_dir, buckets))
            .option("checkpointLocation", checkpoint_dir).start())


def read_clean(spark: SparkSession, output_dir: str) -> DataFrame:
    """The continuously cleaned log (bucket column dropped)."""
    return (spark.read.schema(LOG_DDL + ", placeholder boolean, sbucket int").parquet(output_dir)
            .filter(~F.col("placeholder")).drop("sbucket", "placeholder"))
