"""Continuous daily event and cancellation counts, each event counted once.

Re-delivered copies share a seq. Each micro-batch stores its distinct events
under their UTC day and the batch's number (replaced if the batch runs again),
and the days that the batch touched are counted anew from all their stored
events. So an event counts however late it comes, and a wrong far-future time
affects no other day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio.config import AUTH_CANCELLED, LOG_DDL
from retentio.functions.columns import utc_date
from retentio.sources.tables import replace_partitions


def start_daily_stream(spark: SparkSession, source_dir: str, state_dir: str, output_dir: str,
                       checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start counting events per UTC day from drops of raw log rows in `source_dir`."""
    rows = (spark.readStream.schema(LOG_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
            .filter(F.col("seq").isNotNull() & (F.col("ts") != 0)))
    events_dir = f"{state_dir}/events"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cancelled = F.coalesce(F.col("auth") == AUTH_CANCELLED, F.lit(False))
        events = batch.groupBy(utc_date(F.col("ts")).alias("day"), "seq").agg(F.max(cancelled).alias("cancelled"))
        replace_partitions(events.withColumn("batch_id", F.lit(int(batch_id))), events_dir, ["day", "batch_id"])
        stored = spark.read.schema("seq bigint, cancelled boolean, day date, batch_id int").parquet(events_dir)
        days = stored.filter(F.col("batch_id") == batch_id).select("day").distinct()
        once = (stored.filter(F.col("batch_id") <= batch_id).join(days, "day", "left_semi")
                .groupBy("day", "seq").agg(F.max("cancelled").alias("cancelled")))
        totals = once.groupBy("day").agg(F.count("*").alias("events"), F.count_if("cancelled").alias("cancellations"))
        replace_partitions(totals, output_dir, ["day"])

    return (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).start())


def read_daily(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("events bigint, cancellations bigint, day date").parquet(output_dir) \
        .select("day", "events", "cancellations")
