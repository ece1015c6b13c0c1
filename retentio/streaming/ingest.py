"""Continuous parsing of landing lines into typed rows and a quarantine.

Source: a folder of Parquet drops holding (line_id, file_name, line_no, line).
Each micro-batch is parsed with the batch reader's rules, and both outputs are
written under a ``batch_id`` partition that a repeated batch replaces, so a
restart after a stop neither loses nor duplicates a line. Progress (which
drops are done) lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio.config import LOG_COLUMNS
from retentio.sources import jsonl
from retentio.sources.tables import replace_partitions

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
TYPED_COLUMNS = (("line_id", "bigint"), ("file_name", "string"), ("line_no", "int")) + tuple(LOG_COLUMNS)


def start_line_ingest(spark: SparkSession, source_dir: str, typed_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; returns the running query."""
    lines = (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(int(batch_id)).alias("batch_id")
        # A large file may be read by one task only; its lines are parsed by all.
        batch = batch.repartition(spark.sparkContext.defaultParallelism, "line_id")
        replace_partitions(jsonl.parse(batch).select("*", tag), typed_dir, ["batch_id"])
        replace_partitions(jsonl.quarantined(batch).select("*", tag), quarantine_dir, ["batch_id"])

    return (lines.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def read_outputs(spark: SparkSession, typed_dir: str, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows and the quarantine as tables (batch partitions dropped)."""
    typed_schema = ", ".join(f"{n} {t}" for n, t in TYPED_COLUMNS) + ", batch_id int"
    bad_schema = "line_id bigint, file_name string, line_no int, line string, reason string, batch_id int"
    return (spark.read.schema(typed_schema).parquet(typed_dir).drop("batch_id"),
            spark.read.schema(bad_schema).parquet(quarantine_dir).drop("batch_id"))
