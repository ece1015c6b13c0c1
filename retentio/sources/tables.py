"""Reading the stored tables of the retention data set."""

from __future__ import annotations

import os

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.config import LOG_COLUMN_NAMES, LOG_COLUMNS
from retentio.functions.columns import utc_date

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "int": T.IntegerType()}
LOG_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in LOG_COLUMNS])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def check_log_schema(df: DataFrame) -> None:
    """Raise ValueError when a log column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in LOG_SCHEMA.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError("activity log schema mismatch: " + "; ".join(problems))


def read_log(spark: SparkSession, data_dir: str, name: str = "listen_log") -> DataFrame:
    """The typed activity log with its 19 columns in file order, schema checked."""
    df = read_table(spark, data_dir, name)
    check_log_schema(df)
    return df.select(*[name for name, _ in LOG_COLUMNS])


def load_events_strict(log: DataFrame) -> DataFrame:
    """The log unchanged plus ts_dt and registration_dt as UTC instants.

    Fails (before any job runs) when a column is missing or mistyped; never
    drops or repairs rows.
    """
    check_log_schema(log)
    return log.select(*[name for name, _ in LOG_COLUMNS],
                      F.timestamp_millis("ts").alias("ts_dt"),
                      F.timestamp_millis("registration").alias("registration_dt"))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write `df`, replacing exactly the partitions it holds.

    Running the same write again, say for a repeated micro-batch, rewrites the
    same partitions instead of appending twice.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def write_by_day(log: DataFrame, path: str, columns=None) -> None:
    """Write rows partitioned by `day`, the UTC date of ts, replacing the table at `path`.

    Rows of a day are brought together, so a day has few files; large days are
    split over several tasks.
    """
    rows = log.select(utc_date(F.col("ts")).alias("day"), *(columns or log.columns))
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def read_by_day(spark: SparkSession, path: str, columns=LOG_COLUMN_NAMES, first_day: date | None = None,
                last_day: date | None = None) -> DataFrame:
    """day and the log columns `columns` of the table at `path`, from first_day to last_day (inclusive).

    A range reads the partitions of its days only. Rows without a ts have no day
    and belong to no range.
    """
    kinds = dict(LOG_COLUMNS)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in columns), "day date"])
    rows = spark.read.schema(schema).parquet(path).select("day", *columns)
    if first_day is not None:
        rows = rows.filter(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        rows = rows.filter(F.col("day") <= F.lit(last_day))
    return rows
