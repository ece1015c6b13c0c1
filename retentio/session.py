"""Spark session settings and lineage-cutting helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_OF_A_TASK = 250_000


def build_session(master: str = "local[*]", app: str = "retentio", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    On a cluster, pass the master of the cluster and a shuffle partition count
    sized so each partition holds roughly 128-256 MB of shuffled data.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_location(spark: SparkSession) -> str:
    """The folder for checkpoints, shared by the driver and all executors.

    It is the one named in spark.checkpoint.dir; where that is unset, a folder in
    the warehouse, which all machines can reach as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path beside the checkpoints."""
    return f"{checkpoint_location(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse by many later jobs.

    The result is written to the checkpoint folder and its lineage is cut, so a
    lost executor never forces a recompute from the raw log.
    """
    checkpoint_location(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute a large DataFrame once, like `materialize`, and keep it as compressed columns.

    Checkpoints hold whole rows uncompressed; this takes a fraction of their
    space, and later steps read the columns they need only.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring equal `keys` together in as many tasks as `rows` rows need, so that a sort in each of them stays small.

    Where the session's number of shuffle partitions is enough, this is left to Spark.
    """
    tasks = -(-rows // ROWS_OF_A_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)
