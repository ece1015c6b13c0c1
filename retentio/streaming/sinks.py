"""Reading the tables that micro-batches build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at `path` (partition columns included in `schema`), or None before any write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # a missing path is the only expected failure
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
