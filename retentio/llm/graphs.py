"""Helpers for joins with hot keys, shared tables and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retentio.session import checkpoint_location


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{checkpoint_location(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "stage", seen: Observation | None = None, **metrics: Column) -> DataFrame:
    """Write a result as Parquet in the shared folder and read it back.

    It cuts the lineage, survives lost executors and keeps column pruning for
    the later reads. `seen` receives aggregates of the rows while they are written.
    """
    path = shared_folder(df.sparkSession, name)
    schema = df.schema
    if seen is not None:
        df = df.observe(seen, *[c.alias(k) for k, c in metrics.items()])
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def rekey(column: Column | str) -> Column:
    """The same 64-bit key as a new expression.

    An aggregate by a key is already partitioned by it. Joined under this
    expression it is shuffled again, which leaves adaptive execution free to
    split the partitions of hot keys on the other side.
    """
    return F.col(column).bitwiseXOR(F.lit(0).cast("long")) if isinstance(column, str) else \
        column.bitwiseXOR(F.lit(0).cast("long"))


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable node of every linked node: columns node, component.

    `links` has the columns a and b of type long. Alternating large-star and
    small-star steps re-hang every node under smaller ones until only stars are
    left; each step is a grouped minimum and a join, so no component is ever
    gathered in one task. Nodes without a link to another node are not listed.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            rekey("a").alias("k"), F.least("a", "m").alias("m"))
        large = (both.join(least, F.col("a") == F.col("k")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(rekey("a").alias("k"), "m")
        joined = large.join(least, F.col("a") == F.col("k"))
        small = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        seen = Observation()
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links", seen, n=F.count("*"),
                       key=F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        now = seen.get
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
    raise RuntimeError(f"components not settled after {max_rounds} rounds")
