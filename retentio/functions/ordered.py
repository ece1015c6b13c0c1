"""Ordered look-ups (previous, next, last non-null) that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in
one task, so a key that holds a third of the log becomes one huge task. These
helpers window each key within time buckets instead. The first (or last) row
of each bucket, flagged inside the same window, forms a tiny per-bucket
summary; a window over that summary (one row per non-empty bucket) hands each
bucket its neighbour from the nearest non-empty bucket before or after. The
result equals the unbucketed window for any data.

Key columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _carry_join(d: DataFrame, carry: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return (d.join(carry, [*keys, _B], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("__carry")))
            .drop("__carry", "__edge", _B))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  bucket: Column, name: str) -> DataFrame:
    """Add struct column `name` holding `values` of the previous row by `order` within `keys`.

    `order` must be a total order of the rows within a key up to identical
    rows. Null for the first row of a key.
    """
    vals = F.struct(*_cols(values))
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = (df.withColumn(_B, bucket)
         .withColumn(name, F.lag(vals).over(w))
         .withColumn("__edge", F.lead(F.lit(1)).over(w).isNull()))
    last = d.filter(F.col("__edge")).select(*keys, _B, vals.alias("__last"))
    carry = last.select(*keys, _B, F.lag("__last").over(Window.partitionBy(*keys).orderBy(_B)).alias("__carry"))
    return _carry_join(d, carry, keys, name)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              bucket: Column, name: str) -> DataFrame:
    """Add struct column `name` holding `values` of the next row by `order` within `keys`."""
    vals = F.struct(*_cols(values))
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = (df.withColumn(_B, bucket)
         .withColumn(name, F.lead(vals).over(w))
         .withColumn("__edge", F.lag(F.lit(1)).over(w).isNull()))
    first = d.filter(F.col("__edge")).select(*keys, _B, vals.alias("__first"))
    carry = first.select(*keys, _B, F.lead("__first").over(Window.partitionBy(*keys).orderBy(_B)).alias("__carry"))
    return _carry_join(d, carry, keys, name)


def with_last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       bucket: Column, name: str) -> DataFrame:
    """Add column `name`: the last non-null `value` at or before each row by `order` within `keys`.

    This is an as-of join of every row to the latest earlier row carrying a value.
    """
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (df.withColumn(_B, bucket)
         .withColumn(name, F.last(F.col(value), ignorenulls=True).over(upto))
         .withColumn("__edge", F.lead(F.lit(1)).over(w).isNull()))
    # At a bucket's last row, `name` is the bucket's last non-null value (or null).
    summary = d.filter(F.col("__edge")).select(*keys, _B, F.col(name).alias("__lastv"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, _B, F.last("__lastv", ignorenulls=True).over(before).alias("__carry"))
    return _carry_join(d, carry, keys, name)
