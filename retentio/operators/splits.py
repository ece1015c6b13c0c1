"""Permanent user splits into training and holdout sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A split ranks users globally. Ranks are exact but never need one task: users
# are bucketed by the first hex digits of their hash (uniform by construction),
# bucket sizes give each bucket's rank offset, and rows are numbered inside
# their bucket only.
_PREFIX_DIGITS = 3


def _hash_hex(user: F.Column, seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), user))


def user_split(users: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """(userId, split): the first floor(n * (1 - test_size)) users by md5('<seed>:' + userId) train."""
    u = users.select("userId").distinct().withColumn("h", _hash_hex(F.col("userId"), seed)) \
        .withColumn("bucket", F.substring("h", 1, _PREFIX_DIGITS))
    sizes = u.groupBy("bucket").agg(F.count("*").alias("n_bucket"))
    # At most 16^3 rows: one small window over the bucket sizes.
    offsets = sizes.select(
        "bucket",
        F.coalesce(F.sum("n_bucket").over(Window.orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.floor(F.sum("n_bucket").over(Window.partitionBy()) * F.lit(1.0 - test_size)).alias("k"))
    ranked = u.withColumn("r", F.row_number().over(Window.partitionBy("bucket").orderBy("h", "userId")))
    return (ranked.join(F.broadcast(offsets), "bucket")
            .select("userId", F.when(F.col("offset") + F.col("r") <= F.col("k"), F.lit("train"))
                    .otherwise(F.lit("test")).alias("split")))


def stable_user_split(users: DataFrame, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """(userId, split) from the first 32 bits of md5('<seed>:' + userId) alone."""
    h32 = F.conv(F.substring(_hash_hex(F.col("userId"), seed), 1, 8), 16, 10).cast("double")
    return users.select("userId").distinct().select(
        "userId", F.when(h32 < F.lit(train_share * 2.0 ** 32), F.lit("train")).otherwise(F.lit("test")).alias("split"))
