"""Class rebalancing of training rows: seeded under-sampling and SMOTE over-sampling.

SMOTE adds m = n0 - n1 synthetic churn rows per fold, each x + u * (y - x)
with y among the k exact nearest other churners of x. Neighbours are found
without comparing all pairs: churners are projected on their main direction
(distances can only grow from the projection) and cut into blocks along it. The
k-th neighbour in a point's own block bounds its reach, and only blocks within
that reach are compared. The result is the exact k-nearest set.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.session import materialize

BLOCK_POINTS = 2048  # two blocks are compared at once: about 100 MB

def _unit(seed: int, *cols) -> F.Column:
    """Deterministic uniform number in [0, 1) from a seed and columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def undersample_negatives(rows: DataFrame, key: str, bag: int, seed: int) -> DataFrame:
    """All churn = 1 rows plus an equally large hash-random sample of churn = 0 rows, without replacement.

    `rows` must hold one group (e.g. one fold's training side). The sample is
    the n1 negatives with the lowest seeded hash, so every bag differs and
    repeats exactly for the same seed.
    """
    pos = rows.filter(F.col("churn") == 1)
    n1 = pos.count()
    neg = rows.filter(F.col("churn") != 1).withColumn("__h", _unit(seed, F.lit(bag), F.col(key)))
    picked = lowest(neg, "__h", key, n1).drop("__h")
    return pos.unionByName(picked)


def lowest(rows: DataFrame, score: str, key: str, n: int, buckets: int = 4096) -> DataFrame:
    """The n rows with the lowest `score` in [0, 1) (ties by `key`), without a global sort.

    Rows are ranked inside score buckets; bucket sizes give each bucket's offset.
    """
    b = rows.withColumn("__b", F.floor(F.col(score) * F.lit(buckets)).cast("int"))
    # At most `buckets` sizes: only the buckets up to the n-th row are kept, as a literal map.
    sizes = sorted((r["__b"], r["__n"]) for r in b.groupBy("__b").agg(F.count("*").alias("__n")).collect())
    offsets, total = [], 0
    for bucket, size in sizes:
        if total >= n:
            break
        offsets.append((bucket, total))
        total += size
    if not offsets:
        return rows.limit(0)
    off = F.element_at(F.create_map(*[F.lit(x) for pair in offsets for x in pair]), F.col("__b"))
    ranked = (b.filter(F.col("__b") <= F.lit(offsets[-1][0]))
              .withColumn("__r", F.row_number().over(Window.partitionBy("__b").orderBy(score, key))))
    return ranked.filter(off + F.col("__r") <= F.lit(n)).drop("__b", "__r")


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of every row of x to every row of y, summed in the order of the columns."""
    total = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T):
        total += (a[:, None] - b[None, :]) ** 2
    return total


def _points(churners: DataFrame, k: int) -> DataFrame:
    """Equal churners as one point: fold, x, total, and the k + 1 smallest ids as `members`."""
    part = Window.partitionBy("fold", "x", "__part").orderBy("userId")
    whole = Window.partitionBy("fold", "x").orderBy("userId")
    few = (churners.withColumn("__part", F.pmod(F.xxhash64("userId"), F.lit(256)))
           .withColumn("__r", F.row_number().over(part)).filter(F.col("__r") <= k + 1)
           .withColumn("__r", F.row_number().over(whole)).filter(F.col("__r") <= k + 1))
    members = few.groupBy("fold", "x").agg(F.array_sort(F.collect_list("userId")).alias("members"))
    return churners.groupBy("fold", "x").agg(F.count("*").alias("total")).join(members, ["fold", "x"])


def _reach(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each point of a block with its distance to the k-th nearest other one in it, infinite where there are fewer."""
    x = np.stack(block["x"].to_numpy())
    kth = np.sqrt(np.partition(_squared_distances(x, x), k, axis=1)[:, k]) if len(x) > k else np.full(len(x), np.inf)
    return block.assign(radius=kth * (1 + 1e-9) + 1e-9 * (1 + block["p"].abs()))


def _nearest_in(points: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """(fold, userId, d2, y_user): the k nearest churners among `others` for each churner of `points`."""
    found = []
    if len(points) and len(others):
        d2 = _squared_distances(np.stack(points["x"].to_numpy()), np.stack(others["x"].to_numpy()))
        names = others["members"].to_numpy()
        # One more than k, since a point may be among the others itself.
        limits = np.partition(d2, k, axis=1)[:, k] if len(others) > k else np.full(len(d2), np.inf)
        for fold, members, row, limit in zip(points["fold"], points["members"], d2, limits):
            near = sorted((row[i], name) for i in np.flatnonzero(row <= limit) for name in names[i])
            for user in members:
                found += [(fold, user, d, name) for d, name in near[:k + 1] if name != user][:k]
    return pd.DataFrame(found, columns=["fold", "userId", "d2", "y_user"])


def nearest_churners(churners: DataFrame, k: int) -> DataFrame:
    """(fold, userId, neighbours): the k nearest other churners of each churner, exact, ties by userId.

    `churners` holds (fold, userId, x array<double>). Equal churners are one
    point: where there are more than k of them, they are each other's neighbours,
    and elsewhere they are searched once. Points are cut into blocks along the
    fold's main direction. The k-th neighbour within a point's own block bounds
    how far along that direction its neighbours can lie, and only blocks within
    that reach are compared with it, two at a time.
    """
    if k <= 0:
        return churners.select("fold", "userId", F.array().cast("array<string>").alias("neighbours"))
    vec = churners.withColumn("__v", array_to_vector("x"))
    direction = {}
    for (fold,) in churners.select("fold").distinct().collect():
        part = vec.filter(F.col("fold") == fold)
        pc = PCA(k=1, inputCol="__v", outputCol="__pc").fit(part).pc.toArray()[:, 0].tolist()
        direction[fold] = pc
    points = materialize(_points(churners, k))
    crowded = churners.join(points.filter(F.col("total") > k), ["fold", "x"]).select(
        "fold", "userId", F.slice(F.array_remove("members", F.col("userId")), 1, k).alias("neighbours"))
    if not direction:
        return crowded
    dir_col = F.element_at(F.create_map(*[x for f, d in direction.items()
                                          for x in (F.lit(f), F.array(*[F.lit(float(v)) for v in d]))]),
                           F.col("fold"))
    proj = points.withColumn("p", F.aggregate(F.zip_with("x", dir_col, lambda a, b: a * b), F.lit(0.0),
                                              lambda acc, v: acc + v))
    blocks = materialize(proj.repartitionByRange(-(-points.count() // BLOCK_POINTS) or 1, "fold", "p", F.col("members")[0])
                         .withColumn("block", F.spark_partition_id()))
    reaching = materialize(blocks.groupBy("fold", "block").applyInPandas(
        lambda block: _reach(block, k), blocks.schema.simpleString()[7:-1] + ", radius double").filter(F.col("total") <= k))
    ends = blocks.groupBy("fold", F.col("block").alias("other")).agg(F.min("p").alias("low"), F.max("p").alias("high"))
    left = reaching.join(F.broadcast(ends), "fold").filter("p - radius <= high AND p + radius >= low").select(
        "fold", "block", "other", "x", "members")
    right = blocks.select("fold", F.col("block").alias("other"), "x", "members").join(
        left.select("fold", "block", "other").distinct(), ["fold", "other"]).toDF("fold", "other", "x", "members", "block")
    pair = ("fold", "block", "other")
    cands = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(
        lambda points, others: _nearest_in(points, others, k), "fold int, userId string, d2 double, y_user string")
    best = Window.partitionBy("fold", "userId").orderBy("d2", "y_user")
    top = cands.withColumn("k", F.row_number().over(best)).filter(F.col("k") <= k)
    return crowded.unionByName(top.groupBy("fold", "userId").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "y_user"))), lambda s: s["y_user"]).alias("neighbours")))


def smote(train: DataFrame, seed: int = 42, k_max: int = 5) -> DataFrame:
    """Training rows plus synthetic churn rows balancing each fold.

    `train` holds (fold, userId, churn, x array<double>); the result has
    (fold, userId, synthetic, churn, features array<double>).
    """
    originals = train.select("fold", "userId", F.lit(False).alias("synthetic"), F.col("churn").cast("int"),
                             F.col("x").alias("features"))
    sizes = {r.fold: (r.n0, r.n1) for r in train.groupBy("fold").agg(
        F.count_if(F.col("churn") != 1).alias("n0"), F.count_if(F.col("churn") == 1).alias("n1")).collect()}
    parts = []
    for fold, (n0, n1) in sizes.items():
        m = n0 - n1
        if m <= 0 or n1 == 0:
            continue
        churners = train.filter((F.col("fold") == fold) & (F.col("churn") == 1)).select("fold", "userId", "x")
        # Each churner seeds floor(m / n1) rows; the m mod n1 with the lowest seeded hash seed one more.
        scored = churners.select("userId", _unit(seed, F.col("userId")).alias("__h"))
        extra = lowest(scored, "__h", "userId", m % n1).select("userId", F.lit(1).alias("__plus"))
        parts.append(churners.join(extra, "userId", "left")
                     .withColumn("copies", F.lit(m // n1) + F.coalesce(F.col("__plus"), F.lit(0))).drop("__plus"))
    if not parts:
        return originals
    churners = materialize(reduce(DataFrame.unionByName, parts))
    draws = churners.filter(F.col("copies") > 0).select(
        "fold", "userId", "x", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("j"))
    # A fold's only churner has no neighbour and is copied as it is.
    several = F.col("fold").isin([fold for fold, (_, n1) in sizes.items() if n1 > 1])
    found = nearest_churners(churners.filter(several).select("fold", "userId", "x"), k_max)
    xs = churners.select("fold", F.col("userId").alias("y_user"), F.col("x").alias("y"))
    pick = (draws.filter(several).join(found, ["fold", "userId"])
            .withColumn("y_user", F.element_at(
                "neighbours", (F.floor(_unit(seed + 1, "userId", "j") * F.size("neighbours")) + 1).cast("int")))
            .join(xs, ["fold", "y_user"])
            .withColumn("u", _unit(seed + 2, "userId", "j")))
    synth = pick.select("fold", F.zip_with("x", "y", lambda a, b: a + F.col("u") * (b - a)).alias("features")).unionByName(
        draws.filter(~several).select("fold", F.col("x").alias("features")))
    return originals.unionByName(synth.select("fold", F.lit(None).cast("string").alias("userId"),
                                              F.lit(True).alias("synthetic"), F.lit(1).alias("churn"), "features"))
