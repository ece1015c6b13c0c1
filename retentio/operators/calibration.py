"""Calibration of classifier margins into churn probabilities.

Sigmoid (Platt) calibration fits q = 1 / (1 + exp(a * margin + b)) per group
against the smoothed targets (N1 + 1) / (N1 + 2) and 1 / (N0 + 2). The loss is
convex, so all groups are fitted together by Newton steps: each step is one
distributed aggregate of the gradient and the 2x2 Hessian per group, joined to
a parameter table with one row per group. No group is ever gathered in one
task.

Isotonic calibration uses MLlib's distributed pool-adjacent-violators fit,
one fit per group.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_targets(rows: DataFrame, keys) -> DataFrame:
    counts = rows.groupBy(*keys).agg(F.count_if(F.col("churn") == 1).alias("n1"),
                                     F.count_if(F.col("churn") != 1).alias("n0"))
    t = F.when(F.col("churn") == 1, (F.col("n1") + 1.0) / (F.col("n1") + 2.0)).otherwise(1.0 / (F.col("n0") + 2.0))
    return rows.join(counts, list(keys)).select(*keys, F.col("margin").alias("m"), t.alias("t")), counts


def sigmoid_calibration(scores: DataFrame, keys=("model", "trial", "fold"), max_iter: int = 60,
                        tol: float = 1e-10) -> DataFrame:
    """Per group: rows, a and b of the Platt fit on rows with a margin."""
    from retentio.session import materialize

    keys = list(keys)
    rows = scores.filter(F.col("margin").isNotNull() & ~F.isnan("margin"))
    data, counts = _with_targets(rows, keys)
    data = materialize(data)
    params = counts.select(*keys, (F.col("n0") + F.col("n1")).alias("rows"), F.lit(0.0).alias("a"),
                           F.log((F.col("n0") + 1.0) / (F.col("n1") + 1.0)).alias("b"))
    params = [r.asDict() for r in params.collect()]  # one row per group
    spark = scores.sparkSession
    schema = ", ".join([f"`{k}` {dict(rows.dtypes)[k]}" for k in keys]) + ", a double, b double"
    for _ in range(max_iter):
        current = spark.createDataFrame([tuple(p[k] for k in keys) + (p["a"], p["b"]) for p in params], schema)
        z = F.col("a") * F.col("m") + F.col("b")
        q = F.lit(1.0) / (F.lit(1.0) + F.exp(z))
        w = q * (F.lit(1.0) - q)
        r = F.col("t") - q
        stats = (data.join(F.broadcast(current), keys)
                 .groupBy(*keys).agg(F.sum(r * F.col("m")).alias("ga"), F.sum(r).alias("gb"),
                                     F.sum(w * F.col("m") * F.col("m")).alias("haa"),
                                     F.sum(w * F.col("m")).alias("hab"), F.sum(w).alias("hbb")))
        by_key = {tuple(s[k] for k in keys): s for s in stats.collect()}
        biggest = 0.0
        for p in params:
            s = by_key.get(tuple(p[k] for k in keys))
            if s is None:
                continue
            haa, hab, hbb = s["haa"] + 1e-12, s["hab"], s["hbb"] + 1e-12
            det = haa * hbb - hab * hab
            if not math.isfinite(det):
                biggest = math.inf
                continue
            if det > 0:
                da = (hbb * s["ga"] - hab * s["gb"]) / det
                db = (haa * s["gb"] - hab * s["ga"]) / det
            else:  # equal margins: twice the diagonal bounds the curvature
                da, db = s["ga"] / (2 * haa), s["gb"] / (2 * hbb)
            p["a"] -= da
            p["b"] -= db
            biggest = max(biggest, abs(da) / (1 + abs(p["a"])), abs(db) / (1 + abs(p["b"])))
        if biggest < tol:
            break
    else:
        raise RuntimeError(f"sigmoid fit not settled after {max_iter} steps: last relative step {biggest:.1e}")
    out_schema = ", ".join([f"`{k}` {dict(rows.dtypes)[k]}" for k in keys]) + ", rows bigint, a double, b double"
    return spark.createDataFrame([tuple(p[k] for k in keys) + (int(p["rows"]), p["a"], p["b"]) for p in params],
                                 out_schema)


def platt_fit(margins: DataFrame) -> tuple[float, float]:
    """(a, b) of the Platt fit for one group of (margin, churn) rows.

    The smoothed-target cross-entropy equals a weighted logistic regression in
    which each row appears with label 1 (weight t) and label 0 (weight 1 - t);
    MLlib's distributed solver finds the same unique optimum.
    """
    from pyspark.ml.classification import LogisticRegression

    rows, _ = _with_targets(margins.withColumn("__g", F.lit(1)), ["__g"])
    soft = rows.select(F.col("m"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("t").alias("w")),
        F.struct(F.lit(0.0).alias("label"), (F.lit(1.0) - F.col("t")).alias("w")))).alias("s"))
    data = VectorAssembler(inputCols=["m"], outputCol="x").transform(soft.select("m", "s.label", "s.w"))
    lr = LogisticRegression(featuresCol="x", labelCol="label", weightCol="w", regParam=0.0,
                            standardization=False, maxIter=200, tol=1e-12).fit(data)
    return -float(lr.coefficients[0]), -float(lr.intercept)


def isotonic_calibration(scores: DataFrame, keys=("model", "trial", "fold")) -> DataFrame:
    """Per row with a margin: its isotonic (non-decreasing in margin) least-squares fit of churn."""
    keys = list(keys)
    rows = scores.filter(F.col("margin").isNotNull() & ~F.isnan("margin"))
    groups = [tuple(r) for r in rows.select(*keys).distinct().collect()]
    parts = []
    for g in groups:
        cond = F.lit(True)
        for k, v in zip(keys, g):
            cond = cond & (F.col(k) == F.lit(v))
        part = VectorAssembler(inputCols=["margin"], outputCol="x").transform(
            rows.filter(cond).withColumn("label", F.col("churn").cast("double")))
        model = IsotonicRegression(featuresCol="x", labelCol="label", predictionCol="p_calibrated",
                                   isotonic=True).fit(part)
        parts.append(model.transform(part).select(*keys, "userId", "margin", "p_calibrated"))
    if not parts:
        return rows.select(*keys, "userId", "margin", F.lit(None).cast("double").alias("p_calibrated")).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
