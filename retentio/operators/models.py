"""Churn classifiers: boosted trees, forests and a calibrated linear SVM, with the settings of each family.

A family maps search-grid parameters (named as in the grids) onto a learner and
knows how to rebalance classes. ``fit_all`` fits many (fold, parameters) pairs
in shared Spark jobs. A fitted model holds plain arrays and scores a DataFrame
with a ``features`` vector column into ``p``, the churn probability, in one
pass. Only class counts, splits and model parameters reach the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators import sampling
from retentio.operators.trees import Chain, Trees, grow
from retentio.session import materialize


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class Margin:
    """A linear classifier with its calibration: sigmoid (slope, offset) or isotonic (margins, probabilities)."""

    weights: list[float]
    bias: float
    method: str
    first: float | list[float]
    second: float | list[float]

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = x @ np.array(self.weights) + self.bias
        if self.method == "sigmoid":
            return _logistic(-(self.first * margin + self.second))
        return np.interp(margin, self.first, self.second)


@dataclass
class FittedModel:
    """A fitted family model and how to score with it."""

    family: str
    params: dict
    trees: list[Trees] = field(default_factory=list)
    margins: list[Margin] = field(default_factory=list)
    scaler: tuple | None = None
    threshold: float | None = None

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Churn probability of each row of a feature matrix."""
        if self.margins:
            mean, std = np.array(self.scaler[0]), np.array(self.scaler[1])
            x = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
            return np.clip(np.mean([m.probability(x) for m in self.margins], axis=0), 0.0, 1.0)
        values = [t.values(x).sum(axis=0) for t in self.trees]
        if FAMILIES[self.family].boosted:
            return _logistic(values[0])
        return np.clip(np.mean(values, axis=0), 0.0, 1.0)

    def transform(self, df: DataFrame) -> DataFrame:
        """df with `p`, the churn probability, and `predicted` (p > 0.5)."""
        def score(x: pd.Series) -> pd.Series:
            return pd.Series(self.probability(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

        p = F.pandas_udf(score, "double")(vector_to_array("features"))
        return df.withColumn("p", p).withColumn("predicted", (F.col("p") > 0.5).cast("int"))

    def importances(self, names) -> list[tuple[str, float]]:
        """(feature, importance) pairs: shares of the trees' split gains, or |coefficients| of the first SVM."""
        if self.margins:
            return [(n, abs(float(v))) for n, v in zip(names, self.margins[0].weights)]
        if not self.trees:
            return []
        total = np.zeros(len(names))
        for t in self.trees:
            inner = t.feature >= 0
            np.add.at(total, t.feature[inner], t.gain[inner])
        return [(n, float(v)) for n, v in zip(names, total / (total.sum() or 1.0))]

    def save(self, path: str, spark) -> None:
        """Save the model with its parameters and threshold as one JSON row under `path`."""
        meta = {"family": self.family, "params": self.params, "threshold": self.threshold, "scaler": self.scaler,
                "margins": [asdict(m) for m in self.margins],
                "trees": [{k: a.tolist() for k, a in vars(t).items()} for t in self.trees]}
        spark.createDataFrame([(json.dumps(meta),)], "model string").write.mode("overwrite").parquet(path)

    @staticmethod
    def load(path: str, spark) -> "FittedModel":
        meta = json.loads(spark.read.parquet(path).collect()[0].model)
        return FittedModel(meta["family"], meta["params"], [Trees(**{k: np.array(a) for k, a in t.items()}) for t in meta["trees"]],
                           [Margin(**m) for m in meta["margins"]], meta["scaler"], meta["threshold"])


class Family:
    """Base: a learner preset. Subclasses map grid parameters and rebalance classes."""

    name = ""
    defaults: dict = {}
    boosted = False

    def __init__(self, seed: int = 42):
        self.seed = seed

    def settings(self, params: dict | None) -> dict:
        return self.defaults | (params or {})

    def prepare(self, train: DataFrame) -> DataFrame:
        """Resampling of the training rows of all folds that no parameter changes; identity by default."""
        return train

    def chains(self, fold: int, n0: int, n1: int, p: dict) -> list[Chain]:
        """The trees that the model needs on a fold with n0 other users and n1 churners."""
        raise NotImplementedError

    def fit_all(self, train: DataFrame, jobs: list[tuple[int, dict]]) -> list[FittedModel]:
        """One model per (fold, parameters) pair, fitted on that fold's rows of `train`.

        Models that differ only in their number of trees share the trees they have in common.
        """
        counts = {r.fold: (r.n0, r.n1) for r in train.groupBy("fold").agg(
            F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).collect()}
        needed = [self.chains(fold, *counts.get(fold, (0, 0)), self.settings(params)) for fold, params in jobs]
        longest: dict[Chain, int] = {}
        for chain in (c for chains in needed for c in chains):
            key = replace(chain, trees=0)
            longest[key] = max(longest.get(key, 0), chain.trees)
        grown = dict(zip(longest, grow(train, [replace(k, trees=n) for k, n in longest.items()])))
        return [FittedModel(self.name, self.settings(params), [grown[replace(c, trees=0)].part(0, c.trees) for c in chains])
                for (_, params), chains in zip(jobs, needed)]

    def fit(self, train: DataFrame, params: dict | None = None) -> FittedModel:
        """One model on all rows of `train`."""
        return self.fit_all(self.prepare(train.withColumn("fold", F.lit(1))), [(1, params or {})])[0]


class BoostedWeighted(Family):
    """Gradient-boosted trees, churners weighted n0 / n1; children need a minimum weight (hessian)."""

    name = "boosted_weighted"
    defaults = {"n_estimators": "50", "max_depth": "3", "learning_rate": "0.01", "min_child_weight": "5"}
    boosted = True

    def chains(self, fold, n0, n1, p):
        return [Chain(fold, int(p["n_estimators"]), int(p["max_depth"]), rate=float(p["learning_rate"]), ridge=1.0,
                      min_weight=float(p["min_child_weight"]), class_weights=(1.0, n0 / n1 if n0 and n1 else 1.0),
                      seed=self.seed)]


class BoostedSmote(BoostedWeighted):
    """SMOTE over-sampling of churners, then unweighted gradient-boosted trees."""

    name = "boosted_smote"

    def prepare(self, train):
        arrays = train.select("fold", "userId", F.col("label").cast("int").alias("churn"),
                              vector_to_array("features").alias("x"))
        return sampling.smote(arrays, seed=self.seed).select(
            "fold", F.col("churn").cast("double").alias("label"), array_to_vector("features").alias("features"))

    def chains(self, fold, n0, n1, p):
        return [replace(c, class_weights=(1.0, 1.0)) for c in super().chains(fold, n0, n1, p)]


class BoostedBalanced(Family):
    """Gradient-boosted trees with balanced weights n / (2 n_c), at most 7 leaves a tree and a minimum of rows a leaf."""

    name = "boosted_balanced"
    defaults = {"n_estimators": "50", "max_depth": "3", "learning_rate": "0.01", "min_child_samples": "10"}
    boosted = True

    def chains(self, fold, n0, n1, p):
        n = n0 + n1
        return [Chain(fold, int(p["n_estimators"]), int(p["max_depth"]), rate=float(p["learning_rate"]),
                      min_rows=int(p["min_child_samples"]), max_leaves=7,
                      class_weights=(n / (2 * n0) if n0 else 1.0, n / (2 * n1) if n1 else 1.0), seed=self.seed)]


class BoostedAutoBalanced(Family):
    """Gradient-boosted trees with majority-relative weights n_max / n_c, always."""

    name = "boosted_auto_balanced"
    defaults = {"iterations": "50", "depth": "3", "learning_rate": "0.01", "min_data_in_leaf": "1"}
    boosted = True

    def chains(self, fold, n0, n1, p):
        most = max(n0, n1)
        return [Chain(fold, int(p["iterations"]), int(p["depth"]), rate=float(p["learning_rate"]), ridge=3.0,
                      min_rows=int(p["min_data_in_leaf"]),
                      class_weights=(most / n0 if n0 else 1.0, most / n1 if n1 else 1.0), seed=self.seed)]


class RandomForest(Family):
    """Unweighted random forest: every tree sees a bootstrap sample, every split the square root of the features."""

    name = "random_forest"
    defaults = {"n_estimators": "50", "max_depth": "5", "min_samples_split": "10", "min_samples_leaf": "5"}
    bag = "bootstrap"

    def chains(self, fold, n0, n1, p):
        return [Chain(fold, 1, int(p["max_depth"]), boosted=False, min_rows=int(p["min_samples_leaf"]),
                      min_split=int(p["min_samples_split"]), some_features=True, bag=self.bag, seed=self.seed * 100_003 + t)
                for t in range(int(p["n_estimators"]))]


class BalancedForest(RandomForest):
    """Random forest whose trees each see all churners and an equal fresh sample of non-churners."""

    name = "balanced_forest"
    bag = "balanced"


def _placed(rows: DataFrame, seed: int) -> DataFrame:
    """fold, userId and `place`, the user's number within fold and class in the order of a seeded hash.

    Users are numbered within 4,096 ranges of the hash, and the sizes of the
    ranges before are added, so no class goes through one task.
    """
    hashed = rows.select("fold", "userId", "label", F.xxhash64(F.lit(seed), "userId").alias("__h")).withColumn(
        "__range", F.shiftright("__h", 52))
    sizes = hashed.groupBy("fold", "label", "__range").agg(F.count("*").alias("__n"))
    before = sizes.select("fold", "label", "__range", F.coalesce(F.sum("__n").over(Window.partitionBy("fold", "label").orderBy(
        "__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    number = F.row_number().over(Window.partitionBy("fold", "label", "__range").orderBy("__h", "userId"))
    return hashed.withColumn("__number", number).join(before, ["fold", "label", "__range"]).select(
        "fold", "userId", (F.col("__before") + F.col("__number") - 1).alias("place"))


@dataclass(frozen=True)
class Separation:
    """A linear SVM of one fold, fitted on all users but every `parts`-th one from `part` on, which calibrate it."""

    fold: int
    c: float
    tol: float
    steps: int
    parts: int
    part: int

    def held(self, place: np.ndarray) -> np.ndarray:
        return place % self.parts == self.part

    def fitted(self, place: np.ndarray) -> np.ndarray:
        return ~self.held(place) if self.parts > 1 else np.ones(len(place), bool)


def _minimized(sums, start: dict, ridge: dict, tol: dict, steps: int) -> dict:
    """The minimum of several convex functions by damped Newton steps, all of them advanced by one job a step.

    `sums` takes points by key and returns loss, gradient and curvature at each;
    `ridge` holds the penalty of each coordinate.
    """
    best, trial, way, done = {}, dict(start), {}, {}
    for _ in range(steps):
        if not trial:
            break
        for key, (loss, slope, curve) in sums(trial).items():
            at = trial[key]
            loss = loss + 0.5 * float(ridge[key] @ at**2)
            if key in best and loss > best[key][1]:
                way[key] = way[key] / 2
            else:
                slope, curve = slope + ridge[key] * at, curve + np.diag(ridge[key] + 1e-10)
                best[key], way[key] = (at, loss), -np.linalg.solve(curve, slope)
                if -slope @ way[key] <= tol[key] ** 2 * (loss + 1e-12):
                    done[key] = at
            if np.abs(way[key]).max() <= 1e-12 * (1 + np.abs(best[key][0]).max()):
                done[key] = best[key][0]
            trial[key] = best[key][0] + way[key]
        trial = {key: at for key, at in trial.items() if key not in done}
    return {key: done.get(key, best[key][0]) for key in start}


def _added(a, b):
    return tuple(x + y for x, y in zip(a, b))


class LinearSvm(Family):
    """Standardized features, linear SVM with balanced weights, cross-fitted calibration.

    All fits of a search share their Spark jobs: each job sums loss, gradient and
    curvature of every fit over the rows, and only these sums reach the driver.
    The corner of the hinge loss is rounded, less and less, so that it has a
    curvature.
    `dual` only selects a solver and does not change the optimum, so it is
    accepted and recorded only.
    """

    name = "linear_svm"
    defaults = {"C": "1.0", "dual": "true", "tol": "0.0001", "max_iter": "20000",
                "calibration_method": "sigmoid", "calibration_cv": "3"}

    def fit_all(self, train, jobs):
        stats = {r.fold: r for r in train.groupBy("fold").agg(
            Summarizer.metrics("mean", "variance").summary(F.col("features")).alias("s"),
            F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).collect()}
        scalers = {}
        for fold, r in stats.items():
            n = r.n0 + r.n1
            scalers[fold] = (r.s["mean"].toArray(), np.sqrt(np.maximum(r.s["variance"].toArray(), 0.0) * (n - 1) / n))
        fits = []
        for fold, params in jobs:
            p = self.settings(params)
            # Every fitting part needs both classes: with fewer members than parts, use as many parts as the
            # smaller class allows; with a single member, calibrate on the fitted rows themselves.
            parts = max(min(int(float(p["calibration_cv"])), stats[fold].n0, stats[fold].n1), 1)
            fits.append([Separation(fold, float(p["C"]), float(p["tol"]), int(float(p["max_iter"])), parts, part)
                         for part in range(parts)])
        wanted = {fit for of_job in fits for fit in of_job}
        blocks = self._blocks(train, scalers)
        counts = blocks.flatMap(lambda b: [(f, tuple(np.bincount(b[2][f.fitted(b[3])] > 0, minlength=2))) for f in wanted
                                           if f.fold == b[0]]).reduceByKey(_added).collect()
        weights = {f: tuple(sum(n) / (2.0 * x) if x else 1.0 for x in n) for f, n in counts}

        def separation(points, corner):
            def sums(block):
                fold, x, side, place = block
                for fit, w in points.items():
                    if fit.fold == fold:
                        gap = np.maximum(1 - side * (x @ w), 0.0) * fit.fitted(place)
                        cost = fit.c * np.where(side > 0, weights[fit][1], weights[fit][0])
                        near = np.flatnonzero((gap > 0) & (gap < corner))
                        loss = np.where(gap < corner, gap**2 / (2 * corner), gap - corner / 2)
                        yield fit, (float(cost @ loss), -(cost * side * np.minimum(gap / corner, 1.0)) @ x,
                                    (x[near] * cost[near, None] / corner).T @ x[near])
            return dict(blocks.flatMap(sums).reduceByKey(_added).collect())

        width = {f: len(scalers[f.fold][0]) + 1 for f in wanted}
        planes = {f: np.zeros(width[f]) for f in wanted}
        for corner in (1.0, 0.1):
            planes = _minimized(lambda points: separation(points, corner), planes,
                                {f: np.append(np.ones(width[f] - 1), 0.0) for f in wanted}, {f: f.tol for f in wanted},
                                max((f.steps for f in wanted), default=0))

        def margins(block, of=None):
            fold, x, side, place = block
            for fit in wanted if of is None else of:
                held = fit.held(place)
                if fit.fold == fold and held.any():
                    yield fit, x[held] @ planes[fit], side[held] > 0

        held = dict(blocks.flatMap(lambda b: [(f, tuple(np.bincount(y, minlength=2))) for f, _, y in margins(b)])
                    .reduceByKey(_added).collect())

        def calibration_sums(points):
            def sums(block):
                for fit, margin, churned in margins(block, points):
                    n0, n1 = held[fit]
                    target = np.where(churned, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
                    x = np.stack([margin, np.ones(len(margin))], axis=1)
                    z = x @ points[fit]
                    q = _logistic(-z)
                    yield fit, (float((np.logaddexp(0, z) - (1 - target) * z).sum()), (target - q) @ x,
                                (x * (q * (1 - q))[:, None]).T @ x)
            return dict(blocks.flatMap(sums).reduceByKey(_added).collect())

        sigmoid = {f for (_, params), of_job in zip(jobs, fits) for f in of_job
                   if self.settings(params)["calibration_method"] != "isotonic"}
        curves = _minimized(calibration_sums, {f: np.array([0.0, math.log((held[f][0] + 1) / (held[f][1] + 1))]) for f in sigmoid},
                            {f: np.zeros(2) for f in sigmoid}, {f: 1e-6 for f in sigmoid}, 200)
        steps = {}

        def isotonic(fit):
            if fit not in steps:
                rows = blocks.flatMap(lambda b: [(float(m), float(y)) for _, ms, ys in margins(b, [fit]) for m, y in zip(ms, ys)])
                iso = IsotonicRegression(featuresCol="margin", labelCol="label").fit(
                    train.sparkSession.createDataFrame(rows, "margin double, label double"))
                steps[fit] = ("isotonic", iso.boundaries.toArray().tolist(), iso.predictions.toArray().tolist())
            return steps[fit]

        models = []
        for (fold, params), of_job in zip(jobs, fits):
            model = FittedModel(self.name, self.settings(params), scaler=tuple(v.tolist() for v in scalers[fold]))
            for fit in of_job:
                curve = isotonic(fit) if model.params["calibration_method"] == "isotonic" else ("sigmoid", *curves[fit].tolist())
                model.margins.append(Margin(planes[fit][:-1].tolist(), float(planes[fit][-1]), *curve))
            models.append(model)
        blocks.unpersist()
        return models

    def _blocks(self, train: DataFrame, scalers: dict):
        """Rows as arrays: fold, standardized features with a column of ones, side (1 or -1) and place."""
        def arrays(rows):
            held: dict[int, list] = {}
            for r in rows:
                part = held.setdefault(r.fold, [])
                part.append(r)
                if len(part) == 4096:
                    yield block(r.fold, held.pop(r.fold))
            for fold, part in held.items():
                yield block(fold, part)

        def block(fold, part):
            mean, std = scalers[fold]
            x = np.where(std > 0, (np.array([r.x for r in part]) - mean) / np.where(std > 0, std, 1.0), 0.0)
            return (fold, np.column_stack([x, np.ones(len(part))]), np.array([1.0 if r.label == 1 else -1.0 for r in part]),
                    np.array([r.place for r in part]))

        rows = materialize(train.join(_placed(train, self.seed), ["fold", "userId"]).select(
            "fold", "label", vector_to_array("features").alias("x"), "place"))
        return rows.rdd.mapPartitions(arrays).persist(StorageLevel.MEMORY_AND_DISK)


FAMILIES = {f.name: f for f in (BoostedSmote, BoostedWeighted, BoostedBalanced, BoostedAutoBalanced,
                                 RandomForest, BalancedForest, LinearSvm)}


def family(name: str, seed: int = 42) -> Family:
    if name not in FAMILIES:
        raise ValueError(f"unknown model family {name!r}; choose one of {sorted(FAMILIES)}")
    return FAMILIES[name](seed=seed)
