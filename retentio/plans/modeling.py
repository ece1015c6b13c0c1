"""Model jobs: walk-forward scoring, grid search, final model, scoring, importances, projection.

The training table is built once per run (features, labels and split for all
folds), assembled into a vector column and materialized; every fit of a search
reads that one table. A ModelRun holds it. Every job takes an existing run, so
that several jobs can share one, or builds its own from the current tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import DEFAULT_THRESHOLD, TrainingConfig
from retentio.operators import evaluation, features, models, sampling, training, windows
from retentio.plans.training import CONFIG, TrainingData
from retentio.session import materialize
from retentio.sources.tables import read_log, read_table

Trials = list[tuple[int, dict]]


class ModelRun:
    """Design matrix of one data folder under one configuration, built once and shared by every fit."""

    def __init__(self, spark: SparkSession, data_dir: str, config: TrainingConfig = CONFIG):
        self.spark = spark
        self.config = config
        self.data = TrainingData(read_log(spark, data_dir), config)
        folds = windows.schedule_frame(spark, config.schedule.cutoffs)
        wide = training.training_wide(self.data.features_wide, self.data.labels).join(self.data.split, "userId")
        design = training.assemble(wide.join(F.broadcast(folds), "cutoff"), features.EXTENDED_FEATURES)
        self.design = materialize(design.select(
            "fold", "cutoff", "userId", "split", F.col("churn").cast("int"), F.col("churn").cast("double").alias("label"),
            "features").hint("rebalance"))
        # The design matrix holds every labelled pair with its side, so the folds are counted there and not in the log.
        self.folds = training.side_summary(self.design, config.schedule.cutoffs).collect()

    def usable(self) -> list[int]:
        return [r.fold for r in self.folds if r.usable]

    def side(self, split: str) -> DataFrame:
        """The training or the holdout rows of all usable folds."""
        return self.design.filter(F.col("fold").isin(self.usable()) & (F.col("split") == split))

    def walk_forward(self, family_name: str, trials: Trials) -> DataFrame:
        """(model, trial, fold, cutoff, userId, churn, p) for every trial and usable fold."""
        family = models.family(family_name, self.config.seed)
        jobs = [(fold, trial, params) for fold in self.usable() for trial, params in trials]
        train = materialize(family.prepare(self.side("train")))
        fitted = family.fit_all(train, [(fold, params) for fold, _, params in jobs])
        of_fold: dict[int, list] = {}
        for (fold, trial, _), model in zip(jobs, fitted):
            of_fold.setdefault(fold, []).append((trial, model))

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for fold, rows in frame.groupby("fold"):
                    x = np.stack(rows["x"].to_numpy())
                    for trial, model in of_fold[fold]:
                        yield rows[["fold", "cutoff", "userId", "churn"]].assign(trial=trial, p=model.probability(x))

        return materialize(self.side("test").select("fold", "cutoff", "userId", "churn", vector_to_array("features").alias("x"))
                           .mapInPandas(score, "fold int, cutoff bigint, userId string, churn int, trial int, p double")
                           .select(F.lit(family_name).alias("model"), "trial", "fold", "cutoff", "userId", "churn", "p"))


def grid_trials(spark: SparkSession, data_dir: str, family_name: str) -> list[tuple[int, dict]]:
    """The family's numbered trials from the search grid table (small)."""
    grid = evaluation.expand_param_grid(read_table(spark, data_dir, "param_grid"))
    rows = grid.filter(F.col("model") == family_name).orderBy("trial").collect()
    return [(r.trial, dict(r.params)) for r in rows]


def _default_scores(spark, data_dir, family_name, run: ModelRun | None = None):
    run = run or ModelRun(spark, data_dir)
    return run.walk_forward(family_name, [(1, {})]).select("fold", "cutoff", "userId", "churn", "p")


def random_forest(spark, data_dir, run: ModelRun | None = None):
    """Walk-forward holdout scores of the default unweighted random forest."""
    return _default_scores(spark, data_dir, "random_forest", run)


def balanced_forest(spark, data_dir, run: ModelRun | None = None):
    """Walk-forward holdout scores of the balanced (under-sampling) random forest."""
    return _default_scores(spark, data_dir, "balanced_forest", run)


def boosted_weighted(spark, data_dir, run: ModelRun | None = None):
    """Walk-forward holdout scores of boosted trees with up-weighted churners."""
    return _default_scores(spark, data_dir, "boosted_weighted", run)


def boosted_smote(spark, data_dir, run: ModelRun | None = None):
    """Walk-forward holdout scores of boosted trees after SMOTE over-sampling."""
    return _default_scores(spark, data_dir, "boosted_smote", run)


def boosted_balanced(spark, data_dir, run: ModelRun | None = None):
    """Walk-forward holdout scores of boosted trees with balanced weights."""
    return _default_scores(spark, data_dir, "boosted_balanced", run)


def boosted_auto_balanced(spark, data_dir, run: ModelRun | None = None):
    """Walk-forward holdout scores of boosted trees with majority-relative weights."""
    return _default_scores(spark, data_dir, "boosted_auto_balanced", run)


def linear_svm(spark, data_dir, run: ModelRun | None = None):
    """Walk-forward holdout scores of the calibrated linear SVM."""
    return _default_scores(spark, data_dir, "linear_svm", run)


def smote_oversample(spark, data_dir, run: ModelRun | None = None):
    """Each usable fold's training side plus synthetic churners balancing the classes."""
    run = run or ModelRun(spark, data_dir)
    train = run.side("train").select("fold", "userId", "churn", vector_to_array("features").alias("x"))
    return sampling.smote(train, seed=run.config.seed)


def walk_forward_scores(spark, data_dir, family_name: str | None = None, run: ModelRun | None = None):
    """Holdout scores of every trial of the family's grid over the usable folds."""
    run = run or ModelRun(spark, data_dir)
    name = family_name or run.config.family
    return run.walk_forward(name, grid_trials(spark, data_dir, name)).drop("cutoff")


def search(spark, data_dir, family_name: str | None = None, run: ModelRun | None = None):
    """(scores, fold metrics, summary, leaderboard) of the family's walk-forward search."""
    run = run or ModelRun(spark, data_dir)
    name = family_name or run.config.family
    scores = walk_forward_scores(spark, data_dir, name, run)
    _, _, metrics, summary = evaluation.evaluate(scores)
    grid = evaluation.expand_param_grid(read_table(spark, data_dir, "param_grid"))
    board = evaluation.trial_leaderboard(summary, grid.filter(F.col("model") == name))
    return scores, metrics, summary, board


def fit_final(run: ModelRun, board: DataFrame, family_name: str | None = None) -> tuple[models.FittedModel, DataFrame]:
    """The rank-1 trial of a leaderboard refitted on every labelled pair at the last cutoff, and those rows."""
    top = board.filter(F.col("rank") == 1).collect()
    params, threshold = (dict(top[0].params or {}), float(top[0].threshold)) if top else ({}, DEFAULT_THRESHOLD)
    rows = run.design.filter(F.col("cutoff") == F.lit(run.config.schedule.cutoffs[-1]))
    model = models.family(family_name or run.config.family, run.config.seed).fit(rows, params)
    model.threshold = threshold
    return model, rows


def _searched(spark, data_dir, family_name=None, run=None):
    run = run or ModelRun(spark, data_dir)
    return run, *fit_final(run, search(spark, data_dir, family_name, run)[3], family_name)


def final_model(spark, data_dir, model_dir: str | None = None, family_name: str | None = None, run: ModelRun | None = None):
    """In-sample scores of the final model at the last cutoff, predicted at the tuned threshold.

    With `model_dir` the model is saved there with its parameters and threshold.
    """
    _, model, rows = _searched(spark, data_dir, family_name, run)
    if model_dir:
        model.save(model_dir, spark)
    return decided(model, rows)


def decided(model: models.FittedModel, rows: DataFrame) -> DataFrame:
    """Scores of labelled rows; predicted is 1 from the model's tuned threshold on."""
    return model.transform(rows).select("userId", "churn", "p", (F.col("p") >= F.lit(model.threshold)).cast("int").alias("predicted"))


def score_users(spark, data_dir, model_dir: str | None = None, run: ModelRun | None = None):
    """Churn probability of every active user at the last cutoff from the saved or newly searched final model."""
    run = run or ModelRun(spark, data_dir)
    model = models.FittedModel.load(model_dir, spark) if model_dir else _searched(spark, data_dir, run=run)[1]
    wide = run.data.features_wide.filter(F.col("cutoff") == F.lit(run.config.schedule.cutoffs[-1]))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features.EXTENDED_FEATURES]
    rows = VectorAssembler(inputCols=list(features.EXTENDED_FEATURES), outputCol="features").transform(
        wide.select("cutoff", "userId", *cols))
    return model.transform(rows.select("cutoff", "userId", "features")).select("cutoff", "userId", "p", "predicted")


def top_features(spark, model: models.FittedModel, names=features.EXTENDED_FEATURES) -> DataFrame:
    """A model's 20 most important features."""
    pairs = sorted(model.importances(list(names)), key=lambda x: (-x[1], x[0]))[:20]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)],
                                 "rank int, feature string, importance double")


def feature_importance(spark, data_dir, family_name: str | None = None, run: ModelRun | None = None):
    """The final model's 20 most important features."""
    return top_features(spark, _searched(spark, data_dir, family_name, run)[1])


def pca_projection(spark, data_dir, config: TrainingConfig = CONFIG, data: TrainingData | None = None):
    """Labelled users at the first cutoff projected on two principal components of standardized base features."""
    clean = (data or TrainingData(read_log(spark, data_dir), config)).clean
    first = config.schedule.cutoffs[0]
    one = config.schedule.__class__(start_ms=first, count=1, interval_ms=config.schedule.interval_ms,
                                    window_ms=config.schedule.window_ms, label_ms=config.schedule.label_ms)
    base = features.build_features(clean, one, features.BASE_GROUPS)
    labels = windows.churn_labels(clean, one)
    rows = materialize(base.join(labels, ["cutoff", "userId"]))
    names = list(features.BASE_FEATURES)
    stats = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in names],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in names]).collect()[0]
    z = [F.when(F.lit(stats[f"s_{c}"] or 0.0) > 0,
                (F.col(c).cast("double") - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit(stats[f"s_{c}"] or 1.0))
         .otherwise(F.lit(0.0)).alias(c) for c in names]
    scaled = VectorAssembler(inputCols=names, outputCol="z").transform(rows.select("userId", "churn", *z))
    if scaled.limit(1).count() == 0:
        return spark.createDataFrame([], "userId string, churn int, pc1 double, pc2 double, "
                                         "var_ratio1 double, var_ratio2 double")
    fitted = PCA(k=2, inputCol="z", outputCol="pcs").fit(scaled)
    comps = fitted.pc.toArray()
    signs = []
    for j in range(2):
        col = comps[:, j]
        signs.append(1.0 if col[abs(col).argmax()] >= 0 else -1.0)
    ratios = fitted.explainedVariance.toArray().tolist()
    out = fitted.transform(scaled).withColumn("a", vector_to_array("pcs"))
    return out.select("userId", F.col("churn").cast("int").alias("churn"),
                      (F.col("a")[0] * F.lit(signs[0])).alias("pc1"), (F.col("a")[1] * F.lit(signs[1])).alias("pc2"),
                      F.lit(float(ratios[0])).alias("var_ratio1"), F.lit(float(ratios[1])).alias("var_ratio2"))


def tune_churn_model(spark, data_dir, family_name: str | None = None, log_location: str | None = None,
                     model_dir: str | None = None, importance_dir: str | None = None, run: ModelRun | None = None):
    """Full training job: search the family's grid, pick rank 1, fit the final model.

    The experiment log, the model and its feature importances are written where a location is given.
    """
    run = run or ModelRun(spark, data_dir)
    name = family_name or run.config.family
    _, metrics, summary, board = search(spark, data_dir, name, run)
    if log_location:
        grid = evaluation.expand_param_grid(read_table(spark, data_dir, "param_grid"))
        evaluation.experiment_log(summary, metrics, grid.filter(F.col("model") == name)).write.mode("append") \
            .parquet(log_location)
    model, _ = fit_final(run, board, name)
    if model_dir:
        model.save(model_dir, spark)
    if importance_dir:
        top_features(spark, model).write.mode("overwrite").parquet(importance_dir)
    return board.filter(F.col("rank") == 1).join(
        summary.select("model", "trial", "n_folds"), ["model", "trial"]).select(
        "model", F.col("trial").alias("best_trial"), "params", "avg_f1", "avg_precision", "avg_recall",
        "avg_accuracy", "threshold", "n_folds")


def explain_churn_model(spark, data_dir, family_name: str = "boosted_smote", config: TrainingConfig = CONFIG):
    """A fixed-setting model on base features at the first cutoff: its top features and a 2-D projection of the users.

    Rows of kind "feature" carry rank, name and importance; rows of kind "user"
    carry the user's id as name, churn, and the coordinates pc1 and pc2.
    """
    data = TrainingData(read_log(spark, data_dir), config)
    names = list(features.BASE_FEATURES)
    base = features.build_features(data.clean, config.schedule, features.BASE_GROUPS) \
        .filter(F.col("cutoff") == F.lit(config.schedule.cutoffs[0]))
    rows = training.training_wide(base, data.labels, names)
    design = materialize(VectorAssembler(inputCols=names, outputCol="features").transform(rows).select(
        "userId", F.col("churn").cast("double").alias("label"), "features"))
    fixed = {"n_estimators": "200", "max_depth": "5", "learning_rate": "0.05", "min_child_weight": "1"}
    top = top_features(spark, models.family(family_name, config.seed).fit(design, fixed), names)
    users = pca_projection(spark, data_dir, config, data)
    return top.select(F.lit("feature").alias("kind"), F.col("feature").alias("name"), "rank", "importance").unionByName(
        users.select(F.lit("user").alias("kind"), F.col("userId").alias("name"), "churn", "pc1", "pc2", "var_ratio1",
                     "var_ratio2"), allowMissingColumns=True)
