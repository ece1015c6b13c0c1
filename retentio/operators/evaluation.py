"""Evaluation of holdout scores: threshold sweep, chosen thresholds, fold metrics, leaderboard.

Scores have the shape (model, trial, fold, userId, churn, p). Every step is a
grouped aggregate keyed by (model, trial[, fold]); the sweep multiplies rows by
the fixed number of thresholds only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.config import DEFAULT_THRESHOLD, THRESHOLDS

TRIAL = ("model", "trial")
FOLD = ("model", "trial", "fold")


def score_diagnostics(scores: DataFrame) -> DataFrame:
    """Per (model, trial, fold): rows, min/max/mean p and the churners' p ascending."""
    return scores.groupBy(*FOLD).agg(
        F.count("*").alias("rows"), F.min("p").alias("min_p"), F.max("p").alias("max_p"),
        F.avg("p").alias("mean_p"),
        F.array_sort(F.collect_list(F.when(F.col("churn") == 1, F.col("p")))).alias("churner_p"))


def _cells(pred: F.Column) -> list[F.Column]:
    actual = F.col("churn") == 1
    return [F.count_if(pred & actual).alias("tp"), F.count_if(pred & ~actual).alias("fp"),
            F.count_if(~pred & actual).alias("fn"), F.count_if(~pred & ~actual).alias("tn")]


def _f1() -> F.Column:
    den = F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")
    return F.when(den > 0, F.lit(2.0) * F.col("tp") / den).otherwise(F.lit(0.0))


def threshold_sweep(scores: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Per (model, trial, threshold): mean F1 over folds (p >= threshold predicts churn) and n_folds."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    per_fold = (scores.select(*FOLD, "churn", "p", F.explode(ts).alias("threshold"))
                .groupBy(*FOLD, "threshold").agg(*_cells(F.col("p") >= F.col("threshold"))))
    return per_fold.groupBy(*TRIAL, "threshold").agg(
        F.avg(_f1()).alias("mean_f1"), F.count("*").alias("n_folds"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Per (model, trial): the threshold with the highest mean F1 (rounded to 12 places), lowest on ties."""
    rank_key = F.struct(F.round("mean_f1", 12), -F.col("threshold"))
    best = sweep.groupBy(*TRIAL).agg(F.max_by(F.struct("threshold", "mean_f1"), rank_key).alias("b"))
    return best.select(*TRIAL, F.coalesce(F.col("b.threshold"), F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
                       F.coalesce(F.col("b.mean_f1"), F.lit(0.0)).alias("mean_f1"))


def fold_metrics(scores: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per (model, trial, fold): confusion cells and metrics at the trial's chosen threshold."""
    j = scores.join(chosen.select(*TRIAL, "threshold"), list(TRIAL))
    cells = j.groupBy(*FOLD, "threshold").agg(*_cells(F.col("p") >= F.col("threshold")))
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")

    def ratio(num, den):
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    return cells.select(
        *FOLD, "threshold", "tp", "fp", "fn", "tn", _f1().alias("f1"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        ratio(F.col("tp") + F.col("tn"), rows).alias("accuracy"),
        (F.col("tp") + F.col("fp")).alias("predicted_positive"),
        (F.col("tp") + F.col("fn")).alias("actual_positive"),
        rows.alias("test_size"),
        ratio(F.col("tp") + F.col("fn"), rows).alias("test_churn_rate"))


def validation_summary(metrics: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per (model, trial): threshold and unweighted means of the fold metrics, and n_folds."""
    means = metrics.groupBy(*TRIAL).agg(
        F.avg("f1").alias("avg_f1"), F.avg("precision").alias("avg_precision"),
        F.avg("recall").alias("avg_recall"), F.avg("accuracy").alias("avg_accuracy"),
        F.count("*").alias("n_folds"))
    z = F.lit(0.0)
    return chosen.select(*TRIAL, "threshold").join(means, list(TRIAL), "left").select(
        *TRIAL, "threshold", F.coalesce("avg_f1", z).alias("avg_f1"),
        F.coalesce("avg_precision", z).alias("avg_precision"), F.coalesce("avg_recall", z).alias("avg_recall"),
        F.coalesce("avg_accuracy", z).alias("avg_accuracy"),
        F.coalesce("n_folds", F.lit(0)).cast("bigint").alias("n_folds"))


def evaluate(scores: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(sweep, chosen thresholds, fold metrics, summary) for a table of scores."""
    sweep = threshold_sweep(scores)
    chosen = best_threshold(sweep)
    metrics = fold_metrics(scores, chosen)
    return sweep, chosen, metrics, validation_summary(metrics, chosen)


def expand_param_grid(grid: DataFrame) -> DataFrame:
    """(model, trial, params): the Cartesian grid of each model, numbered from 1.

    Parameters in code-point order of their names, values in value_pos order,
    the last parameter varying fastest. Trials are decoded as mixed-radix
    numbers, so the work is proportional to the output.
    """
    g = grid.select("model", "param", "value_pos", "value").dropDuplicates(["model", "param", "value_pos"])
    sizes = g.groupBy("model", "param").agg(F.count("*").alias("size"))
    later = Window.partitionBy("model").orderBy(F.col("param").cast("binary")).rowsBetween(1, Window.unboundedFollowing)
    radix = sizes.select("model", "param", "size",
                         F.coalesce(F.product("size").over(later), F.lit(1.0)).cast("bigint").alias("stride"),
                         F.product("size").over(Window.partitionBy("model")).cast("bigint").alias("n_trials"))
    trials = radix.select("model", "param", "size", "stride",
                          F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_trials"))).alias("trial"))
    picked = trials.select("model", "param", "trial",
                           (F.floor((F.col("trial") - 1) / F.col("stride")) % F.col("size") + 1)
                           .cast("int").alias("value_pos"))
    return (picked.join(g, ["model", "param", "value_pos"])
            .groupBy("model", "trial")
            .agg(F.map_from_entries(F.collect_list(F.struct("param", "value"))).alias("params"))
            .select("model", F.col("trial").cast("int").alias("trial"), "params"))


def trial_leaderboard(summary: DataFrame, grid_trials: DataFrame) -> DataFrame:
    """Trials ranked within their model by mean F1 (12 places), lower trial first on ties."""
    w = Window.partitionBy("model").orderBy(F.round("avg_f1", 12).desc(), F.col("trial"))
    return (summary.join(grid_trials, ["model", "trial"], "left")
            .select("model", "trial", F.row_number().over(w).cast("int").alias("rank"),
                    "avg_f1", "avg_precision", "avg_recall", "avg_accuracy", "threshold", "params"))


def experiment_log(summary: DataFrame, metrics: DataFrame, grid_trials: DataFrame,
                   features_name: str = "features_extended") -> DataFrame:
    """Long tracking rows (experiment, run, kind, name, param_value, metric_value) per trial."""
    run = F.concat(F.col("model"), F.lit("_params_"), F.col("trial").cast("string"))
    exp = F.concat(F.lit("churn_task_"), F.col("model"), F.lit(f"_{features_name}"))
    base = summary.select(*TRIAL, exp.alias("experiment"), run.alias("run"), "threshold", "avg_f1",
                          "avg_precision", "avg_recall", "avg_accuracy", "n_folds")
    params = (base.join(grid_trials, ["model", "trial"])
              .select("experiment", "run", F.explode("params").alias("name", "param_value")))
    threshold = base.select("experiment", "run", F.lit("optimal_threshold").alias("name"),
                            F.format_string("%.2f", F.col("threshold")).alias("param_value"))
    summary_metrics = base.select(
        "experiment", "run",
        F.explode(F.create_map(
            F.lit("avg_f1_score"), F.col("avg_f1"), F.lit("avg_precision"), F.col("avg_precision"),
            F.lit("avg_recall"), F.col("avg_recall"), F.lit("avg_accuracy"), F.col("avg_accuracy"),
            F.lit("num_weeks_evaluated"), F.col("n_folds").cast("double"))).alias("name", "metric_value"))
    fold_rows = metrics.join(base.select(*TRIAL, "experiment", "run"), list(TRIAL)).select(
        "experiment", "run",
        F.explode(F.create_map(
            *[x for m in ("f1", "precision", "recall", "accuracy")
              for x in (F.concat(F.lit("week_"), F.col("fold").cast("string"), F.lit(f"_{m}")), F.col(m))]))
        .alias("name", "metric_value"))
    p = params.unionByName(threshold).select("experiment", "run", F.lit("param").alias("kind"), "name",
                                             "param_value", F.lit(None).cast("double").alias("metric_value"))
    m = summary_metrics.unionByName(fold_rows).select(
        "experiment", "run", F.lit("metric").alias("kind"), "name",
        F.lit(None).cast("string").alias("param_value"), "metric_value")
    return p.unionByName(m)


def margin_probability(scores: DataFrame) -> DataFrame:
    """Pseudo-probabilities from uncalibrated margins: p_churn = 1 / (1 + exp(-margin))."""
    m = F.col("margin")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    return (scores.filter(m.isNotNull() & ~F.isnan(m))
            .select(*FOLD, "userId", p.alias("p_churn"), (F.lit(1.0) - p).alias("p_stay")))
