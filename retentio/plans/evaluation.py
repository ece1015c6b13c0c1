"""Evaluation of logged holdout scores (``holdout_scores``) and search grids (``param_grid``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.config import THRESHOLDS
from retentio.operators import calibration, evaluation
from retentio.sources.tables import read_table

_THRESHOLD_LIST = ", ".join(f"{t:.2f}" for t in THRESHOLDS)

EVALUATION_CTE = f"""
thresholds AS (SELECT unnest([{_THRESHOLD_LIST}]::DOUBLE[]) AS threshold),
cells AS (
  SELECT s.model, s.trial, s.fold, t.threshold,
         count(*) FILTER (WHERE s.p >= t.threshold AND s.churn = 1) AS tp,
         count(*) FILTER (WHERE s.p >= t.threshold AND s.churn <> 1) AS fp,
         count(*) FILTER (WHERE s.p < t.threshold AND s.churn = 1) AS fn,
         count(*) FILTER (WHERE s.p < t.threshold AND s.churn <> 1) AS tn
  FROM holdout_scores s, thresholds t GROUP BY ALL),
sweep AS (
  SELECT model, trial, threshold,
         avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END) AS mean_f1,
         count(*) AS n_folds
  FROM cells GROUP BY ALL),
chosen AS (
  SELECT model, trial, arg_max(threshold, (round(mean_f1, 12), -threshold)) AS threshold,
         arg_max(mean_f1, (round(mean_f1, 12), -threshold)) AS mean_f1
  FROM sweep GROUP BY ALL),
metrics AS (
  SELECT c.model, c.trial, c.fold, c.threshold, tp, fp, fn, tn,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
         tp + fp AS predicted_positive, tp + fn AS actual_positive, tp + fp + fn + tn AS test_size,
         CASE WHEN tp + fp + fn + tn > 0 THEN (tp + fn) / (tp + fp + fn + tn) ELSE 0.0 END AS test_churn_rate
  FROM cells c JOIN chosen b ON b.model = c.model AND b.trial = c.trial AND b.threshold = c.threshold),
summary AS (
  SELECT b.model, b.trial, b.threshold, coalesce(avg(f1), 0.0) AS avg_f1,
         coalesce(avg(precision), 0.0) AS avg_precision, coalesce(avg(recall), 0.0) AS avg_recall,
         coalesce(avg(accuracy), 0.0) AS avg_accuracy, count(m.fold) AS n_folds
  FROM chosen b LEFT JOIN metrics m USING (model, trial) GROUP BY b.model, b.trial, b.threshold)
"""

GRID_CTE = """
grid AS (SELECT DISTINCT ON (model, param, value_pos) model, param, value_pos, value FROM param_grid),
grid_params AS (
  SELECT model, param, row_number() OVER (PARTITION BY model ORDER BY param) AS k,
         count(*) OVER (PARTITION BY model) AS np
  FROM (SELECT DISTINCT model, param FROM grid)),
grid_values AS (SELECT g.*, p.k, p.np FROM grid g JOIN grid_params p USING (model, param)),
walk(model, k, np, path, entries) AS (
  SELECT model, k, np, [value_pos], [struct_pack(key := param, value := value)] FROM grid_values WHERE k = 1
  UNION ALL
  SELECT w.model, v.k, w.np, list_append(w.path, v.value_pos),
         list_append(w.entries, struct_pack(key := v.param, value := v.value))
  FROM walk w JOIN grid_values v ON v.model = w.model AND v.k = w.k + 1),
grid_trials AS (
  SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY path) AS INTEGER) AS trial,
         map_from_entries(entries) AS params
  FROM walk WHERE k = np)
"""

SCORE_DIAGNOSTICS_SQL = """
SELECT model, trial, fold, count(*) AS rows, min(p) AS min_p, max(p) AS max_p, avg(p) AS mean_p,
       coalesce(list_sort(list(p) FILTER (WHERE churn = 1)), []::DOUBLE[]) AS churner_p
FROM holdout_scores GROUP BY model, trial, fold
"""

THRESHOLD_SWEEP_SQL = "WITH " + EVALUATION_CTE + """
SELECT model, trial, threshold, mean_f1, n_folds FROM sweep
"""

BEST_THRESHOLD_SQL = "WITH " + EVALUATION_CTE + """
SELECT model, trial, threshold, mean_f1 FROM chosen
"""

FOLD_METRICS_SQL = "WITH " + EVALUATION_CTE + """
SELECT * FROM metrics
"""

VALIDATION_SUMMARY_SQL = "WITH " + EVALUATION_CTE + """
SELECT * FROM summary
"""

EXPAND_PARAM_GRID_SQL = "WITH RECURSIVE " + GRID_CTE + """
SELECT model, trial, params FROM grid_trials
"""

TRIAL_LEADERBOARD_SQL = "WITH RECURSIVE " + EVALUATION_CTE + "," + GRID_CTE + """
SELECT s.model, s.trial,
       CAST(row_number() OVER (PARTITION BY s.model ORDER BY round(s.avg_f1, 12) DESC, s.trial) AS INTEGER) AS rank,
       s.avg_f1, s.avg_precision, s.avg_recall, s.avg_accuracy, s.threshold, g.params
FROM summary s LEFT JOIN grid_trials g USING (model, trial)
"""

EXPERIMENT_LOG_SQL = "WITH RECURSIVE " + EVALUATION_CTE + "," + GRID_CTE + """,
runs AS (
  SELECT s.*, 'churn_task_' || s.model || '_features_extended' AS experiment,
         s.model || '_params_' || CAST(s.trial AS VARCHAR) AS run FROM summary s)
SELECT experiment, run, 'param' AS kind, e.key AS name, e.value AS param_value, NULL::DOUBLE AS metric_value
FROM runs r JOIN grid_trials g USING (model, trial), unnest(map_entries(g.params)) AS t(e)
UNION ALL
SELECT experiment, run, 'param', 'optimal_threshold', printf('%.2f', threshold), NULL FROM runs
UNION ALL
SELECT experiment, run, 'metric', name, NULL, v FROM runs,
  (VALUES ('avg_f1_score'), ('avg_precision'), ('avg_recall'), ('avg_accuracy'), ('num_weeks_evaluated')) n(name),
  LATERAL (SELECT CASE n.name WHEN 'avg_f1_score' THEN avg_f1 WHEN 'avg_precision' THEN avg_precision
                  WHEN 'avg_recall' THEN avg_recall WHEN 'avg_accuracy' THEN avg_accuracy
                  ELSE CAST(n_folds AS DOUBLE) END AS v)
UNION ALL
SELECT r.experiment, r.run, 'metric', 'week_' || CAST(m.fold AS VARCHAR) || '_' || k.name, NULL,
       CASE k.name WHEN 'f1' THEN m.f1 WHEN 'precision' THEN m.precision WHEN 'recall' THEN m.recall
            ELSE m.accuracy END
FROM runs r JOIN metrics m USING (model, trial),
     (VALUES ('f1'), ('precision'), ('recall'), ('accuracy')) k(name)
"""

MARGIN_PROBABILITY_SQL = """
SELECT model, trial, fold, userId, 1.0 / (1.0 + exp(-margin)) AS p_churn,
       1.0 - 1.0 / (1.0 + exp(-margin)) AS p_stay
FROM holdout_scores WHERE margin IS NOT NULL AND NOT isnan(margin)
"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "param_grid")


def score_diagnostics(spark, data_dir):
    """Per model trial and fold: probability range, mean and the churners' probabilities."""
    return evaluation.score_diagnostics(_scores(spark, data_dir))


def threshold_sweep(spark, data_dir):
    """Mean per-fold F1 of each trial at 14 thresholds."""
    return evaluation.threshold_sweep(_scores(spark, data_dir))


def best_threshold(spark, data_dir):
    """Each trial's threshold with the best mean F1."""
    return evaluation.best_threshold(evaluation.threshold_sweep(_scores(spark, data_dir)))


def fold_metrics(spark, data_dir):
    """Per trial and fold: metrics at the trial's chosen threshold."""
    return evaluation.evaluate(_scores(spark, data_dir))[2]


def validation_summary(spark, data_dir):
    """Per trial: mean fold metrics at its chosen threshold."""
    return evaluation.evaluate(_scores(spark, data_dir))[3]


def expand_param_grid(spark, data_dir):
    """Each model's grid as numbered trials with parameter maps."""
    return evaluation.expand_param_grid(_grid(spark, data_dir))


def trial_leaderboard(spark, data_dir):
    """Trials ranked by mean F1 within each model, with their parameters."""
    summary = evaluation.evaluate(_scores(spark, data_dir))[3]
    return evaluation.trial_leaderboard(summary, evaluation.expand_param_grid(_grid(spark, data_dir)))


def experiment_log(spark, data_dir):
    """Long experiment-tracking rows of parameters and metrics per trial."""
    _, _, metrics, summary = evaluation.evaluate(_scores(spark, data_dir))
    return evaluation.experiment_log(summary, metrics, evaluation.expand_param_grid(_grid(spark, data_dir)))


def margin_probability(spark, data_dir):
    """Pseudo-probabilities of uncalibrated SVM margins."""
    return evaluation.margin_probability(_scores(spark, data_dir))


def calibrate_sigmoid(spark, data_dir):
    """Platt calibration (a, b) per model trial and fold on logged margins."""
    return calibration.sigmoid_calibration(_scores(spark, data_dir))


def calibrate_isotonic(spark, data_dir):
    """Isotonic calibration of churn on logged margins, per row."""
    return calibration.isotonic_calibration(_scores(spark, data_dir))


def append_experiment_log(log_rows: DataFrame, location: str | None) -> int:
    """Append tracking rows to the table at `location`; with no location, a dry run.

    Returns the number of rows written (0 for a dry run).
    """
    if not location:
        return 0
    log_rows.write.mode("append").parquet(location)
    return log_rows.count()
