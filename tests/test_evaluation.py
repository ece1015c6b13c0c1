import math
import os

import numpy as np
import pytest

from retentio.operators import calibration, evaluation
from retentio.plans import evaluation as eplans
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("score_diagnostics", eplans.score_diagnostics, eplans.SCORE_DIAGNOSTICS_SQL),
    ("threshold_sweep", eplans.threshold_sweep, eplans.THRESHOLD_SWEEP_SQL),
    ("best_threshold", eplans.best_threshold, eplans.BEST_THRESHOLD_SQL),
    ("fold_metrics", eplans.fold_metrics, eplans.FOLD_METRICS_SQL),
    ("validation_summary", eplans.validation_summary, eplans.VALIDATION_SUMMARY_SQL),
    ("expand_param_grid", eplans.expand_param_grid, eplans.EXPAND_PARAM_GRID_SQL),
    ("trial_leaderboard", eplans.trial_leaderboard, eplans.TRIAL_LEADERBOARD_SQL),
    ("experiment_log", eplans.experiment_log, eplans.EXPERIMENT_LOG_SQL),
    ("margin_probability", eplans.margin_probability, eplans.MARGIN_PROBABILITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_threshold_example(spark):
    rows = [("m", 1, 1, "a", 1, 0.9), ("m", 1, 1, "b", 1, 0.4), ("m", 1, 1, "c", 0, 0.3),
            ("m", 1, 1, "d", 0, 0.1), ("m", 1, 2, "e", 1, 0.6), ("m", 1, 2, "f", 0, 0.35)]
    scores = spark.createDataFrame(rows, "model string, trial int, fold int, userId string, churn int, p double")
    sweep = {r.threshold: r.mean_f1 for r in evaluation.threshold_sweep(scores).collect()}
    assert math.isclose(sweep[0.10], 2 / 3) and math.isclose(sweep[0.35], 5 / 6) and sweep[0.40] == 1.0
    best = evaluation.best_threshold(evaluation.threshold_sweep(scores)).collect()[0]
    assert best.threshold == 0.40 and best.mean_f1 == 1.0


def _margin_rows(spark, folder):
    return spark.read.parquet(os.path.join(data_root(), folder, "holdout_scores.parquet"))


def test_sigmoid_reaches_optimum(spark):
    scores = _margin_rows(spark, "sf0.01")
    fits = calibration.sigmoid_calibration(scores).collect()
    pdf = scores.toPandas()
    pdf = pdf[pdf.margin.notna()]
    assert fits
    for f in fits:
        g = pdf[(pdf.model == f.model) & (pdf.trial == f.trial) & (pdf.fold == f.fold)]
        n1, n0 = int((g.churn == 1).sum()), int((g.churn != 1).sum())
        t = np.where(g.churn == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
        q = 1 / (1 + np.exp(f.a * g.margin.values + f.b))
        # Gradient of the cross-entropy vanishes at the unique optimum.
        assert abs(np.sum((t - q) * g.margin.values)) < 1e-6 and abs(np.sum(t - q)) < 1e-6
        assert f.rows == len(g)


def _pava(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order].astype(float)
    blocks = []  # [sum, weight, first x index, last x index]
    i = 0
    while i < len(xs):
        j = i
        while j + 1 < len(xs) and xs[j + 1] == xs[i]:
            j += 1
        blocks.append([ys[i:j + 1].sum(), j - i + 1, i, j])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, w, a, _ = blocks.pop(-2)
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + w, a, blocks[-1][3]]
        i = j + 1
    fit = np.empty(len(xs))
    for s, w, a, b in blocks:
        fit[a:b + 1] = s / w
    out = np.empty(len(xs))
    out[order] = fit
    return out


def test_isotonic_matches_brute_force(spark):
    scores = _margin_rows(spark, "sf0.01")
    got = calibration.isotonic_calibration(scores).toPandas()
    pdf = scores.toPandas()
    pdf = pdf[pdf.margin.notna()]
    assert len(got) == len(pdf)
    for key, g in pdf.groupby(["model", "trial", "fold"]):
        want = dict(zip(g.userId, _pava(g.margin.values, g.churn.values)))
        mine = got[(got.model == key[0]) & (got.trial == key[1]) & (got.fold == key[2])]
        for u, p in zip(mine.userId, mine.p_calibrated):
            assert abs(p - want[u]) < 1e-9
