import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from retentio.operators import models, sampling, trees


def _planted(spark, n=160, seed=7):
    # Made-up design rows: churn depends on the first feature only.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        churn = 1 if i % 4 == 0 else 0
        x = rng.normal(size=4)
        x[0] += 3.0 * churn
        rows.append((f"u{i:03d}", churn, float(churn), x.tolist()))
    df = spark.createDataFrame(rows, "userId string, churn int, label double, x array<double>")
    return df.select("userId", "churn", "label", array_to_vector("x").alias("features"))


def _auc(rows):
    pos = [p for c, p in rows if c == 1]
    neg = [p for c, p in rows if c == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("name,params", [
    ("random_forest", {"n_estimators": "10"}),
    ("boosted_weighted", {"n_estimators": "10", "learning_rate": "0.1"}),
    ("boosted_balanced", {"n_estimators": "10", "learning_rate": "0.1"}),
    ("boosted_auto_balanced", {"iterations": "10", "learning_rate": "0.1"}),
    ("boosted_smote", {"n_estimators": "10", "learning_rate": "0.1"}),
    ("balanced_forest", {"n_estimators": "4"}),
    ("linear_svm", {}),
])
def test_planted_signal_is_learned(spark, name, params):
    data = _planted(spark)
    model = models.family(name).fit(data, params)
    scored = [(r.churn, r.p) for r in model.transform(data).collect()]
    assert all(0.0 <= p <= 1.0 for _, p in scored)
    assert _auc(scored) > 0.9


def test_save_and_load_keep_predictions(spark, scratch_dir):
    data = _planted(spark)
    model = models.family("linear_svm").fit(data, {})
    model.threshold = 0.35
    model.save(scratch_dir + "/m", spark)
    again = models.FittedModel.load(scratch_dir + "/m", spark)
    a = {r.userId: r.p for r in model.transform(data).collect()}
    b = {r.userId: r.p for r in again.transform(data).collect()}
    assert again.threshold == 0.35 and all(abs(a[u] - b[u]) < 1e-12 for u in a)


def test_smote_balances_with_exact_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(1, f"u{i:02d}", 1 if i < 9 else 0, rng.normal(size=3).tolist()) for i in range(40)]
    train = spark.createDataFrame(rows, "fold int, userId string, churn int, x array<double>")
    out = sampling.smote(train, seed=42).collect()
    assert sum(r.churn == 1 for r in out) == sum(r.churn == 0 for r in out) == 31
    assert sum(not r.synthetic for r in out) == 40
    churners = {r[1]: np.array(r[3]) for r in rows if r[2] == 1}
    nn = {r.userId: r.neighbours for r in sampling.nearest_churners(
        train.filter("churn = 1").select("fold", "userId", "x"), 5).collect()}
    for u, x in churners.items():
        brute = sorted((float(np.sum((x - y) ** 2)), v) for v, y in churners.items() if v != u)[:5]
        assert nn[u] == [v for _, v in brute]
    # Every synthetic point lies on a segment between a churner and one of its neighbours.
    for r in out:
        if r.synthetic:
            z = np.array(r.features)
            ok = False
            for u, x in churners.items():
                for v in nn[u]:
                    d = churners[v] - x
                    t = float(np.dot(z - x, d) / np.dot(d, d)) if np.dot(d, d) > 0 else 0.0
                    if -1e-9 <= t <= 1 + 1e-9 and np.allclose(x + t * d, z, atol=1e-9):
                        ok = True
            assert ok


def test_undersample_is_exact_size(spark):
    rows = [(f"u{i}", 1 if i < 7 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "userId string, churn int")
    bag = sampling.undersample_negatives(df, "userId", 3, 42)
    counts = {r.churn: r["count"] for r in bag.groupBy("churn").count().collect()}
    assert counts == {1: 7, 0: 7}
    other = sampling.undersample_negatives(df, "userId", 4, 42)
    assert {r.userId for r in bag.collect()} != {r.userId for r in other.collect()}


def test_nearest_churners_with_outliers_and_copies(spark):
    # Made-up points: a tight cluster, far outliers (sparse projection bins) and exact copies.
    rng = np.random.default_rng(11)
    pts = [rng.normal(size=3).tolist() for _ in range(12)] + [[100.0, 0.0, 0.0], [-250.0, 3.0, 1.0], [1e4, 1.0, 1.0]]
    pts += [pts[0], pts[0]]
    rows = [(2, f"c{i:02d}", p) for i, p in enumerate(pts)]
    churners = spark.createDataFrame(rows, "fold int, userId string, x array<double>")
    got = {r.userId: r.neighbours for r in sampling.nearest_churners(churners, 5).collect()}
    arr = {u: np.array(p) for _, u, p in rows}
    for u, x in arr.items():
        brute = sorted((float(np.sum((x - y) ** 2)), v) for v, y in arr.items() if v != u)[:5]
        assert got[u] == [v for _, v in brute]


def test_trees_grow_alike_alone_and_among_others(spark):
    data = _planted(spark).withColumn("fold", F.when(F.crc32("userId") % 2 == 0, 1).otherwise(2))
    family = models.family("boosted_weighted")
    jobs = [(fold, {"n_estimators": n, "max_depth": d, "min_child_weight": "1", "learning_rate": "0.1"})
            for fold in (1, 2) for n in ("5", "12") for d in ("2", "3")]
    x = np.random.default_rng(1).normal(size=(50, 4))
    together = family.fit_all(data, jobs)
    alone = family.fit_all(data.filter("fold = 2"), [jobs[-1]])[0]
    assert np.allclose(together[-1].probability(x), alone.probability(x), atol=1e-12)
    assert not np.allclose(together[-1].probability(x), together[3].probability(x))


def test_leaves_rows_and_weights_are_bounded(spark):
    data = _planted(spark)
    x = np.array([r.x for r in data.select(vector_to_array("features").alias("x")).collect()])
    for grown in models.family("boosted_balanced").fit(data, {"n_estimators": "8", "learning_rate": "0.3"}).trees:
        for nodes in grown.nodes(x):
            counts = np.unique(nodes, return_counts=True)[1]
            assert len(counts) <= 7 and counts.min() >= 10
    heavy = models.family("boosted_weighted").fit(data, {"n_estimators": "1", "min_child_weight": "1000"})
    assert (heavy.trees[0].feature == -1).all()


def test_first_split_matches_brute_force(spark):
    # Made-up rows with few distinct values, so that every value has its own bin.
    rng = np.random.default_rng(5)
    x = rng.integers(0, 6, size=(120, 3)).astype(float)
    y = (x[:, 1] + rng.normal(size=120) > 3).astype(float)
    rows = spark.createDataFrame([(f"u{i}", float(v), r.tolist()) for i, (v, r) in enumerate(zip(y, x))],
                                 "userId string, label double, x array<double>")
    rows = rows.select("userId", "label", array_to_vector("x").alias("features"), F.lit(1).alias("fold"))
    tree = trees.grow(rows, [trees.Chain(1, depth=1, boosted=False)])[0]
    share = lambda s: s.sum() ** 2 / len(s)
    brute = max((share(y[x[:, f] <= c]) + share(y[x[:, f] > c]), f, c)
                for f in range(3) for c in range(5) if 0 < (x[:, f] <= c).sum() < 120)
    assert (tree.feature[0, 0], tree.cut[0, 0]) == brute[1:]
    assert np.isclose(tree.value[0, 1], y[x[:, brute[1]] <= brute[2]].mean())


def test_balanced_bag_draws_as_many_others_as_churners(spark):
    data = _planted(spark).withColumn("fold", F.lit(1))
    tree = trees.grow(data, [trees.Chain(1, depth=1, boosted=False, bag="balanced", seed=s) for s in (1, 2)])
    assert all(t.value[0, 0] == 0.5 for t in tree)


def test_small_training_sets_need_few_jobs(spark):
    data = _planted(spark).withColumn("fold", F.lit(1)).localCheckpoint()
    spark.sparkContext.setJobGroup("long-chain", "trees of one long chain")
    trees.grow(data, [trees.Chain(1, trees=40, rate=0.1)])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("long-chain")
    spark.sparkContext.setJobGroup("other", "other tests")
    assert 0 < len(jobs) < 20


def test_trees_are_the_same_in_tasks_and_level_by_level(spark):
    data = _planted(spark).withColumn("fold", F.when(F.crc32("userId") % 2 == 0, 1).otherwise(2))
    chains = [trees.Chain(1, trees=12, depth=4, rate=0.1, ridge=1.0, min_weight=1.0, class_weights=(1.0, 3.0)),
              trees.Chain(2, trees=12, depth=3, rate=0.1, min_rows=3, max_leaves=5),
              trees.Chain(2, depth=4, boosted=False, min_rows=2, min_split=5, some_features=True, bag="bootstrap"),
              trees.Chain(1, depth=3, boosted=False, some_features=True, bag="balanced")]
    for within, spread in zip(trees.grow(data, chains), trees.grow(data, chains, task_rows=0)):
        assert (within.feature == spread.feature).all() and (within.code == spread.code).all()
        assert np.allclose(within.value, spread.value, atol=1e-9) and np.allclose(within.gain, spread.gain, atol=1e-6)


def test_svm_fits_share_their_jobs(spark):
    data = _planted(spark).withColumn("fold", F.lit(1)).localCheckpoint()
    counts = []
    for costs in (["1.0"], ["0.5", "0.8", "1.0", "1.2", "1.5"]):
        group = f"svm-{len(costs)}"
        spark.sparkContext.setJobGroup(group, "linear SVM fits")
        fitted = models.family("linear_svm").fit_all(data, [(1, {"C": c}) for c in costs])
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert len({m.margins[0].bias for m in fitted}) == len(costs)
    spark.sparkContext.setJobGroup("other", "other tests")
    assert counts[1] < 2.5 * counts[0]


def test_most_churners_at_one_place(spark):
    # Made-up points: nine in ten are equal, so all pairs would be 160,000.
    rng = np.random.default_rng(12)
    rows = [(1, f"c{i:03d}", [1.0, 2.0] if i % 10 else rng.normal(size=2).tolist()) for i in range(400)]
    churners = spark.createDataFrame(rows, "fold int, userId string, x array<double>")
    assert sampling._points(churners, 5).count() == 41
    got = {r.userId: r.neighbours for r in sampling.nearest_churners(churners, 5).collect()}
    points = np.array([p for _, _, p in rows])
    for i, (_, user, point) in enumerate(rows):
        distance = ((points - point) ** 2).sum(axis=1)
        brute = sorted((d, v) for d, (_, v, _) in zip(distance.tolist(), rows) if v != user)[:5]
        assert got[user] == [v for _, v in brute]


def test_neighbours_lie_in_other_blocks(spark, monkeypatch):
    # Made-up points of two folds: most lie at one place of the main direction, a few far away.
    monkeypatch.setattr(sampling, "BLOCK_POINTS", 16)
    rng = np.random.default_rng(13)
    rows = [(1 + i % 2, f"c{i:03d}", [float(rng.choice([0.0, 0.0, 900.0, 5000.0])), *rng.integers(0, 9, size=3).astype(float).tolist()])
            for i in range(240)]
    churners = spark.createDataFrame(rows, "fold int, userId string, x array<double>")
    got = {r.userId: r.neighbours for r in sampling.nearest_churners(churners, 5).collect()}
    for fold, user, x in rows:
        brute = sorted((sum((a - b) ** 2 for a, b in zip(x, y)), v) for f, v, y in rows if f == fold and v != user)[:5]
        assert got[user] == [v for _, v in brute]


def test_a_folds_only_churner_is_copied(spark):
    # Made-up rows: fold 1 has one churner, fold 2 has two.
    rows = [(f, f"u{i}", int(i < f), [float(i), float(f)]) for f in (1, 2) for i in range(6)]
    out = sampling.smote(spark.createDataFrame(rows, "fold int, userId string, churn int, x array<double>")).collect()
    made = [(r.fold, r.features) for r in out if r.synthetic]
    assert [x for f, x in made if f == 1] == [[0.0, 1.0]] * 4
    between = [x for f, x in made if f == 2]
    assert len(between) == 2 and all(0.0 <= a <= 1.0 and b == 2.0 for a, b in between)
