import os

import pytest

from retentio.plans import training as tplans
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("training_table", tplans.training_table, tplans.TRAINING_TABLE_SQL),
    ("user_split", tplans.user_split, tplans.USER_SPLIT_SQL),
    ("stable_user_split", tplans.stable_user_split, tplans.STABLE_USER_SPLIT_SQL),
    ("fold_summary", tplans.fold_summary, tplans.FOLD_SUMMARY_SQL),
    ("class_weights", tplans.class_weights, tplans.CLASS_WEIGHTS_SQL),
    ("standardize", tplans.standardize, tplans.STANDARDIZE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_split_size_rule(spark):
    from retentio.operators.splits import user_split
    users = spark.createDataFrame([(str(i),) for i in range(90)], "userId string")
    sides = {r.split: r.n for r in user_split(users).groupBy("split").count().withColumnRenamed("count", "n").collect()}
    assert sides == {"train": 62, "test": 28}


def test_sides_are_counted_without_the_log(spark):
    from retentio.operators.training import fold_summary, side_summary
    pairs = spark.createDataFrame([(c, str(i), int(i % 5 == 0)) for c in (10, 20) for i in range(c)],
                                  "cutoff bigint, userId string, churn int")
    split = spark.createDataFrame([(str(i), "test" if i % 3 == 0 else "train") for i in range(20)], "userId string, split string")
    found = side_summary(pairs.join(split, "userId"), (10, 20, 30)).orderBy("fold").collect()
    assert found == fold_summary(pairs, split, (10, 20, 30)).orderBy("fold").collect()
    assert [(r.train_size, r.test_size, r.train_churners, r.usable) for r in found] == [(6, 4, 1, True), (13, 7, 2, True), (0, 0, 0, False)]
