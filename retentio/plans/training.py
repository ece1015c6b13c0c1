"""Training tables, user splits and per-fold statistics over the clean log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import TrainingConfig
from retentio.operators import cleaning, features, splits, training, windows
from retentio.operators.partials import COLUMNS
from retentio.plans.cleaning import store_clean
from retentio.plans.features import FEATURES_CTE
from retentio.plans.windows import SCHEDULE
from retentio.session import materialize
from retentio.sources.tables import read_log

CONFIG = TrainingConfig()

_LONG_FEATURES = "UNPIVOT (SELECT cutoff, userId, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in features.EXTENDED_FEATURES) + " FROM features_wide) ON " + ", ".join(
    features.EXTENDED_FEATURES) + " INTO NAME feature VALUE value"

SPLIT_CTE = """split_users AS (
  SELECT userId, CASE WHEN row_number() OVER (ORDER BY md5('42:' || userId), userId)
                           <= floor(count(*) OVER () * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT DISTINCT userId FROM clean_log))"""

TRAINING_CTE = FEATURES_CTE + f""",
training_long AS (
  SELECT f.cutoff, f.userId, f.feature, CASE WHEN isnan(f.value) OR f.value IS NULL THEN 0.0 ELSE f.value END AS value,
         l.churn
  FROM ({_LONG_FEATURES}) f JOIN labels l USING (cutoff, userId)),
{SPLIT_CTE},
pairs AS (SELECT DISTINCT cutoff, userId, churn FROM training_long)
"""

TRAINING_TABLE_SQL = "WITH " + TRAINING_CTE + """
SELECT cutoff, userId, feature, value, churn FROM training_long
"""

USER_SPLIT_SQL = "WITH " + TRAINING_CTE + """
SELECT userId, split FROM split_users
"""

STABLE_USER_SPLIT_SQL = "WITH " + TRAINING_CTE + """
SELECT userId, CASE WHEN ('0x' || substr(md5('42:' || userId), 1, 8))::UBIGINT < 3006477107.2
                    THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT userId FROM clean_log)
"""

FOLD_SUMMARY_SQL = "WITH " + TRAINING_CTE + """,
c AS (
  SELECT p.cutoff,
         count(*) FILTER (WHERE s.split = 'train') AS train_size,
         count(*) FILTER (WHERE s.split = 'test') AS test_size,
         count(*) FILTER (WHERE s.split = 'train' AND p.churn = 1) AS train_churners,
         count(*) FILTER (WHERE s.split = 'test' AND p.churn = 1) AS test_churners
  FROM pairs p JOIN split_users s USING (userId) GROUP BY p.cutoff)
SELECT k.fold, k.cutoff, CAST(coalesce(train_size, 0) AS BIGINT) AS train_size,
       CAST(coalesce(test_size, 0) AS BIGINT) AS test_size,
       CAST(coalesce(train_churners, 0) AS BIGINT) AS train_churners,
       CAST(coalesce(test_churners, 0) AS BIGINT) AS test_churners,
       CASE WHEN coalesce(train_size, 0) > 0 THEN train_churners / train_size ELSE 0.0 END AS train_churn_rate,
       CASE WHEN coalesce(test_size, 0) > 0 THEN test_churners / test_size ELSE 0.0 END AS test_churn_rate,
       coalesce(train_size, 0) > 0 AND coalesce(test_size, 0) > 0 AND coalesce(train_churners, 0) > 0 AS usable
FROM cutoffs k LEFT JOIN c USING (cutoff)
"""

CLASS_WEIGHTS_SQL = "WITH " + TRAINING_CTE + """,
per_class AS (
  SELECT k.fold, p.churn, count(*) AS rows
  FROM pairs p JOIN split_users s USING (userId) JOIN cutoffs k USING (cutoff)
  WHERE s.split = 'train' GROUP BY k.fold, p.churn),
per_fold AS (
  SELECT fold, sum(rows) AS n, max(rows) AS n_max,
         sum(rows) FILTER (WHERE churn = 0) AS n0, sum(rows) FILTER (WHERE churn = 1) AS n1
  FROM per_class GROUP BY fold)
SELECT fold, churn, CAST(rows AS BIGINT) AS rows, n / (2.0 * rows) AS balanced_weight,
       n_max / rows AS relative_weight, CAST(n0 AS DOUBLE) / n1 AS positive_weight
FROM per_class JOIN per_fold USING (fold)
"""

STANDARDIZE_SQL = "WITH " + TRAINING_CTE + """
SELECT k.fold, t.feature, avg(t.value) AS mean, stddev_pop(t.value) AS std
FROM training_long t JOIN split_users s USING (userId) JOIN cutoffs k USING (cutoff)
WHERE s.split = 'train'
GROUP BY k.fold, t.feature
"""


class TrainingData:
    """Clean log, labels, features and split built once and shared by every query of a run."""

    def __init__(self, log: DataFrame, config: TrainingConfig = CONFIG):
        self.config = config
        self.schedule = config.schedule
        self.clean = store_clean(log, COLUMNS)
        self.labels = windows.churn_labels(self.clean, self.schedule)
        self.split = splits.user_split(self.clean, config.test_size, config.seed)
        self._features_wide = None

    @property
    def features_wide(self) -> DataFrame:
        """The 90-feature snapshot of every cutoff, built on first use."""
        if self._features_wide is None:
            self._features_wide = materialize(features.build_features(self.clean, self.schedule))
        return self._features_wide

    def features_long(self) -> DataFrame:
        return features.to_long(self.features_wide, features.EXTENDED_FEATURES)

    def table_long(self) -> DataFrame:
        return training.training_long(self.features_long(), self.labels)

    def table_wide(self) -> DataFrame:
        return training.training_wide(self.features_wide, self.labels)

    def pairs(self) -> DataFrame:
        """(cutoff, userId, churn) of the training table: active users that have a label."""
        window = windows.observation_window(self.clean, self.schedule, ("userId", "page"))
        active = windows.active_users(window).select("cutoff", "userId")
        return active.join(self.labels, ["cutoff", "userId"])


def _data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData(read_log(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90 features of each labelled (cutoff, userId) in long form, with the churn label."""
    return _data(spark, data_dir).table_long()


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(cleaning.clean_log(read_log(spark, data_dir)).select("userId").distinct())


def user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanent 70/30 split of the clean log's users by seeded hash order."""
    return splits.user_split(_users(spark, data_dir), CONFIG.test_size, CONFIG.seed)


def stable_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanent, per-user 70/30 side from the hash of the id alone."""
    return splits.stable_user_split(_users(spark, data_dir), 1.0 - CONFIG.test_size, CONFIG.seed)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: training and holdout sizes, churners and usability."""
    d = _data(spark, data_dir)
    return training.fold_summary(d.pairs(), d.split, SCHEDULE.cutoffs)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: class weights over the training side."""
    d = _data(spark, data_dir)
    return training.class_weights(d.pairs(), d.split, SCHEDULE.cutoffs)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and feature: mean and population deviation over the training side."""
    d = _data(spark, data_dir)
    train_users = d.split.filter(F.col("split") == "train").select("userId")
    long = training.with_folds(d.table_long(), SCHEDULE.cutoffs).join(train_users, "userId")
    return training.standardize_stats(long)
