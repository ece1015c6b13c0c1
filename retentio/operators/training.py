"""Training tables: features joined with labels, per-fold statistics and design matrices."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators import features as feats
from retentio.operators.windows import schedule_frame


def training_long(features_long: DataFrame, labels: DataFrame) -> DataFrame:
    """(cutoff, userId, feature, value, churn): feature rows of labelled pairs, null/NaN as 0."""
    value = F.when(F.col("value").isNull() | F.isnan("value"), F.lit(0.0)).otherwise(F.col("value"))
    return features_long.join(labels, ["cutoff", "userId"]).select(
        "cutoff", "userId", "feature", value.alias("value"), "churn")


def training_wide(features_wide: DataFrame, labels: DataFrame, feature_names=feats.EXTENDED_FEATURES) -> DataFrame:
    """(cutoff, userId, churn, <features as double, null/NaN as 0>) for labelled pairs."""
    cols = []
    for f in feature_names:
        v = F.col(f).cast("double")
        cols.append(F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v).alias(f))
    return features_wide.join(labels, ["cutoff", "userId"]).select("cutoff", "userId", "churn", *cols)


def with_folds(table: DataFrame, cutoffs) -> DataFrame:
    """Attach the fold number (1-based, cutoff order) to rows keyed by cutoff."""
    folds = schedule_frame(table.sparkSession, cutoffs)
    return table.join(F.broadcast(folds), "cutoff")


def fold_summary(pairs: DataFrame, split: DataFrame, cutoffs) -> DataFrame:
    """Per fold: side sizes, churners, churn rates and whether the fold is usable.

    `pairs` holds one row per labelled (cutoff, userId) with its churn.
    """
    return side_summary(pairs.join(split, "userId"), cutoffs)


def side_summary(pairs: DataFrame, cutoffs) -> DataFrame:
    """`fold_summary` of pairs that have their side in `split` already."""
    train, test = F.col("split") == "train", F.col("split") == "test"
    churn = F.col("churn") == 1
    counts = pairs.groupBy("cutoff").agg(
        F.count_if(train).alias("train_size"), F.count_if(test).alias("test_size"),
        F.count_if(train & churn).alias("train_churners"), F.count_if(test & churn).alias("test_churners"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return (schedule_frame(pairs.sparkSession, cutoffs).join(F.broadcast(counts), "cutoff", "left")
            .select("fold", "cutoff", z("train_size").alias("train_size"), z("test_size").alias("test_size"),
                    z("train_churners").alias("train_churners"), z("test_churners").alias("test_churners"))
            .withColumn("train_churn_rate", F.coalesce(F.try_divide(F.col("train_churners").cast("double"),
                                                                    F.col("train_size")), F.lit(0.0)))
            .withColumn("test_churn_rate", F.coalesce(F.try_divide(F.col("test_churners").cast("double"),
                                                                   F.col("test_size")), F.lit(0.0)))
            .withColumn("usable", (F.col("train_size") > 0) & (F.col("test_size") > 0)
                        & (F.col("train_churners") > 0)))


def class_weights(pairs: DataFrame, split: DataFrame, cutoffs) -> DataFrame:
    """Per fold and present class: rows, balanced, majority-relative and positive weights."""
    train = with_folds(pairs, cutoffs).join(split.filter(F.col("split") == "train"), "userId")
    per_class = train.groupBy("fold", "churn").agg(F.count("*").alias("rows"))
    per_fold = per_class.groupBy("fold").agg(
        F.sum("rows").alias("n"), F.max("rows").alias("n_max"),
        F.sum(F.when(F.col("churn") == 0, F.col("rows"))).alias("n0"),
        F.sum(F.when(F.col("churn") == 1, F.col("rows"))).alias("n1"))
    return per_class.join(per_fold, "fold").select(
        "fold", F.col("churn").cast("int").alias("churn"), F.col("rows").cast("bigint").alias("rows"),
        (F.col("n") / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        (F.col("n_max") / F.col("rows")).cast("double").alias("relative_weight"),
        F.try_divide(F.col("n0").cast("double"), F.col("n1")).alias("positive_weight"))


def standardize_stats(train_long: DataFrame) -> DataFrame:
    """Per (fold, feature): mean and population deviation over training-side rows (long form)."""
    return train_long.groupBy("fold", "feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def assemble(wide: DataFrame, feature_names, output: str = "features") -> DataFrame:
    """Add a vector column of the named feature columns."""
    return VectorAssembler(inputCols=list(feature_names), outputCol=output, handleInvalid="keep").transform(wide)
