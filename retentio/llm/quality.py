"""Document quality from overlapping heuristics, without hand labels.

Simple labellers vote good, bad or nothing on every document. An
expectation-maximisation over the counts of vote patterns estimates how
accurate each labeller is and how likely each pattern is a good document. These
soft labels train a logistic regression on hashed word shapes, which scores all
documents, also where the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.words import Words, slices, words_of

SLOTS = 512
TRAIN_ROWS = 12_000
KEEP_FROM = 0.5

# Byte classes for word shapes: letters a or A, digits 0, other printable bytes themselves, white space 0.
_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[97:123] = _CLASSES[128:] = ord("a")
_CLASSES[65:91] = ord("A")
_CLASSES[48:58] = ord("0")
_CLASSES[:33] = 0
_KEEP = np.arange(256, dtype=np.uint8)
_SENTENCE = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
_SYMBOL = (_CLASSES == np.arange(256)) & ~_SENTENCE & (np.arange(256) > 32) & (np.arange(256) != ord("a")) & (
    np.arange(256) != ord("A")) & (np.arange(256) != ord("0"))

LABELLERS = ("symbols", "capitals", "repeated words", "marks in a row", "lone signs", "sentences", "variety")


def _per_row(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    bounds = rows.tolist()
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64)


def _plain_words(data: np.ndarray, rows: np.ndarray) -> Words:
    table = _KEEP.copy()
    table[:33] = 0
    return words_of(data, rows, table)


def votes(column: pa.Array) -> pa.Array:
    """One digit per labeller in base 3: 0 silent, 1 bad, 2 good. -1 for texts without words."""
    out = []
    for _, data, rows in slices(column):
        found = _plain_words(data, rows)
        n = np.diff(found.first)
        words = np.maximum(n, 1)
        kinds = _CLASSES[data]
        capital, letter = kinds == ord("A"), (kinds == ord("A")) | (kinds == ord("a"))
        letters = np.maximum(_per_row(letter, rows), 1)
        again = np.zeros(len(found.hashes), bool)
        again[1:] = found.hashes[1:] == found.hashes[:-1]
        mark = ~letter & (data > 32) & (kinds != ord("0"))
        double = np.zeros(len(data), bool)
        double[1:] = mark[1:] & mark[:-1]
        single = (found.ends - found.starts == 1) & mark[found.starts] if len(found.starts) else np.zeros(0, bool)
        stop = np.zeros(len(data), bool)
        stop[:-1] = (data[:-1] == ord(".")) & (data[1:] <= 32)
        ends = rows[1:][np.diff(rows) > 0] - 1
        stop[ends] = data[ends] == ord(".")
        stops = _per_row(stop, rows)
        order = np.lexsort((found.hashes, found.row_of))
        sorted_hashes, sorted_rows = found.hashes[order], found.row_of[order]
        new = np.ones(len(order), bool)
        new[1:] = (sorted_hashes[1:] != sorted_hashes[:-1]) | (sorted_rows[1:] != sorted_rows[:-1])
        distinct = np.bincount(sorted_rows[new], minlength=len(n)) / words
        share = lambda x, by: _per_row(x, rows if len(x) == len(data) else found.first) / by
        rules = (
            (share(_SYMBOL[data], letters), 0.08, 0.01),
            (share(capital, letters), 0.5, 0.15),
            (share(again, words), 0.2, 0.02),
            (share(double, words), 0.3, 0.03),
            (share(single, words), 0.2, 0.02),
            (np.where(stops > 0, words / np.maximum(stops, 1), 1e9), 60.0, 30.0),
            (np.where(n >= 50, 1 - distinct, 0.6), 0.75, 0.55),
        )
        pattern = np.zeros(len(n), np.int64)
        for value, bad, good in rules:
            pattern = pattern * 3 + np.where(value >= bad, 1, np.where(value <= good, 2, 0))
        out.append(np.where(n == 0, -1, pattern))
    return pa.array(np.concatenate(out) if out else np.zeros(0, np.int64), pa.int64())


def label_model(counts: dict[int, int], labellers: int = len(LABELLERS), rounds: int = 100) -> dict[int, float]:
    """Probability that a vote pattern belongs to a good document.

    Expectation-maximisation for two classes in which labellers vote
    independently, each with its own rate of good, bad and silent per class. It
    starts from the share of good votes. A small prior keeps rates above zero.
    """
    if not counts:
        return {}
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns], float)
    digits = np.stack([patterns // 3**k % 3 for k in reversed(range(labellers))], axis=1)
    good, bad = (digits == 2).sum(1), (digits == 1).sum(1)
    posterior = np.where(bad > 0, 0.5 / (1 + bad), (good + 1) / (good + 1.5))
    onehot = np.stack([digits == v for v in range(3)], axis=2).astype(float)
    prior = np.array([[1.0, 1.0, 3.0], [1.0, 3.0, 1.0]])
    for _ in range(rounds):
        logs = []
        for share, lean in ((posterior, prior[0]), (1 - posterior, prior[1])):
            rates = np.einsum("p,plv->lv", weight * share, onehot) + lean
            rates /= rates.sum(1, keepdims=True)
            logs.append(np.log((weight * share).sum() + 1) + np.einsum("plv,lv->p", onehot, np.log(rates)))
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(posterior - before).max() < 1e-6:
            break
    return dict(zip(patterns.tolist(), posterior.tolist()))


def shape_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Per slice a matrix of hashed word-shape shares (square roots, so rare shapes count): runs of equal byte classes as one, and repeated words."""
    for _, data, rows in slices(column):
        kinds = _CLASSES[data]
        keep = np.ones(len(kinds), bool)
        keep[1:] = kinds[1:] != kinds[:-1]
        keep[rows[:-1][np.diff(rows) > 0]] = True
        place = np.concatenate(([0], np.cumsum(keep)))[rows]
        shapes = words_of(kinds[keep], place, _KEEP)
        plain = _plain_words(data, rows)
        again = np.zeros(len(plain.hashes), bool)
        again[1:] = plain.hashes[1:] == plain.hashes[:-1]
        slot = (shapes.hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1
        n = len(rows) - 1
        matrix = np.bincount(shapes.row_of * SLOTS + slot, minlength=n * SLOTS).reshape(n, SLOTS).astype(float)
        matrix[:, 0] = _per_row(again, plain.first)
        matrix /= np.maximum(np.diff(plain.first), 1)[:, None]
        yield np.sqrt(matrix, out=matrix)


def _feature_arrays(column: pa.Array) -> pa.Array:
    flat = np.concatenate([m.reshape(-1) for m in shape_features(column)] or [np.zeros(0)])
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, SLOTS, dtype=np.int32)), pa.array(flat))


def _scorer(weights: np.ndarray, bias: float):
    def score(column: pa.Array) -> pa.Array:
        parts = [np.where(m.any(axis=1), 1 / (1 + np.exp(-np.clip(m @ weights + bias, -500, 500))), 0.0)
                 for m in shape_features(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score


def score_quality(documents: DataFrame, text: str = "text", out: str = "quality", train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Add the probability that a document is good, learnt from the documents themselves.

    The accuracies of the labellers come from all documents; the scorer is
    fitted on about `train_rows` of them, chosen by a hash of the text. Texts
    without words, null texts included, score 0.
    """
    vote = F.arrow_udf(votes, "long")
    voted = documents.select(text, F.xxhash64(text).alias("_key"), vote(text).alias("_votes"))
    counts = {r["_votes"]: r["n"] for r in voted.groupBy("_votes").agg(F.count("*").alias("n")).collect() if r["_votes"] >= 0}
    if not counts:
        return documents.withColumn(out, F.lit(0.0))
    good = label_model(counts)
    share = min(1.0, train_rows / sum(counts.values()))
    sample = documents.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))).select(
        vote(text).alias("_votes"), array_to_vector(F.arrow_udf(_feature_arrays, "array<double>")(text)).alias("features"))
    spark = documents.sparkSession
    labels = spark.createDataFrame([(k, v) for k, v in good.items()], "_votes long, p double")
    rows = sample.join(F.broadcast(labels), "_votes").select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))).alias("_l")).select("features", "_l.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=60, standardization=False).fit(rows.where("weight > 0.001"))
    score = F.arrow_udf(_scorer(model.coefficients.toArray(), float(model.intercept)), "double").asNondeterministic()
    return documents.withColumn(out, score(F.col(text)))


def good_documents(documents: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Documents that score at least `keep_from`, columns unchanged."""
    return score_quality(documents, out="_quality").where(F.col("_quality") >= keep_from).select(*documents.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(documents).select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= KEEP_FROM).alias("kept"))
