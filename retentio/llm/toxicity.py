"""Toxic passages by maximum-scoring segments over token log-odds.

Labelled documents give each token a log-odds ratio of toxic against clean text
with an informative Dirichlet prior, which draws rare tokens to the background
rate. Tokens that are clearly on the toxic side keep their score, all others
share one small negative score. A linear scan finds all maximal segments of a
text. The best segment is judged by the chance that a clean text of that length
has one as good, which for log-odds scores grows with words * exp(-score). The
share of toxic texts rises with that significance; it is fitted on labelled
texts whose own labels were left out when their tokens were scored, since tokens
that stand out by chance do so only in the texts they were learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.graphs import stored
from retentio.llm.words import slices, words_of

PRIOR = 0.1
CLEAR = 3.0
MOST_TOKENS = 100_000
MOST_LABELS = 200_000  # labels to learn from; so many are broadcast to the texts
PENALTY = 0.05
FOLDS = 4     # parts of the labels, each judged by what the others teach
STEPS = 3000  # of the fit of two numbers to a few hundred bins
TOXIC_FROM = 0.7
SEGMENTS = "score double, segments array<struct<first:long,last:long,gain:double>>"


@dataclass
class ToxicModel:
    """Scores of toxic tokens by hash, and the calibration of segment scores."""

    tokens: np.ndarray
    gains: np.ndarray
    low: float = 0.0      # share of toxic documents among those without a segment
    base: float = 0.0     # log-odds of a toxic document at a significance of 0
    slope: float = 0.0    # and their rise with it

    def segments(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Per text: its word count and all maximal segments as (first word, last word + 1, score)."""
        for _, data, rows in slices(column):
            found = words_of(data, rows)
            place = np.minimum(np.searchsorted(self.tokens, found.hashes), max(len(self.tokens) - 1, 0))
            hits = np.flatnonzero(self.tokens[place] == found.hashes) if len(self.tokens) else np.zeros(0, int)
            cuts = np.searchsorted(hits, found.first)
            gains = self.gains[place[hits]] if len(hits) else self.gains[:0]
            for row in range(len(rows) - 1):
                a, b = cuts[row], cuts[row + 1]
                base = int(found.first[row])
                yield int(found.first[row + 1]) - base, maximal_segments(
                    (hits[a:b] - base).tolist(), gains[a:b].tolist()) if b > a else []

    def judge(self, column: pa.Array) -> pa.Array:
        out = []
        for words, segments in self.segments(column):
            odds = self.base + self.slope * significance(words, segments) if segments else -np.inf
            out.append({"score": max(self.low, float(0.5 + 0.5 * np.tanh(odds / 2))),
                        "segments": [{"first": a, "last": b, "gain": g} for a, b, g in segments]})
        return pa.array(out, pa.struct([("score", pa.float64()), ("segments", pa.list_(pa.struct(
            [("first", pa.int64()), ("last", pa.int64()), ("gain", pa.float64())])))]))


def significance(words: int, segments: list[tuple[int, int, float]]) -> float:
    """Of the best segment: minus the logarithm of how many as good a clean text has, up to a constant."""
    return max(s[2] for s in segments) - float(np.log(words))


def maximal_segments(positions: list[int], gains: list[float], penalty: float = PENALTY) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text whose words at `positions` gain and whose others cost `penalty`.

    No segment can be extended or cut to a better one, and none overlap. Each
    candidate remembers the nearest one before it that began from a lower total,
    so the scan takes linear time.
    """
    total, at = 0.0, 0
    kept: list[tuple[float, float, int, int, int]] = []  # total before, total after, first, last, link
    for position, gain in zip(positions, gains):
        total -= penalty * (position - at)
        low, high, first = total, total + gain, position
        total, at = high, position + 1
        while True:
            k = len(kept) - 1
            while k >= 0 and kept[k][0] >= low:
                k = kept[k][4]
            if k < 0 or kept[k][1] >= high:
                kept.append((low, high, first, at, k))
                break
            low, first = kept[k][0], kept[k][2]
            del kept[k:]
    return [(first, last, high - low) for low, high, first, last, _ in kept]


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per token and fold: in how many toxic and clean texts it occurs."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        folds = batch.column(2).to_numpy()
        for at, data, rows in slices(batch.column(0)):
            found = words_of(data, rows)
            row = found.row_of
            order = np.lexsort((row, folds[at + row], found.hashes))
            token, row = found.hashes[order], row[order]
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (row[1:] != row[:-1])
            token, side, fold = token[new], toxic[at + row[new]], folds[at + row[new]]
            firsts = np.flatnonzero(np.concatenate(([True], (token[1:] != token[:-1]) | (fold[1:] != fold[:-1])))) \
                if len(token) else np.zeros(0, int)
            yield pa.record_batch([
                pa.array(token[firsts].view(np.int64)), pa.array(fold[firsts]),
                pa.array(np.add.reduceat(side.astype(np.int64), firsts) if len(firsts) else firsts),
                pa.array(np.add.reduceat((~side).astype(np.int64), firsts) if len(firsts) else firsts)],
                names=["token", "fold", "toxic", "clean"])


def learn(labelled: DataFrame, prior: float = PRIOR, clear: float = CLEAR, most_tokens: int = MOST_TOKENS) -> ToxicModel:
    """Fit a model to rows of text and toxic (0 or 1).

    A token counts once per text. The prior adds to either class `prior` times
    the token's counts in both, so a token needs several texts to stand out. Kept are tokens whose log-odds lie at least
    `clear` standard errors on the toxic side; the model holds no more than the
    `most_tokens` clearest of them, which bounds what is broadcast.
    """
    labelled = stored(labelled.where("toxic is not null").select(
        "text", F.col("toxic").cast("int"), F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")), "labelled")
    part = lambda side, k: F.sum(F.when(F.col("fold") != k, F.col(side)).otherwise(0)).alias(f"{side}_{k}")
    tokens = stored(labelled.mapInArrow(_token_counts, "token long, fold int, toxic long, clean long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
        *[part(side, k) for side in ("toxic", "clean") for k in range(FOLDS)]), "tokens")
    model = _clearest(tokens.select("token", "toxic", "clean"), prior, clear, most_tokens)
    others = [_clearest(tokens.select("token", F.col(f"toxic_{k}").alias("toxic"), F.col(f"clean_{k}").alias("clean")),
                        prior, clear, most_tokens) for k in range(FOLDS)]
    return _calibrated(model, others, labelled)


def _clearest(tokens: DataFrame, prior: float, clear: float, most_tokens: int) -> ToxicModel:
    """The tokens that stand out in toxic texts, not calibrated."""
    all_toxic, all_clean = tokens.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all_toxic or not all_clean:
        return ToxicModel(np.zeros(0, np.uint64), np.zeros(0))
    pull = prior * (F.col("toxic") + F.col("clean"))
    odds = lambda n, total: F.log((n + pull) / (F.lit(float(total) + prior * (all_toxic + all_clean)) - n - pull))
    scored = tokens.where("toxic > 0").select(
        "token", (odds(F.col("toxic"), all_toxic) - odds(F.col("clean"), all_clean)).alias("gain"),
        F.sqrt(1 / (F.col("toxic") + pull) + 1 / (F.col("clean") + pull)).alias("error"))
    rows = scored.where(F.col("gain") >= clear * F.col("error")).orderBy(
        (F.col("gain") / F.col("error")).desc(), "token").limit(most_tokens).toPandas()
    order = np.argsort(rows["token"].to_numpy(np.int64).view(np.uint64))
    return ToxicModel(rows["token"].to_numpy(np.int64).view(np.uint64)[order], rows["gain"].to_numpy(float)[order])


def _calibrated(model: ToxicModel, others: list[ToxicModel], labelled: DataFrame) -> ToxicModel:
    """Fit the model's scores to the labels of every fold, judged by the model of the other folds."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, other in enumerate(others):
                rows = batch.filter(pc.equal(batch.column(2), k))
                found = [significance(words, s) if s else None for words, s in other.segments(rows.column(0))]
                yield pa.record_batch([rows.column(1), pa.array(found, pa.float64())], names=["toxic", "found"])

    bins = labelled.mapInArrow(measure, "toxic int, found double").groupBy(
        F.round(F.when(F.col("found") > 50, 50.0).otherwise(F.col("found")), 1).alias("at")).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean")).toPandas()
    none = bins["at"].isna()
    toxic, clean = bins["toxic"][none].sum(), bins["clean"][none].sum()
    model.low = float((toxic + 0.1) / (toxic + clean + 1))
    hits = bins[~none]
    model.base, model.slope = rising_odds(*(hits[c].to_numpy(float) for c in ("at", "toxic", "clean")))
    return model


def rising_odds(at: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Base and slope, never falling, of the log-odds of toxic texts over `at`, where so many toxic and clean texts lie.

    Logistic regression to Platt's smoothed targets, with a weak pull of the
    slope to 0. The steps use a bound of the curvature, so each one improves the fit.
    """
    n = toxic + clean
    total = n.sum()
    if not total:
        return 0.0, 0.0
    middle = (n @ at) / total
    x = at - middle
    wanted = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    base = slope = 0.0
    for _ in range(STEPS):
        miss = wanted - n * (0.5 + 0.5 * np.tanh((base + slope * x) / 2))
        base += 4 * miss.sum() / total
        slope = max(0.0, slope + (miss @ x - 0.1 * slope) / (n @ x**2 / 4 + 0.1))
    return float(base - slope * middle), float(slope)


def _judge(shared):
    def judge(column: pa.Array) -> pa.Array:
        return shared.value.judge(column)

    return judge


def find_toxic(documents: DataFrame, model: ToxicModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add a struct column: score from 0 to 1, and the toxic segments as word ranges with their gain.

    Empty and null texts have no segments and the score of such documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.withColumn(out, F.arrow_udf(_judge(shared), SEGMENTS).asNondeterministic()(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def some_labels(labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """At most about `most` labels, chosen by a hash of doc_id."""
    share = min(1.0, most / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    known = documents.join(F.broadcast(some_labels(labels.where(~held_out(F.col("doc_id"))))), "doc_id")
    found = find_toxic(documents, learn(known.select("text", "toxic")))
    score = F.col("toxicity.score")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                        (score >= TOXIC_FROM).cast("int").alias("predicted"))
