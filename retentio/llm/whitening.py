"""Whitening of embeddings from their principal components.

The tasks sum means and the centred scatter of their rows; only these sums,
whose size depends on the vectors' length alone, reach the driver. There the
scatter is factored by Cholesky with pivots, and one-sided Jacobi rotations make
the columns of the triangular factor orthogonal: their squared norms are the
eigenvalues and the normalised columns the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**52
ROWS = 4_096
#: Pivots below this share of the largest variance are rounding errors, not directions.
LEAST_PIVOT = 1e-12


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Factor f with f @ f.T = scatter; each column starts at the row with the most variance left.

    The factor is triangular once its rows are put in the order of the pivots.
    It has as many columns as the scatter has directions with variance.
    """
    left = scatter.diagonal().copy()
    least = LEAST_PIVOT * left.max(initial=0.0)
    factor = np.zeros_like(scatter)
    done = np.zeros(len(scatter), bool)
    for k in range(len(scatter)):
        pivot = int(np.argmax(np.where(done, -1.0, left)))
        if done[pivot] or left[pivot] <= least:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[done] = 0.0
        column[pivot] = np.sqrt(left[pivot])
        factor[:, k] = column
        left -= column**2
        done[pivot] = True
    return factor


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of factor @ factor.T.

    A sweep rotates every pair of columns once until they are orthogonal, half
    of all columns with the other half at a time.
    """
    columns = np.array(factor.T, order="C")
    count = len(columns) + len(columns) % 2
    order = np.arange(count)
    for _ in range(sweeps):
        turned = 0.0
        for _ in range(count - 1):
            a, b = order[:count // 2], order[:count // 2 - 1:-1]
            real = (a < len(columns)) & (b < len(columns))
            a, b = a[real], b[real]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", p, q) for p, q in ((x, x), (y, y), (x, y)))
            off = np.abs(xy) / np.sqrt(xx * yy)
            turned = max(turned, off.max(initial=0.0))
            skew = off > 1e-16
            slope = (yy - xx) / np.where(skew, 2 * xy, 1.0)
            tangent = np.where(skew, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = (1 / np.hypot(1.0, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if turned < 1e-15 * max(len(columns), 1):
            break
    values = np.einsum("ij,ij->i", columns, columns)
    rank = np.argsort(-values, kind="stable")
    vectors = columns[rank] / np.sqrt(values[rank])[:, None]
    top = np.abs(vectors).argmax(axis=1)
    return values[rank], (vectors * np.sign(vectors[np.arange(len(vectors)), top])[:, None]).T


def _entries(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number entries of the usable vectors, a bounded number of rows at a time."""
    for whole in batches:
        for at in range(0, len(whole), ROWS):
            batch = whole.slice(at, ROWS)
            batch = batch.filter(pc.is_valid(batch["embedding"]))
            column = batch["embedding"]
            sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
            values = np.zeros((len(column), width))
            values[np.arange(width) < sizes[:, None]] = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            values *= SCALE
            usable = (np.abs(values) < LARGEST).all(axis=1)  # False for null, NaN and infinite entries too
            yield batch["vec_id"].filter(pa.array(usable)), np.floor(values[usable]).astype(np.int64) + SHIFT


def _summed(rows: DataFrame, width: int, columns: int, value: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum value(entries), an array of `columns` numbers per block of rows, over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(value(x) for _, x in _entries(batches, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = rows.mapInArrow(add, f"part array<{'long' if kind == 'decimal(38,0)' else kind}>")
    sums = np.zeros(columns, object if kind == "decimal(38,0)" else float)
    for r in parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum(F.col("col").cast(kind)).alias("s")).collect():
        sums[r.pos] = int(r.s) if kind == "decimal(38,0)" else r.s
    return sums


def _squares(distance: np.ndarray) -> pa.Array:
    """Exact row sums of squares; null where one does not fit a long."""
    if float(np.abs(distance).max(initial=0)) ** 2 * distance.shape[1] < 2.0**62:
        return pa.array((distance * distance).sum(axis=1))
    sums = (distance.astype(object) ** 2).sum(axis=1)
    return pa.array([x if x < 2**63 else None for x in sums], pa.int64())


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Needs the columns vec_id and embedding; other columns are ignored, and rows
    that repeat an id count as often as they occur. An entry c counts as
    x = floor(64 * c) + 1000000. Null vectors and those with null, non-finite or
    very large entries (from 2**46) are left out. Shorter vectors are filled up
    with zeros.

    `n` is the number of usable vectors, `deviation` the sum of (n * x - sum of x)
    squared over the entries (null if too large for a long), `whitened` the
    vector's place along the component in standard deviations, `explained` the
    component's share of the variance and `identity_error` how far the
    covariance of all `whitened` values is from the identity. There are fewer
    components where the vectors vary in fewer directions, and none for equal
    vectors or an empty table.
    """
    rows = vectors.select("vec_id", "embedding")
    width = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 0, 0)
    key = dict(rows.dtypes)["vec_id"]
    schema = (f"vec_id {key}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    sums = _summed(rows, width, width + 1, lambda x: np.append(x.sum(axis=0), len(x)), "decimal(38,0)")
    count, sums = int(sums[-1]), sums[:-1]
    if not count or not width:
        return rows.sparkSession.createDataFrame([], schema)
    # n * x - sum = n * (x - middle) - rest, where the rest is small: exact without large products.
    middle = np.array([s // count for s in sums], np.int64)
    rest = np.array([s % count for s in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest / count

    def scatter(x: np.ndarray) -> np.ndarray:
        x = centred(x)
        return x.T @ x

    covariance = _summed(rows, width, width * width, scatter, "double").reshape(width, width) / count
    values, basis = jacobi(pivoted_cholesky((covariance + covariance.T) / 2))
    explained = (values / values.sum())[:components]
    scaled = (basis / np.sqrt(values))[:, :components]
    kept = scaled.shape[1]

    def spread(x: np.ndarray) -> np.ndarray:
        x = centred(x) @ scaled
        return np.concatenate((x.T @ x, x.sum(axis=0)[None]))

    found = _summed(rows, width, (kept + 1) * kept, spread, "double").reshape(kept + 1, kept) / count
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(kept)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _entries(batches, width):
            each = np.repeat(np.arange(len(x)), kept)
            far = float(np.abs(x - middle).max(initial=0)) * count >= 2.0**62
            distance = (x - middle).astype(object if far else np.int64) * count - rest
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), count)), _squares(distance).take(pa.array(each)),
                 pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
