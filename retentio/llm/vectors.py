"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

In each of several tables a vector's key is the side of random planes it lies
on. Vectors with equal keys are compared exactly, in double precision. Equal
vectors are one node. Large buckets are cut into blocks and compared block by
block, so no task holds a whole group; each task joins its vectors into
components and reports one link per vector, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.graphs import connected_components, rekey, stored

SIMILARITY = 0.95
TABLES, PLANES = 16, 12
BLOCK = 512
SEED = 5
_FOUND = "node long, other long, links long"


def _planes(size: int, tables: int, planes: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, tables * planes))


def _signed(tables: int, planes: int):
    """Per vector: unit vector in double precision and one key per table; null for vectors that link with nothing."""
    def sign(column: pa.Array) -> pa.Array:
        unit, keys = [], []
        for values in column.to_pylist():
            vector = np.array([np.nan if x is None else x for x in values or []], float)
            largest = np.abs(vector).max() if len(vector) and np.isfinite(vector).all() else 0.0
            if not largest:
                unit.append(None), keys.append(None)
                continue
            vector = vector / largest
            vector = vector / np.sqrt(vector @ vector)
            sides = (vector @ _planes_of(len(vector), tables, planes) > 0).reshape(tables, planes)
            unit.append(vector), keys.append(sides @ (1 << np.arange(planes)))
        return pa.StructArray.from_arrays([pa.array(unit, pa.list_(pa.float64())), pa.array(keys, pa.list_(pa.int32()))],
                                          names=["unit", "keys"])

    return sign


_cache: dict[tuple[int, int, int], np.ndarray] = {}


def _planes_of(*shape: int) -> np.ndarray:
    if shape not in _cache:
        _cache[shape] = _planes(*shape)
    return _cache[shape]


def _least_reached(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Per node the smallest node that links reach; `linked` is a symmetric matrix."""
    least, left = node.copy(), np.ones(len(node), bool)
    for start in np.argsort(node):
        reached = np.array([start]) if left[start] else np.zeros(0, int)
        while len(reached):
            left[reached] = False
            least[reached] = node[start]
            reached = np.flatnonzero(linked[reached].any(axis=0) & left)
    return least


def _compare(similarity: float):
    """Compare one block with itself or two blocks with each other.

    A pair counts in the first table in which it shares a key, and in no other
    task, so each task has to keep whole what its links join. `links` holds the
    number of linked rows per node; `other` the smallest node of its component
    within the task.
    """
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        table, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
        node = rows["node"].to_numpy()
        side = rows["block"].to_numpy()
        copies = rows["copies"].to_numpy()
        unit = np.stack(rows["unit"].to_numpy(zero_copy_only=False))
        keys = np.stack(rows["keys"].to_numpy(zero_copy_only=False))
        a, b = np.flatnonzero(side == low), np.flatnonzero(side == high)
        near = unit[a] @ unit[b].T >= similarity
        if low == high:
            np.fill_diagonal(near, False)
        i, j = np.nonzero(near)
        fresh = ~(keys[a[i], :table] == keys[b[j], :table]).any(axis=1)
        near[i[~fresh], j[~fresh]] = False
        linked = np.zeros((len(node), len(node)), bool)
        linked[np.ix_(a, b)] = near
        linked |= linked.T
        some = np.flatnonzero(linked.any(axis=1))
        linked, node = linked[np.ix_(some, some)], node[some]
        return pa.table({"node": node, "other": _least_reached(linked, node), "links": linked @ copies[some]})

    return compare


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY, tables: int = TABLES, planes: int = PLANES) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Needs the columns vec_id and embedding. n_links counts the other rows at a
    cosine of at least `similarity`; component_id is the smallest vec_id that
    links reach. Null or zero vectors, and those with null or non-finite
    components, link with nothing. Vectors of different length never link.
    """
    signed = stored(vectors.select("vec_id", F.xxhash64("embedding").alias("node"),
                                   F.arrow_udf(_signed(tables, planes), "unit array<double>, keys array<int>")("embedding").alias("_s"))
                    .select("vec_id", "node", "_s.*"), "vectors")
    nodes = stored(signed.where("unit is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("keys").alias("keys")), "nodes")
    placed = nodes.select("*", F.posexplode("keys").alias("table", "key")).withColumn(
        "key", F.col("key") + (F.size("unit").cast("long") * 2**32))
    sizes = placed.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).select(
        F.col("table").alias("_table"), rekey("key").alias("_key"), "blocks")
    placed = placed.join(sizes, (F.col("table") == F.col("_table")) & (F.col("key") == F.col("_key"))).withColumn(
        "block", F.pmod(F.xxhash64("node", "table"), F.col("blocks")))
    paired = placed.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "table", "key", F.least("block", "_with").alias("low"), F.greatest("block", "_with").alias("high"),
        "block", "node", "copies", "unit", "keys")
    found = stored(paired.groupBy("table", "key", "low", "high").applyInArrow(_compare(similarity), _FOUND), "found")
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).select(
        rekey("node").alias("_node"), "component")
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).select(rekey("node").alias("_linked"), "links")
    copies = nodes.select(rekey("node").alias("_copied"), "copies")
    rows = (signed.select("vec_id", "node").join(copies, F.col("node") == F.col("_copied"), "left")
            .join(linked, F.col("node") == F.col("_linked"), "left").join(joined, F.col("node") == F.col("_node"), "left")
            .select("vec_id", F.when(F.col("copies").isNotNull(), F.coalesce("component", "node")).alias("component"),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links")))
    rows = stored(rows, "linked")
    least = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least")).select(
        rekey("component").alias("_component"), "least")
    return rows.join(least, F.col("component") == F.col("_component"), "left").select(
        "vec_id", "n_links", F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("least", "vec_id"), F.lit(True)).alias("kept"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict for every embedding."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
