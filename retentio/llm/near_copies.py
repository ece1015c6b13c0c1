"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each text is a set of shingles (five consecutive words; all words of a shorter
text) weighted by how often they occur, damped by a logarithm. A shingle sends
out arrivals of a Poisson process with its weight as rate; every arrival falls
into a random register, and a register keeps the shingle that came first.
Arrivals later than the slowest register change nothing, so most shingles stop
after one. Two texts agree in a register with their probability Jaccard
similarity. Bands of registers give candidate pairs, and the exact Jaccard
similarity of the shingle sets decides. As that one does not count repeats, texts
with repeated shingles get a second set of bands, in which every shingle weighs 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.graphs import connected_components, rekey, stored
from retentio.llm.words import mix, slices, words_of

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array, size: int = SHINGLE):
    """Yield (rows, row index, shingle hash, count) of the distinct shingles of each text, for runs of texts."""
    for _, data, rows in slices(column):
        found = words_of(data, rows)
        at, hashes = found.runs(size)
        row = np.searchsorted(found.first, at, side="right") - 1
        counts = np.diff(found.first)
        for n in range(1, size):  # texts of fewer words are one shingle
            short = np.flatnonzero(counts == n)
            if len(short):
                starts, all_hashes = found.runs(n)
                hashes = np.concatenate((hashes, all_hashes[np.searchsorted(starts, found.first[short])]))
                row = np.concatenate((row, short))
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        firsts = np.flatnonzero(new)
        yield len(rows) - 1, row[firsts], hashes[firsts], np.diff(np.append(firsts, len(row)))


def signatures(count: int, row: np.ndarray, element: np.ndarray, weight: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash signatures of `count` weighted sets: a matrix of element hashes, 0 for empty sets."""
    best = np.full(count * registers, np.inf)
    held = np.zeros(count * registers, np.uint64)
    time, state = np.zeros(len(row)), element.copy()
    while len(row):
        state = mix(state + _GOLDEN)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weight
        slot = row * registers + (mix(state ^ _GOLDEN) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, slot, time)
        won = best[slot] == time
        held[slot[won]] = element[won]
        slowest = best.reshape(count, registers).max(axis=1)
        go = time < slowest[row]
        row, element, weight, time, state = row[go], element[go], weight[go], time[go], state[go]
    return held.reshape(count, registers)


def band_keys(column: pa.Array, bands: int, rows: int) -> pa.Array:
    """Per text: the hash of its shingle set (null without words), the set's size and one hash per band.

    Texts with repeated shingles have the bands of both weightings. Without
    repeats these are the same, so all texts meet in the bands of weight 1.
    """
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def hashed(signature: np.ndarray) -> np.ndarray:
        key = np.broadcast_to(salt, (len(signature), bands)).copy()
        for k in range(rows):
            key = mix(key ^ signature[:, k::rows])
        return key

    sets, keys, sizes, lengths = [], [], [], []
    for count, row, element, times in shingles(column):
        repeats = np.zeros(count, bool)
        repeats[row[times > 1]] = True
        some = repeats[row]
        place = np.cumsum(repeats) - 1
        both = np.concatenate((
            hashed(signatures(count, row, element, 1 + np.log(times), bands * rows)),
            hashed(signatures(int(repeats.sum()), place[row[some]], element[some], np.ones(int(some.sum())), bands * rows))))
        keys.append(both[np.argsort(np.concatenate((np.arange(count), np.flatnonzero(repeats))), kind="stable")])
        lengths.append(bands * (1 + repeats))
        total = np.zeros(count, np.uint64)
        np.add.at(total, row, mix(element))
        sets.append(mix(total))
        sizes.append(np.bincount(row, minlength=count))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    offsets = pa.array(np.concatenate([[0], *lengths]).cumsum().astype(np.int32))
    flat = pa.array(join([k.reshape(-1) for k in keys], np.uint64).view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(join(sets, np.uint64).view(np.int64), mask=join(sizes, int) == 0),
         pa.array(join(sizes, int).astype(np.int32)), pa.ListArray.from_arrays(offsets, flat)],
        names=["set_key", "words", "bands"])


def shingle_sets(column: pa.Array) -> pa.Array:
    """The distinct shingle hashes of every text."""
    sizes, values = [], []
    for count, row, element, _ in shingles(column):
        sizes.append(np.bincount(row, minlength=count))
        values.append(element)
    offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(
        np.concatenate(values).view(np.int64) if values else [], pa.int64()))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the Jaccard similarity."""
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def _with_component(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """Members of buckets with their component so far, without buckets that hold one component only."""
    if links is not None:
        found = connected_components(links).select(rekey("node").alias("_node"), "component")
        members = members.drop("component").join(found, F.col("node") == F.col("_node"), "left").select(
            "key", "node", "words", "central", F.coalesce("component", "node").alias("component"))
        members = stored(members, "members")
    mixed = members.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                                       F.max(F.struct("central", "node", "words", "component")).alias("pivot"))
    mixed = mixed.where("_low <> _high").select(rekey("key").alias("_key"), "pivot")
    return stored(members.join(mixed, F.col("key") == F.col("_key")).drop("_key"), "members")


def near_copy_links(nodes: DataFrame, sets_of, similarity: float = SIMILARITY, pivots: int = 1) -> DataFrame:
    """Links (a, b) that join all near-duplicate nodes found by the bands.

    `nodes` has node, words (size of the shingle set) and bands; `sets_of` gives
    the shingle sets (set_key, shingles) of a table of nodes.
    In each bucket all members are first compared with one pivot, the node that
    collides most with others; the pivot then leaves the bucket. Buckets whose
    members are all in one component need no more work. After `pivots` such
    rounds, every pair of members of different components is compared. So one
    comparison per copy joins a large group, and no pair that could join two
    components is left out.
    """
    near = lambda x, y: F.least(x, y) >= similarity * F.greatest(x, y)
    members = nodes.select("node", "words", F.explode(F.array_distinct("bands")).alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(rekey("key").alias("_key"), "n")
    members = stored(members.join(shared, F.col("key") == F.col("_key")).drop("_key"), "members")
    central = members.groupBy("node").agg(F.sum("n").alias("central")).select(rekey("node").alias("_node"), "central")
    members = members.join(central, F.col("node") == F.col("_node")).select(
        "key", "node", "words", "central", F.col("node").alias("component"))
    links = None
    sets = None
    for step in range(pivots + 1):
        members = _with_component(members, links)
        if not step:
            sets = stored(sets_of(members.select("node").distinct()), "sets")
        if step < pivots:
            pairs = members.where((F.col("component") != F.col("pivot.component")) & near(F.col("words"), F.col("pivot.words"))) \
                .select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
            members = members.where("node <> pivot.node").drop("pivot")
            pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            found = verified(pairs, sets, similarity)
        else:
            # The sets are compared in the join itself, so that only links leave it.
            full = members.join(sets, F.col("node") == F.col("set_key")).select("key", "node", "words", "component", "shingles")
            other = full.select(*[F.col(c).alias(f"{c}_b") for c in full.columns])
            common = F.size(F.array_intersect("shingles", "shingles_b"))
            found = full.join(other, (F.col("key") == F.col("key_b")) & (F.col("component") < F.col("component_b"))
                              & near(F.col("words"), F.col("words_b"))
                              & (common * (1 + similarity) >= similarity * (F.col("words") + F.col("words_b")) - 1e-6)
                              ).select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()
        new = stored(found, "links")
        links = new if links is None else links.unionByName(new)
    return links


def near_copy_groups(documents: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS,
                     rows: int = ROWS) -> DataFrame:
    """One row per document: doc_id, text_key (hash of the text), class_id, first (it stands for its class), same.

    Documents are in one class if links of Jaccard similarity `similarity` or
    more join them; class_id is the smallest doc_id of the class. The first
    document of a class is that with the smallest id; `same` counts the rows
    with its very id and text, of which one is enough. Texts without words, null
    texts included, are alone in their class.
    """
    def keys(text: pa.Array) -> pa.Array:
        return band_keys(text, bands, rows)

    signed = stored(documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.arrow_udf(
        keys, "set_key long, words int, bands array<long>")("text").alias("_s")).select("doc_id", "text_key", "_s.*"), "signed")
    known = signed.where("set_key is not null")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    nodes = known.groupBy(F.col("set_key").alias("node")).agg(F.min(place).alias("at"), F.first("words").alias("words"))
    bands_of = known.select("set_key", "doc_id", "text_key", "bands")
    nodes = stored(nodes.join(bands_of, (F.col("node") == F.col("set_key")) & (F.col("at.text_key") == F.col("text_key"))
                              & F.col("at.doc_id").eqNullSafe(F.col("doc_id"))).select("node", "words", "at", "bands")
                   .dropDuplicates(["node"]), "nodes")

    def sets_of(wanted: DataFrame) -> DataFrame:
        chosen = wanted.join(nodes.select("node", "at"), "node").select("node", "at")
        texts = documents.select("doc_id", "text").withColumn("text_key", F.xxhash64("text")).join(
            chosen, (F.col("text_key") == F.col("at.text_key")) & F.col("doc_id").eqNullSafe(F.col("at.doc_id")))
        return texts.select(F.col("node").alias("set_key"), F.arrow_udf(shingle_sets, "array<long>")("text").alias("shingles")) \
            .dropDuplicates(["set_key"])

    found = connected_components(near_copy_links(nodes.select("node", "words", "bands"), sets_of, similarity)).select(
        rekey("node").alias("_node"), "component")
    class_key = F.coalesce("component", "set_key")
    labelled = signed.drop("bands", "words").join(found, F.col("set_key") == F.col("_node"), "left").select(
        "doc_id", "text_key", class_key.alias("class_key"))
    labelled = stored(labelled, "labelled")
    heads = labelled.where("class_key is not null").groupBy("class_key", "doc_id", "text_key").agg(
        F.count("*").alias("same")).groupBy("class_key").agg(F.min(F.struct(
            F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", "same")).alias("head")).select(
        rekey("class_key").alias("_class"), "head")
    alone = F.col("class_key").isNull()
    return labelled.join(heads, F.col("class_key") == F.col("_class"), "left").select(
        "doc_id", "text_key", F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key")))).alias("first"),
        F.when(alone, F.lit(1)).otherwise(F.col("head.same")).cast("long").alias("same"))


def one_of_each(documents: DataFrame, **settings) -> DataFrame:
    """The first document of every near-duplicate class, columns unchanged; texts without words all stay."""
    groups = near_copy_groups(documents, **settings).where("first").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("same").alias("_same")).distinct()
    kept = documents.join(groups, (F.xxhash64("text") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    # Repeated rows are alike in every column that matters here, so one of them stays.
    return kept.where("_same = 1").unionByName(kept.where("_same > 1").dropDuplicates(["_key", "_id"])).select(*documents.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether the document stands for its class."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_copy_groups(documents).select("doc_id", "class_id", F.col("first").alias("kept"))
