"""Decision trees for many models at once: boosted chains and forests over shared rows.

A model search fits hundreds of small models on the same few training sets.
Binned rows are small, so a training set of up to `TASK_ROWS` rows is copied to
several tasks, each of which grows some of its models to the end: one job for
the whole search. Larger training sets stay spread over all tasks, and every job
advances all their models by one tree level: tasks sum gradient histograms of
the rows they hold, the sums are reduced per (model, node), and only the best
split of each node reaches the driver. Models share nothing but the binned
rows, so a model comes out the same alone or among others.

Rows are kept as blocks of bin codes with the boosting margins of each model.
This state changes with every tree, which is why it is an RDD of arrays and not
a DataFrame. It is checkpointed whenever the margins are brought up to date.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.session import checkpoint_location

BINS = 32
TREES_BETWEEN_UPDATES = 10
BLOCK_ROWS = 1024
CHAINS_AT_ONCE = 400  # bounds the histograms in a task; the others wait
TASK_ROWS = 262_144   # about 100 MB of bin codes
TASKS_OF_A_FOLD = 24
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


@dataclass(frozen=True)
class Chain:
    """Settings of trees grown one after the other on one training set; a tree of a forest is a chain of one."""

    fold: int
    trees: int = 1
    depth: int = 3
    boosted: bool = True
    rate: float = 1.0
    ridge: float = 0.0              # added to the weight (hessian) of a node
    min_weight: float = 0.0         # weight (hessian) that each child needs
    min_rows: int = 1               # rows that each child needs
    min_split: int = 2              # rows that a node needs to be split
    max_leaves: int | None = None
    class_weights: tuple[float, float] = (1.0, 1.0)
    some_features: bool = False     # each split tries the square root of the features
    bag: str | None = None          # "bootstrap", or "balanced": all churners and as many others
    seed: int = 42


@dataclass
class Trees:
    """Trees of one chain as arrays (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray             # -1 in leaves
    code: np.ndarray                # rows with a bin code up to this go left
    cut: np.ndarray                 # the same as a feature value
    value: np.ndarray
    gain: np.ndarray

    @staticmethod
    def empty(count: int, depth: int) -> "Trees":
        shape = (count, 2 ** (depth + 1) - 1)
        return Trees(np.full(shape, -1, np.int16), np.zeros(shape, np.int32), np.zeros(shape), np.zeros(shape),
                     np.zeros(shape))

    def part(self, start: int, end: int) -> "Trees":
        return Trees(*(a[start:end] for a in (self.feature, self.code, self.cut, self.value, self.gain)))

    def nodes(self, rows: np.ndarray, binned: bool = False) -> np.ndarray:
        """Where each row (second axis) ends in each tree (first axis)."""
        tree, row = np.arange(len(self.feature))[:, None], np.arange(len(rows))[None, :]
        limits = self.code if binned else self.cut
        at = np.zeros((len(self.feature), len(rows)), np.int64)
        while True:
            feature = self.feature[tree, at]
            inner = feature >= 0
            if not inner.any():
                return at
            right = ~(rows[row, feature] <= limits[tree, at])
            at = np.where(inner, 2 * at + 1 + right, at)

    def values(self, rows: np.ndarray, binned: bool = False) -> np.ndarray:
        return np.take_along_axis(self.value, self.nodes(rows, binned), axis=1)


@dataclass
class Block:
    """Some rows of one fold, with one row of margins per boosted chain of the fold."""

    fold: int
    codes: np.ndarray
    label: np.ndarray
    key: np.ndarray
    margins: dict[int, np.ndarray] = field(default_factory=dict)


def _scramble(key: np.ndarray, seed: int) -> np.ndarray:
    x = key.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def bin_edges(rows: DataFrame, bins: int = BINS) -> dict[int, list[np.ndarray]]:
    """Per fold the upper edge of every bin of every feature, at the feature's quantiles."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.select("fold", F.posexplode(vector_to_array("features")).alias("feature", "x")).groupBy(
        "fold", "feature").agg(F.percentile_approx("x", shares, 10_000).alias("edges")).collect()
    edges: dict[int, dict[int, np.ndarray]] = {}
    for r in found:
        edges.setdefault(r.fold, {})[r.feature] = np.unique(np.array(r.edges or [], float))
    return {fold: [of[i] for i in range(len(of))] for fold, of in edges.items()}


def _starts(edges: list[np.ndarray]) -> np.ndarray:
    """First bin code of each feature, and the number of codes."""
    return np.concatenate(([0], np.cumsum([len(e) + 1 for e in edges])))


def _blocks(rows: DataFrame, edges: dict[int, list[np.ndarray]]):
    starts = {fold: _starts(of) for fold, of in edges.items()}

    def encode(frames):
        for frame in frames:
            for fold, part in frame.groupby("fold"):
                for at in range(0, len(part), BLOCK_ROWS):
                    some = part.iloc[at:at + BLOCK_ROWS]
                    x = np.stack(some["x"].to_numpy())
                    codes = np.stack([np.searchsorted(e, x[:, i]) + starts[fold][i]
                                      for i, e in enumerate(edges[fold])], axis=1)
                    yield pd.DataFrame({"fold": [fold], "codes": [codes.astype(np.int32).tobytes()],
                                        "label": [some["label"].to_numpy(float).tobytes()],
                                        "key": [some["key"].to_numpy(np.int64).tobytes()]})

    def decode(r):
        label = np.frombuffer(r.label)
        return Block(r.fold, np.frombuffer(r.codes, np.int32).reshape(len(label), -1), label, np.frombuffer(r.key, np.int64))

    user = F.xxhash64("userId") if "userId" in rows.columns else F.lit(0).cast("long")
    return rows.select(F.col("fold").cast("int"), "label", vector_to_array("features").alias("x"), user.alias("key")).hint("rebalance").mapInPandas(
        encode, "fold int, codes binary, label binary, key binary").rdd.map(decode)


def _bag_limits(blocks, chains: list[Chain]) -> dict[int, int]:
    """For each balanced bag the hash up to which non-churners are drawn, so that they are as many as the churners.

    The hash is found digit by digit from counts of 4,096 values each.
    """
    drawn = [i for i, c in enumerate(chains) if c.bag == "balanced"]
    if not drawn:
        return {}
    churners = dict(blocks.map(lambda b: (b.fold, int((b.label == 1).sum()))).reduceByKey(lambda a, b: a + b).collect())
    prefix, left = {i: 0 for i in drawn}, {i: churners.get(chains[i].fold, 0) for i in drawn}
    for shift in (52, 40, 28, 16, 4):
        def count(block, prefix=dict(prefix), shift=shift):
            keys = block.key[block.label != 1]
            for i in drawn:
                if chains[i].fold == block.fold:
                    h = _scramble(keys, chains[i].seed) >> np.uint64(shift)
                    h = h[(h >> np.uint64(12)) == np.uint64(prefix[i])]
                    yield i, np.bincount((h & np.uint64(4095)).astype(np.int64), minlength=4096)

        for i, counts in blocks.flatMap(count).reduceByKey(np.add).collect():
            before = np.cumsum(counts)
            digit = min(int(np.searchsorted(before, left[i])), 4095)
            left[i] -= int(before[digit - 1]) if digit else 0
            prefix[i] = prefix[i] * 4096 + digit
    return {i: (p << 4) + 15 for i, p in prefix.items()}


def _gradients(block: Block, chain: Chain, margin, limit: int | None) -> tuple[np.ndarray, np.ndarray]:
    weight = np.where(block.label == 1, chain.class_weights[1], chain.class_weights[0])
    if chain.bag == "bootstrap":
        share = (_scramble(block.key, chain.seed) >> np.uint64(11)).astype(float) * 2.0**-53
        weight = weight * np.searchsorted(_POISSON, share)
    elif chain.bag == "balanced":
        weight = weight * ((block.label == 1) | (_scramble(block.key, chain.seed) <= np.uint64(limit)))
    if not chain.boosted:
        return weight * block.label, weight
    p = 1.0 / (1.0 + np.exp(-margin))
    return weight * (block.label - p), weight * np.maximum(p * (1 - p), 1e-16)


def best_split(sums: np.ndarray, starts: np.ndarray, chain: Chain, salt: int):
    """(total, split) of a node from its sums of gradient, weight and rows per bin code.

    The split is (gain, feature, code, left sums, right sums), or None.
    """
    running = np.concatenate((np.zeros((3, 1)), np.cumsum(sums, axis=1)), axis=1)
    total = running[:, starts[1]]
    widths = np.diff(starts)
    left = running[:, 1:] - np.repeat(running[:, starts[:-1]], widths, axis=1)
    right = total[:, None] - left
    score = lambda s: s[0] ** 2 / np.maximum(s[1] + chain.ridge, 1e-12)
    gain = score(left) + score(right) - score(total)
    allowed = ((np.minimum(left[2], right[2]) >= max(chain.min_rows, 1))
               & (np.minimum(left[1], right[1]) >= chain.min_weight) & (gain > 1e-9))
    if chain.some_features:
        # Features that cannot split the node do not count among those tried.
        able = np.flatnonzero(np.logical_or.reduceat(allowed, starts[:-1]))
        tried = np.random.default_rng([chain.seed, salt]).permutation(able)[:max(1, math.isqrt(len(widths)))]
        allowed &= np.repeat(np.isin(np.arange(len(widths)), tried), widths)
    if total[2] < chain.min_split or not allowed.any():
        return total, None
    at = int(np.argmax(np.where(allowed, np.round(gain, 9), -1.0)))
    return total, (float(gain[at]), int(np.searchsorted(starts, at, side="right")) - 1, at, left[:, at], right[:, at])


def _split_nodes(chain: Chain, trees: Trees, t: int, leaves: int, found: list, starts: np.ndarray,
                 edges: list[np.ndarray]) -> tuple[list[int], int]:
    """Write the splits `found` on one level (node, total, split) into tree t; returns the nodes to split next and the leaves."""
    value = lambda s: (chain.rate if chain.boosted else 1.0) * s[0] / max(s[1] + chain.ridge, 1e-12)
    following = []
    for node, total, split in sorted(found, key=lambda n: (-n[2][0] if n[2] else 0.0, n[0])):
        if node == 0:
            trees.value[t, 0], leaves = value(total), 1
        if split is None or (chain.max_leaves and leaves >= chain.max_leaves):
            continue
        gain, feature, code, left, right = split
        trees.feature[t, node], trees.code[t, node] = feature, code
        trees.cut[t, node], trees.gain[t, node] = edges[feature][code - starts[feature]], gain
        trees.value[t, 2 * node + 1], trees.value[t, 2 * node + 2] = value(left), value(right)
        leaves += 1
        if 2 * node + 2 < 2**chain.depth - 1:
            following += [child for child, s in ((2 * node + 1, left), (2 * node + 2, right))
                          if s[2] >= max(chain.min_split, 2 * chain.min_rows) and s[1] >= 2 * chain.min_weight]
    return sorted(following), leaves


def grow_chain(blocks: list[Block], chain: Chain, limit: int | None, starts: np.ndarray, edges: list[np.ndarray]) -> Trees:
    """All trees of a chain on the rows at hand.

    Of two sibling nodes only the smaller one is summed; the other is what it
    leaves of their parent.
    """
    trees, size, width = Trees.empty(chain.trees, chain.depth), int(starts[-1]), len(edges)
    margins = [np.zeros(len(b.label)) for b in blocks]
    # A child of weight 1 has a row, so where that much is asked for, rows need no count of their own.
    counted = chain.min_rows > 1 or chain.min_split > 2 or chain.min_weight < 1

    def histograms(nodes: list[int]) -> np.ndarray:
        slots = np.full(trees.feature.shape[1], -1)
        slots[nodes] = np.arange(len(nodes))
        sums = np.zeros((3, len(nodes) * size))
        for block, place, (g, h) in zip(blocks, places, weights):
            slot = slots[place]
            used = np.flatnonzero((slot >= 0) & (h > 0))
            at = (block.codes[used] + slot[used, None] * size).ravel()
            for i, w in enumerate((g, h, None) if counted else (g, h)):
                sums[i] += np.bincount(at, None if w is None else np.repeat(w[used], width), len(nodes) * size)
        if not counted:
            sums[2] = sums[1]
        return sums.reshape(3, len(nodes), size)

    for t in range(chain.trees):
        weights = [_gradients(b, chain, m, limit) for b, m in zip(blocks, margins)]
        places = [np.zeros(len(b.label), np.int64) for b in blocks]
        nodes, leaves, sums = [0], 1, {0: histograms([0])[:, 0]}
        while nodes:
            found = [(node, *best_split(sums[node], starts, chain, t * 65536 + node)) for node in nodes]
            nodes, leaves = _split_nodes(chain, trees, t, leaves, found, starts, edges)
            for block, place in zip(blocks, places):
                feature = trees.feature[t, place]
                moved = np.flatnonzero(feature >= 0)
                at = place[moved]
                place[moved] = 2 * at + 1 + (block.codes[moved, feature[moved]] > trees.code[t, at])
            if nodes:
                rows = sum(np.bincount(place, minlength=trees.feature.shape[1]) for place in places)
                parents = sorted({(node - 1) // 2 for node in nodes})
                smaller = [min((2 * p + 1, 2 * p + 2), key=lambda node: rows[node]) for p in parents]
                below = {}
                for p, node, part in zip(parents, smaller, np.moveaxis(histograms(smaller), 1, 0)):
                    below[node], below[4 * p + 3 - node] = part, sums[p] - part
                sums = below
        margins = [m + trees.value[t, place] for m, place in zip(margins, places)]
    return trees


def _grow_in_tasks(blocks, chains: dict[int, Chain], limits: dict[int, int], starts, edges) -> dict[int, Trees]:
    """Chains on small training sets: every task gets one fold's rows and some of its chains."""
    members: list[list[int]] = []
    tasks: dict[int, list[int]] = {}
    for fold in sorted({c.fold for c in chains.values()}):
        longest = sorted((i for i, c in chains.items() if c.fold == fold), key=lambda i: -chains[i].trees * chains[i].depth)
        parts = [longest[k::TASKS_OF_A_FOLD] for k in range(min(TASKS_OF_A_FOLD, len(longest)))]
        tasks[fold] = list(range(len(members), len(members) + len(parts)))
        members += parts

    def finish(task, items):
        held = [block for _, block in items]
        for i in members[task]:
            fold = chains[i].fold
            yield i, grow_chain(held, chains[i], limits.get(i), starts[fold], edges[fold])

    copies = blocks.flatMap(lambda b: [(task, b) for task in tasks.get(b.fold, ())])
    return dict(copies.partitionBy(len(members), int).mapPartitionsWithIndex(finish).collect())


def grow(rows: DataFrame, chains: list[Chain], task_rows: int = TASK_ROWS) -> list[Trees]:
    """Grow the trees of all chains on rows with fold, label and features (and userId, where rows are drawn).

    Folds of up to `task_rows` rows are grown within tasks, larger ones level by level over all tasks.
    """
    if not chains:
        return []
    spark = rows.sparkSession
    checkpoint_location(spark)
    edges = bin_edges(rows)
    starts = {fold: _starts(of) for fold, of in edges.items()}
    blocks = _blocks(rows, edges).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    limits = _bag_limits(blocks, chains)
    grown = [Trees.empty(c.trees, c.depth) for c in chains]
    sizes = dict(blocks.map(lambda b: (b.fold, len(b.label))).reduceByKey(lambda a, b: a + b).collect())
    wanted = [i for i, c in enumerate(chains) if c.fold in edges and c.trees > 0]
    small = {i: chains[i] for i in wanted if sizes[chains[i].fold] <= task_rows}
    if small:
        for i, trees in _grow_in_tasks(blocks, small, limits, starts, edges).items():
            grown[i] = trees
    now, updated = [0] * len(chains), [0] * len(chains)
    waiting = [i for i in wanted if i not in small][::-1]
    open_nodes = {waiting.pop(): [0] for _ in range(min(CHAINS_AT_ONCE, len(waiting)))}
    leaves = [1] * len(chains)

    while open_nodes:
        recent = {i: (nodes, grown[i].part(updated[i], now[i]), grown[i].part(now[i], now[i] + 1))
                  for i, nodes in open_nodes.items()}

        def histograms(block, recent=recent):
            size = int(starts[block.fold][-1])
            for i, (nodes, done, tree) in recent.items():
                chain = chains[i]
                if chain.fold != block.fold:
                    continue
                margin = block.margins.get(i, 0.0) + done.values(block.codes, True).sum(axis=0) if chain.boosted else None
                g, h = _gradients(block, chain, margin, limits.get(i))
                slots = np.full(tree.feature.shape[1], -1)
                slots[nodes] = np.arange(len(nodes))
                slot = slots[tree.nodes(block.codes, True)[0]]
                used = np.flatnonzero((slot >= 0) & (h > 0))
                at = (block.codes[used] + slot[used, None] * size).ravel()
                width = block.codes.shape[1]
                sums = np.stack([np.bincount(at, None if w is None else np.repeat(w[used], width), len(nodes) * size)
                                 for w in (g, h, None)]).reshape(3, len(nodes), size)
                for k, node in enumerate(nodes):
                    yield (i, node), sums[:, k]

        def choose(item, now=tuple(now)):
            (i, node), sums = item
            return i, node, best_split(sums, starts[chains[i].fold], chains[i], now[i] * 65536 + node)

        found: dict[int, list] = {i: [] for i in open_nodes}
        for i, node, (total, split) in blocks.flatMap(histograms).reduceByKey(np.add).map(choose).collect():
            found[i].append((node, total, split))
        for i, nodes in found.items():
            t, fold = now[i], chains[i].fold
            following, leaves[i] = _split_nodes(chains[i], grown[i], t, leaves[i], nodes, starts[fold], edges[fold])
            open_nodes[i] = following
            if not following:
                now[i], open_nodes[i] = t + 1, [0]
                if now[i] == chains[i].trees:
                    del open_nodes[i]
                    if waiting:
                        open_nodes[waiting.pop()] = [0]
        if any(now[i] - updated[i] >= TREES_BETWEEN_UPDATES for i in open_nodes):
            news = {i: grown[i].part(updated[i], now[i]) for i in open_nodes if chains[i].boosted}

            def update(block, news=news):
                margins = {i: block.margins.get(i, 0.0) + trees.values(block.codes, True).sum(axis=0)
                           for i, trees in news.items() if chains[i].fold == block.fold}
                return Block(block.fold, block.codes, block.label, block.key, margins)

            before, blocks = blocks, blocks.map(update).persist(StorageLevel.MEMORY_AND_DISK)
            blocks.checkpoint()
            blocks.count()
            before.unpersist()
            updated = list(now)
    blocks.unpersist()
    return grown
