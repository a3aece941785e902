"""Random forests whose deep trees are grown where their rows are.

Features are cut into at most ``BINS`` bins by their quantiles.  Every tree sees each row as
often as a Poisson draw says that depends on the row's id and the tree, so all steps agree on it.

While a node has many rows, all tasks count theirs in histograms, whose sum gives the split.
That is cheap for few large nodes, but deep trees have more histogram cells than rows.  Nodes with
at most ``most_rows`` rows are therefore finished apart: their rows are brought together, one group
per node, and the rest of the tree is grown there.  No group is larger, however many rows there are.

A fitted forest keeps the upper part of its trees in memory and the lower parts in a stored table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.session import scratch_path

BINS = 64
#: A node sends rows whose bin is at most ``cut`` to node ``left`` and others to the next one; leaves have feature -1.
NODE = np.dtype([("feature", "<i4"), ("cut", "<i4"), ("left", "<i4"), ("value", "<f8")])
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class Limits:
    depth: int
    min_leaf: int
    min_split: int
    tried: int
    seed: int


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _matrix(codes: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, width)


def bin_edges(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Upper edges of all bins but the last, for each feature."""
    shares = F.array(*[F.lit(k / BINS) for k in range(BINS - 1)])
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10000).alias(f"f{i}")
                       for i, c in enumerate(features)]).first()
    return [np.unique(np.array(q or [0.0])) for q in found]


def binned(rows: DataFrame, features: Sequence[str], edges: list[np.ndarray], keep: dict) -> DataFrame:
    """``(*keep, codes)``: one byte per feature, the number of its bin."""
    names, kept = [f"f{i}" for i in range(len(features))], list(keep)
    data = rows.select(*[c.alias(n) for n, c in keep.items()],
                       *[F.col(c).cast("double").alias(n) for n, c in zip(names, features)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.stack([np.searchsorted(e, batch[n].to_numpy(zero_copy_only=False))
                              for n, e in zip(names, edges)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in kept], pa.array([r.tobytes() for r in codes], pa.binary())],
                                             [*kept, "codes"])
    kinds = ", ".join(f"{n} {data.schema[n].dataType.simpleString()}" for n in keep)
    return data.mapInArrow(run, f"{kinds}, codes binary")


def draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often ``tree`` sees each row: Poisson numbers with mean 1."""
    x = keys.view(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWS, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, "right")


def descend(nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    at, rows = np.zeros(len(codes), np.int64), np.arange(len(codes))
    while len(rows):
        rows = rows[nodes["feature"][at[rows]] >= 0]
        node = nodes[at[rows]]
        at[rows] = node["left"] + (codes[rows, node["feature"]] > node["cut"])
    return at


def histograms(codes: np.ndarray, weight: np.ndarray, y: np.ndarray, node: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Rows, weight and weighted sum of ``y`` by node, feature tried and bin."""
    count, size = tried.shape
    out = np.empty((3, count, size, BINS))
    sums, row = (None, weight, weight * y), np.arange(len(codes))
    for j in range(size):
        cell = node * BINS + codes[row, tried[node, j]]
        for k, w in enumerate(sums):
            out[k, :, j] = np.bincount(cell, w, count * BINS).reshape(count, BINS)
    return out


def best_splits(found: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node of ``histograms``: place of the feature to split by or -1, cut, mean, and rows of the left part."""
    count, size = found.shape[1:3]
    left = np.cumsum(found, axis=-1)
    total = left[:, :, :1, -1:]
    left = left[..., :-1]
    right = total - left
    ok = (left[0] >= limits.min_leaf) & (right[0] >= limits.min_leaf) & (total[0] >= limits.min_split)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(ok, left[2] ** 2 / left[1] + right[2] ** 2 / right[1], -np.inf).reshape(count, -1)
    best = score.argmax(axis=1)
    nodes = np.arange(count)
    n, weight, s = total[:, :, 0, 0]
    split = score[nodes, best] > s**2 / weight * (1 + 1e-10)
    place, cut = np.divmod(best, BINS - 1)
    return np.where(split, place, -1), cut, s / weight, left[0, nodes, place, cut].astype(np.int64)


def _tried(rng: np.random.Generator, count: int, width: int, limits: Limits) -> np.ndarray:
    return rng.random((count, width)).argsort(axis=1)[:, :limits.tried]


def grow(codes: np.ndarray, weight: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator,
         limits: Limits, block: int = 512) -> np.ndarray:
    """The nodes of a tree for these rows whose root has the given depth, level by level."""
    levels, first, count = [], 0, 1
    node = np.zeros(len(codes), np.int64)
    while count:
        order = np.argsort(node, kind="stable")
        codes, weight, y, node = codes[order], weight[order], y[order], node[order]
        starts = np.searchsorted(node, np.arange(count))
        level = np.zeros(count, NODE)
        level["feature"] = -1
        level["value"] = np.add.reduceat(weight * y, starts) / np.add.reduceat(weight, starts)
        mixed = ((np.diff(np.append(starts, len(y))) >= limits.min_split) & (depth < limits.depth)
                 & (np.minimum.reduceat(y, starts) < np.maximum.reduceat(y, starts)))
        on, mixed = mixed[node], np.flatnonzero(mixed)
        codes, weight, y, node = codes[on], weight[on], y[on], np.searchsorted(mixed, node[on])
        for low in range(0, len(mixed), block):
            nodes = mixed[low:low + block]
            rows = slice(*np.searchsorted(node, [low, low + block]))
            tried = _tried(rng, len(nodes), codes.shape[1], limits)
            place, level["cut"][nodes], _, _ = best_splits(
                histograms(codes[rows], weight[rows], y[rows], node[rows] - low, tried), limits)
            level["feature"][nodes] = np.where(place >= 0, tried[np.arange(len(nodes)), place], -1)
        inner = level["feature"] >= 0
        level["left"] = first + count + 2 * (np.cumsum(inner) - 1)
        levels.append(level)
        on = inner[mixed][node]
        codes, weight, y, at = codes[on], weight[on], y[on], level[mixed[node[on]]]
        node = at["left"] - first - count + (codes[np.arange(len(codes)), at["feature"]] > at["cut"])
        first, count, depth = first + count, 2 * int(inner.sum()), depth + 1
    return np.concatenate(levels)


def _split_large(data: DataFrame, trees: int, width: int, limits: Limits, most_rows: int,
                 most_nodes: int = 4096) -> tuple[list[np.ndarray], dict]:
    """Upper parts of all trees, and the depth of their leaves that are to be grown further."""
    tops = [[(-1, 0, 0, 0.0)] for _ in range(trees)]
    rows = data.count()
    small = {(t, 0): 0 for t in range(trees)} if rows <= most_rows else {}
    large = {} if small else {(t, 0): 0 for t in range(trees)}
    while large:
        now = dict(list(large.items())[:most_nodes])
        tried = {key: _tried(np.random.default_rng([limits.seed, *key]), 1, width, limits)[0] for key in now}
        arrays = [np.array(t, NODE) for t in tops]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict = {}
            wanted: dict = {}
            for tree, leaf in now:
                wanted.setdefault(tree, []).append(leaf)
            for batch in batches:
                codes, keys, y = _matrix(batch["codes"], width), batch["key"].to_numpy(), batch["y"].to_numpy()
                for tree, leaves in wanted.items():
                    weight, at = draws(keys, tree, limits.seed), descend(arrays[tree], codes)
                    number = np.full(len(arrays[tree]), -1)
                    number[leaves] = np.arange(len(leaves))
                    on = (weight > 0) & (number[at] >= 0)
                    found = histograms(codes[on], weight[on], y[on], number[at[on]], np.array([tried[tree, x] for x in leaves]))
                    total[tree] = total.get(tree, 0) + found
            for tree, found in total.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(wanted[tree]), pa.int32()), pa.array(wanted[tree], pa.int32()),
                     pa.array([found[:, i].tobytes() for i in range(len(wanted[tree]))], pa.binary())], ["tree", "leaf", "found"])

        def choose(group: pa.Table) -> pa.Table:
            found = sum(np.frombuffer(f, float) for f in group["found"].to_pylist()).reshape(3, 1, -1, BINS)
            place, cut, mean, left = (v[0].item() for v in best_splits(found, limits))
            return pa.table({"tree": group["tree"][:1], "leaf": group["leaf"][:1], "place": [place], "cut": [cut],
                             "mean": [mean], "left_rows": [left], "rows": [int(found[0, 0, 0].sum())]})

        splits = (data.mapInArrow(count, "tree int, leaf int, found binary").groupBy("tree", "leaf")
                  .applyInArrow(choose, "tree int, leaf int, place bigint, cut bigint, mean double, left_rows bigint, rows bigint"))
        for s in sorted(splits.collect()):
            top, depth = tops[s.tree], large.pop((s.tree, s.leaf))
            if s.place < 0 or depth >= limits.depth:
                top[s.leaf] = (-1, 0, 0, s.mean)
                continue
            top[s.leaf] = (int(tried[s.tree, s.leaf][s.place]), s.cut, len(top), s.mean)
            for part in (s.left_rows, s.rows - s.left_rows):
                (large if part > most_rows else small)[s.tree, len(top)] = depth + 1
                top.append((-1, 0, 0, 0.0))
    return [np.array(t, NODE) for t in tops], small


@dataclass
class Forest:
    """A fitted forest; ``parts (tree, leaf, nodes)`` go on where a leaf of ``tops`` has more below it."""
    features: list[str]
    edges: list[np.ndarray]
    tops: list[np.ndarray]
    parts: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, the mean of what the trees say."""
        tops, width, trees = self.tops, len(self.features), len(self.tops)
        rows = _stored(rows.withColumn("__row", F.monotonically_increasing_id()), "forest-rows")
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, number = _matrix(batch["codes"], width), batch["row"].to_numpy()
                for tree in range(trees):
                    at = descend(tops[tree], codes)
                    leaves = np.unique(at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree] * len(leaves), pa.int32()), pa.array(leaves, pa.int32()),
                         pa.array([number[at == x].tobytes() for x in leaves], pa.binary()),
                         pa.array([codes[at == x].tobytes() for x in leaves], pa.binary())], ["tree", "leaf", "rows", "codes"])

        def say(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, codes, nodes in zip(batch["rows"], batch["codes"], batch["nodes"]):
                    nodes = np.frombuffer(nodes.as_py(), NODE)
                    at = descend(nodes, np.frombuffer(codes.as_py(), np.uint8).reshape(-1, width))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.frombuffer(number.as_py(), np.int64)), pa.array(nodes["value"][at])], ["__row", "value"])

        dealt = binned(rows, self.features, self.edges, {"row": F.col("__row")}).mapInArrow(
            deal, "tree int, leaf int, rows binary, codes binary").repartition(partitions, "tree", "leaf")
        said = (dealt.join(self.parts, ["tree", "leaf"]).select("rows", "codes", "nodes")
                .mapInArrow(say, "__row bigint, value double").groupBy("__row").agg(F.avg("value").alias("prediction")))
        return rows.join(said, "__row").drop("__row")


def fit_forest(train: DataFrame, features: Sequence[str], label: str, id: str, num_trees: int, max_depth: int,
               min_leaf: int, min_split: int, seed: int, most_rows: int = 1 << 17) -> Forest:
    """Fit ``num_trees`` regression trees, trying the square root of the number of features at each split."""
    features, width = list(features), len(features)
    limits = Limits(max_depth, min_leaf, min_split, max(1, math.isqrt(width)), seed)
    edges = bin_edges(train, features)
    data = _stored(binned(train, features, edges, {"key": F.xxhash64(id), "y": F.col(label).cast("double")}), "forest-train")
    tops, small = _split_large(data, num_trees, width, limits, most_rows)
    partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, keys, y = _matrix(batch["codes"], width), batch["key"].to_numpy(), batch["y"].to_numpy()
            for tree, top in enumerate(tops):
                weight, at = draws(keys, tree, seed), descend(top, codes)
                parts = [(x, np.flatnonzero((at == x) & (weight > 0))) for x in np.unique(at).tolist() if (tree, x) in small]
                parts = [(x, rows) for x, rows in parts if len(rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(parts), pa.int32()), pa.array([x for x, _ in parts], pa.int32()),
                     *[pa.array([a[rows].tobytes() for _, rows in parts], pa.binary())
                       for a in (codes, weight.astype(np.uint8), y)]], ["tree", "leaf", "codes", "weight", "y"])

    def finish(group: pa.Table) -> pa.Table:
        tree, leaf = group["tree"][0].as_py(), group["leaf"][0].as_py()
        weight, y = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("weight", np.uint8), ("y", float)))
        nodes = grow(_matrix(group["codes"], width), weight.astype(float), y, small[tree, leaf],
                     np.random.default_rng([seed, tree, leaf]), limits)
        return pa.table({"tree": group["tree"][:1], "leaf": group["leaf"][:1], "nodes": pa.array([nodes.tobytes()], pa.binary())})

    grown = (data.mapInArrow(deal, "tree int, leaf int, codes binary, weight binary, y binary")
             .repartition(partitions, "tree", "leaf").groupBy("tree", "leaf")
             .applyInArrow(finish, "tree int, leaf int, nodes binary"))
    done = []
    for tree, top in enumerate(tops):
        for leaf in np.flatnonzero(top["feature"] < 0).tolist():
            if (tree, leaf) not in small:
                done.append((tree, leaf, bytearray(top[leaf:leaf + 1].tobytes())))
    complete = train.sparkSession.createDataFrame(done, "tree int, leaf int, nodes binary")
    return Forest(features, edges, tops, _stored(grown.unionByName(complete), "forest"))
