"""Random forests for a 0/1 label, grown level by level where many rows meet and node by node where few are left.

Features are cut into at most 32 bins once. While a node holds more rows than ``NODE_ROWS``, every task counts its own rows per
node, feature and bin, and the sums per tree give the best splits. Below that, the rows of a node travel to one task, which grows
the rest of that branch, so neither the passes over the data nor the counts grow with the number of nodes.

Row weights and the features tried at a node are hashed from the seed, the tree and the row's key or the node's path, so a
forest does not depend on how its rows are partitioned, and one of less depth or fewer trees is a part of the larger one."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from riskloom import presets as P
from riskloom.session import materialize, ship_library

NODE_ROWS = 1 << 19  # rows of a tree's node that one task takes
BLOCK_ROWS = 1 << 16
NODES_AT_ONCE = 1 << 13
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
NODE = np.dtype([("left", "<i4"), ("feature", "<i2"), ("cut", "u1"), ("zeros", "<f8"), ("ones", "<f8")])
LEAF = -1


@dataclass
class Tree:
    left: np.ndarray  # child index per node, -1 at leaves; parents come before their children
    right: np.ndarray
    feature: np.ndarray  # split feature per node, -1 at leaves
    threshold: np.ndarray  # left when x <= threshold
    cover: np.ndarray  # weighted training count per node
    value: np.ndarray  # class-1 share per node

    def goes_left(self, node: int, x: np.ndarray) -> np.ndarray:
        return x <= self.threshold[node]

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.cover[leaves] * self.value[leaves]).sum() / self.cover[0])

    def reached(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        at, rows = np.zeros(len(x), dtype=np.int32), np.arange(len(x))
        while True:
            rows = rows[self.left[at[rows]] >= 0]
            if not len(rows):
                return at
            node = at[rows]
            at[rows] = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])


@dataclass
class Forest:
    """A fitted forest with its feature list."""

    features: list[str]
    trees: list[Tree] = field(repr=False)

    def importances(self) -> np.ndarray:
        """Share of each feature in the impurity that the splits remove, as the mean over trees."""
        total = np.zeros(len(self.features))
        for t in self.trees:
            inner = np.flatnonzero(t.left >= 0)
            impurity = 2 * t.cover * t.value * (1 - t.value)
            gain = impurity[inner] - impurity[t.left[inner]] - impurity[t.right[inner]]
            own = np.bincount(t.feature[inner], gain, len(total))
            total += own / own.sum() if own.sum() > 0 else 0
        return total / total.sum() if total.sum() > 0 else total

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and the class-1 probability as ``score``."""
        shared, names, kept = df.sparkSession.sparkContext.broadcast(self.trees), self.features, list(keep)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = known_values([batch.column(len(kept) + i) for i in range(len(names))], batch.num_rows)
                scores = np.zeros(len(x))
                for tree in shared.value:
                    scores += tree.value[tree.reached(x)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(scores / len(shared.value))], [*kept, "score"])

        ship_library(df.sparkSession)
        columns = [F.col(f"`{f}`").cast("double").alias(f"_x{i}") for i, f in enumerate(names)]
        schema = StructType(list(df.select(*kept).schema.fields)).add("score", DoubleType())
        return df.select(*kept, *columns).mapInArrow(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, self.features, *[np.ascontiguousarray(getattr(t, c), dtype=d).tobytes() for c, d in SAVED.items()]) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, "tree int, features array<string>, " + ", ".join(f"{c} binary" for c in SAVED)).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forest:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return Forest(list(rows[0]["features"]), [Tree(*[np.frombuffer(r[c], dtype=d) for c, d in SAVED.items()]) for r in rows])


SAVED = {"left": "<i4", "right": "<i4", "feature": "<i2", "threshold": "<f8", "cover": "<f8", "value": "<f8"}


def known_values(columns: Sequence[pa.Array], rows: int) -> np.ndarray:
    x = np.empty((rows, len(columns)))
    for i, column in enumerate(columns):
        x[:, i] = column.to_numpy(zero_copy_only=False)
    if np.isnan(x).any():
        raise ValueError("a feature is null or NaN; fill the gaps first")
    return x


# ------------------------------------------------------------------------------------------ draws

def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tree_seed(seed: int, tree: int) -> np.ndarray:
    return mixed(mixed(np.array([seed], dtype=np.uint64)) + np.uint64(tree))


def drawn_counts(keys: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """How often each row is drawn with replacement: Poisson with mean 1."""
    return np.searchsorted(POISSON, (mixed(keys ^ seed) >> np.uint64(11)) * 2.0**-53).astype(np.uint8)


def tried_count(subset: str, features: int) -> int:
    """How many features a split tries: "all", "sqrt", "log2" or a number."""
    return {"all": features, "sqrt": math.ceil(math.sqrt(features)), "log2": max(1, math.ceil(math.log2(features)))}.get(subset) or min(features, int(subset))


def tried_features(paths: np.ndarray, seed: np.ndarray, tried: int, features: int) -> np.ndarray:
    """(node, place): the features that each node tries."""
    if tried >= features:
        return np.tile(np.arange(features), (len(paths), 1))
    drawn = mixed(mixed(paths ^ seed)[:, None] + np.arange(features, dtype=np.uint64))
    return np.argsort(drawn, axis=1)[:, :tried]


# ----------------------------------------------------------------------------------------- splits

@dataclass
class Rows:
    """Rows of one tree: a bin per feature, label, weight and how often the row was drawn."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    count: np.ndarray

    def take(self, which: np.ndarray) -> Rows:
        return Rows(*[c.take(which, axis=0) for c in (self.bins, self.label, self.weight, self.count)])

    def values(self, feature: np.ndarray) -> np.ndarray:
        """Every row's bin of its own feature."""
        return self.bins.ravel().take(np.arange(0, self.bins.size, self.bins.shape[1]) + feature)

    def sums(self, node: np.ndarray, nodes: int, feature: np.ndarray, width: int, counts: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """(node, bin, class) weights, and (node, bin) draws, for one feature per node."""
        cell = node * width + self.values(feature[node])
        weights = np.bincount(cell * 2 + self.label, self.weight, nodes * width * 2).reshape(nodes, width, 2)
        return weights, np.bincount(cell, self.count, nodes * width).reshape(nodes, width) if counts else None


def best_cuts(weights: np.ndarray, counts: np.ndarray | None, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest fall of the Gini impurity per node, and the last bin that goes left; -inf if no cut leaves rows on both sides."""
    left = weights.cumsum(axis=1)
    whole = left[:, -1:]
    left = left[:, :-1]
    right = whole - left

    def purity(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros, ones = s[..., 0], s[..., 1]  # adding two columns is much faster than summing over an axis of two
        size = zeros + ones
        return (zeros * zeros + ones * ones) / np.maximum(size, 1e-300), size

    (pure_left, size_left), (pure_right, size_right), (pure, size) = purity(left), purity(right), purity(whole)
    gain = pure_left + pure_right - pure
    open_ = (size_left > 1e-9 * size) & (size_right > 1e-9 * size) & (gain > 1e-12 * size)
    if counts is not None:
        below = counts.cumsum(axis=1)
        open_ &= (below[:, :-1] >= least) & (below[:, -1:] - below[:, :-1] >= least)
    gain = np.where(open_, gain, -np.inf)
    cut = gain.argmax(axis=1)
    return gain[np.arange(len(cut)), cut], cut


def node_splits(rows: Rows, node: np.ndarray, tried: np.ndarray, width: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(feature, cut) of every node, feature -1 where nothing is gained."""
    feature, cut = np.full(len(tried), LEAF), np.zeros(len(tried), dtype=int)
    for start in range(0, len(tried), NODES_AT_ONCE):
        some = tried[start:start + NODES_AT_ONCE]
        part, place, best = rows, node, np.full(len(some), -np.inf)
        if len(some) < len(tried):
            here = np.flatnonzero((node >= start) & (node < start + len(some)))
            part, place = rows.take(here), node[here] - start
        for j in range(some.shape[1]):
            gain, at = best_cuts(*part.sums(place, len(some), some[:, j], width, least > 1), least)
            better = np.flatnonzero(gain > best)
            best[better], feature[start + better], cut[start + better] = gain[better], some[better, j], at[better]
    return feature, cut


def branch(rows: Rows, path: int, levels: int, seed: np.ndarray, tried: int, width: int, least: int) -> np.ndarray:
    """The nodes below and with one node, level by level."""
    grown, below = [], 1
    node, paths = np.zeros(len(rows.label), dtype=np.int64), np.array([path], dtype=np.uint64)
    while len(paths):
        level = np.zeros(len(paths), dtype=NODE)
        sums = np.bincount((node + 1) * 2 + rows.label, rows.weight, len(paths) * 2 + 2)[2:].reshape(-1, 2)  # rows at leaves have node -1
        level["zeros"], level["ones"], level["left"], level["feature"] = sums[:, 0], sums[:, 1], LEAF, LEAF
        grown.append(level)
        open_ = np.flatnonzero((sums > 0).all(axis=1)) if levels else np.zeros(0, dtype=int)
        place = np.full(len(paths) + 1, LEAF)
        place[open_] = np.arange(len(open_))
        node, paths = place[node], paths[open_]
        stay = np.flatnonzero(node >= 0)
        if len(stay) < len(node):
            rows, node = rows.take(stay), node[stay]
        feature, cut = node_splits(rows, node, tried_features(paths, seed, tried, rows.bins.shape[1]), width, least)
        split = np.flatnonzero(feature >= 0)
        level["feature"][open_[split]], level["cut"][open_[split]] = feature[split], cut[split]
        level["left"][open_[split]] = below + 2 * np.arange(len(split))
        first = np.full(len(paths), LEAF)
        first[split] = 2 * np.arange(len(split))
        first = first[node]
        node = np.where(first >= 0, first + (rows.values(np.maximum(feature, 0)[node]) > cut[node]), LEAF)
        paths = np.stack([2 * paths[split], 2 * paths[split] + np.uint64(1)], axis=1).ravel()
        below, levels = below + len(paths), levels - 1
    return merged(np.concatenate(grown))


def merged(nodes: np.ndarray) -> np.ndarray:
    """Nodes without pairs of leaves that predict the same class; such a pair's parent becomes the leaf."""
    nodes = nodes.copy()
    one = nodes["ones"] > nodes["zeros"]
    while True:
        inner = np.flatnonzero(nodes["left"] >= 0)
        left = nodes["left"][inner]
        same = inner[(nodes["left"][left] < 0) & (nodes["left"][left + 1] < 0) & (one[left] == one[left + 1])]
        if not len(same):
            break
        nodes["left"][same] = nodes["feature"][same] = LEAF
    used, level = np.zeros(len(nodes), dtype=bool), np.zeros(1, dtype=int)
    while len(level):
        used[level] = True
        left = nodes["left"][level]
        left = left[left >= 0]
        level = np.concatenate([left, left + 1])
    place = np.cumsum(used) - 1
    nodes = nodes[used]
    inner = nodes["left"] >= 0
    nodes["left"][inner] = place[nodes["left"][inner]]
    return nodes


# -------------------------------------------------------------------------------------------- fit

def row_key(df: DataFrame) -> Column:
    return F.xxhash64(P.KEY) if P.KEY in df.columns else F.monotonically_increasing_id()


def bin_cuts(table: DataFrame, features: int, bins: int) -> list[np.ndarray]:
    """Cut points per feature: between all values if there are at most ``bins``, otherwise at quantiles of all rows."""
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.zeros(0)] * features
        for pdf in batches:
            for i in range(features):
                if len(found[i]) <= bins:
                    found[i] = np.union1d(found[i], pdf[f"_x{i}"].dropna().to_numpy())[:bins + 1]
        yield pd.DataFrame({"place": range(features), "found": [v.tolist() for v in found]})

    names = [f"_x{i}" for i in range(features)]
    values = table.select(*names).mapInPandas(distinct, "place int, found array<double>")
    values = {r["place"]: r["v"] for r in values.groupBy("place").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("v")).collect()}
    wide = [i for i in range(features) if len(values.get(i, [])) > bins]
    shares = [k / bins for k in range(1, bins)]
    found = table.agg(*[F.percentile_approx(f"_x{i}", shares, 10000).alias(str(i)) for i in wide]).first() if wide else {}
    between = lambda v: (v[1:] + v[:-1]) / 2
    return [np.unique(found[str(i)]) if i in wide else between(np.array(values.get(i, []), dtype=float)) for i in range(features)]


def packed(table: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Blocks of rows as bytes: key, bins, label and weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0

        def block() -> pa.RecordBatch:
            parts = [np.concatenate(p).tobytes() for p in zip(*waiting)]
            return pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], ["key", "bins", "label", "weight"])

        for batch in batches:
            key, label, weight = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            x = known_values(batch.columns[3:], batch.num_rows)
            bins = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
            waiting.append((key.astype(np.int64), bins, label.astype(np.uint8), weight.astype(np.float32)))
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield block()
                waiting, rows = [], 0
        if rows:
            yield block()

    return materialize(table.mapInArrow(run, "key binary, bins binary, label binary, weight binary"))


@dataclass
class Block:
    """Rows that trees draw from."""

    key: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray

    def drawn(self, seed: np.ndarray, whole: bool) -> Rows:
        """The rows as one tree draws them."""
        count = np.ones(len(self.key), np.uint8) if whole else drawn_counts(self.key, seed)
        rows = Rows(self.bins, self.label, self.weight * count, count)
        return rows.take(np.flatnonzero(rows.weight > 0))


def tree_rows(block, features: int, seed: np.ndarray, whole: bool) -> Rows:
    """A packed block's rows as one tree draws them."""
    return Block(np.frombuffer(block.key, np.uint64), np.frombuffer(block.bins, np.uint8).reshape(-1, features), np.frombuffer(block.label, np.uint8),
                 np.frombuffer(block.weight, np.float32)).drawn(seed, whole)


@dataclass
class Top:
    """The part of a tree whose nodes are too large for one task. ``state`` is a leaf, open, or to be grown by one task."""

    nodes: list[list] = field(default_factory=list)  # left, feature, cut, zeros, ones, path, state

    def reached(self, bins: np.ndarray) -> np.ndarray:
        at = np.zeros(len(bins), dtype=np.int64)
        for i, (left, feature, cut, *_) in enumerate(self.nodes):
            if left >= 0:
                here = np.flatnonzero(at == i)
                at[here] = left + (bins[here, feature] > cut)
        return at

    def having(self, state: str) -> list[int]:
        return [i for i, n in enumerate(self.nodes) if n[6] == state]


def state(zeros: float, ones: float, draws: float, path: int, depth: int, limit: int) -> str:
    if zeros <= 0 or ones <= 0 or path.bit_length() > depth:
        return "leaf"
    return "open" if draws > limit else "local"


def fit_forest(df: DataFrame, features: Sequence[str], label: str, weight_col: str | None = None, num_trees: int = 200, max_depth: int = 15,
               seed: int = P.SEED, subset: str = "sqrt", min_instances: int = 1, max_bins: int = 32, node_rows: int | None = None) -> Forest:
    """A forest of trees on draws with replacement (a single tree takes every row once), split by Gini impurity."""
    spark, names, n, limit = df.sparkSession, list(features), len(features), node_rows or NODE_ROWS
    tried, key = tried_count(subset, n), row_key(df)
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    table = df.select(key.alias("_key"), F.col(label).cast("int").alias("_label"), weight.alias("_weight"),
                      *[F.col(f"`{f}`").cast("double").alias(f"_x{i}") for i, f in enumerate(names)])
    ship_library(spark)
    cuts = bin_cuts(table, n, max_bins)
    width, blocks, whole = max_bins, packed(table, cuts), num_trees == 1
    seeds = [tree_seed(seed, t) for t in range(num_trees)]

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for block in pdf.itertuples():
                label, weight = np.frombuffer(block.label, np.uint8), np.frombuffer(block.weight, np.float32)
                yield pd.DataFrame({"rows": [len(label)], "zeros": [float(weight[label == 0].sum())], "ones": [float(weight[label == 1].sum())]})

    size = blocks.mapInPandas(totals, "rows long, zeros double, ones double").agg(F.sum("rows"), F.sum("zeros"), F.sum("ones")).first()
    if not size[0]:
        raise ValueError("no rows to fit a forest on")
    tops = [Top([[LEAF, LEAF, 0, 0.0, 0.0, 1, "open" if size[0] > limit and max_depth else "local"]]) for _ in seeds]
    while any(t.having("open") for t in tops):
        for tree, node, feature, cut, *sides in top_splits(blocks, tops, seeds, n, tried, width, min_instances, whole):
            top = tops[tree]
            if feature < 0:
                top.nodes[node][6] = "leaf"
                top.nodes[node][3:5] = sides[:2]
                continue
            path = top.nodes[node][5]
            top.nodes[node][:5] = [len(top.nodes), feature, cut, sides[0] + sides[3], sides[1] + sides[4]]
            top.nodes[node][6] = "split"
            for side, (zeros, ones, draws) in enumerate((sides[:3], sides[3:])):
                child = 2 * path + side
                top.nodes.append([LEAF, LEAF, 0, zeros, ones, child, state(zeros, ones, draws, child, max_depth, limit)])
    return Forest(names, grown_trees(blocks, tops, seeds, cuts, n, tried, width, min_instances, max_depth, whole))


def top_splits(blocks: DataFrame, tops: list[Top], seeds: list, features: int, tried: int, width: int, least: int, whole: bool) -> list:
    """(tree, node, feature, cut, and of both sides the weights per class and the draws) of every open node, in one pass over the rows."""
    shared = blocks.sparkSession.sparkContext.broadcast((tops, seeds))

    def opened(tree: int) -> tuple[np.ndarray, np.ndarray]:
        tops, seeds = shared.value
        nodes = np.array(tops[tree].having("open"), dtype=int)
        return nodes, tried_features(np.array([tops[tree].nodes[i][5] for i in nodes], dtype=np.uint64), seeds[tree], tried, features)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tops, seeds = shared.value
        wanted = {t: opened(t) for t in range(len(tops)) if tops[t].having("open")}
        sums = {t: np.zeros((tried, len(nodes), width, 3)) for t, (nodes, _) in wanted.items()}
        for pdf in batches:
            for block in pdf.itertuples():
                for t, (nodes, some) in wanted.items():
                    rows = tree_rows(block, features, seeds[t], whole)
                    place = np.full(len(tops[t].nodes), LEAF)
                    place[nodes] = np.arange(len(nodes))
                    node = place[tops[t].reached(rows.bins)]
                    here = np.flatnonzero(node >= 0)
                    rows, node = rows.take(here), node[here]
                    for j in range(tried):
                        weights, counts = rows.sums(node, len(nodes), some[:, j], width, True)
                        sums[t][j, :, :, :2] += weights
                        sums[t][j, :, :, 2] += counts
        for t, s in sums.items():
            yield pd.DataFrame({"tree": [t], "sums": [s.tobytes()]})

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        nodes, some = opened(tree)
        sums = sum(np.frombuffer(s).reshape(tried, len(nodes), width, 3) for s in pdf["sums"])
        found = [best_cuts(s[:, :, :2], s[:, :, 2], least) for s in sums]
        out = []
        for i, node in enumerate(nodes):
            j = int(np.argmax([gain[i] for gain, _ in found]))
            gain, cut = found[j][0][i], int(found[j][1][i])
            sides = [*sums[j, i, :cut + 1].sum(axis=0), *sums[j, i, cut + 1:].sum(axis=0)]
            if gain == -np.inf:
                sides = [*sums[j, i].sum(axis=0), 0.0, 0.0, 0.0]
            out.append((tree, int(node), int(some[i, j]) if gain > -np.inf else LEAF, cut, *map(float, sides)))
        return pd.DataFrame(out, columns=["tree", "node", "feature", "cut", "l0", "l1", "ln", "r0", "r1", "rn"])

    counted = blocks.mapInPandas(count, "tree int, sums binary").groupBy("tree")
    found = counted.applyInPandas(choose, "tree int, node int, feature int, cut int, l0 double, l1 double, ln double, r0 double, r1 double, rn double")
    return sorted(map(tuple, found.collect()))


def grown_trees(blocks: DataFrame, tops: list[Top], seeds: list, cuts: list[np.ndarray], features: int, tried: int, width: int, least: int,
                depth: int, whole: bool) -> list[Tree]:
    """The rows of every node that one task can take meet there, and the task grows the branch."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast((tops, seeds))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tops, seeds = shared.value
        for pdf in batches:
            for block in pdf.itertuples():
                for t, top in enumerate(tops):
                    rows = tree_rows(block, features, seeds[t], whole)
                    at = top.reached(rows.bins)
                    for node in top.having("local"):
                        own = rows.take(np.flatnonzero(at == node))
                        yield pd.DataFrame({"tree": [t], "node": [node], "bins": [own.bins.tobytes()], "label": [own.label.tobytes()],
                                            "weight": [own.weight.tobytes()], "count": [own.count.tobytes()]})

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tops, seeds = shared.value
        tree, node = int(pdf["tree"].iloc[0]), int(pdf["node"].iloc[0])
        joined = lambda c, kind: np.frombuffer(b"".join(pdf[c]), kind)
        rows = Rows(joined("bins", np.uint8).reshape(-1, features), joined("label", np.uint8), joined("weight", np.float32).astype(float), joined("count", np.uint8))
        path = tops[tree].nodes[node][5]
        nodes = branch(rows, path, depth + 1 - path.bit_length(), seeds[tree], tried, width, least)
        return pd.DataFrame({"tree": [tree], "node": [node], "nodes": [nodes.tobytes()]})

    branches = sum(len(t.having("local")) for t in tops)
    found = []
    if branches:
        tasks = min(branches, 4 * spark.sparkContext.defaultParallelism)
        dealt = blocks.mapInPandas(deal, "tree int, node int, bins binary, label binary, weight binary, count binary").repartition(tasks, "tree", "node")
        found = dealt.groupBy("tree", "node").applyInPandas(grow, "tree int, node int, nodes binary").collect()
    own: list[dict[int, np.ndarray]] = [{} for _ in tops]
    for r in found:
        own[r["tree"]][r["node"]] = np.frombuffer(r["nodes"], NODE)
    return [whole_tree(top, grown, cuts) for top, grown in zip(tops, own)]


def grown_tree(block: Block, seed: np.ndarray, whole: bool, depth: int, tried: int, width: int, least: int) -> Tree:
    """A tree of few enough rows for one task. Its thresholds are bins, not values."""
    rows = block.drawn(seed, whole)
    rows.weight = rows.weight.astype(float)
    nodes = branch(rows, 1, depth, seed, tried, width, least)
    return whole_tree(Top([[LEAF, LEAF, 0, 0.0, 0.0, 1, "local"]]), {0: nodes}, [np.arange(width, dtype=float)] * block.bins.shape[1])


def whole_tree(top: Top, grown: dict[int, np.ndarray], cuts: list[np.ndarray]) -> Tree:
    """The top with its branches below it."""
    nodes = np.array([tuple(n[:2]) + (n[2], n[3], n[4]) for n in top.nodes], dtype=NODE)
    parts, below = [nodes], len(nodes)
    for place, part in grown.items():
        part = part.copy()
        inner = part["left"] >= 0
        part["left"][inner] += below - 1  # the branch's first node takes its place in the top
        nodes[place] = part[0]
        parts.append(part[1:])
        below += len(part) - 1
    nodes = merged(np.concatenate(parts))
    inner = nodes["left"] >= 0
    threshold = np.zeros(len(nodes))
    for f, own in enumerate(cuts):
        here = inner & (nodes["feature"] == f)
        threshold[here] = own[nodes["cut"][here]] if here.any() else 0
    cover = nodes["zeros"] + nodes["ones"]
    return Tree(nodes["left"].copy(), np.where(inner, nodes["left"] + 1, LEAF).astype(np.int32), nodes["feature"].copy(), threshold, cover,
                np.divide(nodes["ones"], cover, out=np.zeros(len(cover)), where=cover > 0))
