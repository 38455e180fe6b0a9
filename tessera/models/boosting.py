"""Histogram-based boosting: AdaBoost stumps and second-order regularised trees.

Features are cut once into quantile bins (edges from Spark's bounded-error
quantile sketch).  Every boosting step is then one job: sums of weights, or of
gradients and hessians, per (model, node, feature, bin).  Each task sums its own
rows in NumPy and Spark adds the sums up.  Those histograms are small and are
the only thing that is shuffled; the driver picks the splits and sends them back
as column expressions.  Training rows never leave the executors.

Several models can be trained in the same passes (a ``model`` column), which
is how cross-validation folds share one job per tree level.  Such long fits pack
their rows into blocks of bytes first, which tasks read as arrays at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tessera.models.sums import summed

MISSING = -1
KEPT = StorageLevel.MEMORY_AND_DISK


def bin_edges(df: DataFrame, features: Sequence[str], bins: int = 32,
              accuracy: int = 10000) -> list[list[float]]:
    """Quantile bin edges of every feature (distinct, ascending)."""
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f"e{i}")
                   for i, f in enumerate(features)]).first()
    return [sorted(set(float(v) for v in (row[f"e{i}"] or []))) for i in range(len(features))]


def binned(df: DataFrame, features: Sequence[str], edges: list[list[float]],
           out: str = "bins") -> DataFrame:
    """Each feature replaced by its bin: the number of edges below the value; null is -1."""
    cols = []
    for f, e in zip(features, edges):
        x = F.col(f).cast("double")
        b = F.lit(0)
        for edge in e:
            b = b + (x > F.lit(edge)).cast("int")
        cols.append(F.when(x.isNull() | F.isnan(x), F.lit(MISSING)).otherwise(b))
    return df.withColumn(out, F.array(*cols))


@dataclass
class Split:
    feature: int
    threshold: int          # bin <= threshold goes left
    missing_left: bool


# Split tests and trees are rendered as SQL text and parsed once per expression:
# building them from Column objects costs one JVM round trip per node.

def _left_sql(split: Split, bins: str = "bins") -> str:
    b = f"{bins}[{split.feature}]"
    missing = "true" if split.missing_left else "false"
    return f"(CASE WHEN {b} = {MISSING} THEN {missing} ELSE {b} <= {split.threshold} END)"


def _goes_left(split: Split, bins: str = "bins") -> Column:
    return F.expr(_left_sql(split, bins))


# ---------------------------------------------------------------- AdaBoost (SAMME, two classes)

@dataclass
class Stump:
    split: Split
    left: int
    right: int
    alpha: float


@dataclass
class AdaBoost:
    """SAMME boosting of decision stumps on binned features, for a 0/1 label."""

    n_estimators: int = 100
    stumps: list[Stump] = field(default_factory=list)

    @staticmethod
    def _vote_sql(s: Stump) -> str:
        return f"(CASE WHEN {_left_sql(s.split)} THEN {s.left} ELSE {s.right} END)"

    def _log_weight(self, label: str, start: int = 0) -> Column:
        terms = [f"(CASE WHEN {self._vote_sql(s)} <> `{label}` THEN {s.alpha!r} ELSE 0.0 END)"
                 for s in self.stumps[start:]]
        return F.expr(" + ".join(terms) if terms else "0.0")

    def fit(self, data: DataFrame, label: str, n_features: int,
            materialize_every: int = 10) -> AdaBoost:
        """``data`` holds ``bins`` and the label; it should be cheap to rescan (a saved table).

        The accumulated log-weight is written out (checkpointed) every
        ``materialize_every`` rounds, so the per-row expression stays short.
        """
        shift, done, (_, width) = 0.0, 0, _size_of_bins(data)
        work = data.withColumn("_lw", F.lit(0.0))
        for t in range(self.n_estimators):
            if t and t % materialize_every == 0:
                work = work.withColumn("_lw", F.col("_lw") + self._log_weight(label, done))
                work = work.checkpoint(eager=True)
                done = len(self.stumps)
            w = F.exp(F.col("_lw") + self._log_weight(label, done) - F.lit(shift))
            weights = histograms(work.withColumn("w", w), 2, ["w"], n_features, width, label)
            best = _best_stump(weights[..., 0])
            if best is None:
                break
            split, left, right, err, total = best
            err = min(max(err / total, 1e-12), 1 - 1e-12)
            if err >= 0.5:
                break
            self.stumps.append(Stump(split, left, right, math.log((1 - err) / err)))
            shift += math.log(total) if total > 0 else 0.0
            if err <= 1e-12:
                break
        return self

    def decision(self) -> Column:
        """Weighted vote margin: positive means class 1."""
        terms = [f"({s.alpha!r} * (2 * {self._vote_sql(s)} - 1))" for s in self.stumps]
        return F.expr(" + ".join(terms) if terms else "0.0")

    def predict(self, df: DataFrame) -> DataFrame:
        margin = self.decision()
        return (df.withColumn("margin", margin)
                .withColumn("prediction", (F.col("margin") > 0).cast("int")))


def add_by_bin(total: np.ndarray, width: int, cell: np.ndarray, bins: np.ndarray, *values: np.ndarray) -> None:
    """Add each of the ``values`` of rows to a column of ``total``, whose rows are (cell, feature, bin)."""
    features = bins.shape[1]
    place = ((cell[:, None] * features + np.arange(features)) * width + bins + 1).ravel()
    for i, value in enumerate(values):
        total[:, i] += np.bincount(place, np.repeat(value, features), len(total))


def histograms(rows: DataFrame, cells: int, values: Sequence[str], features: int, width: int, owner: str) -> np.ndarray:
    """Sums of ``values`` by (cell, feature, bin): an array of those three and the value.

    The cell of a row is its ``owner``, a number below ``cells``.  The first bin is that
    of missing values.  A task sums its own rows, so only histograms are shuffled.
    """
    shape = (cells, features, width, len(values))

    def part(batches: Iterator[pd.DataFrame]) -> np.ndarray | None:
        total = np.zeros((math.prod(shape[:3]), len(values)))
        for batch in batches:
            if len(batch):
                add_by_bin(total, width, batch["owner"].to_numpy(np.int64), np.stack(batch["bins"]),
                           *(batch[value].to_numpy(float) for value in values))
        return total.ravel() if total.any() else None

    total = summed(rows.select(F.col(owner).alias("owner"), "bins", *values), part)
    return np.zeros(shape) if total is None else total.reshape(shape)


def _size_of_bins(data: DataFrame) -> tuple[int, int]:
    """Features of a row, and bins of a feature with the one for missing values."""
    features, most = data.agg(F.max(F.size("bins")), F.max(F.array_max("bins"))).first()
    return features or 0, (most or 0) + 2


def _best_stump(sums: np.ndarray):
    """The stump with the least weighted error from weights by (class, feature, bin)."""
    if not sums.any():
        return None
    (m0, m1), (g0, g1) = sums[:, :, 0], sums[:, :, 1:]
    c0, c1 = np.cumsum(g0, axis=1)[:, :-1], np.cumsum(g1, axis=1)[:, :-1]
    t0, t1 = g0.sum(axis=1) + m0, g1.sum(axis=1) + m1
    best = None
    for miss_left in (True, False):
        l0 = c0 + (m0[:, None] if miss_left else 0)
        l1 = c1 + (m1[:, None] if miss_left else 0)
        r0, r1 = t0[:, None] - l0, t1[:, None] - l1
        err = np.minimum(l0, l1) + np.minimum(r0, r1)
        if err.size == 0:
            continue
        i = np.unravel_index(np.argmin(err), err.shape)
        if best is None or err[i] < best[3] - 1e-12:
            lc, rc = int(l1[i] > l0[i]), int(r1[i] > r0[i])
            best = (Split(int(i[0]), int(i[1]), miss_left), lc, rc, float(err[i]),
                    float(t0[i[0]] + t1[i[0]]))
    return best


# --------------------------------------------------- second-order boosting with L2-regularised leaves

@dataclass
class Tree:
    splits: dict[int, Split]            # internal node id -> split (children 2i+1, 2i+2)
    leaves: dict[int, float]            # leaf node id -> value (already scaled by the rate)


def _array_sql(values) -> str:
    return "array(" + ", ".join(values) + ")"


class _Forest:
    """Trees of several models flattened into literal arrays indexed by (model, node).

    Walking a tree is one fixed expression (a step applied ``depth`` times by
    ``aggregate``) whose only variable parts are array literals, so Spark
    compiles it once and reuses the code for every tree of the same depth.
    """

    def __init__(self, trees: dict[int, Tree], width: int):
        self.width = width
        size = (max(trees) + 1) * width if trees else width
        isp, feat, thr, ml = [False] * size, [0] * size, [0] * size, [False] * size
        leaf = [0.0] * size
        for m, t in trees.items():
            for n, sp in t.splits.items():
                i = m * width + n
                isp[i], feat[i], thr[i], ml[i] = True, sp.feature, sp.threshold, sp.missing_left
            for n, v in t.leaves.items():
                leaf[m * width + n] = v
        self.splits, self.values = tuple(map(np.array, (isp, feat, thr, ml))), np.array(leaf)
        self.isp = _array_sql("true" if v else "false" for v in isp)
        self.feat = _array_sql(str(v) for v in feat)
        self.thr = _array_sql(str(v) for v in thr)
        self.ml = _array_sql("true" if v else "false" for v in ml)
        self.leaf = _array_sql(repr(float(v)) for v in leaf)

    def nodes(self, model: np.ndarray, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node that each row comes to after ``depth`` steps in the tree of its model."""
        inner, feature, threshold, missing_left = self.splits
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(depth):
            at = model * self.width + node
            own = bins[rows, feature[at]]
            left = np.where(own == MISSING, missing_left[at], own <= threshold[at])
            node = np.where(inner[at], 2 * node + 2 - left, node)
        return node

    def node_sql(self, depth: int, bins: str = "bins", owner: str = "model") -> str:
        if depth == 0:
            return "0"
        idx = f"({owner} * {self.width} + n + 1)"
        b = f"element_at({bins}, element_at({self.feat}, {idx}) + 1)"
        left = (f"(CASE WHEN {b} = {MISSING} THEN element_at({self.ml}, {idx}) "
                f"ELSE {b} <= element_at({self.thr}, {idx}) END)")
        step = (f"(CASE WHEN element_at({self.isp}, {idx}) THEN 2 * n + 1 + "
                f"(CASE WHEN {left} THEN 0 ELSE 1 END) ELSE n END)")
        return f"aggregate(sequence(1, {depth}), 0, (n, i) -> {step})"

    def leaf_sql(self, depth: int, bins: str = "bins", owner: str = "model") -> str:
        node = self.node_sql(depth, bins, owner)
        return f"element_at({self.leaf}, {owner} * {self.width} + {node} + 1)"

    def total_sql(self, n_trees: int, base: float, depth: int, bins: str = "bins") -> str:
        """Sum of the leaf values over trees 0..n_trees-1 stored as owners (one expression)."""
        return (f"aggregate(sequence(0, {n_trees - 1}), CAST({base!r} AS DOUBLE), "
                f"(acc, t) -> acc + {self.leaf_sql(depth, bins, 't')})")


class Block(NamedTuple):
    """Some thousands of training rows as arrays; ``margin`` is the sum of the trees so far."""

    model: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    margin: np.ndarray


def _packed(data: DataFrame, label: str) -> RDD:
    """The rows of ``data`` in blocks, dealt out evenly to all cores, without margins yet."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                parts = np.stack(b["bins"]).astype(np.int16), b["model"].to_numpy(np.int32), b["label"].to_numpy(np.int8)
                yield pd.DataFrame([[p.tobytes() for p in parts]], columns=["bins", "model", "label"])

    def unpack(row: Row) -> Block:
        model, label = np.frombuffer(row.model, np.int32), np.frombuffer(row.label, np.int8)
        return Block(model, np.frombuffer(row.bins, np.int16).reshape(len(model), -1), label, np.zeros(len(model)))

    # A table of few bytes comes in few partitions, but every pass should take all cores.
    rows = data.select("model", "bins", F.col(label).alias("label")).repartition(
        data.sparkSession.sparkContext.defaultParallelism)
    return rows.mapInPandas(pack, "bins binary, model binary, label binary").rdd.map(unpack)


@dataclass
class RegularizedBoosting:
    """Logistic boosting with gradient and hessian histograms, L2 leaves and learned missing direction.

    ``fit`` trains one model per distinct value of the ``model`` column in
    the same passes; rows carry the model they train.
    """

    n_estimators: int = 100
    learning_rate: float = 0.15
    max_depth: int = 5
    reg_lambda: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    materialize_every: int = 20
    trees: dict[int, list[Tree]] = field(default_factory=dict)
    base: dict[int, float] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return 2 ** (self.max_depth + 1) - 1

    def fit(self, data: DataFrame, label: str) -> RegularizedBoosting:
        """``data`` holds ``model``, ``bins`` and the 0/1 label.

        Each tree costs one pass per level over rows that stay packed in memory.
        These are checkpointed every ``materialize_every`` trees, so that what
        Spark has to remember of earlier trees stays short.
        """
        stats = data.groupBy("model").agg(F.avg(label).alias("p")).collect()
        models, size = sorted(int(r["model"]) for r in stats), _size_of_bins(data)
        for r in stats:
            p = min(max(float(r["p"]), 1e-6), 1 - 1e-6)
            self.base[int(r["model"])] = math.log(p / (1 - p))
            self.trees[int(r["model"])] = []
        base = np.array([self.base.get(m, 0.0) for m in range(max(models) + 1)])

        work = before = _packed(data, label).map(lambda b: b._replace(margin=base[b.model])).persist(KEPT)
        for t in range(self.n_estimators):
            new_trees = self._grow(work, models, size)
            for m in models:
                self.trees[m].append(new_trees[m])
            if before is not work:
                before.unpersist()
            before, work = work, self._moved(work, _Forest(new_trees, self.width)).persist(KEPT)
            if (t + 1) % self.materialize_every == 0:
                work.checkpoint()
        before.unpersist()
        work.unpersist()
        return self

    def _moved(self, work: RDD, forest: _Forest) -> RDD:
        """The blocks with the leaves of a new tree added to their margins."""
        depth = self.max_depth
        return work.map(lambda b: b._replace(
            margin=b.margin + forest.values[b.model * forest.width + forest.nodes(b.model, b.bins, depth)]))

    def _score(self, g, h):
        return g * g / (h + self.reg_lambda)

    def _leaf_value(self, g: float, h: float) -> float:
        return -self.learning_rate * g / (h + self.reg_lambda)

    def _grow(self, work: RDD, models: list[int], size: tuple[int, int]) -> dict[int, Tree]:
        """One tree per model, level by level; the last level's leaves come from split sums."""
        trees = {m: Tree({}, {}) for m in models}
        open_nodes: dict[int, set[int]] = {m: {0} for m in models}
        for depth in range(self.max_depth):
            if not any(open_nodes.values()):
                break
            # Nodes of a level are numbered from 2^depth - 1 on.
            first, wide, forest = 2 ** depth - 1, 2 ** depth, _Forest(trees, self.width)

            shape = ((max(models) + 1) * wide, *size, 2)

            def part(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
                total = np.zeros((math.prod(shape[:3]), 2))
                for b in blocks:
                    node = forest.nodes(b.model, b.bins, depth)
                    p = 1 / (1 + np.exp(-b.margin))
                    here = node >= first
                    add_by_bin(total, size[1], (b.model * wide + node - first)[here], b.bins[here],
                               (p - b.label)[here], (p * (1 - p))[here])
                yield total

            hist = work.mapPartitions(part).treeReduce(np.add).reshape(shape)
            for m in models:
                nxt: set[int] = set()
                for node in open_nodes[m]:
                    found, G, H = self._best_split(hist[m * wide + node - first])
                    if found is None:
                        trees[m].leaves[node] = self._leaf_value(G, H)
                        continue
                    split, lg, lh = found
                    trees[m].splits[node] = split
                    left, right = 2 * node + 1, 2 * node + 2
                    if depth + 1 == self.max_depth:
                        trees[m].leaves[left] = self._leaf_value(lg, lh)
                        trees[m].leaves[right] = self._leaf_value(G - lg, H - lh)
                    else:
                        nxt |= {left, right}
                open_nodes[m] = nxt
        return trees

    def _best_split(self, sums: np.ndarray):
        """Best (split, left G, left H) by regularised gain, and the node's G and H."""
        gm, hm = sums[:, 0].T
        gg, hh = sums[:, 1:, 0], sums[:, 1:, 1]
        G, H = sums[0].sum(axis=0).tolist()
        cg, ch = np.cumsum(gg, axis=1)[:, :-1], np.cumsum(hh, axis=1)[:, :-1]
        parent = self._score(G, H)
        best, best_gain = None, self.gamma + 1e-12
        for miss_left in (True, False):
            lg = cg + (gm[:, None] if miss_left else 0)
            lh = ch + (hm[:, None] if miss_left else 0)
            rg, rh = G - lg, H - lh
            gain = 0.5 * (self._score(lg, lh) + self._score(rg, rh) - parent)
            gain[(lh < self.min_child_weight) | (rh < self.min_child_weight)] = -np.inf
            if gain.size == 0:
                continue
            i = np.unravel_index(np.argmax(gain), gain.shape)
            if gain[i] > best_gain:
                best_gain = gain[i]
                best = (Split(int(i[0]), int(i[1]), miss_left), float(lg[i]), float(lh[i]))
        return best, G, H

    def margin_for(self, model: int) -> Column:
        """The trained margin of one model, for scoring any rows with ``bins``."""
        trees = dict(enumerate(self.trees[model]))
        if not trees:
            return F.lit(self.base[model])
        forest = _Forest(trees, self.width)
        return F.expr(forest.total_sql(len(trees), self.base[model], self.max_depth))
