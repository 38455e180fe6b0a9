"""Mines hard negatives: rows of other classes that are almost as close to an anchor as its own kind.

The rows are dealt out to shards at random, and every shard packs its rows into
an R-tree.  Sort-tile-recursive packing sorts the rows of a class by one
coordinate after the other, the most spread one first, and cuts them into
tiles.  The box around a tile bounds the inner product of an anchor with all
rows inside: each coordinate adds its bound to one side.  A queue opens the box
with the highest bound first, and boxes are left out that lie outside the wanted
scores or cannot improve the best rows found.

Anchors visit all shards; only the best rows of each shard are shuffled to be
merged, so results are those of comparing all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Components are rounded down to multiples of one part in so many, which makes scores exact.
PARTS = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores from half to 95 % of its positive.
WINDOW = (50, 95)
#: Rows of a shard at most, and at least if that leaves work for fewer tasks.
SHARD_ROWS, LEAST_ROWS = 1 << 16, 1 << 13
TILE_ROWS = 256
FANOUT = 16

ROW_TYPE = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def tiles(rows: np.ndarray, vectors: np.ndarray, axes: Sequence[int]) -> Iterator[np.ndarray]:
    """``rows`` in tiles of neighbours: cut into slabs along the first axis, each slab along the rest."""
    pages = -(-len(rows) // TILE_ROWS)
    if pages <= 1 or not len(axes):
        yield from np.array_split(rows, pages)
        return
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    for slab in np.array_split(rows, int(np.ceil(pages ** (1 / len(axes))))):
        yield from tiles(slab, vectors, axes[1:])


class BoxTree:
    """An R-tree over labelled whole-numbered vectors.

    Node 0 is the root; ``children`` are node numbers, or rows for the tiles
    below which there are no more nodes.  The rows of a tile have one label.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((ids, labels))  # of equal vectors, those with small ids end up together
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable")
        classes = np.split(np.arange(len(ids)), np.flatnonzero(np.diff(self.labels)) + 1)
        levels = [[(np.sort(rows), True) for of_class in classes for rows in tiles(of_class, self.vectors, axes)]]
        while len(levels) == 1 or len(levels[-1]) > 1:  # the root is no tile
            below = len(levels[-1])
            levels.append([(np.arange(i, min(i + FANOUT, below)), False) for i in range(0, below, FANOUT)])
        self.children, self.tile = [], []
        boxes = []
        for level in reversed(levels):  # the children of a level's nodes follow the level
            after = len(self.children) + len(level)
            for children, tile in level:
                self.children.append(children if tile else children + after)
                self.tile.append(tile)
        for children, tile in zip(reversed(self.children), reversed(self.tile)):
            if tile:
                v, i, c = self.vectors[children], self.ids[children], self.labels[children]
                boxes.append((v.min(0), v.max(0), i.min(), c.min(), c.max()))
            else:
                inside = [boxes[len(self.children) - 1 - k] for k in children]
                boxes.append(tuple(f([b[k] for b in inside], axis=0)
                                   for k, f in enumerate((np.min, np.max, np.min, np.min, np.max))))
        self.low, self.high, self.least_id, self.least_label, self.most_label = (
            np.array(x) for x in zip(*reversed(boxes)))

    def bounds(self, query: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest score that rows in ``nodes`` can have."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return (self.low[nodes] @ up + self.high[nodes] @ down, self.high[nodes] @ up + self.low[nodes] @ down)

    def search(self, query: np.ndarray, label: int, same: bool, windows: Sequence[tuple[float, float]],
               k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the first ``k`` rows of the same or of other labels, as (-score, id).

        Higher scores come first, and smaller ids among equal scores.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        queue: list[tuple] = [(-np.inf, 0, 0, np.inf)]
        while queue:
            bound, least_id, node, below = heappop(queue)
            open_windows = [i for i, (low, high) in enumerate(windows) if low <= -bound and -below <= high
                            and (len(found[i]) < k or (bound, least_id) <= found[i][-1])]
            if not open_windows:
                continue
            inside = self.children[node]
            if self.tile[node]:
                scores = -self.vectors[inside] @ query
                order = np.argsort(scores, kind="stable")  # equal scores stay in order of their ids
                scores = scores[order]
                for i, at in zip(open_windows, np.searchsorted(scores, [-windows[i][1] for i in open_windows])):
                    best = slice(at, at + k)
                    more = [r for r in zip(scores[best].tolist(), self.ids[inside[order[best]]].tolist())
                            if -r[0] >= windows[i][0]]
                    found[i] = sorted(found[i] + more)[:k]
                continue
            least, most = (-b for b in self.bounds(query, inside))
            here = ((self.least_label[inside] <= label) & (label <= self.most_label[inside]) if same
                    else (self.least_label[inside] != label) | (self.most_label[inside] != label))
            for entry in zip(*(x[here].tolist() for x in (most, self.least_id[inside], inside, least))):
                heappush(queue, entry)
        return found


def searched(batches: Iterator[pd.DataFrame], same: bool) -> Iterator[pd.DataFrame]:
    """Looks up the anchors of each shard in the tree of its rows, which come before them."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    out: list[tuple] = []
    for _, of_shard in groupby(rows, lambda r: (r.shard, r.width)):
        tree, held = None, []
        for is_anchor, some in groupby(of_shard, lambda r: r.is_anchor):
            if not is_anchor:
                held = list(some)
                vectors = np.stack([r.vector for r in held]).astype(np.float64)
                tree = BoxTree(np.array([r.id for r in held]), np.array([r.label for r in held]), vectors)
                continue
            for a in some if tree else ():
                query = a.vector.astype(np.float64)
                if same:
                    best, = tree.search(query, a.label, True, [(-np.inf, np.inf)], POSITIVES + 1)
                    out += [(a.id, None, None, i, -s) for s, i in best if i != a.id]
                else:
                    windows = [(WINDOW[0] * s / 100, WINDOW[1] * s / 100) for s in a.scores]
                    for p, s, best in zip(a.positives, a.scores, tree.search(query, a.label, False, windows, NEGATIVES)):
                        out += [(a.id, p, s, i, -t) for t, i in best]
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=range(5), dtype=object)
                    out = []
    yield pd.DataFrame(out, columns=range(5), dtype=object)


def whole_vectors(rows: DataFrame, vector: str, label: str) -> DataFrame:
    """``rows`` whose label and components are all there and finite, with ``vector`` in whole numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (rows.filter(F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, finite))
            .withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * PARTS))))


def first_of(found: DataFrame, group: Sequence[str], k: int, out: str) -> DataFrame:
    """The best ``k`` rows of each group, numbered from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "found_id")
    return found.withColumn(out, F.row_number().over(order)).filter(F.col(out) <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The score of a row is the inner product of its whole-numbered vector with
    that of the anchor; higher scores come first, smaller ids among equals.  An
    anchor's positives are its first ``POSITIVES`` other rows of the same label.
    For each of them the first ``NEGATIVES`` rows of other labels follow whose
    score lies within ``WINDOW`` per cent of the positive's.

    Ids are unique: of rows that share one, the first by label and vector
    counts.  Rows take no part without an id, a label, or a vector whose
    components are all finite; vectors of different lengths are not compared.
    Scores are exact below 2^53.
    """
    checkpoint_root(rows.sparkSession)
    flagged = whole_vectors(rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                        F.col(vector).alias("vector"), is_anchor.alias("is_anchor")), "vector", "label")
    known = (flagged.filter("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r"))
             .select("id", "r.*").withColumn("width", F.size("vector")).checkpoint())
    count, tasks = known.count(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, -(-count // SHARD_ROWS), min(tasks, count // LEAST_ROWS))
    anchors = known.filter("is_anchor")
    none = F.array().cast("array<long>")

    def search(anchors: DataFrame, same: bool) -> DataFrame:
        stored = known.withColumns({"is_anchor": F.lit(False), "positives": none, "scores": none,
                                    "shard": F.pmod(F.xxhash64("id"), F.lit(shards))})
        sent = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
        return (stored.unionByName(sent).repartitionById(shards, F.col("shard").cast("int"))
                .sortWithinPartitions("shard", "width", "is_anchor")
                .mapInPandas(lambda batches: searched(batches, same), ROW_TYPE))

    near = first_of(search(anchors.withColumns({"positives": none, "scores": none}), True),
                    ["anchor_id"], POSITIVES, "place")
    positives = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("found_id").alias("positives"), F.collect_list("score").alias("scores"))
    far = search(anchors.join(positives, "id"), False)
    return first_of(far, ["anchor_id", "positive_id"], NEGATIVES, "rank").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
