"""K-means segmentation with a stable cluster numbering.

MLlib's ``KMeans`` does the distributed fitting.  Two things are added on
top: the final partition is made self-consistent (each centroid is the mean
of its members and each member sits at its nearest centroid) by a few more
Lloyd steps run as Spark aggregations, and clusters are renumbered by
ascending centroid of a chosen column, so ids mean the same thing from run
to run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _nearest(centers: list[list[float]], features: Sequence[str]):
    """Index of the nearest centre (lowest index on exact ties), as a column expression."""
    dists = [sum((F.col(f).cast("double") - F.lit(float(c[j]))) ** 2
                 for j, f in enumerate(features)) for c in centers]
    best, best_d = F.lit(0), dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return best


def kmeans_assign(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 42,
                  order_by: str | None = None, out: str = "cluster",
                  max_iter: int = 100) -> DataFrame:
    """Assign every row to one of ``k`` clusters of ``features``.

    Centres (k small vectors) are the only thing brought to the driver between
    steps; rows stay on the executors.  ``df`` should be a saved table or
    otherwise cheap to rescan, since every step reads it once.  Steps go on
    until no row moves but for rounding.  An empty table gives an empty result.
    """
    features = list(features)
    if df.isEmpty():
        return df.withColumn(out, F.lit(0))
    order_by = order_by or features[-1]
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(*[F.col(f).cast("double").alias(f) for f in features]))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features",
                   predictionCol="_cluster").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    seen = set()
    while True:
        if (state := tuple(map(tuple, centers))) in seen:
            break  # sums taken in another order move a row to and fro between equally near centres
        seen.add(state)
        assigned = df.withColumn("_cluster", _nearest(centers, features))
        means = (assigned.groupBy("_cluster").agg(*[F.avg(f).alias(f) for f in features])
                 .orderBy("_cluster").collect())
        new_centers = [[float(r[f]) for f in features] for r in means]
        labels = F.array(*[F.lit(int(r["_cluster"])) for r in means])
        relabel = F.element_at(labels, _nearest(new_centers, features) + 1)
        moved = assigned.filter(relabel != F.col("_cluster")).limit(1).count()
        centers = new_centers
        if moved == 0:
            break
    assigned = df.withColumn("_cluster", _nearest(centers, features))
    cent = assigned.groupBy("_cluster").agg(F.avg(order_by).alias("_key"))
    numbering = cent.withColumn(
        out, (F.row_number().over(Window.orderBy("_key", "_cluster")) - 1).cast("int"))
    return (assigned.join(F.broadcast(numbering.select("_cluster", out)), "_cluster")
            .drop("_cluster"))
