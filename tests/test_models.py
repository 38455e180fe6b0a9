"""Learners on planted signal, and gradient checks of the NumPy trainers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.models import boosting, neural
from tessera.models.clustering import kmeans_assign


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows: the label is 1 when x0 + x1 > 1, with a useless third feature."""
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 1, (600, 3))
    y = (x[:, 0] + x[:, 1] > 1).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, x0 double, x1 double, x2 double, y int")


def test_adaboost_and_regularized_boosting_learn(spark, planted):
    cols = ["x0", "x1", "x2"]
    edges = boosting.bin_edges(planted, cols, bins=16)
    data = boosting.binned(planted, cols, edges).select("id", "y", "bins")
    ada = boosting.AdaBoost(30).fit(data, "y", 3)
    acc = ada.predict(data).select(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.9
    gbm = boosting.RegularizedBoosting(n_estimators=15, learning_rate=0.3, max_depth=3)
    gbm.fit(data.withColumn("model", F.lit(0)), "y")
    scored = data.withColumn("model", F.lit(0)).withColumn("m", gbm.margin_for(0))
    acc = scored.select(F.avg(((F.col("m") > 0).cast("int") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.9


def test_boosting_passes_use_all_cores(spark, planted):
    cols = ["x0", "x1", "x2"]
    data = boosting.binned(planted, cols, boosting.bin_edges(planted, cols)).withColumn("model", F.col("id") % 2)
    blocks = boosting._packed(data.coalesce(1), "y").glom().collect()
    assert sum(map(bool, blocks)) == spark.sparkContext.defaultParallelism
    have = [(int(m), *map(int, x), int(y)) for part in blocks for b in part for m, x, y in zip(b.model, b.bins, b.label)]
    assert sorted(have) == sorted((r.model, *r.bins, r.y) for r in data.collect())


def test_binning_keeps_missing_apart(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (float("nan"),)], "x double")
    out = boosting.binned(df, ["x"], [[2.0]]).select(F.col("bins")[0].alias("b")).collect()
    assert [r.b for r in out] == [0, -1, 1, -1]


def _numeric_grad(f, params, key, idx, h=1e-6):
    old = params[key][idx]
    params[key][idx] = old + h
    up = f()
    params[key][idx] = old - h
    down = f()
    params[key][idx] = old
    return (up - down) / (2 * h)


def test_rnn_gradients():
    rng = np.random.default_rng(1)
    p = neural.rnn_init(4, 1, rng)
    x, y = rng.normal(size=(5, 3, 1)), rng.normal(size=5)
    _, g = neural.rnn_grads(p, x, y)
    for key in ["Wx", "Wh", "b", "Wo"]:
        idx = tuple(0 for _ in p[key].shape)
        num = _numeric_grad(lambda: neural.rnn_grads(p, x, y)[0], p, key, idx)
        assert math.isclose(g[key][idx], num, rel_tol=1e-4, abs_tol=1e-7)


def test_vae_gradients():
    rng = np.random.default_rng(2)
    p = neural.vae_init(5, 6, 2, rng)
    x, eps = rng.normal(size=(4, 5)), rng.normal(size=(4, 2))
    _, _, g = neural.vae_grads(p, x, eps)

    def loss():
        rec, kl, _ = neural.vae_grads(p, x, eps)
        return rec + kl

    for key in ["W1", "Wm", "Wv", "W2", "b3"]:
        idx = tuple(1 for _ in p[key].shape)
        assert math.isclose(g[key][idx], _numeric_grad(loss, p, key, idx), rel_tol=1e-4, abs_tol=1e-6)


def test_kmeans_separated_blobs(spark):
    pts = [(i, float(c + (i % 5) * 0.01), float(c)) for c in (0, 10, 20) for i in range(30)]
    df = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(pts)], "id long, a double, b double")
    out = kmeans_assign(df, ["a", "b"], k=3, order_by="b").toPandas()
    assert sorted(out.groupby("cluster").b.mean().round()) == [0, 10, 20]
    assert list(out.groupby("cluster").b.mean()) == sorted(out.groupby("cluster").b.mean())
