"""Evaluation metrics on small built rows, against brute-force Python."""

from __future__ import annotations

import math
import random

import pytest

from tessera.operators import metrics


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_confusion_and_binary(spark):
    # includes a null prediction, which matches no cell
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, None)]
    df = _rows(spark, rows, "y int, p int")
    cm = {(r.label, r.prediction): r["count"] for r in metrics.confusion_matrix(df, "y", "p").collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    m = metrics.binary_metrics(df, "y", "p").first()
    assert math.isclose(m.accuracy, 4 / 7)
    assert math.isclose(m.precision, 2 / 3) and math.isclose(m.recall, 2 / 4)
    assert math.isclose(m.f1, 2 * (2 / 3) * 0.5 / (2 / 3 + 0.5))


def test_binary_zero_denominators(spark):
    df = _rows(spark, [(0, 0), (0, 0)], "y int, p int")
    m = metrics.binary_metrics(df, "y", "p").first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (1.0, 0.0, 0.0, 0.0)


def test_classification_report(spark):
    rows = [(0, 0), (0, 1), (1, 1), (2, 1), (2, 2), (2, 2), (3, 0)]
    got = {r.row_name: r for r in metrics.classification_report(
        _rows(spark, rows, "y int, p int"), "y", "p").collect()}
    assert math.isclose(got["1"].precision, 1 / 3) and math.isclose(got["1"].recall, 1.0)
    assert got["3"].precision == 0.0 and got["3"].support == 1
    assert math.isclose(got["accuracy"].f1, 4 / 7) and got["accuracy"].support == 7
    per = [got[c] for c in "0123"]
    assert math.isclose(got["macro avg"].recall, sum(r.recall for r in per) / 4)
    assert math.isclose(got["weighted avg"].f1, sum(r.f1 * r.support for r in per) / 7)


def test_regression_metrics(spark):
    rows = [(3.0, 2.5), (5.0, 5.0), (2.0, 4.0), (7.0, 8.0), (None, 1.0)]
    m = metrics.regression_metrics(_rows(spark, rows, "a double, p double"), "a", "p").first()
    a, p = [3, 5, 2, 7], [2.5, 5, 4, 8]
    mse = sum((x - y) ** 2 for x, y in zip(a, p)) / 4
    sst = sum((x - 4.25) ** 2 for x in a)
    assert m.pairs == 4 and math.isclose(m.mse, mse) and math.isclose(m.rmse, math.sqrt(mse))
    assert math.isclose(m.r2, 1 - mse * 4 / sst)


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2])
def test_roc_and_auc_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(float(rnd.randint(0, 30)) / 3, rnd.randint(0, 1)) for _ in range(400)]
    df = _rows(spark, rows, "s double, y int")
    auc = metrics.roc_auc(df, "s", "y").first().auc
    assert math.isclose(auc, _brute_auc(rows), rel_tol=1e-12)
    curve = sorted((r.threshold, r.tpr, r.fpr) for r in metrics.roc_curve(df, "s", "y").collect())
    P = sum(y for _, y in rows)
    N = len(rows) - P
    for t, tpr, fpr in curve[:-1]:
        assert math.isclose(tpr, sum(1 for s, y in rows if s >= t and y == 1) / P)
        assert math.isclose(fpr, sum(1 for s, y in rows if s >= t and y == 0) / N)
    assert curve[-1] == (float("inf"), 0.0, 0.0)
    pts = sorted((f, t) for _, t, f in curve)
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert math.isclose(area, auc, rel_tol=1e-9)


def test_auc_single_class_is_null(spark):
    df = _rows(spark, [(0.3, 1), (0.5, 1)], "s double, y int")
    assert metrics.roc_auc(df, "s", "y").first().auc is None


def test_losses(spark):
    rows = [(1, 0.9), (0, 0.2), (1, 1.0), (0, 0.0)]
    r = metrics.classification_losses(_rows(spark, rows, "y int, p double"), "y", "p").first()
    eps = 1e-15
    clip = [min(max(p, eps), 1 - eps) for _, p in rows]
    ll = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for (y, _), p in zip(rows, clip)) / 4
    assert r.rows == 4 and math.isclose(r.log_loss, ll)
    assert math.isclose(r.brier, sum((p - y) ** 2 for y, p in rows) / 4)
