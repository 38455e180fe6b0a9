"""Networks trained across tasks: slopes against finite differences, and quality against simple models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.models import networks
from tessera.models.networks import RecurrentForecaster, ReluClassifier, train_network
from tessera.plans import vitals


@pytest.mark.parametrize("network, y", [
    (ReluClassifier(6, (4, 5)), np.array([[0.0], [1.0], [1.0]])),
    (RecurrentForecaster("lstm", 3, 2, 2, units=4), np.arange(6.0).reshape(3, 2)),
    (RecurrentForecaster("gru", 3, 2, 2, units=4), np.arange(6.0).reshape(3, 2))])
def test_slopes_equal_finite_differences(network, y):
    rng = np.random.default_rng(1)
    x, p = rng.normal(size=(3, 6)), network.start(2)
    p = {k: v + rng.normal(0, 0.1, v.shape) for k, v in p.items()}
    slopes = network.slopes(p, x, y)
    for name, values in p.items():
        for at in np.ndindex(values.shape):
            loss = []
            for step in (1e-5, -1e-5):
                moved = p | {name: values.copy()}
                moved[name][at] += step
                loss.append(network.losses(moved, x, y).mean())
            assert slopes[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-7)


def test_training_without_rows_keeps_the_start(spark):
    none = spark.createDataFrame([], "x array<double>, y array<double>, train boolean")
    network = ReluClassifier(2)
    params, history = train_network(none, network, 3)
    assert history == [] and all((params[k] == v).all() for k, v in network.start(42).items())


def best_logistic_loss(x, y):
    x, w = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)).mean()


def test_forecasts_beat_the_last_temperature(spark, sf001):
    rows = vitals.vitals_multistep_forecast(spark, sf001).toPandas()
    windows = vitals.vitals_horizon_windows(spark, sf001).toPandas()
    assert not rows.duplicated(["stay_id", "sample", "cell"]).any()
    last = {(r.stay_id, r.sample): r.inputs[-1][4] for r in windows.itertuples()}
    for cell, own in rows.groupby("cell"):
        actual, forecast = np.stack(own["actual"]), np.stack(own["forecast"])
        naive = np.array([last[k] for k in zip(own["stay_id"], own["sample"])])[:, None]
        assert ((forecast - actual) ** 2).mean() < ((naive - actual) ** 2).mean()
    assert set(rows["cell"]) == {"lstm", "gru"}


def test_losses_and_answers_take_few_rows_at_a_time(spark):
    class Narrow(ReluClassifier):
        """Refuses more rows than stay in the cache."""

        def _layers(self, p, x):
            assert len(x) <= 256
            return super()._layers(p, x)

    rows = spark.range(1000).selectExpr("array(id / 1000.0D, 1D) x", "array(double(id % 2)) y", "id % 5 > 0 train").coalesce(1)
    params, history = train_network(rows, Narrow(2), 1)
    assert len(history) == 2 and networks.answers(rows, Narrow(2), params).count() == 1000
    assert len(networks.answers(rows, Narrow(2), params).collect()) == 1000
