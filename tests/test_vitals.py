"""Vitals windows against SQL, plus the worked examples on small built series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tessera.operators import series
from tessera.plans import vitals
from tests.oracle import assert_same, duck

CASES = [
    (vitals.vitals_lag_windows, vitals.VITALS_LAG_WINDOWS_SQL),
    (vitals.vitals_horizon_windows, vitals.VITALS_HORIZON_WINDOWS_SQL),
    (vitals.vitals_last_window, vitals.VITALS_LAST_WINDOW_SQL),
    (vitals.vitals_chronological_split, vitals.VITALS_CHRONOLOGICAL_SPLIT_SQL),
    (vitals.vitals_running_mean, vitals.VITALS_RUNNING_MEAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def _points(spark, n, key=1):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(key, t0 + dt.timedelta(hours=i), float(300 + i)) for i in range(n)]
    return spark.createDataFrame(rows, "stay_id long, charted_at timestamp_ntz, hr double")


@pytest.mark.parametrize("n,size,train,val", [(10, 5, 4, 1), (90, 7, 66, 17)])
def test_worked_examples(spark, n, size, train, val):
    w = series.lag_windows(_points(spark, n), "stay_id", ["charted_at"], "hr", size)
    s = series.chronological_split(w, "stay_id").toPandas()
    assert len(s) == n - size
    assert (s.split == "train").sum() == train and (s.split == "validation").sum() == val
    first = s.sort_values("sample").iloc[0]
    assert list(first.inputs) == [300.0 + i for i in range(size)] and first.target == 300 + size


def test_horizon_example(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0 + dt.timedelta(hours=i), *[float(i + j) for j in range(5)]) for i in range(72)]
    df = spark.createDataFrame(rows, "stay_id long, charted_at timestamp_ntz, hr double, bp double, "
                                     "o2 double, resp double, temp double")
    out = series.horizon_windows(df, "stay_id", ["charted_at"], vitals.VITALS, "temp", 12, 6)
    assert out.count() == 55


def test_standardize_roundtrip(spark, sf001):
    out = vitals.vitals_window_standardize(spark, sf001).toPandas()
    raw = vitals.vitals_lag_windows(spark, sf001).toPandas()
    m = out.merge(raw, on=["stay_id", "sample"])
    cells = np.concatenate([np.asarray(x, dtype=float) for x in m[m.split == "train"].inputs])
    assert np.isclose(out["mean"].iloc[0], cells.mean())
    assert np.isclose(out["scale"].iloc[0], cells.std() + 1e-8)
    back = np.asarray(m.inputs_z.iloc[0]) * m["scale"].iloc[0] + m["mean"].iloc[0]
    assert np.allclose(back, np.asarray(m.inputs.iloc[0], dtype=float), atol=1e-6)
