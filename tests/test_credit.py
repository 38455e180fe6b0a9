"""Credit profiling and splits: SQL checks and brute-force recomputation with pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tessera.plans import credit
from tests.oracle import assert_same, duck

CASES = [
    (credit.default_class_balance, credit.DEFAULT_CLASS_BALANCE_SQL),
    (credit.age_histogram_by_default, credit.AGE_HISTOGRAM_BY_DEFAULT_SQL),
    (credit.default_crosstab, credit.DEFAULT_CROSSTAB_SQL),
    (credit.credit_factor_levels, credit.CREDIT_FACTOR_LEVELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def _pdf(base):
    return duck(base).execute("SELECT * FROM credit_accounts").df()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_profile(spark, request, folder):
    base = request.getfixturevalue(folder)
    pdf = _pdf(base)
    got = credit.table_profile(spark, base).toPandas().set_index("column_name")
    assert list(got["position"]) == list(range(1, len(pdf.columns) + 1))
    for c in pdf.columns:
        assert got.loc[c, "rows"] == len(pdf)
        assert got.loc[c, "nulls"] == pdf[c].isna().sum()
    assert got.loc["account_id", "data_type"] == "bigint"
    assert got.loc["sex", "data_type"] == "int"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_describe_exact(spark, request, folder):
    base = request.getfixturevalue(folder)
    pdf = _pdf(base).drop(columns=["account_id"])
    got = credit.numeric_describe(spark, base).toPandas().set_index("column_name")
    for c in pdf.columns:
        v = pdf[c].dropna().astype(float)
        assert got.loc[c, "count"] == len(v)
        assert math.isclose(got.loc[c, "mean"], v.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got.loc[c, "std"], v.std(ddof=1), rel_tol=1e-9, abs_tol=1e-9)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert math.isclose(got.loc[c, name], v.quantile(p), rel_tol=1e-9, abs_tol=1e-9), (c, p)


def test_describe_approx_rank_error(spark, sf001):
    pdf = _pdf(sf001).drop(columns=["account_id"])
    got = credit.numeric_describe_approx(spark, sf001).toPandas().set_index("column_name")
    for c in pdf.columns:
        v = np.sort(pdf[c].dropna().astype(float).to_numpy())
        n = len(v)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            q = got.loc[c, name]
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert hi > lo, "quantile must be a value of the column"
            target = p * n
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_correlation(spark, sf001):
    pdf = _pdf(sf001)[credit.AMOUNTS].astype(float)
    got = credit.credit_correlation_matrix(spark, sf001).toPandas()
    assert len(got) == len(credit.AMOUNTS) ** 2
    ref = pdf.corr()
    for r in got.itertuples():
        has_null = pdf[r.col_a].isna().any() or pdf[r.col_b].isna().any()
        if has_null:
            assert r.corr is None or pd.isna(r.corr)
        else:
            assert math.isclose(r.corr, ref.loc[r.col_a, r.col_b], abs_tol=1e-9)


def test_density(spark, sf001):
    pdf = _pdf(sf001)
    got = credit.limit_density_by_default(spark, sf001).toPandas()
    lo, hi = pdf.limit_bal.min(), pdf.limit_bal.max()
    grid = np.linspace(lo, hi, 512)
    for label, g in pdf.groupby("default_next_month"):
        v = g.limit_bal.to_numpy(dtype=float)
        n = len(v)
        iqr = np.quantile(v, 0.75) - np.quantile(v, 0.25)
        m = min(v.std(ddof=1), iqr / 1.34)
        h = 0.9 * m * n ** -0.2
        dens = (np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1)
                / (n * h * math.sqrt(2 * math.pi)))
        mine = got[got.default_next_month == label].sort_values("point")
        assert len(mine) == 512
        assert np.allclose(mine.x.to_numpy(), grid)
        assert np.allclose(mine.density.to_numpy(), dens, rtol=1e-9, atol=1e-15)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_splits(spark, request, folder):
    base = request.getfixturevalue(folder)
    n = _pdf(base).account_id.nunique()
    split = credit.credit_train_test_split(spark, base).toPandas()
    assert len(split) == n and split.account_id.is_unique
    assert (split.split == "test").sum() == math.ceil(0.25 * n)
    again = credit.credit_train_test_split(spark, base).toPandas()
    assert split.sort_values("account_id").equals(again.sort_values("account_id"))
    other = credit.credit_train_test_split(spark, base, seed=7).toPandas()
    assert set(other[other.split == "test"].account_id) != set(split[split.split == "test"].account_id)
    sample = credit.credit_sample_complement(spark, base).toPandas()
    assert len(sample) == n and sample.in_sample.sum() == math.floor(0.8 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_folds(spark, request, folder):
    base = request.getfixturevalue(folder)
    folds = credit.credit_stratified_folds(spark, base).toPandas()
    assert folds.account_id.is_unique
    for _, g in folds.groupby("default_next_month"):
        g = g.sort_values("account_id")
        f = g.fold.to_numpy()
        assert (np.diff(f) >= 0).all() and f[0] == 0
        sizes = np.bincount(f, minlength=4)
        assert sizes.max() - sizes.min() <= 1
