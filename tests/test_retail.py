"""Retail jobs against their SQL statements, plus segmentation laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import retail
from tests.oracle import assert_same, duck

CASES = [
    (retail.retail_clean_sales, retail.RETAIL_CLEAN_SALES_SQL),
    (retail.retail_sales_audit, retail.RETAIL_SALES_AUDIT_SQL),
    (retail.retail_invoice_rollup, retail.RETAIL_INVOICE_ROLLUP_SQL),
    (retail.retail_customer_type_summary, retail.RETAIL_CUSTOMER_TYPE_SUMMARY_SQL),
    (retail.retail_monthly_revenue, retail.RETAIL_MONTHLY_REVENUE_SQL),
    (retail.retail_country_revenue, retail.RETAIL_COUNTRY_REVENUE_SQL),
    (retail.retail_country_quantity_top15, retail.RETAIL_COUNTRY_QUANTITY_TOP15_SQL),
    (retail.retail_rfm, retail.RETAIL_RFM_SQL),
    (retail.rfm_log_standardize, retail.RFM_LOG_STANDARDIZE_SQL),
    (retail.country_label_codes, retail.COUNTRY_LABEL_CODES_SQL),
    (retail.retail_categorical_levels, retail.RETAIL_CATEGORICAL_LEVELS_SQL),
    (retail.retail_duplicate_rows, retail.RETAIL_DUPLICATE_ROWS_SQL),
    (retail.retail_customer_column_counts, retail.RETAIL_CUSTOMER_COLUMN_COUNTS_SQL),
    (retail.retail_returns_by_country, retail.RETAIL_RETURNS_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def test_kmeans_partition_is_consistent(spark, sf001):
    seg = retail.rfm_kmeans_segments(spark, sf001).toPandas()
    rfm = retail.retail_rfm(spark, sf001).count()
    assert len(seg) == rfm
    k = seg["cluster"].nunique()
    assert sorted(seg["cluster"].unique()) == list(range(k)) and k == 4
    cols = ["recency", "frequency", "monetary"]
    cent = seg.groupby("cluster")[cols].mean()
    assert list(cent["monetary"]) == sorted(cent["monetary"])
    x = seg[cols].to_numpy(dtype=float)
    d = ((x[:, None, :] - cent.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[range(len(seg)), seg["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-9).all()


def test_profile_laws(spark, sf001):
    prof = retail.rfm_segment_profile(spark, sf001).toPandas()
    rfm = retail.retail_rfm(spark, sf001).toPandas()
    assert prof["customers"].sum() == len(rfm)
    weighted = (prof["monetary_mean"] * prof["customers"]).sum() / prof["customers"].sum()
    assert abs(weighted - rfm["monetary"].mean()) < 0.01 * len(prof)
    long = retail.rfm_segment_profile_long(spark, sf001)
    wide = long.groupBy("cluster", "customers").pivot("metric").agg(F.first("mean_value"))
    back = wide.toPandas().set_index("cluster").sort_index()
    p = prof.set_index("cluster").sort_index()
    assert (back["Recency"] == p["recency_mean"]).all()
    assert (back["Monetary"] == p["monetary_mean"]).all()
