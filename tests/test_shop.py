"""Shop analytics against their SQL statements, on the test tables and the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import shop as ops
from tests.oracle import assert_same, duck


# Hand-worked shop rows, made up for these tests.

def _orders(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, m string, order_status string").select(
        "customer_id", F.col("m").cast("timestamp_ntz").alias("order_date"), "order_status")


def test_transfers_offer_the_surplus_to_every_deficit(spark):
    products = spark.createDataFrame([(1, "pen")], "product_id long, product_name string")
    houses = spark.createDataFrame([(i, f"w{i}") for i in (1, 2, 3)], "warehouse_id long, warehouse_name string")
    stock = spark.createDataFrame([(1, 1, 10), (1, 2, 1), (1, 3, 1), (1, 3, None)],
                                  "product_id long, warehouse_id long, quantity int")
    got = sorted(map(tuple, ops.transfer_suggestions(products, stock, houses).collect()))
    assert got == [(1, "pen", "w1", "w2", 3), (1, "pen", "w1", "w3", 3)]


def test_churn_as_written_counts_retained_customers(spark):
    rows = [(i, "2024-01-05", "Delivered") for i in (1, 2)] + [(i, "2024-02-09", "Shipped") for i in (2, 3, 4)]
    orders = _orders(spark, [*rows, (9, "2024-01-01", "Cancelled"), (9, "2024-02-01", None)])
    got = {str(r.month): tuple(r)[1:] for r in ops.monthly_churn_as_written(orders).collect()}
    assert got == {"2024-01-01": (0, 2, -2), "2024-02-01": (1, 3, -2)}


def test_cohort_retention_by_month_since_signup(spark):
    people = spark.createDataFrame([(1, "2024-01-02"), (2, "2024-01-30"), (3, "2024-01-09"), (4, None)],
                                   "customer_id long, d string").select(
        "customer_id", F.col("d").cast("date").alias("registration_date"))
    orders = _orders(spark, [(1, "2024-01-31", "Delivered"), (1, "2024-03-01", "Pending"), (2, "2024-03-09", "Shipped"),
                             (2, "2024-03-10", "Shipped"), (3, "2023-12-31", "Delivered"), (4, "2024-03-01", "Shipped")])
    got = {r.months_since_signup: (r.active_customers, r.customers_in_cohort, str(r.retention_rate))
           for r in ops.cohort_retention(people, orders).collect()}
    assert got == {0: (1, 3, "0.3333"), 2: (2, 3, "0.6667")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shop_tables_load(spark, request, folder):
    from tessera.plans import shop_load

    base = request.getfixturevalue(folder)
    first = shop_load.shop_tables_load(spark, base)
    assert_same(first, duck(base), shop_load.SHOP_TABLES_LOAD_SQL)
    rows = {r.table_name: r for r in first.collect()}
    for r in rows.values():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined + r.duplicates_dropped
    again = {r.table_name: r for r in shop_load.shop_tables_load(spark, base).collect()}
    assert rows == again
    curated = [t.name for t in spark.catalog.listTables() if t.name.startswith("shop_order_items_curated_")]
    assert spark.read.table(curated[0]).count() == rows["order_items"].rows_loaded
