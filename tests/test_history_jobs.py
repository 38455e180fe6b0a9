"""Jobs over histories (counts, orders, returns, tracks, readings, events) against their SQL statements."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import series, shop as shop_ops
from tessera.operators.rank import numbered
from tessera.streaming import forms


def test_rows_are_numbered_in_sorted_order(spark):
    rows = spark.range(0, 5000, 1, 16).select((F.col("id") * 37 % 5000).alias("id"), F.lit(1).alias("same"))
    got = numbered(rows, [F.asc("same"), F.desc("id")]).collect()
    assert [(r.position, r.id) for r in got] == [(i + 1, 4999 - i) for i in range(5000)]


def test_hours_without_readings_keep_the_last_value(spark):
    rows = spark.createDataFrame([(1, "2024-01-01 10:05", 60.0), (1, "2024-01-01 12:10", 70.0)],
                                 "stay long, t string, hr double").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = [(r.hour.hour, r.hr, r.readings) for r in series.hourly_grid(rows, "stay", "t", ["hr"]).orderBy("hour").collect()]
    assert got == [(10, 60.0, 1), (11, 60.0, 0), (12, 70.0, 1)]


def test_daily_counts_over_several_deliveries(spark, scratch):
    """Submissions made up for the test; the second delivery repeats one and brings one for an early day."""
    def deliver(*rows):
        spark.createDataFrame(rows, "submission_id string, t string, email_address string, "
                                    "preferred_install_date string, form_mode string").select(
            "submission_id", F.col("t").cast("timestamp_ntz").alias("submitted_at"), "email_address",
            "preferred_install_date", "form_mode").write.mode("append").parquet(scratch + "/forms")
        got = forms.daily_counts_stream(spark, scratch + "/forms").collect()
        return sorted((str(r.day), r.form_mode, r.valid, r.rejected) for r in got)

    first = ("a", "2024-05-09 10:00", "a@example.org", "2024-06-01", "web")
    assert deliver(first, ("b", "2024-05-09 11:00", " ", "2024-06-01", "web")) == [("2024-05-09", "web", 1, 1)]
    assert deliver(first, ("c", "2024-01-02 08:00", "c@example.org", "2024-02-30", "web")) == [
        ("2024-01-02", "web", 0, 1), ("2024-05-09", "web", 1, 1)]


def test_stock_goes_to_the_first_lines_whatever_the_stretch(spark):
    queue = spark.createDataFrame([(i, i) for i in (1, 2, 3)], "order_id long, position long")
    items = spark.createDataFrame([(1, 1, 7, 3), (2, 2, 7, 4), (3, 3, 7, 1), (4, 3, 8, 2), (5, 3, 7, 0)],
                                  "order_item_id long, order_id long, product_id long, quantity int")
    stock = spark.createDataFrame([(7, 6), (7, -1), (8, -5)], "product_id long, quantity int")
    for stretch in (1, 2, 100):
        got = shop_ops.allocate_stock(queue, items, stock, stretch).orderBy("order_item_id").collect()
        assert [(r.allocated, r.missing) for r in got] == [(3, 0), (2, 2), (0, 1), (0, 2)]
