"""Results that must outlast later runs, and defined results for empty or partly missing input.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from tessera.operators import metrics
from tessera.operators.inference import map_batches
from tessera.plans import retail as retail_jobs
from tessera.session import save_table


def test_saved_results_stay_readable(spark, sf001):
    first = save_table(spark.range(5), "kept_result")
    second = save_table(spark.range(9), "kept_result")
    assert (first.count(), second.count(), spark.read.table("kept_result").count()) == (5, 9, 9)
    sales = retail_jobs.retail_clean_sales(spark, sf001)
    n = retail_jobs.retail_clean_sales(spark, sf001).count()
    assert sales.count() == n > 0


def test_report_counts_rows_without_a_label(spark):
    rows = spark.createDataFrame([(1, 1), (0, 1), (None, 1), (0, 0)], "y int, p int")
    got = {r.row_name: r for r in metrics.classification_report(rows, "y", "p").collect()}
    assert got["accuracy"].support == 4 and got["accuracy"].precision == 0.5 and got["0"].support == 2


def test_models_load_once_per_worker(spark, scratch):
    def loader():
        with open(os.path.join(scratch, "loads"), "a") as f:
            f.write(f"{os.getpid()}\n")
        return lambda batch: batch

    assert map_batches(spark.range(0, 1000, 1, 64), loader, "id long").count() == 1000
    with open(os.path.join(scratch, "loads")) as f:
        loads = f.read().split()
    assert len(loads) == len(set(loads))
