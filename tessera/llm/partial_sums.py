"""Sums of matrix rows that tasks accumulate in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_TYPE = "row int, weight double, cells array<float>"


def matrix_rows(weight: np.ndarray, cells: np.ndarray) -> pd.DataFrame:
    """A task's partial sums, without the rows that it never touched."""
    rows = np.flatnonzero(weight)
    return pd.DataFrame({"row": rows.astype(np.int32), "weight": weight[rows].astype(float),
                         "cells": pd.Series(list(cells[rows].astype(np.float32)), dtype=object)})


def summed_matrix(parts: DataFrame, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cells of a matrix of fixed ``shape``, added up by Spark over all tasks.

    Sums are combined before and after the shuffle, so the driver gets each
    row once, however many tasks there were.
    """
    rows, width = shape
    sums = parts.groupBy("row").agg(F.sum("weight").alias("weight"),
                                    *(F.sum(F.get("cells", F.lit(i))).alias(f"c{i}") for i in range(width)))
    got = sums.toPandas()
    weight, cells = np.zeros(rows), np.zeros(shape)
    weight[got["row"]] = got["weight"]
    cells[got["row"]] = got.iloc[:, 2:]
    return weight, cells
