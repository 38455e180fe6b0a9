"""Sliding windows over many time series, one series per key.

Every operation is a window partitioned by the series key and ordered by
time, so a series is processed on one task and series are spread over all
tasks.  Series are assumed bounded in length (readings per stay, per
device), while their number may grow without limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import scalars


def series(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Distinct rows with every value column present: the clean series."""
    cond = F.lit(True)
    for v in values:
        cond = cond & F.col(v).isNotNull() & ~F.isnan(v)
    return df.distinct().filter(cond)


def _w(key: str, order: Sequence[str | Column]) -> Window:
    return Window.partitionBy(key).orderBy(*order)


def lag_windows(df: DataFrame, key: str, order: Sequence[str], value: str, size: int,
                time_col: str | None = None) -> DataFrame:
    """``size`` consecutive values as input and the next value as target.

    A series of n values gives ``n - size`` samples numbered from 0.
    """
    w = _w(key, order)
    idx = F.row_number().over(w) - 1
    inputs = F.collect_list(value).over(w.rowsBetween(-size, -1))
    out = (df.select(key, *order, value, idx.alias("_i"), inputs.alias("inputs"))
           .filter(F.col("_i") >= size)
           .select(key, (F.col("_i") - size).cast("int").alias("sample"),
                   F.col(time_col or order[0]).alias("target_time"), "inputs",
                   F.col(value).alias("target")))
    return out


def horizon_windows(df: DataFrame, key: str, order: Sequence[str], features: Sequence[str],
                    target: str, lookback: int, horizon: int) -> DataFrame:
    """``lookback`` rows of features as input, the next ``horizon`` targets as output."""
    w = _w(key, order)
    row = F.array(*[F.col(f) for f in features])
    inputs = F.collect_list(row).over(w.rowsBetween(0, lookback - 1))
    targets = F.collect_list(target).over(w.rowsBetween(lookback, lookback + horizon - 1))
    return (df.select(key, (F.row_number().over(w) - 1).cast("int").alias("sample"),
                      inputs.alias("inputs"), targets.alias("targets"))
            .filter(F.size("targets") == horizon))


def last_window(df: DataFrame, key: str, order: Sequence[str], value: str, size: int,
                time_col: str | None = None) -> DataFrame:
    """The latest ``size`` values of each series long enough to have them."""
    w = _w(key, order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.select(key, F.col(time_col or order[0]).alias("last_time"),
                      F.collect_list(value).over(w.rowsBetween(-(size - 1), 0)).alias("inputs"),
                      F.row_number().over(w).alias("_i"), F.count(F.lit(1)).over(whole).alias("_n"))
            .filter((F.col("_i") == F.col("_n")) & (F.size("inputs") == size))
            .select(key, "last_time", "inputs"))


def chronological_split(samples: DataFrame, key: str, sample: str = "sample",
                        frac: float = 0.8) -> DataFrame:
    """First ``max(1, floor(frac * m))`` samples of each series train, the rest validate."""
    m = F.count(F.lit(1)).over(Window.partitionBy(key))
    t = F.greatest(F.lit(1), F.floor(m * F.lit(frac) + F.lit(1e-9)))
    return samples.withColumn(
        "split", F.when(F.col(sample) < t, F.lit("train")).otherwise(F.lit("validation")))


def standardize_windows(samples: DataFrame, inputs: str = "inputs", target: str = "target",
                        split: str = "split") -> DataFrame:
    """One mean and ``std + 1e-8`` fitted over every input cell of the train samples."""
    cells = samples.filter(F.col(split) == "train").select(F.explode(inputs).alias("x"))
    s = scalars(cells.agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std")))
    return (samples.withColumn("mean", s.getField("mean"))
            .withColumn("scale", s.getField("std") + F.lit(1e-8))
            .withColumn("inputs_z", F.transform(inputs, lambda x: (x.cast("double") - F.col("mean"))
                                                / F.col("scale")))
            .withColumn("target_z", (F.col(target).cast("double") - F.col("mean")) / F.col("scale")))


def unstandardize(z: str | Column, mean: str | Column, scale: str | Column) -> Column:
    z, mean, scale = (F.col(c) if isinstance(c, str) else c for c in (z, mean, scale))
    return z * scale + mean


def running_mean(df: DataFrame, key: str, order: Sequence[str], value: str,
                 out: str = "running_mean") -> DataFrame:
    """Cumulative mean of ``value``, restarting per series."""
    w = _w(key, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def previous_value(df: DataFrame, key: str, order: Sequence[str], value: str,
                   out: str = "previous") -> DataFrame:
    """The previous reading of the same series (null for the first)."""
    return df.withColumn(out, F.lag(value).over(_w(key, order)))


def hourly_grid(df: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """One row per series and clock hour from its first to its last reading.

    A value is the latest one known by the end of the hour; NaN counts as
    missing, and of different values at one time the largest holds.
    ``readings`` counts the times read within the hour.  An hour's row is
    repeated over the gap that follows it, so no calendar is joined.
    """
    hour = F.date_trunc("hour", time).cast("timestamp_ntz")
    latest = [F.max(F.when(F.col(v).isNotNull() & ~F.isnan(v), F.struct(F.col(time).alias("t"), F.col(v).alias("v"))))
              .getField("v").alias(v) for v in values]
    hours = (df.filter(F.col(time).isNotNull()).groupBy(key, hour.alias("_hour"))
             .agg(*latest, F.countDistinct(time).alias("_seen")))
    w = _w(key, ["_hour"])
    step = F.expr("INTERVAL 1 HOUR")
    known = hours.select(key, "_hour", "_seen", F.lead("_hour").over(w).alias("_next"),
                         *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values])
    until = F.coalesce(F.col("_next") - step, F.col("_hour"))
    return (known.withColumn("hour", F.explode(F.sequence(F.col("_hour"), until, step)))
            .select(key, "hour", *values,
                    F.when(F.col("hour") == F.col("_hour"), F.col("_seen")).otherwise(F.lit(0)).alias("readings")))


def outside_band(df: DataFrame, keys: Sequence[str], time: str, value: str, size: int = 7,
                 width: float = 3.0) -> DataFrame:
    """Readings further than ``width`` deviations from the mean of the ``size`` readings before them.

    A series is its distinct pairs of time and value.  Readings without either
    are left out, and the first ``size`` of a series have no band.
    """
    readings = (df.select(*keys, time, value).filter(F.col(time).isNotNull() & F.col(value).isNotNull()
                                                     & ~F.isnan(value)).distinct())
    recent = Window.partitionBy(*keys).orderBy(time, value).rowsBetween(-size, -1)
    number = F.col(value).cast("double")
    reach = F.lit(width) * (F.stddev_pop(number).over(recent) + F.lit(1e-8))
    mean = F.avg(number).over(recent)
    return (readings.withColumns({"lower": mean - reach, "upper": mean + reach,
                                  "_before": F.count(F.lit(1)).over(recent)})
            .filter((F.col("_before") == size) & ((number < F.col("lower")) | (number > F.col("upper"))))
            .drop("_before"))
