"""Feature preparation and data splits.

Encodings are fitted as small dictionary DataFrames (one row per level) and
applied with a join, so fitting and applying can be separated (fit on train,
apply anywhere).  Splits are derived from seeded hashes of the key, so they
depend only on the seed and the ids: never on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import scalars
from tessera.operators.rank import exact_rank, hash_bucket, seeded_hash, with_slices

#: Images that are resized, and leave their task, at a time.
IMAGES = 256


def label_encode(levels: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Codes 0..k-1 for the distinct values of ``col`` in sorted (code point) order.

    ``levels`` should hold one row per value (a dictionary); the ranking
    window runs over that dictionary, not over the data.
    """
    return levels.withColumn(out, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int"))


def factor_levels(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Indicator dictionary of categorical numeric codes, lowest level as baseline.

    One row per (variable, level) with its row count, the indicator name
    (variable followed by the level) and its position 1, 2, ...; the baseline
    has a null indicator and position.
    """
    long = (df.select(*[F.col(v).cast("int").alias(v) for v in variables])
            .unpivot([], list(variables), "variable", "level")
            .filter(F.col("level").isNotNull())
            .groupBy("variable", "level").agg(F.count(F.lit(1)).alias("rows")))
    pos = (F.row_number().over(Window.partitionBy("variable").orderBy("level")) - 1).cast("int")
    return (long.withColumn("position", pos)
            .withColumn("indicator", F.when(F.col("position") > 0,
                                            F.concat(F.col("variable"), F.col("level").cast("string"))))
            .withColumn("position", F.when(F.col("position") > 0, F.col("position")))
            .select("variable", "level", "indicator", "position", "rows"))


def one_hot(df: DataFrame, levels: DataFrame, variables: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add one 0/1 column per non-baseline level from a fitted dictionary.

    The dictionary has one row per level, so it is collected to name the
    columns; the data itself never leaves the executors.
    """
    names = [(r["variable"], r["level"], r["indicator"])
             for r in levels.filter(F.col("indicator").isNotNull())
             .orderBy("variable", "level").collect()]
    order = {v: i for i, v in enumerate(variables)}
    names.sort(key=lambda t: (order[t[0]], t[1]))
    cols = [(F.col(v) == F.lit(lv)).cast("double").alias(ind) for v, lv, ind in names]
    return df.select("*", *cols), [ind for _, _, ind in names]


def standardize(train: DataFrame, cols: Sequence[str], log1p: bool = False):
    """Fit z-scores (population std, constant column scale 1) on ``train``.

    Returns a function applying the fitted transform to any DataFrame.
    """
    def prep(c):
        return F.log1p(F.col(c)) if log1p else F.col(c).cast("double")

    stats = scalars(train.agg(*[F.avg(prep(c)).alias(f"m_{c}") for c in cols],
                              *[F.stddev_pop(prep(c)).alias(f"s_{c}") for c in cols]))

    def apply(df: DataFrame) -> DataFrame:
        out = df
        for c in cols:
            sd = stats.getField(f"s_{c}")
            scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
            out = out.withColumn(c, (prep(c) - stats.getField(f"m_{c}")) / scale)
        return out

    return apply


def _hash_rank(keys: DataFrame, key: str, seed: int) -> DataFrame:
    h = seeded_hash(seed, key)
    return exact_rank(keys.withColumn("_h", h), ["_h", key], hash_bucket("_h"), out="_rank")


def train_test_split(keys: DataFrame, key: str, test_size: float = 0.25, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Exactly ``ceil(test_size * n)`` keys marked 'test' (lowest seeded hashes), the rest 'train'.

    ``keys`` must hold each key once.
    """
    n = scalars(keys.agg(F.count(F.lit(1)).alias("n"))).getField("n")
    n_test = F.ceil(n * F.lit(float(test_size)) - F.lit(1e-9))
    return (_hash_rank(keys, key, seed)
            .withColumn(out, F.when(F.col("_rank") < n_test, F.lit("test"))
                        .otherwise(F.lit("train")))
            .drop("_h", "_rank"))


def sample_n(keys: DataFrame, key: str, n: int | None = None, fraction: float | None = None,
             seed: int = 42, out: str = "in_sample") -> DataFrame:
    """Flag exactly ``n`` keys (or ``floor(fraction * count)``) drawn without replacement."""
    total = scalars(keys.agg(F.count(F.lit(1)).alias("n"))).getField("n")
    want = F.lit(n) if n is not None else F.floor(total * F.lit(float(fraction)) + F.lit(1e-9))
    return _hash_rank(keys, key, seed).withColumn(out, F.col("_rank") < want).drop("_h", "_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 4, out: str = "fold") -> DataFrame:
    """Unshuffled class-balanced folds: within each label, keys in ascending order
    fall into ``k`` consecutive runs whose sizes differ by at most one."""
    ranked = exact_rank(with_slices(df, key, "_slice"), [key], F.col("_slice"), groups=[label], out="_rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    fold = F.floor(F.col("_rank") * F.lit(k) / F.col("_n")).cast("int")
    return ranked.join(sizes, label).withColumn(out, fold).drop("_rank", "_n", "_slice")


def mini_batches(keys: DataFrame, key: str, size: int = 32, seed: int = 42) -> DataFrame:
    """A seeded permutation cut into batches of ``size``: batch and position in it."""
    ranked = _hash_rank(keys, key, seed)
    return (ranked.withColumn("batch", F.floor(F.col("_rank") / size).cast("int"))
            .withColumn("position", (F.col("_rank") % size).cast("int"))
            .drop("_h", "_rank"))



def prepare_images(df: DataFrame, pixels: str, height: int, width: int, channels: int,
                   size: int, mean: list[float] | None = None, std: list[float] | None = None,
                   scale: float = 255.0, out: str = "image") -> DataFrame:
    """Resize channel-major pixel arrays to ``size`` x ``size`` (nearest neighbour), scale
    to [0, 1], normalise per channel and keep them flat, all as array expressions.

    ``pixels`` holds ``channels * height * width`` values, channel by channel.
    """
    mean = mean or [0.0] * channels
    std = std or [1.0] * channels
    means = F.array(*[F.lit(float(m)) for m in mean])
    stds = F.array(*[F.lit(float(s)) for s in std])

    def pixel(i):
        c = (i / (size * size)).cast("int")
        y = ((i % (size * size)) / size).cast("int")
        x = (i % size).cast("int")
        sy = F.least((y * height / size).cast("int"), F.lit(height - 1))
        sx = F.least((x * width / size).cast("int"), F.lit(width - 1))
        v = F.element_at(F.col(pixels), c * (height * width) + sy * width + sx + 1).cast("double")
        return (v / scale - F.element_at(means, c + 1)) / F.element_at(stds, c + 1)

    return df.withColumn(out, F.transform(F.sequence(F.lit(0), F.lit(channels * size * size - 1)),
                                          pixel))


def _stretch(length: int, size: int) -> np.ndarray:
    """The matrix that resamples ``length`` cells to ``size``, linearly between cell centres."""
    at = np.clip((np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1)
    low = np.minimum(at.astype(int), max(length - 2, 0))
    out = np.zeros((size, length))
    out[np.arange(size), low] = 1 - (at - low)
    out[np.arange(size), np.minimum(low + 1, length - 1)] += at - low
    return out


def resized(batches: Iterator[pa.RecordBatch], pixels: str, height: int, width: int, size: int,
            mean: Sequence[float], std: Sequence[float], scale: float) -> Iterator[pa.RecordBatch]:
    """``batches`` with their images resized and normalised, in parts of at most ``IMAGES`` rows.

    A result can be many times as large as its image, so memory is bounded by
    the part and not by the rows that came in together.
    """
    rows, cols = _stretch(height, size), _stretch(width, size).T
    centre, spread = (np.asarray(v, float)[:, None, None] for v in (mean, std))
    for batch in batches:
        place = batch.schema.get_field_index(pixels)
        for at in range(0, len(batch), IMAGES):
            part = batch.slice(at, IMAGES)
            images = part.column(place)
            known = images.is_valid().to_numpy(zero_copy_only=False)
            stack = images.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean), height, width)
            values = ((rows @ stack @ cols / scale - centre) / spread).ravel()
            ends = np.cumsum(np.append(0, known * (len(mean) * size * size)))
            yield part.set_column(place, pixels, pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(values), mask=pa.array(~known)))


def smooth_images(df: DataFrame, pixels: str, height: int, width: int, size: int, mean: Sequence[float],
                  std: Sequence[float], scale: float = 255.0, out: str = "pixels") -> DataFrame:
    """Resize channel-major images to ``size`` x ``size`` by bilinear interpolation and normalise each channel.

    There is one ``mean`` and ``std`` per channel, applied after dividing by
    ``scale``.  The result stays flat and channel-major; it is missing for an
    image that is missing, of another length, or holds a missing value.
    """
    whole = ((F.size(pixels) == len(mean) * height * width)
             & ~F.exists(pixels, lambda v: v.isNull() | F.isnan(v)))
    rows = df.withColumn(out, F.when(whole, F.col(pixels).cast("array<double>")))
    return rows.mapInArrow(lambda batches: resized(batches, out, height, width, size, mean, std, scale), rows.schema)
