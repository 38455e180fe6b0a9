"""Exact ranks without a global window.

A window with no ``PARTITION BY`` sends every row to one task.  Here the rows
are first cut into buckets by a bucket column that increases with the sort
order (the top bits of a hash, or slices between quantiles of a value); only
the per-bucket counts (a few thousand rows) are ranked globally, and every
bucket is then ranked on its own task and shifted by its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

HASH_BITS = 10  # 1024 buckets
SLICES = 256
_STEP = 16


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the key columns mixed with a seed; stable across runs and layouts."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: str | Column, bits: int = HASH_BITS) -> Column:
    """Top bits of a 64-bit hash: increases with the hash value."""
    h = F.col(h) if isinstance(h, str) else h
    return F.shiftright(h, 64 - bits)


def cut_points(col: str) -> Column:
    """Aggregate: values that cut ``col`` into ``SLICES`` parts of about equally many rows.

    They come from a quantile sketch of bounded size, so an extreme value moves
    none of them.
    """
    shares = [i / SLICES for i in range(1, SLICES)]
    return F.array_sort(F.percentile_approx(col, shares, 10 * SLICES))


def slice_of(col: str, cuts: str) -> Column:
    """How many values of the array ``cuts`` are at most ``col``: a number that increases with ``col``.

    Every ``_STEP``-th cut is looked at first and then only the cuts between two of those.
    """
    passed = lambda some: F.size(F.filter(some, lambda c: c <= F.col(col)))
    coarse = F.array(*(F.get(cuts, F.lit(i)) for i in range(_STEP - 1, SLICES - 1, _STEP)))
    before = passed(coarse) * _STEP
    return (before + passed(F.slice(cuts, before + 1, F.lit(_STEP)))).cast("long")


def with_slices(df: DataFrame, col: str, out: str) -> DataFrame:
    """``df`` with ``out``, slices of ``col`` with about equally many rows."""
    cuts = df.agg(cut_points(col).alias("cuts")).scalar()
    return df.withColumn("_cuts", cuts).withColumn(out, slice_of(col, "_cuts")).drop("_cuts")


def exact_rank(df: DataFrame, order: Sequence[str | Column], bucket: Column,
               groups: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """0-based rank of every row within ``groups`` by ``order``.

    ``bucket`` must not decrease along ``order``; ties in ``order`` should be
    broken by the caller (include a key column) for a deterministic result.
    """
    groups = list(groups)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*groups).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (b.join(offsets, [*groups, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def numbered(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` and numbered from 1.

    The sort spreads rows by all of its keys, so a frequent value is no hot
    spot.  A row's number is its place in its partition plus the rows of the
    partitions before, of which there is one count each.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)  # the upper bits of the id number the partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_place") - F.shiftleft("_part", 33) + 1)
            .drop("_part", "_place", "_offset"))
