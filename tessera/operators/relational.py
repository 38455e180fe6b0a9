"""Relational building blocks with the semantics the jobs need.

Most relational steps are plain DataFrame calls; the helpers here exist only
where a job needs something Spark does not spell the same way: pandas-style
null ordering, a ranked top-k, a percentage of a one-row total, a complement.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Sequence[str] | None = None,
            drop: Sequence[str] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns by name."""
    if keep is not None:
        df = df.select(*[F.col(f"`{c}`") for c in keep])
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(rename)
    return df


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls per column with a constant."""
    return df.fillna(values)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(subset) if subset else None)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def sort_nulls_last(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, ascending) pairs with nulls last, as pandas does."""
    cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last()
            for c, asc in keys]
    return df.orderBy(*cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` with an optional 1-based rank.

    ``orderBy().limit()`` plans as a per-partition partial top-k merged on
    one task, so only ``k`` rows per partition move.  The rank is numbered
    over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark plans a group limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def scalars(agg: DataFrame) -> Column:
    """The single row of a global aggregate as a struct-valued scalar subquery.

    Fields are read with ``getField``; Spark runs the aggregate once and
    inlines the value, so no join is planned.
    """
    return agg.select(F.struct(*agg.columns).alias("s")).scalar()


def share_of_total(df: DataFrame, col: str, out: str, scale: float = 100.0) -> DataFrame:
    """Each row's share of the column total (null when the total is 0)."""
    total = scalars(df.agg(F.sum(col).alias("total"))).getField("total")
    share = F.try_divide(F.col(col) * F.lit(scale), total)
    return df.withColumn(out, F.when(total != 0, share))


def complement(df: DataFrame, sample: DataFrame, key: str | Iterable[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``sample`` (an anti-join)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(sample.select(*keys), keys, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, key: str | Iterable[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(other.select(*keys), keys, "left_semi")


def keep_classes(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Rows whose ``col`` is one of ``values``; null never matches."""
    return df.filter(F.col(col).isin(list(values)))


def duplicates(df: DataFrame, count_col: str = "extra_copies") -> DataFrame:
    """Distinct rows that occur more than once, with their extra copies.

    Grouping on every column treats nulls as equal, as exact-repeat
    detection needs.
    """
    cols = df.columns
    return (df.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias(count_col))
            .filter(F.col(count_col) > 0))
