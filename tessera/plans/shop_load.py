"""Curated load of the raw shop tables: declared schemas, de-duplication, quarantine.

Every table is read with its declared schema and reduced to distinct rows
(the extra copies are counted).  A row whose key is missing, or whose
reference points to no row of the raw parent table, is quarantined with the
rule it failed; the rest are saved as the curated table.  Saves overwrite,
so a rerun replaces the tables instead of doubling them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import save_table, source_tag
from tessera.sources.tables import read_table

# Per table: key columns that must be present, then (column, parent table, parent key) references.
RULES: dict[str, tuple[list[str], list[tuple[str, str, str]]]] = {
    "products": (["product_id"], []),
    "warehouses": (["warehouse_id"], []),
    "shop_customers": (["customer_id"], []),
    "stock_levels": (["product_id", "warehouse_id"],
                     [("product_id", "products", "product_id"),
                      ("warehouse_id", "warehouses", "warehouse_id")]),
    "shop_orders": (["order_id", "customer_id"],
                    [("customer_id", "shop_customers", "customer_id")]),
    "order_items": (["order_item_id", "order_id", "product_id"],
                    [("order_id", "shop_orders", "order_id"),
                     ("product_id", "products", "product_id")]),
    "shipments": (["shipment_id", "order_id", "warehouse_id"],
                  [("order_id", "shop_orders", "order_id"),
                   ("warehouse_id", "warehouses", "warehouse_id")]),
}


def flag_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Distinct rows of a table with their copy count and the first rule they fail (or null)."""
    keys, refs = RULES[name]
    raw = read_table(spark, base, name)
    cols = raw.columns
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    checks: list[tuple[Column, str]] = [(F.col(k).isNull(), f"missing {k}") for k in keys]
    for i, (col, parent, pkey) in enumerate(refs):
        known = (read_table(spark, base, parent).select(F.col(pkey).alias(f"_ref{i}"))
                 .filter(F.col(f"_ref{i}").isNotNull()).distinct()
                 .withColumn(f"_hit{i}", F.lit(True)))
        rows = rows.join(known, rows[col] == known[f"_ref{i}"], "left").drop(f"_ref{i}")
        checks.append((F.col(col).isNotNull() & F.col(f"_hit{i}").isNull(), f"unknown {col}"))
    rule = reduce(lambda acc, c: acc.when(c[0], F.lit(c[1])), checks[1:],
                  F.when(checks[0][0], F.lit(checks[0][1])))
    return rows.select(*cols, "_copies", rule.alias("failed_rule"))


def _load_one(spark: SparkSession, base: str, name: str, tag: str) -> tuple:
    # Cached for its three uses; lost blocks are recomputed from the scan.
    flagged = flag_rows(spark, base, name).persist()
    data_cols = [c for c in flagged.columns if c not in ("_copies", "failed_rule")]
    counts = flagged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count_if(F.col("failed_rule").isNull()).alias("rows_loaded"),
        F.count_if(F.col("failed_rule").isNotNull()).alias("rows_quarantined"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint")
        .alias("duplicates_dropped")).first()
    save_table(flagged.filter(F.col("failed_rule").isNull()).select(*data_cols),
               f"shop_{name}_curated_{tag}")
    save_table(flagged.filter(F.col("failed_rule").isNotNull()),
               f"shop_{name}_quarantine_{tag}")
    flagged.unpersist()
    return (name, *counts)


def load_shop_tables(spark: SparkSession, base: str, parallel: int = 4) -> DataFrame:
    """Load every shop table; returns one row of counts per table.

    Tables are independent, so their jobs are submitted from a few threads
    and share the cluster instead of running one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    tag = source_tag(base)
    with ThreadPoolExecutor(parallel) as pool:
        stats = list(pool.map(lambda name: _load_one(spark, base, name, tag), RULES))
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_loaded bigint, "
                                        "rows_quarantined bigint, duplicates_dropped bigint")


def shop_tables_load(spark: SparkSession, base: str) -> DataFrame:
    """Curated shop tables with quarantine, and the load counts per table."""
    return load_shop_tables(spark, base)


def _sql_for(name: str) -> str:
    keys, refs = RULES[name]
    conds = [f"{k} IS NULL" for k in keys] + [
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))"
        for c, p, pk in refs]
    bad = " OR ".join(conds)
    return (f"SELECT '{name}' AS table_name, CAST(SUM(n) AS BIGINT) AS rows_read, "
            f"COUNT(*) FILTER (WHERE NOT ({bad})) AS rows_loaded, "
            f"COUNT(*) FILTER (WHERE {bad}) AS rows_quarantined, "
            f"CAST(SUM(n - 1) AS BIGINT) AS duplicates_dropped "
            f"FROM (SELECT *, COUNT(*) AS n FROM {name} GROUP BY ALL) d")


SHOP_TABLES_LOAD_SQL = "\nUNION ALL\n".join(_sql_for(n) for n in RULES)
