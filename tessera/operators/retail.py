"""Retail invoice-line analytics: cleaning, roll-ups, rankings and RFM.

The input is raw invoice lines (one row per line, text dates, a leading
``C`` on cancelled invoices).  Every function keeps repeated lines as they
are unless it says otherwise; sums are double sums as in the source data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import elapsed_days, month_label, parse_timestamp
from tessera.operators.relational import scalars, share_of_total, top_k

LINE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                "UnitPrice", "CustomerID", "Country"]


def is_return(invoice_col: str = "InvoiceNo"):
    """A cancelled invoice: its number starts with an upper-case ``C``."""
    return F.col(invoice_col).startswith("C")


def is_sale():
    """A valid sale line: not a return, positive quantity and positive price."""
    return (~is_return()) & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def line_revenue():
    return (F.col("Quantity") * F.col("UnitPrice")).cast("double")


def clean_sales(lines: DataFrame, dayfirst: bool = False) -> DataFrame:
    """Valid sale lines with a filled description, a parsed date and revenue."""
    return (lines.filter(is_sale())
            .select("InvoiceNo", "StockCode",
                    F.coalesce(F.col("Description"), F.lit("Unknown")).alias("Description"),
                    "Quantity",
                    parse_timestamp("InvoiceDate", dayfirst).alias("InvoiceDate"),
                    "UnitPrice", "CustomerID", "Country",
                    line_revenue().alias("Revenue")))


def sales_audit(lines: DataFrame) -> DataFrame:
    """One-row audit of anonymous buyers, computed in a single aggregation."""
    sale, anon = is_sale(), F.col("CustomerID").isNull()
    rev = line_revenue()
    stats = lines.agg(
        F.count_if(sale & anon).alias("anon_sales_rows"),
        F.try_divide(F.count_if(anon), F.count(F.lit(1))).alias("anon_row_share"),
        F.sum(F.when(sale, rev)).alias("total_revenue"),
        F.count_if(sale).alias("_sales"),
        F.coalesce(F.sum(F.when(sale & anon, rev)), F.lit(0.0)).alias("anon_revenue"))
    total = F.col("total_revenue")
    pct = F.when(total.isNull() | (total == 0), F.lit(0.0)).otherwise(
        F.round(F.col("anon_revenue") * 100.0 / total, 2))
    return stats.select(
        "anon_sales_rows", "anon_row_share", "total_revenue",
        F.when(F.col("_sales") > 0, total / F.col("_sales")).alias("mean_revenue"),
        "anon_revenue", pct.alias("anon_revenue_pct"))


def invoice_rollup(sales: DataFrame) -> DataFrame:
    """One row per (invoice, customer, country) of clean sales; null customers kept."""
    return (sales.groupBy("InvoiceNo", "CustomerID", "Country")
            .agg(F.max("InvoiceDate").alias("invoice_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("Quantity").cast("bigint").alias("items"),
                 F.sum("Revenue").alias("revenue"))
            .withColumn("customer_type",
                        F.when(F.col("CustomerID").isNull(), F.lit("Anonymous"))
                        .otherwise(F.lit("Known")))
            .withColumn("month", month_label("invoice_date")))


def customer_type_summary(rollup: DataFrame) -> DataFrame:
    """Known against anonymous buyers: invoices, revenue, mean value, share."""
    per_type = rollup.groupBy("customer_type").agg(
        F.countDistinct("InvoiceNo").alias("invoices"),
        F.sum("revenue").alias("revenue"),
        F.avg("revenue").alias("avg_invoice_value"))
    return share_of_total(per_type, "revenue", "revenue_share_pct")


def monthly_revenue(rollup: DataFrame) -> DataFrame:
    return (rollup.filter(F.col("month").isNotNull()).groupBy("month")
            .agg(F.sum("revenue").alias("revenue"),
                 F.countDistinct("InvoiceNo").alias("invoices")))


def country_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per country over every line, ranked high to low.

    The ranking window runs over one row per country, never over lines.
    """
    per_country = lines.groupBy("Country").agg(F.sum(line_revenue()).alias("revenue"))
    order = Window.orderBy(F.desc("revenue"), F.asc("Country"))
    return per_country.withColumn("rank", F.row_number().over(order).cast("int"))


def country_quantity_top(sales: DataFrame, k: int = 15) -> DataFrame:
    per_country = sales.groupBy("Country").agg(F.sum("Quantity").cast("bigint").alias("quantity"))
    return (top_k(per_country, [F.desc("quantity"), F.asc("Country")], k, rank_col="rank")
            .withColumn("rank", F.col("rank").cast("int")))


def rfm(lines: DataFrame, dayfirst: bool = False) -> DataFrame:
    """Recency, frequency and monetary value per known customer.

    The snapshot (latest date over every line, anonymous ones included, plus a
    day) is a global maximum inlined as a scalar subquery: a map-side partial
    max, no shuffle of lines.  Lines of anonymous buyers are filtered at the
    scan before the per-customer aggregation.
    """
    parsed = parse_timestamp("InvoiceDate", dayfirst)
    per_customer = lines.groupBy("CustomerID").agg(
        F.max(parsed).alias("last"),
        F.countDistinct("InvoiceNo").alias("frequency"),
        F.sum(line_revenue()).alias("monetary"))
    snapshot = scalars(lines.agg(
        (F.max(parsed) + F.expr("INTERVAL 1 DAY")).alias("snapshot"))).getField("snapshot")
    recency = F.coalesce(F.timestamp_diff("DAY", F.col("last"), snapshot), F.lit(0)).cast("int")
    return (per_customer.filter(F.col("CustomerID").isNotNull())
            .select("CustomerID", recency.alias("recency"), "frequency", "monetary")
            .filter((F.col("recency") > 0) & (F.col("frequency") > 0) & (F.col("monetary") > 0)))


def log_standardize(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``z = (ln(1+v) - mean) / population std`` per column; a constant column gets scale 1."""
    logged = df.select(key, *[F.log1p(c).alias(c) for c in cols])
    stats = scalars(logged.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                               *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]))
    out = [key]
    for c in cols:
        sd = stats.getField(f"s_{c}")
        scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        out.append(((F.col(c) - stats.getField(f"m_{c}")) / scale).alias(f"{c}_z"))
    return logged.select(*out)


def segment_profile(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Mean recency, frequency and monetary (2 decimals) and customers per cluster."""
    return (assigned.groupBy(cluster)
            .agg(F.round(F.avg("recency"), 2).alias("recency_mean"),
                 F.round(F.avg("frequency"), 2).alias("frequency_mean"),
                 F.round(F.avg("monetary"), 2).alias("monetary_mean"),
                 F.countDistinct("CustomerID").alias("customers")))


def segment_profile_long(profile: DataFrame) -> DataFrame:
    """One row per cluster and metric."""
    return (profile.select("cluster", "customers",
                           F.col("recency_mean").alias("Recency"),
                           F.col("frequency_mean").alias("Frequency"),
                           F.col("monetary_mean").alias("Monetary"))
            .unpivot(["cluster", "customers"], ["Recency", "Frequency", "Monetary"],
                     "metric", "mean_value"))


def customer_column_counts(lines: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Non-null count of every other column per known customer."""
    others = [c for c in lines.columns if c != key]
    return (lines.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(*[F.count(F.col(c)).alias(c) for c in others]))


def categorical_levels(lines: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null values of text columns with their row counts."""
    return (lines.select(*cols)
            .unpivot([], cols, "column_name", "value")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def returns_by_country(lines: DataFrame) -> DataFrame:
    """Cancelled-invoice lines per country: count, units and value returned, share of lines."""
    ret = is_return()
    return (lines.groupBy("Country")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(ret).alias("return_lines"),
                 F.coalesce(F.sum(F.when(ret, -F.col("Quantity"))), F.lit(0)).cast("bigint")
                 .alias("units_returned"),
                 F.coalesce(F.sum(F.when(ret, -line_revenue())), F.lit(0.0)).alias("value_returned"))
            .withColumn("return_share", F.col("return_lines") / F.col("lines")))


def return_matches(lines: DataFrame) -> DataFrame:
    """Every product returned on an invoice with the customer's latest purchase of it until then.

    Purchases and returns of a customer and product are laid out in one order
    of time, so the match is a running maximum and no pair is ever built.
    """
    pair = ["CustomerID", "StockCode"]
    known = F.col("CustomerID").isNotNull()
    returned = (lines.filter(is_return() & known).groupBy("InvoiceNo", *pair)
                .agg((-F.sum("Quantity")).alias("units"), F.max(parse_timestamp("InvoiceDate")).alias("at"))
                .withColumn("sale", F.lit(None).cast("struct<at: timestamp_ntz, invoice: string>")))
    bought = (clean_sales(lines).filter(known & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
              .select(*pair, F.col("InvoiceDate").alias("at"),
                      F.struct(F.col("InvoiceDate").alias("at"), F.col("InvoiceNo").alias("invoice")).alias("sale")))
    so_far = (Window.partitionBy(*pair).orderBy("at", F.col("sale").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (returned.unionByName(bought, allowMissingColumns=True)
            .withColumn("match", F.max("sale").over(so_far)).filter(F.col("sale").isNull())
            .select(F.col("InvoiceNo").alias("return_invoice"), *pair, "units", F.col("at").alias("return_date"),
                    F.col("match.invoice").alias("sale_invoice"), F.col("match.at").alias("sale_date"),
                    elapsed_days("match.at", "at").cast("int").alias("days")))
