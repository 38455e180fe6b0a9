"""Retail invoice-line jobs: cleaning, audits, roll-ups, rankings and RFM segments.

Each job reads ``retail_lines`` from the folder it is given.  Jobs that are
documented to write results save them as named tables in the shared output
folder and return the saved table, so later steps read materialised data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.clustering import kmeans_assign
from tessera.operators import retail as ops
from tessera.operators.features import label_encode
from tessera.operators.relational import duplicates
from tessera.session import save_table, source_tag
from tessera.sources.tables import read_table, table_path


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "retail_lines")


def _tag(base: str) -> str:
    return source_tag(table_path(base, "retail_lines"))


_SALES_SQL = """
SELECT InvoiceNo, StockCode, COALESCE(Description, 'Unknown') AS Description, Quantity,
       try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS InvoiceDate, UnitPrice, CustomerID,
       Country, CAST(Quantity * UnitPrice AS DOUBLE) AS Revenue
FROM retail_lines
WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0
"""


def retail_clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """Valid sale lines with filled descriptions, parsed dates and revenue, saved as a table."""
    return save_table(ops.clean_sales(_lines(spark, base)), f"retail_sales_{_tag(base)}")


RETAIL_CLEAN_SALES_SQL = _SALES_SQL


def retail_sales_audit(spark: SparkSession, base: str) -> DataFrame:
    """One-row audit of anonymous buyers' rows and revenue."""
    return ops.sales_audit(_lines(spark, base))


RETAIL_SALES_AUDIT_SQL = f"""
WITH s AS ({_SALES_SQL})
SELECT (SELECT COUNT(*) FROM s WHERE CustomerID IS NULL) AS anon_sales_rows,
       (SELECT COUNT(*) FILTER (WHERE CustomerID IS NULL) / COUNT(*) FROM retail_lines)
         AS anon_row_share,
       (SELECT SUM(Revenue) FROM s) AS total_revenue,
       (SELECT AVG(Revenue) FROM s) AS mean_revenue,
       (SELECT COALESCE(SUM(Revenue), 0) FROM s WHERE CustomerID IS NULL) AS anon_revenue,
       (SELECT CASE WHEN SUM(Revenue) = 0 OR SUM(Revenue) IS NULL THEN 0
               ELSE ROUND(100 * COALESCE(SUM(Revenue) FILTER (WHERE CustomerID IS NULL), 0)
                          / SUM(Revenue), 2) END FROM s) AS anon_revenue_pct
"""


def _rollup(spark: SparkSession, base: str) -> DataFrame:
    return ops.invoice_rollup(ops.clean_sales(_lines(spark, base)))


def retail_invoice_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One row per invoice, customer and country of valid sales."""
    return _rollup(spark, base)


_ROLLUP_SQL = f"""
SELECT InvoiceNo, CustomerID, Country, MAX(InvoiceDate) AS invoice_date,
       COUNT(*) AS lines, CAST(SUM(Quantity) AS BIGINT) AS items, SUM(Revenue) AS revenue,
       CASE WHEN CustomerID IS NULL THEN 'Anonymous' ELSE 'Known' END AS customer_type,
       strftime(MAX(InvoiceDate), '%Y-%m') AS month
FROM ({_SALES_SQL}) s
GROUP BY InvoiceNo, CustomerID, Country
"""
RETAIL_INVOICE_ROLLUP_SQL = _ROLLUP_SQL


def retail_customer_type_summary(spark: SparkSession, base: str) -> DataFrame:
    """Known against anonymous buyers: invoices, revenue, mean invoice value, share."""
    return ops.customer_type_summary(_rollup(spark, base))


RETAIL_CUSTOMER_TYPE_SUMMARY_SQL = f"""
WITH r AS ({_ROLLUP_SQL}),
t AS (SELECT customer_type, COUNT(DISTINCT InvoiceNo) AS invoices, SUM(revenue) AS revenue,
             AVG(revenue) AS avg_invoice_value FROM r GROUP BY customer_type)
SELECT customer_type, invoices, revenue, avg_invoice_value,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE 100 * revenue / SUM(revenue) OVER () END AS revenue_share_pct
FROM t
"""


def retail_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and distinct invoices per calendar month of sales."""
    return ops.monthly_revenue(_rollup(spark, base))


RETAIL_MONTHLY_REVENUE_SQL = f"""
SELECT month, SUM(revenue) AS revenue, COUNT(DISTINCT InvoiceNo) AS invoices
FROM ({_ROLLUP_SQL}) r WHERE month IS NOT NULL GROUP BY month
"""


def retail_country_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Net revenue per country over all lines, ranked."""
    return ops.country_revenue(_lines(spark, base))


RETAIL_COUNTRY_REVENUE_SQL = """
SELECT Country, SUM(Quantity * UnitPrice) AS revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(Quantity * UnitPrice) DESC, Country) AS INTEGER) AS rank
FROM retail_lines GROUP BY Country
"""


def retail_country_quantity_top15(spark: SparkSession, base: str) -> DataFrame:
    """The 15 countries selling the most units in valid sales."""
    return ops.country_quantity_top(ops.clean_sales(_lines(spark, base)), 15)


RETAIL_COUNTRY_QUANTITY_TOP15_SQL = f"""
SELECT Country, CAST(SUM(Quantity) AS BIGINT) AS quantity,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(Quantity) DESC, Country) AS INTEGER) AS rank
FROM ({_SALES_SQL}) s GROUP BY Country
ORDER BY quantity DESC, Country LIMIT 15
"""


def retail_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary value per known customer."""
    return ops.rfm(_lines(spark, base))


RETAIL_RFM_SQL = """
WITH p AS (SELECT *, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts FROM retail_lines),
snap AS (SELECT MAX(ts) + INTERVAL 1 DAY AS snapshot FROM p),
c AS (SELECT CustomerID, MAX(ts) AS last, COUNT(DISTINCT InvoiceNo) AS frequency,
             SUM(Quantity * UnitPrice) AS monetary
      FROM p WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT CustomerID,
       CAST(COALESCE(FLOOR(epoch(snapshot - last) / 86400), 0) AS INTEGER) AS recency,
       frequency, monetary
FROM c, snap
WHERE COALESCE(FLOOR(epoch(snapshot - last) / 86400), 0) > 0 AND frequency > 0 AND monetary > 0
"""

RFM_COLUMNS = ["recency", "frequency", "monetary"]


def _segments(spark: SparkSession, base: str) -> DataFrame:
    tag = _tag(base)
    rfm = save_table(ops.rfm(_lines(spark, base)), f"retail_rfm_{tag}")
    assigned = kmeans_assign(rfm, RFM_COLUMNS, k=4, seed=42, order_by="monetary")
    return save_table(assigned.select("CustomerID", *RFM_COLUMNS, "cluster"),
                      f"retail_rfm_segments_{tag}")


def rfm_kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    """Four k-means segments of raw RFM values, numbered by ascending monetary centroid."""
    return _segments(spark, base)


def rfm_segment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Whole segmentation job: RFM, clusters, then the per-cluster profile (all saved)."""
    profile = ops.segment_profile(_segments(spark, base))
    return save_table(profile, f"retail_rfm_profile_{_tag(base)}")


def rfm_segment_profile_long(spark: SparkSession, base: str) -> DataFrame:
    """The cluster profile with one row per cluster and metric."""
    return ops.segment_profile_long(rfm_segment_profile(spark, base))


def rfm_log_standardize(spark: SparkSession, base: str) -> DataFrame:
    """Log-transformed, standardised recency, frequency and monetary value."""
    return ops.log_standardize(ops.rfm(_lines(spark, base)), "CustomerID", RFM_COLUMNS)


RFM_LOG_STANDARDIZE_SQL = f"""
WITH r AS ({RETAIL_RFM_SQL}),
l AS (SELECT CustomerID, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m FROM r),
s AS (SELECT AVG(r) ar, AVG(f) af, AVG(m) am, STDDEV_POP(r) sr, STDDEV_POP(f) sf,
             STDDEV_POP(m) sm FROM l)
SELECT CustomerID,
       (r - ar) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS recency_z,
       (f - af) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS frequency_z,
       (m - am) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS monetary_z
FROM l, s
"""


def country_label_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes 0..k-1 for countries in sorted order, missing as 'Unknown', with row counts."""
    filled = _lines(spark, base).select(
        F.coalesce(F.col("Country"), F.lit("Unknown")).alias("Country"))
    counts = filled.groupBy("Country").agg(F.count(F.lit(1)).alias("rows"))
    codes = label_encode(counts, "Country", "code")
    return codes.select("Country", "code", "rows")


COUNTRY_LABEL_CODES_SQL = """
SELECT c AS Country, CAST(ROW_NUMBER() OVER (ORDER BY c) - 1 AS INTEGER) AS code, COUNT(*) AS rows
FROM (SELECT COALESCE(Country, 'Unknown') AS c FROM retail_lines) GROUP BY c
"""


def retail_categorical_levels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values with row counts of the retail text columns."""
    return ops.categorical_levels(_lines(spark, base), ["StockCode", "Description", "Country"])


RETAIL_CATEGORICAL_LEVELS_SQL = """
SELECT 'StockCode' AS column_name, StockCode AS value, COUNT(*) AS rows FROM retail_lines
WHERE StockCode IS NOT NULL GROUP BY StockCode
UNION ALL
SELECT 'Description', Description, COUNT(*) FROM retail_lines
WHERE Description IS NOT NULL GROUP BY Description
UNION ALL
SELECT 'Country', Country, COUNT(*) FROM retail_lines WHERE Country IS NOT NULL GROUP BY Country
"""


def retail_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeated retail lines and their extra copies."""
    return duplicates(_lines(spark, base))


RETAIL_DUPLICATE_ROWS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       COUNT(*) - 1 AS extra_copies
FROM retail_lines
GROUP BY ALL HAVING COUNT(*) > 1
"""


def retail_customer_column_counts(spark: SparkSession, base: str) -> DataFrame:
    """Non-null count of every retail column per known customer."""
    return ops.customer_column_counts(_lines(spark, base))


RETAIL_CUSTOMER_COLUMN_COUNTS_SQL = """
SELECT CustomerID, COUNT(InvoiceNo) AS InvoiceNo, COUNT(StockCode) AS StockCode,
       COUNT(Description) AS Description, COUNT(Quantity) AS Quantity,
       COUNT(InvoiceDate) AS InvoiceDate, COUNT(UnitPrice) AS UnitPrice, COUNT(Country) AS Country
FROM retail_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""


def retail_returns_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Lines of cancelled invoices per country: how many, units and value returned, their share."""
    return ops.returns_by_country(_lines(spark, base))


RETAIL_RETURNS_BY_COUNTRY_SQL = """
SELECT Country, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS return_lines,
       CAST(COALESCE(SUM(CASE WHEN starts_with(InvoiceNo, 'C') THEN -Quantity END), 0) AS BIGINT)
         AS units_returned,
       COALESCE(SUM(CASE WHEN starts_with(InvoiceNo, 'C') THEN -(Quantity * UnitPrice) END), 0.0)
         AS value_returned,
       COUNT(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) / COUNT(*) AS return_share
FROM retail_lines GROUP BY Country
"""


def retail_return_matches(spark: SparkSession, base: str) -> DataFrame:
    """Returned products with the purchase they most likely undo and the days between."""
    return ops.return_matches(_lines(spark, base))


RETAIL_RETURN_MATCHES_SQL = f"""
WITH r AS (
  SELECT InvoiceNo AS return_invoice, CustomerID, StockCode, CAST(-SUM(Quantity) AS BIGINT) AS units,
         MAX(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS return_date
  FROM retail_lines WHERE starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT CustomerID, StockCode, InvoiceNo, InvoiceDate FROM ({_SALES_SQL}))
SELECT r.*, s.InvoiceNo AS sale_invoice, s.InvoiceDate AS sale_date,
       CAST(FLOOR(date_diff('second', s.InvoiceDate, return_date) / 86400) AS INTEGER) AS days
FROM r LEFT JOIN s ON s.CustomerID = r.CustomerID AND s.StockCode = r.StockCode AND s.InvoiceDate <= return_date
QUALIFY ROW_NUMBER() OVER (PARTITION BY return_invoice, r.CustomerID, r.StockCode
                           ORDER BY s.InvoiceDate DESC NULLS LAST, s.InvoiceNo DESC) = 1
"""
