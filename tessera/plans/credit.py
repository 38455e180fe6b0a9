"""Credit-account jobs: profiling, categorical levels and data splits.

``credit_accounts`` may hold an account twice as identical rows; profiles
count rows as stored, while splits and models work on distinct accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import recode
from tessera.operators import features, profile
from tessera.operators.relational import share_of_total
from tessera.session import save_table, source_tag
from tessera.sources.tables import read_table, table_path

CATEGORICAL = ["sex", "education", "marriage"] + [f"pay_{i}" for i in range(1, 7)]
AMOUNTS = (["limit_bal", "age"] + [f"bill_amt{i}" for i in range(1, 7)]
           + [f"pay_amt{i}" for i in range(1, 7)])
LABEL = "default_next_month"
KEY = "account_id"


def accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "credit_accounts")



def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name != KEY and f.dataType.typeName() in ("integer", "long", "double", "float")]


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Shape, types and null counts of every credit column."""
    return profile.table_info(accounts(spark, base))


def numeric_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    df = accounts(spark, base)
    return profile.describe(df, numeric_columns(df))


def numeric_describe_approx(spark: SparkSession, base: str) -> DataFrame:
    """The same summary with quartiles from a bounded-error sketch."""
    df = accounts(spark, base)
    return profile.describe(df, numeric_columns(df), approx=True)


def default_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each default label value."""
    return profile.value_counts(accounts(spark, base), LABEL)


DEFAULT_CLASS_BALANCE_SQL = """
SELECT default_next_month, COUNT(*) AS count, COUNT(*) / SUM(COUNT(*)) OVER () AS proportion
FROM credit_accounts GROUP BY default_next_month
"""


def credit_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations between the amount columns and age."""
    return profile.correlation_matrix(accounts(spark, base), AMOUNTS)


def age_histogram_by_default(spark: SparkSession, base: str) -> DataFrame:
    """Age in 30 equal-width bins per default label."""
    return profile.histogram(accounts(spark, base), "age", LABEL, 30)


AGE_HISTOGRAM_BY_DEFAULT_SQL = """
WITH v AS (SELECT default_next_month, CAST(age AS DOUBLE) AS a FROM credit_accounts
           WHERE age IS NOT NULL),
b AS (SELECT MIN(a) lo, MAX(a) hi FROM v)
SELECT default_next_month, bin, lo + bin * (hi - lo) / 30 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 30 AS bin_high, COUNT(*) AS count
FROM (SELECT default_next_month, lo, hi,
             CAST(CASE WHEN hi > lo THEN LEAST(FLOOR((a - lo) * 30 / (hi - lo)), 29) ELSE 0 END
                  AS INTEGER) AS bin
      FROM v, b)
GROUP BY default_next_month, bin, lo, hi
"""


def limit_density_by_default(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of credit limit per default label on a 512-point grid."""
    return profile.kde(accounts(spark, base), "limit_bal", LABEL, 512)


def default_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per level of the categorical columns and default label."""
    return profile.crosstab(accounts(spark, base), ["sex", "education", "marriage", "pay_1"], LABEL)


DEFAULT_CROSSTAB_SQL = """
WITH l AS (
  SELECT 'sex' AS variable, sex AS level, default_next_month FROM credit_accounts
  UNION ALL SELECT 'education', education, default_next_month FROM credit_accounts
  UNION ALL SELECT 'marriage', marriage, default_next_month FROM credit_accounts
  UNION ALL SELECT 'pay_1', pay_1, default_next_month FROM credit_accounts)
SELECT variable, level, default_next_month, COUNT(*) AS count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY variable, level) AS share
FROM l GROUP BY variable, level, default_next_month
"""


def credit_factor_levels(spark: SparkSession, base: str) -> DataFrame:
    """Indicator columns of the categorical credit codes, lowest level as baseline."""
    return features.factor_levels(accounts(spark, base), CATEGORICAL)


CREDIT_FACTOR_LEVELS_SQL = """
WITH l AS (
  SELECT 'sex' AS variable, sex AS level FROM credit_accounts
  UNION ALL SELECT 'education', education FROM credit_accounts
  UNION ALL SELECT 'marriage', marriage FROM credit_accounts
  UNION ALL SELECT 'pay_1', pay_1 FROM credit_accounts
  UNION ALL SELECT 'pay_2', pay_2 FROM credit_accounts
  UNION ALL SELECT 'pay_3', pay_3 FROM credit_accounts
  UNION ALL SELECT 'pay_4', pay_4 FROM credit_accounts
  UNION ALL SELECT 'pay_5', pay_5 FROM credit_accounts
  UNION ALL SELECT 'pay_6', pay_6 FROM credit_accounts),
c AS (SELECT variable, level, COUNT(*) AS rows,
             CAST(ROW_NUMBER() OVER (PARTITION BY variable ORDER BY level) - 1 AS INTEGER) AS pos
      FROM l WHERE level IS NOT NULL GROUP BY variable, level)
SELECT variable, level, CASE WHEN pos > 0 THEN variable || CAST(level AS VARCHAR) END AS indicator,
       CASE WHEN pos > 0 THEN pos END AS position, rows
FROM c
"""


def _ids(spark: SparkSession, base: str) -> DataFrame:
    return accounts(spark, base).select(KEY).distinct()


def credit_train_test_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Exactly a quarter of the distinct accounts as test, chosen by a seeded hash."""
    return features.train_test_split(_ids(spark, base), KEY, 0.25, seed)


def credit_sample_complement(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Exactly floor(0.8 * n) accounts drawn for training; the rest are the test complement."""
    return features.sample_n(_ids(spark, base), KEY, fraction=0.8, seed=seed)


def credit_stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Four class-balanced unshuffled folds in ascending account order."""
    keys = accounts(spark, base).select(KEY, LABEL).distinct()
    return features.stratified_folds(keys, KEY, LABEL, 4).select(KEY, LABEL, "fold")


def credit_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Accounts ready for default models: rare codes merged, numbers before categories, the target last.

    The share of each target value is saved as a table beside it.
    """
    df = (accounts(spark, base).distinct()
          .withColumn("education", recode("education", {4: 0, 5: 0, 6: 0}))
          .withColumn("marriage", recode("marriage", {0: 3}))
          .withColumnRenamed(LABEL, "target"))
    categories = ["sex", "education", "marriage", *[f"pay_{i}" for i in range(1, 7)]]
    numbers = [c for c in df.columns if c not in (KEY, "target", *categories)]
    df = df.select(KEY, *numbers, *categories, "target")
    shares = share_of_total(df.groupBy("target").agg(F.count(F.lit(1)).alias("accounts")), "accounts", "share", 1.0)
    save_table(shares, f"credit_target_shares_{source_tag(table_path(base, 'credit_accounts'))}")
    return df


CREDIT_MODEL_TABLE_SQL = """
SELECT account_id, limit_bal, age, bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6,
       pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6, sex,
       CASE WHEN education IN (4, 5, 6) THEN 0 ELSE education END AS education,
       CASE WHEN marriage = 0 THEN 3 ELSE marriage END AS marriage,
       pay_1, pay_2, pay_3, pay_4, pay_5, pay_6, default_next_month AS target
FROM (SELECT DISTINCT * FROM credit_accounts)
"""
