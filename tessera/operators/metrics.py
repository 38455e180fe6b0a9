"""Evaluation of predictions: confusion counts, class metrics, errors, ROC and losses.

All functions take ``(df, label, prediction-or-score)`` column names and run
as aggregations; none of them gathers predictions to the driver.  The ROC
curve uses bucketed prefix sums over distinct scores rather than one global
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.rank import with_slices
from tessera.operators.relational import scalars


def _ratio(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_matrix(df: DataFrame, label: str, prediction: str,
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts by (label, prediction) over a fixed class grid, zero cells included."""
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.createDataFrame(
        [(int(a), int(b)) for a in classes for b in classes], "label int, prediction int")
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def binary_metrics(df: DataFrame, label: str, prediction: str, positive: int = 1) -> DataFrame:
    """Accuracy, precision, recall and F1 with ``label`` first; 0 when undefined.

    A missing prediction is not a positive prediction (and never correct).
    """
    y = F.coalesce(F.col(label) == positive, F.lit(False))
    p = F.coalesce(F.col(prediction) == positive, F.lit(False))
    c = df.agg(F.count(F.lit(1)).alias("n"),
               F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
               F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
               F.count_if(y & ~p).alias("fn"))
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.select(_ratio(F.col("correct"), F.col("n")).alias("accuracy"),
                     prec.alias("precision"), rec.alias("recall"))
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall"))))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    A missing label or prediction names no class; such a row still counts
    against its known side (support or predictions).
    """
    events = df.select(F.explode(F.array(
        F.struct(F.col(label).cast("string").alias("c"), F.lit(1).alias("sup"), F.lit(0).alias("pred"),
                 (F.col(label) == F.col(prediction)).cast("int").alias("tp")),
        F.struct(F.col(prediction).cast("string").alias("c"), F.lit(0).alias("sup"),
                 F.lit(1).alias("pred"), F.lit(0).alias("tp")))).alias("e")).select("e.*")
    events = events.filter(F.col("c").isNotNull())
    per = (events.groupBy("c").agg(F.sum("sup").alias("support"), F.sum("pred").alias("predicted"),
                                   F.sum("tp").alias("tp"))
           .select(F.col("c").alias("row_name"),
                   _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
                   _ratio(F.col("tp"), F.col("support")).alias("recall"),
                   F.col("support").cast("bigint").alias("support"), "tp"))
    per = per.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))
    rows = df.agg(F.count(F.lit(1)).alias("rows")).scalar()  # rows without a label count too
    total = per.agg(F.max(rows).alias("n"), F.sum("support").alias("labelled"), F.sum("tp").alias("tp"),
                    F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                    F.avg("f1").alias("mf"),
                    F.sum(F.col("precision") * F.col("support")).alias("wp"),
                    F.sum(F.col("recall") * F.col("support")).alias("wr"),
                    F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _ratio(F.col("tp"), F.col("n"))
    summary = total.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), _ratio(F.col("wp"), F.col("labelled")).alias("precision"),
                 _ratio(F.col("wr"), F.col("labelled")).alias("recall"),
                 _ratio(F.col("wf"), F.col("labelled")).alias("f1"), F.col("n").alias("support"))))
        .alias("e")).select("e.*")
    cols = ["row_name", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(summary.select(*cols))


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Pairs, MAE, MSE, RMSE and R-squared (null when the actual values are constant)."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    valid = df.filter(a.isNotNull() & p.isNotNull())
    s = valid.agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(a - p)).alias("mae"),
                  F.avg((a - p) * (a - p)).alias("mse"), F.sum((a - p) * (a - p)).alias("_sse"),
                  (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"))
    return s.select("pairs", "mae", "mse", F.sqrt("mse").alias("rmse"),
                    F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def _score_table(df: DataFrame, score: str, label: str, positive: int = 1) -> DataFrame:
    """Per distinct score: positives, negatives, and how many of each score lower.

    Prefix sums run over per-bucket totals (a few hundred rows) and then
    inside each bucket on its own task.
    """
    s = df.select(F.col(score).cast("double").alias("t"),
                  (F.col(label) == positive).cast("int").alias("y")).filter(F.col("t").isNotNull())
    per = s.groupBy("t").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    per = with_slices(per, "t", "_b")
    tot = per.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select("_b", F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
                     F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"))
    inside = Window.partitionBy("_b").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    return (per.join(off, "_b")
            .withColumn("pos_below", F.col("_op") + F.coalesce(F.sum("pos").over(inside), F.lit(0)))
            .withColumn("neg_below", F.col("_on") + F.coalesce(F.sum("neg").over(inside), F.lit(0)))
            .select("t", "pos", "neg", "pos_below", "neg_below"))


def roc_curve(df: DataFrame, score: str, label: str, positive: int = 1) -> DataFrame:
    """TPR and FPR at every distinct score (``score >= t``), plus the +infinity point."""
    table = _score_table(df, score, label, positive)
    tot = scalars(table.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")))
    P, N = tot.getField("P"), tot.getField("N")
    pos_ge = P - F.col("pos_below")
    neg_ge = N - F.col("neg_below")
    pts = table.select(F.col("t").alias("threshold"),
                       F.when(P > 0, pos_ge / P).alias("tpr"), F.when(N > 0, neg_ge / N).alias("fpr"))
    top = df.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"),
        F.when(P > 0, F.lit(0.0)).alias("tpr"), F.when(N > 0, F.lit(0.0)).alias("fpr"))
    return pts.unionByName(top)


def roc_auc(df: DataFrame, score: str, label: str, positive: int = 1) -> DataFrame:
    """P(score of a positive > score of a negative), ties counting half."""
    table = _score_table(df, score, label, positive)
    pos = F.col("pos").cast("double")  # a product of two counts can exceed a long
    agg = table.agg(F.sum(pos * F.col("neg_below") + 0.5 * pos * F.col("neg"))
                    .alias("_w"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                             F.col("_w") / F.col("_p") / F.col("_n")).alias("auc"))


def classification_losses(df: DataFrame, label: str, probability: str,
                          eps: float = 1e-15) -> DataFrame:
    """Rows, mean log loss (probabilities clipped to [eps, 1 - eps]) and Brier score."""
    p = F.least(F.greatest(F.col(probability).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
                  F.avg(F.pow(F.col(probability).cast("double") - y, 2)).alias("brier"))
