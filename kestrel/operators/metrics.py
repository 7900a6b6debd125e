"""Evaluation aggregates over scored rows.

Every metric is derived from a handful of counts or sums per model, taken
in one grouped aggregation (partial on each executor, then one small
shuffle), so a report of many metrics costs one pass over the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_counts(scored: DataFrame, keys=("model_id",), label="label",
                          prediction="prediction", positive: float = 1.0) -> DataFrame:
    """n, tn, fp, fn, tp and the exact-match count per key (class ``positive`` vs rest)."""
    y, p = F.col(label), F.col(prediction)
    pos = F.lit(positive)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y != pos) & (p != pos)).alias("tn"),
        F.count_if((y != pos) & (p == pos)).alias("fp"),
        F.count_if((y == pos) & (p != pos)).alias("fn"),
        F.count_if((y == pos) & (p == pos)).alias("tp"),
        F.count_if(y == p).alias("correct"))


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from the counts; 0 where undefined."""
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = (counts
           .withColumn("accuracy", F.col("correct") / F.col("n"))
           .withColumn("precision", precision)
           .withColumn("recall", recall))
    pr = F.col("precision") + F.col("recall")
    return out.withColumn(
        "f1", F.when(pr == 0, F.lit(0.0))
        .otherwise(F.lit(2.0) * F.col("precision") * F.col("recall") / pr))


def regression_sums(scored: DataFrame, keys=("model_id",), label="label",
                    prediction="prediction") -> DataFrame:
    """n, MSE, MAE and the label's population variance per key."""
    e = F.col(label) - F.col(prediction)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("label_var"),
        (F.max(label) == F.min(label)).alias("constant"))


def regression_metrics(sums: DataFrame) -> DataFrame:
    """RMSE and R² (0 for a constant target) from the sums."""
    r2 = F.when(F.col("constant") | (F.col("label_var") == 0), F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("mse") / F.col("label_var"))
    return sums.withColumn("rmse", F.sqrt("mse")).withColumn("r2", r2)


def confusion_cells(scored: DataFrame, keys=("model_id",), label="label",
                    prediction="prediction") -> DataFrame:
    """Counts per (actual, predicted) over the union of a key's classes, zeros included."""
    keys = list(keys)
    counts = scored.groupBy(*keys, F.col(label).alias("actual"),
                            F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    classes = counts.select(*keys, F.explode(F.array("actual", "predicted")).alias("c")).distinct()
    grid = (classes.withColumnRenamed("c", "actual")
            .join(classes.withColumnRenamed("c", "predicted"), keys))
    return (grid.join(counts, keys + ["actual", "predicted"], "left")
            .select(*keys, "actual", "predicted",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
