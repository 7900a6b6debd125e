"""Evaluation of the logged predictions per model, and the model leaderboard."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import metrics, sampling
from kestrel.operators.cleaning import CLASSIFICATION_TASKS
from kestrel.plans import ingest
from kestrel.plans.workspace import Workspace

CLIP = 1e-15  # a probability of exactly 0 or 1 is moved inward by this before its logarithm is taken


def scored_log(ws: Workspace, tasks) -> DataFrame:
    """Distinct logged predictions with label and prediction, for models of ``tasks``."""
    preds = (ws.table("predictions").dropDuplicates()
             .filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
             .select("model_id", "label", "prediction"))
    task = (ws.table("models").select("model_id", "dataset_id")
            .join(ws.table("datasets").select("dataset_id", F.lower(F.trim("task")).alias("task")),
                  "dataset_id")
            .filter(F.col("task").isin(*tasks)).select("model_id"))
    return preds.join(task, "model_id", "left_semi")


def _classification(ws: Workspace) -> DataFrame:
    return ws.stored("classification_report", lambda: metrics.classification_metrics(
        metrics.classification_counts(scored_log(ws, CLASSIFICATION_TASKS))))


def _regression(ws: Workspace) -> DataFrame:
    return ws.stored("regression_report", lambda: metrics.regression_metrics(
        metrics.regression_sums(scored_log(ws, ("regression",)))))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exactly correct logged predictions per classification model."""
    return _classification(Workspace(spark, data_dir)).select("model_id", "n", "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 precision per classification model, 0 when undefined."""
    return _classification(Workspace(spark, data_dir)).select("model_id", "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 recall per classification model, 0 when undefined."""
    return _classification(Workspace(spark, data_dir)).select("model_id", "recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 F1 per classification model, 0 when precision and recall are 0."""
    return _classification(Workspace(spark, data_dir)).select("model_id", "f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, accuracy and class-1 precision, recall and F1 per classification model."""
    return _classification(Workspace(spark, data_dir)).select(
        "model_id", "n", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual and predicted class per classification model, zero cells included."""
    ws = Workspace(spark, data_dir)
    return metrics.confusion_cells(scored_log(ws, CLASSIFICATION_TASKS))


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error per regression model."""
    return _regression(Workspace(spark, data_dir)).select("model_id", "n", "mse")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per regression model."""
    return _regression(Workspace(spark, data_dir)).select("model_id", "rmse")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per regression model."""
    return _regression(Workspace(spark, data_dir)).select("model_id", "mae")


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination per regression model, 0 for a constant target."""
    return _regression(Workspace(spark, data_dir)).select("model_id", "r2")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², RMSE and MAE per regression model."""
    return _regression(Workspace(spark, data_dir)).select("model_id", "n", "r2", "rmse", "mae")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked within their dataset by logged accuracy or R²."""
    ws = Workspace(spark, data_dir)
    cls = _classification(ws).select("model_id", F.lit("accuracy").alias("metric"),
                                     F.col("accuracy").alias("value"), "n")
    reg = _regression(ws).select("model_id", F.lit("r2").alias("metric"),
                                 F.col("r2").alias("value"), "n")
    models = ws.table("models").select("model_id", "dataset_id",
                                       F.lower(F.trim("model_type")).alias("model_type"))
    scored = cls.unionByName(reg).join(models, "model_id")
    order = Window.partitionBy("dataset_id").orderBy(F.col("value").desc(), "model_id")
    return scored.select("dataset_id", "model_id", "model_type", "metric", "value",
                         F.row_number().over(order).cast("int").alias("rank"), "n")


def probability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each binary model's logged probabilities rank and fit the labels, and its best cut-off.

    Rows are first counted per model and probability; running sums over these
    counts give the ranking quality and the F1 of every cut-off at once.
    """
    ws = Workspace(spark, data_dir)
    binary = (ws.table("models").join(ws.table("datasets").where(F.lower(F.trim("task")) == "binary").select("dataset_id"), "dataset_id")
              .select("model_id"))
    p = F.col("probability")
    rows = (ws.table("predictions").dropDuplicates().where(F.col("label").isNotNull() & p.between(0.0, 1.0))
            .join(binary, "model_id", "left_semi").withColumn("positive", (F.col("label") == 1.0).cast("bigint")))
    counts = rows.groupBy("model_id", (p + 0.0).alias("p")).agg(  # -0.0 becomes 0.0
        F.sum("positive").alias("pos"), F.sum(1 - F.col("positive")).alias("neg"))
    ranked = sampling.running_sums(counts, ["model_id"], "p", ["pos", "neg"])
    totals = counts.groupBy("model_id").agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    # predicting 1 from p on leaves the rows below p as 0
    tp = F.col("all_pos") - F.col("cum_pos") + F.col("pos")
    fp = F.col("all_neg") - F.col("cum_neg") + F.col("neg")
    inside = F.when(F.col("p") == 0, CLIP).when(F.col("p") == 1, 1 - CLIP).otherwise(F.col("p"))
    scored = ranked.join(totals, "model_id").select(
        "*", F.round(2 * tp / (tp + fp + F.col("all_pos")), 12).alias("f1"), inside.alias("inside"))
    at_half = [F.sum(F.when(F.col("p") >= 0.5, F.col(c)).otherwise(0)) for c in ("pos", "neg")]
    pairs = F.max("all_pos") * F.max("all_neg")
    return scored.groupBy("model_id").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.max("all_pos").alias("n_positive"),
        F.when(pairs > 0, F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)) / pairs).alias("auc"),
        (-F.sum(F.col("pos") * F.log("inside") + F.col("neg") * F.log(1 - F.col("inside"))) / F.sum(F.col("pos") + F.col("neg"))).alias("log_loss"),
        F.max(F.struct("f1", "p")).alias("best"),
        F.when(at_half[0] == 0, 0.0).otherwise(2 * at_half[0] / (at_half[0] + at_half[1] + F.max("all_pos"))).alias("f1_at_half"),
    ).select("model_id", "n", "n_positive", "auc", "log_loss", F.col("best.p").alias("best_threshold"),
             F.col("best.f1").alias("best_f1"), "f1_at_half")


def model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions against today's labels, apart for rows a model could have trained on and new ones."""
    ws = Workspace(spark, data_dir)

    def build() -> DataFrame:
        models = ws.table("models").select("model_id", "dataset_id", "trained_at").join(
            ws.table("datasets").select("dataset_id", F.lower(F.trim("task")).alias("task")), "dataset_id").drop("dataset_id")
        first = ws.table("feature_rows").groupBy("row_id").agg(F.min("ingested_at").alias("first_ingested"))
        today = ingest.current(ws).select("row_id", F.col("label").alias("y")).join(first, "row_id")
        scored = (ws.table("predictions").dropDuplicates().select("model_id", "row_id", "label", "prediction").join(today, "row_id")
                  .join(models.where(F.col("task").isin(*CLASSIFICATION_TASKS, "regression")), "model_id"))
        for c in ("y", "prediction"):
            scored = scored.where(F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        keys = ["model_id", "seen"]
        rows = scored.withColumn("seen", F.coalesce(F.col("first_ingested") <= F.col("trained_at"), F.lit(False)))
        r2 = metrics.regression_metrics(metrics.regression_sums(rows, keys, label="y")).select(*keys, "r2")
        counts = rows.groupBy(*keys).agg(
            F.count("*").alias("n"), F.count_if(~F.col("label").eqNullSafe(F.col("y"))).alias("n_relabeled"),
            F.when(F.first("task") == "regression", "r2").otherwise("accuracy").alias("metric"),
            F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("accuracy"))
        score = F.when(F.col("metric") == "r2", F.col("r2")).otherwise(F.col("accuracy"))
        return counts.join(r2, keys).select(*keys, "n", "n_relabeled", "metric", score.alias("score"))
    return ws.stored("model_audit", build)


def coin_toss_p_value(a: int, b: int) -> float:
    """Chance that a + b tosses of a fair coin split at least as unevenly as into a and b."""
    n, k = a + b, min(a, b)
    likeliest = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    below = np.arange(min(k, int(40 * math.sqrt(n)) + 100))  # farther off, chances vanish
    return min(1.0, 2 * likeliest * (1 + float(np.cumprod((k - below) / (n - k + below + 1)).sum())))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of two models of a dataset is better, judged by a sign test on the rows that both scored."""
    ws = Workspace(spark, data_dir)

    def build() -> DataFrame:
        models = ws.table("models").select("model_id", "dataset_id")
        truth = ingest.training(ws).where(F.col("task") != "clustering").select("row_id", "dataset_id", "task", F.col("label").alias("y"))
        p = F.col("prediction")
        latest = (ws.table("predictions").where(p.isNotNull() & ~F.isnan(p) & (F.abs(p) < float("inf"))).groupBy("model_id", "row_id")
                  .agg(F.max(F.struct("scored_at", -p))["col2"].alias("negative")))
        scored = latest.join(F.broadcast(models), "model_id").join(truth, ["row_id", "dataset_id"])
        p = -F.col("negative")
        error = F.when(F.col("task") == "regression", F.abs(F.col("y") - p)).otherwise((F.col("y") != p).cast("double"))
        # a row meets the few models of its dataset, never other rows
        both = scored.groupBy("dataset_id", "row_id").agg(F.sort_array(F.collect_list(F.struct("model_id", error.alias("error")))).alias("m"))
        pairs = both.select("dataset_id", F.posexplode("m").alias("at", "left"), "m").select(
            "dataset_id", "left", F.explode(F.slice("m", F.col("at") + 2, F.size("m"))).alias("right"))
        counts = pairs.groupBy(F.col("left.model_id").alias("left_id"), F.col("right.model_id").alias("right_id"), "dataset_id").agg(
            F.count("*").alias("n"), F.count_if(F.col("left.error") < F.col("right.error")).alias("n_left"),
            F.count_if(F.col("left.error") > F.col("right.error")).alias("n_right")).collect()
        rows = []
        for r in counts:  # one row per pair of registered models
            p_value = round(coin_toss_p_value(r["n_left"], r["n_right"]), 6)
            better = r["left_id"] if r["n_left"] > r["n_right"] else r["right_id"]
            rows.append((*r, p_value, better if p_value < 0.05 else None))
        return spark.createDataFrame(rows, "left_id bigint, right_id bigint, dataset_id bigint, n bigint, n_left bigint, "
                                           "n_right bigint, p_value double, better_id bigint")
    return ws.stored("model_comparison", build)


# Reference SQL (DuckDB, tables as views under their names) -------------------

def _scored_sql(tasks: str) -> str:
    return f"""
SELECT DISTINCT p.* FROM predictions p JOIN models m ON p.model_id = m.model_id
JOIN datasets d ON m.dataset_id = d.dataset_id
WHERE lower(trim(d.task)) IN ({tasks}) AND p.label IS NOT NULL AND p.prediction IS NOT NULL
"""


CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({_scored_sql("'binary', 'multiclass'")}),
c AS (SELECT model_id, count(*) AS n,
        count_if(label <> 1 AND prediction <> 1) AS tn, count_if(label <> 1 AND prediction = 1) AS fp,
        count_if(label = 1 AND prediction <> 1) AS fn, count_if(label = 1 AND prediction = 1) AS tp,
        count_if(label = prediction) AS correct FROM s GROUP BY model_id),
m AS (SELECT *, correct / n AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model_id, n, tn, fp, fn, tp, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

ACCURACY_SQL = f"SELECT model_id, n, accuracy FROM ({CLASSIFICATION_REPORT_SQL})"
PRECISION_SQL = f"SELECT model_id, precision FROM ({CLASSIFICATION_REPORT_SQL})"
RECALL_SQL = f"SELECT model_id, recall FROM ({CLASSIFICATION_REPORT_SQL})"
F1_SQL = f"SELECT model_id, f1 FROM ({CLASSIFICATION_REPORT_SQL})"

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_scored_sql("'binary', 'multiclass'")}),
c AS (SELECT model_id, label AS actual, prediction AS predicted, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT model_id, actual AS c FROM c UNION SELECT model_id, predicted FROM c)
SELECT a.model_id, a.c AS actual, b.c AS predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM k a JOIN k b ON a.model_id = b.model_id
LEFT JOIN c ON c.model_id = a.model_id AND c.actual = a.c AND c.predicted = b.c
"""

REGRESSION_REPORT_SQL = f"""
WITH s AS ({_scored_sql("'regression'")})
SELECT model_id, count(*) AS n,
       CASE WHEN var_pop(label) = 0 OR min(label) = max(label) THEN 0.0
            ELSE 1 - avg((label - prediction) ^ 2) / var_pop(label) END AS r2,
       sqrt(avg((label - prediction) ^ 2)) AS rmse, avg(abs(label - prediction)) AS mae,
       avg((label - prediction) ^ 2) AS mse
FROM s GROUP BY model_id
"""

MSE_SQL = f"SELECT model_id, n, mse FROM ({REGRESSION_REPORT_SQL})"
RMSE_SQL = f"SELECT model_id, rmse FROM ({REGRESSION_REPORT_SQL})"
MAE_SQL = f"SELECT model_id, mae FROM ({REGRESSION_REPORT_SQL})"
R2_SQL = f"SELECT model_id, r2 FROM ({REGRESSION_REPORT_SQL})"
REGRESSION_METRICS_SQL = f"SELECT model_id, n, r2, rmse, mae FROM ({REGRESSION_REPORT_SQL})"

PROBABILITY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT p.* FROM predictions p JOIN models m ON p.model_id = m.model_id
           JOIN datasets d ON m.dataset_id = d.dataset_id
           WHERE lower(trim(d.task)) = 'binary' AND p.label IS NOT NULL AND p.probability BETWEEN 0 AND 1),
s AS (SELECT model_id, probability AS p, CAST(label = 1 AS BIGINT) AS y,
        greatest(1e-15, least(1 - 1e-15, probability)) AS q FROM r),
c AS (SELECT model_id, p, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY ALL),
t AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER a AS n_pos, sum(neg) OVER a AS n_neg
      FROM c WINDOW w AS (PARTITION BY model_id ORDER BY p DESC), a AS (PARTITION BY model_id)),
f AS (SELECT *, round(2 * tp / (tp + fp + n_pos), 12) AS f1 FROM t),
b AS (SELECT DISTINCT ON (model_id) model_id, p AS best_threshold, f1 AS best_f1 FROM f ORDER BY model_id, f1 DESC, p DESC),
u AS (SELECT model_id, CASE WHEN any_value(n_pos * n_neg) > 0 THEN sum(pos * (n_neg - fp + neg / 2)) / any_value(n_pos * n_neg) END AS auc FROM f GROUP BY ALL),
l AS (SELECT model_id, count(*) AS n, CAST(sum(y) AS BIGINT) AS n_positive,
        avg(CASE WHEN y = 1 THEN -ln(CASE WHEN p IN (0, 1) THEN q ELSE p END) ELSE -ln(1 - CASE WHEN p IN (0, 1) THEN q ELSE p END) END) AS log_loss,
        coalesce(2 * count_if(y = 1 AND p >= 0.5) / nullif(count_if(p >= 0.5) + sum(y), 0), 0) AS f1_at_half FROM s GROUP BY ALL)
SELECT * FROM l JOIN u USING (model_id) JOIN b USING (model_id)
"""

MODEL_AUDIT_SQL = f"""
WITH e AS (SELECT row_id, min(ingested_at) AS first_ingested FROM feature_rows GROUP BY row_id),
s AS (SELECT p.model_id, coalesce(e.first_ingested <= m.trained_at, false) AS seen, p.label, p.prediction, c.label AS y, lower(trim(d.task)) AS task
      FROM (SELECT DISTINCT * FROM predictions) p JOIN models m ON p.model_id = m.model_id JOIN datasets d ON m.dataset_id = d.dataset_id
      JOIN ({ingest.CURRENT_ROWS_SQL}) c ON p.row_id = c.row_id JOIN e ON p.row_id = e.row_id
      WHERE lower(trim(d.task)) IN ('binary', 'multiclass', 'regression') AND isfinite(p.prediction) AND isfinite(c.label))
SELECT model_id, seen, count(*) AS n, count_if(label IS DISTINCT FROM y) AS n_relabeled,
       CASE WHEN any_value(task) = 'regression' THEN 'r2' ELSE 'accuracy' END AS metric,
       CASE WHEN any_value(task) <> 'regression' THEN avg(CAST(prediction = y AS DOUBLE))
            WHEN min(y) = max(y) THEN 0.0 ELSE 1 - avg((y - prediction) ^ 2) / var_pop(y) END AS score
FROM s GROUP BY model_id, seen
"""
