"""Hold-out evaluation of batch logistic regression on every binary dataset.

Per binary dataset: the seeded exact-size split, a standard scaler fitted on
the training rows only, ten epochs of batch logistic regression (lr 1, no
penalty), predictions on the test rows and a one-row report. Every dataset
is handled by the same Spark jobs: one for the scaler, one per epoch for
all datasets' gradients, and one for the report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import sigmoid
from kestrel.operators import linear, metrics, stats
from kestrel.plans import features, ingest
from kestrel.plans.workspace import Workspace

HOLDOUT_LR = 1.0
HOLDOUT_LAMBDA = 0.0
HOLDOUT_EPOCHS = 10


def train_and_evaluate(spark: SparkSession, data_dir: str, lr: float = HOLDOUT_LR,
                       lam: float = HOLDOUT_LAMBDA, epochs: int = HOLDOUT_EPOCHS,
                       test_size: float = features.TEST_SIZE,
                       seed: int = features.SPLIT_SEED) -> DataFrame:
    """Split, scale on train rows, fit logistic regression, score test rows, report."""
    ws = Workspace(spark, data_dir)
    rows = ingest.training(ws).filter(F.col("task") == "binary")
    split = features.train_test_split(spark, data_dir, test_size, seed)
    rows = rows.join(split.select("row_id", "is_test"), "row_id")
    train = rows.filter(~F.col("is_test"))
    scaler = ws.stored(f"holdout_scaler_{seed}_{test_size}", lambda: stats.standard_scaler(
        stats.feature_summary(train)))
    scaled = stats.apply_standard_scaler(rows, scaler).select(
        "dataset_id", "row_id", "is_test", "z", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        widths = {r["dataset_id"]: r["n_features"] for r in
                  ws.table("datasets").filter(F.lower(F.trim("task")) == "binary")
                  .select("dataset_id", "n_features").collect()}
        settings = {ds: linear.Settings("logistic", lr=lr, lam=lam, epochs=epochs, width=d)
                    for ds, d in widths.items()}
        train_rows = scaled.filter(~F.col("is_test")).select(
            F.col("dataset_id").alias("model_id"), "row_id", "z", "label")
        fits = linear.fit_by_size(train_rows, settings, linear.logistic_numpy,
                                  linear.logistic_batch)
        fitted = {k: f for k, f in fits.items() if not f.diverged}
        report = ws.stored(f"holdout_report_{seed}_{test_size}_{lr}_{lam}_{epochs}",
                           lambda: _report(ws, scaled, fitted, fits))
    finally:
        scaled.unpersist()
    return report


def _report(ws: Workspace, scaled: DataFrame, fitted: dict, fits: dict) -> DataFrame:
    spark = ws.spark
    test = scaled.filter(F.col("is_test"))
    wb = F.element_at(linear.weight_map(fitted), F.col("dataset_id")) if fitted else F.lit(None)
    p = sigmoid(linear.margin(F.col("z"), wb))
    scored = test.withColumn("prediction", F.when(p >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
    counts = metrics.classification_metrics(
        metrics.classification_counts(scored, keys=("dataset_id",)))
    label_n = test.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("c"))
    majority = (label_n.withColumn("total", F.sum("c").over(Window.partitionBy("dataset_id")))
                .groupBy("dataset_id").agg((F.max("c") / F.first("total")).alias("majority_share")))
    sizes = scaled.groupBy("dataset_id").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test"))
    model_rows = [(ds, None if f.diverged else [float(x) for x in f.weights],
                   None if f.diverged else float(f.bias)) for ds, f in fits.items()]
    models = spark.createDataFrame(model_rows, "dataset_id bigint, weights array<double>, bias double")
    binary = ws.table("datasets").filter(F.lower(F.trim("task")) == "binary").select("dataset_id")
    none = F.lit(0).cast("bigint")
    sizes = binary.join(sizes, "dataset_id", "left").select(
        "dataset_id", *[F.coalesce(c, none).alias(c) for c in ("n_train", "n_test")])
    out = (sizes.join(models, "dataset_id", "left").join(counts, "dataset_id", "left")
           .join(majority, "dataset_id", "left"))
    return out.select(
        "dataset_id", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
        "weights", "bias", *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
        "accuracy", "precision", "recall", "f1", "majority_share")
