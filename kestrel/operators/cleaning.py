"""Turning raw deliveries into clean, current tables.

Feature rows arrive more than once: exact repeats of a delivery and later
corrections. A delivery is identified by ``(row_id, ingested_at)`` (rows
equal in both are copies), and the current version of a row is its latest
delivery. Scoring requests are retried by clients; the earliest arrival is
kept. Both merges shuffle once, by the row or request id, and no key can hold
more than its own versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import has_non_finite, has_null

FEATURE_ROW_COLUMNS = ["row_id", "dataset_id", "observed_at", "ingested_at",
                       "source", "features", "label"]
MODEL_TYPES = ("linear", "ridge", "lasso", "logistic", "svm", "tree",
               "naive_bayes", "knn", "kmeans")
CLASSIFICATION_TASKS = ("binary", "multiclass")


def current_feature_rows(feature_rows: DataFrame) -> DataFrame:
    """One row per row_id: its latest delivery plus ``n_versions``.

    ``n_versions`` counts distinct deliveries, i.e. distinct ingested_at
    values, so applying the merge again to its own output together with any
    earlier deliveries changes nothing.
    """
    deliveries = Window.partitionBy("row_id").orderBy("ingested_at")
    ranked = feature_rows.select(*FEATURE_ROW_COLUMNS,
                                 F.dense_rank().over(deliveries).cast("bigint").alias("n_versions"),
                                 F.lead(F.lit(True)).over(deliveries).alias("_followed"))
    return ranked.filter(F.col("_followed").isNull()).drop("_followed")


def normalized_datasets(datasets: DataFrame) -> DataFrame:
    return datasets.select(
        "dataset_id", F.lower(F.trim("task")).alias("task"),
        "n_features", "n_classes")


def rejection_reason(task, n_features, n_classes, features, label, known):
    """The first failing training check of a current row, or null."""
    label_is_int = (label == F.floor(label))
    finite_label = ~F.isnan(label) & (F.abs(label) != F.lit(float("inf")))
    bad_label = (
        F.when(task == "binary", ~label.isin(0.0, 1.0) | F.isnan(label))
        .when(task == "multiclass",
              ~finite_label | ~label_is_int | (label < 0) | (label >= n_classes)
              | n_classes.isNull())
        .when(task == "regression", ~finite_label)
        .otherwise(F.lit(False)))
    return (F.when(~known, F.lit("unknown_dataset"))
            .when(features.isNull(), F.lit("null_features"))
            .when(F.size(features) != n_features, F.lit("wrong_width"))
            .when(has_null(features), F.lit("null_value"))
            .when(has_non_finite(features), F.lit("non_finite"))
            .when(label.isNull() & (task != "clustering"), F.lit("missing_label"))
            .when(label.isNotNull() & bad_label, F.lit("bad_label")))


def checked_rows(current: DataFrame, datasets: DataFrame) -> DataFrame:
    """Current rows with their dataset's task and a ``reason`` (null = clean)."""
    ds = normalized_datasets(datasets).withColumn("_known", F.lit(True))
    joined = current.join(ds, "dataset_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.withColumn(
        "reason", rejection_reason(F.col("task"), F.col("n_features"), F.col("n_classes"),
                                   F.col("features"), F.col("label"), known))


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("row_id", "dataset_id", "reason")


def clean_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        "row_id", "dataset_id", "task", "observed_at", "features",
        F.when(F.col("task") == "clustering", F.lit(None).cast("double"))
        .otherwise(F.col("label")).alias("label"))


def parse_model_params(models: DataFrame) -> DataFrame:
    """Typed settings from each model's JSON parameter text."""
    schema = ("mode string, lr double, batch_size int, lambda double, epochs int, "
              "max_depth int, min_samples_split int, k int, distance string, "
              "max_iter int, n_restarts int, init string")
    p = F.from_json(F.col("params"), schema)
    model_type = F.lower(F.trim("model_type"))
    parses = F.json_object_keys(F.col("params")).isNotNull()

    def text(name):
        return F.lower(F.trim(p[name]))

    return models.select(
        "model_id", "dataset_id", model_type.alias("model_type"),
        text("mode").alias("mode"), p["lr"].alias("lr"), p["batch_size"].alias("batch_size"),
        p["lambda"].alias("lambda"), p["epochs"].alias("epochs"),
        p["max_depth"].alias("max_depth"), p["min_samples_split"].alias("min_samples_split"),
        p["k"].alias("k"), text("distance").alias("distance"), p["max_iter"].alias("max_iter"),
        p["n_restarts"].alias("n_restarts"), text("init").alias("init"),
        (parses & model_type.isin(*MODEL_TYPES)).alias("valid"))


def earliest_requests(score_requests: DataFrame) -> DataFrame:
    """Per request_id the delivery with the earliest received_at."""
    rest = [c for c in score_requests.columns if c != "request_id"]
    kept = (score_requests.groupBy("request_id")
            .agg(F.min_by(F.struct(*rest), "received_at").alias("r")))
    return kept.select("request_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def checked_requests(score_requests: DataFrame, models: DataFrame,
                     datasets: DataFrame) -> DataFrame:
    """Deduplicated requests with their model's dataset and a status."""
    kept = earliest_requests(score_requests)
    m = models.select("model_id", "dataset_id", F.lit(True).alias("_known"))
    d = datasets.select("dataset_id", "n_features")
    joined = kept.join(m, "model_id", "left").join(d, "dataset_id", "left")
    feats = F.col("features")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_model"))
              .when(feats.isNull(), F.lit("null_features"))
              .when(F.col("n_features").isNull() | (F.size(feats) != F.col("n_features")),
                    F.lit("wrong_width"))
              .when(has_null(feats) | has_non_finite(feats), F.lit("bad_value"))
              .otherwise(F.lit("accepted")))
    return joined.select("request_id", "model_id", "dataset_id", "requested_at",
                         "received_at", "features", status.alias("status"))
