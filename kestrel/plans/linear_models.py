"""Jobs that fit, trace and apply the batch linear and logistic models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import sigmoid
from kestrel.operators import linear
from kestrel.plans import ingest
from kestrel.plans.workspace import Workspace

REGRESSION_KINDS = ("linear", "ridge", "lasso")
# Constructor defaults of the gradient-trained models.
DEFAULT_LR = 0.01
DEFAULT_LAMBDA = 0.0
DEFAULT_EPOCHS = 100

WEIGHT_SCHEMA = "model_id bigint, term string, weight double, diverged boolean"
LOSS_SCHEMA = "model_id bigint, epoch int, loss double"


def model_settings(ws: Workspace, kinds, mode: str | None = "batch") -> dict:
    """Settings per model id for valid models of ``kinds`` (a small driver-side dict)."""
    models = ingest.valid_models(ws, *kinds, mode=mode).join(
        ws.table("datasets").select("dataset_id", "n_features"), "dataset_id")
    out = {}
    for r in models.collect():
        out[r["model_id"]] = (r["dataset_id"], linear.Settings(
            kind=r["model_type"],
            lr=DEFAULT_LR if r["lr"] is None else r["lr"],
            lam=DEFAULT_LAMBDA if r["lambda"] is None else r["lambda"],
            epochs=DEFAULT_EPOCHS if r["epochs"] is None else r["epochs"],
            width=r["n_features"]))
    return out


def label_means(ws: Workspace, dataset_ids) -> dict:
    rows = (ingest.training(ws).filter(F.col("dataset_id").isin(list(dataset_ids)))
            .groupBy("dataset_id").agg(F.avg("label").alias("m")).collect())
    return {r["dataset_id"]: r["m"] for r in rows}


def regression_fits(ws: Workspace) -> dict:
    """Fits of every batch linear, ridge and lasso model, from one moments aggregate."""
    def compute():
        settings = model_settings(ws, REGRESSION_KINDS)
        ds_ids = sorted({ds for ds, _ in settings.values()})
        if not ds_ids:
            return {}
        rows = ingest.scaled_training(ws).filter(F.col("dataset_id").isin(ds_ids))
        moments = linear.regression_moments(rows, label_means(ws, ds_ids))
        return {mid: (ds, linear.batch_regression(moments[ds], s))
                for mid, (ds, s) in settings.items() if ds in moments}
    return ws.memo("regression_fits", compute)


def regression_weights(ws: Workspace, kind: str) -> DataFrame:
    def build():
        settings = model_settings(ws, (kind,))
        fits = {m: f for m, (_, f) in regression_fits(ws).items() if m in settings}
        return linear.weight_rows(fits)
    return ws.stored_rows(f"{kind}_weights", build, WEIGHT_SCHEMA)


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of every batch linear regression model, in standardized space."""
    return regression_weights(Workspace(spark, data_dir), "linear")


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of every batch ridge model (penalty in the gradient and the decay)."""
    return regression_weights(Workspace(spark, data_dir), "ridge")


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of every batch lasso model (sign penalty in the gradient plus decay)."""
    return regression_weights(Workspace(spark, data_dir), "lasso")


def regression_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss after each epoch of every batch linear, ridge and lasso model."""
    ws = Workspace(spark, data_dir)
    return ws.stored_rows("regression_losses", lambda: linear.loss_rows(
        {m: f for m, (_, f) in regression_fits(ws).items()}), LOSS_SCHEMA)


def _weight_arrays(weights: DataFrame) -> DataFrame:
    """(model_id, wb) with wb = [w0, ..., w{d-1}, bias] for models that did not diverge."""
    ordered = weights.filter(~F.col("diverged")).withColumn(
        "pos", F.when(F.col("term") == "bias", F.lit(1 << 30))
        .otherwise(F.substring("term", 2, 10).cast("int")))
    packed = ordered.groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "weight"))).alias("t"))
    return packed.select("model_id", F.col("t.weight").alias("wb"))


def scored_requests(ws: Workspace, weights: DataFrame) -> DataFrame:
    """Accepted requests of the models in ``weights`` with ``margin`` = w.z + b."""
    arrays = _weight_arrays(weights)
    reqs = ingest.scaled_requests(ws, arrays)
    return reqs.join(arrays, "model_id").withColumn(
        "margin", linear.margin(F.col("z"), F.col("wb")))


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """w.z + b for accepted requests sent to fitted linear, ridge or lasso models."""
    ws = Workspace(spark, data_dir)
    weights = (regression_weights(ws, "linear")
               .unionByName(regression_weights(ws, "ridge"))
               .unionByName(regression_weights(ws, "lasso")))
    return scored_requests(ws, weights).select("request_id", "model_id",
                                               F.col("margin").alias("prediction"))


def logistic_fits(ws: Workspace) -> dict:
    """Fits of every batch logistic model.

    Rows are kept once per dataset, in parts of a bounded number of feature
    values; each pass joins them with the models that train on them.
    """
    def compute():
        settings = model_settings(ws, ("logistic",))
        if not settings:
            return {}
        links = ws.spark.createDataFrame([(m, ds) for m, (ds, _) in settings.items()],
                                         "model_id bigint, dataset_id bigint")
        used = F.col("dataset_id").isin(sorted({ds for ds, _ in settings.values()}))
        values = ingest.summary(ws).where(used).agg(F.sum("n")).first()[0] or 0
        parts = max(ws.spark.sparkContext.defaultParallelism, values // linear.LOCAL_FIT_VALUES)
        base = (ingest.scaled_training(ws).where(used).select("dataset_id", "row_id", "z", "label")
                .repartition(parts).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            rows = base.join(F.broadcast(links), "dataset_id").select("model_id", "row_id", "z", "label")
            return linear.fit_by_size(rows, {m: s for m, (_, s) in settings.items()},
                                      linear.logistic_numpy, linear.logistic_batch)
        finally:
            base.unpersist()
    return ws.memo("logistic_fits", compute)


def logistic_weights(ws: Workspace) -> DataFrame:
    return ws.stored_rows("logistic_weights", lambda: linear.weight_rows(logistic_fits(ws)),
                          WEIGHT_SCHEMA)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of every batch logistic regression model, in standardized space."""
    return logistic_weights(Workspace(spark, data_dir))


def logistic_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy after each epoch of every batch logistic model."""
    ws = Workspace(spark, data_dir)
    return ws.stored_rows("logistic_losses", lambda: linear.loss_rows(logistic_fits(ws)),
                          LOSS_SCHEMA)


def logistic_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability for accepted requests sent to fitted logistic models."""
    ws = Workspace(spark, data_dir)
    return scored_requests(ws, logistic_weights(ws)).select(
        "request_id", "model_id", sigmoid(F.col("margin")).alias("probability"))


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.0 when the class-1 probability is at least 0.5, else 0.0."""
    ws = Workspace(spark, data_dir)
    p = sigmoid(F.col("margin"))
    return scored_requests(ws, logistic_weights(ws)).select(
        "request_id", "model_id", F.when(p >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
        .alias("prediction"))
