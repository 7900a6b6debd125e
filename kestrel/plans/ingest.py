"""Ingest jobs: current rows, validation, the training set and model settings.

These jobs build the tables that every model trains and scores on. Each
builder is memoized per session by the ``Workspace`` and written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators import cleaning, stats
from kestrel.plans.workspace import Workspace

CURRENT_COLUMNS = ["row_id", "dataset_id", "observed_at", "ingested_at", "source",
                   "features", "label", "n_versions"]
TRAINING_COLUMNS = ["row_id", "dataset_id", "task", "observed_at", "features", "label"]


# Shared tables -------------------------------------------------------------

def current(ws: Workspace) -> DataFrame:
    return ws.stored("current_rows",
                     lambda: cleaning.current_feature_rows(ws.table("feature_rows")))


def checked(ws: Workspace) -> DataFrame:
    return cleaning.checked_rows(current(ws), ws.table("datasets"))


def quarantined(ws: Workspace) -> DataFrame:
    return ws.stored("quarantine", lambda: cleaning.quarantine(checked(ws)))


def training(ws: Workspace) -> DataFrame:
    built = ws.stored("training_rows", lambda: cleaning.clean_rows(checked(ws)),
                      partition_by=["dataset_id"])
    return built.select(*TRAINING_COLUMNS)


def summary(ws: Workspace) -> DataFrame:
    return ws.stored("feature_summary", lambda: stats.feature_summary(training(ws)))


def scaler(ws: Workspace) -> DataFrame:
    return stats.standard_scaler(summary(ws))


def scaled_training(ws: Workspace) -> DataFrame:
    """Training rows with ``z``, the features standardized by the dataset's scaler."""
    return ws.stored("scaled_training",
                     lambda: stats.apply_standard_scaler(training(ws), scaler(ws)))


def params(ws: Workspace) -> DataFrame:
    return ws.stored("model_params", lambda: cleaning.parse_model_params(ws.table("models")))


def valid_models(ws: Workspace, *types: str, mode: str | None = None) -> DataFrame:
    p = params(ws).filter(F.col("valid") & F.col("model_type").isin(*types))
    if mode is not None:
        p = p.filter(F.col("mode") == mode)
    return p


def requests(ws: Workspace) -> DataFrame:
    return ws.stored("checked_requests", lambda: cleaning.checked_requests(
        ws.table("score_requests"), ws.table("models"), ws.table("datasets")))


def accepted_requests(ws: Workspace) -> DataFrame:
    return requests(ws).filter(F.col("status") == "accepted").select(
        "request_id", "model_id", "dataset_id", "requested_at", "received_at", "features")


def scaled_requests(ws: Workspace, models: DataFrame) -> DataFrame:
    """Accepted requests of ``models`` with ``z`` from their dataset's scaler."""
    reqs = accepted_requests(ws).join(models.select("model_id"), "model_id", "left_semi")
    return stats.apply_standard_scaler(reqs, scaler(ws))


# Jobs ----------------------------------------------------------------------

def feature_rows_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every row_id, with its number of distinct deliveries."""
    return current(Workspace(spark, data_dir)).select(*CURRENT_COLUMNS)


def feature_rows_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows unfit for training, each with the first failing check."""
    return quarantined(Workspace(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows that pass every check, with their dataset's task."""
    return training(Workspace(spark, data_dir))


def model_params_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model settings parsed from the JSON parameter text."""
    return params(Workspace(spark, data_dir))


def score_requests_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without client retries, accepted or with the reason for rejection."""
    return requests(Workspace(spark, data_dir)).select(
        "request_id", "model_id", "dataset_id", "requested_at", "received_at", "status")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery, version, validity and lateness counts per dataset."""
    ws = Workspace(spark, data_dir)
    fr = ws.table("feature_rows").select("dataset_id", "row_id", "ingested_at", "observed_at")
    late = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")) > F.lit(86_400_000_000)
    versions = (fr.repartition("dataset_id", "row_id")
                .groupBy("dataset_id", "row_id", "ingested_at")
                .agg(F.count(F.lit(1)).alias("copies"), F.max(late.cast("int")).alias("late"),
                     F.min("observed_at").alias("lo"), F.max("observed_at").alias("hi")))
    per_row = (versions.groupBy("dataset_id", "row_id")
               .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
                    F.sum("late").alias("late"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    deliveries = (per_row.groupBy("dataset_id")
                  .agg(F.sum("copies").alias("n_deliveries"),
                       F.sum("versions").alias("n_distinct"),
                       F.count(F.lit(1)).alias("n_row_ids"),
                       F.sum("late").alias("n_late"),
                       F.min("lo").alias("first_observed"), F.max("hi").alias("last_observed")))
    valid = training(ws).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_valid"))
    quar = quarantined(ws).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_quarantined"))
    ids = (ws.table("datasets").select("dataset_id")
           .unionByName(deliveries.select("dataset_id")).distinct())
    out = (ids.join(deliveries, "dataset_id", "left").join(valid, "dataset_id", "left")
           .join(quar, "dataset_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dataset_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in
          ("n_deliveries", "n_distinct", "n_row_ids", "n_valid", "n_quarantined", "n_late")],
        "first_observed", "last_observed")


def _label_counts(ws: Workspace) -> DataFrame:
    rows = training(ws).filter(F.col("task").isin(*cleaning.CLASSIFICATION_TASKS))
    return rows.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("n"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts, shares and the majority label per classification dataset."""
    counts = _label_counts(Workspace(spark, data_dir))
    per_ds = Window.partitionBy("dataset_id")
    rank = Window.partitionBy("dataset_id").orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.select(
        "dataset_id", "label", "n",
        (F.col("n") / F.sum("n").over(per_ds)).alias("share"),
        (F.row_number().over(rank) == 1).alias("is_majority"))


def group_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini impurity and majority label of each classification dataset."""
    counts = _label_counts(Workspace(spark, data_dir))
    totals = counts.groupBy("dataset_id").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "dataset_id")
            .groupBy("dataset_id")
            .agg(F.first("total").alias("n"),
                 (F.lit(1.0) - F.sum((F.col("n") / F.col("total")) ** 2)).alias("gini"),
                 F.min(F.struct((-F.col("n")).alias("neg"), F.col("label")))["label"]
                 .alias("majority_label"))
            .select("dataset_id", F.col("n").cast("bigint").alias("n"), "gini",
                    "majority_label"))


# Reference SQL (DuckDB, tables as views under their names) -------------------

# The latest delivery per row_id and its number of distinct deliveries.
CURRENT_ROWS_SQL = """
WITH v AS (
  SELECT row_id, count(DISTINCT ingested_at) AS n_versions, max(ingested_at) AS latest
  FROM feature_rows GROUP BY row_id)
SELECT DISTINCT ON (f.row_id) f.row_id, f.dataset_id, f.observed_at, f.ingested_at, f.source,
       f.features, f.label, v.n_versions
FROM feature_rows f JOIN v ON f.row_id = v.row_id AND f.ingested_at = v.latest
ORDER BY f.row_id
"""

# Current rows with the first failing training check (null when clean).
CHECKED_ROWS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
ds AS (SELECT dataset_id, lower(trim(task)) AS task, n_features, n_classes FROM datasets)
SELECT c.row_id, c.dataset_id, ds.task, c.observed_at, c.features, c.label,
  CASE
    WHEN ds.dataset_id IS NULL THEN 'unknown_dataset'
    WHEN c.features IS NULL THEN 'null_features'
    WHEN len(c.features) <> ds.n_features THEN 'wrong_width'
    WHEN list_count(c.features) < len(c.features) THEN 'null_value'
    WHEN len(list_filter(c.features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
    WHEN c.label IS NULL AND ds.task <> 'clustering' THEN 'missing_label'
    WHEN c.label IS NOT NULL AND (
         (ds.task = 'binary' AND (isnan(c.label) OR c.label NOT IN (0.0, 1.0)))
      OR (ds.task = 'multiclass' AND (isnan(c.label) OR isinf(c.label) OR ds.n_classes IS NULL
          OR c.label <> floor(c.label) OR c.label < 0 OR c.label >= ds.n_classes))
      OR (ds.task = 'regression' AND (isnan(c.label) OR isinf(c.label)))) THEN 'bad_label'
  END AS reason
FROM cur c LEFT JOIN ds ON c.dataset_id = ds.dataset_id
"""

QUARANTINE_SQL = f"""
SELECT row_id, dataset_id, reason FROM ({CHECKED_ROWS_SQL}) WHERE reason IS NOT NULL
"""

TRAINING_ROWS_SQL = f"""
SELECT row_id, dataset_id, task, observed_at, features,
       CASE WHEN task = 'clustering' THEN NULL ELSE label END AS label
FROM ({CHECKED_ROWS_SQL}) WHERE reason IS NULL
"""

# Earliest delivery per request_id with the first failing check, or 'accepted'.
CHECKED_REQUESTS_SQL = """
WITH kept AS (
  SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id, received_at)
SELECT k.request_id, k.model_id, m.dataset_id, k.requested_at, k.received_at,
  CASE
    WHEN m.model_id IS NULL THEN 'unknown_model'
    WHEN k.features IS NULL THEN 'null_features'
    WHEN d.n_features IS NULL OR len(k.features) <> d.n_features THEN 'wrong_width'
    WHEN list_count(k.features) < len(k.features)
      OR len(list_filter(k.features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'bad_value'
    ELSE 'accepted'
  END AS status
FROM kept k LEFT JOIN models m ON k.model_id = m.model_id
LEFT JOIN datasets d ON m.dataset_id = d.dataset_id
"""

CLASS_BALANCE_SQL = f"""
WITH c AS (
  SELECT dataset_id, label, count(*) AS n FROM ({TRAINING_ROWS_SQL})
  WHERE task IN ('binary', 'multiclass') GROUP BY dataset_id, label)
SELECT dataset_id, label, n, n / sum(n) OVER (PARTITION BY dataset_id) AS share,
       row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, label) = 1 AS is_majority
FROM c
"""

GROUP_IMPURITY_SQL = f"""
WITH c AS (
  SELECT dataset_id, label, count(*) AS n FROM ({TRAINING_ROWS_SQL})
  WHERE task IN ('binary', 'multiclass') GROUP BY dataset_id, label),
t AS (SELECT dataset_id, sum(n) AS total FROM c GROUP BY dataset_id)
SELECT c.dataset_id, CAST(t.total AS BIGINT) AS n,
       1 - sum((c.n / t.total) * (c.n / t.total)) AS gini,
       arg_min(c.label, (-c.n, c.label)) AS majority_label
FROM c JOIN t USING (dataset_id) GROUP BY c.dataset_id, t.total
"""
