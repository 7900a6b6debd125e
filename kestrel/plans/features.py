"""Feature statistics, scaling, selection and splitting jobs per dataset."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import array_sum, dot
from kestrel.operators import sampling, stats
from kestrel.plans import ingest
from kestrel.plans.workspace import Workspace

SPLIT_SEED = 42
TEST_SIZE = 0.2
TRAIN_FRACTION = 0.8
SINGULAR_RCOND = 1e-12


def standard_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and feature: mean, population deviation (1 if constant), n."""
    return ingest.scaler(Workspace(spark, data_dir))


def standard_scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row standardized with its dataset's scaler."""
    return ingest.scaled_training(Workspace(spark, data_dir)).select("dataset_id", "row_id", "z")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scaled onto [0, 1] per feature; a constant feature gives 0."""
    ws = Workspace(spark, data_dir)
    return stats.minmax_scaled(ingest.training(ws), ingest.summary(ws))


def zscore_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores from the dataset's own statistics; null for a constant feature."""
    ws = Workspace(spark, data_dir)
    return stats.zscores(ingest.training(ws), ingest.summary(ws))


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each feature per dataset."""
    return ingest.summary(Workspace(spark, data_dir)).select("dataset_id", "feature_idx",
                                                             "mean", "n")


def feature_stddevs(spark: SparkSession, data_dir: str, centers: DataFrame | None = None
                    ) -> DataFrame:
    """Root mean squared deviation about ``centers`` (default: the feature means)."""
    return stats.deviations_about(ingest.training(Workspace(spark, data_dir)), centers)


def variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each feature per dataset."""
    s = ingest.summary(Workspace(spark, data_dir))
    return s.select("dataset_id", "feature_idx",
                    F.when(F.col("min") == F.col("max"), F.lit(0.0))
                    .otherwise(F.col("var_pop")).alias("variance"))


def _covariance(ws: Workspace) -> DataFrame:
    return ws.stored("covariance", lambda: stats.centered_covariance(
        ingest.training(ws), ingest.summary(ws)))


def covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population covariance of every feature pair i <= j per dataset."""
    return _covariance(Workspace(spark, data_dir))


def reciprocal_condition(c: np.ndarray) -> float:
    """Smallest by largest eigenvalue of a covariance matrix; 0 for a zero matrix."""
    values = np.linalg.eigvalsh(c)
    return float(max(values[0], 0.0) / values[-1]) if values[-1] > 0 else 0.0


def _invert_all(cov_rows) -> tuple[list, list]:
    """Invert each dataset's d x d covariance; report singular ones."""
    by_ds: dict[int, list] = {}
    for r in cov_rows:
        by_ds.setdefault(r["dataset_id"], []).append((r["i"], r["j"], r["covariance"]))
    cells, singular = [], []
    for ds, entries in by_ds.items():
        d = 1 + max(max(i, j) for i, j, _ in entries)
        c = np.zeros((d, d))
        for i, j, v in entries:
            c[i, j] = c[j, i] = v
        try:
            inv = np.linalg.inv(c)
            if not np.all(np.isfinite(inv)) or reciprocal_condition(c) < SINGULAR_RCOND:
                raise np.linalg.LinAlgError("ill conditioned")
        except np.linalg.LinAlgError:
            singular.append((ds, d, reciprocal_condition(c)))
            continue
        cells.extend((ds, i, j, float(inv[i, j])) for i in range(d) for j in range(d))
    return cells, singular


def precision_matrices(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Inverse covariance cells per dataset, and the table of singular datasets.

    The O(n d²) work is the covariance aggregate; only the d x d results
    (one per dataset) reach the driver to be inverted.
    """
    def build():
        return _invert_all(_covariance(ws).collect())

    cache: dict = {}

    def part(idx):
        if "v" not in cache:
            cache["v"] = build()
        return cache["v"][idx]

    cells = ws.stored_rows("precision_matrix", lambda: part(0),
                           "dataset_id bigint, i int, j int, value double")
    singular = ws.stored_rows("singular_datasets", lambda: part(1),
                              "dataset_id bigint, n_features int, reciprocal_condition double")
    return cells, singular


def precision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse population covariance per dataset; singular datasets are reported aside."""
    return precision_matrices(Workspace(spark, data_dir))[0]


def singular_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets whose covariance matrix has no inverse, with their constant features."""
    ws = Workspace(spark, data_dir)
    constant = F.when(F.col("min") == F.col("max"), F.col("feature_idx"))
    found = ingest.summary(ws).groupBy("dataset_id").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(constant)).alias("constant_features"))
    return precision_matrices(ws)[1].join(found, "dataset_id").select(
        "dataset_id", "n", "n_features", "constant_features", "reciprocal_condition")


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each dataset by how much they tell about the label.

    ``strength`` is the share of a feature's variation that lies between the
    classes, or its squared correlation with a numeric label.
    """
    ws = Workspace(spark, data_dir)
    rows = ingest.training(ws).where(F.col("label").isNotNull())
    classes = stats.feature_summary(rows.where(F.col("task") != "regression"), ("dataset_id", "label"))
    whole = Window.partitionBy("dataset_id", "feature_idx")
    centred = classes.withColumn("center", F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole))
    between = F.sum(F.col("n") * (F.col("mean") - F.col("center")) ** 2)
    by_class = centred.groupBy("dataset_id", "feature_idx").agg(
        F.sum("n").alias("n"), (between / (between + F.sum(F.col("n") * F.col("var_pop")))).alias("share"),
        ((F.min("min") == F.max("max")) | (F.count("*") == 1)).alias("constant"))
    cells = stats.feature_cells(rows.where(F.col("task") == "regression"), ("dataset_id", "label"))
    by_value = cells.groupBy("dataset_id", F.col("feature_idx").cast("int").alias("feature_idx")).agg(
        F.count("*").alias("n"), (F.corr("x", "label") ** 2).alias("share"),
        ((F.min("x") == F.max("x")) | (F.min("label") == F.max("label"))).alias("constant"))
    strength = F.when(F.col("constant"), 0.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0)))
    ranked = by_class.unionByName(by_value).select("dataset_id", "feature_idx", "n", strength.alias("strength"))
    best = Window.partitionBy("dataset_id").orderBy(F.round("strength", 9).desc(), "feature_idx")
    return ranked.withColumn("rank", F.row_number().over(best))


#: One row in a thousand of a normally distributed dataset lies farther out than its limit; this many deviations.
OUTLIER_DEVIATIONS = 3.09


def outlier_limit(m: int) -> float:
    """Distance that one normally distributed row in a thousand exceeds in ``m`` dimensions (Wilson and Hilferty)."""
    return float(m * (1 - 2 / (9 * m) + OUTLIER_DEVIATIONS * np.sqrt(2 / (9 * m))) ** 3) ** 0.5


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every training row from its dataset's usual pattern, and whether it is an outlier.

    The distance takes into account how the features vary together
    (Mahalanobis). Constant features are left out; without an invertible
    covariance there is no distance.
    """
    ws = Workspace(spark, data_dir)

    def patterns() -> list:
        matrices: dict = {}
        for r in _covariance(ws).collect():  # one d x d matrix per dataset
            matrices.setdefault(r["dataset_id"], {})[r["i"], r["j"]] = r["covariance"]
        constant: dict = {}
        for r in ingest.summary(ws).where("min = max").select("dataset_id", "feature_idx").collect():
            constant.setdefault(r["dataset_id"], set()).add(r["feature_idx"])
        result = []
        for dataset, cells in matrices.items():
            kept = [j for j in range(1 + max(j for _, j in cells)) if j not in constant.get(dataset, ())]
            c = np.array([[cells[min(i, j), max(i, j)] for j in kept] for i in kept])
            inverse = None
            if kept:
                deviation = np.sqrt(np.diag(c))
                c = c / np.outer(deviation, deviation)
                inverse = np.linalg.inv(c).tolist() if reciprocal_condition(c) >= SINGULAR_RCOND else None
            result.append((dataset, kept, inverse, outlier_limit(len(kept)) if kept else None))
        return result

    table = ws.stored_rows("dataset_patterns", patterns, "dataset_id bigint, kept array<int>, inverse array<array<double>>, far double")
    rows = ingest.scaled_training(ws).join(F.broadcast(table), "dataset_id")
    rows = rows.withColumn("own", F.transform("kept", lambda j: F.get("z", j)))
    square = array_sum(F.zip_with("own", "inverse", lambda x, line: x * dot(F.col("own"), line)))
    distance = F.sqrt(F.greatest(square, F.lit(0.0)))
    return rows.withColumn("distance", F.when(F.col("inverse").isNotNull(), distance)).select(
        "dataset_id", "row_id", "distance", (F.col("distance") > F.col("far")).alias("outlier"))


#: Limits beyond which requests count as drifted: shift of the mean in training deviations, and ratio of the spreads.
DRIFT_SHIFT = 0.5
DRIFT_SPREAD = 1.5


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each feature in accepted requests against the training rows.

    A feature has drifted when its mean moved by more than DRIFT_SHIFT
    training deviations, or its spread grew or shrank by more than a factor
    DRIFT_SPREAD. A feature that is constant in training drifts as soon as its
    requests vary or differ from it.
    """
    ws = Workspace(spark, data_dir)

    def side(summary: DataFrame, name: str) -> DataFrame:
        constant = F.col("min") == F.col("max")
        return summary.select("dataset_id", "feature_idx", F.col("n").alias(f"n_{name}"),
                              F.when(constant, F.col("min")).otherwise(F.col("mean")).alias(f"{name}_mean"),
                              F.when(constant, 0.0).otherwise(F.col("std_pop")).alias(f"{name}_std"))

    both = side(stats.feature_summary(ingest.accepted_requests(ws)), "request").join(
        side(ingest.summary(ws), "train"), ["dataset_id", "feature_idx"], "full")
    unit = F.when(F.col("train_std") == 0, 1.0).otherwise(F.col("train_std"))
    compared = both.withColumn("mean_shift", (F.col("request_mean") - F.col("train_mean")) / unit).withColumn(
        "spread_ratio", F.when(F.col("train_mean").isNotNull(), F.col("request_std") / unit))
    ratio, moved = F.col("spread_ratio"), F.abs("mean_shift")
    drifted = F.when(F.col("train_std") == 0, (moved > 0) | (ratio > 0)).otherwise(
        (moved > DRIFT_SHIFT) | (ratio > DRIFT_SPREAD) | (ratio < 1 / DRIFT_SPREAD))
    return compared.select(
        "dataset_id", "feature_idx", F.coalesce("n_request", F.lit(0)).alias("n_requests"), "request_mean", "request_std",
        F.coalesce("n_train", F.lit(0)).alias("n_train"), "train_mean", "train_std", "mean_shift", "spread_ratio",
        F.when(F.col("mean_shift").isNotNull(), drifted).alias("drifted"))


def select_row(spark: SparkSession, data_dir: str, row_id: int | None = None) -> DataFrame:
    """The training row with ``row_id`` (by default the smallest row_id)."""
    rows = ingest.training(Workspace(spark, data_dir))
    if row_id is None:
        row_id = rows.agg(F.min("row_id")).first()[0]
    return rows.filter(F.col("row_id") == F.lit(row_id)).select(
        "dataset_id", "row_id", "features", "label")


def select_column(spark: SparkSession, data_dir: str, j: int = 0) -> DataFrame:
    """Feature ``j`` (zero-based) of every training row of datasets wider than j."""
    rows = ingest.training(Workspace(spark, data_dir))
    return rows.filter(F.size("features") > j).select(
        "dataset_id", "row_id", F.col("features")[j].alias("value"))


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """A seeded permutation of each dataset's training rows (position 0..n-1)."""
    rows = ingest.training(Workspace(spark, data_dir))
    ranked = sampling.uniform_positions(rows, ["dataset_id"], "shuffle", seed=seed)
    return ranked.select("dataset_id", "row_id", "position", "features", "label")


def split_assignment(rows: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED,
                     group_cols=("dataset_id",)) -> DataFrame:
    """``is_test`` for exactly floor(n * test_size) rows per group, smallest u('split') first."""
    ranked = sampling.uniform_positions(rows, list(group_cols), "split", seed=seed)
    return ranked.withColumn(
        "is_test", F.col("position") < F.floor(F.col("_n") * F.lit(test_size))).drop("_n")


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded exact-size train/test split of each dataset's training rows."""
    ws = Workspace(spark, data_dir)
    return ws.stored(f"split_{seed}_{test_size}", lambda: split_assignment(
        ingest.training(ws), test_size, seed).select("dataset_id", "row_id", "is_test"))


def ordered_split(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION
                  ) -> DataFrame:
    """The earliest floor(n * fraction) observed rows of each dataset train, the rest test."""
    rows = ingest.training(Workspace(spark, data_dir))
    ranked = sampling.ordered_positions(rows, ["dataset_id"], "observed_at")
    return ranked.select("dataset_id", "row_id",
                         (F.col("position") >= F.floor(F.col("_n") * F.lit(fraction)))
                         .alias("is_test"))


# Reference SQL (DuckDB, tables as views under their names) -------------------

# One row per training row and feature position (0-based).
FEATURE_CELLS_SQL = f"""
SELECT dataset_id, row_id, CAST(j - 1 AS INTEGER) AS feature_idx, features[j] AS x
FROM ({ingest.TRAINING_ROWS_SQL}) t, range(1, len(t.features) + 1) AS r(j)
"""

SCALER_SQL = f"""
SELECT dataset_id, feature_idx, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 1.0 ELSE stddev_pop(x) END AS std, count(*) AS n
FROM ({FEATURE_CELLS_SQL}) GROUP BY dataset_id, feature_idx
"""

FEATURE_MEANS_SQL = f"""
SELECT dataset_id, feature_idx, avg(x) AS mean, count(*) AS n
FROM ({FEATURE_CELLS_SQL}) GROUP BY dataset_id, feature_idx
"""

VARIANCE_SQL = f"""
SELECT dataset_id, feature_idx, CASE WHEN min(x) = max(x) THEN 0.0 ELSE var_pop(x) END AS variance
FROM ({FEATURE_CELLS_SQL}) GROUP BY dataset_id, feature_idx
"""

FEATURE_STDDEVS_SQL = f"""
WITH c AS ({FEATURE_CELLS_SQL}),
m AS (SELECT dataset_id, feature_idx, avg(x) AS center FROM c GROUP BY ALL)
SELECT dataset_id, feature_idx, sqrt(avg((x - center) * (x - center))) AS std
FROM c JOIN m USING (dataset_id, feature_idx) GROUP BY dataset_id, feature_idx
"""

COVARIANCE_SQL = f"""
WITH c AS ({FEATURE_CELLS_SQL}),
m AS (SELECT dataset_id, feature_idx, avg(x) AS mu FROM c GROUP BY ALL),
z AS (SELECT c.dataset_id, c.row_id, c.feature_idx, c.x - m.mu AS v
      FROM c JOIN m USING (dataset_id, feature_idx))
SELECT a.dataset_id, a.feature_idx AS i, b.feature_idx AS j, avg(a.v * b.v) AS covariance
FROM z a JOIN z b ON a.dataset_id = b.dataset_id AND a.row_id = b.row_id
 AND a.feature_idx <= b.feature_idx
GROUP BY a.dataset_id, a.feature_idx, b.feature_idx
"""

SELECT_COLUMN_SQL = f"""
SELECT dataset_id, row_id, features[1] AS value FROM ({ingest.TRAINING_ROWS_SQL})
WHERE len(features) > 0
"""

# The hash uniform u(stream, id) of the splits.
def hash_uniform_sql(stream: str, id_expr: str) -> str:
    return (f"((('0x' || substr(md5('42:{stream}:' || CAST({id_expr} AS VARCHAR)), 1, 13))"
            f"::BIGINT + 0.5) / 4503599627370496.0)")


TRAIN_TEST_SPLIT_SQL = f"""
WITH t AS (SELECT dataset_id, row_id, {hash_uniform_sql('split', 'row_id')} AS u
           FROM ({ingest.TRAINING_ROWS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY u, row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY dataset_id) AS n FROM t)
SELECT dataset_id, row_id, pos < floor(n * 0.2) AS is_test FROM r
"""

SHUFFLE_ROWS_SQL = f"""
SELECT dataset_id, row_id,
       row_number() OVER (PARTITION BY dataset_id
                          ORDER BY {hash_uniform_sql('shuffle', 'row_id')}, row_id) - 1 AS position,
       features, label
FROM ({ingest.TRAINING_ROWS_SQL})
"""

ORDERED_SPLIT_SQL = f"""
WITH r AS (SELECT dataset_id, row_id,
             row_number() OVER (PARTITION BY dataset_id ORDER BY observed_at, row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY dataset_id) AS n FROM ({ingest.TRAINING_ROWS_SQL}))
SELECT dataset_id, row_id, pos >= floor(n * 0.8) AS is_test FROM r
"""


# One row per training row and feature with the row's label.
_LABELED_CELLS_SQL = f"""
SELECT t.dataset_id, t.task, t.label, c.feature_idx, c.x
FROM ({FEATURE_CELLS_SQL}) c JOIN ({ingest.TRAINING_ROWS_SQL}) t ON c.row_id = t.row_id WHERE t.label IS NOT NULL
"""

FEATURE_RANKING_SQL = f"""
WITH c AS ({_LABELED_CELLS_SQL}),
m AS (SELECT dataset_id, feature_idx, avg(x) AS center FROM c GROUP BY ALL),
k AS (SELECT c.dataset_id, c.feature_idx, c.label, count(*) AS n, avg(x) AS mean, any_value(center) AS center
      FROM c JOIN m USING (dataset_id, feature_idx) WHERE task <> 'regression' GROUP BY ALL),
b AS (SELECT dataset_id, feature_idx, sum(n * (mean - center) ^ 2) AS between_labels FROM k GROUP BY ALL),
s AS (SELECT c.dataset_id, c.feature_idx, count(*) AS n,
        CASE WHEN min(x) = max(x) OR min(label) = max(label) THEN 0.0
             WHEN any_value(task) = 'regression' THEN corr(x, label) ^ 2
             ELSE any_value(between_labels) / sum((x - center) ^ 2) END AS strength
      FROM c JOIN m USING (dataset_id, feature_idx) LEFT JOIN b USING (dataset_id, feature_idx) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY round(strength, 9) DESC, feature_idx) AS rank FROM s
"""

REQUEST_DRIFT_SQL = f"""
WITH kept AS (SELECT DISTINCT ON (request_id) request_id, features FROM score_requests ORDER BY request_id, received_at),
q AS (SELECT r.dataset_id, unnest(k.features) AS x, generate_subscripts(k.features, 1) - 1 AS feature_idx
      FROM ({ingest.CHECKED_REQUESTS_SQL}) r JOIN kept k USING (request_id) WHERE r.status = 'accepted'),
a AS (SELECT dataset_id, feature_idx, count(*) AS n, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std FROM q GROUP BY ALL),
b AS (SELECT dataset_id, feature_idx, count(*) AS n, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std
      FROM ({FEATURE_CELLS_SQL}) GROUP BY ALL),
j AS (SELECT coalesce(a.dataset_id, b.dataset_id) AS dataset_id, CAST(coalesce(a.feature_idx, b.feature_idx) AS INTEGER) AS feature_idx,
        coalesce(a.n, 0) AS n_requests, a.mean AS request_mean, a.std AS request_std,
        coalesce(b.n, 0) AS n_train, b.mean AS train_mean, b.std AS train_std,
        (a.mean - b.mean) / CASE WHEN b.std = 0 THEN 1 ELSE b.std END AS mean_shift,
        CASE WHEN b.mean IS NOT NULL THEN a.std / CASE WHEN b.std = 0 THEN 1 ELSE b.std END END AS spread_ratio
      FROM a FULL JOIN b ON a.dataset_id = b.dataset_id AND a.feature_idx = b.feature_idx)
SELECT *, CASE WHEN mean_shift IS NULL THEN NULL
               WHEN train_std = 0 THEN mean_shift <> 0 OR spread_ratio > 0
               ELSE abs(mean_shift) > {DRIFT_SHIFT} OR spread_ratio > {DRIFT_SPREAD} OR spread_ratio < 1 / {DRIFT_SPREAD} END AS drifted
FROM j
"""
