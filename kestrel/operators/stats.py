"""Per-dataset column statistics and feature scaling.

Feature vectors are ``array<double>`` columns whose width differs between
datasets. Statistics explode each vector into ``(feature_idx, x)`` cells and
aggregate by ``(dataset_id, feature_idx)``; the partial aggregation on each
executor collapses the cells before the shuffle, so a hot dataset costs
scan time but never a large exchange. Fitted statistics are one small row
per dataset and feature, turned into per-dataset arrays and joined back by
dataset id (a broadcast join that Spark sizes from the stored table).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import standardize


def feature_cells(rows: DataFrame, keys=("dataset_id",), vec: str = "features") -> DataFrame:
    """Explode vectors into ``(*keys, feature_idx, x)`` cells."""
    return rows.select(*keys, F.posexplode(vec).alias("feature_idx", "x"))


def feature_summary(rows: DataFrame, keys=("dataset_id",), vec: str = "features") -> DataFrame:
    """Mean, population deviation, min, max and count per key and feature."""
    cells = feature_cells(rows, keys, vec)
    return (cells.groupBy(*keys, "feature_idx")
            .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std_pop"),
                 F.var_pop("x").alias("var_pop"),
                 F.min("x").alias("min"), F.max("x").alias("max"),
                 F.count("x").alias("n"))
            .withColumn("feature_idx", F.col("feature_idx").cast("int")))


def standard_scaler(summary: DataFrame) -> DataFrame:
    """Scaler state: mean and population deviation, exactly 1 for a constant feature."""
    constant = F.col("min") == F.col("max")
    return summary.select(
        "dataset_id", "feature_idx",
        F.when(constant, F.col("min")).otherwise(F.col("mean")).alias("mean"),
        F.when(constant, F.lit(1.0)).otherwise(F.col("std_pop")).alias("std"),
        "n")


def stats_arrays(stats: DataFrame, keys=("dataset_id",), cols=("mean", "std")) -> DataFrame:
    """Per-key arrays of statistics in feature order (d entries per key)."""
    packed = (stats.groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct("feature_idx", *cols))).alias("_s")))
    return packed.select(*keys, *[F.col(f"_s.{c}").alias(f"{c}s") for c in cols])


def apply_standard_scaler(rows: DataFrame, scaler: DataFrame, vec: str = "features",
                          out: str = "z", keys=("dataset_id",)) -> DataFrame:
    """Append ``out`` = (x - mean) / std using the key's fitted scaler."""
    arrays = stats_arrays(scaler, keys)
    return (rows.join(arrays, list(keys), "left")
            .withColumn(out, standardize(vec, "means", "stds"))
            .drop("means", "stds"))


def minmax_scaled(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """(x - min) / (max - min), the divisor replaced by 1 when max = min."""
    mm = summary.select("dataset_id", "feature_idx", "min",
                        F.when(F.col("max") == F.col("min"), F.lit(1.0))
                        .otherwise(F.col("max") - F.col("min")).alias("range"))
    arrays = stats_arrays(mm, cols=("min", "range"))
    return (rows.join(arrays, "dataset_id")
            .withColumn("scaled", standardize("features", "mins", "ranges"))
            .select("dataset_id", "row_id", "scaled"))


def zscores(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Z-scores from the table's own statistics; null elements for a constant feature."""
    z = summary.select("dataset_id", "feature_idx", "mean",
                       F.when(F.col("min") == F.col("max"), F.lit(None).cast("double"))
                       .otherwise(F.col("std_pop")).alias("std"))
    arrays = stats_arrays(z)
    return (rows.join(arrays, "dataset_id")
            .withColumn("z", standardize("features", "means", "stds"))
            .select("dataset_id", "row_id", "z"))


def deviations_about(rows: DataFrame, centers: DataFrame | None = None) -> DataFrame:
    """sqrt(mean((x - center)^2)) per dataset and feature; the mean is the default center.

    Follows from the mean and variance of each feature, so only one row per
    feature meets its center. About its own mean a constant feature deviates
    by exactly 0.
    """
    constant = F.col("min") == F.col("max")
    summary = feature_summary(rows).select(
        "dataset_id", "feature_idx", F.when(constant, F.col("min")).otherwise(F.col("mean")).alias("mean"),
        F.when(constant, 0.0).otherwise(F.col("var_pop")).alias("variance"))
    if centers is None:
        return summary.select("dataset_id", "feature_idx", F.sqrt("variance").alias("std"))
    centers = centers.select("dataset_id", F.col("feature_idx").cast("int").alias("feature_idx"), "center")
    shift = F.col("mean") - F.col("center")
    return summary.join(centers, ["dataset_id", "feature_idx"]).select(
        "dataset_id", "feature_idx", F.sqrt(F.col("variance") + shift * shift).alias("std"))


def pair_moments(rows: DataFrame, key: str = "dataset_id", vec: str = "v") -> DataFrame:
    """Sums of v_i * v_j for i <= j per key: the upper triangle of VᵀV.

    Every task multiplies its vectors block by block and emits one triangle
    per key, so the shuffle carries at most (tasks x keys x d²) values
    whatever the row count. Vectors of one key have equal widths.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            keys, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            for k in np.unique(keys):
                own = vectors.filter(pa.array(keys == k))
                v = own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
                sums[k] = sums.get(k, 0.0) + v.T @ v
        for k, total in sums.items():
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), k)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                names=[key, "i", "j", "s"])

    blocks = rows.select(F.col(key).cast("long"), vec).mapInArrow(multiply, f"{key} long, i int, j int, s double")
    return blocks.groupBy(key, "i", "j").agg(F.sum("s").alias("s"))


def centered_covariance(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Population covariance for 0 <= i <= j < d, from mean-centred vectors."""
    arrays = stats_arrays(summary.select("dataset_id", "feature_idx", "mean",
                                         F.lit(1.0).alias("std")))
    centred = (rows.join(arrays, "dataset_id")
               .select("dataset_id", standardize("features", "means", "stds").alias("v")))
    n = rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    return (pair_moments(centred).join(n, "dataset_id")
            .select("dataset_id", "i", "j", (F.col("s") / F.col("n")).alias("covariance")))
