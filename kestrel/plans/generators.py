"""Seeded synthetic datasets sized like the stored datasets.

Each generator produces, for every dataset of a task, as many labeled
two-feature rows as the dataset has training rows (rounded down to a
multiple of the class count). Rows come from one ``spark.range`` over all
datasets, split into per-dataset row ids by offsets, so the work spreads
evenly over tasks whatever the sizes. Every random number is a hash
uniform of (dataset, purpose, row id) with seed 42, so the output does not
depend on partitioning; Gaussian noise uses Box-Muller.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import DEFAULT_SEED, hash_normal, hash_uniform
from kestrel.plans import ingest
from kestrel.plans.workspace import Workspace

BLOB_SPREAD = 1.0
SEPARABLE_SPREAD = 0.8
XOR_NOISE = 0.1
MOON_NOISE = 0.1


def _stream(name: str) -> Column:
    return F.concat_ws(":", F.lit(name), F.col("dataset_id").cast("string"))


def _uniform(name: str, id_col: Column, seed=DEFAULT_SEED) -> Column:
    return hash_uniform(F.concat(_stream(name)), id_col, seed)


def _normal(name: str, seed=DEFAULT_SEED) -> Column:
    return hash_normal(_stream(name), F.col("row_id"), seed)


def sized_rows(spark: SparkSession, sizes: list[tuple[int, int, int]]) -> DataFrame:
    """Rows (dataset_id, row_id, classes, m) with row_id 0..m-1 for each (dataset, m, classes)."""
    sizes = [s for s in sizes if s[1] > 0]
    if not sizes:
        return spark.createDataFrame([], "dataset_id bigint, row_id bigint, classes int, m bigint")
    offsets, total = [], 0
    for _, m, _ in sizes:
        offsets.append(total)
        total += m
    parts = max(1, min(spark.sparkContext.defaultParallelism * 4, math.ceil(total / 100_000)))
    off = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    ids = F.array(*[F.lit(ds).cast("bigint") for ds, _, _ in sizes])
    cls = F.array(*[F.lit(c) for _, _, c in sizes])
    ms = F.array(*[F.lit(m).cast("bigint") for _, m, _ in sizes])
    idx = F.size(F.filter(off, lambda o: o <= F.col("id")))
    return (spark.range(0, total, 1, parts)
            .withColumn("_i", idx)
            .select(F.element_at(ids, F.col("_i")).alias("dataset_id"),
                    (F.col("id") - F.element_at(off, F.col("_i"))).alias("row_id"),
                    F.element_at(cls, F.col("_i")).alias("classes"),
                    F.element_at(ms, F.col("_i")).alias("m")))


def _sizes(ws: Workspace, task: str, classes: Column | int) -> list[tuple[int, int, int]]:
    counts = ingest.training(ws).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    ds = ws.table("datasets").filter(F.lower(F.trim("task")) == task).select(
        "dataset_id", (classes if isinstance(classes, Column) else F.lit(classes)).alias("k"))
    rows = ds.join(counts, "dataset_id", "left").orderBy("dataset_id").collect()
    out = []
    for r in rows:
        k = int(r["k"] or 0)
        n = int(r["n"] or 0)
        if k > 0:
            out.append((r["dataset_id"], k * (n // k), k))
    return out


def _output(df: DataFrame, x0: Column, x1: Column, label: Column) -> DataFrame:
    return df.select("dataset_id", "row_id", x0.alias("x0"), x1.alias("x1"),
                     label.cast("double").alias("label"))


def gen_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """k Gaussian blobs (deviation 1) around centers uniform in [-10, 10)², per multiclass dataset."""
    ws = Workspace(spark, data_dir)
    base = sized_rows(spark, _sizes(ws, "multiclass", F.col("n_classes")))
    label = F.pmod(F.col("row_id"), F.col("classes"))
    cx = F.lit(-10.0) + F.lit(20.0) * _uniform("blob_center_x", label)
    cy = F.lit(-10.0) + F.lit(20.0) * _uniform("blob_center_y", label)
    return _output(base, cx + F.lit(BLOB_SPREAD) * _normal("blob_x0"),
                   cy + F.lit(BLOB_SPREAD) * _normal("blob_x1"), label)


def gen_linearly_separable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two Gaussian classes (deviation 0.8) around (-2, -2) and (2, 2), per binary dataset."""
    ws = Workspace(spark, data_dir)
    base = sized_rows(spark, _sizes(ws, "binary", 2))
    label = F.pmod(F.col("row_id"), F.lit(2))
    center = F.when(label == 0, F.lit(-2.0)).otherwise(F.lit(2.0))
    return _output(base, center + F.lit(SEPARABLE_SPREAD) * _normal("separable_x0"),
                   center + F.lit(SEPARABLE_SPREAD) * _normal("separable_x1"), label)


def gen_xor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal counts per quadrant; label 1 where the quadrant signs agree, per binary dataset."""
    ws = Workspace(spark, data_dir)
    base = sized_rows(spark, _sizes(ws, "binary", 4))
    q = F.pmod(F.col("row_id"), F.lit(4))
    sx = F.when(q.isin(0, 3), F.lit(1.0)).otherwise(F.lit(-1.0))
    sy = F.when(q.isin(0, 1), F.lit(1.0)).otherwise(F.lit(-1.0))

    def coord(name):
        return F.lit(0.5) + F.lit(1.5) * _uniform(name, F.col("row_id"))

    return _output(base, sx * coord("xor_x0") + F.lit(XOR_NOISE) * _normal("xor_n0"),
                   sy * coord("xor_x1") + F.lit(XOR_NOISE) * _normal("xor_n1"),
                   F.when(sx == sy, F.lit(1)).otherwise(F.lit(0)))


def gen_moons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two half-moon arcs; the second is shifted by (0.5, -0.2), not flipped."""
    ws = Workspace(spark, data_dir)
    base = sized_rows(spark, _sizes(ws, "binary", 2))
    label = F.pmod(F.col("row_id"), F.lit(2))
    i = F.floor(F.col("row_id") / 2)
    theta = F.lit(math.pi) * i / (F.col("m") / 2)
    shift_x = F.when(label == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    shift_y = F.when(label == 1, F.lit(-0.2)).otherwise(F.lit(0.0))
    return _output(base, F.cos(theta) + shift_x + F.lit(MOON_NOISE) * _normal("moon_n0"),
                   F.sin(theta) + shift_y + F.lit(MOON_NOISE) * _normal("moon_n1"), label)
