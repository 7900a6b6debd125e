"""Invariants that whole-table jobs must satisfy on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.plans import csv_files, features, ingest, matrices
from kestrel.plans.workspace import Workspace
from kestrel.sources import csv_text


def test_precision_matrix_inverts_covariance(spark, sf001):
    cov = features.covariance(spark, sf001).toPandas()
    prec = features.precision_matrix(spark, sf001).toPandas()
    checked = 0
    for ds, g in prec.groupby("dataset_id"):
        c = cov[cov.dataset_id == ds]
        d = int(max(c.i.max(), c.j.max())) + 1
        cm = np.zeros((d, d))
        for r in c.itertuples():
            cm[r.i, r.j] = cm[r.j, r.i] = r.covariance
        pm = np.zeros((d, d))
        for r in g.itertuples():
            pm[r.i, r.j] = r.value
        assert np.allclose(cm @ pm, np.eye(d), atol=1e-6)
        checked += 1
    assert checked > 0


def test_csv_save_round_trip(spark, sf001):
    lines = csv_files.csv_save(spark, sf001)
    as_files = lines.select(F.concat(F.lit("ds-"), F.col("dataset_id").cast("string"))
                            .alias("file_name"),
                            F.coalesce(F.col("row_id"), F.lit(-1)).alias("row_id"), "line")
    # header first, then rows in row_id order, as the written folders hold them
    numbered = as_files.select(
        "file_name", "line", "row_id",
        F.row_number().over(Window.partitionBy("file_name").orderBy("row_id"))
        .cast("bigint").alias("line_no"))
    checked = csv_text.checked_lines(numbered.withColumn("line_id", F.col("row_id")), True)
    assert checked.filter(F.col("reason").isNotNull()).count() == 0
    back = csv_text.accepted_rows(checked, True)
    rows = ingest.training(Workspace(spark, sf001)).filter(F.col("label").isNotNull())
    assert back.count() == rows.count()
    joined = back.join(numbered.select("file_name", "line_no", "row_id"),
                       ["file_name", "line_no"]).join(
        rows.select("row_id", F.col("features").alias("f0"), F.col("label").alias("l0")),
        "row_id")
    assert joined.filter((F.col("features") != F.col("f0")) | (F.col("label") != F.col("l0"))
                         ).count() == 0
    assert joined.count() == rows.count()


def test_scaling_laws(spark, sf001):
    mm = features.minmax_scale(spark, sf001)
    assert mm.filter(F.exists("scaled", lambda x: (x < 0) | (x > 1))).count() == 0
    z = features.standard_scaler_transform(spark, sf001)
    cells = z.select("dataset_id", F.posexplode("z").alias("j", "v"))
    st = cells.groupBy("dataset_id", "j").agg(F.avg("v").alias("m"),
                                              F.stddev_pop("v").alias("s")).toPandas()
    assert np.allclose(st["m"], 0, atol=1e-9)
    assert np.all(np.isclose(st["s"], 1, atol=1e-9) | np.isclose(st["s"], 0, atol=1e-12))


def test_ordered_split_precedes(spark, sf001):
    split = features.ordered_split(spark, sf001)
    rows = ingest.training(Workspace(spark, sf001)).select("row_id", "observed_at")
    s = split.join(rows, "row_id")
    key = F.struct("observed_at", "row_id")
    per = s.groupBy("dataset_id").agg(
        F.max(F.when(~F.col("is_test"), key)).alias("last_train"),
        F.min(F.when(F.col("is_test"), key)).alias("first_test"))
    bad = per.filter(F.col("last_train").isNotNull() & F.col("first_test").isNotNull()
                     & (F.col("last_train") >= F.col("first_test")))
    assert bad.count() == 0


def test_matrix_add_symmetric(spark, sf001):
    add = matrices.matrix_add(spark, sf001)
    swapped = add.select(F.col("right_id").alias("left_id"), F.col("left_id").alias("right_id"),
                         "i", "j", "v")
    assert add.exceptAll(swapped).count() == 0


def test_csv_lines_are_loaded_or_quarantined(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet")
    data = (csv_text.parsed_lines(lines).filter(F.col("kind") == "data")
            .select("file_name", "line_no"))
    loaded = csv_files.csv_load_labeled(spark, sf001).select("file_name", "line_no")
    rejected = csv_files.csv_quarantine(spark, sf001)
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert loaded.join(rejected, ["file_name", "line_no"], "left_semi").count() == 0
    both = loaded.unionByName(rejected.select("file_name", "line_no"))
    assert both.count() == data.count()
    assert both.exceptAll(data).count() == 0
