"""Rules that only show on constant features, parallel vectors, blank lines and changing sources."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from kestrel.functions.vectors import cosine_similarity
from kestrel.operators.stats import deviations_about
from kestrel.plans import ingest
from kestrel.sources.csv_text import parsed_lines


def test_constant_feature_deviates_by_exactly_zero(spark):
    rows = spark.createDataFrame([(1, i, [0.1, float(i)]) for i in range(997)],
                                 "dataset_id long, row_id long, features array<double>")
    found = {r.feature_idx: r["std"] for r in deviations_about(rows).collect()}
    assert found[min(found)] == 0.0 and found[max(found)] > 100


def test_cosine_of_parallel_vectors_stays_within_one(spark):
    rows = spark.range(1, 400).select(F.array(*[F.col("id") / k for k in (3, 7, 11)]).alias("a"))
    rows = rows.withColumn("b", F.transform("a", lambda x: x * -0.3))
    low, high = rows.select(cosine_similarity("a", "b").alias("x"), cosine_similarity("a", "a").alias("y")).agg(F.min("x"), F.max("y")).first()
    assert low >= -1.0 and high <= 1.0


def test_a_line_of_tabs_is_skipped(spark):
    lines = spark.createDataFrame([("f", 1, "\t \t"), ("f", 2, "1,\t2\t")], "file_name string, line_no long, line string")
    first, second = parsed_lines(lines).orderBy("line_no").collect()
    assert first.kind == "skip" and second.fields == ["1", "2"] and second.numeric


def test_deliveries_added_during_a_session_are_seen(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for name in ("datasets", "models"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet").where("row_id is not null").limit(50)
    rows.write.parquet(f"{folder}/feature_rows.parquet")
    before = ingest.feature_rows_current(spark, folder).count()
    new = rows.limit(1).withColumn("row_id", F.lit(-5).cast("long")).withColumn("ingested_at", F.lit(dt.datetime(2026, 7, 2)))
    new.write.mode("append").parquet(f"{folder}/feature_rows.parquet")
    assert ingest.feature_rows_current(spark, folder).count() == before + 1
