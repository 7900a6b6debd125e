"""Properties that keep jobs whole and affordable as their tables grow."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from kestrel.operators import cleaning, metrics
from kestrel.plans import matrices
from kestrel.plans.workspace import Workspace


def test_confusion_cells_need_no_union_of_counts(spark):
    """Adaptive execution may split one branch of a union of equal aggregates, which then fails to line up."""
    scored = spark.createDataFrame([(1, 0.0, 2.0), (1, 0.0, 0.0), (1, 0.0, 0.0)], "model_id bigint, label double, prediction double")
    cells = metrics.confusion_cells(scored)
    assert "Union" not in cells._jdf.queryExecution().analyzed().toString()
    assert {tuple(r) for r in cells.collect()} == {(1, 0.0, 0.0, 2), (1, 0.0, 2.0, 1), (1, 2.0, 0.0, 0), (1, 2.0, 2.0, 0)}


def test_deliveries_are_merged_in_one_shuffle(spark):
    """Every row id moves once and copies of a delivery count once."""
    times = ["2024-01-01", "2024-01-03", "2024-01-03", "2024-01-02"]
    sent = spark.createDataFrame([(1, t, float(t[-1])) for t in times] + [(2, "2024-01-01", None)], "row_id long, at string, label double")
    current = cleaning.current_feature_rows(sent.select(
        "row_id", F.lit(5).alias("dataset_id"), F.to_timestamp("at").alias("observed_at"), F.to_timestamp("at").alias("ingested_at"),
        F.lit("made up for the test").alias("source"), F.array("label").alias("features"), "label"))
    assert current._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 0
    assert {(r.row_id, r.label, r.n_versions) for r in current.collect()} == {(1, 3.0, 3), (2, None, 1)}


def test_matrix_products_are_summed_where_they_arise(spark, tmp_path, monkeypatch):
    """Nothing is shuffled after the join, however many pieces a product is cut into."""
    monkeypatch.setattr(matrices, "CELLS_PER_PIECE", 4)
    rng = np.random.default_rng(2)
    a, b = rng.integers(1, 9, (7, 5)).astype(float), rng.integers(1, 9, (5, 6)).astype(float)
    pd.DataFrame({"matrix_id": [1, 2], "n_rows": [7, 5], "n_cols": [5, 6]}).to_parquet(tmp_path / "matrices.parquet")
    pd.DataFrame([(m, i, j, v) for m, x in ((1, a), (2, b)) for (i, j), v in np.ndenumerate(x)],
                 columns=["matrix_id", "i", "j", "v"]).to_parquet(tmp_path / "matrix_cells.parquet")
    plans, stored = [], Workspace.stored

    def recorded(ws, name, build, *more):
        if name == "matrix_products":
            plans.append(build()._jdf.queryExecution().executedPlan().toString())
        return stored(ws, name, build, *more)

    monkeypatch.setattr(Workspace, "stored", recorded)
    product = {(r.i, r.j): r.v for r in matrices.matrix_multiply(spark, str(tmp_path)).collect()}
    assert product == {at: v for at, v in np.ndenumerate(a @ b)}
    assert "Exchange" not in plans[0].split("SortMergeJoin")[0]
