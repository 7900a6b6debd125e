"""Small hand-worked cases for each operator, on rows built by the test."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.functions.hashing import hash_uniform, py_hash_uniform
from kestrel.operators import linear, metrics, stats
from kestrel.plans import features
from kestrel.sources import csv_text


def test_hash_uniform_values(spark):
    want = [0.23712540923999115, 0.0878330183132775, 0.5000036798636308]
    got = [r[0] for r in spark.range(3).select(hash_uniform("split", "id")).orderBy("id").collect()]
    assert got == pytest.approx(want, abs=0, rel=1e-15)
    assert [py_hash_uniform("split", i) for i in range(3)] == pytest.approx(want, rel=1e-15)


def _rows(spark, values, labels=None, ds=1):
    labels = labels or [0.0] * len(values)
    data = [(ds, i, [float(v) if not isinstance(v, list) else v for v in
                     (v if isinstance(v, list) else [v])], float(y))
            for i, (v, y) in enumerate(zip(values, labels))]
    return spark.createDataFrame(data, "dataset_id bigint, row_id bigint, features array<double>, "
                                       "label double")


def test_standard_scaler_and_minmax(spark):
    rows = _rows(spark, [1, 2, 3, 4])
    summary = stats.feature_summary(rows)
    sc = stats.standard_scaler(summary).first()
    assert sc["mean"] == pytest.approx(2.5) and sc["std"] == pytest.approx(1.118034, rel=1e-6)
    z = sorted(r["z"][0] for r in stats.apply_standard_scaler(rows, stats.standard_scaler(summary))
               .collect())
    assert z == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], rel=1e-6)
    mm = sorted(r["scaled"][0] for r in stats.minmax_scaled(rows, summary).collect())
    assert mm == pytest.approx([0, 1 / 3, 2 / 3, 1])
    const = _rows(spark, [7, 7, 7])
    cs = stats.feature_summary(const)
    assert stats.standard_scaler(cs).first()["std"] == 1.0
    assert {r["z"][0] for r in stats.apply_standard_scaler(const, stats.standard_scaler(cs))
            .collect()} == {0.0}
    assert {r["z"][0] for r in stats.zscores(const, cs).collect()} == {None}


def test_covariance_and_precision(spark):
    rows = _rows(spark, [[1.0, 2.0], [2.0, 1.0], [3.0, 4.0], [4.0, 3.0]])
    cov = {(r["i"], r["j"]): r["covariance"] for r in
           stats.centered_covariance(rows, stats.feature_summary(rows)).collect()}
    assert cov == {(0, 0): pytest.approx(1.25), (0, 1): pytest.approx(0.75),
                   (1, 1): pytest.approx(1.25)}
    cells, singular = features._invert_all(
        [{"dataset_id": 1, "i": i, "j": j, "covariance": v} for (i, j), v in cov.items()])
    inv = {(i, j): v for _, i, j, v in cells}
    assert inv[(0, 0)] == pytest.approx(1.25) and inv[(0, 1)] == pytest.approx(-0.75)
    assert singular == []
    _, sing = features._invert_all([{"dataset_id": 2, "i": 0, "j": 0, "covariance": 0.0}])
    assert sing == [(2, 1, 0.0)]


def _z_rows(spark, z, y, key="dataset_id"):
    return spark.createDataFrame([(1, i, [float(a)], float(b)) for i, (a, b) in enumerate(zip(z, y))],
                                 f"{key} bigint, row_id bigint, z array<double>, label double")


@pytest.mark.parametrize("kind,lam,w2,b2,loss2", [
    ("linear", 0.0, 0.38, 0.57, 8.5293),
    ("linear", 0.5, 0.37, 0.555, 8.643481),
    ("ridge", 0.5, 0.3675, 0.555, 8.651522),
    ("lasso", 0.5, 0.3575, 0.555, 8.720519),
])
def test_regression_penalties(spark, kind, lam, w2, b2, loss2):
    rows = _z_rows(spark, [-1, -1, 1, 1], [1, 1, 5, 5])
    mo = linear.regression_moments(rows, {1: 3.0})[1]
    one = linear.batch_regression(mo, linear.Settings(kind, lr=0.1, lam=lam, epochs=1))
    assert one.weights[0] == pytest.approx(0.2) and one.bias == pytest.approx(0.3)
    two = linear.batch_regression(mo, linear.Settings(kind, lr=0.1, lam=lam, epochs=2))
    assert two.weights[0] == pytest.approx(w2) and two.bias == pytest.approx(b2)
    assert two.losses[1] == pytest.approx(loss2, rel=1e-6)


def test_logistic_two_epochs_both_paths(spark):
    rows = _z_rows(spark, [-1, -1, 1, 1], [0, 0, 1, 1], key="model_id")
    s = {1: linear.Settings("logistic", lr=1.0, lam=0.0, epochs=2, width=1)}
    for fit in (linear.logistic_batch(rows, s)[1],
                linear.logistic_numpy(np.array([[-1.0], [-1.0], [1.0], [1.0]]),
                                      np.array([0.0, 0, 1, 1]), s[1])):
        assert fit.weights[0] == pytest.approx(0.877541, rel=1e-6)
        assert fit.bias == pytest.approx(0.0, abs=1e-12)
        assert fit.losses == pytest.approx([0.474077, 0.347698], rel=1e-5)


def plain_svm(z, y, lr, lam, epochs, w=None, b=0.0):
    """Hinge-loss descent row by row; (epoch, w, b) after every epoch."""
    w, snaps = np.zeros(z.shape[1]) if w is None else w, []
    for epoch in range(1, epochs + 1):
        for zi, si in zip(z, np.where(y == 0, -1.0, 1.0)):
            inside = si * (zi @ w + b) < 1
            w = w - lr * lam * w + lr * si * zi * inside
            b = b + lr * si * inside
        snaps.append((epoch, w, b))
    return snaps


def _training_rows(spark):
    rng = np.random.default_rng(5)
    z = rng.normal(size=(120, 2))
    y = (z @ [1.5, -1.0] > 0).astype(float)
    rows = [(m, i, [float(v) for v in z[i]], float(y[i])) for m in (1, 2) for i in range(len(z))]
    return z, y, spark.createDataFrame(rows, "model_id long, row_id long, z array<double>, label double")


def test_zero_model_predicts_one(spark):
    df = spark.createDataFrame([([0.3, -2.0],)], "z array<double>")
    m = df.select(linear.margin(F.col("z"), F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0)))
                  .alias("m")).first()["m"]
    assert 1.0 / (1.0 + math.exp(-m)) >= 0.5 and m >= 0


def test_classification_and_regression_metrics(spark):
    scored = spark.createDataFrame([(1, float(y), float(p)) for y, p in
                                    zip([1, 1, 1, 1, 0, 0], [1, 1, 0, 0, 1, 0])],
                                   "model_id bigint, label double, prediction double")
    r = metrics.classification_metrics(metrics.classification_counts(scored)).first()
    assert (r["accuracy"], r["precision"], r["recall"], r["f1"]) == pytest.approx(
        (0.5, 2 / 3, 0.5, 4 / 7))
    cells = {(c["actual"], c["predicted"]): c["n"] for c in metrics.confusion_cells(scored).collect()}
    assert cells == {(0.0, 0.0): 1, (0.0, 1.0): 1, (1.0, 0.0): 2, (1.0, 1.0): 2}
    odd = spark.createDataFrame([(1, 0.0, 2.0), (1, 1.0, 1.0)], "model_id bigint, label double, "
                                                                "prediction double")
    ocells = {(c["actual"], c["predicted"]): c["n"] for c in metrics.confusion_cells(odd).collect()}
    assert ocells[(0.0, 2.0)] == 1 and ocells[(1.0, 1.0)] == 1 and len(ocells) == 9
    reg = spark.createDataFrame([(1, float(y), float(p)) for y, p in
                                 zip([1, 2, 3, 6], [2, 2, 2, 4])],
                                "model_id bigint, label double, prediction double")
    m = metrics.regression_metrics(metrics.regression_sums(reg)).first()
    assert (m["mse"], m["rmse"], m["mae"], m["r2"]) == pytest.approx(
        (1.5, 1.224745, 1.0, 0.571429), rel=1e-6)
    flat = spark.createDataFrame([(1, 3.0, 2.0), (1, 3.0, 4.0)], "model_id bigint, label double, "
                                                                 "prediction double")
    assert metrics.regression_metrics(metrics.regression_sums(flat)).first()["r2"] == 0.0


def test_csv_lines(spark):
    # made-up upload for the test
    lines = spark.createDataFrame([("f.csv", 1, "a,b,y"), ("f.csv", 2, "1,2,0"), ("f.csv", 3, "  "),
                                   ("f.csv", 4, '3, "4" ,1\r'), ("f.csv", 5, "1.5kg,2,1"),
                                   ("f.csv", 6, "1,2"), ("f.csv", 7, "# note")],
                                  "file_name string, line_no bigint, line string")
    checked = csv_text.checked_lines(lines, True)
    rows = {r["line_no"]: (r["features"], r["label"]) for r in
            csv_text.accepted_rows(checked, True).collect()}
    assert rows == {2: ([1.0, 2.0], 0.0), 4: ([3.0, 4.0], 1.0)}
    reasons = {r["line_no"]: r["reason"] for r in csv_text.rejected_lines(checked).collect()}
    assert reasons == {5: "malformed_field", 6: "wrong_width"}
    un = csv_text.accepted_rows(csv_text.checked_lines(lines, False), False).collect()
    assert sorted(len(r["features"]) for r in un) == [3, 3]


def test_generator_sizes(spark):
    from kestrel.plans.generators import sized_rows
    sizes = [(1, 3 * (203 // 3), 3), (2, 2 * (203 // 2), 2), (3, 4 * (203 // 4), 4)]
    got = {r["dataset_id"]: r["count"] for r in sized_rows(spark, sizes).groupBy("dataset_id")
           .count().collect()}
    assert got == {1: 201, 2: 202, 3: 200}
