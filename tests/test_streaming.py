"""Streaming jobs agree with their batch counterparts, across restarts and replays.

Each stream table of the small ``odd`` copy (nulls, repeated deliveries,
corrections) is cut into several files. The stream first sees only some of
them, stops, and restarts on the full folder; one file is delivered twice.
After the whole table is consumed, the streaming result must equal the
batch job over the same table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.plans import features, ingest
from kestrel.streaming import jobs


def _split(odd: str, name: str, parts: int, order: str | None = None) -> tuple[str, list[str]]:
    """Write ``name`` as ``parts`` files (in ``order`` when given) plus a replayed copy."""
    table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    step = -(-table.num_rows // parts)
    files = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        files.append(path)
        pq.write_table(table.slice(k * step, step), path)
    return folder, files


def _hide(files: list[str]) -> None:
    for f in files:
        os.rename(f, f + ".hidden")


def _show(files: list[str]) -> None:
    for f in files:
        os.rename(f + ".hidden", f)


def _replay(folder: str, src: str) -> None:
    with open(src, "rb") as a, open(os.path.join(folder, "part-999-replay.parquet"), "wb") as b:
        b.write(a.read())


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["feature_rows_stream_upsert", "scaler_stream_update"])
def test_feature_row_streams(spark, odd, name):
    folder, files = _split(odd, "feature_rows", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    job = getattr(jobs, name)
    source = os.path.join(folder, "*.parquet")
    _hide(files[2:])
    job(spark, odd, source=source, folder=out, max_files=1)
    _show(files[2:])
    _replay(folder, files[1])
    got = job(spark, odd, source=source, folder=out, max_files=1)
    if name == "feature_rows_stream_upsert":
        _same(got, ingest.feature_rows_current(spark, odd))
    else:
        want = features.standard_scaler_fit(spark, odd).select(
            "dataset_id", "feature_idx", *[F.col(c).alias(f"want_{c}") for c in ("mean", "std", "n")])
        assert got.count() == want.count()
        both = got.join(want, ["dataset_id", "feature_idx"]).toPandas()
        assert len(both) == want.count()
        assert (both["n"] == both["want_n"]).all()
        # sums over rows in another order differ in the last digits only
        for c in ("mean", "std"):
            tol = 1e-9 * both[f"want_{c}"].abs().clip(lower=1.0)
            assert ((both[c] - both[f"want_{c}"]).abs() <= tol).all()


def test_request_counts_stream(spark, odd):
    folder, files = _split(odd, "score_requests", 3, order="received_at")
    out = tempfile.mkdtemp(prefix="stream-out-")
    source = os.path.join(folder, "*.parquet")
    _hide(files[1:])
    jobs.score_requests_stream_counts(spark, odd, source=source, folder=out, max_files=1)
    _show(files[1:])
    got = jobs.score_requests_stream_counts(spark, odd, source=source, folder=out, max_files=1)
    accepted = (ingest.score_requests_validate(spark, odd).filter(F.col("status") == "accepted"))
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > 3_600_000_000
    want = accepted.groupBy("model_id", F.date_trunc("hour", "requested_at")
                            .alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(late).alias("n_late"))
    _same(got, want)


def test_prediction_metrics_stream(spark, odd):
    folder, files = _split(odd, "predictions", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    source = os.path.join(folder, "*.parquet")
    _hide(files[1:])
    jobs.prediction_stream_metrics(spark, odd, source=source, folder=out, max_files=1)
    _show(files[1:])
    _replay(folder, files[0])
    got = jobs.prediction_stream_metrics(spark, odd, source=source, folder=out, max_files=1)
    preds = spark.read.parquet(os.path.join(odd, "predictions.parquet")).dropDuplicates()
    models = spark.read.parquet(os.path.join(odd, "models.parquet"))
    datasets = spark.read.parquet(os.path.join(odd, "datasets.parquet"))
    cls = (models.join(datasets, "dataset_id")
           .filter(F.lower(F.trim("task")).isin("binary", "multiclass")).select("model_id"))
    want = (preds.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
            .join(cls, "model_id", "left_semi")
            .groupBy("model_id", F.to_date("scored_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")))
    _same(got.select(*want.columns), want)
