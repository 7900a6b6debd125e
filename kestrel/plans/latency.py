"""How long after a row is observed each model scores it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import sampling
from kestrel.plans import ingest
from kestrel.plans.workspace import Workspace

PERCENTILES = (50, 90, 99)


def _latencies(ws: Workspace) -> DataFrame:
    """How many distinct logged predictions of each model took how many microseconds; null for unknown rows."""
    scored = ws.table("predictions").dropDuplicates().select("model_id", "row_id", "scored_at")
    observed = ingest.current(ws).select("row_id", "observed_at", F.lit(True).alias("known"))
    micros = F.unix_micros(F.col("scored_at").cast("timestamp")) - F.unix_micros(F.col("observed_at").cast("timestamp"))
    return (scored.join(observed, "row_id", "left")
            .groupBy("model_id", micros.alias("micros"), F.col("known").isNull().alias("unmatched"))
            .agg(F.count("*").alias("rows")))


def prediction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes, mean and exact percentiles of the seconds from observing to scoring, per model.

    A percentile is the smallest latency that at least so many percent do not
    exceed. It is read off running counts per latency, so no model's log is
    ranked in one task.
    """
    ws = Workspace(spark, data_dir)
    counts = ws.stored("prediction_latencies", lambda: _latencies(ws))
    known = F.when(F.col("micros").isNotNull(), F.col("rows"))
    totals = counts.groupBy("model_id").agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(F.col("unmatched"), F.col("rows"))), F.lit(0)).alias("n_unmatched"),
        (F.min("micros") / 1e6).alias("min_s"), (F.sum(F.col("micros") * known) / F.sum(known) / 1e6).alias("mean_s"),
        (F.max("micros") / 1e6).alias("max_s"))
    ranked = sampling.running_sums(counts.where("micros IS NOT NULL").select("model_id", "micros", "rows"), ["model_id"], "micros", ["rows"])
    picked = ranked.join(totals.select("model_id", "n"), "model_id").groupBy("model_id").agg(
        *[F.min(F.when(100 * F.col("cum_rows") >= p * F.col("n"), F.col("micros") / 1e6)).alias(f"p{p}_s") for p in PERCENTILES])
    return totals.join(picked, "model_id", "left").select(
        "model_id", "n", "n_unmatched", "min_s", "mean_s", *[f"p{p}_s" for p in PERCENTILES], "max_s")


PREDICTION_LATENCY_SQL = f"""
WITH cur AS ({ingest.CURRENT_ROWS_SQL}),
lat AS (
  SELECT p.model_id, c.row_id IS NULL AS unmatched,
         (epoch_us(p.scored_at) - epoch_us(c.observed_at)) / 1e6 AS s
  FROM (SELECT DISTINCT * FROM predictions) p LEFT JOIN cur c ON p.row_id = c.row_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY s NULLS LAST) AS r,
         count(s) OVER (PARTITION BY model_id) AS total
  FROM lat)
SELECT model_id, count(s) AS n, count(*) FILTER (WHERE unmatched) AS n_unmatched,
       min(s) AS min_s, avg(s) AS mean_s,
       min(s) FILTER (WHERE 100 * r >= 50 * total) AS p50_s,
       min(s) FILTER (WHERE 100 * r >= 90 * total) AS p90_s,
       min(s) FILTER (WHERE 100 * r >= 99 * total) AS p99_s,
       max(s) AS max_s
FROM ranked GROUP BY model_id
"""
