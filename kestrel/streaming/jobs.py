"""Structured Streaming jobs over the service tables.

Every job reads its table with ``readStream`` and is restartable from its
checkpoint folder. The sinks are idempotent per micro-batch, so a batch
that Spark re-runs after a failure (same batch id, same offsets) leaves the
same result:

* the feature-row upsert keeps the current row per row_id in Spark's state
  store and logs only the rows each batch changes, in a partition keyed by
  the batch id that a re-run overwrites with the same rows;
* request counts keep the earliest delivery per request_id in the state
  store and log each batch's checked requests under its batch id;
* prediction metrics use Spark's own checkpointed dedupe and aggregation
  state.

No watermark drops late rows: lateness only matters to the counts that
report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from kestrel.operators import cleaning, stats
from kestrel.operators.cleaning import CLASSIFICATION_TASKS
from kestrel.plans.workspace import Workspace
from kestrel.sources.tables import read_table

LATE_SECONDS = 3600


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming the table, so a single-file table can be a stream source."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, data_dir: str, name: str, source: str | None = None,
                max_files: int | None = None) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source or stream_path(data_dir, name))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


ROW_FIELDS = [c for c in cleaning.FEATURE_ROW_COLUMNS if c != "row_id"]
CURRENT_COLUMNS = ["row_id", *ROW_FIELDS, "n_versions"]


def changed_current_rows(deliveries: DataFrame) -> DataFrame:
    """The current row of every row_id a micro-batch changes (a stateful stream).

    Spark's state store keeps one entry per distinct delivery (row_id,
    ingested_at), so a replayed or repeated delivery is dropped, and one
    aggregate per row_id: the latest delivery, the number of distinct
    deliveries and every dataset the row_id has belonged to. In update mode
    each batch emits only the row_ids whose aggregate changed, so the work
    per batch grows with the batch, not with the table.
    """
    return (deliveries.dropDuplicates(["row_id", "ingested_at"])
            .groupBy("row_id")
            .agg(F.max_by(F.struct(*ROW_FIELDS), "ingested_at").alias("cur"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.collect_set("dataset_id").alias("dataset_ids"))
            .select("row_id", *[F.col(f"cur.{c}").alias(c) for c in ROW_FIELDS],
                    F.col("n_versions").cast("bigint").alias("n_versions"), "dataset_ids"))


class ChangeLog:
    """The current-row table kept as a log of changed rows, one partition per micro-batch.

    A batch writes only the rows it changed, into its own ``batch=<id>``
    partition; a batch that Spark re-runs after a failure restores the same
    state and overwrites the same partition with the same rows. Reading folds
    the log: per row_id, the row of its latest batch. Each row_id appears
    once per batch that changed it, so the log stays close to the size of
    the current table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/changes"

    def write(self, changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").partitionBy("batch")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def log(self, row_schema) -> DataFrame:
        schema = StructType(list(row_schema.fields)).add("batch", LongType())
        return _read_or_empty(self.spark, self.path, schema)

    def current(self, row_schema, log: DataFrame | None = None) -> DataFrame:
        log = self.log(row_schema) if log is None else log
        rest = [c for c in log.columns if c not in ("row_id", "batch")]
        folded = log.groupBy("row_id").agg(F.max_by(F.struct(*rest), "batch").alias("cur"))
        return folded.select("row_id", *[F.col(f"cur.{c}").alias(c) for c in rest])


def _run_changes(spark: SparkSession, data_dir: str, folder: str, source: str | None,
                 max_files: int | None, on_batch) -> DataFrame:
    stream = read_stream(spark, data_dir, "feature_rows", source, max_files)
    changes = changed_current_rows(stream)
    q = (changes.writeStream.outputMode("update").foreachBatch(on_batch)
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return changes


def feature_rows_stream_upsert(spark: SparkSession, data_dir: str, source: str | None = None,
                               folder: str | None = None, max_files: int | None = None
                               ) -> DataFrame:
    """Stream deliveries into the current table (upsert by row_id); returns the table."""
    ws = Workspace(spark, data_dir)
    folder = (folder or ws.path("stream_current")).rstrip("/")
    log = ChangeLog(spark, folder)
    changes = _run_changes(spark, data_dir, folder, source, max_files,
                           lambda df, bid: log.write(df, bid))
    return log.current(changes.schema).select(*CURRENT_COLUMNS)


def scaler_stream_update(spark: SparkSession, data_dir: str, source: str | None = None,
                         folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep per-dataset scaler statistics current as deliveries stream in.

    After a batch's changed rows are logged, the statistics of every dataset
    those row_ids belong or belonged to are recomputed from the folded
    current rows of those datasets and rewritten (one partition per dataset).
    """
    ws = Workspace(spark, data_dir)
    folder = (folder or ws.path("stream_scaler")).rstrip("/")
    stats_path = f"{folder}/scaler"
    datasets = ws.table("datasets")
    log = ChangeLog(spark, folder)

    def on_batch(df: DataFrame, bid: int) -> None:
        log.write(df, bid)
        ids = sorted(r[0] for r in df.select(F.explode("dataset_ids")).distinct().collect())
        if not ids:
            return
        history = log.log(df.schema)
        touched = history.filter(F.arrays_overlap("dataset_ids", F.array(*[F.lit(i) for i in ids])))
        cur = log.current(df.schema, touched).filter(F.col("dataset_id").isin(ids))
        clean = cleaning.clean_rows(cleaning.checked_rows(cur.select(*CURRENT_COLUMNS), datasets))
        fitted = stats.standard_scaler(stats.feature_summary(clean))
        present = spark.createDataFrame([(i,) for i in ids], "dataset_id bigint")
        # datasets left without clean rows get an empty partition replacing old statistics
        marker = present.join(fitted.select("dataset_id").distinct(), "dataset_id", "left_anti")
        out = fitted.unionByName(marker.select(
            "dataset_id", F.lit(None).cast("int").alias("feature_idx"),
            F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"),
            F.lit(None).cast("bigint").alias("n")))
        (out.write.mode("overwrite").partitionBy("dataset_id")
         .option("partitionOverwriteMode", "dynamic").parquet(stats_path))

    _run_changes(spark, data_dir, folder, source, max_files, on_batch)
    schema = "feature_idx int, mean double, std double, n bigint, dataset_id bigint"
    return (_read_or_empty(spark, stats_path, schema).filter(F.col("feature_idx").isNotNull())
            .select("dataset_id", "feature_idx", "mean", "std", "n"))


def earliest_deliveries(requests: DataFrame) -> DataFrame:
    """Per request_id its earliest delivery so far (a stateful stream).

    The state store holds one aggregate per request_id; in update mode a
    batch emits the request_ids it saw for the first time, or whose earliest
    delivery moved, so a client retry arriving later changes nothing.
    """
    rest = [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id")
            .agg(F.min_by(F.struct(*rest), "received_at").alias("r"))
            .select("request_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def score_requests_stream_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                                 folder: str | None = None, max_files: int | None = None
                                 ) -> DataFrame:
    """Distinct accepted requests per model and request hour, with late arrivals counted.

    Each batch checks the requests whose earliest delivery it changed and
    logs them in its own ``batch=<id>`` partition (a re-run overwrites it
    with the same rows). The counts fold the log to the latest entry per
    request_id and count the accepted ones.
    """
    ws = Workspace(spark, data_dir)
    folder = (folder or ws.path("stream_request_counts")).rstrip("/")
    log_path = f"{folder}/checked"
    models, datasets = ws.table("models"), ws.table("datasets")
    stream = read_stream(spark, data_dir, "score_requests", source, max_files)
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")
            > F.lit(LATE_SECONDS * 1_000_000))

    def on_batch(df: DataFrame, bid: int) -> None:
        checked = cleaning.checked_requests(df, models, datasets)
        (checked.select("request_id", "model_id", "status",
                        F.date_trunc("hour", "requested_at").alias("window_start"),
                        late.alias("late"), F.lit(bid).cast("bigint").alias("batch"))
         .write.mode("overwrite").partitionBy("batch")
         .option("partitionOverwriteMode", "dynamic").parquet(log_path))

    q = (earliest_deliveries(stream).writeStream.outputMode("update").foreachBatch(on_batch)
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    log = _read_or_empty(spark, log_path, "request_id bigint, model_id bigint, status string, "
                                          "window_start timestamp, late boolean, batch bigint")
    latest = (log.groupBy("request_id")
              .agg(F.max_by(F.struct("model_id", "status", "window_start", "late"), "batch")
                   .alias("r"))
              .select("r.*"))
    return (latest.filter(F.col("status") == "accepted")
            .groupBy("model_id", "window_start")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if("late").alias("n_late")))


def prediction_stream_metrics(spark: SparkSession, data_dir: str, source: str | None = None,
                              folder: str | None = None, max_files: int | None = None
                              ) -> DataFrame:
    """Daily row and correct-prediction counts per classification model, from the log stream."""
    ws = Workspace(spark, data_dir)
    folder = (folder or ws.path("stream_prediction_metrics")).rstrip("/")
    out_path = f"{folder}/metrics"
    classification = (ws.table("models").select("model_id", "dataset_id")
                      .join(ws.table("datasets").select(
                          "dataset_id", F.lower(F.trim("task")).alias("task")), "dataset_id")
                      .filter(F.col("task").isin(*CLASSIFICATION_TASKS)).select("model_id"))
    stream = read_stream(spark, data_dir, "predictions", source, max_files)
    # only rows that count enter the state that finds repeats
    metrics = (stream.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
               .join(classification, "model_id", "left_semi").dropDuplicates()
               .groupBy("model_id", F.to_date("scored_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")))

    def on_batch(df: DataFrame, bid: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    q = (metrics.writeStream.outputMode("complete").foreachBatch(on_batch)
         .option("checkpointLocation", f"{folder}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return _read_or_empty(spark, out_path, "model_id bigint, day date, n bigint, n_correct bigint")
