"""Loading uploaded CSV lines into feature rows, and exporting datasets as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import cleaning, sampling
from kestrel.plans import ingest
from kestrel.plans.workspace import Workspace, table_exists
from kestrel.sources import csv_text


def _checked(ws: Workspace, labeled: bool) -> DataFrame:
    name = "csv_checked_labeled" if labeled else "csv_checked_unlabeled"
    return ws.stored(name, lambda: csv_text.checked_lines(ws.table("csv_lines"), labeled))


def csv_load_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV lines as (features, label), the last field being the label."""
    return csv_text.accepted_rows(_checked(Workspace(spark, data_dir), True), True)


def csv_load_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV lines with every field a feature."""
    return csv_text.accepted_rows(_checked(Workspace(spark, data_dir), False), False)


def csv_quarantine(spark: SparkSession, data_dir: str, labeled: bool = True) -> DataFrame:
    """Rejected CSV data lines with file, line number and reason."""
    return csv_text.rejected_lines(_checked(Workspace(spark, data_dir), labeled))


def export_lines(ws: Workspace) -> DataFrame:
    """Header and row lines of every dataset's training rows, numbered in row_id order."""
    rows = ingest.training(ws).filter(F.col("label").isNotNull())
    body, header = csv_text.csv_lines_of(rows)
    positions = sampling.ordered_positions(rows.select("dataset_id", "row_id"), ["dataset_id"],
                                           "row_id").select("dataset_id", "row_id", "position")
    return csv_text.numbered(body, header, "dataset_id", positions)


def csv_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV folder per dataset (header first, full precision); return its lines.

    Lines are range-partitioned by (dataset, line number), so reading a
    dataset folder's part files in name order gives the header then the rows.
    """
    ws = Workspace(spark, data_dir)
    lines = ws.stored("csv_export_lines", lambda: export_lines(ws))
    (lines.repartitionByRange("dataset_id", "line_no").sortWithinPartitions("dataset_id", "line_no")
     .select("dataset_id", "line").write.mode("overwrite").partitionBy("dataset_id")
     .text(ws.path("csv_export")))
    return lines.select("dataset_id", "row_id", "line")


# Importing uploads into their datasets ---------------------------------------

def _uploads(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """``file_name`` of every upload with the dataset that its folder names, and whether it repeats another.

    Files of one dataset with the same numbered lines are one upload; the
    first by name counts. Lines are compared by their number and two sums of
    64-bit hashes, so no file is gathered into a task.
    """
    def name(text: Column) -> Column:
        return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))

    owners = datasets.groupBy(name(F.col("name")).alias("folder")).agg(F.min("dataset_id").alias("dataset_id"))
    hashes = [F.sum(F.xxhash64(F.lit(i), "line_no", "line").cast("decimal(38,0)")).alias(f"sum_{i}") for i in (0, 1)]
    files = (lines.select("file_name", "line_no", "line").distinct().groupBy("file_name").agg(F.count("*").alias("n"), *hashes)
             .withColumn("folder", name(F.get(F.split("file_name", "/"), F.lit(1)))))
    same = Window.partitionBy("dataset_id", "n", "sum_0", "sum_1").orderBy("file_name")
    return files.join(owners, "folder", "left").select(
        "file_name", "dataset_id", (F.col("dataset_id").isNotNull() & (F.row_number().over(same) > 1)).alias("repeated"))


def _import_lines(ws: Workspace) -> DataFrame:
    """Every data line of an upload that counts, with its values or the reason that it is left out."""
    def build() -> DataFrame:
        lines, datasets = ws.table("csv_lines"), ws.table("datasets")
        known = cleaning.normalized_datasets(datasets)
        parsed = csv_text.parsed_lines(lines).where("kind = 'data'")
        rows = (parsed.join(_uploads(lines, datasets).where("not repeated"), "file_name").join(known, "dataset_id", "left"))
        values = F.when(F.col("numeric"), F.transform("fields", lambda f: f.cast("double")))
        plain = F.col("task") == "clustering"
        rows = rows.withColumn("values", values).withColumn(
            "features", F.when(plain, F.col("values")).otherwise(F.slice("values", 1, F.greatest(F.size("values") - 1, F.lit(0))))).withColumn(
            "label", F.when(~plain, F.element_at("values", -1)))
        checked = cleaning.rejection_reason(F.col("task"), F.col("n_features"), F.col("n_classes"), F.col("features"),
                                            F.col("label"), F.col("dataset_id").isNotNull())
        reason = F.when(F.col("dataset_id").isNull(), "unknown_dataset").when(~F.col("numeric"), "malformed_field").otherwise(checked)
        return rows.select("line_id", "dataset_id", "file_name", "line_no", "features", "label", reason.alias("reason"))
    return ws.stored("csv_import_lines", build)


def csv_import(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Import uploaded files into the datasets that their folders name, each upload once.

    Imported lines are appended to the Parquet table ``target`` (by default
    ``csv_imported`` in the session's working folder), except those that it
    already holds, so a repeated run adds nothing twice. Returns all lines
    that belong to the import.
    """
    ws = Workspace(spark, data_dir)
    target = target or ws.path("csv_imported")
    lines = _import_lines(ws).where("reason IS NULL").drop("reason")
    new = lines
    if table_exists(spark, target):
        new = lines.join(spark.read.parquet(target).select("line_id"), "line_id", "left_anti")
    new.write.mode("append").parquet(target)
    return lines


def csv_import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that the import left out, with file, line number and the first reason."""
    return _import_lines(Workspace(spark, data_dir)).where("reason IS NOT NULL").select("line_id", "file_name", "line_no", "reason")


# Reference SQL (DuckDB, tables as views under their names) -------------------

_IMPORT_LINES_SQL = r"""
WITH own AS (SELECT lower(trim(name, E' \t\r\n')) AS folder, min(dataset_id) AS dataset_id FROM datasets GROUP BY 1),
up AS (SELECT file_name, list_sort(list(DISTINCT (line_no, line))) AS content,
         lower(trim(split_part(file_name, '/', 2), E' \t\r\n')) AS folder FROM csv_lines GROUP BY file_name),
f AS (SELECT up.file_name, own.dataset_id, own.dataset_id IS NOT NULL
        AND row_number() OVER (PARTITION BY own.dataset_id, content ORDER BY up.file_name) > 1 AS repeated
      FROM up LEFT JOIN own USING (folder)),
l AS (SELECT c.*, trim(line, E' \t\r\n') AS body FROM csv_lines c),
p AS (SELECT *, list_transform(string_split(body, ','), lambda x:
        trim(regexp_replace(trim(x, E' \t\r\n'), '^"(.*)"$', '\1'), E' \t\r\n')) AS fields FROM l
      WHERE body <> '' AND NOT starts_with(body, '#')),
d AS (SELECT p.line_id, f.dataset_id, p.file_name, p.line_no, lower(trim(s.task)) AS task, s.n_features, s.n_classes,
        CASE WHEN len(list_filter(fields, lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0
             THEN list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) END AS v
      FROM p JOIN f ON p.file_name = f.file_name AND NOT f.repeated LEFT JOIN datasets s ON f.dataset_id = s.dataset_id
      WHERE NOT (p.line_no = 1 AND regexp_matches(fields[1], '^[A-Za-z]'))),
e AS (SELECT *, CASE WHEN task = 'clustering' THEN v ELSE v[1:len(v) - 1] END AS features,
        CASE WHEN task <> 'clustering' THEN v[len(v)] END AS label FROM d),
k AS (SELECT *, coalesce(dataset_id IS NOT NULL AND v IS NOT NULL AND len(features) = n_features
        AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND CASE task WHEN 'clustering' THEN true WHEN 'binary' THEN label IN (0, 1) WHEN 'regression' THEN isfinite(label)
                 ELSE label = floor(label) AND label >= 0 AND label < n_classes END, false) AS imported FROM e)
"""
CSV_IMPORT_SQL = f"{_IMPORT_LINES_SQL} SELECT line_id, dataset_id, file_name, line_no, features, label FROM k WHERE imported"
CSV_IMPORT_QUARANTINE_SQL = f"{_IMPORT_LINES_SQL} SELECT line_id, file_name, line_no FROM k WHERE NOT imported"
