"""Reading the service's stored tables.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a
data folder. Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERVICE_TABLES = ("datasets", "models", "feature_rows", "predictions",
                  "score_requests", "matrices", "matrix_cells", "csv_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
