"""Written intermediate tables in the cluster's shared folder.

Writing a table cuts its lineage: when an executor is lost, later stages read
files again and never repeat a stage whose row order might differ.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

#: Rows a Python task gets at a time; keeps an Arrow batch small when texts are long.
BATCH_ROWS = 1000


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's shared folder that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write the rows once, to a new folder if no ``path`` is given, and return the written table."""
    spark = df.sparkSession
    path = path or new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Intermediate:
    """Written tables that one computation needs until its result is stored."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def written(self, df: DataFrame, name: str) -> DataFrame:
        self.paths.append(new_folder(self.spark, name))
        return written(df, name, self.paths[-1])

    def delete(self) -> None:
        """Delete the tables that this object wrote."""
        jvm = self.spark.sparkContext._jvm
        for path in self.paths:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths = []


def small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to BATCH_ROWS rows for this session's Python stages."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def text_keys(text) -> tuple:
    """Two 64-bit hashes that together identify a text; null equals the empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)
