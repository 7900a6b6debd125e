"""Shared, written intermediate tables for the jobs on one data folder.

Many jobs start from the same derived tables: the current feature rows, the
clean training set, the fitted scalers, the parsed model settings and the
accepted scoring requests. A ``Workspace`` builds each of them once per
session and state of the source tables, writes it as Parquet under the session's checkpoint folder and
hands out the re-read table. Writing cuts lineage (a lost executor re-reads
files instead of recomputing the ingest), and re-reading gives Catalyst
file statistics to plan joins with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import apply_settings, run_folder
from kestrel.sources.tables import read_table

_STORED: dict[tuple[str, str, str], str] = {}
_MEMO: dict[tuple[str, str, str], object] = {}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether something has been written at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


class Workspace:
    """Access to the raw tables of ``data_dir`` and the tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        apply_settings(spark)
        digest = hashlib.sha1(self.data_dir.encode()).hexdigest()[:12]
        self.root = f"{run_folder(spark)}/{digest}"
        self.version = hashlib.sha1(repr(self._source_state()).encode()).hexdigest()[:12]
        self.folder = f"{self.root}/{self.version}"
        self._app = spark.sparkContext.applicationId

    def _source_state(self) -> list[tuple]:
        """Name, modification time, bytes and file count of every source table."""
        context = self.spark.sparkContext
        pattern = context._jvm.org.apache.hadoop.fs.Path(f"{self.data_dir}/*.parquet")
        files = pattern.getFileSystem(context._jsc.hadoopConfiguration())
        state = []
        for table in files.globStatus(pattern) or []:
            content = files.getContentSummary(table.getPath())
            state.append((table.getPath().getName(), table.getModificationTime(),
                          content.getLength(), content.getFileCount()))
        return state

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        """A place for output that outlives changes of the source tables, such as a log."""
        return f"{self.root}/{name}"

    def stored(self, name: str, build: Callable[[], DataFrame],
               partition_by: list[str] | None = None) -> DataFrame:
        """Write ``build()`` once per state of the source tables and return the written table."""
        key = (self._app, self.folder, name)
        path = _STORED.get(key)
        if path is None:
            path = f"{self.folder}/{name}"
            writer = build().write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            _STORED[key] = path
        return self.spark.read.parquet(path)

    def stored_rows(self, name: str, build: Callable[[], list], schema) -> DataFrame:
        """Like ``stored`` for a small driver-side result (fitted model state)."""
        return self.stored(name, lambda: self.spark.createDataFrame(build(), schema))

    def memo(self, name: str, compute: Callable[[], object]):
        """Compute a small driver-side result once per session (fitted state)."""
        key = (self._app, self.folder, name)
        if key not in _MEMO:
            _MEMO[key] = compute()
        return _MEMO[key]
