"""Spark session settings and the shared working folder.

Every job in this library runs on an ordinary SparkSession. The settings
below are the ones the jobs rely on: UTC timestamps, adaptive execution
(runtime coalescing, skew-join splitting, broadcast conversion from measured
sizes), Arrow for the few grouped pandas steps, and the RocksDB state store
for streaming state that grows with the number of rows.

Intermediate tables (the current feature rows, the training set, fitted
scalers and models) are written under the folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting must name a shared
folder; only a local session without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # generated methods above the JIT's 8,000-byte limit run interpreted; past this size
    # Spark splits the stage instead (wide class-count and impurity projections hit it)
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # streaming state (one entry per row_id or delivery) lives on disk, not in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Scratch folders of local sessions without a configured one, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kestrel") -> SparkSession:
    """A session with the settings the jobs expect (used by tests and tools)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local session gets a fresh private folder (as in tests); a cluster
    session must have it configured, since a machine-local folder would be
    invisible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="kestrel-ckpt-")
        root = _LOCAL_ROOTS[app]
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def run_folder(spark: SparkSession) -> str:
    """A folder unique to this session inside the checkpoint root."""
    key = "kestrel.run.folder"
    folder = spark.conf.get(key, None)
    if not folder:
        folder = f"{checkpoint_root(spark).rstrip('/')}/run-{uuid.uuid4().hex}"
        spark.conf.set(key, folder)
    return folder
