"""Session settings and the shared work folder the jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution for skewed keys and
# coalesced partitions, UTC for timestamps without zone, Arrow for Python batches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pixelmill",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep their tables under it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/pixelmill-{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()

# Rows per Arrow batch handed to Python. Spark's default of 10,000 rows is about 480 MB of
# float pixels for 64x64 RGB images; a few hundred rows keeps each batch to tens of megabytes.
ARROW_BATCH_ROWS = 256
SPARK_DEFAULT_ARROW_BATCH = "10000"


def apply_job_defaults(spark: SparkSession) -> None:
    """Lower the Arrow batch size for image rows when the session still has Spark's default;
    an explicit setting is left alone."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, SPARK_DEFAULT_ARROW_BATCH) == SPARK_DEFAULT_ARROW_BATCH:
        spark.conf.set(key, str(ARROW_BATCH_ROWS))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, so the Arrow functions
    defined here can run on the executors.

    The archive is built in a temporary folder of the driver's machine; ``addPyFile`` serves it
    to the executors, so neither a checkpoint folder nor shared storage is needed. Skipped when
    the package was already deployed with the application (``spark.submit.pyFiles``).
    """
    apply_job_defaults(spark)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if "pixelmill" not in spark.conf.get("spark.submit.pyFiles", ""):
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="pixelmill-code-"), "pixelmill.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def spread_for_compute(df, per_core: int = 2):
    """Deal narrow rows that cost milliseconds of compute each, such as latent vectors, over the
    whole cluster; their scan would pack them into a handful of tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism * per_core)
