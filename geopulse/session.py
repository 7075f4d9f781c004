"""Spark session settings and the shared work folder.

Jobs that write tables (layouts, backfill versions, loads, stream state) write
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage on a cluster. The folder is read from the session; this module
never invents one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# partition coalescing and skew-join splitting, Arrow transfer for UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(app_name: str = "geopulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session (one machine,
    where a local folder is shared by definition) without it gets a fresh
    temporary folder, set as its checkpoint folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geopulse-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder under the work folder for one job's output."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"
