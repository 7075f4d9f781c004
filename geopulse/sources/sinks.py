"""Table writes: Parquet layout, appends and versions published only when complete.

A versioned table is a folder holding one sub-folder per write attempt and a
``_versions`` log written by Spark. A version becomes visible only when its row
is appended to the log, after its data job has committed; a stopped attempt
leaves an unlisted folder that readers never see. Attempts always write to a
fresh folder, so nothing a reader might hold is ever overwritten or deleted.
One writer per table at a time is assumed.
"""

from __future__ import annotations

import contextlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_LOG = "_versions"

# Parquet timestamps written as INT64 micros carry min/max statistics, which
# INT96 does not; time filters then skip row groups.
WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextlib.contextmanager
def session_conf(spark: SparkSession, conf: dict):
    """Temporarily set session settings, restoring the previous values."""
    previous = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    page_rows: int | None = None,
) -> None:
    writer = df.write.mode(mode).format("parquet")
    if page_rows:
        writer = writer.option("parquet.page.row.count.limit", page_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_conf(df.sparkSession, WRITE_CONF):
        writer.save(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table without deduplication; new columns are allowed.

    A table written by a stream lists its files in a log of its own, and
    readers would not see rows appended here, so such a table is refused.
    """
    if path_exists(df.sparkSession, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream; load into another table or through the stream")
    write_parquet(df, path, mode="append", partition_by=partition_by)


def read_parquet_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose appends may differ in columns; absent columns read as NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path)


@dataclass(frozen=True)
class Version:
    version: int
    path: str
    source: str
    inspected: int | None
    updated: int | None


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_LOG}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def published_versions(spark: SparkSession, root: str) -> list[Version]:
    """Published versions of a table, oldest first; empty when none."""
    if not path_exists(spark, _log_path(root)):
        return []
    log = spark.read.schema("version long, path string, source string, inspected long, updated long")
    rows = log.json(_log_path(root)).orderBy("version").collect()
    return [Version(r["version"], r["path"], r["source"], r["inspected"], r["updated"]) for r in rows]


def find_published(spark: SparkSession, root: str, source: str) -> Version | None:
    """The version already published from ``source``, if any."""
    for v in published_versions(spark, root):
        if v.source == source:
            return v
    return None


def publish_version(
    df: DataFrame,
    root: str,
    source: str,
    inspected: int | None = None,
    updated: int | None = None,
    partition_by: list[str] | None = None,
    counts=None,
    existing: list[Version] | None = None,
) -> Version:
    """Write ``df`` to a fresh attempt folder, then record it in the version log.

    ``counts``, when given, is called after the data job commits and returns
    the (inspected, updated) pair to record, such as metrics observed during
    the write. ``existing`` is the version list when the caller has read it.
    """
    spark = df.sparkSession
    if existing is None:
        existing = published_versions(spark, root)
    number = (existing[-1].version + 1) if existing else 1
    path = f"{root.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex}"
    write_parquet(df, path, partition_by=partition_by)
    if counts is not None:
        inspected, updated = counts()
    entry = spark.range(1).select(
        F.lit(number).cast("bigint").alias("version"),
        F.lit(path).alias("path"),
        F.lit(source).alias("source"),
        F.lit(inspected).cast("bigint").alias("inspected"),
        F.lit(updated).cast("bigint").alias("updated"),
    )
    entry.coalesce(1).write.mode("append").json(_log_path(root))
    return Version(number, path, source, inspected, updated)


def read_version(spark: SparkSession, version: Version, schema: StructType | None = None) -> DataFrame:
    """Rows of a version; ``schema`` is needed where it may be empty, as then no
    file holds one."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(version.path)

