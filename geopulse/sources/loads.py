"""One stored table that bulk loads and live streams both fill, every capture file once.

Folders of a table:

* ``lines/load=<id>/corrupt=<bool>/day=<day>``: what each load wrote, stored posts and
  quarantined lines apart, from one reading of the input;
* ``files/load=<id>``: the capture files that a load brought in;
* ``_loads``: a row for each finished load.

A load counts once its row is in ``_loads``, which is written last. A stopped load
leaves folders that readers skip, and running it again takes the same files
anew. Files that a finished load brought in are never taken again, by whichever way
they come, so a replayed batch of a stream adds nothing. Loads take turns: two that
run at the same moment do not see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.operators.ingest import STORED_COLUMNS, stored_rows
from geopulse.operators.layout import clustered
from geopulse.sources.capture import parse_lines
from geopulse.sources.sinks import path_exists, write_parquet

LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
QUARANTINE_COLUMNS = ["file_name", "line_no", "arrived_at", "line"]


def _checked(lines: DataFrame) -> DataFrame:
    """Stored posts and, marked corrupt, the lines that are not JSON objects."""
    parsed = parse_lines(lines.select(*QUARANTINE_COLUMNS))
    kept = {c: F.when(F.col("corrupt"), F.col(c)) for c in ("arrived_at", "line")}
    return stored_rows(parsed.withColumns(kept), "corrupt", *kept)


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A folder of finished and unfinished loads; empty if there is none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _finished(spark: SparkSession, table: str, part: str, schema: T.StructType) -> DataFrame:
    """Rows of one of the table's folders that finished loads wrote."""
    schema = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    rows = _read(spark, f"{table}/{part}", schema)
    return rows.join(_read(spark, f"{table}/_loads", "load string"), "load", "left_semi").drop("load")


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """Names of all capture files in the table."""
    return _finished(spark, table, "files", T.StructType([T.StructField("file_name", T.StringType())]))


def load_new_files(lines: DataFrame, table: str) -> None:
    """Add the capture files in ``lines`` that the table does not have yet.

    ``lines`` has file_name, line_no, arrived_at and line, and holds each file whole.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    new = lines.join(loaded_files(spark, table), "file_name", "left_anti")
    written = f"{table}/lines/load={load}"
    write_parquet(clustered(_checked(new)), written, partition_by=["corrupt", "day"])
    rows = spark.read.schema("file_name string").parquet(written)
    write_parquet(rows.distinct(), f"{table}/files/load={load}")
    write_parquet(spark.range(1).select(F.lit(load).alias("load")), f"{table}/_loads", mode="append")


def _all_rows(spark: SparkSession, table: str) -> DataFrame:
    return _finished(spark, table, "lines", _checked(spark.createDataFrame([], LINE_SCHEMA)).schema)


def read_posts(spark: SparkSession, table: str) -> DataFrame:
    """The stored posts of all finished loads."""
    return _all_rows(spark, table).where(~F.col("corrupt")).select(*STORED_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The lines of all finished loads that are not JSON objects."""
    return _all_rows(spark, table).where("corrupt").select(*QUARANTINE_COLUMNS)
