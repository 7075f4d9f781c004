"""Load jobs over capture lines: parsing, quarantine, load-time fields, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.time import parse_created_at as parse_created_at_column
from geopulse.operators import ingest
from geopulse.operators.layout import clustered
from geopulse.session import new_output_dir
from geopulse.sources import capture, loads, sinks, tables

READ_COLUMNS = [
    "file_name",
    "line_no",
    "corrupt",
    "id",
    "text",
    "created_at",
    "timestamp_ms",
    "timestamp_text",
    "coordinates",
    "geo",
    "location",
    "hashtags",
]
INGEST_COLUMNS = ["file_name", "line_no", "id", "text", "timestamp", "lon", "lat", "day"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "arrived_at", "line"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.tweet_lines(spark, data_dir)


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.parse_lines(_lines(spark, data_dir), objects_only=True)


def read_tweets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture line parsed with the declared post schema, corrupt lines marked."""
    return capture.parse_lines(_lines(spark, data_dir)).select(*READ_COLUMNS)


def quarantine_lines(lines: DataFrame, path: str) -> None:
    """Write the lines that are not JSON objects to their own table."""
    sinks.append_table(capture.quarantined(lines).select(*QUARANTINE_COLUMNS), path)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines that are not JSON objects, written apart from the stored table."""
    path = new_output_dir(spark, "quarantine")
    quarantine_lines(_lines(spark, data_dir), path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def timestamp_from_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load time of each JSON-object line from timestamp_ms, whole seconds."""
    return _objects(spark, data_dir).select(
        "file_name", "line_no", ingest.timestamp_from_millis().alias("timestamp")
    )


def timestamp_from_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load time of each JSON-object line from an epoch-seconds timestamp field."""
    return _objects(spark, data_dir).select(
        "file_name", "line_no", ingest.timestamp_from_seconds().alias("timestamp")
    )


def location_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load place of each JSON-object line from coordinates, else its own location."""
    return _objects(spark, data_dir).select(
        "file_name", "line_no", ingest.location_from_coordinates().alias("location")
    )


def location_from_geo(
    spark: SparkSession, data_dir: str, geo_order: str = "lat_lon", prefer: str = "coordinates"
) -> DataFrame:
    """Load place with the legacy geo point, by item order and winning source."""
    return _objects(spark, data_dir).select(
        "file_name", "line_no", ingest.location_from_geo(geo_order, prefer).alias("location")
    )


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant of every stored post's created_at text, with its own offset."""
    docs = tables.tweet_docs(spark, data_dir).where(F.col("created_at").isNotNull())
    return docs.select("doc_id", "created_at", parse_created_at_column(F.col("created_at")).alias("parsed"))


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load capture lines: append stored rows by day and place, quarantine the rest."""
    quarantine_lines(lines, quarantine_path)
    stored = ingest.load_lines(lines)
    sinks.append_table(clustered(stored), table_path, partition_by=["day"])


def ingest_capture_files(spark: SparkSession, capture_root: str, table_path: str, quarantine_path: str,
                         name_glob: str = "*.jsonl") -> None:
    """Load the capture files under ``capture_root`` whose names match ``name_glob``
    into the stored table at ``table_path``."""
    ingest_lines(capture.read_capture_files(spark, capture_root, name_glob), table_path, quarantine_path)


def ingest_backlog(spark: SparkSession, capture_root: str, table_path: str, name_glob: str = "*.jsonl") -> None:
    """Load the capture files under ``capture_root`` into a table that a stream fills
    too, before or after it; files that the table has are skipped."""
    loads.load_new_files(capture.read_capture_files(spark, capture_root, name_glob), table_path)


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every capture line into a new stored table and read it back."""
    root = new_output_dir(spark, "ingest")
    ingest_lines(_lines(spark, data_dir), f"{root}/posts", f"{root}/quarantine")
    # An empty table has no file to take the schema from.
    schema = ingest.load_lines(_lines(spark, data_dir)).schema
    return spark.read.schema(schema).parquet(f"{root}/posts").select(*INGEST_COLUMNS)


def append_posts(batch: DataFrame, table_path: str) -> None:
    """Append loaded posts to an existing stored table, leaving its rows unchanged."""
    sinks.append_table(batch, table_path)


def read_stored(spark: SparkSession, table_path: str) -> DataFrame:
    """A stored table whose appends may carry different columns."""
    return sinks.read_parquet_merged(spark, table_path)


QUARANTINE_MALFORMED_LINES_SQL = """
SELECT file_name, line_no, arrived_at, line FROM tweet_lines
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
"""
