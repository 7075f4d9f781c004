"""Backfill jobs over the stored post table.

The full backfill writes a new table version under the shared work folder and
never touches the table it reads; the version is published only after its data
job commits, together with the inspected and updated counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopulse.operators import backfill as bf
from geopulse.operators.layout import clustered
from geopulse.session import new_output_dir
from geopulse.sources import sinks, tables

OUTPUT_COLUMNS = ["doc_id", "timestamp", "location", "lon", "lat", "day"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.tweet_docs(spark, data_dir)


def _filled_schema(spark: SparkSession, data_dir: str) -> StructType:
    return bf.observed_backfill(_docs(spark, data_dir), Observation()).schema


def find_missing_time(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("timestamp").isNull())


def backfill_timestamp_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time a backfill would take from timestamp_ms, for rows without time."""
    docs = find_missing_time(_docs(spark, data_dir))
    return docs.select("doc_id", bf.time_from_millis().alias("from_millis"))


def backfill_timestamp_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time a backfill would take from created_at, where timestamp_ms gives none."""
    docs = find_missing_time(_docs(spark, data_dir)).where(bf.time_from_millis().isNull())
    return docs.select("doc_id", bf.time_from_created_at().alias("from_created_at"))


def backfill_location_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place a backfill would copy from coordinates, for rows without place."""
    docs = _docs(spark, data_dir).where(F.col("location").isNull())
    return docs.select("doc_id", bf.place_from_coordinates().alias("from_coordinates"))


def backfill_location_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place a backfill would take from geo, where coordinates gives none."""
    docs = _docs(spark, data_dir).where(F.col("location").isNull() & bf.place_from_coordinates().isNull())
    return docs.select("doc_id", bf.place_from_geo().alias("from_geo"))


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the backfill inspects and rows it updates."""
    return bf.report(_docs(spark, data_dir))


def run_backfill(docs: DataFrame, root: str, source: str) -> sinks.Version:
    """Backfill ``docs`` into a new published version of the table at ``root``.

    A run that finds a version already published from ``source`` with the same
    data files returns it without writing or counting again, so restarting after completion adds
    nothing and the counts are reported once. A stopped run leaves only an
    unpublished folder, and the next run writes a complete fresh version.
    """
    spark = docs.sparkSession
    # An append adds files, so the table is then backfilled anew.
    files = hashlib.sha256("\n".join(sorted(docs.inputFiles())).encode()).hexdigest()[:16]
    source = f"{source}#{files}"
    existing = sinks.published_versions(spark, root)
    for version in existing:
        if version.source == source:
            return version
    observation = Observation("backfill")
    filled = bf.observed_backfill(docs, observation)

    def counts():
        metrics = observation.get
        return metrics["inspected"], metrics["updated"]

    return sinks.publish_version(
        filled, root, source, partition_by=["day"], counts=counts, existing=existing
    )


def backfill_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing time and place and write a new table version."""
    root = new_output_dir(spark, "backfill")
    source = tables.table_path(data_dir, tables.TWEET_DOCS)
    version = run_backfill(_docs(spark, data_dir), root, source)
    return sinks.read_version(spark, version, _filled_schema(spark, data_dir)).select(*OUTPUT_COLUMNS)


def backfill_tweets_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill, then start it again: the second start publishes nothing new."""
    root = new_output_dir(spark, "backfill")
    source = tables.table_path(data_dir, tables.TWEET_DOCS)
    first = run_backfill(_docs(spark, data_dir), root, source)
    again = run_backfill(_docs(spark, data_dir), root, source)
    if again != first:
        raise RuntimeError("a restart after completion published a second version")
    return sinks.read_version(spark, first, _filled_schema(spark, data_dir)).select(*OUTPUT_COLUMNS)


def backfill_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates the backfill applies: rows gaining a time or a place, with new values.

    The updates are applied to a new published table version (the backfill
    projection fills each row from its own fields, which is applying every
    row's update by its doc_id without a join); the list itself is returned.
    """
    root = new_output_dir(spark, "backfill")
    source = tables.table_path(data_dir, tables.TWEET_DOCS)
    run_backfill(_docs(spark, data_dir), root, source)
    return bf.changes(_docs(spark, data_dir))


def backfill_changes_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the listed updates to a copy of the table and compare it with the direct backfill."""
    docs = _docs(spark, data_dir)
    root = new_output_dir(spark, "backfill")
    source = tables.table_path(data_dir, tables.TWEET_DOCS)
    direct = run_backfill(docs, f"{root}/direct", source)
    applied = bf.apply_changes(docs, bf.changes(docs))
    copy = sinks.publish_version(clustered(applied), f"{root}/copy", source, partition_by=["day"])
    both = [sinks.read_version(spark, version, applied.schema) for version in (copy, direct)]
    return bf.with_matches(*both).select(*OUTPUT_COLUMNS, "matches")


BACKFILL_REPORT_SQL = """
WITH d AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+') THEN TRY_CAST(timestamp_ms AS BIGINT) END AS ms
  FROM tweet_docs
)
SELECT CAST(count(*) FILTER (WHERE timestamp IS NULL OR location IS NULL) AS BIGINT) AS inspected,
       CAST(count(*) FILTER (WHERE
         (timestamp IS NULL AND (ms BETWEEN -62135596800000 AND 253402300799999
                                 OR try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') IS NOT NULL))
         OR (location IS NULL AND (coordinates.coordinates IS NOT NULL OR len(geo.coordinates) >= 2))
       ) AS BIGINT) AS updated
FROM d
"""

BACKFILL_TIMESTAMP_MILLIS_SQL = """
SELECT doc_id,
  CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
        AND TRY_CAST(timestamp_ms AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
       THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT)) END AS from_millis
FROM tweet_docs WHERE timestamp IS NULL
"""

BACKFILL_LOCATION_COORDINATES_SQL = """
SELECT doc_id, CASE WHEN coordinates.coordinates IS NOT NULL THEN coordinates END AS from_coordinates
FROM tweet_docs WHERE location IS NULL
"""

BACKFILL_LOCATION_GEO_SQL = """
SELECT doc_id,
  CASE WHEN len(geo.coordinates) >= 2
       THEN {'type': 'Point', 'coordinates': [geo.coordinates[2], geo.coordinates[1]]} END AS from_geo
FROM tweet_docs WHERE location IS NULL AND coordinates.coordinates IS NULL
"""
