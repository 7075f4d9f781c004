"""Jobs that remove, merge or correct stored posts, each writing a new table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geopulse.operators.corrections import corrected_location, is_swapped
from geopulse.operators.deletions import without_deleted
from geopulse.operators.merging import merge_repeated
from geopulse.session import new_output_dir
from geopulse.sources import sinks, tables


def apply_delete_notices(stored: DataFrame, lines: DataFrame, root: str, source: str) -> DataFrame:
    """Publish ``stored`` without the posts whose deletion ``lines`` announce, as a
    version of the table at ``root``, and read it back."""
    version = sinks.publish_version(without_deleted(stored, lines).select(*stored.columns), root, source)
    return sinks.read_version(stored.sparkSession, version, stored.schema)


def merge_repeated_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored copies of each post into one row, in a new table version."""
    merged = merge_repeated(tables.tweet_docs(spark, data_dir))
    source = tables.table_path(data_dir, tables.TWEET_DOCS)
    version = sinks.publish_version(merged, new_output_dir(spark, "merged"), source)
    stored = sinks.read_version(spark, version, merged.schema)
    return stored.select("doc_id", "id", "n_copies", "text", "timestamp", "location")


def correct_places(stored: DataFrame, root: str, source: str) -> sinks.Version:
    """Publish ``stored`` with swapped places put right, as a version of the table at
    ``root`` that records how many rows were looked at and corrected."""
    seen = Observation("places")
    marked = stored.withColumn("corrected", is_swapped()).withColumn("location", corrected_location())
    marked = marked.observe(seen, F.count("*").alias("inspected"), F.count_if("corrected").alias("updated"))
    return sinks.publish_version(marked, root, source, counts=lambda: (seen.get["inspected"], seen.get["updated"]))


def correct_swapped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put right the places that an earlier load stored with latitude first."""
    docs = tables.tweet_docs(spark, data_dir)
    version = correct_places(docs, new_output_dir(spark, "places"), tables.table_path(data_dir, tables.TWEET_DOCS))
    stored = sinks.read_version(spark, version, docs.withColumn("corrected", F.lit(False)).schema)
    return stored.select("doc_id", "corrected", "location")


MERGE_REPEATED_TWEETS_SQL = """
SELECT min(doc_id) AS doc_id, id, CAST(count(*) AS BIGINT) AS n_copies,
       arg_min(text, doc_id) FILTER (WHERE text IS NOT NULL) AS text,
       arg_min(timestamp, doc_id) FILTER (WHERE timestamp IS NOT NULL) AS timestamp,
       arg_min(location, doc_id) FILTER (WHERE location IS NOT NULL) AS location
FROM tweet_docs
GROUP BY id, CASE WHEN id IS NULL THEN doc_id END
"""
