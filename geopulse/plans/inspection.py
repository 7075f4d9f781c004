"""Inspection, layout and flat-table jobs over the stored post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.time import utc_day_text
from geopulse.operators import inspect, layout
from geopulse.operators.posts import hashtag_texts
from geopulse.session import new_output_dir
from geopulse.sources import tables


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.tweet_docs(spark, data_dir)


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored documents."""
    return inspect.table_count(_docs(spark, data_dir))


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored documents carry normalized time and place."""
    return inspect.field_coverage(_docs(spark, data_dir))


def sample_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored document with the smallest doc_id, as JSON."""
    return inspect.sample_tweet(_docs(spark, data_dir))


def inspect_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table size, one sample document and whether it is normalized."""
    return inspect.inspect_tweets(_docs(spark, data_dir))


def layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: rows, time range and place ranges."""
    return inspect.layout_report(_docs(spark, data_dir))


def find_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts lacking normalized time or place."""
    return inspect.find_incomplete(_docs(spark, data_dir))


def scan_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the text and hashtag text of every stored post."""
    docs = _docs(spark, data_dir)
    return docs.select("doc_id", "text", hashtag_texts(docs).alias("hashtags"))


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar day of every stored post, as yyyy-MM-dd."""
    return _docs(spark, data_dir).select("doc_id", utc_day_text(F.col("timestamp")).alias("day"))


def canonical_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat query table partitioned by UTC day and read it back."""
    path = new_output_dir(spark, "canonical_tweets")
    posts = layout.canonical_posts(_docs(spark, data_dir))
    layout.write_clustered(posts, path)
    return spark.read.schema(posts.schema).parquet(path).select("doc_id", "id", "text", "hashtags", "timestamp", "lon", "lat", "day")


def cluster_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored table by UTC day and place into a new folder."""
    path = new_output_dir(spark, "cluster_tweets")
    posts = layout.with_flat_place_and_day(_docs(spark, data_dir))
    layout.write_clustered(posts, path)
    return spark.read.schema(posts.schema).parquet(path).select("doc_id", "day", "lon", "lat")


TABLE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_tweets FROM tweet_docs"

FIELD_COVERAGE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_tweets,
       CAST(count(timestamp) AS BIGINT) AS with_timestamp,
       CAST(count(location) AS BIGINT) AS with_location,
       CAST(count(*) FILTER (WHERE timestamp IS NOT NULL AND location IS NOT NULL) AS BIGINT) AS with_both
FROM tweet_docs
"""

FIND_INCOMPLETE_SQL = """
SELECT doc_id, timestamp IS NULL AS missing_timestamp, location IS NULL AS missing_location
FROM tweet_docs WHERE timestamp IS NULL OR location IS NULL
"""

DAY_BUCKET_SQL = "SELECT doc_id, strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day FROM tweet_docs"

LAYOUT_REPORT_SQL = """
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       min(timestamp) AS min_ts, max(timestamp) AS max_ts,
       min(location.coordinates[1]) AS min_lon, max(location.coordinates[1]) AS max_lon,
       min(location.coordinates[2]) AS min_lat, max(location.coordinates[2]) AS max_lat
FROM tweet_docs GROUP BY 1 ORDER BY 1 NULLS LAST
"""

CLUSTER_TWEETS_SQL = """
SELECT doc_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       location.coordinates[1] AS lon, location.coordinates[2] AS lat
FROM tweet_docs
"""

SCAN_TWEETS_SQL = """
SELECT doc_id, text, CASE WHEN entities.hashtags IS NULL THEN NULL
       ELSE list_transform(entities.hashtags, lambda h: h.text) END AS hashtags
FROM tweet_docs
"""
