"""Region and time jobs over the stored post table.

``table`` names the posts table in the data folder: the stored ``tweet_docs``
by default, or a table written in the day-and-place layout (which prunes
partitions and row groups) under another name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import batch, density, filters, frequency, inspect, layout
from geopulse.operators.posts import lat_column, lon_column, post_view
from geopulse.session import new_output_dir
from geopulse.sources import tables


def _posts_and_area(spark: SparkSession, data_dir: str, area_id: int, table: str, with_tags: bool = False):
    posts = post_view(tables.read_table(spark, data_dir, table), with_tags=with_tags)
    area = tables.load_area(tables.watch_areas(spark, data_dir), area_id)
    return posts, area


def region_count(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Stored posts inside one saved area's circle and interval."""
    posts, area = _posts_and_area(spark, data_dir, area_id, table)
    return frequency.region_count(posts, area)


def region_count_by_day(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 2,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Daily counts of stored posts inside one saved area."""
    posts, area = _posts_and_area(spark, data_dir, area_id, table)
    return frequency.region_count_by_day(posts, area)


def within_radius(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Stored posts inside one saved circle, with their distance to its centre."""
    posts, area = _posts_and_area(spark, data_dir, area_id, table)
    kept = filters.with_distance(filters.within_radius(posts, area), area)
    return kept.select("doc_id", "distance_m")


def within_interval(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Stored posts inside one saved closed interval."""
    posts, area = _posts_and_area(spark, data_dir, area_id, table)
    return filters.within_interval(posts, area).select("doc_id", "timestamp")


def within_region_time(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Stored posts inside both the circle and the interval of one saved area."""
    posts, area = _posts_and_area(spark, data_dir, area_id, table)
    return filters.within_region_time(posts, area).select("doc_id", "timestamp", "lon", "lat")


# DuckDB statement of the circle-and-interval test for area 1, over tables
# registered under their own names; used by tests as an independent oracle.
_KEPT_ROWS_SQL = """
WITH a AS (SELECT * FROM watch_areas WHERE area_id = {area_id}),
p AS (
  SELECT d.doc_id, d.timestamp, d.location.coordinates[1] AS lon, d.location.coordinates[2] AS lat
  FROM tweet_docs d
),
k AS (
  SELECT p.*, 2 * 6378100.0 * asin(sqrt(least(1.0,
      pow(sin(radians(p.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - a.lon) / 2), 2)))) AS d,
    a.radius_m, a.start_s, a.end_s
  FROM p, a
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90
    AND p.timestamp IS NOT NULL
    AND epoch_ms(p.timestamp) BETWEEN a.start_s * 1000 AND a.end_s * 1000
)
SELECT * FROM k WHERE d <= radius_m
"""

REGION_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_tweets FROM (" + _KEPT_ROWS_SQL.format(area_id=1) + ")"

REGION_COUNT_BY_DAY_SQL = (
    "SELECT strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, CAST(count(*) AS BIGINT) AS n_tweets FROM ("
    + _KEPT_ROWS_SQL.format(area_id=2)
    + ") GROUP BY 1 ORDER BY 1"
)

WITHIN_REGION_TIME_SQL = "SELECT doc_id, timestamp, lon, lat FROM (" + _KEPT_ROWS_SQL.format(area_id=1) + ")"

WITHIN_INTERVAL_SQL = """
SELECT d.doc_id, d.timestamp FROM tweet_docs d, (SELECT * FROM watch_areas WHERE area_id = 1) a
WHERE d.timestamp IS NOT NULL AND epoch_ms(d.timestamp) BETWEEN a.start_s * 1000 AND a.end_s * 1000
"""

WITHIN_RADIUS_SQL = """
WITH a AS (SELECT * FROM watch_areas WHERE area_id = 1),
p AS (SELECT doc_id, location.coordinates[1] AS lon, location.coordinates[2] AS lat FROM tweet_docs),
k AS (
  SELECT p.doc_id, 2 * 6378100.0 * asin(sqrt(least(1.0,
      pow(sin(radians(p.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - a.lon) / 2), 2)))) AS distance_m,
    a.radius_m
  FROM p, a
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90
)
SELECT doc_id, distance_m FROM k WHERE distance_m <= radius_m
"""


def region_count_clustered(spark: SparkSession, data_dir: str, area_id: int = 1) -> DataFrame:
    """Posts inside one saved area, counted from the stored table and from a copy laid
    out by day and place, with the rows that each count fetched from files."""
    docs = tables.tweet_docs(spark, data_dir)
    area = tables.load_area(tables.watch_areas(spark, data_dir), area_id)
    path = new_output_dir(spark, "clustered")
    placed = layout.with_flat_place_and_day(docs)
    layout.write_clustered(placed, path)
    results = []
    for name, posts in (("stored", docs), ("clustered", spark.read.schema(placed.schema).parquet(path))):
        counted, fetched = inspect.collect_with_rows_read(
            frequency.region_count(post_view(posts, with_tags=False), area)
        )
        results.append((name, counted[0]["n_tweets"], fetched))
    return batch.literal_table(spark, results, "layout string, n_tweets bigint, rows_read bigint")


def post_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and authors by day and map cell at every zoom level."""
    docs = tables.tweet_docs(spark, data_dir)
    return density.post_density(docs.select("user_id", "timestamp", lon_column(docs).alias("lon"), lat_column(docs).alias("lat")))


def region_count_batch(spark: SparkSession, data_dir: str, table: str = tables.TWEET_DOCS) -> DataFrame:
    """Stored posts inside every saved area, each with its own circle and interval."""
    posts = post_view(tables.read_table(spark, data_dir, table), with_tags=False)
    areas_df = tables.watch_areas(spark, data_dir)
    return batch.region_count_batch(posts, areas_df, tables.areas_for_all(areas_df))

REGION_COUNT_BATCH_SQL = """
WITH p AS (
  SELECT timestamp, location.coordinates[1] AS lon, location.coordinates[2] AS lat FROM tweet_docs
  WHERE timestamp IS NOT NULL
)
SELECT a.area_id, CAST(count(p.lon) AS BIGINT) AS n_tweets
FROM watch_areas a LEFT JOIN p ON
  a.radius_m IS NOT NULL AND NOT isnan(a.radius_m) AND a.start_s <= a.end_s
  AND p.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90
  AND epoch_ms(p.timestamp) BETWEEN a.start_s * 1000 AND a.end_s * 1000
  AND 2 * 6378100.0 * asin(sqrt(least(1.0,
      pow(sin(radians(p.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - a.lon) / 2), 2)))) <= a.radius_m
GROUP BY a.area_id
"""
