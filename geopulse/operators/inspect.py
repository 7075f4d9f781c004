"""Whole-table inspection: size, coverage, one sample document, layout by day.

Each report is one aggregation pass; the sample is chosen by ``min_by`` over
``doc_id`` so partial aggregation keeps one candidate per task and nothing but
the winner reaches the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import point_lat, point_lon
from geopulse.functions.time import utc_day
from geopulse.operators.posts import sorted_small
from geopulse.sources.sinks import session_conf


def table_count(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).cast("bigint").alias("n_tweets"))


def field_coverage(docs: DataFrame) -> DataFrame:
    """n_tweets, with_timestamp, with_location, with_both."""
    has_ts = F.col("timestamp").isNotNull()
    has_loc = F.col("location").isNotNull()
    return docs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tweets"),
        F.count_if(has_ts).cast("bigint").alias("with_timestamp"),
        F.count_if(has_loc).cast("bigint").alias("with_location"),
        F.count_if(has_ts & has_loc).cast("bigint").alias("with_both"),
    )


# JSON options for a sample document: every column present, NULL ones as null.
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _sample(docs: DataFrame) -> tuple[DataFrame, int]:
    """The row with the smallest doc_id as ``row``, NULL when empty, and the row count.

    The id is found from its column alone, so only one row is read whole.
    """
    doc_id, n = docs.agg(F.min("doc_id"), F.count(F.lit(1))).first()
    rows = docs.where(F.col("doc_id") == F.lit(doc_id).cast(docs.schema["doc_id"].dataType))
    return rows.agg(F.first(F.struct(*[F.col(c) for c in docs.columns])).alias("row")), n


def sample_tweet(docs: DataFrame) -> DataFrame:
    """doc_id and JSON of the row with the smallest doc_id; no row when empty."""
    best, _ = _sample(docs)
    return best.where(F.col("row").isNotNull()).select(
        F.col("row.doc_id").alias("doc_id"), F.to_json(F.col("row"), _JSON_OPTIONS).alias("json")
    )


def inspect_tweets(docs: DataFrame) -> DataFrame:
    """n_tweets, sample_json, has_timestamp, has_location."""
    sample, n = _sample(docs)
    row = F.col("row")
    present = row.isNotNull()
    return sample.select(
        F.lit(n).cast("bigint").alias("n_tweets"),
        F.when(present, F.to_json(row, _JSON_OPTIONS)).alias("sample_json"),
        F.when(present, row.getField("timestamp").isNotNull()).alias("has_timestamp"),
        F.when(present, row.getField("location").isNotNull()).alias("has_location"),
    )


def layout_report(docs: DataFrame) -> DataFrame:
    """Per UTC day (NULL day last): rows, time range and place ranges."""
    day = F.col("day") if "day" in docs.columns else utc_day(F.col("timestamp"))
    lon = F.col("lon") if "lon" in docs.columns else point_lon(F.col("location"))
    lat = F.col("lat") if "lat" in docs.columns else point_lat(F.col("location"))
    return (
        docs.select(day.alias("day"), "timestamp", lon.alias("lon"), lat.alias("lat"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("timestamp").alias("min_ts"),
            F.max("timestamp").alias("max_ts"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
        )
        .transform(lambda d: sorted_small(d, F.col("day").asc_nulls_last()))
    )


def find_incomplete(docs: DataFrame) -> DataFrame:
    """doc_id, missing_timestamp, missing_location for rows lacking either."""
    no_ts = F.col("timestamp").isNull()
    no_loc = F.col("location").isNull()
    return docs.where(no_ts | no_loc).select(
        "doc_id", no_ts.alias("missing_timestamp"), no_loc.alias("missing_location")
    )


def collect_with_rows_read(result: DataFrame) -> tuple[list, int]:
    """Collect a small result; also how many rows its scans fetched from files.

    The figure is Spark's own count of each scan's output, so rows in skipped
    partitions and row groups are not in it. The plan is run without adaptive
    stages, which would hide the scans.
    """
    with session_conf(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = result.collect()
        leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())]
    return rows, sum(m.get().value() for m in metrics if m.isDefined())
