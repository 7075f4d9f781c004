"""Continuous load of capture files, and counts kept current as files arrive.

Source: a landing folder of capture files (one JSON object per line), read as
a file stream in arrival order. Each file is read whole and split into
numbered lines, so every line keeps its (file_name, line_no) identity.

Loading uses Spark's file sink: its metadata log records exactly which output
files each micro-batch committed, and readers of the table see only those, so
a stop at any point followed by a restart from the checkpoint neither loses nor
repeats a file's rows. Quarantined lines go to a second file sink with its own
checkpoint.

Counts (per saved area, or per UTC day for one area and search) are stateful
aggregations without a watermark: lines arriving days late still update their
own post day, and nothing is dropped by lateness. The state holds one row per
key (area or day), so it stays small however many lines arrive. Every
micro-batch appends its updated keys with the batch id to a changelog table; a
replayed batch writes the same rows again, and readers take the newest batch
per key, which makes the result exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.text import Search
from geopulse.operators.batch import area_pairs, prefilter
from geopulse.operators.filters import within_region_time
from geopulse.operators.ingest import load_lines
from geopulse.operators.matching import occurrences_column, with_normalized
from geopulse.operators.posts import sorted_small
from geopulse.sources.capture import parse_lines, split_capture_text
from geopulse.sources.loads import load_new_files
from geopulse.sources.sinks import WRITE_CONF, path_exists, session_conf
from geopulse.sources.tables import Area

CAPTURE_GLOB = "*.jsonl"
# By default a file stream skips files a week older than the newest one it has
# seen. Late files count too, so the limit is set beyond any delay.
MAX_FILE_AGE = "36500d"


def capture_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, name_glob: str = CAPTURE_GLOB
) -> DataFrame:
    """Streaming frame of numbered capture lines from files under ``landing``
    whose names match ``name_glob``."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("mtime"),
    )
    return split_capture_text(files, landing)


def _lines(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """``source`` itself if it is a stream of (file_name, line_no, arrived_at,
    line), else the lines of the capture files in that folder."""
    return source if isinstance(source, DataFrame) else capture_line_stream(spark, source, max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def ingest_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Load capture files into a day-partitioned table, quarantining bad lines.

    ``landing`` is a folder of capture files or a stream of numbered lines.

    With ``until_caught_up`` the streams process every file present and stop
    (``availableNow``); otherwise they keep running and are returned.
    """
    lines = _lines(spark, landing, max_files_per_trigger)
    posts = load_lines(lines)
    bad = parse_lines(lines).where(F.col("corrupt")).select("file_name", "line_no", "arrived_at", "line")
    queries = []
    # Parquet timestamps as INT64 micros (with min/max statistics) for the
    # whole run when it runs to completion; a long-running stream inherits
    # the session's own setting.
    with session_conf(spark, WRITE_CONF if until_caught_up else {}):
        for frame, path, name, parts in (
            (posts, table_path, "posts", ["day"]),
            (bad, quarantine_path, "quarantine", []),
        ):
            writer = (
                frame.writeStream.format("parquet")
                .option("path", path)
                .option("checkpointLocation", f"{checkpoint_root}/{name}")
                .outputMode("append")
            )
            if parts:
                writer = writer.partitionBy(*parts)
            if until_caught_up:
                writer = writer.trigger(availableNow=True)
            else:
                writer = writer.trigger(processingTime="10 seconds")
            queries.append(writer.start())
        if until_caught_up:
            for q in queries:
                _run(q)
    return queries


def ingest_new_files(
    spark: SparkSession,
    landing: str | DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Load capture files as they arrive into a table that bulk loads fill too.

    Each batch is one load of :mod:`geopulse.sources.loads`: files that the table
    has are skipped, and bad lines are quarantined in the same pass. ``landing`` and
    ``until_caught_up`` are as in :func:`ingest_stream`.
    """
    lines = _lines(spark, landing, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: load_new_files(batch, table))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_caught_up:
        _run(query)
    return query


def _changelog_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


# State partitions of the running counts. Their state is one row per area or
# per day, so a few partitions hold it at any input size; the number is fixed
# in the checkpoint when a stream first starts.
STATE_PARTITIONS = 8


def _run_changelog(
    frame: DataFrame, changelog: str, checkpoint: str, until_caught_up: bool, state_partitions: int = STATE_PARTITIONS
):
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_sink(changelog))
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    spark = frame.sparkSession
    # The setting is held for the whole run when it runs to completion; a
    # long-running stream takes the session's own shuffle partitions.
    conf = {"spark.sql.shuffle.partitions": str(state_partitions)} if until_caught_up else {}
    with session_conf(spark, conf):
        query = writer.start()
        if until_caught_up:
            _run(query)
    return query


def latest_values(spark: SparkSession, changelog: str, keys: dict[str, str], value: str) -> DataFrame:
    """Current value per key of a changelog: the one written by the newest batch.

    ``keys`` maps key names to their types; a changelog no batch has written
    yet reads as empty.
    """
    if not path_exists(spark, changelog):
        schema = ", ".join([f"{k} {t}" for k, t in keys.items()] + [f"{value} bigint"])
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(changelog)
    return log.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


def region_count_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    areas: list[Area] | DataFrame,
    changelog: str,
    checkpoint: str,
    until_caught_up: bool = True,
):
    """Keep per-area post counts of loaded lines current in ``changelog``."""
    posts = load_lines(_lines(spark, landing)).select("timestamp", "lon", "lat")
    kept = area_pairs(prefilter(posts, areas), areas)
    counts = kept.groupBy("area_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tweets")
    )
    return _run_changelog(counts, changelog, checkpoint, until_caught_up)


def region_counts(spark: SparkSession, areas_df: DataFrame, changelog: str) -> DataFrame:
    """area_id, n_tweets for every saved area from a region-count changelog."""
    current = latest_values(spark, changelog, {"area_id": "bigint"}, "n_tweets")
    all_areas = areas_df.select(F.col("area_id").cast("bigint").alias("area_id"))
    return all_areas.join(current, "area_id", "left").select(
        "area_id", F.coalesce(F.col("n_tweets"), F.lit(0).cast("bigint")).alias("n_tweets")
    )


def word_frequency_by_day_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    area: Area,
    search: Search,
    changelog: str,
    checkpoint: str,
    until_caught_up: bool = True,
):
    """Keep one area's daily occurrence series of one search current in ``changelog``."""
    loaded = load_lines(_lines(spark, landing))
    posts = loaded.select(
        "text", F.col("entities.hashtags.text").alias("hashtags"), "timestamp", "lon", "lat", "day"
    )
    kept = with_normalized(within_region_time(posts, area), tags=search.include_hashtags)
    per_day = kept.select(F.col("day").cast("string").alias("day"), occurrences_column(search).alias("n"))
    sums = per_day.groupBy("day").agg(F.sum("n").cast("bigint").alias("occurrences"))
    return _run_changelog(sums, changelog, checkpoint, until_caught_up)


def daily_series(spark: SparkSession, changelog: str) -> DataFrame:
    """day, occurrences ordered by day from a daily changelog."""
    return sorted_small(latest_values(spark, changelog, {"day": "string"}, "occurrences"), "day")
