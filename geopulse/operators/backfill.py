"""Backfill: fill a stored post's missing normalized time and place.

Existing values are never changed, and time and place are filled
independently, so running the backfill on its own output changes nothing.

Time comes from ``timestamp_ms`` (epoch milliseconds as integer text, kept to
the millisecond) and otherwise from ``created_at``. Place comes from the whole
``coordinates`` struct when its array is present, and otherwise from the legacy
``geo`` point with its [lat, lon] items swapped. The first usable source wins:
an unusable ``timestamp_ms`` or a NULL ``coordinates`` never blocks the next
source. It is one projection over the table, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import make_point, point_lat, point_lon
from geopulse.functions.time import from_epoch_millis, integer_value, parse_created_at, utc_day
from geopulse.operators.layout import clustered


def time_from_millis() -> Column:
    return from_epoch_millis(integer_value(F.col("timestamp_ms")), whole_seconds=False)


def time_from_created_at() -> Column:
    return parse_created_at(F.col("created_at"))


def place_from_coordinates() -> Column:
    coords = F.col("coordinates")
    return F.when(coords.getField("coordinates").isNotNull(), coords)


def place_from_geo() -> Column:
    items = F.col("geo").getField("coordinates")
    return F.when(F.size(items) >= 2, make_point(F.get(items, 1), F.get(items, 0)))


def filled_timestamp() -> Column:
    return F.coalesce(F.col("timestamp"), time_from_millis(), time_from_created_at())


def filled_location() -> Column:
    return F.coalesce(F.col("location"), place_from_coordinates(), place_from_geo())


def backfill(docs: DataFrame) -> DataFrame:
    """Every input row and column, with timestamp and location filled, plus lon, lat, day.

    ``lon``/``lat`` are items 1 and 2 of the resulting location; a table that
    already stores them (rows written by the load) keeps its non-NULL values.
    """
    filled = docs.withColumns({"timestamp": filled_timestamp(), "location": filled_location()})
    return with_place_and_day(filled, docs.columns)


def with_place_and_day(filled: DataFrame, input_columns: list[str]) -> DataFrame:
    """Add lon, lat and day from the filled location and timestamp."""
    lon, lat = point_lon(F.col("location")), point_lat(F.col("location"))
    if "lon" in input_columns:
        lon = F.coalesce(F.col("lon"), lon)
    if "lat" in input_columns:
        lat = F.coalesce(F.col("lat"), lat)
    return filled.withColumns({"lon": lon, "lat": lat, "day": utc_day(F.col("timestamp"))})


def incomplete(docs: DataFrame) -> Column:
    return F.col("timestamp").isNull() | F.col("location").isNull()


def change_flags(docs: DataFrame) -> DataFrame:
    """doc_id, set_timestamp, set_location, filled timestamp and location."""
    ts, loc = filled_timestamp(), filled_location()
    return docs.select(
        "doc_id",
        (F.col("timestamp").isNull() & ts.isNotNull()).alias("set_timestamp"),
        (F.col("location").isNull() & loc.isNotNull()).alias("set_location"),
        ts.alias("timestamp"),
        loc.alias("location"),
    )


def changes(docs: DataFrame) -> DataFrame:
    """Rows that gain a time or a place, with their values after backfill."""
    flags = change_flags(docs.where(incomplete(docs)))
    return flags.where(F.col("set_timestamp") | F.col("set_location"))


def apply_changes(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``docs`` after the updates that :func:`changes` lists, matched by doc_id,
    with lon, lat and day derived from the result. All other values stay."""
    updates = listed.select(
        "doc_id",
        "set_timestamp",
        "set_location",
        F.col("timestamp").alias("_timestamp"),
        F.col("location").alias("_location"),
    )
    joined = docs.join(updates, "doc_id", "left")
    updated = joined.withColumns(
        {
            "timestamp": F.when(F.col("set_timestamp"), F.col("_timestamp")).otherwise(F.col("timestamp")),
            "location": F.when(F.col("set_location"), F.col("_location")).otherwise(F.col("location")),
        }
    )
    return with_place_and_day(updated.select(*docs.columns), docs.columns)


def with_matches(table: DataFrame, other: DataFrame) -> DataFrame:
    """``table`` with ``matches``: whether ``other`` has an equal row of the same doc_id.

    A doc_id that only ``other`` has gives a row too, with no match.
    """
    row = F.struct(*table.columns)
    left = table.select("doc_id", row.alias("_row"))
    right = other.select("doc_id", row.alias("_other"))
    matches = F.col("_row").eqNullSafe(F.col("_other"))
    values = [F.col("_row").getField(c).alias(c) for c in table.columns if c != "doc_id"]
    return left.join(right, "doc_id", "full").select("doc_id", *values, matches.alias("matches"))


def report_columns(docs: DataFrame) -> list[Column]:
    """Aggregates ``inspected`` (incomplete rows) and ``updated`` (rows gaining a field)."""
    gained = (F.col("timestamp").isNull() & filled_timestamp().isNotNull()) | (
        F.col("location").isNull() & filled_location().isNotNull()
    )
    return [
        F.count_if(incomplete(docs)).cast("bigint").alias("inspected"),
        F.count_if(gained).cast("bigint").alias("updated"),
    ]


def report(docs: DataFrame) -> DataFrame:
    """inspected: incomplete rows; updated: rows gaining at least one field."""
    return docs.agg(*report_columns(docs))


def observed_backfill(docs: DataFrame, observation) -> DataFrame:
    """The backfill, with ``inspected``/``updated`` gathered by ``observation``
    while the output is written, so the counts cost no extra pass.

    The counts are taken on the filled columns and two flags of what was
    missing, so every source field is parsed once per row. Rows are laid out by
    day and place first: each day gets few files, and a task that runs again
    after a lost executor is counted once.
    """
    flagged = docs.withColumns(
        {"_no_ts": F.col("timestamp").isNull(), "_no_loc": F.col("location").isNull()}
    ).withColumns({"timestamp": filled_timestamp(), "location": filled_location()})
    gained = (F.col("_no_ts") & F.col("timestamp").isNotNull()) | (F.col("_no_loc") & F.col("location").isNotNull())
    observed = clustered(with_place_and_day(flagged, docs.columns)).observe(
        observation,
        F.count_if(F.col("_no_ts") | F.col("_no_loc")).cast("bigint").alias("inspected"),
        F.count_if(gained).cast("bigint").alias("updated"),
    )
    return observed.drop("_no_ts", "_no_loc")
