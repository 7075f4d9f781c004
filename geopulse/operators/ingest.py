"""Load: turn parsed capture lines into stored posts.

Load-time rules, applied as one projection after parsing:

* time: ``timestamp_ms`` as epoch milliseconds floored to whole seconds, else
  an integer ``timestamp`` as epoch seconds, else ``created_at`` with its own
  offset; values outside years 1-9999 are unusable;
* place: ``coordinates`` items 1, 2 when it has two or more, else ``geo`` items
  2, 1 (stored [lat, lon]) when it has two or more, else the line's own
  ``location`` items 1, 2.

Stored rows keep every other source field in ``source_json``, the object as
received. The stored table is appended to,
never deduplicated, and written partitioned by UTC day and laid out by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import make_point
from geopulse.functions.time import (
    from_epoch_millis,
    from_epoch_seconds,
    integer_value,
    parse_created_at,
    utc_day,
)
from geopulse.sources.capture import parse_lines

GEO_ORDERS = ("lat_lon", "lon_lat")
PREFERENCES = ("coordinates", "geo")

# Columns of a stored post row written by the load, in order.
STORED_COLUMNS = [
    "doc_id",
    "file_name",
    "line_no",
    "id",
    "id_str",
    "created_at",
    "timestamp_ms",
    "timestamp_text",
    "timestamp",
    "text",
    "entities",
    "coordinates",
    "geo",
    "location",
    "user_id",
    "screen_name",
    "lang",
    "lon",
    "lat",
    "source_json",
    "day",
]


def timestamp_from_millis() -> Column:
    """Load time from ``timestamp_ms``, floored to whole seconds."""
    return from_epoch_millis(integer_value(F.col("timestamp_ms")), whole_seconds=True)


def timestamp_from_seconds() -> Column:
    """Load time from an integer epoch-seconds ``timestamp`` field."""
    return from_epoch_seconds(integer_value(F.col("timestamp_text")))


def load_timestamp() -> Column:
    return F.coalesce(timestamp_from_millis(), timestamp_from_seconds(), parse_created_at(F.col("created_at")))


def location_from_coordinates() -> Column:
    """Point of ``coordinates.coordinates`` as given, else the line's ``location``."""
    items = F.col("coordinates").getField("coordinates")
    from_coords = F.struct(F.lit("Point").alias("type"), items.alias("coordinates"))
    return F.when(F.col("coordinates").isNotNull() & items.isNotNull(), from_coords).otherwise(F.col("location"))


def geo_point(geo_order: str = "lat_lon") -> Column:
    """Point from ``geo.coordinates`` with two or more items; further items dropped."""
    if geo_order not in GEO_ORDERS:
        raise ValueError(f"geo_order must be one of {GEO_ORDERS}")
    items = F.col("geo").getField("coordinates")
    first, second = F.get(items, 0), F.get(items, 1)
    point = make_point(second, first) if geo_order == "lat_lon" else make_point(first, second)
    return F.when(F.size(items) >= 2, point)


def location_from_geo(geo_order: str = "lat_lon", prefer: str = "coordinates") -> Column:
    """Location from coordinates and geo, with a choice of geo item order and winner."""
    if prefer not in PREFERENCES:
        raise ValueError(f"prefer must be one of {PREFERENCES}")
    base, from_geo = location_from_coordinates(), geo_point(geo_order)
    return F.coalesce(base, from_geo) if prefer == "coordinates" else F.coalesce(from_geo, base)


def _load_lon_lat() -> tuple[Column, Column]:
    c = F.col("coordinates").getField("coordinates")
    g = F.col("geo").getField("coordinates")
    loc = F.col("location").getField("coordinates")
    use_c, use_g = F.size(c) >= 2, F.size(g) >= 2
    lon = F.when(use_c, F.get(c, 0)).when(use_g, F.get(g, 1)).otherwise(F.get(loc, 0))
    lat = F.when(use_c, F.get(c, 1)).when(use_g, F.get(g, 0)).otherwise(F.get(loc, 1))
    return lon, lat


def loaded_posts(parsed: DataFrame) -> DataFrame:
    """Stored post rows of the JSON-object lines of a parsed frame."""
    return stored_rows(parsed.where(~F.col("corrupt")))


def stored_rows(parsed: DataFrame, *more: str) -> DataFrame:
    """A stored post row for each parsed line, with the columns ``more`` as they are."""
    lon, lat = _load_lon_lat()
    rows = parsed.withColumns({"lon": lon, "lat": lat, "timestamp": load_timestamp()})
    rows = rows.withColumns(
        {
            "location": F.when(
                F.col("lon").isNotNull() & F.col("lat").isNotNull(), make_point(F.col("lon"), F.col("lat"))
            ),
            "day": utc_day(F.col("timestamp")),
            "doc_id": F.lit(None).cast("string"),
        }
    )
    return rows.select(*STORED_COLUMNS, *more)


def load_lines(lines: DataFrame) -> DataFrame:
    """Parse capture lines and keep the stored post rows."""
    return loaded_posts(parse_lines(lines, objects_only=True))


def stored_refs(stored: DataFrame) -> DataFrame:
    """Add ``origin`` ('docs' for stored documents, 'lines' for loaded lines) and ``ref``.

    ``ref`` is the doc_id of a stored document or ``file_name:line_no`` of a
    loaded line.
    """
    from_docs = F.col("doc_id").isNotNull()
    line_ref = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    return stored.withColumns(
        {
            "origin": F.when(from_docs, F.lit("docs")).otherwise(F.lit("lines")),
            "ref": F.when(from_docs, F.col("doc_id")).otherwise(line_ref),
        }
    )
