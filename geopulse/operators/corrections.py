"""Places that an earlier load stored with latitude first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.functions.geo import make_point


def is_swapped() -> Column:
    """True where ``location`` repeats ``geo``, which has latitude first, item by item.

    Equal items and items that ``coordinates`` confirms are right in either order.
    """
    stored, geo, given = (F.col(c)["coordinates"] for c in ("location", "geo", "coordinates"))
    first, second = F.get(stored, 0), F.get(stored, 1)

    def begins_alike(other: Column) -> Column:
        return F.coalesce((F.get(other, 0) == first) & (F.get(other, 1) == second), F.lit(False))

    numbers = ~F.isnan(first) & ~F.isnan(second)
    wrong = (F.size(stored) == 2) & numbers & (first != second) & begins_alike(geo) & ~begins_alike(given)
    return F.coalesce(wrong, F.lit(False))


def corrected_location() -> Column:
    """``location``, its items swapped where ``corrected`` is true."""
    stored = F.col("location")["coordinates"]
    return F.when(F.col("corrected"), make_point(F.get(stored, 1), F.get(stored, 0))).otherwise(F.col("location"))
