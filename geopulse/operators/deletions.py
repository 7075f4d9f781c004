"""Deleted posts: the capture stream announces them in notices between the posts.

A notice is a capture line such as ``{"delete":{"status":{"id":5}}}``. It may
arrive before or after the post it names, and names every stored copy of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.sources.capture import is_json_object

# A JSON number is needed here: text in an integer field reads as NULL.
NOTICE_SCHEMA = "delete struct<status: struct<id: bigint>>"


def deleted_ids(lines: DataFrame) -> DataFrame:
    """``id`` of every post that a notice among the capture lines names, each once."""
    notice = F.from_json("line", NOTICE_SCHEMA)
    named = lines.select("line", notice.getField("delete").getField("status").getField("id").alias("id"))
    return named.where(F.col("id").isNotNull() & is_json_object(F.col("line"))).select("id").distinct()


def without_deleted(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored rows whose id no notice names; rows without an id stay."""
    return stored.join(deleted_ids(lines), "id", "left_anti")
