"""Merging the copies of a post that repeated loads stored under different doc_ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_repeated(docs: DataFrame) -> DataFrame:
    """One row per post id, and every row without an id as it is.

    The row takes the smallest ``doc_id`` of its copies and, for each other
    column, the value of the copy with the smallest doc_id that has one, so a
    post keeps its time or place if any copy has it. ``n_copies`` is the number
    of rows merged. Copies are combined before the shuffle, so a post stored
    very often does not land in one task.
    """
    single = F.when(F.col("id").isNull(), F.col("doc_id"))
    values = [c for c in docs.columns if c not in ("doc_id", "id", "n_copies")]
    merged = docs.groupBy("id", single.alias("_single")).agg(
        F.min("doc_id").alias("doc_id"),
        F.count(F.lit(1)).alias("n_copies"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("doc_id"))).alias(c) for c in values],
    )
    return merged.select("doc_id", "id", "n_copies", *values)
