"""Bottom-k document fingerprints.

A document's sketch holds the k smallest distinct hashes of its shingles (runs
of words). Sketches merge: the sketch of several parts is made from the parts'
sketches alone. Two sketches estimate how alike two documents are, how much of
one is in the other, and one sketch how many distinct shingles there are. All
functions are column expressions over arrays of longs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import let, row_key, with_position

SHINGLE_WORDS = 5
SKETCH_SIZE = 64


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` words; a shorter text is one shingle.

    A text without words has none. Words are separated by ASCII white space;
    case and punctuation count.
    """
    tokens = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(t: Column) -> Column:
        last = F.greatest(F.size(t) - words, F.lit(0))
        # Past the end of a short text there are NULLs, which the hash skips.
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(t, i + j) for j in range(words)]))

    none = F.array().cast("array<bigint>")
    return let(tokens, lambda t: F.when(F.size(t) > 0, runs(t)).otherwise(none))


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending; NULL is as an empty text."""
    return F.slice(F.array_sort(F.array_distinct(shingle_hashes(F.coalesce(text, F.lit("")), words))), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1.

    The merged sketch is a random sample of the union; the share of it that
    both sketches hold estimates the similarity. Two empty sets are equal.
    """

    def share(both: Column) -> Column:
        shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
        return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))

    return let(merge(a, b, size), share)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``.

    The k-th smallest of n hashes spread evenly over the range lies near k/n
    of the way up.
    """
    way_up = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / way_up)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b holds too, 0 to 1; 1 if a has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def sketch_text(a: Column) -> Column:
    """A sketch as text: its hashes as 16 hexadecimal digits each."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def neighbours(docs: DataFrame) -> DataFrame:
    """Each document with the start of the next one, by ascending doc_id; the
    first follows the last.

    ``docs`` needs doc_id and text. Returns (doc_id, text, n_chars, sketch,
    next_start, next_sketch) with a row per input row, where ``next_start``
    holds as many characters of the next text as half this one's length. Rows
    that share a doc_id follow each other by a hash of their text, and rows
    without one come last. Every document sends its start to the one before
    it, so no task needs a range of texts.
    """
    # Equal rows share one place: all but the last of them are followed by an equal row.
    slim = docs.select(row_key().alias("key"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    places = slim.groupBy("key").agg(F.max("n_chars").alias("n_chars"), F.count("*").alias("copies"))
    order = with_position(places, ["key"])
    n = order.count()
    before = order.select(
        F.col("key").alias("before_key"),
        F.col("n_chars").alias("before_chars"),
        ((F.col("position") + 1) % max(n, 1)).alias("position"),
    )
    linked = order.join(before, "position").drop("position")
    # Both uses of the texts below take the same columns here, so they are shuffled once.
    full = docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")).join(linked, "key")
    full = full.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    full = full.withColumn("sketch", sketch(F.col("text")))

    def start(n_chars: str) -> Column:
        return F.substring("text", F.lit(1), F.floor(F.col(n_chars) / 2).cast("int"))

    starts = full.where("copy = 1").select(
        F.col("before_key").alias("key"), start("before_chars").alias("_start"), F.col("sketch").alias("_sketch")
    )
    last = F.col("copy") == F.col("copies")
    return full.join(starts, "key").select(
        F.col("key.doc_id").alias("doc_id"),
        "text",
        "n_chars",
        "sketch",
        F.when(last, F.col("_start")).otherwise(start("n_chars")).alias("next_start"),
        F.when(last, F.col("_sketch")).otherwise(F.col("sketch")).alias("next_sketch"),
    )
