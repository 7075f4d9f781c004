"""Mixing sources to target weights by fitting a subset sum of document sizes.

Every source gets a budget of words. A source whose budget exceeds its size is
taken whole as often as it fits, and only the remaining budget is chosen:

1. count the source's documents by exact size in words;
2. take the same share of every size, rounded up or down by a seeded draw, so
   that a document's chance does not depend on its length;
3. fill the last few documents' worth of the budget by a bounded knapsack over
   the documents not yet taken, with sizes in a seeded order: dynamic
   programming over "which totals can be reached";
4. of each size, take the chosen number of documents in a seeded order.

Only counts by size meet in one task: a source of S words has fewer than
sqrt(2 S) different sizes, however many documents it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import WORD_PATTERN, row_key, stored, with_position

# So many documents of mean size are left to the exact fit, which handles
# totals up to EXACT_WORDS.
FITTED_DOCS = 16
EXACT_WORDS = 1 << 16


def word_count(text: str | Column = "text") -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``rank`` and ``target`` to a table (source, source_size).

    Sources in code-point order, NULL last, get the ``weights`` in turn,
    repeating, and share ``share`` times the total size by weight. No target
    exceeds ``most`` times its source's size; the excess goes to the other
    sources by weight. This is the water level L at which the targets
    min(weight * L, most * size) add up to the budget. With sources capped in
    the order of cap / weight, the level rises for as long as capping is right
    and falls after that, so it is the largest one.
    The table has one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.partitionBy().orderBy("_ratio", "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    table = (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight.cast("double"))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(
        by_cap.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        table.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.col("_weight") * F.col("_level")))
        .select("source", "rank", "source_size", "target")
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int | list[int] = 0) -> np.ndarray:
    """How many documents of each size to take so that the total comes as near
    below ``budget`` as can be. ``sizes`` are distinct and positive."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    random = np.random.default_rng(seed)
    fitted = min(-(-FITTED_DOCS * total // int(counts.sum())), EXACT_WORDS)
    taken, rest, left = np.zeros(len(sizes), dtype=np.int64), budget, total
    # From the largest size down, so that smaller ones make up for its rounding.
    for i in np.argsort(-sizes):
        size, n = int(sizes[i]), int(counts[i])
        some = int(n * (rest - fitted) / max(left, 1) + random.random())
        left -= size * n
        # What smaller documents cannot fill takes one too large for the exact fit.
        needed = -(-(rest - left) // size) if size > fitted else 0
        taken[i] = min(max(some, needed, 0), n, rest // size)
        rest -= int(taken[i]) * size
    rest_fitted = min(rest, EXACT_WORDS)

    # last[t]: the size whose document was added last to reach the total t.
    last = np.full(rest_fitted + 1, -1, dtype=np.int64)
    reached = np.zeros(rest_fitted + 1, dtype=bool)
    reached[0] = True
    for i in random.permutation(np.argsort(sizes)):
        size, left = int(sizes[i]), int(counts[i] - taken[i])
        if reached[rest_fitted]:
            break
        if size > rest_fitted:
            continue
        newest = reached.copy()
        while left > 0:
            step = np.zeros_like(reached)
            step[size:] = newest[:-size]
            newest = step & ~reached
            if not newest.any():
                break
            last[newest] = i
            reached |= newest
            left -= 1
    at = int(np.flatnonzero(reached)[-1])
    while at:
        taken[last[at]] += 1
        at -= int(sizes[last[at]])
    return taken


def _fit_source(table: pd.DataFrame, seed: int) -> pd.DataFrame:
    sizes, counts = table["size"].to_numpy(), table["n"].to_numpy()
    target, total = float(table["target"].iloc[0]), int((sizes * counts).sum())
    whole = int(target // total) if total else 0
    some = sizes > 0
    extra = np.zeros(len(sizes), dtype=np.int64)
    if some.any():
        extra[some] = fit_budget(sizes[some], counts[some], round(target - whole * total), [seed % (1 << 64), int(table["rank"].iloc[0])])
    return table[["rank", "size", "first"]].assign(whole=whole, extra=extra)


def mix_sources(
    docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns
    (doc_id, source, size, source_size, target, copies, key) with a row per input
    row: ``size`` in words, ``target`` the words its source should give (see
    :func:`source_targets`), ``copies`` 0 up to ``most``. A NULL source is a
    source of its own. Documents without words have size 0 and are taken only
    with their whole source. Rows are ordered by a seeded hash of doc_id, so
    reruns agree; rows that also agree in their ``key``, the :func:`row_key`, are interchangeable.
    An empty table gives an empty result.
    """
    slim = stored(docs.select(row_key().alias("key"), "source", word_count().alias("size")))
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), share, most)
    sources = stored(sources)
    ranked = with_position(
        slim.join(sources, slim["source"].eqNullSafe(sources["source"]))
        .select("key", slim["source"], "rank", "size", "source_size", "target")
        .withColumn("_order", F.xxhash64("key.doc_id", F.lit(seed))),
        ["rank", "size", "_order", "key"],
    )
    histogram = ranked.groupBy("rank", "size").agg(
        F.count("*").alias("n"), F.min("position").alias("first"), F.first("target").alias("target")
    )
    plan = histogram.groupBy("rank").applyInPandas(
        lambda table: _fit_source(table, seed), "rank int, size long, first long, whole int, extra long"
    )
    chosen = (F.col("position") - F.col("first") < F.col("extra")).cast("int")
    return ranked.join(plan, ["rank", "size"]).select(
        "key.doc_id", "source", "size", "source_size", "target", (F.col("whole") + chosen).alias("copies"), "key"
    )


def take_mix(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix, each as often as :func:`mix_sources` takes it.

    Rows that agree in doc_id, text and source are taken equally often. All
    columns are kept.
    """
    mix = mix_sources(docs, weights, share, most).select(F.struct("key", "source").alias("_row"), "copies")
    copies = mix.groupBy("_row").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.withColumn("_row", F.struct(row_key().alias("key"), "source")).join(copies, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
