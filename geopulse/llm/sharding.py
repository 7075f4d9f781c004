"""Sharding a corpus by a k-d tree over what is known of its documents.

The corpus is split recursively at weighted medians: each node is cut across
its widest dimension so that both sides get bytes in proportion to the shards
they will hold, until every leaf is one shard of about the target bytes.

A median is found by narrowing an integer key digit by digit. Each pass only
sums bytes by (node, digit), so its result has at most a fixed number of rows
per node, and all nodes of a level share the passes. The key is the
coordinate, then a hash of the text, then a hash of the document. The
dimensions are measured on the text itself, so equal texts have equal keys up
to the last part and lie in one shard; only a text whose copies would
unbalance the shards is divided. A shard is a function of a row's own values,
given as a column expression; no row moves to learn its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import let, stored, text_bytes

DIGIT_BITS = 12
DIGITS = 5  # one of the coordinate, two of the text's hash, two of the document's
TEXT_DIGIT = 2  # the last one of the text's hash
TOLERANCE = 0.02  # of a shard, by which a cut may miss the median
WHOLE_TEXT = 0.1  # of a shard, up to which the copies of a text are not divided


def document_size(text: str | Column = "text") -> Column:
    """Bytes a document takes in a shard: its text in UTF-8 and an 8-byte id."""
    return text_bytes(text) + 8


def text_dimensions() -> list[Column]:
    """Coordinates from 0 to 1: size on a log scale, bytes per character (which
    tells scripts apart), and share of blanks (which tells prose from lists and code)."""
    characters = F.greatest(F.coalesce(F.char_length("text"), F.lit(0)), F.lit(1))
    letters = F.coalesce(F.char_length(F.replace("text", F.lit(" "), F.lit(""))), F.lit(1))
    return [F.log2(document_size()) / 40, (text_bytes() / characters - 1) / 3, 1 - letters / characters]


def _keys(coordinates: Column) -> Column:
    """A key for each coordinate: 12 bits of it, 24 of the text's hash, 24 of the row's id."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 40)
    row = F.shiftrightunsigned(F.xxhash64("doc_id"), 40)

    def key(coordinate: Column, rest: Column) -> Column:
        within = F.least(F.greatest(coordinate, F.lit(0.0)), F.lit(1.0))
        top = F.least((within * (1 << DIGIT_BITS)).cast("long"), F.lit((1 << DIGIT_BITS) - 1))
        return F.shiftleft(top, 48).bitwiseOR(rest)

    return let(F.shiftleft(text, 24).bitwiseOR(row), lambda rest: F.transform(coordinates, lambda c: key(c, rest)))


def _table(values: list[int]) -> Column:
    """A constant array, built from one string however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


class Tree:
    """Nodes by number: the root is 1, and below n come 2n and 2n + 1."""

    def __init__(self, shards: int):
        self.depth = (shards - 1).bit_length()
        nodes = 2 << self.depth
        self.first, self.shards = [0] * nodes, [0] * nodes
        self.dimension, self.cut = [-1] * nodes, [0] * nodes  # -1: not divided
        self.shards[1] = shards
        for n in range(1, nodes // 2):
            if self.shards[n] > 1:
                low = self.shards[n] // 2
                self.first[2 * n], self.first[2 * n + 1] = self.first[n], self.first[n] + low
                self.shards[2 * n], self.shards[2 * n + 1] = low, self.shards[n] - low

    def across(self, keys: Column, node: Column) -> Column:
        """The key in the dimension along which ``node`` is divided."""
        return F.get(keys, F.get(_table(self.dimension), node).cast("int"))

    def node(self, keys: Column) -> Column:
        """The node at which a row's way down ends."""

        def step(node: Column, _: Column) -> Column:
            high = self.across(keys, node) >= F.get(_table(self.cut), node)
            return F.when(high.isNull(), node).otherwise(node * 2 + high.cast("int"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(self.depth)), F.lit(1), step)

    def shard(self, keys: Column) -> Column:
        return F.get(_table(self.first), self.node(keys)).cast("int")


def _find_cuts(points: DataFrame, goals: dict[int, int], shard_bytes: float) -> dict[int, int]:
    """The weighted median of every node, all nodes together.

    ``points`` has node, key and bytes; ``goals`` the bytes wanted below the cut.
    """
    cuts = {}
    # The digits found so far and the bytes of all smaller keys.
    open_nodes = dict.fromkeys(goals, (0, 0))
    for digit in range(DIGITS):
        if not open_nodes:
            break
        shift = DIGIT_BITS * (DIGITS - 1 - digit)

        def at_node(values: dict[int, int]) -> Column:
            return F.get(_table([values.get(n, -1) for n in range(max(values) + 1)]), F.col("node"))

        prefix = at_node({n: found for n, (found, _) in open_nodes.items()})
        upto = at_node({n: below for n, (_, below) in open_nodes.items()}) + F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        bins = (
            points.where(F.shiftright("key", shift + DIGIT_BITS) == prefix)
            .groupBy("node", F.shiftright("key", shift).alias("bin"))
            .agg(F.sum("bytes").alias("bytes"))
            .withColumn("upto", upto)
        )
        # The bin that holds the median: the first whose running sum reaches the goal.
        median = bins.where(F.col("upto") >= at_node(goals)).groupBy("node").agg(F.min_by(F.struct("*"), "bin").alias("b"))
        whole = (WHOLE_TEXT if digit == TEXT_DIGIT else TOLERANCE) * shard_bytes
        for row in (r["b"] for r in median.collect()):
            n, start = row["node"], row["upto"] - row["bytes"]
            if row["bytes"] <= whole or digit == DIGITS - 1:
                nearer_end = row["upto"] - goals[n] < goals[n] - start
                cuts[n] = (row["bin"] + nearer_end) << shift
                del open_nodes[n]
            else:
                open_nodes[n] = (row["bin"], start)
    return cuts


def kd_shards(
    docs: DataFrame, target_bytes: int | None = None, shards: int | None = None, dimensions: list[Column] | None = None
) -> Column:
    """The shard of a row, from 0, as an expression over the columns of ``docs``.

    Give the shards' target size in bytes or their number. ``docs`` needs
    doc_id and text, either of them NULL; other columns are ignored, unless
    ``dimensions`` (coordinates from 0 to 1, never NULL) uses them in place of
    :func:`text_dimensions`.

    Equal texts share a shard, if ``dimensions`` are equal for them too and
    their copies take at most a tenth of a shard; larger groups are divided
    where a cut meets them. Rows that agree in text and doc_id are never
    parted. Shards differ by some percent in bytes, or by the largest document
    where that is more. The driver holds a few numbers per shard, and the
    expression has the same size for any number of shards. An empty table
    leaves all shards empty.
    """
    coordinates = F.array(*(dimensions or text_dimensions()))
    points = docs.select(document_size().alias("bytes"), coordinates.alias("at"), _keys(coordinates).alias("keys"))
    points = stored(points)
    total = points.agg(F.sum("bytes")).first()[0] or 0
    tree = Tree(shards or max(1, -(-total // target_bytes)))
    widths = [F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i))) for i in range(len(dimensions or text_dimensions()))]
    for level in range(tree.depth):
        here = points.withColumn("node", tree.node(F.col("keys")))
        goals = {}
        for row in here.groupBy("node").agg(F.sum("bytes").alias("bytes"), F.array(*widths).alias("widths")).collect():
            n = row["node"]
            if tree.shards[n] > 1:
                tree.dimension[n] = row["widths"].index(max(row["widths"]))
                goals[n] = row["bytes"] * (tree.shards[n] // 2) // tree.shards[n]
        across = here.select("node", tree.across(F.col("keys"), F.col("node")).alias("key"), "bytes").where("key is not null")
        for n, cut in _find_cuts(across, goals, total / tree.shards[1]).items():
            tree.cut[n] = cut
    return let(_keys(coordinates), tree.shard)
