"""Near duplicates by SimHash.

A fingerprint has 64 bits; each bit is the majority of that bit over the
hashes of the document's shingles. Fingerprints that differ in few bits are
linked, and linked fingerprints form components.

Pairs are found by joining a binary trie of the fingerprints with itself: two
nodes are walked down together, the bits in which their paths differ add up,
and a pair of nodes is dropped once it exceeds the allowed distance. Walking
from the root would visit too many pairs, so the trie is built distance + 1
times, each time with another block of bits on top: two fingerprints within
the distance agree on one whole block, and only nodes that share that block
are walked. Tasks work on distinct fingerprints and return a spanning forest
of the links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import row_key, stored

SEED = 42
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 19
# Distinct fingerprints that share a block and are joined in one task; larger
# groups are cut into chunks, and every pair of chunks is joined.
CHUNK = 20_000


def fingerprint_text(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends)).view(">u8")[0])


def fingerprint(text: str | Column = "text", shingle_words: int = 4) -> Column:
    """SimHash of a text as a long (its 64 bits read as signed).

    ASCII capitals are lowered and words separated by ASCII white space.
    Shingles count as often as they occur. A text of fewer words is one
    shingle; a text without words, or NULL, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary())
        prints = np.fromiter((fingerprint_text(t.as_py() or b"", shingle_words) for t in values), np.uint64, len(values))
        return pa.array(prints.view(np.int64))

    return of(text)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of a[i] and b[i] for all i; a label is the smallest member."""
    while True:
        la, lb = labels[a], labels[b]
        if (la == lb).all():
            return
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def join_trie(prints: np.ndarray, pairs: list[np.ndarray], top_bits: int, distance: int) -> np.ndarray:
    """Component labels of ``prints`` under links of at most ``distance`` bits.

    ``pairs`` are the node pairs to start from, as ranges (a_from, a_to,
    b_from, b_to) of ``prints``: all members of a pair agree in their
    ``top_bits`` upper bits, and every range is sorted.
    """
    labels = np.arange(len(prints))
    todo = [(top_bits, *pairs, np.zeros(len(pairs[0]), dtype=np.int64))]
    while todo:
        depth, a0, a1, b0, b1, apart = todo.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            todo += [(depth, *(x[s] for x in (a0, a1, b0, b1, apart))) for s in (slice(half), slice(half, None))]
            continue
        # Two single fingerprints need no further walk: compare them at once.
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        a, b = a0[single], b0[single]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        _merge(labels, a[near], b[near])
        a0, a1, b0, b1, apart = (x[~single] for x in (a0, a1, b0, b1, apart))
        if not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)]
        found = []
        for i, (x0, x1, y0, y1, more) in enumerate(children):
            keep = (x1 > x0) & (y1 > y0) & (apart + more <= distance)
            if i == 3:
                keep &= ~same
            keep &= ~((x0 == y0) & (x1 - x0 == 1) & (y1 - y0 == 1))
            found.append([x[keep] for x in (x0, x1, y0, y1, apart + more)])
        todo.append((depth + 1, *(np.concatenate(x) for x in zip(*found))))
    return labels


def _block_bounds(distance: int) -> list[tuple[int, int]]:
    """First bit from the top and width of each of the distance + 1 blocks."""
    cuts = np.linspace(0, 64, distance + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _turn(prints: np.ndarray, by: int) -> np.ndarray:
    """Move the upper ``by`` bits to the lower end."""
    return (prints << np.uint64(by)) | (prints >> np.uint64(64 - by)) if by % 64 else prints


def _start_pairs(groups: np.ndarray) -> list[np.ndarray]:
    """Node pairs to walk, from sorted rows of (key, low, high, mine).

    Rows that are equal in all four are one range. A chunk is paired with
    itself if low = high, else with the other chunk, whose range is next.
    """
    new = np.flatnonzero((groups[:, 1:] != groups[:, :-1]).any(axis=0)) + 1
    start, end = np.r_[0, new], np.r_[new, groups.shape[1]]
    head = groups[:, start]
    itself = np.flatnonzero(head[1] == head[2])
    lower = np.flatnonzero((head[:3, 1:] == head[:3, :-1]).all(axis=0))
    a, b = np.r_[itself, lower], np.r_[itself, lower + 1]
    return [start[a], end[a], start[b], end[b]]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """A spanning forest (a, b) of all links between the distinct longs ``print``."""
    blocks = _block_bounds(distance)

    def block(i: int, first: int, width: int) -> Column:
        low_end = F.shiftrightunsigned("print", 64 - first) if first else F.lit(0)
        turned = F.shiftleft("print", first).bitwiseOR(low_end)
        return F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(turned, 64 - width).alias("key"), turned.alias("turned"))

    rows = prints.select(F.inline(F.array(*[block(i, *b) for i, b in enumerate(blocks)])))
    chunks = rows.groupBy("block", "key").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    rows = (
        rows.join(chunks, ["block", "key"])
        .withColumn("mine", F.pmod(F.xxhash64("turned"), "chunks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("block", "key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "turned")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        columns = [c.to_numpy() for c in pa.Table.from_batches(parts).columns]
        order = np.lexsort([columns[-1].view(np.uint64), *columns[-2::-1]])
        which, *groups, turned = (c[order] for c in columns)
        groups, turned = np.stack(groups), turned.view(np.uint64)
        for i, (first, width) in enumerate(blocks):
            here = slice(*np.searchsorted(which, [i, i + 1]))
            if here.start == here.stop:
                continue
            own = turned[here]
            labels = join_trie(own, _start_pairs(groups[:, here]), width, distance)
            linked = np.flatnonzero(labels != np.arange(len(own)))
            ends = [_turn(own[at], 64 - first).view(np.int64) for at in (linked, labels[linked])]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    return rows.repartition("block", "key", "low", "high").mapInArrow(join, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots, a root
    being the smallest node of its component.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours and itself.
    The number of rounds grows with the logarithm of a component's width.
    """
    edges = stored(edges.where("a != b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(smallest).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs doc_id and text; other columns are ignored. Returns (doc_id,
    print, component_id, first) with a row per input row; ``component_id`` is the
    smallest doc_id of the group, NULL if none has one, and ``first`` the
    :func:`row_key` of that document. Documents without words have fingerprint 0
    and are linked by it like any other. An empty table gives an empty result.
    """
    prints = stored(docs.select(row_key().alias("key"), fingerprint("text", shingle_words).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("key").alias("first"))
    roots = components(links(distinct.select("print"), distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left")
    rooted = rooted.select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(rooted.select("print", "root").join(groups, "root"), "print").select(
        "key.doc_id", "print", F.col("first.doc_id").alias("component_id"), "first"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    A group in which no document has a doc_id keeps one of them, and of rows
    that agree in doc_id and text one stays. All columns are kept.
    """
    kept = near_duplicates(docs, shingle_words, distance).select(F.col("first").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
