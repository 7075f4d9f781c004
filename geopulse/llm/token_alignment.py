"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Offsets where tokens of both end cut a text
into groups: mostly one token against one, sometimes several. Two tokens are
linked where their bytes overlap.

* A text's groups are found from its two lists of end offsets. At the current
  shift between their indexes, runs of equal ends are skipped by comparing
  stretches that double in length; between runs, the lists are merged token by
  token until both end together, which gives the next shift.
* Each text's groups are hashed and its links written, as pairs of token ids with
  their numbers, to the shared work folder, so texts are encoded only once.
* How often each pair is linked is counted over all texts. The number of such
  pairs is bounded by the vocabularies, not by the corpus; the counts are kept in
  sorted arrays, where each text's pairs are looked up. Texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.encoding import SLICE_CHARS, Cutter, Memory, open_encoder
from geopulse.llm.ngram_lm import load, save
from geopulse.session import new_output_dir

SHARDS = 16
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def run_length(a: bytes, b: bytes, at_a: int, at_b: int, most: int) -> int:
    """How many 4-byte items of a and b, up to ``most``, agree from here on."""
    same, step, growing = 0, 1, True
    while step:
        if same + step <= most and a[at_a + 4 * same : at_a + 4 * (same + step)] == b[at_b + 4 * same : at_b + 4 * (same + step)]:
            same += step
        else:
            growing = False
        step = step * 2 if growing else step // 2
    return same


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int], list[int]]:
    """Groups of two lists of tokens that cut the same bytes, by their end offsets (int32).

    Returns for each token of a, and of b, whether it is the last of its group,
    and the indexes of linked tokens besides those: the last tokens of a group
    are always linked.
    """
    last_a, last_b = np.ones(len(ends_a), bool), np.ones(len(ends_b), bool)
    linked_a, linked_b = [], []
    a, b, bytes_a, bytes_b = ends_a.tolist(), ends_b.tolist(), ends_a.tobytes(), ends_b.tobytes()
    i = j = 0
    while i < len(a):
        same = run_length(bytes_a, bytes_b, 4 * i, 4 * j, min(len(a) - i, len(b) - j))
        i, j = i + same, j + same
        if i == len(a):
            break
        while a[i] != b[j]:
            linked_a.append(i)
            linked_b.append(j)
            if a[i] < b[j]:
                last_a[i] = False
                i += 1
            else:
                last_b[j] = False
                j += 1
        i, j = i + 1, j + 1
    return last_a, last_b, linked_a, linked_b


# An aligned part of a text: its links as packed 64-bit numbers (id of b in the
# upper 32 bits, of a in the lower), its groups as ``a1,a2|b1;a3|b2,b3;``, and its
# numbers of tokens of a and b.
Aligned = tuple[bytes, str, int, int]


class Aligner:
    """Two tokenizers with what a Python process remembers of aligned parts."""

    def __init__(self, a: str, b: str):
        self.encoders = [open_encoder(path, True) for path in (a, b)]
        self.lengths = [np.array([len(t) for t in e.tokens], np.int32) for e in self.encoders]
        # Ids as text with what follows them: of a inside and at the end of a group, then of b.
        sizes = [len(n) for n in self.lengths]
        self.labels = np.array([f"{i}{after}" for n, afters in zip(sizes, (",|", ",;")) for after in afters for i in range(n)], object)
        self.cutter = Cutter("".join(c for c in self.encoders[0].ends if c in self.encoders[1].ends))
        self.memory = Memory(self.align_parts, 1 << 22)

    def align_parts(self, parts: list[str]) -> list[Aligned | None]:
        """Align parts as if they were one text; None for those that a tokenizer
        does not give back byte by byte."""
        ids = [e.encode(parts) for e in self.encoders]
        text = "".join(parts).encode()
        bytes_of = lambda e, some: b"".join(map(e.tokens.__getitem__, some))
        if all(bytes_of(e, chain.from_iterable(x)) == text for e, x in zip(self.encoders, ids)):
            return self._align(*ids)
        exact = [
            i for i, part in enumerate(parts) if all(bytes_of(e, x[i]) == part.encode() for e, x in zip(self.encoders, ids))
        ]
        found: list[Aligned | None] = [None] * len(parts)
        for i, aligned in zip(exact, self._align(*([x[i] for i in exact] for x in ids))):
            found[i] = aligned
        return found

    def _align(self, parts_a: list[list[int]], parts_b: list[list[int]]) -> list[Aligned]:
        a, b = (np.fromiter(chain.from_iterable(p), np.int64) for p in (parts_a, parts_b))
        counts_a, counts_b = (np.fromiter(map(len, p), np.int64) for p in (parts_a, parts_b))
        ends_a, ends_b = (np.cumsum(n[ids], dtype=np.int32) for n, ids in zip(self.lengths, (a, b)))
        last_a, last_b, i, j = align(ends_a, ends_b)

        i, j = np.append(np.flatnonzero(last_a), i).astype(np.int64), np.append(np.flatnonzero(last_b), j).astype(np.int64)
        order = np.argsort(i, kind="stable")
        links = (b[j] << 32 | a[i])[order].tobytes()
        link_cuts = (8 * np.searchsorted(i[order], np.append(0, np.cumsum(counts_a)))).tolist()

        # Tokens of a stand before those of b in each group.
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + stop_b[np.cumsum(last_a) - last_a]] = self.labels[a + len(self.lengths[0]) * last_a]
        text[np.arange(len(b)) + stop_a[np.cumsum(last_b) - last_b]] = self.labels[b + len(self.lengths[1]) * last_b + 2 * len(self.lengths[0])]
        text, text_cuts = text.tolist(), np.append(0, np.cumsum(counts_a + counts_b)).tolist()
        return [
            (links[l:m], "".join(text[s:t]), n_a, n_b)
            for l, m, s, t, n_a, n_b in zip(
                link_cuts, link_cuts[1:], text_cuts, text_cuts[1:], counts_a.tolist(), counts_b.tolist()
            )
        ]

    def groups(self, texts: Iterable[str | None]) -> Iterator[tuple[list[tuple[int, list[str]]], dict[str, Aligned]]]:
        """Texts that both tokenizers give back exactly, as (index, parts) in groups
        of about equal size, each with a table of its aligned parts."""
        texts = (" " + t if t and self._exact(" " + t) else None for t in texts)
        for group in self.cutter.even_groups(texts):
            parts = set(chain.from_iterable(parts for _, parts in group))
            known = self.memory.learn(parts)
            if inexact := {p for p in parts if known[p] is None}:
                group = [(i, parts) for i, parts in group if inexact.isdisjoint(parts)]
            yield group, known

    def _exact(self, text: str) -> bool:
        """Of long texts, all slices are checked before the first is used."""
        if len(text) <= SLICE_CHARS:
            return True
        slices = (set(self.cutter.parts(piece)) for piece in self.cutter.slices(text))
        return all(known[p] is not None for parts in slices for known in [self.memory.learn(parts)] for p in parts)


@cache
def aligner(a: str, b: str) -> Aligner:
    """One for all tasks that a Python process runs."""
    return Aligner(a, b)


@lru_cache(maxsize=8 * SHARDS)
def stored_array(folder: str, name: str) -> np.ndarray:
    return load(folder, name)


def _aligned_texts(a: str, b: str) -> Column:
    """ALIGNED for each value of the column text."""

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = np.zeros((4, len(texts)), np.int64)
            hashes, links = {}, [[np.zeros(0, np.int64)] for _ in texts]
            for group, known in aligner(a, b).groups(t.as_py() for t in texts):
                for index, parts in group:
                    some, groups, n_a, n_b = zip(*map(known.__getitem__, parts))
                    some, groups = np.frombuffer(b"".join(some), np.int64), "".join(groups)
                    sizes[:, index] += sum(n_a), sum(n_b), groups.count(";"), len(some)
                    links[index].append(some)
                    if index in hashes:
                        hashes[index].update(b";")
                    hashes.setdefault(index, hashlib.sha256()).update(groups[:-1].encode())
            pairs, times = zip(*(np.unique(np.concatenate(some), return_counts=True) for some in links)) if links else ((), ())
            starts = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(starts, pa.array(np.concatenate([*values, np.zeros(0, kind)]).astype(kind)))
                for values, kind in ((pairs, np.int64), (times, np.int32))
            ]
            digests = pa.array([hashes[i].hexdigest() if i in hashes else "" for i in range(len(texts))], pa.string())
            names = [column.split()[0] for column in ALIGNED.split(", ")]
            yield pa.StructArray.from_arrays([*map(pa.array, sizes), digests, *lists], names)

    return aligned("text")


def _write_counts(key: tuple, table: pa.Table, folder: str) -> pa.Table:
    """Sorted pairs of a shard, their counts, and whether no other pair with the same id of b has more."""
    pairs, counts = (table[c].to_numpy() for c in ("pair", "n"))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.append(True, np.diff(pairs >> 32) > 0))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
    for name, array in (("pairs", pairs), ("counts", counts), ("best", counts == highest)):
        save(folder, f"{name}-{key[0]}", array)
    return pa.table({"pairs": [len(pairs)]})


def look_up(folder: str, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each link, and whether no other is higher for its id of b."""
    pairs, which = np.unique(links, return_inverse=True)
    counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
    shards = (pairs >> 32) % SHARDS
    for shard in np.unique(shards):
        own = np.flatnonzero(shards == shard)
        at = np.searchsorted(stored_array(folder, f"pairs-{shard}"), pairs[own])
        counts[own] = stored_array(folder, f"counts-{shard}")[at]
        best[own] = stored_array(folder, f"best-{shard}")[at]
    return counts[which], best[which]


def _summed_counts(folder: str) -> Column:
    """Over each text's links: how many are the commonest of their id of b, and the sum of their counts."""

    @F.arrow_udf("n_best long, count_sum long")
    def summed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pairs, times in batches:
            counts, best = look_up(folder, pairs.flatten().to_numpy())
            times = times.flatten().to_numpy().astype(np.int64)
            cuts = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
            totals = (np.append(0, np.cumsum(x * times)) for x in (best, counts))
            yield pa.StructArray.from_arrays([pa.array(np.diff(t[cuts])) for t in totals], ["n_best", "count_sum"])

    return summed("pairs", "times")


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Align the tokens of two tokenizer files, ``a`` and ``b``, in every row of ``docs``.

    In place of the column text come the numbers of tokens (n_a, n_b), groups and links,
    ``n_best``, the links that are the commonest of their id of b in all texts,
    ``count_sum``, the sum of the links' counts in all texts, and ``groups_sha256``, a
    hash of ``a1,a2|b1;a3|b2,b3``, the ids of each group. Other columns stay, unless
    they have one of these names.

    A blank is put before each text, as many tokenizers do. Numbers are 0 and the
    hash is empty for texts that are NULL or empty or that a tokenizer does not
    give back byte by byte.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "token-links")
    kept = [c for c in docs.columns if c not in {"text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"}]
    rows = docs.select(F.struct(*kept, F.lit(0)).alias("kept"), _aligned_texts(a, b).alias("aligned"))
    rows.write.parquet(f"{folder}/texts")
    rows = spark.read.parquet(f"{folder}/texts")

    links = rows.select(F.inline(F.arrays_zip("aligned.pairs", "aligned.times"))).toDF("pair", "times")
    counts = links.groupBy("pair").agg(F.sum("times").alias("n"))
    shard = (F.shiftright("pair", 32) % SHARDS).alias("shard")
    write = lambda key, table: _write_counts(key, table, folder)
    counts.groupBy(shard).applyInArrow(write, "pairs long").collect()

    rows = rows.select("kept", "aligned.*").withColumn("summed", _summed_counts(folder))
    return rows.select(*[F.col("kept")[c].alias(c) for c in kept], "n_a", "n_b", "n_groups", "n_links", "summed.*", "groups_sha256")
