"""Finding benchmark passages in documents, whole or slightly edited.

By the q-gram lemma, a passage of m characters that occurs with at most k
edits shares at least m + 1 - q (k + 1) of its q-grams with the document, all
on neighbouring diagonals (position in the document minus position in the
passage). Shared q-grams are therefore counted in overlapping bands of
diagonals, bands that reach the bound are kept, and a banded alignment of the
passage with the text there decides.

Texts are compared in lower case with runs of white space as one blank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import pieces

Q = 8
EDIT_RATE = 0.1
LEAST_SHARED = 4
# Passages are compared with the documents in blocks of this many characters.
BLOCK_CHARS = 1 << 20
FILTER_BITS = 22
NO_CHAR = np.uint32(0xFFFFFFFF)
LEAK_TYPE = "array<struct<item_id:bigint,distance:int,start:int,end:int>>"


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(length: int) -> int:
    """Edits allowed in a passage, fewer for one so short that the bound would
    fall below a few shared q-grams; negative if it is too short to search."""
    return min(int(EDIT_RATE * length), (length + 1 - LEAST_SHARED) // Q - 1)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _qgrams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q = 8 characters from each position."""
    h = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for width, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9), (4, 0x27D4EB2F165667C5)):
        h = (h[:-width] ^ (h[:-width] >> np.uint64(29))) * np.uint64(factor) + h[width:]
    return (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def align(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int]:
    """Fewest edits that make ``passage`` a part of ``text``, and that part's
    start and end. The result is exact if it is at most ``budget``."""
    # A passage that lost characters can begin or end beyond the text, where
    # nothing matches, so that every start and end within the budget is tried.
    after = max(budget, len(passage) - len(text) - budget)
    padded = np.concatenate([np.full(budget, NO_CHAR), text, np.full(after, NO_CHAR)])
    width = len(padded) - len(passage) + 1
    edit = 1 << 32  # the lower half of a cell holds where the part starts
    steps = np.arange(width, dtype=np.int64) * edit
    cells = np.arange(width, dtype=np.int64)
    for i, char in enumerate(passage):
        left_out = np.append(cells[1:], cells[-1] + edit) + edit
        cells = np.minimum(cells + edit * (padded[i : i + width] != char), left_out)
        cells = np.minimum.accumulate(cells - steps) + steps
    best = int(np.argmin(cells))
    start, end = int(cells[best] % edit) - budget, best + len(passage) - budget
    return int(cells[best] // edit), max(start, 0), min(end, len(text))


class PassageIndex:
    """The q-grams of a block of passages, given as (item_id, text)."""

    def __init__(self, passages: list[tuple[int, str]]):
        usable = [(i, t) for i, t in ((i, normalise(t)) for i, t in passages) if edit_budget(len(t)) >= 0]
        self.ids = [i for i, _ in usable]
        self.texts = [t for _, t in usable]
        self.length = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.budget = np.array([edit_budget(len(t)) for t in self.texts], dtype=np.int64)
        self.bound = self.length + 1 - Q * (self.budget + 1)
        self.own_grams = grams = [_qgrams(_codes(t)) for t in self.texts]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.position = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the passages in it, each once, with edits and place.

        In order of item_id, NULL last. Of passages that share an item_id, the one
        with the fewest edits counts.
        """
        found: list[dict[int, dict]] = [{} for _ in texts]
        if not len(self.grams):
            return [[] for _ in texts]
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        overlap = int((self.length + 2 * self.budget).max()) + 2
        for group in pieces(map(normalise, texts), overlap):
            codes = _codes(("\0" * Q).join([p for *_, p in group]) + "\0" * Q)
            starts = np.cumsum([0] + [len(p) + Q for *_, p in group[:-1]])
            for piece, item, diagonal in self._candidates(codes, starts, seen):
                index, offset, text = group[piece]
                known = found[index].get(self.ids[item])
                if known and not known["distance"]:
                    continue
                budget, length = int(self.budget[item]), int(self.length[item])
                start = max(diagonal - budget, 0)
                region = text[start : diagonal + 2 * (budget + 1) + length + budget]
                at = region.find(self.texts[item])
                if at >= 0:
                    distance, begin, end = 0, at, at + length
                elif self._shared(item, region) >= self.bound[item]:
                    distance, begin, end = align(_codes(self.texts[item]), _codes(region), budget)
                else:
                    continue
                # A piece can end within a passage that the next one holds whole.
                if distance <= budget and not (known and known["distance"] <= distance):
                    place = {"start": offset + start + begin, "end": offset + start + end}
                    found[index][self.ids[item]] = {"item_id": self.ids[item], "distance": distance, **place}
        return [[f[i] for i in sorted(f, key=lambda i: (i is None, i))] for f in found]

    def _shared(self, item: int, region: str) -> int:
        """The passage's q-grams that occur in the region, each place in the
        passage once: in repetitive text one q-gram makes many hits."""
        return int(np.isin(self.own_grams[item], _qgrams(_codes(region))).sum())

    def _candidates(self, codes: np.ndarray, starts: np.ndarray, seen: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(piece, item, lowest diagonal) of the bands that reach the bound."""
        grams = _qgrams(codes)
        at = np.flatnonzero(seen[grams >> np.uint64(64 - FILTER_BITS)])
        which = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        shared = self.grams[which] == grams[at]
        at, which = at[shared], which[shared]
        # One row for each place of the q-gram in the passages.
        times = self.count[which]
        entry = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, at = self.item[entry], np.repeat(at, times)
        piece = np.searchsorted(starts, at, side="right") - 1
        half = self.budget[item] + 1
        band = (at - starts[piece] - self.position[entry] + self.length[item]) // half
        keys, hits = np.unique((piece * len(self.ids) + item) << 32 | band, return_counts=True)
        # A band is two halves wide and overlaps the next one by a half.
        following = np.append((keys[1:] == keys[:-1] + 1) * hits[1:], 0)
        preceding = np.append(0, keys[1:] == keys[:-1] + 1)
        item = (keys >> 32) % len(self.ids)
        alone = (hits >= self.bound[item]) & ~preceding.astype(bool)
        for i in np.flatnonzero((hits + following >= self.bound[item]) | alone):
            low = int(keys[i] & 0xFFFFFFFF) * int(self.budget[item[i]] + 1) - int(self.length[item[i]])
            yield int(keys[i] >> 32) // len(self.ids), int(item[i]), low


def passage_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes of all passages of (item_id, text), each over a bounded block."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield PassageIndex(block)
            block, size = [], 0
    yield PassageIndex(block)


def leaks(benchmark: DataFrame, text: str | Column = "text") -> Column:
    """The passages of ``benchmark`` (item_id, text) found in a text.

    An array of (item_id, distance, start, end), each item once: the number of
    edits and the place in the normalised text. Edits up to a tenth of the
    passage are allowed. A NULL or empty text has none. Passages of fewer than
    11 characters are too short to search. Benchmarks are compared in blocks of
    a million characters, each with all documents, so none is too large.
    """

    def searcher(index: PassageIndex):
        @F.arrow_udf(LEAK_TYPE)
        def search(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("distance", "start", "end"))]))
            return pa.array(index.find(texts.to_pylist()), kind)

        return search

    return F.concat(*[searcher(index)(text) for index in passage_blocks(benchmark)])
