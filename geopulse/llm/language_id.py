"""Language identification with hyperdimensional profiles.

Every letter gets a random vector of +1 and -1. A trigram is the product of
its letters' vectors, each rotated by its place, so that order matters; a text
is the sum of its trigrams' vectors, and a language the sum of its texts. A
text has the language whose profile has the largest cosine with its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import pieces

DIMENSIONS = 1024
UNKNOWN = "und"
# Largest table of counts, and most trigrams in one, and trigrams added at a time without.
MOST_CELLS = 1 << 24
MOST_TRIGRAMS = 1 << 16
BLOCK_TRIGRAMS = 1 << 13


class Encoder:
    """Turns texts into vectors; runs in a worker, which keeps the letters it met."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters: dict[tuple[int, int], np.ndarray] = {}
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def letter(self, code: int, turn: int = 0) -> np.ndarray:
        """The letter's own vector, the same in every worker, as its code seeds it; turned by some places."""
        if (code, turn) not in self.letters:
            own = np.random.default_rng(code).integers(0, 2, self.dimensions, dtype=np.int8) * 2 - 1
            self.letters[code, turn] = np.roll(own, turn)
        return self.letters[code, turn]

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """A row per text, scaled to length 1; all 0 for a text without letters.

        Texts are lowered, and what stands between letters counts as one blank.
        """
        out = np.zeros((len(texts), self.dimensions), dtype=np.float32)
        for group in pieces(((t or "").lower() for t in texts), overlap=2):
            codes = np.frombuffer("  ".join([""] + [p for *_, p in group] + [""]).encode("utf-32-le"), np.uint32)
            starts = np.cumsum([2] + [len(p) + 2 for *_, p in group])
            piece = np.searchsorted(starts, np.arange(len(codes)), side="right") - 1
            codes = np.where(self.is_letter[codes], codes, 0).astype(np.int64)
            kept = np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))
            codes, piece = codes[kept], np.maximum(piece[kept], 0)
            trigrams = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
            has_letter = (codes[:-2] > 0) | (codes[1:-1] > 0)
            trigrams, piece = trigrams[has_letter], piece[1:-1][has_letter]
            if not len(trigrams):
                continue
            distinct, which = np.unique(trigrams, return_inverse=True)
            few = len(distinct) <= MOST_TRIGRAMS and len(group) * len(distinct) <= MOST_CELLS
            sums = (self._sum_by_counts if few else self._sum_in_blocks)(distinct, which, piece, len(group))
            np.add.at(out, [index for index, *_ in group], sums)
        length = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(length > 0, length, 1)

    def _sum_by_counts(self, distinct: np.ndarray, which: np.ndarray, piece: np.ndarray, pieces: int) -> np.ndarray:
        """The trigrams' vectors added up for each piece, through a table of counts."""
        counts = np.bincount(piece * len(distinct) + which, minlength=pieces * len(distinct))
        return counts.reshape(-1, len(distinct))[:pieces].astype(np.float32) @ self._bind(distinct)

    def _sum_in_blocks(self, distinct: np.ndarray, which: np.ndarray, piece: np.ndarray, pieces: int) -> np.ndarray:
        """The same sums for scripts with many letters or many short texts, whose
        table would be large and nearly empty: a block of trigrams at a time."""
        sums = np.zeros((pieces, self.dimensions), dtype=np.float32)
        order = np.argsort(which, kind="stable")
        for at in range(0, len(order), BLOCK_TRIGRAMS):
            block = order[at : at + BLOCK_TRIGRAMS]
            low, high = which[block[0]], which[block[-1]]
            vectors = self._bind(distinct[low : high + 1])
            block = block[np.argsort(piece[block], kind="stable")]
            some, starts = np.unique(piece[block], return_index=True)
            sums[some] += np.add.reduceat(vectors[which[block] - low], starts)
        return sums

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        mask = (1 << 21) - 1
        bound = np.ones((len(trigrams), self.dimensions), dtype=np.int8)
        for place, shift in enumerate((42, 21, 0)):
            codes, which = np.unique(trigrams >> shift & mask, return_inverse=True)
            bound *= np.stack([self.letter(int(c), 2 - place) for c in codes])[which]
        return bound.astype(np.float32)


def learn_profiles(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A profile of length 1 for every language of (text, lang), from all rows.

    Rows without a language are ignored. Tasks return one sum per language;
    the driver gets one row per language and dimension.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = Encoder(dimensions), {}
        for batch in batches:
            texts, langs = (c.to_pylist() for c in batch.columns)
            vectors, langs = encoder.encode(texts), np.array(langs, dtype=object)
            for lang in set(langs):
                totals[lang] = totals.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(totals), "total": [t.tolist() for t in totals.values()]},
            schema=pa.schema([("lang", pa.string()), ("total", pa.list_(pa.float64()))]),
        )

    parts = labelled.where("lang is not null").select("text", "lang").mapInArrow(sums, "lang string, total array<double>")
    totals = parts.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    profiles: dict[str, np.ndarray] = {}
    for row in totals.collect():
        profiles.setdefault(row["lang"], np.zeros(dimensions))[row["pos"]] = row["total"]
    return {lang: p / (np.linalg.norm(p) or 1) for lang, p in sorted(profiles.items())}


def detect(profiles: dict[str, np.ndarray], text: str | Column = "text") -> Column:
    """(lang, score) of a text: the nearest profile and its cosine, at least 0.

    ``und`` and 0 for a text without letters, NULL included, or without
    profiles. Of equal cosines the first language in code-point order wins.
    """
    names = list(profiles)
    matrix = np.stack([profiles[n] for n in names]).astype(np.float32).T if names else None

    @F.arrow_udf("lang string, score double")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(matrix.shape[0]) if names else None
        for texts in batches:
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if names:
                vectors = encoder.encode(texts.to_pylist())
                cosines = vectors @ matrix
                best = cosines.argmax(axis=1)
                known = vectors.any(axis=1)
                langs = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return nearest(text)
