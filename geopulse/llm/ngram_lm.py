"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs; the model is a folder of sorted arrays in
the shared work folder, which Python workers map into memory to score texts.

* A word is the 64-bit hash of its bytes. The vocabulary is one sorted array of
  hashes, cut into shards by the hashes' upper bits; a word's id is its place.
* A pair is one number, (id of the first word, id of the second). Pairs are
  kept sorted in the shard of their first word. As each pair is there once, a
  frequent word has no more pairs than there are words.
* Tasks send blocks of counted numbers, not rows, and every shard is merged and
  written by one task. Writing is idempotent, so lost tasks can run again.

The end of a text is a token of its own, and also what comes before the first
word.
"""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import text_bytes
from geopulse.session import new_output_dir

END = xxhash.xxh64_intdigest(b" ")  # no word holds a blank
SHARD_BYTES = 32 << 20  # bytes of training text per shard
TEXT_AT_ONCE = 4 << 20
TOKENS_AT_ONCE = 4_000_000
BLOCK = "shard int, keys binary, counts binary"
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words and its end, ASCII capitals lowered."""
    text, parts, at = (text or b"").lower(), [], 0
    while at < len(text):
        space = SPACE.search(text, at + TEXT_AT_ONCE)
        to = space.start() if space else len(text)
        words = text[at:to].split()
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        at = to
    return np.concatenate([*parts, np.array([END], np.uint64)])


def token_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of several texts at a time, and how many each text has."""
    some, size = [], 0
    for value in texts.cast(pa.binary()):
        some.append(token_hashes(value.as_py()))
        size += len(some[-1])
        if size >= TEXT_AT_ONCE // 8:
            yield np.concatenate(some), np.array([len(t) for t in some])
            some, size = [], 0
    if some:
        yield np.concatenate(some), np.array([len(t) for t in some])


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its final name only when it is complete."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        np.save(out, array)
    store.move(unfinished, f"{path}/{name}.npy")


def load(folder: str, name: str) -> np.ndarray:
    """Map an array into memory, from a local copy if the folder is remote."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, store.open_input_stream(f"{path}/{name}.npy") as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # the mapping outlives the file's name


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def blocks(parts: list[np.ndarray], bounds: np.ndarray) -> pa.RecordBatch:
    """Count the numbers in ``parts`` and cut them at ``bounds``, a block for each shard."""
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    cuts = [*np.searchsorted(keys, bounds), len(keys)]
    rows = [(s, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"]
    )


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()])
    return merged(keys, np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()]).astype(np.int64))


def count_classes(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4, and above 2."""
    return [*np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist(), int((counts > 2).sum())]


def discounts(classes: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from the counts of counts.

    Where a class is empty, as in tiny corpora, half a count is taken.
    """
    n1, n2, n3, n4, _ = classes
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(d, 0.05), r) for r, d in enumerate(found, 1))])


@dataclass
class Vocabulary:
    folder: str
    offsets: np.ndarray  # id of the first word of each shard, then the number of words
    opened: dict[tuple[str, int], np.ndarray] = field(default_factory=dict)

    @property
    def bounds(self) -> np.ndarray:
        shards = len(self.offsets) - 1
        return np.array([(s << 64) // shards for s in range(shards)], np.uint64)

    def array(self, name: str, shard: int) -> np.ndarray:
        if (name, shard) not in self.opened:
            self.opened[name, shard] = load(self.folder, f"{name}-{shard}")
        return self.opened[name, shard]

    def __getstate__(self):
        return {"folder": self.folder, "offsets": self.offsets, "opened": {}}

    def _find(self, name: str, keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(shard, which of the sorted ``keys`` it holds, where)."""
        cuts = [*np.searchsorted(keys, bounds), len(keys)]
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and self.offsets[shard + 1] > self.offsets[shard]:
                stored = self.array(name, shard)
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = stored[at] == keys[a:b]
                yield shard, np.flatnonzero(hit) + a, at[hit]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of sorted hashes, -1 for unknown words."""
        ids = np.full(len(hashes), -1, dtype=np.int64)
        for shard, which, at in self._find("words", hashes, self.bounds):
            ids[which] = at + self.offsets[shard]
        return ids

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of sorted pairs, 0 for unknown ones."""
        counts = np.zeros(len(pairs), dtype=np.int64)
        for shard, which, at in self._find("pairs", pairs, self.offsets[:-1].astype(np.uint64) << np.uint64(32)):
            counts[which] = self.array("pair_counts", shard)[at]
        return counts

    def values(self, name: str, ids: np.ndarray) -> np.ndarray:
        """What the array ``name`` holds for ascending ids; 0 for -1."""
        cuts = np.searchsorted(ids, self.offsets)
        parts = [self.array(name, s)[ids[a:b] - self.offsets[s]] for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        unknown = np.zeros((cuts[0], *parts[0].shape[1:]) if parts else cuts[0], dtype=np.int64)
        return np.concatenate([unknown, *parts])


@dataclass
class KneserNey:
    vocabulary: Vocabulary
    tokens: int
    pair_classes: list[int]
    before_classes: list[int]
    distinct_pairs: int

    def score(self, tokens: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        """Log10 probabilities and counts for texts given as in :func:`token_slices`."""
        v, size = self.vocabulary, int(self.vocabulary.offsets[-1])
        words, which = np.unique(np.append(tokens, np.uint64(END)), return_inverse=True)
        ids = v.ids(words)
        # Known words in ascending order of id, which is also that of their hashes.
        known = np.flatnonzero(ids >= 0)
        count, before = np.zeros(len(words)), np.zeros(len(words), dtype=np.int64)
        after = np.zeros((len(words), 3))
        if len(known):
            count[known], before[known] = v.values("counts", ids[known]), v.values("before", ids[known])
            after[known] = v.values("after", ids[known])

        # The chance of a word by the number of different words before it.
        total, off = max(self.distinct_pairs, 1), discounts(self.before_classes)
        n1, n2, _, _, more = self.before_classes
        left = (off[1:] @ [n1, n2, more]) / total if self.distinct_pairs else 1.0
        single = np.maximum(before - off[np.minimum(before, 3)], 0) / total + left / (size + 1)

        word, previous = which[:-1], np.append(which[-1], which[:-2])
        both = np.flatnonzero((ids[word] >= 0) & (ids[previous] >= 0))
        pairs, where = np.unique(ids[previous[both]].astype(np.uint64) << np.uint64(32) | ids[word[both]].astype(np.uint64), return_inverse=True)
        together = np.zeros(len(word), dtype=np.int64)
        together[both] = v.pair_counts(pairs)[where]
        off = discounts(self.pair_classes)
        seen = np.maximum(count, 1)
        rest = np.where(count > 0, after @ off[1:] / seen, 1.0)
        chance = np.maximum(together - off[np.minimum(together, 3)], 0) / seen[previous] + rest[previous] * single[word]

        base = np.log10((count + 1) / (self.tokens + 1 * (size + 1)))
        text = np.repeat(np.arange(len(lengths)), lengths)
        sums = lambda x: np.bincount(text, x, len(lengths))
        return {
            "n_tokens": lengths,
            "n_known": sums(count[word] > 0).astype(np.int64),
            "base_score": sums(base[word]),
            "score": sums(np.log10(chance)),
        }

    def column(self, text: str | Column = "text") -> Column:
        """A struct (n_tokens, n_known, base_score, score) for each text.

        ``score`` is the log10 probability of the text by the model and
        ``base_score`` that by single words with one added to every count; perplexity is
        10 ** (-score / n_tokens). NULL is as an empty text, whose only token
        is its end.
        """
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

        @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                parts = [self.score(*s) for s in token_slices(texts)]
                columns = [pa.array(np.concatenate([p[n] for p in parts] or [np.zeros(0)]), t) for n, t in kinds.items()]
                yield pa.StructArray.from_arrays(columns, list(kinds))

        return scores(text)


def _count_words(docs: DataFrame, folder: str, shards: int) -> tuple[Vocabulary, int]:
    bounds = Vocabulary(folder, np.zeros(shards + 1, np.int64)).bounds

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for tokens, _ in token_slices(batch.column(0)):
                parts.append(tokens)
                size += len(tokens)
                if size >= TOKENS_AT_ONCE:
                    yield blocks(parts, bounds)
                    parts, size = [], 0
        if parts:
            yield blocks(parts, bounds)

    def write(key: tuple, table: pa.Table) -> pa.Table:
        words, counts = unpack(table)
        save(folder, f"words-{key[0]}", words)
        save(folder, f"counts-{key[0]}", counts)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "words": [len(words)], "tokens": [int(counts.sum())]})

    found = docs.select("text").mapInArrow(count, BLOCK).groupBy("shard").applyInArrow(write, "shard int, words long, tokens long").collect()
    sizes = np.zeros(shards, np.int64)
    for row in found:
        sizes[row["shard"]] = row["words"]
    return Vocabulary(folder, np.concatenate([[0], np.cumsum(sizes)])), sum(r["tokens"] for r in found)


def _count_pairs(docs: DataFrame, v: Vocabulary) -> dict[str, list[int]]:
    """Write the pairs, and of each word how many others come before and after it."""
    firsts = v.offsets[:-1].astype(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for tokens, _ in token_slices(batch.column(0)):
                words, which = np.unique(tokens, return_inverse=True)
                ids = v.ids(words).astype(np.uint64)[which]
                parts.append(np.append(ids[-1], ids[:-1]) << np.uint64(32) | ids)
                size += len(tokens)
                if size >= TOKENS_AT_ONCE:
                    yield blocks(parts, firsts << np.uint64(32))
                    parts, size = [], 0
        if parts:
            yield blocks(parts, firsts << np.uint64(32))

    def write_pairs(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        pairs, counts = unpack(table)
        save(v.folder, f"pairs-{shard}", pairs)
        save(v.folder, f"pair_counts-{shard}", counts.astype(np.uint32))
        first = (pairs >> np.uint64(32)).astype(np.int64) - v.offsets[shard]
        after = np.zeros((v.offsets[shard + 1] - v.offsets[shard], 3), np.uint32)
        np.add.at(after, (first, np.minimum(counts, 3) - 1), 1)
        save(v.folder, f"after-{shard}", after)
        classes = np.array([*count_classes(counts), len(pairs)], np.uint64)
        summary = {"shard": pa.array([-1], pa.int32()), "keys": [classes.tobytes()], "counts": [b""]}
        seconds = pa.Table.from_batches([blocks([pairs & np.uint64(0xFFFFFFFF)], firsts)])
        return pa.concat_tables([seconds, pa.table(summary)])

    def write_before(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        if shard < 0:
            classes = sum(np.frombuffer(k, np.uint64).astype(np.int64) for k in table["keys"].to_pylist())
            return pa.table({"what": ["pairs"], "classes": [classes.tolist()]})
        words, counts = unpack(table)
        before = np.zeros(v.offsets[shard + 1] - v.offsets[shard], np.uint32)
        before[words.astype(np.int64) - v.offsets[shard]] = counts
        save(v.folder, f"before-{shard}", before)
        return pa.table({"what": ["before"], "classes": [[*count_classes(counts), len(words)]]})

    pairs = docs.select("text").mapInArrow(count, BLOCK).groupBy("shard").applyInArrow(write_pairs, BLOCK)
    found = pairs.groupBy("shard").applyInArrow(write_before, "what string, classes array<long>").collect()
    return {w: np.sum([r["classes"] for r in found if r["what"] == w] or [[0] * 6], axis=0).tolist() for w in ("pairs", "before")}


def train(docs: DataFrame) -> KneserNey:
    """Count all texts of ``docs`` and write the model to the shared work folder.

    Only the column text is read; NULL is as an empty text. The number of
    shards follows the size of the text. The driver gets a row per shard.
    """
    folder = new_output_dir(docs.sparkSession, "language-model")
    size = docs.agg(F.sum(text_bytes())).first()[0] or 0
    vocabulary, tokens = _count_words(docs, folder, 4 + size // SHARD_BYTES)
    classes = _count_pairs(docs, vocabulary)
    return KneserNey(vocabulary, tokens, classes["pairs"][:5], classes["before"][:5], classes["pairs"][5])
