"""Token counts and alignments against the tokenizers' own results on whole
texts, and whitening against numpy. All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.llm import encoding, queries, token_alignment, token_counts, whitening

RANDOM = random.Random(11)
SPACES = [" ", "  ", "\t", "\n", "\r\n", "\x0b", "\x1c", "\x85", " ", " ", "　", "​"]
PIECES = ["a", "the", "Σ", "é", "é", "́", "'s", "don't", "123", "<|endoftext|>", "<s>", "漢字", "!", "...", "🙂", "ß", "İ", "\x00", "Ġ", "<0x0A>", ">"]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def odd_text(n):
    return "".join(RANDOM.choice(SPACES if RANDOM.random() < 0.4 else PIECES) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " ", "\n", "▁", "a ▁b", "one", "one"]
    return odd + [odd_text(RANDOM.randint(1, 40)) for _ in range(300)] + [odd_text(30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(4)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def whole_ids(path, texts, plain=False):
    """Ids of whole texts as the libraries give them."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=path).encode(texts)
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    t.encode_special_tokens = plain
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("slice_chars", [encoding.SLICE_CHARS, 50])
@pytest.mark.parametrize("name", FILES)
def test_counts_equal_those_of_whole_texts(docs, texts, folder, name, slice_chars, monkeypatch):
    monkeypatch.setattr(encoding, "SLICE_CHARS", slice_chars)
    path = f"{folder}/{name}"
    encoder = encoding.open_encoder(path)
    cutter = encoding.Cutter(encoder.ends)
    expected = [len(ids) for ids in whole_ids(path, [t or "" for t in texts])]
    sliced = [0] * len(texts)
    for group in cutter.even_groups(map(encoder.ready, texts)):
        for index, parts in group:
            sliced[index] += sum(map(len, encoder.encode(parts)))
    assert sliced == expected
    if slice_chars != 50:
        rows = docs.select("doc_id", token_counts.count_tokens(path).alias("n")).orderBy("doc_id").collect()
        assert [r["n"] for r in rows] == expected


def test_cutter_without_ends_keeps_texts_whole():
    cutter = encoding.Cutter("")
    assert cutter.parts("a b\nc") == ["a b\nc"] and list(cutter.slices("a b\nc")) == ["a b\nc"]


def test_memory_forgets_but_stays_right():
    memory = encoding.Memory(lambda parts: map(len, parts), most=5)
    for words in ({"a", "bcd"}, {"a", "efgh"}, {"bcd"}, {"a"}):
        known = memory.learn(words)
        assert all(known[w] == len(w) for w in words)
    assert len(memory.known) < 4


def plain_alignment(folder, texts):
    """Rows like those of the alignment, by comparing every pair of byte ranges."""
    paths = [f"{folder}/{FILES[1]}", f"{folder}/{FILES[2]}"]
    tokens = [encoding.Encoder(p, True).tokens for p in paths]
    ids_a = whole_ids(paths[0], [" " + (t or "") for t in texts], True)
    ids_b = whole_ids(paths[1], [t or "" for t in texts])
    rows, counts = [], Counter()
    for text, a, b in zip(texts, ids_a, ids_b):
        data = (" " + text).encode() if text else b""
        if not text or any(b"".join(t[i] for i in ids) != data for t, ids in zip(tokens, (a, b))):
            rows.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in zip(tokens, (a, b)))
        links, j = [], 0
        for i, end in enumerate(ends_a):
            start = ends_a[i - 1] if i else 0
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and (ends_b[k - 1] if k else 0) < end:
                links.append((a[i], b[k]))
                k += 1
        both = sorted(set(ends_a) & set(ends_b))
        groups, i, j = [], 0, 0
        for end in both:
            i2, j2 = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        counts.update(links)
        rows.append((a, b, groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (len(a), len(b), len(g), len(l), sum(counts[x] == best[x[1]] for x in l), sum(counts[x] for x in l), hashlib.sha256(";".join(g).encode()).hexdigest())
        for a, b, g, l in (r or ([], [], [], []) for r in rows)
    ], [r is None for r in rows]


def test_alignment_equals_comparing_all_ranges(docs, texts, folder):
    expected, without = plain_alignment(folder, texts)
    rows = token_alignment.align_tokens(docs.withColumn("n_a", F.lit("clash")), f"{folder}/{FILES[1]}", f"{folder}/{FILES[2]}")
    assert rows.columns[:2] == ["doc_id", "n_tokens"]
    rows = rows.orderBy("doc_id").drop("doc_id", "n_tokens").collect()
    for row, plain, none in zip(rows, expected, without):
        assert tuple(row) == ((0,) * 6 + ("",) if none else plain)
    assert sum(without) >= 4 and not all(without)


def test_slices_of_a_long_text_add_up(folder, monkeypatch):
    both = token_alignment.Aligner(f"{folder}/{FILES[1]}", f"{folder}/{FILES[2]}")
    texts = [odd_text(400).replace("▁", ""), "a b " * 30 + "▁"]

    def groups():
        found = ["", ""]
        for group, known in both.groups(texts):
            for index, parts in group:
                found[index] += "".join(known[p][1] for p in parts)
        return found

    whole = groups()
    for module in (encoding, token_alignment):
        monkeypatch.setattr(module, "SLICE_CHARS", 40)
    assert groups() == whole and whole[0] and not whole[1]


@pytest.mark.parametrize("seed", range(20))
def test_runs_are_skipped_exactly(seed):
    r = random.Random(seed)
    end = r.randint(1, 300)
    cuts = [sorted({*r.sample(range(1, end + 1), r.randint(1, end)), end}) for _ in range(2)]
    if seed % 2:
        cuts[1] = sorted({*(c for c in cuts[0] if r.random() < 0.95), end})
    a, b = (np.array(c, np.int32) for c in cuts)
    last_a, last_b, i, j = token_alignment.align(a, b)
    shared = set(cuts[0]) & set(cuts[1])
    assert a[last_a].tolist() == b[last_b].tolist() == sorted(shared)
    starts = [dict(zip(c, [0, *c])) for c in cuts]
    overlap = {(x, y) for x in cuts[0] for y in cuts[1] if max(starts[0][x], starts[1][y]) < min(x, y)}
    assert {*zip(a[last_a].tolist(), b[last_b].tolist()), *zip(a[i].tolist(), b[j].tolist())} == overlap
    assert len(i) + last_a.sum() == len(overlap)


def test_token_jobs_run_without_rows(docs, folder):
    none = docs.where("false")
    assert none.select(token_counts.count_tokens(f"{folder}/{FILES[0]}")).collect() == []
    assert token_alignment.align_tokens(none, f"{folder}/{FILES[1]}", f"{folder}/{FILES[2]}").collect() == []


@pytest.fixture(scope="module")
def vectors():
    base = np.random.default_rng(3).normal(size=(900, 20)) * np.linspace(0.1, 2, 20)
    base[:, 7] = base[:, 3]  # a direction without variance of its own
    rows = [v.tolist() for v in base]
    odd = [None, [], [1.0], [math.nan] * 20, [math.inf] + [0.0] * 19, [None] + [0.0] * 19]
    return odd + rows + [rows[0]] * 500


@pytest.mark.parametrize("block_rows", [whitening.BLOCK_ROWS, 64])
def test_whitening_equals_numpy(spark, vectors, block_rows, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, v array<double>, whitened string")
    found = whitening.whiten(rows.select("vec_id", "whitened", whitening.whole_numbers("v").alias("x")), components=20).toPandas()

    x = np.array([np.floor(64 * np.array(v)) + 1_000_000 for v in vectors[6:]])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(found["component"].unique()) == list(range(1, 20))
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(6, len(vectors)))
    expected = ((x - total / n) @ directions / np.sqrt(np.abs(values) + 1e-300))[:, ::-1][:, :19]
    same = expected * np.sign(expected[0]) * np.sign(table.to_numpy()[0])
    assert np.allclose(table.to_numpy(), same, atol=1e-6)
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values[::-1][:19] / values.sum())
    deviation = found.groupby("vec_id")["deviation"].first()
    assert deviation.tolist() == [int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total))) for v in x]


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])], [(1, None)]):
        found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>"))
        assert found.count() == 0 and "identity_error" in found.columns


def test_registered_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    counts = queries.count_document_tokens(spark, data_dir).collect()
    ids = whole_ids(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), [texts[r["doc_id"]] or "" for r in counts])
    assert len(counts) == len(texts)
    for r, own in zip(counts, ids):
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((texts[r["doc_id"]] or "").encode()), len(own), len(own) > 2048)
    assert queries.align_tokenizers(spark, data_dir).where(F.col("n_links") == F.col("n_a") + F.col("n_b") - F.col("n_groups")).count() == len(texts)
    whitened = queries.whiten_embeddings(spark, data_dir)
    assert whitened.select("vec_id").distinct().count() * 16 == whitened.count() > 0
