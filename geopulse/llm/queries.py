"""Corpus jobs over a folder of Parquet tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import (
    decontamination,
    language_id,
    license_scan,
    mixing,
    ngram_lm,
    sharding,
    simhash,
    sketch,
    token_alignment,
    token_counts,
    toxicity,
    whitening,
)
from geopulse.llm.common import text_bytes, with_position


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mix = mixing.mix_sources(_documents(spark, data_dir), weights=[3, 1, 2], share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of every document and of an edited copy, whose second half is
    replaced by the start of the next document, and how alike they are."""
    both = sketch.neighbours(_documents(spark, data_dir))
    kept = F.col("n_chars") - F.floor(F.col("n_chars") / 2)
    edited = F.concat(F.substring("text", F.lit(1), kept.cast("int")), "next_start")
    both = both.withColumn("edited", edited).withColumn("edited_sketch", sketch.sketch(F.col("edited")))
    return both.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch.sketch_text(F.col("sketch")).alias("fingerprint"),
        sketch.sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketch.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketch.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        sketch.containment(F.col("edited_sketch"), F.col("sketch")).alias("kept_share"),
        sketch.distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its place there, shards near equal in bytes."""
    docs = _documents(spark, data_dir)
    placed = docs.select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.kd_shards(docs, shards=shards).alias("shard"),
    )
    numbered = with_position(placed, ["shard", "doc_id"])
    starts = numbered.groupBy("shard").agg(F.min("position").alias("start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("position") - F.col("start")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    found = simhash.near_duplicates(_documents(spark, data_dir), shingle_words=4, distance=4)
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that leaves out the held-out quarter."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(_fold(4) != 2))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), model.column().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in every document, with its edits and place."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.select("doc_id", F.inline(decontamination.leaks(benchmark)))


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles that leave out the held-out fifth."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where(_fold(5) != 0))
    found = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), language_id.detect(profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


# Phrases whose places are counted in every document, and their labels.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = _documents(spark, data_dir).select("doc_id", license_scan.scan(LICENSE_PHRASES).alias("s"))
    return docs.select(
        "doc_id",
        "s.n_words",
        F.col("s.n_phrases").alias("n_base"),
        "s.first_word",
        "s.last_word",
        F.array_join("s.phrase_labels", ",").alias("base_labels"),
        F.array_join("s.labels", ",").alias("labels"),
        "s.score",
    )


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document, by a model that leaves out the held-out seventh."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = ngram_lm.train(docs.where(_fold(7) != 2))
    scored = docs.select("doc_id", (_fold(7) == 2).alias("held_out"), model.column().alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = whitening.whiten(rows.select("vec_id", whitening.whole_numbers("embedding").alias("x")))
    return found.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return token_alignment.align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


MODEL_TOKENS = 2048  # that a model reads at once


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether a model can read it at once."""
    docs = _documents(spark, data_dir)
    counted = docs.select("doc_id", text_bytes().alias("n_bytes"), token_counts.count_tokens(_tokenizer("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_TOKENS)
