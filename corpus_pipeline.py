"""From raw documents to training shards, in stages that each write a table.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import decontamination, mixing, sharding, simhash, toxicity
from geopulse.session import new_output_dir

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, trained on the labels, does not flag."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return docs.where(model.column() < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=4, distance=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.leaks(benchmark)) == 0)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources wants them: not at all, once or twice."""
    return mixing.take_mix(docs, weights=[3, 1, 2], share=1.5, most=2.0)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard each document goes to."""
    return docs.withColumn("shard", sharding.kd_shards(docs, shards=SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each reading what the one before wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
