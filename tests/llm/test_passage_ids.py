"""Benchmark passages without an item_id, or sharing one. The texts are made up for the test."""

from pyspark.sql import functions as F

from geopulse.llm import decontamination


def test_missing_and_shared_ids(spark):
    passages = ["".join(f"{w}{i} " for w in ("alpha", "beta", "gamma", "delta", "omega")) * 2 for i in range(4)]
    benchmark = spark.createDataFrame(list(zip([None, 7, 3, 3], passages)), "item_id long, text string")
    changed = passages[3].replace("gamma", "gamna", 1)
    docs = spark.createDataFrame([(1, "so " + " and ".join(passages[:3]) + changed), (2, passages[0]), (3, "none")], "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.leaks(benchmark))).select("doc_id", "item_id", "distance")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 3, 0), (1, 7, 0), (1, None, 0), (2, None, 0)]
