"""Loading keeps what it gets: strict JSON, whole objects, late files, appended rows."""

import os

import pytest
from pyspark.sql import functions as F

from geopulse.functions.time import integer_value
from geopulse.operators import batch
from geopulse.plans import backfill, loading
from geopulse.sources import capture, sinks, tables
from geopulse.streaming import capture_stream

LINE = '{"id":%d,"text":"snow","timestamp_ms":"1388534400000","retweet_count":7,"user":{"name":"a"}}'


def test_only_strict_json_objects_are_loaded(spark):
    # Lines made up for the test; the second and third are not JSON.
    lines = [LINE % 1, "{'id':1}", '{"id":1,"text":"a\tb"}', '{"delete":{"status":{"id":5}}}']
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    rows = capture.parse_lines(df).orderBy("line_no").collect()
    assert [r["corrupt"] for r in rows] == [False, True, True, False]
    assert [r["source_json"] for r in rows] == [lines[0], None, None, lines[3]]


def test_integer_text_ends_at_its_last_digit(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "t string")
    assert [r[0] for r in df.select(integer_value(F.col("t"))).collect()] == [12, None, -3]


def test_saved_exact_search_with_an_invalid_pattern(spark):
    words = spark.createDataFrame([(1, "(", "exact", False, True)], "word_id long, word string, match_type string, regex boolean, include_hashtags boolean")
    assert not tables.load_search(words, 1).valid


def test_open_ended_area_and_no_searches(spark):
    posts = spark.sql("select timestamp'2014-01-01' timestamp, 1D lon, 1D lat, 'a' text, array('a') hashtags")
    area = tables.Area(1, 1.0, 1.0, 10.0, 0, (1 << 63) - 1)
    areas = spark.createDataFrame([(1,)], "area_id long")
    assert [tuple(r) for r in batch.region_count_batch(posts, areas, [area]).collect()] == [(1, 1)]
    assert batch.word_frequency_batch(posts, areas, [area], []).collect() == []


def test_file_older_than_a_month_after_a_restart(spark, tmp_path):
    landing, table = tmp_path / "my captures", str(tmp_path / "posts")
    landing.mkdir()
    for number, age in ((1, 0), (2, 30 * 86400)):
        file = landing / f"part {number}.jsonl"
        file.write_text(LINE % number + "\n")
        os.utime(file, (1_600_000_000 - age,) * 2)
        capture_stream.ingest_stream(spark, str(landing), table, str(tmp_path / "bad"), str(tmp_path / "ckpt"))
    rows = spark.read.parquet(table).select("id", "file_name").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "part 1.jsonl"), (2, "part 2.jsonl")]
    with pytest.raises(ValueError, match="written by a stream"):
        sinks.append_table(spark.range(1), table)


def test_backfill_after_an_append_sees_the_new_rows(spark, tmp_path, sf001):
    path, root = str(tmp_path / "stored"), str(tmp_path / "filled")
    docs = tables.tweet_docs(spark, sf001).limit(50)
    counts = []
    for _ in range(2):
        loading.append_posts(docs, path)
        version = backfill.run_backfill(spark.read.parquet(path), root, path)
        assert backfill.run_backfill(spark.read.parquet(path), root, path) == version
        counts.append(sinks.read_version(spark, version).count())
    assert counts == [50, 100]
