"""Deleted posts, merged copies, listed backfill updates and numbered parts of files."""

from pyspark.sql import functions as F

from geopulse.operators import backfill as bf
from geopulse.operators.deletions import without_deleted
from geopulse.operators.merging import merge_repeated
from geopulse.plans import backfill, cleaning
from geopulse.sources import capture
from geopulse.sources.sinks import session_conf


def test_only_the_named_posts_are_deleted(spark, tmp_path):
    # Notices made up for the test; only the first two name a post by an integer.
    notices = [
        '{"delete":{"status":{"id":422563669191163904}}}',
        '{"delete":{"status":{"id":7}}}',
        '{"delete":{"status":{"id":"8"}}}',
        '{"delete":{"status":{"id":9}}} trailing',
        '{"delete":{"status":{"id":10.5}}}',
        '{"delete":"11"}',
        '{"id":12}',
        "",
    ]
    lines = spark.createDataFrame([(n,) for n in notices * 2], "line string")
    ids = [422563669191163904, 422563669191163905, 7, 7, 8, 9, 10, 11, 12, None, None]
    stored = spark.createDataFrame([(i, str(n)) for n, i in enumerate(ids)], "id long, doc_id string")
    kept = cleaning.apply_delete_notices(stored, lines, str(tmp_path), "stored")
    assert kept.columns == stored.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == ["1", "10", "4", "5", "6", "7", "8", "9"]
    assert without_deleted(kept, lines).count() == 8


def test_merging_takes_the_first_value_of_each_column(spark):
    rows = [("b", 1, "second", 5), ("a", 1, None, 6), ("c", 1, "third", None), ("d", None, "x", 1), ("e", None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id string, id long, text string, user_id long")
    merged = merge_repeated(docs)
    expected = [("a", 1, 3, "second", 6), ("d", None, 1, "x", 1), ("e", None, 1, "x", 1)]
    assert sorted(map(tuple, merged.collect())) == expected
    assert [r["n_copies"] for r in merge_repeated(merged).collect()] == [1, 1, 1]


def test_listed_updates_equal_the_backfill(spark, sf01):
    out = backfill.backfill_changes_applied(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/tweet_docs.parquet")
    assert out.count() == docs.count() and out.where(~F.col("matches")).count() == 0


def test_rows_of_one_table_only_do_not_match(spark):
    one, two = (spark.createDataFrame(rows, "doc_id string, n int") for rows in ([("a", 1), ("b", None)], [("b", None), ("c", 1)]))
    assert sorted(map(str, (tuple(r) for r in bf.with_matches(one, two).collect()))) == [
        "('a', 1, False)", "('b', None, True)", "('c', None, False)"
    ]


def test_line_numbers_do_not_depend_on_the_parts(spark, tmp_path):
    for name, n in (("one", 5000), ("two", 3000)):
        lines = [f"{name} {i}" + "é" * (i % 50) if i % 7 else "" for i in range(1, n + 1)]
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "empty.jsonl").write_text("")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "7001", "spark.sql.files.openCostInBytes": "1"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = capture.read_capture_files(spark, str(tmp_path)).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in got) == [
        (f"{name}.jsonl", i) for name, n in (("one", 5000), ("two", 3000)) for i in range(1, n + 1)
    ]
    assert all(r["line"].startswith(f"{r['file_name'][:3]} {r['line_no']}") for r in got if r["line_no"] % 7)
