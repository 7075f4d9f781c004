"""A table filled by bulk loads and a stream, in any order and with restarts.

The capture lines here are made up for the tests.
"""

import json

import pytest

from geopulse.plans import loading
from geopulse.sources import loads
from geopulse.streaming import capture_stream


def post(i):
    return json.dumps({"id": i, "text": f"post {i}", "timestamp_ms": str(1388448000000 + i * 3_600_000), "coordinates": {"coordinates": [1.5, 2.5]}})


@pytest.fixture
def capture(tmp_path):
    """Five files; the third has lines that are not JSON objects, and a repeated line."""
    (tmp_path / "capture").mkdir()

    def write(k):
        lines = [post(10 * k + i) for i in range(4)] + (["", "null", "{cut", post(20)] if k == 2 else [])
        (tmp_path / f"capture/f{k}.jsonl").write_text("\n".join(lines) + "\n")

    return tmp_path, write


def stream(spark, root):
    capture_stream.ingest_new_files(spark, f"{root}/capture", f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=1)


def bulk(spark, root):
    loading.ingest_backlog(spark, f"{root}/capture", f"{root}/table")


@pytest.mark.parametrize("steps", [[bulk, stream, bulk], [stream, bulk, stream, stream]])
def test_every_file_is_loaded_once(spark, capture, steps):
    root, write = capture
    for k, step in enumerate(steps):
        write(k)
        if k == len(steps) - 1:
            write(k + 1)
        step(spark, root)
    steps[0](spark, root)
    files = range(len(steps) + 1)
    expected = sorted((f"f{k}.jsonl", i + 1, 10 * k + i) for k in files for i in range(4)) + [("f2.jsonl", 8, 20)]
    rows = loads.read_posts(spark, f"{root}/table").select("file_name", "line_no", "id").collect()
    assert sorted(map(tuple, rows)) == sorted(expected)
    bad = loads.read_quarantine(spark, f"{root}/table").select("file_name", "line_no", "line").collect()
    assert sorted(map(tuple, bad)) == [("f2.jsonl", 5, ""), ("f2.jsonl", 6, "null"), ("f2.jsonl", 7, "{cut")]


def test_a_stopped_load_is_not_seen_and_runs_again(spark, capture, monkeypatch):
    root, write = capture
    write(0)
    whole = loads.write_parquet

    def stops(df, path, **options):
        if path.endswith("_loads"):
            raise RuntimeError("stopped")
        whole(df, path, **options)

    monkeypatch.setattr(loads, "write_parquet", stops)
    with pytest.raises(RuntimeError):
        bulk(spark, root)
    monkeypatch.undo()
    assert loads.read_posts(spark, f"{root}/table").count() == 0
    bulk(spark, root)
    assert loads.read_posts(spark, f"{root}/table").count() == 4
    assert [r["file_name"] for r in loads.loaded_files(spark, f"{root}/table").collect()] == ["f0.jsonl"]


def test_a_table_without_loads_is_empty(spark, tmp_path):
    assert loads.read_posts(spark, f"{tmp_path}/none").count() == 0
