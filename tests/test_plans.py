"""Plan shape: filters reach the scan, and the UDF runs only on kept rows."""

from geopulse.plans import regions, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_pushed_to_scan(spark, sf001):
    plan = _plan(regions.region_count(spark, sf001))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(timestamp" in plan


def test_udf_above_filter_and_columns_pruned(spark, sf001):
    df = words.word_frequency(spark, sf001)
    plan = _plan(df)
    udf_at = plan.index("ArrowEvalPython")
    filter_at = plan.rindex("Filter")
    assert udf_at < filter_at
    assert "user_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_text_only_never_reads_entities(spark, sf001):
    plan = _plan(words.word_frequency_text_only(spark, sf001))
    assert "entities" not in plan.split("ReadSchema:")[1].split("\n")[0]
