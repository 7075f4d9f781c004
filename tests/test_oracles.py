"""Jobs against independent DuckDB statements of what they return."""

import os

import pytest

from geopulse.plans import backfill, cleaning, inspection, loading, regions
from tests.conftest import assert_same_rows, duck

CASES = [
    (regions.region_count, regions.REGION_COUNT_SQL),
    (regions.region_count_by_day, regions.REGION_COUNT_BY_DAY_SQL),
    (regions.region_count_batch, regions.REGION_COUNT_BATCH_SQL),
    (regions.within_region_time, regions.WITHIN_REGION_TIME_SQL),
    (regions.within_interval, regions.WITHIN_INTERVAL_SQL),
    (regions.within_radius, regions.WITHIN_RADIUS_SQL),
    (inspection.table_count, inspection.TABLE_COUNT_SQL),
    (inspection.field_coverage, inspection.FIELD_COVERAGE_SQL),
    (inspection.find_incomplete, inspection.FIND_INCOMPLETE_SQL),
    (inspection.day_bucket, inspection.DAY_BUCKET_SQL),
    (inspection.layout_report, inspection.LAYOUT_REPORT_SQL),
    (inspection.scan_tweets, inspection.SCAN_TWEETS_SQL),
    (inspection.cluster_tweets, inspection.CLUSTER_TWEETS_SQL),
    (backfill.backfill_report, backfill.BACKFILL_REPORT_SQL),
    (backfill.backfill_timestamp_millis, backfill.BACKFILL_TIMESTAMP_MILLIS_SQL),
    (backfill.backfill_location_coordinates, backfill.BACKFILL_LOCATION_COORDINATES_SQL),
    (backfill.backfill_location_geo, backfill.BACKFILL_LOCATION_GEO_SQL),
    (loading.quarantine_malformed_lines, loading.QUARANTINE_MALFORMED_LINES_SQL),
    (cleaning.merge_repeated_tweets, cleaning.MERGE_REPEATED_TWEETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    expected = duck(data_dir).sql(sql).df()
    assert_same_rows(job(spark, data_dir), expected)
