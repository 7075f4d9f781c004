"""One-off questions give the same answers as the saved area and search they restate."""

from geopulse.plans import adhoc, regions, words
from geopulse.sources import tables


def test_adhoc_equals_saved(spark, sf01):
    docs = tables.table_path(sf01, tables.TWEET_DOCS)
    area = tables.load_area(tables.watch_areas(spark, sf01), 2)
    args = (area.lon, area.lat, area.radius_m, area.start_s, area.end_s)
    assert adhoc.count_region(spark, docs, *args).first() == regions.region_count(spark, sf01, 2).first()
    word_args = (area.radius_m, area.lon, area.lat, area.start_s, area.end_s)
    assert (
        adhoc.count_word(spark, docs, "ＳＮＯＷ", *word_args).first()
        == words.word_frequency(spark, sf01, 2, 5).first()
    )
    assert (
        adhoc.count_word(spark, docs, "sn[o0]w", *word_args, regex=True).first()
        == words.word_frequency(spark, sf01, 2, 3).first()
    )
    assert (
        adhoc.count_word_by_day(spark, docs, "snow", *word_args, match_type="substring").collect()
        == words.word_frequency_by_day(spark, sf01, 2, 2).collect()
    )
    assert adhoc.count_word(spark, docs, "(", *word_args, regex=True).first()["occurrences"] == 0
