"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

Saved parameters come from the ``watch_areas`` and ``watch_words`` tables of
the same folder; every job reads the stored posts or capture lines in full.
"""
