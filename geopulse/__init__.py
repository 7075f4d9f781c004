"""geopulse: region, time and word analytics over geotagged posts on Apache Spark.

The library loads raw capture lines of short geotagged posts, normalizes their
time and place, backfills stored posts, and answers one family of questions as
distributed DataFrame jobs: inside a circle on the sphere and a closed time
interval, how many posts are there, and how often does a word occur in their
text and hashtags, in total or per UTC day.

Every operator is a DataFrame-to-DataFrame function, so jobs chain with
``DataFrame.transform`` and leave planning to Catalyst.
"""

__version__ = "0.1.0"
