"""sitecover: per-site detection probabilities and trip planning on Apache Spark.

The library turns a citizen-science observation log into a per-site, per-item,
per-day-of-year table of detection probabilities, and answers trip-planning
requests over it: which ``k`` sites maximise the expected number of items that
are new to a traveller in a date range.

Subpackages
-----------
sources    readers for the raw log and personal exports, table writers
functions  column expressions (id extraction, tolerant casts, Wilson bound)
operators  DataFrame -> DataFrame building blocks
plans      jobs that read a folder of tables and return or write results
streaming  Structured Streaming versions of the staging and upsert jobs
"""

__version__ = "0.1.0"
