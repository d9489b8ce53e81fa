"""Hourly weather-station observations to daily summaries, on Spark.

Station-year files are read from a bucket listing and their text lines,
parsed into typed hourly rows, summarised per station and day, and kept in a
Parquet table partitioned by year through insert-only backfills and
repeatable upserts.
"""

__version__ = "0.1.0"
