"""Readers for the tables a run works from, kept as Parquet in one folder.

``file_versions`` is the bucket listing (one row per stored version of an
object), ``obs_lines`` the text lines of each version, ``hourly_obs`` typed
staging rows and ``daily_weather`` the stored daily summary. Each reader
selects its columns by name so Parquet scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.schema import HOURLY_SCHEMA, SUMMARY_COLUMNS

LISTING_TABLE = "file_versions"
LINES_TABLE = "obs_lines"
HOURLY_TABLE = "hourly_obs"
SUMMARY_TABLE = "daily_weather"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, LISTING_TABLE)).select(
        "version_id", "object_key", "last_modified", "size_bytes"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, LINES_TABLE)).select("version_id", "line")


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, HOURLY_TABLE)).select(
        *HOURLY_SCHEMA.fieldNames()
    )


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, SUMMARY_TABLE)).select(*SUMMARY_COLUMNS)
