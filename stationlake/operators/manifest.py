"""The bucket listing as tables: current versions, station files and freshness.

A station-year file is rewritten in place as a full snapshot, and the listing
keeps every stored version. The *current* version of an object is its listed
version with the latest ``last_modified``, ties going to the larger
``version_id``. A version listed twice counts once.

Every operator here is a hash aggregate or a projection over the listing,
which grows with the number of objects, not with the number of lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions import keys
from stationlake.functions.dates import cutoff, utc
from stationlake.functions.numbers import rounded_ratio

DEFAULT_LOOKBACK = dt.timedelta(hours=24)
BYTES_PER_MB = 1_048_576


def newest_versions(listing: DataFrame, at_or_before: str | dt.datetime | None = None) -> DataFrame:
    """One row per object: its newest version, optionally as of a moment.

    A single hash aggregate on ``object_key`` picks the maximum of
    ``(last_modified, version_id)``; repeated listing rows fold into it.
    """
    if at_or_before is not None:
        listing = listing.where(F.col("last_modified") <= F.lit(utc(at_or_before)))
    newest = F.max(F.struct("last_modified", "version_id", "size_bytes")).alias("v")
    return listing.groupBy("object_key").agg(newest).select(
        "object_key",
        F.col("v.version_id").alias("version_id"),
        F.col("v.last_modified").alias("last_modified"),
        F.col("v.size_bytes").alias("size_bytes"),
    )


def describe_objects(objects: DataFrame) -> DataFrame:
    """Adds folder year, file name, station flag and station ID to object rows.

    Keys without exactly four '/'-separated segments are left out.
    """
    key = F.col("object_key")
    return objects.where(keys.has_four_segments(key)).select(
        "*",
        keys.folder_year(key).alias("folder_year"),
        keys.file_name(key).alias("file_name"),
        keys.is_station_file(key).alias("is_station_file"),
        keys.station_id(key).alias("station_id"),
    )


def file_manifest(listing: DataFrame) -> DataFrame:
    """Every object with its current version and what its key says about it."""
    return describe_objects(newest_versions(listing)).select(
        "object_key",
        "version_id",
        "last_modified",
        "size_bytes",
        "folder_year",
        "file_name",
        "is_station_file",
        "station_id",
    )


def snapshot_as_of(listing: DataFrame, moment: str | dt.datetime) -> DataFrame:
    """The bucket as it stood at a moment: each object's newest version by then."""
    return newest_versions(listing, moment).select(
        "object_key", "version_id", "last_modified", "size_bytes"
    )


def station_files(listing: DataFrame) -> DataFrame:
    """Each station file with its station ID and folder year, from the key alone."""
    key = F.col("object_key")
    return (
        listing.select("object_key")
        .distinct()
        .where(keys.has_four_segments(key) & keys.is_station_file(key))
        .select("object_key", keys.station_id(key).alias("station_id"), keys.folder_year(key).alias("year"))
    )


def station_versions(listing: DataFrame) -> DataFrame:
    """Every stored version of every station file, each once.

    Columns: version_id, object_key, station_id, year, last_modified.
    """
    key = F.col("object_key")
    return (
        listing.dropDuplicates(["version_id"])
        .where(keys.has_four_segments(key) & keys.is_station_file(key))
        .select(
            "version_id",
            "object_key",
            keys.station_id(key).alias("station_id"),
            keys.folder_year(key).alias("year"),
            "last_modified",
        )
    )


def current_station_files(listing: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Current versions of station files, optionally only of some folder years.

    Columns: object_key, version_id, last_modified, size_bytes, station_id, year.
    """
    manifest = file_manifest(listing).where(F.col("is_station_file"))
    if years is not None:
        manifest = manifest.where(F.col("folder_year").isin(sorted(set(years))))
    return manifest.select(
        "object_key",
        "version_id",
        "last_modified",
        "size_bytes",
        "station_id",
        F.col("folder_year").alias("year"),
    )


def changed_after(as_of: str | dt.datetime, lookback: dt.timedelta) -> Column:
    """True for a last_modified strictly after the run's cutoff; no upper bound."""
    return F.col("last_modified") > F.lit(cutoff(as_of, lookback))


def changed_files(
    listing: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Station files of the run years whose current version changed in the look-back.

    Columns: object_key, station_id, version_id, last_modified, year.
    """
    current = current_station_files(listing, years)
    return current.where(changed_after(as_of, lookback)).select(
        "object_key", "station_id", "version_id", "last_modified", "year"
    )


def manifest_stats(
    listing: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Station files found and changed per year folder, and their size in megabytes.

    The size is rounded half up to two places with integer arithmetic, so it
    is exact however large the sum grows.
    """
    current = current_station_files(listing)
    return (
        current.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(changed_after(as_of, lookback)).alias("n_changed"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .select(
            "year",
            "n_files",
            "n_changed",
            rounded_ratio(F.col("total_bytes"), F.lit(BYTES_PER_MB), 2)
            .cast("decimal(20,2)")
            .alias("size_mb"),
        )
    )


def skipped_objects(listing: DataFrame) -> DataFrame:
    """Listed objects the jobs skip because they are not station files, with why.

    ``folder`` for a folder marker, ``extension`` for a name not ending in
    ``.gz`` exactly, ``name`` for a ``.gz`` whose name lacks a station part or
    whose year differs from its folder.
    """
    manifest = file_manifest(listing).where(~F.col("is_station_file"))
    name = F.col("file_name")
    reason = (
        F.when(name == "", F.lit("folder"))
        .when(~F.endswith(name, F.lit(".gz")), F.lit("extension"))
        .otherwise(F.lit("name"))
    )
    return manifest.select("object_key", "last_modified", "size_bytes", reason.alias("reason"))


# --- The same rules in DuckDB SQL, used to cross-check the Spark plans ------------

# Every object's current version (repeated listing rows count once) with the
# parts of its key; keys without four segments are left out.
FILE_MANIFEST_SQL = """
SELECT object_key, version_id, last_modified, size_bytes,
       CASE WHEN year_ok THEN CAST(seg[3] AS INTEGER) END AS folder_year,
       seg[4] AS file_name,
       station AS is_station_file,
       CASE WHEN station THEN left(seg[4], length(seg[4]) - 8) END AS station_id
FROM (
  SELECT *, year_ok AND suffix(seg[4], '-' || seg[3] || '.gz') AND length(seg[4]) > 8 AS station
  FROM (
    SELECT *, regexp_full_match(seg[3], '[0-9]{4}') AS year_ok
    FROM (
      SELECT *, string_split(object_key, '/') AS seg
      FROM (SELECT DISTINCT version_id, object_key, last_modified, size_bytes FROM file_versions) AS listed
      QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) = 1
    ) AS newest
    WHERE len(seg) = 4
  ) AS y
) AS s
"""

# Current versions of station files, with the folder year as ``year``.
CURRENT_STATION_FILES_SQL = f"""
SELECT object_key, version_id, last_modified, size_bytes, station_id, folder_year AS year
FROM ({FILE_MANIFEST_SQL}) AS manifest
WHERE is_station_file
"""

# The bucket at 2024-10-13 00:00 UTC: each object's newest version by then.
SNAPSHOT_AS_OF_SQL = """
SELECT object_key, version_id, last_modified, size_bytes
FROM (SELECT DISTINCT * FROM file_versions WHERE last_modified <= TIMESTAMPTZ '2024-10-13 00:00:00+00') AS seen
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) = 1
"""

# Station files of 2024 whose current version changed after 2024-10-14 00:01 UTC.
CHANGED_FILES_SQL = f"""
SELECT object_key, station_id, version_id, last_modified
FROM ({CURRENT_STATION_FILES_SQL}) AS f
WHERE year = 2024 AND last_modified > TIMESTAMPTZ '2024-10-14 00:01:00+00'
"""

# Station files found and changed per year folder, and their size in MB.
MANIFEST_STATS_SQL = f"""
SELECT year, count(*) AS n_files,
       count(*) FILTER (WHERE last_modified > TIMESTAMPTZ '2024-10-14 00:01:00+00') AS n_changed,
       CAST(CAST((sum(size_bytes) * 200 + 1048576) // (2 * 1048576) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS size_mb
FROM ({CURRENT_STATION_FILES_SQL}) AS f
GROUP BY year
"""

# Objects that are not station files, with the reason they are skipped.
SKIPPED_OBJECTS_SQL = f"""
SELECT object_key, last_modified, size_bytes,
       CASE WHEN file_name = '' THEN 'folder'
            WHEN NOT suffix(file_name, '.gz') THEN 'extension'
            ELSE 'name' END AS reason
FROM ({FILE_MANIFEST_SQL}) AS manifest
WHERE NOT is_station_file
"""

# Station files with the station ID and year in their names.
STATION_FILES_SQL = f"""
SELECT object_key, station_id, folder_year AS year
FROM ({FILE_MANIFEST_SQL}) AS manifest
WHERE is_station_file
"""

# Every stored version of every station file, each once.
STATION_VERSIONS_SQL = """
SELECT DISTINCT version_id, object_key, last_modified,
       left(string_split(object_key, '/')[4], length(string_split(object_key, '/')[4]) - 8) AS station_id,
       CAST(string_split(object_key, '/')[3] AS INTEGER) AS year
FROM file_versions
WHERE len(string_split(object_key, '/')) = 4
  AND regexp_full_match(string_split(object_key, '/')[3], '[0-9]{4}')
  AND suffix(string_split(object_key, '/')[4], '-' || string_split(object_key, '/')[3] || '.gz')
  AND length(string_split(object_key, '/')[4]) > 8
"""
