"""Raw station files on a file system or object store, as listing and line tables.

A bucket keeps ``<root>/<year>/<station_id>-<year>.gz`` files. Spark reads
gzip text natively (one task per file, since gzip cannot be split); the
``_metadata`` column names the file each line came from. A file's version is
identified by its path and modification time, so a rewritten file is a new
version, as in a versioned listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _version_id(metadata: Column) -> Column:
    """One identity for a file's listing row and its lines: readers spell other path columns differently."""
    return F.xxhash64(metadata["file_path"], metadata["file_modification_time"])


def _object_key(path: Column, root: str, prefix: str) -> Column:
    base = root.rstrip("/") + "/"
    return F.concat(F.lit(prefix), F.substring_index(path, base, -1))


def list_files(spark: SparkSession, root: str, prefix: str = "isd-lite/data/") -> DataFrame:
    """The listing of every file under ``root``, one row per file.

    Columns as a bucket listing: version_id, object_key (``prefix`` plus the
    path under ``root``), last_modified, size_bytes. File contents are not
    read. A missing ``root`` lists nothing, as an empty prefix does.
    """
    from stationlake.schema import LISTING_SCHEMA
    from stationlake.sinks.scratch import path_exists

    if not path_exists(spark, root):
        return spark.createDataFrame([], LISTING_SCHEMA)
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length", "_metadata")
    )
    return listed.select(
        _version_id(F.col("_metadata")).alias("version_id"),
        _object_key(F.col("path"), root, prefix).alias("object_key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
    )


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of the given files or folders: ``version_id, line``.

    Decompression follows the file extension. Only the named paths are
    opened. A named path that does not exist fails the read: it came from a
    listing, so silently skipping it would lose data.
    """
    if not paths:
        return spark.createDataFrame([], "version_id bigint, line string")
    text = spark.read.option("pathGlobFilter", "*.gz").text(paths)
    return text.select(
        _version_id(F.col("_metadata")).alias("version_id"),
        F.col("value").alias("line"),
    )
