"""A checkpointed stream of new station-file versions, each exactly once.

The bucket listing is read as a stream. Every micro-batch keeps the station
files (by the key rule), folds repeated listing rows, drops versions already
in the feed and appends the rest. The feed table is its own deduplication
state, so a replayed micro-batch after a failure adds nothing twice, and the
state never has to live in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions import keys
from stationlake.schema import LISTING_SCHEMA
from stationlake.sinks.scratch import path_exists

FEED_COLUMNS = ["version_id", "object_key", "station_id", "year", "last_modified"]
FEED_SCHEMA = "version_id bigint, object_key string, station_id string, year int, last_modified timestamp"


def listing_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Listing files landing in ``folder`` as a stream of rows, oldest files first.

    ``name_glob`` keeps only matching file names, for a folder shared with
    other tables.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def station_version_rows(listing: DataFrame) -> DataFrame:
    """Listing rows of station files, as feed columns (works on streams and tables)."""
    key = F.col("object_key")
    return listing.where(keys.has_four_segments(key) & keys.is_station_file(key)).select(
        "version_id",
        "object_key",
        keys.station_id(key).alias("station_id"),
        keys.folder_year(key).alias("year"),
        "last_modified",
    )


def _stored_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """The feed's files, of which a micro-batch without station files has none."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path)


def _append_new(feed_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["version_id"])
        if path_exists(spark, feed_path):
            years = [row.year for row in fresh.select("year").distinct().collect()]
            known = _stored_feed(spark, feed_path).where(F.col("year").isin(years))
            fresh = fresh.join(known.select("version_id"), "version_id", "left_anti")
        fresh.select(*FEED_COLUMNS).write.mode("append").partitionBy("year").parquet(feed_path)

    return write


def start_version_feed(
    listing: DataFrame, feed_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the feed: listing stream in, new station-file versions appended to ``feed_path``."""
    writer = (
        station_version_rows(listing)
        .writeStream.foreachBatch(_append_new(feed_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """The feed with ``seq``: each version's rank by time among its object's versions."""
    feed = _stored_feed(spark, feed_path)
    order = Window.partitionBy("object_key").orderBy("last_modified", "version_id")
    return feed.select(
        "version_id",
        "object_key",
        "station_id",
        F.col("year").cast("int"),
        "last_modified",
        F.row_number().over(order).cast("int").alias("seq"),
    )


def version_feed(listing: DataFrame) -> DataFrame:
    """The same feed computed in batch over a whole listing table."""
    rows = station_version_rows(listing).dropDuplicates(["version_id"])
    order = Window.partitionBy("object_key").orderBy("last_modified", "version_id")
    return rows.select(*FEED_COLUMNS, F.row_number().over(order).cast("int").alias("seq"))


def _feed_sql() -> str:
    from stationlake.operators.manifest import STATION_VERSIONS_SQL

    return f"""
SELECT version_id, object_key, station_id, year, last_modified,
       CAST(row_number() OVER (PARTITION BY object_key ORDER BY last_modified, version_id) AS INTEGER) AS seq
FROM ({STATION_VERSIONS_SQL}) AS v
"""


# The version feed over the whole listing, in DuckDB SQL.
VERSION_FEED_SQL = _feed_sql()
