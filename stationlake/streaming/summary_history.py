"""The daily summary with all its earlier values, from a stream of station files as they land.

Each upload of a station file lands as a gzip file of its own, below a folder
``version_id=<id>``; the bucket listing says which station it is of and when it was
written. Spark's file stream hands every file to exactly one micro-batch, so
each is opened once, also after a restart from the checkpoint.

A version is summarised on its own, and its rows are appended to a table kept
by year. Periods are derived when that is read: the rows of a day in the
order of their versions, each valid until the values change. So neither the
order in which files land nor their grouping into micro-batches matters, and a
micro-batch that is repeated after a failure appends rows that count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.checks import first_broken_rule
from stationlake.operators.lines import lines_of, malformed
from stationlake.operators.manifest import station_versions
from stationlake.operators.partials import damaged, summary_of, version_partials
from stationlake.schema import KEY, SUMMARY_COLUMNS, SUMMARY_SCHEMA, VALUE_COLUMNS
from stationlake.sinks.scratch import materialize, remove
from stationlake.sinks.year_store import PARTITION, YearStore

HISTORY_SCHEMA = T.StructType(
    SUMMARY_SCHEMA.fields + [T.StructField("last_modified", T.TimestampType()), T.StructField("version_id", T.LongType())]
)
# Writes of a year from which on its files are put together.
CROWDED = 32


def history_store(spark: SparkSession, path: str) -> YearStore:
    return YearStore(spark, path, HISTORY_SCHEMA)


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files that land below ``<landing>/version_id=<id>/``, as a stream: version_id, line."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    version = F.regexp_extract(F.col("_metadata")["file_path"], "version_id=(-?[0-9]+)/", 1)
    return reader.text(landing).select(version.cast("bigint").alias("version_id"), F.col("value").alias("line"))


def append_versions(batch: DataFrame, listing: DataFrame, store: YearStore, quarantine_path: str, epoch_id: int) -> None:
    """Adds the summaries of one micro-batch's versions to the history.

    A version with a line that can't be loaded, or whose summary breaks a rule
    of the table, goes to the quarantine with the reason and changes nothing.
    A file that the listing lacks fails the micro-batch, which is tried again.
    """
    spark = store.spark
    listed = listing.select("version_id", F.lit(True).alias("listed")).distinct()
    unknown = F.raise_error("a file landed that the listing lacks").cast("bigint")
    known = F.when(F.col("listed"), F.col("version_id")).otherwise(unknown)
    lines = batch.join(listed, "version_id", "left").select(known.alias("version_id"), "line")
    versions = station_versions(listing)
    partials, partials_path = materialize(version_partials(versions, lines, keep_bad=True), f"history-partials-{epoch_id}")
    try:
        bad = damaged(partials).select("version_id")
        rows = summary_of(partials.join(bad, "version_id", "left_anti"), ("version_id",))
        rows, rows_path = materialize(rows.withColumn("rule", first_broken_rule()), f"history-rows-{epoch_id}")
        try:
            broken = rows.where("rule is not null").select("version_id", "rule").distinct()
            broken = broken.join(versions, "version_id").select("version_id", "object_key", F.lit(None).cast("string").alias("line"), F.col("rule").alias("reason"))
            each = F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("copy")
            failing = partials.where("bad_line or bad_date").select("version_id", "line", each).join(versions, "version_id")
            broken = broken.union(malformed(failing).select("version_id", "object_key", "line", "reason"))
            broken.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/epoch={epoch_id}")
            good = rows.join(rows.where("rule is not null").select("version_id"), "version_id", "left_anti")
            good = good.join(versions.select("version_id", "last_modified"), "version_id")
            store.write(_by_year(good), store.version())
            store.compact(CROWDED, _by_year)
        finally:
            remove(spark, rows_path)
    finally:
        remove(spark, partials_path)


def _by_year(rows: DataFrame) -> DataFrame:
    rows = rows.select(*HISTORY_SCHEMA.fieldNames(), F.year("date").alias(PARTITION))
    return rows.repartitionByRange(PARTITION, *KEY).sortWithinPartitions(PARTITION, *KEY)


def start_history_stream(
    lines: DataFrame, listing: DataFrame, store: YearStore, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream of landed files into the history; ``listing`` is read anew for each micro-batch."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        append_versions(batch, listing, store, quarantine_path, epoch_id)

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def summary_periods(history: DataFrame) -> DataFrame:
    """One row per station, day and period in which no value changed: the key, valid_from, valid_to and the values.

    Of versions written at the same time the last one counts. ``valid_to`` is
    NULL for the values that hold now.
    """
    versions = Window.partitionBy(*KEY).orderBy("last_modified", "version_id")
    last = F.lead("last_modified").over(versions)
    rows = history.withColumn("later", last).where("later is null or later > last_modified")
    values = F.struct(*VALUE_COLUMNS)
    rows = rows.withColumn("before", F.lag(values).over(versions)).where(~F.col("before").eqNullSafe(values))
    until = F.lead("last_modified").over(versions)
    return rows.select(*KEY, F.col("last_modified").alias("valid_from"), until.alias("valid_to"), *VALUE_COLUMNS)


def summary_at(history: DataFrame, moment) -> DataFrame:
    """The daily summary as it stood at a moment: the fixed columns of the stored table."""
    periods = summary_periods(history.where(F.col("last_modified") <= F.lit(moment)))
    return periods.where("valid_to is null").select(*SUMMARY_COLUMNS)


def _history_sql() -> str:
    from stationlake.operators.history import versions_health_sql
    from stationlake.operators.lines import typed_rows_sql
    from stationlake.operators.summary import summary_sql

    lines = "SELECT v.version_id, v.station_id, l.line FROM obs_lines AS l JOIN v ON l.version_id = v.version_id"
    per_version = summary_sql(f"({typed_rows_sql(lines, 'version_id, station_id')}) AS t", ("version_id",))
    names = ", ".join(VALUE_COLUMNS)
    return f"""
WITH v AS (SELECT * FROM ({versions_health_sql()}) AS h WHERE n_bad = 0),
p AS ({per_version}),
kept AS (
  SELECT p.*, v.last_modified FROM p JOIN v ON v.version_id = p.version_id
  WHERE p.version_id NOT IN (SELECT version_id FROM p WHERE date IS NULL OR length(station_id) NOT BETWEEN 12 AND 14)
  QUALIFY row_number() OVER (PARTITION BY p.station_id, p.date, v.last_modified ORDER BY p.version_id DESC) = 1
),
changes AS (
  SELECT * FROM kept
  WINDOW w AS (PARTITION BY station_id, date ORDER BY last_modified)
  QUALIFY row_number() OVER w = 1 OR lag(row({names})) OVER w IS DISTINCT FROM row({names})
)
SELECT station_id, date, last_modified AS valid_from,
       lead(last_modified) OVER (PARTITION BY station_id, date ORDER BY last_modified) AS valid_to, {names}
FROM changes
"""


# The history after every stored version has landed, in DuckDB SQL.
SUMMARY_HISTORY_SQL = _history_sql()
