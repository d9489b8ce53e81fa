"""The daily refresh as a checkpointed stream of file versions.

Each new station-file version from the listing stream is summarised on its
own and upserted, in the order the versions were written. A version with a
line that cannot be loaded (it does not parse, or its date is impossible) is
quarantined with its failing lines and changes nothing.

The newest version per key wins, within a micro-batch and over all of them:
which version wrote a key is kept beside the table, and only a version at least
as new replaces its row. So any grouping or order of versions, repeated ones
too, gives the same table. Each micro-batch is idempotent (the
upsert replaces whole rows, the quarantine overwrites its own epoch folder),
so a batch replayed after a restart from the checkpoint changes nothing more.

No stateful aggregation and no watermark are used: versions are full
snapshots, so aggregating them across batches would double count, and a
watermark would drop late corrections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.dates import utc
from stationlake.operators.lines import lines_of, malformed
from stationlake.operators.partials import damaged, summary_of, version_partials
from stationlake.schema import KEY, VALUE_COLUMNS
from stationlake.sinks.scratch import materialize, remove
from stationlake.sinks.summary_table import SummaryTable
from stationlake.sinks.year_store import PARTITION, YearStore
from stationlake.streaming.version_feed import station_version_rows


# The version that last wrote each key of the table.
WRITERS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField(
            "version",
            T.StructType([T.StructField("last_modified", T.TimestampType()), T.StructField("version_id", T.LongType())]),
        ),
    ]
)


def last_writers(table: SummaryTable) -> YearStore:
    """The state of the stream beside its table: one row per key that it wrote, kept by year."""
    return YearStore(table.spark, f"{table.path}/_writers", WRITERS_SCHEMA)


def newest_per_key(per_version: DataFrame, versions: DataFrame) -> DataFrame:
    """For each key, the summary row of the newest version that produced it, and that ``version``."""
    order = versions.select("version_id", "last_modified")
    ranked = per_version.join(order, "version_id").withColumn("version", F.struct("last_modified", "version_id"))
    pick = F.max_by(F.struct(*VALUE_COLUMNS, "version"), "version")
    return ranked.groupBy(*KEY).agg(pick.alias("row")).select(*KEY, "row.*")


def not_outdated(rows: DataFrame, writers: DataFrame) -> DataFrame:
    """The rows whose key no newer version has written."""
    fresh = F.col("last").isNull() | (F.col("version") >= F.col("last"))
    return rows.join(writers.withColumnRenamed("version", "last"), KEY, "left").where(fresh).drop("last")


def apply_versions(
    versions: DataFrame, lines: DataFrame, table: SummaryTable, quarantine_path: str, epoch_id: int
) -> int:
    """Applies one micro-batch of new versions to the table; returns rows upserted."""
    spark = table.spark
    versions = versions.dropDuplicates(["version_id"])
    partials, path = materialize(version_partials(versions, lines), f"stream-partials-{epoch_id}")
    try:
        bad = damaged(partials).select("version_id")
        bad_versions = versions.join(bad, "version_id", "left_semi")
        failing = malformed(lines_of(bad_versions, lines, ("object_key",)))
        (
            failing.select("version_id", "object_key", "line", "reason")
            .write.mode("overwrite")
            .parquet(f"{quarantine_path.rstrip('/')}/epoch={epoch_id}")
        )
        good = partials.join(bad, "version_id", "left_anti")
        per_version = summary_of(good, ("version_id",))
        newest, newest_path = materialize(newest_per_key(per_version, versions), f"stream-newest-{epoch_id}")
        try:
            # Only the state of the years that this micro-batch touches is read and written.
            writers = last_writers(table)
            before = writers.version()
            years = newest.agg(F.collect_set(F.year("date")).alias("years")).first().years
            known = writers.read(years, before)
            fresh = not_outdated(newest, known)
            applied = table.upsert(fresh.drop("version"))
            written = fresh.select(*KEY, "version")
            state = known.join(written, KEY, "left_anti").union(written).withColumn(PARTITION, F.year("date"))
            writers.write(state.repartitionByRange(PARTITION, *KEY), before, years)
            return applied
        finally:
            remove(spark, newest_path)
    finally:
        remove(spark, path)


def start_refresh_stream(
    listing: DataFrame,
    lines: DataFrame,
    table: SummaryTable,
    quarantine_path: str,
    checkpoint: str,
    after: str | dt.datetime,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream of versions written strictly after ``after``, any year."""
    versions = station_version_rows(listing).where(F.col("last_modified") > F.lit(utc(after)))

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_versions(batch, lines, table, quarantine_path, epoch_id)

    writer = versions.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _refresh_stream_sql() -> str:
    from stationlake.operators.history import versions_health_sql
    from stationlake.operators.lines import typed_rows_sql
    from stationlake.operators.summary import summary_sql
    from stationlake.plans.jobs import checked_batch_sql

    lines = """
SELECT v.version_id, v.station_id, l.line FROM obs_lines AS l JOIN v ON l.version_id = v.version_id
"""
    per_version = summary_sql(f"({typed_rows_sql(lines, 'version_id, station_id')}) AS t", ("version_id",))
    newest = f"""
SELECT p.* EXCLUDE (version_id) FROM ({per_version}) AS p JOIN v ON v.version_id = p.version_id
QUALIFY row_number() OVER (PARTITION BY p.station_id, p.date ORDER BY v.last_modified DESC, v.version_id DESC) = 1
"""
    return f"""
WITH v AS (
  SELECT * FROM ({versions_health_sql()}) AS h
  WHERE last_modified > TIMESTAMPTZ '2024-10-14 00:01:00+00' AND n_bad = 0
),
batch AS ({checked_batch_sql(newest)})
SELECT d.* FROM daily_weather AS d
WHERE NOT EXISTS (SELECT 1 FROM batch AS b WHERE b.station_id = d.station_id AND b.date = d.date)
UNION ALL
SELECT * FROM batch
"""


# The stored table after streaming every version written since the last run, in DuckDB SQL.
REFRESH_STREAM_SQL = _refresh_stream_sql()
