"""Every job and report, run over a folder of tables with the standard run parameters.

The folder holds ``file_versions`` (the bucket listing), ``obs_lines`` (the
lines of each stored version), ``hourly_obs`` (typed staging rows) and
``daily_weather`` (the stored summary). Each function takes the session and
the folder and returns a DataFrame. Jobs that write work on a copy of the
stored summary in the session's shared folder, so the source folder is only
ever read.

The standard parameters describe one daily run: at 00:01 UTC on 2024-10-15,
looking back 24 hours, over the current year's folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import climate, compaction, history, manifest as mf, quality, series
from stationlake.operators.checks import violations
from stationlake.operators.compare import key_conflicts, untouched_rows
from stationlake.operators.lines import lines_of, malformed, version_line_stats
from stationlake.operators.partials import version_partials
from stationlake.operators.summary import DAILY_SUMMARY_SQL
from stationlake.operators.summary import daily_summary as summarise
from stationlake.operators.summary import thin_days as thin
from stationlake.plans import jobs
from stationlake.session import configure, scratch_path
from stationlake.sinks.scratch import is_directory, materialize
from stationlake.sinks.summary_table import SummaryTable
from stationlake.sources import tables
from stationlake.streaming import refresh_stream as rs
from stationlake.streaming import summary_history as sh
from stationlake.streaming import version_feed as vf

# Standard run parameters.
AS_OF = "2024-10-15T00:01:00+00:00"
LOOKBACK = dt.timedelta(hours=24)
RUN_YEARS = (2024,)
ALL_YEARS = (2020, 2021, 2022, 2023, 2024)
RELOADED_YEAR = 2023
PAST_MOMENT = "2024-10-13T00:00:00+00:00"
CATCH_UP_RUNS = (
    "2024-10-12T00:01:00+00:00",
    "2024-10-13T00:01:00+00:00",
    "2024-10-14T00:01:00+00:00",
    "2024-10-15T00:01:00+00:00",
)
STREAM_AFTER = "2024-10-14T00:01:00+00:00"
DASHBOARD_STATION = "990441-99999"
DASHBOARD_FIRST_DAY = dt.date(2023, 1, 1)
DASHBOARD_LAST_DAY = dt.date(2023, 12, 31)


def _inputs(spark: SparkSession, folder: str):
    configure(spark)
    return tables.read_listing(spark, folder), tables.read_lines(spark, folder)


def _working_copy(spark: SparkSession, folder: str, purpose: str) -> SummaryTable:
    """A table of its own that starts with the folder's stored summary; only years it changes are written."""
    table = _new_table(spark, purpose)
    table.share(tables.table_path(folder, tables.SUMMARY_TABLE))
    return table


def _new_table(spark: SparkSession, purpose: str) -> SummaryTable:
    return SummaryTable(spark, scratch_path(spark, purpose))


# --- Listing -----------------------------------------------------------------------


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every object with its current version, folder year, file name and station."""
    listing, _ = _inputs(spark, folder)
    return mf.file_manifest(listing)


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The bucket as it stood at the standard past moment."""
    listing, _ = _inputs(spark, folder)
    return mf.snapshot_as_of(listing, PAST_MOMENT)


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Station files of the run year changed within the look-back."""
    listing, _ = _inputs(spark, folder)
    return mf.changed_files(listing, AS_OF, LOOKBACK, RUN_YEARS).drop("year")


def manifest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Station files found and changed per year folder, with their size in MB."""
    listing, _ = _inputs(spark, folder)
    return mf.manifest_stats(listing, AS_OF, LOOKBACK)


def skipped_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Listed objects the jobs skip, with the reason."""
    listing, _ = _inputs(spark, folder)
    return mf.skipped_objects(listing)


def station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each station file with the station ID and year in its name."""
    listing, _ = _inputs(spark, folder)
    return mf.station_files(listing)


# --- Lines ---------------------------------------------------------------------------


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every current station file, tagged with station and folder year."""
    listing, lines = _inputs(spark, folder)
    files = mf.current_station_files(listing)
    return lines_of(files, lines, ("station_id", "year", "object_key")).select(
        "station_id", "year", "object_key", "line"
    )


def stage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hourly rows of every current station file, written as the run's staging table."""
    listing, lines = _inputs(spark, folder)
    staged, _ = materialize(jobs.stage_hourly(listing, lines), "staging-hourly")
    return staged


def version_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, malformed lines and observed days of every stored version."""
    listing, lines = _inputs(spark, folder)
    versions = listing.dropDuplicates(["version_id"]).select("version_id", "object_key", "last_modified")
    return version_line_stats(versions, lines)


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every station-file version that cannot be loaded, with the reason,
    written to a quarantine table."""
    listing, lines = _inputs(spark, folder)
    versions = mf.station_versions(listing)
    failing = malformed(lines_of(versions, lines, ("object_key",))).select(
        "version_id", "object_key", "line", "reason"
    )
    quarantined, _ = materialize(failing, "quarantine")
    return quarantined


def _staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder; later steps read the written copy."""
    staged, _ = materialize(df, purpose)
    return staged


def _all_version_partials(spark: SparkSession, folder: str):
    listing, lines = _inputs(spark, folder)
    versions = _staged(mf.station_versions(listing), "station-versions")
    return listing, versions, _staged(version_partials(versions, lines), "version-partials")


def damaged_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Damaged station-file versions and the clean version that replaced each."""
    listing, versions, partials = _all_version_partials(spark, folder)
    current = mf.current_station_files(listing)
    return history.damaged_versions(versions, partials, current)


def late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days first delivered by a later version of a station file."""
    _, versions, partials = _all_version_partials(spark, folder)
    return history.late_days(versions, partials)


def revised_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose summary changed between a file's previous clean and current version."""
    listing, versions, partials = _all_version_partials(spark, folder)
    current = mf.current_station_files(listing)
    return history.revised_days(versions, partials, current)


def _current_partials(spark: SparkSession, folder: str):
    listing, lines = _inputs(spark, folder)
    files = _staged(mf.current_station_files(listing), "current-files")
    return files, _staged(version_partials(files, lines), "current-partials")


def station_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per station and day across all current station files."""
    _, partials = _current_partials(spark, folder)
    return quality.station_day_counts(partials)


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Days observed and days summarised per station and calendar year."""
    _, partials = _current_partials(spark, folder)
    return quality.station_year_coverage(partials)


def station_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: files, latest change and latest day with a reading."""
    files, partials = _current_partials(spark, folder)
    return quality.station_last_seen(files, partials)


def compact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's station files in batches of 500, written together; returns the plan."""
    listing, lines = _inputs(spark, folder)
    files = mf.current_station_files(listing).join(
        mf.file_manifest(listing).select("object_key", "file_name"), "object_key"
    )
    return compaction.compact(files, lines, scratch_path(spark, "compacted"))


# --- Staged hourly rows -------------------------------------------------------------


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary of the staged hourly rows."""
    configure(spark)
    return summarise(tables.read_hourly(spark, folder))


def thin_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days the summary drops for having three records or fewer."""
    configure(spark)
    return thin(tables.read_hourly(spark, folder)).select(
        "station_id", "date", F.col("n_records").cast("bigint"), F.col("n_rows").cast("bigint")
    )


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station hours reported more than once in the staged rows."""
    configure(spark)
    return quality.duplicate_readings(tables.read_hourly(spark, folder))


def missing_value_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per station and reading in the staged rows."""
    configure(spark)
    return quality.missing_value_rates(tables.read_hourly(spark, folder))


def validate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Table-rule violations of the staged rows' summary."""
    configure(spark)
    return violations(summarise(tables.read_hourly(spark, folder)))


def key_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows whose key is already stored."""
    configure(spark)
    batch = summarise(tables.read_hourly(spark, folder))
    return key_conflicts(batch, tables.read_summary(spark, folder))


def untouched_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows an upsert of the staged rows' summary leaves alone."""
    configure(spark)
    batch = summarise(tables.read_hourly(spark, folder))
    return untouched_rows(tables.read_summary(spark, folder), batch)


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """The staged rows' summary stored as a new year-partitioned table, read back."""
    configure(spark)
    table = _new_table(spark, "summary-table")
    table.create(summarise(tables.read_hourly(spark, folder)))
    return table.read()


def upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after upserting the staged rows' summary."""
    configure(spark)
    table = _working_copy(spark, folder, "upsert-summary")
    table.upsert(summarise(tables.read_hourly(spark, folder)))
    return table.read()


def insert_summary(spark: SparkSession, folder: str, hourly: DataFrame | None = None) -> DataFrame:
    """The stored table after a strict insert of the summary of ``hourly``, by default the staged rows.

    Fails, leaving the table unchanged, when any key is already stored.
    """
    configure(spark)
    table = _working_copy(spark, folder, "insert-summary")
    table.insert(summarise(tables.read_hourly(spark, folder) if hourly is None else hourly))
    return table.read()


def climate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean temperatures against each station's normal for the calendar month."""
    configure(spark)
    return climate.climate_anomalies(tables.read_summary(spark, folder))


def climate_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Frost, summer and warm days, tropical nights and the longest runs per station and year."""
    configure(spark)
    return series.climate_indices(tables.read_summary(spark, folder))


def _current_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every current station file, parsed once for reports that use them more than once."""
    listing, lines = _inputs(spark, folder)
    return _staged(jobs.stage_hourly(listing, lines), "current-hours")


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per station as events with duration, total and peak."""
    return series.rain_events(_current_hours(spark, folder))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """A regular hourly series per station, with short gaps filled."""
    listing, lines = _inputs(spark, folder)
    return series.hourly_series(jobs.stage_hourly(listing, lines))


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far outside a station's usual range for the time of year."""
    return series.suspect_readings(_current_hours(spark, folder))


def station_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage and the longest run of missing days per station and year of the stored summary."""
    configure(spark)
    return quality.station_gaps(tables.read_summary(spark, folder))


def read_station_range(spark: SparkSession, folder: str) -> DataFrame:
    """One station's stored days over a date range, as a dashboard reads them."""
    configure(spark)
    table = _working_copy(spark, folder, "dashboard")
    return table.read_station(DASHBOARD_STATION, DASHBOARD_FIRST_DAY, DASHBOARD_LAST_DAY)


# --- Jobs over the bucket ---------------------------------------------------------------


def refresh_batch(spark: SparkSession, folder: str) -> DataFrame:
    """New summaries of the standard daily run, before they are merged."""
    listing, lines = _inputs(spark, folder)
    return jobs.refresh_batch(listing, lines, AS_OF, LOOKBACK, RUN_YEARS)


def refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after the standard daily run."""
    listing, lines = _inputs(spark, folder)
    table = _working_copy(spark, folder, "refresh")
    jobs.refresh(listing, lines, table, AS_OF, LOOKBACK, RUN_YEARS)
    return table.read()


def refresh_files(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """The stored table after the standard daily run on the gzip files below ``bucket``."""
    configure(spark)
    table = _working_copy(spark, folder, "refresh-files")
    jobs.refresh_files(bucket, table, AS_OF, LOOKBACK, RUN_YEARS)
    return table.read()


def refresh_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly table after the standard daily run."""
    listing, lines = _inputs(spark, folder)
    table = _working_copy(spark, folder, "refresh-monthly")
    jobs.refresh(listing, lines, table, AS_OF, LOOKBACK, RUN_YEARS)
    return jobs.store_monthly(table, scratch_path(spark, "monthly"))


def reload_year(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after one of its years was loaded afresh."""
    listing, lines = _inputs(spark, folder)
    table = _working_copy(spark, folder, "reload-year")
    jobs.reload_year(listing, lines, table, RELOADED_YEAR)
    return table.read()


def summary_history(spark: SparkSession, folder: str, landing: str) -> DataFrame:
    """Every value the daily summary ever had with the time it was valid, from the files that landed below ``landing``."""
    listing, _ = _inputs(spark, folder)
    store = sh.history_store(spark, scratch_path(spark, "history"))
    work = scratch_path(spark, "history-stream")
    stream = sh.landed_lines(spark, landing)
    sh.start_history_stream(stream, listing, store, f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return sh.summary_periods(store.read())


def summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the stored means moved between the last two daily runs over every year."""
    listing, lines = _inputs(spark, folder)
    table = _working_copy(spark, folder, "summary-drift")
    first, second = CATCH_UP_RUNS[-2:]
    jobs.refresh_catch_up(listing, lines, table, [first], LOOKBACK, ALL_YEARS)
    before = _staged(table.read(), "summary-before")
    jobs.refresh_catch_up(listing, lines, table, [second], LOOKBACK, ALL_YEARS)
    return climate.summary_drift(before, table.read())


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and mean speed of the wind by compass point at every station."""
    listing, lines = _inputs(spark, folder)
    return climate.wind_rose(jobs.stage_hourly(listing, lines))


def refresh_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after a daily run over every year folder."""
    listing, lines = _inputs(spark, folder)
    table = _working_copy(spark, folder, "refresh-all-years")
    jobs.refresh(listing, lines, table, AS_OF, LOOKBACK, ALL_YEARS)
    return table.read()


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the standard daily run does to each affected key."""
    listing, lines = _inputs(spark, folder)
    stored = tables.read_summary(spark, folder)
    return jobs.refresh_changes(listing, lines, stored, AS_OF, LOOKBACK, RUN_YEARS)


def stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored days the standard daily run keeps although their file dropped them."""
    listing, lines = _inputs(spark, folder)
    stored = tables.read_summary(spark, folder)
    return jobs.stale_rows(listing, lines, stored, AS_OF, LOOKBACK, RUN_YEARS)


def affected_years(spark: SparkSession, folder: str) -> DataFrame:
    """Summary partitions the standard daily run rewrites."""
    listing, lines = _inputs(spark, folder)
    return jobs.affected_years(listing, lines, AS_OF, LOOKBACK, RUN_YEARS)


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A new table loaded with every year, insert-only, read back."""
    listing, lines = _inputs(spark, folder)
    table = _new_table(spark, "backfill")
    jobs.backfill(listing, lines, table, ALL_YEARS)
    return table.read()


def backfill_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """A new table loaded by one insert-only run per year, in order, read back."""
    listing, lines = _inputs(spark, folder)
    table = _new_table(spark, "backfill-by-year")
    jobs.backfill_by_year(listing, lines, table, ALL_YEARS)
    return table.read()


def rebuild_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every year's summary as the bucket stood at the standard past moment."""
    listing, lines = _inputs(spark, folder)
    return jobs.rebuild_as_of(listing, lines, PAST_MOMENT)


def refresh_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after replaying four missed daily runs in order."""
    listing, lines = _inputs(spark, folder)
    table = _working_copy(spark, folder, "catch-up")
    jobs.refresh_catch_up(listing, lines, table, CATCH_UP_RUNS, LOOKBACK, RUN_YEARS)
    return table.read()


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Disagreements between the stored summary and a rebuild from the current files."""
    listing, lines = _inputs(spark, folder)
    return jobs.reconcile_summary(listing, lines, tables.read_summary(spark, folder))


# --- Streams -------------------------------------------------------------------------------


def _listing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's listing table as a stream, whether it is one file or a folder of files."""
    path = tables.table_path(folder, tables.LISTING_TABLE)
    if is_directory(spark, path):
        return vf.listing_stream(spark, path)
    return vf.listing_stream(spark, folder, f"{tables.LISTING_TABLE}.parquet")


def version_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The listing streamed into a feed of new station-file versions, read back."""
    configure(spark)
    feed_path = scratch_path(spark, "version-feed")
    stream = _listing_stream(spark, folder)
    query = vf.start_version_feed(stream, feed_path, scratch_path(spark, "version-feed-checkpoint"))
    query.awaitTermination()
    return vf.read_feed(spark, feed_path)


def refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after streaming every version written since the last run."""
    listing, lines = _inputs(spark, folder)
    table = _working_copy(spark, folder, "refresh-stream")
    stream = _listing_stream(spark, folder)
    query = rs.start_refresh_stream(
        stream,
        lines,
        table,
        scratch_path(spark, "stream-quarantine"),
        scratch_path(spark, "stream-checkpoint"),
        STREAM_AFTER,
    )
    query.awaitTermination()
    return table.read()


# --- Reports over the folder in DuckDB SQL, used to cross-check the Spark plans -----

# Table-rule violations of the staged rows' summary.
VALIDATE_SUMMARY_SQL = f"""
WITH b AS ({DAILY_SUMMARY_SQL})
SELECT 'station_id_length' AS rule, station_id, date FROM b WHERE length(station_id) NOT BETWEEN 12 AND 14
UNION ALL
SELECT 'null_key', station_id, date FROM b WHERE station_id IS NULL OR date IS NULL
UNION ALL
SELECT 'duplicate_key', station_id, date FROM b GROUP BY station_id, date HAVING count(*) > 1
"""

# Staged rows' summary rows whose key is already stored.
KEY_CONFLICTS_SQL = f"""
SELECT b.* FROM ({DAILY_SUMMARY_SQL}) AS b
WHERE EXISTS (SELECT 1 FROM daily_weather AS d WHERE d.station_id = b.station_id AND d.date = b.date)
"""

# Stored rows an upsert of the staged rows' summary leaves alone.
UNTOUCHED_ROWS_SQL = f"""
SELECT d.* FROM daily_weather AS d
WHERE NOT EXISTS (SELECT 1 FROM ({DAILY_SUMMARY_SQL}) AS b WHERE b.station_id = d.station_id AND b.date = d.date)
"""

# The stored table after upserting the staged rows' summary; fails on a rule violation.
UPSERT_SUMMARY_SQL = f"{UNTOUCHED_ROWS_SQL} UNION ALL {jobs.checked_batch_sql(DAILY_SUMMARY_SQL)}"

# The staged rows' summary stored as a new table; fails on a rule violation.
SUMMARY_TABLE_SQL = jobs.checked_batch_sql(DAILY_SUMMARY_SQL)

# One station's stored days in 2023.
READ_STATION_RANGE_SQL = """
SELECT * FROM daily_weather
WHERE station_id = '990441-99999' AND date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

# Station hours reported more than once in the staged rows.
DUPLICATE_READINGS_SQL = """
SELECT station_id, year, month, day, hour, sum(n) AS n_rows, count(*) AS n_distinct
FROM (SELECT *, count(*) AS n FROM hourly_obs WHERE hour IS NOT NULL GROUP BY ALL) AS r
GROUP BY station_id, year, month, day, hour
HAVING sum(n) > 1
"""

# Share of missing readings per station and reading in the staged rows.
MISSING_VALUE_RATES_SQL = """
SELECT station_id, measure, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
       count(*) FILTER (WHERE missing) / count(*) AS missing_share
FROM (
  SELECT station_id, unnest([
      {'measure': 'air_temperature', 'missing': air_temperature IS NULL},
      {'measure': 'dew_point', 'missing': dew_point IS NULL},
      {'measure': 'sea_lvl_pressure', 'missing': sea_lvl_pressure IS NULL},
      {'measure': 'wind_direction', 'missing': wind_direction IS NULL},
      {'measure': 'wind_speed', 'missing': wind_speed IS NULL},
      {'measure': 'sky_condition', 'missing': sky_condition IS NULL},
      {'measure': 'one_hour_precipitation', 'missing': one_hour_precipitation IS NULL},
      {'measure': 'six_hour_precipitation', 'missing': six_hour_precipitation IS NULL}
  ], recursive := true)
  FROM hourly_obs
) AS m
GROUP BY station_id, measure
"""

# The stored table after a strict insert of the staged rows' summary; fails on a stored key.
INSERT_SUMMARY_SQL = f"""
WITH b AS ({jobs.checked_batch_sql(DAILY_SUMMARY_SQL)})
SELECT * FROM daily_weather
UNION ALL
SELECT * FROM b
WHERE CASE WHEN EXISTS (SELECT 1 FROM b AS x JOIN daily_weather AS d
                        ON x.station_id = d.station_id AND x.date = d.date)
           THEN error('keys already stored') ELSE true END
"""
