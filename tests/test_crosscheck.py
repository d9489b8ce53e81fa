"""Every query that plain SQL can state, compared with that SQL run in DuckDB."""

import collections
import datetime as dt
import decimal

import duckdb
import pytest

from stationlake.operators import climate, history, lines, manifest, quality, series, summary
from stationlake.plans import folder, jobs
from stationlake.streaming import refresh_stream, version_feed

TABLES = ["file_versions", "obs_lines", "hourly_obs", "daily_weather"]

CASES = {
    "daily_summary": (folder.daily_summary, summary.DAILY_SUMMARY_SQL),
    "thin_days": (folder.thin_days, summary.THIN_DAYS_SQL),
    "file_manifest": (folder.file_manifest, manifest.FILE_MANIFEST_SQL),
    "snapshot_as_of": (folder.snapshot_as_of, manifest.SNAPSHOT_AS_OF_SQL),
    "changed_files": (folder.changed_files, manifest.CHANGED_FILES_SQL),
    "manifest_stats": (folder.manifest_stats, manifest.MANIFEST_STATS_SQL),
    "skipped_objects": (folder.skipped_objects, manifest.SKIPPED_OBJECTS_SQL),
    "station_files": (folder.station_files, manifest.STATION_FILES_SQL),
    "extract_lines": (folder.extract_lines, lines.EXTRACT_LINES_SQL),
    "stage_hourly": (folder.stage_hourly, lines.STAGE_HOURLY_SQL),
    "version_stats": (folder.version_stats, lines.VERSION_STATS_SQL),
    "malformed_lines": (folder.malformed_lines, lines.MALFORMED_LINES_SQL),
    "refresh_batch": (folder.refresh_batch, jobs.REFRESH_BATCH_SQL),
    "refresh": (folder.refresh, jobs.REFRESH_SQL),
    "refresh_all_years": (folder.refresh_all_years, jobs.REFRESH_ALL_YEARS_SQL),
    "affected_years": (folder.affected_years, jobs.AFFECTED_YEARS_SQL),
    "backfill": (folder.backfill, jobs.BACKFILL_SQL),
    "refresh_changes": (folder.refresh_changes, jobs.REFRESH_CHANGES_SQL),
    "stale_rows": (folder.stale_rows, jobs.STALE_ROWS_SQL),
    "reconcile_summary": (folder.reconcile_summary, jobs.RECONCILE_SUMMARY_SQL),
    "rebuild_as_of": (folder.rebuild_as_of, jobs.REBUILD_AS_OF_SQL),
    "validate_summary": (folder.validate_summary, folder.VALIDATE_SUMMARY_SQL),
    "key_conflicts": (folder.key_conflicts_query, folder.KEY_CONFLICTS_SQL),
    "untouched_rows": (folder.untouched_rows_query, folder.UNTOUCHED_ROWS_SQL),
    "upsert_summary": (folder.upsert_summary, folder.UPSERT_SUMMARY_SQL),
    "summary_table": (folder.summary_table, folder.SUMMARY_TABLE_SQL),
    "read_station_range": (folder.read_station_range, folder.READ_STATION_RANGE_SQL),
    "duplicate_readings": (folder.duplicate_readings, folder.DUPLICATE_READINGS_SQL),
    "missing_value_rates": (folder.missing_value_rates, folder.MISSING_VALUE_RATES_SQL),
    "station_day_counts": (folder.station_day_counts, quality.STATION_DAY_COUNTS_SQL),
    "station_year_coverage": (folder.station_year_coverage, quality.STATION_YEAR_COVERAGE_SQL),
    "station_last_seen": (folder.station_last_seen, quality.STATION_LAST_SEEN_SQL),
    "damaged_versions": (folder.damaged_versions, history.DAMAGED_VERSIONS_SQL),
    "late_days": (folder.late_days, history.LATE_DAYS_SQL),
    "version_feed": (folder.version_feed, version_feed.VERSION_FEED_SQL),
    "refresh_stream": (folder.refresh_stream, refresh_stream.REFRESH_STREAM_SQL),
    "revised_days": (folder.revised_days, history.REVISED_DAYS_SQL),
    "refresh_catch_up": (folder.refresh_catch_up, jobs.REFRESH_CATCH_UP_SQL),
    "backfill_by_year": (folder.backfill_by_year, jobs.BACKFILL_BY_YEAR_SQL),
    "insert_summary": (folder.insert_summary, folder.INSERT_SUMMARY_SQL),
    "station_gaps": (folder.station_gaps, quality.STATION_GAPS_SQL),
    "reload_year": (folder.reload_year, jobs.RELOAD_YEAR_SQL),
    "refresh_monthly": (folder.refresh_monthly, jobs.REFRESH_MONTHLY_SQL),
    "summary_drift": (folder.summary_drift, jobs.SUMMARY_DRIFT_SQL),
    "climate_anomalies": (folder.climate_anomalies, climate.CLIMATE_ANOMALIES_SQL),
    "wind_rose": (folder.wind_rose, climate.WIND_ROSE_SQL),
    "climate_indices": (folder.climate_indices, series.CLIMATE_INDICES_SQL),
    "rain_events": (folder.rain_events, series.RAIN_EVENTS_SQL),
    "hourly_series": (folder.hourly_series, series.HOURLY_SERIES_SQL),
    "suspect_readings": (folder.suspect_readings, series.SUSPECT_READINGS_SQL),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    path = data_dir / scale
    if not path.exists():
        pytest.skip(f"no {scale} tables")
    query, sql = CASES[name]
    try:
        expected = _bag(_duck(path, sql))
    except duckdb.Error:
        expected = None
    if expected is None:
        with pytest.raises(Exception, match="table rules|malformed line|impossible date|keys already stored"):
            query(spark, str(path)).collect()
    else:
        assert _bag(query(spark, str(path)).collect()) == expected
