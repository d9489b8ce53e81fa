"""Jobs and reports over a small made-up bucket, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from stationlake.plans import folder
from stationlake.schema import HOURLY_SCHEMA, LINES_SCHEMA, LISTING_SCHEMA, SUMMARY_SCHEMA

A, B, DASHBOARD = "100001-99999", "100002-99999", folder.DASHBOARD_STATION
KEY_A, KEY_B = (f"isd-lite/data/2024/{station}-2024.gz" for station in (A, B))
OTHER = "isd-lite/data/format.txt"


def october(day):
    return dt.date(2024, 10, day)


def at(day, hour=12):
    return dt.datetime(2024, 10, day, hour, tzinfo=dt.timezone.utc)


def day(value, date, records=4):
    return [f"2024 10 {date:02d} {hour:02d} {value} 1 1 1 1 1 1 1" for hour in range(records)]


# version_id: object, time written, lines
VERSIONS = {
    1: (KEY_A, at(10), day(10, 1) + day(10, 3)),
    2: (KEY_A, at(12), day(11, 1) + ["cut off"]),
    3: (KEY_A, at(14), day(20, 1) + day(10, 2) + day(10, 3, records=3) + day(7, 4)),
    4: (KEY_B, at(1), day(5, 1)),
    5: (OTHER, at(1), []),
}


def summary(station, date, temperature):
    one = Decimal(1)
    return (station, date, 4, *[Decimal(temperature)] * 3, *[one] * 10, 1, *[one] * 6)


STORED = {
    (A, dt.date(2023, 6, 1)): 3,
    (A, october(1)): 10,
    (A, october(3)): 10,
    (A, october(4)): 7,
    (B, october(1)): 4,
    (DASHBOARD, dt.date(2022, 12, 31)): 1,
    (DASHBOARD, dt.date(2023, 1, 1)): 2,
    (DASHBOARD, dt.date(2023, 12, 31)): 3,
}
REFRESHED = {(A, october(1)): 20, (A, october(2)): 10, (A, october(4)): 7}


@pytest.fixture(scope="module")
def bucket(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bucket"))
    listing = [(version, key, written, 1) for version, (key, written, _) in VERSIONS.items()]
    lines = [(version, line) for version, (_, _, own) in VERSIONS.items() for line in own]
    hours = [(A, 2024, 10, 1, hour, 20, *[1] * 7) for hour in range(4)]
    hours += [(B, 2024, 10, 5, hour, 20, *[1] * 7) for hour in range(4)] + [(B, 2024, 10, 5, 0, None, *[1] * 7)]
    stored = [summary(*key, temperature) for key, temperature in STORED.items()]
    tables = {
        "file_versions": (listing, LISTING_SCHEMA),
        "obs_lines": (lines, LINES_SCHEMA),
        "hourly_obs": (hours, HOURLY_SCHEMA),
        "daily_weather": (stored, SUMMARY_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(frame, *columns):
    return sorted(tuple(row) for row in frame.select(*columns or frame.columns).collect())


def temperatures(frame):
    found = frame.select("station_id", "date", "air_temperature_max").collect()
    assert len({row[:2] for row in found}) == len(found)
    return {(row.station_id, row.date): int(row.air_temperature_max) for row in found}


def test_versions_of_files(spark, bucket):
    assert rows(folder.station_files(spark, bucket), "object_key", "station_id", "year") == [(KEY_A, A, 2024), (KEY_B, B, 2024)]
    stats = rows(folder.version_stats(spark, bucket), "version_id", "n_lines", "n_bad", "n_days")
    assert stats == [(1, 8, 0, 2), (2, 5, 1, 1), (3, 15, 0, 4), (4, 4, 0, 1), (5, 0, 0, 0)]
    damaged = folder.damaged_versions(spark, bucket)
    assert rows(damaged, "version_id", "object_key", "n_bad", "replaced_by", "is_current") == [(2, KEY_A, 1, 3, False)]
    assert rows(folder.late_days(spark, bucket)) == [(KEY_A, 3, october(2), 4)]
    revised = rows(folder.revised_days(spark, bucket), "station_id", "date", "change")
    assert revised == [(A, october(1), "changed"), (A, october(2), "added"), (A, october(3), "removed"), (A, october(4), "added")]


def test_coverage_of_stations(spark, bucket):
    counts = rows(folder.station_day_counts(spark, bucket))
    assert counts == [(A, october(d), n, n, 1) for d, n in ((1, 4), (2, 4), (3, 3), (4, 4))] + [(B, october(1), 4, 4, 1)]
    assert rows(folder.station_year_coverage(spark, bucket)) == [(A, 2024, 4, 3), (B, 2024, 1, 1)]
    seen = folder.station_last_seen(spark, bucket).selectExpr("station_id", "n_files", "string(last_modified)", "last_date")
    assert rows(seen) == [(A, 1, "2024-10-14 12:00:00", october(4)), (B, 1, "2024-10-01 12:00:00", october(1))]


def test_quality_of_staged_rows(spark, bucket):
    assert rows(folder.duplicate_readings(spark, bucket)) == [(B, 2024, 10, 5, 0, 2, 2)]
    missing = rows(folder.missing_value_rates(spark, bucket))
    assert len(missing) == 16 and [row for row in missing if row[3]] == [(B, "air_temperature", 5, 1, 0.2)]


def test_keys_of_staged_rows(spark, bucket):
    assert temperatures(folder.key_conflicts_query(spark, bucket)) == {(A, october(1)): 20}
    untouched = {key: value for key, value in STORED.items() if key != (A, october(1))}
    assert temperatures(folder.untouched_rows_query(spark, bucket)) == untouched
    assert temperatures(folder.upsert_summary(spark, bucket)) == untouched | {(A, october(1)): 20, (B, october(5)): 20}


def test_what_a_daily_run_does(spark, bucket):
    assert temperatures(folder.refresh_batch(spark, bucket)) == REFRESHED
    assert temperatures(folder.refresh_all_years(spark, bucket)) == STORED | REFRESHED
    changes = rows(folder.refresh_changes(spark, bucket))
    assert changes == [(A, october(1), "update"), (A, october(2), "insert"), (A, october(3), "stale"), (A, october(4), "same")]
    assert rows(folder.stale_rows(spark, bucket), "station_id", "date", "n_now") == [(A, october(3), 3)]


def test_stored_rows_against_the_files(spark, bucket):
    past = {(A, october(1)): 10, (A, october(3)): 10, (B, october(1)): 5}  # the damaged version is passed over
    assert temperatures(folder.rebuild_as_of(spark, bucket)) == past
    wrong = {key for key in STORED if key != (A, october(4))} | {(A, october(2))}
    assert set(rows(folder.reconcile_summary(spark, bucket), "station_id", "date")) == wrong
    days = temperatures(folder.read_station_range(spark, bucket))
    assert days == {(DASHBOARD, dt.date(2023, 1, 1)): 2, (DASHBOARD, dt.date(2023, 12, 31)): 3}
