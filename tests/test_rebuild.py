"""Rebuilding the summary as of a past moment, from made-up versions of two station files."""

import datetime as dt

from stationlake.plans import jobs
from stationlake.schema import LINES_SCHEMA, LISTING_SCHEMA


def at(hour):
    return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)


def day(value):
    return [f"2024 02 28 {hour:02d} {value} 1 1 1 1 1 1 1" for hour in range(4)]


def test_only_damaged_files_are_parsed_further_back(spark, monkeypatch):
    a, b, c = (f"isd-lite/data/2024/10000{i}-99999-2024.gz" for i in range(3))
    uploads = [
        (1, a, at(1), day(1)), (2, a, at(2), day(2)), (3, a, at(3), day(3)), (4, a, at(9), day(9)),
        (5, b, at(1), day(5)), (6, b, at(2), day(6)), (7, b, at(3), ["broken"]), (8, b, at(3), day(8) + ["1 2"]),
        (9, c, at(1), [""]),
    ]
    listing = spark.createDataFrame([(v, key, when, 1) for v, key, when, _ in uploads], LISTING_SCHEMA)
    lines = spark.createDataFrame([(v, line) for v, _, _, text in uploads for line in text], LINES_SCHEMA)
    parsed, partials = [], jobs.version_partials

    def noted(versions, lines):
        parsed.append(sorted(row.version_id for row in versions.collect()))
        return partials(versions, lines)

    monkeypatch.setattr(jobs, "version_partials", noted)
    found = {row.station_id: int(row.air_temperature_max) for row in jobs.rebuild_as_of(listing, lines, at(5)).collect()}
    assert found == {"100000-99999": 3, "100001-99999": 6}
    # Versions 1 and 2 of the first file and 5 of the second one are older than a clean one.
    assert parsed == [[3, 8, 9], [7], [6]]
    assert jobs.rebuild_as_of(listing, lines, at(0)).count() == 0
