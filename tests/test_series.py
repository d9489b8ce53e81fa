"""Climate indices, rain events, regular series and suspect readings of made-up stations."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stationlake.functions.numbers import rounded_ratio
from stationlake.operators import series
from stationlake.schema import HOURLY_SCHEMA, SUMMARY_SCHEMA

A, B = "100001-99999", "100002-99999"


def hourly(spark, readings):
    """Rows of (station, day and hour, temperature, one-hour rain); other readings are missing."""
    rows = [(s, 2024, 2, d, h, t, None, None, None, None, None, rain, None) for s, (d, h), t, rain in readings]
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


def at(day, hour):
    return dt.datetime(2024, 2, day, hour)


def plain(moment):
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_climate_indices(spark):
    def row(date, low, high):
        values = {"station_id": A, "date": date, "n_records": 4, "air_temperature_min": low, "air_temperature_max": high}
        return tuple(Decimal(v) if name.startswith("air") and v is not None else v for name in SUMMARY_SCHEMA.fieldNames() for v in [values.get(name)])

    # Frost on 1 to 3 January, not on the 4th; the 6th isn't stored, so 5 and 7 are runs of one day.
    days = [(1, -10, 5), (2, -1, -1), (3, -5, 7), (4, 0, 8), (5, -2, 9), (7, -2, 260), (8, None, None), (9, 201, 251), (10, 1, 2), (11, 1, 3), (12, 1, 4)]
    rows = [row(dt.date(2023, 1, d), low, high) for d, low, high in days]
    # The run over New Year counts in each year on its own.
    rows += [row(dt.date(2023, 12, 31), -1, 0), row(dt.date(2024, 1, 1), -1, 0)]
    found = {r.year: r for r in series.climate_indices(spark.createDataFrame(rows, SUMMARY_SCHEMA)).collect()}
    first = found[2023]
    assert (first.n_days, first.frost_days, first.ice_days, first.summer_days, first.tropical_nights) == (12, 6, 1, 2, 1)
    # Nine tenths of the eleven January maxima are at most 251, so only the 7th is warm.
    assert (first.warm_days, first.longest_frost, first.longest_warm) == (1, 3, 1)
    assert (first.highest, first.lowest) == (260, -10) and (found[2024].frost_days, found[2024].longest_frost) == (1, 1)


def test_rain_events(spark):
    rain = [((1, 20), 3), ((1, 20), 5), ((2, 2), 1), ((2, 9), 2), ((2, 10), -1), ((2, 15), 0), ((3, 0), None)]
    rows = [(A, when, 0, amount) for when, amount in rain] + [(B, (2, 3), 0, 7), (B, (2, None), 0, 99), (B, (2, 24), 0, 99)]
    found = series.rain_events(hourly(spark, rows)).collect()
    events = sorted((r.station_id, plain(r.start_hour), plain(r.end_hour), r.n_hours, r.total, r.peak) for r in found)
    # Six hours after 20:00 belong to the event, seven after 2:00 don't.
    assert events == [(A, at(1, 20), at(2, 2), 2, 6, 5), (A, at(2, 9), at(2, 9), 1, 2, 2), (B, at(2, 3), at(2, 3), 1, 7, 7)]


def test_hourly_series(spark):
    rows = [(A, (1, 0), 10, None), (A, (1, 0), 11, None), (A, (1, 3), 0, None), (A, (1, 2), None, None), (A, (1, 10), 4, None), (A, (1, 12), None, None)]
    found = {plain(r.hour_start): (r.n_rows, r.air_temperature) for r in series.hourly_series(hourly(spark, rows)).collect()}
    assert found == {
        at(1, 0): (2, Decimal("10.5")), at(1, 1): (0, Decimal("7")), at(1, 2): (1, Decimal("3.5")), at(1, 3): (1, 0), at(1, 10): (1, 4),
    }


def test_hourly_series_of_readings_with_gaps_of_their_own(spark):
    # (hour, temperature, dew point): each reading is filled between its own values, also across hours that only the other has.
    readings = [(0, 1, None), (2, None, -6), (3, None, -7), (6, 2, None), (9, None, -1), (16, 5, None), (None, 9, 9), (24, 9, 9)]
    rows = [(A, 2024, 2, 1, h, t, dew, None, None, None, None, None, None) for h, t, dew in readings]
    found = {plain(r.hour_start).hour: (r.n_rows, r.air_temperature, r.dew_point) for r in series.hourly_series(spark.createDataFrame(rows, HOURLY_SCHEMA)).collect()}
    tens = {0: "1", 1: "1.16667", 2: "1.33333", 3: "1.5", 4: "1.66667", 5: "1.83333", 6: "2", 16: "5"}
    dews = {2: "-6", 3: "-7", 4: "-6", 5: "-5", 6: "-4", 7: "-3", 8: "-2", 9: "-1"}
    value = lambda of, hour: Decimal(of[hour]) if hour in of else None
    assert found == {h: (int(h in (0, 2, 3, 6, 9, 16)), value(tens, h), value(dews, h)) for h in tens.keys() | dews.keys()}


def test_hourly_series_sorts_a_station_once(spark):
    plan = series.hourly_series(hourly(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "Join" not in plan


@pytest.mark.parametrize("hour", [3, None, 24])
def test_hourly_series_refuses_impossible_dates_at_any_hour(spark, hour):
    rows = hourly(spark, [(A, (30, hour), 1, None)])
    with pytest.raises(Exception, match="impossible date"):
        series.hourly_series(rows).collect()
    with pytest.raises(Exception, match="impossible date"):
        series.rain_events(rows).collect()


def test_means_of_totals_too_large_for_bigints(spark):
    numbers = [(3 * 10**18 + 1, 10**8, "30000000000"), (-5, 2, "-2.5"), (-1, 3, "-0.3"), (1, 0, None), (None, 1, None)]
    rows = spark.createDataFrame([(total, count) for total, count, _ in numbers], "total bigint, count bigint")
    found = [row.x for row in rows.select(rounded_ratio(F.col("total"), F.col("count"), 1).alias("x")).collect()]
    assert found == [x and Decimal(x) for _, _, x in numbers]


def test_suspect_readings(spark):
    usual = [(A, (d, 0), 10 + d % 5, None) for d in range(1, 29)]
    # Quarters of the 31 readings are 11 and 14, so 2 and 23 are still usual.
    odd = [(A, (7, 3), 23, None), (A, (8, None), 24, None), (A, (8, None), 24, None)]
    found = [tuple(r) for r in series.suspect_readings(hourly(spark, usual + odd + [(B, (1, 1), 500, None)])).collect()]
    assert found == [(A, dt.date(2024, 2, 8), None, "air_temperature", 24, 2, 23, 2)]
