import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stationlake.operators.climate import climate_anomalies, monthly_summary, summary_drift, wind_rose
from stationlake.operators.quality import station_gaps
from stationlake.schema import HOURLY_SCHEMA, SUMMARY_SCHEMA
from stationlake.sinks.summary_table import SummaryTable
from tests.conftest import rows


def stored(spark, *days):
    """Made-up summary rows: station, ISO date and mean temperature."""
    values = []
    for station, day, mean in days:
        row = dict.fromkeys(SUMMARY_SCHEMA.fieldNames())
        mean = None if mean is None else Decimal(mean)
        row |= {"station_id": station, "date": dt.date.fromisoformat(day), "n_records": 5, "air_temperature_avg": mean}
        values.append(tuple(row.values()))
    return spark.createDataFrame(values, SUMMARY_SCHEMA)


def test_each_day_counts_once_in_a_month(spark):
    days = stored(spark, ("a", "2024-01-01", "1"), ("a", "2024-01-31", "-2.00001"), ("a", "2024-02-01", None))
    found = monthly_summary(days).select("month", "n_days", "n_records", "air_temperature_avg")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows(found) == [(january, 2, 10, Decimal("-0.50001")), (february, 1, 5, None)]


def test_anomaly_is_the_distance_from_the_mean_of_the_years(spark):
    days = stored(
        spark, ("a", "2023-01-01", "10"), ("a", "2023-01-02", "20"), ("a", "2024-01-09", "5"), ("b", "2024-01-09", "7")
    )
    found = climate_anomalies(days).select("station_id", "month", "n_days", "n_years", "normal", "anomaly")
    assert rows(found) == [
        ("a", dt.date(2023, 1, 1), 2, 2, 10, 5),
        ("a", dt.date(2024, 1, 1), 1, 2, 10, -5),
        ("b", dt.date(2024, 1, 1), 1, 1, 7, 0),
    ]


def test_drift_tells_added_from_changed_days(spark):
    before = stored(spark, ("a", "2024-01-01", "1"), ("a", "2024-01-02", "1"), ("a", "2024-01-03", None))
    after = stored(
        spark, ("a", "2024-01-01", "4"), ("a", "2024-01-02", "1"), ("a", "2024-01-03", "9"), ("a", "2024-01-04", "2")
    )
    found = summary_drift(before, after).select(
        "n_days", "n_added", "n_changed", "air_temperature_shift", "dew_point_shift"
    )
    assert rows(found) == [(4, 1, 2, 3, None)]


def test_wind_sectors(spark):
    # Direction and speed of made-up readings; the last three don't count.
    winds = [(360, 10), (11, 30), (12, 5), (None, 0), (349, 20), (348, 1), (90, None), (None, 5), (361, 5)]
    hourly = spark.createDataFrame(
        [("a", *[None] * 7, direction, speed, *[None] * 3) for direction, speed in winds], HOURLY_SCHEMA
    )
    found = wind_rose(hourly).select("sector", "n_rows", F.round("share", 4), "wind_speed_avg")
    assert rows(found) == [("N", 3, 0.5, 20), ("NNE", 1, 0.1667, 5), ("NNW", 1, 0.1667, 1), ("calm", 1, 0.1667, 0)]


def test_gap_after_the_last_day_of_a_silent_station(spark):
    days = stored(spark, ("a", "2024-06-01", "1"), ("a", "2024-06-04", "1"), ("b", "2024-06-30", "1"))
    assert rows(station_gaps(days).select("station_id", "longest_gap")) == [("a", 26), ("b", 0)]


def test_reload_replaces_a_year_as_a_whole(spark, tmp_path):
    table = SummaryTable(spark, str(tmp_path / "weather"))
    old = stored(spark, ("100001-99999", "2022-12-31", "1"), ("100001-99999", "2023-01-01", "1"))
    table.create(old)
    fresh = stored(spark, ("100002-99999", "2023-05-01", "2"), ("100002-99999", "2024-01-01", "2"))
    for _ in range(2):
        assert table.reload_year(2023, fresh) == 1
        assert rows(table.read().select("station_id", F.year("date"))) == [("100001-99999", 2022), ("100002-99999", 2023)]
    assert table.reload_year(2023, fresh.where("false")) == 0
    assert rows(table.read().select(F.year("date"))) == [(2022,)]
