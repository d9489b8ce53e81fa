import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from stationlake.operators.lines import hourly_rows
from stationlake.operators.summary import daily_summary, thin_days
from stationlake.schema import HOURLY_SCHEMA, SUMMARY_COLUMNS

# Two invented station files; the expected rows follow from the summary rules.
F1_FILES = {
    "100001-99999": [
        "2024 02 28 00   -10   -50 10100   350    20     2     0 -9999",
        "2024 02 28 06     0   -40 10110    10    30     3    -1 -9999",
        "2024 02 28 12    25 -9999 10121   350    45 -9999     4 -9999",
        "2024 02 28 18     6   -31 -9999    10     0 -9999 -9999 -9999",
        "2024 02 29 00    11     1 10000    90    10     1     0     0",
        "2024 02 29 08    12     2 10001    90    10     1     0     0",
        "2024 02 29 16    13     3 10002    90    10     1     0     0",
    ],
    "100002-99999": [
        "2024 02 28 00   100    50 10200   180    10     8     0    12",
        "2024 02 28 00   100    50 10200   180    10     8     0    12",
        "2024 02 28 01   110    51 10201   190    20     7     0 -9999",
        "2024 02 28 02   120    52 10202   200    30     7     0 -9999",
        "2024 02 28 -9999 170   53 10203   210    40     7     5 -9999",
        "2024 03 01 00    10     5 10000    20     5     0     0     0",
        "2024 03 01 01    10     5 10000    20     5     0     0     0",
        "2024 03 01 02    10     5 10000    20     5     0     0     0",
        "2024 03 01 -9999 10     5 10000    20     5     0     0     0",
    ],
}

F1_EXPECTED = [
    "100001-99999,2024-02-28,4,5.25,-10,25,-40.33333,-50,-31,10110.33333,10100,10121,180,23.75,0,45,3,1,-1,4,,,",
    "100002-99999,2024-02-28,4,120,100,170,51.2,50,53,10201.2,10200,10203,192,22,10,40,7,1,0,5,12,12,12",
]


def lines_frame(spark, files):
    data = [(i, station, line) for i, (station, ls) in enumerate(files.items()) for line in ls]
    return spark.createDataFrame(data, "version_id bigint, station_id string, line string")


def expected_rows(csv_rows):
    out = []
    for row in csv_rows:
        f = row.split(",")
        vals = [f[0], dt.date.fromisoformat(f[1]), int(f[2])]
        for i, name in enumerate(SUMMARY_COLUMNS[3:], start=3):
            v = f[i]
            if v == "":
                vals.append(None)
            elif name == "sky_condition":
                vals.append(int(v))
            else:
                vals.append(Decimal(v).quantize(Decimal("0.00001")))
        out.append(tuple(vals))
    return out


def test_first_load_golden(spark):
    summary = daily_summary(hourly_rows(lines_frame(spark, F1_FILES)))
    assert summary.columns == SUMMARY_COLUMNS
    got = sorted(tuple(r) for r in summary.collect())
    assert got == expected_rows(F1_EXPECTED)


def test_thin_days_are_exactly_the_dropped_groups(spark):
    hourly = hourly_rows(lines_frame(spark, F1_FILES))
    got = sorted((r.station_id, r.date, r.n_records, r.n_rows) for r in thin_days(hourly).collect())
    assert got == [
        ("100001-99999", dt.date(2024, 2, 29), 3, 3),
        ("100002-99999", dt.date(2024, 3, 1), 3, 4),
    ]


def _round5(fr: Fraction) -> Decimal:
    sign = -1 if fr < 0 else 1
    scaled = abs(fr) * 100000
    q = int(scaled)
    if scaled - q >= Fraction(1, 2):
        q += 1
    return (Decimal(sign * q) / Decimal(100000)).quantize(Decimal("0.00001"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-2**31, max_value=2**31 - 1), min_size=4, max_size=80))
def test_means_are_exact_and_round_half_away(spark, values):
    rows = [("123456-99999", 2024, 1, 2, 0, v, v, v, v, v, v % 7, v, v) for v in values]
    hourly = spark.createDataFrame(rows, HOURLY_SCHEMA)
    r = daily_summary(hourly).first()
    mean = Fraction(sum(values), len(values))
    assert r.air_temperature_avg == _round5(mean)
    assert r.wind_direction == _round5(mean)
    sky = Fraction(sum(v % 7 for v in values), len(values))
    sky_sign = -1 if sky < 0 else 1
    expected_sky = sky_sign * int(
        (Decimal(abs(sky.numerator)) / Decimal(sky.denominator)).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
    )
    assert r.sky_condition == expected_sky
    assert r.air_temperature_min == Decimal(min(values)).quantize(Decimal("0.00001"))


def test_ties_round_away_from_zero(spark):
    # 1/64 = 0.015625 -> 0.01563 and -0.015625 -> -0.01563; 2.5 -> 3 for the sky code.
    rows = [("123456-99999", 2024, 1, 2, h, 1 if h == 0 else 0, -1 if h == 0 else 0, 0, 0, 0,
             2 if h % 2 else 3, 0, 0) for h in range(64)]
    r = daily_summary(spark.createDataFrame(rows, HOURLY_SCHEMA)).first()
    assert r.air_temperature_avg == Decimal("0.01563")
    assert r.dew_point_avg == Decimal("-0.01563")
    assert r.sky_condition == 3


def test_impossible_date_fails_even_on_a_thin_day(spark):
    rows = [("123456-99999", 2023, 2, 29, 1, 0, 0, 0, 0, 0, 0, 0, 0)]
    with pytest.raises(PySparkException, match="impossible date"):
        daily_summary(spark.createDataFrame(rows, HOURLY_SCHEMA)).collect()


def test_null_date_part_makes_a_null_date_group(spark):
    rows = [("123456-99999", None, 2, 28, h, 1, 1, 1, 1, 1, 1, 1, 1) for h in range(4)]
    r = daily_summary(spark.createDataFrame(rows, HOURLY_SCHEMA)).collect()
    assert [(x.station_id, x.date, x.n_records) for x in r] == [("123456-99999", None, 4)]
