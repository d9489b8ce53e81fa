"""Reports for the dashboard: monthly roll-ups, anomalies, drift between runs, and the wind rose.

All but the wind rose read the stored daily summary, where a station has at
most one row a day. Means of daily means count each day once and are rounded
half away from zero to five places. A group holds at most 31 days, or one month
of each year, so the nine places that Spark keeps of such a mean settle every tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.numbers import rounded_ratio
from stationlake.operators.lines import STAGE_HOURLY_SQL
from stationlake.schema import DEC_SQL, KEY, TRIPLE_MEASURES

# The sixteen compass points, clockwise from north.
COMPASS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
CALM = "calm"

# Daily means by reading.
DAILY_MEANS = {
    "air_temperature": "air_temperature_avg",
    "dew_point": "dew_point_avg",
    "sea_lvl_pressure": "sea_lvl_pressure_avg",
    "wind_direction": "wind_direction",
    "wind_speed": "wind_speed_avg",
    "one_hour_precipitation": "one_hour_precipitation_avg",
    "six_hour_precipitation": "six_hour_precipitation_avg",
}


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def _rounded(mean: Column) -> Column:
    return F.round(mean, 5).cast(DEC_SQL)


def monthly_summary(stored: DataFrame) -> DataFrame:
    """One row per station and calendar month with a stored day: days, records, means and extremes."""
    readings = []
    for name in TRIPLE_MEASURES:
        readings += [
            _rounded(F.avg(f"{name}_avg")).alias(f"{name}_avg"),
            F.min(f"{name}_min").alias(f"{name}_min"),
            F.max(f"{name}_max").alias(f"{name}_max"),
        ]
    return stored.groupBy("station_id", _month()).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("n_records").alias("n_records"), *readings
    )


def climate_anomalies(stored: DataFrame) -> DataFrame:
    """How far each month's mean temperature lies from the station's normal for that calendar month.

    The normal is the mean of the monthly means of all years, each year
    counting once. Days without a temperature are ignored.
    """
    months = (
        stored.where(F.col("air_temperature_avg").isNotNull())
        .groupBy("station_id", _month())
        .agg(F.count(F.lit(1)).alias("n_days"), _rounded(F.avg("air_temperature_avg")).alias("air_temperature"))
    )
    same_month = Window.partitionBy("station_id", F.month("month"))
    normal = _rounded(F.avg("air_temperature").over(same_month))
    return months.select(
        "station_id",
        "month",
        "n_days",
        F.count(F.lit(1)).over(same_month).alias("n_years"),
        "air_temperature",
        normal.alias("normal"),
    ).withColumn("anomaly", (F.col("air_temperature") - F.col("normal")).cast(DEC_SQL))


def summary_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far the daily means moved between two states of the table, per station and month.

    ``n_added`` counts days that only ``after`` has, ``n_changed`` days of
    both with a different mean (NULL equals NULL). A shift is the largest
    change of a mean on one day; NULL if no day has it in both states.
    """
    old = before.select(*KEY, F.lit(True).alias("known"), *(F.col(c).alias(f"old_{c}") for c in DAILY_MEANS.values()))
    days = after.select(*KEY, *DAILY_MEANS.values()).join(old, KEY, "left")
    same = F.lit(True)
    for column in DAILY_MEANS.values():
        same = same & F.col(column).eqNullSafe(F.col(f"old_{column}"))
    return days.groupBy("station_id", _month()).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("known").isNull()).alias("n_added"),
        F.count_if(F.col("known") & ~same).alias("n_changed"),
        *(
            F.max(F.abs(F.col(column) - F.col(f"old_{column}"))).cast(DEC_SQL).alias(f"{name}_shift")
            for name, column in DAILY_MEANS.items()
        ),
    )


def wind_rose(hourly: DataFrame) -> DataFrame:
    """How often and how strongly the wind blows from each compass point, per station.

    Readings without wind are ``calm``, whatever their direction; those
    without a speed, or with wind but no direction from 0 to 360, don't count.
    They are dropped after the aggregate: a filter below it would parse every
    line twice.
    """
    points = ", ".join(f"'{point}'" for point in COMPASS)
    nearest = F.expr(f"elt(cast((4 * wind_direction + 45) div 90 % 16 as int) + 1, {points})")
    sector = F.when(F.col("wind_speed") == 0, F.lit(CALM)).when(
        (F.col("wind_speed") > 0) & F.col("wind_direction").between(0, 360), nearest
    )
    sectors = (
        hourly.select("station_id", sector.alias("sector"), "wind_speed")
        .groupBy("station_id", "sector")
        .agg(F.count("sector").alias("n_rows"), F.sum("wind_speed").alias("total"))
        .where(F.col("n_rows") > 0)
    )
    station = Window.partitionBy("station_id")
    return sectors.select(
        "station_id",
        "sector",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(station)).alias("share"),
        rounded_ratio(F.col("total"), F.col("n_rows"), 5).cast(DEC_SQL).alias("wind_speed_avg"),
    )


# --- The same reports in DuckDB SQL, used to cross-check the Spark plans ----------


def _mean_sql(value: str) -> str:
    """The mean of a decimal of five places, rounded half away from zero in whole numbers."""
    total = f"sum(CAST({value} * 100000 AS HUGEINT))"
    return f"sign({total}) * ((2 * abs({total}) + count({value})) // (2 * count({value}))) / 100000.0"


def monthly_summary_sql(stored: str) -> str:
    readings = ", ".join(
        f"{_mean_sql(f'{name}_avg')} AS {name}_avg, min({name}_min) AS {name}_min, max({name}_max) AS {name}_max"
        for name in TRIPLE_MEASURES
    )
    return f"""
SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days,
       CAST(sum(n_records) AS BIGINT) AS n_records, {readings}
FROM ({stored}) AS d GROUP BY 1, 2
"""


CLIMATE_ANOMALIES_SQL = f"""
WITH m AS (
  SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days,
         CAST({_mean_sql("air_temperature_avg")} AS DECIMAL(15,5)) AS air_temperature
  FROM daily_weather WHERE air_temperature_avg IS NOT NULL GROUP BY 1, 2
), n AS (
  SELECT station_id, month(month) AS m, count(*) AS n_years,
         CAST({_mean_sql("air_temperature")} AS DECIMAL(15,5)) AS normal
  FROM m GROUP BY 1, 2
)
SELECT m.station_id, m.month, n_days, n_years, air_temperature, normal, air_temperature - normal AS anomaly
FROM m JOIN n ON m.station_id = n.station_id AND month(m.month) = n.m
"""


def summary_drift_sql(before: str, after: str) -> str:
    means = list(DAILY_MEANS.values())
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in means)
    shifts = ", ".join(f"max(abs(a.{c} - b.{c})) AS {name}_shift" for name, c in DAILY_MEANS.items())
    return f"""
SELECT a.station_id, CAST(date_trunc('month', a.date) AS DATE) AS month, count(*) AS n_days,
       count(*) FILTER (WHERE b.date IS NULL) AS n_added,
       count(*) FILTER (WHERE b.date IS NOT NULL AND ({differs})) AS n_changed, {shifts}
FROM ({after}) AS a LEFT JOIN ({before}) AS b ON a.station_id = b.station_id AND a.date = b.date
GROUP BY 1, 2
"""


WIND_ROSE_SQL = f"""
WITH s AS (
  SELECT station_id, wind_speed,
         CASE WHEN wind_speed = 0 THEN '{CALM}'
              WHEN wind_speed > 0 AND wind_direction BETWEEN 0 AND 360
              THEN ({COMPASS})[1 + CAST(floor(wind_direction / 22.5 + 0.5) AS INTEGER) % 16] END AS sector
  FROM ({STAGE_HOURLY_SQL}) AS h
), c AS (
  SELECT station_id, sector, count(*) AS n_rows, {_mean_sql("wind_speed")} AS wind_speed_avg
  FROM s WHERE sector IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, sector, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY station_id) AS share, wind_speed_avg
FROM c
"""
