"""Reports on single hours and days in a row: climate indices, rain events, regular series and suspect readings.

Shares of a group ("the value that 90 % of the days don't exceed") are found by
counting each value first, so a busy station is a few hundred values and not all
its readings, and by comparing whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.dates import observation_date
from stationlake.functions.numbers import decimal_of, rounded_units
from stationlake.operators.lines import STAGE_HOURLY_SQL
from stationlake.schema import DEC_SQL

# Readings that a regular series holds and that are checked against a station's usual range.
SERIES = ["air_temperature", "dew_point", "sea_lvl_pressure", "wind_speed"]
# Hours between two readings up to which the hours between them are filled.
LONGEST_GAP = 6
# Dry hours that a rain event may hold in a row, and one.
DRY_HOURS = 6


def least_reaching(counts: DataFrame, group: list[str], value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """For each group, the smallest values at or below which the given shares of its ``n`` rows lie.

    ``counts`` has one row per group and value; a share of 9/10 is ``(9, 10)``.
    """
    whole = Window.partitionBy(*group)
    counts = counts.withColumns({"_upto": F.sum("n").over(whole.orderBy(value)), "_all": F.sum("n").over(whole)})
    least = [F.min(F.when(F.col("_upto") * of >= F.col("_all") * part, F.col(value))).alias(name) for name, (part, of) in shares.items()]
    return counts.groupBy(*group).agg(*least)


def climate_indices(stored: DataFrame) -> DataFrame:
    """Frost, ice, summer and warm days, tropical nights and the longest runs, per station and calendar year.

    Temperatures are tenths of a degree. A day is warm if its maximum exceeds
    that of nine tenths of the station's days in the same calendar month of all
    years. A missing temperature meets no condition; a missing day ends a run.
    """
    days = stored.select("station_id", "date", F.month("date").alias("_month"), F.col("air_temperature_min").alias("low"), F.col("air_temperature_max").alias("high"))
    month = ["station_id", "_month"]
    counts = days.where("high is not null").groupBy(*month, "high").agg(F.count("*").alias("n"))
    days = days.join(least_reaching(counts, month, "high", {"usual": (9, 10)}), month, "left").withColumn("year", F.year("date"))
    of_year = Window.partitionBy("station_id", "year").orderBy("date")

    def longest(met: str) -> Column:
        """Days of the run that a day stands in, so far."""
        goes_on = F.lag(met).over(of_year) & (F.date_diff("date", F.lag("date").over(of_year)) == 1)
        return F.when(F.col(met) & ~F.coalesce(goes_on, F.lit(False)), F.col("date"))

    conditions = {"frost": F.col("low") < 0, "warm": F.col("high") > F.col("usual")}
    days = days.withColumns({name: F.coalesce(met, F.lit(False)) for name, met in conditions.items()})
    days = days.withColumns({f"{name}_began": longest(name) for name in conditions})
    run = lambda name: F.when(F.col(name), F.date_diff("date", F.max(f"{name}_began").over(of_year)) + 1)
    days = days.withColumns({f"{name}_run": run(name) for name in conditions})
    return days.groupBy("station_id", "year").agg(
        F.count("*").alias("n_days"),
        F.count_if("frost").alias("frost_days"),
        F.count_if(F.col("high") < 0).alias("ice_days"),
        F.count_if(F.col("high") > 250).alias("summer_days"),
        F.count_if(F.col("low") > 200).alias("tropical_nights"),
        F.count_if("warm").alias("warm_days"),
        *(F.coalesce(F.max(f"{name}_run"), F.lit(0)).cast("bigint").alias(f"longest_{name}") for name in conditions),
        F.max("high").alias("highest"),
        F.min("low").alias("lowest"),
    )


def _dated(hourly: DataFrame) -> DataFrame:
    """Rows with a whole date; an impossible one fails the query."""
    return hourly.withColumn("date", observation_date("year", "month", "day")).where("date is not null")


def _hour_start() -> Column:
    """Start of a reading's hour, NULL without a whole date and an hour of the day; an impossible date fails the query."""
    # The date comes first, so that it is checked whatever the hour is.
    hours = F.unix_date(observation_date("year", "month", "day")).cast("bigint") * 24 + F.when(F.col("hour").between(0, 23), F.col("hour"))
    return F.timestamp_seconds(hours * 3600)


def rain_events(hourly: DataFrame) -> DataFrame:
    """Rain per station as events: wet hours at most ``DRY_HOURS`` hours apart, with total and peak.

    Of several reports of an hour the largest counts. Traces are not rain.
    """
    hours = hourly.withColumn("hour_start", _hour_start()).where("hour_start is not null")
    hours = hours.groupBy("station_id", "hour_start").agg(F.max("one_hour_precipitation").alias("amount"))
    station = Window.partitionBy("station_id").orderBy("hour_start")
    last = F.unix_timestamp(F.lag("hour_start").over(station))
    goes_on = F.coalesce(F.unix_timestamp("hour_start") - last <= DRY_HOURS * 3600, F.lit(False))
    wet = hours.where("amount > 0").withColumn("begins", (~goes_on).cast("int"))
    events = wet.withColumn("event", F.sum("begins").over(station)).groupBy("station_id", "event")
    return events.agg(
        F.min("hour_start").alias("start_hour"),
        F.max("hour_start").alias("end_hour"),
        F.count("*").alias("n_hours"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("peak"),
    ).drop("event")


def hourly_series(hourly: DataFrame) -> DataFrame:
    """One row per station and hour with the mean of each reading; gaps of up to ``LONGEST_GAP`` hours lie on a straight line.

    Nothing is filled before a reading's first value or after its last one.
    One pass over a station's hours finds the values around each hour for all
    readings. Means are whole numbers of 100,000ths, so that points between two
    of them are rounded once.
    """
    means = [rounded_units(F.sum(name), F.count(name), 5).alias(name) for name in SERIES]
    hours = hourly.withColumn("hour_start", _hour_start()).groupBy("station_id", "hour_start").agg(F.count("hour_start").alias("n_rows"), *means)
    hours = hours.where("n_rows > 0").withColumn("at", (F.unix_timestamp("hour_start") / 3600).cast("bigint"))
    station = Window.partitionBy("station_id").orderBy("at")
    upto = station.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows are different hours, so a value within reach is at most so many rows ahead.
    ahead = station.rowsBetween(1, LONGEST_GAP)
    around = {"until": F.lead("at").over(station)}
    for name in SERIES:
        at = F.when(F.col(name).isNotNull(), F.col("at"))
        around |= {f"{name}_from": F.last(name, True).over(upto), f"{name}_began": F.last(at, True).over(upto)}
        around |= {f"{name}_to": F.first(name, True).over(ahead), f"{name}_ends": F.first(at, True).over(ahead)}
    hours = hours.withColumns(around)
    # Hours without any row follow the last hour before them.
    missing = F.when(F.col("until") - F.col("at") <= LONGEST_GAP, F.col("until") - F.col("at") - 1).otherwise(0)
    hours = hours.withColumn("step", F.explode(F.sequence(F.lit(0).cast("bigint"), missing)))
    hour = F.col("at") + F.col("step")

    def value(name: str) -> Column:
        began, ends = F.col(f"{name}_began"), F.col(f"{name}_ends")
        line = F.col(f"{name}_from") * (ends - hour) + F.col(f"{name}_to") * (hour - began)
        return F.when(began == hour, F.col(f"{name}_from")).when(ends - began <= LONGEST_GAP, rounded_units(line, ends - began, 0))

    rows = hours.select(
        "station_id",
        F.timestamp_seconds(hour * 3600).alias("hour_start"),
        F.when(F.col("step") == 0, F.col("n_rows")).otherwise(0).alias("n_rows"),
        *(value(name).alias(name) for name in SERIES),
    ).where(F.coalesce(*SERIES).isNotNull())
    return rows.select("station_id", "hour_start", "n_rows", *(decimal_of(F.col(name), 5).cast(DEC_SQL).alias(name) for name in SERIES))


def suspect_readings(hourly: DataFrame) -> DataFrame:
    """Readings more than three times the middle half's width outside it, for the station and calendar month."""
    values = [F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in SERIES]
    readings = _dated(hourly).select("station_id", "date", "hour", F.inline(F.array(*values))).where("value is not null")
    group = ["station_id", "_month", "measure"]
    readings = readings.withColumn("_month", F.month("date"))
    counts = readings.groupBy(*group, "value").agg(F.count("*").alias("n"))
    quarters = least_reaching(counts, group, "value", {"q1": (1, 4), "q3": (3, 4)})
    width = F.col("q3").cast("bigint") - F.col("q1")
    limits = quarters.select(*group, (F.col("q1") - 3 * width).alias("low"), (F.col("q3") + 3 * width).alias("high"))
    outside = readings.join(limits, group).where("value < low or value > high")
    return outside.groupBy("station_id", "date", "hour", "measure", "value", "low", "high").agg(F.count("*").alias("n_rows")).select(
        "station_id", "date", "hour", "measure", "value", "low", "high", "n_rows"
    )


# --- The same reports in DuckDB SQL, used to cross-check the Spark plans ----------


def _run_sql(met: str) -> str:
    """The most days in a row that meet a condition, per station and year: a run's dates less their rank are equal."""
    return f"""
SELECT station_id, year, max(n) AS longest FROM (
  SELECT station_id, year, count(*) AS n FROM (
    SELECT station_id, year, date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY date) AS INTEGER) AS run
    FROM d WHERE {met}) AS ranked
  GROUP BY station_id, year, run) AS runs
GROUP BY station_id, year
"""


CLIMATE_INDICES_SQL = f"""
WITH c AS (
  SELECT station_id, month(date) AS m, air_temperature_max AS x, count(*) AS n
  FROM daily_weather WHERE x IS NOT NULL GROUP BY 1, 2, 3
), p AS (
  SELECT station_id, m, min(x) AS usual FROM (
    SELECT *, sum(n) OVER (PARTITION BY station_id, m ORDER BY x) AS upto, sum(n) OVER (PARTITION BY station_id, m) AS every FROM c)
  WHERE 10 * upto >= 9 * every GROUP BY 1, 2
), d AS (
  SELECT w.station_id, date, year(date) AS year, air_temperature_min AS low, air_temperature_max AS high, usual
  FROM daily_weather AS w LEFT JOIN p ON p.station_id = w.station_id AND p.m = month(date)
)
SELECT d.station_id, d.year, count(*) AS n_days, count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high < 0) AS ice_days,
       count(*) FILTER (high > 250) AS summer_days, count(*) FILTER (low > 200) AS tropical_nights,
       count(*) FILTER (high > usual) AS warm_days, coalesce(any_value(f.longest), 0) AS longest_frost,
       coalesce(any_value(w.longest), 0) AS longest_warm, max(high) AS highest, min(low) AS lowest
FROM d LEFT JOIN ({_run_sql("low < 0")}) AS f ON f.station_id = d.station_id AND f.year = d.year
LEFT JOIN ({_run_sql("high > usual")}) AS w ON w.station_id = d.station_id AND w.year = d.year
GROUP BY 1, 2
"""

_HOURS_SQL = f"""
SELECT *, CASE WHEN hour BETWEEN 0 AND 23 THEN CAST(make_date(year, month, day) AS TIMESTAMP) + to_hours(hour) END AS hour_start
FROM ({STAGE_HOURLY_SQL}) AS staged
"""

RAIN_EVENTS_SQL = f"""
WITH wet AS (
  SELECT station_id, hour_start, max(one_hour_precipitation) AS amount FROM ({_HOURS_SQL}) AS h
  WHERE hour_start IS NOT NULL GROUP BY 1, 2 HAVING amount > 0
), marked AS (
  SELECT *, coalesce(hour_start > lag(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start) + INTERVAL 6 HOURS, true) AS begins FROM wet
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY station_id ORDER BY hour_start) AS event FROM marked
)
SELECT station_id, min(hour_start) AS start_hour, max(hour_start) AS end_hour, count(*) AS n_hours,
       CAST(sum(amount) AS BIGINT) AS total, max(amount) AS peak
FROM numbered GROUP BY station_id, event
"""


def _rounded_sql(total: str, count: str) -> str:
    """A ratio of whole numbers in 100,000ths, rounded half away from zero."""
    return f"CAST(sign({total}) * ((200000 * abs({total}) + {count}) // (2 * {count})) AS HUGEINT)"


def _series_sql(name: str) -> str:
    total, line = f"CAST(sum({name}) AS HUGEINT)", "(x * (gap - k) + next * k)"
    return f"""
SELECT station_id, hour_start + to_hours(CAST(k AS INTEGER)) AS hour_start, '{name}' AS reading,
       CASE WHEN k = 0 THEN x ELSE sign({line}) * ((2 * abs({line}) + gap) // (2 * gap)) END AS x
FROM (
  SELECT *, unnest(range(CASE WHEN gap <= 6 THEN gap ELSE 1 END)) AS k FROM (
    SELECT *, lead(x) OVER w AS next, date_diff('hour', hour_start, lead(hour_start) OVER w) AS gap FROM (
      SELECT station_id, hour_start, {_rounded_sql(total, f"count({name})")} AS x
      FROM h WHERE hour_start IS NOT NULL AND {name} IS NOT NULL GROUP BY 1, 2) AS means
    WINDOW w AS (PARTITION BY station_id ORDER BY hour_start)) AS gaps) AS steps
"""


HOURLY_SERIES_SQL = f"""
WITH h AS ({_HOURS_SQL}), s AS ({" UNION ALL ".join(f"({_series_sql(name)})" for name in SERIES)}),
n AS (SELECT station_id, hour_start, count(*) AS n_rows FROM h WHERE hour_start IS NOT NULL GROUP BY 1, 2)
SELECT s.station_id, s.hour_start, coalesce(any_value(n_rows), 0) AS n_rows,
       {", ".join(f"max(x) FILTER (reading = '{name}') / 100000.0 AS {name}" for name in SERIES)}
FROM s LEFT JOIN n ON n.station_id = s.station_id AND n.hour_start = s.hour_start
GROUP BY 1, 2
"""

SUSPECT_READINGS_SQL = f"""
WITH r AS (
  UNPIVOT (SELECT station_id, make_date(year, month, day) AS date, hour, {", ".join(SERIES)} FROM ({STAGE_HOURLY_SQL}) AS h)
  ON {", ".join(SERIES)} INTO NAME measure VALUE value
), q AS (
  SELECT station_id, month(date) AS m, measure, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
  FROM r WHERE date IS NOT NULL GROUP BY 1, 2, 3
), l AS (SELECT *, CAST(q1 - 3 * (q3 - q1) AS BIGINT) AS low, CAST(q3 + 3 * (q3 - q1) AS BIGINT) AS high FROM q)
SELECT r.station_id, date, hour, r.measure, value, low, high, count(*) AS n_rows
FROM r JOIN l ON l.station_id = r.station_id AND l.m = month(date) AND l.measure = r.measure
WHERE value < low OR value > high GROUP BY ALL
"""
