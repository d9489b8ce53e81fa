"""The daily summary: one row per station and day with counts, means and extremes.

Rows are grouped by station and the calendar date of their year, month and
day. ``n_records`` counts rows with an hour (repeats count each time); a row
without an hour still feeds the readings. Days with three records or fewer
are dropped. Each reading's mean, minimum and maximum ignore its NULLs and are
NULL when none remain; wind direction is a plain arithmetic mean and the sky
code a mean rounded to an integer. Means are exact, rounded half away from
zero to five places.

The plan is one hash aggregate with a map-side partial step, so a station-day
shrinks to one partial row per input partition before the single shuffle on
``(station_id, date)``. All aggregates are sums, counts, minima and maxima of
integers; the decimal rounding runs once per output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.dates import observation_date
from stationlake.functions.numbers import rounded_ratio
from stationlake.schema import DEC_SQL, SUMMARY_COLUMNS, TRIPLE_MEASURES

# Fewest records a day needs to enter the summary is one more than this.
MIN_RECORDS_EXCLUSIVE = 3

MEAN_MEASURES = TRIPLE_MEASURES + ["wind_direction", "sky_condition"]


def with_date(hourly: DataFrame) -> DataFrame:
    """Adds the reading's date; an impossible date fails the query."""
    return hourly.withColumn("date", observation_date("year", "month", "day"))


def partial_aggregates() -> list[Column]:
    aggs = [F.count("hour").alias("n_records"), F.count(F.lit(1)).alias("n_rows")]
    for m in MEAN_MEASURES:
        aggs += [F.sum(m).alias(f"{m}__sum"), F.count(m).alias(f"{m}__n")]
    for m in TRIPLE_MEASURES:
        aggs += [F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max")]
    return aggs


def _mean(m: str) -> Column:
    return rounded_ratio(F.col(f"{m}__sum"), F.col(f"{m}__n"), 5).cast(DEC_SQL)


def _final_columns() -> list[Column]:
    cols: list[Column] = [
        F.col("station_id"),
        F.col("date"),
        F.col("n_records").cast("int").alias("n_records"),
    ]
    for m in ["air_temperature", "dew_point", "sea_lvl_pressure"]:
        cols += _triple(m)
    cols.append(_mean("wind_direction").alias("wind_direction"))
    cols += _triple("wind_speed")
    cols.append(
        rounded_ratio(F.col("sky_condition__sum"), F.col("sky_condition__n"), 0)
        .cast("int")
        .alias("sky_condition")
    )
    for m in ["one_hour_precipitation", "six_hour_precipitation"]:
        cols += _triple(m)
    return cols


def _triple(m: str) -> list[Column]:
    return [
        _mean(m).alias(f"{m}_avg"),
        F.col(f"{m}__min").cast(DEC_SQL).alias(f"{m}_min"),
        F.col(f"{m}__max").cast(DEC_SQL).alias(f"{m}_max"),
    ]


def station_days(hourly: DataFrame) -> DataFrame:
    """Every station-day group with its record count, row count and partial sums.

    Nothing is filtered: thin days are still here.
    """
    return with_date(hourly).groupBy("station_id", "date").agg(*partial_aggregates())


def summarise_days(days: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The 23 summary columns of station-day groups that pass the coverage filter.

    ``keep`` names extra grouping columns to carry in front of the summary.
    """
    return days.where(F.col("n_records") > MIN_RECORDS_EXCLUSIVE).select(
        *keep, *_final_columns()
    )


def daily_summary(hourly: DataFrame) -> DataFrame:
    """The daily summary of typed hourly rows, in the fixed 23-column order."""
    return summarise_days(station_days(hourly)).select(*SUMMARY_COLUMNS)


def thin_days(hourly: DataFrame) -> DataFrame:
    """Station-days the summary drops for having three records or fewer."""
    return (
        with_date(hourly)
        .groupBy("station_id", "date")
        .agg(F.count("hour").alias("n_records"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_records") <= MIN_RECORDS_EXCLUSIVE)
    )


def _sql_mean(m: str, places: int) -> str:
    s, n = f"{m}__sum", f"{m}__n"
    q = f"sign({s}) * ((abs({s}) * {2 * 10**places} + {n}) // (2 * {n}))"
    if places == 0:
        return f"CAST({q} AS INTEGER)"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.{'0' * (places - 1)}1 AS DECIMAL({places + 1},{places})) AS DECIMAL(15,5))"


def _sql_triple(m: str) -> list[str]:
    return [
        f"{_sql_mean(m, 5)} AS {m}_avg",
        f"CAST({m}__min AS DECIMAL(15,5)) AS {m}_min",
        f"CAST({m}__max AS DECIMAL(15,5)) AS {m}_max",
    ]


def summary_sql(source: str, by: tuple[str, ...] = ()) -> str:
    """DuckDB text of the daily summary over a relation of hourly rows.

    Used to cross-check the Spark plan; it states the same rules in plain SQL.
    ``by`` names extra grouping columns that lead the output.
    """
    partial = [
        *by,
        "station_id",
        "CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN NULL "
        "ELSE make_date(year, month, day) END AS date",
        "count(hour) AS n_records",
    ]
    for m in MEAN_MEASURES:
        partial += [f"sum({m}) AS {m}__sum", f"count({m}) AS {m}__n"]
    for m in TRIPLE_MEASURES:
        partial += [f"min({m}) AS {m}__min", f"max({m}) AS {m}__max"]
    final = [*by, "station_id", "date", "CAST(n_records AS INTEGER) AS n_records"]
    for m in ["air_temperature", "dew_point", "sea_lvl_pressure"]:
        final += _sql_triple(m)
    final.append(f"{_sql_mean('wind_direction', 5)} AS wind_direction")
    final += _sql_triple("wind_speed")
    final.append(f"{_sql_mean('sky_condition', 0)} AS sky_condition")
    for m in ["one_hour_precipitation", "six_hour_precipitation"]:
        final += _sql_triple(m)
    sep = ",\n    "
    return (
        f"SELECT\n    {sep.join(final)}\nFROM (\n  SELECT\n    {sep.join(partial)}\n"
        f"  FROM {source}\n  GROUP BY {', '.join(str(i + 1) for i in range(len(by) + 2))}\n"
        "  HAVING count(hour) > 3\n) AS station_days"
    )


# Daily summary of the staged hourly rows, in DuckDB SQL.
DAILY_SUMMARY_SQL = summary_sql("hourly_obs")

# Station-days the summary drops, in DuckDB SQL.
THIN_DAYS_SQL = """
SELECT station_id, date, count(hour) AS n_records, count(*) AS n_rows
FROM (
  SELECT *, CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN NULL
                 ELSE make_date(year, month, day) END AS date
  FROM hourly_obs
) AS h
GROUP BY station_id, date
HAVING count(hour) <= 3
"""
