"""Data-quality reports over hourly rows and station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.partials import day_totals
from stationlake.operators.summary import MIN_RECORDS_EXCLUSIVE
from stationlake.schema import HOURLY_SCHEMA, MEASURES


def duplicate_readings(hourly: DataFrame) -> DataFrame:
    """Station hours reported more than once, which the summary counts each time.

    Groups by station, year, month, day and hour (hour present; a NULL date
    part is its own group value). ``n_distinct`` counts distinct full rows,
    NULL equal to NULL.

    The first aggregate is keyed by the full row, so a busy station spreads
    over all its readings; the second sees one row per distinct reading.
    """
    hour_key = ["station_id", "year", "month", "day", "hour"]
    full_rows = (
        hourly.where(F.col("hour").isNotNull())
        .groupBy(*HOURLY_SCHEMA.fieldNames())
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        full_rows.groupBy(*hour_key)
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select(*hour_key, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))
    )


def missing_value_rates(hourly: DataFrame) -> DataFrame:
    """How often each reading is missing, per station: one row per station and reading."""
    per_station = hourly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES],
    )
    stacked = ", ".join(f"'{m}', `{m}`" for m in MEASURES)
    return per_station.selectExpr(
        "station_id", "n_rows", f"stack({len(MEASURES)}, {stacked}) AS (measure, n_missing)"
    ).select(
        "station_id",
        "measure",
        "n_rows",
        F.col("n_missing").cast("bigint"),
        (F.col("n_missing") / F.col("n_rows")).cast("double").alias("missing_share"),
    )


def station_day_counts(partials: DataFrame) -> DataFrame:
    """Records per station and day across the selected files, before the coverage filter.

    ``n_records``: rows with an hour; ``n_rows``: all rows; ``n_files``:
    files contributing. A malformed line or an impossible date fails it.
    """
    return day_totals(partials).select(
        "station_id",
        "date",
        F.col("n_records").cast("bigint"),
        F.col("n_rows").cast("bigint"),
        F.col("n_files").cast("bigint"),
    )


def station_year_coverage(partials: DataFrame) -> DataFrame:
    """Per station and calendar year: days with any reading, days that reach the summary."""
    days = day_totals(partials).where(F.col("date").isNotNull())
    return days.groupBy("station_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.count_if(F.col("n_records") > MIN_RECORDS_EXCLUSIVE).alias("days_summarised"),
    )


def station_last_seen(files: DataFrame, partials: DataFrame) -> DataFrame:
    """Per station: its files, their latest change and its latest day with a reading.

    ``files`` are current station files (station_id, last_modified). A line
    that does not parse fails the query; impossible dates are not real days
    and are ignored.
    """
    message = F.concat(F.lit("malformed line in a file of station "), F.col("station_id"))
    strict = partials.where(
        F.when(F.col("bad_line"), F.raise_error(message)).otherwise(F.lit(True)).cast("boolean")
    )
    last_day = strict.where(~F.col("bad_date")).groupBy("station_id").agg(
        F.max("date").alias("last_date")
    )
    per_station = files.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("last_modified").alias("last_modified")
    )
    return per_station.join(last_day, "station_id", "left").select(
        "station_id", "n_files", "last_modified", "last_date"
    )




def station_gaps(stored: DataFrame) -> DataFrame:
    """Per station and calendar year of the stored summary: coverage and the longest gap.

    ``n_days``: stored days; ``first_day``/``last_day``: the year's first and
    last stored day; ``longest_gap``: the most consecutive days without a
    stored row of the station (0 when days are contiguous). A gap between two
    stored days counts in the year of the day that ends it. The days from a
    station's last stored day to the last of any station count in the year of
    the former, so a station that stopped reporting shows. Rows without a
    date are ignored. The window is per station, so its size is the number of
    stored days of one station, never the number of readings.
    """
    days = stored.where(F.col("date").isNotNull()).select("station_id", "date").distinct()
    order = Window.partitionBy("station_id").orderBy("date")
    gaps = days.select(
        "station_id",
        "date",
        F.coalesce(F.datediff("date", F.lag("date").over(order)) - 1, F.lit(0)).alias("gap"),
        F.lead("date").over(order).isNull().alias("is_last"),
    )
    newest = stored.agg(F.max("date")).scalar()
    silent = F.when(F.col("is_last"), F.datediff(newest, "date")).otherwise(0)
    gaps = gaps.withColumn("gap", F.greatest("gap", silent))
    return gaps.groupBy("station_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.max("gap").cast("int").alias("longest_gap"),
    )


# --- The same reports in DuckDB SQL, used to cross-check the Spark plans ----------


def _current_typed_sql() -> str:
    from stationlake.operators.lines import typed_rows_sql
    from stationlake.operators.manifest import CURRENT_STATION_FILES_SQL

    lines = f"""
SELECT f.station_id, f.version_id, l.line
FROM obs_lines AS l JOIN ({CURRENT_STATION_FILES_SQL}) AS f ON l.version_id = f.version_id
"""
    return typed_rows_sql(lines, "station_id, version_id")


def _day_counts_sql() -> str:
    return f"""
SELECT station_id, date, count(hour) AS n_records, count(*) AS n_rows, count(DISTINCT version_id) AS n_files
FROM (
  SELECT *, CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN NULL
                 ELSE make_date(year, month, day) END AS date
  FROM ({_current_typed_sql()}) AS h
) AS d
GROUP BY station_id, date
"""


# Records per station and day across all current station files.
STATION_DAY_COUNTS_SQL = _day_counts_sql()

# Days observed and summarised per station and calendar year.
STATION_YEAR_COVERAGE_SQL = f"""
SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS days_observed,
       count(*) FILTER (WHERE n_records > 3) AS days_summarised
FROM ({STATION_DAY_COUNTS_SQL}) AS d
WHERE date IS NOT NULL
GROUP BY 1, 2
"""


def _last_seen_sql() -> str:
    from stationlake.operators.manifest import CURRENT_STATION_FILES_SQL

    real = (
        "CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 "
        "THEN day BETWEEN 1 AND day(last_day(make_date(year, month, 1))) ELSE false END"
    )
    return f"""
SELECT f.station_id, f.n_files, f.last_modified, d.last_date
FROM (SELECT station_id, count(*) AS n_files, max(last_modified) AS last_modified
      FROM ({CURRENT_STATION_FILES_SQL}) AS cf GROUP BY station_id) AS f
LEFT JOIN (
  SELECT station_id, max(make_date(year, month, day)) AS last_date
  FROM (SELECT * FROM ({_current_typed_sql()}) AS h
        WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND {real}) AS r
  GROUP BY station_id
) AS d ON d.station_id = f.station_id
"""


# Per station: files, latest change and latest day with a reading.
STATION_LAST_SEEN_SQL = _last_seen_sql()


# Coverage and longest gap per station and year of the stored summary.
STATION_GAPS_SQL = """
SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
       min(date) AS first_day, max(date) AS last_day, CAST(max(gap) AS INTEGER) AS longest_gap
FROM (
  SELECT station_id, date,
         greatest(
           coalesce(date_diff('day', lag(date) OVER (PARTITION BY station_id ORDER BY date), date) - 1, 0),
           CASE WHEN lead(date) OVER (PARTITION BY station_id ORDER BY date) IS NULL
                THEN date_diff('day', date, (SELECT max(date) FROM daily_weather)) ELSE 0 END
         ) AS gap
  FROM (SELECT DISTINCT station_id, date FROM daily_weather WHERE date IS NOT NULL) AS d
) AS g
GROUP BY 1, 2
"""
