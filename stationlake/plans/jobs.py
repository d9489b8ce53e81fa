"""End-to-end jobs over a bucket listing, its lines and the stored summary table.

Inputs are DataFrames (``listing``: version_id, object_key, last_modified,
size_bytes; ``lines``: version_id, line) so the same jobs run over tables or
over raw files read by :mod:`stationlake.sources.files`. Parameters that a
scheduler would take from the clock (run time, look-back, years) are arguments.

Each job scans the lines once: it aggregates the lines of every version it
may need into per-version daily partials, writes them to the shared folder,
and answers every later question (which versions are damaged, what each run
summarises) from that small table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.dates import utc
from stationlake.operators import manifest as mf
from stationlake.operators.climate import monthly_summary, monthly_summary_sql, summary_drift_sql
from stationlake.operators.compare import diff_summaries
from stationlake.operators.lines import hourly_rows, lines_of, typed_rows_sql
from stationlake.operators.manifest import CURRENT_STATION_FILES_SQL
from stationlake.operators.partials import (
    day_totals,
    require_parsable,
    summary_of,
    unparsable,
    version_partials,
)
from stationlake.operators.summary import daily_summary as summarise_hourly
from stationlake.operators.summary import summary_sql
from stationlake.schema import KEY, SUMMARY_COLUMNS
from stationlake.sinks.run_log import RunLog
from stationlake.sinks.scratch import materialize, remove
from stationlake.sinks.summary_table import SummaryTable
from stationlake.sinks.year_store import YearStore
from stationlake.sources import files as raw_files

DEFAULT_LOOKBACK = mf.DEFAULT_LOOKBACK


# --- Batches -------------------------------------------------------------------


def summary_of_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily summary of the given file versions' lines, taken together.

    A line that does not parse or an impossible date fails the query.
    """
    return summary_of(version_partials(files, lines))


def refresh_batch(
    listing: DataFrame,
    lines: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """New summaries of a daily run: the changed files' lines, summarised together.

    Only changed files count, so a day's lines in an unchanged file of the
    same station are not added.
    """
    changed = mf.changed_files(listing, as_of, lookback, years)
    return summary_of_files(changed, lines)


def stage_hourly(listing: DataFrame, lines: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Typed hourly rows of every current station file; a bad line fails the query."""
    files = mf.current_station_files(listing, years)
    return hourly_rows(lines_of(files, lines, ("station_id",)))


# --- Writing jobs --------------------------------------------------------------


def load_through_staging(
    listing: DataFrame,
    lines: DataFrame,
    table: SummaryTable,
    years: Iterable[int] | None = None,
    upsert: bool = False,
) -> tuple[int, str]:
    """The staged path: parse every current station file of ``years`` into a staging
    table for this run, summarise it, store the summary and drop the staging table.

    Useful when the typed hourly rows are to be inspected before the summary
    is stored. A malformed line fails the staging write, before the table is
    touched. Returns the rows stored and the dropped staging path.
    """
    staged, path = materialize(stage_hourly(listing, lines, years), "staging-hourly")
    try:
        batch = summarise_hourly(staged)
        return (table.upsert(batch) if upsert else table.insert(batch)), path
    finally:
        remove(table.spark, path)


def _staged_partials(files: DataFrame, lines: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    return materialize(version_partials(files, lines), purpose)


def backfill(
    listing: DataFrame, lines: DataFrame, table: SummaryTable, years: Iterable[int]
) -> int:
    """Loads whole years of station files into the table, insert-only.

    All selected files are summarised together, so a day can combine lines of
    two files. Fails without writing on a malformed line, an impossible
    date, a rule violation or a key already stored. Returns rows written.
    """
    files = mf.current_station_files(listing, years)
    partials, path = _staged_partials(files, lines, "backfill-partials")
    try:
        require_parsable(partials)
        return table.insert(summary_of(partials))
    finally:
        remove(table.spark, path)


def refresh(
    listing: DataFrame,
    lines: DataFrame,
    table: SummaryTable,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
) -> int:
    """The daily job: upserts the summaries of the files changed in the look-back.

    ``years`` defaults to the year of ``as_of``; pass every folder year to
    apply late corrections to past years too. Rewrites only the years present
    in the new summaries. Rerunning with the same inputs changes nothing.
    Returns the number of summary rows upserted.
    """
    if years is None:
        years = [utc(as_of).year]
    changed = mf.changed_files(listing, as_of, lookback, years)
    partials, path = _staged_partials(changed, lines, "refresh-partials")
    try:
        require_parsable(partials)
        return table.upsert(summary_of(partials))
    finally:
        remove(table.spark, path)


def reload_year(listing: DataFrame, lines: DataFrame, table: SummaryTable, year: int) -> int:
    """Replaces a stored year by a fresh load from the current station files.

    The next year's files are read too, since they may start with readings of
    31 December. Everything stored for the year goes, also days that no file
    supports any more. A malformed line, an impossible date or a rule violation
    fails the run before the table changes. Returns the rows loaded.
    """
    files = mf.current_station_files(listing, [year, year + 1])
    partials, path = _staged_partials(files, lines, "reload-partials")
    try:
        require_parsable(partials)
        return table.reload_year(year, summary_of(partials))
    finally:
        remove(table.spark, path)


def store_monthly(table: SummaryTable, path: str) -> DataFrame:
    """Brings the monthly table at ``path`` up to date with the stored daily summary, and reads it back.

    The monthly table notes from which folders of the daily one each year was
    rolled up. Only years whose folders have changed since are rolled up again.
    """
    daily = table.store.version()
    monthly = YearStore(table.spark, path, monthly_summary(table.read([], daily)).schema, "month")
    before = monthly.version()
    source = {str(year): folders for year, folders in daily.years.items()}
    changed = [int(year) for year in source.keys() | before.note.keys() if source.get(year) != before.note.get(year)]
    if changed or not before.complete:
        rows = monthly_summary(table.read(changed, daily)).withColumn("year", F.year("month"))
        ordered = rows.repartitionByRange("year", "station_id").sortWithinPartitions("year", "station_id", "month")
        before = monthly.write(ordered, before, changed, source)
    return monthly.read(version=before)


def refresh_files(
    root: str,
    table: SummaryTable,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
) -> int:
    """The daily job on a bucket's own gzip files, ``<root>/<year>/<station_id>-<year>.gz``.

    Lists the files, and opens only those changed in the look-back. A selected
    file that is missing, damaged or was rewritten since it was listed fails
    the run before the table changes. Returns the rows upserted.
    """
    spark = table.spark
    listing, path = materialize(raw_files.list_files(spark, root), "listed-files")
    try:
        years = [utc(as_of).year] if years is None else years
        changed = mf.changed_files(listing, as_of, lookback, years)
        # Names only: at most one a station and year.
        keys = [row.object_key for row in changed.select("object_key").collect()]
        lines = raw_files.read_lines(spark, [f"{root.rstrip('/')}/{'/'.join(key.split('/')[2:])}" for key in keys])
        listed = changed.select("version_id", F.lit(True).alias("listed"))
        rewritten = F.raise_error("a selected file was rewritten after it was listed").cast("bigint")
        known = F.when(F.col("listed"), F.col("version_id")).otherwise(rewritten)
        lines = lines.join(listed, "version_id", "left").select(known.alias("version_id"), "line")
        return refresh(listing, lines, table, as_of, lookback, years)
    finally:
        remove(spark, path)


def _is_data_error(error: Exception) -> bool:
    """Whether a rule of the table or of its lines failed, not the machinery."""
    return isinstance(error, ValueError) or "USER_RAISED_EXCEPTION" in str(error)


def _all_stored(rows: DataFrame, table: SummaryTable) -> bool:
    """Whether the table holds every one of the rows as it is."""
    return rows.exceptAll(table.read()).isEmpty()


def backfill_by_year(
    listing: DataFrame,
    lines: DataFrame,
    table: SummaryTable,
    years: Sequence[int],
    log: RunLog | None = None,
) -> dict[int, str]:
    """The historical load as one insert-only run per year, in order.

    Each run takes only its folder year's current station files and
    summarises them alone. A run that its data fail (bad line, impossible date,
    rule violation or a key stored by an earlier run) writes nothing, and later
    years continue; any other error stops the job. Outcomes go to the run log;
    a restarted job skips the years that are loaded and tries the others again.
    Returns the status of every year.
    """
    spark = table.spark
    log = log or RunLog(spark, f"{table.path}/_runs", "backfill_by_year")
    done = log.outcomes()
    files = mf.current_station_files(listing, years).select("version_id", "station_id", "year")
    file_years = files.select("version_id", "year")
    partials, path = materialize(
        version_partials(files, lines).join(file_years, "version_id"),
        "backfill-by-year-partials",
        partition_by=["year"],
    )
    try:
        statuses = {}
        for year in years:
            key = str(year)
            if done.get(key) == "loaded":
                statuses[year] = "loaded"
                continue
            own = partials.where(F.col("year") == year).drop("year")
            try:
                require_parsable(own)
                rows = summary_of(own)
                if done.get(key) == "writing" and _all_stored(rows, table):
                    n = rows.count()  # the last attempt stopped between its write and its log entry
                else:
                    log.record(key, "writing")
                    n = table.insert(rows)
                log.record(key, "loaded", n)
                statuses[year] = "loaded"
            except Exception as exc:
                if not _is_data_error(exc):
                    raise
                log.record(key, "failed", None, str(exc))
                statuses[year] = "failed"
        return statuses
    finally:
        remove(spark, path)


# --- Versions seen at a moment ---------------------------------------------------


def _clean_versions(partials: DataFrame, versions: DataFrame) -> DataFrame:
    """``versions`` without those holding a line that does not parse."""
    return versions.join(unparsable(partials).select("version_id"), "version_id", "left_anti")


def latest_clean_versions(
    versions: DataFrame, clean: DataFrame, moment: str | dt.datetime
) -> DataFrame:
    """Per station file, its newest clean version written at or before ``moment``.

    Ties go to the larger version_id. Objects with no such version are absent.
    """
    seen = clean.where(F.col("last_modified") <= F.lit(utc(moment)))
    newest = F.max(F.struct("last_modified", "version_id")).alias("v")
    return (
        seen.groupBy("object_key", "station_id", "year")
        .agg(newest)
        .select(
            "object_key",
            "station_id",
            "year",
            F.col("v.version_id").alias("version_id"),
            F.col("v.last_modified").alias("last_modified"),
        )
    )


def rebuild_as_of(listing: DataFrame, lines: DataFrame, moment: str | dt.datetime) -> DataFrame:
    """The daily summary of every year as the bucket stood at ``moment``.

    Each station file contributes its newest version written by then,
    skipping versions with a line that does not parse. Only a file's newest
    version is parsed at first, and an older one only where that is damaged.
    """
    seen = mf.station_versions(listing).where(F.col("last_modified") <= F.lit(utc(moment)))
    newest_first = Window.partitionBy("object_key").orderBy(F.desc("last_modified"), F.desc("version_id"))
    ranked, _ = materialize(seen.withColumn("age", F.row_number().over(newest_first)), "rebuild-versions")
    tried, age, parts = ranked.where("age = 1"), 1, []
    while not tried.isEmpty():
        partials, _ = materialize(version_partials(tried, lines), "rebuild-partials")
        bad = unparsable(partials).select("version_id")
        parts.append(partials.join(bad, "version_id", "left_anti"))
        age += 1
        files = tried.join(bad, "version_id", "left_semi").select("object_key")
        tried, _ = materialize(ranked.where(F.col("age") == age).join(files, "object_key", "left_semi"), "rebuild-older")
    if not parts:
        parts = [version_partials(tried, lines)]
    return summary_of(reduce(DataFrame.union, parts))


def refresh_catch_up(
    listing: DataFrame,
    lines: DataFrame,
    table: SummaryTable,
    run_times: Sequence[str | dt.datetime],
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
    log: RunLog | None = None,
) -> dict[str, str]:
    """Replays missed daily runs in order, each seeing the bucket at its own time.

    A run sees, per station file, its newest clean version written by the run
    time; it takes the files whose seen version is newer than the run time
    minus the look-back, summarises them together and upserts. Completed runs
    are logged and skipped when the job is restarted after a failure.
    """
    spark = table.spark
    log = log or RunLog(spark, f"{table.path}/_runs", "refresh_catch_up")
    done = log.outcomes()
    first, last = min(map(utc, run_times)), max(map(utc, run_times))
    # No run takes a version from before the first run's look-back.
    versions = mf.station_versions(listing).where(
        mf.changed_after(first, lookback) & (F.col("last_modified") <= F.lit(last))
    )
    if years is not None:
        versions = versions.where(F.col("year").isin(sorted(set(years))))
    partials, path = materialize(version_partials(versions, lines), "catch-up-partials")
    try:
        clean = _clean_versions(partials, versions)
        statuses = {}
        for run_time in run_times:
            key = utc(run_time).isoformat()
            if done.get(key) == "done":
                statuses[key] = "done"
                continue
            seen = latest_clean_versions(versions, clean, run_time)
            fresh = seen.where(mf.changed_after(run_time, lookback)).select("version_id")
            own = partials.join(fresh, "version_id", "left_semi")
            n = table.upsert(summary_of(own))
            log.record(key, "done", n)
            statuses[key] = "done"
        return statuses
    finally:
        remove(spark, path)


# --- Reports about a refresh ------------------------------------------------------


def _affected_stored(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored rows of stations with a changed file, dated in that file's folder year."""
    files = (
        changed.select("station_id", F.col("year").alias("_file_year"), "version_id")
    )
    return stored.join(
        files,
        (stored["station_id"] == files["station_id"]) & (F.year(stored["date"]) == files["_file_year"]),
        "inner",
    ).select(*[stored[c] for c in SUMMARY_COLUMNS], files["version_id"].alias("_version_id"))


def _within_years(stored: DataFrame, years: Iterable[int]) -> DataFrame:
    """Stored rows dated in the given years, as a date range the scan can use."""
    years = sorted(set(years))
    if not years:
        return stored.where(F.lit(False))
    first, last = dt.date(years[0], 1, 1), dt.date(years[-1], 12, 31)
    return stored.where(
        F.col("date").between(F.lit(first), F.lit(last)) & F.year("date").isin(years)
    )


def refresh_changes(
    listing: DataFrame,
    lines: DataFrame,
    stored: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """What a daily run does to each affected key: insert, update, same or stale.

    One full outer join of the stored rows (only the years the run touches)
    with the new summaries on the key; a broadcast of the changed files
    marks the stored days their files cover.
    """
    changed = mf.changed_files(listing, as_of, lookback, years)
    new, new_path = materialize(summary_of_files(changed, lines), "refresh-changes-batch")
    touched = {r.y for r in new.select(F.year("date").alias("y")).distinct().collect()}
    touched |= {r.year for r in changed.select("year").distinct().collect()}
    diff = diff_summaries(_within_years(stored, touched), new)
    files = (
        changed.select(F.col("station_id").alias("_station"), F.col("year").alias("_file_year"))
    )
    marked = diff.join(
        files,
        (diff["station_id"] == files["_station"]) & (F.year(diff["date"]) == files["_file_year"]),
        "left",
    )
    covered = F.col("_file_year").isNotNull()
    action = (
        F.when(~F.col("in_old"), F.lit("insert"))
        .when(~F.col("in_new"), F.lit("stale"))
        .when(F.col("differs"), F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return marked.where(F.col("in_new") | covered).select("station_id", "date", action.alias("action"))


def stale_rows(
    listing: DataFrame,
    lines: DataFrame,
    stored: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Stored days a refresh keeps although their changed file no longer supports them.

    ``n_now`` is the changed file's lines with an hour on that day (0 if none).
    """
    changed = mf.changed_files(listing, as_of, lookback, years)
    partials = version_partials(changed, lines)
    new = summary_of(partials)
    per_file_day = (
        day_totals(partials, ("version_id",))
        .select(F.col("version_id").alias("_version_id"), "station_id", "date", "n_records")
        .withColumnRenamed("n_records", "n_now")
    )
    affected = _affected_stored(stored, changed).join(new.select(*KEY), KEY, "left_anti")
    return affected.join(per_file_day, ["_version_id", "station_id", "date"], "left").select(
        *SUMMARY_COLUMNS, F.coalesce("n_now", F.lit(0)).cast("bigint").alias("n_now")
    )


def affected_years(
    listing: DataFrame,
    lines: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Summary partitions a refresh rewrites, from the dates in its new rows."""
    new = refresh_batch(listing, lines, as_of, lookback, years)
    return new.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))


def reconcile_summary(listing: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Disagreements between the stored summary and a fresh rebuild of all years."""
    files = mf.current_station_files(listing)
    rebuilt = summary_of_files(files, lines)
    diff = diff_summaries(stored, rebuilt)
    status = (
        F.when(~F.col("in_new"), F.lit("only_stored"))
        .when(~F.col("in_old"), F.lit("only_rebuilt"))
        .when(F.col("differs"), F.lit("different"))
    )
    return diff.select("station_id", "date", status.alias("status")).where(F.col("status").isNotNull())


# --- The same jobs in DuckDB SQL, used to cross-check the Spark plans -------------
# Standard run: 2024-10-15 00:01 UTC, 24-hour look-back.

_CUTOFF_SQL = "TIMESTAMPTZ '2024-10-14 00:01:00+00'"


def _summary_of_files_sql(files_sql: str) -> str:
    lines = f"""
SELECT f.station_id, l.line FROM obs_lines AS l JOIN ({files_sql}) AS f ON l.version_id = f.version_id
"""
    return summary_sql(f"({typed_rows_sql(lines, 'station_id')}) AS hourly")


def _changed_sql(years: str) -> str:
    return f"""
SELECT * FROM ({CURRENT_STATION_FILES_SQL}) AS cf
WHERE year IN ({years}) AND last_modified > {_CUTOFF_SQL}
"""


def checked_batch_sql(batch_sql: str) -> str:
    """DuckDB: the batch, raising when a row breaks the table rules."""
    return f"""
SELECT b.* FROM ({batch_sql}) AS b
WHERE CASE WHEN (SELECT count(*) FROM ({batch_sql}) AS v
                 WHERE v.station_id IS NULL OR v.date IS NULL
                    OR length(v.station_id) NOT BETWEEN 12 AND 14) > 0
           THEN error('summary batch breaks the table rules') ELSE true END
"""


def _upserted_sql(batch_sql: str) -> str:
    return f"""
WITH batch AS ({checked_batch_sql(batch_sql)})
SELECT d.* FROM daily_weather AS d
WHERE NOT EXISTS (SELECT 1 FROM batch AS b WHERE b.station_id = d.station_id AND b.date = d.date)
UNION ALL
SELECT * FROM batch
"""


# New summaries of the standard daily run (2024 folder).
REFRESH_BATCH_SQL = _summary_of_files_sql(_changed_sql("2024"))

# The stored table after the standard daily run.
REFRESH_SQL = _upserted_sql(REFRESH_BATCH_SQL)

# The stored table after the daily run over every year folder.
REFRESH_ALL_YEARS_SQL = _upserted_sql(
    _summary_of_files_sql(_changed_sql("2020, 2021, 2022, 2023, 2024"))
)

# Summary partitions the standard daily run rewrites.
AFFECTED_YEARS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows FROM ({REFRESH_BATCH_SQL}) AS b GROUP BY 1
"""

# A backfill of every year folder into an empty table.
BACKFILL_SQL = checked_batch_sql(
    _summary_of_files_sql(
        f"SELECT * FROM ({CURRENT_STATION_FILES_SQL}) AS cf WHERE year BETWEEN 2020 AND 2024"
    )
)

# Stored rows of stations with a changed file, dated in that file's folder year.
_AFFECTED_STORED_SQL = f"""
SELECT d.*, c.version_id AS file_version
FROM daily_weather AS d JOIN ({_changed_sql("2024")}) AS c
  ON d.station_id = c.station_id AND year(d.date) = c.year
"""

_SAME_ROW_SQL = " AND ".join(
    f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in SUMMARY_COLUMNS if c not in KEY
)

# What the standard daily run does to each affected key.
REFRESH_CHANGES_SQL = f"""
WITH n AS ({REFRESH_BATCH_SQL}),
o AS (
  SELECT DISTINCT d.* FROM daily_weather AS d
  WHERE EXISTS (SELECT 1 FROM n WHERE n.station_id = d.station_id AND n.date = d.date)
     OR EXISTS (SELECT 1 FROM ({_AFFECTED_STORED_SQL}) AS a WHERE a.station_id = d.station_id AND a.date = d.date)
)
SELECT coalesce(o.station_id, n.station_id) AS station_id, coalesce(o.date, n.date) AS date,
       CASE WHEN o.station_id IS NULL THEN 'insert'
            WHEN n.station_id IS NULL THEN 'stale'
            WHEN {_SAME_ROW_SQL} THEN 'same'
            ELSE 'update' END AS action
FROM o FULL OUTER JOIN n ON o.station_id = n.station_id AND o.date = n.date
"""

# Stored days the standard daily run keeps although their changed file dropped them.
STALE_ROWS_SQL = f"""
WITH n AS ({REFRESH_BATCH_SQL}),
counts AS (
  SELECT f.version_id, make_date(h.year, h.month, h.day) AS date, count(h.hour) AS n_now
  FROM ({typed_rows_sql(f"SELECT f.version_id, l.line FROM obs_lines AS l JOIN ({_changed_sql('2024')}) AS f ON l.version_id = f.version_id", 'version_id')}) AS h
  JOIN ({_changed_sql('2024')}) AS f ON f.version_id = h.version_id
  WHERE h.year IS NOT NULL AND h.month IS NOT NULL AND h.day IS NOT NULL
  GROUP BY 1, 2
)
SELECT {", ".join("a." + c for c in SUMMARY_COLUMNS)}, coalesce(counts.n_now, 0) AS n_now
FROM ({_AFFECTED_STORED_SQL}) AS a
LEFT JOIN counts ON counts.version_id = a.file_version AND counts.date = a.date
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.station_id = a.station_id AND n.date = a.date)
"""

# Disagreements between the stored summary and a rebuild of every current file.
RECONCILE_SUMMARY_SQL = f"""
WITH n AS ({_summary_of_files_sql(CURRENT_STATION_FILES_SQL)}),
o AS (SELECT * FROM daily_weather)
SELECT station_id, date, status FROM (
  SELECT coalesce(o.station_id, n.station_id) AS station_id, coalesce(o.date, n.date) AS date,
         CASE WHEN n.station_id IS NULL THEN 'only_stored'
              WHEN o.station_id IS NULL THEN 'only_rebuilt'
              WHEN {_SAME_ROW_SQL} THEN NULL
              ELSE 'different' END AS status
  FROM o FULL OUTER JOIN n ON o.station_id = n.station_id AND o.date IS NOT DISTINCT FROM n.date
) AS d WHERE status IS NOT NULL
"""

# Every year's summary as the bucket stood at 2024-10-13 00:00 UTC.
REBUILD_AS_OF_SQL = _summary_of_files_sql(f"""
SELECT version_id, station_id FROM (
  SELECT DISTINCT v.version_id, v.object_key, v.last_modified,
         left(string_split(v.object_key, '/')[4], length(string_split(v.object_key, '/')[4]) - 8) AS station_id
  FROM file_versions AS v
  WHERE v.last_modified <= TIMESTAMPTZ '2024-10-13 00:00:00+00'
    AND len(string_split(v.object_key, '/')) = 4
    AND regexp_full_match(string_split(v.object_key, '/')[3], '[0-9]{{4}}')
    AND suffix(string_split(v.object_key, '/')[4], '-' || string_split(v.object_key, '/')[3] || '.gz')
    AND length(string_split(v.object_key, '/')[4]) > 8
    AND NOT EXISTS (
      SELECT 1 FROM ({typed_rows_sql('SELECT version_id, line FROM obs_lines', 'version_id, ok', strict=False)}) AS p
      WHERE p.version_id = v.version_id AND NOT p.ok)
) AS clean
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) = 1
""")


def _catch_up_sql(run_times: Sequence[str], years: str = "2024") -> str:
    from stationlake.operators.manifest import STATION_VERSIONS_SQL

    parsable = f"""
SELECT v.* FROM ({STATION_VERSIONS_SQL}) AS v
WHERE v.year IN ({years}) AND NOT EXISTS (
  SELECT 1 FROM ({typed_rows_sql('SELECT version_id, line FROM obs_lines', 'version_id, ok', strict=False)}) AS p
  WHERE p.version_id = v.version_id AND NOT p.ok)
"""
    ctes = [f"parsable AS ({parsable})", "t0 AS (SELECT * FROM daily_weather)"]
    for i, run in enumerate(run_times, start=1):
        seen = f"""
SELECT * FROM parsable WHERE last_modified <= TIMESTAMPTZ '{run}'
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) = 1
"""
        fresh = f"SELECT * FROM ({seen}) AS s WHERE last_modified > TIMESTAMPTZ '{run}' - INTERVAL 24 HOURS"
        batch = checked_batch_sql(_summary_of_files_sql(fresh))
        ctes.append(f"b{i} AS ({batch})")
        ctes.append(f"""t{i} AS (
  SELECT d.* FROM t{i - 1} AS d
  WHERE NOT EXISTS (SELECT 1 FROM b{i} AS b WHERE b.station_id = d.station_id AND b.date = d.date)
  UNION ALL SELECT * FROM b{i})""")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM t{len(run_times)}"


# The stored table after replaying the daily runs of 2024-10-12 to 2024-10-15 at 00:01 UTC.
REFRESH_CATCH_UP_SQL = _catch_up_sql(
    [
        "2024-10-12 00:01:00+00",
        "2024-10-13 00:01:00+00",
        "2024-10-14 00:01:00+00",
        "2024-10-15 00:01:00+00",
    ]
)

# How far the stored means moved between the runs of 2024-10-14 and 2024-10-15, over every year folder.
SUMMARY_DRIFT_SQL = summary_drift_sql(
    _catch_up_sql(["2024-10-14 00:01:00+00"], "2020, 2021, 2022, 2023, 2024"),
    _catch_up_sql(["2024-10-14 00:01:00+00", "2024-10-15 00:01:00+00"], "2020, 2021, 2022, 2023, 2024"),
)

# The monthly table after the daily run.
REFRESH_MONTHLY_SQL = monthly_summary_sql(REFRESH_SQL)

_RELOADED_SQL = checked_batch_sql(
    _summary_of_files_sql(f"SELECT * FROM ({CURRENT_STATION_FILES_SQL}) AS cf WHERE year IN (2023, 2024)")
)

# The stored table after 2023 was loaded afresh.
RELOAD_YEAR_SQL = f"""
SELECT * FROM daily_weather WHERE year(date) <> 2023
UNION ALL
SELECT * FROM ({_RELOADED_SQL}) AS r WHERE year(date) = 2023
"""


def _backfill_by_year_sql(years: Sequence[int]) -> str:
    real = (
        "CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 "
        "THEN day BETWEEN 1 AND day(last_day(make_date(year, month, 1))) ELSE false END"
    )
    present = "year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"
    ctes = ["t0 AS (SELECT * FROM daily_weather WHERE false)"]
    for i, year in enumerate(years, start=1):
        lines = f"""
SELECT f.station_id, l.line FROM obs_lines AS l
JOIN ({CURRENT_STATION_FILES_SQL}) AS f ON l.version_id = f.version_id
WHERE f.year = {year}
"""
        ctes.append(f"r{i} AS ({typed_rows_sql(lines, 'station_id, ok', strict=False)})")
        ctes.append(
            f"b{i} AS ({summary_sql(f'(SELECT * FROM r{i} WHERE ok AND NOT ({present}) OR ok AND {real}) AS h')})"
        )
        failed = f"""(
  EXISTS (SELECT 1 FROM r{i} WHERE NOT ok)
  OR EXISTS (SELECT 1 FROM r{i} WHERE ok AND {present} AND NOT ({real}))
  OR EXISTS (SELECT 1 FROM b{i} WHERE station_id IS NULL OR date IS NULL
                                   OR length(station_id) NOT BETWEEN 12 AND 14)
  OR EXISTS (SELECT 1 FROM b{i} AS b JOIN t{i - 1} AS d ON b.station_id = d.station_id AND b.date = d.date)
)"""
        ctes.append(f"t{i} AS (SELECT * FROM t{i - 1} UNION ALL SELECT * FROM b{i} WHERE NOT {failed})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM t{len(years)}"


# A new table loaded by one insert-only run per year, 2020 to 2024, in order.
BACKFILL_BY_YEAR_SQL = _backfill_by_year_sql([2020, 2021, 2022, 2023, 2024])
