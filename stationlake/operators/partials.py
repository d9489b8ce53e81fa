"""Mergeable per-version daily partials, so any set of file versions can be summarised.

Every job reads some *selection* of file versions: the changed files of a
daily run, the versions visible at a past moment, one version alone, one year
of files. Sums, counts, minima and maxima merge, so the lines are scanned and
aggregated once into one row per ``(version, station, date)`` and every
selection is then a small re-aggregation of those rows, never a second scan
of the lines.

Lines that do not parse are kept as one ``bad_line`` group per version, and
readings whose date parts are present but impossible as ``bad_date`` groups,
so a job can fail on them, skip their versions or report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.dates import date_or_null, is_real_date
from stationlake.functions.lines import PLAIN
from stationlake.operators.lines import lenient_rows, lines_of
from stationlake.operators.summary import MEAN_MEASURES, partial_aggregates, summarise_days
from stationlake.schema import SUMMARY_COLUMNS, TRIPLE_MEASURES

PARTIAL_KEY = ["version_id", "station_id", "date", "bad_date", "bad_line"]


def _merge_aggs() -> list[Column]:
    aggs = [F.sum("n_records").alias("n_records"), F.sum("n_rows").alias("n_rows")]
    for m in MEAN_MEASURES:
        aggs += [F.sum(f"{m}__sum").alias(f"{m}__sum"), F.sum(f"{m}__n").alias(f"{m}__n")]
    for m in TRIPLE_MEASURES:
        aggs += [F.min(f"{m}__min").alias(f"{m}__min"), F.max(f"{m}__max").alias(f"{m}__max")]
    return aggs


def version_partials(versions: DataFrame, lines: DataFrame, keep_bad: bool = False) -> DataFrame:
    """One row per version, station, date and flags, with mergeable aggregates.

    ``versions`` needs ``version_id`` and ``station_id``, one row per version.
    A line that does not parse lands in the version's ``bad_line`` group with
    no date; a parsed line whose date parts are all present but form no real
    date lands in a ``bad_date`` group. ``date`` is NULL when a part is missing.
    With ``keep_bad`` the lines of both kinds are kept as ``line``, equal ones of
    a version in one row.
    """
    tagged = lines_of(versions, lines, ("station_id",))
    parsed = lenient_rows(tagged, keep_plain=True).withColumn(
        "bad_line", F.col("reason").isNotNull()
    )
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    present = y.isNotNull() & m.isNotNull() & d.isNotNull()
    plain = F.col(PLAIN)
    keyed = parsed.select(
        "*",
        F.when(plain, F.make_date(y, m, d)).otherwise(date_or_null(y, m, d)).alias("date"),
        (~plain & F.coalesce(present & ~is_real_date(y, m, d), F.lit(False))).alias("bad_date"),
    ).drop(PLAIN)
    if not keep_bad:
        return keyed.groupBy(*PARTIAL_KEY).agg(*partial_aggregates())
    keyed = keyed.withColumn("line", F.when(F.col("bad_line") | F.col("bad_date"), F.col("line")))
    return keyed.groupBy(*PARTIAL_KEY, "line").agg(*partial_aggregates())


def damaged(partials: DataFrame) -> DataFrame:
    """Versions holding lines that cannot be loaded: ``version_id, n_bad_lines, n_bad_dates``."""
    return (
        partials.where(F.col("bad_line") | F.col("bad_date"))
        .groupBy("version_id")
        .agg(
            F.sum(F.when(F.col("bad_line"), F.col("n_rows")).otherwise(0)).alias("n_bad_lines"),
            F.sum(F.when(F.col("bad_date"), F.col("n_rows")).otherwise(0)).alias("n_bad_dates"),
        )
    )


def unparsable(partials: DataFrame) -> DataFrame:
    """Versions holding lines that do not parse: ``version_id, n_bad``."""
    return (
        partials.where(F.col("bad_line"))
        .groupBy("version_id")
        .agg(F.sum("n_rows").alias("n_bad"))
    )


def require_parsable(partials: DataFrame) -> None:
    """Raises when any version in ``partials`` holds a line that does not parse."""
    bad = unparsable(partials).orderBy("version_id").limit(5).collect()
    if bad:
        detail = ", ".join(f"version {r.version_id}: {r.n_bad} lines" for r in bad)
        raise ValueError(f"malformed lines in the selected files ({detail})")


def _checked_date(strict: bool) -> Column:
    station = F.coalesce(F.col("station_id"), F.lit("?"))
    bad_date = F.concat(F.lit("impossible date in the readings of station "), station)
    checked = F.when(F.col("bad_date"), F.raise_error(bad_date).cast("date"))
    if strict:
        bad_line = F.concat(
            F.lit("malformed line in a file of station "), station,
            F.lit(", version "), F.col("version_id").cast("string"),
        )
        checked = checked.when(F.col("bad_line"), F.raise_error(bad_line).cast("date"))
    return checked.otherwise(F.col("date"))


def day_totals(
    partials: DataFrame, by: list[str] | tuple[str, ...] = (), strict: bool = True
) -> DataFrame:
    """Merges partials into one row per ``by`` columns, station and date.

    An impossible date in the selection fails the query, even when its day
    would be filtered out. A line that does not parse fails it too when
    ``strict``; otherwise such lines are left out. ``n_files`` counts the
    versions that contribute to a day: each version has at most one good
    partial row per station and date.
    """
    selected = partials if strict else partials.where(~F.col("bad_line"))
    return (
        selected.withColumn("date", _checked_date(strict))
        .groupBy(*by, "station_id", "date")
        .agg(*_merge_aggs(), F.count(F.lit(1)).alias("n_files"))
    )


def summary_of(
    partials: DataFrame, by: list[str] | tuple[str, ...] = (), strict: bool = True
) -> DataFrame:
    """The daily summary of the selected versions' lines, taken together.

    With ``by`` columns (for instance ``version_id``), each value of them is
    summarised on its own and those columns lead the output.
    """
    days = day_totals(partials, by, strict)
    return summarise_days(days, keep=by).select(*by, *SUMMARY_COLUMNS)
