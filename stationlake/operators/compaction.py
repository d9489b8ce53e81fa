"""Compaction of many small station files into batches of 500 files per year.

Files are put in natural order of their names and numbered from 0 within
their folder year; ``batch`` is that number divided by 500, rounded down.
The lines of each batch are written together under ``year=/batch=``
folders, every line kept, the source untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.lines import lines_of

FILES_PER_BATCH = 500


def natural_key(name: str | Column) -> Column:
    """A sort key that orders names naturally.

    Names split into runs of digits and runs of other characters, compared
    run by run: digit runs by numeric value (any length: by digit count
    without leading zeros, then digits), other runs by code point; a name that
    is a prefix of another sorts first. Names that differ only in leading zeros
    are equal here, so callers order by the name itself next. Each run
    leads with a code point so a digit run against another character
    compares as the two characters would.
    """
    col = F.col(name) if isinstance(name, str) else name
    runs = F.regexp_extract_all(col, F.lit(r"([0-9]+|[^0-9]+)"), 1)

    def run_key(run: Column) -> Column:
        is_digits = run.rlike("^[0-9]")
        stripped = F.regexp_replace(run, "^0+(?=[0-9])", "")
        return F.struct(
            F.when(is_digits, F.lit(48)).otherwise(F.ascii(run)).alias("lead"),
            F.when(is_digits, F.length(stripped)).otherwise(F.lit(0)).alias("width"),
            F.when(is_digits, stripped).otherwise(run).alias("text"),
        )

    return F.transform(runs, run_key)


def file_batches(files: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Batch number of each current station file: ``year, batch, file_name, version_id``.

    The window is partitioned by year, so one task orders one year's file
    names (thousands), never lines.
    """
    order = Window.partitionBy("year").orderBy(natural_key("file_name"), "file_name")
    return files.select(
        "year",
        F.floor((F.row_number().over(order) - 1) / files_per_batch).cast("int").alias("batch"),
        "file_name",
        "version_id",
    )


def compact(files: DataFrame, lines: DataFrame, out_path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Writes each batch's lines under ``out_path/year=/batch=`` and returns the batch plan.

    The plan has one row per file: ``year, batch, file_name, n_lines`` (its
    lines, repeats and blank ones included). Lines are written unchanged with
    their file name. A rebalance on ``(year, batch)`` lets adaptive execution
    split a batch holding a very large file over several tasks.
    """
    plan = file_batches(files, files_per_batch)
    tagged = lines_of(plan, lines, ("year", "batch", "file_name"))
    (
        tagged.select("year", "batch", "file_name", "line")
        .hint("rebalance", "year", "batch")
        .write.mode("errorifexists")
        .partitionBy("year", "batch")
        .parquet(out_path)
    )
    spark = files.sparkSession
    written = spark.read.parquet(out_path)
    counts = written.groupBy("year", "batch", "file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    return plan.join(counts, ["year", "batch", "file_name"], "left").select(
        "year", "batch", "file_name", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")
    )
