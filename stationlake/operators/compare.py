"""Key matching between a summary batch and the stored table.

An upsert updates the batch rows whose key is stored and leaves the other
stored rows alone; a strict insert rejects the whole batch when any key is
stored. These are a semi join and an anti join on ``(station_id, date)``.
A NULL key never matches. Both sides are keyed summaries, so the join
shuffles on the key (or broadcasts a batch Spark measures as small), and the
busiest station spreads over all of its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.schema import KEY, SUMMARY_COLUMNS, VALUE_COLUMNS


def key_conflicts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose key is already stored, with the batch's values."""
    return batch.join(stored.select(*KEY), KEY, "left_semi").select(*SUMMARY_COLUMNS)


def untouched_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows that an upsert of the batch leaves alone, unchanged."""
    return stored.join(batch.select(*KEY), KEY, "left_anti").select(*SUMMARY_COLUMNS)


def upserted(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The table an upsert of the batch produces: untouched rows plus the batch."""
    return untouched_rows(stored, batch).unionByName(batch.select(*SUMMARY_COLUMNS))


def rows_differ(left: str = "l", right: str = "r") -> Column:
    """True when any of the 21 value columns differ, NULL equal to NULL."""
    out = F.lit(False)
    for c in VALUE_COLUMNS:
        out = out | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def diff_summaries(old: DataFrame, new: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Full outer comparison of two keyed summaries.

    ``key`` defaults to ``(station_id, date)``; NULL matches NULL, so a
    day without a date compares with its counterpart. Columns: the key, then
    ``in_old, in_new, differs``.
    """
    key = key or KEY
    extra = [c for c in key if c not in SUMMARY_COLUMNS]
    o = old.select(*extra, *SUMMARY_COLUMNS, F.lit(True).alias("_present")).alias("l")
    n = new.select(*extra, *SUMMARY_COLUMNS, F.lit(True).alias("_present")).alias("r")
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    joined = o.join(n, cond, "full_outer")
    return joined.select(
        *[F.coalesce(f"l.{c}", f"r.{c}").alias(c) for c in key],
        F.col("l._present").isNotNull().alias("in_old"),
        F.col("r._present").isNotNull().alias("in_new"),
        rows_differ("l", "r").alias("differs"),
    )
