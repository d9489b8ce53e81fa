"""The stored daily summary: a Parquet table kept by year, with the rules of a keyed table.

Reads always return the fixed 23 columns in order. Writes keep the semantics of
a database table without a database:

* :meth:`SummaryTable.insert` is insert-only. The batch is checked against
  the table rules and against the stored keys of the years it touches; any
  violation or existing key fails the whole write before a file is written.
* :meth:`SummaryTable.upsert` replaces whole rows of stored keys (NULLs
  included), inserts new keys and deletes nothing. Only the years present in
  the batch's dates are read and rewritten.

Every write is one new version of the table (see :mod:`stationlake.sinks.year_store`):
readers see it whole or not at all, and a write that stopped is just repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.checks import broken_rules, require_unique, require_valid
from stationlake.schema import KEY, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from stationlake.sinks.scratch import materialize, remove
from stationlake.sinks.year_store import PARTITION, Version, YearStore


def with_partition(df: DataFrame) -> DataFrame:
    return df.select(*SUMMARY_COLUMNS, F.year("date").alias(PARTITION))


def _clustered(df: DataFrame) -> DataFrame:
    """Rows ordered by year, station and date so each file covers few stations.

    Row-group statistics on ``station_id`` then let a one-station read skip
    most of a year's files.
    """
    return df.repartitionByRange(PARTITION, "station_id", "date").sortWithinPartitions(
        PARTITION, "station_id", "date"
    )


class KeyConflictError(ValueError):
    """An insert-only write met keys that are already stored."""


class SummaryTable:
    """A daily summary table at ``path``; created by the first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.store = YearStore(spark, self.path, SUMMARY_SCHEMA)

    # Reading -------------------------------------------------------------

    def exists(self) -> bool:
        return self.store.version().complete > 0

    def read(self, years: Iterable[int] | None = None, version: Version | None = None) -> DataFrame:
        """The stored rows, optionally only of some years (other folders are not opened) or of an older version."""
        return self.store.read(years, version)

    def read_station(self, station_id: str, first_day, last_day) -> DataFrame:
        """One station's rows over an inclusive date range, as a dashboard reads them.

        Only the years of the range are opened; the station and date filters
        reach the Parquet scan, which skips row groups that lack the station.
        """
        years = range(first_day.year, last_day.year + 1)
        return self.read(years).where(
            (F.col("station_id") == F.lit(station_id))
            & F.col("date").between(F.lit(first_day), F.lit(last_day))
        )

    # Writing -------------------------------------------------------------

    def _staged(self, batch: DataFrame, purpose: str) -> tuple[DataFrame, str, int, list[int]]:
        """The batch written once to the shared folder and checked: rows, path, their number and their years.

        What a row shows on its own is counted while it is written; only the
        search for repeated keys reads the batch again.
        """
        seen = Observation()
        years = F.collect_set(F.year("date")).alias("years")
        watched = batch.select(*SUMMARY_COLUMNS).observe(seen, F.count(F.lit(1)).alias("n"), years, broken_rules().alias("broken"))
        staged, path = materialize(watched, purpose)
        try:
            if seen.get["broken"]:
                require_valid(staged)
            require_unique(staged)
        except Exception:
            remove(self.spark, path)
            raise
        return staged, path, seen.get["n"], sorted(seen.get["years"])

    def create(self, batch: DataFrame) -> int:
        """Writes a new table from a batch; fails if the table already exists."""
        if self.exists():
            raise FileExistsError(f"summary table already exists at {self.path}")
        return self.insert(batch)

    def share(self, path: str) -> None:
        """Starts this table with the rows of the summary at ``path``, which is neither copied nor changed.

        Writes go to this table alone, so jobs can be tried on stored data.
        """
        self.store.share(path)

    def insert(self, batch: DataFrame) -> int:
        """Appends a batch, failing without writing if any of its keys is stored.

        Returns the number of rows written.
        """
        before = self.store.version()
        staged, path, n_rows, years = self._staged(batch, "insert-batch")
        try:
            if before.years.keys() & set(years):
                conflicts = staged.join(self.read(years, before).select(*KEY), KEY, "left_semi")
                found = conflicts.select(*KEY).limit(5).collect()
                if found:
                    detail = ", ".join(f"({r.station_id}, {r.date})" for r in found)
                    raise KeyConflictError(f"keys already stored: {detail}")
            self.store.write(_clustered(with_partition(staged)), before)
            return n_rows
        finally:
            remove(self.spark, path)

    def upsert(self, batch: DataFrame) -> int:
        """Inserts new keys and replaces whole stored rows of existing ones.

        Stored rows without a batch row stay as they are; nothing is deleted.
        Returns the number of batch rows applied.
        """
        before = self.store.version()
        staged, path, n_rows, years = self._staged(batch, "upsert-batch")
        try:
            if n_rows:
                kept = self.read(years, before).join(staged.select(*KEY), KEY, "left_anti")
                self.store.write(_clustered(with_partition(kept.unionByName(staged))), before, years)
            return n_rows
        finally:
            remove(self.spark, path)

    def reload_year(self, year: int, batch: DataFrame) -> int:
        """Puts the batch's rows of one year in place of all that is stored for it.

        The whole batch is checked first; its rows of other years are not
        stored. Returns the number of rows that the year now has.
        """
        before = self.store.version()
        staged, path, _, _ = self._staged(batch, "reload-batch")
        try:
            own = with_partition(staged).where(F.col(PARTITION) == year)
            after = self.store.write(_clustered(own), before, [year])
            return self.read([year], after).count()
        finally:
            remove(self.spark, path)

    def replace_years(self, rows: DataFrame) -> None:
        """Replaces exactly the years present in ``rows``, which carries the ``year`` column; others are kept."""
        self.store.write(_clustered(rows.select(*SUMMARY_COLUMNS, PARTITION)), self.store.version(), None)
