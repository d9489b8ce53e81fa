"""Rows kept by year, where every change is one new version that readers see as a whole.

A write puts its files into a folder of its own, ``<path>/<write>/year=<yyyy>/``,
which no reader knows yet. Then it writes one small version file,
``<path>/_versions/<number>.json``, that names the folders of each year. The
newest complete version file is the table. So:

* a reader sees the table before or after a write, never between, and changes
  nothing;
* a write that stops leaves files that no version names, and is simply repeated;
* of two writers that start from the same version, the second one fails, since
  a version file is only ever created, not replaced.

Folders of older versions stay, for readers that still use them and for
:meth:`YearStore.read` at an older version; ``unused_folders`` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.sinks.scratch import remove

PARTITION = "year"
_VERSIONS = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after this write had read it."""


@dataclass(frozen=True)
class Version:
    """One state of a store: the folders of each year, and what the writer noted about it.

    ``number`` is that of the newest version file, also of an incomplete one. A
    folder with a full path belongs to another table and may hold more years.
    """

    number: int = 0
    years: dict[int, list[str]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    complete: int = 0


class YearStore:
    """The rows below ``path``, of the given schema with a column that names each row's day."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: str = "date"):
        self.spark, self.path, self.schema, self.day = spark, path.rstrip("/"), schema, day

    def _files(self, path: str):
        """The file system of a path, and the path as it takes it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, path: str) -> list[str]:
        files, path = self._files(path)
        return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []

    def version(self, number: int | None = None) -> Version:
        """The newest version, or the one of that number; an empty one if nothing was written."""
        numbers = sorted((int(name.removesuffix(".json")) for name in self._names(f"{self.path}/{_VERSIONS}") if name[0] != "."), reverse=True)
        newest = numbers[0] if numbers else 0
        for found in numbers if number is None else [number]:
            files, path = self._files(f"{self.path}/{_VERSIONS}/{found:012d}.json")
            stream = files.open(path)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                state = json.loads(text)
            except ValueError:  # its writer is not done with it, or never will be
                continue
            return Version(newest, {int(year): folders for year, folders in state["years"].items()}, state["note"], found)
        return Version(newest)

    def read(self, years: Iterable[int] | None = None, version: Version | None = None) -> DataFrame:
        """The rows of a version, by default the newest, optionally only of some years, whose folders alone are opened."""
        version = version or self.version()
        wanted = version.years if years is None else {year: version.years[year] for year in set(years) & version.years.keys()}
        shared: dict[str, list[int]] = {}
        own = [f"{self.path}/{folder}" for folders in wanted.values() for folder in folders if not _is_shared(folder)]
        for year, folders in wanted.items():
            for folder in filter(_is_shared, folders):
                shared.setdefault(folder, []).append(year)
        reader = self.spark.read.schema(self.schema)
        frames = [reader.parquet(*own)] if own else []
        frames += [reader.parquet(folder).where(self._dated(of)) for folder, of in shared.items()]
        return reduce(DataFrame.union, frames) if frames else self.spark.createDataFrame([], self.schema)

    def _dated(self, years: list[int]) -> Column:
        """Whether a row's day is in one of the years, as ranges that reach the scan."""
        first = [year for year in sorted(years) if year - 1 not in years]
        last = [year for year in sorted(years) if year + 1 not in years]
        ranges = [F.col(self.day).between(F.make_date(F.lit(a), F.lit(1), F.lit(1)), F.make_date(F.lit(b), F.lit(12), F.lit(31))) for a, b in zip(first, last)]
        return reduce(Column.__or__, ranges)

    def write(self, rows: DataFrame, base: Version, replaced: Iterable[int] | None = (), note: dict | None = None) -> Version:
        """Adds rows to the version ``base`` and makes that the newest version.

        ``rows`` has the columns of the schema and ``year``. What the years
        ``replaced`` held before goes; None stands for all years of the rows.
        """
        folder = uuid.uuid4().hex
        # Where station IDs are too many for a dictionary, a filter tells a reader which row groups lack one.
        writer = rows.write.partitionBy(PARTITION).option("parquet.bloom.filter.enabled#station_id", "true")
        try:
            writer.parquet(f"{self.path}/{folder}")
            written = {int(name.partition("=")[2]): f"{folder}/{name}" for name in self._names(f"{self.path}/{folder}") if "=" in name}
            gone = set(written if replaced is None else replaced)
            years = {year: list(folders) for year, folders in base.years.items() if year not in gone}
            for year, name in written.items():
                years.setdefault(year, []).append(name)
            return self._commit(base, years, note)
        except Exception:
            remove(self.spark, f"{self.path}/{folder}")
            raise

    def compact(self, most: int, arrange: Callable[[DataFrame], DataFrame]) -> None:
        """Puts the files of each year with more than ``most`` folders together; ``arrange`` adds and sorts by ``year``."""
        base = self.version()
        crowded = [year for year, folders in base.years.items() if len(folders) > most]
        if crowded:
            self.write(arrange(self.read(crowded, base)), base, crowded, base.note)

    def share(self, path: str) -> Version:
        """Starts the store with the rows of another Parquet table, which stays as it is and is not copied."""
        found = self.spark.read.schema(self.schema).parquet(path).agg(F.collect_set(F.year(self.day)).alias("years")).first()
        return self._commit(self.version(), {year: [path] for year in sorted(found.years)}, None)

    def _commit(self, base: Version, years: dict[int, list[str]], note: dict | None) -> Version:
        """Creates the version file after ``base``, which only one writer can."""
        number = base.number + 1
        files, path = self._files(f"{self.path}/{_VERSIONS}/{number:012d}.json")
        if files.exists(path):
            raise ConcurrentWriteError(f"version {number} of {self.path} was written by another job")
        stream = files.create(path, False)
        try:
            stream.write(json.dumps({"years": years, "note": note or {}}).encode())
        finally:
            stream.close()
        return Version(number, years, note or {}, number)

    def unused_folders(self) -> list[str]:
        """Folders below ``path`` that the newest version does not name: older versions, and writes that stopped.

        They can be deleted once no reader uses an older version and no write runs.
        """
        named = {folder for folders in self.version().years.values() for folder in folders}
        written = [name for name in self._names(self.path) if name[0] not in "_."]
        return sorted(f"{self.path}/{name}/{part}" for name in written for part in self._names(f"{self.path}/{name}") if "=" in part and f"{name}/{part}" not in named)


def _is_shared(folder: str) -> bool:
    return "/year=" not in folder or folder.startswith("/") or "://" in folder
