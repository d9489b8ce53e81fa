"""Column expressions that read an object key of the bucket.

Keys look like ``isd-lite/data/<year>/<station_id>-<year>.gz``. The third
segment is the folder year and the fourth the file name. A station file's
name is its station ID followed by ``-<folder year>.gz``, matched exactly and
case-sensitively; the ID is what remains after removing that suffix at the
end only, so ``123456-20241-2024.gz`` belongs to station ``123456-20241``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION_SUFFIX = ".gz"
N_SEGMENTS = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segments(key: str | Column) -> Column:
    return F.split(_col(key), "/")


def has_four_segments(key: str | Column) -> Column:
    return F.size(segments(key)) == N_SEGMENTS


def folder_year_text(key: str | Column) -> Column:
    return segments(key).getItem(2)


def folder_year(key: str | Column) -> Column:
    """The third segment as an integer, NULL unless it is four ASCII digits."""
    seg = folder_year_text(key)
    return F.when(seg.rlike(r"\A[0-9]{4}\z"), seg.cast("int"))


def file_name(key: str | Column) -> Column:
    """The fourth segment; empty for a folder marker such as ``isd-lite/data/2022/``."""
    return segments(key).getItem(3)


def _station_suffix(key: str | Column) -> Column:
    return F.concat(F.lit("-"), folder_year_text(key), F.lit(STATION_SUFFIX))


def is_station_file(key: str | Column) -> Column:
    """True for ``<at least one character>-<folder year>.gz`` in a year folder."""
    name = file_name(key)
    suffix = _station_suffix(key)
    return (
        folder_year(key).isNotNull()
        & F.endswith(name, suffix)
        & (F.length(name) > F.length(suffix))
    )


def station_id(key: str | Column) -> Column:
    """The station ID of a station file, NULL for any other object."""
    name = file_name(key)
    suffix = _station_suffix(key)
    return F.when(
        is_station_file(key), name.substr(F.lit(1), F.length(name) - F.length(suffix))
    )
