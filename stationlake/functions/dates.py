"""Calendar dates from separate year, month and day integers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """True when the three parts form a Gregorian date in years 1 to 9999.

    Never raises; false when a part is missing. Each part appears once or
    twice in the expression, so it stays small wherever the optimizer
    copies it.
    """
    y, m, d = _col(year), _col(month), _col(day)
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(y, m, d, zero, zero, zero)
    return y.between(1, 9999) & midnight.isNotNull()


def observation_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date of a reading, NULL when a part is missing.

    Parts that form no real date fail the query, as the summary table demands.
    """
    y, m, d = _col(year), _col(month), _col(day)
    message = F.format_string("impossible date: year %s month %s day %s", y, m, d)
    return (
        F.when(y.isNull() | m.isNull() | d.isNull(), F.lit(None).cast("date"))
        .when(is_real_date(y, m, d), F.make_date(y, m, d))
        .otherwise(F.raise_error(message).cast("date"))
    )


def date_or_null(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date of a reading, NULL when a part is missing or the date is impossible."""
    y, m, d = _col(year), _col(month), _col(day)
    return F.when(is_real_date(y, m, d), F.make_date(y, m, d))


def utc(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from an ISO string or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def cutoff(as_of: str | dt.datetime, lookback: dt.timedelta) -> dt.datetime:
    """Start of a run's freshness window: files changed strictly after it count."""
    return utc(as_of) - lookback
