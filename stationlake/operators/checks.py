"""Table rules of the daily summary, as queries that return the violating rows.

Spark's Parquet tables cannot enforce a primary key or a CHECK constraint, so
each rule is a query; a sink runs them on the batch before it writes and
refuses the batch when any row comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.schema import KEY

MIN_ID_LENGTH = 12
MAX_ID_LENGTH = 14

RULE_LENGTH = "station_id_length"
RULE_NULL_KEY = "null_key"
RULE_DUPLICATE = "duplicate_key"


def _row_rules() -> list[Column]:
    """For each rule on single rows, its name where the row breaks it."""
    length = F.length("station_id")
    return [
        F.when(~length.between(MIN_ID_LENGTH, MAX_ID_LENGTH), F.lit(RULE_LENGTH)),
        F.when(F.col("station_id").isNull() | F.col("date").isNull(), F.lit(RULE_NULL_KEY)),
    ]


def first_broken_rule() -> Column:
    """The name of the first rule on single rows that a row breaks, or NULL."""
    return F.coalesce(*_row_rules())


def broken_rules() -> Column:
    """How many rows break a rule on single rows, as an aggregate to observe while they are written."""
    return F.count(first_broken_rule())


def repeated_keys(batch: DataFrame) -> DataFrame:
    """Each key held by more than one row, as a violation."""
    counted = batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counted.select(F.lit(RULE_DUPLICATE).alias("rule"), *KEY)


def violations(batch: DataFrame) -> DataFrame:
    """Every rule violation of a summary batch: ``rule, station_id, date``.

    ``station_id_length``: fewer than 12 or more than 14 characters.
    ``null_key``: station or date missing. ``duplicate_key``: a key held by
    more than one row, reported once. A row can break several rules.
    """
    per_row = batch.select(F.explode(F.array(*_row_rules())).alias("rule"), *KEY)
    return per_row.where(F.col("rule").isNotNull()).unionByName(repeated_keys(batch))


def _require_none(found: DataFrame, sample: int) -> None:
    rows = found.limit(sample).collect()
    if rows:
        detail = "; ".join(f"{r.rule} ({r.station_id}, {r.date})" for r in rows)
        raise ValueError(f"summary batch breaks the table rules: {detail}")


def require_valid(batch: DataFrame, sample: int = 5) -> None:
    """Raises with a few examples when the batch breaks a table rule."""
    _require_none(violations(batch), sample)


def require_unique(batch: DataFrame, sample: int = 5) -> None:
    """Raises with a few examples when the batch holds a key more than once."""
    _require_none(repeated_keys(batch), sample)
