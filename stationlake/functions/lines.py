"""Parsing raw text lines into twelve typed integers.

A good line, once trimmed of whitespace at both ends, holds exactly twelve
tokens separated by runs of whitespace. Each token is an optional minus sign
followed by ASCII digits and must fit a signed 32-bit integer. The token
``-9999`` exactly means a missing value; any other token is its integer value,
so ``-09999`` is the number -9999.

Parsing is a chain of projections: :func:`tokenize` trims and splits each
line once into helper columns, and the other functions read those columns.
Keeping the split in its own column means Spark evaluates it once per line
instead of once per field. Everything is a built-in expression, so parsing
runs in whole-stage generated code next to the scan; no Python sees a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.dates import is_real_date
from stationlake.schema import LINE_FIELDS, MISSING_TOKEN

N_FIELDS = len(LINE_FIELDS)

# Helper columns added by tokenize().
PLAIN = "_line_plain"
TRIMMED = "_line_trimmed"
TOKENS = "_line_tokens"

# Java regular expressions: a run of whitespace, and a whole line of twelve
# integer tokens separated by single spaces.
_SPACE_RUN = r"\s+"
_INT_TOKEN = r"-?[0-9]+"
_TWELVE_INTS = rf"\A{_INT_TOKEN}( {_INT_TOKEN}){{{N_FIELDS - 1}}}\z"
# A run of ten or more significant digits: the only tokens that can leave the
# signed 32-bit range, so only lines holding one get the exact range check.
_TEN_DIGITS = r"[1-9][0-9]{9}"

# A line that is plainly good: twelve integers of at most nine digits, a year
# from 1 to 9999, a month from 1 to 12 and a day from 1 to 28. Such a line
# always parses and always forms a real date, so only lines that do not
# match need the exact checks.
_PLAIN_GOOD = (
    r"\A\s*0*[1-9][0-9]{0,3}\s+0*([1-9]|1[0-2])\s+0*([1-9]|1[0-9]|2[0-8])"
    r"(\s+-?[0-9]{1,9}){9}\s*\z"
)

# Reasons a line cannot be loaded, in the order they are tested.
REASON_FIELD_COUNT = "field_count"
REASON_NOT_INTEGER = "not_integer"
REASON_OUT_OF_RANGE = "out_of_range"
REASON_BAD_DATE = "bad_date"


def tokenize(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds helper columns: whether the line is plainly good, its trimmed text and tokens.

    A plainly good line (nearly all of them) is read with one pass of a
    cached pattern that extracts its twelve integers. Any other line has
    every run of whitespace turned into one space, its ends trimmed and is
    split on a single space, which needs no regular expression per row; the
    exact checks then decide about it.
    """
    raw = F.col(line)
    spaced = F.btrim(F.regexp_replace(raw, _SPACE_RUN, " "), F.lit(" "))
    return (
        df.withColumn(PLAIN, raw.rlike(_PLAIN_GOOD))
        .withColumn(TRIMMED, F.when(F.col(PLAIN), raw).otherwise(spaced))
        .withColumn(
            TOKENS,
            F.when(F.col(PLAIN), F.regexp_extract_all(raw, F.lit(_INT_TOKEN), 0)).otherwise(
                F.split(F.col(TRIMMED), " ")
            ),
        )
    )


def plainly_good(line: str = "line") -> Column:
    """True for a raw line that certainly loads (see ``_PLAIN_GOOD``); one regex."""
    return F.col(line).rlike(_PLAIN_GOOD)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(PLAIN, TRIMMED, TOKENS)


def token_count() -> Column:
    """Number of tokens on a line; 0 for a blank line."""
    return (
        F.when(F.col(PLAIN), F.lit(N_FIELDS))
        .when(F.col(TRIMMED) == "", F.lit(0))
        .otherwise(F.size(TOKENS))
    )


def _token(i: int) -> Column:
    return F.col(TOKENS).getItem(i)


def _tokens_fit_int() -> Column:
    exact = F.forall(F.col(TOKENS), lambda t: t.try_cast("int").isNotNull())
    return ~F.col(TRIMMED).rlike(_TEN_DIGITS) | exact


def parses() -> Column:
    """True when a tokenized line holds exactly twelve integers that fit 32 bits.

    Plainly good lines pass at once. For the others one regular expression
    covers the token count and the integer syntax, and the range check runs
    only on lines holding a ten-digit run.
    """
    return F.col(PLAIN) | (F.col(TRIMMED).rlike(_TWELVE_INTS) & _tokens_fit_int())


def parse_failure() -> Column:
    """Why a tokenized line cannot be loaded, or NULL when it parses.

    ``field_count``, ``not_integer`` or ``out_of_range``, the first that
    applies. Dates are not checked here: see :func:`load_failure`.
    """
    return (
        F.when(parses(), F.lit(None).cast("string"))
        .when(token_count() != N_FIELDS, F.lit(REASON_FIELD_COUNT))
        .when(~F.col(TRIMMED).rlike(_TWELVE_INTS), F.lit(REASON_NOT_INTEGER))
        .otherwise(F.lit(REASON_OUT_OF_RANGE))
    )


def token_value(token: Column) -> Column:
    """Integer value of a valid token, NULL for the missing-value token."""
    return F.when(token == F.lit(MISSING_TOKEN), F.lit(None).cast("int")).otherwise(
        token.cast("int")
    )


def with_parse_failure(df: DataFrame, name: str = "reason") -> DataFrame:
    """Adds the parse failure of a tokenized line as column ``name``."""
    return df.withColumn(name, parse_failure())


def load_failure(failure: str = "reason") -> Column:
    """A parse failure, or ``bad_date`` when year, month and day are all present
    but form no real date. Needs the ``failure`` column of :func:`with_parse_failure`.
    """
    y, m, d = (token_value(_token(i)) for i in range(3))
    return (
        F.when(F.col(PLAIN), F.lit(None).cast("string"))
        .when(F.col(failure).isNotNull(), F.col(failure))
        .when(
            y.isNotNull() & m.isNotNull() & d.isNotNull() & ~is_real_date(y, m, d),
            F.lit(REASON_BAD_DATE),
        )
    )


def strict_fields(df: DataFrame, context: Column) -> DataFrame:
    """Replaces the helper columns of a tokenized frame by the twelve typed fields.

    A line that does not parse fails the query; ``context`` (for instance the
    file it came from) goes into the error message. The check sits in the
    expression every field is read from, so it cannot be optimised away; give
    it a column from the file side of a join so it is never pushed below
    the join onto lines the join would drop.
    """
    message = F.concat(
        F.lit("malformed line in "), context.cast("string"), F.lit(": "), F.col(TRIMMED)
    )
    checked = F.when(parses(), F.col(TOKENS)).otherwise(
        F.raise_error(message).cast("array<string>")
    )
    out = df.withColumn(TOKENS, checked)
    out = out.select(
        *[c for c in df.columns if c not in (PLAIN, TRIMMED, TOKENS)],
        *[token_value(_token(i)).alias(name) for i, name in enumerate(LINE_FIELDS)],
    )
    return out


def lenient_fields(df: DataFrame, failure: str = "reason", keep_plain: bool = False) -> DataFrame:
    """Replaces the helper columns by the twelve typed fields, all NULL on a line
    whose ``failure`` column is set. Needs :func:`with_parse_failure` first.

    ``keep_plain`` keeps the plainly-good flag, whose lines need no date check.
    """
    ok = F.col(failure).isNull()
    dropped = (TRIMMED, TOKENS) if keep_plain else (PLAIN, TRIMMED, TOKENS)
    return df.select(
        *[c for c in df.columns if c not in dropped],
        *[F.when(ok, token_value(_token(i))).alias(name) for i, name in enumerate(LINE_FIELDS)],
    )
