"""Lines of file versions: tagging, typed parsing and load checks.

Lines arrive as ``(version_id, line)``. The versions to read come from the
listing, which is small next to the lines, so it is broadcast (behind a size
check) and the lines are never shuffled to be tagged. The busy station that
holds a large share of all lines therefore costs no skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions import lines as parse
from stationlake.schema import LINE_FIELDS


def lines_of(
    versions: DataFrame,
    lines: DataFrame,
    columns: list[str] | tuple[str, ...] = ("station_id",),
) -> DataFrame:
    """The lines of the given versions, tagged with the versions' columns.

    ``versions`` needs ``version_id`` and ``columns``; each version must appear
    once. The result has ``version_id``, ``columns`` and ``line``.

    One small job measures the versions: their smallest and largest
    ``version_id`` become a range filter that
    reaches the Parquet scan, so row groups of other versions (for a daily
    run, every older file) are skipped rather than read and dropped.
    """
    side = versions.select("version_id", *columns)
    stats = side.agg(
        F.count(F.lit(1)).alias("n"), F.min("version_id").alias("lo"), F.max("version_id").alias("hi")
    ).first()
    if stats.n == 0:
        lines = lines.where(F.lit(False))
    else:
        lines = lines.where(F.col("version_id").between(stats.lo, stats.hi))
    return lines.join(side, "version_id", "inner").select("version_id", *columns, "line")


def hourly_rows(tagged_lines: DataFrame) -> DataFrame:
    """Typed hourly rows from tagged lines; a line that does not parse fails the query.

    ``station_id`` comes from the file name, never from the line.
    """
    context = F.concat(
        F.lit("a file of station "), F.col("station_id"), F.lit(", version "),
        F.col("version_id").cast("string"),
    )
    tokens = parse.tokenize(tagged_lines.select("version_id", "station_id", "line"))
    return parse.strict_fields(tokens, context).select("station_id", *LINE_FIELDS)


def lenient_rows(tagged_lines: DataFrame, keep_plain: bool = False) -> DataFrame:
    """Tagged lines with a ``reason`` (NULL when the line parses) and typed fields.

    Fields are NULL on a line that does not parse; nothing fails.
    """
    parsed = parse.with_parse_failure(parse.tokenize(tagged_lines))
    return parse.lenient_fields(parsed, keep_plain=keep_plain)


def malformed(tagged_lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the first reason that applies.

    Reasons: ``field_count``, ``not_integer``, ``out_of_range``, ``bad_date``.
    A single regular expression first sets aside the plainly good lines, so
    the exact checks run only on the few others.
    """
    suspects = tagged_lines.where(~parse.plainly_good("line"))
    parsed = parse.with_parse_failure(parse.tokenize(suspects), "_parse")
    return parse.drop_helpers(
        parsed.withColumn("reason", parse.load_failure("_parse")).drop("_parse")
    ).where(F.col("reason").isNotNull())


def version_line_stats(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, malformed lines and distinct observed days of each version.

    ``versions`` has one row per ``version_id``. A line counts as bad when it
    does not parse (dates are not checked); ``n_days`` counts distinct
    ``(year, month, day)`` among good lines with all three parts present,
    real dates or not. Versions without lines get zeros.

    The first aggregate is keyed by version and day, so even a version that
    holds a third of all lines spreads over many groups; the second works on
    at most one row per version-day.
    """
    parsed = lenient_rows(lines.select("version_id", "line")).select(
        "version_id", "reason", *LINE_FIELDS[:3]
    )
    per_day = parsed.groupBy("version_id", *LINE_FIELDS[:3]).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("reason").alias("n_bad"),
    )
    has_day = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    per_version = per_day.groupBy("version_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bad").alias("n_bad"),
        F.count_if(has_day).alias("n_days"),
    )
    return versions.join(per_version, "version_id", "left").select(
        *versions.columns,
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
    )


# --- The same rules in DuckDB SQL, used to cross-check the Spark plans ------------


def tokenized_sql(source: str) -> str:
    """DuckDB: the rows of ``source`` (with a ``line``) plus trimmed text, tokens and ``ok``."""
    return f"""
SELECT *,
       CASE WHEN t = '' THEN 0 ELSE len(toks) END AS n_tokens,
       (CASE WHEN t = '' THEN 0 ELSE len(toks) END) = 12
         AND regexp_full_match(t, '-?[0-9]+(\\s+-?[0-9]+){{11}}')
         AND list_bool_and(list_transform(toks, lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL)) AS ok
FROM (
  SELECT *, regexp_split_to_array(t, '\\s+') AS toks
  FROM (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM ({source}) AS src) AS trimmed
) AS split_lines
"""


def _sql_value(i: int, guard: str) -> str:
    return f"CASE WHEN {guard} THEN (CASE WHEN toks[{i + 1}] = '-9999' THEN NULL ELSE CAST(toks[{i + 1}] AS INTEGER) END) END"


def typed_rows_sql(source: str, keep: str, strict: bool = True) -> str:
    """DuckDB: typed hourly fields of each line of ``source``.

    Strict: a line that does not parse raises. Otherwise its fields are NULL.
    """
    from stationlake.schema import LINE_FIELDS

    guard = "(CASE WHEN ok THEN true ELSE error('malformed line') END)" if strict else "ok"
    fields = ",\n       ".join(f"{_sql_value(i, guard)} AS {n}" for i, n in enumerate(LINE_FIELDS))
    return f"SELECT {keep},\n       {fields}\nFROM ({tokenized_sql(source)}) AS tok"


def _current_lines_sql(columns: str) -> str:
    from stationlake.operators.manifest import CURRENT_STATION_FILES_SQL

    return f"""
SELECT {columns}, l.line
FROM obs_lines AS l JOIN ({CURRENT_STATION_FILES_SQL}) AS f ON l.version_id = f.version_id
"""


# Raw lines of every current station file with station, folder year and key.
EXTRACT_LINES_SQL = _current_lines_sql("f.station_id, f.year, f.object_key")

# Typed hourly rows of every current station file; a bad line fails it.
STAGE_HOURLY_SQL = typed_rows_sql(
    _current_lines_sql("f.station_id, f.version_id"), "station_id"
)

# Lines, malformed lines and distinct observed days of every listed version.
VERSION_STATS_SQL = f"""
SELECT v.version_id, v.object_key, v.last_modified,
       coalesce(s.n_lines, 0) AS n_lines, coalesce(s.n_bad, 0) AS n_bad, coalesce(s.n_days, 0) AS n_days
FROM (SELECT DISTINCT version_id, object_key, last_modified FROM file_versions) AS v
LEFT JOIN (
  SELECT version_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT ok) AS n_bad,
         count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                             THEN (year, month, day) END) AS n_days
  FROM ({typed_rows_sql("SELECT version_id, line FROM obs_lines", "version_id, ok", strict=False)}) AS p
  GROUP BY version_id
) AS s ON s.version_id = v.version_id
"""

# Every failing line of every station-file version, with the first reason.
MALFORMED_LINES_SQL = f"""
SELECT version_id, object_key, line, reason
FROM (
  SELECT *, CASE
      WHEN n_tokens <> 12 THEN 'field_count'
      WHEN NOT regexp_full_match(t, '-?[0-9]+(\\s+-?[0-9]+){{11}}') THEN 'not_integer'
      WHEN NOT ok THEN 'out_of_range'
      WHEN toks[1] <> '-9999' AND toks[2] <> '-9999' AND toks[3] <> '-9999'
           AND NOT (CASE WHEN CAST(toks[1] AS INTEGER) BETWEEN 1 AND 9999 AND CAST(toks[2] AS INTEGER) BETWEEN 1 AND 12
                         THEN CAST(toks[3] AS INTEGER) BETWEEN 1 AND
                              day(last_day(make_date(CAST(toks[1] AS INTEGER), CAST(toks[2] AS INTEGER), 1)))
                         ELSE false END)
        THEN 'bad_date'
    END AS reason
  FROM ({tokenized_sql('''
    SELECT l.version_id, v.object_key, l.line
    FROM obs_lines AS l
    JOIN (SELECT DISTINCT version_id, object_key FROM file_versions
          WHERE len(string_split(object_key, '/')) = 4
            AND regexp_full_match(string_split(object_key, '/')[3], '[0-9]{4}')
            AND suffix(string_split(object_key, '/')[4], '-' || string_split(object_key, '/')[3] || '.gz')
            AND length(string_split(object_key, '/')[4]) > 8) AS v
      ON l.version_id = v.version_id''')}) AS tok
) AS r
WHERE reason IS NOT NULL
"""
