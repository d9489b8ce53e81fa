"""How station files changed across their stored versions.

All of these work from per-version daily partials (see
:mod:`stationlake.operators.partials`) and from the listing, which is small;
windows are partitioned by object, so their size is the number of versions
of one file, never the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.compare import diff_summaries
from stationlake.operators.partials import damaged, summary_of


def version_health(versions: DataFrame, partials: DataFrame) -> DataFrame:
    """Station-file versions with ``n_bad`` (lines that cannot be loaded) and ``clean``."""
    bad = damaged(partials).select(
        "version_id", (F.col("n_bad_lines") + F.col("n_bad_dates")).alias("n_bad")
    )
    return versions.join(bad, "version_id", "left").select(
        *versions.columns,
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        F.col("n_bad").isNull().alias("clean"),
    )


def damaged_versions(versions: DataFrame, partials: DataFrame, current: DataFrame) -> DataFrame:
    """Versions holding malformed lines, the clean version that replaced each, and
    whether the damaged one is still current.

    ``replaced_by`` is the same object's earliest later clean version, by
    last_modified then version_id; NULL when none exists.
    """
    health = version_health(versions, partials)
    later = Window.partitionBy("object_key").orderBy("last_modified", "version_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    next_clean = F.min(F.when(F.col("clean"), F.struct("last_modified", "version_id"))).over(later)
    is_current = current.select("version_id", F.lit(True).alias("is_current"))
    return (
        health.withColumn("replaced_by", next_clean.getField("version_id"))
        .where(~F.col("clean"))
        .join(is_current, "version_id", "left")
        .select(
            "version_id",
            "object_key",
            "last_modified",
            "n_bad",
            "replaced_by",
            F.coalesce("is_current", F.lit(False)).alias("is_current"),
        )
    )


def clean_predecessors(versions: DataFrame, partials: DataFrame) -> DataFrame:
    """Clean versions paired with the clean version before them of the same object.

    Columns: object_key, station_id, version_id, previous_id.
    """
    health = version_health(versions, partials).where(F.col("clean"))
    order = Window.partitionBy("object_key").orderBy("last_modified", "version_id")
    return health.select(
        "object_key", "station_id", "version_id", F.lag("version_id").over(order).alias("previous_id")
    ).where(F.col("previous_id").isNotNull())


def late_days(versions: DataFrame, partials: DataFrame) -> DataFrame:
    """Days first delivered by a later version, after later days already were.

    One row per clean version with a clean predecessor and per date that has
    lines here, none in the predecessor, and is not after the predecessor's
    latest date. ``n_lines`` counts this version's lines on that date.
    """
    pairs = clean_predecessors(versions, partials)
    days = partials.where(~F.col("bad_line") & F.col("date").isNotNull()).groupBy(
        "version_id", "date"
    ).agg(F.sum("n_rows").alias("n_lines"))
    previous_days = days.select(F.col("version_id").alias("previous_id"), "date")
    previous_last = days.groupBy(F.col("version_id").alias("previous_id")).agg(
        F.max("date").alias("previous_last")
    )
    return (
        days.join(pairs.select("object_key", "version_id", "previous_id"), "version_id")
        .join(previous_last, "previous_id")
        .where(F.col("date") <= F.col("previous_last"))
        .join(previous_days, ["previous_id", "date"], "left_anti")
        .select("object_key", "version_id", "date", F.col("n_lines").cast("bigint"))
    )


def revised_days(versions: DataFrame, partials: DataFrame, current: DataFrame) -> DataFrame:
    """Days whose summary differs between a file's current version and the clean
    version before it: ``added``, ``removed`` or ``changed``.
    """
    health = version_health(versions, partials)
    order = Window.partitionBy("object_key").orderBy("last_modified", "version_id")
    earlier_clean = F.max(F.when(F.col("clean"), F.struct("last_modified", "version_id"))).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = (
        health.withColumn("previous_id", earlier_clean.getField("version_id"))
        .join(current.select("version_id"), "version_id", "left_semi")
        .where(F.col("previous_id").isNotNull())
        .select("object_key", "version_id", "previous_id")
    )
    wanted = pairs.select("version_id").unionByName(
        pairs.select(F.col("previous_id").alias("version_id"))
    )
    per_version = summary_of(partials.join(wanted, "version_id", "left_semi"), ("version_id",))
    now = per_version.join(pairs.select("object_key", "version_id"), "version_id").drop("version_id")
    before = per_version.join(
        pairs.select("object_key", F.col("previous_id").alias("version_id")), "version_id"
    ).drop("version_id")
    keyed = ["object_key", "station_id", "date"]
    diff = diff_summaries(before, now, keyed)
    change = (
        F.when(~F.col("in_old"), F.lit("added"))
        .when(~F.col("in_new"), F.lit("removed"))
        .when(F.col("differs"), F.lit("changed"))
    )
    return diff.select(*keyed, change.alias("change")).where(F.col("change").isNotNull())




# --- The same reports in DuckDB SQL, used to cross-check the Spark plans ----------


def versions_health_sql() -> str:
    from stationlake.operators.lines import MALFORMED_LINES_SQL
    from stationlake.operators.manifest import STATION_VERSIONS_SQL

    return f"""
SELECT v.*, coalesce(b.n_bad, 0) AS n_bad
FROM ({STATION_VERSIONS_SQL}) AS v
LEFT JOIN (SELECT version_id, count(*) AS n_bad FROM ({MALFORMED_LINES_SQL}) AS m GROUP BY version_id) AS b
  ON b.version_id = v.version_id
"""


def _damaged_sql() -> str:
    from stationlake.operators.manifest import CURRENT_STATION_FILES_SQL

    return f"""
WITH h AS ({versions_health_sql()})
SELECT d.version_id, d.object_key, d.last_modified, d.n_bad,
       (SELECT c.version_id FROM h AS c
        WHERE c.object_key = d.object_key AND c.n_bad = 0
          AND (c.last_modified > d.last_modified
               OR (c.last_modified = d.last_modified AND c.version_id > d.version_id))
        ORDER BY c.last_modified, c.version_id LIMIT 1) AS replaced_by,
       d.version_id IN (SELECT version_id FROM ({CURRENT_STATION_FILES_SQL}) AS cf) AS is_current
FROM h AS d
WHERE d.n_bad > 0
"""


def _late_days_sql() -> str:
    from stationlake.operators.lines import typed_rows_sql

    return f"""
WITH h AS ({versions_health_sql()}),
clean AS (
  SELECT version_id, object_key,
         lag(version_id) OVER (PARTITION BY object_key ORDER BY last_modified, version_id) AS prev
  FROM h WHERE n_bad = 0
),
days AS (
  SELECT version_id, make_date(year, month, day) AS date, count(*) AS n_lines
  FROM ({typed_rows_sql(
      "SELECT l.version_id, l.line FROM obs_lines AS l WHERE l.version_id IN (SELECT version_id FROM clean)",
      "version_id", strict=False)}) AS t
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY 1, 2
),
last AS (SELECT version_id, max(date) AS last_date FROM days GROUP BY 1)
SELECT c.object_key, c.version_id, d.date, d.n_lines
FROM clean AS c
JOIN days AS d ON d.version_id = c.version_id
JOIN last AS l ON l.version_id = c.prev
WHERE d.date <= l.last_date
  AND NOT EXISTS (SELECT 1 FROM days AS p WHERE p.version_id = c.prev AND p.date = d.date)
"""


# Damaged station-file versions and the clean version that replaced each.
DAMAGED_VERSIONS_SQL = _damaged_sql()

# Days first delivered by a later clean version of a station file.
LATE_DAYS_SQL = _late_days_sql()


def _revised_days_sql() -> str:
    from stationlake.operators.lines import typed_rows_sql
    from stationlake.operators.manifest import CURRENT_STATION_FILES_SQL
    from stationlake.operators.summary import summary_sql
    from stationlake.schema import KEY, SUMMARY_COLUMNS

    same = " AND ".join(
        f"n.{c} IS NOT DISTINCT FROM b.{c}" for c in SUMMARY_COLUMNS if c not in KEY
    )
    lines = """
SELECT l.version_id, w.station_id, l.line
FROM obs_lines AS l JOIN wanted AS w ON l.version_id = w.version_id
"""
    per_version = summary_sql(f"({typed_rows_sql(lines, 'version_id, station_id')}) AS t", ("version_id",))
    return f"""
WITH h AS ({versions_health_sql()}),
pairs AS (
  SELECT * FROM (
    SELECT c.object_key, c.station_id, c.version_id AS cur_id,
           (SELECT p.version_id FROM h AS p
            WHERE p.object_key = c.object_key AND p.n_bad = 0
              AND (p.last_modified < c.last_modified
                   OR (p.last_modified = c.last_modified AND p.version_id < c.version_id))
            ORDER BY p.last_modified DESC, p.version_id DESC LIMIT 1) AS prev_id
    FROM ({CURRENT_STATION_FILES_SQL}) AS c
  ) AS x WHERE prev_id IS NOT NULL
),
wanted AS (
  SELECT cur_id AS version_id, station_id FROM pairs
  UNION SELECT prev_id, station_id FROM pairs
),
per AS ({per_version}),
n AS (SELECT pairs.object_key, per.* FROM per JOIN pairs ON per.version_id = pairs.cur_id),
b AS (SELECT pairs.object_key, per.* FROM per JOIN pairs ON per.version_id = pairs.prev_id)
SELECT * FROM (
  SELECT coalesce(n.object_key, b.object_key) AS object_key,
         coalesce(n.station_id, b.station_id) AS station_id,
         coalesce(n.date, b.date) AS date,
         CASE WHEN b.station_id IS NULL THEN 'added'
              WHEN n.station_id IS NULL THEN 'removed'
              WHEN NOT ({same}) THEN 'changed' END AS change
  FROM n FULL OUTER JOIN b
    ON n.object_key = b.object_key AND n.station_id = b.station_id AND n.date IS NOT DISTINCT FROM b.date
) AS d WHERE change IS NOT NULL
"""


# Days whose summary changed between a file's previous clean and current version.
REVISED_DAYS_SQL = _revised_days_sql()
