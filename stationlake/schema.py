"""Fixed schemas of the hourly staging rows and the daily summary table.

Column order is fixed for both tables: the hourly rows are
positional (the order of the fields on a line) and the summary is always
read back in the same 23-column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Decimal type of every mean, minimum and maximum in the summary.
DEC = T.DecimalType(15, 5)
DEC_SQL = "decimal(15,5)"

# Primary key of the summary table.
KEY = ["station_id", "date"]

# The twelve whitespace-separated integers of a line, in file order.
LINE_FIELDS = [
    "year",
    "month",
    "day",
    "hour",
    "air_temperature",
    "dew_point",
    "sea_lvl_pressure",
    "wind_direction",
    "wind_speed",
    "sky_condition",
    "one_hour_precipitation",
    "six_hour_precipitation",
]

# The eight readings of an hourly row.
MEASURES = LINE_FIELDS[4:]

# Readings summarised as an _avg/_min/_max triple.
TRIPLE_MEASURES = [
    "air_temperature",
    "dew_point",
    "sea_lvl_pressure",
    "wind_speed",
    "one_hour_precipitation",
    "six_hour_precipitation",
]

# Token that stands for a missing value in any field of a line.
MISSING_TOKEN = "-9999"

HOURLY_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType(), False)]
    + [T.StructField(name, T.IntegerType(), True) for name in LINE_FIELDS]
)


def _summary_fields() -> list[T.StructField]:
    fields = [
        T.StructField("station_id", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("n_records", T.IntegerType(), True),
    ]
    for measure in ["air_temperature", "dew_point", "sea_lvl_pressure"]:
        fields += [T.StructField(f"{measure}_{s}", DEC, True) for s in ("avg", "min", "max")]
    fields.append(T.StructField("wind_direction", DEC, True))
    fields += [T.StructField(f"wind_speed_{s}", DEC, True) for s in ("avg", "min", "max")]
    fields.append(T.StructField("sky_condition", T.IntegerType(), True))
    for measure in ["one_hour_precipitation", "six_hour_precipitation"]:
        fields += [T.StructField(f"{measure}_{s}", DEC, True) for s in ("avg", "min", "max")]
    return fields


SUMMARY_SCHEMA = T.StructType(_summary_fields())
SUMMARY_COLUMNS = SUMMARY_SCHEMA.fieldNames()
# The 21 columns an upsert replaces on a stored key.
VALUE_COLUMNS = [c for c in SUMMARY_COLUMNS if c not in KEY]

# Listing of a bucket: one row per stored version of an object.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("version_id", T.LongType(), False),
        T.StructField("object_key", T.StringType(), False),
        T.StructField("last_modified", T.TimestampType(), False),
        T.StructField("size_bytes", T.LongType(), False),
    ]
)

# Text lines of each stored version.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("version_id", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
