"""A small table recording the outcome of each run of a scheduled job.

Jobs made of ordered runs (one per year, one per daily run time) append one
row per finished run, so a restarted job skips the runs that already have an
outcome and continues in order. The log sits beside the table it describes,
in a folder whose leading underscore hides it from table readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType(), False),
        T.StructField("run", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("finished_at", T.TimestampType(), False),
    ]
)


class RunLog:
    def __init__(self, spark: SparkSession, path: str, job: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.job = job

    def outcomes(self) -> dict[str, str]:
        """The recorded status of each run of this job, latest record first."""
        from stationlake.sinks.scratch import path_exists

        if not path_exists(self.spark, self.path):
            return {}
        rows = (
            self.spark.read.schema(LOG_SCHEMA)
            .parquet(self.path)
            .where(f"job = '{self.job}'")
            .orderBy("finished_at")
            .collect()
        )
        return {r.run: r.status for r in rows}

    def record(self, run: str, status: str, n_rows: int | None = None, message: str | None = None) -> None:
        row = (self.job, run, status, n_rows, message or None, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self):
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path).where(f"job = '{self.job}'")
