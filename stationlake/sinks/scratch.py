"""Intermediate tables written to the cluster's shared folder.

Writing an intermediate result as Parquet cuts its lineage: later steps read
the files instead of recomputing from the raw lines, and a lost executor
costs only the tasks that were running. Each table gets a fresh path, and a
job removes only the paths it created itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import scratch_path


def materialize(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> tuple[DataFrame, str]:
    """Writes ``df`` to a new path in the shared folder and returns it read back."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        return spark.read.parquet(path), path
    return spark.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a path that the calling job created in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
