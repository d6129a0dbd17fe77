"""Looking at files through the storage that Spark is set up for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def has_data(spark: SparkSession, path: str) -> bool:
    files, at = file_system(spark, path)
    return files.exists(at)
