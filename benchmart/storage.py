"""Small filesystem helpers over Hadoop's FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop path object and the filesystem that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = filesystem(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    hpath, fs = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never an input path)."""
    hpath, fs = filesystem(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
