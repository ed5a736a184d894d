"""Reading the input tables of a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet``.  Reads are lazy, so the
columns and filters a job uses are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING_COLUMNS = [
    "engine",
    "engine_version",
    "submitter",
    "file_source",
    "components",
    "tags",
    "theorem",
    "theorem_description",
    "proof",
    "proof_value",
    "proof_unit",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def proof_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "proof_records")


def result_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_files")


def plan_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plan_nodes")


def engine_roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "engine_roster")


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles")


def engine_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "engine_ratings")


def engine_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "engine_features")
