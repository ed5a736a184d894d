"""Intermediate tables in the folder that driver and executors share.

A written table cuts lineage: an executor that is lost later takes nothing with it.  The
folder is the session's ``spark.checkpoint.dir``; tables go when the application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart.session import shared_folder
from benchmart.storage import filesystem


#: A stored table up to this size may be sent to every executor.
BROADCAST_BYTES = 8 << 20
#: Makes Spark delete the shuffle files of a query when it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet and return a frame that reads them."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    hpath, fs = filesystem(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job that can go before the application ends.

    The shuffles that a table was made by go as soon as it is written.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self.tables: dict[str, list[str]] = {}
        hpath, fs = filesystem(spark, self.folder)
        fs.mkdirs(hpath)
        fs.deleteOnExit(hpath)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows once as Parquet and return a frame that reads them."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.tables.setdefault(name, []).append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self, paths: list[str]) -> None:
        for path in paths:
            hpath, fs = filesystem(self.spark, path)
            fs.delete(hpath, True)

    def keep_newest(self, *names: str) -> None:
        """Delete all but the last table stored under each name."""
        for name in names:
            self._delete(self.tables[name][:-1])
            del self.tables[name][:-1]

    def drop(self, *names: str) -> None:
        """Delete the tables stored under these names."""
        for name in names:
            self._delete(self.tables.pop(name))


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the files that a frame made by ``stored`` reads."""
    spark = df.sparkSession
    total = 0
    for file in df.inputFiles():
        hpath, fs = filesystem(spark, file)
        total += fs.getFileStatus(hpath).getLen()
    return total


def small(table: DataFrame) -> DataFrame:
    """A stored table as one side of a join: broadcast if it is small, else left to a shuffle."""
    return F.broadcast(table) if stored_bytes(table) <= BROADCAST_BYTES else table
