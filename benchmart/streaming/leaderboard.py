"""The plan leaderboard kept current while result records arrive.

Running totals per (engine, operation) live in the streaming state, with no
watermark: a late record (submitted long before records already seen) still
counts.  The state holds one row per engine and operation, so it stays small
however many records arrive; ranking happens on the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from benchmart.functions import integer_value
from benchmart.operators.model import fact_rows, normalize_staging
from benchmart.operators.ranking import plan_rows
from benchmart.streaming.snapshots import latest_snapshot, prefer_disk_state, snapshot_sink
from benchmart.storage import filesystem
from benchmart.tables import table_path


def leaderboard_totals(records: DataFrame) -> DataFrame:
    """Summed planner rows per engine name and operation (batch or streaming input)."""
    rows = plan_rows(fact_rows(normalize_staging(records)))
    return rows.groupBy("engine", F.col("proof").alias("operation")).agg(
        F.sum(integer_value("value")).alias("rows")
    )


def rank_totals(totals: DataFrame) -> DataFrame:
    """Rank totals ascending per operation, ties sharing a rank, NULL last."""
    order = Window.partitionBy("operation").orderBy(F.col("rows").asc_nulls_last())
    return totals.select("engine", "operation", F.rank().over(order).cast("int").alias("rank")).orderBy(
        F.col("operation").asc_nulls_last(), "rank"
    )


def start_leaderboard_stream(
    spark: SparkSession,
    records: DataFrame,
    state_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the totals stream over a streaming DataFrame of result records.

    Progress (offsets and state) is checkpointed below ``state_dir``; the
    snapshots go to ``<state_dir>/snapshots``.
    """
    prefer_disk_state(spark)
    writer = (
        leaderboard_totals(records)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(snapshot_sink(f"{state_dir}/snapshots"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def current_leaderboard(spark: SparkSession, state_dir: str) -> DataFrame:
    """The leaderboard as of the newest snapshot (empty before any batch)."""
    totals = latest_snapshot(spark, f"{state_dir}/snapshots")
    if totals is None:
        totals = spark.createDataFrame([], "engine string, operation string, rows bigint")
    return rank_totals(totals)


def record_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream a table of the folder, stored as one Parquet file or as a folder of part files.

    Part files that arrive later join the stream.  Tables with similar names are left alone.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, table)
    hpath, fs = filesystem(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
