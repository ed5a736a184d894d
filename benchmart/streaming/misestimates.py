"""Estimation-error histograms kept current while measured plan nodes arrive.

Repeated reports of a node are dropped by node id in the streaming state
(without a watermark, since a copy may arrive at any time), then nodes are
classified and counted per group and bucket.  Zero buckets are filled in when
the snapshot is read, with a conditional aggregate rather than a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from benchmart.functions import MAGNITUDES, magnitude_of
from benchmart.operators.estimates import NODE_GROUP, bucket_counts_to_rows
from benchmart.streaming.snapshots import delta_sink, latest_values, prefer_disk_state


COUNT_KEYS = [*NODE_GROUP, "magnitude"]


def bucket_counts(nodes: DataFrame) -> DataFrame:
    """Classified node counts per group and bucket, each node id once (batch or streaming)."""
    unique = nodes.dropDuplicates(["node_id"])
    classified = unique.filter(
        F.col("estimated_rows").isNotNull() & F.col("actual_rows").isNotNull()
    ).withColumn("magnitude", magnitude_of("estimated_rows", "actual_rows"))
    return classified.groupBy(*NODE_GROUP, "magnitude").agg(F.count(F.lit(1)).alias("count"))


def start_misestimate_stream(
    spark: SparkSession, nodes: DataFrame, state_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the counts stream; each batch writes only the groups it changed.

    The state holds one row per (group, bucket), which grows with the number
    of tests, so update mode keeps each batch's output to what changed.
    """
    prefer_disk_state(spark)
    writer = (
        bucket_counts(nodes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(delta_sink(f"{state_dir}/deltas", COUNT_KEYS))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def histograms_from_counts(counts: DataFrame) -> DataFrame:
    """Nine rows per group, zeros included, from per-bucket counts."""
    wide = counts.groupBy(*NODE_GROUP).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("magnitude") == m, F.col("count"))), F.lit(0)).alias(f"c{i}")
            for i, m in enumerate(MAGNITUDES)
        ]
    )
    return bucket_counts_to_rows(wide, NODE_GROUP)


def current_histograms(spark: SparkSession, state_dir: str) -> DataFrame:
    """Nine rows per group with its current counts, zeros included."""
    counts = latest_values(spark, f"{state_dir}/deltas", COUNT_KEYS)
    if counts is None:
        counts = spark.createDataFrame(
            [], "engine string, engine_version string, theorem string, operation string, magnitude string, count bigint"
        )
    return histograms_from_counts(counts)
