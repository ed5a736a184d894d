"""Durable outputs of streaming aggregates: whole snapshots or per-batch deltas.

A small complete-mode aggregate (one row per group) writes the whole table
each micro-batch to ``<path>/batch=<id>``.  A large one runs in update mode and
writes only the groups the batch changed, read back by newest batch per group; every
``FULL_EVERY`` batches all groups are written to ``<path>-full/batch=<id>``, so a reader
needs few folders however long the stream has run.  A replayed batch rewrites the
same folders with the same rows, so the sinks are idempotent; together with the
query's checkpoint this makes every input row count exactly once across stops
and restarts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart import storage

# State stores holding every key on local disk (with checkpoints to the shared
# folder) rather than in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


# Batches of changes after which all groups are written as one table.
FULL_EVERY = 16


def prefer_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose one."""
    current = spark.conf.get(PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)


def snapshot_sink(path: str):
    """foreachBatch function writing each batch's complete result to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def delta_sink(path: str, keys: list[str]):
    """foreachBatch function writing the groups that a batch changed and, now and then, all groups."""
    full_every = FULL_EVERY

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot_sink(path)(batch, batch_id)
        if (batch_id + 1) % full_every == 0:
            whole = latest_values(batch.sparkSession, path, keys, through=batch_id)
            snapshot_sink(_full_path(path))(whole, batch_id)

    return write


def _full_path(path: str) -> str:
    return f"{path.rstrip('/')}-full"


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids whose folder was fully written."""
    return sorted(
        int(name.split("=", 1)[1])
        for name in storage.child_names(spark, path)
        if name.startswith("batch=") and storage.exists(spark, f"{path.rstrip('/')}/{name}/_SUCCESS")
    )


def latest_values(spark: SparkSession, path: str, keys: list[str], through: int | None = None) -> DataFrame | None:
    """Current value of every group from per-batch deltas (update-mode output).

    Each batch folder holds only the groups that batch changed, with their new
    totals; a group's current row is the one from the newest batch holding it.
    Reading starts at the newest table of all groups.  ``through`` gives the values as
    of that batch, from tables of all groups before it.
    """
    fulls = [b for b in complete_batches(spark, _full_path(path)) if through is None or b < through]
    start = fulls[-1] if fulls else -1
    batches = [b for b in complete_batches(spark, path) if b > start and (through is None or b <= through)]

    def held(base: str, some: list[int]) -> DataFrame:
        return spark.read.option("basePath", base).parquet(*[f"{base}/batch={b}" for b in some])

    parts = [held(base, some) for base, some in ((_full_path(path), fulls[-1:]), (path.rstrip("/"), batches)) if some]
    if not parts:
        return None
    deltas = reduce(DataFrame.unionByName, parts)
    values = [c for c in deltas.columns if c not in keys and c != "batch"]
    newest = deltas.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete snapshot, or None before the first batch."""
    batches = complete_batches(spark, path)
    if not batches:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/batch={max(batches)}")
