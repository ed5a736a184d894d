"""Loading newly arrived result files into the warehouse without rereading old ones.

State below one root folder:

* ``staged/batch=<b>``: staged records of the files loaded in batch ``b``;
* ``ledger/batch=<b>``: the paths offered in batch ``b`` (each path loads once);
* ``ranks/batch=<b>``: the ranked values of the (test, metric) groups batch
  ``b`` re-ranked, or, every ``FULL_EVERY`` batches, of all groups;
* ``names/batch=<b>``, ``keys/batch=<b>``, ``totals/batch=<b>``: the batch's dimension names,
  its fact's key counts and its values added up over tests, all small next to the records;
* ``_commits``: an append-only log of committed batch ids, marking full ones;
* ``warehouse``: the published warehouse, one version per batch that passes the audit.

A batch writes its folders and then appends its id to the log; readers
only see committed batches.  A run that stops before the append leaves
folders nobody reads, and the next run loads those files again under a new
id, so nothing is lost or counted twice.  Only the (test, metric) ranking
partitions touched by new facts are re-ranked, from the stored distinct values
of those partitions plus the batch's own, so a batch never rereads older
records.  A group's current ranks come from the newest batch that holds the
group, reading back no further than the last full batch, so both writes and
reads per batch stay bounded.  Staged records are partitioned by unit, so
numeric reads skip plan texts.

Publishing a batch reads the batch's own records, the small tables of all batches, and those
buckets of the fact whose ranks may have changed; every other bucket is shared with the version
before.  The audit adds up the key counts of all batches, so it equals one over the whole fact.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart import storage, warehouse
from benchmart.operators import model, reports
from benchmart.operators.model import fact_rows, normalize_staging
from benchmart.operators.ranking import RANK_KEYS, rank_buckets, rank_writeback, value_buckets
from benchmart.sources.result_files import ingest_results

COMMITS = "_commits"
# Every this many batches the rank table is written whole, bounding how many
# delta folders a reader combines.
FULL_EVERY = 16
STAGED_SCHEMA = (
    "engine string, engine_version string, submitter string, file_source string, components string, "
    "tags string, theorem string, theorem_description string, proof string, proof_value string, "
    "proof_unit string, submitted_at timestamp"
)
RANKS_SCHEMA = (
    "theorem string, engine string, engine_version string, proof string, bucket decimal(21,0), rank bigint"
)
NAMES_SCHEMA = "kind string, name string, detail string"
KEYS_SCHEMA = "dim string, key bigint, n bigint"
TOTALS_SCHEMA = "tag string, component string, engine string, engine_version string, proof string, unit string, value string"
RANKS_SCHEMA_COLUMNS = [*RANK_KEYS, "bucket", "rank"]


def commit_log(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Committed (batch id, full rank table) pairs, oldest first; one row per batch."""
    log = f"{root}/{COMMITS}"
    if not storage.exists(spark, log):
        return []
    rows = spark.read.parquet(log).select("batch", "full").distinct().collect()
    return sorted((r["batch"], bool(r["full"])) for r in rows)


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Committed batch ids, oldest first."""
    return [batch for batch, _ in commit_log(spark, root)]


def _committed(spark: SparkSession, root: str, name: str, schema: str, batches: list[int]) -> DataFrame:
    path = f"{root}/{name}"
    if not batches or not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).filter(F.col("batch").isin(batches)).drop("batch")


def staged_records(spark: SparkSession, root: str) -> DataFrame:
    """All committed staged records."""
    return _committed(spark, root, "staged", STAGED_SCHEMA, committed_batches(spark, root))


def current_ranks(spark: SparkSession, root: str, log: list[tuple[int, bool]] | None = None) -> DataFrame:
    """The current ranked values: each group from the newest batch holding it."""
    log = commit_log(spark, root) if log is None else log
    if not log:
        return spark.createDataFrame([], RANKS_SCHEMA)
    fulls = [batch for batch, full in log if full]
    start = fulls[-1] if fulls else log[0][0]
    base = f"{root}/ranks"
    paths = [f"{base}/batch={batch}" for batch, _ in log if batch >= start]
    deltas = spark.read.option("basePath", base).parquet(*paths)
    newest = deltas.groupBy(
        F.col("theorem").alias("n_theorem"), F.col("proof").alias("n_proof")
    ).agg(F.max("batch").alias("n_batch"))
    condition = (
        deltas["theorem"].eqNullSafe(newest["n_theorem"])
        & deltas["proof"].eqNullSafe(newest["n_proof"])
        & (deltas["batch"] == newest["n_batch"])
    )
    return deltas.join(newest, condition, "left_semi").select(*RANKS_SCHEMA_COLUMNS)


def ranked_fact(spark: SparkSession, root: str) -> DataFrame:
    """The published fact: every fact row of committed records with its written-back rank."""
    fact = fact_rows(normalize_staging(staged_records(spark, root)))
    ranks = current_ranks(spark, root).select(*RANK_KEYS, "rank")
    return rank_writeback(fact, ranks)


def fact_totals(spark: SparkSession, root: str) -> DataFrame:
    """All committed values added up over tests: the leaderboard and the summaries need only these."""
    return _committed(spark, root, "totals", TOTALS_SCHEMA, committed_batches(spark, root))


def _dimension_names(staged: DataFrame) -> DataFrame:
    """Everything that the dimensions take from normalised records, without repeats."""
    none = F.lit(None).cast("string")

    def names(rows: DataFrame, kind: str, name: str, detail: str | None = None) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(name).alias("name"), (F.col(detail) if detail else none).alias("detail"))

    return (
        names(model.tag_dimension(staged), "tag", "tag")
        .unionByName(names(model.theorem_dimension(staged), "theorem", "theorem", "description"))
        .unionByName(names(model.proof_dimension(staged), "proof", "proof"))
        .unionByName(names(staged.select("engine", "engine_version").distinct(), "engine", "engine", "engine_version"))
    )


def warehouse_tables(spark: SparkSession, names: DataFrame, fact: DataFrame, roster: DataFrame, articles: DataFrame) -> warehouse.Warehouse:
    """The dimensions of all batches, with the given fact rows."""

    def of(kind: str, name: str, detail: str = "detail") -> DataFrame:
        return names.filter(F.col("kind") == kind).select(F.col("name").alias(name), F.col("detail").alias(detail))

    return warehouse.Warehouse(
        component=model.component_dimension(spark),
        tag=model.tag_dimension(of("tag", "tags")),
        theorem=model.theorem_dimension(of("theorem", "theorem", "theorem_description")),
        proof=model.proof_dimension(of("proof", "proof")),
        engine=model.engine_dimension(of("engine", "engine", "engine_version"), roster),
        fact_proof=fact,
        fact_blog=articles.select("publish_date", "title", "slug"),
    )


def audit(spark: SparkSession, root: str, roster: DataFrame, articles: DataFrame) -> DataFrame:
    """The integrity audit of all committed batches, from their names and key counts alone."""
    batches = committed_batches(spark, root)
    names = _committed(spark, root, "names", NAMES_SCHEMA, batches)
    keys = _committed(spark, root, "keys", KEYS_SCHEMA, batches).groupBy("dim", "key").agg(F.sum("n").alias("n"))
    return warehouse.integrity_audit(warehouse_tables(spark, names, keys, roster, articles), used=keys)


def publish(spark: SparkSession, root: str, roster: DataFrame, articles: DataFrame) -> bool:
    """Publish the warehouse of all committed batches; whether the newest one is published.

    It equals a full load of the same files, but only buckets of the fact that the new batches
    change are written.  A batch that breaks a warehouse rule leaves the version before it current.
    Calling this again, also after a stop between commit and publishing, catches up.
    """
    batches = committed_batches(spark, root)
    if not batches:
        return False
    dest = warehouse_folder(root)
    before = warehouse.current_version(spark, dest)
    new = [batch for batch in batches if before is None or batch > int(before.split("-")[0])]
    if not new:
        return True
    if audit(spark, root, roster, articles).agg(F.sum("violations")).first()[0]:
        return False
    fact = fact_rows(normalize_staging(_committed(spark, root, "staged", STAGED_SCHEMA, new)))
    names = _committed(spark, root, "names", NAMES_SCHEMA, batches)
    wh = warehouse_tables(spark, names, model.with_keys(fact), roster, articles)
    touched = value_buckets(fact).select("theorem", "proof").distinct()
    # A version carries its newest batch's number; the suffix keeps apart what a stopped run left.
    version = f"{new[-1]:020d}-{uuid.uuid4().hex[:8]}"
    warehouse.publish_changes(spark, wh, dest, version, current_ranks(spark, root), touched)
    return True


def warehouse_folder(root: str) -> str:
    return f"{root}/warehouse"


def _on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on (theorem, proof), NULL matching NULL."""
    k = keys.select(F.col("theorem").alias("k_theorem"), F.col("proof").alias("k_proof"))
    condition = rows["theorem"].eqNullSafe(k["k_theorem"]) & rows["proof"].eqNullSafe(k["k_proof"])
    return rows.join(k, condition, how)


def load_batch(spark: SparkSession, files: DataFrame, root: str) -> int:
    """Load the files of one arrival batch that were never loaded; return the batch id.

    ``files`` has ``path, content, modified_at``.  Paths already in the ledger
    (or offered twice in the batch) are skipped.
    """
    log = commit_log(spark, root)
    batches = [b for b, _ in log]
    batch = max([time.time_ns() // 1000] + [b + 1 for b in batches])
    since_full = len(batches) - max([i + 1 for i, (_, full) in enumerate(log) if full] or [0])
    full = not log or since_full + 1 >= FULL_EVERY
    ledger = _committed(spark, root, "ledger", "path string", batches)
    offered = files.dropDuplicates(["path"])
    # Used three times below; kept in memory (recomputed if an executor is lost).
    new_files = offered.join(ledger, "path", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if new_files.isEmpty():
            return batches[-1] if batches else -1
        _stage_batch(spark, new_files, root, batch, log, full)
    finally:
        new_files.unpersist()
    commit(spark, root, batch, full)
    return batch


def _stage_batch(
    spark: SparkSession, new_files: DataFrame, root: str, batch: int, log: list[tuple[int, bool]], full: bool
) -> None:
    """Write one batch's staged records, ledger entries and ranks (not yet committed)."""
    staged_path = f"{root}/staged/batch={batch}"
    staged = ingest_results(new_files, keep_file_time=True)
    staged.write.mode("overwrite").partitionBy("proof_unit").parquet(staged_path)
    new_files.select("path").write.mode("overwrite").parquet(f"{root}/ledger/batch={batch}")

    new_records = normalize_staging(spark.read.parquet(staged_path))
    new_fact = fact_rows(new_records)
    _dimension_names(new_records).write.mode("overwrite").parquet(f"{root}/names/batch={batch}")
    warehouse.fact_key_counts(model.with_keys(new_fact)).write.mode("overwrite").parquet(f"{root}/keys/batch={batch}")
    reports.fact_totals(new_fact).write.mode("overwrite").parquet(f"{root}/totals/batch={batch}")
    new_buckets = value_buckets(new_fact)
    touched = new_buckets.select("theorem", "proof").distinct()
    previous = current_ranks(spark, root, log)
    kept = _on_keys(previous, touched, "left_semi").select(*RANK_KEYS, "bucket")
    reranked = rank_buckets(kept.unionByName(new_buckets).distinct()).select(*RANKS_SCHEMA_COLUMNS)
    if full:
        reranked = _on_keys(previous, touched, "left_anti").unionByName(reranked)
    reranked.write.mode("overwrite").parquet(f"{root}/ranks/batch={batch}")


def commit(spark: SparkSession, root: str, batch: int, full: bool) -> None:
    """Append a batch id to the commit log, publishing the batch."""
    entry = spark.createDataFrame([(batch, full)], "batch long, full boolean")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
