"""Keeping the warehouse equal to a tree of result files that are added, corrected and withdrawn.

Every sync compares the tree's listing with the one of the sync before: a file with another
modification time was corrected.  Only added and corrected files are opened.  The fact lies in
buckets (see ``fact_store``) whose rows name their file, and a test's results for a ranked metric
share one bucket, so the buckets that hold rows of changed files are all that is written anew:
without the old rows, with the new ones, and with ranks from the bucket's own rows.

A sync writes one version folder with the listing, the names that each file gives to the
dimensions, key counts per bucket, and the warehouse's tables.  One entry in the log ``_synced``
makes all of them current.  A stopped sync leaves a folder that nobody reads, and the next one
starts from the version before.  Readers of the warehouse see a synced version once it has passed
the audit; until then the last clean one stays published.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart import fact_store, storage, warehouse
from benchmart.operators.model import fact_rows, normalize_staging, with_keys
from benchmart.operators.ranking import rank_bucketed, rank_writeback
from benchmart.sources import result_files
from benchmart.streaming.incremental import warehouse_tables

SYNCED = "_synced"
LISTING_SCHEMA = "path string, modified_at timestamp, buckets array<int>"
FACT_COLUMNS = ["theorem", "tag", "component", "engine", "engine_version", "proof", "value", "unit", "rank"]


@dataclass(frozen=True)
class Tree:
    """``listing`` has ``path, modified_at``; ``read`` opens the files of some ``path`` rows."""

    listing: DataFrame
    read: Callable[[DataFrame], DataFrame]


def table_tree(files: DataFrame) -> Tree:
    """A tree kept as a table of ``path, content, modified_at``; the listing reads no content."""
    return Tree(
        files.select("path", "modified_at").dropDuplicates(["path"]),
        lambda wanted: files.join(wanted, "path", "left_semi").dropDuplicates(["path"]),
    )


def folder_tree(spark: SparkSession, root: str) -> Tree:
    """A folder of result files.  Spark's own listing is at the driver, and so are the wanted paths."""

    def read(wanted: DataFrame) -> DataFrame:
        paths = [row.path for row in wanted.collect()]
        return result_files.read_result_tree(spark, root).filter(F.col("path").isin(paths))

    return Tree(result_files.list_result_tree(spark, root), read)


def synced_version(spark: SparkSession, dest: str) -> str | None:
    """The newest complete sync, published or not."""
    log = f"{dest}/{SYNCED}"
    return spark.read.parquet(log).agg(F.max("version")).first()[0] if storage.exists(spark, log) else None


def changes(listing: DataFrame, before: DataFrame) -> DataFrame:
    """Every file of either listing with its ``change``: added, corrected, withdrawn or kept.

    ``before`` also has the ``buckets`` that hold a file's rows.
    """
    old = before.select("path", F.col("modified_at").alias("old_time"), "buckets", F.lit(True).alias("was"))
    new = listing.select("path", "modified_at", F.lit(True).alias("now"))
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("now").isNull(), "withdrawn")
        .when(F.col("modified_at").eqNullSafe(F.col("old_time")), "kept")
        .otherwise("corrected")
    )
    return new.join(old, "path", "full").select("path", "modified_at", "buckets", change.alias("change"))


def _names(staged: DataFrame) -> DataFrame:
    """What each file gives to the dimensions, without repeats."""
    none = F.lit(None).cast("string")
    given = [("tag", F.col("tags"), none), ("theorem", F.col("theorem"), F.col("theorem_description")),
             ("proof", F.col("proof"), none), ("engine", F.col("engine"), F.col("engine_version"))]
    rows = F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("name"), detail.alias("detail")) for kind, name, detail in given])
    return staged.select("file_source", F.inline(rows)).distinct()


def sync(spark: SparkSession, tree: Tree, dest: str, roster: DataFrame, articles: DataFrame) -> bool:
    """Bring the warehouse at ``dest`` to the state of the tree; whether that state is published.

    The result equals a full load of the tree.  An unchanged tree writes nothing, so changes of
    ``roster`` and ``articles`` arrive with the next changed file.  A path listed twice counts once.
    """
    before = synced_version(spark, dest)
    listed = spark.read.schema(LISTING_SCHEMA).parquet(_part(dest, before, "files")) if before else spark.createDataFrame([], LISTING_SCHEMA)
    found = changes(tree.listing, listed)
    if before is None or not found.filter("change <> 'kept'").isEmpty():
        version = warehouse.new_version()
        _write_version(spark, tree, found, dest, before, version, roster, articles)
        commit(spark, dest, version)
    return _publish_if_clean(spark, dest)


def commit(spark: SparkSession, dest: str, version: str) -> None:
    """Make a written version the one that the next sync starts from."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{dest}/{SYNCED}")


def _part(dest: str, version: str, name: str) -> str:
    return f"{warehouse.version_folder(dest, version)}/{name}"


def _write_version(
    spark: SparkSession, tree: Tree, found: DataFrame, dest: str, before: str | None, version: str, roster: DataFrame, articles: DataFrame
) -> None:
    def written(rows: DataFrame, name: str) -> DataFrame:
        path = _part(dest, version, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    found = written(found, "changes")
    opened = found.filter(F.col("change").isin("added", "corrected")).select("path")
    gone = found.filter(F.col("change").isin("corrected", "withdrawn"))
    staged = written(normalize_staging(result_files.ingest_results(tree.read(opened))), "staging")
    fresh = with_keys(fact_rows(staged, "file_source"))

    # At most as many numbers per file as there are buckets.
    held = fresh.groupBy(F.col("file_source").alias("path")).agg(F.collect_set(fact_store.bucket_of()).alias("now_in"))
    kept_in = F.when(F.col("change") == "kept", F.col("buckets"))
    listing = found.filter("change <> 'withdrawn'").join(held, "path", "left")
    written(listing.select("path", "modified_at", F.coalesce("now_in", kept_in, F.array().cast("array<int>")).alias("buckets")), "files")

    files = warehouse.fact_files(spark, dest, before) if before else []
    touched = {row.bucket for row in gone.select(F.explode("buckets").alias("bucket")).distinct().collect()} | fact_store.buckets_in(fresh)
    old = [entry for entry in files if entry[0] in touched]
    rows = fresh
    if old:
        stay = fact_store.read_buckets(spark, dest, old).drop("rank").join(gone.select(F.col("path").alias("file_source")), "file_source", "left_anti")
        rows = stay.unionByName(fresh)
    fact_store.write_buckets(rank_writeback(rows, rank_bucketed(rows)), dest, version)
    new = [(bucket, version) for bucket in fact_store.written_buckets(spark, dest, version)]
    written(spark.createDataFrame([*(e for e in files if e[0] not in touched), *new], fact_store.FILES_SCHEMA).coalesce(1), warehouse.FACT_FILES)

    names = _names(staged)
    keys = warehouse.fact_key_counts(fact_store.read_buckets(spark, dest, new) if new else fresh, fact_store.bucket_of().alias("bucket"))
    if before:
        earlier = spark.read.parquet(_part(dest, before, "names"))
        names = names.unionByName(earlier.join(gone.select(F.col("path").alias("file_source")), "file_source", "left_anti"))
        keys = keys.unionByName(spark.read.parquet(_part(dest, before, "key_counts")).filter(~F.col("bucket").isin(list(touched))))
    names = written(names, "names")
    written(keys, "key_counts")
    tables = warehouse_tables(spark, names.drop("file_source").distinct(), fresh, roster, articles).tables()
    for name, table in tables.items():
        if name != "fact_proof":
            written(table, name)


def _publish_if_clean(spark: SparkSession, dest: str) -> bool:
    """Publish the newest sync unless it breaks a warehouse rule; the audit reads no fact rows."""
    version = synced_version(spark, dest)
    if warehouse.current_version(spark, dest) == version:
        return True
    keys = spark.read.parquet(_part(dest, version, "key_counts")).groupBy("dim", "key").agg(F.sum("n").alias("n"))
    tables = {name: spark.read.parquet(_part(dest, version, name)) for name in warehouse.TABLES if name != "fact_proof"}
    if warehouse.integrity_audit(warehouse.Warehouse(**tables, fact_proof=keys), used=keys).agg(F.sum("violations")).first()[0]:
        return False
    warehouse.publish_version(spark, dest, version)
    return True


def ranked_fact(spark: SparkSession, dest: str) -> DataFrame:
    """The ranked fact of the newest sync, also if the audit keeps it from being published."""
    return warehouse.read_warehouse(spark, dest, synced_version(spark, dest)).fact_proof.select(*FACT_COLUMNS)
