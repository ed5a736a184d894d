"""The warehouse's fact in buckets that versions share.

A bucket holds the rows of some tests for one plan operation, or for all other metrics together.
Files are never changed: a version lists which folders make up each bucket, so a new version
writes only what differs and keeps pointing at the rest.  Rows are kept apart by unit inside a
bucket, as in a fact that is written whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart import storage

#: Groups of tests; a larger number means finer rewrites and more files.
TEST_GROUPS = 32
#: Folders of one bucket beyond which it is written anew as one.
MOST_FOLDERS = 8
#: Metrics with buckets of their own: the ones whose ranks change when results arrive.
RANKED_METRICS = ["Join", "Aggregate", "Sort", "Scan", "Hash"]

FILES_SCHEMA = "bucket int, loaded string"
FACT_SCHEMA = (
    "theorem_id bigint, tag_id bigint, component_id bigint, engine_id bigint, proof_id bigint, theorem string, tag string, "
    "component string, engine string, engine_version string, proof string, value string, rank bigint, unit string"
)


def bucket_of(test_groups: int = TEST_GROUPS) -> Column:
    """The bucket of a row with ``theorem`` and ``proof``."""
    group = F.pmod(F.xxhash64("theorem"), F.lit(test_groups))
    metric = F.coalesce(F.array_position(F.lit(RANKED_METRICS), F.col("proof")), F.lit(0))
    return (group * (len(RANKED_METRICS) + 1) + metric).cast("int")


def _folder(dest: str) -> str:
    return f"{dest.rstrip('/')}/fact_buckets"


def read_buckets(spark: SparkSession, dest: str, files: list[tuple[int, str]]) -> DataFrame:
    """The rows of the listed (bucket, load) folders."""
    if not files:
        return spark.createDataFrame([], FACT_SCHEMA)
    base = _folder(dest)
    paths = [f"{base}/loaded={loaded}/bucket={bucket}" for bucket, loaded in files]
    return spark.read.option("basePath", base).parquet(*paths).drop("loaded", "bucket")


def write_buckets(rows: DataFrame, dest: str, loaded: str) -> None:
    """Write rows as folders of one load; large buckets are split over several tasks."""
    placed = rows.withColumn("bucket", bucket_of())
    placed.hint("rebalance", "bucket").write.partitionBy("bucket", "unit").parquet(f"{_folder(dest)}/loaded={loaded}")


def written_buckets(spark: SparkSession, dest: str, loaded: str) -> list[int]:
    """The buckets that a load has folders for."""
    names = storage.child_names(spark, f"{_folder(dest)}/loaded={loaded}")
    return sorted(int(name.split("=")[1]) for name in names if name.startswith("bucket="))


def buckets_in(rows: DataFrame) -> set[int]:
    """The buckets that rows fall into; at most as many as there are buckets."""
    return {row.bucket for row in rows.select(bucket_of().alias("bucket")).distinct().collect()}


def overfull(files: list[tuple[int, str]]) -> set[int]:
    """Buckets in too many pieces."""
    pieces: dict[int, int] = {}
    for bucket, _ in files:
        pieces[bucket] = pieces.get(bucket, 0) + 1
    return {bucket for bucket, n in pieces.items() if n >= MOST_FOLDERS}
