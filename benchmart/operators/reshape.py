"""Reshaping report rows for pages and exports: podiums, scorecards, labels, tiers.

These run over report outputs, which are already aggregated, so groups are
small and bounded (a handful of operations, places, tiers or buckets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart.functions import integer_value, long_label, short_label, slug
from benchmart.operators.layout import broadcast_if_small

# Plan operations shown on scorecards and podiums, as column names, with the
# metric name each one reads.
OPERATIONS = ["join", "aggregate", "sort", "hash", "scan"]
OPERATION_PROOFS = {"join": "Join", "aggregate": "Aggregate", "sort": "Sort", "hash": "Hash", "scan": "Scan"}

# Tiers of the hand-written engine ratings, best first.
TIERS = ["S", "A", "B", "C", "D", "F"]

PODIUM_PLACES = 3


# Entity columns that enrichment resolves, with the dimension fields each record carries.
ENTITY_FIELDS = {
    "engine": ["engine", "version"],
    "theorem": ["theorem", "description"],
    "tag": ["tag"],
    "component": ["component", "description"],
}


def _entity_lookup(entity: str, dimension: DataFrame) -> DataFrame:
    """One record per slug: the smallest dimension row by its fields."""
    fields = ENTITY_FIELDS[entity]
    best = dimension.groupBy(F.col("slug").alias(f"_{entity}_slug")).agg(
        F.min(F.struct(*fields)).alias("_best")
    )
    record = F.struct(
        *[F.col(f"_best.{f}").alias(f) for f in fields], F.col(f"_{entity}_slug").alias("slug")
    )
    return best.select(f"_{entity}_slug", record.alias(f"_{entity}_record"))


def enrich_entities(
    rows: DataFrame,
    engines: DataFrame,
    theorems: DataFrame,
    tags: DataFrame | None = None,
    components: DataFrame | None = None,
) -> DataFrame:
    """Replace engine, test, tag and component names by their full dimension records.

    A name resolves through its lower-case slug; where several dimension rows
    share a slug the smallest one (by its fields, e.g. (engine, version)) wins.
    NULL or empty names stay NULL; a name with no dimension row fails the job.
    Only columns present in ``rows`` (and dimensions given) are resolved.  The
    lookups hold one row per slug; one that is small is broadcast, so that the rows
    of a frequent engine need not meet in one task.
    """
    dimensions = {"engine": engines, "theorem": theorems, "tag": tags, "component": components}
    resolved = {}
    joined = rows
    for entity, dimension in dimensions.items():
        if dimension is None or entity not in rows.columns:
            continue
        named = F.col(entity).isNotNull() & (F.col(entity) != "")
        joined = joined.withColumn(f"_{entity}_key", F.when(named, slug(entity)))
        lookup = broadcast_if_small(_entity_lookup(entity, dimension))
        joined = joined.join(lookup, joined[f"_{entity}_key"] == lookup[f"_{entity}_slug"], "left")
        resolved[entity] = (
            F.when(F.col(f"_{entity}_key").isNull(), F.lit(None))
            .when(
                F.col(f"_{entity}_record").isNull(),
                F.raise_error(F.concat(F.lit(f"unknown {entity}: "), F.col(entity))),
            )
            .otherwise(F.col(f"_{entity}_record"))
        )
    return joined.select(*[resolved[c].alias(c) if c in resolved else F.col(c) for c in rows.columns])


def leaderboard_podium(spark: SparkSession, board: DataFrame, places: int = PODIUM_PLACES) -> DataFrame:
    """Places 1 to ``places`` with the engines holding each place, per plan operation.

    Every place is present; a place emptied by a tie (ranks 1, 1, 3) holds an
    empty list.  Engine lists are sorted.
    """
    proofs = list(OPERATION_PROOFS.values())
    podium = board.filter(
        F.col("rank").between(1, places)
        & F.col("operation").isin(proofs)
        & F.col("engine").isNotNull()
    )
    pivoted = (
        podium.groupBy(F.col("rank").alias("place"))
        .pivot("operation", proofs)
        .agg(F.sort_array(F.collect_list("engine")))
    )
    numbers = spark.range(1, places + 1).select(F.col("id").cast("int").alias("place"))
    empty = F.array().cast("array<string>")
    joined = numbers.join(pivoted, "place", "left")
    return joined.select(
        "place",
        *[F.coalesce(F.col(OPERATION_PROOFS[op]), empty).alias(op) for op in OPERATIONS],
    ).orderBy("place")


def pivot_scorecard(rows: DataFrame, by: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long report rows to one wide row per key, with value and rank per operation.

    ``by`` names the key columns; each becomes its slug (lower case), so case
    variants and versions merge.  ``keep`` columns are grouped on as they are.
    Per operation, the value comes from the row with the greatest (version if
    present, value, rank), NULLs smallest; the rank likewise, among ``Rows``
    rows only.  Report rows are already aggregated, so groups are small.
    """
    keep = keep or []
    has_version = "engine_version" in rows.columns
    parts = []
    if has_version:
        parts += [F.col("engine_version").isNotNull(), F.col("engine_version")]
    parts += [F.col("value").isNotNull(), F.col("value"), F.col("rank").isNotNull(), F.col("rank")]
    order = F.struct(*parts)
    op = F.lower(F.col("proof"))
    aggregates = []
    for name in OPERATIONS:
        is_op = op == name
        aggregates.append(F.max_by(F.when(is_op, F.col("value")), F.when(is_op, order)).alias(f"{name}_value"))
        is_rows = is_op & (F.col("unit") == "Rows")
        aggregates.append(
            F.max_by(F.when(is_rows, F.col("rank")), F.when(is_rows, order)).cast("bigint").alias(f"{name}_rank")
        )
    keys = [F.col(k) for k in keep] + [slug(k).alias(k) for k in by]
    wide = rows.groupBy(*keys).agg(*aggregates)
    return wide.orderBy(*[F.col(k).asc_nulls_last() for k in keep + by])


def _scorecard(summary: DataFrame, keys: list[str]) -> DataFrame:
    return pivot_scorecard(summary, ["engine"], keep=keys)


def scorecard(summary: DataFrame) -> DataFrame:
    """Pivot a workload summary into one scorecard row per engine slug.

    Per operation, the value comes from the row with the greatest (version,
    value, rank), NULLs smallest; the rank likewise, among ``Rows`` rows only.
    Versions and case variants of a name merge under its slug.
    """
    return _scorecard(summary, [])


def scorecards_all_tags(summaries: DataFrame) -> DataFrame:
    """The scorecard of every workload slug at once, from ``tag_summary_all`` rows."""
    return _scorecard(summaries, ["tag_slug"])


def numeric_values(rows: DataFrame) -> DataFrame:
    """Report rows whose value column is text, with the value read as an integer."""
    return rows.withColumn("value", integer_value("value"))


def medal_stars(rows: DataFrame) -> DataFrame:
    """Stars from rank: 3 for first, 2 for second, 1 for third, else 0."""
    rank = F.col("rank")
    stars = F.when(rank.between(1, 3), F.lit(4) - rank).otherwise(F.lit(0)).cast("int")
    return rows.withColumn("stars", stars)


def report_labels(rows: DataFrame) -> DataFrame:
    """Add ``1,234 rows`` and compact ``1.2K`` labels for the ``value`` column."""
    return rows.withColumn("long_label", long_label("value")).withColumn(
        "short_label", short_label("value")
    )


def tier_board(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """Engines grouped under tiers S, A, B, C, D, F; empty tiers kept, others dropped."""
    tiers = spark.createDataFrame(list(zip(TIERS, range(len(TIERS)))), "tier string, position int")
    grouped = ratings.filter(F.col("tier").isin(TIERS)).groupBy("tier").agg(
        F.sort_array(F.collect_list("engine")).alias("engines")
    )
    joined = tiers.join(grouped, "tier", "left")
    return joined.select(
        "tier", "position", F.coalesce("engines", F.array().cast("array<string>")).alias("engines")
    ).orderBy("position")


def feature_matrix(features: DataFrame) -> DataFrame:
    """One row per feature and listed engine, with the list position and length."""
    return features.select(
        "feature",
        "importance",
        F.size("engines").cast("int").alias("engine_count"),
        F.posexplode("engines").alias("position", "entry"),
    ).select(
        "feature",
        "importance",
        F.col("position").cast("int").alias("position"),
        F.col("entry.engine").alias("engine"),
        F.col("entry.status").alias("status"),
        F.col("entry.comment").alias("comment"),
        "engine_count",
    )
