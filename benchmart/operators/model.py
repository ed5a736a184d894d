"""The star schema: staging normalisation, surrogate keys, dimensions and the fact.

All of it is narrow projections over staged records except the dimensions,
which are distinct-value aggregates (partially aggregated before the shuffle,
so a hot engine or test never reaches one task with all its rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart.functions import slug, surrogate_key

# The three database layers a result can measure: name, description, slug and
# display order.  Fixed reference data, not derived from results.
COMPONENTS = [
    ("PLAN", "Planner", "plan", 2),
    ("EE", "Execution Engine", "ee", 3),
    ("SE", "Storage Engine", "se", 4),
]

FACT_COLUMNS = [
    "theorem",
    "tag",
    "component",
    "engine",
    "engine_version",
    "proof",
    "value",
    "unit",
]


def normalize_staging(staging: DataFrame) -> DataFrame:
    """Upper-case the test name of every staged record; nothing else changes."""
    return staging.withColumn("theorem", F.upper("theorem"))


def surrogate_keys(staging: DataFrame) -> DataFrame:
    """Keys of each normalised record's test, engine version and metric."""
    return staging.select(
        "theorem",
        "engine",
        "engine_version",
        "proof",
        surrogate_key("theorem").alias("theorem_id"),
        surrogate_key("engine", "engine_version").alias("engine_id"),
        surrogate_key("proof").alias("proof_id"),
    )


def component_dimension(spark: SparkSession) -> DataFrame:
    """The component dimension: PLAN, EE and SE with keys and display order."""
    rows = spark.createDataFrame(
        COMPONENTS, "component string, description string, slug string, ordering int"
    )
    return rows.select(
        surrogate_key("component").alias("component_id"),
        "component",
        "description",
        "slug",
        "ordering",
    )


def split_list(text: str):
    """Comma-separated list as an array, pieces kept exactly; NULL stays NULL."""
    return F.split(F.col(text), ",", -1)


def tag_dimension(staging: DataFrame) -> DataFrame:
    """One row per distinct tag piece of all records, ``CONFIG`` included.

    Tag lists repeat across records, so the distinct list texts are found
    first (combined map-side) and only those are split.
    """
    lists = staging.select("tags").distinct()
    tags = lists.select(F.explode(split_list("tags")).alias("tag")).distinct()
    return tags.select(surrogate_key("tag").alias("tag_id"), "tag", slug("tag").alias("slug"))


def theorem_dimension(staging: DataFrame) -> DataFrame:
    """One row per (upper-cased) test with its greatest description.

    ``max`` of a string is a sort-based aggregate, so distinct (test,
    description) pairs are found first by a hash aggregate, combined map-side;
    the sort then sees a few rows per test instead of every record.  The
    maximum reads the pair's record count, which keeps the optimizer from
    folding the two aggregates back into one.
    """
    pairs = staging.groupBy("theorem", "theorem_description").agg(F.count(F.lit(1)).alias("records"))
    present = F.when(F.col("records") > 0, F.col("theorem_description"))
    grouped = pairs.groupBy("theorem").agg(F.max(present).alias("description"))
    return grouped.select(
        surrogate_key("theorem").alias("theorem_id"),
        "theorem",
        "description",
        slug("theorem").alias("slug"),
        F.lit(0).alias("ordering"),
    )


def proof_dimension(staging: DataFrame) -> DataFrame:
    """One row per distinct metric name."""
    proofs = staging.select("proof").distinct()
    return proofs.select(surrogate_key("proof").alias("proof_id"), "proof")


def engine_dimension(staging: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster engine versions plus every observed (engine, version) pair not on it.

    Pairs compare as exact text with NULL equal to NULL, so a NULL engine name
    is its own engine.  Roster engines appear even without results.
    """
    seeded = roster.select("engine", "version").distinct()
    observed = staging.select("engine", F.col("engine_version").alias("version")).distinct()
    unseen = observed.join(
        seeded,
        (observed["engine"].eqNullSafe(seeded["engine"]))
        & (observed["version"].eqNullSafe(seeded["version"])),
        "left_anti",
    )
    pairs = seeded.unionByName(unseen)
    return pairs.select(
        surrogate_key("engine", "version").alias("engine_id"),
        "engine",
        "version",
        slug("engine").alias("slug"),
    )


def fact_rows(staging: DataFrame, *also: str) -> DataFrame:
    """One fact row per record and position of its paired tag and component lists.

    The i-th tag pairs with the i-th component and the shorter list is padded
    with NULL; a NULL list counts as empty, so a record with neither gives no
    row.  Columns named in ``also`` are kept beside the fact's own.  This is a narrow
    projection: no shuffle.
    """
    empty = F.array().cast("array<string>")
    tags = F.coalesce(split_list("tags"), empty)
    components = F.coalesce(split_list("components"), empty)
    zipped = F.arrays_zip(tags.alias("tag"), components.alias("component"))
    return staging.select(
        "theorem",
        "engine",
        "engine_version",
        "proof",
        F.col("proof_value").alias("value"),
        F.col("proof_unit").alias("unit"),
        *also,
        F.explode(zipped).alias("pair"),
    ).select(
        "theorem",
        F.col("pair.tag").alias("tag"),
        F.col("pair.component").alias("component"),
        "engine",
        "engine_version",
        "proof",
        "value",
        "unit",
        *also,
    )


def with_keys(fact: DataFrame) -> DataFrame:
    """Add the five dimension keys to fact rows (names are kept for reports)."""
    return fact.select(
        surrogate_key("theorem").alias("theorem_id"),
        surrogate_key("tag").alias("tag_id"),
        surrogate_key("component").alias("component_id"),
        surrogate_key("engine", "engine_version").alias("engine_id"),
        surrogate_key("proof").alias("proof_id"),
        *fact.columns,
    )
