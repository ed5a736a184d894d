"""Ranking engines by the rows their plans process, lower being better.

Ranks are computed on de-duplicated (test, metric, engine version, value)
combinations: repeated submissions cannot grow a window partition, and each
window partition holds one test's metric across engine versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchmart.functions import integer_value, rounded_tens

RANK_KEYS = ["theorem", "engine", "engine_version", "proof"]


def plan_rows(fact: DataFrame) -> DataFrame:
    """Fact rows measuring rows processed by the planner component."""
    return fact.filter((F.col("unit") == "Rows") & (F.col("component") == "PLAN"))


def _bucket(value, rounding: str):
    iv = integer_value(value)
    if rounding == "nearest":
        return rounded_tens(iv)
    if rounding == "floor":
        return (F.floor(iv.cast("decimal(20,0)") / 10) * 10).cast("decimal(21,0)")
    raise ValueError(f"unknown rounding {rounding!r}; use 'nearest' or 'floor'")


def value_buckets(fact: DataFrame, rounding: str = "nearest") -> DataFrame:
    """Distinct (test, engine version, metric, bucketed value) of planner ``Rows`` facts."""
    return (
        plan_rows(fact)
        .select(*RANK_KEYS, _bucket(F.col("value"), rounding).alias("bucket"))
        .distinct()
    )


GROUP_KEYS = ["theorem", "proof"]
# Slice of the NULL buckets, after every other.
LAST_SLICE = 2**31 - 1


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    condition = None
    for key in keys:
        clause = left[key].eqNullSafe(right[f"{prefix}{key}"])
        condition = clause if condition is None else condition & clause
    return condition


def value_slice(bucket: Column) -> Column:
    """A number for each stretch of values, in their order: sign, digit count and first three digits."""
    digits = F.abs(bucket).cast("decimal(21,0)").cast("string")
    place = F.length(digits) * 1000 + F.rpad(F.substring(digits, 1, 3), 3, "0").cast("int")
    return F.when(bucket.isNull(), F.lit(LAST_SLICE)).when(bucket < 0, -place).otherwise(place)


def rank_buckets(buckets: DataFrame) -> DataFrame:
    """Dense rank of each distinct bucket within its (theorem, proof), ascending, NULL last.

    Every group is cut into slices of its values.  A slice ranks its own buckets, and the
    number of buckets in the group's earlier slices is added, so no task holds a whole hot
    group.  The slice depends on the value alone: a task that runs again finds the same one.
    """
    sliced = buckets.withColumn("slice", value_slice(F.col("bucket")))
    within = Window.partitionBy(*GROUP_KEYS, "slice").orderBy("bucket")
    local = sliced.withColumn("place", F.dense_rank().over(within))
    sizes = local.groupBy(*GROUP_KEYS, "slice").agg(F.max("place").alias("n"))
    earlier = Window.partitionBy(*GROUP_KEYS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(k).alias(f"o_{k}") for k in [*GROUP_KEYS, "slice"]],
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )
    condition = _null_safe(local, offsets, GROUP_KEYS, "o_") & (local["slice"] == offsets["o_slice"])
    return local.join(offsets, condition).select(
        *buckets.columns, (F.col("place") + F.col("offset")).cast("bigint").alias("rank")
    )


def ranked_values(fact: DataFrame, rounding: str = "nearest") -> DataFrame:
    """Distinct (test, engine version, metric, bucketed value) with its dense rank.

    Within each (theorem, proof) the bucketed value ranks ascending from 1;
    equal buckets share a rank and a NULL bucket ranks after every value.
    Ranks depend only on this distinct set, which is also what an incremental
    load keeps between batches.
    """
    return rank_buckets(value_buckets(fact, rounding))


def rank_bucketed(fact: DataFrame, rounding: str = "nearest") -> DataFrame:
    """Rank of each engine version per test and operation, on values rounded to tens.

    ``rounding='nearest'`` rounds halves to the even ten; ``'floor'`` rounds down.
    A version whose repeated results differ can hold several ranks.  No cut-off.
    """
    return ranked_values(fact, rounding).select(*RANK_KEYS, "rank").distinct()


def rank_writeback(fact: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every fact row with the best rank its (test, engine version, metric) earned.

    The rank lands on every row of that key whatever its tag, component or
    unit; NULL where none was earned.  Ranks are reduced to one row per key
    before the join, so the fact keeps its row count.  Spark broadcasts the
    reduced table where its measured size allows.
    """
    best = ranks.groupBy(*RANK_KEYS).agg(F.min("rank").alias("rank"))
    best = best.select(*[F.col(k).alias(f"r_{k}") for k in RANK_KEYS], "rank")
    return fact.join(best, _null_safe(fact, best, RANK_KEYS, "r_"), "left").select(*fact.columns, "rank")


def points_leaderboard(fact: DataFrame, top: int = 5, rounding: str = "nearest") -> DataFrame:
    """Engine versions ranked by points won per operation.

    Each test awards ``max(top + 1 - rank, 0)`` points to the best rank a
    version holds among its rows with a value (none earns 0).  Points are summed
    per (engine, version, operation) and ranked descending with gaps (1, 1, 3).
    """
    ranked = ranked_values(fact, rounding)
    best = ranked.groupBy(*RANK_KEYS).agg(
        F.min(F.when(F.col("bucket").isNotNull(), F.col("rank"))).alias("best")
    )
    earned = F.coalesce(F.greatest(F.lit(top + 1) - F.col("best"), F.lit(0)), F.lit(0))
    totals = best.groupBy("engine", "engine_version", F.col("proof").alias("operation")).agg(
        F.sum(earned).cast("bigint").alias("points")
    )
    order = Window.partitionBy("operation").orderBy(F.col("points").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(order).cast("int"))


def submission_conflicts(staging: DataFrame) -> DataFrame:
    """Engine versions reporting different row counts for one test and metric.

    Over normalised staged ``Rows`` records grouped by (theorem, engine,
    version, proof): groups with at least two distinct values, with their record
    count, distinct submitters and value range.
    """
    rows = staging.filter(F.col("proof_unit") == "Rows").select(
        *RANK_KEYS, "submitter", integer_value("proof_value").alias("v")
    )
    grouped = rows.groupBy(*RANK_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("submitter").alias("submitters"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )
    return grouped.filter(F.col("min_value") < F.col("max_value"))


def engine_coverage(fact: DataFrame) -> DataFrame:
    """Per engine version: plan tests with a result, the test total, and the gap.

    Skipped tests flatter summed totals, so leaderboards should be read next to
    this.  The test set is every test with a planner ``Rows`` fact.
    """
    rows = plan_rows(fact).select(
        "theorem", "engine", "engine_version", integer_value("value").isNotNull().alias("has")
    )
    total = rows.select(F.count_distinct("theorem")).scalar()
    run = rows.groupBy("engine", "engine_version").agg(
        F.count_distinct(F.when(F.col("has"), F.col("theorem"))).alias("tests_run")
    )
    return run.select(
        "engine",
        "engine_version",
        "tests_run",
        total.cast("bigint").alias("tests_total"),
        (total - F.col("tests_run")).cast("bigint").alias("tests_missing"),
    )
