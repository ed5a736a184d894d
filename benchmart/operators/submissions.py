"""Comparing an engine's results over time: newest submissions and changes between versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchmart.functions import integer_value
from benchmart.operators.layout import dealt
from benchmart.operators.model import split_list
from benchmart.tables import STAGING_COLUMNS

SUBJECT = ["engine", "engine_version", "theorem"]
SUBMISSION = ["submitted_at", "file_source"]


def _same(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def current_results(staging: DataFrame) -> DataFrame:
    """The records of each engine version's newest submission per test, equal ones once.

    The newest submission has the greatest time, then the greatest file path.  Records of
    older submissions go, also where the newest lacks a metric.  Null names are names of their
    own.  Submissions are counted before their maximum is taken, so that the records are
    hashed, and only one row per submission and test is sorted.  Records are dealt out before
    they are grouped, since nearly all differ and a task keeps each of its own in memory.
    """
    named = dealt(staging.select(*SUBJECT, *SUBMISSION), *SUBJECT, *SUBMISSION)
    submissions = named.groupBy(*SUBJECT, *SUBMISSION).agg(F.count(F.lit(1)).alias("records"))
    submission = F.when(F.col("records") > 0, F.struct(*SUBMISSION))
    newest = submissions.groupBy(*SUBJECT).agg(F.max(submission).alias("newest"))
    newest = newest.select(
        *[F.col(k).alias(f"n_{k}") for k in SUBJECT], *[F.col(f"newest.{k}").alias(f"n_{k}") for k in SUBMISSION]
    )
    kept = staging.join(newest, _same(staging, newest, SUBJECT + SUBMISSION, "n_"), "left_semi")
    columns = [*STAGING_COLUMNS, "submitted_at"]
    return dealt(kept.select(*columns), *columns).distinct()


def version_changes(staging: DataFrame) -> DataFrame:
    """Rows processed by each engine version per test and operation, beside the version before.

    A version's figure is its latest submitted whole number, the smallest if several came at
    that time; versions without one are passed over.  Versions follow each other by their first
    submission of any record.  A ratio above 1 is a regression; it is null after a zero.
    """
    group = [*SUBJECT, "proof"]
    measured = staging.filter(
        (F.col("proof_unit") == "Rows") & F.array_contains(split_list("components"), "PLAN")
    ).select(*group, "submitted_at", integer_value("proof_value").alias("rows"))
    at_once = measured.filter(F.col("rows").isNotNull()).groupBy(*group, "submitted_at").agg(F.min("rows").alias("rows"))
    latest = at_once.groupBy(*group).agg(F.max_by("rows", "submitted_at").alias("rows"))

    version = ["engine", "engine_version"]
    first = staging.groupBy(*version).agg(F.min("submitted_at").alias("first_at"))
    first = first.select(*[F.col(k).alias(f"f_{k}") for k in version], "first_at")
    dated = latest.join(first, _same(latest, first, version, "f_"))

    before = Window.partitionBy("engine", "theorem", "proof").orderBy("first_at", "engine_version")
    pairs = dated.select(
        "engine",
        "theorem",
        F.col("proof").alias("operation"),
        "engine_version",
        F.lag("engine_version").over(before).alias("previous_version"),
        "rows",
        F.lag("rows").over(before).alias("previous_rows"),
    )
    ratio = F.when(F.col("previous_rows") != 0, F.col("rows").cast("double") / F.col("previous_rows").cast("double"))
    return pairs.filter(F.col("previous_rows").isNotNull()).withColumn("ratio", ratio)
