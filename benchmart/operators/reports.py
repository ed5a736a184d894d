"""Reports over the warehouse: leaderboards, summaries, detail listings, lists.

Reports read the fact's natural columns directly.  Joining a dimension that
adds no column would only shuffle the fact; component filters become literal
``IN`` filters because the component dimension is fixed reference data.
Totals are aggregated before any window, so windows see one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchmart.functions import integer_value, slug
from benchmart.operators.model import COMPONENTS
from benchmart.operators.ranking import plan_rows

ALL_ENGINES = "ALL"


def component_names(component_slug: str) -> list[str]:
    """Component names whose slug equals the parameter exactly."""
    return [name for name, _, s, _ in COMPONENTS if s == component_slug]


def in_component(component_slug: str) -> Column:
    return F.col("component").isin(component_names(component_slug))


def tag_is(tag_slug: str) -> Column:
    return F.lower(F.col("tag")) == F.lit(tag_slug)


def plan_leaderboard(fact: DataFrame) -> DataFrame:
    """Flagship: engines ranked per plan operation by total rows processed.

    Planner ``Rows`` facts are summed per engine name (all versions) and
    operation, then ranked ascending with gaps (1, 1, 3), a NULL total last.
    No rounding.  Ordered by operation, then rank.
    """
    totals = plan_rows(fact).groupBy("engine", F.col("proof").alias("operation")).agg(
        F.sum(integer_value("value")).alias("rows")
    )
    order = Window.partitionBy("operation").orderBy(F.col("rows").asc_nulls_last())
    ranked = totals.select(
        "engine", "operation", F.rank().over(order).cast("int").alias("rank")
    )
    return ranked.orderBy(F.col("operation").asc_nulls_last(), F.col("rank").asc_nulls_last())


def fact_totals(fact: DataFrame) -> DataFrame:
    """The fact with the values of all tests added up, for reports that only add up values.

    ``plan_leaderboard`` and the workload and engine summaries give the same on these few rows as
    on the fact.  Totals of several loads can simply be appended to each other.
    """
    keys = ["tag", "component", "engine", "engine_version", "proof", "unit"]
    return fact.groupBy(*keys).agg(F.sum(integer_value("value")).cast("string").alias("value"))


def _summary_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum(integer_value("value")).alias("value"))


def tag_summary(
    fact: DataFrame, component: str = "plan", tag: str = "olap", engine: str = ALL_ENGINES
) -> DataFrame:
    """Totals per engine version, metric and unit within one workload, densely ranked per metric.

    The tag matches case-insensitively.  An engine other than ``ALL`` keeps only
    that engine (by slug) before ranking.
    """
    rows = fact.filter(in_component(component) & tag_is(tag))
    if engine != ALL_ENGINES:
        rows = rows.filter(slug("engine") == F.lit(engine))
    totals = _summary_totals(rows, ["engine", "engine_version", "proof", "unit"])
    order = Window.partitionBy("proof").orderBy(F.col("value").asc_nulls_last())
    return totals.select(
        "engine",
        "engine_version",
        "proof",
        "value",
        "unit",
        F.dense_rank().over(order).cast("int").alias("rank"),
    )


def tag_summary_all(fact: DataFrame, component: str = "plan", engine: str = ALL_ENGINES) -> DataFrame:
    """``tag_summary`` for every workload slug at once, ranks per (slug, metric)."""
    rows = fact.filter(in_component(component) & F.col("tag").isNotNull())
    if engine != ALL_ENGINES:
        rows = rows.filter(slug("engine") == F.lit(engine))
    rows = rows.withColumn("tag_slug", slug("tag"))
    totals = _summary_totals(rows, ["tag_slug", "engine", "engine_version", "proof", "unit"])
    order = Window.partitionBy("tag_slug", "proof").orderBy(F.col("value").asc_nulls_last())
    return totals.select(
        "tag_slug",
        "engine",
        "engine_version",
        "proof",
        "value",
        "unit",
        F.dense_rank().over(order).cast("int").alias("rank"),
    )


# Shown where a report tells an engine's versions apart.
VERSION = ["engine_version"]


def _engine_summary_ranked(fact: DataFrame, component: str, descending: bool) -> DataFrame:
    rows = fact.filter(in_component(component))
    totals = _summary_totals(rows, ["engine", "engine_version", "tag", "proof", "unit"])
    direction = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_last()
    order = Window.partitionBy("tag", "proof").orderBy(direction)
    ranked = totals.withColumn("rank", F.dense_rank().over(order).cast("int"))
    return ranked.filter(F.col("tag").isNotNull() & (F.col("tag") != "CONFIG"))


def engine_summary(
    fact: DataFrame,
    component: str = "plan",
    engine: str = "quillon",
    descending: bool = True,
    with_version: bool = False,
) -> DataFrame:
    """One engine's totals per workload and metric, ranked against all engines.

    Ranks are dense over every engine version within (tag, metric), most rows
    first by default (``descending=False`` puts the fewest first).  Only then
    is the engine kept (by slug) and the metadata tag ``CONFIG`` dropped; one
    row per version, which ``with_version`` shows.
    """
    ranked = _engine_summary_ranked(fact, component, descending)
    return ranked.filter(slug("engine") == F.lit(engine)).select(
        "tag", "proof", "value", "rank", "unit", *VERSION[:with_version]
    )


def engine_summary_all(fact: DataFrame, component: str = "plan", descending: bool = True) -> DataFrame:
    """``engine_summary`` for every engine slug at once, ranked once over all engines."""
    ranked = _engine_summary_ranked(fact, component, descending)
    return ranked.filter(F.col("engine").isNotNull()).select(
        slug("engine").alias("engine_slug"), "tag", "proof", "value", "rank", "unit"
    )


def tag_detail(ranked_fact: DataFrame, component: str = "plan", tag: str = "olap") -> DataFrame:
    """Every measure of one workload and component, value as a number, with its rank."""
    return ranked_fact.filter(in_component(component) & tag_is(tag)).select(
        "engine",
        "engine_version",
        "theorem",
        "proof",
        integer_value("value").alias("value"),
        "unit",
        "rank",
    )


def with_description(rows: DataFrame, theorems: DataFrame) -> DataFrame:
    """Rows with the ``description`` of their test."""
    described = theorems.select(F.col("theorem").alias("d_theorem"), "description")
    return rows.join(described, rows["theorem"].eqNullSafe(described["d_theorem"]), "left")


def engine_tag_detail(
    ranked_fact: DataFrame,
    theorems: DataFrame,
    engine: str = "quillon",
    tag: str = "olap",
    with_version: bool = False,
) -> DataFrame:
    """Every measure of one engine (all versions) in one workload, any component."""
    rows = ranked_fact.filter((slug("engine") == F.lit(engine)) & tag_is(tag))
    return with_description(rows, theorems).select(
        "value", "unit", "proof", "description", "theorem", "rank", *VERSION[:with_version]
    )


def theorem_detail(ranked_fact: DataFrame, theorems: DataFrame, theorem: str = "tpch-q03") -> DataFrame:
    """Every measure of one test across engines and versions, with its description."""
    rows = ranked_fact.filter(slug("theorem") == F.lit(theorem))
    return with_description(rows, theorems).select(
        "value", "unit", "proof", "description", "engine", "engine_version", "rank"
    )


def theorem_plans(fact: DataFrame, theorem: str = "tpch-q03", component: str = "plan") -> DataFrame:
    """Plan texts engines submitted for one test."""
    rows = fact.filter(
        (slug("theorem") == F.lit(theorem)) & in_component(component) & (F.col("unit") == "Plan")
    )
    return rows.select(F.col("value").alias("plan"), "engine", "engine_version")


def theorem_tags(fact: DataFrame, component: str = "plan", theorem: str = "tpch-q03") -> DataFrame:
    """Distinct workloads one test belongs to within one component."""
    rows = fact.filter(
        (slug("theorem") == F.lit(theorem)) & in_component(component) & F.col("tag").isNotNull()
    )
    return rows.select("tag").distinct()


def _component_by_name(component: str) -> Column:
    return F.col("component") == F.upper(F.lit(component))


def theorems_per_component(fact: DataFrame, component: str = "plan") -> DataFrame:
    """Tests measured for one component, sorted by code point."""
    rows = fact.filter(_component_by_name(component)).select("theorem").distinct()
    return rows.orderBy(F.col("theorem").asc_nulls_last())


def reportable_theorems(fact: DataFrame, component: str = "plan") -> DataFrame:
    """Slugs of tests with their own page: configuration tests left out."""
    theorems = theorems_per_component(fact, component)
    slugs = theorems.select(slug("theorem").alias("slug"))
    return slugs.filter(~F.col("slug").startswith("config"))


def _tags_in_component(fact: DataFrame, component: str) -> DataFrame:
    return fact.filter(
        _component_by_name(component) & F.col("tag").isNotNull() & (F.col("tag") != "CONFIG")
    )


def tags_per_component(fact: DataFrame, component: str = "plan") -> DataFrame:
    """Exact number of distinct tests per workload tag, metadata tag left out."""
    counts = _tags_in_component(fact, component).groupBy("tag").agg(
        F.count_distinct("theorem").alias("theorem_count")
    )
    return counts.orderBy("tag")


def approx_theorem_counts(fact: DataFrame, component: str = "plan", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tests per workload tag, for very large fact tables.

    HyperLogLog++ sketches merge map-side, so no task ever holds a tag's
    distinct tests; ``rsd`` is the relative standard deviation of the estimate.
    """
    counts = _tags_in_component(fact, component).groupBy("tag").agg(
        F.approx_count_distinct("theorem", rsd).cast("double").alias("theorem_count")
    )
    return counts.orderBy("tag")


def list_components(components: DataFrame) -> DataFrame:
    return components.orderBy("ordering").select("component", "slug", "description")


def list_engines(engines: DataFrame) -> DataFrame:
    """Every engine version by name and slug (names repeat once per version)."""
    return engines.select("engine", "slug")


def list_tags(tags: DataFrame) -> DataFrame:
    return tags.select("slug", "tag")


def list_theorems(theorems: DataFrame) -> DataFrame:
    return theorems.select("theorem", "slug")


def article_index(articles: DataFrame) -> DataFrame:
    """Articles newest first with ISO dates."""
    return articles.orderBy(F.col("publish_date").desc_nulls_last()).select(
        "title", "slug", F.date_format("publish_date", "yyyy-MM-dd").alias("publish_date")
    )


def article_title(articles: DataFrame, article_slug: str = "why-hash-joins-lie") -> DataFrame:
    """Title of the article with that exact slug; no match gives no rows."""
    return articles.filter(F.col("slug") == F.lit(article_slug)).select("title")


def tier_ratings(ratings: DataFrame, engines: DataFrame) -> DataFrame:
    """Hand ratings resolved against the engine dimension.

    The slug is the engine name in lower case when the dimension knows that
    slug, otherwise NULL; the rating is kept either way.
    """
    known = engines.select(F.col("slug").alias("known_slug")).distinct()
    lowered = ratings.withColumn("lowered", slug("engine"))
    joined = lowered.join(known, lowered["lowered"] == known["known_slug"], "left")
    return joined.select("engine", F.col("known_slug").alias("slug"), "tier", "score")
