"""Runnable jobs: each takes a session and a folder of Parquet input tables.

A folder holds the staged result records (``proof_records``), raw result
files (``result_files``), measured plan nodes (``plan_nodes``), the side
inputs (``engine_roster``, ``articles``, ``engine_ratings``,
``engine_features``) and the order tables the workload queries read.  Each
job returns a DataFrame (reports lazily; loading and publishing jobs after
their writes).  Parameters default to the results site's main pages: the
planner component, the OLAP workload, one engine and one test.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmart import site, tables, warehouse
from benchmart.functions import slug
from benchmart.operators import estimates, model, ranking, reports, reshape, submissions, workloads
from benchmart.plans import text as plan_text
from benchmart.session import shared_folder
from benchmart.sources import result_files as sources
from benchmart.streaming import incremental, leaderboard, misestimates

COMPONENT = "plan"
TAG = "olap"
ENGINE = "quillon"
THEOREM = "tpch-q03"
ARTICLE = "why-hash-joins-lie"
SEGMENT = "MACHINERY"
DAY = "1995-03-15 00:00:00"
BRAND = "Brand#19"


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records with test names upper-cased."""
    return model.normalize_staging(tables.proof_records(spark, folder))


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows built from the staged records."""
    return model.fact_rows(staging(spark, folder))


def ranked_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with ranks written back."""
    f = fact(spark, folder)
    return ranking.rank_writeback(f, ranking.rank_bucketed(f))


def unranked_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a NULL rank, for jobs that never read the rank.

    The write-back keeps every fact row, so these are the same rows without
    the ranking and its join (an outer join the optimizer cannot remove).
    """
    return fact(spark, folder).withColumn("rank", F.lit(None).cast("bigint"))


# Version of the on-disk state layout; a new layout starts from fresh state.
STATE_FORMAT = 2


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """Durable per-source state of a job, below the cluster's shared folder."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_folder(spark)}/benchmart/state-v{STATE_FORMAT}/{job}/{digest}"


# Ingest and storage


def results_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records of every result CSV file, columns bound by header name, with path provenance."""
    return sources.ingest_results(tables.result_files(spark, folder))


def ingest_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Engine version, submitter and source path of each result file, from its location."""
    return sources.ingest_provenance(tables.result_files(spark, folder))


def normalize_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged records with test names upper-cased; nothing else changes."""
    return staging(spark, folder)


def result_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed files and records of the result tree, to fix or quarantine before loading."""
    return sources.validate_result_files(tables.result_files(spark, folder))


def _warehouse(spark: SparkSession, folder: str) -> warehouse.Warehouse:
    return warehouse.build_warehouse(
        spark,
        tables.proof_records(spark, folder),
        tables.engine_roster(spark, folder),
        tables.articles(spark, folder),
        with_ranks=False,
    )


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the warehouse rules for the tables the staged records would build."""
    return warehouse.integrity_audit(_warehouse(spark, folder))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from staged records and publish it if the audit is clean."""
    wh = _warehouse(spark, folder)
    dest = state_folder(spark, "warehouse_refresh", folder)
    return warehouse.refresh_warehouse(spark, wh, dest, ranks=ranking.rank_bucketed(wh.fact_proof))


def results_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load from the result files: stage, model, rank, audit, publish."""
    dest = state_folder(spark, "results_warehouse_load", folder)
    return warehouse.load_results(
        spark,
        tables.result_files(spark, folder),
        tables.engine_roster(spark, folder),
        tables.articles(spark, folder),
        dest,
    )


# Model


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic 64-bit keys of each record's test, engine version and metric."""
    return model.surrogate_keys(staging(spark, folder))


def dim_tag(spark: SparkSession, folder: str) -> DataFrame:
    """The workload dimension: every tag piece of the comma-separated tag lists."""
    return model.tag_dimension(staging(spark, folder))


def dim_theorem(spark: SparkSession, folder: str) -> DataFrame:
    """The test dimension: one row per upper-cased test with its greatest description."""
    return model.theorem_dimension(staging(spark, folder))


def dim_proof(spark: SparkSession, folder: str) -> DataFrame:
    """The metric dimension: the distinct metric names."""
    return model.proof_dimension(staging(spark, folder))


def dim_engine(spark: SparkSession, folder: str) -> DataFrame:
    """The engine dimension: roster engine versions plus every observed pair."""
    return model.engine_dimension(staging(spark, folder), tables.engine_roster(spark, folder))


def fact_proof(spark: SparkSession, folder: str) -> DataFrame:
    """The fact: one row per record and position of its paired tag and component lists."""
    return fact(spark, folder)


# Ranking


def rank_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of engine versions per test and operation on rows rounded to tens."""
    return ranking.rank_bucketed(fact(spark, folder))


def rank_writeback(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with the best rank its test, engine version and metric earned."""
    return ranked_fact(spark, folder)


def points_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Engine versions ranked per operation by points won for ranks 1 to 5."""
    return ranking.points_leaderboard(fact(spark, folder))


def submission_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Engine versions whose repeated submissions disagree on a row count."""
    return ranking.submission_conflicts(staging(spark, folder))


def current_results(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each engine version's newest submission per test, so repeats don't inflate totals."""
    return submissions.current_results(staging(spark, folder))


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows processed per engine version against the version before, to find planner regressions."""
    return submissions.version_changes(staging(spark, folder))


def engine_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per engine version, the planner tests it has results for and the ones it lacks."""
    return ranking.engine_coverage(fact(spark, folder))


# Reports


def plan_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: engines ranked per plan operation by total rows processed, lower is better."""
    return reports.plan_leaderboard(fact(spark, folder))


def tag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per engine version totals within the OLAP workload, densely ranked per metric."""
    return reports.tag_summary(fact(spark, folder), COMPONENT, TAG)


def tag_summary_engine(spark: SparkSession, folder: str) -> DataFrame:
    """One engine's totals within the OLAP workload, its versions ranked against each other only."""
    return reports.tag_summary(fact(spark, folder), COMPONENT, TAG, ENGINE)


def tag_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """The workload summary of every workload slug at once."""
    return reports.tag_summary_all(fact(spark, folder), COMPONENT)


def engine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One engine's totals per workload and metric, ranked against all engines."""
    return reports.engine_summary(fact(spark, folder), COMPONENT, ENGINE)


def engine_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """The engine summary of every engine slug at once."""
    return reports.engine_summary_all(fact(spark, folder), COMPONENT)


def tag_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure of the OLAP workload on the planner, with its written-back rank."""
    return reports.tag_detail(ranked_fact(spark, folder), COMPONENT, TAG)


def engine_tag_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure of one engine (all versions) in one workload, with test descriptions."""
    return reports.engine_tag_detail(ranked_fact(spark, folder), dim_theorem(spark, folder), ENGINE, TAG)


def theorem_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure of one test across engines and versions, with its description."""
    # Ranks compare engines within one test, so only that test is ranked.
    rows = fact(spark, folder).filter(slug("theorem") == THEOREM)
    ranked = ranking.rank_writeback(rows, ranking.rank_bucketed(rows))
    return reports.theorem_detail(ranked, dim_theorem(spark, folder), THEOREM)


def theorem_plans(spark: SparkSession, folder: str) -> DataFrame:
    """The plan texts engines submitted for one test."""
    return reports.theorem_plans(fact(spark, folder), THEOREM, COMPONENT)


def theorem_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The workloads one test belongs to within the planner component."""
    return reports.theorem_tags(fact(spark, folder), COMPONENT, THEOREM)


def theorems_per_component(spark: SparkSession, folder: str) -> DataFrame:
    """The tests measured for the planner component, sorted."""
    return reports.theorems_per_component(fact(spark, folder), COMPONENT)


def reportable_theorems(spark: SparkSession, folder: str) -> DataFrame:
    """Slugs of planner tests that get a page, configuration tests left out."""
    return reports.reportable_theorems(fact(spark, folder), COMPONENT)


def tags_per_component(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct tests per workload tag of the planner component."""
    return reports.tags_per_component(fact(spark, folder), COMPONENT)


def approx_theorem_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tests per workload tag (HyperLogLog++), for very large facts."""
    return reports.approx_theorem_counts(fact(spark, folder), COMPONENT)


def list_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Every engine version by name and slug."""
    return reports.list_engines(dim_engine(spark, folder))


def list_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every workload tag with its slug, the metadata tag included."""
    return reports.list_tags(dim_tag(spark, folder))


def list_theorems(spark: SparkSession, folder: str) -> DataFrame:
    """Every test with its slug."""
    return reports.list_theorems(dim_theorem(spark, folder))


def article_index(spark: SparkSession, folder: str) -> DataFrame:
    """Articles newest first with ISO publish dates."""
    return reports.article_index(tables.articles(spark, folder))


def article_title(spark: SparkSession, folder: str) -> DataFrame:
    """The title of the article with one slug."""
    return reports.article_title(tables.articles(spark, folder), ARTICLE)


def tier_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-written engine tier ratings resolved against the engine dimension."""
    return reports.tier_ratings(tables.engine_ratings(spark, folder), dim_engine(spark, folder))


# Reshaping


def enrich_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Workload detail rows with engine and test names replaced by their dimension records."""
    return reshape.enrich_entities(tag_detail(spark, folder), dim_engine(spark, folder), dim_theorem(spark, folder))


def leaderboard_podium(spark: SparkSession, folder: str) -> DataFrame:
    """Podium places 1 to 3 of the plan leaderboard, engines per operation."""
    return reshape.leaderboard_podium(spark, plan_leaderboard(spark, folder))


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The OLAP workload page's scorecard: one row per engine, value and rank per operation."""
    return reshape.scorecard(tag_summary(spark, folder))


def scorecards_all_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard of every workload page at once."""
    return reshape.scorecards_all_tags(tag_summary_all(spark, folder))


def tag_test_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """A workload page's scorecard per engine and test (from ``tag_detail``)."""
    return reshape.pivot_scorecard(tag_detail(spark, folder), ["engine", "theorem"])


def theorem_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """A test page's scorecard per engine (from ``theorem_detail``)."""
    return reshape.pivot_scorecard(reshape.numeric_values(theorem_detail(spark, folder)), ["engine"])


def engine_tag_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """An engine's workload page: scorecard per test, from the engine's newest version."""
    rows = reports.engine_tag_detail(
        ranked_fact(spark, folder), dim_theorem(spark, folder), ENGINE, TAG, with_version=True
    )
    return reshape.pivot_scorecard(reshape.numeric_values(rows), ["theorem"])


def engine_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """An engine page's scorecard per workload tag, from the engine's newest version."""
    rows = reports.engine_summary(fact(spark, folder), COMPONENT, ENGINE, with_version=True)
    return reshape.pivot_scorecard(rows, ["tag"])


def medal_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Workload detail rows with medal stars from their rank."""
    return reshape.medal_stars(tag_detail(spark, folder))


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Workload summary rows with long and compact row-count labels for export."""
    return reshape.report_labels(tag_summary(spark, folder))


def tier_board(spark: SparkSession, folder: str) -> DataFrame:
    """Rated engines grouped under tiers S, A, B, C, D, F, empty tiers kept."""
    return reshape.tier_board(spark, tables.engine_ratings(spark, folder))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The nested capability list flattened to one row per feature and engine."""
    return reshape.feature_matrix(tables.engine_features(spark, folder))


# The site


def site_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one document per page of the report site; return how many rows each page shows per dataset."""
    documents = site.page_documents(
        tables.proof_records(spark, folder),
        tables.articles(spark, folder),
        tables.engine_ratings(spark, folder),
        tables.engine_features(spark, folder),
    )
    return site.dataset_sizes(site.publish_site(spark, documents, state_folder(spark, "site_export", folder)))


# Estimation errors


def misestimate_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Estimation-error metric names of the OLAP workload decoded into operation and bucket."""
    rows = reports.tag_detail(unranked_fact(spark, folder), COMPONENT, TAG)
    return estimates.misestimate_decode(rows)


def _tag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.histogram_of(reports.tag_detail(unranked_fact(spark, folder), COMPONENT, TAG))


def misestimate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Estimation-error histograms of the OLAP workload, scaled to their tallest bucket."""
    return estimates.in_bucket_order(_tag_histogram(spark, folder))


def misestimate_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each estimation-error histogram's non-empty buckets, worst over-estimate first."""
    return estimates.misestimate_digest(_tag_histogram(spark, folder))


def estimation_histograms_all(spark: SparkSession, folder: str) -> DataFrame:
    """Estimation-error histograms of every engine and test over all planner facts."""
    return estimates.estimation_histograms_all(unranked_fact(spark, folder))


def page_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimation-error histograms of all workload, test and engine pages at once."""
    return estimates.page_histograms(fact(spark, folder))


def misestimate_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Measured plan nodes binned by how far the estimate missed, zeros included."""
    return estimates.misestimate_classify(tables.plan_nodes(spark, folder))


def misestimate_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Operations where wrong row estimates begin, apart from those that pass on an error from below."""
    return estimates.misestimate_origins(tables.plan_nodes(spark, folder))


def misestimate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of log2 estimation error per engine and operation."""
    return estimates.misestimate_quantiles(tables.plan_nodes(spark, folder))


def node_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measured plan nodes turned into result records (rows and bucket counts)."""
    return estimates.node_measurements(tables.plan_nodes(spark, folder))


# Plan texts


def plan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted plan text split into lines with estimates and node text apart."""
    return plan_text.plan_lines(staging(spark, folder))


def plan_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword, operator, function and box-drawing counts of all plan texts, per engine."""
    return plan_text.plan_token_profile(plan_lines(spark, folder))


def operator_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Operators and join or grouping methods of all submitted plans, with their row counts."""
    return plan_text.operator_usage(plan_lines(spark, folder))


def plan_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Each test's submitted plans grouped by shape, with the engines that run it so."""
    return plan_text.plan_shapes(staging(spark, folder))


# Workloads


def _orders(spark: SparkSession, folder: str):
    return (
        tables.read_table(spark, folder, "lineitem"),
        tables.read_table(spark, folder, "orders"),
        tables.read_table(spark, folder, "customer"),
    )


def workload_top_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue unshipped orders of one market segment."""
    return workloads.workload_top_revenue(*_orders(spark, folder), SEGMENT, DAY)


def fragment_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """True row counts of the top-revenue query's scan, join and group-by fragments."""
    return workloads.fragment_cardinality(*_orders(spark, folder), SEGMENT, DAY)


def workload_small_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue lost if small-quantity lines of one brand were dropped."""
    return workloads.workload_small_quantity(
        tables.read_table(spark, folder, "lineitem"), tables.read_table(spark, folder, "part"), BRAND
    )


# Arriving data


def leaderboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming leaderboard over every record available now; return its state."""
    source = tables.table_path(folder, "proof_records")
    state = state_folder(spark, "leaderboard_stream", source)
    schema = tables.proof_records(spark, folder).schema
    records = leaderboard.record_stream(spark, folder, "proof_records", schema)
    leaderboard.start_leaderboard_stream(spark, records, state).awaitTermination()
    return leaderboard.current_leaderboard(spark, state)


def misestimate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming estimation-error counts over every node available now."""
    source = tables.table_path(folder, "plan_nodes")
    state = state_folder(spark, "misestimate_stream", source)
    schema = tables.plan_nodes(spark, folder).schema
    nodes = leaderboard.record_stream(spark, folder, "plan_nodes", schema)
    misestimates.start_misestimate_stream(spark, nodes, state).awaitTermination()
    return misestimates.current_histograms(spark, state)


def results_incremental_load(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Load result files in arrival batches (one per ``period`` of file time); return the ranked fact.

    The warehouse is published after each batch.
    """
    files = tables.result_files(spark, folder)
    root = state_folder(spark, "results_incremental_load", tables.table_path(folder, "result_files"))
    arrival = F.date_trunc(period, "modified_at")
    periods = [r["p"] for r in files.select(arrival.alias("p")).distinct().orderBy("p").collect()]
    for start in periods:
        incremental.load_batch(spark, files.filter(arrival == F.lit(start)), root)
        incremental.publish(spark, root, tables.engine_roster(spark, folder), tables.articles(spark, folder))
    return incremental.ranked_fact(spark, root)
