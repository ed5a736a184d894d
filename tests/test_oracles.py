"""Every job with reference SQL gives the same rows as DuckDB running that SQL.

Run over the two smallest samples and the odd-case copy (nulls, repeated rows,
repeated keys).  Row order is checked separately where a job promises one.
"""

from __future__ import annotations

import os

import pytest

from benchmart import jobs, site_sql, warehouse_sql
from benchmart.operators import estimates_sql, model_sql, ranking_sql, reports_sql, reshape_sql, submissions_sql, workloads_sql
from benchmart.plans import text_sql
from benchmart.sources import result_files

from tests.compare import assert_matches
from tests.conftest import sample

CASES = {
    "ingest_provenance": (jobs.ingest_provenance, result_files.INGEST_PROVENANCE_SQL),
    "normalize_staging": (jobs.normalize_staging, model_sql.NORMALIZED_STAGING),
    "integrity_audit": (jobs.integrity_audit, warehouse_sql.INTEGRITY_AUDIT),
    "list_engines": (jobs.list_engines, model_sql.LIST_ENGINES),
    "list_tags": (jobs.list_tags, model_sql.LIST_TAGS),
    "list_theorems": (jobs.list_theorems, model_sql.LIST_THEOREMS),
    "article_index": (jobs.article_index, reports_sql.ARTICLE_INDEX),
    "article_title": (jobs.article_title, reports_sql.ARTICLE_TITLE),
    "tier_ratings": (jobs.tier_ratings, reports_sql.TIER_RATINGS),
    "reportable_theorems": (jobs.reportable_theorems, reports_sql.REPORTABLE_THEOREMS),
    "site_export": (jobs.site_export, site_sql.SITE_EXPORT),
    "tier_board": (jobs.tier_board, reshape_sql.TIER_BOARD),
    "feature_matrix": (jobs.feature_matrix, reshape_sql.FEATURE_MATRIX),
    "fact_proof": (jobs.fact_proof, model_sql.FACT_PROOF),
    "rank_bucketed": (jobs.rank_bucketed, ranking_sql.RANK_BUCKETED),
    "rank_writeback": (jobs.rank_writeback, ranking_sql.RANK_WRITEBACK),
    "points_leaderboard": (jobs.points_leaderboard, ranking_sql.POINTS_LEADERBOARD),
    "submission_conflicts": (jobs.submission_conflicts, ranking_sql.SUBMISSION_CONFLICTS),
    "current_results": (jobs.current_results, submissions_sql.CURRENT_RESULTS),
    "version_changes": (jobs.version_changes, submissions_sql.VERSION_CHANGES),
    "engine_coverage": (jobs.engine_coverage, ranking_sql.ENGINE_COVERAGE),
    "plan_leaderboard": (jobs.plan_leaderboard, reports_sql.PLAN_LEADERBOARD),
    "tag_summary": (jobs.tag_summary, reports_sql.TAG_SUMMARY),
    "tag_summary_engine": (jobs.tag_summary_engine, reports_sql.TAG_SUMMARY_ENGINE),
    "tag_summary_all": (jobs.tag_summary_all, reports_sql.TAG_SUMMARY_ALL),
    "engine_summary": (jobs.engine_summary, reports_sql.ENGINE_SUMMARY),
    "engine_summary_all": (jobs.engine_summary_all, reports_sql.ENGINE_SUMMARY_ALL),
    "tag_detail": (jobs.tag_detail, reports_sql.TAG_DETAIL),
    "engine_tag_detail": (jobs.engine_tag_detail, reports_sql.ENGINE_TAG_DETAIL),
    "theorem_detail": (jobs.theorem_detail, reports_sql.THEOREM_DETAIL),
    "theorem_plans": (jobs.theorem_plans, reports_sql.THEOREM_PLANS),
    "theorem_tags": (jobs.theorem_tags, reports_sql.THEOREM_TAGS),
    "theorems_per_component": (jobs.theorems_per_component, reports_sql.THEOREMS_PER_COMPONENT),
    "tags_per_component": (jobs.tags_per_component, reports_sql.TAGS_PER_COMPONENT),
    "enrich_entities": (jobs.enrich_entities, reshape_sql.ENRICH_ENTITIES),
    "leaderboard_podium": (jobs.leaderboard_podium, reshape_sql.LEADERBOARD_PODIUM),
    "scorecard": (jobs.scorecard, reshape_sql.SCORECARD),
    "scorecards_all_tags": (jobs.scorecards_all_tags, reshape_sql.SCORECARDS_ALL_TAGS),
    "medal_stars": (jobs.medal_stars, reshape_sql.MEDAL_STARS),
    "tag_test_scorecard": (jobs.tag_test_scorecard, reshape_sql.TAG_TEST_SCORECARD),
    "theorem_scorecard": (jobs.theorem_scorecard, reshape_sql.THEOREM_SCORECARD),
    "engine_tag_scorecard": (jobs.engine_tag_scorecard, reshape_sql.ENGINE_TAG_SCORECARD),
    "engine_scorecard": (jobs.engine_scorecard, reshape_sql.ENGINE_SCORECARD),
    "report_labels": (jobs.report_labels, reshape_sql.REPORT_LABELS),
    "misestimate_decode": (jobs.misestimate_decode, estimates_sql.MISESTIMATE_DECODE),
    "misestimate_histogram": (jobs.misestimate_histogram, estimates_sql.MISESTIMATE_HISTOGRAM),
    "misestimate_digest": (jobs.misestimate_digest, estimates_sql.MISESTIMATE_DIGEST),
    "estimation_histograms_all": (jobs.estimation_histograms_all, estimates_sql.ESTIMATION_HISTOGRAMS_ALL),
    "page_histograms": (jobs.page_histograms, estimates_sql.PAGE_HISTOGRAMS),
    "misestimate_classify": (jobs.misestimate_classify, estimates_sql.MISESTIMATE_CLASSIFY),
    "misestimate_origins": (jobs.misestimate_origins, estimates_sql.MISESTIMATE_ORIGINS),
    "node_measurements": (jobs.node_measurements, estimates_sql.NODE_MEASUREMENTS),
    "plan_lines": (jobs.plan_lines, text_sql.PLAN_LINES),
    "operator_usage": (jobs.operator_usage, text_sql.OPERATOR_USAGE),
    "plan_shapes": (jobs.plan_shapes, text_sql.PLAN_SHAPES),
    "fragment_cardinality": (jobs.fragment_cardinality, workloads_sql.FRAGMENT_CARDINALITY),
    "workload_top_revenue": (jobs.workload_top_revenue, workloads_sql.WORKLOAD_TOP_REVENUE),
    "workload_small_quantity": (jobs.workload_small_quantity, workloads_sql.WORKLOAD_SMALL_QUANTITY),
}

SAMPLES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("sample_name", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, sample_name):
    folder = sample(sample_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sample_name} sample")
    job, sql = CASES[name]
    assert_matches(job(spark, folder), folder, sql)
