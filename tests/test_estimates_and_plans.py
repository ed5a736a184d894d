"""Approximate jobs within their promised error, and plan-text tokens against a plain Python scan."""

from __future__ import annotations

import bisect
import re
from collections import Counter

import duckdb
import pytest

from benchmart import jobs
from benchmart.plans.text import FUNCTIONS, KEYWORDS, OPERATORS, TOKEN_CLASSES
from tests.conftest import sample

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample_name", SAMPLES)
def test_approx_theorem_counts_within_five_percent(spark, sample_name):
    folder = sample(sample_name)
    exact = {r["tag"]: r["theorem_count"] for r in jobs.tags_per_component(spark, folder).collect()}
    approx = jobs.approx_theorem_counts(spark, folder).collect()
    assert [r["tag"] for r in approx] == sorted(exact)
    for row in approx:
        assert abs(row["theorem_count"] - exact[row["tag"]]) <= 0.05 * exact[row["tag"]]


@pytest.mark.parametrize("sample_name", SAMPLES)
def test_quantiles_within_rank_error(spark, sample_name):
    folder = sample(sample_name)
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT engine, operation, log2(greatest(estimated_rows, 1)::DOUBLE / greatest(actual_rows, 1)::DOUBLE)
            FROM (SELECT DISTINCT node_id, engine, operation, estimated_rows, actual_rows
                  FROM read_parquet('{folder}/plan_nodes.parquet'))
            WHERE estimated_rows IS NOT NULL AND actual_rows IS NOT NULL"""
    ).fetchall()
    groups: dict = {}
    for engine, operation, r in rows:
        groups.setdefault((engine, operation), []).append(r)
    got = jobs.misestimate_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row["engine"], row["operation"])])
        n = len(values)
        assert row["nodes"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            below = bisect.bisect_left(values, v) / n
            at_most = bisect.bisect_right(values, v) / n
            assert below <= q + 0.01 + 1e-12 and at_most >= q - 0.01 - 1e-12


def _scan(text: str, tokens: list[str]) -> list[str]:
    """Left-to-right, longest-first token scan with word-character neighbours excluded."""
    word = re.compile(r"[A-Za-z0-9_]")
    ordered = sorted(tokens, key=len, reverse=True)
    found, i = [], 0
    while i < len(text):
        for token in ordered:
            end = i + len(token)
            if (
                text.startswith(token, i)
                and (i == 0 or not word.match(text[i - 1]))
                and (end == len(text) or not word.match(text[end]))
            ):
                found.append(token)
                i = end
                break
        else:
            i += 1
    return found


def _expected_profile(folder):
    con = duckdb.connect()
    plans = con.execute(
        f"SELECT engine, proof_value FROM read_parquet('{folder}/proof_records.parquet') "
        "WHERE proof_unit = 'Plan' AND proof_value IS NOT NULL"
    ).fetchall()
    counts = Counter()
    for engine, text in plans:
        for line in text.split("\n")[1:]:
            body = line[20:]
            for cls, tokens in (("keyword", KEYWORDS), ("operator", OPERATORS), ("function", FUNCTIONS)):
                for token in _scan(body, tokens):
                    counts[(engine, cls, token)] += 1
            for run in re.findall("[─-╿]+", body):
                counts[(engine, "lines", run)] += 1
    return counts


@pytest.mark.parametrize("sample_name", ["sf0.001", "odd"])
def test_plan_token_profile_matches_a_plain_scan(spark, sample_name):
    folder = sample(sample_name)
    got = {(r["engine"], r["token_class"], r["token"]): r["occurrences"] for r in jobs.plan_token_profile(spark, folder).collect()}
    assert got == dict(_expected_profile(folder))


def test_token_boundaries(spark):
    assert set(TOKEN_CLASSES) == {"keyword", "operator", "function", "lines"}
    assert _scan("a >= 1 AND b<2", OPERATORS) == [">=", "AND"]
    # A made-up plan line.
    df = spark.createDataFrame(
        [("e", "x", "1", "p", 1, False, "", "a >= 1 AND b<2 └─SUM(x) IS DISTINCT FROM y")],
        "engine string, file_source string, engine_version string, theorem string, line_no int, "
        "is_header boolean, estimates string, body string",
    )
    from benchmart.plans.text import plan_token_profile

    got = {(r["token_class"], r["token"]): r["occurrences"] for r in plan_token_profile(df).collect()}
    assert got == {
        ("operator", ">="): 1, ("operator", "AND"): 1, ("operator", "DISTINCT FROM"): 1,
        ("function", "SUM"): 1, ("lines", "└─"): 1,
    }


def test_no_python_udfs_in_any_job(spark):
    folder = sample("sf0.001")
    names = [
        "plan_leaderboard", "tag_summary", "engine_summary", "rank_writeback", "scorecard", "report_labels",
        "misestimate_histogram", "misestimate_classify", "plan_token_profile", "results_ingest",
        "workload_top_revenue", "workload_small_quantity", "fragment_cardinality", "enrich_entities",
    ]
    for name in names:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_unit_filter_reaches_the_parquet_scan(spark):
    plan = jobs.plan_leaderboard(spark, sample("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(proof_unit), EqualTo(proof_unit,Rows)" in plan
    assert "ReadSchema: struct<engine:string,components:string,tags:string,proof:string,proof_value:string" in plan
    assert "theorem_description" not in plan and "submitter" not in plan


def test_leaderboard_sums_map_side_before_shuffling(spark):
    plan = jobs.plan_leaderboard(spark, sample("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_sum")
    first_exchange_below = plan.find("Exchange hashpartitioning(engine", 0)
    assert first_exchange_below != -1 and first_exchange_below < partial
    assert "Generate explode(arrays_zip" in plan and "SortMergeJoin" not in plan
