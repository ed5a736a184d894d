"""Invariants: CSV round trips, independence from input order, key uniqueness, plan shape."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from benchmart import jobs, tables
from benchmart.functions import rounded_tens
from benchmart.operators import model, model_sql, ranking, reports
from benchmart.sources.result_files import STAGED_ORDER, ingest_results, read_result_tree
from tests.compare import assert_matches
from tests.conftest import sample

HEADER = ["engine", "categories", "tags", "theorem", "theorem_description", "proof_name", "proof_value", "proof_unit"]


def test_staging_survives_a_csv_round_trip(spark, scratch_dir):
    folder = sample("sf0.001")
    con = duckdb.connect()
    records = con.execute(
        f"SELECT engine, engine_version, submitter, components, tags, theorem, theorem_description, proof, "
        f"proof_value, proof_unit FROM read_parquet('{folder}/proof_records.parquet')"
    ).fetchall()
    by_file: dict = {}
    for r in records:
        by_file.setdefault((r[1], r[2]), []).append(r)
    for n, ((version, submitter), rows) in enumerate(sorted(by_file.items())):
        path = os.path.join(scratch_dir, "results", version, submitter, f"run-{n}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            writer = csv.writer(handle, quoting=csv.QUOTE_MINIMAL, lineterminator="\r\n")
            writer.writerow([h.upper() for h in HEADER])
            for e, _, _, comps, tags, th, desc, proof, value, unit in rows:
                writer.writerow([e, comps, tags, th, desc, proof, value, unit])
    staged = ingest_results(read_result_tree(spark, os.path.join(scratch_dir, "results")))
    got = Counter(tuple(r) for r in staged.drop("file_source").collect())

    def empty_as_null(v):
        return None if v == "" else v

    expected = Counter(
        tuple(empty_as_null(v) for v in (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9]))
        for r in records
    )
    assert got == expected
    assert [c for c in staged.columns] == STAGED_ORDER


def test_results_ignore_input_order_and_partitioning(spark):
    folder = sample("sf0.01")
    plain = tables.proof_records(spark, folder)
    shuffled = plain.repartition(13, F.rand(7)).orderBy(F.rand(3))
    for staged in (plain, shuffled):
        fact = model.fact_rows(model.normalize_staging(staged))
        board = Counter(tuple(r) for r in reports.plan_leaderboard(fact).collect())
        ranks = Counter(tuple(r) for r in ranking.rank_writeback(fact, ranking.rank_bucketed(fact)).collect())
        if staged is plain:
            first = (board, ranks)
    assert (board, ranks) == first


@pytest.mark.parametrize("sample_name", ["sf0.01", "odd"])
def test_keys_are_distinct_for_distinct_names(spark, sample_name):
    keys = jobs.surrogate_keys(spark, sample(sample_name))
    stats = keys.agg(
        F.count_distinct("theorem").alias("t"), F.count_distinct("theorem_id").alias("ti"),
        F.count_distinct("proof").alias("p"), F.count_distinct("proof_id").alias("pi"),
        F.count_distinct(F.struct("engine", "engine_version")).alias("e"),
        F.count_distinct("engine_id").alias("ei"),
        F.min(F.least("theorem_id", "engine_id", "proof_id")).alias("lowest"),
    ).first()
    assert stats["t"] == stats["ti"] and stats["p"] == stats["pi"] and stats["e"] == stats["ei"]
    assert stats["lowest"] >= 0
    assert keys.count() == tables.proof_records(spark, sample(sample_name)).count()


DIMENSIONS = {
    "dim_tag": ("tag_id", model_sql.DIM_TAG),
    "dim_theorem": ("theorem_id", model_sql.DIM_THEOREM),
    "dim_proof": ("proof_id", model_sql.DIM_PROOF),
    "dim_engine": ("engine_id", model_sql.DIM_ENGINE),
}


@pytest.mark.parametrize("sample_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DIMENSIONS))
def test_dimensions_match_sql_apart_from_key_values(spark, name, sample_name):
    folder = sample(sample_name)
    key, sql = DIMENSIONS[name]
    dim = getattr(jobs, name)(spark, folder)
    assert dim.filter(F.col(key) < 0).count() == 0
    assert_matches(dim.drop(key), folder, sql)


def test_no_window_runs_over_a_single_partition(spark):
    folder = sample("sf0.001")
    names = [
        "rank_bucketed", "points_leaderboard", "plan_leaderboard", "tag_summary", "tag_summary_all",
        "engine_summary", "engine_summary_all", "misestimate_histogram", "estimation_histograms_all",
    ]
    for name in names:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Window [" in plan, name
        assert not re.search(r"Window \[.*\], \[\], \[", plan), name


@pytest.mark.parametrize("sample_name", ["sf0.01", "odd"])
def test_sliced_ranks_equal_one_window_per_group(spark, sample_name):
    fact = model.fact_rows(model.normalize_staging(tables.proof_records(spark, sample(sample_name))))
    order = Window.partitionBy("theorem", "proof").orderBy(F.col("bucket").asc_nulls_last())
    window = ranking.value_buckets(fact).withColumn("rank", F.dense_rank().over(order))
    window = window.select(*ranking.RANK_KEYS, "rank").distinct()
    assert Counter(map(tuple, ranking.rank_bucketed(fact).collect())) == Counter(map(tuple, window.collect()))


def test_value_slices_keep_the_order_of_values(spark):
    values = [-(2**63), -12350, -12340, -1000, -990, -10, 0, 10, 90, 100, 990, 1000, 10990, 11000, 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint").select(rounded_tens("v").alias("v"))
    slices = [r[0] for r in rows.orderBy("v").select(ranking.value_slice(F.col("v"))).collect()]
    assert slices == sorted(slices) and len(set(slices)) > 10


def test_ranked_fact_starts_no_job_before_its_rows_are_asked_for(spark):
    fact = model.fact_rows(model.normalize_staging(tables.proof_records(spark, sample("sf0.001"))))
    spark.sparkContext.setJobGroup("ranking", "building a ranked fact")
    ranked = ranking.rank_writeback(fact, ranking.rank_bucketed(fact))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("ranking")
    ranked.count()
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("ranking")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_one_scan_serves_measurements_and_small_quantities(spark):
    folder = sample("sf0.001")
    for job, table in [(jobs.node_measurements, "plan_nodes"), (jobs.workload_small_quantity, "lineitem")]:
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        column = {"plan_nodes": "node_id#", "lineitem": "l_partkey#"}[table]
        assert sum(column in line for line in plan.splitlines() if "Relation [" in line) == 1, table


def test_sliced_ranking_splits_one_hot_group(spark):
    # Made-up results: one test and metric measured by 3000 engine versions.
    rows = [(f"e{i}", "1", "u", "/x", "PLAN", "T", "Q", "d", "Join", str((i % 1500) * 10), "Rows") for i in range(3000)]
    rows.append(("z", "1", "u", "/x", "PLAN", "T", "Q", "d", "Join", "n/a", "Rows"))
    staged = spark.createDataFrame(rows, [
        "engine", "engine_version", "submitter", "file_source", "components", "tags", "theorem",
        "theorem_description", "proof", "proof_value", "proof_unit"])
    fact = model.fact_rows(model.normalize_staging(staged))
    got = {r["engine"]: r["rank"] for r in ranking.rank_bucketed(fact).collect()}
    assert got["z"] == 1501
    assert all(got[f"e{i}"] == (i % 1500) + 1 for i in range(3000))
    slices = ranking.value_buckets(fact).select(ranking.value_slice(F.col("bucket"))).distinct().count()
    assert slices > 100
