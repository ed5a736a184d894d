"""Small hand-checked cases for the subtle rules: pairing, casting, rounding, ranking, labels.

All engines, tests, ratings and values here are made up for the tests.
"""

from __future__ import annotations

import pytest

from benchmart import jobs
from benchmart.functions import integer_value, long_label, rounded_tens, short_label, surrogate_key
from benchmart.operators import model, ranking, reports, reshape, workloads

from tests.conftest import sample

STAGING_SCHEMA = (
    "engine string, engine_version string, submitter string, file_source string, components string, "
    "tags string, theorem string, theorem_description string, proof string, proof_value string, proof_unit string"
)


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def _staging(spark, rows):
    full = [
        (e, v, s, "/x/" + v + "/" + s + "/f.csv", c, t, th, "d", p, val, "Rows")
        for (e, v, s, c, t, th, p, val) in rows
    ]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_tag_and_component_lists_pair_by_position(spark):
    rows = [
        ("A", "1", "u", "PLAN,EE", "A,B", "t1", "Join", "1"),
        ("A", "1", "u", "PLAN", "A,B", "t2", "Join", "1"),
        ("A", "1", "u", "PLAN,EE", "A", "t3", "Join", "1"),
        ("A", "1", "u", "PLAN", None, "t4", "Join", "1"),
        ("A", "1", "u", None, None, "t5", "Join", "1"),
        ("A", "1", "u", "PLAN, EE", "A,B", "t6", "Join", "1"),
    ]
    fact = model.fact_rows(model.normalize_staging(_staging(spark, rows)))
    got = sorted(((r["theorem"], r["tag"], r["component"]) for r in fact.collect()), key=_key)
    assert got == sorted([
        ("T1", "A", "PLAN"), ("T1", "B", "EE"),
        ("T2", "A", "PLAN"), ("T2", "B", None),
        ("T3", "A", "PLAN"), ("T3", None, "EE"),
        ("T4", None, "PLAN"),
        ("T6", "A", "PLAN"), ("T6", "B", " EE"),
    ], key=_key)


def test_integer_values_and_tens(spark):
    texts = ["12", "2.5", "-2.5", "1e3", "1.3.2", "", " 123 ", "1,234", "n/a", None, "14", "15", "25", "26"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(integer_value("t").alias("i")).withColumn("b", rounded_tens("i")).collect()
    values = [r["i"] for r in got]
    assert values == [12, 3, -3, 1000, None, None, 123, None, None, None, 14, 15, 25, 26]
    assert [None if r["b"] is None else int(r["b"]) for r in got][-4:] == [10, 20, 20, 30]


def test_ranking_with_ties_nulls_and_versions(spark):
    rows = [
        ("A", "1", "u", "PLAN", "X", "Q1", "Join", "14"),
        ("B", "1", "u", "PLAN", "X", "Q1", "Join", "15"),
        ("C", "1", "u", "PLAN", "X", "Q1", "Join", "25"),
        ("D", "1", "u", "PLAN", "X", "Q1", "Join", "26"),
        ("E", "1", "u", "PLAN", "X", "Q1", "Join", "n/a"),
        ("A", "2", "u", "PLAN", "X", "Q2", "Join", "4"),
        ("B", "1", "u", "PLAN", "X", "Q2", "Join", "10"),
        ("A", "1", "u", "PLAN", "X", "Q2", "Join", "100"),
    ]
    fact = model.fact_rows(model.normalize_staging(_staging(spark, rows)))
    nearest = {(r["theorem"], r["engine"], r["engine_version"]): r["rank"] for r in ranking.rank_bucketed(fact).collect()}
    assert nearest == {
        ("Q1", "A", "1"): 1, ("Q1", "B", "1"): 2, ("Q1", "C", "1"): 2, ("Q1", "D", "1"): 3, ("Q1", "E", "1"): 4,
        ("Q2", "A", "2"): 1, ("Q2", "B", "1"): 2, ("Q2", "A", "1"): 3,
    }
    floor = {(r["theorem"], r["engine"]): r["rank"] for r in ranking.rank_bucketed(fact, "floor").collect() if r["theorem"] == "Q1"}
    assert floor == {("Q1", "A"): 1, ("Q1", "B"): 1, ("Q1", "C"): 2, ("Q1", "D"): 2, ("Q1", "E"): 3}
    board = {r["engine"]: r["rank"] for r in reports.plan_leaderboard(fact).collect()}
    assert board == {"B": 1, "C": 1, "D": 3, "A": 4, "E": 5}
    podium = reshape.leaderboard_podium(spark, reports.plan_leaderboard(fact)).collect()
    assert [r["join"] for r in podium] == [["B", "C"], [], ["D"]]
    summary = {(r["engine"], r["engine_version"]): r["rank"] for r in reports.tag_summary(fact, tag="x").collect()}
    assert summary == {("A", "2"): 1, ("B", "1"): 2, ("C", "1"): 2, ("D", "1"): 3, ("A", "1"): 4, ("E", "1"): 5}


def test_repeat_submissions_share_the_best_rank(spark):
    rows = [
        ("A", "1", "u1", "PLAN", "X", "Q", "Join", "10"),
        ("A", "1", "u2", "PLAN", "X", "Q", "Join", "90"),
        ("B", "1", "u1", "PLAN", "X", "Q", "Join", "50"),
        ("A", "1", "u1", "EE", "Y", "Q", "Join", "7"),
    ]
    fact = model.fact_rows(model.normalize_staging(_staging(spark, rows)))
    written = ranking.rank_writeback(fact, ranking.rank_bucketed(fact))
    assert written.count() == fact.count()
    got = sorted((r["engine"], r["component"], r["rank"]) for r in written.collect())
    assert got == [("A", "EE", 1), ("A", "PLAN", 1), ("A", "PLAN", 1), ("B", "PLAN", 2)]
    totals = {r["engine"]: r["value"] for r in reports.tag_summary(fact, tag="x").collect()}
    assert totals["A"] == 100
    conflicts = ranking.submission_conflicts(model.normalize_staging(_staging(spark, rows))).collect()
    assert [(r["engine"], r["records"], r["submitters"], r["min_value"], r["max_value"]) for r in conflicts] == [
        ("A", 3, 2, 7, 90)
    ]


def test_surrogate_keys_are_ordered_and_null_aware(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", None), (None, "a"), (None, None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[4] is None
    assert len(set(keys[:4])) == 4 and all(k >= 0 for k in keys[:4])
    again = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys == again


def test_labels(spark):
    values = [0, 999, 1234, 12345, 999999, -1500, None, 1000, 99960, 999500, 123456789]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [(r[0], r[1]) for r in df.select(short_label("v"), long_label("v")).collect()]
    assert [g[0] for g in got] == ["0", "999", "1.2K", "12K", "1M", "-1.5K", "0", "1K", "100K", "1M", "123M"]
    assert got[2][1] == "1,234 rows" and got[6][1] == "-"


def test_tiers_and_features(spark):
    ratings = spark.createDataFrame(
        [("b", "A", 1), ("a", "A", 2), ("a", "A", 3), ("c", "", 4), ("d", "s", 5)], "engine string, tier string, score int"
    )
    board = reshape.tier_board(spark, ratings).collect()
    assert [(r["tier"], r["position"], r["engines"]) for r in board] == [
        ("S", 0, []), ("A", 1, ["a", "a", "b"]), ("B", 2, []), ("C", 3, []), ("D", 4, []), ("F", 5, []),
    ]
    features = spark.createDataFrame(
        [("f1", "HIGH", [("x", "Yes", None), ("y", "No", "c")]), ("f2", "LOW", [])],
        "feature string, importance string, engines array<struct<engine:string,status:string,comment:string>>",
    )
    rows = reshape.feature_matrix(features).collect()
    assert [(r["feature"], r["position"], r["engine"], r["comment"], r["engine_count"]) for r in rows] == [
        ("f1", 0, "x", None, 2), ("f1", 1, "y", "c", 2)
    ]


def test_enrichment_fails_on_unknown_names(spark):
    engines = spark.createDataFrame([(1, "Alder", "1", "alder")], "engine_id long, engine string, version string, slug string")
    theorems = spark.createDataFrame([(1, "Q", "d", "q", 0)], "theorem_id long, theorem string, description string, slug string, ordering int")
    rows = spark.createDataFrame([("ALDER", "2", "q"), ("", "1", None)], "engine string, engine_version string, theorem string")
    got = {r["engine_version"]: r for r in reshape.enrich_entities(rows, engines, theorems).collect()}
    assert got["2"]["engine"]["version"] == "1" and got["2"]["theorem"]["theorem"] == "Q"
    assert got["1"]["engine"] is None and got["1"]["theorem"] is None
    bad = spark.createDataFrame([("Birch", "1", "q")], "engine string, engine_version string, theorem string")
    with pytest.raises(Exception):
        reshape.enrich_entities(bad, engines, theorems).collect()


def test_enrichment_of_tags_and_components(spark):
    from benchmart.operators.model import component_dimension

    tags = spark.createDataFrame([(1, "OLAP", "olap"), (2, "Olap", "olap")], "tag_id long, tag string, slug string")
    engines = spark.createDataFrame([(1, "A", "1", "a")], "engine_id long, engine string, version string, slug string")
    theorems = spark.createDataFrame(
        [(1, "Q", "d", "q", 0)], "theorem_id long, theorem string, description string, slug string, ordering int"
    )
    rows = spark.createDataFrame(
        [("a", "q", "olap", "PLAN"), ("A", "Q", None, "ee")], "engine string, theorem string, tag string, component string"
    )
    out = reshape.enrich_entities(rows, engines, theorems, tags, component_dimension(spark)).collect()
    tagged = [r for r in out if r["tag"] is not None]
    untagged = [r for r in out if r["tag"] is None]
    assert len(tagged) == 1 and len(untagged) == 1
    assert tuple(tagged[0]["tag"]) == ("OLAP", "olap")
    assert tuple(tagged[0]["component"]) == ("PLAN", "Planner", "plan")
    assert tuple(untagged[0]["component"]) == ("EE", "Execution Engine", "ee")
    assert tuple(untagged[0]["engine"]) == ("A", "1", "a")


def test_label_edges(spark):
    values = [999_950, 9_999, 99_949, 1_500_000_000_000_000, -999, 1_050, 2_500_000_000, 999_999_999_999]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(short_label("v")).collect()]
    assert got == ["1M", "10K", "100K", "1.5P", "-999", "1.1K", "2.5G", "1T"]


def test_enrichment_does_not_shuffle_the_rows_of_an_engine(spark):
    rows = spark.range(100).selectExpr("if(id < 50, 'Alder', 'ALDER') AS engine", "id AS value").repartition(3)
    engines = spark.createDataFrame([("Alder", "1.0", "alder")], "engine string, version string, slug string")
    theorems = spark.createDataFrame([], "theorem string, description string, slug string")
    plan = reshape.enrich_entities(rows, engines, theorems)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(_engine_key" not in plan


def test_fragments_are_counted_while_their_query_runs(spark):
    counter = workloads.FragmentCounts()
    evens = counter.watch("evens", spark.range(100).filter("id % 2 = 0"))
    small = counter.watch("small", spark.range(100).filter("id < 10"))
    joined = counter.watch("joined", evens.join(small, "id"))
    assert joined.agg({"id": "sum"}).first()[0] == 20
    assert dict(map(tuple, counter.counts(spark).collect())) == {"evens": 50, "small": 10, "joined": 5}
    with pytest.raises(ValueError):
        counter.watch("small", evens)


@pytest.mark.parametrize("job", [jobs.current_results, jobs.page_histograms])
def test_records_are_dealt_out_before_they_are_grouped(spark, capsys, job):
    job(spark, sample("sf0.001")).explain()
    plan = capsys.readouterr().out.splitlines()
    scans = [k for k, line in enumerate(plan) if "FileScan" in line]
    for scan in scans:
        assert "Exchange" in next(line for line in reversed(plan[:scan]) if "Aggregate" in line or "Exchange" in line)
    assert scans and sum("REPARTITION_BY_NUM" in line for line in plan) == len(scans)
