"""Staging result files: the Spark parser against Python's csv module, and a real file tree."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from benchmart import tables
from benchmart.sources.result_files import (
    KNOWN_UNITS,
    RESULT_COLUMNS,
    STAGED_ORDER,
    ingest_provenance,
    ingest_results,
    read_result_tree,
    validate_result_files,
)
from tests.conftest import sample

SAMPLES = ["sf0.001", "sf0.01", "odd"]


def _files(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, content FROM read_parquet('{folder}/result_files.parquet')"
    ).fetchall()


def _records(content):
    text = content.lstrip("﻿").replace("\r\n", "\n")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    return [r for r in rows if r]


def _expected_staging(folder):
    out = []
    for path, content in _files(folder):
        if not path.endswith(".csv"):
            continue
        rows = _records(content)
        header = [h.lower() for h in rows[0]]
        parts = path.split("/")
        for fields in rows[1:]:
            if len(fields) != len(header):
                continue
            record = dict(zip(header, [f if f != "" else None for f in fields]))
            staged = {staged: record.get(name) for name, staged in RESULT_COLUMNS.items()}
            staged.update(engine_version=parts[-3], submitter=parts[-2], file_source=path)
            out.append(tuple(staged[c] for c in STAGED_ORDER))
    return out


def _expected_findings(folder):
    out = []
    for path, content in _files(folder):
        if not path.endswith(".csv"):
            out.append((path, None, "not_csv"))
            continue
        rows = _records(content)
        header = [h.lower() for h in rows[0]]
        if any(name not in header for name in RESULT_COLUMNS):
            out.append((path, None, "header"))
            continue
        for number, fields in enumerate(rows[1:], start=1):
            if len(fields) != len(header):
                out.append((path, number, "field_count"))
            elif dict(zip(header, fields))["proof_unit"] not in KNOWN_UNITS:
                out.append((path, number, "unit"))
    return out


@pytest.mark.parametrize("sample_name", SAMPLES)
def test_ingest_matches_python_csv(spark, sample_name):
    folder = sample(sample_name)
    staged = ingest_results(tables.result_files(spark, folder))
    assert staged.columns == STAGED_ORDER
    actual = Counter(tuple(r) for r in staged.collect())
    assert actual == Counter(_expected_staging(folder))


@pytest.mark.parametrize("sample_name", SAMPLES)
def test_validation_matches_python_csv(spark, sample_name):
    folder = sample(sample_name)
    findings = validate_result_files(tables.result_files(spark, folder))
    assert Counter(tuple(r) for r in findings.collect()) == Counter(_expected_findings(folder))


def test_quoting_line_breaks_bom_and_crlf(spark):
    # Made-up file content exercising the CSV grammar.
    content = (
        "﻿THEOREM,Engine,proof_name,proof_value,proof_unit,categories,tags,theorem_description,notes\r\n"
        'q1,Alder,Plan,"line one\nline ""two""",Plan,PLAN,"OLAP,Joins",desc,x\r\n'
        "q2,Alder,Join,,Rows,PLAN,OLAP,desc\r\n"
        "q3,Alder,Join, 12 ,Rows,PLAN,OLAP,\"a, b\",y\n"
    )
    files = spark.createDataFrame(
        [("/r/1.0 x/user0/f.csv", content), ("/r/2+0/user1/notes.md", "x")], "path string, content string"
    )
    rows = ingest_results(files).orderBy("theorem").collect()
    assert [r["theorem"] for r in rows] == ["q1", "q3"]
    assert rows[0]["proof_value"] == 'line one\nline "two"'
    assert rows[0]["tags"] == "OLAP,Joins"
    assert rows[1]["proof_value"] == " 12 "
    assert rows[1]["theorem_description"] == "a, b"
    assert (rows[0]["engine_version"], rows[0]["submitter"]) == ("1.0 x", "user0")
    findings = {(r["record_no"], r["reason"]) for r in validate_result_files(files).collect()}
    assert findings == {(None, "not_csv"), (2, "field_count")}


def test_provenance_keeps_path_segments(spark):
    # Made-up paths.
    files = spark.createDataFrame(
        [("/a/2+0/lab one/x.csv", ""), ("/a/3.1/lab/archive/y.csv", ""), ("/a/3.1/lab/z.CSV", "")],
        "path string, content string",
    )
    got = {tuple(r) for r in ingest_provenance(files).collect()}
    assert got == {("/a/2+0/lab one/x.csv", "2+0", "lab one"), ("/a/3.1/lab/archive/y.csv", "lab", "archive")}


def test_tree_on_disk_reads_like_the_table(spark, scratch_dir):
    folder = sample("sf0.01")
    for path, content in _files(folder):
        target = os.path.join(scratch_dir, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write(content)
    tree = read_result_tree(spark, scratch_dir)
    from_tree = ingest_results(tree).drop("file_source").collect()
    from_table = ingest_results(tables.result_files(spark, folder)).drop("file_source").collect()
    assert Counter(map(tuple, from_tree)) == Counter(map(tuple, from_table))
    sources = {r["file_source"] for r in ingest_results(tree).select("file_source").distinct().collect()}
    assert all(s.endswith(".csv") and "1.0 x" not in s.replace("1.0 x", "") for s in sources)


def test_empty_first_fields_and_very_many_quotes_are_parsed(spark):
    # Made-up file: its first record begins with an empty field, its second holds 100,000 quotes.
    header = "engine,categories,tags,theorem,theorem_description,proof_name,proof_value,proof_unit\n"
    long = '"' + '""' * 100_000 + '"'
    content = header + ",PLAN,OLAP,q1,d,Join,10,Rows\n" + f"e,PLAN,OLAP,q1,{long},Join,10,Rows\n"
    files = spark.createDataFrame([("t/1.0/me/a.csv", content)], "path string, content string")
    first, second = sorted(ingest_results(files).collect(), key=lambda r: r.engine or "")
    assert first.engine is None and first.proof_value == "10"
    assert second.theorem_description == '"' * 100_000


def test_filters_on_staged_columns_pass_over_short_records(spark):
    # Made-up result file with a record of four fields.
    header = "engine,categories,tags,theorem,theorem_description,proof_name,proof_value,proof_unit\n"
    text = header + "Alder,PLAN,OLAP,q1\nAlder,PLAN,OLAP,q1,Case one,Join,10,Rows\n"
    files = spark.createDataFrame([("/r/1.0/u/a.csv", text)], "path string, content string")
    staged = ingest_results(files)
    assert staged.filter((F.col("proof_unit") == "Rows") & (F.col("proof_value") > "0")).count() == 1
