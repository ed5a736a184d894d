"""Syncing the warehouse with a tree of result files that change, on files made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from benchmart.streaming import tree_sync

HEADER = "engine,categories,tags,theorem,theorem_description,proof_name,proof_value,proof_unit\n"
ALDER = 'Alder,PLAN,"OLAP,Joins",q1,Case one,Join,30,Rows\nAlder,PLAN,OLAP,q2,Case two,Sort,5,Rows\n'
BIRCH = "Birch,PLAN,OLAP,q1,Case one,Join,10,Rows\nBirch,PLAN,OLAP,q1,Case one,Join,10,Rows\n"
CEDAR = "Cedar,PLAN,Scans,q3,Case three,Scan,7,Rows\nCedar,PLAN,OLAP,q1,Case one,Join,20,Rows\n"


@pytest.fixture()
def sides(spark):
    roster = spark.createDataFrame([("Cedar", "1.0")], "engine string, version string")
    return roster, spark.createDataFrame([], "publish_date date, title string, slug string")


def _files(spark, texts: dict[str, tuple[str, int]]):
    rows = [(f"/r/1.0/{name}/a.csv", HEADER + text, datetime(2025, 1, day)) for name, (text, day) in texts.items()]
    return spark.createDataFrame(rows, "path string, content string, modified_at timestamp")


def _tables(wh):
    return {name: Counter(map(tuple, df.select(*sorted(df.columns)).collect())) for name, df in wh.tables().items()}


STATES = [
    {"a": (ALDER, 1), "b": (BIRCH, 1), "c": (CEDAR, 1)},
    {"a": (ALDER, 1), "b": (BIRCH.replace("10", "50"), 2), "d": ("Dogwood,PLAN,OLAP,q1,Case one,Join,40,Rows\n", 2)},
    {"b": ("", 3)},
    {"c": (CEDAR, 1)},
]


def test_a_folder_is_listed_without_opening_unchanged_files(spark, scratch_dir, sides):
    root, dest = f"{scratch_dir}/tree", f"{scratch_dir}/synced"

    def put(name: str, text: str, time: int) -> str:
        path = f"{root}/1.0+b 2/{name}/run [1].csv"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(HEADER + text)
        os.utime(path, (time, time))
        return path

    kept = put("a", ALDER, 1_700_000_000)
    put("b", BIRCH, 1_700_000_000)
    assert tree_sync.sync(spark, tree_sync.folder_tree(spark, root), dest, *sides)
    put("b", BIRCH.replace("10", "50"), 1_700_000_100)
    # Other content under the same time would show if the file was opened again.
    with open(kept, "w") as file:
        file.write(HEADER)
    os.utime(kept, (1_700_000_000, 1_700_000_000))
    assert tree_sync.sync(spark, tree_sync.folder_tree(spark, root), dest, *sides)
    found = Counter((r.engine, r.engine_version, r.proof, r.value, r["rank"]) for r in tree_sync.ranked_fact(spark, dest).collect() if r.tag == "OLAP")
    assert found == {("Alder", "1.0+b 2", "Join", "30", 1): 1, ("Alder", "1.0+b 2", "Sort", "5", 1): 1, ("Birch", "1.0+b 2", "Join", "50", 2): 2}
