"""The command-line runner writes a job's result and never overwrites."""

from __future__ import annotations

from collections import Counter

import pytest

from benchmart import jobs
from benchmart.__main__ import job_names, main
from tests.conftest import sample


def test_runner_writes_the_job_result_once(spark, scratch_dir):
    folder = sample("sf0.001")
    out = f"{scratch_dir}/board"
    assert "plan_leaderboard" in job_names() and "results_incremental_load" in job_names()
    assert main(["plan_leaderboard", folder, out]) == 0
    written = Counter(map(tuple, spark.read.parquet(out).collect()))
    assert written == Counter(map(tuple, jobs.plan_leaderboard(spark, folder).collect()))
    with pytest.raises(Exception):
        main(["plan_leaderboard", folder, out])
